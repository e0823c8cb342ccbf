"""DuckDB SQL that states what the panel update jobs and the studies return."""

from quarry.plans.panel_sql import DEATH_COUNT_VIEW_SQL, RUNNING_DEATHS_VIEW_SQL, RUNNING_VACCINATIONS_SQL

MERGE_PANEL_RESTATEMENTS_SQL = """
WITH new_deaths_rows AS (
    SELECT * EXCLUDE (revision_no, report_date) FROM covid_deaths_updates
    QUALIFY ROW_NUMBER() OVER (PARTITION BY location, date ORDER BY report_date DESC, revision_no DESC) = 1),
new_vaccination_rows AS (
    SELECT * EXCLUDE (revision_no, report_date) FROM covid_vaccinations_updates
    QUALIFY ROW_NUMBER() OVER (PARTITION BY location, date ORDER BY report_date DESC, revision_no DESC) = 1)
SELECT 'deaths' AS panel, * FROM covid_deaths s WHERE NOT EXISTS (
    SELECT 1 FROM new_deaths_rows n WHERE n.location IS NOT DISTINCT FROM s.location AND n.date IS NOT DISTINCT FROM s.date)
UNION ALL BY NAME SELECT 'deaths' AS panel, * FROM new_deaths_rows
UNION ALL BY NAME SELECT 'vaccinations' AS panel, * FROM covid_vaccinations s WHERE NOT EXISTS (
    SELECT 1 FROM new_vaccination_rows n WHERE n.location IS NOT DISTINCT FROM s.location AND n.date IS NOT DISTINCT FROM s.date)
UNION ALL BY NAME SELECT 'vaccinations' AS panel, * FROM new_vaccination_rows
"""

PANEL_REVISION_HISTORY_SQL = """
WITH counted AS (
    SELECT * FROM covid_deaths_updates
    QUALIFY ROW_NUMBER() OVER (PARTITION BY location, date, report_date ORDER BY revision_no DESC) = 1),
versions AS (
    SELECT * FROM counted
    WINDOW w AS (PARTITION BY location, date ORDER BY report_date)
    QUALIFY ROW_NUMBER() OVER w = 1
        OR new_cases IS DISTINCT FROM LAG(new_cases) OVER w OR new_deaths IS DISTINCT FROM LAG(new_deaths) OVER w
        OR total_cases IS DISTINCT FROM LAG(total_cases) OVER w OR total_deaths IS DISTINCT FROM LAG(total_deaths) OVER w)
SELECT location, date, report_date AS valid_from,
    LEAD(report_date) OVER (PARTITION BY location, date ORDER BY report_date) AS valid_to,
    new_cases, new_deaths, total_cases, total_deaths
FROM versions
"""

PANEL_JOIN_GAPS_SQL = """
WITH lost AS (
    SELECT 'covid_vaccinations' AS missing_from, * FROM
        (SELECT location, date FROM covid_deaths EXCEPT SELECT location, date FROM covid_vaccinations)
    UNION ALL
    SELECT 'covid_deaths', * FROM
        (SELECT location, date FROM covid_vaccinations EXCEPT SELECT location, date FROM covid_deaths)),
ranked AS (
    SELECT *, date - to_days(CAST(ROW_NUMBER() OVER (PARTITION BY missing_from, location ORDER BY date) AS INTEGER)) AS run
    FROM lost)
SELECT missing_from, location, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS days
FROM ranked GROUP BY missing_from, location, run
"""

DEATH_LAG_CORRELATION_SQL = """
WITH figures AS (
    SELECT DISTINCT location, date, new_cases_smoothed AS cases, new_deaths_smoothed AS deaths
    FROM covid_deaths WHERE continent <> ''),
lags AS (SELECT location, lag_days FROM (SELECT DISTINCT location FROM figures), (SELECT UNNEST(range(43)) AS lag_days)),
pairs AS (
    SELECT a.location, date_diff('day', a.date, b.date) AS lag_days, a.cases, b.deaths
    FROM figures a JOIN figures b ON a.location = b.location AND b.date BETWEEN a.date AND a.date + INTERVAL 42 DAYS
    WHERE NOT isnan(a.cases) AND NOT isnan(b.deaths))
SELECT l.location, CAST(l.lag_days AS INTEGER) AS lag_days, COUNT(p.cases) AS pairs,
    CASE WHEN MIN(p.cases) < MAX(p.cases) AND MIN(p.deaths) < MAX(p.deaths) THEN CORR(p.cases, p.deaths) END AS r
FROM lags l LEFT JOIN pairs p ON l.location = p.location AND l.lag_days = p.lag_days
GROUP BY l.location, l.lag_days
"""

PUBLISH_DASHBOARD_VIEWS_SQL = f"""
WITH coverage AS ({RUNNING_VACCINATIONS_SQL}), counts AS ({DEATH_COUNT_VIEW_SQL}), died AS ({RUNNING_DEATHS_VIEW_SQL}),
last_coverage AS (SELECT * FROM coverage QUALIFY ROW_NUMBER() OVER (PARTITION BY location ORDER BY date DESC) = 1),
last_died AS (SELECT * FROM died QUALIFY ROW_NUMBER() OVER (PARTITION BY location ORDER BY date DESC) = 1)
SELECT c.location, c.total_death_count, v.date AS last_date, v.rolling_people_vaccinated, d.rolling_people_died
FROM counts c
LEFT JOIN last_coverage v ON v.location = c.location
LEFT JOIN last_died d ON d.location = v.location AND d.date = v.date
"""

ASSESSMENT_RATIO_STUDY_SQL = """
WITH counted AS (
    SELECT tax_district, sale_price, total_value, CAST(total_value AS DOUBLE) / sale_price AS ratio
    FROM property_sales WHERE sale_price > 100 AND total_value > 0),
levels AS (SELECT *, MEDIAN(ratio) OVER (PARTITION BY tax_district) AS median_ratio FROM counted)
SELECT tax_district, COUNT(*) AS sales, MAX(median_ratio) AS median_ratio,
    100 * AVG(ABS(ratio - median_ratio)) / MAX(median_ratio) AS dispersion,
    AVG(ratio) / (SUM(total_value) / SUM(sale_price)) AS price_related_differential
FROM levels GROUP BY tax_district
"""

PEOPLE_VACCINATED_AS_OF_SQL = """
WITH reports AS (
    SELECT location, date, MAX(people_vaccinated) AS people_vaccinated FROM covid_vaccinations
    WHERE people_vaccinated IS NOT NULL AND NOT isnan(people_vaccinated) GROUP BY location, date)
SELECT d.continent, d.location, d.date, d.population, r.date AS reported_on, r.people_vaccinated,
    r.people_vaccinated / NULLIF(d.population, 0) * 100 AS pct_people_vaccinated
FROM (SELECT * FROM covid_deaths WHERE continent IS NOT NULL) d
ASOF LEFT JOIN reports r ON d.location = r.location AND d.date >= r.date
"""

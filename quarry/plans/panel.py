"""Reports over the daily epidemic panels.

Two panels keyed by (location, date) and with nothing declared unique:
``covid_deaths`` (cases, deaths, population) and ``covid_vaccinations`` (tests and
doses). Rows whose continent is NULL are roll-ups (World, continents, income
tiers) that sit beside the countries they summarise; "detail" reports keep only
rows with a continent (an empty continent counts as present).

Each report is a DataFrame function of the panels plus a job of
``(spark, folder)`` that reads ``<folder>/covid_deaths.parquet`` and
``<folder>/covid_vaccinations.parquet``. Joins between the panels are inner
equi-joins on the exact location text and date, so repeated or restated rows on
either side multiply, as the reports are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import contains_ignoring_case, percent, truncate_to_int, whole_number
from quarry.operators.correlation import correlation_matrix
from quarry.operators.duplicates import key_repeat_profile
from quarry.operators.profile import missing_counts, text_number_profile
from quarry.operators.running import joined_running_total, joined_steps
from quarry.sources.literals import flat_schema
from quarry.sources.tables import (
    insert_by_position,
    private_name,
    publish_view,
    read_table,
    recreate_staging_table,
    write_version,
)

DEATHS = "covid_deaths"
VACCINATIONS = "covid_vaccinations"

# Numeric measures of the death panel, in table order.
DEATH_MEASURES = [
    "population",
    "total_cases",
    "new_cases",
    "new_cases_smoothed",
    "total_deaths",
    "new_deaths_smoothed",
    "reproduction_rate",
    "icu_patients",
    "hosp_patients",
    "hosp_patients_per_million",
]

# Declared columns of the coverage staging table.
STAGING_COLUMNS = (
    "continent VARCHAR(255), location VARCHAR(255), date TIMESTAMP_NTZ, population DECIMAL(18,0), "
    "new_vaccinations INT, rolling_people_vaccinated DECIMAL(18,0)"
)
STAGING_TABLE = "staged_population_vaccinated"
COVERAGE_VIEW = "percent_population_vaccinated"
DEATH_COUNT_VIEW = "total_death_per_country"
RUNNING_DEATHS_VIEW = "percent_population_deaths"


def _panels(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, DEATHS), read_table(spark, folder, VACCINATIONS)


def _detail(deaths: DataFrame) -> DataFrame:
    return deaths.filter(F.col("continent").isNotNull())


def _countries(deaths: DataFrame) -> DataFrame:
    """Rows of countries: roll-up rows (the world, continents, income tiers) have no continent or an empty one."""
    return deaths.filter(F.trim("continent") != "")


# ---------------------------------------------------------------- browsing


def detail_deaths_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Country rows of the death panel (roll-ups left out), by location then date."""
    deaths = read_table(spark, folder, DEATHS)
    return _detail(deaths).orderBy("location", "date")


def vaccinations_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The whole vaccination panel by location then date."""
    return read_table(spark, folder, VACCINATIONS).orderBy("location", "date")


def panel_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The core case, death and population columns of every death-panel row, by location and date."""
    deaths = read_table(spark, folder, DEATHS)
    return deaths.select("location", "date", "total_cases", "new_cases", "total_deaths", "population").orderBy(
        "location", "date"
    )


def deaths_join_vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of both panels side by side for each matching (location, date).

    The vaccination panel's ``iso_code`` and ``continent`` become ``vac_iso_code``
    and ``vac_continent``; location and date appear once.
    """
    deaths, vaccinations = _panels(spark, folder)
    v = vaccinations.withColumnsRenamed({"iso_code": "vac_iso_code", "continent": "vac_continent"})
    joined = deaths.join(v, on=["location", "date"], how="inner")
    v_rest = [c for c in v.columns if c not in ("location", "date")]
    return joined.select(*deaths.columns, *v_rest)


# ---------------------------------------------------------------- rates and rankings


def fatality_rate_rows(deaths: DataFrame, needle: str) -> DataFrame:
    """Deaths as a percentage of cases per row, for locations containing ``needle`` (any case)."""
    return (
        deaths.filter(contains_ignoring_case("location", needle))
        .select(
            "location",
            "date",
            "total_cases",
            "total_deaths",
            percent("total_deaths", "total_cases").alias("death_percentage"),
        )
        .orderBy(F.asc("location"), F.desc("date"))
    )


def fatality_rate(spark: SparkSession, folder: str, needle: str = "South") -> DataFrame:
    """Daily death percentage of cases for locations whose name contains ``needle``."""
    return fatality_rate_rows(read_table(spark, folder, DEATHS), needle)


def infection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative cases as a percentage of population for every row, newest first per location."""
    deaths = read_table(spark, folder, DEATHS)
    return deaths.select(
        "location",
        "date",
        "total_cases",
        "population",
        percent("total_cases", "population").alias("percent_infected"),
    ).orderBy(F.asc("location"), F.desc("date"))


def peak_infection(deaths: DataFrame, group: str) -> DataFrame:
    """Peak cases and peak infected share of population per (group, population)."""
    return (
        deaths.groupBy(group, "population")
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            (F.max(F.try_divide(F.col("total_cases"), F.col("population"))) * F.lit(100.0)).alias(
                "percent_population_infected"
            ),
        )
        .orderBy(F.desc_nulls_last("percent_population_infected"))
    )


def peak_infection_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Locations ranked by the highest share of their population ever infected."""
    return peak_infection(read_table(spark, folder, DEATHS), "location")


def peak_infection_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """The same ranking grouped by continent and population together."""
    return peak_infection(read_table(spark, folder, DEATHS), "continent")


def death_count(deaths: DataFrame, group: str) -> DataFrame:
    """Largest cumulative death count per group over country rows, highest first."""
    return (
        _detail(deaths)
        .groupBy(group)
        .agg(F.max("total_deaths").alias("total_death_count"))
        .orderBy(F.desc_nulls_last("total_death_count"))
    )


def death_count_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Countries ranked by their highest cumulative death count."""
    return death_count(read_table(spark, folder, DEATHS), "location")


def death_count_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Per continent, the largest cumulative death count reached by one of its locations."""
    return death_count(read_table(spark, folder, DEATHS), "continent")


def continent_death_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per continent, the sum over its countries of each country's highest cumulative death count.

    Unlike the ranking by the largest single country, this adds the countries up.
    Both steps are map-side combined aggregations.
    """
    deaths = _countries(read_table(spark, folder, DEATHS))
    peaks = deaths.groupBy("continent", "location").agg(F.max("total_deaths").alias("peak"))
    return (
        peaks.groupBy("continent")
        .agg(F.count(F.lit(1)).alias("countries"), F.sum("peak").alias("total_deaths"))
        .orderBy(F.desc_nulls_last("total_deaths"), F.asc("continent"))
    )


# ---------------------------------------------------------------- global numbers


def daily_global_rows(deaths: DataFrame) -> DataFrame:
    """Per date: new cases, new deaths and their ratio over country rows reporting both."""
    reporting = _detail(deaths).filter(F.col("new_cases").isNotNull() & F.col("new_deaths").isNotNull())
    totals = reporting.groupBy("date").agg(
        F.sum("new_cases").alias("total_new_cases"),
        F.sum(whole_number("new_deaths")).alias("total_new_deaths"),
    )
    return totals.withColumn("death_percentage", percent("total_new_deaths", "total_new_cases")).orderBy("date")


def daily_global_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide new cases, new deaths and death percentage per day."""
    return daily_global_rows(read_table(spark, folder, DEATHS))


def week_start(day) -> Column:
    """The Monday on or before a timestamp's calendar date, as a date (no time-zone shift)."""
    date = F.to_date(day)
    return F.date_sub(date, (F.dayofweek(date) + F.lit(5)) % F.lit(7))


def weekly_rollup_rows(deaths: DataFrame) -> DataFrame:
    """Per country and Monday-started week: reported rows, new cases and new deaths summed.

    Weekly reporters put a week's figures on one day and zeros on the others; the
    weekly sums make them comparable with daily reporters. Exact repeats count once.
    """
    weekly = _countries(deaths).distinct().groupBy("location", week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("reported_rows"),
        F.sum("new_cases").alias("new_cases"),
        F.sum(whole_number("new_deaths")).alias("new_deaths"),
    )
    return weekly.orderBy("location", "week_start")


def weekly_panel_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Country cases and deaths per week, by location then week."""
    return weekly_rollup_rows(read_table(spark, folder, DEATHS))


def global_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row of worldwide new-case and new-death totals with the death percentage."""
    deaths = read_table(spark, folder, DEATHS)
    totals = _detail(deaths).agg(
        F.sum("new_cases").alias("total_cases"),
        F.sum(whole_number("new_deaths")).alias("total_deaths"),
    )
    return totals.withColumn("death_percentage", percent("total_deaths", "total_cases"))


# ---------------------------------------------------------------- vaccinations


def _vaccination_sides(deaths: DataFrame, vaccinations: DataFrame, detail_only: bool) -> tuple[DataFrame, DataFrame]:
    d = deaths.select("continent", "location", "date", "population")
    if detail_only:
        d = _detail(d)
    v = vaccinations.select("location", "date", "new_vaccinations")
    return d, v


def vaccinations_by_day_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Daily vaccinations beside population for country rows present in both panels."""
    d, v = _vaccination_sides(deaths, vaccinations, detail_only=True)
    return d.join(v, on=["location", "date"], how="inner").select(
        "continent", "location", "date", "population", "new_vaccinations"
    )


def vaccinations_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily vaccinations beside population, by location then date."""
    return vaccinations_by_day_rows(*_panels(spark, folder)).orderBy("location", "date")


def running_vaccination_rows(deaths: DataFrame, vaccinations: DataFrame, detail_only: bool = True) -> DataFrame:
    """Joined rows with ``rolling_people_vaccinated``: doses so far per location, 64-bit.

    Doses are the vaccination panel's digit text read as whole numbers (spaces
    ignored, empty text as 0); rows sharing a date share the total, which is NULL
    before the first reported dose.
    """
    d, v = _vaccination_sides(deaths, vaccinations, detail_only)
    rows = joined_running_total(
        d, v, "location", "date", whole_number(F.col("new_vaccinations")), "right", "rolling_people_vaccinated"
    )
    return rows.select("continent", "location", "date", "population", "new_vaccinations", "rolling_people_vaccinated")


def running_vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    """Daily vaccinations with a per-country running total of doses, by location then date."""
    return running_vaccination_rows(*_panels(spark, folder)).orderBy("location", "date")


def coverage_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running doses per country and day and their share of population (may pass 100)."""
    rows = running_vaccination_rows(deaths, vaccinations)
    return rows.withColumn("pct_population_vaccinated", percent("rolling_people_vaccinated", "population"))


def vaccination_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship coverage report: running doses and population share per country and day."""
    return coverage_rows(*_panels(spark, folder))


def latest_coverage_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per country: the running dose total and its population share on its last joined day.

    The running total on the last day is the sum over all joined days, so no
    window is needed: the joined rows are reduced per (location, date) and then
    per location, both with map-side combining.
    """
    d, v = _vaccination_sides(deaths, vaccinations, detail_only=True)
    keys = ["location", "date"]
    steps = joined_steps(d, v, keys, whole_number(F.col("new_vaccinations")), "right").withColumnsRenamed(
        {"__k0": "location", "__k1": "date"}
    )
    populations = d.groupBy(*keys).agg(F.max("population").alias("population"))
    per_day = steps.join(populations, on=keys, how="inner")
    latest = per_day.groupBy("location").agg(
        F.max("date").alias("last_date"),
        F.max_by("population", "date").alias("population"),
        F.sum("step").alias("rolling_people_vaccinated"),
    )
    return latest.withColumn("pct_population_vaccinated", percent("rolling_people_vaccinated", "population"))


def continent_coverage_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per continent: countries, their latest dose totals and populations summed, and the share.

    Each country counts under the continent of its country rows on its last
    joined day (the largest text if they differ).
    """
    deaths = _countries(deaths)
    latest = latest_coverage_rows(deaths, vaccinations)
    d = deaths.select("continent", "location", "date")
    last_continent = d.join(latest.select("location", F.col("last_date").alias("date")), ["location", "date"], "left_semi")
    continents = last_continent.groupBy("location").agg(F.max("continent").alias("continent"))
    per_country = latest.join(continents, "location", "inner")
    totals = per_country.groupBy("continent").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("rolling_people_vaccinated").alias("rolling_people_vaccinated"),
        F.sum("population").alias("population"),
    )
    return totals.withColumn("pct_population_vaccinated", percent("rolling_people_vaccinated", "population"))


def coverage_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Latest vaccination coverage per continent, from each country's last joined day."""
    return continent_coverage_rows(*_panels(spark, folder))


def coverage_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Latest vaccination coverage per country."""
    return latest_coverage_rows(*_panels(spark, folder))


def staged_coverage_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Coverage through a typed staging table over all joined rows, roll-ups included.

    The session's own staging table is dropped and created with its declared types, the joined
    rows are inserted by position (digit text converted to INT, totals to
    DECIMAL(18,0)), and the stored rows are read back with the percentage.
    """
    spark = deaths.sparkSession
    rows = running_vaccination_rows(deaths, vaccinations, detail_only=False).withColumn(
        "new_vaccinations", whole_number("new_vaccinations")
    )
    table = private_name(spark, STAGING_TABLE)
    recreate_staging_table(spark, table, STAGING_COLUMNS)
    staged = insert_by_position(rows, table)
    return staged.withColumn("pct_population_vaccinated", percent("rolling_people_vaccinated", "population"))


def staged_vaccination_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The coverage report computed through a typed staging table."""
    return staged_coverage_rows(*_panels(spark, folder))


def coverage_view_top_rows(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    """Publish the running-vaccinations rows as a view for dashboards and read up to ``limit`` rows."""
    publish_view(running_vaccination_rows(*_panels(spark, folder)), COVERAGE_VIEW)
    return spark.table(COVERAGE_VIEW).limit(limit)


# ---------------------------------------------------------------- views of deaths


def death_counts(deaths: DataFrame) -> DataFrame:
    """The highest cumulative death count of every location, roll-ups included."""
    return deaths.filter(F.col("location").isNotNull()).groupBy("location").agg(F.max("total_deaths").alias("total_death_count"))


def death_count_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the highest cumulative death count of every location (roll-ups included) and read it back."""
    publish_view(death_counts(read_table(spark, folder, DEATHS)), DEATH_COUNT_VIEW)
    return spark.table(DEATH_COUNT_VIEW)


def running_deaths_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Joined country rows with a running sum of the (already cumulative) death count."""
    d = _detail(deaths).select("continent", "location", "date", "population", "total_deaths")
    v = vaccinations.select("location", "date")
    rows = joined_running_total(d, v, "location", "date", F.col("total_deaths"), "left", "rolling_people_died")
    return rows.select("continent", "location", "date", "population", "total_deaths", "rolling_people_died")


def running_deaths_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the running-deaths rows as a view, then read it with that sum as a share of population."""
    publish_view(running_deaths_rows(*_panels(spark, folder)), RUNNING_DEATHS_VIEW)
    view = spark.table(RUNNING_DEATHS_VIEW)
    return view.withColumn("pct_population_died", percent("rolling_people_died", "population"))


# ---------------------------------------------------------------- stored changes


def retype_hosp_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Store the death panel again with hospital occupancy per million as a 32-bit integer."""
    deaths = read_table(spark, folder, DEATHS)
    retyped = deaths.withColumn("hosp_patients_per_million", truncate_to_int("hosp_patients_per_million"))
    return write_version(retyped, DEATHS)


# ---------------------------------------------------------------- profiles


def panel_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of both panels."""
    deaths, vaccinations = _panels(spark, folder)
    parts = [
        missing_counts(df).select(F.lit(name).alias("table_name"), "column_name", "rows", "missing")
        for name, df in ((DEATHS, deaths), (VACCINATIONS, vaccinations))
    ]
    return parts[0].unionByName(parts[1])


def panel_text_number_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns of both panels that hold numbers, and what they could be converted to."""
    deaths, vaccinations = _panels(spark, folder)
    return text_number_profile(deaths, DEATHS).unionByName(text_number_profile(vaccinations, VACCINATIONS))


def panel_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(location, date) pairs of the death panel seen more than once, with their distinct-row counts."""
    return key_repeat_profile(read_table(spark, folder, DEATHS), ["location", "date"])


def panel_drop_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The death panel without exact repeated rows; restated rows that differ all stay."""
    return read_table(spark, folder, DEATHS).distinct()


def panel_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between every pair of death-panel measures."""
    return correlation_matrix(read_table(spark, folder, DEATHS), DEATH_MEASURES)


# ---------------------------------------------------------------- exports and merges

# Declared column types of the two panel exports, in file order.
DEATHS_EXPORT_COLUMNS = (
    "iso_code string, continent string, location string, date timestamp_ntz, population double, "
    "total_cases double, new_cases double, new_cases_smoothed double, total_deaths double, new_deaths string, "
    "new_deaths_smoothed double, reproduction_rate double, icu_patients double, hosp_patients double, "
    "hosp_patients_per_million double"
)
VACCINATIONS_EXPORT_COLUMNS = (
    "iso_code string, continent string, location string, date timestamp_ntz, new_tests double, total_tests double, "
    "positive_rate double, tests_units string, total_vaccinations double, people_vaccinated double, "
    "people_fully_vaccinated double, new_vaccinations string, stringency_index double, population_density double, "
    "median_age double, gdp_per_capita double"
)
PANEL_KEY = ["location", "date"]


def read_panel_export(spark: SparkSession, path: str, columns_ddl: str) -> DataFrame:
    """Read a headered CSV panel export with its declared column types.

    A malformed field stops the load instead of turning into NULL. An empty
    field is NULL and a quoted empty field stays empty text, so digit-text
    columns keep the difference between a missing and an empty report.
    """
    schema = flat_schema(columns_ddl)
    return (
        spark.read.schema(schema)
        .options(header=True, escape='"', mode="FAILFAST", enforceSchema=False)
        .csv(path)
    )


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per loaded table and column: declared type, rows and missing values."""
    parts = []
    for name, df in tables.items():
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        counts = missing_counts(df)
        mapping = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                "column_name",
                mapping[F.col("column_name")].alias("data_type"),
                "rows",
                "missing",
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def load_panel_export(spark: SparkSession, deaths_path: str, vaccinations_path: str) -> DataFrame:
    """Load both panel exports with their declared types, store them, and report what was loaded."""
    deaths = write_version(read_panel_export(spark, deaths_path, DEATHS_EXPORT_COLUMNS), DEATHS)
    vaccinations = write_version(read_panel_export(spark, vaccinations_path, VACCINATIONS_EXPORT_COLUMNS), VACCINATIONS)
    return load_report({DEATHS: deaths, VACCINATIONS: vaccinations})

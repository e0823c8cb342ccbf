"""Studies across both epidemic panels: days lost in joins, delayed deaths, and a dashboard over lasting views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import nan_to_null
from quarry.operators.correlation import pearson
from quarry.plans.panel import (
    COVERAGE_VIEW,
    DEATH_COUNT_VIEW,
    DEATHS,
    RUNNING_DEATHS_VIEW,
    VACCINATIONS,
    death_counts,
    running_deaths_rows,
    running_vaccination_rows,
)
from quarry.sources.tables import publish_lasting_view, read_table

LONGEST_LAG = 42


def join_gap_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Runs of days that only one of the panels has, for each location as that panel writes it."""
    marked = [
        df.select("location", "date", F.lit(name == DEATHS).alias("in_deaths"))
        for name, df in ((DEATHS, deaths), (VACCINATIONS, vaccinations))
    ]
    days = marked[0].unionByName(marked[1]).groupBy("location", "date")
    days = days.agg(F.max("in_deaths").alias("in_deaths"), F.min("in_deaths").alias("only_deaths"))
    missing_from = F.when(F.col("only_deaths"), VACCINATIONS).when(~F.col("in_deaths"), DEATHS)
    lost = days.select(missing_from.alias("missing_from"), "location", "date").filter("missing_from IS NOT NULL")
    # Within a run, the date less its rank stays the same.
    in_order = Window.partitionBy("missing_from", "location").orderBy("date")
    ranked = lost.withColumn("rank", F.row_number().over(in_order))
    runs = ranked.groupBy("missing_from", "location", F.expr("date - make_dt_interval(rank)").alias("run"))
    found = runs.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days"))
    return found.drop("run")


def panel_join_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches of days that each location loses when the panels are joined, and the panel that lacks them."""
    return join_gap_rows(read_table(spark, folder, DEATHS), read_table(spark, folder, VACCINATIONS))


def death_lag_rows(deaths: DataFrame, longest: int = LONGEST_LAG) -> DataFrame:
    """Correlation of smoothed new cases with the smoothed new deaths 0 to ``longest`` days later, per country.

    Days are cut into blocks of ``longest`` + 1 days. Later days lie in the block of the
    earlier one or the next, so each row meets two blocks instead of every lag.
    """
    figures = ["new_cases_smoothed", "new_deaths_smoothed"]
    days = deaths.filter("continent <> ''").select("location", "date", *figures).distinct()
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    block = F.floor(day / (longest + 1))
    cases = days.select("location", day.alias("day"), F.explode(F.array(block, block + 1)).alias("block"), nan_to_null(figures[0]).alias("cases"))
    later = days.select("location", day.alias("later_day"), block.alias("block"), nan_to_null(figures[1]).alias("deaths"))
    pairs = cases.filter("cases IS NOT NULL").join(later.filter("deaths IS NOT NULL"), ["location", "block"])
    pairs = pairs.withColumn("lag_days", F.col("later_day") - F.col("day")).filter(F.col("lag_days").between(0, longest))
    # A row without figures for each lag keeps the lags that have no pair.
    nothing = F.lit(None).cast("double")
    lags = F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("lag_days")
    grid = days.select("location").distinct().select("location", lags, nothing.alias("cases"), nothing.alias("deaths"))
    every = pairs.select("location", "lag_days", "cases", "deaths").unionByName(grid)
    return every.groupBy("location", "lag_days").agg(F.count("cases").alias("pairs"), pearson("cases", "deaths").alias("r"))


def death_lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each country's deaths follow its cases at every delay up to six weeks."""
    return death_lag_rows(read_table(spark, folder, DEATHS))


def dashboard_rows(reader: SparkSession) -> DataFrame:
    """Per location: the death count, and the running doses and deaths on its last day, read from the published views."""
    coverage, deaths = reader.table(COVERAGE_VIEW), reader.table(RUNNING_DEATHS_VIEW)
    last = coverage.groupBy("location").agg(
        F.max("date").alias("last_date"), F.max_by("rolling_people_vaccinated", "date").alias("rolling_people_vaccinated")
    )
    died = deaths.groupBy("location", F.col("date").alias("last_date")).agg(F.max("rolling_people_died").alias("rolling_people_died"))
    joined = reader.table(DEATH_COUNT_VIEW).join(last, "location", "left").join(died, ["location", "last_date"], "left")
    return joined.select("location", "total_death_count", "last_date", "rolling_people_vaccinated", "rolling_people_died")


def publish_dashboard_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three panel views for all sessions, then read the dashboard from them in a session of its own."""
    deaths, vaccinations = read_table(spark, folder, DEATHS), read_table(spark, folder, VACCINATIONS)
    publish_lasting_view(running_vaccination_rows(deaths, vaccinations), COVERAGE_VIEW)
    publish_lasting_view(death_counts(deaths), DEATH_COUNT_VIEW)
    publish_lasting_view(running_deaths_rows(deaths, vaccinations), RUNNING_DEATHS_VIEW)
    return dashboard_rows(spark.newSession())

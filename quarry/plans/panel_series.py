"""Jobs that repair or read each location's series: misspelt names, missing reports, falling totals, waves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import nan_to_null, percent
from quarry.operators.as_of import latest_known
from quarry.operators.day_series import never_falling, steady_periods
from quarry.operators.spelling import closest_spellings
from quarry.plans.panel import DEATHS, VACCINATIONS
from quarry.sources.tables import read_table

TOTALS = ["total_cases", "total_deaths"]
PERIOD_COST = 0.02
"""What a further period must save, as a share of the whole series' squared differences."""


def misspelt_location_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Names that one panel lacks, with the closest names of that panel and the days that renaming would win back.

    A name is compared with all names of the other panel, also with those that both have.
    """
    days = {name: df.select("location", "date").distinct() for name, df in ((DEATHS, deaths), (VACCINATIONS, vaccinations))}
    names = {name: df.select("location").distinct() for name, df in days.items()}
    found = None
    for own, other in ((DEATHS, VACCINATIONS), (VACCINATIONS, DEATHS)):
        alone = names[own].join(names[other], "location", "left_anti")
        matches = closest_spellings(alone, names[other], "location", "counterpart")
        there = days[other].select(F.col("location").alias("counterpart"), "date", F.lit(1).alias("both"))
        joined = matches.join(days[own], "location").join(there, ["counterpart", "date"], "left")
        regained = joined.groupBy("location", "counterpart", "edits").agg(F.count("both").alias("regained_days"))
        rows = regained.select(F.lit(other).alias("missing_from"), "location", "counterpart", "edits", "regained_days")
        found = rows if found is None else found.unionByName(rows)
    return found


def match_misspelt_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The likely counterpart of each location name that only one panel has, and the days a corrected name wins back."""
    return misspelt_location_rows(read_table(spark, folder, DEATHS), read_table(spark, folder, VACCINATIONS))


def people_vaccinated_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Country days with the latest known number of vaccinated people, its date and its share of the population."""
    days = deaths.filter("continent IS NOT NULL").select("continent", "location", "date", "population")
    people = nan_to_null("people_vaccinated")
    known = latest_known(days, vaccinations, "location", "date", people, "reported_on", "people_vaccinated")
    share = percent("people_vaccinated", nan_to_null("population"))
    return known.withColumn("pct_people_vaccinated", share)


def people_vaccinated_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Share of people vaccinated per country and day, from the latest figure known by then."""
    return people_vaccinated_rows(read_table(spark, folder, DEATHS), read_table(spark, folder, VACCINATIONS))


def repaired_total_rows(deaths: DataFrame) -> DataFrame:
    """Each location's cumulative cases and deaths per day as the closest series that never fall.

    A restated day has several totals, which all pull at the day's value; repeated rows count once.
    """
    points = None
    for i, name in enumerate(TOTALS):
        total = deaths.select("location", "date", F.lit(i).alias("measure"), nan_to_null(name).alias("total")).distinct()
        points = total if points is None else points.unionByName(total)
    days = points.groupBy("location", "date", "measure").agg(F.avg("total").alias("mean"), F.count("total").alias("weight"))
    days = days.groupBy("location", "date").pivot("measure", [0, 1]).agg(F.first("mean").alias("mean"), F.first("weight").alias("weight"))

    def repair(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        columns = {"location": table["location"], "date": table["date"]}
        for i, name in enumerate(TOTALS):
            weights = table[f"{i}_weight"].to_numpy()
            repaired = np.full(len(weights), np.nan)
            given = weights > 0
            repaired[given] = never_falling(table[f"{i}_mean"].to_numpy()[given], weights[given])
            columns[name] = pa.array(repaired, mask=~given)
        return pa.table(columns)

    return days.groupBy("location").applyInArrow(repair, "location string, date timestamp_ntz, total_cases double, total_deaths double")


def repair_falling_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative case and death counts per location and day, with falls after corrections smoothed out."""
    return repaired_total_rows(read_table(spark, folder, DEATHS))


def case_period_rows(deaths: DataFrame) -> DataFrame:
    """Each country's days with smoothed new cases, divided into periods of steady level."""
    days = deaths.filter("continent <> ''").select("location", "date", nan_to_null("new_cases_smoothed").alias("cases"))
    days = days.filter("cases IS NOT NULL").groupBy("location", "date").agg(F.max("cases").alias("cases"))

    def divide(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        cases = table["cases"].to_numpy()
        starts = np.array(steady_periods(cases, PERIOD_COST))
        ends = np.append(starts[1:], len(cases))
        return pa.table(
            {
                "location": table["location"].take(pa.array(starts)),
                "first_date": table["date"].take(pa.array(starts)),
                "last_date": table["date"].take(pa.array(ends - 1)),
                "days": pa.array(ends - starts),
                "mean_cases": pa.array([float(cases[a:b].mean()) for a, b in zip(starts, ends)]),
            }
        )

    return days.groupBy("location").applyInArrow(
        divide, "location string, first_date timestamp_ntz, last_date timestamp_ntz, days long, mean_cases double"
    )


def case_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady case levels per country, which date the start and end of its waves."""
    return case_period_rows(read_table(spark, folder, DEATHS))

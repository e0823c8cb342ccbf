"""Later exports of the epidemic panels: which figures stand now, and which stood when.

``covid_deaths_updates`` and ``covid_vaccinations_updates`` hold the rows of exports
published after the stored panels. Each row has the panel's columns, the day its export
was published (``report_date``) and the number it was given on receipt (``revision_no``).
An export received late has a larger number than newer ones, so the report date decides
first. A location's day comes once in each export, so windows over one stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.panel import DEATHS, PANEL_KEY, VACCINATIONS
from quarry.sources.tables import read_table, write_version

FIGURES = ["new_cases", "new_deaths", "total_cases", "total_deaths"]


def newest_rows(updates: DataFrame) -> DataFrame:
    """The row of the newest export for each location and date."""
    newest_first = Window.partitionBy(*PANEL_KEY).orderBy(F.desc("report_date"), F.desc("revision_no"))
    return updates.withColumn("__rank", F.row_number().over(newest_first)).filter("__rank = 1").drop("__rank")


def merge_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """``stored`` with every exported location and date replaced by its newest exported row.

    The exported row replaces all stored rows of its location and date as a whole, NULL
    figures included, and is added where none is stored. Other stored rows stay, repeats
    included. A NULL location or date matches NULL, so merging again changes nothing.
    """
    newest = newest_rows(updates).select(*[F.col(f.name).cast(f.dataType) for f in stored.schema.fields])
    exported = newest.select(F.col("location").alias("__location"), F.col("date").alias("__date"))
    same = F.col("location").eqNullSafe(F.col("__location")) & F.col("date").eqNullSafe(F.col("__date"))
    return stored.join(exported, same, "left_anti").unionByName(newest)


def merge_panel_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the later exports into both stored panels, store the merged panels, and return their rows together."""
    merged = []
    for panel, name in (("deaths", DEATHS), ("vaccinations", VACCINATIONS)):
        rows = merge_updates(read_table(spark, folder, name), read_table(spark, folder, f"{name}_updates"))
        merged.append(write_version(rows, name).select(F.lit(panel).alias("panel"), "*"))
    return merged[0].unionByName(merged[1], allowMissingColumns=True)


def revision_history_rows(updates: DataFrame) -> DataFrame:
    """Versions of each location and day's case and death figures, with the period in which each stood.

    Exports that repeat the figures of the one before extend its version; figures that
    change and later return make a new one. ``valid_to`` is NULL for the current version.
    """
    received = Window.partitionBy(*PANEL_KEY, "report_date").orderBy(F.desc("revision_no"))
    counted = updates.withColumn("__rank", F.row_number().over(received)).filter("__rank = 1")
    published = Window.partitionBy(*PANEL_KEY).orderBy(F.asc_nulls_last("report_date"))
    figures = F.struct(*FIGURES)
    versions = counted.withColumn("__new", ~figures.eqNullSafe(F.lag(figures).over(published))).filter("__new")
    return versions.select(
        *PANEL_KEY,
        F.col("report_date").alias("valid_from"),
        F.lead("report_date").over(published).alias("valid_to"),
        *FIGURES,
    )


def panel_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the published case and death figures, so that past reports can be reproduced."""
    return revision_history_rows(read_table(spark, folder, f"{DEATHS}_updates"))

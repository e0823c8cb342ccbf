"""Alerts for countries that stop reporting vaccinations, raised while the reports stream in.

The stream's watermark is the latest date seen over all countries, less one day so that
further rows of the latest date still count. Each country's state is its last report date
and a timer on the watermark: first for raising the silence, then for forgetting the
country. So the state holds only countries that reported lately.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from quarry.sources.literals import flat_schema
from quarry.streaming.sinks import KeyedUpdates, checkpoint_path, file_stream, latest_per_key, run_available

SILENT_AFTER_DAYS = 3
FORGOTTEN_AFTER_DAYS = 7
DAY_MS = 24 * 60 * 60 * 1000


def _follow(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One country's silences, from its new rows or because time has passed; days count from 1970."""
    last, raised = state.get if state.exists else (None, False)
    days: set[int] = set()
    for rows in batches:
        days.update(rows.loc[rows["reports"].astype(bool), "day"].astype(int).tolist())
    silences = []
    for day in sorted(days):
        if last is not None and day <= last:
            continue
        if last is not None and day - last > SILENT_AFTER_DAYS:
            silences.append((key[0], last, day if day - last <= FORGOTTEN_AFTER_DAYS else None))
        last, raised = day, False

    if last is not None:
        # The watermark lies a day behind the latest date, so "more than n days later" is n days or more here.
        passed = state.getCurrentWatermarkMs() // DAY_MS - last
        if passed >= SILENT_AFTER_DAYS and not raised:
            silences.append((key[0], last, None))
            raised = True
        if passed >= FORGOTTEN_AFTER_DAYS:
            state.remove()
        else:
            state.update((last, raised))
            state.setTimeoutTimestamp((last + (FORGOTTEN_AFTER_DAYS if raised else SILENT_AFTER_DAYS)) * DAY_MS - 1)
    if silences:
        codes, starts, ends = zip(*silences)
        yield pd.DataFrame({"iso_code": codes, "last_day": pd.array(starts, "Int32"), "resumed_day": pd.array(ends, "Int32")})


def silent_reporters_stream(
    spark: SparkSession, vaccinations_folder: str, state: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Countries that went more than three days without a vaccination report: iso_code, last_report, resumed_on.

    Processes the files that arrived since the last call, which must come in date order
    (rows of one date may be spread over calls), and returns all silences so far. A
    silence appears once the stream's dates show it. ``resumed_on`` follows if the country
    reports again within seven days; later it is forgotten, and a new report starts afresh.
    A report is a row whose ``new_vaccinations`` is neither NULL nor blank. Repeated rows,
    and a batch that runs again after a stop, change nothing.
    """
    rows = file_stream(spark, vaccinations_folder, schema, files_per_batch)
    day = F.unix_date(F.to_date("date"))
    reports = F.coalesce(F.trim("new_vaccinations") != "", F.lit(False))
    # Rows without a report stay in: their dates move the watermark too.
    marked = rows.select("iso_code", day.alias("day"), reports.alias("reports"), F.timestamp_seconds(day * 86400).alias("at"))
    silences = marked.withWatermark("at", "1 day").groupBy("iso_code").applyInPandasWithState(
        _follow, "iso_code string, last_day int, resumed_day int", "last int, raised boolean", "update", GroupStateTimeout.EventTimeTimeout
    )
    output = f"{state}/silences"
    writer = silences.writeStream.outputMode("update").foreachBatch(KeyedUpdates(output))
    run_available(writer.option("checkpointLocation", checkpoint_path(state, "silences")))
    found = latest_per_key(spark, output, ["iso_code", "last_day"], flat_schema("iso_code string, last_day int, resumed_day int"))
    return found.select(
        "iso_code",
        F.date_from_unix_date("last_day").cast("timestamp_ntz").alias("last_report"),
        F.date_from_unix_date("resumed_day").cast("timestamp_ntz").alias("resumed_on"),
    )

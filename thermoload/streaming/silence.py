"""Alarms for cities that stop reporting, raised while readings stream in.

Each city has a small state: when it was last seen.  A timer raises the alarm once the stream has moved
far enough past that moment, without waiting for the city's next row; when the city resumes, that is noted too.
Time is the landing time of the rows, so a replay of old rows gives the same alarms as the live stream did.

State and timers live in the stream's checkpoint.  Events are written under their batch id, so a batch
that is retried after a failure replaces its own output, and a restart repeats no alarm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from thermoload.functions.keys import name_key
from thermoload.operators.catalog import location_has_files

SILENCE_DAYS = 45

DAY_MICROS = 86_400_000_000

#: Spark drops rows that are not later than the watermark.  It stays this far behind, so rows of the latest moment are kept.
MARGIN_MS = 1000

EVENTS = "country string, city string, last_seen long, resumed_at long"


def _instant(moment: str) -> Column:
    """A time without zone as a moment in UTC, so that no clock change shortens or lengthens a silence."""
    parts = [part(moment) for part in (F.year, F.month, F.day, F.hour, F.minute)]
    return F.make_timestamp(*parts, F.extract(F.lit("SECOND"), F.col(moment)), F.lit("UTC"))


def _plain_time(micros: Column) -> Column:
    """Microseconds since 1970 as a time without zone."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def _first_and_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each city's first and last row of a day.  Silences last longer than a day, so these are enough."""
    for batch in batches:
        day = pc.floor(pc.divide(batch["seen"].cast(pa.float64(), safe=False), float(DAY_MICROS)))
        rows = pa.Table.from_batches([batch]).append_column("day", day)
        days = rows.group_by(["country", "city", "day"]).aggregate([("seen", "min"), ("seen", "max")])
        yield from days.select(["country", "city", "seen_min", "seen_max"]).rename_columns(["country", "city", "first", "last"]).to_batches()


def _watch(silence: int):
    def run(city: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        if state.hasTimedOut:
            state.update((last,))  # kept without a timer until the city resumes
            yield pd.DataFrame({"country": [city[0]], "city": [city[1]], "last_seen": [last], "resumed_at": pd.array([None], "Int64")})
            return
        silences = []
        for seen in np.unique(np.concatenate([b[["first", "last"]].to_numpy().ravel() for b in batches])).tolist():
            if last is not None and seen - last > silence:
                silences.append((*city, last, seen))
            last = seen if last is None else max(last, seen)
        state.update((last,))
        state.setTimeoutTimestamp((last + silence) // 1000 - MARGIN_MS)
        if silences:
            yield pd.DataFrame(silences, columns=["country", "city", "last_seen", "resumed_at"])

    return run


def silence_events(stream: DataFrame, days: int = SILENCE_DAYS) -> DataFrame:
    """Alarms (``resumed_at`` null) and ends of silences, from a stream of readings in order of ``ingested_at``.

    Every row is a sign of life, whatever its date or value; rows without a landing time are passed over.  A silence that begins and
    ends within one batch gives its end only.  Times are microseconds since 1970.
    """
    seen = stream.where("ingested_at IS NOT NULL").select(
        name_key("country").alias("country"), name_key("city").alias("city"), _instant("ingested_at").alias("at")
    )
    seen = seen.select("country", "city", F.unix_micros("at").alias("seen"))
    days_seen = seen.mapInArrow(_first_and_last, "country string, city string, first long, last long")
    timed = days_seen.withColumn("at", F.timestamp_micros("last")).withWatermark("at", f"{MARGIN_MS} milliseconds")
    watch = _watch(days * DAY_MICROS)
    return timed.groupBy("country", "city").applyInPandasWithState(watch, EVENTS, "last long", "append", GroupStateTimeout.EventTimeTimeout)


def _write_events(target: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return run


def silences(spark: SparkSession, target: str, days: int = SILENCE_DAYS) -> DataFrame:
    """One row per silence so far: country, city, last_seen, alarm_at, and resumed_at (null while it lasts)."""
    if not location_has_files(spark, target):
        events = spark.createDataFrame([], EVENTS)
    else:
        events = spark.read.schema(EVENTS).parquet(target)
    found = events.groupBy("country", "city", "last_seen").agg(F.max("resumed_at").alias("resumed_at"))
    return found.select(
        "country",
        "city",
        _plain_time(F.col("last_seen")).alias("last_seen"),
        _plain_time(F.col("last_seen") + F.lit(days * DAY_MICROS)).alias("alarm_at"),
        _plain_time(F.col("resumed_at")).alias("resumed_at"),
    )


def run_silent_city_alarm(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    days: int = SILENCE_DAYS,
) -> DataFrame:
    """Stream readings from ``source``, raise alarms for silent cities, and return all silences so far."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    q = (
        silence_events(stream, days)
        .writeStream.outputMode("append")
        .foreachBatch(_write_events(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return silences(spark, target, days)


# The final table stated in DuckDB SQL over the whole readings table.
SILENT_CITY_ALARM_SQL = """
WITH seen AS (SELECT DISTINCT lower(nfc_normalize(trim(country))) AS country, lower(nfc_normalize(trim(city))) AS city,
                     ingested_at AS last_seen FROM readings),
next_seen AS (SELECT *, last_seen + INTERVAL 45 DAY AS alarm_at,
                     lead(last_seen) OVER (PARTITION BY country, city ORDER BY last_seen) AS resumed_at FROM seen)
SELECT country, city, last_seen, alarm_at, resumed_at FROM next_seen
WHERE coalesce(resumed_at, (SELECT max(ingested_at) FROM readings)) > alarm_at
"""

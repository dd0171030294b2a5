"""Two-time history: what a city-day's value was, as known at a given moment.

A reading has two times: the day it measures and the moment it landed.  Late
and corrected deliveries change what is known about a day, so a figure
published last spring can differ from the same figure today.

``values_known_at`` gives the values at one or several moments, which may
depend on the day itself ("by the end of the next month"), from one shuffle.
``value_versions`` gives every value a day ever had and when it was current.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.operators.daily import is_missing, keyed

DAY = ("country", "city", "reading_date")


def _value(row: str) -> Column:
    """The temperature of a kept row, null when missing or the sentinel."""
    value = F.col(f"{row}.avg_temperature")
    return F.when(~is_missing(value), value)


def values_known_at(readings: DataFrame, moments: Mapping[str, Column | None]) -> DataFrame:
    """One row per keyed city and real date, with one value column for each of ``moments``.

    A moment is a timestamp expression over the keyed readings (``reading_date`` included): its column
    holds the value of the row landed last before it.  None stands for now, when all rows have landed.
    The value is null when no row had landed yet, or when the last one was missing or the sentinel.
    """
    row = F.struct("ingested_at", "file_id", "line_no", "avg_temperature")
    kept = [
        F.max(row if moment is None else F.when(F.col("ingested_at") < moment, row)).alias(name)
        for name, moment in moments.items()
    ]
    return keyed(readings).groupBy(*DAY).agg(*kept).select(*DAY, *[_value(name).alias(name) for name in moments])


def value_versions(readings: DataFrame) -> DataFrame:
    """Every value of each keyed city and real date, with the period in which it was current.

    Columns: country, city, reading_date, version (from 1), avg_temperature (null when missing or the
    sentinel), valid_from, valid_to (null for the current version), file_id of the row that began it.
    Deliveries that repeat the current value begin no version; a value that returns later does.

    Rows landed at the same moment are reduced to the deciding one where they are read, so copies of a
    row never meet in one task; the windows see one row per day and landing moment.
    """
    landed = keyed(readings).groupBy(*DAY, "ingested_at").agg(F.max(F.struct("file_id", "line_no", "avg_temperature")).alias("row"))
    by_landing = Window.partitionBy(*DAY).orderBy("ingested_at")
    values = landed.select(*DAY, "ingested_at", F.col("row.file_id").alias("file_id"), _value("row").alias("avg_temperature"))
    changed = F.lag(F.lit(True)).over(by_landing).isNull() | ~F.col("avg_temperature").eqNullSafe(
        F.lag("avg_temperature").over(by_landing)
    )
    begun = values.withColumn("begins", changed).where("begins")
    return begun.select(
        *DAY,
        F.row_number().over(by_landing).alias("version"),
        "avg_temperature",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(by_landing).alias("valid_to"),
        "file_id",
    )

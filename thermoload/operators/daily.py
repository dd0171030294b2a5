"""Current daily values: one reading per city and calendar day.

Feeds deliver the same city-day more than once (exact copies, correction
files, late files), and spell cities in several ways.  The current value of
a city-day is the row landed last: the latest ``ingested_at``, ties going to
the larger ``file_id`` and then the larger ``line_no``.  Rows whose year,
month and day are not a real date from 2010 to 2021 are dropped first.

A city is identified by its keyed country and city (see ``name_key``); jobs
report those keyed forms.  A day is *valid* when its current value is neither
null nor the -99 sentinel.

The resolution is one grouped aggregation on (country, city, date) taking
the maximum of a struct that leads with the ordering columns.  Spark runs it
as a partial aggregation before the shuffle and a final one after it, so
repeated deliveries collapse where they are read and a hot group of copies
never lands whole in one task.  A city-day group holds the copies of a single
day, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.functions.dates import reading_date
from thermoload.functions.keys import name_key

SENTINEL = -99.0
CITY = ("country", "city")


def is_missing(value) -> F.Column:
    """A temperature that is not a reading: null or the -99 sentinel."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNull() | (v == F.lit(SENTINEL))


def keyed(readings: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Readings with keyed country and city and their reading date; rows without a real date dropped."""
    cols = [
        name_key("country").alias("country"),
        name_key("city").alias("city"),
        reading_date("year", "month", "day").alias("reading_date"),
        "avg_temperature",
        "ingested_at",
        "file_id",
        "line_no",
        *extra,
    ]
    return readings.select(*cols).where(F.col("reading_date").isNotNull())


def daily_values(readings: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per keyed city and real date: the current reading and how many rows competed.

    Columns: country, city, reading_date, avg_temperature (null when missing or
    the sentinel), valid, ingested_at, file_id, line_no of the kept row, n_rows,
    and any ``extra`` columns of the kept row.
    """
    k = keyed(readings, extra)
    latest = F.max(F.struct("ingested_at", "file_id", "line_no", "avg_temperature", *extra)).alias("kept")
    g = k.groupBy("country", "city", "reading_date").agg(latest, F.count(F.lit(1)).alias("n_rows"))
    value = F.col("kept.avg_temperature")
    return g.select(
        "country",
        "city",
        "reading_date",
        F.when(is_missing(value), None).otherwise(value).alias("avg_temperature"),
        (~is_missing(value)).alias("valid"),
        F.col("kept.ingested_at").alias("ingested_at"),
        F.col("kept.file_id").alias("file_id"),
        F.col("kept.line_no").alias("line_no"),
        "n_rows",
        *[F.col(f"kept.{c}").alias(c) for c in extra],
    )


def valid_days(readings: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The valid current daily values with calendar year and month added."""
    d = daily_values(readings, extra).where("valid")
    return d.select(
        "country",
        "city",
        "reading_date",
        F.year("reading_date").alias("year"),
        F.month("reading_date").alias("month"),
        "avg_temperature",
        *extra,
    )


# The same rule as DuckDB SQL, for checking the jobs.  It defines the views
# `daily` (every kept city-day) and `valid` (valid days with year and month).
DAILY_VALUES_SQL = """
WITH keyed AS (
  SELECT lower(nfc_normalize(trim(country))) AS country,
         lower(nfc_normalize(trim(city))) AS city,
         CASE WHEN year BETWEEN 2010 AND 2021
              THEN CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE)
         END AS reading_date,
         avg_temperature, ingested_at, file_id, line_no, region, state
  FROM readings
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY country, city, reading_date
                            ORDER BY ingested_at DESC, file_id DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY country, city, reading_date) AS n_rows
  FROM keyed WHERE reading_date IS NOT NULL
),
daily AS (
  SELECT country, city, reading_date,
         CASE WHEN avg_temperature IS NULL OR avg_temperature = -99 THEN NULL ELSE avg_temperature END
           AS avg_temperature,
         NOT (avg_temperature IS NULL OR avg_temperature = -99) AS valid,
         ingested_at, file_id, line_no, n_rows, region, state
  FROM ranked WHERE rn = 1
),
valid AS (
  SELECT country, city, reading_date, CAST(year(reading_date) AS INT) AS year,
         CAST(month(reading_date) AS INT) AS month, avg_temperature, region, state
  FROM daily WHERE valid
)
"""

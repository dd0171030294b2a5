"""Feed files applied to a target in arrival order, resumable after a stop.

``incremental_file_load`` appends each file's rows once; ``upsert_readings_by_file``
merges each file into a table with one current reading per city and day.
Both run chunk by chunk through ``operators.increments`` and keep their state
in a work folder, so a stopped run is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.operators import increments
from thermoload.operators.daily import DAILY_VALUES_SQL, is_missing, keyed
from thermoload.plans.quality import READING_COLUMNS
from thermoload.session import fresh_dir
from thermoload.sources.feeds import feed_files, readings
from thermoload.streaming.daily import resolve_latest


def append_rows(rows: DataFrame) -> DataFrame:
    """A chunk's rows as they are appended; lines delivered twice have landed once."""
    return rows.select(*READING_COLUMNS)


def load_files_incrementally(
    spark: SparkSession, rows: DataFrame, files: DataFrame, work: str, chunk_size: int | None = None, stop_after=None
) -> int:
    return increments.run_in_file_order(spark, rows, files, work, append_rows, chunk_size, stop_after, unique=["line_no"])


def loaded_table(spark: SparkSession, work: str) -> DataFrame:
    """The appended target: one row per distinct (file_id, line_no), readings' columns."""
    return increments.stored(spark, work).select(*READING_COLUMNS)


def incremental_file_load(spark: SparkSession, folder: str, chunk_size: int | None = None) -> DataFrame:
    """Append readings file by file in arrival order; the first run stops after one chunk, the next resumes."""
    work = fresh_dir(spark, "incremental-load")
    rows, files = readings(spark, folder), feed_files(spark, folder)
    load_files_incrementally(spark, rows, files, work, chunk_size, stop_after=1)
    load_files_incrementally(spark, rows, files, work, chunk_size)
    return loaded_table(spark, work)


INCREMENTAL_FILE_LOAD_SQL = """
SELECT DISTINCT ON (file_id, line_no) * FROM readings
"""


def merge_chunk(rows: DataFrame) -> DataFrame:
    """A chunk's rows resolved to one latest row per city and day."""
    return resolve_latest(keyed(rows))


def merged_table(spark: SparkSession, work: str) -> DataFrame:
    """The merged target: one current reading per city and day over every applied chunk."""
    r = resolve_latest(increments.stored(spark, work))
    return r.select(
        "country",
        "city",
        "reading_date",
        F.when(is_missing("avg_temperature"), None).otherwise(F.col("avg_temperature")).alias("avg_temperature"),
        "file_id",
        "ingested_at",
    )


def upsert_readings_by_file(spark: SparkSession, folder: str, chunk_size: int | None = None) -> DataFrame:
    """Merge readings file by file in arrival order into the city-day table; stop once, then resume."""
    work = fresh_dir(spark, "upsert-by-file")
    rows, files = readings(spark, folder), feed_files(spark, folder)
    increments.run_in_file_order(spark, rows, files, work, merge_chunk, chunk_size, stop_after=1)
    increments.run_in_file_order(spark, rows, files, work, merge_chunk, chunk_size)
    return merged_table(spark, work)


UPSERT_READINGS_BY_FILE_SQL = DAILY_VALUES_SQL + """
SELECT country, city, reading_date, avg_temperature, file_id, ingested_at FROM daily
"""

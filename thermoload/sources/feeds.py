"""The landed feed tables, read from a folder of Parquet files.

A folder holds one Parquet dataset per table (``readings.parquet``,
``cities.parquet``...).  Reads are lazy, so the scans only fetch the columns
and row groups a job asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("countries", "cities", "readings", "raw_lines", "feed_files", "load_requests")


def feed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Standard-layout feed lines, one row per landed data line."""
    return feed_table(spark, folder, "readings")


def cities(spark: SparkSession, folder: str) -> DataFrame:
    """Registered cities with their coordinates, elevation and aliases."""
    return feed_table(spark, folder, "cities")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of partner feed files in other layouts."""
    return feed_table(spark, folder, "raw_lines")


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered feed file."""
    return feed_table(spark, folder, "feed_files")


def load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted CSV-to-table load jobs with their six parameters."""
    return feed_table(spark, folder, "load_requests")


def countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries with their region and reporting unit."""
    return feed_table(spark, folder, "countries")

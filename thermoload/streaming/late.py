"""Streaming daily country means with a late-row cutoff.

Rows whose reading date lies more than ``max_delay_days`` before the date
they were ingested are late: they go to a side table and take no part in the
means.  Accepted rows are resolved to one current value per city and day
(the usual latest-wins rule) and averaged per country and day.

Each micro batch writes its late rows and its resolved accepted rows under
the batch id (idempotent on retry); the streaming checkpoint remembers which
files were read.  The result is computed from those outputs, so it does not
depend on how the stream was batched or restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoload.functions.dates import real_date
from thermoload.operators.daily import is_missing, keyed
from thermoload.streaming.daily import resolve_latest

MAX_DELAY_DAYS = 60


def is_late(max_delay_days: int = MAX_DELAY_DAYS) -> F.Column:
    d = real_date("year", "month", "day")
    return d.isNotNull() & (F.datediff(F.to_date("ingested_at"), d) > max_delay_days)


def cutoff_batch(target: str, max_delay_days: int = MAX_DELAY_DAYS):
    def run(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_late", is_late(max_delay_days))
        flagged.where("_late").drop("_late").write.mode("overwrite").parquet(f"{target}/late/batch_id={batch_id}")
        accepted = keyed(flagged.where(~F.col("_late")).drop("_late"))
        resolve_latest(accepted).write.mode("overwrite").parquet(f"{target}/accepted/batch_id={batch_id}")

    return run


def country_daily_means(spark: SparkSession, target: str) -> DataFrame:
    """Country and day: n_cities with a valid current value and their mean."""
    acc = resolve_latest(spark.read.parquet(f"{target}/accepted").drop("batch_id"))
    valid = acc.where(~is_missing("avg_temperature"))
    return valid.groupBy("country", "reading_date").agg(
        F.count(F.lit(1)).alias("n_cities"), F.avg("avg_temperature").alias("mean_temp")
    )


def late_rows(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/late").drop("batch_id")


def run_late_cutoff(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    max_delay_days: int = MAX_DELAY_DAYS,
) -> DataFrame:
    """Process everything that has arrived in ``source`` and return the country daily means."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    q = (
        stream.writeStream.foreachBatch(cutoff_batch(target, max_delay_days))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return country_daily_means(spark, target)


# The same result as DuckDB SQL over the whole readings table.
STREAMING_LATE_CUTOFF_SQL = """
WITH acc AS (
  SELECT * FROM readings
  WHERE NOT (try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') IS NOT NULL
             AND CAST(ingested_at AS DATE) - CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) > 60)
),
keyed AS (
  SELECT lower(nfc_normalize(trim(country))) AS country, lower(nfc_normalize(trim(city))) AS city,
         CASE WHEN year BETWEEN 2010 AND 2021
              THEN CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) END AS reading_date,
         avg_temperature, ingested_at, file_id, line_no
  FROM acc),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, city, reading_date
                               ORDER BY ingested_at DESC, file_id DESC, line_no DESC) AS rn
  FROM keyed WHERE reading_date IS NOT NULL)
SELECT country, reading_date, count(*) AS n_cities, avg(avg_temperature) AS mean_temp
FROM ranked WHERE rn = 1 AND avg_temperature IS NOT NULL AND avg_temperature <> -99
GROUP BY country, reading_date
"""

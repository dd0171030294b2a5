"""Streaming monitors: file arrivals per provider and hour, and monthly country means by event time.

File arrivals are a stateful streaming aggregation: Spark keeps the running
aggregates in its state store, checkpointed with the stream, and each micro
batch emits the rows it changed.  Monthly means are kept as counts and sums of
each micro batch, since Spark's own watermark drops late rows without a trace:
here they go to a side table.  All rows are written under the batch id, so a
batch retried after a failure overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoload.functions.dates import reading_date
from thermoload.functions.keys import name_key
from thermoload.operators.catalog import location_has_files
from thermoload.operators.daily import is_missing


def _write_batches(target: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return run


def arrival_counts(files: DataFrame) -> DataFrame:
    """Running counts per source and hour of arrival (a streaming or batch DataFrame)."""
    hour = F.date_trunc("hour", F.col("received_at")).cast("timestamp_ntz")
    return files.groupBy("source", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count("replaces_file_id").alias("n_corrections"),
        F.coalesce(F.sum("declared_rows"), F.lit(0)).cast("bigint").alias("declared_rows"),
    )


def latest_updates(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The last emitted row of every key across the written update batches."""
    u = spark.read.parquet(target)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return u.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def run_file_arrival_monitor(
    spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Stream feed-file records from ``source``; return files and declared rows per source and hour."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    q = (
        arrival_counts(stream)
        .writeStream.outputMode("update")
        .foreachBatch(_write_batches(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return latest_updates(spark, target, ["source", "hour"]).select(
        "source", "hour", "n_files", "n_corrections", "declared_rows"
    )


STREAMING_FILE_ARRIVAL_MONITOR_SQL = """
SELECT source, date_trunc('hour', received_at) AS hour, count(*) AS n_files,
       count(replaces_file_id) AS n_corrections, CAST(coalesce(sum(declared_rows), 0) AS BIGINT) AS declared_rows
FROM feed_files GROUP BY 1, 2
"""


#: How long a month stays open once later ones arrive.  A reading that comes after its month has
#: closed doesn't change the month's mean any more; it goes to the side table.
ALLOWED_DELAY = "760 days"


def _by_month(rows: DataFrame) -> DataFrame:
    """The rows with a real date, with their month's first day as ``month_start``."""
    month_start = F.trunc(reading_date("year", "month", "day"), "month")
    return rows.withColumn("month_start", month_start).where("month_start IS NOT NULL")


def _monthly_sums(readings_df: DataFrame) -> DataFrame:
    """Count and sum of the readings with a value per country and month.

    They are added up by the fields as delivered first, so names and dates are worked out per group and not per reading.
    """
    as_sent = readings_df.where(~is_missing("avg_temperature")).groupBy("country", "year", "month", "day")
    days = _by_month(as_sent.agg(F.count(F.lit(1)).alias("n_values"), F.sum("avg_temperature").alias("total")))
    return days.groupBy(name_key("country").alias("country"), "month_start").agg(
        F.sum("n_values").alias("n_values"), F.sum("total").alias("total")
    )


def _means(sums: DataFrame) -> DataFrame:
    n = F.sum("n_values")
    return sums.groupBy("country", "month_start").agg(n.alias("n_values"), (F.sum("total") / n).alias("mean_temp"))


def monthly_country_means(readings_df: DataFrame) -> DataFrame:
    """Monthly mean of valid readings per country, keyed by the month's first day."""
    return _means(_monthly_sums(readings_df))


def _is_closed(sums: DataFrame, delay: str) -> F.Column:
    """Whether ``month_start`` lies at least ``delay`` before the latest month in ``sums``."""
    latest = sums.agg(F.max("month_start")).first()[0]
    return F.lit(False) if latest is None else F.col("month_start") <= F.lit(latest) - F.expr(f"INTERVAL {delay}")


def month_batch(target: str, delay: str = ALLOWED_DELAY):
    """Readings of months that earlier batches closed go to the side table, the others into the sums."""

    def run(batch: DataFrame, batch_id: int) -> None:
        late = F.lit(False)
        if batch_id:
            late = _is_closed(batch.sparkSession.read.parquet(f"{target}/sums").where(F.col("batch_id") < batch_id), delay)
        delayed = _by_month(batch.where(~is_missing("avg_temperature"))).where(late).drop("month_start")
        delayed.write.mode("overwrite").parquet(f"{target}/late/batch_id={batch_id}")
        _monthly_sums(batch).where(~late).write.mode("overwrite").parquet(f"{target}/sums/batch_id={batch_id}")

    return run


def country_months(spark: SparkSession, target: str, closed: bool = True, delay: str = ALLOWED_DELAY) -> DataFrame:
    """country, month, n_values and mean_temp of the months that are closed, or of those still open."""
    sums = spark.read.parquet(f"{target}/sums")
    is_closed = _is_closed(sums, delay)
    months = _means(sums.where(is_closed if closed else ~is_closed))
    return months.select("country", F.to_date("month_start").alias("month"), "n_values", "mean_temp")


def readings_after_close(spark: SparkSession, target: str) -> DataFrame:
    """The valid readings that arrived after their month had closed."""
    return spark.read.parquet(f"{target}/late").drop("batch_id")


def run_event_time_windows(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    watermark: str = ALLOWED_DELAY,
) -> DataFrame:
    """Stream readings from ``source`` and return the monthly country means of closed months."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    q = (
        stream.writeStream.foreachBatch(month_batch(target, watermark))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not location_has_files(spark, f"{target}/sums"):
        return spark.createDataFrame([], "country string, month date, n_values bigint, mean_temp double")
    return country_months(spark, target, delay=watermark)

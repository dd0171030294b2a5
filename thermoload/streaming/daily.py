"""Streaming maintenance of current daily values as landed rows arrive.

Landed readings arrive as Parquet files in a folder, in any order and any
batching.  A Structured Streaming query over that folder hands each micro
batch to ``foreachBatch``, which resolves the batch to one row per city and
day (latest ``ingested_at``, then larger file_id and line_no) and writes it
under the batch's own id.  Re-running a batch after a failure overwrites the
same folder, and the streaming checkpoint records which files each batch
read, so a stop and restart neither loses nor repeats rows.

The target table is the union of the batch outputs resolved once more by the
same ordering: ``current_values`` reads it.  Because "latest wins" is
associative and commutative, the result is the same however the stream was
batched or interrupted.  Every few batches the outputs so far are folded
into a versioned snapshot, so a read resolves one snapshot plus the few
batches after it; older folders are kept, not deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoload.operators.catalog import location_has_files
from thermoload.operators.daily import DAILY_VALUES_SQL, is_missing, keyed

ORDER = ("ingested_at", "file_id", "line_no")


def resolve_latest(df: DataFrame) -> DataFrame:
    """One row per (country, city, reading_date): the latest by (ingested_at, file_id, line_no)."""
    g = df.groupBy("country", "city", "reading_date").agg(
        F.max(F.struct(*ORDER, "avg_temperature")).alias("k")
    )
    return g.select(
        "country",
        "city",
        "reading_date",
        F.col("k.avg_temperature").alias("avg_temperature"),
        F.col("k.ingested_at").alias("ingested_at"),
        F.col("k.file_id").alias("file_id"),
        F.col("k.line_no").alias("line_no"),
    )


def batch_path(target: str, batch_id: int) -> str:
    return f"{target}/batches/batch_id={batch_id}"


def _ids(spark: SparkSession, path: str, column: str) -> list[int]:
    if not location_has_files(spark, path):
        return []
    return sorted(r[0] for r in spark.read.parquet(path).select(column).distinct().collect())


def _stored(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame:
    """The latest snapshot (if any) and the batch outputs written after it, up to ``upto``."""
    snaps = [i for i in _ids(spark, f"{target}/snapshots", "upto") if upto is None or i <= upto]
    parts = []
    start = -1
    if snaps:
        start = snaps[-1]
        parts.append(spark.read.parquet(f"{target}/snapshots/upto={start}"))
    batches = [i for i in _ids(spark, f"{target}/batches", "batch_id") if i > start and (upto is None or i <= upto)]
    if batches:
        parts.append(spark.read.parquet(*[batch_path(target, i) for i in batches]))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_batch(target: str, snapshot_every: int = 16):
    """The foreachBatch function: resolve a micro batch and write it under its id.

    Every ``snapshot_every`` batches the latest snapshot and the batches since
    are folded into a new snapshot, so reading the table never has to resolve
    more than ``snapshot_every`` batch outputs on top of one snapshot.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        resolved = resolve_latest(keyed(batch))
        resolved.write.mode("overwrite").parquet(batch_path(target, batch_id))
        if (batch_id + 1) % snapshot_every == 0:
            upto = _stored(spark, target, batch_id)
            resolve_latest(upto).write.mode("overwrite").parquet(f"{target}/snapshots/upto={batch_id}")

    return run


def current_values(spark: SparkSession, target: str) -> DataFrame:
    """The target table: one current reading per city and date over every batch written so far.

    Columns: country, city, reading_date, avg_temperature (null for a missing
    value or the sentinel), file_id and ingested_at of the kept row.
    """
    r = resolve_latest(_stored(spark, target))
    return r.select(
        "country",
        "city",
        "reading_date",
        F.when(is_missing("avg_temperature"), None).otherwise(F.col("avg_temperature")).alias("avg_temperature"),
        "file_id",
        "ingested_at",
    )


def start_city_daily_upsert(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    snapshot_every: int = 16,
):
    """Start the stream from ``source`` into ``target``; it processes what is there, then stops."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return (
        stream.writeStream.foreachBatch(upsert_batch(target, snapshot_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_city_daily_upsert(
    spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Run the stream over everything that has arrived and return the target table."""
    q = start_city_daily_upsert(spark, source, schema, target, checkpoint, files_per_batch)
    q.awaitTermination()
    return current_values(spark, target)


# The final table stated in DuckDB SQL over the whole readings table.
STREAMING_CITY_DAILY_UPSERT_SQL = DAILY_VALUES_SQL + """
SELECT country, city, reading_date, avg_temperature, file_id, ingested_at FROM daily
"""

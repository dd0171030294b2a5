"""Loading feed files in arrival order, exactly once each, across stops and restarts.

Files are taken in order of ``received_at`` (ties: file_id); files missing
from the registry come last.  They are grouped into chunks of consecutive
files -- exactly ``chunk_size`` files by exact rank, or by default about
``target_chunks`` chunks cut at quantiles of the arrival time -- and each
chunk is one Spark job.  The chunk is the unit of resumption.

State lives in the work folder, so any run can pick up where another
stopped:

* ``landing/run=R/chunk=N``: the rows of the files assigned to chunk N, written in
  one pass partitioned by chunk;
* ``index/run=R``: which file belongs to which chunk, written *after* its rows
  have landed -- after a crash in between, the next run lands the same files again in
  its own folder, and what no index names is never read;
* ``out/chunk=N``: the chunk's result, overwritten if the chunk runs again;
* ``done/chunk=N``: written after the result, marking the chunk as applied.

A file thus belongs to one chunk of one run.  Where columns are named that identify a
row (``unique``), its copies are dropped as the files land, and the stored rows need no further check.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.operators.catalog import location_has_files
from thermoload.operators.transforms import number_sorted
from thermoload.session import shared_root


def file_chunks(rows: DataFrame, files: DataFrame, first_chunk: int, target_chunks: int) -> DataFrame:
    """file_id and chunk for the files that have rows, chunks following arrival order.

    Chunk boundaries are approximate quantiles of the arrival time, so chunks
    are contiguous in (received_at, file_id) order and of similar size; files
    arriving at the same instant share a chunk.  Files missing from the
    registry form the last chunk.  Only ``target_chunks - 1`` boundary values
    reach the driver.
    """
    ids = rows.select("file_id").distinct()
    j = ids.join(files.select("file_id", "received_at"), "file_id", "left")
    j = j.withColumn("_t", F.unix_micros(F.col("received_at").cast("timestamp")).cast("double"))
    known = j.where(F.col("_t").isNotNull())
    probs = [i / target_chunks for i in range(1, target_chunks)]
    cuts = sorted(set(known.approxQuantile("_t", probs, 0.001))) if probs else []
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(F.col("_t") > F.lit(c), 1).otherwise(0)
    chunk = F.when(F.col("_t").isNull(), F.lit(len(cuts) + 1)).otherwise(bucket) + F.lit(first_chunk)
    return j.select("file_id", chunk.cast("int").alias("chunk"))


def file_order(rows: DataFrame, files: DataFrame) -> DataFrame:
    """file_id and its exact 1-based arrival rank, over the files that have rows."""
    ids = rows.select("file_id").distinct()
    j = ids.join(files.select("file_id", "received_at"), "file_id", "left")
    ordered = j.orderBy(F.col("received_at").isNull().asc(), F.col("received_at").asc(), F.col("file_id").asc())
    return number_sorted(ordered, "rank").select("file_id", "rank")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if location_has_files(spark, path) else None


def land_new_files(
    spark: SparkSession,
    rows: DataFrame,
    files: DataFrame,
    work: str,
    chunk_size: int | None,
    target_chunks: int = 8,
    unique: Sequence[str] = (),
) -> None:
    """Assign files not yet indexed to new chunks after the existing ones and land their rows.

    Of rows of a file that agree in the ``unique`` columns, one is landed.
    """
    shared_root(spark)
    index = _read_or_none(spark, f"{work}/index")
    pending = rows
    first_chunk = 0
    if index is not None:
        pending = rows.join(index.select("file_id"), "file_id", "left_anti")
        top = index.agg(F.max("chunk")).first()[0]
        first_chunk = 0 if top is None else top + 1
    if chunk_size is None:
        chunks = file_chunks(pending, files, first_chunk, target_chunks)
    else:
        order = file_order(pending, files)
        chunks = order.select(
            "file_id", (F.floor((F.col("rank") - 1) / chunk_size) + first_chunk).cast("int").alias("chunk")
        )
    chunks = chunks.checkpoint()
    if chunks.limit(1).count() == 0:
        return
    if unique:
        # a file's rows meet in one task, which serves the join as well
        pending = pending.repartition("file_id").dropDuplicates(["file_id", *unique])
    run = f"run=r{uuid.uuid4().hex}"
    pending.join(chunks, "file_id").write.partitionBy("chunk").parquet(f"{work}/landing/{run}")
    chunks.write.parquet(f"{work}/index/{run}")


def pending_chunks(spark: SparkSession, work: str) -> list[tuple[int, str]]:
    """Chunks that are indexed but not yet marked done, in order, with their runs (one small aggregate)."""
    index = _read_or_none(spark, f"{work}/index")
    if index is None:
        return []
    all_chunks = dict(index.select("chunk", "run").distinct().collect())
    done_df = _read_or_none(spark, f"{work}/done")
    done = set() if done_df is None else {r[0] for r in done_df.select("chunk").distinct().collect()}
    return sorted((chunk, run) for chunk, run in all_chunks.items() if chunk not in done)


def run_in_file_order(
    spark: SparkSession,
    rows: DataFrame,
    files: DataFrame,
    work: str,
    apply_chunk: Callable[[DataFrame], DataFrame],
    chunk_size: int | None = None,
    stop_after: int | None = None,
    target_chunks: int = 8,
    unique: Sequence[str] = (),
) -> int:
    """Land new files, then apply ``apply_chunk`` to each pending chunk in order.

    ``apply_chunk`` maps a chunk's rows to what is stored for it.  Returns the
    number of chunks applied in this run; ``stop_after`` stops early, as an
    interrupted run would.
    """
    land_new_files(spark, rows, files, work, chunk_size, target_chunks, unique)
    applied = 0
    for chunk, run in pending_chunks(spark, work):
        if stop_after is not None and applied >= stop_after:
            break
        part = spark.read.parquet(f"{work}/landing/run={run}/chunk={chunk}")
        apply_chunk(part).write.mode("overwrite").parquet(f"{work}/out/chunk={chunk}")
        spark.createDataFrame([(True,)], "applied boolean").write.mode("overwrite").parquet(f"{work}/done/chunk={chunk}")
        applied += 1
    return applied


def stored(spark: SparkSession, work: str) -> DataFrame:
    """Everything stored so far, chunk outputs unioned (chunk column dropped)."""
    return spark.read.parquet(f"{work}/out").drop("chunk")

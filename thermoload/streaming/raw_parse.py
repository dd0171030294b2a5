"""Streaming parse of partner feed lines that arrive in any order, file by file.

A line can only be parsed once its file's header is known: the header is the
first line that is not blank, and it is known for certain only when every
line before it has arrived (and is blank).  So each micro batch:

1. joins its lines, plus the lines still *pending* from earlier batches, to
   the headers already known;
2. works out headers of the remaining files from those lines alone -- all
   lines of a file with an unknown header are pending, so nothing else is
   needed;
3. parses or quarantines every line whose header is now known (the same
   rules as the batch parser), and carries the rest as the new pending set.

State is kept in the target folder, keyed by batch id: ``known`` headers
(append-only), ``pending`` lines (one snapshot per batch), ``parsed`` and
``quarantine`` outputs, and a ``commits`` marker written last.  A batch
retried after a failure reads only state committed before it and overwrites
its own folders, so the result does not depend on retries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoload.operators.catalog import location_has_files
from thermoload.sources import raw

HEADER_COLUMNS = ["file_id", "header_line_no", "header", "delimiter", "header_columns", "layout", "unit",
                  "expected_fields"]


def _committed(spark: SparkSession, target: str) -> list[int]:
    path = f"{target}/commits"
    if not location_has_files(spark, path):
        return []
    return sorted(r[0] for r in spark.read.parquet(path).select("batch_id").distinct().collect())


def _read_batches(spark: SparkSession, target: str, part: str, ids: list[int], schema: T.StructType) -> DataFrame:
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [f"{target}/{part}/batch_id={i}" for i in ids]
    return spark.read.schema(schema).parquet(*paths)


def _known_headers(lines: DataFrame) -> DataFrame:
    """Headers that ``lines`` (all lines so far of files without a known header) settle."""
    cleaned = lines.select("file_id", "line_no", raw.clean_header_text(F.col("line")).alias("h"))
    cand = cleaned.where(F.col("h") != "").groupBy("file_id").agg(F.min(F.struct("line_no", "h")).alias("c"))
    blanks = cleaned.where(F.col("h") == "").select("file_id", F.col("line_no").alias("b"))
    joined = cand.join(blanks, "file_id", "left")
    counted = joined.groupBy("file_id", "c").agg(F.count(F.when(F.col("b") < F.col("c.line_no"), 1)).alias("n_blank"))
    settled = counted.where(F.col("n_blank") == F.col("c.line_no") - 1)
    return raw.headers_from_first_lines(
        settled.select("file_id", F.col("c.line_no").alias("header_line_no"), F.col("c.h").alias("header"))
    )


def parse_batch(target: str):
    """The foreachBatch function for a stream of raw_lines rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = [i for i in _committed(spark, target) if i < batch_id]
        known = _read_batches(spark, target, "known", before, _header_schema(spark))
        last = before[-1:] if before else []
        pending = _read_batches(spark, target, "pending", last, batch.schema)
        lines = pending.unionByName(batch.select(*batch.schema.names)).dropDuplicates(["file_id", "line_no"])
        lines = lines.cache()
        unknown = lines.join(known.select("file_id"), "file_id", "left_anti")
        new_known = _known_headers(unknown).cache()
        headers = known.unionByName(new_known.select(*HEADER_COLUMNS))
        ready = raw.data_lines(lines.join(headers.select("file_id"), "file_id", "left_semi"), headers)
        raw.parse_lines(ready).write.mode("overwrite").parquet(f"{target}/parsed/batch_id={batch_id}")
        raw.ragged_lines(ready).write.mode("overwrite").parquet(f"{target}/quarantine/batch_id={batch_id}")
        still = lines.join(headers.select("file_id"), "file_id", "left_anti")
        still.write.mode("overwrite").parquet(f"{target}/pending/batch_id={batch_id}")
        new_known.select(*HEADER_COLUMNS).write.mode("overwrite").parquet(f"{target}/known/batch_id={batch_id}")
        spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(
            f"{target}/commits/batch_id={batch_id}"
        )
        new_known.unpersist()
        lines.unpersist()

    return run


def _header_schema(spark: SparkSession) -> T.StructType:
    return T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("header_line_no", T.IntegerType()),
            T.StructField("header", T.StringType()),
            T.StructField("delimiter", T.StringType()),
            T.StructField("header_columns", T.ArrayType(T.StringType())),
            T.StructField("layout", T.StringType()),
            T.StructField("unit", T.StringType()),
            T.StructField("expected_fields", T.IntegerType()),
        ]
    )


PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("reading_date", T.DateType()),
        T.StructField("avg_temperature_f", T.DoubleType()),
    ]
)


def parsed_table(spark: SparkSession, target: str) -> DataFrame:
    """Every line parsed by committed batches."""
    return _read_batches(spark, target, "parsed", _committed(spark, target), PARSED_SCHEMA)


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    schema = "file_id long, line_no int, expected_fields int, found_fields int, line string"
    ids = _committed(spark, target)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[f"{target}/quarantine/batch_id={i}" for i in ids])


def run_raw_feed_parse(
    spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Process every raw-lines file that has arrived in ``source``; return the parsed table."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    q = (
        stream.writeStream.foreachBatch(parse_batch(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return parsed_table(spark, target)

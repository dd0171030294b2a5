"""Feed intake jobs: partner-file parsing, reconciliation, lateness and provider quality.

Partner files (``raw_lines``) are recognised by their header, split into
typed Fahrenheit readings, and their ragged lines quarantined.  Delivered
files (``feed_files``) are reconciled against what actually landed, checked
for lateness and scored per provider.  Per-file figures are aggregated from
the line tables first and only then joined to ``feed_files``, so the big
tables are never joined row by row to the file registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.functions.dates import reading_date
from thermoload.functions.keys import name_key
from thermoload.operators.joins import broadcast_if_small
from thermoload.session import fresh_dir
from thermoload.sources import raw
from thermoload.sources.feeds import feed_files, raw_lines, readings


def detect_feed_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner file's header line, delimiter, header names, layout and temperature unit."""
    h = raw.file_headers(raw_lines(spark, folder))
    return h.select("file_id", "header_line_no", "delimiter", "header_columns", "layout", "unit")


def quarantine_ragged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Partner data lines whose field count differs from their file's header, with the raw text."""
    r = raw_lines(spark, folder)
    return raw.ragged_lines(raw.data_lines(r, raw.file_headers(r)))


def parse_partner_lines(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed readings, ragged lines) of a raw-lines DataFrame."""
    lines = raw.data_lines(raw_df, raw.file_headers(raw_df))
    return raw.parse_lines(lines), raw.ragged_lines(lines)


def write_partner_parse(spark: SparkSession, raw_df: DataFrame, out: str) -> DataFrame:
    """Write parsed rows to ``out/parsed`` and ragged lines to ``out/quarantine``; return the parsed table.

    Each output is one pass over the partner lines; the parsed table is then
    read back, so later steps start from the written files.
    """
    lines = raw.data_lines(raw_df, raw.file_headers(raw_df))
    parsed, ragged = raw.parse_lines(lines), raw.ragged_lines(lines)
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    ragged.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/parsed")


def parse_raw_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the partner files into typed Fahrenheit readings, writing them and a quarantine table."""
    return write_partner_parse(spark, raw_lines(spark, folder), fresh_dir(spark, "partner-readings"))


def partner_rows(partner: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed partner lines in the shape of ``unified_rows``, arriving with their file; lines of unlisted files are dropped."""
    arrivals = broadcast_if_small(files.select("file_id", F.col("received_at").alias("arrived_at")))
    return partner.join(arrivals, "file_id").select(
        name_key("country").alias("country"),
        name_key("city").alias("city"),
        F.when(F.year("reading_date").between(2010, 2021), F.col("reading_date")).alias("reading_date"),
        F.col("avg_temperature_f").alias("avg_temperature"),
        "arrived_at",
        F.lit("partner").alias("origin"),
        "file_id",
        "line_no",
    )


def unified_rows(std: DataFrame, partner: DataFrame, files: DataFrame) -> DataFrame:
    """Standard and partner rows in one shape: keyed city, date, value, arrival, origin, file, line."""
    s = std.select(
        name_key("country").alias("country"),
        name_key("city").alias("city"),
        reading_date("year", "month", "day").alias("reading_date"),
        F.col("avg_temperature"),
        F.col("ingested_at").alias("arrived_at"),
        F.lit("standard").alias("origin"),
        "file_id",
        "line_no",
    )
    return s.unionByName(partner_rows(partner, files)).where(F.col("reading_date").isNotNull())


def unify_latest(rows: DataFrame) -> DataFrame:
    """One row per city and date: the latest arrival wins (ties: larger file_id, then line_no)."""
    g = rows.groupBy("country", "city", "reading_date").agg(
        F.max(F.struct("arrived_at", "file_id", "line_no", "avg_temperature", "origin")).alias("k")
    )
    t = F.col("k.avg_temperature")
    return g.select(
        "country",
        "city",
        "reading_date",
        F.when(t.isNull() | (t == -99.0), None).otherwise(t).alias("avg_temperature"),
        F.col("k.origin").alias("origin"),
        F.col("k.file_id").alias("file_id"),
    )


def unified_daily_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One current Fahrenheit reading per city and day from standard and partner feeds.

    Partner lines are parsed (their ragged lines quarantined) and written
    first; the unified table is written too and returned as read back.
    """
    out = fresh_dir(spark, "unified")
    partner = write_partner_parse(spark, raw_lines(spark, folder), out)
    unified = unify_latest(unified_rows(readings(spark, folder), partner, feed_files(spark, folder)))
    unified.write.mode("overwrite").parquet(f"{out}/unified")
    return spark.read.parquet(f"{out}/unified")


def raw_data_line_counts(raw_df: DataFrame) -> DataFrame:
    """Data lines per partner file (ragged lines included): file_id, n."""
    lines = raw.data_lines(raw_df, raw.file_headers(raw_df), strip_bom=True)
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))


def feed_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file's declared row count against the rows that landed from it."""
    std = readings(spark, folder).select("file_id", "line_no").distinct()
    std_n = std.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    landed = std_n.unionByName(raw_data_line_counts(raw_lines(spark, folder)))
    landed = landed.groupBy("file_id").agg(F.sum("n").alias("actual_rows"))
    f = feed_files(spark, folder).select("file_id", "source", "declared_rows")
    j = f.join(landed, "file_id", "left").withColumn("actual_rows", F.coalesce("actual_rows", F.lit(0)).cast("bigint"))
    status = (
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") == F.col("actual_rows"), "match")
        .otherwise("mismatch")
    )
    return j.select("file_id", "source", "declared_rows", "actual_rows", status.alias("status"))


# The same result in DuckDB SQL: headers and data lines by the cleaning rules above.
FEED_FILE_RECONCILIATION_SQL = (
    """
WITH c AS (SELECT file_id, line_no,
                  regexp_replace(regexp_replace(line, '^"""
    + "\ufeff"
    + """', ''), '\\s+$', '') AS t
           FROM raw_lines),
hd AS (SELECT file_id, min(line_no) AS hl FROM c WHERE t <> '' GROUP BY 1),
hh AS (SELECT c.file_id, hd.hl, c.t AS header FROM c JOIN hd ON c.file_id = hd.file_id AND c.line_no = hd.hl),
dl AS (SELECT c.file_id, count(*) AS n FROM c JOIN hh USING (file_id)
       WHERE c.line_no > hh.hl AND c.t <> '' AND NOT starts_with(c.t, '#') AND c.t <> hh.header GROUP BY 1),
std AS (SELECT file_id, count(DISTINCT line_no) AS n FROM readings GROUP BY 1),
landed AS (SELECT file_id, sum(n) AS n FROM (SELECT * FROM dl UNION ALL SELECT * FROM std) GROUP BY 1)
SELECT f.file_id, f.source, f.declared_rows, CAST(coalesce(l.n, 0) AS BIGINT) AS actual_rows,
       CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
            WHEN f.declared_rows = coalesce(l.n, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM feed_files f LEFT JOIN landed l USING (file_id)
"""
)


def _file_last_dates(spark: SparkSession, folder: str) -> DataFrame:
    r = readings(spark, folder).select("file_id", reading_date("year", "month", "day").alias("d"))
    return r.where(F.col("d").isNotNull()).groupBy("file_id").agg(F.max("d").alias("last_reading_date"))


def late_file_report(spark: SparkSession, folder: str, max_days: int = 31) -> DataFrame:
    """Feed files received more than ``max_days`` days after the last real date they report."""
    last = _file_last_dates(spark, folder)
    f = feed_files(spark, folder).select("file_id", "source", "received_at")
    j = f.join(last, "file_id")
    late = F.datediff(F.to_date("received_at"), F.col("last_reading_date")).cast("int")
    j = j.withColumn("lateness_days", late)
    return j.where(F.col("lateness_days") > max_days).select(
        "file_id", "source", "received_at", "last_reading_date", "lateness_days"
    )


LATE_FILE_REPORT_SQL = """
WITH r AS (SELECT file_id,
                  CASE WHEN year BETWEEN 2010 AND 2021
                       THEN CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) END AS d
           FROM readings),
l AS (SELECT file_id, max(d) AS last_reading_date FROM r WHERE d IS NOT NULL GROUP BY file_id)
SELECT f.file_id, f.source, f.received_at, l.last_reading_date,
       CAST(CAST(f.received_at AS DATE) - l.last_reading_date AS INT) AS lateness_days
FROM feed_files f JOIN l USING (file_id)
WHERE CAST(f.received_at AS DATE) - l.last_reading_date > 31
"""


def source_quality_scorecard(spark: SparkSession, folder: str, max_days: int = 31) -> DataFrame:
    """Data quality by provider: files, rows, sentinels, nulls, bad dates, late files and corrections.

    Readings are first reduced to one row per file; that per-file table is
    what meets ``feed_files``, so the join never sees individual readings.
    """
    r = readings(spark, folder)
    d = reading_date("year", "month", "day")
    t = F.col("avg_temperature")
    per_file = r.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(t == -99.0, 1)).alias("n_sentinel"),
        F.count(F.when(t.isNull(), 1)).alias("n_null"),
        F.count(F.when(d.isNull(), 1)).alias("n_bad_date"),
        F.max(d).alias("last_date"),
    )
    f = feed_files(spark, folder).select("file_id", "source", "received_at", "replaces_file_id")
    j = per_file.join(f, "file_id")
    late = F.datediff(F.to_date("received_at"), F.col("last_date")) > max_days
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_sentinel").alias("n_sentinel"),
        F.sum("n_null").alias("n_null"),
        F.sum("n_bad_date").alias("n_bad_date"),
        F.count(F.when(late, 1)).alias("n_late_files"),
        F.count(F.when(F.col("replaces_file_id").isNotNull(), 1)).alias("n_corrections"),
    )


SOURCE_QUALITY_SCORECARD_SQL = """
WITH r AS (SELECT r.*, f.source, f.received_at, f.replaces_file_id,
                  CASE WHEN year BETWEEN 2010 AND 2021
                       THEN CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) END AS d
           FROM readings r JOIN feed_files f USING (file_id)),
pf AS (SELECT file_id, any_value(source) AS source, max(d) AS last_date, any_value(received_at) AS received_at,
              any_value(replaces_file_id) AS replaces_file_id FROM r GROUP BY file_id)
SELECT source,
       count(DISTINCT file_id) AS n_files, count(*) AS n_rows,
       count(*) FILTER (WHERE avg_temperature = -99) AS n_sentinel,
       count(*) FILTER (WHERE avg_temperature IS NULL) AS n_null,
       count(*) FILTER (WHERE d IS NULL) AS n_bad_date,
       (SELECT count(*) FROM pf WHERE pf.source = r.source AND CAST(pf.received_at AS DATE) - pf.last_date > 31) AS n_late_files,
       (SELECT count(*) FROM pf WHERE pf.source = r.source AND pf.replaces_file_id IS NOT NULL) AS n_corrections
FROM r GROUP BY source
"""

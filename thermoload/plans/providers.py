"""Feed providers compared: with each other, and with what was known when a file arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.operators.asof import asof_join
from thermoload.operators.daily import is_missing, keyed
from thermoload.operators.history import DAY
from thermoload.plans.feeds import parse_partner_lines, partner_rows, unified_rows
from thermoload.sources.feeds import feed_files, raw_lines, readings


def partner_files_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner file against the standard record as it stood when the file arrived.

    Only readings landed by then count, and of those the last one of each city-day: if it was missing, the day was
    not known.  Of a city-day that a file repeats, its last line counts.
    """
    files = feed_files(spark, folder)
    rows = partner_rows(parse_partner_lines(raw_lines(spark, folder))[0], files)
    valued = rows.where(F.col("reading_date").isNotNull() & F.col("avg_temperature").isNotNull())
    days = valued.groupBy("file_id", *DAY, "arrived_at").agg(F.max_by("avg_temperature", "line_no").alias("reported"))
    landed = keyed(readings(spark, folder))
    met = asof_join(days, landed, DAY, "arrived_at", "ingested_at", take=["avg_temperature"], order=["file_id", "line_no"])
    diff = F.when(~is_missing("avg_temperature"), F.col("reported") - F.col("avg_temperature"))
    judged = met.withColumn("diff", diff).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("diff").alias("n_known"),
        F.avg("diff").alias("mean_diff"),
        F.max(F.abs("diff")).alias("max_abs_diff"),
    )
    return files.select("file_id", "source", "received_at").join(judged, "file_id")


#: Over the feed tables and ``partner``, the parsed partner lines.
PARTNER_FILES_ON_ARRIVAL_SQL = """
WITH days AS (
  SELECT file_id, source, received_at, lower(nfc_normalize(trim(country))) AS country,
         lower(nfc_normalize(trim(city))) AS city, reading_date, avg_temperature_f AS reported
  FROM partner JOIN feed_files USING (file_id)
  WHERE year(reading_date) BETWEEN 2010 AND 2021 AND avg_temperature_f IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_id, reading_date, lower(nfc_normalize(trim(country))),
                             lower(nfc_normalize(trim(city))) ORDER BY line_no DESC) = 1),
landed AS (
  SELECT lower(nfc_normalize(trim(country))) AS country, lower(nfc_normalize(trim(city))) AS city,
         CASE WHEN year BETWEEN 2010 AND 2021
              THEN CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) END AS reading_date,
         avg_temperature, ingested_at, file_id AS landed_file, line_no
  FROM readings),
known AS (
  SELECT d.*, CASE WHEN avg_temperature <> -99 THEN reported - avg_temperature END AS diff
  FROM days d LEFT JOIN landed l ON l.country = d.country AND l.city = d.city AND l.reading_date = d.reading_date
                                AND l.ingested_at <= d.received_at
  QUALIFY row_number() OVER (PARTITION BY d.file_id, d.country, d.city, d.reading_date
                             ORDER BY ingested_at DESC NULLS LAST, landed_file DESC, line_no DESC) = 1)
SELECT file_id, source, received_at, count(*) AS n_days, count(diff) AS n_known, avg(diff) AS mean_diff,
       max(abs(diff)) AS max_abs_diff
FROM known GROUP BY ALL
"""


def provider_bias(spark: SparkSession, folder: str) -> DataFrame:
    """How much two providers differ on the city-days that both report: mean and sample standard deviation.

    Each provider's last delivery of a city-day counts, if it holds a value.  A city-day has as many rows as there are
    providers, so pairing them doesn't depend on the number of readings.
    """
    files = feed_files(spark, folder)
    rows = unified_rows(readings(spark, folder), parse_partner_lines(raw_lines(spark, folder))[0], files)
    delivered = rows.join(files.select("file_id", "source"), "file_id").where("source IS NOT NULL")
    last = delivered.groupBy(*DAY, "source").agg(F.max(F.struct("arrived_at", "file_id", "line_no", "avg_temperature")).alias("row"))
    values = last.select(*DAY, "source", F.col("row.avg_temperature").alias("value")).where(~is_missing("value"))
    by_day = values.groupBy(*DAY).agg(F.array_sort(F.collect_list(F.struct("source", "value"))).alias("reports")).where(F.size("reports") > 1)
    first = by_day.select("reports", F.posexplode("reports").alias("place", "a"))
    pairs = first.select("a", F.explode(F.slice("reports", F.col("place") + 2, F.size("reports"))).alias("b"))
    diff = F.col("a.value") - F.col("b.value")
    return pairs.groupBy(F.col("a.source").alias("provider_a"), F.col("b.source").alias("provider_b")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg(diff).alias("mean_diff"), F.stddev_samp(diff).alias("sd_diff")
    )


#: Over the feed tables and ``partner``, the parsed partner lines.
PROVIDER_BIAS_SQL = """
WITH delivered AS (
  SELECT country, city, avg_temperature AS value, ingested_at AS arrived_at, file_id, line_no,
         CASE WHEN year BETWEEN 2010 AND 2021
              THEN CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) END AS reading_date
  FROM readings
  UNION ALL BY NAME
  SELECT country, city, avg_temperature_f AS value, received_at AS arrived_at, file_id, line_no,
         CASE WHEN year(reading_date) BETWEEN 2010 AND 2021 THEN reading_date END AS reading_date
  FROM partner JOIN feed_files USING (file_id)),
by_provider AS (
  SELECT source, lower(nfc_normalize(trim(country))) AS country, lower(nfc_normalize(trim(city))) AS city, reading_date,
         arg_max(struct_pack(v := value), struct_pack(a := arrived_at, f := file_id, l := line_no)).v AS value
  FROM delivered JOIN feed_files USING (file_id) WHERE reading_date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT a.source AS provider_a, b.source AS provider_b, count(*) AS n_days, avg(a.value - b.value) AS mean_diff,
       stddev_samp(a.value - b.value) AS sd_diff
FROM by_provider a JOIN by_provider b USING (country, city, reading_date)
WHERE a.source < b.source AND a.value <> -99 AND b.value <> -99
GROUP BY ALL
"""

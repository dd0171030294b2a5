"""Jobs on how the record changed: monthly figures before and after revisions, and every version of a value.

Each ``*_SQL`` constant is the same result stated in DuckDB SQL over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.operators.daily import DAILY_VALUES_SQL
from thermoload.operators.history import value_versions, values_known_at
from thermoload.sources.feeds import readings


def first_close() -> Column:
    """When a month's first figure is drawn up: the end of the month after the reading's own."""
    return F.add_months(F.trunc("reading_date", "MM"), 2).cast("timestamp_ntz")


def monthly_mean_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How far late files and corrections moved each country's monthly mean from its first to its final figure.

    Both figures come from one pass over the readings: a city-day carries its value as known at the
    first close and as known now.  Months without a valid day in either figure are left out.
    """
    days = values_known_at(readings(spark, folder), {"first": first_close(), "final": None})
    first, final = F.col("first"), F.col("final")
    known = days.where(first.isNotNull() | final.isNotNull())
    return known.groupBy("country", F.year("reading_date").alias("year"), F.month("reading_date").alias("month")).agg(
        F.count(first).alias("n_first"),
        F.avg(first).alias("first_mean"),
        F.count(final).alias("n_final"),
        F.avg(final).alias("final_mean"),
        F.count_if(first.isNull()).alias("n_added"),
        F.count_if(final.isNull()).alias("n_dropped"),
        F.count_if(F.coalesce(first != final, F.lit(False))).alias("n_changed"),
    )


MONTHLY_MEAN_REVISIONS_SQL = DAILY_VALUES_SQL + """
, early AS (
  SELECT country, city, reading_date, CASE WHEN avg_temperature <> -99 THEN avg_temperature END AS first
  FROM keyed
  WHERE reading_date IS NOT NULL AND ingested_at < date_trunc('month', reading_date) + INTERVAL 2 MONTH
  QUALIFY row_number() OVER (PARTITION BY country, city, reading_date
                             ORDER BY ingested_at DESC, file_id DESC, line_no DESC) = 1),
both_figures AS (
  SELECT country, reading_date, first, avg_temperature AS final
  FROM daily LEFT JOIN early USING (country, city, reading_date)
  WHERE first IS NOT NULL OR avg_temperature IS NOT NULL)
SELECT country, CAST(year(reading_date) AS INT) AS year, CAST(month(reading_date) AS INT) AS month,
       count(first) AS n_first, avg(first) AS first_mean, count(final) AS n_final, avg(final) AS final_mean,
       count(*) FILTER (first IS NULL) AS n_added, count(*) FILTER (final IS NULL) AS n_dropped,
       count(*) FILTER (first <> final) AS n_changed
FROM both_figures GROUP BY ALL
"""


def reading_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value each city-day ever had, with the period in which it was current."""
    return value_versions(readings(spark, folder))


READING_HISTORY_SQL = DAILY_VALUES_SQL + """
, landed AS (
  SELECT country, city, reading_date, ingested_at, file_id,
         CASE WHEN avg_temperature <> -99 THEN avg_temperature END AS value
  FROM keyed WHERE reading_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country, city, reading_date, ingested_at ORDER BY file_id DESC, line_no DESC) = 1),
begun AS (
  SELECT * FROM landed
  WINDOW day AS (PARTITION BY country, city, reading_date ORDER BY ingested_at)
  QUALIFY row_number() OVER day = 1 OR value IS DISTINCT FROM lag(value) OVER day)
SELECT country, city, reading_date, CAST(row_number() OVER day AS INT) AS version, value AS avg_temperature,
       ingested_at AS valid_from, lead(ingested_at) OVER day AS valid_to, file_id
FROM begun WINDOW day AS (PARTITION BY country, city, reading_date ORDER BY ingested_at)
"""

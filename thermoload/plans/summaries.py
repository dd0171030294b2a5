"""Small stored summaries of the readings, from which figures of any longer period follow.

A summary holds the number of values, a sketch of the reporting cities and a sketch of the temperatures.  Sketches have a
bounded size however many values they cover, and merge: a city that reports in twelve months counts once in the year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.operators.catalog import ensure_database, read_table, replace_table
from thermoload.operators.daily import valid_days
from thermoload.session import fresh_dir
from thermoload.sources.feeds import readings

#: 2**14 registers: distinct counts are off by 0.8 % on average.
CITY_REGISTERS = 14

#: Ranks of percentiles are off by about 0.4 % of the values at most; up to this many values are kept exactly.
VALUES_KEPT = 1000


def monthly_summaries(days: DataFrame) -> DataFrame:
    """One summary per country and calendar month of valid daily values: country, year, month, n_values, cities, temperatures."""
    return days.groupBy("country", "year", "month").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.hll_sketch_agg(F.to_json(F.struct("country", "city")), CITY_REGISTERS).alias("cities"),
        F.kll_sketch_agg_double("avg_temperature", VALUES_KEPT).alias("temperatures"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Figures per country and year, per country, per year and over everything (null stands for all), from summaries alone."""
    merged = summaries.cube("country", "year").agg(
        F.sum("n_values").alias("n_values"),
        F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("n_cities_approx"),
        F.kll_merge_agg_double("temperatures", VALUES_KEPT).alias("temperatures"),
    )
    percentiles = [F.kll_sketch_get_quantile_double("temperatures", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p95", 0.95))]
    return merged.where("n_values > 0").select("country", "year", "n_values", "n_cities_approx", *percentiles)


def stored_period_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly summaries in the table ``wx.monthly_summaries``, and answer every longer period from it."""
    ensure_database(spark, "wx")
    location = fresh_dir(spark, "monthly-summaries")
    replace_table(spark, monthly_summaries(valid_days(readings(spark, folder))), "wx", "monthly_summaries", location)
    return merge_summaries(read_table(spark, "wx", "monthly_summaries"))

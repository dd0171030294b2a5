"""Worldwide figures from cities that are spread unevenly over the globe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.functions.keys import name_key
from thermoload.operators.daily import CITY, DAILY_VALUES_SQL, valid_days
from thermoload.operators.grid import area_weighted_mean
from thermoload.sources.feeds import cities, readings


def city_places(registry: DataFrame) -> DataFrame:
    """Coordinates by keyed country and city; of several registered cities with one key, that of the smallest city_id."""
    first = F.min(F.struct("city_id", "latitude", "longitude")).alias("first")
    keys = registry.select(name_key("country").alias("country"), name_key("city").alias("city"), "city_id", "latitude", "longitude")
    return keys.groupBy(*CITY).agg(first).select(*CITY, "first.latitude", "first.longitude")


def monthly_anomalies(days: DataFrame) -> DataFrame:
    """Each city's monthly mean less the plain average of its means for that calendar month, over all years."""
    means = days.groupBy(*CITY, "year", "month").agg(F.avg("avg_temperature").alias("mean"))
    usual = F.avg("mean").over(Window.partitionBy(*CITY, "month"))
    return means.select(*CITY, "year", "month", (F.col("mean") - usual).alias("anomaly"))


def global_monthly_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide temperature anomaly of each month, averaged over map cells of 5 by 5 degrees.

    Regions with many cities thus don't dominate.  Cities that aren't registered, or lack coordinates, drop out.
    """
    placed = monthly_anomalies(valid_days(readings(spark, folder))).join(city_places(cities(spark, folder)), [*CITY])
    world = area_weighted_mean(placed, "anomaly", by=["year", "month"])
    return world.select("year", "month", F.col("n_points").alias("n_cities"), "n_cells", "anomaly")


GLOBAL_MONTHLY_ANOMALY_SQL = DAILY_VALUES_SQL + """
, means AS (SELECT country, city, year, month, avg(avg_temperature) AS mean FROM valid GROUP BY ALL),
anomalies AS (SELECT *, mean - avg(mean) OVER (PARTITION BY country, city, month) AS anomaly FROM means),
places AS (
  SELECT lower(nfc_normalize(trim(country))) AS country, lower(nfc_normalize(trim(city))) AS city, latitude, longitude
  FROM cities QUALIFY row_number() OVER (PARTITION BY lower(nfc_normalize(trim(country))), lower(nfc_normalize(trim(city)))
                                      ORDER BY city_id) = 1),
cells AS (
  SELECT year, month, least(floor((latitude + 90) / 5), 35) AS row, least(floor((longitude + 180) / 5), 71) AS col,
         count(*) AS n, avg(anomaly) AS anomaly
  FROM anomalies JOIN places USING (country, city)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT year, month, CAST(sum(n) AS BIGINT) AS n_cities, count(*) AS n_cells,
       sum(anomaly * cos(radians(row * 5 - 87.5))) / sum(cos(radians(row * 5 - 87.5))) AS anomaly
FROM cells GROUP BY year, month
"""

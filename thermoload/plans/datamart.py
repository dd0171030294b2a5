"""The weather mart: daily values by city, cities that fell silent, and a summary by region.

Three dependent loads.  The first picks the latest delivery of each city-day
from the readings; the second subtracts the cities that reported in 2021 from
the registered ones; the third joins both with the countries and adds
subtotals.  The selects are what a caller of the loader would write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoload.functions.keys import register_name_key
from thermoload.mart import refresh_mart
from thermoload.operators import catalog
from thermoload.operators.daily import DAILY_VALUES_SQL
from thermoload.pipeline import LoadSpec
from thermoload.session import shared_root
from thermoload.sources.csv import STAGED_READ_OPTIONS

DATABASE = "wx_mart"

CITY_DAYS_SELECT = """
SELECT country, city, reading_date, latest.avg_temperature
FROM (
  SELECT name_key(country) AS country, name_key(city) AS city,
         CAST(try_make_timestamp_ntz(year, month, day, 0, 0, 0) AS DATE) AS reading_date,
         max(struct(ingested_at, file_id, line_no, avg_temperature)) AS latest
  FROM _src_ WHERE year BETWEEN 2010 AND 2021
  GROUP BY 1, 2, 3)
WHERE reading_date IS NOT NULL AND latest.avg_temperature <> -99
"""

SILENT_CITIES_SELECT = """
SELECT name_key(country) AS country, name_key(city) AS city FROM _src_
EXCEPT
SELECT country, city FROM city_days WHERE reading_date >= DATE'2021-01-01'
"""

REGION_SUMMARY_SELECT = """
WITH days AS (SELECT country, count(*) AS n, sum(avg_temperature) AS total FROM city_days GROUP BY country),
silent AS (SELECT country, count(*) AS n FROM silent_cities GROUP BY country),
reporting AS (SELECT region, country_id, name_key(country) AS country FROM _src_)
SELECT region, country_id, coalesce(sum(days.n), 0) AS n_days, sum(days.total) / sum(days.n) AS avg_temp,
       coalesce(sum(silent.n), 0) AS n_silent
FROM reporting LEFT JOIN days USING (country) LEFT JOIN silent USING (country)
GROUP BY GROUPING SETS ((region, country_id), (region), ())
"""

NEEDS = {"silent_cities": ["city_days"], "region_summary": ["city_days", "silent_cities"]}


def refresh_weather_mart(spark: SparkSession, readings_csv: str, cities_csv: str, countries_csv: str) -> DataFrame:
    """Refresh all three tables from CSV folders and return ``region_summary``, read back by name.

    One row per country, one per region (country_id null) and one total (both null).  Countries without
    days or silent cities count 0.
    """
    register_name_key(spark)
    root = f"{shared_root(spark)}/store"
    sources = [
        ("city_days", readings_csv, CITY_DAYS_SELECT),
        ("silent_cities", cities_csv, SILENT_CITIES_SELECT),
        ("region_summary", countries_csv, REGION_SUMMARY_SELECT),
    ]
    loads = [LoadSpec(src, root, f"warehouse/{DATABASE}.db", DATABASE, table, select) for table, src, select in sources]
    refresh_mart(spark, loads, NEEDS, **STAGED_READ_OPTIONS)
    return catalog.read_table(spark, DATABASE, "region_summary")


REGION_SUMMARY_SQL = DAILY_VALUES_SQL + """
, silent AS (
  SELECT lower(nfc_normalize(trim(country))) AS country, lower(nfc_normalize(trim(city))) AS city FROM cities
  EXCEPT SELECT country, city FROM valid WHERE year = 2021),
places AS (SELECT region, country_id, lower(nfc_normalize(trim(country))) AS country FROM countries),
facts AS (
  SELECT p.region, country_id, avg_temperature, 1 AS days, 0 AS silent FROM places p JOIN valid USING (country)
  UNION ALL SELECT region, country_id, NULL, 0, 1 FROM places JOIN silent USING (country)
  UNION ALL SELECT region, country_id, NULL, 0, 0 FROM places)
SELECT region, country_id, CAST(sum(days) AS BIGINT) AS n_days, avg(avg_temperature) AS avg_temp,
       CAST(sum(silent) AS BIGINT) AS n_silent
FROM facts GROUP BY GROUPING SETS ((region, country_id), (region), ())
"""

"""Cleaning jobs over landed readings: validation, deduplication, current values, corrections,
unit conversion and matching feed spellings to registered cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.functions.dates import reading_date
from thermoload.functions.keys import name_key
from thermoload.operators.daily import DAILY_VALUES_SQL, daily_values, is_missing
from thermoload.operators.joins import broadcast_if_small
from thermoload.session import fresh_dir
from thermoload.sources.feeds import cities, readings

READING_COLUMNS = [
    "file_id", "line_no", "region", "country", "state", "city",
    "month", "day", "year", "avg_temperature", "ingested_at",
]


def classify_readings(r: DataFrame) -> DataFrame:
    """Readings with ``reason``: bad_date, missing, sentinel or ok, the first that applies."""
    d = reading_date("year", "month", "day")
    t = F.col("avg_temperature")
    reason = (
        F.when(d.isNull(), "bad_date").when(t.isNull(), "missing").when(t == -99.0, "sentinel").otherwise("ok")
    )
    return r.withColumn("reason", reason)


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every readings row and count rows and files per reason.

    The ``reason=ok`` folder is the clean table, the other folders are the
    quarantine, each row with its reason.  Good rows are written as they are
    read; only the quarantined ones are sorted into folders, which would
    otherwise hold all rows of a task in memory.  The counts are taken from
    what was written.
    """
    return count_reasons(write_by_reason(classify_readings(readings(spark, folder))))


def write_by_reason(classified: DataFrame) -> DataFrame:
    """Store the rows in a new folder, one subfolder for each reason, and read them back."""
    spark = classified.sparkSession
    out = fresh_dir(spark, "validated")
    classified.where("reason <> 'ok'").write.partitionBy("reason").parquet(out)
    classified.where("reason = 'ok'").drop("reason").write.parquet(f"{out}/reason=ok")
    return spark.read.parquet(out)


def count_reasons(stored: DataFrame) -> DataFrame:
    """Rows and distinct files of each reason."""
    return stored.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("file_id").alias("n_files")
    )


VALIDATE_READINGS_SQL = """
WITH c AS (SELECT *, CASE
    WHEN NOT (year BETWEEN 2010 AND 2021)
      OR try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') IS NULL THEN 'bad_date'
    WHEN avg_temperature IS NULL THEN 'missing'
    WHEN avg_temperature = -99 THEN 'sentinel' ELSE 'ok' END AS reason FROM readings)
SELECT reason, count(*) AS n_rows, count(DISTINCT file_id) AS n_files FROM c GROUP BY reason
"""


def dedupe_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct readings row (null equal to null) with n_copies, its number of copies.

    Grouping on every column counts copies in a partial aggregation before
    the shuffle, so heavily repeated rows collapse where they are read.
    """
    r = readings(spark, folder)
    return r.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


DEDUPE_EXACT_ROWS_SQL = """
SELECT file_id, line_no, region, country, state, city, month, day, year, avg_temperature, ingested_at,
       count(*) AS n_copies
FROM readings GROUP BY ALL
"""


def latest_reading_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """One current reading per city and real date, with the kept row and the number of competing rows."""
    d = daily_values(readings(spark, folder))
    return d.select("country", "city", "reading_date", "avg_temperature", "valid", "n_rows", "file_id", "line_no")


LATEST_READING_PER_DAY_SQL = DAILY_VALUES_SQL + """
SELECT country, city, reading_date, avg_temperature, valid, n_rows, file_id, line_no FROM daily
"""


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """City-days whose value differs between the first and the last delivery, with both values.

    A delivery is a distinct (file_id, line_no); copies are merged first with
    a partial aggregation, then first and last are the minimum and maximum of
    an (ingested_at, file_id, line_no) ordered struct.
    """
    r = readings(spark, folder)
    k = r.select(
        name_key("country").alias("country"),
        name_key("city").alias("city"),
        reading_date("year", "month", "day").alias("reading_date"),
        "file_id",
        "line_no",
        "ingested_at",
        F.when(is_missing("avg_temperature"), None).otherwise(F.col("avg_temperature")).alias("v"),
    ).where(F.col("reading_date").isNotNull())
    deliveries = k.groupBy("country", "city", "reading_date", "file_id", "line_no").agg(
        F.max("ingested_at").alias("ingested_at"), F.max("v").alias("v")
    )
    order = F.struct("ingested_at", "file_id", "line_no", "v")
    g = deliveries.groupBy("country", "city", "reading_date").agg(
        F.min(order).alias("first"), F.max(order).alias("last"), F.count(F.lit(1)).alias("n_deliveries")
    )
    g = g.where((F.col("n_deliveries") >= 2) & ~F.col("first.v").eqNullSafe(F.col("last.v")))
    return g.select(
        "country",
        "city",
        "reading_date",
        F.col("first.v").alias("first_value"),
        F.col("last.v").alias("last_value"),
        "n_deliveries",
        F.col("first.file_id").alias("first_file_id"),
        F.col("last.file_id").alias("last_file_id"),
    )


CORRECTION_AUDIT_SQL = DAILY_VALUES_SQL + """
, dl AS (SELECT country, city, reading_date, file_id, line_no, max(ingested_at) AS ingested_at,
                max(CASE WHEN avg_temperature = -99 THEN NULL ELSE avg_temperature END) AS v
         FROM keyed WHERE reading_date IS NOT NULL GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY country, city, reading_date ORDER BY ingested_at, file_id, line_no) AS a,
             row_number() OVER (PARTITION BY country, city, reading_date ORDER BY ingested_at DESC, file_id DESC, line_no DESC) AS b,
             count(*) OVER (PARTITION BY country, city, reading_date) AS n FROM dl)
SELECT f.country, f.city, f.reading_date, f.v AS first_value, l.v AS last_value, f.n AS n_deliveries,
       f.file_id AS first_file_id, l.file_id AS last_file_id
FROM o f JOIN o l ON f.country = l.country AND f.city = l.city AND f.reading_date = l.reading_date
WHERE f.a = 1 AND l.b = 1 AND f.n >= 2 AND f.v IS DISTINCT FROM l.v
"""


def readings_to_celsius(spark: SparkSession, folder: str) -> DataFrame:
    """Every readings row in Celsius, unrounded; null for a missing value or the -99 sentinel."""
    r = readings(spark, folder)
    t = F.col("avg_temperature")
    c = F.when(is_missing(t), None).otherwise((t - 32) * 5 / 9)
    return r.select("file_id", "line_no", c.alias("avg_temperature_c"))


READINGS_TO_CELSIUS_SQL = """
SELECT file_id, line_no,
       CASE WHEN avg_temperature IS NULL OR avg_temperature = -99 THEN NULL ELSE (avg_temperature - 32) * 5 / 9 END
         AS avg_temperature_c
FROM readings
"""


# -- matching feed spellings to registered cities ---------------------------

def city_dictionary(cities_df: DataFrame) -> DataFrame:
    """Keyed (country, name) -> city_id, from names first and aliases second.

    A registered name matches when exactly one city carries it.  An alias
    matches only when no registered name has that key and exactly one city
    of the country lists it.  The dictionary has one row per key, so a join
    with it never multiplies rows.
    """
    k = cities_df.select(
        "city_id", name_key("country").alias("ck"), name_key("city").alias("nk"), "aliases"
    )
    direct = k.groupBy("ck", "nk").agg(
        F.min("city_id").alias("city_id"), F.countDistinct("city_id").alias("n")
    ).where("n = 1").select("ck", "nk", "city_id", F.lit(1).alias("priority"))
    all_names = k.select("ck", "nk").distinct()
    alias = k.select("city_id", "ck", F.explode("aliases").alias("a")).select(
        "city_id", "ck", name_key("a").alias("nk")
    )
    alias = alias.join(all_names, ["ck", "nk"], "left_anti")
    alias = alias.groupBy("ck", "nk").agg(
        F.min("city_id").alias("city_id"), F.countDistinct("city_id").alias("n")
    ).where("n = 1").select("ck", "nk", "city_id", F.lit(2).alias("priority"))
    return direct.unionByName(alias).drop("priority")


def normalize_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (country, state, city) spelling of the feeds with its registered city_id and row count.

    Spellings are counted first (a partial aggregation), so only the distinct
    spellings are keyed and matched.
    """
    r = readings(spark, folder)
    sp = r.groupBy("country", "state", "city").agg(F.count(F.lit(1)).alias("n_rows"))
    sp = sp.withColumn("ck", name_key("country")).withColumn("nk", name_key("city"))
    j = sp.join(city_dictionary(cities(spark, folder)), ["ck", "nk"], "left")
    return j.select(
        F.col("country").alias("raw_country"),
        F.col("state").alias("raw_state"),
        F.col("city").alias("raw_city"),
        "city_id",
        "n_rows",
    )


CITY_DICTIONARY_SQL = """
WITH k AS (SELECT city_id, lower(nfc_normalize(trim(country))) AS ck, lower(nfc_normalize(trim(city))) AS nk, aliases
           FROM cities),
direct AS (SELECT ck, nk, min(city_id) AS city_id FROM k GROUP BY ALL HAVING count(DISTINCT city_id) = 1),
al AS (SELECT city_id, ck, lower(nfc_normalize(trim(a))) AS nk FROM (SELECT city_id, ck, unnest(aliases) AS a FROM k)),
alias AS (SELECT ck, nk, min(city_id) AS city_id FROM al
          WHERE (ck, nk) NOT IN (SELECT (ck, nk) FROM k) GROUP BY ALL HAVING count(DISTINCT city_id) = 1),
dict AS (SELECT * FROM direct UNION ALL SELECT * FROM alias)
"""

NORMALIZE_CITY_NAMES_SQL = CITY_DICTIONARY_SQL + """
, sp AS (SELECT country, state, city, count(*) AS n_rows FROM readings GROUP BY ALL)
SELECT sp.country AS raw_country, sp.state AS raw_state, sp.city AS raw_city, dict.city_id, sp.n_rows
FROM sp LEFT JOIN dict ON dict.ck = lower(nfc_normalize(trim(sp.country))) AND dict.nk = lower(nfc_normalize(trim(sp.city)))
"""


def enrich_readings_with_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Every readings row with the id, coordinates and elevation of its registered city (null if none).

    The matching runs on distinct spellings (small), and each readings row
    then meets its spelling's match by an equi-join on the raw spelling.  The
    match table is broadcast when its measured size allows, so the readings
    are joined where they are read instead of being shuffled.
    """
    r = readings(spark, folder)
    sp = r.select("country", "city").distinct()
    sp = sp.withColumn("ck", name_key("country")).withColumn("nk", name_key("city"))
    reg = cities(spark, folder).select("city_id", "latitude", "longitude", "elevation_m")
    m = sp.join(city_dictionary(cities(spark, folder)), ["ck", "nk"]).join(reg, "city_id")
    m = broadcast_if_small(m.select("country", "city", "city_id", "latitude", "longitude", "elevation_m"))
    j = r.select("file_id", "line_no", "country", "city").join(m, ["country", "city"], "left")
    return j.select("file_id", "line_no", "city_id", "latitude", "longitude", "elevation_m")


ENRICH_READINGS_WITH_CITIES_SQL = CITY_DICTIONARY_SQL + """
SELECT r.file_id, r.line_no, c.city_id, c.latitude, c.longitude, c.elevation_m
FROM readings r
LEFT JOIN dict ON dict.ck = lower(nfc_normalize(trim(r.country))) AND dict.nk = lower(nfc_normalize(trim(r.city)))
LEFT JOIN cities c ON c.city_id = dict.city_id
"""


# -- filters and orderings of landed rows -----------------------------------

def sentinel_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Readings rows with a real temperature: not null and not -99 (as a number)."""
    from thermoload.operators.transforms import drop_sentinel

    return drop_sentinel(readings(spark, folder), "avg_temperature")


SENTINEL_FILTER_SQL = """
SELECT * FROM readings WHERE avg_temperature IS NOT NULL AND avg_temperature <> -99
"""


def sort_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Real readings from coldest to warmest (ties: file_id, line_no) with a gapless position.

    The global sort is a range shuffle; the numbering then works per sorted
    partition (see ``number_sorted``), so no step gathers the rows in one task.
    """
    from thermoload.operators.transforms import drop_sentinel, number_sorted, sort_by

    r = readings(spark, folder)
    return number_sorted(sort_by(drop_sentinel(r, "avg_temperature"), "avg_temperature", ("file_id", "line_no")))


SORT_READINGS_SQL = """
SELECT *, row_number() OVER (ORDER BY avg_temperature, file_id, line_no) AS position
FROM readings WHERE avg_temperature IS NOT NULL AND avg_temperature <> -99
"""


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Up to ``n`` readings rows; the scan stops once it has them."""
    from thermoload.operators.transforms import preview

    return preview(readings(spark, folder), n)

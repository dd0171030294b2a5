"""Climate statistics over current daily values.

Each job takes the folder of landed feed tables and returns a DataFrame.  All
of them start from the valid current daily values (``valid_days``) and then
aggregate.  Aggregations on a city, or on a country, run as partial
aggregations before the shuffle, so the hot country (a tenth of all rows)
reaches the final aggregation as one partial row per task rather than as its
raw readings.  Window functions partition by city, city-month or city-year:
each such partition holds at most one row per calendar day, so none grows
with the data.

Every ``*_SQL`` constant is the same result stated in DuckDB SQL over the
tables as views, used to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.operators.daily import DAILY_VALUES_SQL, valid_days
from thermoload.sources.feeds import cities, readings

CITY = ["country", "city"]


def _valid(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    return valid_days(readings(spark, folder), extra)


# -- monthly, yearly, normals ----------------------------------------------

def monthly_city_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean, minimum and maximum of each city, with the number of valid days."""
    v = _valid(spark, folder)
    return v.groupBy(*CITY, "year", "month").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("avg_temperature").alias("avg_temp"),
        F.min("avg_temperature").alias("min_temp"),
        F.max("avg_temperature").alias("max_temp"),
    )


MONTHLY_CITY_STATS_SQL = DAILY_VALUES_SQL + """
SELECT country, city, year, month, count(*) AS n_days, avg(avg_temperature) AS avg_temp,
       min(avg_temperature) AS min_temp, max(avg_temperature) AS max_temp
FROM valid GROUP BY country, city, year, month
"""


def yearly_means(v: DataFrame) -> DataFrame:
    """Per city and year: n_days and avg_temp over the valid days."""
    return v.groupBy(*CITY, "year").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("avg_temperature").alias("avg_temp")
    )


def yearly_city_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Annual mean temperature of each city with the number of valid days behind it."""
    return yearly_means(_valid(spark, folder))


YEARLY_CITY_AVG_SQL = DAILY_VALUES_SQL + """
SELECT country, city, year, count(*) AS n_days, avg(avg_temperature) AS avg_temp
FROM valid GROUP BY country, city, year
"""


def monthly_normals(v: DataFrame) -> DataFrame:
    """Per city and calendar month: n_days and normal_temp over all years."""
    return v.groupBy(*CITY, "month").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("avg_temperature").alias("normal_temp")
    )


def climate_normals(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's normal temperature for each calendar month, over all years on record."""
    return monthly_normals(_valid(spark, folder))


CLIMATE_NORMALS_SQL = DAILY_VALUES_SQL + """
SELECT country, city, month, count(*) AS n_days, avg(avg_temperature) AS normal_temp
FROM valid GROUP BY country, city, month
"""


def daily_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """How far each valid day departs from its city's normal for that calendar month.

    The normal is a window average over the city-month partition, so the
    daily rows are shuffled once and never joined back to an aggregate.
    """
    v = _valid(spark, folder)
    normal = F.avg("avg_temperature").over(Window.partitionBy(*CITY, "month"))
    return v.select(
        *CITY,
        "reading_date",
        "avg_temperature",
        normal.alias("normal_temp"),
    ).withColumn("anomaly", F.col("avg_temperature") - F.col("normal_temp"))


DAILY_ANOMALY_SQL = DAILY_VALUES_SQL + """
SELECT country, city, reading_date, avg_temperature, normal_temp, avg_temperature - normal_temp AS anomaly
FROM (SELECT *, avg(avg_temperature) OVER (PARTITION BY country, city, month) AS normal_temp FROM valid)
"""


def warmest_month_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's warmest and coldest calendar month by its long-term normals (ties: smaller month)."""
    n = monthly_normals(_valid(spark, folder))
    g = n.groupBy(*CITY).agg(
        F.min(F.struct(-F.col("normal_temp"), F.col("month"))).alias("w"),
        F.min(F.struct(F.col("normal_temp"), F.col("month"))).alias("c"),
    )
    return g.select(
        *CITY,
        F.col("w.month").alias("warmest_month"),
        (-F.col("w.col1")).alias("warmest_normal"),
        F.col("c.month").alias("coldest_month"),
        F.col("c.normal_temp").alias("coldest_normal"),
    )


WARMEST_MONTH_PER_CITY_SQL = DAILY_VALUES_SQL + """
, n AS (SELECT country, city, month, avg(avg_temperature) AS normal_temp FROM valid GROUP BY ALL)
SELECT country, city,
       arg_min(month, struct_pack(a := -normal_temp, b := month)) AS warmest_month,
       max(normal_temp) AS warmest_normal,
       arg_min(month, struct_pack(a := normal_temp, b := month)) AS coldest_month,
       min(normal_temp) AS coldest_normal
FROM n GROUP BY country, city
"""


def pivot_city_month(spark: SparkSession, folder: str) -> DataFrame:
    """One row per city and year, with the monthly means in columns m01 to m12.

    The twelve pivot values are given, so Spark needs no extra pass to find them.
    """
    v = _valid(spark, folder)
    p = v.groupBy(*CITY, "year").pivot("month", list(range(1, 13))).agg(F.avg("avg_temperature"))
    return p.select(*CITY, "year", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


PIVOT_CITY_MONTH_SQL = DAILY_VALUES_SQL + """
SELECT country, city, year,
""" + ",\n".join(
    f"  avg(avg_temperature) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13)
) + """
FROM valid GROUP BY country, city, year
"""


def degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly heating and cooling degree days of each city, base 65 degrees Fahrenheit."""
    v = _valid(spark, folder)
    t = F.col("avg_temperature")
    return v.groupBy(*CITY, "year", "month").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum(F.greatest(F.lit(0.0), F.lit(65.0) - t)).alias("hdd"),
        F.sum(F.greatest(F.lit(0.0), t - F.lit(65.0))).alias("cdd"),
    )


DEGREE_DAYS_SQL = DAILY_VALUES_SQL + """
SELECT country, city, year, month, count(*) AS n_days,
       sum(greatest(0.0, 65.0 - avg_temperature)) AS hdd,
       sum(greatest(0.0, avg_temperature - 65.0)) AS cdd
FROM valid GROUP BY country, city, year, month
"""


# -- records and rankings --------------------------------------------------

def record_high_low(spark: SparkSession, folder: str) -> DataFrame:
    """Record high and low of each city, each with the earliest day it was set."""
    v = _valid(spark, folder)
    t = F.col("avg_temperature")
    g = v.groupBy(*CITY).agg(
        F.min(F.struct((-t).alias("neg"), F.col("reading_date"))).alias("hi"),
        F.min(F.struct(t.alias("t"), F.col("reading_date"))).alias("lo"),
    )
    return g.select(
        *CITY,
        (-F.col("hi.neg")).alias("high_temp"),
        F.col("hi.reading_date").alias("high_date"),
        F.col("lo.t").alias("low_temp"),
        F.col("lo.reading_date").alias("low_date"),
    )


RECORD_HIGH_LOW_SQL = DAILY_VALUES_SQL + """
SELECT country, city,
       max(avg_temperature) AS high_temp,
       arg_min(reading_date, struct_pack(a := -avg_temperature, b := reading_date)) AS high_date,
       min(avg_temperature) AS low_temp,
       arg_min(reading_date, struct_pack(a := avg_temperature, b := reading_date)) AS low_date
FROM valid GROUP BY country, city
"""


def hottest_city_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and year, the city with the highest annual mean (ties: smallest city)."""
    y = yearly_means(_valid(spark, folder))
    g = y.groupBy("country", "year").agg(
        F.min(F.struct(-F.col("avg_temp"), F.col("city"), F.col("n_days"))).alias("best"),
        F.count(F.lit(1)).alias("n_cities"),
    )
    return g.select(
        "country",
        F.col("best.city").alias("city"),
        "year",
        (-F.col("best.col1")).alias("avg_temp"),
        F.col("best.n_days").alias("n_days"),
        "n_cities",
    )


HOTTEST_CITY_PER_COUNTRY_YEAR_SQL = DAILY_VALUES_SQL + """
, y AS (SELECT country, city, year, count(*) AS n_days, avg(avg_temperature) AS avg_temp FROM valid GROUP BY ALL)
SELECT country, arg_min(city, struct_pack(a := -avg_temp, b := city)) AS city, year,
       max(avg_temp) AS avg_temp,
       arg_min(n_days, struct_pack(a := -avg_temp, b := city)) AS n_days,
       count(*) AS n_cities
FROM y GROUP BY country, year
"""


def top_hottest_cities(spark: SparkSession, folder: str, k: int = 10, min_days: int = 365) -> DataFrame:
    """The ``k`` warmest cities with at least ``min_days`` valid days (ties: country, city).

    Sort plus limit runs as a per-task top-k merged on the driver; the
    ranking window then only sees those ``k`` rows.
    """
    v = _valid(spark, folder)
    per_city = v.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("avg_temperature").alias("avg_temp")
    ).where(F.col("n_days") >= min_days)
    order = [F.col("avg_temp").desc(), F.col("country").asc(), F.col("city").asc()]
    top = per_city.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *CITY,
        "n_days",
        "avg_temp",
    )


TOP_HOTTEST_CITIES_SQL = DAILY_VALUES_SQL + """
, c AS (SELECT country, city, count(*) AS n_days, avg(avg_temperature) AS avg_temp
        FROM valid GROUP BY ALL HAVING count(*) >= 365)
SELECT CAST(rank AS INT) AS rank, country, city, n_days, avg_temp FROM (
  SELECT *, row_number() OVER (ORDER BY avg_temp DESC, country, city) AS rank FROM c)
WHERE rank <= 10
"""


def median_city_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median daily temperature of each city (mean of the two middle values for even counts)."""
    v = _valid(spark, folder)
    return v.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("n_days"), F.median("avg_temperature").alias("median_temp")
    )


MEDIAN_CITY_TEMPERATURE_SQL = DAILY_VALUES_SQL + """
SELECT country, city, count(*) AS n_days, median(avg_temperature) AS median_temp
FROM valid GROUP BY country, city
"""


def with_p95_threshold(days: DataFrame) -> DataFrame:
    """Valid days with ``threshold``, their city's nearest-rank 95th percentile.

    The threshold is the value at position ceil(0.95 n) of the city's sorted
    valid values, computed with integer arithmetic.
    """
    w = Window.partitionBy(*CITY)
    ranked = days.select(
        "*",
        F.row_number().over(w.orderBy("avg_temperature")).alias("pos"),
        F.count(F.lit(1)).over(w).alias("n"),
    )
    target = F.floor((F.col("n") * 95 + 99) / 100)
    at_target = F.when(F.col("pos") == target, F.col("avg_temperature"))
    return ranked.withColumn("threshold", F.max(at_target).over(w)).drop("pos", "n")


def hot_day_counts_above_p95(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and year, the days strictly above the city's nearest-rank 95th percentile.

    The city window and the per-year aggregation share one partitioning on the city.
    """
    return with_p95_threshold(_valid(spark, folder)).groupBy(*CITY, "year").agg(
        F.first("threshold").alias("threshold"),
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(F.col("avg_temperature") > F.col("threshold"), 1)).alias("n_hot"),
    )


HOT_DAY_COUNTS_ABOVE_P95_SQL = DAILY_VALUES_SQL + """
, r AS (SELECT *, row_number() OVER (PARTITION BY country, city ORDER BY avg_temperature) AS pos,
               count(*) OVER (PARTITION BY country, city) AS n FROM valid),
t AS (SELECT country, city, max(avg_temperature) AS threshold FROM r
      WHERE pos = (n * 95 + 99) // 100 GROUP BY ALL)
SELECT v.country, v.city, v.year, t.threshold, count(*) AS n_days,
       count(*) FILTER (WHERE v.avg_temperature > t.threshold) AS n_hot
FROM valid v JOIN t USING (country, city) GROUP BY v.country, v.city, v.year, t.threshold
"""


def zscore_outliers(spark: SparkSession, folder: str, min_days: int = 10, limit_sd: float = 4.0) -> DataFrame:
    """Valid days more than ``limit_sd`` sample deviations from their city-month mean."""
    v = _valid(spark, folder)
    w = Window.partitionBy(*CITY, "month")
    s = v.select(
        *CITY,
        "reading_date",
        "avg_temperature",
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg("avg_temperature").over(w).alias("mean_temp"),
        F.stddev_samp("avg_temperature").over(w).alias("sd_temp"),
    )
    dev = F.abs(F.col("avg_temperature") - F.col("mean_temp"))
    out = s.where((F.col("n") >= min_days) & (F.col("sd_temp") > 0) & (dev > limit_sd * F.col("sd_temp")))
    return out.select(
        *CITY,
        "reading_date",
        "avg_temperature",
        "mean_temp",
        "sd_temp",
        ((F.col("avg_temperature") - F.col("mean_temp")) / F.col("sd_temp")).alias("z"),
    )


ZSCORE_OUTLIERS_SQL = DAILY_VALUES_SQL + """
, s AS (SELECT *, count(*) OVER w AS n, avg(avg_temperature) OVER w AS mean_temp,
               stddev_samp(avg_temperature) OVER w AS sd_temp
        FROM valid WINDOW w AS (PARTITION BY country, city, month))
SELECT country, city, reading_date, avg_temperature, mean_temp, sd_temp,
       (avg_temperature - mean_temp) / sd_temp AS z
FROM s WHERE n >= 10 AND sd_temp > 0 AND abs(avg_temperature - mean_temp) > 4 * sd_temp
"""


# -- countries and regions -------------------------------------------------

def country_daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean of each country over its cities with a valid value, each city counted once."""
    v = _valid(spark, folder)
    return v.groupBy("country", "reading_date").agg(
        F.count(F.lit(1)).alias("n_cities"), F.avg("avg_temperature").alias("mean_temp")
    )


COUNTRY_DAILY_MEAN_SQL = DAILY_VALUES_SQL + """
SELECT country, reading_date, count(*) AS n_cities, avg(avg_temperature) AS mean_temp
FROM valid GROUP BY country, reading_date
"""


def reporting_cities_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of reporting cities and valid city-days per country and year.

    Counting per city first makes the distinct count a plain two-level aggregation.
    """
    v = _valid(spark, folder)
    per_city = v.groupBy("country", "year", "city").agg(F.count(F.lit(1)).alias("d"))
    return per_city.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n_cities"), F.sum("d").alias("n_city_days")
    )


REPORTING_CITIES_PER_COUNTRY_YEAR_SQL = DAILY_VALUES_SQL + """
SELECT country, year, count(DISTINCT city) AS n_cities, count(*) AS n_city_days
FROM valid GROUP BY country, year
"""


def approx_distinct_cities(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate reporting cities per country and year (HyperLogLog++, relative error ``rsd``)."""
    v = _valid(spark, folder)
    return v.groupBy("country", "year").agg(
        F.approx_count_distinct("city", rsd).alias("n_cities_approx")
    )


def approx_country_percentiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each country's valid daily values.

    The quantile sketch merges partial sketches, so a hot country costs no
    more than the others; its rank error is at most n / ``accuracy``.
    """
    v = _valid(spark, folder)
    g = v.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("avg_temperature", [0.1, 0.5, 0.9], accuracy).alias("p"),
    )
    return g.select(
        "country", "n_values", F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p90")
    )


def region_country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count and coldest value of real readings by region and country as spelled, with subtotals."""
    r = readings(spark, folder)
    t = F.col("avg_temperature")
    ok = r.where(t.isNotNull() & (t != F.lit(-99.0)))
    return ok.rollup("region", "country").agg(F.count(F.lit(1)).alias("n"), F.min(t).alias("lo"))


REGION_COUNTRY_ROLLUP_SQL = """
SELECT region, country, count(*) AS n, min(avg_temperature) AS lo
FROM readings WHERE avg_temperature IS NOT NULL AND avg_temperature <> -99
GROUP BY ROLLUP (region, country)
"""


def country_year_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and valid city-days over every combination of region, country and year."""
    v = _valid(spark, folder, extra=("region",))
    return v.cube("region", "country", "year").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("avg_temperature").alias("avg_temp")
    )


COUNTRY_YEAR_CUBE_SQL = DAILY_VALUES_SQL + """
SELECT region, country, year, count(*) AS n_days, avg(avg_temperature) AS avg_temp
FROM valid GROUP BY CUBE (region, country, year)
"""


# -- trends ----------------------------------------------------------------

def yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of each city's annual mean (previous calendar year only)."""
    y = yearly_means(_valid(spark, folder))
    w = Window.partitionBy(*CITY).orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("avg_temp").over(w))
    out = y.select(*CITY, "year", "avg_temp", prev.alias("prev_avg_temp"))
    return out.withColumn("change", F.col("avg_temp") - F.col("prev_avg_temp"))


YOY_CHANGE_SQL = DAILY_VALUES_SQL + """
, y AS (SELECT country, city, year, avg(avg_temperature) AS avg_temp FROM valid GROUP BY ALL)
SELECT a.country, a.city, a.year, a.avg_temp, b.avg_temp AS prev_avg_temp, a.avg_temp - b.avg_temp AS change
FROM y a LEFT JOIN y b ON a.country = b.country AND a.city = b.city AND b.year = a.year - 1
"""


def warming_trend_slope(spark: SparkSession, folder: str, min_days: int = 300, min_years: int = 3) -> DataFrame:
    """Least-squares trend of each city's annual means (degrees per year) over well-covered years."""
    y = yearly_means(_valid(spark, folder)).where(F.col("n_days") >= min_days)
    g = y.groupBy(*CITY).agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.regr_slope("avg_temp", F.col("year").cast("double")).alias("slope"),
        F.regr_intercept("avg_temp", F.col("year").cast("double")).alias("intercept"),
    )
    return g.where(F.col("n_years") >= min_years)


WARMING_TREND_SLOPE_SQL = DAILY_VALUES_SQL + """
, y AS (SELECT country, city, year, avg(avg_temperature) AS avg_temp FROM valid GROUP BY ALL HAVING count(*) >= 300)
SELECT country, city, CAST(count(*) AS INT) AS n_years, regr_slope(avg_temp, year) AS slope,
       regr_intercept(avg_temp, year) AS intercept
FROM y GROUP BY country, city HAVING count(*) >= 3
"""


def elevation_lapse_rate(spark: SparkSession, folder: str, min_days: int = 365, min_cities: int = 5) -> DataFrame:
    """Least-squares slope of long-term city means on elevation, per country (degrees per metre).

    Registered cities are matched by keyed country and city; a key that two
    registered cities share matches neither.  Both sides of the join are one
    row per city, so Spark may broadcast the registry when it is small.
    """
    v = _valid(spark, folder)
    means = v.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("n"), F.avg("avg_temperature").alias("mean_temp")
    ).where(F.col("n") >= min_days)
    reg = unique_city_keys(cities(spark, folder)).where(F.col("elevation_m").isNotNull())
    j = means.join(reg, CITY)
    g = j.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.regr_slope("mean_temp", F.col("elevation_m").cast("double")).alias("slope"),
    )
    return g.where(F.col("n_cities") >= min_cities)


def unique_city_keys(cities_df: DataFrame) -> DataFrame:
    """Registered cities by keyed (country, city), keeping only keys held by exactly one city."""
    from thermoload.functions.keys import name_key

    k = cities_df.select(
        name_key("country").alias("country"),
        name_key("city").alias("city"),
        "city_id",
        "latitude",
        "longitude",
        "elevation_m",
    )
    w = Window.partitionBy(*CITY)
    return k.withColumn("_n", F.count(F.lit(1)).over(w)).where("_n = 1").drop("_n")


ELEVATION_LAPSE_RATE_SQL = DAILY_VALUES_SQL + """
, m AS (SELECT country, city, avg(avg_temperature) AS mean_temp FROM valid GROUP BY ALL HAVING count(*) >= 365),
reg AS (SELECT lower(nfc_normalize(trim(country))) AS country, lower(nfc_normalize(trim(city))) AS city,
               any_value(elevation_m) AS elevation_m
        FROM cities GROUP BY ALL HAVING count(*) = 1)
SELECT country, count(*) AS n_cities, regr_slope(mean_temp, elevation_m) AS slope
FROM m JOIN reg USING (country, city) WHERE elevation_m IS NOT NULL
GROUP BY country HAVING count(*) >= 5
"""

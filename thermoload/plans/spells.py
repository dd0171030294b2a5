"""Weather events made of several days: frost after early growth, and heat waves that span cities.

Both start from runs of days in one city, which are windows over at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.functions.keys import name_key
from thermoload.operators.components import component_labels
from thermoload.operators.daily import DAILY_VALUES_SQL, valid_days
from thermoload.operators.intervals import join_overlapping
from thermoload.operators.nearby import pairs_within
from thermoload.operators.series import CITY, day_number, number_runs
from thermoload.plans.climate import with_p95_threshold
from thermoload.session import saved
from thermoload.sources.feeds import cities, readings


def frost_after_warm_spell(
    spark: SparkSession, folder: str, growth_above: float = 41.0, min_days: int = 6, frost_at: float = 32.0, within_days: int = 10
) -> DataFrame:
    """Warm spells that start plant growth and are followed by frost, which kills blossom and seedlings.

    A spell is an unbroken run of at least ``min_days`` days above ``growth_above``.  Its frost is the first
    day at or below ``frost_at`` among the ``within_days`` calendar days after it, whatever the days between
    are like.  One frost can follow several spells.
    """
    days = valid_days(readings(spark, folder)).select(*CITY, "reading_date", "avg_temperature")
    ahead = Window.partitionBy(*CITY).orderBy(day_number()).rangeBetween(1, within_days)
    is_frost = F.col("avg_temperature") <= frost_at
    frost = F.first(F.when(is_frost, F.struct("reading_date", "avg_temperature")), ignorenulls=True).over(ahead)
    warm = number_runs(days.withColumn("frost", frost).where(F.col("avg_temperature") > growth_above), F.lit(True))
    spells = warm.groupBy(*CITY, "run_id").agg(
        F.min("reading_date").alias("spell_start"),
        F.max("reading_date").alias("spell_end"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.avg("avg_temperature").alias("spell_mean"),
        F.max_by("frost", "reading_date").alias("frost"),
    )
    return spells.where((F.col("n_days") >= min_days) & F.col("frost").isNotNull()).select(
        *CITY,
        "spell_start",
        "spell_end",
        "n_days",
        "spell_mean",
        F.col("frost.reading_date").alias("frost_date"),
        F.col("frost.avg_temperature").alias("frost_temp"),
    )


FROST_AFTER_WARM_SPELL_SQL = DAILY_VALUES_SQL + """
, warm AS (SELECT *, reading_date - CAST(row_number() OVER (PARTITION BY country, city ORDER BY reading_date) AS INT) AS run
           FROM valid WHERE avg_temperature > 41),
spells AS (SELECT country, city, min(reading_date) AS spell_start, max(reading_date) AS spell_end,
                  CAST(count(*) AS INT) AS n_days, avg(avg_temperature) AS spell_mean
           FROM warm GROUP BY country, city, run HAVING count(*) >= 6)
SELECT s.*, f.reading_date AS frost_date, f.avg_temperature AS frost_temp
FROM spells s JOIN valid f ON f.country = s.country AND f.city = s.city AND f.avg_temperature <= 32
                          AND f.reading_date BETWEEN s.spell_end + 1 AND s.spell_end + 10
QUALIFY row_number() OVER (PARTITION BY s.country, s.city, s.spell_start ORDER BY f.reading_date) = 1
"""


def hot_spells(spark: SparkSession, folder: str, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` days above the city's own 95th percentile.

    Columns: country, city, start_date, end_date, n_days, peak.
    """
    days = with_p95_threshold(valid_days(readings(spark, folder))).where("avg_temperature > threshold")
    runs = number_runs(days.select(*CITY, "reading_date", "avg_temperature"), F.lit(True))
    spells = runs.groupBy(*CITY, "run_id").agg(
        F.min("reading_date").alias("start_date"),
        F.max("reading_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.max("avg_temperature").alias("peak"),
    )
    return spells.where(F.col("n_days") >= min_days).drop("run_id")


def regional_heat_waves(spark: SparkSession, folder: str, km: float = 200.0) -> DataFrame:
    """Hot spells of cities at most ``km`` apart that overlap in time, joined into regional heat waves.

    Spells join directly or through others.  A wave is named by its first spell (then the smallest country
    and city), and a spell without a partner is a wave of its own, as are those of cities without coordinates.
    Spells are numbered, so links and groups are made of numbers and stay small.
    """
    spells = saved(hot_spells(spark, folder).withColumn("spell", F.monotonically_increasing_id()), "hot-spells")
    registered = cities(spark, folder).groupBy(name_key("country").alias("country"), name_key("city").alias("city"))
    places = registered.agg(F.min(F.struct("city_id", "latitude", "longitude")).alias("at")).join(spells.select(*CITY).distinct(), list(CITY), "left_semi")
    near = pairs_within(places.select(F.struct(*CITY).alias("place"), "at.latitude", "at.longitude"), "place", km)

    # each spell is listed under the names of the nearby cities, to meet their spells
    abroad = spells.join(near.select("a.*", "b"), list(CITY)).select(
        F.col("b.country").alias("country"), F.col("b.city").alias("city"), F.col("spell").alias("src"), "start_date", "end_date"
    )
    at_home = spells.select(*CITY, F.col("spell").alias("dst"), F.col("start_date").alias("begins"), F.col("end_date").alias("ends"))
    links = join_overlapping(abroad, at_home, CITY, ("start_date", "end_date"), ("begins", "ends")).select("src", "dst")

    labelled = spells.join(component_labels(links).withColumnRenamed("id", "spell"), "spell", "left")
    waves = labelled.groupBy(F.coalesce("label", "spell").alias("wave")).agg(
        F.min(F.struct("start_date", *CITY)).alias("first"),
        F.max("end_date").alias("end_date"),
        F.count_distinct(F.struct(*CITY)).alias("n_cities"),
        F.sum("n_days").alias("city_days"),
        F.max("peak").alias("peak"),
    )
    return waves.select("first.*", "end_date", "n_cities", "city_days", "peak")

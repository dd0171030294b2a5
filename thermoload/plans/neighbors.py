"""Cities compared with each other: nearest by distance, most similar climate,
co-moving temperature series, groups of co-moving cities and climate clusters.

None of these compares every city with every other.  Nearest and most
similar cities come from the exact block search of ``operators.knn``.  Series
correlation only pairs cities of one (country, state) group.  Each city's days are
first gathered into one row, and the pair sums are matrix products on blocks of about
``block`` cities (pandas inside ``applyInPandas``), so no task holds more than two
blocks of one group, and a pair gives a single row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.functions.keys import name_key
from thermoload.operators import knn
from thermoload.operators.components import connected_components
from thermoload.operators.daily import DAILY_VALUES_SQL, valid_days
from thermoload.operators.series import CITY, day_number
from thermoload.session import saved
from thermoload.sources.feeds import cities, readings

MONTHS = [f"m{m:02d}" for m in range(1, 13)]


# -- nearest registered cities ----------------------------------------------

def nearest_cities_geo(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each registered city with coordinates, its ``k`` nearest others by great-circle distance."""
    c = cities(spark, folder).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    x, y, z = knn.unit_vector("latitude", "longitude")
    pts = c.select("city_id", "latitude", "longitude", x.alias("x"), y.alias("y"), z.alias("z"))
    res = knn.exact_knn(pts, ["city_id"], ["x", "y", "z"], k, knn.haversine_km, knn.km_to_chord)
    return res.select("city_id", "rank", F.col("n_city_id").alias("neighbor_id"), F.col("distance").alias("distance_km"))


NEAREST_CITIES_GEO_SQL = """
WITH c AS (SELECT city_id, radians(latitude) AS la, radians(longitude) AS lo FROM cities
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT a.city_id, b.city_id AS neighbor_id,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((b.la - a.la) / 2), 2)
               + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) AS distance_km
      FROM c a JOIN c b ON a.city_id <> b.city_id),
r AS (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY distance_km, neighbor_id) AS rank FROM p)
SELECT city_id, CAST(rank AS INT) AS rank, neighbor_id, distance_km FROM r WHERE rank <= 5
"""


# -- climate profiles ---------------------------------------------------------

def climate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cities with a normal for all twelve calendar months: country, city, m01..m12."""
    v = valid_days(readings(spark, folder))
    p = v.groupBy("country", "city").pivot("month", list(range(1, 13))).agg(F.avg("avg_temperature"))
    p = p.select("country", "city", *[F.col(str(m)).alias(MONTHS[m - 1]) for m in range(1, 13)])
    return p.where(F.greatest(*[F.col(m).isNull() for m in MONTHS]) == F.lit(False))


def climate_similarity_knn(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each city with twelve normals, the ``k`` cities with the closest profile (Euclidean)."""
    p = climate_profiles(spark, folder)
    proj = knn.seasonal_projection(MONTHS)
    pts = p.select("*", *[c.alias(f"_p{i}") for i, c in enumerate(proj)])
    res = knn.exact_knn(
        pts,
        ["country", "city"],
        ["_p0", "_p1", "_p2"],
        k,
        lambda q, c: knn.euclidean(q, c, MONTHS),
        lambda d: d,
    )
    return res.select(
        "country",
        "city",
        "rank",
        F.col("n_country").alias("neighbor_country"),
        F.col("n_city").alias("neighbor_city"),
        "distance",
    )


CLIMATE_SIMILARITY_KNN_SQL = DAILY_VALUES_SQL + """
, prof AS (SELECT country, city, """ + ", ".join(
    f"avg(avg_temperature) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13)
) + """ FROM valid GROUP BY country, city),
full_ AS (SELECT * FROM prof WHERE """ + " AND ".join(f"m{m:02d} IS NOT NULL" for m in range(1, 13)) + """),
p AS (SELECT a.country, a.city, b.country AS neighbor_country, b.city AS neighbor_city,
             sqrt(""" + " + ".join(f"pow(a.m{m:02d} - b.m{m:02d}, 2)" for m in range(1, 13)) + """) AS distance
      FROM full_ a JOIN full_ b ON NOT (a.country = b.country AND a.city = b.city)),
r AS (SELECT *, row_number() OVER (PARTITION BY country, city ORDER BY distance, neighbor_country, neighbor_city) AS rank
      FROM p)
SELECT country, city, CAST(rank AS INT) AS rank, neighbor_country, neighbor_city, distance FROM r WHERE rank <= 5
"""


def kmeans_city_climate(spark: SparkSession, folder: str, k: int = 6, seed: int = 42) -> DataFrame:
    """Cluster cities by their twelve monthly normals into ``k`` climate types (MLlib k-means).

    Each row: country, city, cluster, the cluster centre's annual mean and
    seasonal range, and the city's distance to its centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from thermoload.session import shared_root

    shared_root(spark)
    # k-means passes over its input once per iteration; the profiles are saved once first.
    p = climate_profiles(spark, folder).checkpoint()
    feats = VectorAssembler(inputCols=MONTHS, outputCol="features").transform(p)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    centres = model.clusterCenters()
    rows = [(i, float(np.mean(c)), float(np.max(c) - np.min(c)), [float(v) for v in c]) for i, c in enumerate(centres)]
    cdf = spark.createDataFrame(rows, "cluster int, centre_mean double, centre_range double, centre array<double>")
    out = model.transform(feats).withColumn("v", vector_to_array("features"))
    out = out.join(F.broadcast(cdf), "cluster")
    dist = F.sqrt(F.aggregate(F.zip_with("v", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    return out.select("country", "city", "cluster", "centre_mean", "centre_range", dist.alias("distance"))


# -- co-moving series -----------------------------------------------------------

def city_states(r: DataFrame) -> DataFrame:
    """Each keyed city's state: trimmed, lower-cased, '' read as null (the largest if rows disagree)."""
    st = F.lower(F.trim("state"))
    k = r.select(name_key("country").alias("country"), name_key("city").alias("city"), F.when(st != "", st).alias("state"))
    return k.groupBy("country", "city").agg(F.max("state").alias("state"))


PAIR_SCHEMA = (
    "country string, state string, city_a string, city_b string, n long, "
    "sx double, sy double, sxx double, syy double, sxy double"
)


def city_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every city with a valid day in one row: country, city, state, and its valid ``days`` (since 1970) with their ``temps``."""
    r = readings(spark, folder)
    days = valid_days(r).select(*CITY, F.struct(day_number().alias("day"), "avg_temperature").alias("at"))
    rows = days.unionByName(city_states(r), allowMissingColumns=True)
    series = rows.groupBy(*CITY).agg(F.max("state").alias("state"), F.sort_array(F.collect_list("at")).alias("at"))
    return saved(series.where(F.size("at") > 0).select(*CITY, "state", F.col("at.day").alias("days"), F.col("at.avg_temperature").alias("temps")), "city-series")


def _pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pair sums of one (country, state, block pair): matrix products over the days."""
    first = min(days[0] for days in pdf["days"])
    width = max(days[-1] for days in pdf["days"]) - first + 1

    def matrix(part):
        x, m = np.zeros((len(part), width)), np.zeros((len(part), width))
        for i, (days, temps) in enumerate(zip(part["days"], part["temps"], strict=True)):
            x[i, days - first] = temps - temps.mean()
            m[i, days - first] = 1.0
        return part["city"].to_numpy(dtype=object), x, m

    same = bool((pdf["role"] == 2).any())
    ln, lx, lm = matrix(pdf[pdf["role"] != 1])
    rn, rx, rm = (ln, lx, lm) if same else matrix(pdf[pdf["role"] == 1])
    n = lm @ rm.T
    ii, jj = np.nonzero(n > 0)
    a, b = ln[ii], rn[jj]
    keep = np.asarray(a < b if same else a != b, dtype=bool)
    ii, jj, a, b = ii[keep], jj[keep], a[keep], b[keep]
    sx, sy = (lx @ rm.T)[ii, jj], (lm @ rx.T)[ii, jj]
    sxx, syy = ((lx * lx) @ rm.T)[ii, jj], (lm @ (rx * rx).T)[ii, jj]
    swap = np.asarray(a > b, dtype=bool)
    return pd.DataFrame(
        {
            "country": pdf["country"].iloc[0],
            "state": pdf["state"].iloc[0],
            "city_a": np.where(swap, b, a),
            "city_b": np.where(swap, a, b),
            "n": n[ii, jj].astype("int64"),
            "sx": np.where(swap, sy, sx),
            "sy": np.where(swap, sx, sy),
            "sxx": np.where(swap, syy, sxx),
            "syy": np.where(swap, sxx, syy),
            "sxy": (lx @ rx.T)[ii, jj],
        }
    )


def _series_pairs(series: DataFrame, block: int) -> DataFrame:
    """``pair_statistics`` of saved city series."""
    named = series.where(F.col("country").isNotNull() & F.col("city").isNotNull())
    blocks = named.groupBy("country", "state").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    same_group = (F.col("s.country") == F.col("g.country")) & F.col("s.state").eqNullSafe(F.col("g.state"))
    placed = named.alias("s").join(blocks.alias("g"), same_group).select("s.*", "blocks", F.pmod(F.xxhash64("s.city"), "blocks").alias("own"))
    # every block meets itself (role 2), later blocks (0) and earlier ones (1)
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    role = F.when(F.col("other") == F.col("own"), 2).when(F.col("other") > F.col("own"), 0).otherwise(1)
    met = other.select(
        "country", "state", "city", "days", "temps", role.alias("role"), F.least("own", "other").alias("ba"), F.greatest("own", "other").alias("bb")
    )
    return met.groupBy("country", "state", "ba", "bb").applyInPandas(_pair_sums, PAIR_SCHEMA)


def pair_statistics(spark: SparkSession, folder: str, block: int = 256) -> DataFrame:
    """Sums for the Pearson correlation of every pair of cities of one (country, state) group
    over the dates valid for both: n, sx, sy, sxx, syy, sxy.

    Values are centred on each city's overall mean first, which leaves the
    correlation unchanged and keeps the sums well conditioned.
    """
    return _series_pairs(city_series(spark, folder), block)


def pearson(n, sx, sy, sxx, syy, sxy, rel: float = 1e-9):
    """Pearson correlation from sums; null when either series has (numerically) zero variance."""
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    cov = n * sxy - sx * sy
    flat_x = vx <= rel * (n * sxx + F.lit(1e-300))
    flat_y = vy <= rel * (n * syy + F.lit(1e-300))
    return F.when(flat_x | flat_y, None).otherwise(cov / F.sqrt(vx * vy))


def _correlations(series: DataFrame, min_common: int, block: int = 256) -> DataFrame:
    s = _series_pairs(series, block).where(F.col("n") >= min_common)
    c = [F.col(x) for x in ("n", "sx", "sy", "sxx", "syy", "sxy")]
    return s.select(
        "country", "state", "city_a", "city_b",
        F.col("n").alias("n_common"),
        pearson(*c).alias("correlation"),
    )


def city_pair_correlation(spark: SparkSession, folder: str, min_common: int = 180) -> DataFrame:
    """Pearson correlation of daily values for pairs of cities in one country and state group."""
    return _correlations(city_series(spark, folder), min_common)


CITY_PAIR_CORRELATION_SQL = DAILY_VALUES_SQL + """
, st AS (SELECT lower(nfc_normalize(trim(country))) AS country, lower(nfc_normalize(trim(city))) AS city,
                max(nullif(lower(trim(state)), '')) AS st FROM readings GROUP BY 1, 2),
v AS (SELECT valid.*, st.st FROM valid JOIN st USING (country, city)),
p AS (SELECT a.country, a.st AS state, a.city AS city_a, b.city AS city_b, count(*) AS n_common,
             corr(a.avg_temperature, b.avg_temperature) AS correlation,
             stddev_pop(a.avg_temperature) AS sa, stddev_pop(b.avg_temperature) AS sb
      FROM v a JOIN v b ON a.country = b.country AND a.st IS NOT DISTINCT FROM b.st
                       AND a.reading_date = b.reading_date AND a.city < b.city
      GROUP BY ALL)
SELECT country, state, city_a, city_b, n_common,
       CASE WHEN sa = 0 OR sb = 0 THEN NULL ELSE correlation END AS correlation
FROM p WHERE n_common >= 180
"""


def correlated_city_groups(
    spark: SparkSession, folder: str, min_common: int = 180, min_corr: float = 0.95
) -> DataFrame:
    """Connected groups of cities linked by strongly correlated series; singletons stay alone."""
    series = city_series(spark, folder)
    links = _correlations(series, min_common).where(F.col("correlation") >= min_corr)
    edges = links.select(
        F.struct("country", F.col("city_a").alias("city")).alias("src"),
        F.struct("country", F.col("city_b").alias("city")).alias("dst"),
    )
    verts = series.select(F.struct("country", "city").alias("id"))
    comp = connected_components(verts, edges)
    out = comp.select(
        F.col("id.country").alias("country"),
        F.col("id.city").alias("city"),
        F.col("component.city").alias("group_city"),
        F.col("component").alias("_g"),
    )
    size = F.count(F.lit(1)).over(Window.partitionBy("_g"))
    return out.select("country", "city", "group_city", size.alias("group_size"))

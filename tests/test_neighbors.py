"""City comparisons: exact neighbours, series correlation and co-moving groups."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_same, duck_rows
from thermoload.operators import knn
from thermoload.plans import neighbors as nb


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_nearest_cities(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(nb.nearest_cities_geo(spark, folder), folder, nb.NEAREST_CITIES_GEO_SQL)


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_climate_similarity(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(nb.climate_similarity_knn(spark, folder), folder, nb.CLIMATE_SIMILARITY_KNN_SQL)


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_city_pair_correlation(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(nb.city_pair_correlation(spark, folder), folder, nb.CITY_PAIR_CORRELATION_SQL, rel=1e-7)


def test_knn_matches_brute_force_on_clustered_points(spark):
    # Made-up points: a dense cluster, a sparse ring and exact ties.
    pts = [(i, 0.001 * (i % 7), 0.001 * (i // 7)) for i in range(60)]
    pts += [(100 + i, 10.0 * i, 20.0) for i in range(12)]
    pts += [(200, 50.0, 50.0), (201, 51.0, 50.0), (202, 49.0, 50.0)]
    df = spark.createDataFrame(pts, "id long, x double, y double")

    def dist(q, c):
        return F.sqrt(F.pow(F.col(f"{q}.x") - F.col(f"{c}.x"), 2) + F.pow(F.col(f"{q}.y") - F.col(f"{c}.y"), 2))

    got = [tuple(r) for r in knn.exact_knn(df, ["id"], ["x", "y"], 4, dist, lambda d: d).collect()]
    expected = []
    for i, x, y in pts:
        ds = sorted((math.hypot(x - a, y - b), j) for j, a, b in pts if j != i)
        expected += [(i, r + 1, j, d) for r, (d, j) in enumerate(ds[:4])]
    assert_rows_equal(got, expected)


def test_knn_compares_few_pairs_among_copies_and_clusters(spark):
    # Made-up points: 40 clusters of different sizes, and one place with 3,000 copies.
    rng = random.Random(5)
    pts = [(i, i % 40 + rng.gauss(0, 1e-3), (i % 40) ** 2 + rng.gauss(0, 1e-3)) for i in range(2000)]
    pts += [(i, 3.5, 7.5) for i in range(2000, 5000)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    compared = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(distance):
        compared.add(1)
        return distance

    got = {}
    for i, rank, j, d in knn.exact_knn(df, ["id"], ["x", "y"], 3, lambda q, c: counted(knn.euclidean(q, c, ["x", "y"])), lambda d: d).collect():
        got[i, rank] = j, d
    assert compared.value < 100 * len(pts)
    for i, x, y in pts[::97]:
        nearest = sorted((math.sqrt((x - a) ** 2 + (y - b) ** 2), j) for j, a, b in pts if j != i)[:3]
        assert [got[i, rank][0] for rank in (1, 2, 3)] == [j for _, j in nearest]
    assert len(got) == 3 * len(pts)


def test_pair_blocks_give_the_same_sums(spark, odd):
    small_blocks = nb.pair_statistics(spark, odd, block=2)
    one_block = nb.pair_statistics(spark, odd, block=10_000)
    a = [tuple(r) for r in small_blocks.collect()]
    b = [tuple(r) for r in one_block.collect()]
    assert a and len(a) == len(b)
    assert_rows_equal(a, b, rel=1e-7)


def test_correlated_groups_match_union_find(spark, odd):
    got = {(r[0], r[1]): (r[2], r[3]) for r in nb.correlated_city_groups(spark, odd).collect()}
    _, links = duck_rows(odd, nb.CITY_PAIR_CORRELATION_SQL)
    from thermoload.operators.daily import DAILY_VALUES_SQL

    _, cities = duck_rows(odd, DAILY_VALUES_SQL + "SELECT DISTINCT country, city FROM valid")
    parent = {c: c for c in cities}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for country, _, a, b, _, corr in links:
        if corr is not None and corr >= 0.95:
            ra, rb = find((country, a)), find((country, b))
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in cities:
        groups.setdefault(find(c), []).append(c)
    expected = {}
    for members in groups.values():
        low = min(m[1] for m in members)
        for m in members:
            expected[m] = (low, len(members))
    assert got == expected


def test_kmeans_assigns_every_profiled_city(spark, odd):
    k = nb.kmeans_city_climate(spark, odd, k=3)
    assert k.count() == nb.climate_profiles(spark, odd).count()
    assert k.select("cluster").distinct().count() <= 3


def test_a_pair_of_cities_is_summed_once(spark, odd):
    plan = nb.pair_statistics(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInPandas" in plan
    assert "Aggregate" not in plan.split("FlatMapGroupsInPandas")[0]

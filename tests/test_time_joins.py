"""As-of join, overlap join and nearby places against brute force over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from thermoload.operators import asof
from thermoload.operators.asof import asof_join
from thermoload.operators.intervals import join_overlapping
from thermoload.operators.nearby import pairs_within

START = dt.datetime(2015, 1, 1)


def _moment(rng):
    return START + dt.timedelta(hours=12 * rng.randrange(400)) if rng.random() > 0.05 else None


@pytest.mark.parametrize("period_days", [1, 30, 1000])
def test_last_earlier_row(spark, period_days):
    rng = random.Random(period_days)
    left = [(i, rng.choice(["a", "b", "lonely", None]), _moment(rng)) for i in range(200)]
    right = [(rng.choice(["a", "b", None]), _moment(rng), rng.randrange(3), rng.choice([None, 1.0, 2.0, 3.0])) for _ in range(150)]
    right += right[:40]  # copies
    got = asof_join(
        spark.createDataFrame(left, "id int, key string, asked timestamp_ntz"),
        spark.createDataFrame(right, "key string, landed timestamp_ntz, line int, value double"),
        ["key"], "asked", "landed", take=["value"], order=["line"], period_days=period_days,
    )
    assert got.columns == ["id", "key", "asked", "value"]

    def expected(key, asked):
        earlier = [r for r in right if None not in (key, asked, r[1]) and r[0] == key and r[1] <= asked]
        return max(earlier, key=lambda r: (r[1], r[2], r[3] or 0))[3] if earlier else None

    assert {tuple(r) for r in got.collect()} == {(i, key, asked, expected(key, asked)) for i, key, asked in left}
    assert got.count() == len(left)


@pytest.mark.parametrize("bin_days", [1, 10, 400])
def test_overlapping_intervals(spark, bin_days):
    rng = random.Random(bin_days)

    def intervals(n):
        for i in range(n):
            first = dt.date(2015, 1, 1) + dt.timedelta(days=rng.randrange(300))
            last = first + dt.timedelta(days=rng.choice([-2, 0, 1, 5, 60]))
            yield i, rng.choice(["a", "b", None]), first, last if rng.random() > 0.05 else None

    left, right = list(intervals(80)), list(intervals(80))
    joined = join_overlapping(
        spark.createDataFrame(left, "l int, key string, l0 date, l1 date"),
        spark.createDataFrame(right, "r int, key string, r0 date, r1 date"),
        ["key"], ("l0", "l1"), ("r0", "r1"), bin_days,
    )
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    proper = [[r for r in rows if r[1] and r[3] and r[2] <= r[3]] for rows in (left, right)]
    expected = [(a[0], b[0]) for a in proper[0] for b in proper[1] if a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3]]
    assert sorted((r.l, r.r) for r in joined.collect()) == sorted(expected)


@pytest.mark.parametrize("km", [200.0, 3000.0])
def test_places_within_a_distance(spark, km):
    from math import asin, cos, radians, sin, sqrt

    rng = random.Random(7)
    places = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(150)]
    places += [(200 + i, rng.uniform(88, 90), rng.uniform(-180, 180)) for i in range(20)]  # around the pole
    places += [(300 + i, rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179, 180)) for i in range(20)]  # date line

    def distance(a, b):
        la, lo, lb, mo = map(radians, (*a[1:], *b[1:]))
        return 2 * 6371.0 * asin(min(1, sqrt(sin((lb - la) / 2) ** 2 + cos(la) * cos(lb) * sin((mo - lo) / 2) ** 2)))

    table = spark.createDataFrame([*places, (999, None, 1.0)], "id int, latitude double, longitude double")
    expected = [(a[0], b[0]) for a in places for b in places if a[0] < b[0] and distance(a, b) <= km]
    assert sorted((r.a, r.b) for r in pairs_within(table, "id", km).collect()) == sorted(expected)


def test_only_the_history_asked_for_is_ordered(spark, monkeypatch):
    sizes = {}

    def counted(df, name):
        sizes[name] = df.count()
        return df

    monkeypatch.setattr(asof, "saved", counted)
    at = dt.datetime(2020, 1, 1)
    left = spark.createDataFrame([("a", at)], "k string, t timestamp_ntz")
    right = spark.createDataFrame([(k, at, 1) for k in "abcdefgh"], "k string, at timestamp_ntz, v int")
    assert [tuple(r) for r in asof.asof_join(left, right, ["k"], "t", "at", take=["v"]).collect()] == [("a", at, 1)]
    assert sizes["asof-rows"] == 2

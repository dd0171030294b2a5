"""Figures from stored summaries against exact ones, within the error that the sketches allow."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from thermoload.operators.daily import valid_days
from thermoload.plans.summaries import stored_period_summaries


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_every_period(spark, request, tables):
    folder = request.getfixturevalue(tables)
    values, cities = defaultdict(list), defaultdict(set)
    days = valid_days(spark.read.parquet(f"{folder}/readings.parquet"))
    for r in days.select("country", "city", "year", "avg_temperature").collect():
        for key in ((r.country, r.year), (r.country, None), (None, r.year), (None, None)):
            values[key].append(r.avg_temperature)
            cities[key].add((r.country, r.city))
    rows = stored_period_summaries(spark, folder).collect()
    assert len(rows) == len(values) and {(r.country, r.year) for r in rows} == set(values)
    for r in rows:
        key = (r.country, r.year)
        ordered = sorted(values[key])
        assert r.n_values == len(ordered)
        assert abs(r.n_cities_approx - len(cities[key])) <= 0.05 * len(cities[key])
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            lowest, highest = bisect_left(ordered, value) + 1, bisect_right(ordered, value)
            assert lowest <= highest, "not one of the values"
            target, slack = math.ceil(q * len(ordered)), max(1, 0.02 * len(ordered))
            assert lowest - slack <= target <= highest + slack

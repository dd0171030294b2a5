"""Dependent loads: order, shared publication and the weather mart against SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from thermoload.operators import catalog
from thermoload.plans import datamart
from thermoload.plans.loads import stage_dataset
from thermoload.sources.feeds import feed_table

NEEDS = {"b": ["a"], "c": ["a", "b"]}


def stored(spark) -> dict[str, list]:
    return {t: sorted(map(tuple, catalog.read_table(spark, "mart_demo", t).collect())) for t in "abc"}


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_weather_mart_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    staged = [stage_dataset(spark, feed_table(spark, folder, t).drop("aliases"), t) for t in ("readings", "cities", "countries")]
    for _ in range(2):  # a rerun replaces all three tables
        assert_same(datamart.refresh_weather_mart(spark, *staged), folder, datamart.REGION_SUMMARY_SQL)

"""Area-weighted averages: against SQL, and cells at the edges of the map."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from thermoload.operators.grid import area_weighted_mean, cell_index
from thermoload.plans import world


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert assert_same(world.global_monthly_anomaly(spark, folder), folder, world.GLOBAL_MONTHLY_ANOMALY_SQL) > 0


def test_edges_of_the_map(spark):
    points = spark.createDataFrame([(-90.0, -180.0), (-85.0, -175.0), (90.0, 180.0), (89.9, 179.9), (-85.1, -0.1)], "lat double, lon double")
    rows = points.select(cell_index("lat", -90, 90, 5), cell_index(F.col("lon"), -180, 180, 5)).collect()
    assert [tuple(r) for r in rows] == [(0, 0), (1, 1), (35, 71), (35, 71), (0, 35)]


def test_crowded_cells_count_once(spark):
    points = [(1, 2.0, 2.0, 1.0), (1, 3.0, 3.0, 3.0), (1, 62.0, 2.0, 8.0), (1, None, 2.0, 99.0), (1, 2.0, 2.0, None)]
    table = spark.createDataFrame(points, "month int, latitude double, longitude double, change double")
    (row,) = area_weighted_mean(table, "change", ["month"]).collect()
    near, far = math.cos(math.radians(2.5)), math.cos(math.radians(62.5))
    assert tuple(row)[:3] == (1, 3, 2)
    assert row.change == pytest.approx((2 * near + 8 * far) / (near + far))

"""Daily-series jobs against DuckDB SQL, plus checks of the jobs whose output no rule fixes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from thermoload.plans import series as s

CASES = [
    (s.rolling_7day_avg, s.ROLLING_7DAY_AVG_SQL),
    (s.day_spike_detection, s.DAY_SPIKE_DETECTION_SQL),
    (s.stuck_sensor_runs, s.STUCK_SENSOR_RUNS_SQL),
    (s.threshold_spells, s.THRESHOLD_SPELLS_SQL),
    (s.coverage_gaps, s.COVERAGE_GAPS_SQL),
    (s.coverage_report, s.COVERAGE_REPORT_SQL),
    (s.impute_short_gaps, s.IMPUTE_SHORT_GAPS_SQL),
    (s.frost_dates_growing_season, s.FROST_DATES_GROWING_SEASON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("tables", ["odd", "small"])
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), folder, sql)


def test_seasonal_parts_add_up(spark, odd):
    d = s.seasonal_decomposition(spark, odd)
    bad = d.where(F.abs(F.col("trend") + F.col("seasonal") + F.col("residual") - F.col("avg_temperature")) > 1e-9)
    assert bad.count() == 0
    assert d.count() > 0


def test_forecast_beats_climatology_on_held_out_year(spark, data_dir):
    bt = s.forecast_backtest(spark, f"{data_dir}/sf0.01").agg(
        F.sum(F.col("mae_model") * F.col("n_test")).alias("m"),
        F.sum(F.col("mae_normal") * F.col("n_test")).alias("b"),
    ).first()
    assert bt["m"] < bt["b"]


def test_forecast_one_row_per_city(spark, odd):
    f = s.forecast_next_day(spark, odd)
    assert f.count() == f.select("country", "city").distinct().count()
    assert f.where(F.col("forecast").isNull()).count() == 0


def test_changepoints_are_inside_the_series(spark, odd):
    c = s.changepoint_detection(spark, odd, min_shift=0.0, min_t=0.0)
    assert c.where((F.col("months_before") < 12) | (F.col("months_after") < 12)).count() == 0


def test_both_planted_level_shifts_are_found_and_noise_has_none():
    noise = np.random.default_rng(5).normal(0, 1, 144)
    planted = noise + np.repeat([0.0, 6.0, -2.0], [40, 50, 54])
    found = [shift[0] for shift in s.level_shifts(planted, 12, 3.0, 6.0)]
    assert len(found) == 2 and abs(found[0] - 40) <= 1 and abs(found[1] - 90) <= 1
    assert s.level_shifts(noise, 12, 3.0, 6.0) == []
    assert s.level_shifts(noise[:20], 12, 0.0, 0.0) == []


def test_seasonal_trend_is_the_mean_of_the_days_around(spark, odd):
    found = s.seasonal_decomposition(spark, odd, half_window=3)
    assert "RangeFrame, -3, 3" not in found._jdf.queryExecution().executedPlan().toString()
    days = {(row.country, row.city, row.reading_date.toordinal()): row for row in found.collect()}
    assert days
    for (country, city, day), row in days.items():
        near = [days[at].avg_temperature for i in range(-3, 4) if (at := (country, city, day + i)) in days]
        assert row.trend == pytest.approx(sum(near) / len(near))

"""Climate statistics against the same results stated in DuckDB SQL, on the odd and smallest table sets."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from thermoload.plans import climate as c

CASES = [
    (c.monthly_city_stats, c.MONTHLY_CITY_STATS_SQL),
    (c.yearly_city_avg, c.YEARLY_CITY_AVG_SQL),
    (c.climate_normals, c.CLIMATE_NORMALS_SQL),
    (c.daily_anomaly, c.DAILY_ANOMALY_SQL),
    (c.warmest_month_per_city, c.WARMEST_MONTH_PER_CITY_SQL),
    (c.pivot_city_month, c.PIVOT_CITY_MONTH_SQL),
    (c.degree_days, c.DEGREE_DAYS_SQL),
    (c.record_high_low, c.RECORD_HIGH_LOW_SQL),
    (c.hottest_city_per_country_year, c.HOTTEST_CITY_PER_COUNTRY_YEAR_SQL),
    (c.top_hottest_cities, c.TOP_HOTTEST_CITIES_SQL),
    (c.median_city_temperature, c.MEDIAN_CITY_TEMPERATURE_SQL),
    (c.hot_day_counts_above_p95, c.HOT_DAY_COUNTS_ABOVE_P95_SQL),
    (c.zscore_outliers, c.ZSCORE_OUTLIERS_SQL),
    (c.country_daily_mean, c.COUNTRY_DAILY_MEAN_SQL),
    (c.reporting_cities_per_country_year, c.REPORTING_CITIES_PER_COUNTRY_YEAR_SQL),
    (c.region_country_rollup, c.REGION_COUNTRY_ROLLUP_SQL),
    (c.country_year_cube, c.COUNTRY_YEAR_CUBE_SQL),
    (c.yoy_change, c.YOY_CHANGE_SQL),
    (c.warming_trend_slope, c.WARMING_TREND_SLOPE_SQL),
    (c.elevation_lapse_rate, c.ELEVATION_LAPSE_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("tables", ["odd", "small"])
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), folder, sql)


def test_approx_percentiles_within_rank_error(spark, odd):
    from tests.compare import duck_rows
    from thermoload.operators.daily import DAILY_VALUES_SQL

    got = {r["country"]: r for r in c.approx_country_percentiles(spark, odd).collect()}
    _, rows = duck_rows(odd, DAILY_VALUES_SQL + "SELECT country, list(avg_temperature ORDER BY avg_temperature) FROM valid GROUP BY 1")
    assert set(got) == {r[0] for r in rows}
    import math

    for country, values in rows:
        n = len(values)
        g = got[country]
        assert g["n_values"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == g[name]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark, odd):
    from tests.compare import duck_rows
    from thermoload.operators.daily import DAILY_VALUES_SQL

    got = {(r[0], r[1]): r[2] for r in c.approx_distinct_cities(spark, odd).collect()}
    _, rows = duck_rows(odd, DAILY_VALUES_SQL + "SELECT country, year, count(DISTINCT city) FROM valid GROUP BY ALL")
    assert set(got) == {(r[0], r[1]) for r in rows}
    for country, year, exact in rows:
        assert abs(got[(country, year)] - exact) <= 0.05 * exact

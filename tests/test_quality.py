"""Cleaning and matching jobs against DuckDB SQL on the odd and smallest table sets."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck_rows
from thermoload.plans import quality as q

CASES = [
    (q.validate_readings, q.VALIDATE_READINGS_SQL),
    (q.dedupe_exact_rows, q.DEDUPE_EXACT_ROWS_SQL),
    (q.latest_reading_per_day, q.LATEST_READING_PER_DAY_SQL),
    (q.correction_audit, q.CORRECTION_AUDIT_SQL),
    (q.readings_to_celsius, q.READINGS_TO_CELSIUS_SQL),
    (q.normalize_city_names, q.NORMALIZE_CITY_NAMES_SQL),
    (q.enrich_readings_with_cities, q.ENRICH_READINGS_WITH_CITIES_SQL),
    (q.sentinel_filter, q.SENTINEL_FILTER_SQL),
    (q.sort_readings, q.SORT_READINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("tables", ["odd", "small"])
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), folder, sql)


def test_good_rows_are_stored_without_sorting_them_into_folders(spark, odd):
    rows = q.classify_readings(spark.read.parquet(f"{odd}/readings.parquet"))
    stored = q.write_by_reason(rows)
    assert sorted(stored.columns) == sorted(rows.columns)
    assert stored.exceptAll(rows.select(stored.columns)).isEmpty() and stored.count() == rows.count()
    # a folder that rows are sorted into exists only if there are some
    assert q.count_reasons(q.write_by_reason(rows.where("reason IS NULL"))).collect() == []


def test_sort_readings_is_in_order(spark, odd):
    got = [(r["avg_temperature"], r["file_id"], r["line_no"], r["position"]) for r in q.sort_readings(spark, odd).collect()]
    assert [g[3] for g in got] == list(range(1, len(got) + 1))
    assert [g[:3] for g in got] == sorted(g[:3] for g in got)


def test_preview_rows_come_from_readings(spark, odd):
    from collections import Counter

    rows = [tuple(r) for r in q.preview_rows(spark, odd).collect()]
    assert len(rows) == 20
    _, all_rows = duck_rows(odd, "SELECT * FROM readings")
    have = Counter(all_rows)
    for row, n in Counter(rows).items():
        assert have[row] >= n

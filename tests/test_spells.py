"""Frost after warm spells against SQL, and regional heat waves against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_same, duck_rows
from thermoload.plans import spells


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_frost_after_warm_spell(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(spells.frost_after_warm_spell(spark, folder), folder, spells.FROST_AFTER_WARM_SPELL_SQL)


def _waves(hot, linked):
    """Heat waves by search: ``linked`` tells whether two cities are near each other."""
    waves, left = [], set(range(len(hot)))
    while left:
        todo = [left.pop()]
        wave = []
        while todo:
            a = hot[todo.pop()]
            wave.append(a)
            near = {i for i in left if hot[i][2] <= a[3] and a[2] <= hot[i][3] and linked(a[:2], hot[i][:2])}
            left -= near
            todo += near
        first = min(wave, key=lambda s: (s[2], s[0], s[1]))
        cities = len({s[:2] for s in wave})
        waves.append((first[2], first[0], first[1], max(s[3] for s in wave), cities, sum(s[4] for s in wave), max(s[5] for s in wave)))
    return waves


@pytest.mark.parametrize("tables,km", [("odd", 200.0), ("small", 200.0), ("small", 4000.0)])
def test_regional_heat_waves(spark, request, tables, km):
    folder = request.getfixturevalue(tables)
    hot = [tuple(r) for r in spells.hot_spells(spark, folder).select("country", "city", "start_date", "end_date", "n_days", "peak").collect()]
    _, near = duck_rows(folder, f"""
        WITH c AS (SELECT lower(nfc_normalize(trim(country))) AS country, lower(nfc_normalize(trim(city))) AS city,
                          radians(latitude) AS la, radians(longitude) AS lo
                   FROM cities QUALIFY row_number() OVER (PARTITION BY lower(nfc_normalize(trim(country))),
                                                          lower(nfc_normalize(trim(city))) ORDER BY city_id) = 1)
        SELECT a.country, a.city, b.country, b.city FROM c a, c b
        WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((b.la - a.la) / 2), 2)
              + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) <= {km}""")
    near = {(r[:2], r[2:]) for r in near}
    expected = _waves(hot, lambda a, b: (a, b) in near)
    got = spells.regional_heat_waves(spark, folder, km)
    assert got.columns == ["start_date", "country", "city", "end_date", "n_cities", "city_days", "peak"]
    assert_rows_equal([tuple(r) for r in got.collect()], expected)


def test_waves_are_joined_through_numbers(spark, small, monkeypatch):
    seen, labels = [], spells.component_labels
    monkeypatch.setattr(spells, "component_labels", lambda links: seen.append(links.dtypes) or labels(links))
    spells.regional_heat_waves(spark, small)
    assert seen == [[("src", "bigint"), ("dst", "bigint")]]


def test_hot_spells_are_unbroken(spark, small):
    row = spells.hot_spells(spark, small).agg(F.min("n_days"), F.max(F.datediff("end_date", "start_date") + 1 - F.col("n_days"))).first()
    assert row[0] >= 3 and row[1] == 0


def test_frost_found_across_missing_days(spark, tmp_path):
    # made-up city: seven warm days, a gap, frost on the tenth day after; then six warm days and frost on the eleventh
    day = dt.date(2015, 3, 1)
    values = {i: 50.0 for i in range(7)} | {16: 32.0} | {30 + i: 45.0 for i in range(6)} | {46: 20.0}
    dates = {i: day + dt.timedelta(days=i) for i in values}
    rows = [(1, i, "A", "C", dates[i].year, dates[i].month, dates[i].day, v, dt.datetime(2016, 1, 1)) for i, v in values.items()]
    schema = "file_id long, line_no int, country string, city string, year int, month int, day int, avg_temperature double, ingested_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/readings.parquet")
    (row,) = spells.frost_after_warm_spell(spark, str(tmp_path)).collect()
    assert tuple(row) == ("a", "c", dates[0], dates[6], 7, 50.0, dates[16], 32.0)

"""Streaming jobs on made-up feed rows written into a source folder in two arrivals."""

from __future__ import annotations

import datetime as dt
import uuid


from tests.compare import assert_rows_equal
from thermoload.operators.catalog import location_has_files
from thermoload.session import shared_root
from thermoload.streaming import daily, late, monitor

SCHEMA = (
    "file_id bigint, line_no int, region string, country string, state string, city string, "
    "month int, day int, year int, avg_temperature double, ingested_at timestamp_ntz"
)


def _dirs(spark):
    base = f"{shared_root(spark)}/stream-test-{uuid.uuid4().hex[:8]}"
    return f"{base}/src", f"{base}/out", f"{base}/ck"


def _row(fid, line, country, city, y, m, d, t, ingested):
    return (fid, line, "R", country, None, city, m, d, y, t, ingested)


T0 = dt.datetime(2015, 1, 10, 8, 0)


def test_upsert_latest_wins_across_a_restart(spark):
    src, out, ck = _dirs(spark)
    first = [
        _row(1, 2, "Aland", "Port One", 2015, 1, 1, 30.0, T0),
        _row(1, 3, "Aland", "Port One", 2015, 1, 2, 31.0, T0),
        _row(1, 4, "Aland", "Port One", 2015, 2, 30, 31.0, T0),  # not a real date
    ]
    second = [
        _row(2, 2, "ALAND ", "port one", 2015, 1, 1, -99.0, T0 + dt.timedelta(days=40)),  # correction, sentinel
        _row(3, 2, "Aland", "Port One", 2015, 1, 2, 35.0, T0 - dt.timedelta(days=1)),  # older delivery
    ]
    schema = spark.createDataFrame([], SCHEMA).schema
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        daily.start_city_daily_upsert(spark, src, schema, out, ck).awaitTermination()
    got = [tuple(r) for r in daily.current_values(spark, out).collect()]
    expected = [
        ("aland", "port one", dt.date(2015, 1, 1), None, 2, T0 + dt.timedelta(days=40)),
        ("aland", "port one", dt.date(2015, 1, 2), 31.0, 1, T0),
    ]
    assert_rows_equal(got, expected)


def test_late_rows_go_to_the_side_table(spark):
    src, out, ck = _dirs(spark)
    rows = [
        _row(1, 2, "Aland", "A", 2015, 1, 1, 30.0, dt.datetime(2015, 1, 5)),
        _row(1, 3, "Aland", "B", 2015, 1, 1, 40.0, dt.datetime(2015, 3, 2, 23, 0)),  # 60 days: accepted
        _row(1, 4, "Aland", "C", 2015, 1, 1, 50.0, dt.datetime(2015, 3, 3)),  # 61 days: late
    ]
    schema = spark.createDataFrame([], SCHEMA).schema
    spark.createDataFrame(rows, schema).write.parquet(src)
    means = late.run_late_cutoff(spark, src, schema, out, ck)
    assert [tuple(r) for r in means.collect()] == [("aland", dt.date(2015, 1, 1), 2, 35.0)]
    assert [r["city"] for r in late.late_rows(spark, out).collect()] == ["C"]


def test_months_are_emitted_once_the_watermark_passes(spark):
    src, out, ck = _dirs(spark)
    schema = spark.createDataFrame([], SCHEMA).schema
    jan = [_row(1, i + 2, "Aland", "A", 2015, 1, i + 1, float(i), T0) for i in range(3)]
    later = [_row(2, 2, "Aland", "A", 2015, 6, 1, 70.0, T0)]
    for rows in (jan, later):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        res = monitor.run_event_time_windows(spark, src, schema, out, ck, watermark="62 days")
    got = [tuple(r) for r in res.collect()]
    assert got == [("aland", dt.date(2015, 1, 1), 3, 1.0)]


def test_closed_late_and_open_readings_are_all_valid_ones(spark):
    src, out, ck = _dirs(spark)
    schema = spark.createDataFrame([], SCHEMA).schema
    arrivals = [
        [_row(1, 2, "Aland", "A", 2015, 1, 1, 10.0, T0), _row(1, 3, "Aland", "A", 2015, 1, 2, 20.0, T0)],
        [_row(2, 2, "Aland", "A", 2015, 6, 1, 70.0, T0), _row(2, 3, "Aland", "A", 2015, 1, 3, 30.0, T0)],
        [_row(3, 2, "Aland", "B", 2015, 1, 4, 90.0, T0), _row(3, 3, "Aland", "B", 2015, 1, 5, -99.0, T0)],  # January has closed
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        closed = monitor.run_event_time_windows(spark, src, schema, out, ck, watermark="62 days")
    assert [tuple(r) for r in closed.collect()] == [("aland", dt.date(2015, 1, 1), 3, 20.0)]
    still_open = monitor.country_months(spark, out, closed=False, delay="62 days")
    assert [tuple(r) for r in still_open.collect()] == [("aland", dt.date(2015, 6, 1), 1, 70.0)]
    late = monitor.readings_after_close(spark, out)
    assert late.columns == schema.names
    assert [(r.file_id, r.line_no) for r in late.collect()] == [(3, 2)]


def test_monthly_sums_work_out_names_and_dates_after_adding_up(spark):
    rows = spark.createDataFrame([], SCHEMA)
    plan = monitor.monthly_country_means(rows)._jdf.queryExecution().analyzed().toString()
    per_reading = plan[plan.rindex("Aggregate") :]
    assert "lower(" in plan and "lower(" not in per_reading and "make_timestamp" not in per_reading


def test_arrival_counts_per_hour(spark):
    src, out, ck = _dirs(spark)
    schema = "file_id bigint, uri string, source string, received_at timestamp_ntz, declared_rows bigint, delimiter string, replaces_file_id bigint"
    rows = [
        (1, "u1", "a", dt.datetime(2020, 1, 1, 10, 5), 10, ",", None),
        (2, "u2", "a", dt.datetime(2020, 1, 1, 10, 55), None, ",", 1),
        (3, "u3", "a", dt.datetime(2020, 1, 1, 11, 0), None, ",", None),
    ]
    df = spark.createDataFrame(rows, schema)
    for part in (df.where("file_id < 3"), df.where("file_id >= 3")):
        part.coalesce(1).write.mode("append").parquet(src)
        res = monitor.run_file_arrival_monitor(spark, src, df.schema, out, ck)
    got = sorted(tuple(r) for r in res.collect())
    assert got == [("a", dt.datetime(2020, 1, 1, 10), 2, 1, 10), ("a", dt.datetime(2020, 1, 1, 11), 1, 0, 0)]


def test_snapshots_do_not_change_the_table(spark):
    src, out, ck = _dirs(spark)
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = [_row(i, 2, "Aland", "Port One", 2015, 1, 1 + i % 5, float(i), T0 + dt.timedelta(hours=i)) for i in range(7)]
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).coalesce(1).write.mode("append").parquet(src)
        daily.start_city_daily_upsert(spark, src, schema, out, ck, snapshot_every=2).awaitTermination()
    got = sorted(tuple(r)[2:5] for r in daily.current_values(spark, out).collect())
    expected = {}
    for r in rows:
        d = dt.date(2015, 1, r[7])
        if d not in expected or (r[10], r[0]) > expected[d][1]:
            expected[d] = (r[9], (r[10], r[0]))
    assert got == sorted((d, v, k[1]) for d, (v, k) in expected.items())
    assert location_has_files(spark, f"{out}/snapshots")

"""Alarms for silent cities over made-up rows: raised by the timer, once, and closed after a restart."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from thermoload.session import fresh_dir
from thermoload.streaming import silence
from thermoload.streaming.silence import EVENTS, run_silent_city_alarm

SCHEMA = "country string, city string, ingested_at timestamp_ntz"
START = dt.datetime(2015, 1, 1, 12, 0, 0, 5)


def test_alarm_before_the_city_resumes(spark):
    base = fresh_dir(spark, "silence-test")
    schema = spark.createDataFrame([], SCHEMA).schema

    def land(*rows):
        at = [(" Aland", city, START + dt.timedelta(days=days)) for city, days in rows]
        spark.createDataFrame(at, SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/source")
        out = run_silent_city_alarm(spark, f"{base}/source", schema, f"{base}/target", f"{base}/checkpoint")
        return sorted((r.city, (r.last_seen - START).days, (r.alarm_at - START).days, r.resumed_at and (r.resumed_at - START).days) for r in out.collect())

    assert land(("Quiet", 0), ("Lively", 0), ("Lively", 45)) == []  # exactly 45 days are no silence yet
    assert land(("Lively", 46)) == [("quiet", 0, 45, None)]
    assert land(("Lively", 80)) == [("quiet", 0, 45, None)]
    assert land(("Quiet", 90), ("Lively", 90)) == [("quiet", 0, 45, 90)]
    assert land(("Lively", 200)) == [("lively", 90, 135, 200), ("quiet", 0, 45, 90), ("quiet", 90, 135, None)]
    events = spark.read.schema(EVENTS).parquet(f"{base}/target")
    assert events.where("resumed_at IS NULL").count() == 2


def test_rows_of_a_day_are_combined_before_they_are_grouped():
    seen = [day * silence.DAY_MICROS + i for day in (3, 4) for i in range(500)]
    batch = pa.RecordBatch.from_pydict({"country": ["a"] * 1000, "city": ["b"] * 1000, "seen": seen})
    rows = [r for out in silence._first_and_last(iter([batch])) for r in out.to_pylist()]
    assert [(r["first"], r["last"]) for r in rows] == [(seen[0], seen[499]), (seen[500], seen[999])]

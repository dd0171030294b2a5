"""Partner-feed parsing against a plain-Python parser, and feed reconciliation against DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest

from tests.compare import assert_rows_equal, assert_same, duck_rows
from thermoload.plans import feeds as f

LAYOUTS = {
    ("region", "country", "state", "city", "month", "day", "year", "avgtemperaturec"): ("semicolon_celsius", "C"),
    ("city", "country", "date", "avgtemperature"): ("iso_date", "F"),
    ("region", "country", "state", "city", "month", "day", "year", "avgtemperature"): ("standard", "F"),
}


def count_fields(text, delim):
    inside, n = False, 1
    for ch in text:
        if ch == '"':
            inside = not inside
        elif ch == delim and not inside:
            n += 1
    return n


def split_fields(text, delim):
    out, cur, inside, i = [], [], False, 0
    while i < len(text):
        ch = text[i]
        if inside:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                inside = False
            else:
                cur.append(ch)
        elif ch == '"':
            inside = True
        elif ch == delim:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    out.append("".join(cur))
    return [x.strip() for x in out]


def brute_force_parse(folder):
    _, rows = duck_rows(folder, "SELECT file_id, line_no, line FROM raw_lines")
    files = {}
    for fid, no, line in rows:
        files.setdefault(fid, []).append((no, line))
    headers, ragged, parsed, data_counts = [], [], [], {}
    for fid, lines in files.items():
        lines.sort()
        head = None
        for no, line in lines:
            h = re.sub(r"\s+$", "", line.removeprefix("﻿"))
            if h:
                head = (no, h)
                break
        if head is None:
            continue
        hno, h = head
        delim = ";" if ";" in h else ","
        cols = [re.sub(r'^"(.*)"$', r"\1", c.strip()) for c in h.split(delim)]
        layout, unit = LAYOUTS.get(tuple(c.lower() for c in cols), ("unknown", None))
        headers.append((fid, hno, delim, tuple(cols), layout, unit))
        expected = count_fields(h, delim)
        for no, line in lines:
            body = re.sub(r"\s+$", "", line)
            if no <= hno or not body or body.startswith("#") or body == h:
                continue
            data_counts[fid] = data_counts.get(fid, 0) + 1
            found = count_fields(body, delim)
            if found != expected:
                ragged.append((fid, no, expected, found, line))
                continue
            if layout == "unknown":
                continue
            v = split_fields(body, delim)
            if layout == "iso_date":
                city, country, state = v[0], v[1], None
                try:
                    date = dt.date.fromisoformat(v[2]) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", v[2]) else None
                except ValueError:
                    date = None
                temp = v[3]
            else:
                country, state, city = v[1], (v[2] or None), v[3]
                try:
                    date = dt.date(int(v[6]), int(v[4]), int(v[5]))
                except ValueError:
                    date = None
                temp = v[7]
            t = temp.replace(",", ".") if layout == "semicolon_celsius" else temp
            try:
                x = float(t)
            except ValueError:
                x = None
            if x is not None and (math.isnan(x) or math.isinf(x) or x == -99.0):
                x = None
            if x is not None and layout == "semicolon_celsius":
                x = x * 9 / 5 + 32
            parsed.append((fid, no, country, state, city, date, x))
    return headers, ragged, parsed, data_counts


@pytest.fixture(scope="module")
def expected(odd):
    return brute_force_parse(odd)


def test_detect_feed_layout(spark, odd, expected):
    got = [tuple(r) for r in f.detect_feed_layout(spark, odd).collect()]
    assert_rows_equal(got, expected[0])


def test_quarantine_ragged_lines(spark, odd, expected):
    got = [tuple(r) for r in f.quarantine_ragged_lines(spark, odd).collect()]
    assert_rows_equal(got, expected[1])


def test_parse_raw_feed_lines(spark, odd, expected):
    got = [tuple(r) for r in f.parse_raw_feed_lines(spark, odd).collect()]
    assert_rows_equal(got, expected[2])


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_late_file_report(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(f.late_file_report(spark, folder), folder, f.LATE_FILE_REPORT_SQL)


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_source_quality_scorecard(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(f.source_quality_scorecard(spark, folder), folder, f.SOURCE_QUALITY_SCORECARD_SQL)


def test_feed_file_reconciliation(spark, odd, expected):
    got = {r["file_id"]: tuple(r) for r in f.feed_file_reconciliation(spark, odd).collect()}
    _, files = duck_rows(odd, "SELECT file_id, source, declared_rows FROM feed_files")
    _, std = duck_rows(odd, "SELECT file_id, count(DISTINCT line_no) FROM readings GROUP BY 1")
    actual = dict(std)
    actual.update(expected[3])
    assert len(got) == len(files)
    for fid, source, declared in files:
        n = actual.get(fid, 0)
        status = "undeclared" if declared is None else ("match" if declared == n else "mismatch")
        assert got[fid] == (fid, source, declared, n, status)


def test_unified_daily_readings_one_row_per_city_day(spark, odd):
    u = f.unified_daily_readings(spark, odd)
    n = u.count()
    assert n == u.select("country", "city", "reading_date").distinct().count()
    assert set(r[0] for r in u.select("origin").distinct().collect()) <= {"standard", "partner"}


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_feed_file_reconciliation_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(f.feed_file_reconciliation(spark, folder), folder, f.FEED_FILE_RECONCILIATION_SQL)

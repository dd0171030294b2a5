"""Archives of web pages: every page comes back, copies as revisits, and selections alone."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from thermoload.llm import warc
from thermoload.session import fresh_dir

SCHEMA = "page_id long, url string, html string, key string"
LONG = "<p>" + "é" * 600 + "</p>"

# Made-up pages: copies, nulls in every column, line breaks and header-like text in payloads and addresses.
PAGES = [
    (1, "http://a.example/1", LONG, "x"),
    (2, "http://a.example/2", LONG, None),
    (9, None, LONG, "y"),
    (3, "http://a.example/3\r\nWARC-Type: forged", "short", "x"),
    (4, "http://a.example/4", "short", "x"),
    (5, None, None, None),
    (6, "", "", ""),
    (7, "http://a.example/7", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" * 40, ""),
    (None, "http://a.example/none", LONG, "x"),
    (8, "http://a.example/8", "twice" * 300, "x"),
    (8, "http://a.example/8", "twice" * 300, "x"),
]


@pytest.fixture(scope="module")
def index(spark):
    return warc.write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), fresh_dir(spark, "archives"))


def test_records_equal_the_pages(index):
    got = {(r["key"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in warc.read_records(index).collect()}
    last = {LONG: 9}
    expected = set()
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        other = last.get(html, page_id) if len(data) >= warc.LEAST_REVISIT else page_id
        key = None if page_id is None else str(page_id)
        revisit = other != page_id
        expected.add((key, "revisit" if revisit else "response", str(other) if revisit else None, len(data), hashlib.sha1(data).hexdigest()))
    assert got == expected
    assert index.count() == len(PAGES)


def test_payloads_and_addresses_come_back(index):
    stored = {r["key"]: r for r in warc.read_records(index).where("record_type = 'response'").collect()}
    assert stored["9"]["payload"].decode() == LONG and stored["9"]["url"] is None
    assert stored["7"]["payload"].decode() == PAGES[7][2]
    assert stored["3"]["url"] == "http://a.example/3%20%20WARC-Type:%20forged"


def test_a_selection_is_read_alone(index):
    chosen = warc.read_records(index.where(F.col("url").endswith("/4") | F.col("url").endswith("/1")))
    assert sorted(r["key"] for r in chosen.collect()) == ["1", "4"]
    assert warc.read_records(index.limit(0)).collect() == []


def test_archives_are_plain_gzip_members(index):
    rows = index.orderBy("archive", "offset").collect()
    with gzip.open(rows[0]["archive"].removeprefix("file:")) as file:
        whole = file.read()
    assert whole.count(b"WARC/1.1\r\nWARC-Type: ") == sum(r["archive"] == rows[0]["archive"] for r in rows)


def test_ranges_are_coalesced():
    far = warc.GAP + 100
    assert list(warc._runs(["a", "a", "a", "b"], [0, 50, far, 0], [50, 10, 5, 5])) == [(0, 2), (2, 3), (3, 4)]
    assert list(warc._runs([], [], [])) == []


def test_no_pages(spark):
    empty = warc.write_archives(spark.createDataFrame([], SCHEMA), fresh_dir(spark, "archives"))
    assert warc.read_records(empty).collect() == []

"""The CSV-to-table loader: table lifecycle, guards and CSV edge cases on small files built here."""

from __future__ import annotations

import os
import uuid

import pytest
from thermoload.operators import catalog
from thermoload.operators.catalog import LoadError
from thermoload.session import fresh_dir


def write_text(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def work(spark):
    return fresh_dir(spark, "loader-test").removeprefix("file:")


# A small made-up temperature feed.
FEED = "ReadingId,City,AvgTemperature\n1,Alpha,10.5\n2,Beta,-99\n3,Gamma,\n4,Delta,-99.5\n5,Eps,3.0\n"


def test_files_under_a_location_are_found_by_text():
    files = [f"file:///data/in%20put/part-{i}.csv" for i in range(100_000)]
    assert catalog.files_under(files, "file:/data/in") == []
    assert catalog.files_under(files, "file:/data/in put") == files
    assert catalog.files_under(["s3a://b/x/y.csv"], "s3a://b/x") == ["s3a://b/x/y.csv"]


def test_create_if_absent_leaves_existing_table(spark, work):
    df1 = spark.createDataFrame([(1,), (2,)], "a int")
    df2 = spark.createDataFrame([("x",)], "b string")
    catalog.ensure_database(spark, "demo")
    catalog.drop_table(spark, "demo", "c1")
    loc = f"{work}/c1"
    assert catalog.create_table(spark, df1, "demo", "c1", loc) is True
    assert catalog.create_table(spark, df2, "demo", "c1", loc) is False
    assert sorted(r[0] for r in catalog.read_table(spark, "demo", "c1").collect()) == [1, 2]


@pytest.mark.parametrize("table,folder", [("", "/w/"), ("..", "/w/"), ("ok", "/w/../x")])
def test_bad_names_and_paths(work, table, folder):
    with pytest.raises(LoadError):
        catalog.table_location(f"{work}/store", folder, table)


def test_location_slashes_are_normalised():
    assert catalog.table_location("s3a://bucket/", "//warehouse/demo.db/", "t") == "s3a://bucket/warehouse/demo.db/t"


# -- CSV edge cases ---------------------------------------------------------------

"""File-order loading: results equal the whole-table rules however often the run stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from thermoload.plans import increments as inc
from thermoload.session import fresh_dir
from thermoload.sources.feeds import feed_files, readings


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_incremental_load_matches_distinct_lines(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(inc.incremental_file_load(spark, folder, chunk_size=512), folder, inc.INCREMENTAL_FILE_LOAD_SQL)


@pytest.mark.parametrize("tables", ["odd", "small"])
def test_upsert_by_file_matches_current_values(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(inc.upsert_readings_by_file(spark, folder, chunk_size=512), folder, inc.UPSERT_READINGS_BY_FILE_SQL)


def test_many_stops_give_the_same_table(spark, odd):
    work = fresh_dir(spark, "stops")
    rows, files = readings(spark, odd), feed_files(spark, odd)
    runs = 0
    while inc.load_files_incrementally(spark, rows, files, work, chunk_size=600, stop_after=2):
        runs += 1
    assert runs >= 2
    assert_same(inc.loaded_table(spark, work), odd, inc.INCREMENTAL_FILE_LOAD_SQL)


def test_rerunning_a_finished_load_changes_nothing(spark, small):
    work = fresh_dir(spark, "rerun")
    rows, files = readings(spark, small), feed_files(spark, small)
    inc.load_files_incrementally(spark, rows, files, work, chunk_size=100)
    assert inc.load_files_incrementally(spark, rows, files, work, chunk_size=100) == 0
    assert_same(inc.loaded_table(spark, work), small, inc.INCREMENTAL_FILE_LOAD_SQL)


def test_a_loaded_table_is_read_without_a_shuffle(spark, small):
    """Lines delivered twice land once, also after a run that broke off before it noted its files."""
    work = fresh_dir(spark, "landed-once")
    rows, files = readings(spark, small), feed_files(spark, small)
    rows.withColumn("chunk", F.lit(0)).write.partitionBy("chunk").parquet(f"{work}/landing/run=rbroken")
    inc.load_files_incrementally(spark, rows.unionByName(rows), files, work)
    loaded = inc.loaded_table(spark, work)
    assert "Exchange" not in loaded._jdf.queryExecution().executedPlan().toString()
    assert_same(loaded, small, inc.INCREMENTAL_FILE_LOAD_SQL)

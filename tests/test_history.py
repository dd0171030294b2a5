"""Values as known at earlier moments, against SQL and a hand-written table of late corrections."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from thermoload.operators.history import value_versions, values_known_at
from thermoload.plans import history

CASES = [
    (history.monthly_mean_revisions, history.MONTHLY_MEAN_REVISIONS_SQL),
    (history.reading_history, history.READING_HISTORY_SQL),
]

# Made-up deliveries for 5 January 2015: (file, line, landed, value).
DELIVERIES = [
    (1, 2, dt.datetime(2015, 1, 6), 40.0),
    (1, 2, dt.datetime(2015, 1, 6), 40.0),  # landed twice
    (2, 2, dt.datetime(2015, 1, 9), 40.0),  # repeats the value: no new version
    (3, 2, dt.datetime(2015, 2, 28, 23, 59, 59), -99.0),  # withdrawn just before the first close
    (4, 3, dt.datetime(2015, 3, 1), 41.0),  # two lines of the same moment: the larger decides
    (4, 4, dt.datetime(2015, 3, 1), 42.0),
    (5, 2, dt.datetime(2016, 1, 1), 40.0),  # an old value returns
]


@pytest.fixture()
def deliveries(spark):
    rows = [(f, n, " Aland", "A", 2015, 1, 5, value, at) for f, n, at, value in DELIVERIES]
    rows.append((9, 2, "Aland", "B", 2015, 2, 30, 50.0, dt.datetime(2015, 3, 1)))  # no real date
    schema = (
        "file_id long, line_no int, country string, city string, year int, month int, day int, "
        "avg_temperature double, ingested_at timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("tables", ["odd", "small"])
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_versions_of_a_corrected_day(deliveries):
    rows = value_versions(deliveries).orderBy("version").collect()
    assert [(r.version, r.avg_temperature, r.valid_from, r.file_id) for r in rows] == [
        (1, 40.0, DELIVERIES[0][2], 1),
        (2, None, DELIVERIES[3][2], 3),
        (3, 42.0, DELIVERIES[5][2], 4),
        (4, 40.0, DELIVERIES[6][2], 5),
    ]
    assert [r.valid_to for r in rows] == [*[r.valid_from for r in rows[1:]], None]


def test_values_at_several_moments(deliveries):
    moments = {
        "before": F.lit(dt.datetime(2015, 1, 6)).cast("timestamp_ntz"),  # landing at the moment itself is too late
        "january": F.lit(dt.datetime(2015, 1, 31)).cast("timestamp_ntz"),
        "closed": history.first_close(),
        "spring": F.lit(dt.datetime(2015, 4, 1)).cast("timestamp_ntz"),
        "now": None,
    }
    (row,) = values_known_at(deliveries, moments).collect()
    assert tuple(row)[3:] == (None, 40.0, None, 42.0, 40.0)

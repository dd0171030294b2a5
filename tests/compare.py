"""Compare a Spark result with the same result computed by DuckDB SQL over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "countries",
    "cities",
    "readings",
    "raw_lines",
    "feed_files",
    "load_requests",
)


def duck_rows(folder: str, sql: str, **more_tables: str) -> tuple[list[str], list[tuple]]:
    """The columns and rows of ``sql`` over the tables in ``folder`` and ``more_tables`` (name and Parquet files)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, files in more_tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.3e}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(got, expected, rel: float = 1e-9) -> None:
    """Same multiset of rows; floats compared with a relative tolerance."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    if len(g) != len(e):
        gs, es = Counter(g), Counter(e)
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected; missing {list((es - gs).items())[:5]}; extra {list((gs - es).items())[:5]}"
        )
    for a, b in zip(g, e):
        if not _close(a, b, rel):
            raise AssertionError(f"row differs: got {a}, expected {b}")


def assert_same(spark_df, folder: str, sql: str, rel: float = 1e-9, **more_tables: str) -> int:
    """The Spark DataFrame and the SQL give the same multiset of rows, in the same columns."""
    cols, expected = duck_rows(folder, sql, **more_tables)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert_rows_equal(got, expected, rel)
    return len(got)

"""Per-city daily series: day numbers, neighbours and runs of days.

These are window operations partitioned by city and ordered by date.  After
the current-value step a city holds at most one row per calendar day, so a
partition is bounded by the calendar span (4,383 days for 2010-2021) however
large the feeds grow.  Runs ("gaps and islands") are numbered with a running
sum over the same window, and the grouped aggregation that follows reuses the
city partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CITY = ("country", "city")


def day_number(col: str | Column = "reading_date") -> Column:
    """Days since 1970-01-01, so that consecutive dates differ by one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


def city_window(keys: Sequence[str] = CITY) -> Window:
    return Window.partitionBy(*keys).orderBy("reading_date")


def number_runs(df: DataFrame, same: Column, keys: Sequence[str] = CITY, name: str = "run_id") -> DataFrame:
    """Add a run number per city: a row starts a new run unless it is the next calendar day
    after the previous row and ``same`` (an expression over ``prev_*`` columns) holds."""
    w = city_window(keys)
    d = df.withColumn("_day", day_number())
    d = d.withColumn("_prev_day", F.lag("_day").over(w))
    for c in df.columns:
        if c not in keys and c != "reading_date":
            d = d.withColumn(f"prev_{c}", F.lag(c).over(w))
    cont = (F.col("_prev_day") == F.col("_day") - 1) & same
    start = F.when(cont, 0).otherwise(1)
    d = d.withColumn(name, F.sum(start).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return d.drop(*[c for c in d.columns if c.startswith("prev_") or c in ("_prev_day",)])

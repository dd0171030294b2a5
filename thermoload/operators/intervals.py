"""Overlap join of date intervals through time bins.

An interval is listed under every bin of ``bin_days`` days that it touches, and intervals meet by an
ordinary join on key and bin.  Two long intervals share several bins but are joined in the first of them
only, so no pair has to be removed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.operators.series import day_number


def _binned(rows: DataFrame, span: tuple[str, str], bin_days: int, side: str) -> DataFrame:
    """``rows`` once for each bin they touch; an interval with a null end, or one that ends before it starts, touches none."""
    first, last = (F.floor(day_number(end) / bin_days) for end in span)
    proper = rows.where(F.col(span[0]) <= F.col(span[1]))
    return proper.withColumn(f"_{side}_first", first).withColumn("_bin", F.explode(F.sequence(first, last)))


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    bin_days: int = 30,
) -> DataFrame:
    """Pairs of rows that agree in ``on`` and whose intervals share at least one day, both ends included.

    Apart from ``on`` the two tables must have different column names.  Choose ``bin_days`` near the usual length
    of an interval: much smaller bins repeat rows, much larger ones compare intervals that are far apart.
    """
    pairs = _binned(left, left_span, bin_days, "left").join(_binned(right, right_span, bin_days, "right"), [*on, "_bin"])
    overlap = (F.col(left_span[0]) <= F.col(right_span[1])) & (F.col(right_span[0]) <= F.col(left_span[1]))
    first_common = F.col("_bin") == F.greatest("_left_first", "_right_first")
    return pairs.where(overlap & first_common).drop("_bin", "_left_first", "_right_first")

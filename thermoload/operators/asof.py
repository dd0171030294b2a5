"""As-of join: for each row, the last row of another table at or before its time.

Both tables are laid in one order of time, and the last row of the right one is carried forward to
the left ones.  No row is paired with a range of others, so nothing grows with the product of the two.

A key with a very long history would fill one task.  Its time is therefore cut into periods that are
carried through on their own; what a period starts with comes from a small table of each period's last row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.session import saved


def _all_known(columns: Sequence[str]) -> Column:
    known = F.lit(True)
    for column in columns:
        known = known & F.col(column).isNotNull()
    return known


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    take: Sequence[str],
    order: Sequence[str] = (),
    period_days: int = 30,
) -> DataFrame:
    """Every row of ``left`` with the ``take`` columns of the last ``right`` row of its key at or before its time.

    Of right rows at the same time, the one with the largest ``order`` columns counts, then the one with the
    largest taken values.  A taken null is a value like any other: no earlier row takes its place.  Rows of ``left`` without an
    earlier right row, without a time or with a null in their key get nulls.  ``take`` must not name columns of ``left``.
    """
    left = saved(left, "asof-left")
    row = F.struct(*order, *take)
    # copies of a right row are combined where they are read
    moments = right.where(_all_known([*on, right_time])).groupBy(*on, F.col(right_time).alias("_at")).agg(F.max(row).alias("_row"))
    # only the keys of left rows; an inner join, since Spark would put a semi join before the combining of copies
    moments = moments.join(left.select(*on).distinct(), list(on))
    asking = left.select(*on, F.col(left_time).alias("_at"), F.struct(*left.columns).alias("_left"))
    events = moments.unionByName(asking, allowMissingColumns=True)
    period = F.floor(F.datediff("_at", F.lit("1970-01-01").cast("date")) / period_days)
    events = saved(events.withColumn("_period", period), "asof-rows")

    periods = events.groupBy(*on, "_period").agg(F.max(F.when(F.col("_left").isNull(), F.struct("_at", "_row"))).alias("_last"))
    earlier = Window.partitionBy(*on).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select(*on, "_period", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))

    so_far = Window.partitionBy(*on, "_period").orderBy("_at", F.col("_left").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = events.withColumn("_row", F.last("_row", ignorenulls=True).over(so_far)).where("_left IS NOT NULL")
    found = within.join(carried, [*on, "_period"], "left").withColumn("_row", F.coalesce("_row", "_carried._row"))
    return found.select("_left.*", *[F.col("_row").getField(name).alias(name) for name in take])

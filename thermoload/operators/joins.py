"""Joining a large table to a small one: broadcast only behind a measured size.

A table derived from the data (distinct spellings, per-file summaries) is
small on today's feeds but grows with them, so its size is measured rather
than assumed: it is checkpointed once (the join then reads the saved rows)
and counted.  Under ``max_rows`` it is broadcast, so the large side is joined
where it is read, without a shuffle; above it, the join stays a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.session import shared_root

MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` materialised, marked for broadcast when it has at most ``max_rows`` rows."""
    shared_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    if saved.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(saved)
    return saved

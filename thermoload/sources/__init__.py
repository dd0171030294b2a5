"""Sources and sinks: CSV datasets, the landed feed tables and catalog tables."""
from thermoload.sources.feeds import FEED_TABLES, feed_table

__all__ = [
    "FEED_TABLES",
    "feed_table",
]

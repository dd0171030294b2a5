"""Reading the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoload.sources.feeds import feed_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return feed_table(spark, folder, "documents")

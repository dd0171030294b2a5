"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

The first pass takes no more from a text than its length and its first
characters, and finds the (length, prefix hash) groups that hold several
rows.  Only rows of such groups are compared by their full hash.  Counts are combined where
rows are read, so a text with very many copies moves as a few partial sums.
Rows return to their group by a join with the saved groups, whose large keys adaptive
execution splits.  Joins carry lengths, hashes and row numbers instead of texts.

Texts are equal when identical after lower-casing A-Z.  Of equal texts the row
with the largest key stays; a null key is the smallest, and of rows that agree
in the key as well, one stays.  Null counts as the empty text.  An empty
table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.llm.store import documents
from thermoload.session import saved

#: Characters that the prefix hash covers.
PREFIX = 64


def fold_case(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(folded)


def _described(key: Column, text: Column) -> list[Column]:
    """What the first pass keeps of a row."""
    return [
        key.alias("key"),
        F.length(F.coalesce(text, F.lit(""))).alias("length"),
        F.xxhash64(fold_case(F.substring(text, 1, PREFIX))).alias("prefix"),
    ]


def _digest(text: Column) -> Column:
    return F.sha2(fold_case(text), 256).alias("digest")


def _surviving(rows: DataFrame) -> DataFrame:
    """Those of the described rows that agree in length and prefix hash with another one."""
    groups = rows.groupBy("length", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(saved(groups.drop("n"), "text-groups"), ["length", "prefix"], "left_semi")


def _copies(rows: DataFrame) -> DataFrame:
    """``digest``, ``keep`` (the order of the row that stays) and ``size`` of each text that several rows have."""
    groups = rows.groupBy("digest").agg(F.max("order").alias("keep"), F.count(F.lit(1)).alias("size"))
    return saved(groups.where("size > 1"), "copies")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_key``, ``group_size``, ``kept`` and ``digest``.

    ``digest`` is the SHA-256 of every case-folded text, taken where the text is read; texts are not shuffled.
    """
    order = F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row")).alias("order")
    rows = saved(docs.select(*_described(F.col(key), F.col(text)), _digest(F.col(text)), order), "text-digests")
    joined = rows.join(_copies(_surviving(rows)), "digest", "left")
    return joined.select(
        "key",
        F.when(F.col("keep").isNull(), F.col("key")).otherwise(F.col("keep.key")).alias("keep_key"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("keep").isNull() | (F.col("keep.row") == F.col("order.row"))).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    Of rows that agree in text and key, a hash of all columns decides.  Only texts that survive the first pass are hashed in full.
    """
    whole = F.struct(*[docs[c] for c in docs.columns])
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), whole.alias("doc")), "numbered")
    words, name = F.col("doc").getField(text), F.col("doc").getField(key)
    surviving = saved(_surviving(rows.select("row", *_described(name, words))).select("row"), "surviving")
    order = F.struct(name.alias("key"), F.xxhash64("doc").alias("hash"), "row").alias("order")
    hashed = saved(rows.join(surviving, "row", "left_semi").select("row", _digest(words), order), "text-digests")
    copies = _copies(hashed)
    gone = hashed.join(copies, "digest", "left_semi").join(copies.select("keep.row"), "row", "left_anti").select("row")
    # saved, so that its true size decides whether the texts have to be shuffled
    return rows.join(saved(gone, "exact-copies"), "row", "left_anti").select("doc.*")


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the copy that stays, the number of copies, and the digest of its folded text."""
    found = exact_duplicates(documents(spark, folder))
    return found.select(
        F.col("key").alias("doc_id"),
        F.col("keep_key").alias("keep_id"),
        "group_size",
        "kept",
        F.col("digest").alias("text_sha256"),
    )

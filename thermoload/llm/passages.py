"""Passages that several documents share, found by every run of ``MIN_WORDS`` words in them.

A shared passage is a chain of such runs, each of which another document has too.  Runs
are compared by a hash of all their words, so a passage is found whole, whatever stands
around it and however many variants or copies of it there are.

Most runs occur once, and two steps keep them from being sorted.  Each run is represented by
its minimiser, the short word sequence with the smallest hash near its start, and the
``HEAD`` words from there.  The choice depends on the run alone, so equal runs have equal heads.
A first pass finds the heads that several documents have, and a bitmap of fixed size remembers them.
Only runs with such a head are listed.

For each listed run, the smallest and the largest key tell whether several documents have it.
They are combined before they move.  The runs of a passage with very many copies do meet in one task
when they are then looked up.

Defined results: words are compared as they are.  A null text has no words.  A passage repeated
only inside one document, or in rows of the same key, doesn't count.  An empty table gives no passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.llm.similar_texts import COMMON_BITS, bitmap, is_set
from thermoload.llm.store import documents
from thermoload.llm.words import chunks, hash_words, mix, odd_multipliers, windows
from thermoload.session import saved

#: A shared passage has at least this many words.
MIN_WORDS = 50

#: A minimiser is the smallest of this many neighbouring word sequences; each has ``SEQUENCE`` words.
NEIGHBOURS = 31
SEQUENCE = 4

#: A head starts at the minimiser and ends within the run, wherever in it the minimiser is.
HEAD = MIN_WORDS - NEIGHBOURS + 1


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of ``MIN_WORDS`` words: its hash, its text, its start in the text, its head's hash and the head's word number."""
    words, first = hash_words(texts)
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    left = first[text + 1] - np.arange(len(words))
    at = np.flatnonzero(left >= MIN_WORDS)
    if not len(at):
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, none.view(np.uint64), none
    text = text[at]
    sequences = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    hashes, sequence_first = windows(words, first, SEQUENCE)
    sequences[left >= SEQUENCE] = hashes[np.repeat(counts >= SEQUENCE, np.diff(sequence_first))]
    minimiser = at + np.lib.stride_tricks.sliding_window_view(sequences, NEIGHBOURS).argmin(axis=1)[at]
    heads, head_first = windows(words, first, HEAD)
    shift = head_first[text] - first[text]
    # three stretches as long as a head cover a run
    parts = [heads[shift + at + offset] for offset in (0, HEAD, MIN_WORDS - HEAD)]
    runs = mix(sum(part * factor for part, factor in zip(parts, odd_multipliers(3, 11), strict=True)))
    return runs, text, at - first[text], heads[shift + minimiser], minimiser


def _of_several(rows: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that rows of different keys have."""
    owner = F.xxhash64("key")
    found = rows.select(column, owner.alias("owner")).groupBy(column).agg(F.min("owner").alias("least"), F.max("owner").alias("most"))
    return found.where("least != most").select(column)


def _shared_heads(docs: DataFrame) -> np.ndarray:
    """The bitmap of heads that several documents have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            _, text, _, heads, number = _runs(part.column("text"))
            once = np.unique(number, return_index=True)[1]
            yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(text[once])), pa.array(heads[once].view(np.int64))], ["key", "head"])

    heads = _of_several(docs.mapInArrow(run, f"key {docs.schema['key'].dataType.simpleString()}, head long"), "head")
    bit = F.call_function("shiftrightunsigned", F.col("head"), F.lit(64 - COMMON_BITS)).cast("int")
    return bitmap(np.asarray(heads.select(bit.alias("bit")).distinct().toArrow()["bit"]))


def _listed_runs(docs: DataFrame, heads: np.ndarray) -> DataFrame:
    """key, start and run (its hash) of all runs whose head several documents (very likely) have."""
    shared = docs.sparkSession.sparkContext.broadcast(heads)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            runs, text, start, heads, _ = _runs(part.column("text"))
            listed = is_set(shared.value, heads)
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(text[listed])), pa.array(start[listed].astype(np.int32)), pa.array(runs[listed].view(np.int64))],
                ["key", "start", "run"],
            )

    return docs.mapInArrow(run, f"key {docs.schema['key'].dataType.simpleString()}, start int, run long")


def shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per passage of a document that another document has too: ``key``, ``start`` and ``stop`` (word numbers, from 0)."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    listed = saved(_listed_runs(rows, _shared_heads(rows)), "listed-runs")
    found = listed.join(_of_several(listed, "run"), "run", "left_semi").select("key", "start")
    in_order = Window.partitionBy("key").orderBy("start")
    before = F.lag("start").over(in_order)
    new = F.when(before.isNull() | (F.col("start") > before + MIN_WORDS), 1).otherwise(0)
    passages = found.withColumn("new", new).withColumn("passage", F.sum("new").over(in_order))
    joined = passages.groupBy("key", "passage").agg(F.min("start").alias("start"), (F.max("start") + MIN_WORDS).alias("stop"))
    return joined.select(F.col("key").alias(key), "start", "stop")


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of at least 50 words that two documents share, in each document that has it."""
    return shared_passages(documents(spark, folder)).withColumn("n_words", F.col("stop") - F.col("start"))

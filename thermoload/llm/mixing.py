"""Mixing sources to target weights, by Sainte-Laguë apportionment of equal blocks of words.

Each source's documents lie in shards of about ``SHARD_WORDS`` words, in an
order drawn from a seed, and a shard's words are cut into equal blocks of about
``BLOCK_WORDS``.  The blocks of the whole mix are given out one by one to the
shard with the highest quotient votes / (2 * seats + 1), where a shard's votes are
its part of its source's target.  That gives each shard an integer quota.  A
quota above the shard's blocks takes all of them that often; the rest is spread
over the shard from a seeded start.  How much of a document the mix takes then
follows from its place in the shard, without listing any block.

The seats are found by narrowing down the quotient of the last seat, one
aggregation over the shards at a time; only those sums reach the driver.

Defined results: a null text has no words and is never taken.  Null is a source
of its own.  Equal seeds give equal mixes.  Rows that agree in key and text share
a place in the order, and are told apart arbitrarily without changing what
is taken in sum.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.llm.store import documents
from thermoload.llm.words import chunks, flat_bytes, word_starts
from thermoload.session import saved

SHARD_WORDS = 1 << 18
BLOCK_WORDS = 64

#: The mix holds this multiple of all words, and no source more than ``MOST_REPEATS`` times.
MIX_SHARE = 1.5
MOST_REPEATS = 2


def with_sizes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``size``, its number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text, 1 << 22):
            counts = np.diff(word_starts(*flat_bytes(part.column(text)))[2])
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(counts)], [*(f.name for f in kept), "size"])

    kept = [f for f in docs.schema if f.name != text]
    return docs.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "size long"]))


def set_targets(sources: DataFrame, share: float = MIX_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """``sources`` (source, source_size, weight) with the words to take from each.

    The mix is shared out by weight.  What a source can't give within ``most`` repeats goes to the others by
    weight: in the order of how soon sources are exhausted, the level reached before each is highest at the first
    one that isn't.
    """
    cap = F.col("source_size") * most
    soonest = Window.orderBy(cap / F.col("weight"), F.col("source"))
    before = F.coalesce(F.sum(cap).over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy(F.lit(0))
    level = F.max("level").over(everywhere)
    return (
        sources.withColumn("level", (share * F.sum("source_size").over(everywhere) - before) / still)
        .withColumn("target", F.least(cap.cast("double"), F.col("weight") * level))
        .drop("level")
    )


def _seats(last: Column | float) -> Column:
    """How many of a party's quotients votes / 1, votes / 3, votes / 5... reach the quotient ``last``."""
    return F.floor((F.col("votes") / last + 1) / 2).cast("long")


def apportion(parties: DataFrame, order: list[str]) -> DataFrame:
    """``parties`` with ``seats``: as many in all as the sum of ``votes``, by highest quotients; ties go by ``order``."""
    total, top = parties.agg(F.round(F.sum("votes")).cast("long"), F.max("votes")).first()
    if not total:
        return parties.withColumn("seats", F.lit(0).cast("long"))
    few, many = 2.0 * top, 1e-3  # quotients that give too few seats, and enough
    while few / many > 1 + 1e-12:
        steps = np.geomspace(few, many, 34)[1:-1].tolist()
        given = parties.agg(*[F.sum(_seats(q)) for q in steps]).first()
        enough = next((i for i, n in enumerate(given) if n >= total), len(steps))
        few, many = [few, *steps][enough], [*steps, many][enough]
        if enough < len(steps) and given[enough] == total:
            return parties.withColumn("seats", _seats(many))
    left = total - parties.agg(F.sum(_seats(few))).first()[0]
    tied = parties.where(_seats(many) > _seats(few)).orderBy(*order).limit(left).select(*order, F.lit(1).alias("one"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"t.{c}")) for c in order]
    joined = parties.alias("p").join(tied.alias("t"), same, "left")
    return joined.select("p.*", (_seats(few) + F.coalesce("one", F.lit(0))).alias("seats"))


def _taken_before(place: Column) -> Column:
    """Words taken of the shard's first ``place`` words, in its ``blocks`` parts of a word.

    Of the blocks 0 to i - 1, floor(i * extra / blocks + start) are taken once more than the others.
    """
    words, blocks, extra = F.col("shard_size"), F.col("blocks"), F.col("seats") % F.col("blocks")
    at = F.expr("0").cast("long") + F.floor(place * blocks / words)
    chosen = F.floor((at * extra + F.col("start")) / blocks)
    follows = F.floor(((at + 1) * extra + F.col("start")) / blocks) - chosen
    return chosen * words + follows * (place * blocks - at * words)


def mix(docs: DataFrame, sources: DataFrame, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``docs``: key, source, size.  ``sources``: source, source_size, target.  Returns key, size, source_size, target, taken.
    """
    own = docs.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    shards = F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1))
    drawn = F.xxhash64(F.col("key"), F.lit(seed))
    placed = own.select("key", "d.source", "size", "source_size", "target", drawn.alias("drawn"), F.pmod(drawn, shards).alias("shard"))
    parties = placed.groupBy("source", "shard", "source_size", "target").agg(F.sum("size").alias("shard_size")).where("shard_size > 0")
    blocks = F.greatest(F.round(F.col("shard_size") / BLOCK_WORDS), F.lit(1)).cast("long")
    parties = parties.withColumn("blocks", blocks).withColumn("votes", F.col("target") / F.col("source_size") * F.col("blocks"))
    quotas = apportion(saved(parties, "mix-shards"), ["source", "shard"]).select(
        F.col("source").alias("quota_source"), F.col("shard").alias("quota_shard"), "shard_size", "blocks", "seats",
        F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.col("blocks")).alias("start"),
    )
    in_shard = Window.partitionBy("source", "shard").orderBy("drawn", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    ends = placed.withColumn("stop", F.sum("size").over(in_shard))
    same = F.col("source").eqNullSafe(F.col("quota_source")) & (F.col("shard") == F.col("quota_shard"))
    full = ends.join(quotas, same, "left")
    once_more = F.floor(_taken_before(F.col("stop")) / F.col("blocks")) - F.floor(_taken_before(F.col("stop") - F.col("size")) / F.col("blocks"))
    taken = F.floor(F.col("seats") / F.col("blocks")) * F.col("size") + once_more
    return full.select("key", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def _weighted(sizes: DataFrame) -> DataFrame:
    """The sources with weights 5, 2, 1 repeating in the order of their names, null last, and their targets."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    weight = F.when(turn == 1, 5.0).when(turn == 2, 2.0).otherwise(1.0)
    return saved(set_targets(sources.withColumn("weight", weight)), "mix-sources")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents at one and a half times their words: what each source should give and each document gives."""
    rows = documents(spark, folder).select(F.col("doc_id").alias("key"), "source", "text")
    sizes = saved(with_sizes(rows), "mix-sizes")
    return mix(sizes, _weighted(sizes)).withColumnRenamed("key", "doc_id")


def repeat_to_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` as often as the mix takes them: whole texts, a part of one rounded by a seeded draw; others go."""
    columns = F.struct(*[docs[c] for c in docs.columns])
    rows = saved(docs.select(F.monotonically_increasing_id().alias("key"), F.col(source).alias("source"), F.col(text).alias("text"), columns.alias("row")), "mix-rows")
    sizes = saved(with_sizes(rows.select("key", "source", "text")), "mix-sizes")
    draw = F.pmod(F.xxhash64("key", F.lit("part")), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("taken") / F.col("size") + draw).cast("int")
    picked = mix(sizes, _weighted(sizes)).where("taken > 0").select("key", times.alias("times")).where("times > 0")
    return rows.join(picked, "key").select(F.explode(F.array_repeat("row", F.col("times"))).alias("row")).select("row.*")

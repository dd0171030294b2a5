"""Groups of near-duplicate texts: an exact Jaccard join on word n-grams, split by set size.

A text's set holds its distinct word n-grams.  Two texts link when their sets'
Jaccard similarity reaches a threshold, and linked texts form groups.

Linked sets must share some of their rarest elements, so only those serve as keys:

* Small sets enumerate all pairs (subsets of size two) of their rarest elements.
  Few unrelated sets share such a pair.
* Large sets, with too many pairs, use single elements, and what shares one is an inverted list.
  An element's place in two sets bounds how much they can share, which rules out most pairs in a list.
* The boundary is the size where enumerating pairs costs as much as scanning lists,
  which follows from how often elements occur in the corpus.

Rarity is exact: a first pass counts all elements, and the most common ones are
remembered in a bitmap of fixed size.  Any fixed order gives the same links, so
the bitmap's size changes speed, not results.

A list can hold thousands of copies, so its pairs are never listed.  Each round
compares a list's members with a few pivots, and the links found join members into
groups.  Only members outside the list's largest group become pivots.  A
list is finished when all its members that were not pivots are in one group: no
comparison left could change the groups.

Elements travel between tasks as packed arrays, which take a fraction of the space of rows.

Defined results: A-Z is compared in lower case.  A text with fewer words than n has its whole
sequence as one element.  A null or wordless text has none and links with nothing.
Equal texts always link otherwise.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.llm.store import documents
from thermoload.llm.words import chunks, hash_words, mix, odd_multipliers, windows
from thermoload.operators.components import component_labels
from thermoload.session import saved

#: Bytes of text whose elements are packed together.
CHUNK_BYTES = 1 << 22

#: The bitmap of common elements has 2 ** COMMON_BITS bits; at most a sixteenth of them is set.
COMMON_BITS = 24

#: An element in fewer texts than this is not common.
LEAST_COMMON = 16

#: 64-bit words of a set's outline, a power of two.
OUTLINE = 4

_KEY = np.dtype([("key", "<u8"), ("set", "<i8"), ("size", "<i4"), ("place", "<i4")])


def text_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes in ascending order, and the index of its first one (one more for the end)."""
    hashes, first = windows(*hash_words(texts, fold_case=True), n)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit identity of each set: equal sets, and so equal texts, have the same."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    return mix((sums[first[1:]] - sums[first[:-1]]) + np.diff(first).astype(np.uint64)).view(np.int64)


def outlines(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """OUTLINE 64-bit words for each set.  Each element flips one bit, so outlines differ in no more bits than sets in elements."""
    word, bit = hashes >> np.uint64(6) & np.uint64(OUTLINE - 1), np.uint64(1) << (hashes & np.uint64(63))
    found = np.empty((OUTLINE, len(first) - 1), np.uint64)
    for i in range(OUTLINE):
        flips = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(np.where(word == i, bit, np.uint64(0)))])
        found[i] = flips[first[1:]] ^ flips[first[:-1]]
    return found.view(np.int64)


def _packed(block: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Rows (block, values of that block as bytes)."""
    order = np.argsort(block, kind="stable")
    block, values = block[order], values[order]
    numbers, starts = np.unique(block, return_index=True)
    parts = [part.tobytes() for part in np.split(values, starts[1:])] if len(numbers) else []
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(parts, pa.binary())], ["block", "packed"])


def _unpacked(table: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table["packed"].to_pylist()), kind)


def _blocks(spark: SparkSession) -> int:
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def bitmap(bits: np.ndarray) -> np.ndarray:
    """2 ** COMMON_BITS bits, with those of the given numbers set."""
    found = np.zeros(1 << (COMMON_BITS - 3), np.uint8)
    np.bitwise_or.at(found, bits >> 3, (1 << (7 - (bits & 7))).astype(np.uint8))
    return found


def is_set(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits numbered by the hashes' first COMMON_BITS bits are set."""
    bit = (hashes >> np.uint64(64 - COMMON_BITS)).astype(np.int64)
    return (found[bit >> 3] >> (7 - (bit & 7)) & 1).astype(bool)


def _common(docs: DataFrame, n: int) -> tuple[np.ndarray, float]:
    """The bitmap of common elements, and how long the list of a remaining element is when one is met."""
    blocks = _blocks(docs.sparkSession)

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", CHUNK_BYTES):
            hashes, _ = text_sets(part.column("text"), n)
            yield _packed((hashes % np.uint64(blocks)).astype(np.int32), (hashes >> np.uint64(32)).astype(np.uint32))

    def count(table: pa.Table) -> pa.Table:
        values, counts = np.unique(_unpacked(table, np.dtype("<u4")), return_counts=True)
        often, rest = counts >= LEAST_COMMON, counts[counts < LEAST_COMMON].astype(np.int64)
        bits = np.concatenate([values[often] >> (32 - COMMON_BITS), [0, 0]]).astype(np.int64)
        numbers = np.concatenate([counts[often], [-1, -2]]).astype(np.int64)
        sums = np.concatenate([np.zeros(often.sum()), [(rest**2).sum(), rest.sum()]])
        return pa.table({"bit": bits, "n": numbers, "sum": sums})

    counts = saved(
        docs.select("text").mapInArrow(elements, "block int, packed binary").groupBy("block").applyInArrow(count, "bit long, n long, sum double"),
        "element-counts",
    )
    sums = dict(counts.where("n < 0").groupBy("n").agg(F.sum("sum")).collect())
    scanned = sums.get(-1, 0.0) / max(sums.get(-2, 0.0), 1.0)
    level = F.floor(F.log2("n")).cast("int")
    least, total = 62, 0
    for row in counts.where("n > 0").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > 1 << (COMMON_BITS - 4):
            break
        least = row["level"]
    bits = np.asarray(counts.where(F.col("n") >= F.lit(2**least)).select("bit").distinct().toArrow()["bit"])
    return bitmap(bits), scanned


def _prefix_order(hashes: np.ndarray, first: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The elements of each set, rarest first."""
    return hashes[np.lexsort((hashes, is_set(common, hashes), np.repeat(np.arange(len(first) - 1), np.diff(first))))]


def _keys(hashes: np.ndarray, first: np.ndarray, common: np.ndarray, percent: int, boundary: int) -> np.ndarray:
    """The keys of all sets: (key, set, size, place of the key in the set) records."""
    sizes, ids = np.diff(first), set_ids(hashes, first)
    ordered = _prefix_order(hashes, first, common)
    spare = sizes + (-percent * sizes) // 100  # elements that a linked set may lack
    found = []

    def add(which: np.ndarray, keys: np.ndarray, place: np.ndarray | int = 0) -> None:
        out = np.empty(len(keys), _KEY)
        out["key"], out["set"], out["size"], out["place"] = keys, ids[which], sizes[which], place
        found.append(out)

    large = np.flatnonzero(sizes * 100 > percent * boundary)  # also small ones that a large one may link with
    count = np.minimum(spare[large] + 1, sizes[large])
    which = np.repeat(large, count)
    place = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    add(which, ordered[first[which] + place], place)
    small = np.flatnonzero((sizes <= boundary) & (sizes > 1))  # a set with nothing to spare may still link with a larger one
    a, b = odd_multipliers(2, 5)
    for spared in np.unique(spare[small]):
        which = small[spare[small] == spared]
        i, j = np.triu_indices(spared + 2, 1)
        x, y = ordered[first[which][:, None] + i], ordered[first[which][:, None] + j]
        add(np.repeat(which, len(i)), mix(np.minimum(x, y) * a + np.maximum(x, y) * b).ravel())
    return np.concatenate(found)


def _lists(docs: DataFrame, n: int, percent: int, common: np.ndarray, boundary: int) -> DataFrame:
    """Keys that several sets have: key, set, size, place."""
    blocks, shared = _blocks(docs.sparkSession), docs.sparkSession.sparkContext.broadcast(common)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", CHUNK_BYTES):
            records = np.unique(_keys(*text_sets(part.column("text"), n), shared.value, percent, boundary))
            yield _packed((records["key"] % np.uint64(blocks)).astype(np.int32), records)

    def several(table: pa.Table) -> pa.Table:
        records = _unpacked(table, _KEY)
        records = records[np.lexsort((records["set"], records["key"]))]
        fresh = np.ones(len(records), bool)
        fresh[1:] = (records["key"][1:] != records["key"][:-1]) | (records["set"][1:] != records["set"][:-1])
        records = records[fresh]
        _, back, counts = np.unique(records["key"], return_inverse=True, return_counts=True)
        records = records[counts[back] > 1]
        return pa.table({"key": records["key"].astype(np.int64), "set": records["set"], "size": records["size"], "place": records["place"]})

    packed = docs.select("text").mapInArrow(keys, "block int, packed binary")
    return saved(packed.groupBy("block").applyInArrow(several, "key long, set long, size int, place int"), "shared-keys")


def _with_sets(docs: DataFrame, n: int, lists: DataFrame) -> DataFrame:
    """key, n_elements, set, and the outline and packed elements of texts whose set is (very likely) in a list."""
    bit = F.pmod("set", F.lit(1 << COMMON_BITS))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    words = lists.groupBy((bit / 64).cast("int").alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    wanted = np.zeros(1 << (COMMON_BITS - 6), np.int64)
    wanted[np.asarray(words["word"])] = np.asarray(words["bits"])
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", CHUNK_BYTES):
            hashes, first = text_sets(part.column("text"), n)
            ids, short = set_ids(hashes, first), hashes.astype(np.uint32)
            at = ids & ((1 << COMMON_BITS) - 1)
            listed = ((shared.value[at >> 6] >> (at & 63)) & 1).astype(bool)
            sets = [np.sort(short[a:b]).tobytes() if x else None for a, b, x in zip(first[:-1], first[1:], listed, strict=True)]
            outline = pa.array(outlines(hashes, first).T.tolist(), pa.list_(pa.int64()), mask=~listed)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(np.diff(first)), pa.array(ids), outline, pa.array(sets, pa.binary())],
                ["key", "n_elements", "set", "outline", "elements"],
            )

    kind = docs.schema["key"].dataType.simpleString()
    return saved(docs.mapInArrow(run, f"key {kind}, n_elements long, set long, outline array<long>, elements binary"), "text-sets")


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                a, b = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                both = np.concatenate([a, b])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _sets_in(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """Set and elements of the sets that pairs name, once each.  The others are left where they are read, unless very many are named."""
    named = saved(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "paired-sets")
    return described.select("set", "elements").join(named, "set", "left_semi").groupBy("set").agg(F.first("elements").alias("elements"))


def _grouped(lists: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """(id, label) of all sets that links join to a smaller set."""
    labels, pivots = None, 1
    while True:
        group = F.col("set") if labels is None else F.coalesce("label", "set")
        named = lists if labels is None else lists.join(labels.withColumnRenamed("id", "set"), "set", "left")
        named = named.select("key", "set", "size", "place", "outline", group.alias("group"))
        # each list's groups by size; the largest one's members need no comparison among themselves
        groups = named.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"))
        largest = groups.groupBy("key").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count(F.lit(1)).alias("groups"))
        open_lists = saved(named.join(largest.where("groups > 1"), "key"), "open-lists")
        if open_lists.isEmpty():
            return labels if labels is not None else component_labels(lists.select(F.col("set").alias("src"), F.col("set").alias("dst")))
        outside = open_lists.where(F.col("group") != F.col("largest"))
        turn = F.struct(F.xxhash64("set").alias("turn"), "set", "size", "place", "outline", "group")
        chosen = outside.groupBy("key").agg(F.slice(F.sort_array(F.collect_set(turn)), 1, pivots).alias("pivots")) if pivots > 1 else outside.groupBy("key").agg(F.array(F.min(turn)).alias("pivots"))
        chosen = saved(chosen.select("key", F.explode("pivots").alias("pivot")), "pivots")
        # the shared key's places bound how many elements two sets can share before it and after it
        after = F.least(F.col("size") - F.col("place"), F.col("pivot.size") - F.col("pivot.place"))
        most = F.least("place", "pivot.place") + after
        both = F.col("size") + F.col("pivot.size")
        flipped = sum(F.bit_count(F.col("outline")[i].bitwiseXOR(F.col("pivot.outline")[i])) for i in range(OUTLINE))
        near = (100 * most >= percent * (both - most)) & ((100 + percent) * (both - flipped) >= 2 * percent * both) & (F.col("group") != F.col("pivot.group"))
        pairs = open_lists.join(chosen, "key").where(near).select(F.least("set", "pivot.set").alias("a"), F.greatest("set", "pivot.set").alias("b")).distinct()
        pairs = saved(pairs, "pairs")
        found = saved(linked_pairs(pairs, _sets_in(pairs, described), percent), "links")
        done = chosen.select("key", F.col("pivot.set").alias("set"))
        lists = saved(open_lists.select("key", "set", "size", "place", "outline").join(done, ["key", "set"], "left_anti"), "lists")
        edges = found.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        if labels is not None:
            edges = edges.unionByName(labels.select(F.col("id").alias("src"), F.col("label").alias("dst")))
        labels = component_labels(edges)
        pivots *= 16


def similar_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80, subsets: bool = True
) -> DataFrame:
    """``key``, ``n_elements`` and ``group`` of every row: the smallest key that links reach from it.

    ``n``: words of an element.  ``percent``: the least Jaccard similarity of a link.  Without ``subsets``, sets of
    any size use single elements as keys.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    common, scanned = _common(rows, n)
    # a small set with s spare elements has about (s + 2) ** 2 / 2 pairs, a large one s + 1 lists of that length
    boundary = int(max(0.0, 2 * scanned - 1) * 100 / (100 - percent)) if subsets else 0
    lists = _lists(rows, n, percent, common, boundary)
    members = _with_sets(rows, n, lists)
    described = members.where("elements IS NOT NULL")
    drawn = described.groupBy("set").agg(F.first("outline").alias("outline"))
    labels = _grouped(saved(lists.join(drawn, "set"), "outlined"), described, percent)
    named = saved(
        members.select("key", "n_elements", "set").join(labels.withColumnRenamed("id", "set"), "set", "left").select("key", "n_elements", F.coalesce("label", "set").alias("label")),
        "labelled",
    )
    least = named.where("n_elements > 0").groupBy("label").agg(F.min("key").alias("least"))
    joined = named.join(least, "label", "left")
    return joined.select(F.col("key").alias(key), "n_elements", F.when(F.col("n_elements") > 0, F.col("least")).otherwise(F.col("key")).alias("group"))


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest key; rows without words stay.

    Of rows that share that key, the hash of the text decides, and of rows that agree in both, the hash of all columns.
    Rows are told apart by these values, so the texts are not copied to number them.
    """
    order = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    found = similar_groups(docs.select(order.alias("order"), F.col(text).alias("text")), "order", "text", n, percent)
    rows = found.groupBy("order").agg(F.first("group").alias("group"), F.count(F.lit(1)).alias("n"), F.max("n_elements").alias("n_elements"))
    stays = F.col("group") == F.col("order")
    # saved, so that its true size decides whether the texts have to be shuffled
    special = saved(rows.where(~stays | ((F.col("n") > 1) & (F.col("n_elements") > 0))).select("order", stays.alias("stays")), "near-copies")
    whole = docs.select(order.alias("order"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    single = whole.join(special, "order", "left_anti").select("doc.*")
    repeated = whole.join(special.where("stays"), "order", "left_semi").groupBy("order")
    return single.unionByName(repeated.agg(F.min_by("doc", F.xxhash64("doc")).alias("doc")).select("doc.*"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of 4-word shingles and the smallest doc_id that links of 85% similarity reach."""
    found = similar_groups(documents(spark, folder), n=4, percent=85)
    return found.select("doc_id", F.col("n_elements").alias("n_shingles"), F.col("group").alias("component_id"))

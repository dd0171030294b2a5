"""Spelling variants: words that differ by one character, found with bit-sliced position indexes.

Words are counted over all texts.  Two words are near if one inserted, deleted or replaced
character turns one into the other.  A rare word is taken for a variant of its most frequent near word.

Near words agree in their first or in their last half, so words are grouped by their halves and by
length; nothing else is compared.  The words of a group form an index of bitsets: one for each (position,
letter), with a bit for each word that has that letter there.  A word is looked up by a few bit operations for each
of its letters, which advance three sets at once: words equal so far, words with one letter replaced, and
words with one letter more, whose positions are shifted by one.  One operation covers 64 words.

Groups are split into parts of at most ``PART`` words, and each part is looked up in every part of
its group, so no task holds a whole large group.

Defined results: words are runs of letters from A to z and from À to ÿ (with × and ÷); only A-Z is
lower-cased.  A null text has no words.  Repeated rows each count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.llm.words import chunks
from thermoload.session import saved

LEAST_LENGTH = 6
LEAST_COUNT = 5

#: A word is a variant of a near word that occurs this many times as often.
TIMES_AS_OFTEN = 5

#: Words of a group that are indexed or looked up together.
PART = 1 << 14

#: Words, and characters, of one index in memory.
INDEX_WORDS = 1 << 10
INDEX_CHARS = 1 << 20

#: Distinct words that a task counts before it hands its counts on.
MAX_COUNTED = 500_000

WORD = re.compile("[a-zÀ-ÿ]+")

_PAIRS = "word string, n long, near string, near_n long"


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word``, ``n`` for every word of every text."""

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in chunks(batches, "text"):
            for one in pc.ascii_lower(part.column("text")).to_pylist():
                counts.update(WORD.findall(one or ""))
            if len(counts) > MAX_COUNTED:
                yield batch(counts)
                counts = Counter()
        yield batch(counts)

    parts = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


# -- near words inside a group ----------------------------------------------

def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points, one row a word, padded with zeros."""
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def near_pairs(words: list[str], others: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``words``, place in ``others``) of near words.

    ``words`` have ``length`` letters, ``others`` as many or one more.
    """
    codes = _letters(words, length)
    indexed = np.vstack([_letters(others, length + 1), np.zeros((-len(others) % 64, length + 1), np.uint32)])
    alphabet = np.unique(np.concatenate([codes.ravel(), indexed.ravel(), np.zeros(1, np.uint32)]))
    looked_up = np.searchsorted(alphabet, codes)

    def bitsets(position: int) -> np.ndarray:
        """For each letter, which of the indexed words have it at this position."""
        return np.packbits(indexed[:, position] == alphabet[:, None], axis=1, bitorder="little").view(np.uint64)

    following = bitsets(0)
    equal = np.full((len(words), following.shape[1]), ~np.uint64(0))
    replaced, inserted = np.zeros_like(equal), np.zeros_like(equal)
    for position in range(length):
        letter, now, following = looked_up[:, position], following, bitsets(position + 1)
        here = now[letter]
        inserted = (inserted | equal) & following[letter]
        replaced = (replaced & here) | (equal & ~here)
        equal &= here
    longer = ~following[0]
    near = (replaced & ~longer) | ((inserted | equal) & longer)
    row, unit = np.nonzero(near)
    hit, bit = np.nonzero(np.unpackbits(near[row, unit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    word, other = row[hit], unit[hit] * 64 + bit
    inside = other < len(others)
    return word[inside], other[inside]


class _Words:
    """Words waiting to be compared: the number of their group, the words and their counts."""

    def __init__(self) -> None:
        self.group: list[int] = []
        self.word: list[str] = []
        self.n: list[int] = []

    def add(self, group: int, word: str, n: int) -> None:
        self.group.append(group)
        self.word.append(word)
        self.n.append(n)

    def part(self, start: int, size: int) -> tuple[np.ndarray, list[str], np.ndarray]:
        stop = start + size
        return np.array(self.group[start:stop]), self.word[start:stop], np.array(self.n[start:stop])


def _compared(looked_up: _Words, indexed: _Words, length: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Near words of the same group, in both directions where their lengths differ."""
    size = max(1, min(INDEX_WORDS, INDEX_CHARS // length))
    for i in range(0, len(looked_up.word), size):
        group, words, n = looked_up.part(i, size)
        for j in range(0, len(indexed.word), size):
            other_group, others, other_n = indexed.part(j, size)
            a, b = near_pairs(words, others, length)
            same = group[a] == other_group[b]
            pairs = [
                (words[x], int(n[x]), others[y], int(other_n[y]))
                for x, y in zip(a[same].tolist(), b[same].tolist(), strict=True)
                # words that agree in their first half were found by it already
                if not (last and words[x][: length // 2] == others[y][: length // 2])
            ]
            pairs += [(near, near_n, word, n) for word, n, near, near_n in pairs if len(near) > length]
            if pairs:
                columns = zip(*pairs, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n", "near", "near_n"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words from rows sorted by length, side, half, part, and indexed words before those to look up."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for (length, last), same_length in groupby(rows, key=itemgetter(0, 1)):
        indexed, looked_up = _Words(), _Words()
        for number, (_, group) in enumerate(groupby(same_length, key=itemgetter(2, 3))):
            if len(indexed.word) >= INDEX_WORDS:  # small groups share an index
                yield from _compared(looked_up, indexed, length, last)
                indexed, looked_up = _Words(), _Words()
            for _, _, _, _, look_up, word, n in group:
                (looked_up if look_up else indexed).add(number, word, n)
                if len(looked_up.word) >= PART:
                    yield from _compared(looked_up, indexed, length, last)
                    looked_up = _Words()
        yield from _compared(looked_up, indexed, length, last)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near``, ``near_n`` for every two near words of ``vocabulary`` (``word``, ``n``), in both directions."""
    size = F.char_length("word")
    uses = [  # a word is looked up among words of its length or one letter more
        F.struct((size - shorter).alias("length"), F.lit(last).alias("last"), F.lit(look_up).alias("look_up"))
        for shorter, look_up in ((0, False), (1, False), (0, True))
        for last in (False, True)
    ]
    half = F.floor(F.col("use.length") / 2).cast("int")
    rows = vocabulary.select("word", "n", F.explode(F.array(*uses)).alias("use")).select(
        "use.*", F.when(F.col("use.last"), F.right("word", half)).otherwise(F.left("word", half)).alias("half"), "word", "n"
    )
    keys = ["length", "last", "half"]
    large = rows.where("NOT look_up").groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")).where("parts > 1")
    dealt = rows.join(saved(large, "large-groups"), keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    dealt = dealt.select(*keys, F.explode(F.when(F.col("look_up"), every).otherwise(own)).alias("part"), "look_up", "word", "n")
    return dealt.repartition(*keys, "part").sortWithinPartitions(*keys, "part", "look_up").mapInArrow(_search, _PAIRS)


# -- variants ---------------------------------------------------------------

def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: where following the forms ends.  Each round doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, times: int = TIMES_AS_OFTEN
) -> DataFrame:
    """Every word of at least that length and count: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``form``: its most frequent near word (ties: the first by code points), if that occurs ``times`` times as often.
    ``root``: where following the forms ends, the word itself without one.
    """
    counts = count_words(docs, text).where((F.col("n") >= least_count) & (F.char_length("word") >= least_length))
    vocabulary = saved(counts, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    often = -F.col("best.less") >= times * F.col("n")
    described = saved(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(often, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, -F.col("best.less")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(described.where("form IS NOT NULL"))
    joined = described.join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

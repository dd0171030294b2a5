"""Token counts of whole texts, without keeping the tokens.

Texts of any length are split at white space, which this kind of tokenizer
never joins across.  New words go to the tokenizer in batches of about equal
bytes, and only their lengths are kept; a task remembers the counts of up to
``MAX_KNOWN`` words.

Defined results: a null or empty text has 0 tokens.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.llm.store import documents
from thermoload.llm.words import chunks

#: Bytes of text that the tokenizer gets at once.
BATCH_BYTES = 1 << 18

#: Words whose counts a task remembers.
MAX_KNOWN = 700_000

#: Documents with more tokens than this don't fit a training window.
WINDOW = 2048


class Counter:
    """A tokenizer in one process, and the words it has counted."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, int] = {}
        self.bases: dict[bytes, int] = {}

    def learn(self, words: list[bytes]) -> None:
        """Encode what is new in these words, in batches balanced by bytes."""
        parts = {word: _parts(word) for word in words}
        new = list({part for pair in parts.values() for part in pair if part not in self.bases})
        ends = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        start = 0
        while start < len(new):
            limit = ends[start] - len(new[start]) + BATCH_BYTES
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            coded = self.tokenizer.encode_batch_fast([w.decode() for w in new[start:stop]], add_special_tokens=False)
            self.bases.update(zip(new[start:stop], map(len, coded), strict=True))
            start = stop
        self.known.update((word, sum(map(self.bases.__getitem__, pair))) for word, pair in parts.items())

    def count(self, texts: list[bytes | None]) -> list[int]:
        """Tokens of each text."""
        cut = [(text or b"").split() for text in texts]
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
            self.bases.clear()
        if new := list(set().union(*cut).difference(self.known)):
            self.learn(new)
        return [sum(map(self.known.__getitem__, words)) for words in cut]


def _parts(word: bytes) -> tuple[bytes, ...]:
    """The word in lower case without its final mark, and that mark, where the tokenizer separates them too.

    It does after a plain letter or digit.  Words with '<' may hold special tokens, which depend on case.
    """
    if b"<" in word:
        return (word,)
    word = word.lower()
    if word[-1:] in (b".", b",") and word[-2:-1].isalnum():
        return word[:-1], word[-1:]
    return (word,)


@functools.lru_cache(maxsize=1)
def _counter(definition: str) -> Counter:
    return Counter(definition)


def count_tokens(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row; ``definition``: the tokenizer as JSON text.

    The tokenizer must ignore case, drop white space and split letters from punctuation, so that words can be
    counted by themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for part in chunks(batches, "text"):
            texts = part.column("text").cast(pa.binary())
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            counts = pa.array(counter.count(texts.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("key"), sizes, counts], ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def count_document_tokens(spark: SparkSession, folder: str, definition_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every whole document, and whether it exceeds the training window.

    ``definition_file``: a tokenizer's JSON file; by default word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    path = definition_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    counts = count_tokens(documents(spark, folder), definition)
    return counts.withColumn("over_limit", F.col("n_tokens") > WINDOW)

"""Byte-level BPE encoding and decoding as recursive SQL over token-position rows.

Every task holds a small DuckDB database with the vocabulary's merge table
(left token, right token, merged token).  A text is cut by the split pattern.
A piece that is itself a token keeps that token's id.  Any other becomes one
row per byte.  A recursive query joins neighbouring rows with the merge table
and contracts, in every piece at once, the leftmost pair of the lowest rank,
until no piece has a pair left.  Decoding joins the ids with the vocabulary and
concatenates their bytes in order.

Two shortcuts leave the ids as they are and keep long unbroken pieces cheap.
Such a piece is first cut where no token that occurs in it crosses, since no merge
can cross there either.  And further pairs of the same rank contract in the
same step, unless the merged token could at once take part in a merge of lower
rank (it is then called rash).

Pieces repeat, so a task keeps the ids of those it has seen, up to
``MAX_KNOWN``; beyond it the memory starts afresh and pieces are encoded again.

Defined results: a null or empty text has no ids and decodes to no bytes.  Any
Unicode text round-trips.  Special-token strings are ordinary text.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.llm.store import documents
from thermoload.llm.words import chunks

#: How texts are cut before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a task remembers.
MAX_KNOWN = 200_000

#: Pieces of more bytes take the two shortcuts for long pieces; the ids are the same either way.
LONG_PIECE = 64

#: Bytes of text encoded by one query.
CHUNK_BYTES = 1 << 21

#: Ids decoded by one query.
DECODE_IDS = 500_000

# A row is (part number and byte position in one integer, token).  `best` holds each part's lowest
# merged rank and, among equals, its leftmost position.  A part without a pair is closed.
_CONTRACT = """
WITH RECURSIVE state AS (
  SELECT place, token, TRUE AS open FROM pieces
  UNION ALL (
    WITH near AS (
      SELECT place, token, lead(token) OVER o AS next_token, lead(place) OVER o AS next_place, lag(place) OVER o AS prev_place
      FROM state WHERE open WINDOW o AS (ORDER BY place)),
    best AS (
      SELECT place >> 32 AS part, min((merged::BIGINT << 32) + (place & 4294967295)) AS pick
      FROM near JOIN merges ON pair = (token::BIGINT << 32) + next_token
      WHERE next_place >> 32 = place >> 32 GROUP BY 1),
    picked AS (SELECT part, (part << 32) + (pick & 4294967295)::BIGINT AS pick_place, (pick >> 32)::INTEGER AS merged FROM best)
    SELECT place, CASE WHEN place = pick_place THEN merged ELSE token END, pick_place IS NOT NULL
    FROM near LEFT JOIN picked ON part = place >> 32
    WHERE pick_place IS NULL OR prev_place IS NULL OR prev_place <> pick_place))
SELECT (place >> 32)::INTEGER AS piece, token FROM state WHERE NOT open ORDER BY place
"""

# The same for long parts, in fewer and dearer steps.  `hits` are the places of each part's lowest merged
# rank, numbered within runs of overlapping ones.  Every second place of a run contracts, or only the
# part's leftmost where the merged token is `rash`.
_CONTRACT_LONG = """
WITH RECURSIVE state AS (
  SELECT place, token, TRUE AS open FROM pieces
  UNION ALL (
    WITH near AS (
      SELECT place, token, row_number() OVER o AS nr, lead(token) OVER o AS next_token, lead(place) OVER o AS next_place
      FROM state WHERE open WINDOW o AS (ORDER BY place)),
    pairs AS (
      SELECT place, next_place, nr, merged, rash, min(merged) OVER (PARTITION BY place >> 32) AS lowest
      FROM near JOIN merges ON pair = (token::BIGINT << 32) + next_token WHERE next_place >> 32 = place >> 32),
    hits AS (
      SELECT *, nr - row_number() OVER (ORDER BY nr) AS run, min(place) OVER (PARTITION BY place >> 32) AS leftmost
      FROM pairs WHERE merged = lowest),
    picked AS (
      SELECT place, next_place, merged FROM hits
      QUALIFY CASE WHEN rash THEN place = leftmost ELSE row_number() OVER (PARTITION BY run ORDER BY nr) % 2 = 1 END),
    live AS (SELECT DISTINCT place >> 32 AS part FROM picked)
    SELECT near.place, coalesce(picked.merged, token), part IS NOT NULL
    FROM near LEFT JOIN picked ON near.place = picked.place LEFT JOIN live ON part = near.place >> 32
    WHERE near.place NOT IN (SELECT next_place FROM picked)))
SELECT (place >> 32)::INTEGER AS piece, token FROM state WHERE NOT open ORDER BY place
"""

_DECODE = """
SELECT doc, string_agg(bytes, '' ORDER BY place) AS bytes FROM ids JOIN vocabulary USING (token) GROUP BY doc
"""


class Codec:
    """One vocabulary in one process: its DuckDB tables and the pieces encoded so far."""

    def __init__(self, ranks: bytes, pattern: str):
        vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.vocabulary = vocabulary
        self.single = np.array([vocabulary[bytes([i])] for i in range(256)], dtype=np.int32)
        self.pattern = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        splits = [
            ((left << 32) + right, merged)
            for token, merged in vocabulary.items()
            for i in range(1, len(token))
            if (left := vocabulary.get(token[:i])) is not None and (right := vocabulary.get(token[i:])) is not None
        ]
        pair, merged = (np.array(column, np.int64) for column in zip(*splits, strict=True)) if splits else (np.zeros(0, np.int64),) * 2
        sides = np.concatenate([pair >> 32, pair & 0xFFFFFFFF])
        rash = np.isin(merged, sides[np.tile(merged, 2) < sides])
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self._table("merge_rows", pair=pair, merged=merged.astype(np.int32), rash=pa.array(rash))
        self.db.execute("CREATE TABLE merges AS FROM merge_rows")
        # bytes as the characters of the same numbers, so that SQL text functions can join them
        text = [token.decode("latin-1").replace("\0", "Ā") for token in vocabulary]
        self._table("token_rows", token=pa.array(vocabulary.values(), pa.int32()), bytes=pa.array(text))
        self.db.execute("CREATE TABLE vocabulary AS FROM token_rows")

    def _table(self, name: str, **columns: pa.Array | np.ndarray) -> None:
        self.db.register(name, pa.table(columns))

    @functools.cached_property
    def heads(self) -> set[bytes]:
        """All beginnings of tokens, from two bytes on."""
        return {token[:i] for token in self.vocabulary for i in range(2, len(token) + 1)}

    def parts(self, piece: bytes) -> list[bytes]:
        """The piece, if it is long, cut at every place that no token occurring in it crosses."""
        if len(piece) <= LONG_PIECE:
            return [piece]
        cuts, reach = [0], 1
        for start in range(len(piece)):
            if start >= reach:
                cuts.append(start)
            end = start + 2
            while piece[start:end] in self.heads and end <= len(piece):
                if end > reach and piece[start:end] in self.vocabulary:
                    reach = end
                end += 1
            reach = max(reach, start + 1)
        return [piece[a:b] for a, b in zip(cuts, [*cuts[1:], len(piece)], strict=True)]

    def contract(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, as packed 32-bit integers."""
        coded = [piece.encode() for piece in pieces]
        cut = {piece: self.parts(piece) for piece in coded if piece not in self.vocabulary}
        parts = list({part for found in cut.values() for part in found})
        short, long = ([part for part in parts if (len(part) > LONG_PIECE) == is_long] for is_long in (False, True))
        merged = dict(zip(short, self._merge(short, _CONTRACT), strict=True))
        merged.update(zip(long, self._merge(long, _CONTRACT_LONG), strict=True))
        return [
            b"".join([merged[part] for part in cut[piece]]) if piece in cut else np.int32(self.vocabulary[piece]).tobytes()
            for piece in coded
        ]

    def _merge(self, coded: list[bytes], contract: str) -> list[bytes]:
        """The packed ids of each part, by merging from its single bytes (a part that is a token may end as several)."""
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        raw = np.frombuffer(b"".join(coded), np.uint8)
        within = np.arange(len(raw)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = (np.repeat(np.arange(len(coded)), sizes) << 32) + within
        self._table("pieces", place=place, token=self.single[raw])
        out = self.db.sql(contract).to_arrow_table()
        piece, tokens = out["piece"].to_numpy(), out["token"].to_numpy().astype(np.int32)
        ends = np.searchsorted(piece, np.arange(len(coded) + 1)) * 4
        packed = tokens.tobytes()
        return [packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed."""
        cut = [_units(text, self.pattern) for text in texts]
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        new = list({unit for units in cut for unit in units if unit not in self.known})
        if new:
            split = [self.pattern.findall(unit) for unit in new]
            pieces = {piece: None for parts in split for piece in parts}
            ids = dict(zip(pieces, self.contract(list(pieces)), strict=True))
            self.known.update((unit, b"".join([ids[p] for p in parts])) for unit, parts in zip(new, split, strict=True))
        return [b"".join(map(self.known.__getitem__, units)) for units in cut]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of each run of ``counts`` ids."""
        self._table("ids", doc=np.repeat(np.arange(len(counts)), counts), place=np.arange(len(ids)), token=ids)
        out = [b""] * len(counts)
        for doc, text in self.db.sql(_DECODE).fetchall():
            out[doc] = text.replace("Ā", "\0").encode("latin-1")
        return out


_DOUBLE_SPACE = re.compile(r" \s|\s ")


def _units(text: str, pattern: regex.Pattern) -> list[str]:
    """The text cut before single spaces, where no match of the split pattern crosses; such units repeat often.

    Beside other white space a match can cross a space, so those texts are cut by the pattern itself.
    """
    if pattern.pattern != SPLIT_PATTERN or _DOUBLE_SPACE.search(text):
        return pattern.findall(text)
    head, *rest = text.split(" ")
    return ([head] if head else []) + [" " + part for part in rest]


@functools.lru_cache(maxsize=1)
def _codec(ranks: bytes, pattern: str) -> Codec:
    return Codec(ranks, pattern)


def read_ranks(path: str) -> bytes:
    """The vocabulary file (base64 token and rank on each line), which tasks receive with the query."""
    with open(path, "rb") as file:
        return file.read()


def encode(
    docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", pattern: str = SPLIT_PATTERN, decoded: str | None = None
) -> DataFrame:
    """``docs`` with the column ``text`` replaced by the array column ``ids``.

    With ``decoded``, a column of that name holds the bytes that the ids decode to.  The same task
    decodes them, so a core needs the memory of one vocabulary instead of two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, pattern)
        for part in chunks(batches, text, CHUNK_BYTES):
            packed = codec.encode([t or "" for t in part.column(text).to_pylist()])
            ends = np.cumsum([0, *map(len, packed)]) // 4
            values = np.frombuffer(b"".join(packed), np.int32)
            out = _swap(part, text, ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)))
            yield _swap(out, decoded, decoded, _decoded(codec, values, np.diff(ends))) if decoded else out

    kept = [f for f in docs.schema if f.name not in (text, ids, decoded)]
    return docs.mapInArrow(run, _schema(kept, ids, "array<int>") + (f", `{decoded}` binary" if decoded else ""))


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with one more column ``decoded``: the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, SPLIT_PATTERN)
        for batch in batches:
            counts = np.asarray(pc.fill_null(pc.list_value_length(batch.column(ids)), 0), np.int64)
            values = batch.column(ids).flatten().to_numpy(zero_copy_only=False).astype(np.int32)
            yield _swap(batch, decoded, decoded, _decoded(codec, values, counts))

    kept = [f for f in encoded.schema if f.name != decoded]
    return encoded.mapInArrow(run, _schema(kept, decoded, "binary"))


def _decoded(codec: Codec, values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The bytes of each run of ``counts`` ids, about DECODE_IDS of them by one query."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    found = []
    for start, stop in _runs(ends[1:] // DECODE_IDS):
        found += codec.decode(values[ends[start] : ends[stop]], counts[start:stop])
    return pa.array(found, pa.binary())


def _runs(group: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(group)) + 1
    yield from zip([0, *edges.tolist()], [*edges.tolist(), len(group)], strict=True) if len(group) else ()


def _swap(batch: pa.RecordBatch, old: str, new: str, column: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n not in (old, new)]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), column], [*names, new])


def _schema(fields: list, name: str, kind: str) -> str:
    return ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in fields), f"`{name}` {kind}"])


def encode_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every whole document, their decoded bytes, and digests of both.

    ``vocabulary``: a rank file; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    both = encode(documents(spark, folder).select("doc_id", "text"), ranks, decoded="decoded")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )

"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other.  Each model reads a text's
words and the probabilities of the categories before it, so a later category
can build on an earlier one.  While training, those probabilities come from
models that did not see the row (out-of-fold), so that a later model does not
trust them more than it may at prediction time.

Training uses at most ``MAX_TRAINING_ROWS`` labelled rows, drawn by a hash of
the key; scoring covers every row and its whole text.  Words are letter runs
in lower case, hashed into a fixed number of columns and counted as present or
absent, so the model's size does not grow with the corpus and a long text
weighs no single word less.

Defined results: a null or empty text has no words and gets the models'
baseline probability, which rejects it only if half of the training rows or more are toxic.  Rows whose labels are null are
not used for training.  Without labelled rows of both classes, the category's
probability is its share of positive rows (0 without any).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.llm.store import documents
from thermoload.llm.words import chunks, hash_words
from thermoload.sources.feeds import feed_table

#: Labelled rows used for training, at most.
MAX_TRAINING_ROWS = 20_000

#: Columns that words are hashed into.
COLUMNS = 1 << 18

FOLDS = 3

#: A word counts if this many training rows hold it, and so many standard deviations tell it from chance.
LEAST_ROWS = 5
LEAST_DEVIATION = 6

#: The chain, in its order: a text's general quality first, then toxicity.
CHAIN = ("low_quality", "toxic")

#: A text is rejected from this probability on.
REJECT_FROM = 0.5


class Rows:
    """Sparse rows of present words, as flat column numbers and the row each belongs to."""

    def __init__(self, words: list[np.ndarray]):
        self.n = len(words)
        self.row = np.repeat(np.arange(self.n), [len(w) for w in words])
        self.column = np.concatenate(words) if words else np.zeros(0, np.int64)

    def only(self, wanted: np.ndarray) -> Rows:
        """The same rows with no other words than those of the wanted columns."""
        part, keep = copy(self), wanted[self.column]
        part.row, part.column = self.row[keep], self.column[keep]
        return part

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.n)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, errors[self.row], COLUMNS)


class Linear:
    """A logistic model over words and a few dense inputs, fitted by adaptive gradient steps."""

    def __init__(self, words: np.ndarray, dense: np.ndarray, bias: float):
        self.words, self.dense, self.bias = words, dense, bias

    def predict(self, rows: Rows, dense: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows.dot(self.words) + dense @ self.dense + self.bias, -30, 30)))

    @classmethod
    def fit(cls, rows: Rows, dense: np.ndarray, target: np.ndarray, use: np.ndarray, steps: int = 120) -> Linear:
        """``use``: which rows count."""
        share = float(target[use].mean()) if use.any() else 0.0
        model = cls(np.zeros(COLUMNS), np.zeros(dense.shape[1]), float(np.log((share + 1e-9) / (1 - share + 1e-9))))
        if share in (0.0, 1.0):
            return model
        seen_words, seen_dense = np.full(COLUMNS, 1e-8), np.full(dense.shape[1], 1e-8)
        # only words whose share of positive rows can't be chance get a weight
        often, with_it = rows.back(use.astype(float)), rows.back(use * target)
        chance = np.sqrt(often * share * (1 - share)) + 1e-9
        useless = (often < LEAST_ROWS) | (np.abs(with_it - often * share) < LEAST_DEVIATION * chance)
        rows = rows.only(~useless)
        for _ in range(steps):
            error = (model.predict(rows, dense) - target) * use / use.sum()
            slope, side = rows.back(error) + 1e-4 * model.words, dense.T @ error
            slope[useless] = 0
            seen_words += slope**2
            seen_dense += side**2
            model.words -= 0.3 * slope / np.sqrt(seen_words)
            model.dense -= 0.3 * side / np.sqrt(seen_dense)
            model.bias -= 0.3 * float(error.sum())
        return model


class Chain:
    """One linear model for each category, in order."""

    def __init__(self, models: list[Linear]):
        self.models = models

    def predict(self, rows: Rows) -> np.ndarray:
        """A column of probabilities for each category."""
        found = np.zeros((rows.n, 0))
        for model in self.models:
            found = np.column_stack([found, model.predict(rows, found)])
        return found

    @classmethod
    def fit(cls, rows: Rows, targets: np.ndarray, folds: int = FOLDS) -> Chain:
        """``targets``: one 0/1 column for each category."""
        fold, everything = np.arange(rows.n) % folds, np.ones(rows.n, dtype=bool)
        known, models = np.zeros((rows.n, 0)), []
        for target in targets.T:
            models.append(Linear.fit(rows, known, target, everything))
            outside = np.zeros(rows.n)
            if len(models) < targets.shape[1]:
                for k in range(folds):
                    held = fold == k
                    outside[held] = Linear.fit(rows, known, target, ~held).predict(rows, known)[held]
            known = np.column_stack([known, outside])
        return cls(models)


def _hashed_words(texts: pa.Array) -> list[np.ndarray]:
    """The distinct words of each text as column numbers."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    plain = pc.replace_substring_regex(lower, r"\PL+", " ")
    hashes, first = hash_words(plain)
    columns = (hashes >> np.uint64(64 - COLUMNS.bit_length() + 1)).astype(np.int64)
    return [np.unique(columns[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _featured(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """``rows`` (text and label columns) with the text replaced by its words' column numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            words = pa.array(_hashed_words(part.column("text")), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([words, *(part.column(c) for c in labels)], ["words", *labels])

    return rows.mapInArrow(run, ", ".join(["words array<long>", *(f"{c} double" for c in labels)]))


def fit_chain(
    labelled: DataFrame, categories: Sequence[str], key: str, text: str, max_rows: int = MAX_TRAINING_ROWS
) -> Chain:
    """Fit a chain on at most ``max_rows`` rows with 0/1 columns ``categories``; the same rows give the same chain."""
    rows = labelled.select(
        F.xxhash64(F.col(key), F.lit("training")).alias("order"),
        F.col(text).alias("text"),
        *[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(categories)],
    ).dropna(subset=[f"c{i}" for i in range(len(categories))])
    names = [f"c{i}" for i in range(len(categories))]
    total = rows.count()
    if total > max_rows:  # a hash range somewhat too wide, then exactly the first rows of it
        bound = int(-(2**63) + 2**64 * min(1.0, 1.2 * max_rows / total))
        rows = rows.where(F.col("order") <= F.lit(min(bound, 2**63 - 1)))
    table = _featured(rows.repartition(F.col("order")).select("text", *names, F.col("order").cast("double").alias("rank")), [*names, "rank"]).toArrow()
    table = table.take(pc.sort_indices(table, sort_keys=[("rank", "ascending")])[:max_rows])
    words = [np.asarray(w, np.int64) for w in table["words"].combine_chunks().to_numpy(zero_copy_only=False)] if len(table) else []
    targets = np.column_stack([np.asarray(table[c], dtype=float) for c in names])
    return Chain.fit(Rows(words), targets)


def probabilities(spark: SparkSession, chain: Chain, categories: Sequence[str], text: Column) -> Column:
    """A struct with a probability for each category.  Only the texts travel to the Python workers."""
    shared, names = spark.sparkContext.broadcast(chain), list(categories)

    @F.arrow_udf(f"struct<{', '.join(f'{c}: double' for c in names)}>")
    def run(texts: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [shared.value.predict(Rows(_hashed_words(part.column("text")))) for part in chunks([whole], "text")]
        columns = np.vstack([np.zeros((0, len(names))), *found]).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    return run(text)


def score(docs: DataFrame, chain: Chain, categories: Sequence[str], carry: Column, text: str = "text") -> DataFrame:
    """``carry`` and a probability column for each category, for every row."""
    found = probabilities(docs.sparkSession, chain, categories, F.col(text)).alias("found")
    return docs.select(carry.alias("carry"), found).select("carry", "found.*")


def trained_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """The chain fitted on ``labels`` (doc_id, quality, toxic) and the texts of ``docs``."""
    wanted = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return fit_chain(docs.select("doc_id", "text").join(wanted, "doc_id"), CHAIN, "doc_id", "text")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of low quality and of toxicity, and whether it is rejected as toxic."""
    docs = documents(spark, folder)
    chain = trained_chain(docs, feed_table(spark, folder, "labels"))
    return score(docs, chain, CHAIN, F.col("doc_id")).select(
        F.col("carry").alias("doc_id"), *CHAIN, (F.col("toxic") >= REJECT_FROM).alias("rejected")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the chain, fitted on their labelled part, rejects as toxic."""
    chain = trained_chain(docs, labels)
    return docs.where(probabilities(docs.sparkSession, chain, CHAIN, docs["text"])["toxic"] < REJECT_FROM)

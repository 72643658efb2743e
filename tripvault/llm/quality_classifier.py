"""Quality of documents by naive Bayes support vectors.

A text is the set of its n-grams: single tokens and pairs of them, and triples of
token shapes (lower case, capitalised, figures, repeated word and so on), which
also say something about words never seen before. Each n-gram is scaled by its
log-count ratio, how much more often it occurs in good than in bad documents, and
a linear model with hinge loss is fitted to the scaled sets by dual coordinate
descent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripvault.llm.common import keep

FEATURES = 1 << 18  # n-grams are hashed to so many places
# The model is fitted to about so many labelled documents and bytes of text at most,
# drawn by a hash of their ids.
FITTED_TEXTS, FITTED_BYTES = 20_000, 64 << 20
PENALTY, PASSES = 1.0, 12

_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Model:
    """Weight and log-count ratio of each place, and the constant."""

    weights: np.ndarray
    ratios: np.ndarray
    constant: float

    def margin(self, places: np.ndarray) -> float:
        """How far a text lies on the good side."""
        values = _values(places, self.ratios)
        return float(np.dot(self.weights[places], values)) + self.constant


def _values(places: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """A text's scaled n-grams, of unit length together."""
    values = ratios[places]
    return values / max(1e-9, np.sqrt(np.dot(values, values)))


class _Tokens(dict):
    """Hash of each token seen so far, with its shape in the lowest 5 bits."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        if token[0].isalpha():
            shape = 0 if token.islower() else 1 if token.istitle() and len(token) > 1 else 2 if token.isupper() else 3
            shape += 4 * (len(token) > 2) + 4 * (len(token) > 12)
        else:
            shape = 12 if token[0].isdigit() else 13 + xxhash.xxh3_64_intdigest(token) % 19
        value = self[token] = xxhash.xxh3_64_intdigest(token) & ~31 | shape
        return value


def _mixed(*parts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = (total ^ part) * _MIX
        total ^= total >> np.uint64(29)
    return total


def ngrams(text: str | None, known: _Tokens) -> np.ndarray:
    """Sorted distinct places of a text's n-grams, and one for its length to the
    nearest power of two; a text without tokens has only the last."""
    found = _TOKEN.findall(text) if text else []
    tokens = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    length = np.array([len(found).bit_length()], np.uint64)
    if not len(tokens):
        return (_mixed(length) % np.uint64(FEATURES)).astype(np.int32)
    again = np.append(False, tokens[1:] == tokens[:-1])
    shapes = (tokens & np.uint64(31)) + np.uint64(32) * again
    kinds = [_mixed(length), _mixed(tokens), _mixed(tokens[:-1], tokens[1:]), _mixed(shapes[:-2], shapes[1:-1], shapes[2:])]
    return np.unique(np.concatenate(kinds) % np.uint64(FEATURES)).astype(np.int32)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(place, good, bad): documents of each class that hold an n-gram."""
    known, counts = _Tokens(), np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        for text, good in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[int(good), ngrams(text.as_py(), known)] += 1
    held = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[1, held]), pa.array(counts[0, held])], names=["place", "good", "bad"])


def _ngrams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _Tokens()
    for batch in batches:
        places = pa.array([ngrams(t.as_py(), known) for t in batch.column(0)], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([places, batch.column(1), batch.column(2)], names=["places", "good", "draw"])


def descend(places: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and constant of the linear model with hinge loss: each step sets
    the dual variable of one document to its best value with the others fixed.
    A value of 1 besides a document's own stands for the constant."""
    signs = np.where(good, 1.0, -1.0)
    values = [_values(p, ratios) for p in places]
    squares = np.array([1.0 + np.dot(v, v) for v in values])
    weights, constant, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(places))
    order = np.random.default_rng(11)
    for _ in range(PASSES):
        for i in order.permutation(len(places)):
            slope = signs[i] * (np.dot(weights[places[i]], values[i]) + constant) - 1
            new = min(max(dual[i] - slope / squares[i], 0.0), PENALTY)
            if new != dual[i]:
                change = (new - dual[i]) * signs[i]
                weights[places[i]] += change * values[i]
                constant += change
                dual[i] = new
    return weights, constant


def _fitted(ratios):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip((p.values.to_numpy() for p in b.column(0)), b.column(1).to_pylist())]
        weights, constant = descend([p for p, _ in rows], np.array([g for _, g in rows], bool), ratios.value)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([constant])], names=["weights", "constant"])

    return run


def drawn(labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """(id, label) of about FITTED_TEXTS labelled ids, all of them if they are
    fewer. An id with contradicting labels is left out."""
    marks = labels.groupBy(id_col).agg(F.min(label_col).alias(label_col), F.max(label_col).alias("most")).where(F.col(label_col) == F.col("most")).drop("most")
    part = min(1.0, FITTED_TEXTS / max(1, marks.count()))
    return marks.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < F.lit(int(part * (1 << 30))))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> Model:
    """The model for a bounded number of documents with a label of 1 (good) or 0.
    Rows without a label don't count. Without any labelled row, all texts score 0.5."""
    spark = labelled.sparkSession
    texts = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("text"), (F.col(label_col) == 1).alias("good"), F.xxhash64(text_col, F.lit("draw")).alias("draw"))
    texts = keep(texts, "labelled-texts")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    texts = texts.where(F.pmod("draw", F.lit(1 << 30)) < F.lit(int(min(1.0, FITTED_BYTES / size) * (1 << 30))))
    n, good = texts.agg(F.count("*"), F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0))).first()
    if not n:
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0)
    counts = texts.select("text", "good").mapInArrow(_class_counts, "place long, good long, bad long").groupBy("place").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toArrow()
    share = np.ones((2, FEATURES))
    place = counts.column("place").to_numpy()
    share[0, place] += counts.column("good").to_numpy()
    share[1, place] += counts.column("bad").to_numpy()
    ratios = np.log(share[0] / (good + 2)) - np.log(share[1] / (n - good + 2))
    # one task, bounded by FITTED_TEXTS and FITTED_BYTES
    weights, constant = texts.mapInArrow(_ngrams_of, "places array<int>, good boolean, draw long").repartition(1).sortWithinPartitions("draw", "good").select(
        "places", "good").mapInArrow(_fitted(spark.sparkContext.broadcast(ratios)), "weights binary, constant double").first()
    return Model(np.frombuffer(weights), ratios, constant)


def scored(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, above 0.5 on the good side.
    Null texts count as empty; an empty text has only its length to go by."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES weights

    @F.pandas_udf("double")
    def score(texts):
        known = _Tokens()
        return 1 / (1 + np.exp(-2 * texts.map(lambda t: shared.value.margin(ngrams(t, known))).astype(float)))

    return docs.withColumn("score", score(F.coalesce(F.col(text_col), F.lit(""))))


def held_out_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document. The model learns
    from labelled documents of two thirds of all ids; those of the other third
    are ``held_out``, so that their labels can test it.

    A document with contradicting labels teaches nothing. Rows that repeat an id
    are each scored.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    taught = drawn(labels.where(~held_out))  # bounded by FITTED_TEXTS
    model = fit(docs.select("doc_id", "text").where(~held_out).join(F.broadcast(taught), "doc_id"))
    out = scored(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), model)
    return out.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Ranked lexical search of many queries over all documents.

A document scores the weights of the query's terms in it (rare terms weigh more,
repeats count less and less, long documents a little less), in whole numbers, so
that scores are the same on any machine.

Queries go over the documents together. Each document's impacts, one for each of
its terms, are folded into a sketch: terms are hashed to coordinates, and a
coordinate holds the largest impact of its terms. Looking a query's terms up in
the sketch gives an upper bound of its score, for all queries and many documents
in one matrix product. Documents are then scored exactly in order of falling
bound, until the bound is below the worst of the best results so far. Each task
returns its own best results, and the best of those are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripvault.llm.common import keep, slices

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
COORDINATES = 1 << 14
# So many queries at most are searched in one pass over the documents, with at most
# so many terms together (a single query may have more).
PASS_QUERIES, PASS_TERMS = 1024, 8192
# Documents whose sketches are held at a time.
SKETCHED_TEXTS, SKETCHED_BYTES = 1024, 4 << 20
# Documents scored exactly between two looks at the bound.
STEP = 32


@dataclass(frozen=True)
class _Queries:
    """Queries of one pass: numbers, distinct terms, and each query's term
    positions and repeats."""

    numbers: list[int]
    terms: pa.Array
    places: list[np.ndarray]
    repeats: list[np.ndarray]


def _terms_of(text: str) -> list[str]:
    return text.encode("utf-8").translate(_TERM_BYTES).decode("utf-8").split(" ")


def _query_blocks(numbered: DataFrame) -> Iterator[_Queries]:
    def block() -> _Queries:
        terms = sorted(set().union(*(q for _, q in held)))
        place = {t: i for i, t in enumerate(terms)}
        return _Queries([n for n, _ in held], pa.array(terms, pa.string()),
                        [np.array([place[t] for t in q], np.int64) for _, q in held],
                        [np.array(list(q.values()), np.int64) for _, q in held])

    held, size = [], 0
    for number, text in numbered.toLocalIterator():
        terms = Counter(t for t in _terms_of(text or "") if t)
        if held and (size + len(terms) > PASS_TERMS or len(held) == PASS_QUERIES):
            yield block()
            held, size = [], 0
        if terms:
            held.append((number, terms))
            size += len(terms)
    if held:
        yield block()


def _occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Document and dictionary position of every term of the texts, and the dictionary."""
    plain = [t.translate(_TERM_BYTES) if t else b"" for t in texts.cast(pa.binary()).to_pylist()]
    split = pc.ascii_split_whitespace(pa.array(plain, pa.string()))
    words = split.flatten().dictionary_encode()
    doc = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    code = words.indices.to_numpy()
    blank = pc.index(words.dictionary, "").as_py()
    return (doc, code, words.dictionary) if blank < 0 else (doc[code != blank], code[code != blank], words.dictionary)


def _counted(queries):
    """(term, n): in how many documents each query term is; -1 is the number of
    documents with terms, -2 that of all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = queries.value.terms
        holding, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for _, texts in slices(batch.column(0), SKETCHED_BYTES, 1 << 16):
                doc, code, dictionary = _occurrences(texts)
                documents, length = documents + len(np.unique(doc)), length + len(doc)
                term = pc.fill_null(pc.index_in(dictionary, terms), -1).to_numpy()[code]
                pairs = np.unique((doc * len(terms) + term)[term >= 0])
                holding += np.bincount(pairs % len(terms), minlength=len(terms))
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *found], pa.int64()), pa.array([documents, length, *holding[found]], pa.int64())], names=["term", "n"])

    return run


class _Best:
    """The best results of one query so far; equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.least = k, np.empty(0, np.int64), np.empty(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = max(1, int(self.scores[-1]))


def _searched(queries, weights: np.ndarray, documents: int, length: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = queries.value
        n_terms = len(q.terms)
        coordinate = lambda terms: np.array([xxhash.xxh3_64_intdigest(t) % COORDINATES for t in terms.cast(pa.binary()).to_pylist()], np.int64)
        used, column = np.unique(coordinate(q.terms), return_inverse=True)  # only these are ever looked up
        column_of = np.full(COORDINATES, -1)
        column_of[used] = np.arange(len(used))
        lookup = np.zeros((len(used), len(q.numbers)))
        for i, (places, repeats) in enumerate(zip(q.places, q.repeats)):
            np.add.at(lookup, (column[places], i), weights[places] * repeats)
        best = [_Best(k) for _ in q.numbers]
        for batch in batches:
            owners = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in slices(batch.column(1), SKETCHED_BYTES, SKETCHED_TEXTS):
                doc, code, dictionary = _occurrences(texts)
                if not len(doc):
                    continue
                pair, tf = np.unique(doc * len(dictionary) + code, return_counts=True)
                doc, code = pair // len(dictionary), pair % len(dictionary)
                m = 25 + 75 * np.bincount(doc, tf, len(texts)).astype(np.int64) * documents // length
                impact = 1_000_000_000 * tf // (1000 * tf + 8 * m[doc])

                at = column_of[coordinate(dictionary)][code]
                sketch = np.zeros((len(texts), len(used)))
                np.maximum.at(sketch, (doc[at >= 0], at[at >= 0]), impact[at >= 0])
                bounds = sketch @ lookup

                term = pc.fill_null(pc.index_in(dictionary, q.terms), -1).to_numpy()[code]
                keys, exact = (doc * n_terms + term)[term >= 0], impact[term >= 0]
                order = np.argsort(keys)
                keys, exact = np.append(keys[order], -1), np.append(exact[order], 0)
                ids = owners[first : first + len(texts)]
                for i, top in enumerate(best):
                    open_ = np.flatnonzero(bounds[:, i] >= top.least)
                    open_ = open_[np.argsort(-bounds[open_, i], kind="stable")]
                    for start in range(0, len(open_), STEP):
                        rows = open_[start : start + STEP]
                        if bounds[rows[0], i] < top.least:
                            break
                        wanted = rows[:, None] * n_terms + q.places[i]
                        place = np.searchsorted(keys[:-1], wanted)
                        scores = (np.where(keys[place] == wanted, exact[place], 0) * (weights[q.places[i]] * q.repeats[i])).sum(axis=1)
                        top.add(scores[scores >= top.least], ids[rows[scores >= top.least]])
        rows = [(n, int(a), int(s)) for n, top in zip(q.numbers, best) for a, s in zip(top.ids, top.scores)]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["query", "id", "score"])

    return run


def ranked(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """(query id, rank, id, score): the ``k`` best documents of each query, fewer
    if fewer have a score above 0. Equal scores rank by ascending id.

    Document ids are whole numbers; a null id ranks after others and stays null.
    Null texts have no terms. Rows that repeat an id are documents of their own.
    Queries equal in id and text are one; those without terms have no results.
    An empty table on either side gives no rows.
    """
    spark, last = docs.sparkSession, 2**63 - 1
    numbered = keep(queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("query_text")).distinct()
                    .withColumn("query", F.monotonically_increasing_id()), "queries")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("id"), F.col(text_col).alias("text"))
    found = [spark.createDataFrame([], "query long, id long, score long")]
    for block in _query_blocks(numbered.select("query", "query_text")):
        shared = spark.sparkContext.broadcast(block)  # bounded by PASS_QUERIES and PASS_TERMS
        counts = {r.term: r.n for r in texts.select("text").mapInArrow(_counted(shared), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
        documents, length = counts.get(-1, 0), counts.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(block.terms))], np.int64)
        found.append(texts.mapInArrow(_searched(shared, weights, documents, max(1, length), k), "query long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    best = reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(numbered, "query").select(F.col("query_id").alias(query_id_col), "rank", F.nullif("id", F.lit(last)).alias(id_col), "score")

"""Document fingerprints by I-Match with randomised lexicons.

Only terms that occur in neither too few nor too many documents count; near
copies of one text are one document here, so that a text that is copied often
keeps its terms. A text without such terms is known by its own rarest. Several
random subsets of that lexicon are fixed; a document's distinct terms within a
subset are sorted and hashed. Equal texts agree in every subset, edited texts
in those subsets that the edit did not touch, other texts in none.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripvault.llm.near_dedup import without_near_duplicates
from tripvault.session import shuffles_dropped

# Share of documents that must and may hold a term. A lexicon has at most
# (distinct terms of a mean document) / RAREST terms, at any number of documents.
RAREST, COMMONEST = 0.001, 0.1
# A subset keeps one term in so many; small subsets serve long texts.
KEEP_ONE_IN = [16] * 8 + [64] * 8 + [256] * 8 + [1024] * 8
DIGITS = 8
# Subsets worked out at a time, which bounds the memory for texts of very many terms.
TOGETHER = 8

_SPREAD = np.random.default_rng(7).integers(0, 2**63, len(KEEP_ONE_IN), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = np.array(KEEP_ONE_IN, np.uint64)[:, None] - np.uint64(1)
_TERM = re.compile(r"\w+")


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the terms in the band and of those above it, the latter
    with their numbers of documents."""

    band: np.ndarray
    common: np.ndarray
    common_counts: np.ndarray

    def __len__(self) -> int:
        return len(self.band)


def _rarest(terms: np.ndarray, words: Lexicon) -> np.ndarray:
    """The rarer half of a text's terms, sorted by hash."""
    counts = np.zeros(len(terms), np.int64)
    known = _within(terms, words.common)
    counts[known] = words.common_counts[np.searchsorted(words.common, terms[known])]
    return np.sort(terms[np.argsort(counts, kind="stable")[: -(-len(terms) // 2)]])


def _within(terms: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which of ``terms`` are among the sorted ``words``."""
    if not len(words):
        return np.zeros(len(terms), bool)
    return words[np.minimum(np.searchsorted(words, terms), len(words) - 1)] == terms


class _TermHashes(dict):
    def __missing__(self, term: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[term] = xxhash.xxh3_64_intdigest(term.encode("utf-8", "surrogatepass"))
        return value


def _terms(text: str, known: _TermHashes) -> set[int]:
    return set(map(known.__getitem__, _TERM.findall(text.lower())))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        terms = np.fromiter(found.keys(), np.uint64, len(found)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(terms), pa.array(list(found.values()), pa.int32())], names=["term", "n"])

    known, found = _TermHashes(), Counter()
    for batch in batches:
        for text in batch.column(0):
            found.update(_terms(text.as_py(), known))
            if len(found) > 1_000_000:  # bounds memory; the sums are taken later
                yield rows()
                found.clear()
    yield rows()


def lexicon(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> Lexicon:
    """The terms in the chosen band and above it, counted over all documents,
    once for each group of near duplicates."""
    kept = without_near_duplicates(docs.select(id_col, text_col), id_col, text_col)
    texts = kept.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = kept.count()
    counts = texts.mapInArrow(_document_counts, "term long, n int").groupBy("term").agg(F.sum("n").alias("n"))
    with shuffles_dropped(docs.sparkSession):
        found = counts.where(F.col("n") >= max(2, RAREST * total)).select("term", "n").toArrow()
    terms = found.column("term").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(terms)
    terms, n = terms[order], found.column("n").to_numpy().astype(np.int64)[order]
    common = n > max(2, COMMONEST * total)
    return Lexicon(terms[~common], terms[common], n[common])


def fingerprint(text: str, words: Lexicon, known: _TermHashes) -> str:
    """One hash per subset, blank for a subset without terms of the text. A text
    without terms of the band is known by the rarer half of its own; one
    without terms in any subset is known by its characters."""
    own = _terms(text, known)
    terms = np.sort(np.fromiter(own, np.uint64, len(own)))
    known_by = _within(terms, words.band)
    terms = terms[known_by] if known_by.any() else _rarest(terms, words)
    parts = []
    for i in range(0, len(_SPREAD), TOGETHER):
        subsets, places = np.nonzero((terms * _SPREAD[i : i + TOGETHER, None]) >> np.uint64(40) & _MASKS[i : i + TOGETHER] == 0)
        chosen, ends = terms[places].tobytes(), [0, *(8 * np.bincount(subsets, minlength=TOGETHER).cumsum()).tolist()]
        parts += [xxhash.xxh3_64_hexdigest(chosen[a:b])[:DIGITS] if a < b else "-" * DIGITS for a, b in zip(ends, ends[1:])]
    if not any(p[0] != "-" for p in parts):
        return "text:" + hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
    return "".join(parts)


def likeness(a: str, b: str) -> float:
    """Share of equal hashes among the subsets in which either has terms."""
    if a == b:
        return 1.0
    if a.startswith("text:") or b.startswith("text:"):
        return 0.0
    pairs = [(a[i : i + DIGITS], b[i : i + DIGITS]) for i in range(0, len(a), DIGITS)]
    pairs = [(x, y) for x, y in pairs if x[0] != "-" or y[0] != "-"]
    return sum(x == y for x, y in pairs) / len(pairs)


def fingerprints(docs: DataFrame, words: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``fingerprint``; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(words)  # bounded by the band

    @F.pandas_udf("string")
    def of(texts):
        known = _TermHashes()
        return texts.map(lambda t: fingerprint(t, shared.value, known))

    return docs.withColumn("fingerprint", of(F.coalesce(F.col(text_col), F.lit(""))))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the start of ``following``."""
    part = len(text) // 4
    return text[: len(text) - part] + following[:part]


def _packed(starts: np.ndarray, words):
    """Each document's fingerprint and compressed text, with the range of ids it
    belongs to; the first of a range also closes the range before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, press = _TermHashes(), zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = []
            for at, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                place = int(np.searchsorted(starts, at, "right")) - 1
                row = (at, len(text), fingerprint(text, words.value, known), press.compress(text.encode("utf-8", "surrogatepass")))
                rows.append((place, False, *row))
                if starts[place] == at:
                    rows.append(((place - 1) % len(starts), True, *row))
            columns = [list(x) for x in zip(*rows)] or [[]] * 6
            kinds = [pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["place", "guest", "at", "n_chars", "fingerprint", "packed"])

    return run


def _compared(words):
    """Pair each document with the row after it, in rows sorted by range and id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, unpack, last = _TermHashes(), zstandard.ZstdDecompressor(), None
        read = lambda x: unpack.decompress(x).decode("utf-8", "surrogatepass")
        for batch in batches:
            rows = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                text = read(row[5])
                if last and last[0] == row[0] and not last[1]:
                    changed = edited(last[6], text)
                    other = fingerprint(changed, words.value, known)
                    rows.append((last[2], last[3], hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), last[4], other,
                                 likeness(last[4], other), likeness(last[4], row[4])))
                last = (*row, text)
            columns = [list(x) for x in zip(*rows)] or [[]] * 7
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            names = ["at", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return run


def edit_resistance(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints stand up to an edit: each document's fingerprint, that
    of its text with the last quarter replaced by the start of the next
    document, and the likeness of its fingerprint to both.

    Documents follow each other by id (whole numbers, null first, repeated ids
    in any stable order); after the last comes the first. Null texts count as
    empty. An empty table gives no rows.

    Documents are dealt by ranges of ids, and only the first of each range is
    given to its neighbour too, so no task sees more than its own ranges.
    """
    absent = -(2**63)
    words = docs.sparkSession.sparkContext.broadcast(lexicon(docs, text_col, id_col))  # bounded by the band
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(absent)).alias("at"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least, inner = rows.agg(F.min("at"), F.percentile_approx("at", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()
    starts = np.unique(np.array([absent if least is None else least, *(inner or [])], np.int64))
    sorted_ = (
        rows.mapInArrow(_packed(starts, words), "place int, guest boolean, at long, n_chars long, fingerprint string, packed binary")
        .repartition("place").sortWithinPartitions("place", "guest", "at", "fingerprint", F.xxhash64("packed"))
    )
    out = sorted_.mapInArrow(_compared(words), "at long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return out.withColumn("at", F.nullif("at", F.lit(absent))).withColumnRenamed("at", id_col)

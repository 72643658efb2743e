"""Align the tokens that two tokenizers make of the same text.

Tokens are placed by their bytes. A backward as-of join on these places finds
for each token's start the other side's token that covers it; both directions
together give every pair of tokens that overlap. Where tokens of both sides end at
the same byte, a group of tokens ends that stands for the same piece of text.

How often two ids overlap across the corpus tells which id of one vocabulary best
renders an id of the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripvault.llm.common import keep, slices

# Text aligned at a time, which bounds the memory for its tokens.
SLICE_BYTES, SLICE_TEXTS = 1 << 20, 4096
# Id pairs that are linked in at least one of so many documents are looked up in a
# broadcast table. It has at most so many times the pairs of a mean document.
COMMON_ONE_IN = 1000


# Between words, both kinds of tokenizer start a new token at a single blank. Texts are
# cut there, and each distinct word is tokenised once.
_BETWEEN = re.compile(r"(?<=[^ ]) (?=\S)")


class ByteLevelTokenizer:
    """A byte-level vocabulary file of the tokenizers library, which splits texts
    into words as GPT-2 does."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.pieces[i] = bytes(byte_of[c] for c in token) if byte_of.keys() >= set(token) else token.encode("utf-8")

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word with a blank before it."""
        return [x.ids for x in self.tokenizer.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]


class PieceTokenizer:
    """A SentencePiece model, which itself puts a blank before a text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = m = SentencePieceProcessor(model_file=path)
        pieces = [m.id_to_piece(i) for i in range(m.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that reach over the end of a word")
        self.pieces = [bytes([int(p[3:5], 16)]) if m.is_byte(i) else p.replace("▁", " ").encode("utf-8") for i, p in enumerate(pieces)]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word with a blank before it."""
        return self.model.encode(words, num_threads=1)


class _WordIds(dict):
    """Ids of each word seen so far, on both sides, as packed 32-bit integers;
    None for a word that either side's tokens don't restore. When it is full it
    starts anew."""

    LIMIT, AT_ONCE = 300_000, 20_000

    def __init__(self, *sides):
        super().__init__()
        self.sides = sides

    def _add(self, words: list[str]) -> None:
        """Words are checked together, and one by one only if any is not restored."""
        whole = [b" " + w.encode("utf-8") for w in words]
        sizes, text = list(map(len, whole)), b"".join(whole)
        packed, restored = [], np.ones(len(words), bool)
        for side in self.sides:
            made = side.encode(words)
            ids = np.fromiter(chain.from_iterable(made), np.int32, sum(map(len, made)))
            ends = np.cumsum([0, *map(len, made)])
            pieces = list(map(side.pieces.__getitem__, ids.tolist()))
            reach = np.append(0, np.cumsum(list(map(len, pieces)), dtype=np.int64))[ends]
            if b"".join(pieces) != text or np.any(np.diff(reach) != sizes):
                restored &= [b"".join(pieces[a:b]) == w for w, (a, b) in zip(whole, pairwise(ends.tolist()))]
            data = ids.tobytes()
            packed.append([data[a:b] for a, b in pairwise((4 * ends).tolist())])
        self.update(zip(words, zip(*packed)))
        self.update((words[i], None) for i in np.flatnonzero(~restored))

    def of(self, words: list[str]) -> list:
        if len(self) > self.LIMIT:
            self.clear()
        new = [w for w in words if w not in self]
        for start in range(0, len(new), self.AT_ONCE):
            self._add(new[start : start + self.AT_ONCE])
        return list(map(self.__getitem__, words))


def _tokens(texts: pa.Array, known: _WordIds, sizes: list[np.ndarray]) -> list[pd.DataFrame]:
    """For both sides, (doc, id, start, end) of all tokens, in bytes from the
    start of the first text."""
    words = [_BETWEEN.split(t) if t else [] for t in texts.to_pylist()]
    doc = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    coded = pa.array([w for text in words for w in text], pa.string()).dictionary_encode()
    found, place = known.of(coded.dictionary.to_pylist()), coded.indices.to_numpy()
    lost = np.array([x is None for x in found], bool)
    if lost.any():
        stays = ~np.isin(doc, doc[lost[place]])
        doc, place = doc[stays], place[stays]
    sides = []
    for i, size in enumerate(sizes):
        packed = [x[i] if x else b"" for x in found]
        length = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        n = length[place]
        stop = np.cumsum(n)
        ids = np.frombuffer(b"".join(packed), np.int32)[np.repeat((np.cumsum(length) - length)[place] - stop + n, n) + np.arange(n.sum())]
        end = np.cumsum(size[ids])
        sides.append(pd.DataFrame({"doc": np.repeat(doc, n), "id": ids.astype(np.int64), "start": end - size[ids], "end": end}))
    return sides


def _covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token, the position of the other side's token in which it starts:
    a backward as-of join. Both sides cover the same bytes of each text, so it
    never reaches into another text."""
    return np.searchsorted(others["start"].to_numpy(), tokens["start"].to_numpy(), "right") - 1


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of both sides that share a byte, each pair once."""
    in_b, in_a = _covering(a, b), _covering(b, a)
    later = a["start"].to_numpy()[in_a] != b["start"].to_numpy()  # equal starts are found from both sides
    return np.append(np.arange(len(a)), in_a[later]), np.append(in_b, np.flatnonzero(later))


def groups(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of A's tokens close a group, because one of B's ends there too, and
    the number of each token's group on both sides."""
    ends_a, ends_b = a["end"].to_numpy(), b["end"].to_numpy()
    shared = np.zeros(int(ends_a[-1]) + 1 if len(a) else 1, bool)
    shared[ends_b] = True
    closing = shared[ends_a]
    shared[:] = False
    shared[ends_a[closing]] = True
    number = np.cumsum(shared)
    return closing, number[ends_a] - closing, number[ends_b] - shared[ends_b]


class _Writer:
    """Writes the groups of a text as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size_a: int, size_b: int):
        self.parts = np.array([f"{i}{end}" for n, ends in ((size_a, ",|"), (size_b, ",;")) for end in ends for i in range(n)], object)
        self.a, self.b = size_a, size_b

    def parts_of(self, ids_a, ids_b, group_a, group_b) -> np.ndarray:
        last = lambda g: np.append(g[1:] != g[:-1], True)
        out = np.empty(len(ids_a) + len(ids_b), np.int64)
        out[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a, "left")] = ids_a + self.a * last(group_a)
        out[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")] = ids_b + 2 * self.a + self.b * last(group_b)
        return self.parts[out]


def _aligned(make_a, make_b):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordIds(make_a(), make_b())
        sizes = [np.array([len(p) for p in side.pieces], np.int64) for side in known.sides]
        size_a, size_b = map(len, sizes)
        writer = _Writer(size_a, size_b)
        for batch in batches:
            for first, texts in slices(batch.column(1), SLICE_BYTES, SLICE_TEXTS):
                a, b = _tokens(texts, known, sizes)
                count = lambda docs: np.bincount(docs, minlength=len(texts)).astype(np.int64)
                at_a, at_b = overlaps(a, b)
                doc_a, id_a, id_b = a["doc"].to_numpy(), a["id"].to_numpy(), b["id"].to_numpy()
                closing, group_a, group_b = groups(a, b)
                n_a, n_b = count(doc_a), count(b["doc"].to_numpy())
                written = writer.parts_of(id_a, id_b, group_a, group_b).tolist()
                stops = np.cumsum(n_a + n_b).tolist()
                digests = [hashlib.sha256("".join(written[lo:hi])[:-1].encode()).hexdigest() if hi > lo else "" for lo, hi in zip([0, *stops], stops)]
                width = size_a * size_b
                linked, times = np.unique(doc_a[at_a] * width + id_a[at_a] * size_b + id_b[at_b], return_counts=True)
                offsets = pa.array(np.append(0, np.cumsum(count(linked // width))), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(texts)), pa.array(n_a), pa.array(n_b), pa.array(count(doc_a[closing])), pa.array(count(doc_a[at_a])),
                    pa.array(digests, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(linked % width)), pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
                ], names=["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return run


def aligned(docs: DataFrame, make_a, make_b, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times) of every row:
    how many tokens, groups and overlapping token pairs it has, a digest of its
    groups, and its distinct pairs of ids, as ``id_a * size of B + id_b``, with
    how often each overlaps.

    ``make_a`` and ``make_b`` take no arguments and make the tokenizers, once in
    each task. A text that is null or empty, or that either side's tokens don't
    restore byte for byte, has no tokens.
    """
    schema = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(_aligned(make_a, make_b), schema)


def _summed(common, best, size_b: int):
    """Sums over the common pairs of each row, and its other pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = common.value
        for batch in batches:
            pairs, times = batch.column(1), batch.column(2)
            stops = pairs.offsets.to_numpy() - pairs.offsets[0].as_py()
            pair, n = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            place = np.searchsorted(keys[:-1], pair)
            known = keys[place] == pair
            count = np.where(known, counts[place], 0)
            within = lambda values: np.diff(np.append(0, np.cumsum(values))[stops])
            rest = pa.array(np.append(0, np.cumsum(~known))[stops], pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(within(n * (known & (count == best.value[pair // size_b])))), pa.array(within(n * count)),
                pa.ListArray.from_arrays(rest, pa.array(pair[~known])), pa.ListArray.from_arrays(rest, pa.array(n[~known]))],
                names=["row", "n_best", "count_sum", "pairs", "times"])

    return run


def alignment_report(docs: DataFrame, make_a, make_b, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row.

    A pair's count is the number of rows that hold it linked. ``n_best`` are a
    row's links whose count is the highest of their A id, ties included, and
    ``count_sum`` sums the counts of its links. Rows that repeat an id are each
    returned and counted. An empty table gives no rows.
    """
    spark, size_a, size_b = docs.sparkSession, len(make_a().pieces), len(make_b().pieces)
    made = keep(aligned(docs, make_a, make_b, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = keep(made.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    highest = counts.groupBy(F.floor(F.col("pair") / size_b).cast("long").alias("id_a")).agg(F.max("n").alias("n")).toArrow()  # at most size_a rows
    best = np.zeros(size_a, np.int64)
    best[highest.column("id_a").to_numpy()] = highest.column("n").to_numpy()
    common = F.col("n") * COMMON_ONE_IN >= made.count()
    held = counts.where(common).toArrow()  # bounded by COMMON_ONE_IN
    keys, numbers = held.column("pair").to_numpy(), held.column("n").to_numpy()
    order = np.argsort(keys)
    tables = (np.append(keys[order], -1), np.append(numbers[order], 0))
    summed = keep(made.select("row", "pairs", "times").mapInArrow(
        _summed(spark.sparkContext.broadcast(tables), spark.sparkContext.broadcast(best), size_b),
        "row long, n_best long, count_sum long, pairs array<long>, times array<long>"), "common-pairs")

    tops = spark.createDataFrame([(i, int(n)) for i, n in enumerate(best) if n], "id_a int, best long")
    rare = counts.where(~common).withColumn("id_a", F.floor(F.col("pair") / size_b).cast("int")).join(F.broadcast(tops), "id_a")
    rest = summed.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", F.col("x.pairs").alias("pair"), "x.times")
    rest = rest.join(rare, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum"))
    sums = summed.select("row", "n_best", "count_sum").join(rest, "row", "left").select(
        "row", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"))
    return made.join(sums, "row").select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

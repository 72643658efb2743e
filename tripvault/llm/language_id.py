"""Language identification by prediction by partial matching.

For each language, counts of bytes after contexts of up to three bytes form a
context tree. A byte seen after the longest context is coded with its share
there; otherwise an escape is paid and the next shorter context is asked, with
the bytes already ruled out left out (method C). The language whose frozen
statistics give a text the shortest code is its language.

Because contexts are short, the code length of every context and byte can be
worked out once, as a table; scoring a text is then one lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 3
# Letters a-z share a symbol with their capitals, all other ASCII is one
# separator, and the most frequent of the remaining bytes get their own.
LETTERS, OTHER_BYTES = 26, 12
SYMBOLS = 1 + LETTERS + OTHER_BYTES + 1
UNDETERMINED = "und"


def _symbols(frequent: list[int]) -> np.ndarray:
    """Symbol of each byte: 0 separator, letters, frequent high bytes, the rest."""
    to = np.zeros(256, np.int32)
    to[128:] = SYMBOLS - 1
    for i in range(LETTERS):
        to[[65 + i, 97 + i]] = 1 + i
    for i, byte in enumerate(frequent[:OTHER_BYTES]):
        to[byte] = 1 + LETTERS + i
    return to


def _grams(text: str, to: np.ndarray) -> np.ndarray:
    """Number of each byte with its context; a text begins after separators."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    padded = np.zeros(len(data) + ORDER, np.int32)
    padded[ORDER:] = to[data]
    code = padded[: len(data)].copy()
    for i in range(1, ORDER + 1):
        code *= SYMBOLS
        code += padded[i : len(data) + i]
    return code


def _code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each symbol after each context, from counts of shape
    (SYMBOLS,) * (ORDER + 1)."""
    shorter = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for order in range(ORDER + 1):
        seen = counts.reshape(-1, SYMBOLS**order, SYMBOLS).sum(axis=0)
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        below = np.tile(shorter, (SYMBOLS if order else 1, 1))  # the context without its first symbol
        unseen = np.where(seen > 0, 0, below).sum(axis=1, keepdims=True)
        escape = np.where(kinds == SYMBOLS, 0, kinds / np.maximum(total + kinds, 1))
        share = np.where(kinds == SYMBOLS, seen / np.maximum(total, 1), seen / np.maximum(total + kinds, 1))
        shorter = np.where(total == 0, below, np.where(seen > 0, share, below * escape / np.maximum(unseen, 1e-300)))
    return -np.log2(np.maximum(shorter, 1e-300)).ravel()


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(256, np.int64)
    for batch in batches:
        for text in batch.column(0):
            total += np.bincount(np.frombuffer(text.as_py().encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256, dtype=np.int32)), pa.array(total)], names=["byte", "n"])


def _gram_counts(to: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang not in total:
                    total[lang] = np.zeros(SYMBOLS ** (ORDER + 1), np.int32)
                grams = _grams(text.as_py(), to)
                if len(grams):
                    np.add.at(total[lang], grams, 1)
        for lang, counts in total.items():
            found = np.nonzero(counts)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(counts[found].astype(np.int64))], names=["lang", "gram", "n"])

    return run


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict:
    """Frozen statistics from all rows with a language and a text.

    What reaches the driver is bounded by the table of contexts (2.6 million
    entries a language), however many texts there are.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    bytes_ = rows.select("text").mapInArrow(_byte_counts, "byte int, n long").where("byte >= 128").groupBy("byte").agg(F.sum("n").alias("n")).where("n > 0")
    frequent = [r.byte for r in sorted(bytes_.collect(), key=lambda r: (-r.n, r.byte))[:OTHER_BYTES]]
    to = _symbols(frequent)
    counts = rows.mapInArrow(_gram_counts(to), "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(counts.column("lang").to_pylist()))
    lang, gram, n = (counts.column(c).to_numpy() for c in ("lang", "gram", "n"))
    bits = np.zeros((SYMBOLS ** (ORDER + 1), len(langs)), np.float32)
    for i, name in enumerate(langs):
        own = np.zeros(SYMBOLS ** (ORDER + 1))
        own[gram[lang == name]] = n[lang == name]
        bits[:, i] = _code_lengths(own)
    return {"langs": langs, "symbols": to, "bits": bits}


def predict(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    The score is the share of the winner among all languages, each weighed by
    the probability it gives the whole text. Null texts and texts without a
    letter are ``und`` with score 0, as are all texts under a model that has
    seen none; a tie goes to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the table of contexts

    @F.pandas_udf("lang string, score double")
    def identify(texts):
        import pandas as pd

        langs, to, bits = shared.value["langs"], shared.value["symbols"], shared.value["bits"]
        names, scores = [], []
        for text in texts:
            total = np.zeros(len(langs))
            grams = _grams(text, to)
            for start in range(0, len(grams), 1 << 16):
                total += bits.take(grams[start : start + (1 << 16)], axis=0).sum(axis=0, dtype=np.float64)
            best = int(total.argmin())
            names.append(langs[best])
            scores.append(1 / np.exp2(np.maximum(total[best] - total, -1000)).sum())
        return pd.DataFrame({"lang": names, "score": scores})

    text = F.col(text_col)
    readable = F.coalesce(text.rlike("\\p{L}"), F.lit(False)) & F.lit(bool(model["langs"]))
    found = F.when(readable, identify(F.when(readable, text).otherwise(F.lit("")))) if model["langs"] else F.lit(None).cast("struct<lang:string,score:double>")
    return (docs.withColumn("_found", found)
            .withColumn("lang_pred", F.coalesce("_found.lang", F.lit(UNDETERMINED))).withColumn("score", F.coalesce("_found.score", F.lit(0.0))).drop("_found"))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document. A quarter of the
    documents, chosen by a checksum of the id, is held out of the training, so
    that accuracy can be measured on it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    rows = docs.withColumn("held_out", held_out)
    return predict(rows.select("doc_id", "held_out", "text"), train(rows.where("not held_out"))).drop("text")

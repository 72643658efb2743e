"""SentencePiece encoding and decoding with a table of pieces.

A word's pieces are the edges of its lattice, and a fold over them finds the
word's path. Tasks read whole documents and remember the paths of short words, so
no word leaves its document and nothing is shuffled.

The two kinds of model differ in the fold. A unigram model takes the path of
highest total score (Viterbi). A byte-pair model joins neighbouring parts, the
best-scored piece first, until no neighbours make a piece.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tripvault.llm.common import keep, slices

SPACE = "▁"  # stands for a blank in pieces
# A task remembers this many words of at most so many characters.
REMEMBERED, SHORT = 500_000, 40
NO_PIECE = float("-inf")


def piece_table(spark: SparkSession, model_path: str) -> DataFrame:
    """(piece, id, score, hex) of a model file with byte pieces; hex holds the
    bytes that the piece stands for. Byte pieces have a null ``piece``."""
    from sentencepiece import SentencePieceProcessor

    model, rows = SentencePieceProcessor(model_file=model_path), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            rows.append((None, i, model.get_score(i), piece[3:5]))
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            rows.append((piece, i, model.get_score(i), piece.replace(SPACE, " ").encode().hex().upper()))
    return spark.createDataFrame(rows, "piece string, id int, score double, hex string")


def words_in(text: str) -> list[str]:
    """A text's words with the blanks before them; together they are the text
    after one more blank."""
    return re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)) if text else []


def _best_path(word: str, scores: dict[str, float], longest: int, worst: float) -> list[str]:
    """The parts of highest total score; of equal paths the one whose last part
    is longest. A character that is no piece has the score ``worst``."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        found = None
        for start in range(max(0, end - longest), end):
            score = scores.get(word[start:end], worst if start == end - 1 else None)
            if score is not None and (found is None or best[start][0] + score > found[0]):
                found = (best[start][0] + score, start)
        best.append(found)
    parts, end = [], len(word)
    while end:
        start = best[end][1]
        parts.append(word[start:end])
        end = start
    return parts[::-1]


def _merged_short(word: str, scores: dict[str, float]) -> list[str]:
    parts = list(word)
    joined = [scores.get(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]  # each part's score with the next one
    while joined and (best := max(joined)) > NO_PIECE:
        i = joined.index(best)
        parts[i] += parts.pop(i + 1)
        del joined[i]
        if i:
            joined[i - 1] = scores.get(parts[i - 1] + parts[i], NO_PIECE)
        if i < len(joined):
            joined[i] = scores.get(parts[i] + parts[i + 1], NO_PIECE)
    return parts


def _merged_path(word: str, scores: dict[str, float]) -> list[str]:
    """The parts left after joining neighbours, best score first and of equal
    scores the leftmost. Long words take a queue, which short ones don't repay."""
    n = len(word)
    if n <= SHORT:
        return _merged_short(word, scores)
    after, before = [*range(1, n + 1), 0], [*range(-1, n)]  # starts of the neighbours; a joined part has none after it
    joins = [(-scores[word[i:i + 2]], i, i + 1, i + 2) for i in range(n - 1) if word[i:i + 2] in scores]
    heapify(joins)
    while joins:
        _, start, middle, end = heappop(joins)
        if after[start] != middle or after[middle] != end:
            continue
        after[start], after[middle], before[end] = end, 0, start
        for a, b, c in ((before[start], start, end), (start, end, after[end])):
            if a >= 0 and c and (score := scores.get(word[a:c])) is not None:
                heappush(joins, (-score, a, b, c))
    parts, start = [], 0
    while start < n:
        parts.append(word[start:after[start]])
        start = after[start]
    return parts


def _encoder(pieces: DataFrame, unigram: bool) -> Callable[[str], bytes]:
    """A function from a word to its ids as 32-bit numbers. A character that is
    no piece is encoded as its bytes, at a worse score than any piece."""
    rows = pieces.select("piece", "id", "score", "hex").collect()  # a vocabulary: bounded
    scores = {r.piece: r.score for r in rows if r.piece is not None}
    ids = {r.piece: np.int32(r.id).tobytes() for r in rows if r.piece is not None}
    of_byte = {int(r.hex, 16): np.int32(r.id).tobytes() for r in rows if r.piece is None}
    longest, worst = max(map(len, scores)), min(scores.values()) - 10.0

    def encoded(word: str) -> bytes:
        parts = _best_path(word, scores, longest, worst) if unigram else _merged_path(word, scores)
        return b"".join([ids[p] if p in ids else b"".join([of_byte[b] for b in p.replace(SPACE, " ").encode()]) for p in parts])

    return encoded


def _ids_of(rows: DataFrame, pieces: DataFrame, unigram: bool, parted: Callable[[str], list[str]]) -> DataFrame:
    """``rows`` with the ids of the words that ``parted`` finds in the last
    column, in place of that column."""
    encoded = _encoder(pieces, unigram)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}

        def ids(word: str) -> bytes:
            found = known.get(word)
            if found is None:
                found = encoded(word)
                if len(word) <= SHORT:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = found
            return found

        for batch in batches:
            for first, texts in slices(batch.column(1), 8 << 20, 10_000):
                found = [b"".join(map(ids, parted(t or ""))) for t in texts.to_pylist()]
                ends = np.cumsum([0, *map(len, found)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), lists], names=[batch.schema.names[0], "ids"])

    return rows.mapInArrow(run, StructType([rows.schema[0], StructField("ids", ArrayType(IntegerType()))]))


def encode_words(words: DataFrame, pieces: DataFrame, unigram: bool = False) -> DataFrame:
    """(word, ids) for the distinct values of the column ``word``, by a
    byte-pair model or a ``unigram`` model."""
    return _ids_of(words.where("word <> ''").select("word").distinct().select("word", F.col("word").alias("text")), pieces, unigram, lambda word: [word])


def encode(docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id", text_col: str = "text", unigram: bool = False) -> DataFrame:
    """(id, ids) of every document. Null and empty texts have no ids; rows equal
    in id and text are encoded once; an empty table gives no rows."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    row = F.xxhash64(id_col, "_text")
    # texts are shuffled only where rows repeat
    repeated = keep(rows.groupBy(row.alias("_row")).count().where("count > 1").select("_row"), "repeated-rows")
    rows = rows.withColumn("_row", row)
    once = rows.join(repeated, "_row", "left_anti").unionByName(rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return _ids_of(once.select(id_col, "_text"), pieces, unigram, words_in)


def decode(encoded: DataFrame, pieces: DataFrame, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``text``: the bytes of all pieces in a row,
    without the blank that encoding puts first."""
    table = [r.hex for r in pieces.select("id", "hex").union(pieces.sparkSession.createDataFrame([], "id int, hex string")).orderBy("id").collect()]
    first = pieces.agg(F.min("id")).first()[0]
    of = F.udf(lambda ids: bytes.fromhex("".join(table[i - first] for i in ids)).decode("utf-8", "replace")[1:], "string")
    return encoded.withColumn("text", of(F.col(ids_col)))

"""Tokenise documents and pack them into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and a rest. Pieces
are packed best-fit decreasing: longest first, each into the open sequence
with the least room that still holds it, found in logarithmic time by a
segment tree over the room left. Pieces are dealt into groups that are packed
independently, so memory is bounded. Neighbouring groups get like numbers of
pieces of each length, so a group costs few sequences more than packing
everything together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripvault.llm.common import keep

# Pieces packed together in one task.
GROUP_PIECES = 20_000
# So many groups are dealt to in turn, from their pieces sorted by length.
DEALT_TOGETHER = 4
# Text tokenised at a time, which bounds the memory for its tokens.
SLICE_BYTES = 4 << 20


class _WordIds(dict):
    """Token ids of each run of text between white space seen so far, as packed
    unsigned 32-bit integers. When it is full it starts anew."""

    LIMIT = 400_000
    AT_ONCE = 20_000  # runs tokenised in one call, which bounds what the tokenizer holds
    PARTING = "\x01"  # has a token of its own, which parts the runs of one call

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.parting = self._encode(self.PARTING)
        if len(self.parting) != 1:
            raise ValueError("the tokenizer has no token for the character that parts runs")

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def of(self, runs: list[str]) -> list[bytes]:
        """Ids of each run; those not seen yet are tokenised many in a call."""
        if len(self) >= self.LIMIT:
            self.clear()
        found = list(map(self.get, runs))
        places = [i for i, x in enumerate(found) if x is None]
        together = [i for i in places if self.PARTING not in runs[i]]
        for first in range(0, len(together), self.AT_ONCE):
            part = together[first : first + self.AT_ONCE]
            ids = self._encode(f" {self.PARTING} ".join([runs[i] for i in part]))
            ends = np.append(np.flatnonzero(ids == self.parting[0]), len(ids)) * 4
            packed, start = ids.tobytes(), 0
            for i, end in zip(part, ends.tolist()):
                self[runs[i]] = found[i] = packed[start:end]
                start = end + 4
        for i in places:
            if found[i] is None:
                self[runs[i]] = found[i] = self._encode(runs[i]).tobytes()
        return found


# A Latin or Cyrillic letter, then marks up to white space. Letters that the tokenizer
# turns into a letter and an accent are left out (here U+0130), as the accent joins the
# marks. So are the apostrophe, which may begin a token with letters, and ">", which
# ends special tokens.
_LETTER_MARKS = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}\x{400}-\x{481}])([!-&(-/:-=?@\[-`{-~]+\s)"


def _token_ids(texts: pa.Array, known: _WordIds) -> list[pa.Buffer]:
    """Ids of each whole text, as in :class:`_WordIds`. The tokenizer drops white
    space and never joins across it, so a text's ids are those of its runs
    between white space; each distinct run is looked up once and its ids are
    copied to its places."""
    # Marks after a letter are a token of their own, and the tokenizer lower-cases:
    # with marks parted and in lower case, there are fewer distinct runs.
    parted = pc.replace_substring_regex(texts.fill_null(""), _LETTER_MARKS, r"\1 \2")
    runs = pc.ascii_split_whitespace(parted)
    words = runs.flatten().dictionary_encode()
    special = pc.match_substring(words.dictionary, "<|")
    lower = pc.if_else(special, words.dictionary, pc.ascii_lower(words.dictionary)).dictionary_encode()
    ids = pa.array(known.of(lower.dictionary.to_pylist()), pa.large_binary())
    placed = ids.take(lower.indices.take(words.indices))
    if not len(placed):
        return [pa.py_buffer(b"")] * len(texts)
    ends = np.frombuffer(placed.buffers()[1], np.int64)
    bounds = ends[runs.offsets.to_numpy() - runs.offsets[0].as_py()].tolist()
    return [placed.buffers()[2].slice(a, b - a) for a, b in zip(bounds[:-1], bounds[1:])]


def _slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts in runs of about SLICE_BYTES, each with its first position."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(texts)]):
        yield a, texts.slice(a, b - a)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids) of every document: its token ids and a
    final ``end_id``, cut into pieces of ``length``; the last may be shorter.

    ``ids`` holds little-endian unsigned 32-bit integers. The tokenizer must be
    one that drops white space. A null or empty text is just ``end_id``; rows
    that repeat an id are each tokenised.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known, end, width = _WordIds(tokenizer_path), np.array([end_id], "<u4").tobytes(), 4 * length
        for batch in batches:
            owners = batch.column(0).to_pylist()
            for first, texts in _slices(batch.column(1)):
                rows = []
                for doc, found in zip(owners[first:], _token_ids(texts, known)):
                    ids = found.to_pybytes() + end
                    rows += [(doc, i, i * length, ids[i * width : (i + 1) * width]) for i in range(-(-len(ids) // width))]
                at = [list(x) for x in zip(*rows)] or [[], [], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at[0], pa.int64()), pa.array(at[1], pa.int32()), pa.array(at[2], pa.int64()),
                     pa.array([len(x) // 4 for x in at[3]], pa.int64()), pa.array(at[3], pa.binary())],
                    names=["id", "piece", "start", "length", "ids"])

    pieces = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "id long, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("id", id_col)


class _Room:
    """Segment tree over the room left in open sequences: how many sequences
    have each amount, and the smallest amount that is enough."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += change
            at >>= 1

    def tightest(self, needed: int) -> int | None:
        at = needed + self.leaves
        while not self.count[at]:
            while at & 1:  # a right child: nothing larger under this parent
                at >>= 1
            if not at:
                return None
            at += 1  # the sibling to the right
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_decreasing(lengths: list[int], length: int) -> tuple[list[int], list[int]]:
    """(sequence, offset) of each piece; sequences are numbered from 0."""
    room, open_, used = _Room(length), {}, 0
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free = room.tightest(lengths[i])
        if free is None:
            free, at, used = length, used, used + 1
        else:
            at = open_[free].pop()
            room.add(free, -1)
        sequence[i], offset[i] = at, length - free
        if free > lengths[i]:
            open_.setdefault(free - lengths[i], []).append(at)
            room.add(free - lengths[i], 1)
    return sequence, offset


def pack(pieces: DataFrame, length: int = 2048, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in few sequences of at
    most ``length`` tokens without gaps.

    Any columns may come along (best narrow ones: all are shuffled), rows may
    repeat, and a piece longer than a sequence is an error. An empty table
    gives no rows.
    """
    if {"sequence_id", "offset", "packing_group"} & {c.lower() for c in pieces.columns}:
        raise ValueError("pieces must not have columns sequence_id, offset or packing_group")
    pieces = keep(pieces, "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    together = min(groups, DEALT_TOGETHER)
    tables = -(-groups // together)
    groups = tables * together
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows[length_col].tolist()
        if max(lengths) > length:
            raise ValueError(f"a piece of {max(lengths)} tokens does not fit in {length}")
        sequence, offset = best_fit_decreasing(lengths, length)
        return rows.drop(columns="packing_group").assign(sequence_id=np.array(sequence, "int64") * groups + key[0], offset=np.array(offset, "int64"))

    row = F.xxhash64(*pieces.columns)
    table = F.pmod(row, F.lit(tables))
    turn = F.row_number().over(Window.partitionBy(table).orderBy(F.desc(length_col), row)) % together
    return pieces.withColumn("packing_group", table * together + turn).groupBy("packing_group").applyInPandas(run, schema)


def packed_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of each piece of each document and where they lie:
    (doc_id, piece, start, length, ids, sequence_id, offset), with ``ids`` as in
    :func:`token_pieces`. A sequence is its pieces' ids in order of ``offset``."""
    pieces = keep(token_pieces(docs, tokenizer_path, length, end_id).withColumn("at", F.monotonically_increasing_id()), "token-pieces")
    places = pack(pieces.select("at", "length"), length).drop("length")
    return pieces.join(places, "at").drop("at")

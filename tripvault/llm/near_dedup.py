"""Near-duplicate documents: MinHash signatures, banding, verification on the
full shingle sets, and connected components.

1. Each text becomes a set of word shingles (64-bit hashes), and the set many
   universal hash minima. Equal sets form one class; only one document per
   class goes on, so exact copies, however many, cost one row.
2. Signatures are cut into bands. Classes that agree in a band meet in a
   bucket, and every bucket is named after its member of lowest random
   priority. Buckets of one name form a family: near copies of one text share
   few names, so a class is in one or two families instead of in every bucket
   it fell into.
3. Each family is searched in a task: pairs whose signatures agree enough are
   confirmed on their full sets. The search walks the linked texts and reports
   one link for each text it reaches, never all pairs. A large family is cut
   into blocks, and each pair of blocks is a task of its own.
4. Links between classes become components.

With 28 bands of 5 minima a pair at similarity 0.8 shares no band with
probability 1.5e-5, and less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripvault.llm.common import keep, keep_only, sieve
from tripvault.llm.components import connected_components

BANDS, ROWS = 28, 5
# A family is searched in blocks of at most about so many texts and shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 1_000_000
# Signatures may fall short of the wanted similarity by so many standard
# deviations before a pair is given up without looking at its sets.
SLACK = 5.0

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
_RNG = np.random.default_rng(20240229)
_A = (_RNG.integers(0, 2**32, BANDS * ROWS, dtype=np.uint64) | 1).astype(np.uint32)[:, None]
_B = _RNG.integers(0, 2**32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)[:, None]


class _WordHashes(dict):
    """Hash of each word seen so far; emptied when it grows too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, size: int, known: dict) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words, ASCII letters
    lower-cased. A text of fewer words is one shingle; without words, none."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    run = min(size, len(words))
    total = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):  # position-dependent, so that order matters
        total = _mix(total + hashes[i : len(words) - run + 1 + i] * _ODD[i % 4])
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_A), 2**32 - 1, np.uint32)
    for start in range(0, len(x), 4096):  # keeps the working matrix in the cache
        np.minimum(least, (x[start : start + 4096] * _A + _B).min(axis=1), out=least)
    return least


def _signed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            counts, sets, bands = [], [], []
            for text in batch.column(2):
                shingles = shingle_hashes(text.as_py(), size, known)
                counts.append(len(shingles))
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                if len(shingles):
                    parts = signature(shingles).reshape(BANDS, ROWS)
                    bands.append([xxhash.xxh3_64_intdigest(p.tobytes(), seed=i) - 2**63 for i, p in enumerate(parts)])
                else:
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "row", "n_shingles", "same", "bands"],
            )

    return run


def _links_within(nodes: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect what the full sets connect: for each text reached
    from another, one link to where the walk began."""
    order = np.argsort(nodes, kind="stable")
    nodes, sets = nodes[order], [sets[i] for i in order]
    signs = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.split(ids, np.cumsum(sizes)[:-1])
    marked = np.zeros(int(ids.max()) + 1, bool)
    enough = similarity - SLACK * np.sqrt(similarity * (1 - similarity) / signs.shape[1])
    left, links = np.arange(len(nodes)), []
    while len(left):
        start, left = left[0], left[1:]
        open_ = [start]
        while open_ and len(left):
            at = open_.pop()
            alike = np.nonzero((signs[left] == signs[at]).mean(axis=1) >= enough)[0]
            if not len(alike):
                continue
            marked[members[at]] = True
            common = np.array([np.count_nonzero(marked[members[j]]) for j in left[alike]])
            marked[members[at]] = False
            either = sizes[at] + sizes[left[alike]] - common
            found = alike[100 * common >= round(100 * similarity) * either]
            links += [(int(nodes[start]), int(nodes[j])) for j in left[found]]
            open_ += left[found].tolist()
            left = np.delete(left, found)
    return links


def _searched(size: int, similarity: float):
    def run(key: tuple, family: pa.Table) -> pa.Table:
        known = _WordHashes()
        sets = [shingle_hashes(t.as_py(), size, known) for t in family.column("text")]
        links = _links_within(family.column("id").to_numpy(), sets, similarity)
        return pa.table({"u": pa.array([a for a, _ in links], pa.int64()), "v": pa.array([b for _, b in links], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Two texts are linked when their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``similarity`` (in whole percent).
    ``component_id`` is the smallest id that links reach; ``kept`` marks the
    row that bears it. Ids are whole numbers.

    Texts without words (null, empty, blank) have no shingles and stay alone.
    Rows with a null id are returned alone and kept, with a null component.
    Rows that repeat an id are one document given twice: each is returned, and
    both are kept or neither. An empty table gives no rows.
    """
    source = docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col)).alias("row"), F.col(text_col).alias("text")
    )
    signed = keep(
        source.mapInArrow(_signed(shingle_words), "id long, row long, n_shingles long, same binary, bands array<long>"), "signatures"
    )
    usable = signed.where("id is not null and same is not null")
    first = usable.groupBy("same").agg(F.min("id").alias("first"))
    # joined on both columns, so that a class of very many copies is spread over tasks
    classes = usable.join(first.withColumnRenamed("first", "id"), ["same", "id"]).select(
        "id", "row", "n_shingles", F.explode("bands").alias("band"))

    priority = F.xxhash64("id")
    buckets = classes.groupBy("band").agg(F.min(priority).alias("family"), F.min("id").alias("low"), F.max("id").alias("high"))
    families = keep(
        classes.join(buckets.where("low < high"), "band").select("family", "id", "row", "n_shingles").distinct(), "families"
    )
    sizes = families.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("id", "family"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))))
    placed = (
        families.join(sizes, "family").withColumn("block", block).withColumn("other", other)
        .select("family", "id", "row", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    )
    links = (
        sieve(source, families, "id", "row").join(placed, ["id", "row"]).select("family", "a", "b", "id", "text")
        .groupBy("family", "a", "b").applyInArrow(_searched(shingle_words, similarity), "u long, v long")
    )
    found = connected_components(links, "u", "v")
    least = first.join(found, F.col("first") == F.col("node"), "left").select(
        F.col("same"), F.coalesce("component", "first").alias("component_id"))
    result = signed.join(least, "same", "left").select(
        F.col("id"), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
    return result.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    gone = keep_only("near-copies", lambda: near_duplicates(docs, id_col, text_col, shingle_words, similarity)
                     .where("not kept").select(F.col(id_col).alias("gone_id")).distinct())
    return docs.join(gone, F.col(id_col) == F.col("gone_id"), "left_anti")

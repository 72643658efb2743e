"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripvault.session import shared_folder, shuffles_dropped

# Characters that separate words: blank and the ASCII controls tab to return.
BREAKS = " \t\n\x0b\f\r"


# Folders that `keep` has written since the innermost `keep_only` began.
_passing: ContextVar[list[str]] = ContextVar("passing")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage: later steps read these files instead of computing the
    rows again, also after an executor is lost. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/text-work/{name}-{uuid4().hex}"
    with shuffles_dropped(spark):
        df.write.parquet(path)
    _passing.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_only(name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """:func:`keep` what ``make`` returns, and delete all that was kept on the
    way to it. Nothing else may read that later."""
    made: list[str] = []
    outer = _passing.set(made)
    try:
        result = make()
    finally:
        _passing.reset(outer)
    kept = keep(result, name)
    spark = kept.sparkSession
    for folder in made:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return kept


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often
    ``body`` mentions it (the optimizer would copy the expression into each
    mention, also inside lambdas)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text (runs of characters other than :data:`BREAKS`);
    an empty array for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BREAKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def sieve(df: DataFrame, wanted: DataFrame, *cols: str) -> DataFrame:
    """Drop most rows of ``df`` whose ``cols`` do not occur in ``wanted``,
    before a join shuffles the rest. What is broadcast is the set of hash
    buckets in use, at most a million numbers for any input."""
    bucket = F.pmod(F.xxhash64(*cols), F.lit(1 << 20)).cast("int")
    used = wanted.select(bucket.alias("_bucket")).distinct()
    return df.withColumn("_bucket", bucket).join(F.broadcast(used), "_bucket", "left_semi").drop("_bucket")


def slices(texts: pa.Array, size: int, rows: int) -> Iterator[tuple[int, pa.Array]]:
    """The texts in runs of about ``size`` bytes and at most ``rows`` texts, each
    with its first position. Bounds what a task works on at a time; only a text
    that is longer by itself makes a longer run."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if i > first and (held + n > size or i - first >= rows):
            yield first, texts.slice(first, i - first)
            first, held = i, 0
        held += n
    if len(texts):
        yield first, texts.slice(first)

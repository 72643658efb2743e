"""Bronze layer: union of all feeds under the type contract, with lineage.

Each feed's rows are standardised, labelled with their taxi category, run id,
ingestion timestamp and source file, and unioned by column name; a column one
feed lacks is null in that feed's rows. No row is dropped, deduplicated or
altered beyond the contract casts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripvault.functions.contract import (
    BRONZE_CONTRACT,
    LANDING_FILE_COLUMN,
    LINEAGE_COLUMNS,
    check_feeds,
    category_of,
)
from tripvault.functions.paths import landing_folder
from tripvault.operators.standardize import standardize_schema


def tag_feed(df: DataFrame, feed: str, run_id: str, source_file) -> DataFrame:
    """Add the lineage columns. ``source_file`` is a Column."""
    return df.withColumns(
        {
            "taxi_category": F.lit(category_of(feed)),
            "run_id": F.lit(run_id).cast("string"),
            "ingestion_timestamp": F.current_timestamp(),
            "source_file": source_file.cast("string"),
        }
    )


def order_bronze_columns(df: DataFrame, contract: dict[str, str] = BRONZE_CONTRACT) -> DataFrame:
    """Contract columns first, then other columns in order of appearance, the
    landing file name, then the lineage columns."""
    lineage = [c for c in LINEAGE_COLUMNS if c in df.columns]
    head = [c for c in contract if c in df.columns]
    tail = [LANDING_FILE_COLUMN] if LANDING_FILE_COLUMN in df.columns else []
    rest = [c for c in df.columns if c not in set(head) | set(lineage) | set(tail)]
    return df.select(*[F.col(f"`{c}`") for c in head + rest + tail + lineage])


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """N-way UNION ALL by name, missing columns filled with null. Catalyst
    flattens the fold into a single Union node."""
    if not frames:
        raise ValueError("no feed rows to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def bronze_from_tables(feed_tables: dict[str, DataFrame], run_id: str, root: str,
                       contract: dict[str, str] = BRONZE_CONTRACT) -> DataFrame:
    """Bronze rows from per-feed tables that carry a ``landing_file`` column.

    ``source_file`` is ``root/run_id/landing/<feed>/<landing_file>``: the path
    the row's monthly file has in the run's landing folder.
    """
    if not run_id:
        raise ValueError("run_id is required")
    check_feeds(feed_tables)
    frames = []
    for feed, df in feed_tables.items():
        folder = landing_folder(root, run_id, feed)
        std = standardize_schema(df, contract)
        frames.append(
            tag_feed(std, feed, run_id, F.concat(F.lit(folder + "/"), F.col(LANDING_FILE_COLUMN)))
        )
    return order_bronze_columns(union_feeds(frames), contract)

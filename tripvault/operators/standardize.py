"""Apply the bronze type contract to one feed's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripvault.functions.contract import BRONZE_CONTRACT


def contract_matches(columns, contract: dict[str, str] = BRONZE_CONTRACT) -> dict[str, str]:
    """Map each column name that is a contract column (ignoring case) to the
    contract's spelling."""
    by_lower = {name.lower(): name for name in contract}
    return {c: by_lower[c.lower()] for c in columns if c.lower() in by_lower}


def standardize_schema(df: DataFrame, contract: dict[str, str] = BRONZE_CONTRACT) -> DataFrame:
    """Cast every contract column present in ``df`` to its contract type and
    spelling, keeping position; other columns pass through unchanged.

    One projection for all columns, so the analyzer sees a single Project and
    the casts fuse into the scan's whole-stage codegen. Casts are ANSI: a value
    that does not fit fails the job rather than turning into null.
    """
    matches = contract_matches(df.columns, contract)
    return df.select(
        *[
            F.col(f"`{c}`").cast(contract[matches[c]]).alias(matches[c]) if c in matches else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def standardized_columns(feed: str, df: DataFrame, skip=("landing_file",),
                         contract: dict[str, str] = BRONZE_CONTRACT) -> list[tuple]:
    """Describe a feed's columns after standardising: (feed, column, pos, type,
    in_contract). Schema-only: nothing is read."""
    out = standardize_schema(df, contract)
    matches = contract_matches(df.columns, contract)
    rows = []
    for pos, (src, field) in enumerate(zip(df.columns, out.schema.fields)):
        if src in skip:
            continue
        rows.append((feed, field.name, pos, field.dataType.simpleString(), src in matches))
    return rows

"""Period bounds written as ``YYYY/MM``.

A bound parses when, with outer white space removed, it splits on '/' into
exactly two integers (optional sign, decimal digits of any script, blanks
around each part allowed). The month must be 1..12; the year has no range
and needs no padding. Failures are named: 'missing' (null), 'month' (both
parts integers, month outside 1..12) or 'format' (anything else).
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# One part of a bound: optional blanks, optional sign, Unicode decimal digits.
_PART = re.compile(r"\s*[+-]?\d+\s*")

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

PARSED_TYPE = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("error", StringType()),
    ]
)


def parse_bound(value: str | None) -> tuple[int | None, int | None, str | None]:
    """(year, month, error) for one bound; year and month are None unless the
    bound parses."""
    if value is None:
        return None, None, "missing"
    parts = value.strip().split("/")
    if len(parts) != 2 or not all(_PART.fullmatch(p) for p in parts):
        return None, None, "format"
    try:
        year, month = (int(p) for p in parts)
    except ValueError:  # more digits than Python converts
        return None, None, "format"
    if not _INT_MIN <= year <= _INT_MAX:
        return None, None, "format"
    if not 1 <= month <= 12:
        return None, None, "month"
    return year, month, None


def parse_period_value(value: str) -> tuple[int, int]:
    """Driver-side parameter check: ``"2023/05"`` -> ``(2023, 5)``; raises
    ValueError naming the problem."""
    year, month, error = parse_bound(value)
    if error == "month":
        raise ValueError(f"month must be 1..12 in period {value!r}")
    if error is not None:
        raise ValueError(f"period {value!r} is not in YYYY/MM form")
    return year, month


def month_list(date_from: str, date_to: str) -> list[tuple[int, int]]:
    """Inclusive months from ``date_from`` to ``date_to``, crossing years."""
    y0, m0 = parse_period_value(date_from)
    y1, m1 = parse_period_value(date_to)
    lo, hi = y0 * 12 + (m0 - 1), y1 * 12 + (m1 - 1)
    if lo > hi:
        raise ValueError(f"period runs backwards: {date_from!r} is after {date_to!r}")
    return [(i // 12, i % 12 + 1) for i in range(lo, hi + 1)]


@pandas_udf(PARSED_TYPE)
def _parse_bounds(values: pd.Series) -> pd.DataFrame:
    parsed = [parse_bound(None if v is None or v is pd.NA else v) for v in values]
    return pd.DataFrame(
        {
            "year": pd.array([p[0] for p in parsed], dtype="Int32"),
            "month": pd.array([p[1] for p in parsed], dtype="Int32"),
            "error": [p[2] for p in parsed],
        }
    )


_PARSE_ONCE = _parse_bounds.asNondeterministic()


def parse_bound_col(value: Column) -> Column:
    """Struct ``year int, month int, error string`` for a column of bounds.

    Digits of any script (full-width ones included) are not readable by
    Spark's integer cast, so the parse is a small Arrow-batched helper; it
    touches one short string per request bound. It is marked
    non-deterministic only so the optimizer evaluates it once instead of
    copying it into every filter pushed below it; its result is a pure
    function of the input.
    """
    return _PARSE_ONCE(value)


def month_index_col(year: Column, month: Column) -> Column:
    """Months since year 0 (year*12 + month - 1), for comparing and stepping."""
    return year.cast("bigint") * 12 + (month.cast("bigint") - 1)


def month_sequence_col(start_index: Column, end_index: Column) -> Column:
    """Array of month indexes from start to end inclusive (empty if reversed)."""
    return F.when(start_index <= end_index, F.sequence(start_index, end_index)).otherwise(
        F.array().cast("array<bigint>")
    )

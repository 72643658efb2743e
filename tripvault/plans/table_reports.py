"""Reports over a published silver table, by its catalog name.

Each report is defined once, in :mod:`tripvault.plans.analysis`; here it is
applied to a named table, after a check that the table exists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripvault.storage import require_table


def report_on_table(spark: SparkSession, report: Callable[..., DataFrame], silver_table: str, *args, **params) -> DataFrame:
    """``report`` (a function of silver rows) over ``silver_table``; a clear
    error when the table is missing."""
    return report(require_table(spark, silver_table), *args, **params)

"""Run-scoped folder layout and monthly file naming.

A run's files live under ``<root>/<run_id>/``: ``landing/<feed>/`` for the
monthly source files, ``bronze`` and ``silver`` for the layers and
``quarantine`` for rejected rows. Monthly files are named
``<feed>_tripdata_<year>-<MM>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_folder(root: str, run_id: str) -> str:
    if run_id is None or run_id == "":
        raise ValueError("run_id is required and must not be empty")
    return f"{root.rstrip('/')}/{run_id}"


def landing_folder(root: str, run_id: str, feed: str) -> str:
    return f"{run_folder(root, run_id)}/landing/{feed}"


def layer_folder(root: str, run_id: str, layer: str) -> str:
    return f"{run_folder(root, run_id)}/{layer}"


def monthly_file_name(feed: str, year: int, month: int) -> str:
    return f"{feed}_tripdata_{year}-{month:02d}.parquet"


def monthly_file_name_col(feed: Column, year: Column, month: Column) -> Column:
    """Column form of :func:`monthly_file_name` (year unpadded, month two digits)."""
    return F.format_string("%s_tripdata_%d-%02d.parquet", feed, year, month)


def dest_path_col(root: str, run_id: Column, feed: Column, file_name: Column) -> Column:
    return F.concat_ws("/", F.lit(root.rstrip("/")), run_id, F.lit("landing"), feed, file_name)


# Month of a monthly file name, as written in the name: YYYY-MM before ".parquet".
FILE_MONTH_PATTERN = r"_tripdata_(\d+)-(\d+)\.parquet$"


def file_year_col(name: Column) -> Column:
    return F.regexp_extract(name, FILE_MONTH_PATTERN, 1).cast("int")


def file_month_col(name: Column) -> Column:
    return F.regexp_extract(name, FILE_MONTH_PATTERN, 2).cast("int")

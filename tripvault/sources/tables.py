"""Read the input tables (one Parquet dataset per table under a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripvault.functions.contract import FEEDS, check_feeds


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed_tables(spark: SparkSession, data_dir: str, feeds=tuple(FEEDS)) -> dict[str, DataFrame]:
    """Feed name -> that feed's raw trip rows (table ``<feed>_trips``)."""
    return {feed: read_table(spark, data_dir, f"{feed}_trips") for feed in check_feeds(feeds)}

"""Taking in a monthly file that the source delivers again, corrected.

The bronze table has a partition for each landing file, and a small record says
which silver partitions each file's rows fall in. A corrected file replaces its
own bronze partition. Only the silver partitions that its old or new rows touch
are derived again, from just those files that have rows there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvault.functions.contract import LANDING_FILE_COLUMN, SILVER_FOLDER_PARTITIONS
from tripvault.functions.paths import landing_folder
from tripvault.operators.silver import dropoff_col, pickup_col, transform_silver, valid_trip_col
from tripvault.plans.pipeline import table_folder
from tripvault.plans.run import require_landed
from tripvault.sources.copy import landing_copy
from tripvault.sources.files import scan_feed_files
from tripvault.storage import switch_partitions


@dataclass(frozen=True)
class Layers:
    """The published tables that redelivered files are taken into, and the root
    folder of their files."""

    root: str
    bronze: str
    silver: str

    @property
    def record(self) -> str:
        return f"{self.silver}_files"

    def replace(self, spark: SparkSession, rows: DataFrame, table: str, partition_by, emptied=()) -> int:
        return switch_partitions(spark, rows, table, table_folder(self.root, table), partition_by, emptied)


def touched_partitions(bronze: DataFrame) -> DataFrame:
    """(landing_file, TaxiCategory, PickupYear, PickupMonth) of the silver rows
    that each file gives."""
    pickup = pickup_col(bronze)
    return bronze.where(valid_trip_col(pickup, dropoff_col(bronze))).select(
        LANDING_FILE_COLUMN, F.col("taxi_category").alias("TaxiCategory"), F.year(pickup).alias("PickupYear"), F.month(pickup).alias("PickupMonth")).distinct()


def publish_by_file(spark: SparkSession, bronze: DataFrame, layers: Layers, run_id: str) -> None:
    """Publish bronze rows by landing file, their record and their silver rows."""
    layers.replace(spark, bronze, layers.bronze, [LANDING_FILE_COLUMN])
    written = spark.table(layers.bronze)
    layers.replace(spark, touched_partitions(written), layers.record, [LANDING_FILE_COLUMN])
    layers.replace(spark, transform_silver(written, run_id), layers.silver, SILVER_FOLDER_PARTITIONS)


def take_in(spark: SparkSession, feed: str, file_name: str, source_url: str, layers: Layers, run_id: str) -> list[tuple]:
    """Fetch ``file_name`` again, although it exists, and replace exactly its
    earlier rows in both layers, whatever their pickup month. Returns the silver
    partitions that were derived again.

    Silver partitions left without rows disappear, and taking in the same file
    again changes no row. A take-in that stopped midway is completed by
    repeating it: the record is replaced last.
    """
    path = f"{landing_folder(layers.root, run_id, feed)}/{file_name}"
    plan = spark.createDataFrame([(f"{source_url.rstrip('/')}/{file_name}", path)], "source_url string, dest_path string")
    audit = landing_copy(plan, replace=True).cache()
    require_landed(audit, run_id)
    audit.unpersist()
    corrected = scan_feed_files(spark, spark.createDataFrame([(feed, path)], "feed string, path string"), run_id, feeds=[feed])

    record = spark.table(layers.record)
    earlier = record.where(F.col(LANDING_FILE_COLUMN) == file_name).select(*SILVER_FOLDER_PARTITIONS)
    touched = [tuple(r) for r in earlier.union(touched_partitions(corrected).select(*SILVER_FOLDER_PARTITIONS)).distinct().collect()]  # months of one file
    parts = spark.createDataFrame(touched, "TaxiCategory string, PickupYear int, PickupMonth int")
    if corrected.isEmpty():
        layers.replace(spark, corrected, layers.bronze, [LANDING_FILE_COLUMN], [{LANDING_FILE_COLUMN: file_name}])
    else:
        layers.replace(spark, corrected, layers.bronze, [LANDING_FILE_COLUMN])
    # names of files, at most one for each feed and month
    files = [r[0] for r in record.join(F.broadcast(parts), list(SILVER_FOLDER_PARTITIONS), "left_semi").select(LANDING_FILE_COLUMN).distinct().collect()]
    bronze = spark.table(layers.bronze).where(F.col(LANDING_FILE_COLUMN).isin({*files, file_name}))
    silver = transform_silver(bronze, run_id).join(F.broadcast(parts), list(SILVER_FOLDER_PARTITIONS), "left_semi")
    filled = {tuple(r) for r in touched_partitions(bronze).select(*SILVER_FOLDER_PARTITIONS).distinct().collect()}
    emptied = [dict(zip(SILVER_FOLDER_PARTITIONS, p)) for p in touched if p not in filled]
    layers.replace(spark, silver, layers.silver, SILVER_FOLDER_PARTITIONS, emptied)
    now = touched_partitions(corrected)
    layers.replace(spark, now, layers.record, [LANDING_FILE_COLUMN], [{LANDING_FILE_COLUMN: file_name}] if now.isEmpty() else ())
    return sorted(touched)

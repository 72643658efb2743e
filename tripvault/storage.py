"""Writing and reading the run-scoped layer folders and catalog tables.

Each layer is computed once: it is written to the run's folder (replacing
it), and the catalog table is published from the written files, so folder and
table hold the same rows and the same load timestamps.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripvault.functions.contract import (
    SILVER_FOLDER_PARTITIONS,
    SILVER_SCHEMA_DDL,
    SILVER_TABLE_PARTITIONS,
)
from tripvault.session import files_kept_open


@dataclass(frozen=True)
class LayerWrite:
    path: str
    table: str | None
    rows: int


def write_folder(df: DataFrame, path: str, partition_by=(), max_records_per_file: int = 5_000_000) -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written, as
    the footers of the files say (a task that ran twice doesn't count twice).

    With partition columns, rows are rebalanced on them first: each partition
    folder gets few files, and adaptive execution splits a hot partition
    across several tasks instead of one oversized file.
    """
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        with files_kept_open(df.sparkSession):
            writer.parquet(path)
    except Exception as exc:
        raise RuntimeError(f"writing {path} failed: {exc}") from exc
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def publish_table(spark: SparkSession, source_path: str, table: str, table_path: str,
                  partition_by=(), fmt: str = "parquet", schema: str | StructType | None = None) -> None:
    """Replace catalog table ``table`` with the rows of the written folder
    ``source_path``. The table's files live at ``table_path`` (shared
    storage), never in the folder being read.

    Rows aren't shuffled: a folder that is partitioned alike holds few files per
    partition already, and the table gets about as many."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(source_path)
    writer = df.write.mode("overwrite").format(fmt).option("path", table_path)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        with files_kept_open(spark):
            writer.saveAsTable(table)
    except Exception as exc:
        raise RuntimeError(f"publishing table {table} failed: {exc}") from exc


def link_table(spark: SparkSession, table: str, path: str) -> None:
    """Publish a written, unpartitioned Parquet folder as catalog table
    ``table`` without copying: the table is (re)defined over the folder's
    files. Rows and load timestamps are those of the folder by construction."""
    quoted = path.replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{quoted}'")


ROW_COUNT = "row_count"


def record_rows(spark: SparkSession, table: str, rows: int) -> None:
    """Keep the number of rows published with the table, as a table property."""
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{ROW_COUNT}' = '{rows}')")


def read_folder(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The rows of a layer's folder, or an error naming it."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolve now so a missing folder fails here
        return df
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            raise RuntimeError(f"layer not found: no folder {path}") from exc
        raise


def read_table_or_path(spark: SparkSession, table: str, path: str, schema: str | None = None) -> DataFrame:
    """The catalog table when it exists, else the folder, else an error naming
    both."""
    if spark.catalog.tableExists(table):
        return spark.table(table)
    try:
        return read_folder(spark, path, schema)
    except RuntimeError as exc:
        raise RuntimeError(f"layer not found: no table {table} and no folder {path}") from exc


def require_table(spark: SparkSession, table: str) -> DataFrame:
    """The catalog table, or a clear error when it is missing."""
    if not spark.catalog.tableExists(table):
        raise RuntimeError(f"table {table} does not exist; build the layer before analysing it")
    return spark.table(table)


def read_silver_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned silver folder back with the silver schema: partition
    values come back as string / int, never inferred as other types."""
    from tripvault.operators.silver import conform_silver

    return conform_silver(spark.read.schema(SILVER_SCHEMA_DDL).parquet(path))


def write_silver_folder(silver: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> int:
    return write_folder(silver, path, SILVER_FOLDER_PARTITIONS, max_records_per_file)


def publish_silver_table(spark: SparkSession, silver_path: str, table: str, table_path: str, fmt: str = "parquet") -> None:
    publish_table(spark, silver_path, table, table_path, SILVER_TABLE_PARTITIONS, fmt, SILVER_SCHEMA_DDL)


def partition_dirs(spark: SparkSession, path: str, partition_by=SILVER_FOLDER_PARTITIONS) -> DataFrame:
    """One row per partition folder under ``path``: its relative folder name,
    partition values, rows and data files."""
    df = spark.read.schema(SILVER_SCHEMA_DDL).parquet(path)
    dir_name = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in partition_by])
    return (
        df.select(*partition_by, F.col("_metadata.file_path").alias("file"))
        .groupBy(*partition_by)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("file").alias("files"))
        .select(dir_name.alias("dir"), *partition_by, "rows", "files")
        .orderBy("dir")
    )


def _partition_spec(values: dict) -> str:
    quoted = lambda v: str(v) if isinstance(v, int) else "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "PARTITION (" + ", ".join(f"`{k}`={quoted(v)}" for k, v in values.items()) + ")"


def switch_partitions(spark: SparkSession, new_rows: DataFrame, table: str, table_path: str, partition_by, emptied=()) -> int:
    """Replace the partitions that ``new_rows`` hold, and drop those listed in
    ``emptied`` (dicts of partition values); returns the number written. Other
    partitions are left untouched, and the table is created on first use.

    New files go to a folder of their own. Only when all are written does the
    catalog point each partition at its new folder, so a reader sees either the
    old or the new rows of a partition, and one that has begun keeps its files.
    """
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_rows.schema)
        location = table_path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{location}'")
    types = {f.name: f.dataType for f in spark.table(table).schema}
    present = {c.lower() for c in new_rows.columns}
    fitted = new_rows.select(*[(F.col(c) if c.lower() in present else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
    version = f"{table_path}/_versions/{uuid.uuid4().hex}"
    with files_kept_open(spark):
        fitted.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(version)
    ddl = ", ".join(f"`{c}` {t.simpleString()}" for c, t in types.items())
    # the names of all files, few for each partition: taking one by a grouping would sort the rows
    files = spark.read.schema(ddl).parquet(version).select(*partition_by, F.col("_metadata.file_path").alias("file")).distinct()
    written = {tuple(r[c] for c in partition_by): r["file"] for r in files.collect()}
    for values, file in written.items():
        spec = _partition_spec(dict(zip(partition_by, values)))
        folder = unquote(file.rsplit("/", 1)[0]).replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {spec} LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{folder}'")
    for values in emptied:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_partition_spec(values)}")
    return len(written)


def merge_partitions(spark: SparkSession, new_rows: DataFrame, table: str, table_path: str,
                     partition_by=SILVER_FOLDER_PARTITIONS) -> None:
    """Upsert ``new_rows`` into a long-lived table: partitions present in
    ``new_rows`` are replaced entirely, all others are left untouched."""
    switch_partitions(spark, new_rows, table, table_path, partition_by)

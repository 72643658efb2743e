"""Validation and lineage profiles over the feed tables and bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvault.functions.contract import BRONZE_CONTRACT, FEEDS, LANDING_FILE_COLUMN, LINEAGE_COLUMNS
from tripvault.functions.paths import file_month_col, file_year_col
from tripvault.operators.silver import dropoff_col, pickup_col, valid_trip_col
from tripvault.operators.standardize import contract_matches, standardized_columns

# Whole rows that a task compares at a time, some 300 bytes each.
ROWS_PER_TASK = 500_000


def feed_of_category(category) -> F.Column:
    """Feed name of a taxi category label (inverse of the feed domain)."""
    expr = None
    for feed, label in FEEDS.items():
        expr = (F.when(category == F.lit(label), F.lit(feed)) if expr is None
                else expr.when(category == F.lit(label), F.lit(feed)))
    return expr


def standardize_schema_report(spark: SparkSession, feed_tables: dict[str, DataFrame],
                              contract: dict[str, str] = BRONZE_CONTRACT) -> DataFrame:
    """One row per feed and column after the type contract: name, 0-based
    position, type name and whether it is a contract column. Reads schemas
    only."""
    rows = []
    for feed, df in feed_tables.items():
        rows.extend(standardized_columns(feed, df, (LANDING_FILE_COLUMN,), contract))
    return spark.createDataFrame(
        rows, "feed string, column string, pos int, type string, in_contract boolean"
    ).orderBy("feed", "pos")


def schema_key(columns: list[tuple[str, str]]) -> str:
    """Order-free key of a physical schema: sorted (lower-cased name, type)."""
    return ";".join(sorted(f"{name.lower()}:{typ}" for name, typ in columns))


def schema_groups_of_tables(spark: SparkSession, feed_tables: dict[str, DataFrame]) -> DataFrame:
    """Group each feed's monthly files by physical schema.

    Each distinct ``landing_file`` of a table is one file carrying that
    table's columns, so all files of a feed share the table's schema: the
    grouping key is computed from the schema and attached to the distinct
    file names, which Spark aggregates (no file list on the driver).
    """
    groups = []
    for feed, df in feed_tables.items():
        cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name != LANDING_FILE_COLUMN]
        files = df.select(F.col(LANDING_FILE_COLUMN).alias("file")).where(F.col("file").isNotNull()).distinct()
        groups.append(
            files.select(
                F.lit(feed).alias("feed"),
                F.lit(schema_key(cols)).alias("schema_key"),
                F.lit(len(cols)).cast("bigint").alias("columns"),
                "file",
            )
        )
    union = groups[0]
    for g in groups[1:]:
        union = union.unionByName(g)
    return (
        union.groupBy("feed", "schema_key")
        .agg(F.min("file").alias("first_file"), F.count(F.lit(1)).alias("files"), F.first("columns").alias("columns"))
        .select("feed", "first_file", "files", "columns")
        .orderBy("feed", "first_file")
    )


def bronze_source_files(bronze: DataFrame) -> DataFrame:
    return (
        bronze.groupBy("taxi_category", "source_file")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("taxi_category", "source_file")
    )


def bronze_row_count(bronze: DataFrame) -> DataFrame:
    """Total bronze rows and rows per category, in one pass."""
    return bronze.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("taxi_category") == F.lit(label)).alias(feed) for feed, label in FEEDS.items()],
    )


def column_null_profile(bronze: DataFrame) -> DataFrame:
    """Rows and nulls per category and bronze column (lineage columns left
    out). One scan with one partial aggregate per category; the wide row is
    then unpivoted into (column, nulls)."""
    columns = [c for c in bronze.columns if c not in LINEAGE_COLUMNS]
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)
    ]
    wide = bronze.groupBy("taxi_category").agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(columns)])
    )
    return (
        wide.select("taxi_category", "rows", stacked.alias("s"))
        .select("taxi_category", F.col("s.column").alias("column"), "rows", F.col("s.nulls").alias("nulls"))
        .orderBy("taxi_category", "column")
    )


def trip_duplicates(feed_tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated records per landing file (all columns equal, nulls equal).

    Rows are first grouped by their full content (a hash shuffle on the whole
    row: copies meet in one task), then counted per file. A task holds its
    distinct rows in memory, so there are more tasks for more rows.
    """
    parts = []
    for feed, df in feed_tables.items():
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)
        row = [F.col(f"`{c}`") for c in df.columns]
        copies = df.repartition(tasks, *row).groupBy(*row).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            copies.groupBy(LANDING_FILE_COLUMN)
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(feed).alias("feed"), F.col(LANDING_FILE_COLUMN).alias("landing_file"), "rows", "distinct_rows")
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.withColumn("extra_copies", F.col("rows") - F.col("distinct_rows")).orderBy("feed", "landing_file")


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Valid trips whose monthly file's month differs from the pickup month."""
    pickup = pickup_col(bronze)
    dropoff = dropoff_col(bronze)
    name = F.col(LANDING_FILE_COLUMN)
    keyed = bronze.where(valid_trip_col(pickup, dropoff)).select(
        feed_of_category(F.col("taxi_category")).alias("feed"),
        file_year_col(name).alias("file_year"),
        file_month_col(name).alias("file_month"),
        F.year(pickup).alias("pickup_year"),
        F.month(pickup).alias("pickup_month"),
    )
    keys = ("feed", "file_year", "file_month", "pickup_year", "pickup_month")
    return (
        keyed.where(
            F.col("file_year").isNull() | F.col("file_month").isNull()
            | (F.col("file_year") != F.col("pickup_year")) | (F.col("file_month") != F.col("pickup_month"))
        )
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(*keys)
    )


def silver_reconciliation(bronze: DataFrame) -> DataFrame:
    """Per landing file: bronze rows, rows silver keeps, rows it rejects."""
    valid = valid_trip_col(pickup_col(bronze), dropoff_col(bronze))
    return (
        bronze.groupBy(feed_of_category(F.col("taxi_category")).alias("feed"), F.col(LANDING_FILE_COLUMN).alias("landing_file"))
        .agg(F.count(F.lit(1)).alias("bronze_rows"), F.count_if(valid).alias("silver_rows"))
        .withColumn("rejected", F.col("bronze_rows") - F.col("silver_rows"))
        .orderBy("feed", "landing_file")
    )


def quarantine_by_file(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per feed, landing file and reason, from the rows a run
    wrote to its quarantine folder (the folder is partitioned by reason, so a
    filter on the reason prunes folders). Counts are combined on the map side
    before the shuffle on (category, file, reason)."""
    return (
        quarantine.groupBy(
            feed_of_category(F.col("taxi_category")).alias("feed"),
            F.col(LANDING_FILE_COLUMN).alias("landing_file"),
            F.col("reason"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("feed", "landing_file", "reason")
    )


__all__ = [
    "bronze_row_count", "bronze_source_files", "column_null_profile", "contract_matches",
    "late_arrivals", "quarantine_by_file", "schema_groups_of_tables", "silver_reconciliation", "standardize_schema_report",
    "trip_duplicates",
]

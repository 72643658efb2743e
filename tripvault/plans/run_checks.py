"""Checks of runs before and after they are published: what a new run changes,
which refunds cancel a trip, and what a backlog of requests will do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripvault.functions.contract import LANDING_FILE_COLUMN, SILVER_COLUMNS, SILVER_FOLDER_PARTITIONS
from tripvault.operators.silver import dropoff_col, pickup_col, valid_trip_col
from tripvault.plans.requests import planned_files

# Columns that differ between runs over the same trips.
RUN_COLUMNS = ("RunId", "ProcessedAt")


def run_comparison(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows kept, removed and added per partition when silver rows ``new``
    replace ``old``.

    Rows are equal when all columns but those of the run are (null equals null),
    and repeats count: a row found a times before and b times after gives
    min(a, b) kept rows. Both runs are counted in one aggregate by whole rows, so
    equal rows are already summed before the shuffle.
    """
    trip = [c for c in SILVER_COLUMNS if c not in RUN_COLUMNS]
    side = lambda df, before: df.select(*trip, F.lit(int(before)).alias("before"), F.lit(int(not before)).alias("after"))
    rows = side(old, True).union(side(new, False)).groupBy(*trip).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    change = F.col("TotalAmount") * (F.col("after") - F.col("before")).cast("decimal(19,0)")
    parts = rows.groupBy(*SILVER_FOLDER_PARTITIONS).agg(
        F.sum("before").alias("old_rows"), F.sum("after").alias("new_rows"), F.sum(F.least("before", "after")).alias("kept"),
        F.coalesce(F.sum(change), F.lit(0)).cast("decimal(28,2)").alias("total_change"))
    return parts.select(*SILVER_FOLDER_PARTITIONS, "old_rows", "new_rows", "kept", (F.col("old_rows") - F.col("kept")).alias("removed"),
                        (F.col("new_rows") - F.col("kept")).alias("added"), "total_change").orderBy(*SILVER_FOLDER_PARTITIONS)


def refund_matching(silver: DataFrame) -> DataFrame:
    """Refunds, those that cancel a trip, and the rows in no such pair with their
    mean total, per category and pickup month. ``silver`` also has the zones.

    A refund cancels a trip of the same vendor, times and zones with the exactly
    opposite total. Each row is in at most one pair, so of k refunds and m trips
    min(k, m) pairs cancel. Counting both sides is enough; rows are never paired
    one by one.
    """
    amount = F.abs("TotalAmount")
    same = ["TaxiCategory", "PickupYear", "PickupMonth", "VendorId", "PickupDateTime", "DropOffDateTime", "PULocationID", "DOLocationID"]
    sides = silver.groupBy(*same, amount.alias("amount")).agg(
        F.count_if(F.col("TotalAmount") < 0).alias("refunds"), F.count_if(F.col("TotalAmount") > 0).alias("paid"), F.count("*").alias("rows"))
    pairs = F.least("refunds", "paid")
    left = (F.col("paid") - F.col("refunds")).cast("decimal(19,0)") * F.col("amount")  # a pair adds nothing
    months = sides.groupBy(*SILVER_FOLDER_PARTITIONS).agg(
        F.sum("refunds").alias("refunds"), F.sum(pairs).alias("matched"), F.sum(F.col("rows") - 2 * pairs).alias("trips"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("rows") - 2 * pairs)).alias("known"), F.sum(left).cast("decimal(38,2)").alias("total"))
    mean = F.round(F.col("total") / F.nullif("known", F.lit(0)).cast("decimal(20,0)"), 6)
    return months.select(*SILVER_FOLDER_PARTITIONS, "refunds", "matched", "trips", F.round(mean, 2).cast("decimal(19,2)").alias("AvgTotalAmount")).orderBy(*SILVER_FOLDER_PARTITIONS)


def source_files(feed_tables: dict[str, DataFrame]) -> DataFrame:
    """(feed, file_name, bronze_rows, silver_rows) of each monthly file that has rows."""
    frames = [
        df.select(F.lit(feed).alias("feed"), F.col(LANDING_FILE_COLUMN).alias("file_name"), valid_trip_col(pickup_col(df), dropoff_col(df)).alias("valid"))
        for feed, df in feed_tables.items()
    ]
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.union(frame)
    return rows.groupBy("feed", "file_name").agg(F.count("*").alias("bronze_rows"), F.count_if("valid").alias("silver_rows"))


def backlog_forecast(requests: DataFrame, files: DataFrame) -> DataFrame:
    """What each valid request will fetch and publish if they all run in order,
    by time and id, with one landing folder for each run id.

    A request stops at its first file that the source (``files``) lacks. What lies
    in a folder always exists at the source, so where a request stops doesn't
    depend on earlier ones, and a file's first holder is the earliest request that
    reaches it. A run has at most as many such files as the source, so they fit
    in an array that its requests look up; no request waits for another.
    """
    plan = planned_files(requests).join(files, ["feed", "file_name"], "left")
    missing = F.col("bronze_rows").isNull()
    turn = F.struct("requested_at", "request_id")
    walked = plan.groupBy("request_id", "run_id", "requested_at").agg(
        F.min(F.when(missing, F.struct("seq", "file_name"))).alias("stop"),
        F.collect_list(F.when(~missing, F.struct("seq", "file_name", "bronze_rows", "silver_rows"))).alias("found"))
    reached = F.filter("found", lambda f: F.col("stop").isNull() | (f["seq"] < F.col("stop.seq")))
    walked = walked.select("request_id", "run_id", turn.alias("turn"), F.col("stop.file_name").alias("missing_file"), reached.alias("found"))
    firsts = (
        walked.select("run_id", "turn", F.explode("found").alias("f"))
        .groupBy("run_id", "f.file_name").agg(F.min("turn").alias("turn"), F.first("f.bronze_rows").alias("bronze_rows"), F.first("f.silver_rows").alias("silver_rows"))
        .groupBy("run_id").agg(F.collect_list(F.struct("turn", "bronze_rows", "silver_rows")).alias("firsts"))
    )
    held = F.filter(F.coalesce("firsts", F.array()), lambda f: f["turn"] <= F.col("turn"))
    total = lambda name: F.when(F.col("missing_file").isNull(), F.aggregate("held", F.lit(0).cast("long"), lambda s, f: s + f[name])).alias(name)
    return walked.drop("found").join(firsts, "run_id", "left").withColumn("held", held).select(
        "request_id", "run_id", F.when(F.col("missing_file").isNull(), "done").otherwise("failed").alias("status"), "missing_file",
        F.size(F.filter("held", lambda f: f["turn"] == F.col("turn"))).cast("long").alias("fetched"), F.size("held").cast("long").alias("held"),
        total("bronze_rows"), total("silver_rows")).orderBy("request_id")

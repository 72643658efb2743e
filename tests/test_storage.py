"""Writes, round trips, partition layout, table-or-path reads and merges."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripvault import storage
from tripvault.operators.bronze import bronze_from_tables
from tripvault.operators.silver import conform_silver, transform_silver
from tripvault.sources.tables import read_feed_tables


@pytest.fixture(scope="module")
def small(spark, data_root):
    return read_feed_tables(spark, os.path.join(data_root, "sf0.001"))


def _multiset(df):
    cols = [c for c in df.columns if c not in ("ProcessedAt", "ingestion_timestamp")]
    return sorted((tuple(r) for r in df.select(*sorted(cols)).collect()), key=repr)


def test_partition_dirs_and_replacement(spark, small, scratch):
    silver = transform_silver(bronze_from_tables(small, "t2", "/lake/runs"), "t2")
    path = f"{scratch}/silver"
    storage.write_silver_folder(silver, path)
    dirs = storage.partition_dirs(spark, path).collect()
    assert sum(d.rows for d in dirs) == silver.count()
    assert all(d.files == 1 for d in dirs)  # small partitions: one file each
    on_disk = set()
    for cat in os.listdir(path):
        if cat.startswith("TaxiCategory="):
            for y in os.listdir(f"{path}/{cat}"):
                for m in os.listdir(f"{path}/{cat}/{y}"):
                    on_disk.add(f"{cat}/{y}/{m}")
    assert on_disk == {d.dir for d in dirs}
    # a rerun with fewer partitions leaves none of the earlier ones
    storage.write_silver_folder(silver.where(F.col("PickupYear") == 2023), path)
    years = {d.PickupYear for d in storage.partition_dirs(spark, path).collect()}
    assert years == {2023}


def test_partition_filter_reaches_the_scan(spark, small, scratch):
    from tripvault.plans import analysis

    silver = transform_silver(bronze_from_tables(small, "t3", "/lake/runs"), "t3")
    path = f"{scratch}/silver"
    storage.write_silver_folder(silver, path)
    plan = analysis.avg_total_by_month(storage.read_silver_folder(spark, path), "YELLOW")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(TaxiCategory" in plan and "YELLOW" in plan


def test_read_table_or_path(spark, small, scratch):
    with pytest.raises(RuntimeError, match="no table missing_tbl and no folder"):
        storage.read_table_or_path(spark, "missing_tbl", f"{scratch}/nope")
    df = spark.createDataFrame([(1,)], "a int")
    df.write.parquet(f"{scratch}/layer")
    assert storage.read_table_or_path(spark, "missing_tbl", f"{scratch}/layer").count() == 1
    with pytest.raises(RuntimeError, match="does not exist"):
        storage.require_table(spark, "missing_tbl")


def test_hot_partition_is_split_into_bounded_files(spark, data_root, scratch):
    from pyspark.sql import functions as F

    feeds = read_feed_tables(spark, os.path.join(data_root, "sf0.01"))
    silver = transform_silver(bronze_from_tables(feeds, "t4", "/lake/runs"), "t4")
    path = f"{scratch}/silver"
    storage.write_silver_folder(silver, path, max_records_per_file=500)
    dirs = storage.partition_dirs(spark, path).collect()
    hot = max(dirs, key=lambda d: d.rows)
    assert hot.files >= hot.rows // 500
    per_file = (
        spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0]
    )
    assert per_file <= 500
    small = [d for d in dirs if d.rows <= 500]
    assert all(d.files == 1 for d in small)


def test_partitioned_writes_do_not_sort(spark, small, scratch, monkeypatch):
    """Seen from the plan of an insert made where the library writes."""
    spark.sql("DROP TABLE IF EXISTS t_parted")
    spark.sql(f"CREATE TABLE t_parted (a BIGINT, b BIGINT) USING parquet PARTITIONED BY (b) LOCATION '{scratch}/parted'")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO t_parted SELECT id, id % 3 FROM range(9)").first()[0]
    assert "Sort" in plan()
    plans, write = [], type(small["green"].write).parquet
    monkeypatch.setattr(type(small["green"].write), "parquet", lambda self, *a, **k: (plans.append(plan()), write(self, *a, **k))[1])
    silver = transform_silver(bronze_from_tables(small, "t9", "/lake/runs"), "t9")
    storage.write_silver_folder(silver, f"{scratch}/silver")
    spark.sql("DROP TABLE IF EXISTS t_unsorted")
    storage.merge_partitions(spark, silver, "t_unsorted", f"{scratch}/merged")
    assert len(plans) == 2 and not any("Sort" in p for p in plans)
    assert _multiset(conform_silver(spark.table("t_unsorted"))) == _multiset(silver)
    assert "Sort" in plan()

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tripvault.functions.contract import SILVER_COLUMNS
from tripvault.operators.bronze import bronze_from_tables
from tripvault.operators.silver import transform_silver
from tripvault.plans import jobs
from tripvault.plans.redelivery import Layers
from tripvault.storage import switch_partitions

COLUMNS = ("VendorID long, passenger_count double, total_amount double, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,"
           " PULocationID long, DOLocationID long, landing_file string")


def feed_rows(spark, feed, rows):
    """Trips given as (file month, pickup month, total)."""
    made = [(1, 1.0, float(total), dt.datetime(2023, month, 3), dt.datetime(2023, month, 4), 5, 6, f"{feed}_tripdata_2023-{file:02d}.parquet") for file, month, total in rows]
    df = spark.createDataFrame(made, COLUMNS)
    return df if feed == "yellow" else df.withColumnsRenamed({"tpep_pickup_datetime": "lpep_pickup_datetime", "tpep_dropoff_datetime": "lpep_dropoff_datetime"})


def store_file(df, folder, name):
    """Write the rows as one Parquet file of that name."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(df.drop("landing_file").toArrow(), f"{folder}/{name}")


def trips(df):
    return sorted((r.TaxiCategory, r.PickupMonth, float(r.TotalAmount)) for r in df.collect())


def fresh(spark, scratch):
    layers = Layers(f"{scratch}/lake", "t_by_file", "t_silver")
    for table in (layers.bronze, layers.silver, layers.record):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    return layers


def test_switch_fits_rows_to_the_table(spark, scratch):
    spark.sql("DROP TABLE IF EXISTS t_switched")
    path, rows = f"{scratch}/switched", lambda sql: spark.sql(sql)
    switch_partitions(spark, rows("select 1 a, 'x' b, \"it's\" p union all select 2, 'y', 'a b/c=d'"), "t_switched", path, ["p"])
    switch_partitions(spark, rows("select \"it's\" P, 3L A"), "t_switched", path, ["p"], [{"p": "never there"}])
    assert sorted(map(tuple, spark.table("t_switched").collect()), key=str) == [(2, "y", "a b/c=d"), (3, None, "it's")]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("source"))
    for feed in ("yellow", "green"):
        for month in (1, 2):
            store_file(feed_rows(spark, feed, [(month, month, month), (month, month, month), (month, 8, -month)]), folder, f"{feed}_tripdata_2023-{month:02d}.parquet")
    return folder


def test_carried_columns_leave_silver_as_it_is(spark):
    bronze = bronze_from_tables({"yellow": feed_rows(spark, "yellow", [(1, 1, 5)])}, "a", "/lake")
    row = transform_silver(bronze, "a", ("PULocationID", "DOLocationID")).first()
    assert row.__fields__ == [*SILVER_COLUMNS, "PULocationID", "DOLocationID"] and tuple(row)[-2:] == (5, 6)


def test_bronze_needs_files_of_each_feed(spark, scratch):
    for feed, rows in (("yellow", [(1, 1, 5)]), ("green", [(1, 1, 5)])):
        feed_rows(spark, feed, rows).where(f"'{feed}' = 'yellow'").write.parquet(f"{scratch}/{feed}_trips.parquet")
    with pytest.raises(FileNotFoundError, match="green"):
        jobs.bronze_build(spark, scratch)

"""Bronze and silver on small frames built here, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripvault.operators.bronze import bronze_from_tables
from tripvault.operators.silver import silver_quarantine, silver_rejects, transform_silver
from tripvault.operators.standardize import standardize_schema

T = dt.datetime


@pytest.fixture()
def feeds(spark):
    yellow = spark.createDataFrame(
        [
            # VendorID int, Airport_fee spelled with a capital A
            (1, T(2023, 5, 1, 10, 0), T(2023, 5, 1, 10, 30), 2, 10.0, 1.25, "yellow_tripdata_2023-05.parquet"),
            (2, T(2023, 5, 1, 11, 0), T(2023, 5, 1, 11, 0), None, 20.5, None, "yellow_tripdata_2023-05.parquet"),
            (2, T(2023, 5, 1, 12, 0), T(2023, 5, 1, 11, 59), 1, 30.0, 0.0, "yellow_tripdata_2023-05.parquet"),
            (1, None, T(2023, 5, 1, 11, 59), 1, 5.0, 0.0, "yellow_tripdata_2023-05.parquet"),
            (1, T(2023, 5, 1, 10, 0), T(2023, 5, 1, 10, 30), 2, 10.0, 1.25, "yellow_tripdata_2023-05.parquet"),
        ],
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count bigint, total_amount double, Airport_fee double, landing_file string",
    )
    green = spark.createDataFrame(
        [
            (2, T(2023, 6, 1, 0, 0), None, 1.0, -7.5, 1.0, "green_tripdata_2023-06.parquet"),
            (1, T(2022, 12, 31, 23, 50), T(2023, 1, 1, 0, 5), 3.0, 12.345, 2.0, "green_tripdata_2023-01.parquet"),
        ],
        "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, total_amount double, trip_type double, landing_file string",
    )
    return {"yellow": yellow, "green": green}


def test_standardize_matches_case_insensitively(spark, feeds):
    out = standardize_schema(feeds["yellow"])
    types = dict((f.name, f.dataType.simpleString()) for f in out.schema.fields)
    assert out.columns[5] == "airport_fee"
    assert types["VendorID"] == "bigint" and types["passenger_count"] == "double"
    assert types["tpep_pickup_datetime"] == "timestamp_ntz"


def test_bronze_union_fills_missing_columns(spark, feeds):
    bronze = bronze_from_tables(feeds, "r1", "/lake/runs")
    assert bronze.count() == 7
    types = dict((f.name, f.dataType.simpleString()) for f in bronze.schema.fields)
    assert types["VendorID"] == "bigint" and types["trip_type"] == "double"
    yellow = bronze.where(F.col("taxi_category") == "YELLOW")
    assert yellow.where(F.col("trip_type").isNotNull()).count() == 0
    assert yellow.where(F.col("lpep_pickup_datetime").isNotNull()).count() == 0
    src = {r[0] for r in bronze.select("source_file").distinct().collect()}
    assert "/lake/runs/r1/landing/green/green_tripdata_2023-01.parquet" in src
    assert bronze.select("ingestion_timestamp").distinct().count() == 1


def test_silver_filter_edges(spark, feeds):
    bronze = bronze_from_tables(feeds, "r1", "/lake/runs")
    silver = transform_silver(bronze, "r1")
    rows = silver.collect()
    # kept: two identical yellow rows, the zero-duration row and the green trip across new year
    assert len(rows) == 4
    assert sum(1 for r in rows if r.PickupDateTime == r.DropOffDateTime) == 1
    green = [r for r in rows if r.TaxiCategory == "GREEN"][0]
    assert (green.PickupYear, green.PickupMonth, green.PickupHour) == (2022, 12, 23)
    assert str(green.TotalAmount) in ("12.35", "12.34")  # 12.345 is not exact in binary
    assert silver.schema.simpleString().startswith(
        "struct<VendorId:bigint,PassengerCount:double,TotalAmount:decimal(18,2),PickupDateTime:timestamp"
    )


def test_rejects_and_quarantine_account_for_every_row(spark, feeds):
    bronze = bronze_from_tables(feeds, "r1", "/lake/runs")
    rejects = {(r.taxi_category, r.reason): r.rows for r in silver_rejects(bronze).collect()}
    assert rejects == {
        ("YELLOW", "dropoff_before_pickup"): 1,
        ("YELLOW", "pickup_null"): 1,
        ("GREEN", "dropoff_null"): 1,
    }
    assert silver_quarantine(bronze).count() + transform_silver(bronze, "r1").count() == bronze.count()


def test_bad_cast_fails_the_job(spark):
    df = spark.createDataFrame([("1", "x")], "VendorID string, payment_type string")
    with pytest.raises(Exception):
        standardize_schema(df).collect()


def test_date_parts_ignore_session_time_zone(spark, feeds):
    bronze = bronze_from_tables(feeds, "r1", "/lake/runs")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = sorted(r.PickupHour for r in transform_silver(bronze, "r1").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == [10, 10, 11, 23]


def _month_edges(spark):
    edges = [
        None,
        T(2022, 12, 31, 23, 59, 59, 999999), T(2023, 1, 1, 0, 0), T(2023, 1, 31, 23, 59, 59, 999999),
        T(2023, 2, 1, 0, 0), T(2023, 4, 30, 23, 59, 59, 999999), T(2023, 5, 1, 0, 0),
        T(2023, 5, 31, 23, 59, 59, 999999), T(2023, 6, 1, 0, 0), T(2023, 12, 31, 23, 59, 59, 999999),
        T(2024, 1, 1, 0, 0), T(1999, 5, 15, 12, 0),
    ]
    rows = [(1, p, p, 1.0, 1.0, "yellow_tripdata_2023-05.parquet") for p in edges]
    yellow = spark.createDataFrame(
        rows,
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, total_amount double, landing_file string",
    )
    return bronze_from_tables({"yellow": yellow}, "r", "/lake")


@pytest.mark.parametrize(
    "first, last",
    [((2023, 5), (2023, 5)), ((2023, 1), (2023, 1)), ((2023, 12), (2023, 12)), ((2023, 1), None), ((2023, 2), (2023, 5))],
)
def test_pickup_months_keeps_exactly_the_months(spark, first, last):
    from tripvault.operators.silver import pickup_col, pickup_months

    bronze = _month_edges(spark)
    p = pickup_col(bronze)
    idx = F.year(p) * 12 + F.month(p)
    want = idx >= F.lit(first[0] * 12 + first[1])
    if last is not None:
        want = want & (idx <= F.lit(last[0] * 12 + last[1]))
    key = F.coalesce(p.cast("string"), F.lit("null"))
    got = sorted(r[0] for r in pickup_months(bronze, first, last).select(key).collect())
    expected = sorted(r[0] for r in bronze.where(want).select(key).collect())
    assert got == expected and got

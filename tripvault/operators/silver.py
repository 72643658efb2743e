"""Silver layer: typed, validated trip rows derived from bronze.

A bronze row becomes a silver row when its pickup and drop-off (first non-null
of each feed's variant column) are both present and the drop-off is not
before the pickup. Nothing else is filtered: refunds, zero passengers and
pickups outside the requested period stay. Rejected rows can be kept with
their reason (:func:`silver_quarantine`) instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripvault.functions.contract import DROPOFF_COLUMNS, PICKUP_COLUMNS, SILVER_COLUMNS


def _first_present(df: DataFrame, candidates: tuple[str, ...], what: str) -> Column:
    cols = [F.col(c) for c in candidates if c in df.columns]
    if not cols:
        raise ValueError(f"bronze has no {what} column; expected one of {list(candidates)}")
    return cols[0] if len(cols) == 1 else F.coalesce(*cols)


def pickup_col(df: DataFrame) -> Column:
    """Pickup wall-clock time (timestamp without time zone)."""
    return _first_present(df, PICKUP_COLUMNS, "pickup")


def dropoff_col(df: DataFrame) -> Column:
    return _first_present(df, DROPOFF_COLUMNS, "drop-off")


def reject_reason_col(pickup: Column, dropoff: Column) -> Column:
    """First failing check, or null for a row silver keeps."""
    return (
        F.when(pickup.isNull(), F.lit("pickup_null"))
        .when(dropoff.isNull(), F.lit("dropoff_null"))
        .when(dropoff < pickup, F.lit("dropoff_before_pickup"))
    )


def valid_trip_col(pickup: Column, dropoff: Column) -> Column:
    return pickup.isNotNull() & dropoff.isNotNull() & (dropoff >= pickup)


def _month_start(pickup_type: str, year: int, month: int) -> Column:
    """Midnight of the first day of a month as a literal of the pickup
    column's own type (a wall-clock text cast, so no time zone is involved
    for timestamp_ntz)."""
    return F.lit(f"{year:04d}-{month:02d}-01 00:00:00").cast(pickup_type)


def pickup_months(bronze: DataFrame, first: tuple[int, int], last: tuple[int, int] | None = None) -> DataFrame:
    """Bronze rows whose pickup falls in the months ``first`` .. ``last``
    (inclusive; no upper bound when ``last`` is None).

    The bound is a range on the raw pickup column, which is what a reader of
    the feeds can skip on: Spark pushes it into each feed's Parquet scan, so
    row groups whose pickup statistics lie outside the months are not read.
    It selects exactly the rows whose ``year(pickup)``/``month(pickup)`` lie
    in the range, so a report that filters on the silver date parts gives
    the same result with or without it.
    """
    pickup = pickup_col(bronze)
    pickup_type = bronze.select(pickup.alias("p")).schema["p"].dataType.simpleString()
    cond = pickup >= _month_start(pickup_type, *first)
    if last is not None:
        y, m = last
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        cond = cond & (pickup < _month_start(pickup_type, y, m))
    return bronze.where(cond)


def valid_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows that pass the silver filter, bronze columns unchanged."""
    return bronze.where(valid_trip_col(pickup_col(bronze), dropoff_col(bronze)))


def transform_silver(bronze: DataFrame, run_id: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Project, cast and filter bronze into the 11 silver columns, followed by
    the bronze columns named in ``carry``, unchanged.

    Date parts come from the stored wall-clock value (timestamp without time
    zone), so they never depend on the session time zone. The result is a
    narrow plan (filter + project): no shuffle.
    """
    if not run_id:
        raise ValueError("run_id is required")
    pickup = pickup_col(bronze)
    dropoff = dropoff_col(bronze)
    kept = bronze.where(valid_trip_col(pickup, dropoff))
    return kept.select(
        F.col("VendorID").cast("bigint").alias("VendorId"),
        F.col("passenger_count").cast("double").alias("PassengerCount"),
        F.col("total_amount").cast("decimal(18,2)").alias("TotalAmount"),
        pickup.cast("timestamp").alias("PickupDateTime"),
        dropoff.cast("timestamp").alias("DropOffDateTime"),
        F.col("taxi_category").alias("TaxiCategory"),
        F.year(pickup).alias("PickupYear"),
        F.month(pickup).alias("PickupMonth"),
        F.hour(pickup).alias("PickupHour"),
        F.lit(run_id).cast("string").alias("RunId"),
        F.current_timestamp().alias("ProcessedAt"),
        *carry,
    )


def silver_quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze rows the silver filter rejects, one per row, with the reason."""
    pickup = pickup_col(bronze)
    dropoff = dropoff_col(bronze)
    reason = reject_reason_col(pickup, dropoff)
    return bronze.where(reason.isNotNull()).select(
        "taxi_category",
        "source_file",
        "landing_file",
        pickup.alias("pickup"),
        dropoff.alias("dropoff"),
        F.col("VendorID").cast("bigint").alias("VendorID"),
        F.col("total_amount").cast("double").alias("total_amount"),
        reason.alias("reason"),
    )


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Rejected bronze rows per taxi category and reason (partial aggregation
    on the map side, so a hot category never lands whole in one task)."""
    reason = reject_reason_col(pickup_col(bronze), dropoff_col(bronze))
    return (
        bronze.select("taxi_category", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("taxi_category", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def conform_silver(df: DataFrame) -> DataFrame:
    """Restore silver column names, order and types, for rows read back from a
    partitioned folder (where partition values come back as inferred types)."""
    from tripvault.functions.contract import SILVER_SCHEMA_DDL

    types = dict(part.split(" ", 1) for part in SILVER_SCHEMA_DDL.split(", "))
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in SILVER_COLUMNS])

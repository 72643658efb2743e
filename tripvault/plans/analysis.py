"""Grouped analyses over the silver layer (and over valid bronze rows).

Every function takes the rows it analyses as a DataFrame plus its parameters,
so it runs on the published table, on a run's folder or on silver derived in
the same job. Each one is a filter -> grouped aggregate -> sort plan: the
filter reaches the Parquet scan (or the partition directories), the
aggregate is split into a map-side partial and a final step, so a hot key
(one zone, one month) is reduced inside each task before anything shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripvault.functions.contract import FEEDS, SILVER_COLUMNS
from tripvault.functions.periods import parse_period_value
from tripvault.operators.silver import dropoff_col, pickup_col, valid_bronze

CATEGORIES = tuple(FEEDS.values())

_KEYS_YM = ("PickupYear", "PickupMonth")
_KEYS_CYM = ("TaxiCategory", "PickupYear", "PickupMonth")


def mean_cents(col) -> F.Column:
    """Mean of a decimal(18,2) column rounded half up to 6 places (the average's
    own scale) and then half up to cents: decimal(19,2)."""
    return F.round(F.avg(col), 2)


def mean_2dp(col) -> F.Column:
    """Mean of a double column, nulls skipped, rounded half up to 2 places."""
    return F.round(F.avg(col), 2)


def mean_amount_2dp(col) -> F.Column:
    """Mean of a double amount column rounded half up to 2 places, computed in
    exact decimal arithmetic (amounts taken to 6 places) so a mean that lies
    exactly on a half cent is not pushed below it by binary summation."""
    return F.round(F.avg(F.col(col).cast("decimal(20,6)")), 2).cast("double")


def count_rows() -> F.Column:
    return F.count(F.lit(1))


def ratio_4dp(part, whole) -> F.Column:
    return F.round(part / whole, 4)


def duration_minutes(silver: DataFrame) -> F.Column:
    micros = F.unix_micros(F.col("DropOffDateTime")) - F.unix_micros(F.col("PickupDateTime"))
    return micros / F.lit(60_000_000.0)


def in_month(year: int, month: int) -> F.Column:
    return (F.col("PickupYear") == F.lit(year)) & (F.col("PickupMonth") == F.lit(month))


def avg_total_by_month(silver: DataFrame, category: str = "YELLOW") -> DataFrame:
    """Trips and mean total per pickup year and month of one category; every
    year included. (TotalVendors counts trips.)"""
    return (
        silver.where(F.col("TaxiCategory") == F.lit(category))
        .groupBy(*_KEYS_YM)
        .agg(count_rows().alias("TotalVendors"), mean_cents("TotalAmount").alias("AvgTotalAmount"))
        .orderBy(*_KEYS_YM)
    )


def avg_total_by_month_since(silver: DataFrame, category: str = "YELLOW", first_year: int = 2023) -> DataFrame:
    return (
        silver.where((F.col("TaxiCategory") == F.lit(category)) & (F.col("PickupYear") >= F.lit(first_year)))
        .groupBy(*_KEYS_YM)
        .agg(mean_cents("TotalAmount").alias("AvgTotalAmount"))
        .orderBy(*_KEYS_YM)
    )


def avg_passengers_by_hour(silver: DataFrame, year: int = 2023, month: int = 5, category: str | None = None) -> DataFrame:
    cond = in_month(year, month)
    if category is not None:
        cond = cond & (F.col("TaxiCategory") == F.lit(category))
    return (
        silver.where(cond)
        .groupBy("PickupHour")
        .agg(mean_2dp("PassengerCount").alias("AvgPassengerCount"))
        .orderBy("PickupHour")
    )


def avg_passengers_by_hour_yellow(silver: DataFrame, category: str = "YELLOW", year: int = 2023, month: int = 5) -> DataFrame:
    return avg_passengers_by_hour(silver, year, month, category)


def _per_category_counts(categories=CATEGORIES) -> list[F.Column]:
    """Hand-built pivot: one bigint count per category, 0 (not null) when the
    group has none. Cheaper than ``pivot`` (no extra distinct job) and typed."""
    return [F.count_if(F.col("TaxiCategory") == F.lit(c)).alias(c) for c in categories]


def trips_by_hour_category(silver: DataFrame, year: int = 2023, month: int = 2) -> DataFrame:
    return (
        silver.where(in_month(year, month))
        .groupBy("PickupHour")
        .agg(*_per_category_counts())
        .orderBy("PickupHour")
    )


def trips_by_month_category(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*_KEYS_YM).agg(*_per_category_counts()).orderBy(*_KEYS_YM)


def avg_passengers_by_hour_category(silver: DataFrame, year: int = 2023, month: int = 5) -> DataFrame:
    cols = [
        mean_2dp(F.when(F.col("TaxiCategory") == F.lit(c), F.col("PassengerCount"))).alias(c)
        for c in CATEGORIES
    ]
    return silver.where(in_month(year, month)).groupBy("PickupHour").agg(*cols).orderBy("PickupHour")


def rows_by_partition(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy(*_KEYS_CYM)
        .agg(count_rows().alias("total_rows"))
        .select(*_KEYS_CYM, "total_rows")
        .orderBy("PickupYear", "PickupMonth", "TaxiCategory")
    )


def avg_total_by_month_category(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy(*_KEYS_CYM)
        .agg(count_rows().alias("trips"), mean_cents("TotalAmount").alias("AvgTotalAmount"))
        .orderBy(*_KEYS_CYM)
    )


def distinct_vendors_by_month(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy(*_KEYS_CYM)
        .agg(F.countDistinct("VendorId").alias("vendors"), count_rows().alias("trips"))
        .orderBy(*_KEYS_CYM)
    )


def avg_total_by_hour_category(silver: DataFrame, year: int = 2023, month: int = 5) -> DataFrame:
    return (
        silver.where(in_month(year, month))
        .groupBy("TaxiCategory", "PickupHour")
        .agg(count_rows().alias("trips"), mean_cents("TotalAmount").alias("AvgTotalAmount"))
        .orderBy("TaxiCategory", "PickupHour")
    )


def trips_by_year_month_hour(silver: DataFrame) -> DataFrame:
    keys = (*_KEYS_CYM, "PickupHour")
    return silver.groupBy(*keys).agg(count_rows().alias("trips")).orderBy(*keys)


def avg_passengers_by_month_category(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy(*_KEYS_CYM)
        .agg(mean_2dp("PassengerCount").alias("AvgPassengerCount"), F.count("PassengerCount").alias("known"))
        .orderBy(*_KEYS_CYM)
    )


def trip_duration_by_hour(silver: DataFrame, year: int = 2023, month: int = 5) -> DataFrame:
    minutes = duration_minutes(silver)
    return (
        silver.where(in_month(year, month))
        .select("TaxiCategory", "PickupHour", minutes.alias("minutes"))
        .groupBy("TaxiCategory", "PickupHour")
        .agg(count_rows().alias("trips"), F.avg("minutes").alias("avg_minutes"), F.max("minutes").alias("max_minutes"))
        .orderBy("TaxiCategory", "PickupHour")
    )


def out_of_period_rows(silver: DataFrame, date_from: str = "2023/01", date_to: str = "2023/12") -> DataFrame:
    """Silver rows whose pickup month lies outside the inclusive period."""
    y0, m0 = parse_period_value(date_from)
    y1, m1 = parse_period_value(date_to)
    lo, hi = y0 * 12 + m0, y1 * 12 + m1
    if lo > hi:
        raise ValueError(f"period runs backwards: {date_from} is after {date_to}")
    idx = F.col("PickupYear") * 12 + F.col("PickupMonth")
    return (
        silver.where((idx < lo) | (idx > hi))
        .groupBy(*_KEYS_CYM)
        .agg(count_rows().alias("rows"))
        .orderBy(*_KEYS_CYM)
    )


def zero_duration_trips(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy(*_KEYS_CYM)
        .agg(
            F.count_if(F.col("DropOffDateTime") == F.col("PickupDateTime")).alias("zero_trips"),
            count_rows().alias("trips"),
        )
        .where(F.col("zero_trips") > 0)
        .orderBy(*_KEYS_CYM)
    )


def refund_trips_by_month(silver: DataFrame) -> DataFrame:
    refund = F.col("TotalAmount") < 0
    return (
        silver.groupBy(*_KEYS_CYM)
        .agg(
            F.count_if(refund).alias("refunds"),
            F.sum(F.when(refund, F.col("TotalAmount"))).cast("decimal(28,2)").alias("refund_total"),
            count_rows().alias("trips"),
        )
        .where(F.col("refunds") > 0)
        .select(*_KEYS_CYM, "refunds", "refund_total", ratio_4dp(F.col("refunds"), F.col("trips")).alias("share"))
        .orderBy(*_KEYS_CYM)
    )


def passenger_count_distribution(silver: DataFrame) -> DataFrame:
    """Trips per category and passenger count (null as its own group), with
    the share of the category. The share's window runs over the aggregated
    rows, at most one per distinct passenger count per category."""
    counts = silver.groupBy("TaxiCategory", "PassengerCount").agg(count_rows().alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("TaxiCategory"))
    return (
        counts.select("TaxiCategory", "PassengerCount", "trips", ratio_4dp(F.col("trips"), total).alias("share"))
        .orderBy(F.col("TaxiCategory").asc(), F.col("PassengerCount").asc_nulls_first())
    )


def vendor_trips_by_month(silver: DataFrame) -> DataFrame:
    keys = (*_KEYS_CYM, "VendorId")
    counts = silver.groupBy(*keys).agg(count_rows().alias("trips"))
    total = F.sum("trips").over(Window.partitionBy(*_KEYS_CYM))
    return counts.select(*keys, "trips", ratio_4dp(F.col("trips"), total).alias("share")).orderBy(*keys)


def approx_total_quantiles_by_month(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of TotalAmount per category and month.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation), with rank error about 1/accuracy of the group size.
    """
    q = F.percentile_approx("TotalAmount", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy(*_KEYS_CYM)
        .agg(count_rows().alias("n"), q.alias("q"))
        .select(
            *_KEYS_CYM,
            "n",
            F.col("q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("q")[2].cast("decimal(18,2)").alias("p99"),
        )
        .orderBy(*_KEYS_CYM)
    )


def approx_duration_median_by_hour(silver: DataFrame, year: int = 2023, month: int = 5, accuracy: int = 10_000) -> DataFrame:
    return (
        silver.where(in_month(year, month))
        .select("TaxiCategory", "PickupHour", duration_minutes(silver).alias("minutes"))
        .groupBy("TaxiCategory", "PickupHour")
        .agg(count_rows().alias("n"), F.percentile_approx("minutes", 0.5, accuracy).alias("median_minutes"))
        .orderBy("TaxiCategory", "PickupHour")
    )


def sampled_avg_total_by_month(silver: DataFrame, category: str = "YELLOW", fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Estimate trips and mean total per month from a sample: each trip is kept
    with probability ``fraction``, drawn by a hash of the trip and ``seed`` (the
    sample is the feature here, not a shortcut). The same trips are kept however
    the files are split; exact copies of a trip are kept together."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    trip = [c for c in SILVER_COLUMNS if c not in ("RunId", "ProcessedAt")]
    draw = F.pmod(F.xxhash64(F.lit(seed), *trip), F.lit(1 << 30))
    sample = silver.where((F.col("TaxiCategory") == F.lit(category)) & (draw < F.lit(int(fraction * (1 << 30)))))
    return (
        sample.groupBy(*_KEYS_YM)
        .agg(
            F.round(count_rows() / F.lit(fraction)).cast("bigint").alias("est_trips"),
            F.avg(F.col("TotalAmount").cast("double")).alias("est_avg_total"),
        )
        .orderBy(*_KEYS_YM)
    )


# ---- analyses over valid bronze rows (zone columns are not in silver) -----

def trips_by_pickup_zone(bronze: DataFrame) -> DataFrame:
    """Trips and mean total per category and pickup zone. One zone may hold a
    large share of rows; the partial aggregate collapses it to one row per
    task before the shuffle, so no task receives the hot zone's rows."""
    return (
        valid_bronze(bronze)
        .groupBy("taxi_category", "PULocationID")
        .agg(count_rows().alias("trips"), mean_amount_2dp("total_amount").alias("avg_total"))
        .orderBy("taxi_category", "PULocationID")
    )


def approx_distinct_zones_by_hour(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    hour = F.hour(pickup_col(bronze))
    return (
        valid_bronze(bronze)
        .select("taxi_category", hour.alias("hour"), "PULocationID")
        .groupBy("taxi_category", "hour")
        .agg(count_rows().alias("trips"), F.approx_count_distinct("PULocationID", rsd).alias("zones"))
        .orderBy("taxi_category", "hour")
    )


def top_zone_pairs(bronze: DataFrame, top: int = 20, buckets: int = 64) -> DataFrame:
    """The ``top`` busiest (pickup, drop-off) zone pairs per category.

    Exact two-step top-k: pairs are counted with a partial aggregate, each
    category's pairs are hashed into ``buckets`` sub-groups and ranked there
    (the global top-k is contained in the union of the per-bucket top-k), and
    only those candidates meet in the final per-category ranking. No task ever
    ranks all pairs of a category.
    """
    keys = ("taxi_category", "PULocationID", "DOLocationID")
    counts = valid_bronze(bronze).groupBy(*keys).agg(count_rows().alias("trips"))
    order = (F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc())
    bucket = F.pmod(F.xxhash64("PULocationID", "DOLocationID"), F.lit(buckets))
    in_bucket = Window.partitionBy("taxi_category", "bucket")
    # per bucket: its top-k pairs, each carrying the bucket's total trips, so
    # the category total needs no second pass over the data
    candidates = (
        counts.withColumn("bucket", bucket)
        .withColumn("r", F.row_number().over(in_bucket.orderBy(*order)))
        .withColumn("bucket_total", F.sum("trips").over(in_bucket))
        .where(F.col("r") <= top)
    )
    in_category = Window.partitionBy("taxi_category")
    total = F.sum(F.when(F.col("r") == 1, F.col("bucket_total"))).over(in_category)
    ranked = (
        candidates.withColumn("total", total)
        .withColumn("rank", F.row_number().over(in_category.orderBy(*order)))
        .where(F.col("rank") <= top)
    )
    return (
        ranked.select(
            "taxi_category",
            F.col("rank").cast("int").alias("rank"),
            "PULocationID",
            "DOLocationID",
            "trips",
            ratio_4dp(F.col("trips"), F.col("total")).alias("share"),
        )
        .orderBy("taxi_category", "rank")
    )


# Charge columns whose sum makes up a trip's total amount (null counts as 0).
CHARGE_COLUMNS = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee", "ehail_fee",
)


def fare_component_mismatch(bronze: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Valid trips whose total amount differs from the sum of its charges by
    more than ``tolerance``, per category and pickup month, with their share.
    A data-quality check: such rows are kept in silver but flag meter or
    feed errors."""
    valid = valid_bronze(bronze)
    charges = None
    for c in CHARGE_COLUMNS:
        if c in valid.columns:
            term = F.coalesce(F.col(c), F.lit(0.0))
            charges = term if charges is None else charges + term
    pickup = pickup_col(valid)
    off = F.abs(F.col("total_amount") - charges) > F.lit(tolerance)
    keys = ("taxi_category", "pickup_year", "pickup_month")
    return (
        valid.select("taxi_category", F.year(pickup).alias("pickup_year"), F.month(pickup).alias("pickup_month"), off.alias("off"))
        .groupBy(*keys)
        .agg(count_rows().alias("trips"), F.count_if("off").alias("mismatched"))
        .withColumn("share", ratio_4dp(F.col("mismatched"), F.col("trips")))
        .orderBy(*keys)
    )


def payment_type_mix(bronze: DataFrame) -> DataFrame:
    """Valid trips per category and payment type (null as its own group), with
    the share of the category and the mean tip rounded to cents."""
    counts = (
        valid_bronze(bronze)
        .groupBy("taxi_category", "payment_type")
        .agg(count_rows().alias("trips"), mean_amount_2dp("tip_amount").alias("avg_tip"))
    )
    total = F.sum("trips").over(Window.partitionBy("taxi_category"))
    return counts.select(
        "taxi_category", "payment_type", "trips", ratio_4dp(F.col("trips"), total).alias("share"), "avg_tip"
    ).orderBy(F.col("taxi_category"), F.col("payment_type").asc_nulls_first())


def trip_plausibility(bronze: DataFrame, max_miles: float = 100.0, max_mph: float = 100.0) -> DataFrame:
    """Valid trips per category and pickup month with counts of implausible
    values that silver keeps: zero distance, distance over ``max_miles``,
    average speed over ``max_mph`` (trips with a positive duration) and zero
    passengers."""
    valid = valid_bronze(bronze)
    pickup = pickup_col(valid)
    dropoff = dropoff_col(valid)
    hours = (F.unix_micros(dropoff.cast("timestamp")) - F.unix_micros(pickup.cast("timestamp"))) / F.lit(3_600_000_000.0)
    distance = F.col("trip_distance")
    keys = ("taxi_category", "pickup_year", "pickup_month")
    return (
        valid.select(
            "taxi_category",
            F.year(pickup).alias("pickup_year"),
            F.month(pickup).alias("pickup_month"),
            distance.alias("d"),
            hours.alias("h"),
            F.col("passenger_count").alias("p"),
        )
        .groupBy(*keys)
        .agg(
            count_rows().alias("trips"),
            F.count_if(F.col("d") == 0).alias("zero_distance"),
            F.count_if(F.col("d") > max_miles).alias("over_max_miles"),
            F.count_if((F.col("h") > 0) & (F.col("d") > F.lit(max_mph) * F.col("h"))).alias("over_max_mph"),
            F.count_if(F.col("p") == 0).alias("zero_passengers"),
        )
        .orderBy(*keys)
    )

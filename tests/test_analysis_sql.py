"""Each analysis against its reference SQL, over sf0.01 and the odd tables."""

import os

import pytest

from tripvault.operators import profile, profile_sql
from tripvault.operators.bronze import bronze_from_tables
from tripvault.operators.silver import silver_quarantine, silver_rejects, transform_silver
from tripvault.plans import analysis
from tripvault.plans import analysis_sql as S
from tripvault.sources.tables import read_feed_tables

from ._compare import assert_same, duck

CASES = [
    ("avg_total_by_month", lambda s, b: analysis.avg_total_by_month(s, "YELLOW"), S.AVG_TOTAL_BY_MONTH_SQL),
    ("avg_total_by_month_since", lambda s, b: analysis.avg_total_by_month_since(s, "YELLOW", 2023), S.AVG_TOTAL_BY_MONTH_SINCE_SQL),
    ("avg_passengers_by_hour", lambda s, b: analysis.avg_passengers_by_hour(s, 2023, 5), S.AVG_PASSENGERS_BY_HOUR_SQL),
    ("avg_passengers_by_hour_yellow", lambda s, b: analysis.avg_passengers_by_hour_yellow(s, "YELLOW", 2023, 5), S.AVG_PASSENGERS_BY_HOUR_YELLOW_SQL),
    ("avg_passengers_by_hour_category", lambda s, b: analysis.avg_passengers_by_hour_category(s, 2023, 5), S.AVG_PASSENGERS_BY_HOUR_CATEGORY_SQL),
    ("trips_by_hour_category", lambda s, b: analysis.trips_by_hour_category(s, 2023, 2), S.TRIPS_BY_HOUR_CATEGORY_SQL),
    ("trips_by_month_category", lambda s, b: analysis.trips_by_month_category(s), S.TRIPS_BY_MONTH_CATEGORY_SQL),
    ("rows_by_partition", lambda s, b: analysis.rows_by_partition(s), S.ROWS_BY_PARTITION_SQL),
    ("avg_total_by_month_category", lambda s, b: analysis.avg_total_by_month_category(s), S.AVG_TOTAL_BY_MONTH_CATEGORY_SQL),
    ("distinct_vendors_by_month", lambda s, b: analysis.distinct_vendors_by_month(s), S.DISTINCT_VENDORS_BY_MONTH_SQL),
    ("avg_total_by_hour_category", lambda s, b: analysis.avg_total_by_hour_category(s, 2023, 5), S.AVG_TOTAL_BY_HOUR_CATEGORY_SQL),
    ("trips_by_year_month_hour", lambda s, b: analysis.trips_by_year_month_hour(s), S.TRIPS_BY_YEAR_MONTH_HOUR_SQL),
    ("avg_passengers_by_month_category", lambda s, b: analysis.avg_passengers_by_month_category(s), S.AVG_PASSENGERS_BY_MONTH_CATEGORY_SQL),
    ("trip_duration_by_hour", lambda s, b: analysis.trip_duration_by_hour(s, 2023, 5), S.TRIP_DURATION_BY_HOUR_SQL),
    ("out_of_period_rows", lambda s, b: analysis.out_of_period_rows(s, "2023/01", "2023/12"), S.OUT_OF_PERIOD_ROWS_SQL),
    ("zero_duration_trips", lambda s, b: analysis.zero_duration_trips(s), S.ZERO_DURATION_TRIPS_SQL),
    ("refund_trips_by_month", lambda s, b: analysis.refund_trips_by_month(s), S.REFUND_TRIPS_BY_MONTH_SQL),
    ("passenger_count_distribution", lambda s, b: analysis.passenger_count_distribution(s), S.PASSENGER_COUNT_DISTRIBUTION_SQL),
    ("vendor_trips_by_month", lambda s, b: analysis.vendor_trips_by_month(s), S.VENDOR_TRIPS_BY_MONTH_SQL),
    ("trips_by_pickup_zone", lambda s, b: analysis.trips_by_pickup_zone(b), S.TRIPS_BY_PICKUP_ZONE_SQL),
    ("top_zone_pairs", lambda s, b: analysis.top_zone_pairs(b, 20), S.TOP_ZONE_PAIRS_SQL),
    ("fare_component_mismatch", lambda s, b: analysis.fare_component_mismatch(b), S.FARE_COMPONENT_MISMATCH_SQL),
    ("payment_type_mix", lambda s, b: analysis.payment_type_mix(b), S.PAYMENT_TYPE_MIX_SQL),
    ("trip_plausibility", lambda s, b: analysis.trip_plausibility(b), S.TRIP_PLAUSIBILITY_SQL),
    ("bronze_row_count", lambda s, b: profile.bronze_row_count(b), profile_sql.BRONZE_ROW_COUNT_SQL),
    ("bronze_source_files", lambda s, b: profile.bronze_source_files(b), profile_sql.BRONZE_SOURCE_FILES_SQL),
    ("silver_rejects", lambda s, b: silver_rejects(b), profile_sql.SILVER_REJECTS_SQL),
    ("silver_reconciliation", lambda s, b: profile.silver_reconciliation(b), profile_sql.SILVER_RECONCILIATION_SQL),
    ("late_arrivals", lambda s, b: profile.late_arrivals(b), profile_sql.LATE_ARRIVALS_SQL),
    ("quarantine_by_file", lambda s, b: profile.quarantine_by_file(silver_quarantine(b)), profile_sql.QUARANTINE_BY_FILE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def layers(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    bronze = bronze_from_tables(read_feed_tables(spark, data_dir), "adhoc", "/lake/taxi_trips/runs")
    return data_dir, bronze, transform_silver(bronze, "adhoc"), duck(data_dir)


@pytest.mark.parametrize("name, build, sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(layers, name, build, sql):
    _, bronze, silver, con = layers
    assert_same(build(silver, bronze), con, sql)


def test_trip_duplicates(spark, layers):
    data_dir, _, _, con = layers
    assert_same(profile.trip_duplicates(read_feed_tables(spark, data_dir)), con, profile_sql.TRIP_DUPLICATES_SQL)


def test_more_rows_are_compared_in_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(profile, "ROWS_PER_TASK", 10)
    trips = spark.range(995).selectExpr("'a.parquet' landing_file", "id div 2 x")
    report = profile.trip_duplicates({"green": trips})
    assert [tuple(r) for r in report.collect()] == [("green", "a.parquet", 995, 498, 497)]
    report.explain()
    assert ", 100), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_order_of_results(layers):
    _, _, silver, _ = layers
    keys = [(r.PickupYear, r.PickupMonth, r.TaxiCategory) for r in analysis.rows_by_partition(silver).collect()]
    assert keys == sorted(keys)


def test_q3_absent_category_counts_zero(spark):
    df = spark.createDataFrame([("YELLOW", 2023, 2, 5)], "TaxiCategory string, PickupYear int, PickupMonth int, PickupHour int")
    rows = analysis.trips_by_hour_category(df, 2023, 2).collect()
    assert [tuple(r) for r in rows] == [(5, 1, 0)]


def test_approximate_aggregates_within_bounds(layers):
    from pyspark.sql import functions as F
    import math

    _, bronze, silver, _ = layers
    q = {(r.TaxiCategory, r.PickupYear, r.PickupMonth): r for r in analysis.approx_total_quantiles_by_month(silver).collect()}
    exact = silver.groupBy("TaxiCategory", "PickupYear", "PickupMonth").agg(F.sort_array(F.collect_list("TotalAmount")).alias("v")).collect()
    for g in exact:
        r = q[(g.TaxiCategory, g.PickupYear, g.PickupMonth)]
        n = len(g.v)
        assert r.n == n
        for qq, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(g.v) if x == val]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
    zones = analysis.approx_distinct_zones_by_hour(bronze).collect()
    from tripvault.operators.silver import valid_bronze, pickup_col

    vb = valid_bronze(bronze)
    exact_z = {(r[0], r[1]): r[2] for r in vb.groupBy("taxi_category", F.hour(pickup_col(vb)).alias("h")).agg(F.countDistinct("PULocationID")).collect()}
    for r in zones:
        assert abs(r.zones - exact_z[(r.taxi_category, r.hour)]) <= 0.05 * exact_z[(r.taxi_category, r.hour)]


def test_sample_is_repeatable(layers):
    _, _, silver, _ = layers
    a = analysis.sampled_avg_total_by_month(silver, "YELLOW", 0.01, 11).collect()
    b = analysis.sampled_avg_total_by_month(silver.repartition(7, "PickupHour"), "YELLOW", 0.01, 11).collect()
    sums = lambda rows: [(*r[:3], round(r.est_avg_total, 6)) for r in rows]
    assert sums(a) == sums(b)
    yellow = silver.where("TaxiCategory = 'YELLOW'").count()
    assert 0.7 * yellow < sum(r.est_trips for r in a) < 1.3 * yellow


def test_top_zone_pairs_reads_each_feed_once(layers):
    _, bronze, _, _ = layers
    plan = analysis.top_zone_pairs(bronze, 20)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2


def test_skewed_zone_groups_are_combined_before_the_shuffle(layers):
    _, bronze, _, _ = layers
    plan = analysis.trips_by_pickup_zone(bronze)._jdf.queryExecution().executedPlan().toString()
    partial = plan.index("partial_count")
    exchange = plan.index("Exchange hashpartitioning(taxi_category")
    assert exchange < partial  # printed top-down: the partial aggregate sits below the exchange

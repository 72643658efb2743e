"""Jobs over a folder of input tables: each takes ``(spark, data_dir)``.

They derive bronze and silver from the feed tables in the same job (a single
narrow plan, no intermediate write) and run one analysis on it, which is how a
scheduled report reads the current month's feeds. Jobs that must write (layer
builds, round trips) take their output root from the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripvault.operators.bronze import bronze_from_tables
from tripvault.operators.silver import pickup_months, transform_silver
from tripvault.plans import analysis
from tripvault.plans.table_reports import report_on_table
from tripvault.sources.tables import read_feed_tables

# Where run folders live in the lake; lineage paths are written under it.
DEFAULT_ROOT = "/lake/taxi_trips/runs"
DEFAULT_RUN_ID = "adhoc"


def bronze_rows(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, root: str = DEFAULT_ROOT) -> DataFrame:
    return bronze_from_tables(read_feed_tables(spark, data_dir), run_id, root)


def silver_rows(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    return transform_silver(bronze_rows(spark, data_dir, run_id), run_id)


def silver_of_months(spark: SparkSession, data_dir: str, first: tuple[int, int],
                     last: tuple[int, int] | None = None) -> DataFrame:
    """Silver rows of a pickup-month range, with the range pushed into the
    feed scans (row groups outside it are skipped). For reports that select
    those months themselves: the result is the same, the scan is smaller."""
    return transform_silver(pickup_months(bronze_rows(spark, data_dir), first, last), DEFAULT_RUN_ID)


# Session view that holds silver rows while a report by table name is planned.
SILVER_VIEW = "silver_of_feeds"


def _report(silver: DataFrame, report, *params) -> DataFrame:
    """``report`` by table name, as over the published silver table: it stops
    if the table is missing. The view only names the plan, nothing is written."""
    silver.createOrReplaceTempView(SILVER_VIEW)
    return report_on_table(silver.sparkSession, report, SILVER_VIEW, *params)


def avg_total_by_month(spark, data_dir):
    return _report(silver_rows(spark, data_dir), analysis.avg_total_by_month, "YELLOW")


def avg_passengers_by_hour(spark, data_dir):
    return _report(silver_of_months(spark, data_dir, (2023, 5), (2023, 5)), analysis.avg_passengers_by_hour, 2023, 5)


def trips_by_hour_category(spark, data_dir):
    return _report(silver_of_months(spark, data_dir, (2023, 2), (2023, 2)), analysis.trips_by_hour_category, 2023, 2)


def rows_by_partition(spark, data_dir):
    return _report(silver_rows(spark, data_dir), analysis.rows_by_partition)


def avg_total_by_month_since(spark, data_dir):
    return _report(silver_of_months(spark, data_dir, (2023, 1)), analysis.avg_total_by_month_since, "YELLOW", 2023)


def avg_passengers_by_hour_yellow(spark, data_dir):
    return _report(silver_of_months(spark, data_dir, (2023, 5), (2023, 5)), analysis.avg_passengers_by_hour_yellow, "YELLOW", 2023, 5)


def trips_by_month_category(spark, data_dir):
    return analysis.trips_by_month_category(silver_rows(spark, data_dir))


def avg_total_by_month_category(spark, data_dir):
    return analysis.avg_total_by_month_category(silver_rows(spark, data_dir))


def avg_passengers_by_hour_category(spark, data_dir):
    return analysis.avg_passengers_by_hour_category(silver_of_months(spark, data_dir, (2023, 5), (2023, 5)), 2023, 5)


def distinct_vendors_by_month(spark, data_dir):
    return analysis.distinct_vendors_by_month(silver_rows(spark, data_dir))


def avg_total_by_hour_category(spark, data_dir):
    return analysis.avg_total_by_hour_category(silver_of_months(spark, data_dir, (2023, 5), (2023, 5)), 2023, 5)


def trips_by_year_month_hour(spark, data_dir):
    return analysis.trips_by_year_month_hour(silver_rows(spark, data_dir))


def avg_passengers_by_month_category(spark, data_dir):
    return analysis.avg_passengers_by_month_category(silver_rows(spark, data_dir))


def trip_duration_by_hour(spark, data_dir):
    return analysis.trip_duration_by_hour(silver_of_months(spark, data_dir, (2023, 5), (2023, 5)), 2023, 5)


def out_of_period_rows(spark, data_dir):
    return analysis.out_of_period_rows(silver_rows(spark, data_dir), "2023/01", "2023/12")


def zero_duration_trips(spark, data_dir):
    return analysis.zero_duration_trips(silver_rows(spark, data_dir))


def refund_trips_by_month(spark, data_dir):
    return analysis.refund_trips_by_month(silver_rows(spark, data_dir))


def passenger_count_distribution(spark, data_dir):
    return analysis.passenger_count_distribution(silver_rows(spark, data_dir))


def vendor_trips_by_month(spark, data_dir):
    return analysis.vendor_trips_by_month(silver_rows(spark, data_dir))


def approx_total_quantiles_by_month(spark, data_dir):
    return analysis.approx_total_quantiles_by_month(silver_rows(spark, data_dir))


def approx_duration_median_by_hour(spark, data_dir):
    return analysis.approx_duration_median_by_hour(silver_of_months(spark, data_dir, (2023, 5), (2023, 5)), 2023, 5)


def sampled_avg_total_by_month(spark, data_dir):
    return analysis.sampled_avg_total_by_month(silver_rows(spark, data_dir), "YELLOW", 0.01, 7)


def trips_by_pickup_zone(spark, data_dir):
    return analysis.trips_by_pickup_zone(bronze_rows(spark, data_dir))


def approx_distinct_zones_by_hour(spark, data_dir):
    return analysis.approx_distinct_zones_by_hour(bronze_rows(spark, data_dir))


def top_zone_pairs(spark, data_dir):
    return analysis.top_zone_pairs(bronze_rows(spark, data_dir), 20)


# ---- bronze-level profiles and lineage ------------------------------------

def standardize_schema(spark, data_dir):
    from tripvault.operators.profile import standardize_schema_report

    return standardize_schema_report(spark, read_feed_tables(spark, data_dir))


def schema_groups(spark, data_dir):
    from tripvault.operators.profile import schema_groups_of_tables

    return schema_groups_of_tables(spark, read_feed_tables(spark, data_dir))


def bronze_source_files(spark, data_dir):
    from tripvault.operators import profile

    return profile.bronze_source_files(bronze_rows(spark, data_dir))


def bronze_row_count(spark, data_dir):
    from tripvault.operators import profile

    return profile.bronze_row_count(bronze_rows(spark, data_dir))


def column_null_profile(spark, data_dir):
    from tripvault.operators import profile

    return profile.column_null_profile(bronze_rows(spark, data_dir))


def trip_duplicates(spark, data_dir):
    from tripvault.operators import profile

    return profile.trip_duplicates(read_feed_tables(spark, data_dir))


def late_arrivals(spark, data_dir):
    from tripvault.operators import profile

    return profile.late_arrivals(bronze_rows(spark, data_dir))


def silver_reconciliation(spark, data_dir):
    from tripvault.operators import profile

    return profile.silver_reconciliation(bronze_rows(spark, data_dir))


def silver_rejects(spark, data_dir):
    from tripvault.operators.silver import silver_rejects as rejects

    return rejects(bronze_rows(spark, data_dir)).orderBy("taxi_category", "reason")


# ---- run requests ----------------------------------------------------------

# Source store of the monthly files (a folder or an object-store prefix).
DEFAULT_SOURCE_URL = "/lake/taxi_trips/source"


def _requests(spark, data_dir):
    from tripvault.sources.tables import read_table

    return read_table(spark, data_dir, "run_requests")


def period_parse(spark, data_dir):
    from tripvault.plans import requests

    return requests.period_parse(_requests(spark, data_dir))


def request_months(spark, data_dir):
    from tripvault.plans import requests

    return requests.request_months(_requests(spark, data_dir))


def run_id_resolve(spark, data_dir):
    from tripvault.plans import requests

    return requests.run_id_resolve(_requests(spark, data_dir))


def feed_list_check(spark, data_dir):
    from tripvault.plans import requests

    return requests.feed_list_check(_requests(spark, data_dir))


def request_quarantine(spark, data_dir):
    """Write the rejected requests with their reason; return each request's status."""
    from tripvault.plans import requests

    rows = _requests(spark, data_dir)
    requests.write_rejected(rows, f"{lake_root(spark)}/_rejected_requests")
    return requests.request_quarantine(rows)


def landing_plan(spark, data_dir):
    from tripvault.plans import requests

    return requests.landing_plan(_requests(spark, data_dir), DEFAULT_ROOT, DEFAULT_SOURCE_URL)


def ingest_run(spark, data_dir):
    from tripvault.plans import requests
    from tripvault.sources.tables import read_table

    listing = read_table(spark, data_dir, "landing_files")
    return requests.ingest_run(_requests(spark, data_dir), listing, DEFAULT_ROOT, DEFAULT_SOURCE_URL)


def planned_file_demand(spark, data_dir):
    from tripvault.plans import requests

    return requests.planned_file_demand(_requests(spark, data_dir), DEFAULT_ROOT, DEFAULT_SOURCE_URL)


def run_restarts(spark, data_dir):
    from tripvault.plans import requests

    return requests.run_restarts(_requests(spark, data_dir))


# ---- landing listings ------------------------------------------------------

def _listing(spark, data_dir):
    from tripvault.sources.tables import read_table

    return read_table(spark, data_dir, "landing_files")


def landing_inventory(spark, data_dir):
    from tripvault.sources import landing

    listing = _listing(spark, data_dir)
    landing.require_readable_folders(listing, DEFAULT_ROOT)
    return landing.landing_inventory(listing, DEFAULT_ROOT)


def landing_todo(spark, data_dir):
    from tripvault.sources import landing

    return landing.landing_todo(spark, _listing(spark, data_dir), DEFAULT_ROOT, "2023/01", "2023/12")


def landing_audit(spark, data_dir):
    from tripvault.sources import landing

    return landing.landing_audit(_listing(spark, data_dir), DEFAULT_ROOT)


# ---- layer builds (write to the session's shared folder) -------------------

BRONZE_TABLE = "taxi_bronze"
SILVER_TABLE = "taxi_silver"


def lake_root(spark) -> str:
    """Output root for run folders: ``<spark.checkpoint.dir>/lake``."""
    from tripvault.session import shared_folder

    return shared_folder(spark) + "/lake"


def _build_bronze(spark, data_dir, run_id=DEFAULT_RUN_ID, table=BRONZE_TABLE):
    from tripvault.plans.pipeline import build_bronze

    for feed, rows in read_feed_tables(spark, data_dir).items():
        if rows.isEmpty():
            raise FileNotFoundError(f"no landing file for feed '{feed}'")
    return build_bronze(spark, bronze_rows(spark, data_dir, run_id), lake_root(spark), run_id, table)


def bronze_build(spark, data_dir):
    """Write the run's bronze folder and table; return the published rows."""
    _build_bronze(spark, data_dir)
    return spark.table(BRONZE_TABLE)


def _build_layers(spark, data_dir, run_id=DEFAULT_RUN_ID):
    from tripvault.plans.pipeline import build_silver

    _build_bronze(spark, data_dir, run_id)
    return build_silver(spark, lake_root(spark), run_id, SILVER_TABLE)


def silver_build(spark, data_dir):
    """Write bronze, then the partitioned silver folder and table; return the
    published silver rows."""
    from tripvault.operators.silver import conform_silver

    _build_layers(spark, data_dir)
    return conform_silver(spark.table(SILVER_TABLE))


def read_table_or_path(spark, data_dir):
    from tripvault import storage
    from tripvault.functions.paths import layer_folder

    _build_bronze(spark, data_dir)
    return storage.read_table_or_path(
        spark, BRONZE_TABLE, layer_folder(lake_root(spark), DEFAULT_RUN_ID, "bronze")
    )


def silver_roundtrip(spark, data_dir):
    from tripvault import storage

    written = _build_layers(spark, data_dir)
    return storage.read_silver_folder(spark, written.path)


def silver_partition_dirs(spark, data_dir):
    from tripvault import storage

    written = _build_layers(spark, data_dir)
    return storage.partition_dirs(spark, written.path).drop("files")


def silver_quarantine(spark, data_dir):
    from tripvault.functions.paths import layer_folder
    from tripvault.plans.pipeline import write_quarantine

    written = write_quarantine(bronze_rows(spark, data_dir), lake_root(spark), DEFAULT_RUN_ID)
    return spark.read.parquet(written.path).select(
        "taxi_category", "source_file", "landing_file", "pickup", "dropoff", "VendorID", "total_amount", "reason"
    )


def quarantine_by_file(spark, data_dir):
    """Write the run's quarantine folder, then report it per landing file and
    reason from the written rows (what an operator reads after a run)."""
    from tripvault.operators.profile import quarantine_by_file as by_file
    from tripvault.plans.pipeline import write_quarantine

    written = write_quarantine(bronze_rows(spark, data_dir), lake_root(spark), DEFAULT_RUN_ID)
    return by_file(spark.read.parquet(written.path))


def silver_partition_merge(spark, data_dir):
    """A long-lived silver table holds run r1 (files of 2023/01-2023/06);
    run r2 (files of 2023/06-2023/12) replaces exactly the partitions it
    holds."""
    from tripvault import storage
    from tripvault.operators.bronze import bronze_from_tables
    from tripvault.operators.silver import conform_silver, transform_silver
    from tripvault.plans.pipeline import rows_of_period, table_folder

    feeds = read_feed_tables(spark, data_dir)
    table = "taxi_silver_history"
    root = lake_root(spark)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    for run_id, (lo, hi) in (("r1", ("2023/01", "2023/06")), ("r2", ("2023/06", "2023/12"))):
        part = {f: rows_of_period(df, lo, hi) for f, df in feeds.items()}
        silver = transform_silver(bronze_from_tables(part, run_id, DEFAULT_ROOT), run_id)
        storage.merge_partitions(spark, silver, table, table_folder(root, table))
    return conform_silver(spark.table(table))


# ---- further checks over the feeds -----------------------------------------

def fare_component_mismatch(spark, data_dir):
    return analysis.fare_component_mismatch(bronze_rows(spark, data_dir))


def payment_type_mix(spark, data_dir):
    return analysis.payment_type_mix(bronze_rows(spark, data_dir))


def trip_plausibility(spark, data_dir):
    return analysis.trip_plausibility(bronze_rows(spark, data_dir))


# ---- checks of runs ---------------------------------------------------------

def run_comparison(spark, data_dir):
    """What a run of the files of 2023/02-2023/07 changes in one of 2023/01-2023/06."""
    from tripvault.plans.pipeline import rows_of_period
    from tripvault.plans.run_checks import run_comparison as compare

    feeds = read_feed_tables(spark, data_dir)
    runs = []
    for run_id, period in (("published", ("2023/01", "2023/06")), ("new", ("2023/02", "2023/07"))):
        part = {f: rows_of_period(df, *period) for f, df in feeds.items()}
        runs.append(transform_silver(bronze_from_tables(part, run_id, DEFAULT_ROOT), run_id))
    return compare(*runs)


def backlog_forecast(spark, data_dir):
    """Files and rows of every valid request, if all run in order."""
    from tripvault.plans.run_checks import backlog_forecast as forecast, source_files

    return forecast(_requests(spark, data_dir), source_files(read_feed_tables(spark, data_dir)))


ZONE_COLUMNS = ("PULocationID", "DOLocationID")


def silver_zone_columns(spark, data_dir):
    """Write and publish silver rows that also carry the pickup and drop-off zones."""
    from tripvault import storage
    from tripvault.functions.contract import SILVER_TABLE_PARTITIONS
    from tripvault.functions.paths import layer_folder
    from tripvault.plans.pipeline import table_folder

    root, table = lake_root(spark), "taxi_silver_zones"
    silver = transform_silver(bronze_rows(spark, data_dir), DEFAULT_RUN_ID, ZONE_COLUMNS)
    path = layer_folder(root, DEFAULT_RUN_ID, "silver_zones")
    storage.write_silver_folder(silver, path)
    storage.publish_table(spark, path, table, table_folder(root, table), SILVER_TABLE_PARTITIONS, schema=silver.schema)
    return spark.table(table).select(*silver.columns)

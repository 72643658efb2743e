"""Command line: ``python -m tripvault <command> ...``

  report NAME --tables DIR [--limit N]
      run one analysis over the feed tables in DIR and print it
  run --tables DIR --request-id N --out ROOT --source URL
      land, build and publish one run request end to end
  list
      list the report names
"""

from __future__ import annotations

import argparse
import sys

from tripvault.plans import jobs

REPORTS = {
    name: getattr(jobs, name)
    for name in (
        "avg_total_by_month", "avg_passengers_by_hour", "trips_by_hour_category", "rows_by_partition",
        "avg_total_by_month_since", "avg_passengers_by_hour_yellow", "trips_by_month_category",
        "avg_total_by_month_category", "avg_passengers_by_hour_category", "distinct_vendors_by_month",
        "avg_total_by_hour_category", "trips_by_year_month_hour", "avg_passengers_by_month_category",
        "trip_duration_by_hour", "out_of_period_rows", "zero_duration_trips", "refund_trips_by_month",
        "passenger_count_distribution", "vendor_trips_by_month", "approx_total_quantiles_by_month",
        "approx_duration_median_by_hour", "sampled_avg_total_by_month", "trips_by_pickup_zone",
        "approx_distinct_zones_by_hour", "top_zone_pairs", "standardize_schema", "schema_groups",
        "bronze_source_files", "bronze_row_count", "column_null_profile", "trip_duplicates", "late_arrivals",
        "silver_reconciliation", "silver_rejects", "period_parse", "request_months", "run_id_resolve",
        "feed_list_check", "request_quarantine", "landing_plan", "ingest_run", "planned_file_demand",
        "run_restarts", "landing_inventory", "landing_todo", "landing_audit", "fare_component_mismatch",
        "payment_type_mix", "trip_plausibility", "quarantine_by_file",
    )
}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tripvault")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", help="folder to write the report to, as Parquet; printed if not given")
    rep.add_argument("--input-bytes", type=int, help="size of the input, to size shuffle partitions")
    run = sub.add_parser("run")
    run.add_argument("--tables", required=True)
    run.add_argument("--request-id", type=int, required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--source", required=True)
    run.add_argument("--bronze-table", default="taxi_bronze")
    run.add_argument("--input-bytes", type=int, help="size of the input, to size shuffle partitions")
    run.add_argument("--silver-table", default="taxi_silver")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0

    from pyspark.sql import SparkSession

    from tripvault.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"tripvault-{args.command}").getOrCreate()
    apply_recommended_conf(spark, args.input_bytes)
    if args.command == "report":
        rows = REPORTS[args.name](spark, args.tables)
        if args.out:
            rows.write.parquet(args.out)
        else:
            print(*rows.columns, sep="\t")
            for row in rows.toLocalIterator():
                print(*row, sep="\t")
        return 0
    from tripvault.plans.run import RunFailed, monthly_run
    from tripvault.sources.tables import read_table

    try:
        report = monthly_run(
            spark, read_table(spark, args.tables, "run_requests"), args.request_id, args.out, args.source,
            args.bronze_table, args.silver_table,
        )
    except RunFailed as exc:
        print(f"run failed: {exc}", file=sys.stderr)
        return 1
    print(report)
    return 0


if __name__ == "__main__":
    sys.exit(main())

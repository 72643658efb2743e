"""Reports over a named silver table, against values worked out by hand."""

import pytest

from tripvault.plans import analysis
from tripvault.plans.table_reports import report_on_table


@pytest.fixture(scope="module")
def silver(spark):
    rows = [
        ("YELLOW", 2023, 5, 8, "10.00", 1), ("YELLOW", 2023, 5, 8, "20.01", 2), ("GREEN", 2023, 5, 8, "5.00", 4),
        ("YELLOW", 2023, 2, 9, "7.00", None), ("GREEN", 2023, 2, 9, "1.00", 1), ("GREEN", 2023, 2, 9, "2.00", 1),
        ("YELLOW", 2022, 12, 23, "3.00", 1),
    ]
    names = "TaxiCategory string, PickupYear int, PickupMonth int, PickupHour int, amount string, PassengerCount double"
    rows = [(*r[:5], None if r[5] is None else float(r[5])) for r in rows]
    spark.createDataFrame(rows, names).selectExpr("*", "cast(amount as decimal(18,2)) TotalAmount", "1L VendorId").createOrReplaceTempView("silver_view")
    return "silver_view"


@pytest.mark.parametrize("report, params, expected", [
    (analysis.avg_total_by_month, {}, [(2022, 12, 1, 3.0), (2023, 2, 1, 7.0), (2023, 5, 2, 15.01)]),
    (analysis.avg_total_by_month_since, {"first_year": 2023}, [(2023, 2, 7.0), (2023, 5, 15.01)]),
    (analysis.avg_passengers_by_hour, {"year": 2023, "month": 5}, [(8, 2.33)]),
    (analysis.avg_passengers_by_hour_yellow, {"year": 2023, "month": 5}, [(8, 1.5)]),
    (analysis.trips_by_hour_category, {"year": 2023, "month": 2}, [(9, 1, 2)]),
    (analysis.rows_by_partition, {}, [("YELLOW", 2022, 12, 1), ("GREEN", 2023, 2, 2), ("YELLOW", 2023, 2, 1), ("GREEN", 2023, 5, 1), ("YELLOW", 2023, 5, 2)]),
])
def test_reports(spark, silver, report, params, expected):
    rows = report_on_table(spark, report, silver, **params).collect()
    assert [tuple(float(x) if type(x).__name__ == "Decimal" else x for x in r) for r in rows] == expected


def test_missing_table_stops_with_clear_error(spark):
    with pytest.raises(RuntimeError, match="no_such_silver does not exist"):
        report_on_table(spark, analysis.avg_total_by_month, "no_such_silver")

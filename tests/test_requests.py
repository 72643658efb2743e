"""Request validation and planning on requests built here (made up for the
test), plus the reference SQL checks on the request table."""

import datetime as dt
import os

import pytest

SCHEMA = ("request_id bigint, run_id string, job_run_id bigint, date_from string, date_to string, "
          "datasets string, requested_at timestamp_ntz")
AT = dt.datetime(2023, 6, 1)


@pytest.fixture()
def reqs(spark):
    rows = [
        (1, "r1", None, "2023/11", "2024/02", "yellow,green", AT),
        (2, "", 77, "2023/05", "2023/05", "green", AT),
        (3, None, None, "2023/01", "2023/02", None, AT),
        (4, "r4", None, "2023-01", "2023/02", None, AT),
        (5, "r5", None, "2023/01", "2023/13", None, AT),
        (6, "r6", None, "2023/03", "2023/01", None, AT),
        (7, "r7", None, "2023/01", "2023/01", "Yellow, GREEN,,yellow", AT),
        (8, " r8 ", None, "2023/01", "2023/01", "green,yellow,green", AT),
        (9, "r9", None, None, "2023/01", "yellow", AT),
        (10, "r10", None, "2023/01", "2023/01", "", AT),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_rejected_requests_are_kept_with_their_reason(spark, data_root, scratch):
    from tripvault.plans import jobs
    from tripvault.sources.tables import read_table

    data_dir = os.path.join(data_root, "odd")
    status = jobs.request_quarantine(spark, data_dir)
    kept = spark.read.parquet(f"{jobs.lake_root(spark)}/_rejected_requests")
    assert kept.columns == [*read_table(spark, data_dir, "run_requests").columns, "reason"]
    want = [(r.request_id, r.reason) for r in status.where("status = 'rejected'").collect()]
    assert want and sorted(want, key=repr) == sorted(((r.request_id, r.reason) for r in kept.collect()), key=repr)

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests._compare import assert_same, duck
from tripvault.functions.contract import FEEDS, SILVER_SCHEMA_DDL
from tripvault.functions.periods import month_list
from tripvault.plans import jobs
from tripvault.plans.run_checks import backlog_forecast, refund_matching, run_comparison
from tripvault.plans.run_checks_sql import RUN_COMPARISON_SQL

ZONES = ", PULocationID bigint, DOLocationID bigint"


def trips(seed, n):
    """Few distinct trips, so that many repeat; passengers and totals may be unknown."""
    r = random.Random(seed)
    for _ in range(n):
        start = dt.datetime(2023, r.randint(1, 2), 1, r.randint(0, 1))
        amount = r.choice([Decimal("7.25"), Decimal("-7.25"), Decimal("3.10"), None])
        yield (1, r.choice([1.0, None]), amount, start, start, r.choice(["YELLOW", "GREEN"]), start.year, start.month, start.hour, f"run{seed}", dt.datetime.now())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comparison_equals_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(jobs.run_comparison(spark, path), duck(path), RUN_COMPARISON_SQL)


def test_comparison_counts_repeats(spark):
    old, new = list(trips(1, 300)), list(trips(2, 200))
    a, b = (spark.createDataFrame(x, SILVER_SCHEMA_DDL) for x in (old, new))
    count_a, count_b = (Counter(r[:9] for r in x) for x in (old, new))
    want = {}
    for part in {r[5:8] for r in old + new}:
        of = lambda c: sum(n for r, n in c.items() if r[5:8] == part)
        kept = of(count_a & count_b)
        change = sum(r[2] * (count_b[r] - count_a[r]) for r in count_a | count_b if r[5:8] == part and r[2] is not None)
        want[part] = (of(count_a), of(count_b), kept, of(count_a) - kept, of(count_b) - kept, change)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in run_comparison(a, b).collect()} == want
    assert all(r.added == r.removed == r.total_change == 0 for r in run_comparison(a, a).collect())
    assert {tuple(r)[:3]: (r.old_rows, r.new_rows, r.kept, r.removed, r.added) for r in run_comparison(b, a).collect()} == {
        k: (v[1], v[0], v[2], v[4], v[3]) for k, v in want.items()}


def test_refunds_pair_once(spark):
    r = random.Random(5)
    rows = [(*t, r.choice([7, 8]), 9) for t in trips(3, 300)]
    open_, left, matched = defaultdict(list), defaultdict(list), Counter()
    for t in rows:  # pairs each row with the first open opposite one
        key = (*t[3:8], *t[11:])
        if t[2] is not None and open_[key, -t[2]]:
            open_[key, -t[2]].pop()
            matched[t[5:8]] += 1
        else:
            open_[key, t[2]].append(t)
    for found in open_.values():
        for t in found:
            left[t[5:8]].append(t[2])
    for row in refund_matching(spark.createDataFrame(rows, SILVER_SCHEMA_DDL + ZONES)).collect():
        part = tuple(row)[:3]
        known = [x for x in left[part] if x is not None]
        assert (row.refunds, row.matched, row.trips) == (sum(t[2] is not None and t[2] < 0 for t in rows if t[5:8] == part), matched[part], len(left[part]))
        assert row.AvgTotalAmount == (round(sum(known) / len(known) + Decimal("1e-12") * (1 if sum(known) >= 0 else -1), 2) if known else None)


def test_forecast_equals_walking_through_requests(spark):
    r = random.Random(9)
    source = {(feed, f"{feed}_tripdata_2023-{m:02d}.parquet"): (10 * m, 9 * m) for feed in FEEDS for m in range(1, 10) if (feed, m) != ("green", 6)}
    requests = []
    for i in range(150):
        low = r.randint(1, 9)
        requests.append((i, r.choice(["a", "b", "", None]), r.choice([5, None]), f"2023/{low}", f"2023/{low + r.randint(-1, 3)}",
                         r.choice([None, "yellow", "green", "green,yellow", "blue"]), dt.datetime(2023, 1, 1, r.randint(0, 9))))
    folders, want = defaultdict(set), {}
    for i, run, job, low, high, feeds, at in sorted(requests, key=lambda x: (x[6], x[0])):
        name = run or (str(job) if job else None)
        feeds = list(FEEDS) if feeds is None else feeds.split(",")
        if name is None or "blue" in feeds or int(low[5:]) > int(high[5:]):
            continue
        missing, fetched = None, 0
        for year, month in month_list(low, high):
            for feed in [f for f in FEEDS if f in feeds]:
                file = (feed, f"{feed}_tripdata_{year}-{month:02d}.parquet")
                if missing is None and file not in folders[name]:
                    if file in source:
                        folders[name].add(file)
                        fetched += 1
                    else:
                        missing = file[1]
        held = folders[name]
        rows = [None, None] if missing else [sum(source[f][k] for f in held) for k in (0, 1)]
        want[i] = (name, "failed" if missing else "done", missing, fetched, len(held), *rows)
    out = backlog_forecast(
        spark.createDataFrame(requests, "request_id long, run_id string, job_run_id long, date_from string, date_to string, datasets string, requested_at timestamp_ntz"),
        spark.createDataFrame([(*k, *v) for k, v in source.items()], "feed string, file_name string, bronze_rows long, silver_rows long"))
    assert {x[0]: tuple(x)[1:] for x in out.collect()} == want

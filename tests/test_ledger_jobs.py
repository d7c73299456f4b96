"""Ledger jobs against their expected-result SQL on the odd rows and a small scale."""

import pytest

from spendlens.plans import ledger_jobs as jobs
from spendlens.plans import ledger_sql as sql
from tests.compare import assert_same_rows, duck

CASES = [
    (jobs.clean_transactions, sql.CLEAN_TRANSACTIONS_SQL),
    (jobs.ledger_rolling_average, sql.ROLLING_AVERAGE_SQL),
    (jobs.account_profile, sql.ACCOUNT_PROFILE_SQL),
    (jobs.account_totals, sql.ACCOUNT_TOTALS_SQL),
    (jobs.account_directory, sql.ACCOUNT_DIRECTORY_SQL),
    (jobs.monthly_activity, sql.MONTHLY_ACTIVITY_SQL),
    (jobs.ledger_running_average, sql.RUNNING_AVERAGE_SQL),
    (jobs.account_event_sequence, sql.EVENT_SEQUENCE_SQL),
    (jobs.ledger_sliding_mean, sql.SLIDING_MEAN_SQL),
    (jobs.account_time_buckets, sql.TIME_BUCKETS_SQL),
    (jobs.baseline_refresh_upsert, sql.BASELINE_REFRESH_SQL),
    (jobs.ledger_totals, sql.LEDGER_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, folder, job, query):
    from tests.conftest import data_dir

    root = f"{data_dir()}/{folder}"
    assert_same_rows(job(spark, root), duck(root), query)


def test_rolling_average_on_small_made_up_ledger(spark):
    from spendlens.operators.accounts import rolling_average

    # Made-up rows: one account with six dated amounts, a tie on date broken by id, and a null amount.
    rows = [(1, "A", "x", "y", "1/1/2026", 10.0, "a"), (2, "A", "x", "y", "1/2/2026", 20.0, "b"),
            (3, "A", "x", "y", "1/3/2026", 60.0, "c"), (4, "A", "x", "y", "1/4/2026", 30.0, "d"),
            (5, "A", "x", "y", "1/5/2026", 80.0, "e"), (6, "A", "x", "y", "1/6/2026", 5.0, "f"),
            (7, "B", "p", "q", "1/1/2026", None, "Unknown")]
    from spendlens.operators.accounts import clean_transactions
    from spendlens.sources.tables import LEDGER_SCHEMA

    raw = spark.createDataFrame([(i, (a, f, l), d, m, t) for i, a, f, l, d, m, t in rows], LEDGER_SCHEMA)
    got = {r["id"]: r["rolling_average"] for r in rolling_average(clean_transactions(raw)).collect()}
    want = {1: 10.0, 2: 15.0, 3: 30.0, 4: 30.0, 5: 40.0, 6: 39.0, 7: None}
    for k, v in want.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-3

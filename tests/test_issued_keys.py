"""No key of a removed row is ever issued again, whichever job removed it."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from helpers import frame
from shelfmark.plans import changes
from shelfmark.sources.snapshot import recorded_high_water
from shelfmark.sources.tables import table_path
from shelfmark.streaming import feeds


def batch_job(job):
    def run(spark, root, scratch):
        job(spark, root, out=f"{scratch}/after")
        return f"{scratch}/after"

    return run


def stream(spark, root, scratch):
    feeds.stream_removal_requests(spark, root, state_dir=f"{scratch}/state")
    return glob.glob(f"{scratch}/state/snapshots/*")[0]


JOBS = {
    "remove_members": batch_job(changes.remove_members),
    "replay_removal_requests": batch_job(changes.replay_removal_requests),
    "cascade_delete": batch_job(changes.cascade_delete),
    "stream_removal_requests": stream,
}


@pytest.mark.parametrize("name", JOBS)
def test_keys_of_removed_loans_and_fines_are_not_issued_again(spark, library, scratch, name):
    root = f"{scratch}/library"
    # Member 4 holds the last loan, with the last fine.
    request = {"request_id": 1, "member_id": 4, "requested_at": dt.datetime(2023, 4, 5)}
    for table, df in (library | {"removal_requests": frame(spark, "removal_requests", [request])}).items():
        df.write.parquet(table_path(root, table))
    after = JOBS[name](spark, root, scratch)
    assert [recorded_high_water(spark, after, t) for t in ("loans", "fine_repayments")] == [10, 8]
    day = dt.date(2023, 4, 6)
    checkout = spark.createDataFrame([(1, 1, 1, day, day)], "checkout_id long, member_id long, item_id long, loan_date date, due_date date")
    assert changes.record_checkouts(spark, after, checkout).first().loan_id == 11
    assert {r.fine_id for r in changes.issue_missing_fines(spark, after).collect()} <= {9, 10, 11, 12}

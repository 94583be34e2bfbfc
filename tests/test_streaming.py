"""Streaming jobs: input arriving in two parts, with a restart in between.

Each stream reads its feed from a folder of files.  The first part of the
feed is written and the job runs to the end of the available input; then the
rest arrives and the job runs again on the same state folder, as after a
stop or a lost driver.  The final result must equal the batch job over the
whole feed, and a third run with nothing new must change nothing.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows, rows
from shelfmark.plans import changes
from shelfmark.sources.tables import read_table
from shelfmark.streaming import feeds

TABLES = (
    "members",
    "catalogue",
    "loans",
    "fine_repayments",
    "archived_members",
    "applicants",
    "member_updates",
    "loan_changes",
    "removal_requests",
)


def stage(spark, source: str, target: str, feed: str, first_part) -> callable:
    """Copy the tables to ``target``; write only ``first_part`` of ``feed``.

    Returns a function that appends the rest of the feed as new files.
    """
    for name in TABLES:
        df = read_table(spark, source, name)
        if name == feed:
            df.filter(first_part).repartition(3).write.parquet(f"{target}/{name}.parquet")
        else:
            df.write.parquet(f"{target}/{name}.parquet")

    def arrive_rest() -> None:
        rest = read_table(spark, source, feed).filter(~first_part | first_part.isNull())
        rest.repartition(2).write.mode("append").parquet(f"{target}/{feed}.parquet")

    return arrive_rest


STREAMS = {
    # stream job, batch job (or SQL) giving the same final result, feed, key that splits the feed
    "record_returns": (feeds.stream_record_returns, changes.record_returns, "loan_changes", "change_id"),
    "member_updates": (
        feeds.stream_member_updates,
        changes.update_member_details,
        "member_updates",
        "seq",
    ),
    "archive_members": (
        feeds.stream_archive_members,
        lambda spark, root: duckdb_rows(root, feeds.STREAM_ARCHIVE_MEMBERS_SQL),
        "removal_requests",
        "request_id",
    ),
    "release_items": (
        feeds.stream_release_items,
        lambda spark, root: duckdb_rows(root, feeds.STREAM_RELEASE_ITEMS_SQL),
        "loan_changes",
        "change_id",
    ),
    "removal_requests": (
        feeds.stream_removal_requests,
        changes.replay_removal_requests,
        "removal_requests",
        "request_id",
    ),
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_resumes_and_equals_batch(spark, data_root, scratch, name):
    stream_job, batch_job, feed, key = STREAMS[name]
    first_part = F.xxhash64(key) % 2 == 0
    source = f"{data_root}/sf0.001"
    root, state = f"{scratch}/tables", f"{scratch}/state"
    arrive_rest = stage(spark, source, root, feed, first_part)
    stream_job(spark, root, state_dir=state, max_files_per_trigger=1).collect()
    arrive_rest()
    final = rows(stream_job(spark, root, state_dir=state, max_files_per_trigger=1).collect())
    expected = batch_job(spark, source)
    expected = expected if isinstance(expected, list) else rows(expected.collect())
    assert final == expected
    again = rows(stream_job(spark, root, state_dir=state).collect())
    assert again == final


def test_stream_loans_on_date_counts_redelivered_loans_once(spark, data_root, scratch):
    source = f"{data_root}/odd"
    root, state = f"{scratch}/tables", f"{scratch}/state"
    arrive_rest = stage(spark, source, root, "loans", F.col("loan_date") < F.lit("2021-01-01").cast("date"))
    feeds.stream_loans_on_date(spark, root, state_dir=state, max_files_per_trigger=1).collect()
    arrive_rest()
    # The rest of the feed is delivered twice: the second copy must not count.
    arrive_rest()
    got = {r.loan_date: r.loans for r in feeds.stream_loans_on_date(spark, root, state_dir=state).collect()}
    loans = read_table(spark, source, "loans")
    expected = {r.loan_date: r.n for r in loans.groupBy("loan_date").agg(F.countDistinct("loan_id").alias("n")).collect()}
    assert got == expected


def test_stream_register_members_keeps_keys_and_salts_across_restart(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    root, state = f"{scratch}/tables", f"{scratch}/state"
    median = read_table(spark, source, "applicants").approxQuantile("seq", [0.5], 0.0)[0]
    arrive_rest = stage(spark, source, root, "applicants", F.col("seq") <= F.lit(int(median)))
    first = {r.seq: r for r in feeds.stream_register_members(spark, root, state_dir=state).collect()}
    arrive_rest()
    final = {r.seq: r for r in feeds.stream_register_members(spark, root, state_dir=state).collect()}
    batch = {r.seq: r for r in changes.register_members(spark, source, out=f"{scratch}/batch").collect()}
    assert set(final) == set(batch)
    for seq, r in final.items():
        assert (r.member_id, r.rejected_rule) == (batch[seq].member_id, batch[seq].rejected_rule)
    for seq, r in first.items():
        assert (final[seq].salt, final[seq].password_hash) == (r.salt, r.password_hash)
    registered = feeds.current_members(spark, root, state)
    accepted = sum(1 for r in final.values() if r.rejected_rule is None)
    assert registered.count() == read_table(spark, source, "members").count() + accepted


def test_stream_removal_requests_in_time_order_equals_batch(spark, data_root, scratch):
    # Requests arrive in time order, so later batches are replayed on the tables the earlier ones left.
    source = f"{data_root}/sf0.001"
    root, state = f"{scratch}/tables", f"{scratch}/state"
    requests = read_table(spark, source, "removal_requests")
    middle = requests.orderBy("requested_at", "request_id").collect()[requests.count() // 2]
    first_part = (F.col("requested_at") < F.lit(middle.requested_at)) | (
        (F.col("requested_at") == F.lit(middle.requested_at)) & (F.col("request_id") < F.lit(middle.request_id))
    )
    arrive_rest = stage(spark, source, root, "removal_requests", first_part)
    feeds.stream_removal_requests(spark, root, state_dir=state).collect()
    arrive_rest()
    final = rows(feeds.stream_removal_requests(spark, root, state_dir=state).collect())
    assert final == rows(changes.replay_removal_requests(spark, source).collect())

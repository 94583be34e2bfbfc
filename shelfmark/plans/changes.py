"""Jobs that change the library: registrations, updates, returns and removals.

Every job reads the current tables from ``root`` and writes the changed tables
as one new snapshot (see ``shelfmark.sources.snapshot``): inputs are never
overwritten and a failed job leaves no partial snapshot.  ``out`` names the
snapshot folder; by default a fresh folder under ``spark.checkpoint.dir`` is
used.  The returned DataFrame is read back from what was written.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.money import DEFAULT_RATE
from shelfmark.operators import checkouts as checkout_ops
from shelfmark.operators import members as member_ops
from shelfmark.operators import deliveries, differences, fines, removal, repayments, returns, upkeep
from shelfmark.operators.dedupe import distinct_rows
from shelfmark.operators.identity import assign_identity as assign_identity_op
from shelfmark.operators.identity import high_water
from shelfmark.schema import KEYS
from shelfmark.session import checkpoint_root
from shelfmark.sources.fs import remove_own
from shelfmark.sources.snapshot import last_issued_key, write_snapshot
from shelfmark.sources.tables import read_table, table_path


def _read_back(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(snapshot, name))


# ---------------------------------------------------------------- members


def register_members(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Register the applications: keys, salts and digests for accepted ones, the
    first failing rule for rejected ones; accepted rows are appended to members."""
    members = read_table(spark, root, "members")
    last = last_issued_key(spark, root, "members", members, "member_id")
    outcomes, new_rows = member_ops.register_members(read_table(spark, root, "applicants"), members, last_key=last)
    issued = new_rows.agg(F.max("member_id")).first()[0]
    snapshot = write_snapshot(
        spark,
        {"members": members.unionByName(new_rows), "registrations": outcomes},
        path=out, base=root,
        purpose="register-members",
        high_water={"members": max(last, issued or 0)},
    )
    return _read_back(spark, snapshot, "registrations")


def assign_identity(spark: SparkSession, root: str) -> DataFrame:
    """New member keys for every applicant, densely after the last issued key."""
    members = read_table(spark, root, "members")
    last = last_issued_key(spark, root, "members", members, "member_id")
    return assign_identity_op(read_table(spark, root, "applicants"), members, last_key=last)


def update_member_details(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Members after the batch of last-name and phone changes."""
    updated = member_ops.update_member_details(
        read_table(spark, root, "members"), read_table(spark, root, "member_updates")
    )
    snapshot = write_snapshot(spark, {"members": updated}, path=out, base=root, purpose="update-members")
    return read_table(spark, snapshot, "members")


def unsalted_password_members(spark: SparkSession, root: str) -> DataFrame:
    """Members whose stored digest has no salt and needs re-issuing."""
    return member_ops.unsalted_password_members(read_table(spark, root, "members"))


# ---------------------------------------------------------------- loans


def record_checkouts(spark: SparkSession, root: str, checkouts: DataFrame | str, out: str | None = None) -> DataFrame:
    """Append a batch of checkouts to the loans under new keys, turning away unknown members and items.

    ``checkouts`` (a DataFrame or the path of a Parquet table) has ``checkout_id, member_id, item_id,
    loan_date, due_date``.  Returns each checkout with its new ``loan_id`` or its ``rejected_column``.
    """
    batch = spark.read.parquet(checkouts) if isinstance(checkouts, str) else checkouts
    loans = read_table(spark, root, "loans")
    last = last_issued_key(spark, root, "loans", loans, "loan_id")
    outcomes = checkout_ops.record_checkouts(
        batch, read_table(spark, root, "members"), read_table(spark, root, "catalogue"), last
    )
    accepted = checkout_ops.new_loans(outcomes)
    snapshot = write_snapshot(
        spark,
        {"loans": loans.unionByName(accepted), "checkouts": outcomes},
        path=out, base=root,
        purpose="record-checkouts",
        high_water={"loans": max(last, high_water(accepted, "loan_id"))},
    )
    return _read_back(spark, snapshot, "checkouts")


# ---------------------------------------------------------------- catalogue


def add_catalogue_items(spark: SparkSession, root: str, batch: DataFrame | str, out: str | None = None) -> DataFrame:
    """Append a delivery of items to the catalogue under new keys, turning away texts too long for their columns.

    ``batch`` (a DataFrame or the path of a Parquet table) has ``delivery_id`` and the catalogue's columns
    but for ``item_id``.  Returns each item with its new key or its ``rejected_column``.
    """
    catalogue = read_table(spark, root, "catalogue")
    last = last_issued_key(spark, root, "catalogue", catalogue, "item_id")
    delivery = spark.read.parquet(batch) if isinstance(batch, str) else batch
    outcomes = deliveries.add_catalogue_items(delivery, last)
    accepted = outcomes.filter("rejected_column is null").select(*catalogue.columns)
    snapshot = write_snapshot(
        spark,
        {"catalogue": catalogue.unionByName(accepted), "delivered_items": outcomes},
        path=out, base=root,
        purpose="add-items",
        high_water={"catalogue": max(last, high_water(accepted, "item_id"))},
    )
    return _read_back(spark, snapshot, "delivered_items")


# ---------------------------------------------------------------- returns


def dedupe_redelivered_loans(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The loans table with exact redeliveries collapsed, written as a new table."""
    snapshot = write_snapshot(
        spark, {"loans": distinct_rows(read_table(spark, root, "loans"))}, path=out, base=root, purpose="dedupe-loans"
    )
    return read_table(spark, snapshot, "loans")


def record_returns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loans after applying the latest return-date change of each loan."""
    updated = returns.record_returns(read_table(spark, root, "loans"), read_table(spark, root, "loan_changes"))
    snapshot = write_snapshot(spark, {"loans": updated}, path=out, base=root, purpose="record-returns")
    return read_table(spark, snapshot, "loans")


def change_set(spark: SparkSession, root: str) -> DataFrame:
    """Before and after return dates of every loan the change feed touches."""
    return returns.change_set(read_table(spark, root, "loans"), read_table(spark, root, "loan_changes"))


def release_returned_items(
    spark: SparkSession, root: str, cutoff: dt.date | str = returns.DEFAULT_CUTOFF, out: str | None = None
) -> DataFrame:
    """The catalogue after the update trigger releases returned items."""
    catalogue = returns.release_returned_items(
        read_table(spark, root, "catalogue"),
        read_table(spark, root, "loans"),
        read_table(spark, root, "loan_changes"),
        cutoff,
    )
    snapshot = write_snapshot(spark, {"catalogue": catalogue}, path=out, base=root, purpose="release-items")
    return read_table(spark, snapshot, "catalogue")


def release_items_first_return(
    spark: SparkSession, root: str, cutoff: dt.date | str = returns.DEFAULT_CUTOFF
) -> DataFrame:
    """The catalogue after the release rule that also counts first returns."""
    return returns.release_returned_items(
        read_table(spark, root, "catalogue"),
        read_table(spark, root, "loans"),
        read_table(spark, root, "loan_changes"),
        cutoff,
        include_first_return=True,
    )


def process_returns(
    spark: SparkSession, root: str, cutoff: dt.date | str = returns.DEFAULT_CUTOFF, out: str | None = None
) -> DataFrame:
    """Apply the change feed to loans, release items, write both tables together.

    Returns the status changes: ``item_id, old_status, new_status``.
    """
    loans = read_table(spark, root, "loans")
    catalogue = read_table(spark, root, "catalogue")
    changes = read_table(spark, root, "loan_changes")
    checkpoint_root(spark)
    released = returns.released_items(catalogue, loans, changes, cutoff).checkpoint(eager=True)
    snapshot = write_snapshot(
        spark,
        {
            "loans": returns.record_returns(loans, changes),
            "catalogue": returns.set_available(catalogue, released),
            "status_changes": returns.status_changes(catalogue, released),
        },
        path=out, base=root,
        purpose="process-returns",
    )
    return _read_back(spark, snapshot, "status_changes")


def replay_return_batches(
    spark: SparkSession, root: str, cutoff: dt.date | str = returns.DEFAULT_CUTOFF, out: str | None = None
) -> DataFrame:
    """Replay the change feed one day at a time with the release rule per day.

    Returns ``item_id, released_on``; writes the final loans and catalogue.
    """
    loans = read_table(spark, root, "loans")
    catalogue = read_table(spark, root, "catalogue")
    changes = read_table(spark, root, "loan_changes")
    checkpoint_root(spark)
    released = returns.replay_return_batches(catalogue, loans, changes, cutoff).checkpoint(eager=True)
    snapshot = write_snapshot(
        spark,
        {
            "loans": returns.record_returns(loans, changes),
            "catalogue": returns.set_available(catalogue, released),
            "releases": released,
        },
        path=out, base=root,
        purpose="replay-returns",
    )
    return _read_back(spark, snapshot, "releases")


# ---------------------------------------------------------------- fines


def _new_fines(
    spark: SparkSession, root: str, existing: DataFrame, rate: Decimal | str | None
) -> tuple[DataFrame, int]:
    """Checked new fines of the late returns that have none, and the last key issued with them."""
    last = last_issued_key(spark, root, "fine_repayments", existing, "fine_id")
    loans = read_table(spark, root, "loans")
    new_fines = fines.missing_fines(loans, existing, last, rate)
    known = new_fines.join(loans.select("loan_id"), "loan_id", "left_semi")
    issued, keys, highest = known.agg(F.count("*"), F.countDistinct("fine_id"), F.max("fine_id")).first()
    if not new_fines.count() == issued == keys == (highest or last) - last:
        raise RuntimeError("new fines need keys of their own, without gaps, and loans that exist")
    return new_fines, last + issued


def issue_missing_fines(
    spark: SparkSession, root: str, rate: Decimal | str = DEFAULT_RATE, out: str | None = None
) -> DataFrame:
    """Fines under new keys for loans that came back late and have none, appended to the fines table.

    Run again on its own snapshot, the job issues nothing.
    """
    existing = read_table(spark, root, "fine_repayments")
    new_fines, last = _new_fines(spark, root, existing, rate)
    snapshot = write_snapshot(
        spark,
        {"fine_repayments": existing.unionByName(new_fines), "issued_fines": new_fines},
        path=out, base=root,
        purpose="issue-fines",
        high_water={"fine_repayments": last},
    )
    return _read_back(spark, snapshot, "issued_fines")


def record_repayments(
    spark: SparkSession, root: str, batch: DataFrame | str, as_of=None, out: str | None = None
) -> DataFrame:
    """Record a batch of repayments on the fines they pay, and keep those that pay none.

    ``batch`` (a DataFrame or the path of a Parquet table) has ``payment_id, loan_id, amount_repaid,
    date_of_repayment, repayment_method``.  Returns the fines afterwards.  Batches that follow each other in
    time can be recorded one by one or together.
    """
    existing = read_table(spark, root, "fine_repayments")
    payments = spark.read.parquet(batch) if isinstance(batch, str) else batch
    matched, unknown = repayments.split_repayments(payments, existing)
    snapshot = write_snapshot(
        spark,
        {"fine_repayments": repayments.record_repayments(existing, matched, as_of), "unknown_repayments": unknown},
        path=out, base=root,
        purpose="record-repayments",
    )
    return read_table(spark, snapshot, "fine_repayments")


def nightly_update(
    spark: SparkSession, root: str, as_of=None, rate: Decimal | str = DEFAULT_RATE, out: str | None = None
) -> DataFrame:
    """Refresh overdue columns, fine balances and item statuses, and issue missing fines, all in one snapshot.

    Returns every row added or changed.  Run again on its own snapshot, the job changes nothing.
    """
    loans = read_table(spark, root, "loans")
    catalogue = read_table(spark, root, "catalogue")
    existing = read_table(spark, root, "fine_repayments")
    new_fines, last = _new_fines(spark, root, existing, rate)
    statuses = upkeep.refreshed_statuses(catalogue, loans, as_of)
    snapshot = write_snapshot(
        spark,
        {
            "loans": fines.assess_loans(loans, as_of, rate),
            "fine_repayments": fines.repayment_balance(existing, as_of).unionByName(new_fines),
            "catalogue": statuses.withColumn("current_status", F.col("new_status")).drop("new_status"),
            "nightly_changes": upkeep.nightly_changes(loans, existing, new_fines, statuses, as_of, rate),
        },
        path=out, base=root,
        purpose="nightly-update",
        high_water={"fine_repayments": last},
    )
    return _read_back(spark, snapshot, "nightly_changes")


def apply_daily_feeds(
    spark: SparkSession,
    root: str,
    as_of=None,
    rate: Decimal | str = DEFAULT_RATE,
    cutoff: dt.date | str = returns.DEFAULT_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """Bring the library up to date with all feeds of a day, in one snapshot of its five tables.

    Returns are recorded and items released, members' details updated, requested members
    removed with their loans and fines, applicants registered, and the nightly update done, each step
    on what the one before left.  The snapshot also holds ``registrations``, with the rule that
    turned an applicant away, and ``refused_removals``, with the reason.  Returns, for each table,
    how many rows there were and are, and how many were added, removed and changed.

    The loans are written twice: once when the feeds are applied, as several later steps
    read them, and once at the end.  The first copy is removed again.
    """
    checkpoint_root(spark)
    loans, catalogue = read_table(spark, root, "loans"), read_table(spark, root, "catalogue")
    archived, existing = read_table(spark, root, "archived_members"), read_table(spark, root, "fine_repayments")
    changes = read_table(spark, root, "loan_changes")
    members = member_ops.update_member_details(
        read_table(spark, root, "members"), read_table(spark, root, "member_updates")
    ).checkpoint()
    matched = removal.matched_members(members, read_table(spark, root, "removal_requests"))
    refused = removal.archive_conflicts(matched, archived).checkpoint()
    deleted = matched.join(refused.select("member_id"), "member_id", "left_anti").checkpoint()
    fed = write_snapshot(
        spark,
        {
            "members": members.join(deleted.select("member_id"), "member_id", "left_anti"),
            "archived_members": archived.unionByName(removal.archive_rows(deleted, archived)),
            "loans": removal.surviving_loans(returns.record_returns(loans, changes), deleted),
            "fine_repayments": removal.surviving_fines(existing, loans, deleted),
            "catalogue": returns.set_available(catalogue, returns.released_items(catalogue, loans, changes, cutoff)),
        },
        base=root,
        purpose="daily-feeds-applied",
    )
    try:
        members, loans, existing = (read_table(spark, fed, t) for t in ("members", "loans", "fine_repayments"))
        last_member = last_issued_key(spark, fed, "members", members, "member_id")
        outcomes, new_members = member_ops.register_members(read_table(spark, root, "applicants"), members, last_key=last_member)
        new_fines, last_fine = _new_fines(spark, fed, existing, rate)
        statuses = upkeep.refreshed_statuses(read_table(spark, fed, "catalogue"), loans, as_of)
        snapshot = write_snapshot(
            spark,
            {
                "members": members.unionByName(new_members),
                "archived_members": read_table(spark, fed, "archived_members"),
                "loans": fines.assess_loans(loans, as_of, rate),
                "fine_repayments": fines.repayment_balance(existing, as_of).unionByName(new_fines),
                "catalogue": statuses.withColumn("current_status", F.col("new_status")).drop("new_status"),
                "registrations": outcomes,
                "refused_removals": refused,
            },
            path=out, base=root,
            purpose="daily-feeds",
            high_water={"members": max(last_member, high_water(new_members, "member_id")), "fine_repayments": last_fine},
        )
    finally:
        remove_own(spark, fed)
    counts = []
    for table in ("members", "catalogue", "loans", "fine_repayments", "archived_members"):
        before, after = read_table(spark, root, table), read_table(spark, snapshot, table)
        found = differences.change_counts(before, after, KEYS[table], copies=table == "loans")
        counts.append(found.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- removals


def delete_members(spark: SparkSession, root: str) -> DataFrame:
    """Members left after the removal requests."""
    return removal.delete_members(read_table(spark, root, "members"), read_table(spark, root, "removal_requests"))


def archive_deleted_members(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive rows for the requested members, appended to the archive table."""
    archived = read_table(spark, root, "archived_members")
    deleted = removal.matched_members(read_table(spark, root, "members"), read_table(spark, root, "removal_requests"))
    new_rows = removal.archive_rows(deleted, archived)
    snapshot = write_snapshot(
        spark,
        {"archived_members": archived.unionByName(new_rows), "archive_additions": new_rows},
        path=out, base=root,
        purpose="archive-members",
    )
    return _read_back(spark, snapshot, "archive_additions")


def archive_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Requested members whose archive row would repeat an archived e-mail."""
    deleted = removal.matched_members(read_table(spark, root, "members"), read_table(spark, root, "removal_requests"))
    return removal.archive_conflicts(deleted, read_table(spark, root, "archived_members"))


def cascade_delete(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loans and fines removed with the requested members; writes the survivors."""
    loans = read_table(spark, root, "loans")
    fine_rows = read_table(spark, root, "fine_repayments")
    deleted = removal.matched_members(
        read_table(spark, root, "members"), read_table(spark, root, "removal_requests")
    ).select("member_id")
    snapshot = write_snapshot(
        spark,
        {
            "loans": removal.surviving_loans(loans, deleted),
            "fine_repayments": removal.surviving_fines(fine_rows, loans, deleted),
            "removed_rows": removal.cascade_delete(loans, fine_rows, deleted),
        },
        path=out, base=root,
        purpose="cascade-delete",
    )
    return _read_back(spark, snapshot, "removed_rows")


def restrict_delete(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loans blocking the deletion under the restrict policy.

    When nothing blocks, the members are deleted and archived in a new
    snapshot.  When a loan blocks, or the archive would hold an e-mail twice,
    nothing is written.
    """
    checkpoint_root(spark)
    members = read_table(spark, root, "members")
    requests = read_table(spark, root, "removal_requests")
    blockers = removal.restrict_delete(members, requests, read_table(spark, root, "loans")).checkpoint(eager=True)
    archived = read_table(spark, root, "archived_members")
    deleted = removal.matched_members(members, requests)
    if blockers.isEmpty() and removal.archive_conflicts(deleted, archived).isEmpty():
        write_snapshot(
            spark,
            {
                "members": removal.delete_members(members, requests),
                "archived_members": archived.unionByName(removal.archive_rows(deleted, archived)),
            },
            path=out, base=root,
            purpose="restrict-delete",
            high_water={"members": last_issued_key(spark, root, "members", members, "member_id")},
        )
    return blockers


def remove_members(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete, archive and cascade the requested members; refuse archive conflicts.

    Returns one row per requested member: outcome, new archive key, and the
    numbers of loans and fines removed with it.
    """
    checkpoint_root(spark)
    members = read_table(spark, root, "members")
    archived = read_table(spark, root, "archived_members")
    loans = read_table(spark, root, "loans")
    fine_rows = read_table(spark, root, "fine_repayments")
    matched = removal.matched_members(members, read_table(spark, root, "removal_requests"))
    refused = removal.archive_conflicts(matched, archived).select("member_id")
    deleted = matched.join(refused, "member_id", "left_anti").checkpoint(eager=True)
    keyed = removal.archive_rows_keyed(deleted, archived).checkpoint(eager=True)
    new_archive = keyed.drop("old_member_id")
    removed_rows = removal.cascade_delete(loans, fine_rows, deleted)
    counts = removed_rows.groupBy("member_id").agg(
        F.sum((F.col("table_name") == "loans").cast("long")).alias("loans_removed"),
        F.sum((F.col("table_name") == "fine_repayments").cast("long")).alias("fines_removed"),
    )
    archive_ids = keyed.select(F.col("old_member_id").alias("member_id"), F.col("member_id").alias("archive_id"))
    outcome = (
        matched.select("member_id")
        .join(archive_ids, "member_id", "left")
        .join(counts, "member_id", "left")
        .select(
            "member_id",
            F.when(F.col("archive_id").isNull(), F.lit("refused")).otherwise(F.lit("removed")).alias("outcome"),
            "archive_id",
            F.coalesce("loans_removed", F.lit(0)).cast("long").alias("loans_removed"),
            F.coalesce("fines_removed", F.lit(0)).cast("long").alias("fines_removed"),
        )
    )
    snapshot = write_snapshot(
        spark,
        {
            "members": members.join(deleted.select("member_id"), "member_id", "left_anti"),
            "archived_members": archived.unionByName(new_archive),
            "loans": removal.surviving_loans(loans, deleted),
            "fine_repayments": removal.surviving_fines(fine_rows, loans, deleted),
            "removal_outcomes": outcome,
        },
        path=out, base=root,
        purpose="remove-members",
        # Keys of removed members are never issued again.
        high_water={"members": last_issued_key(spark, root, "members", members, "member_id")},
    )
    return _read_back(spark, snapshot, "removal_outcomes")


def replay_removal_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply removal requests one by one in time order; returns each request's outcome."""
    members = read_table(spark, root, "members")
    archived = read_table(spark, root, "archived_members")
    loans = read_table(spark, root, "loans")
    fine_rows = read_table(spark, root, "fine_repayments")
    outcomes, removals = removal.replay_removal_requests(
        members, read_table(spark, root, "removal_requests"), archived
    )
    gone = members.join(removals, "member_id", "inner")
    new_archive = removal.archive_rows_keyed(
        gone, archived, ("requested_at", "request_id", "old_member_id"), high_water(archived, KEYS["archived_members"])
    ).drop("old_member_id")
    snapshot = write_snapshot(
        spark,
        {
            "members": members.join(removals.select("member_id"), "member_id", "left_anti"),
            "archived_members": archived.unionByName(new_archive),
            "loans": removal.surviving_loans(loans, removals),
            "fine_repayments": removal.surviving_fines(fine_rows, loans, removals),
            "request_outcomes": outcomes,
        },
        path=out, base=root,
        purpose="replay-removals",
        high_water={"members": last_issued_key(spark, root, "members", members, "member_id")},
    )
    return _read_back(spark, snapshot, "request_outcomes")

"""Structured Streaming versions of the change-feed jobs.

Each job reads one table as a stream (``stream_table``), keeps its progress in
a checkpoint under ``state_dir`` and writes its output there.  Running a job
again with the same ``state_dir`` resumes where it stopped: the checkpoint
records which input files were consumed, stateful operators keep their state,
and every micro-batch writes to a folder named by its batch id (overwritten
if the batch is replayed after a failure), so nothing is applied twice and
nothing is lost.  Each job runs with ``trigger(availableNow=True)``: it
processes everything present, then stops; a scheduler or a long-running
trigger can drive it continuously instead.

Jobs whose result must equal a batch job keep the smallest state that makes
that true: the latest event per key (a ``max`` over a struct, which is
unaffected by arrival order and redelivery), the set of keys already seen, or
the high-water mark of issued keys.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.dates import parse_date
from shelfmark.functions.text import collation_key
from shelfmark.operators import fines, members, removal, returns
from shelfmark.operators.identity import high_water
from shelfmark.schema import ARCHIVED_COLUMNS, LOANS, MEMBERS
from shelfmark.session import checkpoint_root, new_work_dir
from shelfmark.sources.fs import list_names, read_text, write_text
from shelfmark.sources.snapshot import is_snapshot, last_issued_key, write_snapshot
from shelfmark.sources.tables import read_table, stream_table

BatchFn = Callable[[DataFrame, int], None]


def _state(spark: SparkSession, state_dir: str | None, job: str) -> str:
    return (state_dir or new_work_dir(spark, f"stream-{job}")).rstrip("/")


def _await(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def _run_sink(df: DataFrame, state: str, sink: str, output_mode: str = "append") -> None:
    """Write a stream to a Parquet file sink (exactly-once through its log)."""
    query = (
        df.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("checkpointLocation", f"{state}/_checkpoint/{sink}")
        .trigger(availableNow=True)
        .start(f"{state}/{sink}")
    )
    _await(query)


def _run_batches(df: DataFrame, state: str, name: str, fn: BatchFn, output_mode: str = "append") -> None:
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(fn)
        .option("checkpointLocation", f"{state}/_checkpoint/{name}")
        .trigger(availableNow=True)
        .start()
    )
    _await(query)


def _batch_writer(folder: str) -> BatchFn:
    """Write each micro-batch to ``folder/batch=<id>``; a replayed batch overwrites itself."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return write


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not list_names(spark, folder):
        return spark.createDataFrame([], f"{schema}, batch int")
    return spark.read.parquet(folder)


def _merged(spark: SparkSession, root: str, state: str, table: str, updated: DataFrame) -> DataFrame:
    """``updated``, stored as the current ``table`` once all micro-batches so far are merged into it.

    The table is a snapshot, so a reader never sees half of a merge.  A run that
    brought no new micro-batch returns the one stored before.
    """
    prefix = f"{len(list_names(spark, f'{state}/latest')):09d}-"
    stored = [f"{state}/merged/{n}" for n in list_names(spark, f"{state}/merged") if n.startswith(prefix)]
    snapshot = next((path for path in stored if is_snapshot(spark, path)), None) or write_snapshot(
        spark, {table: updated}, path=f"{state}/merged/{prefix}{uuid.uuid4().hex[:8]}", base=root
    )
    return read_table(spark, snapshot, table)


# ---------------------------------------------------------------- stateless


def stream_fine_balances(
    spark: SparkSession, root: str, as_of=None, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Fine balances kept current as fine rows arrive (a stateless projection)."""
    state = _state(spark, state_dir, "fine-balances")
    source = stream_table(spark, root, "fine_repayments", max_files_per_trigger)
    _run_sink(fines.repayment_balance(source, as_of), state, "balances")
    return spark.read.parquet(f"{state}/balances")


# ---------------------------------------------------------------- keyed state


def stream_loans_on_date(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of distinct loans per loan date.

    The stream remembers every loan id it has counted (state grows with the
    number of loans; RocksDB keeps it on disk), so a redelivered loan is
    never counted twice, however late it arrives.
    """
    state = _state(spark, state_dir, "loans-on-date")
    source = stream_table(spark, root, "loans", max_files_per_trigger).select("loan_id", "loan_date")
    counts = source.dropDuplicates(["loan_id"]).groupBy("loan_date").agg(F.count(F.lit(1)).alias("loans"))
    _run_batches(counts, state, "counts", _batch_writer(f"{state}/counts"), output_mode="update")
    latest = _read_batches(spark, f"{state}/counts", "loan_date date, loans long")
    return latest.groupBy("loan_date").agg(F.max(F.struct("batch", "loans")).alias("_c")).select(
        "loan_date", F.col("_c.loans").cast("long").alias("loans")
    )


def _latest_returns_state(spark: SparkSession, root: str, state: str, max_files: int | None) -> DataFrame:
    source = stream_table(spark, root, "loan_changes", max_files)
    latest = source.groupBy("loan_id").agg(
        F.max(F.struct("changed_at", "change_id", "new_return_date")).alias("_latest")
    )
    _run_batches(latest, state, "latest", _batch_writer(f"{state}/latest"), output_mode="update")
    rows = _read_batches(
        spark,
        f"{state}/latest",
        "loan_id long, _latest struct<changed_at:timestamp_ntz,change_id:long,new_return_date:date>",
    )
    return rows.select(
        "loan_id",
        F.col("_latest.changed_at").alias("changed_at"),
        F.col("_latest.change_id").alias("change_id"),
        F.col("_latest.new_return_date").alias("new_return_date"),
    )


def stream_record_returns(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Loans kept current from the return-date feed.

    The stream keeps the latest event per loan (a late event never overrides
    a later-stamped one; a redelivered one changes nothing) and writes the
    updated entries per micro-batch.  When all input is read, they are merged into
    the loans by ``loan_id`` and the table is stored, once per run.
    """
    state = _state(spark, state_dir, "record-returns")
    latest = _latest_returns_state(spark, root, state, max_files_per_trigger)
    return _merged(spark, root, state, "loans", returns.record_returns(read_table(spark, root, "loans"), latest))


def stream_member_updates(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Members kept current from the feed of last-name and phone changes.

    The stream keeps, per member, the highest-seq valid update seen so far,
    so arrival order does not matter and replays change nothing.  When all input is read,
    they are merged into the members by ``member_id`` and the table is stored.
    """
    state = _state(spark, state_dir, "member-updates")
    source = stream_table(spark, root, "member_updates", max_files_per_trigger)
    latest = members.latest_member_updates(source)
    _run_batches(latest, state, "latest", _batch_writer(f"{state}/latest"), output_mode="update")
    rows = _read_batches(
        spark,
        f"{state}/latest",
        "member_id long, _u struct<seq:long,last_name:string,telephone_number:string>",
    )
    merged = rows.groupBy("member_id").agg(F.max("_u").alias("_u"))
    return _merged(spark, root, state, "members", members.apply_member_updates(read_table(spark, root, "members"), merged))


def stream_validate_loans(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validate arriving loans: clean rows to one table, broken rows (with the
    rule and column) to a quarantine.  Rows identical to one already seen are
    dropped; member and item keys are checked against the static tables."""
    state = _state(spark, state_dir, "validate-loans")
    source = stream_table(spark, root, "loans", max_files_per_trigger).dropDuplicates()
    member_ids = read_table(spark, root, "members").select("member_id").distinct().withColumn("_m", F.lit(True))
    item_ids = read_table(spark, root, "catalogue").select("item_id").distinct().withColumn("_c", F.lit(True))
    checked = source.join(member_ids, "member_id", "left").join(item_ids, "item_id", "left")

    def rule(name: str, column: str, broken) -> F.Column:
        return F.when(broken, F.struct(F.lit(name).alias("rule"), F.lit(column).alias("column_name")))

    rules = [rule("not_null", c, F.col(c).isNull()) for c in ("loan_id", "member_id", "item_id", "loan_date", "due_date")]
    rules += [
        rule("foreign_key", "member_id", F.col("member_id").isNotNull() & F.col("_m").isNull()),
        rule("foreign_key", "item_id", F.col("item_id").isNotNull() & F.col("_c").isNull()),
    ]
    tagged = checked.withColumn("_broken", F.filter(F.array(*rules), lambda x: x.isNotNull())).select(
        *LOANS.names, "_broken"
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # one pass over the source and its state for both outputs
        batch.filter(F.size("_broken") == 0).drop("_broken").write.mode("overwrite").parquet(
            f"{state}/clean/batch={batch_id}"
        )
        batch.filter(F.size("_broken") > 0).select("loan_id", F.inline("_broken")).write.mode("overwrite").parquet(
            f"{state}/quarantine/batch={batch_id}"
        )
        batch.unpersist()

    _run_batches(tagged, state, "validate", split)
    quarantine = _read_batches(spark, f"{state}/quarantine", "loan_id long, rule string, column_name string")
    return quarantine.select("loan_id", "rule", "column_name").distinct()


def stream_release_items(
    spark: SparkSession,
    root: str,
    cutoff=returns.DEFAULT_CUTOFF,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Release items from the live return-date feed, one event per update.

    An item is released if an event corrected a return date (old and new both set and
    different), its status may change and, with all changes so far, one of its loans was
    returned after the cutoff.  Releases are appended to a status table under
    ``state_dir``: ``item_id, current_status, batch``, each item once.  Only where a later change
    takes that last return back does the item get another row, with a null status.

    The stream notes which items each micro-batch is about.  A run decides
    about those alone, so it needs the loans of no other items, and the result doesn't
    depend on how the feed was split.
    """
    state = _state(spark, state_dir, "release-items")
    corrects = F.coalesce(F.col("old_return_date") != F.col("new_return_date"), F.lit(False))

    def note(batch: DataFrame, batch_id: int) -> None:
        items = batch.groupBy("item_id").agg(F.max(corrects).alias("corrected"))
        items.write.mode("overwrite").parquet(f"{state}/touched/batch={batch_id}")

    _run_batches(stream_table(spark, root, "loan_changes", max_files_per_trigger), state, "touched", note)
    done = _committed(spark, state)
    decided = done[-1]["batch"] if done else -1
    last = max([int(n.split("=")[1]) for n in list_names(spark, f"{state}/touched")], default=-1)
    if last > decided:
        checkpoint_root(spark)
        touched = _read_batches(spark, f"{state}/touched", "item_id long, corrected boolean")
        open_items = (
            touched.groupBy("item_id").agg(F.max("corrected").alias("corrected"), F.max("batch").alias("batch"))
            .filter(F.col("corrected") & (F.col("batch") > decided)).select("item_id").checkpoint()
        )
        own_loans = read_table(spark, root, "loans").join(open_items, "item_id", "left_semi")
        updated = returns.record_returns(own_loans, read_table(spark, root, "loan_changes"))
        recent = updated.filter(F.col("return_date") > F.lit(parse_date(cutoff))).select("item_id")
        releasable = read_table(spark, root, "catalogue").filter(returns.releasable_status()).select("item_id")
        released = open_items.join(releasable, "item_id", "left_semi").join(recent, "item_id", "left_semi")
        news = (
            open_items.join(released.withColumn("current_status", F.lit(returns.AVAILABLE)), "item_id", "left")
            .join(_released(spark, done).withColumnRenamed("current_status", "_before"), "item_id", "left")
            .filter(~F.col("current_status").eqNullSafe(F.col("_before")))
            .select("item_id", "current_status", F.lit(last).alias("batch"))
        )
        path = f"{state}/statuses/{last:012d}-{uuid.uuid4().hex[:8]}"
        news.write.parquet(path)
        _commit(spark, state, last, {"statuses": path})
    return _released(spark, _committed(spark, state))


def _released(spark: SparkSession, done: list[dict]) -> DataFrame:
    """The released items in the status table's committed parts."""
    if not done:
        return spark.createDataFrame([], "item_id long, current_status string")
    rows = spark.read.parquet(*[d["statuses"] for d in done])
    latest = rows.groupBy("item_id").agg(F.max_by("current_status", "batch").alias("current_status"))
    return latest.filter(F.col("current_status").isNotNull())


def stream_archive_members(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stage archive rows for members named by arriving removal requests.

    Keys and e-mail uniqueness are left to the batch archive job; the stream
    remembers staged members, so none is staged twice.
    """
    state = _state(spark, state_dir, "archive-members")
    people = read_table(spark, root, "members")
    requests = stream_table(spark, root, "removal_requests", max_files_per_trigger)
    by_id = requests.filter(F.col("member_id").isNotNull()).select("member_id").join(people, "member_id")
    by_name = (
        requests.filter(F.col("last_name").isNotNull())
        .select(collation_key("last_name").alias("_name"))
        .dropDuplicates(["_name"])
        .join(people.withColumn("_name", collation_key("last_name")), "_name")
        .drop("_name")
    )
    staged = (
        by_id.select(F.col("member_id").alias("old_member_id"), *ARCHIVED_COLUMNS)
        .unionByName(by_name.select(F.col("member_id").alias("old_member_id"), *ARCHIVED_COLUMNS))
        .dropDuplicates(["old_member_id"])
    )
    _run_sink(staged, state, "staged")
    return spark.read.parquet(f"{state}/staged")


# ---------------------------------------------------------------- ordered


def _committed(spark: SparkSession, state: str) -> list[dict]:
    """Manifests of committed micro-batches, in batch order."""
    names = [n for n in list_names(spark, f"{state}/commits") if n.endswith(".json")]
    done = [json.loads(read_text(spark, f"{state}/commits/{n}")) for n in names]
    return sorted(done, key=lambda d: d["batch"])


def _commit(spark: SparkSession, state: str, batch_id: int, manifest: dict) -> None:
    write_text(spark, f"{state}/commits/{batch_id:012d}.json", json.dumps({"batch": batch_id, **manifest}))


def stream_register_members(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Register applications as they arrive (in seq order), equal to the batch job.

    Each micro-batch is registered against the stored members plus every
    member accepted by earlier micro-batches, with keys after the high-water
    mark kept in the commit of the previous batch.  A batch is committed by a
    manifest written after its rows; a replayed committed batch is skipped,
    so issued keys and salts never change.
    """
    state = _state(spark, state_dir, "register-members")
    base = read_table(spark, root, "members")
    base_high = last_issued_key(spark, root, "members", base, "member_id")

    def register(batch: DataFrame, batch_id: int) -> None:
        done = _committed(spark, state)
        if any(d["batch"] == batch_id for d in done):
            return
        # Members accepted by earlier micro-batches, read in one scan.
        current = base
        if done:
            current = base.unionByName(spark.read.parquet(*[d["members"] for d in done]).select(*MEMBERS.names))
        last = max([base_high] + [d["high_water"] for d in done])
        outcomes, new_rows = members.register_members(batch, current, last_key=last)
        rows_path = f"{state}/members/batch={batch_id}"
        new_rows.write.mode("overwrite").parquet(rows_path)
        outcomes.write.mode("overwrite").parquet(f"{state}/outcomes/batch={batch_id}")
        issued = spark.read.parquet(rows_path).agg(F.max("member_id")).first()[0]
        _commit(spark, state, batch_id, {"members": rows_path, "high_water": max(last, issued or 0)})

    source = stream_table(spark, root, "applicants", max_files_per_trigger)
    _run_batches(source, state, "register", register)
    committed = [d["batch"] for d in _committed(spark, state)]
    if not committed:
        return spark.createDataFrame([], members.OUTCOME_SCHEMA)
    return spark.read.parquet(*[f"{state}/outcomes/batch={b}" for b in committed])


def current_members(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """The members table with every member registered by the stream appended."""
    base = read_table(spark, root, "members")
    done = _committed(spark, state_dir.rstrip("/"))
    if not done:
        return base
    return base.unionByName(spark.read.parquet(*[d["members"] for d in done]).select(*MEMBERS.names))


def _request_time(row) -> list | None:
    """A request's place in time order, as stored in a commit manifest."""
    if row is None or row[0] is None:
        return None
    return [row[0].isoformat(timespec="microseconds"), int(row[1])]


def stream_removal_requests(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process removal requests as they arrive, equal to replaying them in time order.

    A request depends only on the requests before it in (requested_at,
    request_id) order.  When a micro-batch holds only requests after every
    staged one (the usual case), the outcomes so far stand, and the batch is
    replayed on the tables the previous batch left: its cost follows the
    batch.  When a batch reaches back in time, the outcomes of all staged
    requests are derived again from the original tables, then the four
    tables are written as a new snapshot either way.
    """
    state = _state(spark, state_dir, "removal-requests")
    members_df = read_table(spark, root, "members")
    archived = read_table(spark, root, "archived_members")
    loans = read_table(spark, root, "loans")
    fine_rows = read_table(spark, root, "fine_repayments")

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = _committed(spark, state)
        if any(d["batch"] == batch_id for d in done):
            return
        batch_path = f"{state}/requests/batch={batch_id}"
        batch.write.mode("overwrite").parquet(batch_path)
        arrived = spark.read.parquet(batch_path)
        order = F.struct("requested_at", "request_id")
        bounds = arrived.agg(F.min(order).alias("first"), F.max(order).alias("last")).first()
        first, last = _request_time(bounds["first"]), _request_time(bounds["last"])
        previous = done[-1] if done else None
        in_order = previous is not None and previous.get("last") is not None and first is not None
        in_order = in_order and first > previous["last"]
        if in_order:
            # Everything staged comes first: replay the batch on the tables it left.
            before = previous["snapshot"]
            members_now = read_table(spark, before, "members")
            archived_now = read_table(spark, before, "archived_members")
            loans_now = read_table(spark, before, "loans")
            fines_now = read_table(spark, before, "fine_repayments")
            new_outcomes, removals = removal.replay_removal_requests(members_now, arrived, archived_now)
            outcomes = spark.read.parquet(f"{before}/request_outcomes.parquet").unionByName(new_outcomes)
        else:
            members_now, archived_now, loans_now, fines_now = members_df, archived, loans, fine_rows
            staged = spark.read.parquet(*([d["requests"] for d in done] + [batch_path]))
            outcomes, removals = removal.replay_removal_requests(members_now, staged, archived_now)
        gone = members_now.join(removals, "member_id", "inner")
        new_archive = removal.archive_rows_keyed(
            gone, archived_now, ("requested_at", "request_id", "old_member_id"), high_water(archived_now, "member_id")
        ).drop("old_member_id")
        snapshot = write_snapshot(
            spark,
            {
                "members": members_now.join(removals.select("member_id"), "member_id", "left_anti"),
                "archived_members": archived_now.unionByName(new_archive),
                "loans": removal.surviving_loans(loans_now, removals),
                "fine_repayments": removal.surviving_fines(fines_now, loans_now, removals),
                "request_outcomes": outcomes,
            },
            path=f"{state}/snapshots/batch={batch_id}-{uuid.uuid4().hex[:8]}",
            purpose="removal-requests",
            base=root,
        )
        latest = max([t for t in (last, previous.get("last") if previous else None) if t is not None], default=None)
        _commit(spark, state, batch_id, {"requests": batch_path, "snapshot": snapshot, "last": latest})

    source = stream_table(spark, root, "removal_requests", max_files_per_trigger)
    _run_batches(source, state, "removals", apply)
    done = _committed(spark, state)
    if not done:
        return spark.createDataFrame([], "request_id long, outcome string, members_removed long")
    return spark.read.parquet(f"{done[-1]['snapshot']}/request_outcomes.parquet")


# Reference SQL (DuckDB) for the final results of the streams that equal a
# batch computation over the whole input.
STREAM_LOANS_ON_DATE_SQL = """
SELECT loan_date, count(DISTINCT loan_id) AS loans FROM loans GROUP BY loan_date
"""

STREAM_VALIDATE_LOANS_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT DISTINCT loan_id, 'not_null' AS rule, 'loan_id' AS column_name FROM l WHERE loan_id IS NULL
UNION SELECT DISTINCT loan_id, 'not_null', 'member_id' FROM l WHERE member_id IS NULL
UNION SELECT DISTINCT loan_id, 'not_null', 'item_id' FROM l WHERE item_id IS NULL
UNION SELECT DISTINCT loan_id, 'not_null', 'loan_date' FROM l WHERE loan_date IS NULL
UNION SELECT DISTINCT loan_id, 'not_null', 'due_date' FROM l WHERE due_date IS NULL
UNION SELECT DISTINCT loan_id, 'foreign_key', 'member_id' FROM l
      WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
UNION SELECT DISTINCT loan_id, 'foreign_key', 'item_id' FROM l
      WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM catalogue WHERE item_id IS NOT NULL)
"""

STREAM_RELEASE_ITEMS_SQL = f"""WITH {returns.CHANGE_CTES}
SELECT DISTINCT ev.item_id, 'Available' AS current_status
FROM ev JOIN catalogue c ON c.item_id = ev.item_id
WHERE ev.old_return_date IS NOT NULL AND ev.new_return_date IS NOT NULL
  AND ev.old_return_date <> ev.new_return_date
  AND lower(rtrim(c.current_status)) IN ('on loan', 'overdue')
  AND EXISTS (SELECT 1 FROM upd u WHERE u.item_id = c.item_id AND u.return_date > DATE '2023-01-01')
"""

STREAM_ARCHIVE_MEMBERS_SQL = """
SELECT m.member_id AS old_member_id, m.first_name, m.last_name, m.address_line1, m.address_line2,
       m.postcode, m.city, m.date_of_birth, m.email_address, m.telephone_number, m.membership_end_date
FROM members m
WHERE m.member_id IN (SELECT member_id FROM removal_requests WHERE member_id IS NOT NULL)
   OR lower(rtrim(m.last_name)) IN (SELECT lower(rtrim(last_name)) FROM removal_requests WHERE last_name IS NOT NULL)
"""

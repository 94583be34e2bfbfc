"""Return-date changes and the item-release rule that follows them.

A return-date update takes, per loan, the latest change event (by
``changed_at`` then ``change_id``).  The latest event is a ``max`` over a
struct, which Spark aggregates map-side and which is unaffected by redelivered
copies, so the change feed is never de-duplicated by a separate shuffle.

The release rule pairs before and after images of *any* two changed loans of
the same item.  Joining the change set with itself per item would produce
n x n rows for an item with n changed loans; instead each item keeps the
min and max of both images, and an unequal non-null pair exists exactly when
both images are non-empty and ``min_after != max_before or max_after !=
min_before``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.dates import parse_date
from shelfmark.functions.text import collation_key
from shelfmark.operators.dedupe import distinct_loans
from shelfmark.schema import CATALOGUE, LOANS

DEFAULT_CUTOFF = "2023-01-01"
RELEASABLE = ("on loan", "overdue")
AVAILABLE = "Available"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per loan, the new return date of its latest event."""
    return changes.groupBy("loan_id").agg(
        F.max(F.struct("changed_at", "change_id", "new_return_date")).alias("_latest")
    ).select("loan_id", F.col("_latest.new_return_date").alias("after_return_date"))


def record_returns(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Loans with return dates set by their latest change; other columns untouched.

    Both sides are hash-partitioned on ``loan_id`` (the de-duplication and
    the aggregation), so the join adds no shuffle.
    """
    latest = latest_changes(changes).withColumn("_matched", F.lit(True))
    joined = distinct_loans(loans).join(latest, "loan_id", "left")
    # A cancelled return sets the date to null, so the match flag comes from
    # the join itself, not from the value.
    return joined.select(
        *[
            F.when(F.col("_matched"), F.col("after_return_date")).otherwise(F.col("return_date")).alias(c)
            if c == "return_date"
            else F.col(c)
            for c in LOANS.names
        ]
    )


def change_set(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Before and after images of every loan a change event targets."""
    latest = latest_changes(changes)
    before = distinct_loans(loans.select("loan_id", "item_id", "return_date"))
    return before.join(latest, "loan_id", "inner").select(
        "loan_id",
        "item_id",
        F.col("return_date").alias("before_return_date"),
        "after_return_date",
        (~F.col("return_date").eqNullSafe(F.col("after_return_date"))).alias("value_changed"),
    )


def _pair_rule(include_first_return: bool) -> list[Column]:
    aggs = [
        F.min("after_return_date").alias("min_after"),
        F.max("after_return_date").alias("max_after"),
        F.min("before_return_date").alias("min_before"),
        F.max("before_return_date").alias("max_before"),
    ]
    if include_first_return:
        aggs.append(
            F.max(
                (F.col("before_return_date").isNull() & F.col("after_return_date").isNotNull()).cast("int")
            ).alias("first_return")
        )
    return aggs


def _pair_condition(include_first_return: bool) -> Column:
    pair = (
        F.col("min_after").isNotNull()
        & F.col("min_before").isNotNull()
        & ((F.col("min_after") != F.col("max_before")) | (F.col("max_after") != F.col("min_before")))
    )
    if include_first_return:
        pair = pair | (F.col("first_return") == 1)
    return pair


def releasable_status(col: str = "current_status") -> Column:
    return collation_key(col).isin(*RELEASABLE)


def released_items(
    catalogue: DataFrame,
    loans: DataFrame,
    changes: DataFrame,
    cutoff: dt.date | str = DEFAULT_CUTOFF,
    include_first_return: bool = False,
) -> DataFrame:
    """Item ids the update trigger sets back to Available."""
    cut = parse_date(cutoff)
    images = change_set(loans, changes)
    candidates = (
        images.groupBy("item_id").agg(*_pair_rule(include_first_return)).filter(_pair_condition(include_first_return))
    ).select("item_id")
    recent = (
        record_returns(loans, changes).filter(F.col("return_date") > F.lit(cut)).select("item_id").distinct()
    )
    status_ok = catalogue.filter(releasable_status()).select("item_id")
    return candidates.join(recent, "item_id", "left_semi").join(status_ok, "item_id", "left_semi")


def set_available(catalogue: DataFrame, released: DataFrame) -> DataFrame:
    """Catalogue with released items' status set to exactly 'Available'."""
    flagged = catalogue.join(released.select("item_id", F.lit(True).alias("_released")), "item_id", "left")
    return flagged.select(
        *[
            F.when(F.col("_released"), F.lit(AVAILABLE)).otherwise(F.col(c)).alias(c)
            if c == "current_status"
            else F.col(c)
            for c in CATALOGUE.names
        ]
    )


def release_returned_items(
    catalogue: DataFrame,
    loans: DataFrame,
    changes: DataFrame,
    cutoff: dt.date | str = DEFAULT_CUTOFF,
    include_first_return: bool = False,
) -> DataFrame:
    """The catalogue after the update trigger: only ``current_status`` can change."""
    return set_available(catalogue, released_items(catalogue, loans, changes, cutoff, include_first_return))


def status_changes(catalogue: DataFrame, released: DataFrame) -> DataFrame:
    """One row per item whose status actually changes: item_id, old and new status."""
    return (
        catalogue.select("item_id", F.col("current_status").alias("old_status"))
        .join(released, "item_id", "left_semi")
        .filter(~F.col("old_status").eqNullSafe(F.lit(AVAILABLE)))
        .select("item_id", "old_status", F.lit(AVAILABLE).alias("new_status"))
    )


def replay_return_batches(
    catalogue: DataFrame, loans: DataFrame, changes: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Items released when the feed is applied one calendar day at a time.

    Day g's update leaves each touched loan at the new date of its latest
    event up to g, so a loan's before image on day g is its after image on
    the previous day it was touched (or its stored date).  Whether an item
    still has a loan returned after the cutoff on day g is a running count:
    the stored count plus the day-by-day changes of loans crossing the
    cutoff.  The running windows are per loan (its touched days) and per
    item (its days with events), both bounded by the calendar span, never
    by the number of loans.  Returns ``item_id, released_on``.
    """
    cut = parse_date(cutoff)
    base = distinct_loans(loans.select("loan_id", "item_id", "return_date"))
    per_day = changes.withColumn("day", F.to_date("changed_at")).groupBy("loan_id", "day").agg(
        F.max(F.struct("changed_at", "change_id", "new_return_date")).alias("_e")
    )
    touched = per_day.join(base, "loan_id", "inner").select(
        "loan_id", "item_id", "day", "return_date", F.col("_e.new_return_date").alias("after")
    )
    by_loan = Window.partitionBy("loan_id").orderBy("day")
    steps = touched.withColumn(
        "before",
        F.when(F.row_number().over(by_loan) == 1, F.col("return_date")).otherwise(F.lag("after").over(by_loan)),
    )

    def late(c: str) -> Column:
        return F.coalesce((F.col(c) > F.lit(cut)).cast("int"), F.lit(0))

    per_item_day = steps.groupBy("item_id", "day").agg(
        F.min("after").alias("min_after"),
        F.max("after").alias("max_after"),
        F.min("before").alias("min_before"),
        F.max("before").alias("max_before"),
        F.sum(late("after") - late("before")).alias("delta"),
    )
    stored = base.filter(F.col("return_date") > F.lit(cut)).groupBy("item_id").agg(F.count(F.lit(1)).alias("c0"))
    by_item = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = per_item_day.join(stored, "item_id", "left").withColumn(
        "recent", F.coalesce(F.col("c0"), F.lit(0)) + F.sum("delta").over(by_item)
    )
    qualifying = running.filter(_pair_condition(False) & (F.col("recent") > 0))
    status_ok = catalogue.filter(releasable_status()).select("item_id")
    return (
        qualifying.join(status_ok, "item_id", "left_semi")
        .groupBy("item_id")
        .agg(F.min("day").alias("released_on"))
    )


# Reference SQL (DuckDB), written in the literal relational form of the
# update and its trigger (the release rule joins the change set with itself).
CHANGE_CTES = """
l AS (SELECT DISTINCT * FROM loans),
ev AS (SELECT DISTINCT * FROM loan_changes),
latest AS (
  SELECT loan_id, new_return_date FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM ev)
  WHERE rn = 1
),
cs AS (
  SELECT l.loan_id, l.item_id, l.return_date AS before_return_date, latest.new_return_date AS after_return_date
  FROM l JOIN latest ON l.loan_id = latest.loan_id
),
upd AS (
  SELECT l.loan_id, l.member_id, l.item_id, l.loan_date, l.due_date,
         CASE WHEN latest.loan_id IS NOT NULL THEN latest.new_return_date ELSE l.return_date END AS return_date,
         l.overdue_days, l.overdue_amount
  FROM l LEFT JOIN latest ON l.loan_id = latest.loan_id
)"""

RECORD_RETURNS_SQL = f"WITH {CHANGE_CTES}\nSELECT * FROM upd"

CHANGE_SET_SQL = f"""WITH {CHANGE_CTES}
SELECT loan_id, item_id, before_return_date, after_return_date,
       before_return_date IS DISTINCT FROM after_return_date AS value_changed
FROM cs"""


def _release_sql(first_return: bool) -> str:
    extra = (
        """
     OR EXISTS (SELECT 1 FROM cs f WHERE f.item_id = c.item_id
                AND f.before_return_date IS NULL AND f.after_return_date IS NOT NULL)"""
        if first_return
        else ""
    )
    return f"""WITH {CHANGE_CTES},
rel AS (
  SELECT DISTINCT c.item_id FROM catalogue c
  WHERE lower(rtrim(c.current_status)) IN ('on loan', 'overdue')
    AND EXISTS (SELECT 1 FROM upd u WHERE u.item_id = c.item_id AND u.return_date > DATE '2023-01-01')
    AND (EXISTS (SELECT 1 FROM cs a JOIN cs b ON a.item_id = b.item_id
                 WHERE a.item_id = c.item_id AND a.after_return_date IS NOT NULL
                   AND b.before_return_date IS NOT NULL
                   AND a.after_return_date <> b.before_return_date){extra})
)
SELECT c.item_id, c.item_title, c.item_type, c.author, c.year_of_publication, c.isbn, c.added_date,
       CASE WHEN rel.item_id IS NOT NULL THEN 'Available' ELSE c.current_status END AS current_status,
       c.lost_or_removed_date
FROM catalogue c LEFT JOIN rel ON c.item_id = rel.item_id"""


RELEASE_RETURNED_ITEMS_SQL = _release_sql(False)
RELEASE_ITEMS_FIRST_RETURN_SQL = _release_sql(True)

PROCESS_RETURNS_SQL = f"""
WITH new_cat AS ({RELEASE_RETURNED_ITEMS_SQL})
SELECT c.item_id, c.current_status AS old_status, n.current_status AS new_status
FROM catalogue c JOIN new_cat n ON c.item_id = n.item_id
WHERE c.current_status IS DISTINCT FROM n.current_status
"""

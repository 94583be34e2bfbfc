"""Read-only reports over loans, items, fines and members.

Aggregations run before joins wherever the result allows, so the joins see
one row per key (per item, per member, per date) instead of one per loan.
Spark's partial aggregation combines rows map-side, which keeps a hot member
or item from landing whole in one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.dates import AsOf, due_window, parse_date
from shelfmark.functions.money import money
from shelfmark.operators.dedupe import distinct_loans

LOAN_HISTORY_COLUMNS = (
    "loan_id",
    "item_id",
    "item_type",
    "item_title",
    "loan_date",
    "due_date",
    "fine_owed",
    "amount_repaid",
    "date_of_repayment",
    "repayment_method",
    "outstanding_balance",
)

FINE_COLUMNS = ("fine_owed", "amount_repaid", "date_of_repayment", "repayment_method", "outstanding_balance")


def loans_due_soon(loans: DataFrame, as_of=None, days: int = 5, open_only: bool = False) -> DataFrame:
    """Loans whose due date (read as midnight) lies strictly within ``days`` after ``as_of``.

    Returned loans qualify too unless ``open_only``.  The window is turned
    into plain date bounds, which Parquet can prune row groups with.
    """
    a = AsOf.parse(as_of)
    first, last = due_window(a, days)
    cond = F.col("due_date").between(F.lit(first), F.lit(last))
    if open_only:
        cond = cond & F.col("return_date").isNull()
    return distinct_loans(loans.filter(cond))


def loan_history(
    loans: DataFrame, catalogue: DataFrame, fines: DataFrame, include_unfined: bool = False
) -> DataFrame:
    """One row per (loan, item, fine), ordered by loan.

    Loans are joined to fines first (both hash-partitioned on ``loan_id`` by
    the de-duplication, so that join adds no shuffle), which drops unfined
    loans before the item join.  ``include_unfined`` keeps them, with empty
    fine columns.
    """
    loan_cols = distinct_loans(loans.select("loan_id", "item_id", "loan_date", "due_date"))
    fine_cols = fines.select("loan_id", *FINE_COLUMNS)
    items = catalogue.select("item_id", "item_type", "item_title")
    how = "left" if include_unfined else "inner"
    return (
        loan_cols.join(fine_cols, "loan_id", how)
        .join(items, "item_id", "inner")
        .select(*LOAN_HISTORY_COLUMNS)
        .orderBy("loan_id")
    )


def loans_on_date(loans: DataFrame, first: dt.date | str = "2016-01-01", last: dt.date | str = "2024-12-31") -> DataFrame:
    """Distinct loans taken out on each calendar date of ``[first, last]``, 0 where none."""
    spark = loans.sparkSession
    f, l = parse_date(first), parse_date(last)
    n_days = (l - f).days + 1
    calendar = spark.range(0, max(n_days, 0)).select(
        F.date_add(F.lit(f), F.col("id").cast("int")).alias("loan_date")
    )
    counts = (
        loans.filter(F.col("loan_date").between(F.lit(f), F.lit(l)))
        .groupBy("loan_date")
        .agg(F.countDistinct("loan_id").alias("loans"))
    )
    # Both sides hold at most one row per day of the range.
    return calendar.join(counts, "loan_date", "left").select(
        "loan_date", F.coalesce(F.col("loans"), F.lit(0)).cast("int").alias("loans")
    )


def loan_count_by_item(loans: DataFrame) -> DataFrame:
    """Distinct loans per item, aggregated map-side before any join."""
    return loans.groupBy("item_id").agg(F.countDistinct("loan_id").alias("loans"))


def most_borrowed_items(loans: DataFrame, catalogue: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` catalogue items with most distinct loans, ranked 1..k (ties by item_id)."""
    counts = loan_count_by_item(loans.select("item_id", "loan_id"))
    ranked = counts.join(catalogue.select("item_id", "item_title"), "item_id", "inner")
    order = [F.col("loans").desc(), F.col("item_id").asc()]
    # The limit is the report itself: Spark keeps a k-row heap per partition.
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        "item_id",
        "item_title",
        F.col("loans").cast("long").alias("loans"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def members_with_overdue_loans(members: DataFrame, loans: DataFrame, as_of=None) -> DataFrame:
    """Current members holding a loan still out past its due date."""
    a = AsOf.parse(as_of)
    late = loans.filter(F.col("return_date").isNull() & (F.col("due_date") < F.lit(a.date)))
    per_member = (
        distinct_loans(late.select("loan_id", "member_id", "due_date"))
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("overdue_loans"), F.min("due_date").alias("oldest_due_date"))
    )
    return per_member.join(members.select("member_id", "email_address"), "member_id", "inner").select(
        "member_id", "email_address", "overdue_loans", "oldest_due_date"
    )


def outstanding_fines_by_member(fines: DataFrame, loans: DataFrame) -> DataFrame:
    """Per member: fines, total owed, total repaid and what is still outstanding."""
    owner = distinct_loans(loans.select("loan_id", "member_id"))
    attributed = fines.select("loan_id", "fine_owed", "amount_repaid").join(owner, "loan_id", "inner")
    totals = attributed.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("fines"),
        F.sum("fine_owed").alias("owed"),
        F.sum(F.coalesce(F.col("amount_repaid"), F.lit(0))).alias("repaid"),
    )
    return totals.select(
        "member_id",
        "fines",
        money("owed").alias("total_owed"),
        money("repaid").alias("total_repaid"),
        money(F.col("owed") - F.col("repaid")).alias("outstanding"),
    )


# Reference SQL (DuckDB) with the default parameters.
LOANS_DUE_SOON_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM loans)
WHERE CAST(due_date AS TIMESTAMP) > TIMESTAMP '2025-01-01 12:00:00'
  AND CAST(due_date AS TIMESTAMP) < TIMESTAMP '2025-01-01 12:00:00' + INTERVAL 5 DAY
"""

LOANS_DUE_SOON_OPEN_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM loans)
WHERE CAST(due_date AS TIMESTAMP) > TIMESTAMP '2025-01-01 12:00:00'
  AND CAST(due_date AS TIMESTAMP) < TIMESTAMP '2025-01-01 12:00:00' + INTERVAL 5 DAY
  AND return_date IS NULL
"""

LOAN_HISTORY_SQL = """
SELECT l.loan_id, c.item_id, c.item_type, c.item_title, l.loan_date, l.due_date,
       f.fine_owed, f.amount_repaid, f.date_of_repayment, f.repayment_method, f.outstanding_balance
FROM (SELECT DISTINCT * FROM loans) l
JOIN catalogue c ON l.item_id = c.item_id
JOIN fine_repayments f ON l.loan_id = f.loan_id
ORDER BY l.loan_id
"""

LOAN_HISTORY_ALL_LOANS_SQL = """
SELECT l.loan_id, c.item_id, c.item_type, c.item_title, l.loan_date, l.due_date,
       f.fine_owed, f.amount_repaid, f.date_of_repayment, f.repayment_method, f.outstanding_balance
FROM (SELECT DISTINCT * FROM loans) l
JOIN catalogue c ON l.item_id = c.item_id
LEFT JOIN fine_repayments f ON l.loan_id = f.loan_id
ORDER BY l.loan_id
"""

LOANS_ON_DATE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS loan_date
  FROM range(DATE '2016-01-01', DATE '2024-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT days.loan_date, CAST(count(DISTINCT l.loan_id) AS INT) AS loans
FROM days LEFT JOIN loans l ON l.loan_date = days.loan_date
GROUP BY days.loan_date
"""

MOST_BORROWED_ITEMS_SQL = """
WITH counts AS (
  SELECT c.item_id, c.item_title, count(DISTINCT l.loan_id) AS loans
  FROM loans l JOIN catalogue c ON l.item_id = c.item_id
  GROUP BY c.item_id, c.item_title
)
SELECT item_id, item_title, CAST(loans AS BIGINT) AS loans,
       CAST(row_number() OVER (ORDER BY loans DESC, item_id) AS INT) AS rank
FROM counts
QUALIFY row_number() OVER (ORDER BY loans DESC, item_id) <= 100
"""

MEMBERS_WITH_OVERDUE_LOANS_SQL = """
SELECT m.member_id, m.email_address, count(*) AS overdue_loans, min(l.due_date) AS oldest_due_date
FROM (SELECT DISTINCT * FROM loans) l JOIN members m ON l.member_id = m.member_id
WHERE l.return_date IS NULL AND l.due_date < DATE '2025-01-01'
GROUP BY m.member_id, m.email_address
"""

OUTSTANDING_FINES_BY_MEMBER_SQL = """
SELECT l.member_id, count(*) AS fines,
       CAST(sum(f.fine_owed) AS DECIMAL(19,4)) AS total_owed,
       CAST(sum(coalesce(f.amount_repaid, 0)) AS DECIMAL(19,4)) AS total_repaid,
       CAST(sum(f.fine_owed) - sum(coalesce(f.amount_repaid, 0)) AS DECIMAL(19,4)) AS outstanding
FROM fine_repayments f JOIN (SELECT DISTINCT loan_id, member_id FROM loans) l ON f.loan_id = l.loan_id
GROUP BY l.member_id
"""

# Known item states under the collation, and which of them mean "lent out".
KNOWN_STATUSES = ("available", "on loan", "overdue", "removed", "lost")
LENT_STATUSES = ("on loan", "overdue")


def item_status_drift(catalogue: DataFrame, loans: DataFrame, as_of=None) -> DataFrame:
    """Catalogue rows whose status disagrees with the item's loans at ``as_of``.

    Loans are reduced to one row per item (open loans and the earliest due
    date among them) before meeting the catalogue, so a popular item is one
    row on the join.  Each drifting row gets the first issue that applies:
    ``unknown_status`` (not one of the five states), ``lent_without_open_loan``
    (On Loan or Overdue with no loan out), ``open_loan_on_shelf`` (Available,
    Removed or Lost with a loan out), ``late_not_marked_overdue`` (On Loan
    while a loan is past due), ``overdue_but_not_late`` (Overdue while no loan
    out is past due).
    """
    a = AsOf.parse(as_of)
    open_per_item = (
        distinct_loans(loans.filter(F.col("return_date").isNull()).select("loan_id", "item_id", "due_date"))
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("open_loans"), F.min("due_date").alias("earliest_due_date"))
    )
    status = F.lower(F.rtrim(F.col("current_status")))
    n = F.coalesce(F.col("open_loans"), F.lit(0))
    late = F.coalesce(F.col("earliest_due_date") < F.lit(a.date), F.lit(False))
    issue = (
        F.when(status.isNull() | ~status.isin(*KNOWN_STATUSES), F.lit("unknown_status"))
        .when(status.isin(*LENT_STATUSES) & (n == 0), F.lit("lent_without_open_loan"))
        .when(~status.isin(*LENT_STATUSES) & (n > 0), F.lit("open_loan_on_shelf"))
        .when((status == "on loan") & late, F.lit("late_not_marked_overdue"))
        .when((status == "overdue") & ~late, F.lit("overdue_but_not_late"))
    )
    return (
        catalogue.select("item_id", "current_status")
        .join(open_per_item, "item_id", "left")
        .select(
            "item_id",
            "current_status",
            n.cast("long").alias("open_loans"),
            "earliest_due_date",
            issue.alias("issue"),
        )
        .filter(F.col("issue").isNotNull())
    )


ITEM_STATUS_DRIFT_SQL = """
WITH o AS (
  SELECT item_id, count(*) AS open_loans, min(due_date) AS earliest_due_date
  FROM (SELECT DISTINCT * FROM loans) WHERE return_date IS NULL GROUP BY item_id
), c AS (
  SELECT c.item_id, c.current_status, lower(rtrim(c.current_status)) AS s,
         CAST(coalesce(o.open_loans, 0) AS BIGINT) AS open_loans, o.earliest_due_date,
         coalesce(o.earliest_due_date < DATE '2025-01-01', false) AS late
  FROM catalogue c LEFT JOIN o ON o.item_id = c.item_id
)
SELECT item_id, current_status, open_loans, earliest_due_date, issue FROM (
  SELECT *, CASE
    WHEN s IS NULL OR s NOT IN ('available', 'on loan', 'overdue', 'removed', 'lost') THEN 'unknown_status'
    WHEN s IN ('on loan', 'overdue') AND open_loans = 0 THEN 'lent_without_open_loan'
    WHEN s NOT IN ('on loan', 'overdue') AND open_loans > 0 THEN 'open_loan_on_shelf'
    WHEN s = 'on loan' AND late THEN 'late_not_marked_overdue'
    WHEN s = 'overdue' AND NOT late THEN 'overdue_but_not_late'
  END AS issue FROM c
) WHERE issue IS NOT NULL
"""

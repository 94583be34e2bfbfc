"""Overdue days, fines and repayment balances.

All of these are per-row projections: after the key de-duplication of loans
(one shuffle on ``loan_id``, of the few columns needed) nothing else moves.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import AsOf, days_late
from shelfmark.functions.money import DEFAULT_RATE, money, times_rate
from shelfmark.operators.dedupe import distinct_loans
from shelfmark.operators.identity import dense_number
from shelfmark.schema import FINE_REPAYMENTS, LOANS


def overdue_days_col(due: Column | str, as_of: AsOf) -> Column:
    """Signed days from ``due`` to the reporting date; not clamped."""
    return days_late(as_of.date_lit(), due)


def fine_owed_col(due: Column | str, as_of: AsOf, rate: Decimal | str | None = DEFAULT_RATE) -> Column:
    """Days late (negative counted as 0) times ``rate``; null due or rate gives null."""
    d = overdue_days_col(due, as_of)
    return times_rate(F.when(d < 0, F.lit(0)).otherwise(d), rate)


def overdue_days(loans: DataFrame, as_of=None) -> DataFrame:
    a = AsOf.parse(as_of)
    return distinct_loans(loans.select("loan_id", "due_date")).select(
        "loan_id", overdue_days_col("due_date", a).cast("int").alias("overdue_days")
    )


def fine_owed(loans: DataFrame, as_of=None, rate: Decimal | str | None = DEFAULT_RATE) -> DataFrame:
    a = AsOf.parse(as_of)
    return distinct_loans(loans.select("loan_id", "due_date")).select(
        "loan_id", fine_owed_col("due_date", a, rate).alias("fine_owed")
    )


def assessed_columns(as_of: AsOf, rate: Decimal | str | None) -> tuple[Column, Column]:
    """Fresh (overdue_days, overdue_amount): lateness to the return, or to today."""
    end = F.coalesce(F.col("return_date"), as_of.date_lit())
    d = days_late(end, "due_date")
    days = F.when(d > 0, d).cast("int")
    amount = F.when(d > 0, times_rate(d, rate)).cast(LOANS["overdue_amount"].dataType)
    return days, amount


def assess_loans(loans: DataFrame, as_of=None, rate: Decimal | str | None = DEFAULT_RATE) -> DataFrame:
    """Recompute stored overdue days and amount; null when not late."""
    a = AsOf.parse(as_of)
    days, amount = assessed_columns(a, rate)
    return distinct_loans(loans).select(
        "loan_id",
        "member_id",
        "item_id",
        "loan_date",
        "due_date",
        "return_date",
        days.alias("overdue_days"),
        amount.alias("overdue_amount"),
    )


def stale_overdue_columns(loans: DataFrame, as_of=None, rate: Decimal | str | None = DEFAULT_RATE) -> DataFrame:
    """Loans whose stored overdue columns differ (null-safely) from a fresh assessment."""
    a = AsOf.parse(as_of)
    days, amount = assessed_columns(a, rate)
    fresh = distinct_loans(
        loans.select("loan_id", "due_date", "return_date", "overdue_days", "overdue_amount")
    ).select(
        "loan_id",
        F.col("overdue_days").alias("stored_days"),
        days.alias("computed_days"),
        F.col("overdue_amount").alias("stored_amount"),
        amount.alias("computed_amount"),
    )
    return fresh.filter(
        ~F.col("stored_days").eqNullSafe(F.col("computed_days"))
        | ~F.col("stored_amount").eqNullSafe(F.col("computed_amount"))
    )


def overdue_open_loans(loans: DataFrame, as_of=None, rate: Decimal | str | None = DEFAULT_RATE) -> DataFrame:
    """Loans still out past their due date, with days overdue and fine so far."""
    a = AsOf.parse(as_of)
    # The predicate is on stored columns only, so it reaches the Parquet scan.
    late = loans.filter(F.col("return_date").isNull() & (F.col("due_date") < F.lit(a.date)))
    d = overdue_days_col("due_date", a)
    return distinct_loans(late.select("loan_id", "member_id", "item_id", "due_date")).select(
        "loan_id",
        "member_id",
        "item_id",
        "due_date",
        d.cast("int").alias("overdue_days"),
        times_rate(d, rate).alias("fine_owed"),
    )


def missing_fines(
    loans: DataFrame, fines: DataFrame, last_key: int, rate: Decimal | str | None = DEFAULT_RATE
) -> DataFrame:
    """New fines rows for loans returned late that no fine names, keyed after ``last_key`` in loan order."""
    late = loans.select("loan_id", "due_date", "return_date").filter(F.col("return_date") > F.col("due_date"))
    unfined = distinct_loans(late).join(fines.select("loan_id"), "loan_id", "left_anti")
    owed = times_rate(days_late("return_date", "due_date"), rate)
    rows = dense_number(unfined.select("loan_id", owed.alias("fine_owed")), ["loan_id"], last_key, "fine_id")
    rows = rows.withColumn("outstanding_balance", F.col("fine_owed"))
    empty = [c for c in FINE_REPAYMENTS.names if c not in rows.columns]
    rows = rows.withColumns({c: F.lit(None).cast(FINE_REPAYMENTS[c].dataType) for c in empty})
    return rows.select(*[F.col(c).cast(FINE_REPAYMENTS[c].dataType) for c in FINE_REPAYMENTS.names])


def balance_columns(as_of: AsOf) -> tuple[Column, Column]:
    """Fresh (outstanding_balance, date_of_repayment) of a fine row."""
    balance = money(F.col("fine_owed") - F.coalesce(F.col("amount_repaid"), F.lit(Decimal(0))))
    unstamped = F.col("date_of_repayment").isNull() & F.col("amount_repaid").isNotNull()
    return balance, F.when(unstamped, as_of.timestamp()).otherwise(F.col("date_of_repayment"))


def repayment_balance(fines: DataFrame, as_of=None) -> DataFrame:
    """Outstanding balance per fine row, and payment time stamped where missing."""
    balance, paid_at = balance_columns(AsOf.parse(as_of))
    return fines.select(
        "fine_id",
        "loan_id",
        "fine_owed",
        "amount_repaid",
        balance.alias("outstanding_balance"),
        paid_at.alias("date_of_repayment"),
        "repayment_method",
    )


ISSUE_MISSING_FINES_SQL = """
SELECT (SELECT coalesce(max(fine_id), 0) FROM fine_repayments) + row_number() OVER (ORDER BY loan_id) AS fine_id,
       loan_id, owed AS fine_owed, CAST(NULL AS DECIMAL(19,4)) AS amount_repaid, owed AS outstanding_balance,
       CAST(NULL AS TIMESTAMP) AS date_of_repayment, CAST(NULL AS VARCHAR) AS repayment_method
FROM (SELECT DISTINCT loan_id,
             CAST(date_diff('day', due_date, return_date) * CAST(0.10 AS DECIMAL(19,4)) AS DECIMAL(19,4)) AS owed
      FROM loans WHERE return_date > due_date AND loan_id NOT IN (SELECT loan_id FROM fine_repayments WHERE loan_id IS NOT NULL))
"""

# Reference SQL (DuckDB), default reporting moment 2025-01-01 12:00:00 and rate 0.10.
OVERDUE_DAYS_SQL = """
SELECT loan_id, CAST(date_diff('day', due_date, DATE '2025-01-01') AS INT) AS overdue_days
FROM (SELECT DISTINCT * FROM loans)
"""

FINE_OWED_SQL = """
SELECT loan_id,
       CAST(greatest(date_diff('day', due_date, DATE '2025-01-01'), 0)
            * CAST(0.10 AS DECIMAL(19,4)) AS DECIMAL(19,4)) AS fine_owed
FROM (SELECT DISTINCT * FROM loans)
"""

ASSESS_LOANS_SQL = """
WITH l AS (
  SELECT *, date_diff('day', due_date, coalesce(return_date, DATE '2025-01-01')) AS d
  FROM (SELECT DISTINCT * FROM loans)
)
SELECT loan_id, member_id, item_id, loan_date, due_date, return_date,
       CAST(CASE WHEN d > 0 THEN d END AS INT) AS overdue_days,
       CAST(CASE WHEN d > 0 THEN d * CAST(0.10 AS DECIMAL(19,4)) END AS DECIMAL(19,4)) AS overdue_amount
FROM l
"""

STALE_OVERDUE_COLUMNS_SQL = """
WITH a AS (
  SELECT *, date_diff('day', due_date, coalesce(return_date, DATE '2025-01-01')) AS d
  FROM (SELECT DISTINCT * FROM loans)
), c AS (
  SELECT loan_id, overdue_days AS stored_days,
         CAST(CASE WHEN d > 0 THEN d END AS INT) AS computed_days,
         overdue_amount AS stored_amount,
         CAST(CASE WHEN d > 0 THEN d * CAST(0.10 AS DECIMAL(19,4)) END AS DECIMAL(19,4)) AS computed_amount
  FROM a
)
SELECT * FROM c
WHERE stored_days IS DISTINCT FROM computed_days OR stored_amount IS DISTINCT FROM computed_amount
"""

OVERDUE_OPEN_LOANS_SQL = """
SELECT loan_id, member_id, item_id, due_date,
       CAST(date_diff('day', due_date, DATE '2025-01-01') AS INT) AS overdue_days,
       CAST(date_diff('day', due_date, DATE '2025-01-01') * CAST(0.10 AS DECIMAL(19,4)) AS DECIMAL(19,4)) AS fine_owed
FROM (SELECT DISTINCT * FROM loans)
WHERE return_date IS NULL AND due_date < DATE '2025-01-01'
"""

REPAYMENT_BALANCE_SQL = """
SELECT fine_id, loan_id, fine_owed, amount_repaid,
       CAST(fine_owed - coalesce(amount_repaid, 0) AS DECIMAL(19,4)) AS outstanding_balance,
       CASE WHEN date_of_repayment IS NULL AND amount_repaid IS NOT NULL
            THEN TIMESTAMP '2025-01-01 12:00:00' ELSE date_of_repayment END AS date_of_repayment,
       repayment_method
FROM fine_repayments
"""


def loan_record_anomalies(loans: DataFrame, as_of=None, rate: Decimal | str | None = DEFAULT_RATE) -> DataFrame:
    """Loans whose own dates or stored overdue columns contradict each other.

    One row per (loan, issue), for data repair: ``due_before_loan``,
    ``returned_before_loan``, ``returned_after_as_of`` (a return dated after
    the reporting date), ``negative_overdue_days`` and
    ``amount_not_days_times_rate`` (both stored columns present, but the
    amount is not the stored days times ``rate``).  The checks are row-local:
    after the key de-duplication, one pass flags and explodes the issues.
    """
    a = AsOf.parse(as_of)
    issues = [
        ("due_before_loan", F.col("due_date") < F.col("loan_date")),
        ("returned_before_loan", F.col("return_date") < F.col("loan_date")),
        ("returned_after_as_of", F.col("return_date") > a.date_lit()),
        ("negative_overdue_days", F.col("overdue_days") < 0),
        (
            "amount_not_days_times_rate",
            F.col("overdue_amount").isNotNull()
            & F.col("overdue_days").isNotNull()
            & (F.col("overdue_amount") != times_rate("overdue_days", rate)),
        ),
    ]
    found = F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in issues]), lambda x: x.isNotNull()
    )
    columns = ["loan_id", "member_id", "item_id", "loan_date", "due_date", "return_date"]
    return (
        distinct_loans(loans.select(*columns, "overdue_days", "overdue_amount"))
        .select(*columns, found.alias("_issues"))
        .filter(F.size("_issues") > 0)
        .select(*columns, F.explode("_issues").alias("issue"))
    )


LOAN_RECORD_ANOMALIES_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans), i AS (
  SELECT loan_id, member_id, item_id, loan_date, due_date, return_date, 'due_before_loan' AS issue
  FROM l WHERE due_date < loan_date
  UNION ALL SELECT loan_id, member_id, item_id, loan_date, due_date, return_date, 'returned_before_loan'
  FROM l WHERE return_date < loan_date
  UNION ALL SELECT loan_id, member_id, item_id, loan_date, due_date, return_date, 'returned_after_as_of'
  FROM l WHERE return_date > DATE '2025-01-01'
  UNION ALL SELECT loan_id, member_id, item_id, loan_date, due_date, return_date, 'negative_overdue_days'
  FROM l WHERE overdue_days < 0
  UNION ALL SELECT loan_id, member_id, item_id, loan_date, due_date, return_date, 'amount_not_days_times_rate'
  FROM l WHERE overdue_amount IS NOT NULL AND overdue_days IS NOT NULL
    AND overdue_amount <> CAST(overdue_days * CAST(0.10 AS DECIMAL(19,4)) AS DECIMAL(19,4))
)
SELECT * FROM i
"""

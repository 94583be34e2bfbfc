"""What a night's upkeep changes: overdue columns, fine balances and item statuses."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import AsOf
from shelfmark.functions.money import DEFAULT_RATE
from shelfmark.functions.text import collation_key
from shelfmark.operators import fines

# Statuses that follow from an item's loans; items lost or removed keep theirs.
LOAN_STATUSES = ("available", "on loan", "overdue")


def refreshed_statuses(catalogue: DataFrame, loans: DataFrame, as_of=None) -> DataFrame:
    """``catalogue`` with ``new_status``, the status its open loans give each item.

    Open loans shrink to one row per item before they meet the catalogue;
    redelivered loans make no difference.
    """
    a = AsOf.parse(as_of)
    late = F.coalesce(F.col("due_date") < F.lit(a.date), F.lit(False))
    lent = loans.filter(F.col("return_date").isNull()).groupBy("item_id").agg(F.max(late).alias("_late"))
    status = F.when(F.col("_late"), "Overdue").when(F.col("_late").isNotNull(), "On Loan").otherwise("Available")
    follows = collation_key("current_status").isin(*LOAN_STATUSES)
    return (
        catalogue.join(lent, "item_id", "left")
        .withColumn("new_status", F.when(follows, status).otherwise(F.col("current_status")))
        .select(*catalogue.columns, "new_status")
    )


def nightly_changes(
    loans: DataFrame,
    existing_fines: DataFrame,
    new_fines: DataFrame,
    statuses: DataFrame,
    as_of=None,
    rate: Decimal | str | None = DEFAULT_RATE,
) -> DataFrame:
    """``table_name, row_id, action, amount, status``: every row the upkeep adds or changes."""

    def listed(rows: DataFrame, table: str, key: str, action: str, amount: Column, status: Column) -> DataFrame:
        return rows.select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("row_id"),
            F.lit(action).alias("action"),
            amount.cast("decimal(19,4)").alias("amount"),
            status.cast("string").alias("status"),
        )

    none = F.lit(None)
    balance, paid_at = fines.balance_columns(AsOf.parse(as_of))
    rebalanced = existing_fines.filter(
        ~F.col("outstanding_balance").eqNullSafe(balance) | ~F.col("date_of_repayment").eqNullSafe(paid_at)
    )
    restated = statuses.filter(~F.col("current_status").eqNullSafe(F.col("new_status")))
    stale = fines.stale_overdue_columns(loans, as_of, rate)
    parts = [
        listed(stale, "loans", "loan_id", "updated", F.col("computed_amount"), none),
        listed(rebalanced, "fine_repayments", "fine_id", "updated", balance, none),
        listed(new_fines, "fine_repayments", "fine_id", "added", F.col("outstanding_balance"), none),
        listed(restated, "catalogue", "item_id", "updated", none, F.col("new_status")),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB), default reporting moment and rate.
NIGHTLY_UPDATE_SQL = f"""
WITH lent AS (
  SELECT item_id, bool_or(coalesce(due_date < DATE '2025-01-01', false)) AS late
  FROM loans WHERE return_date IS NULL GROUP BY item_id
), items AS (
  SELECT c.item_id, c.current_status,
         CASE WHEN late THEN 'Overdue' WHEN late IS NOT NULL THEN 'On Loan' ELSE 'Available' END AS status
  FROM catalogue c LEFT JOIN lent USING (item_id)
  WHERE lower(rtrim(c.current_status)) IN ('available', 'on loan', 'overdue')
)
SELECT 'loans' AS table_name, loan_id AS row_id, 'updated' AS action, computed_amount AS amount, NULL AS status
FROM ({fines.STALE_OVERDUE_COLUMNS_SQL})
UNION ALL
SELECT 'fine_repayments', fine_id, 'updated', CAST(fine_owed - coalesce(amount_repaid, 0) AS DECIMAL(19,4)), NULL
FROM fine_repayments
WHERE outstanding_balance IS DISTINCT FROM fine_owed - coalesce(amount_repaid, 0)
   OR (date_of_repayment IS NULL AND amount_repaid IS NOT NULL)
UNION ALL
SELECT 'fine_repayments', fine_id, 'added', outstanding_balance, NULL FROM ({fines.ISSUE_MISSING_FINES_SQL})
UNION ALL
SELECT 'catalogue', item_id, 'updated', NULL, status FROM items WHERE current_status <> status
"""

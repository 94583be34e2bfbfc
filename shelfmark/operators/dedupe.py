"""Collapsing redelivered rows.

Loans rows and change events can arrive more than once as exact copies.  The
tables guarantee that rows with the same ``loan_id`` (or ``change_id``) are
copies, so de-duplicating on the key alone is the same as on the whole row,
and it leaves the rows hash-partitioned on the key: a following join or
aggregation on that key reuses the partitioning instead of shuffling again.
Callers filter and project first, so only the needed columns are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_loans(loans: DataFrame) -> DataFrame:
    """One row per loan; exact redeliveries collapse."""
    return loans.dropDuplicates(["loan_id"])


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change event; redelivered events collapse."""
    return changes.dropDuplicates(["change_id"])


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct whole row (nulls compare equal)."""
    return df.distinct()


# Reference SQL (DuckDB) for the de-duplicated loans table.
DEDUPE_REDELIVERED_LOANS_SQL = "SELECT DISTINCT * FROM loans"

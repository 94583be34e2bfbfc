"""Read-only jobs: each reads the tables it needs from ``root`` and returns a DataFrame.

``root`` is a folder holding one ``<table>.parquet`` per table (raw extracts or
a snapshot written by a mutating job).  Parameters default to the extract's
reporting moment (2025-01-01 12:00:00) and the daily fine rate of 0.10.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.money import DEFAULT_RATE
from shelfmark.operators import approx, contacts, differences, fines, lending, levels, matching, models, overpayments, reports, reviews, search
from shelfmark.operators.dedupe import distinct_loans
from shelfmark.schema import KEYS
from shelfmark.sources.tables import manifest_of, read_table


def catalogue_search(spark: SparkSession, root: str, pattern: str | None = search.DEFAULT_PATTERN) -> DataFrame:
    """Catalogue items whose title contains ``pattern`` (LIKE wildcards), newest first."""
    return search.catalogue_search(read_table(spark, root, "catalogue"), pattern)


def find_members_by_last_name(spark: SparkSession, root: str, name: str | None = "tamrima ") -> DataFrame:
    """Members whose last name equals ``name`` ignoring case and trailing blanks."""
    return search.find_members_by_last_name(read_table(spark, root, "members"), name)


def loans_due_soon(spark: SparkSession, root: str, as_of=None, days: int = 5) -> DataFrame:
    """Loans due within ``days`` after ``as_of``, returned or not."""
    return reports.loans_due_soon(read_table(spark, root, "loans"), as_of, days)


def loans_due_soon_open(spark: SparkSession, root: str, as_of=None, days: int = 5) -> DataFrame:
    """Loans still out and due within ``days`` after ``as_of``."""
    return reports.loans_due_soon(read_table(spark, root, "loans"), as_of, days, open_only=True)


def loan_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per fine with its loan and item, ordered by loan."""
    return reports.loan_history(
        read_table(spark, root, "loans"),
        read_table(spark, root, "catalogue"),
        read_table(spark, root, "fine_repayments"),
    )


def loan_history_all_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loan history that also lists loans without a fine."""
    return reports.loan_history(
        read_table(spark, root, "loans"),
        read_table(spark, root, "catalogue"),
        read_table(spark, root, "fine_repayments"),
        include_unfined=True,
    )


def member_borrowing_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per member: loans, late-return rate, open and overdue loans, fines owed and repaid."""
    tables = [read_table(spark, root, t) for t in ("members", "loans", "fine_repayments")]
    return reviews.member_borrowing_profile(*tables, as_of)


def fine_ageing_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Outstanding fine balances by age and repayment method."""
    return reviews.fine_ageing_report(read_table(spark, root, "fine_repayments"), read_table(spark, root, "loans"), as_of)


def item_turnover_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Loans per item in stock, and the share never lent, by item type and year."""
    return reviews.item_turnover_by_type(read_table(spark, root, "loans"), read_table(spark, root, "catalogue"))


def loans_on_date(spark: SparkSession, root: str, first="2016-01-01", last="2024-12-31") -> DataFrame:
    """Distinct loans per calendar date of a range, 0 on days without loans."""
    return reports.loans_on_date(read_table(spark, root, "loans"), first, last)


def most_borrowed_items(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most lent catalogue items with their loan counts and ranks."""
    return reports.most_borrowed_items(read_table(spark, root, "loans"), read_table(spark, root, "catalogue"), k)


def members_with_overdue_loans(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Members holding at least one loan still out past its due date."""
    return reports.members_with_overdue_loans(
        read_table(spark, root, "members"), read_table(spark, root, "loans"), as_of
    )


def item_status_drift(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Catalogue items whose recorded status disagrees with their loans."""
    return reports.item_status_drift(read_table(spark, root, "catalogue"), read_table(spark, root, "loans"), as_of)


def outstanding_fines_by_member(spark: SparkSession, root: str) -> DataFrame:
    """Per member: number of fines, owed, repaid and outstanding."""
    return reports.outstanding_fines_by_member(
        read_table(spark, root, "fine_repayments"), read_table(spark, root, "loans")
    )


def overdue_days(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Signed days from each loan's due date to the reporting date."""
    return fines.overdue_days(read_table(spark, root, "loans"), as_of)


def fine_owed(spark: SparkSession, root: str, as_of=None, rate: Decimal | str | None = DEFAULT_RATE) -> DataFrame:
    """Fine each loan would owe at the reporting date, never below zero."""
    return fines.fine_owed(read_table(spark, root, "loans"), as_of, rate)


def assess_loans(spark: SparkSession, root: str, as_of=None, rate: Decimal | str | None = DEFAULT_RATE) -> DataFrame:
    """Loans with freshly computed overdue days and amounts."""
    return fines.assess_loans(read_table(spark, root, "loans"), as_of, rate)


def stale_overdue_columns(
    spark: SparkSession, root: str, as_of=None, rate: Decimal | str | None = DEFAULT_RATE
) -> DataFrame:
    """Loans whose stored overdue columns disagree with a fresh assessment."""
    return fines.stale_overdue_columns(read_table(spark, root, "loans"), as_of, rate)


def overdue_open_loans(
    spark: SparkSession, root: str, as_of=None, rate: Decimal | str | None = DEFAULT_RATE
) -> DataFrame:
    """Loans still out past their due date with the fine accrued so far."""
    return fines.overdue_open_loans(read_table(spark, root, "loans"), as_of, rate)


def loan_record_anomalies(
    spark: SparkSession, root: str, as_of=None, rate: Decimal | str | None = DEFAULT_RATE
) -> DataFrame:
    """Loans whose dates or stored overdue columns contradict each other, one row per issue."""
    return fines.loan_record_anomalies(read_table(spark, root, "loans"), as_of, rate)


def repayment_balance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Fine rows with recomputed outstanding balances."""
    return fines.repayment_balance(read_table(spark, root, "fine_repayments"), as_of)


def approx_borrowers_per_item(spark: SparkSession, root: str) -> DataFrame:
    """Distinct borrowers per item (counted exactly in two levels; within any estimate's bound)."""
    return approx.approx_borrowers_per_item(read_table(spark, root, "loans"))


def approx_daily_active_members(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct borrowing members per loan date (HyperLogLog++)."""
    return approx.approx_daily_active_members(read_table(spark, root, "loans"))


def approx_overdue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days late among late returns."""
    return approx.approx_overdue_quantiles(read_table(spark, root, "loans"))


def approx_top_items(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most borrowed items with loan counts."""
    return approx.approx_top_items(read_table(spark, root, "loans"), k)


def sample_loans_for_audit(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of distinct loans."""
    return approx.sample_loans_for_audit(read_table(spark, root, "loans"), fraction, seed)


def shared_contact_groups(spark: SparkSession, root: str) -> DataFrame:
    """Members linked, directly or through others, by a shared e-mail or phone."""
    return contacts.shared_contact_groups(read_table(spark, root, "members"))


def late_return_model(spark: SparkSession, root: str) -> DataFrame:
    """Late-return probability for 2024 loans and loans still out."""
    return models.late_return_model(
        read_table(spark, root, "loans"), read_table(spark, root, "members"), read_table(spark, root, "catalogue")
    )


def fine_nonpayment_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability of staying unpaid for fines of loans due from 2024 on."""
    return models.fine_nonpayment_model(
        read_table(spark, root, "fine_repayments"),
        read_table(spark, root, "loans"),
        read_table(spark, root, "members"),
        read_table(spark, root, "catalogue"),
    )


def item_demand_forecast(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    """Weekly loans per item type forecast for the weeks after the data."""
    return models.item_demand_forecast(read_table(spark, root, "loans"), read_table(spark, root, "catalogue"), horizon)


def also_borrowed_items(spark: SparkSession, root: str, k: int = 10, min_members: int = 2) -> DataFrame:
    """Per catalogue item, the ``k`` others that most of its borrowers also borrowed."""
    return lending.also_borrowed_items(read_table(spark, root, "loans"), read_table(spark, root, "catalogue"), k, min_members)


def double_lent_items(spark: SparkSession, root: str) -> DataFrame:
    """Loans of items that another member still had out."""
    return lending.double_lent_items(read_table(spark, root, "loans"))


def expected_return_dates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """When each open loan will probably come back."""
    return lending.expected_return_dates(read_table(spark, root, "loans"), as_of)


def items_out_per_day(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Loans out and overdue at the end of each day, per item type."""
    return lending.items_out_per_day(read_table(spark, root, "loans"), read_table(spark, root, "catalogue"), as_of)


def allocate_overpayments(spark: SparkSession, root: str) -> DataFrame:
    """Which open fines each member's overpayments can cover, oldest first."""
    return overpayments.allocate_overpayments(read_table(spark, root, "fine_repayments"), read_table(spark, root, "loans"))


def likely_duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Applications (``record`` is their ``seq``) by people who are probably members already."""
    applicants = read_table(spark, root, "applicants").withColumnRenamed("seq", "record")
    return matching.likely_duplicates(applicants, read_table(spark, root, "members"))


def snapshot_differences(
    spark: SparkSession, root: str, before: str | None = None, tables: tuple[str, ...] = ("members", "loans")
) -> DataFrame:
    """Rows and columns of ``tables`` that differ between the folder ``before`` and ``root``.

    By default ``before`` is the folder that the snapshot ``root`` was made from.
    """
    before = before or (manifest_of(spark, root) or {}).get("base")
    if not before:
        raise ValueError(f"{root} isn't a snapshot made from another folder; name the one to compare it with")
    found = []
    for table in tables:
        old, new = (read_table(spark, folder, table) for folder in (before, root))
        if table == "loans":
            old, new = distinct_loans(old), distinct_loans(new)
        found.append(differences.row_differences(old, new, KEYS[table]).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)


def lending_level_changes(spark: SparkSession, root: str, min_weeks: int = 13) -> DataFrame:
    """Weeks in which the lending of each item type moved to a lastingly different level."""
    return levels.lending_level_changes(read_table(spark, root, "loans"), read_table(spark, root, "catalogue"), min_weeks)

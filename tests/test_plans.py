"""Shape of the physical plans: pushdown, pruning, no all-pairs joins, no per-row Python.

These checks keep the jobs on the plans they are designed for at scale:
filters on stored columns reach the Parquet scan, scans read only the columns
used, no job joins every row with every row, and per-row work stays in the
JVM (whole-stage code generation) rather than in Python.
"""

from __future__ import annotations

import re

import pytest

from shelfmark.plans import audit, changes, routines
from shelfmark.plans import reports as report_jobs

READ_ONLY = {
    "catalogue_search": report_jobs.catalogue_search,
    "find_members_by_last_name": report_jobs.find_members_by_last_name,
    "loans_due_soon": report_jobs.loans_due_soon,
    "loans_due_soon_open": report_jobs.loans_due_soon_open,
    "loan_history": report_jobs.loan_history,
    "loan_history_all_loans": report_jobs.loan_history_all_loans,
    "loans_on_date": report_jobs.loans_on_date,
    "most_borrowed_items": report_jobs.most_borrowed_items,
    "members_with_overdue_loans": report_jobs.members_with_overdue_loans,
    "outstanding_fines_by_member": report_jobs.outstanding_fines_by_member,
    "overdue_days": report_jobs.overdue_days,
    "fine_owed": report_jobs.fine_owed,
    "assess_loans": report_jobs.assess_loans,
    "stale_overdue_columns": report_jobs.stale_overdue_columns,
    "overdue_open_loans": report_jobs.overdue_open_loans,
    "repayment_balance": report_jobs.repayment_balance,
    "approx_borrowers_per_item": report_jobs.approx_borrowers_per_item,
    "approx_daily_active_members": report_jobs.approx_daily_active_members,
    "approx_overdue_quantiles": report_jobs.approx_overdue_quantiles,
    "approx_top_items": report_jobs.approx_top_items,
    "sample_loans_for_audit": report_jobs.sample_loans_for_audit,
    "check_not_null": audit.check_not_null,
    "check_primary_key": audit.check_primary_key,
    "check_unique_email": audit.check_unique_email,
    "check_email_shape": audit.check_email_shape,
    "check_foreign_keys": audit.check_foreign_keys,
    "check_types_lengths": audit.check_types_lengths,
    "delete_members": changes.delete_members,
    "archive_conflicts": changes.archive_conflicts,
    "change_set": changes.change_set,
    "unsalted_password_members": changes.unsalted_password_members,
    "sql_routines": routines.sql_routines,
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet[^\n]*", plan)


@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_no_all_pairs_join_and_no_row_at_a_time_python(spark, data_root, name):
    plan = plan_of(READ_ONLY[name](spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_overdue_open_loans_pushes_its_filter_and_prunes_columns(spark, data_root):
    plan = plan_of(report_jobs.overdue_open_loans(spark, f"{data_root}/sf0.001"))
    (scan,) = scans(plan)
    assert "IsNull(return_date)" in scan and "LessThan(due_date,2025-01-01)" in scan
    read_schema = scan.split("ReadSchema:")[1]
    assert "overdue_amount" not in read_schema and "loan_date" not in read_schema


def test_due_soon_reaches_the_scan_as_a_date_range(spark, data_root):
    (scan,) = scans(plan_of(report_jobs.loans_due_soon(spark, f"{data_root}/sf0.001")))
    assert "GreaterThanOrEqual(due_date,2025-01-02)" in scan


def test_most_borrowed_items_reads_two_loan_columns(spark, data_root):
    plan = plan_of(report_jobs.most_borrowed_items(spark, f"{data_root}/sf0.001"))
    loan_scan = next(s for s in scans(plan) if "loans.parquet" in s)
    assert loan_scan.split("ReadSchema:")[1].strip().startswith("struct<loan_id:bigint,item_id:bigint>")


def test_member_lookup_does_not_shuffle_and_runs_in_generated_code(spark, data_root):
    df = report_jobs.find_members_by_last_name(spark, f"{data_root}/sf0.001")
    assert "Exchange" not in plan_of(df)
    df.collect()
    # After execution the final plan marks whole-stage generated code as "*(n)".
    assert re.search(r"\*\(\d+\) (Filter|Project|ColumnarToRow)", plan_of(df))


def test_daily_active_members_merge_sketches(spark, data_root):
    plan = plan_of(report_jobs.approx_daily_active_members(spark, f"{data_root}/sf0.001"))
    assert "HyperLogLogPlusPlus" in plan or "approx_count_distinct" in plan
    # One shuffle, on the date only: (date, member) pairs never move.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_borrowers_per_item_shuffle_pairs_before_items(spark, data_root):
    plan = plan_of(report_jobs.approx_borrowers_per_item(spark, f"{data_root}/sf0.001"))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # The first shuffle (deepest in the plan) is on (item, member) pairs, so a popular item is spread.
    assert any("item_id" in e and "member_id" in e for e in exchanges)

"""Edge cases on the ten-loan library; each starts from the unchanged library.

Feed rows, names and e-mails are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from helpers import frame
from library_fixture import AS_OF, write_root
from shelfmark.plans import changes
from shelfmark.plans import reports as report_jobs
from shelfmark.sources.tables import read_table

D = dt.date.fromisoformat


def root_with(spark, library, scratch, **feeds):
    tables = dict(library)
    for name, rows in feeds.items():
        tables[name] = frame(spark, name, rows)
    return write_root(f"{scratch}/lib", tables)


def change(loan_id, item_id, old, new, change_id=1):
    return {"change_id": change_id, "loan_id": loan_id, "item_id": item_id, "old_return_date": old,
            "new_return_date": new, "changed_at": dt.datetime(2023, 4, 5, 12, 0)}


def status_of(df, item_id):
    return df.filter(f"item_id = {item_id}").first().current_status


def test_correction_after_the_cutoff_releases_the_item(spark, library, scratch):
    root = root_with(spark, library, scratch, loan_changes=[change(8, 2, D("2023-04-03"), D("2023-04-04"))])
    assert status_of(changes.release_returned_items(spark, root, out=f"{scratch}/o"), 2) == "Available"


def test_cutoff_is_strict(spark, library, scratch):
    root = root_with(spark, library, scratch, loan_changes=[change(8, 2, D("2023-04-03"), D("2023-01-01"))])
    assert status_of(changes.release_returned_items(spark, root, out=f"{scratch}/o"), 2) == "On Loan"


@pytest.mark.parametrize(
    "pattern, expected",
    [("the", [2, 9, 3, 8]), ("l_st", [1, 5]), ("[bw]i", [10]), ("", list(range(1, 11))), (None, []), ("\\", [])],
)
def test_search_patterns(spark, library, scratch, pattern, expected):
    root = root_with(spark, library, scratch)
    got = [r.item_id for r in report_jobs.catalogue_search(spark, root, pattern).collect()]
    # The empty pattern matches every title; the others list items newest first.
    assert (sorted(got) if pattern == "" else got) == expected


@pytest.mark.parametrize(
    "as_of, expected",
    [("2023-03-26 12:00:00", [1, 3]), ("2023-03-29 12:00:00", [8]), ("2023-03-29 00:00:00", [])],
)
def test_due_soon_bounds(spark, library, scratch, as_of, expected):
    root = root_with(spark, library, scratch)
    assert sorted(r.loan_id for r in report_jobs.loans_due_soon(spark, root, as_of=as_of).collect()) == expected


def test_loan_history_variants(spark, library, scratch):
    root = root_with(spark, library, scratch)
    assert report_jobs.loan_history_all_loans(spark, root).count() == 10
    tables = dict(library)
    extra = frame(spark, "fine_repayments", [{"fine_id": 9, "loan_id": 2, "fine_owed": Decimal("1.00")}])
    tables["fine_repayments"] = library["fine_repayments"].unionByName(extra)
    root2 = write_root(f"{scratch}/lib2", tables)
    assert report_jobs.loan_history(spark, root2).count() == 9


def test_removal_by_name_ignores_case_and_trailing_blanks(spark, library, scratch):
    root = root_with(spark, library, scratch, removal_requests=[
        {"request_id": 1, "last_name": "birch ", "requested_at": dt.datetime(2023, 4, 5, 13, 0)}
    ])
    (outcome,) = changes.remove_members(spark, root, out=f"{scratch}/o").collect()
    assert (outcome.member_id, outcome.outcome, outcome.archive_id) == (2, "removed", 1)


def test_same_year_ties_list_the_lower_item_first(spark, library, scratch):
    tables = dict(library)
    twin = frame(spark, "catalogue", [{"item_id": 11, "item_title": "The Twin", "item_type": "Book",
                                       "year_of_publication": 2023, "current_status": "Available"}])
    tables["catalogue"] = library["catalogue"].unionByName(twin)
    root = write_root(f"{scratch}/lib", tables)
    assert [r.item_id for r in report_jobs.catalogue_search(spark, root, "the ").collect()][:2] == [2, 11]


def test_update_with_null_phone_clears_it_and_unknown_key_changes_nothing(spark, library, scratch):
    root = root_with(spark, library, scratch, member_updates=[
        {"seq": 1, "member_id": 3, "last_name": "Cedar", "telephone_number": None},
        {"seq": 2, "member_id": 99, "last_name": "Nobody", "telephone_number": "555-0000"},
    ])
    after = {r.member_id: r for r in changes.update_member_details(spark, root, out=f"{scratch}/o").collect()}
    assert after[3].telephone_number is None
    assert 99 not in after and len(after) == 5


def applicant(seq, email):
    return {"seq": seq, "first_name": "New", "last_name": f"Person{seq}", "address_line1": "Road",
            "postcode": "AB1 2CD", "city": "Town", "date_of_birth": D("1990-01-01"), "username": f"new{seq}",
            "password": "made-up", "email_address": email, "membership_start_date": D("2023-04-05")}


def test_null_email_is_one_value_and_case_is_ignored(spark, library, scratch):
    root = root_with(spark, library, scratch, applicants=[
        applicant(1, None), applicant(2, None), applicant(3, "M1@example.org")
    ])
    got = {r.seq: (r.member_id, r.rejected_rule) for r in changes.register_members(spark, root, out=f"{scratch}/o").collect()}
    assert got == {1: (6, None), 2: (None, "unique_email"), 3: (None, "unique_email")}


def test_registration_rejects_a_null_password(spark, library, scratch):
    row = applicant(1, "new@example.org")
    row["password"] = None
    root = root_with(spark, library, scratch, applicants=[row])
    (r,) = changes.register_members(spark, root, out=f"{scratch}/o").collect()
    assert (r.member_id, r.rejected_rule) == (None, "not_null")


@pytest.mark.parametrize("day, expected", [("2019-07-22", 2), ("2000-01-01", 0)])
def test_loans_on_a_date(spark, library, scratch, day, expected):
    root = root_with(spark, library, scratch)
    (row,) = report_jobs.loans_on_date(spark, root, day, day).collect()
    assert row.loans == expected


def test_overdue_days_before_the_due_date_and_without_one(spark, library, scratch):
    tables = dict(library)
    tables["loans"] = frame(spark, "loans", [
        {"loan_id": 1, "member_id": 1, "item_id": 1, "loan_date": D("2023-04-01"), "due_date": D("2023-04-08")},
        {"loan_id": 2, "member_id": 1, "item_id": 1, "loan_date": D("2023-04-01"), "due_date": None},
    ])
    root = write_root(f"{scratch}/lib", tables)
    days = {r.loan_id: r.overdue_days for r in report_jobs.overdue_days(spark, root, as_of=AS_OF).collect()}
    owed = {r.loan_id: r.fine_owed for r in report_jobs.fine_owed(spark, root, as_of=AS_OF).collect()}
    assessed = {r.loan_id: (r.overdue_days, r.overdue_amount)
                for r in report_jobs.assess_loans(spark, root, as_of=AS_OF).collect()}
    assert days == {1: -3, 2: None}
    assert str(owed[1]) == "0.0000" and owed[2] is None
    assert assessed[1] == (None, None)
    assert read_table(spark, root, "loans").count() == 2


def test_item_status_drift_names_each_disagreement(spark, library, scratch):
    tables = dict(library)
    # Item 9 gets a status outside the five states; item 7 (Available) gets a loan still out.
    tables["catalogue"] = library["catalogue"].replace("Available", "In Repair  ", subset=["current_status"]).filter(
        "item_id = 9"
    ).unionByName(library["catalogue"].filter("item_id != 9"))
    out_now = frame(spark, "loans", [{"loan_id": 11, "member_id": 1, "item_id": 7, "loan_date": D("2023-04-01"),
                                      "due_date": D("2023-04-20")}])
    tables["loans"] = library["loans"].unionByName(out_now)
    root = write_root(f"{scratch}/lib", tables)
    got = {r.item_id: (r.issue, r.open_loans) for r in report_jobs.item_status_drift(spark, root, as_of=AS_OF).collect()}
    assert got == {
        2: ("lent_without_open_loan", 0),
        4: ("late_not_marked_overdue", 1),
        6: ("late_not_marked_overdue", 1),
        7: ("open_loan_on_shelf", 1),
        9: ("unknown_status", 0),
    }

"""The golden sequence on a ten-loan library, each step seeing the tables left by the earlier ones.

The library is the shape of a small seed: five members, ten items, ten loans
and eight fines, reported at 2023-04-05 12:00 with a rate of 0.10 a day.
Names, contacts, titles and the applicant's password are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from helpers import frame
from library_fixture import AS_OF, LOANS, D, money, write_root
from shelfmark.plans import changes
from shelfmark.plans import reports as report_jobs
from shelfmark.sources.tables import read_table


def test_golden_sequence(spark, library, scratch):
    state = dict(library)
    root = write_root(f"{scratch}/step0", state)

    # 1. Search for 'the ': items 2, 3, 8, newest first.
    assert [r.item_id for r in report_jobs.catalogue_search(spark, root, "the ").collect()] == [2, 3, 8]

    # 2. Nothing is due within five days of the reporting moment.
    assert report_jobs.loans_due_soon(spark, root, as_of=AS_OF).count() == 0

    # 3. One applicant becomes member 6 with a 64-byte digest.
    (reg,) = changes.register_members(spark, root, out=f"{scratch}/reg").collect()
    assert (reg.member_id, reg.rejected_rule, len(reg.password_hash)) == (6, None, 64)
    state["members"] = read_table(spark, f"{scratch}/reg", "members")
    root = write_root(f"{scratch}/step3", state)

    # 4. Only member 3's last name and phone change.
    before = {r.member_id: r for r in state["members"].collect()}
    changes.update_member_details(spark, root, out=f"{scratch}/upd").collect()
    state["members"] = read_table(spark, f"{scratch}/upd", "members")
    after = {r.member_id: r for r in state["members"].collect()}
    assert (after[3].last_name, after[3].telephone_number) == ("Cedarwood", "555-0199")
    assert all(after[m] == before[m] for m in before if m != 3)
    root = write_root(f"{scratch}/step4", state)

    # 5. Loan history: one row per fine; loans 4 and 8 have none.
    history = report_jobs.loan_history(spark, root).collect()
    assert [r.loan_id for r in history] == [1, 2, 3, 5, 6, 7, 9, 10]
    assert sum(r.fine_owed for r in history) == Decimal("13.30")
    assert sum(r.amount_repaid or 0 for r in history) == Decimal("8.95")
    assert sum(r.outstanding_balance for r in history) == Decimal("4.35")

    # 6. Item 6 returned: loan 5 gets the date, but a first return releases nothing.
    assert changes.process_returns(spark, root, out=f"{scratch}/ret").count() == 0
    state["loans"] = read_table(spark, f"{scratch}/ret", "loans")
    state["catalogue"] = read_table(spark, f"{scratch}/ret", "catalogue")
    assert state["loans"].filter("loan_id = 5").first().return_date == D("2023-04-05")
    assert state["catalogue"].filter("item_id = 6").first().current_status == "On Loan"
    root = write_root(f"{scratch}/step6", state)

    # 7. One loan was taken out on 2023-03-27.
    (day,) = report_jobs.loans_on_date(spark, root, "2023-03-27", "2023-03-27").collect()
    assert day.loans == 1

    # 8. Removing last name Birch: member 2 goes, with loans 1 and 5 and fines 1 and 4; archive key 1.
    (outcome,) = changes.remove_members(spark, root, out=f"{scratch}/rem").collect()
    assert (outcome.member_id, outcome.outcome, outcome.archive_id) == (2, "removed", 1)
    assert (outcome.loans_removed, outcome.fines_removed) == (2, 2)
    snap = f"{scratch}/rem"
    assert sorted(r.member_id for r in read_table(spark, snap, "members").collect()) == [1, 3, 4, 5, 6]
    assert sorted(r.loan_id for r in read_table(spark, snap, "loans").collect()) == [2, 3, 4, 6, 7, 8, 9, 10]
    assert sorted(r.fine_id for r in read_table(spark, snap, "fine_repayments").collect()) == [2, 3, 5, 6, 7, 8]
    archive = read_table(spark, snap, "archived_members").collect()
    assert [(r.member_id, r.last_name) for r in archive] == [(1, "Birch")]

    # 9. Loan 3, due 2023-03-28: 8 days overdue and 0.8000 owed.
    days = {r.loan_id: r.overdue_days for r in report_jobs.overdue_days(spark, root, as_of=AS_OF).collect()}
    owed = {r.loan_id: r.fine_owed for r in report_jobs.fine_owed(spark, root, as_of=AS_OF).collect()}
    assert (days[3], owed[3]) == (8, Decimal("0.8000"))


def test_assessment_matches_the_stored_seed_columns(spark, library, scratch):
    root = write_root(f"{scratch}/lib", library)
    assessed = {r.loan_id: (r.overdue_days, r.overdue_amount) for r in
                report_jobs.assess_loans(spark, root, as_of=AS_OF).collect()}
    expected = {l: (od, money(oa)) for l, _, _, _, _, _, od, oa in LOANS}
    assert assessed == expected


def test_first_return_releases_when_asked(spark, library, scratch):
    root = write_root(f"{scratch}/lib", library)
    out = changes.release_items_first_return(spark, root)
    statuses = {r.item_id: r.current_status for r in out.collect()}
    assert statuses[6] == "Available"


def test_restrict_delete_reports_the_blocking_loans(spark, library, scratch):
    root = write_root(f"{scratch}/lib", library)
    blockers = changes.restrict_delete(spark, root, out=f"{scratch}/res")
    assert sorted(r.loan_id for r in blockers.collect()) == [1, 5]
    # Refused: nothing is written.
    assert not (Path(scratch) / "res").exists()


def test_keys_of_removed_members_are_not_issued_again(spark, library, scratch):
    # Remove member 5 (the largest key), then register one applicant: the new key is 6, not 5.
    tables = dict(library)
    tables["removal_requests"] = frame(spark, "removal_requests", [
        {"request_id": 1, "member_id": 5, "requested_at": dt.datetime(2023, 4, 5, 13, 0)}
    ])
    root = write_root(f"{scratch}/lib", tables)
    (outcome,) = changes.remove_members(spark, root, out=f"{scratch}/after").collect()
    assert (outcome.member_id, outcome.outcome) == (5, "removed")
    # The snapshot holds the changed tables and its manifest; the feeds come from the library.
    after = f"{scratch}/after"
    library["applicants"].write.parquet(f"{after}/applicants.parquet")
    library["catalogue"].write.parquet(f"{after}/catalogue.parquet")
    (reg,) = changes.register_members(spark, after, out=f"{scratch}/reg").collect()
    assert reg.member_id == 6
    (key,) = changes.assign_identity(spark, after).collect()
    assert key.member_id == 6


def test_jobs_chain_on_snapshots_without_copying(spark, library, scratch):
    root = write_root(f"{scratch}/lib", library)
    changes.update_member_details(spark, root, out=f"{scratch}/s1").collect()
    changes.process_returns(spark, f"{scratch}/s1", out=f"{scratch}/s2").collect()
    changes.remove_members(spark, f"{scratch}/s2", out=f"{scratch}/s3").collect()
    (reg,) = changes.register_members(spark, f"{scratch}/s3", out=f"{scratch}/s4").collect()
    # Each snapshot holds only its own tables; the rest come from the folders before it.
    s4 = f"{scratch}/s4"
    assert not (Path(s4) / "catalogue.parquet").exists()
    assert read_table(spark, s4, "catalogue").filter("item_id = 6").count() == 1
    assert read_table(spark, s4, "loans").filter("loan_id = 5").count() == 0
    assert read_table(spark, s4, "loans").filter("loan_id = 3").count() == 1
    assert {r.member_id for r in read_table(spark, s4, "members").collect()} == {1, 3, 4, 5, 6}
    assert read_table(spark, s4, "members").filter("member_id = 3").first().last_name == "Cedarwood"
    assert reg.member_id == 6

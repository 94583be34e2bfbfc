"""Lending reports where one member, item or amount is much larger than the rest."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from helpers import duckdb_rows, frame, rows
from shelfmark.operators import lending, overpayments
from shelfmark.sources.tables import read_table

DAY = dt.date(2020, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("active_items", [4, 15, 60])
def test_very_active_members_count_like_any_other(spark, data_root, folder, active_items):
    root = f"{data_root}/{folder}"
    found = lending.also_borrowed_items(read_table(spark, root, "loans"), read_table(spark, root, "catalogue"), active_items=active_items)
    assert rows(found.collect()) == duckdb_rows(root, lending.ALSO_BORROWED_ITEMS_SQL)


def test_items_that_only_very_active_members_share(spark):
    members = {1: range(40), 2: range(10, 40), 3: range(20, 30), 4: [5, 25], 5: [25, 5, 39]}
    loans = [{"loan_id": 100 * m + i, "member_id": m, "item_id": i} for m, own in members.items() for i in own]
    found = lending.also_borrowed_items(frame(spark, "loans", loans), frame(spark, "catalogue", [{"item_id": i} for i in range(39)]), k=4, active_items=5)
    expected = []
    for a in range(39):
        shared = sorted((-sum(a in own and b in own for own in members.values()), b) for b in range(39) if b != a)
        expected += [(a, b, -n, rank) for rank, (n, b) in enumerate(shared[:4], 1) if n <= -2]
    assert rows(found.collect()) == rows(expected)


def test_double_lent_looks_past_the_own_loans(spark):
    pick = random.Random(8)
    loans = []
    for i in range(400):
        start = DAY + dt.timedelta(pick.randrange(300))
        back = None if pick.random() < 0.02 else start + dt.timedelta(pick.randrange(-2, 90))
        loans.append({"loan_id": i, "item_id": pick.choice([1, 1, 1, 2, 3]), "member_id": pick.choice([1, 1, 2, 3]), "loan_date": start, "return_date": back})
    found = lending.double_lent_items(frame(spark, "loans", loans + loans[:20]))
    expected = []
    for loan in loans:
        out = [
            ((o["return_date"] or dt.date.max), -o["loan_id"])
            for o in loans
            if o["item_id"] == loan["item_id"] and o["member_id"] != loan["member_id"]
            and (o["loan_date"], o["loan_id"]) < (loan["loan_date"], loan["loan_id"])
            and (o["return_date"] or dt.date.max) > loan["loan_date"]
        ]
        if out:
            expected.append((loan["loan_id"], loan["item_id"], loan["member_id"], loan["loan_date"], -max(out)[1]))
    assert rows(found.collect()) == rows(expected)


def test_overpayments_go_to_the_oldest_open_fines(spark):
    pick = random.Random(3)
    loans = [{"loan_id": i, "member_id": pick.choice([1, 1, 1, 2]), "due_date": DAY + dt.timedelta(pick.randrange(90))} for i in range(150)]
    fines = []
    for i in range(200):
        # Large amounts spread a member's fines over several chunks.
        owed, paid = (Decimal(pick.randrange(0, 60_000_00)) / 100 for _ in range(2))
        fines.append({"fine_id": i, "loan_id": pick.randrange(160), "fine_owed": owed, "amount_repaid": pick.choice([paid, None, owed])})
    found = overpayments.allocate_overpayments(frame(spark, "fine_repayments", fines), frame(spark, "loans", loans + loans[:9]))
    expected, own = [], {loan["loan_id"]: loan for loan in loans}
    for member in (1, 2):
        mine = [f for f in fines if f["loan_id"] in own and own[f["loan_id"]]["member_id"] == member]
        mine.sort(key=lambda f: (own[f["loan_id"]]["due_date"], f["fine_id"]))
        balance = {f["fine_id"]: f["fine_owed"] - (f["amount_repaid"] or 0) for f in mine}
        for paid in [i for i, b in balance.items() if b < 0]:
            for due in [i for i, b in balance.items() if b > 0]:
                if amount := min(-balance[paid], balance[due]):
                    expected.append((member, paid, due, amount))
                    balance[paid] += amount
                    balance[due] -= amount
    assert len(expected) > 20 and rows(found.collect()) == rows(expected)


@pytest.mark.parametrize("batch", [1, 3, 10_000])
def test_borrowed_together_without_joining_loans_with_loans(spark, data_root, batch):
    root, setting = f"{data_root}/sf0.001", "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch)
    try:
        found = lending.also_borrowed_items(read_table(spark, root, "loans"), read_table(spark, root, "catalogue"), active_items=10_000)
        assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
        assert rows(found.collect()) == duckdb_rows(root, lending.ALSO_BORROWED_ITEMS_SQL)
    finally:
        spark.conf.set(setting, before)

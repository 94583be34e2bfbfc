"""The whole daily job against its steps run one after another, and the days' loans against plain counts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from helpers import duckdb_rows, frame, rows
from shelfmark.operators import differences, lending
from shelfmark.plans import changes, reports
from shelfmark.sources.snapshot import recorded_high_water
from shelfmark.sources.tables import read_table

STEPS = ("process_returns", "update_member_details", "remove_members", "register_members", "nightly_update")
TABLES = ("members", "catalogue", "loans", "fine_repayments", "archived_members")


def test_daily_job_leaves_what_its_steps_leave(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    counts = {r.table_name: r for r in changes.apply_daily_feeds(spark, source, out=f"{scratch}/daily").collect()}
    root = source
    for step in STEPS:
        getattr(changes, step)(spark, root, out=f"{scratch}/{step}")
        root = f"{scratch}/{step}"
    for table in TABLES:
        # Salts are random, and digests with them.
        states = [
            {r[0]: r for r in rows(read_table(spark, folder, table).drop("salt", "password_hash").collect())}
            for folder in (source, root, f"{scratch}/daily")
        ]
        before, expected, found = states
        assert found == expected, table
        c = counts[table]
        assert (c.rows_before, c.rows_after) == (len(before), len(found))
        assert (c.added, c.removed) == (len(found.keys() - before.keys()), len(before.keys() - found.keys()))
        assert c.changed == sum(before[key] != found[key] for key in before.keys() & found.keys())
    for table in ("members", "loans", "fine_repayments"):
        assert recorded_high_water(spark, f"{scratch}/daily", table) == recorded_high_water(spark, root, table)
    registered = spark.read.parquet(f"{scratch}/daily/registrations.parquet")
    assert registered.count() == read_table(spark, source, "applicants").count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_items_out_per_day_equals_sql(spark, data_root, folder):
    found = reports.items_out_per_day(spark, f"{data_root}/{folder}")
    assert rows(found.collect()) == duckdb_rows(f"{data_root}/{folder}", lending.ITEMS_OUT_PER_DAY_SQL)


def test_items_out_on_odd_dates(spark):
    pick, first = random.Random(4), dt.date(2020, 1, 1)
    day = lambda low, high: pick.choice([None, first + dt.timedelta(pick.randrange(low, high))])
    loans = [{"loan_id": i, "item_id": pick.randrange(4), "loan_date": day(0, 30), "due_date": day(-5, 40), "return_date": day(-5, 60)} for i in range(200)]
    items = [{"item_id": 0, "item_type": "Book"}, {"item_id": 1, "item_type": "book "}, {"item_id": 2, "item_type": "DVD"}, {"item_id": 9, "item_type": "Map"}]
    catalogue = frame(spark, "catalogue", items)
    found = lending.items_out_per_day(frame(spark, "loans", loans + loans[:20]), catalogue, "2020-02-10")
    known = [(("book", "book", "dvd")[x["item_id"]], x) for x in loans if x["item_id"] < 3 and x["loan_date"]]
    start, expected = min(x["loan_date"] for _, x in known), []
    for today in (start + dt.timedelta(n) for n in range((dt.date(2020, 2, 10) - start).days + 1)):
        for kind in ("book", "dvd", "map"):
            out = [x for k, x in known if k == kind and x["loan_date"] <= today and (x["return_date"] or dt.date.max) > today]
            expected.append((today, kind, len(out), sum((x["due_date"] or dt.date.max) < today for x in out)))
    assert rows(found.collect()) == rows(expected)
    assert lending.items_out_per_day(frame(spark, "loans", []), catalogue).count() == 0


def test_changes_are_counted_in_one_pass(spark):
    old = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", 1), (3, None, 1), (4, "d", 1)], "id long, a string, b int")
    new = spark.createDataFrame([(1, "a", None), (2, "b ", 1), (3, None, None), (5, "e", 1)], "id long, a string, b int")
    for copies, before in ((True, 4), (False, 5)):
        found = differences.change_counts(old, new, "id", copies=copies)
        assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
        assert tuple(found.first()) == (before, 1, 1, 2, 4)

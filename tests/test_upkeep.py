"""Recording checkouts and the nightly upkeep."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import rows
from shelfmark.operators import integrity
from shelfmark.plans import audit, changes
from shelfmark.sources.snapshot import is_snapshot, recorded_high_water, write_snapshot
from shelfmark.sources.tables import read_table

DAY = dt.date(2024, 5, 1)
CHECKOUT_SCHEMA = "checkout_id long, member_id long, item_id long, loan_date date, due_date date"


def batch(spark, *checkouts):
    return spark.createDataFrame([(*c, c[3] + dt.timedelta(days=14)) for c in checkouts], CHECKOUT_SCHEMA)


def test_recorded_checkouts_join_the_loans_and_their_keys_are_remembered(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    before = read_table(spark, root, "loans")
    known = before.join(read_table(spark, root, "members"), "member_id", "left_semi")
    loan = known.join(read_table(spark, root, "catalogue"), "item_id", "left_semi").first()
    arrived = batch(spark, (1, loan.member_id, loan.item_id, DAY), (2, -1, loan.item_id, DAY))
    changes.record_checkouts(spark, root, arrived, out=f"{scratch}/first")
    assert read_table(spark, f"{scratch}/first", "loans").count() == before.count() + 1
    highest = max(r.loan_id for r in before.collect()) + 1
    assert recorded_high_water(spark, f"{scratch}/first", "loans") == highest
    again = changes.record_checkouts(spark, f"{scratch}/first", arrived, out=f"{scratch}/second")
    assert {r.loan_id for r in again.collect()} == {highest + 1, None}


def test_upkeep_run_again_changes_nothing(spark, data_root, scratch):
    first = changes.nightly_update(spark, f"{data_root}/odd", out=f"{scratch}/first")
    assert not first.isEmpty()
    assert changes.nightly_update(spark, f"{scratch}/first", out=f"{scratch}/second").isEmpty()
    for table in ("loans", "fine_repayments", "catalogue"):
        one, two = (rows(read_table(spark, f"{scratch}/{n}", table).collect()) for n in ("first", "second"))
        assert one == two


def test_failed_check_leaves_no_snapshot(spark, scratch):
    def refuse(target):
        assert spark.read.parquet(f"{target}/numbers.parquet").count() == 3
        raise RuntimeError("counts differ")

    with pytest.raises(RuntimeError, match="counts differ"):
        write_snapshot(spark, {"numbers": spark.range(3)}, path=f"{scratch}/refused", check=refuse)
    assert not is_snapshot(spark, f"{scratch}/refused")


def test_snapshot_load_collapses_copies_once(spark, data_root, scratch, monkeypatch):
    audited, validate = {}, integrity.validate_library

    def kept(tables):
        audited.update({name: df.storageLevel.useMemory for name, df in tables.items()})
        return validate(tables)

    monkeypatch.setattr(integrity, "validate_library", kept)
    audit.load_library_snapshot(spark, f"{data_root}/sf0.001", out=f"{scratch}/loaded")
    assert len(audited) == 5 and all(audited.values())

"""Whole jobs: day-by-day return replay, snapshot load, SQL routines and models."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import auc, like, rows
from shelfmark.operators import models
from shelfmark.plans import audit, changes, routines
from shelfmark.plans import reports as report_jobs
from shelfmark.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def clean(value):
    return None if value is None or value is pd.NaT or (isinstance(value, float) and math.isnan(value)) else value


def replay_returns_by_day(spark, root: str, cutoff=dt.date(2023, 1, 1)) -> dict[int, dt.date]:
    """Apply the change feed one calendar day at a time, with the release rule per day."""
    loans = read_table(spark, root, "loans").distinct().toPandas()
    catalogue = read_table(spark, root, "catalogue").toPandas()
    feed = read_table(spark, root, "loan_changes").distinct().toPandas()
    rows_by_loan: dict[int, list[dict]] = {}
    for r in loans.to_dict("records"):
        rows_by_loan.setdefault(r["loan_id"], []).append({"item": r["item_id"], "ret": clean(r["return_date"])})
    releasable = {
        r["item_id"]
        for r in catalogue.to_dict("records")
        if clean(r["current_status"]) is not None and r["current_status"].rstrip(" ").lower() in ("on loan", "overdue")
    }
    released: dict[int, dt.date] = {}
    feed["day"] = feed["changed_at"].dt.date
    for day, events in sorted(feed.groupby("day"), key=lambda kv: kv[0]):
        latest = events.sort_values(["changed_at", "change_id"]).groupby("loan_id").tail(1)
        before: dict[int, list] = {}
        after: dict[int, list] = {}
        for e in latest.to_dict("records"):
            for row in rows_by_loan.get(e["loan_id"], []):
                before.setdefault(row["item"], []).append(row["ret"])
                row["ret"] = clean(e["new_return_date"])
                after.setdefault(row["item"], []).append(row["ret"])
        for item in after:
            if item in released or item not in releasable:
                continue
            paired = any(a is not None and b is not None and a != b for a in after[item] for b in before[item])
            recent = any(
                row["item"] == item and row["ret"] is not None and row["ret"] > cutoff
                for rs in rows_by_loan.values()
                for row in rs
            )
            if paired and recent:
                released[item] = day
    return released


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_return_batches_equals_day_by_day_replay(spark, data_root, folder, scratch):
    root = f"{data_root}/{folder}"
    expected = replay_returns_by_day(spark, root)
    got = {r.item_id: r.released_on for r in changes.replay_return_batches(spark, root, out=f"{scratch}/r").collect()}
    assert got == expected
    final = read_table(spark, f"{scratch}/r", "catalogue")
    assert {r.item_id for r in final.filter(F.col("current_status") == "Available").collect()} >= set(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_library_snapshot_counts_add_up(spark, data_root, folder, scratch):
    root = f"{data_root}/{folder}"
    counts = {r.table_name: r for r in audit.load_library_snapshot(spark, root, out=f"{scratch}/snap").collect()}
    assert set(counts) == {"members", "catalogue", "loans", "fine_repayments", "archived_members"}
    for name, r in counts.items():
        raw = read_table(spark, root, name)
        assert r.rows_read == raw.count()
        assert r.rows_distinct == raw.distinct().count()
        assert r.rows_written + r.rows_quarantined == r.rows_distinct
        assert read_table(spark, f"{scratch}/snap", name).count() == r.rows_written
    # Every written loan passes the audit of the written snapshot for its own row rules.
    violations = audit.validate_library(spark, f"{scratch}/snap")
    assert violations.filter(F.col("table_name") == "loans").filter(F.col("rule") == "not_null").count() == 0


def test_sql_routines_agree_with_dataframe_jobs(spark, data_root):
    root = f"{data_root}/sf0.001"
    got = routines.sql_routines(spark, root, pattern="the ").collect()
    titles = {r.item_id: r.item_title for r in read_table(spark, root, "catalogue").collect()}
    history = report_jobs.loan_history(spark, root).collect()
    counts = {r.loan_date: r.loans for r in report_jobs.loans_on_date(spark, root).collect()}
    expected = []
    for h in history:
        if h.item_id in titles and titles[h.item_id] is not None and like(titles[h.item_id], "the "):
            days = None if h.due_date is None else (dt.date(2025, 1, 1) - h.due_date).days
            owed = None if days is None else Decimal(max(days, 0)) * Decimal("0.10")
            expected.append(
                (h.loan_id, h.item_id, h.item_title, h.loan_date, h.due_date, days, owed, counts.get(h.loan_date, 0))
            )
    assert rows(got) == rows(expected)
    # The routines are callable by name from SQL.
    assert spark.sql("SELECT count(*) FROM catalogue_search('[a-c]at')").first()[0] == sum(
        1 for t in titles.values() if t is not None and like(t, "[a-c]at")
    )
    assert spark.sql("SELECT overdue_days(DATE'2024-12-30', TIMESTAMP_NTZ'2025-01-01 10:00:00')").first()[0] == 2


def test_late_return_model_beats_chance_on_held_out_loans(spark, data_root):
    root = f"{data_root}/sf0.01"
    scores = report_jobs.late_return_model(spark, root)
    loans = read_table(spark, root, "loans").dropDuplicates(["loan_id"])
    held_out = (
        scores.join(loans, "loan_id")
        .filter(F.col("return_date").isNotNull())
        .select("late_probability", (F.col("return_date") > F.col("due_date")).cast("int").alias("late"))
        .toPandas()
    )
    assert len(held_out) > 100
    assert held_out["late_probability"].between(0, 1).all()
    assert auc(held_out["late_probability"], held_out["late"]) > 0.62
    # Loans still out are scored too.
    open_ids = {r.loan_id for r in loans.filter(F.col("return_date").isNull()).collect()}
    assert open_ids <= {r.loan_id for r in scores.collect()}


def test_fine_nonpayment_model_scores_recent_fines(spark, data_root):
    root = f"{data_root}/sf0.01"
    scores = report_jobs.fine_nonpayment_model(spark, root).toPandas()
    assert scores["fine_id"].is_unique
    assert scores["unpaid_probability"].between(0, 1).all()
    fines = read_table(spark, root, "fine_repayments")
    labels = fines.select("fine_id", F.col("amount_repaid").isNull().cast("int").alias("unpaid")).toPandas()
    joined = scores.merge(labels.drop_duplicates("fine_id"), on="fine_id")
    assert auc(joined["unpaid_probability"], joined["unpaid"]) > 0.65


def test_item_demand_forecast_covers_every_type_and_week(spark, data_root):
    root = f"{data_root}/sf0.01"
    forecast = report_jobs.item_demand_forecast(spark, root, horizon=6).toPandas()
    types = {r.item_type for r in read_table(spark, root, "catalogue").select("item_type").distinct().collect()}
    # Loans of items missing from the catalogue are forecast as their own series.
    assert set(forecast["item_type"]) <= types | {"unknown"}
    assert (forecast.groupby("item_type").size() == 6).all()
    assert (forecast["forecast_loans"] >= 0).all()
    last_loan = read_table(spark, root, "loans").agg(F.max("loan_date")).first()[0]
    assert forecast["week_start"].min() > last_loan - dt.timedelta(days=7)


def test_item_demand_forecast_held_out_weeks(spark, data_root):
    """Fit on loans before June 2024, forecast 12 weeks, compare with what happened."""
    root = f"{data_root}/sf0.01"
    loans, catalogue = read_table(spark, root, "loans"), read_table(spark, root, "catalogue")
    train = loans.filter(F.col("loan_date") < F.lit(dt.date(2024, 6, 3)))
    forecast = models.item_demand_forecast(train, catalogue, 12).toPandas()
    actual = models.weekly_loans_by_type(loans, catalogue).toPandas()
    joined = forecast.merge(actual, on=["item_type", "week_start"])
    assert len(joined) >= 12 * 4
    history = models.weekly_loans_by_type(train, catalogue).toPandas().sort_values("week_start")
    naive = history.groupby("item_type").tail(12).groupby("item_type")["loans"].mean().rename("naive")
    joined = joined.join(naive, on="item_type")
    model_error = (joined["forecast_loans"] - joined["loans"]).abs().sum()
    naive_error = (joined["naive"] - joined["loans"]).abs().sum()
    assert model_error <= 1.25 * naive_error
    books = joined[joined["item_type"] == "Book"]
    assert (books["forecast_loans"] - books["loans"]).abs().mean() < 0.1 * books["loans"].mean()


def test_features_pass_no_table_through_the_driver(spark, data_root):
    loans, members, catalogue = (read_table(spark, f"{data_root}/sf0.001", t) for t in ("loans", "members", "catalogue"))
    features = models._member_item_features(loans, members, catalogue)
    assert "Broadcast" not in features._jdf.queryExecution().executedPlan().toString()

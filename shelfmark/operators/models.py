"""Predictive jobs over the loan history: late returns, unpaid fines, demand.

Features are built with DataFrame joins, and the classifiers are Spark ML
gradient-boosted trees, trained and applied on the executors.  Only what is
known at the time of prediction is used: no feature depends on the return dates
or repayments of any other loan.

The demand forecast aggregates loans to (item type, week) first: that
series is bounded by the calendar, not by the number of loans, and each item
type's series is fitted in its own task with ``applyInPandas``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.dedupe import distinct_loans
from shelfmark.session import checkpoint_root

DEFAULT_SPLIT = "2024-01-01"
# Labelled rows a classifier is fitted to, about; all rows are scored.
TRAINING_ROWS = 2_000_000
ROWS_A_TASK = 1 << 16  # at least, if there are as many


def _years(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier) / F.lit(365.25)


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` of ``rows`` at most, chosen by a hash of ``key``."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows if share == 1.0 else rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def _member_item_features(rows: DataFrame, members: DataFrame, catalogue: DataFrame) -> DataFrame:
    people = members.select(
        "member_id", "date_of_birth", "membership_start_date", "membership_end_date", "city"
    )
    items = catalogue.select("item_id", "item_type", "year_of_publication")
    # Merged, as both tables grow with the library: broadcast, they would pass through the driver.
    return (
        rows.join(people.hint("merge"), "member_id", "left")
        .join(items.hint("merge"), "item_id", "left")
        .withColumn("age", _years(F.col("loan_date"), F.col("date_of_birth")))
        .withColumn("tenure", _years(F.col("loan_date"), F.col("membership_start_date")))
        .withColumn("ended", F.col("membership_end_date").isNotNull().cast("double"))
        .withColumn("period", F.datediff("due_date", "loan_date").cast("double"))
        .withColumn("month", F.month("loan_date").cast("double"))
        .withColumn("weekday", F.dayofweek("loan_date").cast("double"))
        .withColumn("item_age", (F.year("loan_date") - F.col("year_of_publication")).cast("double"))
        .withColumn("item_type", F.coalesce(F.col("item_type"), F.lit("unknown")))
    )


def _fit_and_score(train: DataFrame, score: DataFrame, numeric: list[str], label: str, out: str, seed: int) -> DataFrame:
    # Trees split on a sentinel as well as on a missing-value flag.
    # The features are joined once and kept for the passes of the fit (the
    # indexer's pass and the trees'); lost blocks are recomputed from lineage.
    train = train.fillna(-1.0, subset=numeric).select(label, "item_type", *numeric).persist(StorageLevel.MEMORY_AND_DISK)
    score = score.fillna(-1.0, subset=numeric)
    indexer = StringIndexer(inputCol="item_type", outputCol="item_type_ix", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + ["item_type_ix"], outputCol="features")
    # 20 rounds at step 0.2 score held-out 2024 loans as well as 40 at 0.1
    # (AUC 0.690 against 0.690) with half the passes over the data.
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=20, maxDepth=4, stepSize=0.2, seed=seed)
    try:
        # Every task of the some hundred passes reports to the driver, so their number follows the rows
        # the trees learn from, not the size of the tables these were drawn from.
        few = train.coalesce(max(1, -(-train.count() // ROWS_A_TASK)))
        model = Pipeline(stages=[indexer, assembler, gbt]).fit(few)
    finally:
        train.unpersist()
    scored = model.transform(score)
    return scored.withColumn(out, vector_to_array("probability")[1])


def late_return_model(
    loans: DataFrame,
    members: DataFrame,
    catalogue: DataFrame,
    split: str = DEFAULT_SPLIT,
    seed: int = 7,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Probability that a loan comes back late, for loans of ``split``'s year on or open loans.

    Trained on returned loans taken out before ``split``; label: returned
    after the due date.  Features are known at checkout: loan period, dates,
    member age and tenure, item type and age.  About ``training_rows`` loans at
    most are used for the fit.
    """
    checkpoint_root(loans.sparkSession)
    cut = dt.date.fromisoformat(split)
    end = dt.date(cut.year + 1, 1, 1)
    base = distinct_loans(loans.select("loan_id", "member_id", "item_id", "loan_date", "due_date", "return_date"))
    base = base.withColumn(
        "late", (F.col("return_date") > F.col("due_date")).cast("double")
    ).checkpoint(eager=True)
    train_rows = base.filter(F.col("return_date").isNotNull() & (F.col("loan_date") < F.lit(cut)))
    target = base.filter(
        ((F.col("loan_date") >= F.lit(cut)) & (F.col("loan_date") < F.lit(end))) | F.col("return_date").isNull()
    )

    train = _member_item_features(bounded_sample(train_rows, "loan_id", training_rows), members, catalogue)
    numeric = ["period", "age", "tenure", "ended", "month", "weekday", "item_age"]
    scored = _fit_and_score(
        train, _member_item_features(target, members, catalogue), numeric, "late", "late_probability", seed
    )
    return scored.select("loan_id", F.col("late_probability").cast("double"))


def fine_nonpayment_model(
    fines: DataFrame,
    loans: DataFrame,
    members: DataFrame,
    catalogue: DataFrame,
    split: str = DEFAULT_SPLIT,
    seed: int = 7,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Probability that a fine stays unpaid, for fines of loans due on or after ``split``.

    Trained on fines of loans due before ``split``; label: nothing repaid.
    Features: amount owed, whether and how late the loan came back, loan
    period, member and item attributes.  Repayment columns are never used.
    About ``training_rows`` fines at most are used for the fit.
    """
    checkpoint_root(loans.sparkSession)
    cut = dt.date.fromisoformat(split)
    owner = distinct_loans(loans.select("loan_id", "member_id", "item_id", "loan_date", "due_date", "return_date"))
    rows = (
        fines.select("fine_id", "loan_id", "fine_owed", F.col("amount_repaid").isNull().cast("double").alias("unpaid"))
        .join(owner, "loan_id", "inner")
        .checkpoint(eager=True)
    )
    train_rows = rows.filter(F.col("due_date") < F.lit(cut))
    target = rows.filter(F.col("due_date") >= F.lit(cut))

    def features(part: DataFrame) -> DataFrame:
        return (
            _member_item_features(part, members, catalogue)
            .withColumn("owed", F.col("fine_owed").cast("double"))
            .withColumn("open", F.col("return_date").isNull().cast("double"))
            .withColumn("days_late", F.datediff("return_date", "due_date").cast("double"))
        )

    numeric = ["owed", "open", "days_late", "period", "age", "tenure", "ended", "item_age"]
    train = features(bounded_sample(train_rows, "fine_id", training_rows))
    scored = _fit_and_score(train, features(target), numeric, "unpaid", "unpaid_probability", seed)
    return scored.select("fine_id", F.col("unpaid_probability").cast("double"))


def weekly_loans_by_type(loans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct loans per (item type, week starting Monday), complete weeks only."""
    per_item_week = (
        distinct_loans(loans.select("loan_id", "item_id", "loan_date"))
        .withColumn("week_start", F.to_date(F.date_trunc("week", F.col("loan_date"))))
        .groupBy("item_id", "week_start")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    typed = per_item_week.join(catalogue.select("item_id", "item_type"), "item_id", "left").withColumn(
        "item_type", F.coalesce(F.col("item_type"), F.lit("unknown"))
    )
    weekly = typed.groupBy("item_type", "week_start").agg(F.sum("loans").alias("loans"))
    last_day = loans.agg(F.max("loan_date").alias("last_day"))
    # A week is complete when the data reaches its Sunday.
    return weekly.crossJoin(F.broadcast(last_day)).filter(
        F.date_add("week_start", 6) <= F.col("last_day")
    ).drop("last_day")


FORECAST_SCHEMA = "item_type string, week_start date, forecast_loans double"


def _fit_series(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_start")
        start = pd.Timestamp(pdf["week_start"].min())
        weeks = ((pd.to_datetime(pdf["week_start"]) - start).dt.days // 7).to_numpy(dtype=float)
        y = pdf["loans"].to_numpy(dtype=float)
        # Weeks after a type's last loan, up to the last complete week of the data, count as 0.
        last = float((pd.Timestamp(pdf["data_last_week"].iloc[0]) - start).days // 7)
        all_weeks = np.arange(0, last + 1)
        counts = np.zeros(len(all_weeks))
        counts[weeks.astype(int)] = y

        def design(t: np.ndarray) -> np.ndarray:
            angle = 2 * np.pi * t / 52.1775
            return np.column_stack(
                [np.ones_like(t), t, t * t, np.sin(angle), np.cos(angle), np.sin(2 * angle), np.cos(2 * angle)]
            )

        # Every week counts, the latest ones most.
        weights = np.sqrt(np.exp((all_weeks - last) / 52.0))
        coef, *_ = np.linalg.lstsq(design(all_weeks) * weights[:, None], counts * weights, rcond=None)
        future = np.arange(last + 1, last + 1 + horizon)
        forecast = np.clip(design(future) @ coef, 0, None)
        return pd.DataFrame(
            {
                "item_type": pdf["item_type"].iloc[0],
                "week_start": [(start + pd.Timedelta(weeks=int(t))).date() for t in future],
                "forecast_loans": forecast,
            }
        )

    return fit


def item_demand_forecast(loans: DataFrame, catalogue: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast weekly loans per item type for the ``horizon`` weeks after the data.

    Each type's weekly series gets a quadratic trend and yearly seasonality
    (two harmonics), fitted by least squares to all its weeks, recent ones weighted most.
    """
    weekly = weekly_loans_by_type(loans, catalogue)
    # One row: the last complete week of the whole data, shared by every series.
    last_week = weekly.agg(F.max("week_start").alias("data_last_week"))
    return (
        weekly.crossJoin(F.broadcast(last_week))
        .groupBy("item_type")
        .applyInPandas(_fit_series(horizon), FORECAST_SCHEMA)
    )

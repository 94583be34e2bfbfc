"""Lasting changes in how much is lent.

Spark counts the loans per week.  What is left for each item type is one short
series, as long as the library has weeks, which is cut at its change points in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import collation_key
from shelfmark.operators.dedupe import distinct_loans

MIN_WEEKS = 13
EQUAL = 1e-9  # relative difference below which two costs are the same


def stretches(counts: np.ndarray, min_weeks: int = MIN_WEEKS) -> list[int]:
    """Where the stretches of steady level begin in a series of weekly counts.

    They make the squared distances of all counts from their stretch's mean, plus
    a price for each stretch, smallest.  The price is ln(n) times the mean squared step from week to
    week, which is how much counts vary without any change of level.  On a tie the
    fewest stretches count, then the earliest starts.
    """
    n = len(counts)
    if n < 2 * min_weeks:
        return [0][:n]
    price = math.log(n) * float(np.mean(np.diff(counts) ** 2.0))
    sums, squares = (np.append(0.0, np.cumsum(counts.astype(float) ** power)) for power in (1, 2))
    cost, starts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = 0.0
    for end in range(min_weeks, n + 1):
        first = np.arange(end - min_weeks + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = cost[first] + spread + price
        tied = np.flatnonzero(total <= total.min() + EQUAL * max(1.0, squares[end]))
        best = min(tied.tolist(), key=lambda at: (len(starts[at]), (*starts[at], at)))
        cost[end], starts[end] = total[best], (*starts[best], best)
    return list(starts[n])


def lending_level_changes(loans: DataFrame, catalogue: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """``item_type, first_week, weeks, loans_per_week``: each type's stretches of steady lending.

    Weeks run from Monday to Sunday; those that the loans cover only in part are left
    out, those without loans count.  Types that differ in case or trailing blanks are one.
    """
    types = catalogue.select("item_id", collation_key("item_type").alias("item_type")).dropDuplicates(["item_id"])
    lent = distinct_loans(loans.select("loan_id", "item_id", "loan_date")).join(types, "item_id")
    days = lent.groupBy("item_type", "loan_date").agg(F.count("*").alias("n"))
    first, last = days.agg(F.min("loan_date"), F.max("loan_date")).first()
    monday = lambda day: (pd.Timestamp(day) - pd.Timedelta(days=pd.Timestamp(day).weekday())).normalize()
    weeks = pd.date_range(monday(first + pd.Timedelta(days=6)), monday(last + pd.Timedelta(days=1)), freq="7D", inclusive="left") if first else []

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        counts = series.set_index(pd.to_datetime(series.week)).n.reindex(weeks, fill_value=0).to_numpy()
        begins = stretches(counts, min_weeks)
        parts = np.split(counts, begins[1:])
        return pd.DataFrame(
            {
                "item_type": series.item_type.iloc[0],
                "first_week": [weeks[at].date() for at in begins],
                "weeks": [len(part) for part in parts][: len(begins)],
                "loans_per_week": [float(part.mean()) for part in parts[: len(begins)]],
            }
        )

    weekly = days.groupBy("item_type", F.trunc("loan_date", "week").alias("week")).agg(F.sum("n").alias("n"))
    return weekly.groupBy("item_type").applyInPandas(cut, "item_type string, first_week date, weeks int, loans_per_week double")

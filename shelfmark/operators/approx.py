"""Estimates and samples over the loans table.

Distinct borrowers per date use HyperLogLog++ (``approx_count_distinct``):
dates are few and their member sets grow with the data, so a fixed-size
sketch per date that merges map-side is the cheap plan.  Items are the
opposite: many groups with a handful of borrowers each, where a sketch
buffer per item per task (kilobytes) outweighs the pairs it summarises, so
borrowers per item are counted exactly in two levels (distinct pairs, then
counts).  Quantiles use Spark's Greenwald-Khanna summaries
(``percentile_approx``).  The sample is a hash of the loan key compared with
the fraction, so it is independent of partitioning and reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.dedupe import distinct_loans
from shelfmark.operators.reports import loan_count_by_item

# Relative standard deviation of the per-date sketches: 2% keeps at least
# 95% of estimates within 5% (2.5 standard deviations) at 4096 registers.
DEFAULT_RSD = 0.02
QUANTILES = (0.5, 0.9, 0.99)


def approx_borrowers_per_item(loans: DataFrame) -> DataFrame:
    """Borrowers per item, counted exactly (at least 1 for every item in loans).

    Spark plans the distinct count in two levels: (item, member) pairs are
    de-duplicated map-side and shuffled on the pair, so a popular item is
    spread over many tasks, then per-item counts are merged.
    """
    return loans.groupBy("item_id").agg(
        F.greatest(F.countDistinct("member_id"), F.lit(1)).cast("long").alias("borrowers")
    )


def approx_daily_active_members(loans: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    return loans.groupBy("loan_date").agg(
        F.approx_count_distinct("member_id", rsd).cast("long").alias("members")
    )


def approx_overdue_quantiles(
    loans: DataFrame, probabilities: Sequence[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of days late among distinct loans returned late.

    Rank error is at most 1/``accuracy`` of the number of late returns.
    """
    late = loans.filter(F.col("return_date") > F.col("due_date")).select(
        "loan_id", F.datediff("return_date", "due_date").alias("x")
    )
    probs = [float(p) for p in probabilities]
    summary = distinct_loans(late).agg(F.percentile_approx("x", probs, accuracy).alias("q"))
    return summary.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in probs]).alias("probability"),
                F.col("q").alias("overdue_days"),
            )
        )
    ).select(F.col("probability").cast("double"), F.col("overdue_days").cast("int"))


def approx_top_items(loans: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` items with most distinct loans.

    Per-item counts are exact (the error bound allows estimates, but an
    exact two-level aggregation is as cheap here); the limit is the report.
    """
    counts = loan_count_by_item(loans.select("item_id", "loan_id"))
    return counts.orderBy(F.col("loans").desc(), F.col("item_id").asc()).limit(k).select(
        "item_id", F.col("loans").cast("long")
    )


def sample_loans_for_audit(loans: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each distinct loan kept independently with probability ``fraction``.

    The draw is a 53-bit hash of (loan_id, seed): copies of a loan draw the
    same value, so the filter runs before the de-duplication shuffle.
    """
    unit = F.xxhash64(F.col("loan_id"), F.lit(int(seed))).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return distinct_loans(loans.filter(unit < F.lit(float(fraction))))

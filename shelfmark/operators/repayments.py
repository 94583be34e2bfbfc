"""Recording repayments on the fines they pay."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import AsOf
from shelfmark.functions.money import money

REPAYMENT_COLUMNS = ("payment_id", "loan_id", "amount_repaid", "date_of_repayment", "repayment_method")


def split_repayments(repayments: DataFrame, fines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``repayments`` with the ``fine_id`` each pays, and those for loans without a fine.

    A payment names a loan.  It pays that loan's fine, the one with the smallest key if
    there are several.  A redelivered payment counts once, one without an amount not at all.
    """
    paid = repayments.select(*REPAYMENT_COLUMNS).filter("amount_repaid is not null").dropDuplicates(["payment_id"])
    matched = paid.join(fines.groupBy("loan_id").agg(F.min("fine_id").alias("fine_id")), "loan_id", "left")
    return matched.filter("fine_id is not null"), matched.filter("fine_id is null").select(*REPAYMENT_COLUMNS)


def record_repayments(fines: DataFrame, matched: DataFrame, as_of=None) -> DataFrame:
    """``fines`` after the payments in ``matched``, which has ``fine_id`` besides the payments' columns.

    Amounts are added to what was repaid before.  The latest payment gives the date and method,
    unless the fine has a later one; payments without a time are made at ``as_of``.
    """
    now = AsOf.parse(as_of).timestamp()
    payment = F.struct(F.coalesce("date_of_repayment", now).alias("at"), "payment_id", F.col("repayment_method").alias("method"))
    sums = matched.groupBy("fine_id").agg(F.sum("amount_repaid").alias("paid"), F.max(payment).alias("last"))
    repaid = F.when(F.col("paid").isNull(), F.col("amount_repaid")).otherwise(F.coalesce("amount_repaid", F.lit(Decimal(0))) + F.col("paid"))
    newer = F.col("last").isNotNull() & F.coalesce(F.col("last.at") >= F.col("date_of_repayment"), F.lit(True))
    return (
        fines.join(sums, "fine_id", "left")
        .withColumns(
            {
                "repayment_method": F.when(newer, F.col("last.method")).otherwise(F.col("repayment_method")),
                "date_of_repayment": F.when(newer, F.col("last.at")).otherwise(F.col("date_of_repayment")),
                "outstanding_balance": F.when(F.col("paid").isNull(), F.col("outstanding_balance")).otherwise(money(F.col("fine_owed") - repaid)),
                "amount_repaid": money(repaid),
            }
        )
        .select(*fines.columns)
    )

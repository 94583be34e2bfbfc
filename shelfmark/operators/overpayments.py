"""Using what members paid too much on some fines for their open ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.money import money
from shelfmark.operators.dedupe import distinct_loans
from shelfmark.operators.running import running_before
from shelfmark.session import checkpoint_root

# Amounts of one member that one task looks at together.
CHUNK_AMOUNT = 10_000


def allocate_overpayments(fines: DataFrame, loans: DataFrame) -> DataFrame:
    """Which open fines a member's overpaid ones cover: ``member_id, overpaid_fine_id, open_fine_id, amount``.

    Both kinds are taken by their loans' due dates, then by ``fine_id``: a fine is
    covered in full before the next gets anything.  Fines without a loan are ignored.

    Laid end to end, a member's overpaid amounts and open amounts are two rulers.  Between two
    neighbouring marks of either, money moves from one overpaid fine to one open fine, so
    sorting the marks is enough and no fine is compared with all others.
    """
    checkpoint_root(fines.sparkSession)
    balance = F.col("fine_owed") - F.coalesce("amount_repaid", F.lit(Decimal(0)))
    owners = distinct_loans(loans.select("loan_id", "member_id", "due_date")).filter("member_id is not null")
    amounts = (
        fines.select("fine_id", "loan_id", balance.alias("balance")).filter("balance != 0")
        .join(owners, "loan_id")
        .select("member_id", "due_date", "fine_id", F.when(F.col("balance") < 0, "overpaid").otherwise("open").alias("kind"), F.abs("balance").cast("decimal(28,4)").alias("size"))
        .withColumn("ruler", F.concat_ws(" ", "kind", "member_id"))
        .checkpoint()
    )
    both = amounts.groupBy("member_id").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "open", F.col("size"))), F.lit(0)).alias("open"),
        F.coalesce(F.sum(F.when(F.col("kind") == "overpaid", F.col("size"))), F.lit(0)).alias("overpaid"),
    )
    both = both.select("member_id", F.least("open", "overpaid").alias("moved")).filter("moved > 0")
    add = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    placed = running_before(
        amounts.join(both, "member_id"), "start", F.sum, F.col("size"), "ruler", F.trunc("due_date", "month"), ["due_date", "fine_id"], add
    )
    marks = (
        placed.filter("start < moved")
        .groupBy("member_id", F.col("start").cast("decimal(38,4)").alias("start"), "moved")
        .agg(*[F.max(F.when(F.col("kind") == kind, F.col("fine_id"))).alias(kind) for kind in ("overpaid", "open")])
        .checkpoint()
    )
    chunk = F.floor(F.col("start") / CHUNK_AMOUNT)
    for kind in ("overpaid", "open"):
        begun = F.when(F.col(kind).isNotNull(), F.struct("start", F.col(kind).alias("fine_id")))
        marks = running_before(marks, f"{kind}_before", F.max, begun, "member_id", chunk, ["start"], F.greatest)
    # Seen from the end, the mark before is the next one.
    back = marks.withColumn("back", -F.col("start"))
    ended = running_before(back, "next", F.min, F.col("start"), "member_id", F.floor(F.col("back") / CHUNK_AMOUNT), ["back"], F.least)
    return ended.select(
        "member_id",
        F.coalesce("overpaid", "overpaid_before.fine_id").alias("overpaid_fine_id"),
        F.coalesce("open", "open_before.fine_id").alias("open_fine_id"),
        money(F.coalesce("next", "moved") - F.col("start")).alias("amount"),
    )


# Reference SQL (DuckDB).
ALLOCATE_OVERPAYMENTS_SQL = """
WITH f AS (
  SELECT member_id, fine_id, due_date, fine_owed - coalesce(amount_repaid, 0) AS balance
  FROM fine_repayments JOIN (SELECT DISTINCT loan_id, member_id, due_date FROM loans) USING (loan_id)),
r AS (
  SELECT member_id, fine_id, balance < 0 AS paid, abs(balance) AS size,
         sum(abs(balance)) OVER (PARTITION BY member_id, balance < 0 ORDER BY due_date, fine_id) AS stop
  FROM f WHERE balance <> 0)
SELECT p.member_id, p.fine_id AS overpaid_fine_id, o.fine_id AS open_fine_id,
       CAST(least(p.stop, o.stop) - greatest(p.stop - p.size, o.stop - o.size) AS DECIMAL(19,4)) AS amount
FROM r p JOIN r o ON o.member_id = p.member_id AND p.paid AND NOT o.paid
  AND least(p.stop, o.stop) > greatest(p.stop - p.size, o.stop - o.size)
"""

"""Periodic reviews: members' borrowing, the age of open fines, stock turnover."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import AsOf, days_late
from shelfmark.functions.money import money
from shelfmark.functions.text import collation_key
from shelfmark.operators.dedupe import distinct_loans


def _count(condition: Column) -> Column:
    return F.coalesce(F.sum(condition.cast("long")), F.lit(0))


def _total(amount: str) -> Column:
    return money(F.coalesce(F.sum(amount), F.lit(Decimal(0))))


def member_borrowing_profile(members: DataFrame, loans: DataFrame, fines: DataFrame, as_of=None) -> DataFrame:
    """Per member: loans, late-return rate, open and overdue loans, fines owed and repaid."""
    today = AsOf.parse(as_of).date_lit()
    per_loan = fines.groupBy("loan_id").agg(_total("fine_owed").alias("owed"), _total("amount_repaid").alias("repaid"))
    own = distinct_loans(loans.select("loan_id", "member_id", "due_date", "return_date")).join(per_loan, "loan_id", "left")
    returned = F.col("return_date").isNotNull()
    profile = own.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg(F.when(returned, (F.col("return_date") > F.col("due_date")).cast("double"))).alias("late_return_rate"),
        _count(~returned).alias("open_loans"),
        _count(~returned & (F.col("due_date") < today)).alias("overdue_loans"),
        _total("owed").alias("fines_owed"),
        _total("repaid").alias("fines_repaid"),
    )
    none = {c: F.coalesce(c, F.lit(0)) for c in ("loans", "open_loans", "overdue_loans")}
    none |= {c: money(F.coalesce(c, F.lit(Decimal(0)))) for c in ("fines_owed", "fines_repaid")}
    return members.select("member_id").join(profile, "member_id", "left").withColumns(none)


def fine_ageing_report(fines: DataFrame, loans: DataFrame, as_of=None) -> DataFrame:
    """Outstanding balances by repayment method and days since the loan was due."""
    balance = F.col("fine_owed") - F.coalesce("amount_repaid", F.lit(Decimal(0)))
    open_fines = fines.select("loan_id", "repayment_method", balance.alias("balance")).filter("balance > 0")
    aged = open_fines.join(distinct_loans(loans.select("loan_id", "due_date")), "loan_id")
    days = days_late(AsOf.parse(as_of).date_lit(), "due_date")
    bucket = F.when(days <= 30, "0-30").when(days <= 90, "31-90").when(days <= 365, "91-365").otherwise("over 365")
    return aged.groupBy(collation_key("repayment_method").alias("repayment_method"), bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("fines"), money(F.sum("balance")).alias("outstanding")
    )


def item_turnover_by_type(loans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per item type and year: items in stock, their loans, loans per item and the part never lent.

    An item is in stock from the year it was added to the year it was lost or
    removed, and in any other year in which it was lent.
    """
    lent = (
        distinct_loans(loans.select("loan_id", "item_id", "loan_date"))
        .groupBy("item_id", F.year("loan_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(catalogue.select("item_id"), "item_id", "left_semi")
    )
    years = lent.select("year").distinct()
    span = years.agg(F.min("year").alias("first"), F.max("year").alias("last"))  # one row
    first = F.greatest(F.year("added_date"), "first")
    last = F.least(F.coalesce(F.year("lost_or_removed_date"), "last"), "last")
    in_stock = catalogue.crossJoin(F.broadcast(span)).filter(first <= last)
    in_stock = in_stock.select("item_id", F.explode(F.sequence(first, last)).alias("year")).join(years, "year", "left_semi")
    return (
        in_stock.join(lent, ["item_id", "year"], "full")
        .join(catalogue.select("item_id", collation_key("item_type").alias("item_type")), "item_id")
        .groupBy("item_type", "year")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("loans"),
            F.avg(F.col("n").isNull().cast("double")).alias("unlent_share"),
        )
        .select("item_type", "year", "items", "loans", (F.col("loans") / F.col("items")).alias("loans_per_item"), "unlent_share")
    )


# Reference SQL (DuckDB), default reporting moment 2025-01-01 12:00:00.
MEMBER_BORROWING_PROFILE_SQL = """
WITH l AS (SELECT DISTINCT loan_id, member_id, due_date, return_date FROM loans),
p AS (
  SELECT member_id, count(*) AS loans,
         avg(CASE WHEN return_date IS NOT NULL THEN CAST(return_date > due_date AS INT) END) AS late_return_rate,
         count(*) FILTER (return_date IS NULL) AS open_loans,
         count(*) FILTER (return_date IS NULL AND due_date < DATE '2025-01-01') AS overdue_loans
  FROM l GROUP BY member_id),
f AS (SELECT member_id, sum(fine_owed) AS owed, sum(amount_repaid) AS repaid
      FROM fine_repayments JOIN l USING (loan_id) GROUP BY member_id)
SELECT m.member_id, coalesce(loans, 0) AS loans, late_return_rate, coalesce(open_loans, 0) AS open_loans,
       coalesce(overdue_loans, 0) AS overdue_loans, CAST(coalesce(owed, 0) AS DECIMAL(19,4)) AS fines_owed,
       CAST(coalesce(repaid, 0) AS DECIMAL(19,4)) AS fines_repaid
FROM members m LEFT JOIN p USING (member_id) LEFT JOIN f USING (member_id)
"""

FINE_AGEING_REPORT_SQL = """
WITH f AS (
  SELECT lower(rtrim(repayment_method)) AS repayment_method, fine_owed - coalesce(amount_repaid, 0) AS balance,
         date_diff('day', due_date, DATE '2025-01-01') AS days
  FROM fine_repayments JOIN (SELECT DISTINCT loan_id, due_date FROM loans) USING (loan_id))
SELECT repayment_method,
       CASE WHEN days <= 30 THEN '0-30' WHEN days <= 90 THEN '31-90' WHEN days <= 365 THEN '91-365'
            ELSE 'over 365' END AS age_bucket,
       count(*) AS fines, CAST(sum(balance) AS DECIMAL(19,4)) AS outstanding
FROM f WHERE balance > 0 GROUP BY 1, 2
"""

ITEM_TURNOVER_BY_TYPE_SQL = """
WITH l AS (SELECT item_id, year(loan_date) AS y, count(DISTINCT loan_id) AS n
           FROM loans WHERE item_id IN (SELECT item_id FROM catalogue) GROUP BY 1, 2),
s AS (SELECT lower(rtrim(item_type)) AS item_type, y.y, n
      FROM catalogue c CROSS JOIN (SELECT DISTINCT y FROM l) y LEFT JOIN l ON l.item_id = c.item_id AND l.y = y.y
      WHERE n IS NOT NULL OR (year(added_date) <= y.y AND coalesce(year(lost_or_removed_date) >= y.y, true)))
SELECT item_type, CAST(y AS INT) AS year, count(*) AS items, coalesce(sum(n), 0) AS loans,
       coalesce(sum(n), 0) / count(*) AS loans_per_item, avg(CAST(n IS NULL AS INT)) AS unlent_share
FROM s GROUP BY 1, 2
"""

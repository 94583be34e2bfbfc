"""How items move between members: joint borrowing, items lent twice, expected returns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.dates import AsOf
from shelfmark.functions.text import collation_key
from shelfmark.operators.dedupe import distinct_loans
from shelfmark.operators.running import running_before
from shelfmark.session import checkpoint_root

# A member with more items than this is very active; so many of them are counted apart, at most.
VERY_ACTIVE_ITEMS, VERY_ACTIVE_MEMBERS = 1000, 8


def _partners(k: int, min_members: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per item, the ``k`` others that most lists have, very active members included.

    The rows are sorted by item, so no more than one item's lists and a batch are held.
    """

    def counted() -> pa.RecordBatch:
        item, other, both = map(np.concatenate, zip(*held))
        item, other, both = (c[item != other] for c in (item, other, both))
        order = np.lexsort((other, item))
        item, other, both = item[order], other[order], both[order]
        first = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (other[1:] != other[:-1])))[: len(item)]
        members = np.diff(first, append=len(item)) + np.bitwise_count(both[first])
        found = [c[members >= min_members] for c in (item[first], other[first], members)]
        order = np.lexsort((found[1], -found[2], found[0]))
        item, other, members = (c[order] for c in found)
        best = np.arange(len(item)) - np.searchsorted(item, item) < k
        return pa.RecordBatch.from_arrays([pa.array(c[best]) for c in (item, other, members)], ["item_id", "other_item_id", "members"])

    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        items, times = batch["item_id"].to_numpy(), batch["others"].value_lengths().to_numpy()
        masks = np.repeat(batch["mask"].to_numpy(), times) & batch["masks"].flatten().to_numpy()
        columns = np.repeat(items, times), batch["others"].flatten().to_numpy(), masks
        last = int(np.searchsorted(columns[0], items[-1]))  # here the last item begins, which may go on
        if last or (held and held[-1][0][0] != items[-1]):
            held.append([c[:last] for c in columns])
            yield counted()
            held = []
        held.append([c[last:] for c in columns])
    if held:
        yield counted()


def also_borrowed_items(
    loans: DataFrame,
    catalogue: DataFrame,
    k: int = 10,
    min_members: int = 2,
    active_items: int = VERY_ACTIVE_ITEMS,
) -> DataFrame:
    """Per catalogue item, the ``k`` others that most of its borrowers also borrowed.

    Returns ``item_id, other_item_id, members, rank``.  ``members`` counts distinct
    members with loans of both items, at any time; pairs with fewer than
    ``min_members`` are left out.  Ties go to the smaller ``other_item_id``.

    A member's items are paired with each other, which would be quadratic for the few
    that borrow a large part of the stock.  Those members are a bit each in a mask that every
    item carries instead, and count for a pair where both masks have the bit.
    Pairs that only they join need no pairing either: items with equal
    masks have equal counts, so the first few by id stand for them all.
    """
    spark = loans.sparkSession
    checkpoint_root(spark)
    lent = (
        loans.select("member_id", "item_id").dropna().distinct()
        .join(catalogue.select("item_id").distinct(), "item_id", "left_semi")
        .checkpoint()
    )
    counts = lent.groupBy("member_id").count().filter(F.col("count") > active_items)
    active = [r.member_id for r in counts.orderBy(F.desc("count"), "member_id").limit(VERY_ACTIVE_MEMBERS).collect()]
    if active:
        bit = F.lit(0)
        for i, member in enumerate(active):
            bit = F.when(F.col("member_id") == member, 1 << i).otherwise(bit)
        masks = lent.filter(F.col("member_id").isin(active)).groupBy("item_id").agg(F.sum(bit).cast("int").alias("mask"))
        usual = lent.filter(~F.col("member_id").isin(active)).join(masks, "item_id", "left").fillna(0, ["mask"])
    else:
        usual = lent.withColumn("mask", F.lit(0))

    # Each item gets its borrowers' whole lists, and is compared with the others where these meet.
    own = F.collect_list(F.struct("item_id", F.col("mask").cast("short").alias("mask")))
    found = (
        usual.groupBy("member_id").agg(own.alias("own")).filter(F.size("own") > 1)
        .select(F.col("own.item_id").alias("others"), F.col("own.mask").alias("masks"))
        .select("others", "masks", F.posexplode("others").alias("at", "item_id"))
        .select("item_id", F.col("masks")[F.col("at")].alias("mask"), "others", "masks")
        .repartition("item_id").sortWithinPartitions("item_id")
        .mapInArrow(partial(_partners, k, min_members), "item_id long, other_item_id long, members long")
    )
    if len(active) >= min_members:
        # One more than k of each mask, as an item isn't its own partner.
        first = F.row_number().over(Window.partitionBy("mask").orderBy("item_id"))
        examples = masks.withColumn("place", first).filter(F.col("place") <= k + 1)
        examples = examples.select(F.col("mask").alias("other_mask"), F.col("item_id").alias("other_item_id"))
        kinds = masks.select("mask").distinct()  # 255 at most
        shared = F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask"))).cast("long")
        best = F.row_number().over(Window.partitionBy("mask").orderBy(F.desc("members"), "other_item_id"))
        partners = (
            examples.join(F.broadcast(kinds), shared >= min_members)
            .select("mask", "other_item_id", shared.alias("members"))
            .withColumn("place", best)
            .filter(F.col("place") <= k + 1)
        )
        joined = masks.join(F.broadcast(partners), "mask").filter("item_id != other_item_id")
        found = found.unionByName(joined.select("item_id", "other_item_id", "members"))
        found = found.groupBy("item_id", "other_item_id").agg(F.max("members").alias("members"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("members"), "other_item_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "other_item_id", "members", "rank")


def double_lent_items(loans: DataFrame) -> DataFrame:
    """Loans of items that an earlier loan, by another member, still had out.

    Returns ``loan_id, item_id, member_id, loan_date, earlier_loan_id``: of several
    earlier loans, the one returned last.  An item returned and lent on the same day isn't lent twice.

    Along an item's loans, the latest return so far decides, unless the same member
    made that loan; then the latest by anyone else does.  That one is the largest of
    the returns that were overtaken by another member's, or fell short of one.
    """
    checkpoint_root(loans.sparkSession)
    back = F.coalesce("return_date", F.lit("9999-12-31").cast("date"))
    entry = F.struct(back.alias("back"), (-F.col("loan_id")).alias("minus_loan_id"), "member_id").alias("entry")
    rows = distinct_loans(loans.select("loan_id", "item_id", "member_id", "loan_date", "return_date"))
    rows = rows.select("loan_id", "item_id", "member_id", "loan_date", entry).checkpoint()
    month = F.trunc("loan_date", "month")
    order = ["loan_date", "loan_id"]
    found = running_before(rows, "best", F.max, F.col("entry"), "item_id", month, order, F.greatest)
    beaten = F.when(F.col("entry.member_id") != F.col("best.member_id"), F.least("entry", "best"))
    found = running_before(found, "second", F.max, beaten, "item_id", month, order, F.greatest)
    other = F.when(F.col("best.member_id") != F.col("member_id"), F.col("best")).otherwise(F.col("second"))
    return (
        found.withColumn("other", other)
        .filter(F.col("other.back") > F.col("loan_date"))
        .select("loan_id", "item_id", "member_id", "loan_date", (-F.col("other.minus_loan_id")).alias("earlier_loan_id"))
    )


def expected_return_dates(loans: DataFrame, as_of=None) -> DataFrame:
    """When each open loan will probably come back: ``loan_id, expected_return_date, return_chance_30``.

    Loans with equal loan periods share a survival curve: the part of them still out
    after so many days.  Open loans count as out up to today (the Kaplan-Meier estimate).
    The expected date is where the curve has fallen to half of what it is
    today, null if it never does; the chance is that of a return within 30 more days.
    """
    today = AsOf.parse(as_of).date_lit()
    period, is_open = F.datediff("due_date", "loan_date"), F.col("return_date").isNull()
    known = distinct_loans(loans.select("loan_id", "loan_date", "due_date", "return_date")).select(
        "loan_id", "loan_date", period.alias("period"), F.datediff(F.coalesce("return_date", today), "loan_date").alias("days"), is_open.alias("is_open")
    )
    known = known.filter((F.col("days") >= 0) & (F.col("loan_date") <= today))
    # From here to the join back, one row per period and number of days.
    longer = Window.partitionBy("period").orderBy(F.desc("days"))
    shorter = Window.partitionBy("period").orderBy("days")
    left = 1 - F.col("returned") / F.col("at_risk")
    curve = (
        known.groupBy("period", "days")
        .agg(F.count("*").alias("n"), F.count_if(~F.col("is_open")).alias("returned"))
        .withColumn("at_risk", F.sum("n").over(longer))
        # The last of them may all have come back: the curve ends at zero.
        .withColumn("out", F.when(F.min(left).over(shorter) > 0, F.exp(F.sum(F.log(left)).over(shorter))).otherwise(0.0))
    )
    curves = curve.groupBy("period").agg(F.collect_list(F.struct("days", "out")).alias("curve"))

    def first_day(most):
        return F.array_min(F.transform(F.filter("curve", lambda p: p["out"] <= most), lambda p: p["days"]))

    later = F.array_min(F.transform(F.filter("curve", lambda p: p["days"] <= F.col("days") + 30), lambda p: p["out"]))
    estimates = (
        curve.filter("n > returned").select("period", "days", "out").join(curves, "period")
        .select("period", "days", first_day(F.col("out") / 2 + 1e-9).alias("expected"), (1 - later / F.col("out")).alias("return_chance_30"))
    )
    return (
        known.filter("is_open").join(estimates, ["period", "days"])
        .select("loan_id", F.date_add("loan_date", F.col("expected")).alias("expected_return_date"), "return_chance_30")
    )


def items_out_per_day(loans: DataFrame, catalogue: DataFrame, as_of=None) -> DataFrame:
    """Loans out and overdue at the end of each day: ``day, item_type, on_loan, overdue``.

    Every day from the first loan to ``as_of`` has a row for every item type.  A loan
    returned on its first day is never out.  Types that differ in case or trailing
    blanks are one; items without a type are left out.

    Each loan adds one on the day it goes out and takes it away on the day it comes back.  Those
    steps are summed per day before they are added up along the days, so the running totals see
    one row per type and day however many loans there are.
    """
    today = AsOf.parse(as_of).date_lit()
    types = catalogue.select("item_id", collation_key("item_type").alias("item_type")).dropna().dropDuplicates(["item_id"])
    lent = distinct_loans(loans.select("loan_id", "item_id", "loan_date", "due_date", "return_date")).join(types, "item_id")
    late_from = F.when(F.col("due_date").isNotNull(), F.greatest("loan_date", F.date_add("due_date", 1)))

    def stays_out(start) -> Column:
        still = F.col("return_date").isNull() | (F.col("return_date") > start)
        return F.coalesce(start.isNotNull() & still, F.lit(False)).cast("long")

    def step(day, on_loan, overdue) -> Column:
        return F.struct(day.alias("day"), on_loan.alias("on_loan"), overdue.alias("overdue"))

    none = F.lit(0).cast("long")
    out, late = stays_out(F.col("loan_date")), stays_out(late_from)
    steps = F.array(step(F.col("loan_date"), out, none), step(late_from, none, late), step(F.col("return_date"), -out, -late))
    daily = (
        lent.filter(F.col("loan_date").isNotNull()).select("item_type", F.inline(steps))
        .filter((F.col("day") <= today) & ((F.col("on_loan") != 0) | (F.col("overdue") != 0)))
        .groupBy("item_type", "day").agg(F.sum("on_loan").alias("on_loan"), F.sum("overdue").alias("overdue"))
    )
    first = lent.agg(F.min("loan_date").alias("first")).filter(F.col("first") <= today)
    days = first.select(F.explode(F.sequence("first", today)).alias("day"))
    every = types.select("item_type").distinct().join(F.broadcast(days)).select("item_type", "day", none.alias("on_loan"), none.alias("overdue"))
    so_far = Window.partitionBy("item_type").orderBy("day")
    return (
        every.unionByName(daily).groupBy("item_type", "day").agg(F.sum("on_loan").alias("on_loan"), F.sum("overdue").alias("overdue"))
        .select("day", "item_type", F.sum("on_loan").over(so_far).alias("on_loan"), F.sum("overdue").over(so_far).alias("overdue"))
    )


# Reference SQL (DuckDB), default reporting moment 2025-01-01 12:00:00.
ALSO_BORROWED_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT member_id, item_id FROM loans SEMI JOIN catalogue USING (item_id)),
p AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS members
      FROM l a JOIN l b ON a.member_id = b.member_id AND a.item_id <> b.item_id
      GROUP BY ALL HAVING count(*) >= 2)
SELECT item_id, other_item_id, members,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY members DESC, other_item_id) AS INTEGER) AS rank
FROM p QUALIFY rank <= 10
"""

DOUBLE_LENT_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT loan_id, item_id, member_id, loan_date, return_date FROM loans)
SELECT b.loan_id, b.item_id, b.member_id, b.loan_date, a.loan_id AS earlier_loan_id
FROM l b JOIN l a ON a.item_id = b.item_id AND a.member_id <> b.member_id
  AND (a.loan_date, a.loan_id) < (b.loan_date, b.loan_id) AND coalesce(a.return_date > b.loan_date, true)
QUALIFY row_number() OVER (PARTITION BY b.loan_id ORDER BY a.return_date DESC NULLS FIRST, a.loan_id) = 1
"""

EXPECTED_RETURN_DATES_SQL = """
WITH l AS (
  SELECT loan_id, loan_date, due_date - loan_date AS period, return_date IS NULL AS is_open,
         coalesce(return_date, DATE '2025-01-01') - loan_date AS days
  FROM (SELECT DISTINCT loan_id, loan_date, due_date, return_date FROM loans)
  WHERE loan_date <= DATE '2025-01-01' AND coalesce(return_date >= loan_date, true)),
d AS (SELECT period, days, count(*) AS n, count(*) FILTER (NOT is_open) AS r FROM l GROUP BY ALL),
c AS (SELECT period, days, 1 - r / sum(n) OVER (PARTITION BY period ORDER BY days DESC) AS keep FROM d),
s AS (SELECT period, days, product(keep) OVER (PARTITION BY period ORDER BY days) AS s FROM c),
o AS (SELECT period, days, s FROM s SEMI JOIN (SELECT period, days FROM l WHERE is_open) USING (period, days)),
e AS (
  SELECT o.period, o.days, min(s.days) FILTER (s.s <= o.s / 2 + 1e-9) AS expected,
         1 - min(s.s) FILTER (s.days <= o.days + 30) / o.s AS chance
  FROM o JOIN s USING (period) GROUP BY o.period, o.days, o.s)
SELECT loan_id, CAST(loan_date + CAST(expected AS INTEGER) AS DATE) AS expected_return_date, chance AS return_chance_30
FROM l JOIN e USING (period, days) WHERE is_open
"""

ITEMS_OUT_PER_DAY_SQL = """
WITH c AS (SELECT DISTINCT item_id, lower(rtrim(item_type)) AS item_type FROM catalogue WHERE item_type IS NOT NULL),
l AS (SELECT DISTINCT loan_id, item_type, loan_date, due_date, return_date FROM loans JOIN c USING (item_id)),
d AS (SELECT CAST(unnest(generate_series(min(loan_date), DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS day FROM l),
o AS (SELECT day, item_type, count(*) AS on_loan, count(*) FILTER (due_date < day) AS overdue
      FROM d JOIN l ON loan_date <= day AND coalesce(return_date, DATE '9999-12-31') > day GROUP BY ALL)
SELECT day, item_type, coalesce(on_loan, 0) AS on_loan, coalesce(overdue, 0) AS overdue
FROM d CROSS JOIN (SELECT DISTINCT item_type FROM c) LEFT JOIN o USING (day, item_type)
"""

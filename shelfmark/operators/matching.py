"""Finding the member behind an application that spells the details differently.

Applications and members are compared where two details agree exactly, such as
birthday and first name.  How much each agreement tells is learned from the tables:
how often two unrelated people agree by chance comes from counts of all
values, and how often the same person's details agree from expectation
maximisation over the patterns of agreement (the Fellegi-Sunter model).  Of those there
are some hundreds, however many pairs there may be.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.session import checkpoint_root

DETAILS = ("first_name", "last_name", "date_of_birth", "telephone_number", "address")
# Pairs are compared if they agree in two of the details, names alone aside.
BLOCKS = [pair for pair in combinations(range(len(DETAILS)), 2) if pair != (0, 1)]
DIFFERENT, SIMILAR, EQUAL, UNKNOWN = range(4)
STEPS = 100


def details(people: DataFrame, key: str) -> DataFrame:
    """``key``, a number for the row, and an array with an exact and a rough form of each detail, hashed.

    Case, outer blanks and blanks in telephone numbers don't matter.  Names are roughly
    equal if they begin with the same letter and end with the same two, birthdays
    within a month, addresses with one postcode.
    """

    def text(name: str) -> Column:
        return F.nullif(F.lower(F.trim(F.col(name))), F.lit(""))

    def both(exact: Column, rough: Column) -> Column:
        forms = {"exact": exact.cast("string"), "rough": rough.cast("string")}
        return F.struct(*[F.when(form.isNotNull(), F.xxhash64(form)).alias(name) for name, form in forms.items()])

    names = [both(text(n), F.concat(F.substring(text(n), 1, 1), F.right(text(n), F.lit(2)))) for n in DETAILS[:2]]
    phone = F.nullif(F.regexp_replace("telephone_number", r"\s", ""), F.lit(""))
    birthday = both(F.col("date_of_birth"), F.date_format("date_of_birth", "yyyy-MM"))
    address = both(F.concat_ws("|", text("address_line1"), text("postcode")), text("postcode"))
    return people.select(key, F.monotonically_increasing_id().alias("row"), F.array(*names, birthday, both(phone, phone), address).alias("details"))


def chance_agreement(left: DataFrame, right: DataFrame) -> np.ndarray:
    """How often a random pair of people is different, similar and equal in each detail."""
    forms = [F.struct(F.lit(2 * i + j).alias("form"), F.col("details")[i][name].alias("value")) for i in range(len(DETAILS)) for j, name in enumerate(("exact", "rough"))]
    sides = [side.select(F.explode(F.array(*forms)).alias("own"), F.lit(n).alias("side")) for n, side in enumerate((left, right))]
    counts = (
        sides[0].unionByName(sides[1]).select("own.form", "own.value", "side").filter("value is not null")
        .groupBy("form", "value").agg(*[F.count_if(F.col("side") == n).cast("double").alias(f"n{n}") for n in range(2)])
        .groupBy("form").agg(F.sum(F.col("n0") * F.col("n1")), F.sum("n0"), F.sum("n1"))
    )
    share = np.zeros(2 * len(DETAILS))
    for form, same, n0, n1 in counts.collect():
        share[form] = same / (n0 * n1) if n0 * n1 else 0.0
    equal, rough = share.reshape(-1, 2).T
    return np.maximum(np.stack([1 - rough, rough - equal, equal], axis=1), 1e-12)


def match_probabilities(patterns: np.ndarray, times: np.ndarray, chance: np.ndarray, pairs: float) -> np.ndarray:
    """The probability of being one person for each pattern of agreement.

    ``times`` counts the compared pairs with each pattern, ``pairs`` all there are: those
    not compared are taken to be different people.
    """
    same = np.tile([0.05, 0.15, 0.8], (len(chance), 1))
    prior = min(0.5, times.sum() / pairs / 2)
    for _ in range(STEPS):
        odds = np.full(len(patterns), prior / (1 - prior))
        for detail, levels in enumerate(patterns.T):
            known = levels != UNKNOWN
            odds[known] *= (same[detail] / chance[detail])[levels[known]]
        probability = odds / (1 + odds)
        weight = probability * times
        prior = min(0.5, max(weight.sum(), 1e-3) / pairs)
        for detail, levels in enumerate(patterns.T):
            seen = np.bincount(levels, weight, 4)[:3] + 0.01  # never quite zero
            same[detail] = seen / seen.sum()
    return probability


def likely_duplicates(applications: DataFrame, members: DataFrame, least: float = 0.5) -> DataFrame:
    """``record, member_id, match_probability`` of the pairs that are more likely one person than not.

    ``applications`` has ``record``, and both have names, address lines, postcode,
    ``date_of_birth`` and ``telephone_number``.  A missing detail says nothing, whichever side lacks it.
    """
    spark = applications.sparkSession
    checkpoint_root(spark)
    left, right = details(applications, "record").checkpoint(), details(members, "member_id").checkpoint()
    pairs = float(left.count()) * right.count()
    if not pairs:
        return spark.createDataFrame([], left.select("record").schema.add("member_id", "long").add("match_probability", "double"))

    def blocks(side: DataFrame, row: str) -> DataFrame:
        pairs = [(F.col("details")[a]["exact"], F.col("details")[b]["exact"]) for a, b in BLOCKS]
        keys = [F.when(a.isNotNull() & b.isNotNull(), F.xxhash64(F.lit(i), a, b)) for i, (a, b) in enumerate(pairs)]
        return side.select(F.col("row").alias(row), F.explode(F.array_compact(F.array(*keys))).alias("key"))

    def equal(detail: int, form: str = "exact") -> Column:
        return F.col("details")[detail][form] == F.col("others")[detail][form]

    # Only numbers of rows meet in the blocks, and each pair that met gets its details once.  All
    # sides grow with the members, so none is broadcast through the driver.
    met = blocks(left, "left_row").join(blocks(right, "right_row").hint("merge"), "key").select("left_row", "right_row").distinct()
    levels = [
        F.when(equal(i), EQUAL).when(equal(i, "rough"), SIMILAR).when(equal(i).isNull(), UNKNOWN).otherwise(DIFFERENT)
        for i in range(len(DETAILS))
    ]
    pattern = sum((level * 4**i for i, level in enumerate(levels)), F.lit(0))
    compared = (
        met.join(left.withColumnRenamed("row", "left_row").hint("merge"), "left_row")
        .join(right.withColumnsRenamed({"row": "right_row", "details": "others"}).hint("merge"), "right_row")
        .select("record", "member_id", pattern.cast("int").alias("pattern"))
        .checkpoint()
    )
    seen = sorted(map(tuple, compared.groupBy("pattern").count().collect()))  # at most 1024
    if not seen:
        return compared.select("record", "member_id", F.lit(1.0).alias("match_probability"))
    codes, times = np.array(seen).T
    found = match_probabilities(codes[:, None] // 4 ** np.arange(len(DETAILS)) % 4, times, chance_agreement(left, right), pairs)
    likely = [(int(c), float(p)) for c, p in zip(codes, found) if p >= least]
    table = spark.createDataFrame(likely, "pattern int, match_probability double")
    return compared.join(F.broadcast(table), "pattern").select("record", "member_id", "match_probability")

"""Column functions: LIKE matching, collation, width cuts, digests and fine arithmetic."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import frame, like
from shelfmark.functions.crypto import password_digest
from shelfmark.functions.dates import AsOf, due_window
from shelfmark.functions.money import times_rate
from shelfmark.functions.text import collation_key, cut, email_shape_ok, like_matches, utf16_length
from shelfmark.operators import fines, search

# Titles made up for the test, with wildcard characters, blanks and accents.
TITLES = [
    "The Hobbit",
    "the  end",
    "50% off the price",
    "A_B test",
    "[draft] notes",
    "back\\slash",
    "Tab\there",
    "Line\nbreak the ",
    "Éclair à the café",
    "cat",
    "bat",
    "",
]

PATTERNS = ["the ", "%", "_", "50%", "A_B", "[d", "[a-c]at", "[^c]at", "\\", "\t", "\n", "É", "e ", "[]", "x[^]y", ""]


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TITLES)] + [(99, None)], "id int, t string")


@pytest.mark.parametrize("pattern", PATTERNS)
def test_like_matches_agrees_with_plain_python(titles, pattern):
    got = {r.id for r in titles.filter(like_matches("t", pattern)).collect()}
    expected = {i for i, t in enumerate(TITLES) if like(t, pattern[:20])}
    assert got == expected


def test_like_null_pattern_and_null_value_match_nothing(titles):
    assert titles.filter(like_matches("t", None)).count() == 0
    assert 99 not in {r.id for r in titles.filter(like_matches("t", "")).collect()}


def test_pattern_is_cut_to_twenty_characters(spark):
    df = spark.createDataFrame([("abcdefghijklmnopqrstXYZ",), ("abcdefghijklmnopqrst",)], "t string")
    assert df.filter(like_matches("t", "abcdefghijklmnopqrst-never-there")).count() == 2


@settings(max_examples=25, deadline=None)
@given(text=st.text(alphabet="abcAB %_[]^-\\", max_size=8), pattern=st.text(alphabet="abAB %_[]^-\\", max_size=6))
def test_like_translation_property(spark, text, pattern):
    df = spark.createDataFrame([(text,)], "t string")
    assert (df.filter(like_matches("t", pattern)).count() == 1) == like(text, pattern)


def test_collation_key_ignores_case_and_trailing_blanks_only(spark):
    df = spark.createDataFrame([("Smith  ",), (" smith",), ("SMITH",), ("Smíth",), (None,)], "n string")
    keys = [r[0] for r in df.select(collation_key("n")).collect()]
    assert keys == ["smith", " smith", "smith", "smíth", None]


def test_find_members_by_last_name_law(spark):
    rows = [
        {"member_id": 1, "last_name": "Tamrima"},
        {"member_id": 2, "last_name": "TAMRIMA   "},
        {"member_id": 3, "last_name": " tamrima"},
        {"member_id": 4, "last_name": "Támrima"},
        {"member_id": 5, "last_name": None},
    ]
    members = frame(spark, "members", rows)
    for name in ["tamrima", "Tamrima ", "TAMRIMA     "]:
        assert sorted(r.member_id for r in search.find_members_by_last_name(members, name).collect()) == [1, 2]
    assert search.find_members_by_last_name(members, None).count() == 0
    assert [r.member_id for r in search.find_members_by_last_name(members, " Tamrima").collect()] == [3]


def test_cut_counts_utf16_units(spark):
    # U+1D11E takes two UTF-16 units; a cut never splits it.
    df = spark.createDataFrame([("abc\U0001d11e",), ("abcd",), (None,)], "s string")
    out = df.select(cut("s", 4).alias("c"), utf16_length(cut("s", 4)).alias("n")).collect()
    assert [(r.c, r.n) for r in out] == [("abc", 3), ("abcd", 4), (None, None)]


def test_email_shape(spark):
    values = ["a@b.cd", "plain", "@lib.example", "two@@x.example", "a@b.", None]
    df = spark.createDataFrame([(v,) for v in values], "e string")
    assert [r[0] for r in df.select(email_shape_ok("e")).collect()] == [True, False, False, True, False, True]


def test_password_digest_is_sha512_of_utf16le(spark):
    salt = "0F8FAD5B-D9CB-469F-A165-70867728950E"
    df = spark.createDataFrame([("s3cret", salt), (None, salt)], "p string, s string")
    got = [r[0] for r in df.select(password_digest("p", "s")).collect()]
    assert bytes(got[0]) == hashlib.sha512(("s3cret" + salt).encode("utf-16-le")).digest()
    assert len(got[0]) == 64 and got[1] is None


def test_times_rate_is_exact(spark):
    df = spark.createDataFrame([(3,), (0,), (12345,), (None,)], "d int")
    got = [r[0] for r in df.select(times_rate("d", Decimal("0.10"))).collect()]
    assert got == [Decimal("0.3000"), Decimal("0.0000"), Decimal("1234.5000"), None]


def test_fine_and_overdue_days_edges(spark):
    # Due before, on, and after the reporting date; a null due date; a copy of loan 1.
    loans = frame(
        spark,
        "loans",
        [
            {"loan_id": 1, "due_date": dt.date(2024, 12, 29)},
            {"loan_id": 1, "due_date": dt.date(2024, 12, 29)},
            {"loan_id": 2, "due_date": dt.date(2025, 1, 1)},
            {"loan_id": 3, "due_date": dt.date(2025, 1, 9)},
            {"loan_id": 4, "due_date": None},
        ],
    )
    days = {r.loan_id: r.overdue_days for r in fines.overdue_days(loans).collect()}
    owed = {r.loan_id: r.fine_owed for r in fines.fine_owed(loans).collect()}
    assert days == {1: 3, 2: 0, 3: -8, 4: None}
    assert owed == {1: Decimal("0.3000"), 2: Decimal("0.0000"), 3: Decimal("0.0000"), 4: None}
    assert {r.fine_owed for r in fines.fine_owed(loans, rate=None).collect()} == {None}


def test_assess_uses_return_date_or_today(spark):
    loans = frame(
        spark,
        "loans",
        [
            {"loan_id": 1, "due_date": dt.date(2024, 1, 10), "return_date": dt.date(2024, 1, 15)},
            {"loan_id": 2, "due_date": dt.date(2024, 1, 10), "return_date": dt.date(2024, 1, 5)},
            {"loan_id": 3, "due_date": dt.date(2024, 12, 30), "return_date": None},
            {"loan_id": 4, "due_date": dt.date(2025, 3, 1), "return_date": None},
        ],
    )
    got = {r.loan_id: (r.overdue_days, r.overdue_amount) for r in fines.assess_loans(loans).collect()}
    assert got == {1: (5, Decimal("0.5000")), 2: (None, None), 3: (2, Decimal("0.2000")), 4: (None, None)}


def test_due_window_excludes_the_reporting_day():
    assert due_window(AsOf.parse("2025-01-01 12:00:00"), 5) == (dt.date(2025, 1, 2), dt.date(2025, 1, 6))
    assert due_window(AsOf.parse("2025-01-01"), 5) == (dt.date(2025, 1, 2), dt.date(2025, 1, 5))


def test_repayment_balance_is_owed_minus_repaid(spark):
    fines_df = frame(
        spark,
        "fine_repayments",
        [
            {"fine_id": 1, "loan_id": 1, "fine_owed": Decimal("2.5"), "amount_repaid": Decimal("3")},
            {"fine_id": 2, "loan_id": 2, "fine_owed": Decimal("2.5"), "amount_repaid": None},
            {"fine_id": 3, "loan_id": 3, "fine_owed": Decimal("1"), "amount_repaid": Decimal("1"),
             "date_of_repayment": dt.datetime(2024, 5, 1, 10, 30)},
        ],
    )
    out = {r.fine_id: r for r in fines.repayment_balance(fines_df).collect()}
    assert out[1].outstanding_balance == Decimal("-0.5000")
    assert out[1].date_of_repayment == dt.datetime(2025, 1, 1, 12, 0)
    assert out[2].outstanding_balance == Decimal("2.5000") and out[2].date_of_repayment is None
    assert out[3].outstanding_balance == Decimal("0.0000")
    assert out[3].date_of_repayment == dt.datetime(2024, 5, 1, 10, 30)


def test_functions_stay_in_the_jvm(titles):
    plan = titles.filter(like_matches("t", "the ")).select(collation_key("t"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_loan_record_anomalies_flags_each_issue_once(spark):
    # Loan rows made up for the test: one clean row and one row per kind of contradiction.
    day = dt.date
    loans = frame(
        spark,
        "loans",
        [
            {"loan_id": 1, "loan_date": day(2024, 1, 1), "due_date": day(2024, 1, 15), "return_date": day(2024, 1, 20),
             "overdue_days": 5, "overdue_amount": Decimal("0.5")},
            {"loan_id": 2, "loan_date": day(2024, 1, 10), "due_date": day(2024, 1, 1)},
            {"loan_id": 3, "loan_date": day(2024, 1, 10), "due_date": day(2024, 1, 20), "return_date": day(2024, 1, 5)},
            {"loan_id": 4, "loan_date": day(2024, 12, 1), "due_date": day(2024, 12, 15), "return_date": day(2025, 2, 1)},
            {"loan_id": 5, "loan_date": day(2024, 1, 1), "due_date": day(2024, 1, 15), "overdue_days": -2},
            {"loan_id": 6, "loan_date": day(2024, 1, 1), "due_date": day(2024, 1, 15), "overdue_days": 3,
             "overdue_amount": Decimal("0.35")},
            {"loan_id": 6, "loan_date": day(2024, 1, 1), "due_date": day(2024, 1, 15), "overdue_days": 3,
             "overdue_amount": Decimal("0.35")},
        ],
    )
    got = sorted((r.loan_id, r.issue) for r in fines.loan_record_anomalies(loans).collect())
    assert got == [
        (2, "due_before_loan"),
        (3, "returned_before_loan"),
        (4, "returned_after_as_of"),
        (5, "negative_overdue_days"),
        (6, "amount_not_days_times_rate"),
    ]


def test_shuffle_partitions_grow_with_input():
    from shelfmark.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(256 << 20) == 8
    assert shuffle_partitions_for(100 * (1 << 40)) == 409_600


def test_digest_fixed_vectors(spark):
    # Published test vectors: a made-up password with a salt in UTF-16LE, and a bare single-byte one.
    salted = "e3ee988ca275b8469ba0ffa950601a38dd9765d3855f39f8f6f4341c211924fc154819fa1734f519bc37f87bdfa7adae6dffb7c1e4efa7c1b8a3d4cd0e129f90"
    single = "393f4da6f5ad55309ab3bf8a60e826d23dfad7a194876535b4a17abf79f38296fc9be953d1e70578c56069aee6c12d5ea378f1402d5e351a014bccedfdb12baf"
    df = spark.createDataFrame([("pässword-1", "0A1B2C3D-0000-4000-8000-00000000ABCD")], "p string, s string")
    row = df.select(
        password_digest("p", "s").alias("salted"),
        password_digest(F.lit("password-1"), None, charset="ISO-8859-1").alias("single"),
    ).first()
    assert bytes(row.salted).hex() == salted
    assert bytes(row.single).hex() == single

"""A ten-loan library in the shape of a small seed, shared by the golden and edge-case tests.

Five members, ten items, ten loans and eight fines, reported at 2023-04-05
12:00 with a rate of 0.10 a day.  Names, contacts, titles and the applicant's
password are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from helpers import frame

AS_OF = "2023-04-05 12:00:00"
D = dt.date.fromisoformat

MEMBERS = [
    (1, "Ash", "m1@example.org", "555-0101", "2021-01-01", None),
    (2, "Birch", "m2@example.org", "555-0102", "2017-11-23", "2022-11-22"),
    (3, "Cedar", "m3@example.org", "555-0103", "2018-05-18", None),
    (4, "Elm", "m4@example.org", "555-0102", "2020-08-11", None),
    (5, "Fir", "m5@example.org", None, "2019-12-15", "2023-01-22"),
]
CATALOGUE = [
    (1, "Practical Statistics", "Book", 2022, "Available"),
    (2, "The Harbour", "DVD", 2023, "On Loan"),
    (3, "Notes on the Tides", "Journal", 2002, "Available"),
    (4, "Linear Algebra", "Book", 2015, "On Loan"),
    (5, "Last Train", "DVD", 2021, "Overdue"),
    (6, "Blue Hours", "Music CD", 2013, "On Loan"),
    (7, "Paper Moons", "Music CD", 2012, "Available"),
    (8, "The Road to the Coast", "Book", 1979, "Removed"),
    (9, "Applied Mathematics", "Journal", 2014, "Available"),
    (10, "Winter Camp", "DVD", 2016, "Lost"),
]
LOANS = [
    (1, 2, 5, "2023-03-27", "2023-03-29", None, 7, "0.70"),
    (2, 4, 1, "2022-05-19", "2022-05-28", "2022-06-05", 8, "0.80"),
    (3, 3, 4, "2023-02-28", "2023-03-28", None, 8, "0.80"),
    (4, 3, 1, "2019-07-22", "2019-07-25", "2019-07-25", None, None),
    (5, 2, 6, "2023-01-13", "2023-01-31", None, 64, "6.40"),
    (6, 5, 9, "2020-03-14", "2023-03-20", "2023-03-31", 11, "1.10"),
    (7, 1, 7, "2019-07-22", "2019-07-23", "2019-07-25", 2, "0.20"),
    (8, 5, 2, "2023-03-31", "2023-04-03", "2023-04-03", None, None),
    (9, 1, 8, "2019-10-22", "2019-10-30", "2019-11-15", 16, "1.60"),
    (10, 4, 7, "2017-12-02", "2017-12-05", "2017-12-22", 17, "1.70"),
]
FINES = [
    (1, 1, "0.70", None, "0.70", None),
    (2, 2, "0.80", "0.60", "0.20", "Cash"),
    (3, 3, "0.80", "0.80", "0.00", "Card"),
    (4, 5, "6.40", "5.00", "1.40", "Card"),
    (5, 6, "1.10", "0.95", "0.15", "Cash"),
    (6, 7, "0.20", None, "0.20", None),
    (7, 9, "1.60", "1.60", "0.00", "Cash"),
    (8, 10, "1.70", None, "1.70", None),
]


def money(v):
    return None if v is None else Decimal(v)


def date(v):
    return None if v is None else D(v)


@pytest.fixture(scope="module")
def library(spark):
    """The fixture tables as DataFrames, plus one row in each feed."""
    paid_at = dt.datetime(2023, 4, 5, 12, 0)
    return {
        "members": frame(spark, "members", [
            {"member_id": m, "first_name": f"First{m}", "last_name": last, "address_line1": f"{m} Road",
             "postcode": "AB1 2CD", "city": "Town", "date_of_birth": D("1980-01-01"), "username": f"user{m}",
             "password_hash": bytes(64), "salt": "0A1B2C3D-0000-4000-8000-00000000ABCD", "email_address": email,
             "telephone_number": phone, "membership_start_date": D(start), "membership_end_date": date(end)}
            for m, last, email, phone, start, end in MEMBERS
        ]),
        "catalogue": frame(spark, "catalogue", [
            {"item_id": i, "item_title": title, "item_type": kind, "author": "Author", "year_of_publication": year,
             "added_date": D("2010-01-01"), "current_status": status}
            for i, title, kind, year, status in CATALOGUE
        ]),
        "loans": frame(spark, "loans", [
            {"loan_id": l, "member_id": m, "item_id": i, "loan_date": D(ld), "due_date": D(dd),
             "return_date": date(rd), "overdue_days": od, "overdue_amount": money(oa)}
            for l, m, i, ld, dd, rd, od, oa in LOANS
        ]),
        "fine_repayments": frame(spark, "fine_repayments", [
            {"fine_id": f, "loan_id": l, "fine_owed": money(owed), "amount_repaid": money(paid),
             "outstanding_balance": money(out), "repayment_method": method,
             "date_of_repayment": paid_at if paid is not None else None}
            for f, l, owed, paid, out, method in FINES
        ]),
        "archived_members": frame(spark, "archived_members", []),
        "applicants": frame(spark, "applicants", [
            {"seq": 1, "first_name": "New", "last_name": "Hazel", "address_line1": "6 Road", "postcode": "AB1 2CD",
             "city": "Town", "date_of_birth": D("1990-02-02"), "username": "user6",
             "password": "made-up-password", "email_address": "m6@example.org",
             "membership_start_date": D("2023-04-05")}
        ]),
        "member_updates": frame(spark, "member_updates", [
            {"seq": 1, "member_id": 3, "last_name": "Cedarwood", "telephone_number": "555-0199"}
        ]),
        "loan_changes": frame(spark, "loan_changes", [
            {"change_id": 1, "loan_id": 5, "item_id": 6, "old_return_date": None,
             "new_return_date": D("2023-04-05"), "changed_at": dt.datetime(2023, 4, 5, 12, 0)}
        ]),
        "removal_requests": frame(spark, "removal_requests", [
            {"request_id": 1, "member_id": None, "last_name": "Birch", "requested_at": dt.datetime(2023, 4, 5, 13, 0)}
        ]),
    }


def write_root(folder: str, tables: dict) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder

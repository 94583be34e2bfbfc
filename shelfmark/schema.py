"""Declared schemas of the library tables and of the feeds that change them.

Every table is read with its declared ``StructType`` so that a file with a
drifted type fails at the scan instead of deep inside a job.  Widths are the
declared text widths (counted in UTF-16 code units); required columns and keys
are the declared NOT NULL and PRIMARY KEY rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MEMBERS = _struct(
    ("member_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("address_line1", T.StringType()),
    ("address_line2", T.StringType()),
    ("postcode", T.StringType()),
    ("city", T.StringType()),
    ("date_of_birth", T.DateType()),
    ("username", T.StringType()),
    ("password_hash", T.BinaryType()),
    ("salt", T.StringType()),
    ("email_address", T.StringType()),
    ("telephone_number", T.StringType()),
    ("membership_start_date", T.DateType()),
    ("membership_end_date", T.DateType()),
)

CATALOGUE = _struct(
    ("item_id", T.LongType()),
    ("item_title", T.StringType()),
    ("item_type", T.StringType()),
    ("author", T.StringType()),
    ("year_of_publication", T.IntegerType()),
    ("isbn", T.StringType()),
    ("added_date", T.DateType()),
    ("current_status", T.StringType()),
    ("lost_or_removed_date", T.DateType()),
)

LOANS = _struct(
    ("loan_id", T.LongType()),
    ("member_id", T.LongType()),
    ("item_id", T.LongType()),
    ("loan_date", T.DateType()),
    ("due_date", T.DateType()),
    ("return_date", T.DateType()),
    ("overdue_days", T.IntegerType()),
    ("overdue_amount", MONEY),
)

FINE_REPAYMENTS = _struct(
    ("fine_id", T.LongType()),
    ("loan_id", T.LongType()),
    ("fine_owed", MONEY),
    ("amount_repaid", MONEY),
    ("outstanding_balance", MONEY),
    ("date_of_repayment", T.TimestampNTZType()),
    ("repayment_method", T.StringType()),
)

ARCHIVED_MEMBERS = _struct(
    ("member_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("address_line1", T.StringType()),
    ("address_line2", T.StringType()),
    ("postcode", T.StringType()),
    ("city", T.StringType()),
    ("date_of_birth", T.DateType()),
    ("email_address", T.StringType()),
    ("telephone_number", T.StringType()),
    ("membership_end_date", T.DateType()),
)

APPLICANTS = _struct(
    ("seq", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("address_line1", T.StringType()),
    ("address_line2", T.StringType()),
    ("postcode", T.StringType()),
    ("city", T.StringType()),
    ("date_of_birth", T.DateType()),
    ("username", T.StringType()),
    ("password", T.StringType()),
    ("email_address", T.StringType()),
    ("telephone_number", T.StringType()),
    ("membership_start_date", T.DateType()),
    ("membership_end_date", T.DateType()),
)

MEMBER_UPDATES = _struct(
    ("seq", T.LongType()),
    ("member_id", T.LongType()),
    ("last_name", T.StringType()),
    ("telephone_number", T.StringType()),
)

LOAN_CHANGES = _struct(
    ("change_id", T.LongType()),
    ("loan_id", T.LongType()),
    ("item_id", T.LongType()),
    ("old_return_date", T.DateType()),
    ("new_return_date", T.DateType()),
    ("changed_at", T.TimestampNTZType()),
)

REMOVAL_REQUESTS = _struct(
    ("request_id", T.LongType()),
    ("member_id", T.LongType()),
    ("last_name", T.StringType()),
    ("requested_at", T.TimestampNTZType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "members": MEMBERS,
    "catalogue": CATALOGUE,
    "loans": LOANS,
    "fine_repayments": FINE_REPAYMENTS,
    "archived_members": ARCHIVED_MEMBERS,
    "applicants": APPLICANTS,
    "member_updates": MEMBER_UPDATES,
    "loan_changes": LOAN_CHANGES,
    "removal_requests": REMOVAL_REQUESTS,
}

# The five stored tables of the library (the rest are input feeds).
LIBRARY_TABLES = ("members", "catalogue", "loans", "fine_repayments", "archived_members")

# Primary key column of each stored table.
KEYS: dict[str, str] = {
    "members": "member_id",
    "catalogue": "item_id",
    "loans": "loan_id",
    "fine_repayments": "fine_id",
    "archived_members": "member_id",
}

# Columns declared NOT NULL in each stored table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "members": tuple(
        c
        for c in MEMBERS.names
        if c
        not in ("address_line2", "salt", "email_address", "telephone_number", "membership_end_date")
    ),
    "catalogue": tuple(c for c in CATALOGUE.names if c not in ("isbn", "lost_or_removed_date")),
    "loans": ("loan_id", "member_id", "item_id", "loan_date", "due_date"),
    "fine_repayments": ("fine_id", "loan_id", "fine_owed"),
    "archived_members": tuple(
        c
        for c in ARCHIVED_MEMBERS.names
        if c not in ("address_line2", "city", "email_address", "telephone_number", "membership_end_date")
    ),
}

_PERSON_WIDTHS = {
    "first_name": 50,
    "last_name": 50,
    "address_line1": 50,
    "address_line2": 50,
    "postcode": 50,
    "city": 50,
    "email_address": 100,
    "telephone_number": 20,
}

# Declared text widths, in UTF-16 code units, of the stored tables.
WIDTHS: dict[str, dict[str, int]] = {
    "members": {**_PERSON_WIDTHS, "username": 50},
    "archived_members": dict(_PERSON_WIDTHS),
    "catalogue": {
        "item_title": 80,
        "item_type": 50,
        "author": 150,
        "isbn": 20,
        "current_status": 20,
    },
    "fine_repayments": {"repayment_method": 6},
}

# Widths that a registration or update cuts its parameters to before storing.
APPLICANT_WIDTHS: dict[str, int] = {
    "first_name": 50,
    "last_name": 50,
    "address_line1": 50,
    "address_line2": 50,
    "postcode": 50,
    "city": 50,
    "username": 50,
    "password": 50,
    "email_address": 100,
    "telephone_number": 20,
}

# Columns copied from a deleted member into its archive row.
ARCHIVED_COLUMNS = tuple(c for c in ARCHIVED_MEMBERS.names if c != "member_id")

PASSWORD_DIGEST_BYTES = 64

# The violations table shared by every integrity check.
VIOLATIONS = _struct(
    ("table_name", T.StringType()),
    ("rule", T.StringType()),
    ("column_name", T.StringType()),
    ("row_key", T.LongType()),
)

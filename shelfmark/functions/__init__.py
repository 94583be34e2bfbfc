"""Column-expression builders; all run inside Spark's generated code."""

from shelfmark.functions.crypto import new_salt, password_digest
from shelfmark.functions.dates import AsOf, days_late, due_window
from shelfmark.functions.money import money, times_rate
from shelfmark.functions.text import (
    collation_key,
    cut,
    email_shape_ok,
    like_matches,
    like_to_regex,
    utf16_length,
)

__all__ = [
    "AsOf",
    "collation_key",
    "cut",
    "days_late",
    "due_window",
    "email_shape_ok",
    "like_matches",
    "like_to_regex",
    "money",
    "new_salt",
    "password_digest",
    "times_rate",
    "utf16_length",
]

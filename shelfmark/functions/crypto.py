"""Salts and password digests.

A registration stores one SHA-512 digest of the password's UTF-16LE bytes
followed by its salt, a random GUID written in upper case.  One SHA-512 round
is kept for compatibility with stored digests; it is weak password storage and
a stronger scheme (a slow, memory-hard hash) should replace it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a salt: a GUID, 8-4-4-4-12 hexadecimal digits, any case.
SALT_FORMAT = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"


def new_salt() -> Column:
    """A fresh random GUID in upper case (36 characters)."""
    return F.upper(F.expr("uuid()"))


def password_digest(password: Column | str, salt: Column | str | None, charset: str = "UTF-16LE") -> Column:
    """64-byte SHA-512 of ``password + salt`` in ``charset``; null in, null out.

    ``charset='ISO-8859-1'`` with ``salt=None`` reproduces single-byte,
    unsalted digests.
    """
    p = F.col(password) if isinstance(password, str) else password
    text = p if salt is None else F.concat(p, F.col(salt) if isinstance(salt, str) else salt)
    return F.unhex(F.sha2(F.encode(text, charset), 512))

"""Exact money arithmetic in ``decimal(19,4)``.

Rates are ``Decimal`` literals, never floats: ``3 * 0.10`` must be exactly
``0.3000``.  Every product is cast back to the money type.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.schema import MONEY

# The library's fine per day late.
DEFAULT_RATE = Decimal("0.10")


def money(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def rate_literal(rate: Decimal | str | int | None) -> Column:
    """A money literal; ``None`` gives a typed null so results become null."""
    if rate is None:
        return F.lit(None).cast(MONEY)
    return F.lit(Decimal(str(rate))).cast(MONEY)


def times_rate(days: Column | str, rate: Decimal | str | int | None) -> Column:
    """``days * rate``, exact, as money."""
    d = F.col(days) if isinstance(days, str) else days
    return money(d.cast("decimal(10,0)") * rate_literal(rate))

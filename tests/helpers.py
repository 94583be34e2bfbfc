"""Helpers shared by the tests: row normalisation and DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = (
    "members",
    "catalogue",
    "loans",
    "fine_repayments",
    "archived_members",
    "applicants",
    "member_updates",
    "loan_changes",
    "removal_requests",
)


def norm(value):
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.0001"))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows(items) -> list[tuple]:
    """Rows as sorted tuples of normalised values (order-insensitive compare)."""
    return sorted((tuple(norm(v) for v in r) for r in items), key=lambda r: tuple(map(repr, r)))


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return rows(con.execute(sql).fetchall())


def auc(scores, labels) -> float:
    """Area under the ROC curve (rank formulation, ties averaged)."""
    import pandas as pd

    ranks = pd.Series(list(scores)).rank().to_numpy()
    y = pd.Series(list(labels)).to_numpy().astype(bool)
    pos, neg = y.sum(), (~y).sum()
    return float((ranks[y].sum() - pos * (pos + 1) / 2) / (pos * neg))


def frame(spark, table: str, data: list[dict]):
    """A DataFrame of ``table``'s declared schema from a few rows given as dicts."""
    from shelfmark.schema import SCHEMAS

    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in data], schema)


def like(value: str, pattern: str) -> bool:
    """Plain-Python LIKE with bracket classes, case-insensitive, match anywhere."""
    import re

    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[" and pattern.find("]", i + 1) != -1:
            close = pattern.find("]", i + 1)
            body = pattern[i + 1 : close]
            neg = body.startswith("^")
            members = body[1:] if neg else body
            if not members:
                out.append(re.escape(ch))
            else:
                chars, j = [], 0
                while j < len(members):
                    if j + 2 < len(members) and members[j + 1] == "-":
                        chars.append(re.escape(members[j]) + "-" + re.escape(members[j + 2]))
                        j += 3
                    else:
                        chars.append(re.escape(members[j]))
                        j += 1
                out.append("[" + ("^" if neg else "") + "".join(chars) + "]")
                i = close
        else:
            out.append(re.escape(ch))
        i += 1
    return re.search("".join(out), value, re.S | re.I) is not None

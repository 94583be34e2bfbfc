"""Integrity audits of the declared rules, as violations tables.

Spark's Parquet tables enforce none of the declared constraints, so each rule
is an audit job returning ``(table_name, rule, column_name, row_key)`` rows,
``row_key`` being the row's first (key) column.

Row-local rules (not null, widths, formats, e-mail shape) are evaluated in one
pass per table: each row yields an array of the rules it breaks, which is
exploded; clean rows yield nothing and never leave the scan stage.  Rules
over groups (keys, unique e-mails) aggregate first and only join the few
offending keys back.  Foreign keys are checked on the distinct key values of
the child (aggregated map-side) before the few orphan keys are joined back to
the child rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.crypto import SALT_FORMAT
from shelfmark.functions.text import collation_key, email_shape_ok, utf16_length
from shelfmark.schema import KEYS, PASSWORD_DIGEST_BYTES, REQUIRED, VIOLATIONS, WIDTHS

Tables = Mapping[str, DataFrame]

EMAIL_TABLES = ("members", "archived_members")


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], VIOLATIONS)


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _rule(rule: str, column: str, broken: Column) -> Column:
    return F.when(broken, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def row_rules(table: str, rules: Iterable[str]) -> list[Column]:
    """Row-local rule expressions of ``table`` for the named rule kinds."""
    rules = set(rules)
    out: list[Column] = []
    if "not_null" in rules:
        out += [_rule("not_null", c, F.col(c).isNull()) for c in REQUIRED.get(table, ())]
    if "width" in rules:
        out += [_rule("width", c, utf16_length(c) > F.lit(w)) for c, w in WIDTHS.get(table, {}).items()]
    if "format" in rules and table == "members":
        out.append(
            _rule(
                "format",
                "password_hash",
                F.col("password_hash").isNotNull() & (F.octet_length("password_hash") != PASSWORD_DIGEST_BYTES),
            )
        )
        out.append(_rule("format", "salt", F.col("salt").isNotNull() & ~F.col("salt").rlike(SALT_FORMAT)))
    if "email_shape" in rules and table in EMAIL_TABLES:
        out.append(_rule("email_shape", "email_address", ~email_shape_ok("email_address")))
    return out


def row_violations(df: DataFrame, table: str, rules: Iterable[str]) -> DataFrame:
    """Violations of row-local rules in one pass over ``df``."""
    checks = row_rules(table, rules)
    if not checks:
        return _empty(df.sparkSession)
    key = KEYS[table]
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        df.select(F.col(key).alias("row_key"), broken.alias("_broken"))
        .filter(F.size("_broken") > 0)
        .select(F.lit(table).alias("table_name"), F.inline("_broken"), "row_key")
        .select(*VIOLATIONS.names)
    )


def check_not_null(tables: Tables) -> DataFrame:
    return _union(row_violations(df, t, ["not_null"]) for t, df in tables.items()).distinct()


def check_types_lengths(tables: Tables) -> DataFrame:
    return _union(row_violations(df, t, ["width", "format"]) for t, df in tables.items()).distinct()


def check_email_shape(tables: Tables) -> DataFrame:
    return _union(
        row_violations(df, t, ["email_shape"]) for t, df in tables.items() if t in EMAIL_TABLES
    ).distinct()


def _primary_key(df: DataFrame, table: str) -> DataFrame:
    key = KEYS[table]
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col(key).isNull() | (F.col("n") > 1)).select(
        F.lit(table).alias("table_name"),
        F.lit("primary_key").alias("rule"),
        F.lit(key).alias("column_name"),
        F.col(key).alias("row_key"),
    )


def check_primary_key(tables: Tables) -> DataFrame:
    """Key values held by two or more raw rows (copies included), and null keys."""
    return _union(_primary_key(df, t) for t, df in tables.items())


def _unique_email(df: DataFrame, table: str) -> DataFrame:
    keyed = df.select(F.col("member_id").alias("row_key"), collation_key("email_address").alias("_email"))
    shared = keyed.groupBy("_email").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    # Null-safe join: a null e-mail is one value, so several nulls collide.
    hits = keyed.join(shared, keyed["_email"].eqNullSafe(shared["_email"]), "left_semi")
    return hits.select(
        F.lit(table).alias("table_name"),
        F.lit("unique").alias("rule"),
        F.lit("email_address").alias("column_name"),
        "row_key",
    ).distinct()


def check_unique_email(tables: Tables) -> DataFrame:
    return _union(_unique_email(df, t) for t, df in tables.items() if t in EMAIL_TABLES)


def _orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    key = KEYS[child_table]
    values = child.select(column).filter(F.col(column).isNotNull()).distinct()
    missing = values.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti")
    return (
        child.select(key, column)
        .join(missing, column, "left_semi")
        .select(
            F.lit(child_table).alias("table_name"),
            F.lit("foreign_key").alias("rule"),
            F.lit(column).alias("column_name"),
            F.col(key).alias("row_key"),
        )
        .distinct()
    )


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Loans pointing at missing members or items, and fines at missing loans."""
    loans, out = tables.get("loans"), []
    if loans is not None and "members" in tables:
        out.append(_orphans(loans, "loans", "member_id", tables["members"], "member_id"))
    if loans is not None and "catalogue" in tables:
        out.append(_orphans(loans, "loans", "item_id", tables["catalogue"], "item_id"))
    if loans is not None and "fine_repayments" in tables:
        out.append(_orphans(tables["fine_repayments"], "fine_repayments", "loan_id", loans, "loan_id"))
    return _union(out) if out else _empty(next(iter(tables.values())).sparkSession)


def validate_library(tables: Tables) -> DataFrame:
    """Every declared rule over the five library tables, as one violations table."""
    row_local = _union(
        row_violations(df, t, ["not_null", "width", "format", "email_shape"]) for t, df in tables.items()
    )
    return _union(
        [row_local, check_primary_key(tables), check_unique_email(tables), check_foreign_keys(tables)]
    ).distinct()


# Reference SQL (DuckDB).  Widths count UTF-16 code units: characters plus
# one more for each character outside the basic plane.
def _u16(c: str) -> str:
    return f"(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def _not_null_sql() -> str:
    parts = []
    for table, cols in REQUIRED.items():
        key = KEYS[table]
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
                f"{key} AS row_key FROM {table} WHERE {c} IS NULL"
            )
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _widths_sql() -> str:
    parts = []
    for table, widths in WIDTHS.items():
        key = KEYS[table]
        for c, w in widths.items():
            parts.append(
                f"SELECT '{table}' AS table_name, 'width' AS rule, '{c}' AS column_name, "
                f"{key} AS row_key FROM {table} WHERE {_u16(c)} > {w}"
            )
    parts.append(
        "SELECT 'members', 'format', 'password_hash', member_id FROM members "
        f"WHERE password_hash IS NOT NULL AND octet_length(password_hash) <> {PASSWORD_DIGEST_BYTES}"
    )
    parts.append(
        "SELECT 'members', 'format', 'salt', member_id FROM members WHERE salt IS NOT NULL AND NOT "
        "regexp_full_match(salt, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')"
    )
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _primary_key_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, 'primary_key' AS rule, '{k}' AS column_name, {k} AS row_key "
        f"FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
        for t, k in KEYS.items()
    ]
    return "\nUNION ALL\n".join(parts)


def _unique_email_sql() -> str:
    parts = [
        f"""SELECT DISTINCT '{t}' AS table_name, 'unique' AS rule, 'email_address' AS column_name,
       member_id AS row_key
FROM {t} x
WHERE (SELECT count(*) FROM {t} y
       WHERE lower(rtrim(y.email_address)) IS NOT DISTINCT FROM lower(rtrim(x.email_address))) > 1"""
        for t in EMAIL_TABLES
    ]
    return "\nUNION ALL\n".join(parts)


def _email_shape_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, 'email_shape' AS rule, 'email_address' AS column_name, "
        f"member_id AS row_key FROM {t} WHERE email_address IS NOT NULL AND NOT email_address LIKE '%_@_%._%'"
        for t in EMAIL_TABLES
    ]
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT 'loans' AS table_name, 'foreign_key' AS rule, 'member_id' AS column_name, loan_id AS row_key
FROM loans WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
UNION
SELECT DISTINCT 'loans', 'foreign_key', 'item_id', loan_id
FROM loans WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM catalogue WHERE item_id IS NOT NULL)
UNION
SELECT DISTINCT 'fine_repayments', 'foreign_key', 'loan_id', fine_id
FROM fine_repayments WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)
"""

CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_TYPES_LENGTHS_SQL = _widths_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
CHECK_UNIQUE_EMAIL_SQL = _unique_email_sql()
CHECK_EMAIL_SHAPE_SQL = _email_shape_sql()
VALIDATE_LIBRARY_SQL = "\nUNION\n".join(
    f"SELECT * FROM ({q})"
    for q in (
        CHECK_NOT_NULL_SQL,
        CHECK_TYPES_LENGTHS_SQL,
        CHECK_PRIMARY_KEY_SQL,
        CHECK_UNIQUE_EMAIL_SQL,
        CHECK_EMAIL_SHAPE_SQL,
        CHECK_FOREIGN_KEYS_SQL,
    )
)

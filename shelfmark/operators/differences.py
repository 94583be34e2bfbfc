"""Which rows and columns differ between two versions of a table.

Rows are dealt into buckets by their key, and every bucket of either version gets a digest.
Only buckets with different digests are compared row by row, so where
little has changed, little is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

ROWS_A_BUCKET = 200


def _hashes(rows: DataFrame, columns: list[str]) -> list[Column]:
    """Two hashes of each row's values."""
    # Hashing skips nulls, so a mask tells where they are.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns) for seed in (1, 2)]


def _digests(rows: DataFrame, bucket: Column) -> DataFrame:
    """Per bucket the number of its rows and two sums over their hashes."""
    hashes = [F.sum(h.cast("decimal(20,0)")).alias(f"sum{i}") for i, h in enumerate(_hashes(rows, rows.columns))]
    return rows.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"), *hashes)


def row_differences(old: DataFrame, new: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """``row_key, change, column_name, old_value, new_value`` of the rows that differ.

    A key that only one version has gives one row, ``added`` or ``removed``.  Otherwise every
    differing column gives a row ``changed`` with both values as text.  Null equals null and nothing
    else; text is compared exactly.  Keys must not repeat or be null.  Columns that only ``new`` has are ignored.
    """
    new = new.select(*old.columns)
    buckets = buckets or max(1, old.count() // ROWS_A_BUCKET)
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    sides = [_digests(side, bucket) for side in (old, new)]
    changed = (
        sides[0].unionByName(sides[1]).groupBy(*sides[0].columns).count()
        .filter("count = 1").select("bucket").distinct()
    )
    values = F.struct(*[c for c in old.columns if c != key])
    kept = [side.select(F.col(key).alias("row_key"), values.alias(name), bucket.alias("bucket")).join(changed, "bucket", "left_semi").drop("bucket") for side, name in ((old, "old"), (new, "new"))]

    def text(side: str, field) -> Column:
        value = F.col(side)[field.name]
        return F.hex(value) if isinstance(field.dataType, BinaryType) else value.cast("string")

    differing = [
        F.when(
            ~F.col("old")[f.name].eqNullSafe(F.col("new")[f.name]),
            F.struct(F.lit("changed").alias("change"), F.lit(f.name).alias("column_name"), text("old", f).alias("old_value"), text("new", f).alias("new_value")),
        )
        for f in old.schema
        if f.name != key
    ]
    none = F.lit(None).cast("string")
    whole = lambda change: F.array(F.struct(F.lit(change).alias("change"), none.alias("column_name"), none.alias("old_value"), none.alias("new_value")))
    found = F.when(F.col("old").isNull(), whole("added")).when(F.col("new").isNull(), whole("removed")).otherwise(F.array_compact(F.array(*differing)))
    return kept[0].join(kept[1], "row_key", "full").select("row_key", F.explode(found).alias("found")).select("row_key", "found.*")


def change_counts(old: DataFrame, new: DataFrame, key: str, copies: bool = False) -> DataFrame:
    """One row ``rows_before, added, removed, changed, rows_after`` for two versions of a table.

    Every row is told by its key and two hashes of its values, so that only these are shuffled however
    many rows changed.  With ``copies``, rows that share a key are copies and count once.
    """

    def hashed(side: DataFrame, name: str) -> DataFrame:
        return side.select(F.col(key).alias("row_key"), *[h.alias(f"{name}{i}") for i, h in enumerate(_hashes(side, old.columns))])

    both = hashed(old, "old").unionByName(hashed(new, "new"), allowMissingColumns=True)
    sides = ("old0", "old1", "new0", "new1")
    keys = both.groupBy("row_key").agg(*[F.max(c).alias(c) for c in sides], F.count("old0").alias("before"), F.count("new0").alias("after"))
    is_old, is_new = F.col("before") > 0, F.col("after") > 0
    rows = [F.count_if(c) for c in (is_old, is_new)] if copies else [F.coalesce(F.sum(c), F.lit(0)) for c in ("before", "after")]
    return keys.agg(
        rows[0].cast("long").alias("rows_before"),
        F.count_if(~is_old).alias("added"),
        F.count_if(~is_new).alias("removed"),
        F.count_if(is_old & is_new & ((F.col("old0") != F.col("new0")) | (F.col("old1") != F.col("new1")))).alias("changed"),
        rows[1].cast("long").alias("rows_after"),
    )


def differences_sql(key: str, columns: list[str], old: str = "old", new: str = "new") -> str:
    """Reference SQL (DuckDB) for the differences between the tables ``old`` and ``new``."""
    both = f"FROM {old} o FULL JOIN {new} n ON o.{key} = n.{key}"
    parts = [f"SELECT coalesce(o.{key}, n.{key}) AS row_key, CASE WHEN o.{key} IS NULL THEN 'added' ELSE 'removed' END AS change, NULL AS column_name, NULL AS old_value, NULL AS new_value {both} WHERE o.{key} IS NULL OR n.{key} IS NULL"]
    parts += [
        f"SELECT o.{key}, 'changed', '{c}', CAST(o.{c} AS VARCHAR), CAST(n.{c} AS VARCHAR) {both} WHERE o.{key} = n.{key} AND o.{c} IS DISTINCT FROM n.{c}"
        for c in columns
        if c != key
    ]
    return "\nUNION ALL ".join(parts)

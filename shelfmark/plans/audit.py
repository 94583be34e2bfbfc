"""Integrity audit jobs and the quarantining snapshot load."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import integrity
from shelfmark.schema import KEYS, LIBRARY_TABLES
from shelfmark.session import new_work_dir
from shelfmark.sources.snapshot import write_snapshot
from shelfmark.sources.tables import read_tables, table_path


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Missing values in required columns of the five library tables."""
    return integrity.check_not_null(read_tables(spark, root, *LIBRARY_TABLES))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one raw row, and missing keys."""
    return integrity.check_primary_key(read_tables(spark, root, *LIBRARY_TABLES))


def check_unique_email(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing an e-mail (case and trailing blanks ignored) within their table."""
    return integrity.check_unique_email(read_tables(spark, root, "members", "archived_members"))


def check_email_shape(spark: SparkSession, root: str) -> DataFrame:
    """E-mails failing the loose text@text.text shape."""
    return integrity.check_email_shape(read_tables(spark, root, "members", "archived_members"))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Loans and fines pointing at rows that do not exist."""
    return integrity.check_foreign_keys(read_tables(spark, root, "members", "catalogue", "loans", "fine_repayments"))


def check_types_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Values wider than their declared width, and malformed digests and salts."""
    return integrity.check_types_lengths(
        read_tables(spark, root, "members", "catalogue", "fine_repayments", "archived_members")
    )


def validate_library(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full audit of the five tables; the violations table is written and read back."""
    violations = integrity.validate_library(read_tables(spark, root, *LIBRARY_TABLES))
    target = out or new_work_dir(spark, "violations")
    violations.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _per_table(frames: list[DataFrame], *aggs) -> dict[str, dict]:
    """Aggregates per ``table_name`` over the union of ``frames``: one job, five rows back."""
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return {r["table_name"]: r.asDict() for r in union.groupBy("table_name").agg(*aggs).collect()}


def load_library_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the raw tables into a typed snapshot, quarantining rows that break a rule.

    Rows equal in every column collapse; a remaining row is bad when the
    audit of the collapsed tables names its key (every row of a duplicated
    key or e-mail group, and every row with a null key).  Good rows form the
    snapshot, bad rows go to ``<table>_quarantine`` with their rules.  The key
    high-water mark of each table is recorded in the manifest, and the
    written counts are read back and checked before there is a snapshot.
    """
    raw = read_tables(spark, root, *LIBRARY_TABLES)
    # Copies collapse where the rows of a key are, and are kept there for the audit and both halves (a
    # lost block is recomputed from lineage, not lost): what goes by key moves no rows again.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = {t: df.repartition(parts, KEYS[t]).distinct().persist(StorageLevel.MEMORY_AND_DISK) for t, df in raw.items()}
    rules = (
        integrity.validate_library(distinct).groupBy("table_name", "row_key")
        .agg(F.sort_array(F.collect_set("rule")).alias("rules"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    without_key = {r.table_name: r.rules for r in rules.filter("row_key is null").collect()}  # a row a table

    outputs: dict[str, DataFrame] = {}
    for t, df in distinct.items():
        key = KEYS[t]
        bad_keys = rules.filter((F.col("table_name") == t) & F.col("row_key").isNotNull()).select(F.col("row_key").alias(key), "rules")
        no_key = F.array(*map(F.lit, without_key.get(t, ["not_null"])))
        tagged = df.join(bad_keys, key, "left").select(*df.columns, F.when(F.col(key).isNull(), no_key).otherwise(F.col("rules")).alias("rules"))
        outputs[t] = tagged.filter(F.col("rules").isNull()).drop("rules")
        outputs[f"{t}_quarantine"] = tagged.filter(F.col("rules").isNotNull())

    # Raw row counts and key high-water marks of all five tables in one job.
    raw_stats = _per_table(
        [raw[t].select(F.lit(t).alias("table_name"), F.col(KEYS[t]).alias("_key")) for t in LIBRARY_TABLES],
        F.count(F.lit(1)).alias("n"),
        F.max("_key").alias("high"),
    )
    distinct_counts = _per_table(
        [df.select(F.lit(t).alias("table_name")) for t, df in distinct.items()],
        F.count(F.lit(1)).alias("n"),
    )
    report = []

    def check_counts(target: str) -> None:
        """Read the written tables back; every distinct row is in one of the two halves."""
        written_counts = _per_table(
            [
                spark.read.parquet(table_path(target, name)).select(F.lit(name).alias("table_name"))
                for name in outputs
            ],
            F.count(F.lit(1)).alias("n"),
        )
        for t in LIBRARY_TABLES:
            written, quarantined = (written_counts.get(name, {}).get("n", 0) for name in (t, f"{t}_quarantine"))
            n_distinct = distinct_counts.get(t, {}).get("n", 0)
            if written + quarantined != n_distinct:
                raise RuntimeError(f"snapshot of {t} lost rows: {written} + {quarantined} != {n_distinct}")
            report.append((t, raw_stats.get(t, {}).get("n", 0), n_distinct, written, quarantined))

    write_snapshot(
        spark,
        outputs,
        path=out, base=root,
        purpose="library-snapshot",
        high_water={t: raw_stats.get(t, {}).get("high") for t in LIBRARY_TABLES},
        check=check_counts,
    )
    for df in (rules, *distinct.values()):
        df.unpersist()
    return spark.createDataFrame(
        report, "table_name string, rows_read long, rows_distinct long, rows_written long, rows_quarantined long"
    )

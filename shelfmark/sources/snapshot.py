"""All-or-nothing snapshots of several tables.

A snapshot is a folder holding one ``<table>.parquet`` folder per table (the
same layout the jobs read from) and a ``_SNAPSHOT.json`` manifest written last.
A folder without a manifest is not a snapshot.  Tables are never written over
an existing path, so no job can overwrite the input it is reading.  If any
write fails, the folder this run created is removed and the error re-raised.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.schema import KEYS
from shelfmark.session import new_work_dir
from shelfmark.sources.fs import path_exists, read_text, remove_own, write_text
from shelfmark.sources.tables import MANIFEST, read_table, resolve_table, snapshot_chain, table_path

WRITES = 4  # tables that are written at a time


def write_snapshot(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    path: str | None = None,
    purpose: str = "snapshot",
    high_water: Mapping[str, int | None] | None = None,
    extra: Mapping[str, object] | None = None,
    base: str | None = None,
    check: Callable[[str], None] | None = None,
) -> str:
    """Write ``tables`` together under a new folder and return its path.

    The manifest records the last issued key of each table, so later key
    assignment never reuses the key of a deleted row: that in ``high_water``, or
    else the last one issued for the same table of ``base``.  ``check`` gets the folder
    once all tables are written; if it raises, there is no snapshot.
    """
    target = path or new_work_dir(spark, purpose)
    if path_exists(spark, target):
        raise FileExistsError(f"snapshot target already exists: {target}")
    try:
        # Written side by side, so that the last tasks of one table don't hold up the next.
        write = inheritable_thread_target(spark)(lambda name: tables[name].write.mode("errorifexists").parquet(table_path(target, name)))
        with ThreadPoolExecutor(WRITES) as pool:
            list(pool.map(write, tables))
        if check:
            check(target)
        marks = dict(high_water or {})
        for name in set(tables) & set(KEYS) - set(marks) if base else ():
            if path_exists(spark, resolve_table(spark, base, name)):
                marks[name] = last_issued_key(spark, base, name, read_table(spark, base, name), KEYS[name])
        manifest = {
            "tables": sorted(tables),
            "high_water": marks,
            # Tables this snapshot does not hold are read from here.
            "base": base.rstrip("/") if base else None,
            **dict(extra or {}),
        }
        write_text(spark, f"{target}/{MANIFEST}", json.dumps(manifest, sort_keys=True, default=str))
    except BaseException:
        remove_own(spark, target)
        raise
    return target


def is_snapshot(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{MANIFEST}")


def read_manifest(spark: SparkSession, path: str) -> dict:
    return json.loads(read_text(spark, f"{path.rstrip('/')}/{MANIFEST}"))


def read_snapshot_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    if not is_snapshot(spark, path):
        raise FileNotFoundError(f"not a complete snapshot: {path}")
    return read_table(spark, path, name)


def recorded_high_water(spark: SparkSession, path: str, table: str) -> int | None:
    """The last key issued for ``table`` as recorded along the snapshots behind ``path``.

    Marks only grow, so the largest recorded one counts.  Raw extracts carry
    no record; callers then use the largest key present.
    """
    marks = [
        int(m["high_water"][table])
        for _, m in snapshot_chain(spark, path)
        if m and m.get("high_water", {}).get(table) is not None
    ]
    return max(marks) if marks else None


def last_issued_key(spark: SparkSession, path: str, table: str, df: DataFrame, key: str) -> int:
    """The larger of the recorded high-water mark and the largest key present.

    Keys of deleted rows are never issued again: a snapshot written after a
    delete records the mark from before it.
    """
    row = df.agg(F.max(key)).first()
    present = int(row[0]) if row[0] is not None else 0
    return max(present, recorded_high_water(spark, path, table) or 0)

"""Reading the library tables under their declared schemas."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from shelfmark.schema import SCHEMAS
from shelfmark.sources.fs import is_directory, path_exists, read_text

# Manifest a snapshot writes last; it names the folder the snapshot was made from.
MANIFEST = "_SNAPSHOT.json"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def manifest_of(spark: SparkSession, root: str) -> dict | None:
    """The snapshot manifest at ``root``, or None for a folder that is not a snapshot."""
    path = f"{root.rstrip('/')}/{MANIFEST}"
    return json.loads(read_text(spark, path)) if path_exists(spark, path) else None


def snapshot_chain(spark: SparkSession, root: str) -> list[tuple[str, dict | None]]:
    """``root`` and the folders it was made from, newest first, with their manifests."""
    chain, seen = [], set()
    current: str | None = root.rstrip("/")
    while current and current not in seen:
        seen.add(current)
        manifest = manifest_of(spark, current)
        chain.append((current, manifest))
        current = (manifest or {}).get("base")
    return chain


def resolve_table(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` as seen from ``root``.

    A snapshot holds only the tables its job changed and records the folder
    it was made from, so a table it lacks is read from there (and so on):
    any job can run on the snapshot of the one before, nothing is copied.
    """
    direct = table_path(root, name)
    if path_exists(spark, direct):
        return direct
    for folder, _ in snapshot_chain(spark, root)[1:]:
        candidate = table_path(folder, name)
        if path_exists(spark, candidate):
            return candidate
    return direct


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema.

    The declared schema is given to the reader, so no file footer is sampled
    for inference and a column of another type fails the scan.  Column pruning
    and filter pushdown reach the Parquet scan as usual.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(resolve_table(spark, root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream with its declared schema.

    A table stored as a folder of files is streamed file by file as files
    arrive; a table stored as one file is picked from its folder by name.
    """
    path = resolve_table(spark, root, name)
    root = path.rsplit("/", 1)[0]
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))

"""Intermediate tables and raw files in the folder all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from shelfmark.session import new_work_dir

# Whole texts handed to Python at a time; Spark's own 10,000 may need much memory.
TEXT_ROWS = 256
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def rows_at_a_time(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run in this block hand at most ``rows`` rows at a time to Python."""
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS, before)


def stored(df: DataFrame, purpose: str, python_rows: int | None = None, **options: int) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so they neither repeat the work nor depend on
    an executor that may be lost.  ``python_rows`` limits the rows that Python
    code in ``df`` gets at a time; ``options`` are the Parquet writer's.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    with rows_at_a_time(spark, python_rows or int(spark.conf.get(ARROW_ROWS))):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_tasks(rows: DataFrame, *columns: str, most: int = 10_000) -> DataFrame:
    """``rows``, each of which stands for much work, dealt by ``columns`` to about as many tasks.

    Spark would put them all into one, as it judges by their own small size.
    """
    return rows.repartition(min(most, max(1, rows.count())), *columns)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by URI or by plain path."""
    return fs.FileSystem.from_uri(uri)

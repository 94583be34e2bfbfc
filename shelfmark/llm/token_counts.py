"""Token counts of documents in flat token files that have no index.

The files are nothing but ids, each document ended by a separator id.  Every
task scans one block of a file for separators, wherever documents begin, and
notes the documents that end there.  A prefix scan over the blocks of a file then
adds what earlier blocks hold of each block's first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.storage import in_tasks, open_folder, stored

BLOCK_BYTES = 32 << 20
READ_BYTES = 1 << 20


def count_tokens(
    spark: SparkSession, folder: str, separator_id: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``file, document, start, n_tokens`` for every document in the files of ``folder``.

    ``document`` numbers a file's documents from 0; ``start`` is the number of
    ids before it in the file; ``n_tokens`` leaves the separator out, so an
    empty document has 0.  Ids after a file's last separator are one more document.  An empty
    file has none.  A file must hold whole ids of type ``dtype``.
    """
    width = np.dtype(dtype).itemsize
    step = max(1, block_bytes // width)
    files = spark.read.format("binaryFile").load(folder).select("path", (F.col("length") / width).cast("long").alias("n"))
    blocks = files.filter("n > 0").select(
        "path", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(step).cast("long"))).alias("first")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends, last = [], min(row["first"] + step, row["n"])
                files, path = open_folder(row["path"])
                with files.open_input_file(path) as source:
                    for at in range(row["first"], last, READ_BYTES):
                        ids = np.frombuffer(source.read_at(min(READ_BYTES, last - at) * width, at * width), dtype)
                        ends.append(at + np.flatnonzero(ids == separator_id))
                columns = [[row["path"]], [row["first"]], [row["n"]], [np.concatenate(ends)]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["file", "first", "n", "ends"])

    schema = "file string, first long, n long, ends array<long>"
    # One row a block: a task may take several, and a large file is many tasks.
    found = stored(in_tasks(blocks, "path", "first").mapInArrow(scan, schema), "separators")
    earlier = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    # All blocks of a file meet here, each with two numbers only.
    before = found.select("file", "first", F.size("ends").alias("found"), F.array_max("ends").alias("last")).select(
        "file",
        "first",
        F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open"),
    )
    scanned = found.join(before, ["file", "first"])
    closed = scanned.select("file", "documents", "open", "ends", F.posexplode("ends").alias("nth", "end")).select(
        "file",
        (F.col("documents") + F.col("nth")).alias("document"),
        F.when(F.col("nth") == 0, F.col("open")).otherwise(F.get("ends", F.col("nth") - 1) + 1).alias("start"),
        "end",
    )
    rest = (
        found.groupBy("file")
        .agg(
            F.sum(F.size("ends")).alias("document"),
            F.coalesce(F.max(F.array_max("ends")) + 1, F.lit(0)).alias("start"),
            F.max("n").alias("end"),
        )
        .filter("start < end")
    )
    return closed.unionByName(rest).select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"))

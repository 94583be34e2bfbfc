"""Raw token-id files with keyed access in constant time.

A store is a folder:

- ``ids/``: shard files, nothing but token ids (little-endian, two or four bytes
  each), documents in ascending order of ``doc_id`` within and across shards.
- ``documents/``: a Parquet table of which rows lie where.
- ``index/``: a Parquet table with a minimal perfect hash per bucket of keys and,
  in its order, fingerprint, shard, offset, length and global start of each document.

A key is hashed to its bucket, there to its number, and the number is the place
of its entry: no search, and about three bits a key beside the entries.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm import perfect_hash
from shelfmark.llm.storage import open_folder
from shelfmark.llm.tokens import encode, word_ids

KEYS_PER_BUCKET = 1 << 14
BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class TokenStore:
    """Folder of a finished store, its bucket count and its id type."""

    folder: str
    buckets: int
    dtype: str


def write_store(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2) -> TokenStore:
    """Encode every row of ``docs`` (``doc_id, text``) into a new store at ``folder``.

    Null and empty texts are ``end_id`` alone.  Rows with a null ``doc_id`` come
    first and are stored, but no key leads to them.  Rows that repeat a
    ``doc_id`` are all stored side by side; the key leads to the first.
    """
    spark = docs.sparkSession
    dtype = word_ids(tokenizer_path).dtype.str

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        files, path = open_folder(f"{folder}/ids")
        files.create_dir(path)
        # A repeated attempt writes a file of its own; only the attempt that
        # Spark commits is named in the documents table.
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex[:8]}.bin"
        offset = 0
        with files.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                lengths = []
                for text in batch.column(1):
                    ids = np.append(encode(text.as_py(), words), words.dtype.type(end_id))
                    out.write(ids.tobytes())
                    lengths.append(len(ids))
                ends = offset + np.cumsum(lengths, dtype=np.int64)
                n = len(lengths)
                columns = [pa.array([shard] * n, pa.int32()), pa.array([name] * n), batch.column(0)]
                columns += [pa.array(ends - lengths, pa.int64()), pa.array(lengths, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "file", "doc_id", "offset", "n_tokens"])
                offset = int(ends[-1]) if n else offset

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        # The hash spreads rows that repeat one id.
        .repartitionByRange(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    )
    ordered.mapInArrow(write_shard, "shard int, file string, doc_id long, offset long, n_tokens long").write.parquet(
        f"{folder}/documents"
    )
    return TokenStore(folder, _write_index(spark, folder), dtype)


def placed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table with ``start``: ids of all documents before."""
    rows = spark.read.parquet(f"{folder}/documents")
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row a file, not a document
    bases = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, "shard").withColumn("start", F.col("base") + F.col("offset")).drop("base")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int")


def _write_index(spark: SparkSession, folder: str) -> int:
    entries = placed_documents(spark, folder).filter("doc_id is not null")
    firsts = entries.groupBy("doc_id").agg(
        F.min(F.struct("start", "offset", "n_tokens", "file")).alias("at")
    ).select("doc_id", "at.*")
    buckets = max(1, -(-entries.count() // KEYS_PER_BUCKET))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows.doc_id.to_numpy()
        sizes, bits = perfect_hash.build(keys)
        rows = rows.iloc[np.argsort(perfect_hash.number(keys, sizes, bits))]
        entry = {
            "bucket": key[0],
            "level_sizes": sizes,
            "level_bits": np.packbits(bits).tobytes(),
            "fingerprints": perfect_hash.fingerprints(rows.doc_id.to_numpy()).tobytes(),
            "files": rows.file.tolist(),
        }
        entry |= {c: rows[c].to_numpy("<i8").tobytes() for c in ("offset", "n_tokens", "start")}
        return pd.DataFrame([entry])

    schema = (
        "bucket int, level_sizes array<long>, level_bits binary, fingerprints binary, files array<string>, "
        "offset binary, n_tokens binary, start binary"
    )
    firsts.groupBy(_bucket(buckets).alias("bucket")).applyInPandas(build, schema).write.parquet(f"{folder}/index")
    return buckets


def locate(store: TokenStore, keys: DataFrame) -> DataFrame:
    """``doc_id, file, offset, n_tokens, start`` for each distinct key in the store."""

    def look_up(wanted: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        ids = wanted.doc_id.to_numpy()
        if index.empty:
            return pd.DataFrame(columns=["doc_id", "file", "offset", "n_tokens", "start"])
        entry = index.iloc[0]
        sizes = list(entry.level_sizes)
        bits = np.unpackbits(np.frombuffer(entry.level_bits, np.uint8), count=sum(sizes)).astype(bool)
        at = perfect_hash.number(ids, sizes, bits)
        known = (at >= 0) & (np.frombuffer(entry.fingerprints, "<u4")[at] == perfect_hash.fingerprints(ids))
        at = at[known]
        found = {"doc_id": ids[known], "file": np.asarray(entry.files, object)[at]}
        found |= {c: np.frombuffer(entry[c], "<i8")[at] for c in ("offset", "n_tokens", "start")}
        return pd.DataFrame(found)

    index = keys.sparkSession.read.parquet(f"{store.folder}/index")
    wanted = keys.select(F.col("doc_id").cast("long")).filter("doc_id is not null").distinct()
    return (
        wanted.groupBy(_bucket(store.buckets).alias("bucket"))
        .cogroup(index.groupBy("bucket"))
        .applyInPandas(look_up, "doc_id long, file string, offset long, n_tokens long, start long")
    )


def read_documents(store: TokenStore, keys: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, token_ids`` for each distinct key in the store.

    Keys go through the index; ids come from the shard files, which are read
    from front to back.  Unknown and null keys have no row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(f"{store.folder}/ids")
        width = np.dtype(store.dtype).itemsize
        name, source = None, None
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                if row["file"] != name:
                    if source:
                        source.close()
                    name, source = row["file"], files.open_input_file(f"{path}/{row['file']}")
                raw = source.read_at(row["n_tokens"] * width, row["offset"] * width)
                ids = np.frombuffer(raw, store.dtype).astype("<u4").tobytes()
                rows.append((row["doc_id"], row["start"], row["n_tokens"], ids))
                size += len(ids)
                if size >= BATCH_BYTES:
                    yield _document_batch(rows)
                    rows, size = [], 0
            if rows:
                yield _document_batch(rows)
        if source:
            source.close()

    return (
        locate(store, keys)
        .repartitionByRange("file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")
    )


def _document_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "token_ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))

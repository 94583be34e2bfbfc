"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before kept, all of them, and returns
documents with the same columns; the last returns the packed pieces.  Between
stages the documents are a Parquet table in the folder all executors share.

Rows are told apart by a hash of id and text, so rows without an id, or that
repeat one, are judged each by its own text.  Null and empty texts have no
language and go in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import decontamination, language, pseudonyms, queries, simhash
from shelfmark.llm.storage import TEXT_ROWS, stored

# A document is rejected if no language is this probable.
LEAST_CONFIDENCE = 0.5
# Rows of rejected keys (8 bytes each) that are sent to all executors; more are joined by shuffling.
BROADCAST_KEYS = 1_000_000


def row_key():
    return F.xxhash64("doc_id", "text")


def by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose key is (``left_semi``) or isn't (``left_anti``) in ``keys`` (``key``)."""
    few = keys.count() <= BROADCAST_KEYS
    return docs.join(F.broadcast(keys) if few else keys, row_key() == keys["key"], how)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones are in."""
    none = F.lit(None).cast("string")
    rows = docs.select(
        row_key().alias("key"), "text", F.lower("lang").alias("declared"), F.col("source").alias("host"), none.alias("domain"), none.alias("suffix")
    )
    found = language.identify(rows, language.train(docs))
    rejected = found.filter((F.col("language") == language.UNKNOWN) | (F.col("confidence") < LEAST_CONFIDENCE))
    return by_key(docs, stored(rejected.select("key").distinct(), "rejected"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    prints = stored(docs.select(row_key().alias("doc_id"), simhash.fingerprint("text").alias("fingerprint")), "fingerprints", TEXT_ROWS)
    groups = simhash.near_duplicate_groups(prints)
    others = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("key")).distinct()
    kept = by_key(docs, stored(others, "near-duplicates"), "left_anti")
    # Rows that are equal in id and text share a key: of those, one stays.
    repeated = prints.groupBy(F.col("doc_id").alias("key")).count().filter("count > 1").select("key")
    repeated = stored(repeated, "repeated")
    return by_key(kept, repeated, "left_anti").unionByName(
        by_key(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.contamination(docs.select(row_key().alias("doc_id"), "text"), benchmark)
    hit = found.filter("contaminated").select(F.col("doc_id").alias("key")).distinct()
    return by_key(docs, stored(hit, "contaminated"), "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and ``n_chars`` to match."""
    length = F.coalesce(F.length("text"), F.lit(0))
    rest = docs.withColumn("n_chars", F.col("n_chars") - length)
    return pseudonyms.pseudonymised(rest, queries.pseudonym_key()).withColumn("n_chars", F.col("n_chars") + length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return queries.packed(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

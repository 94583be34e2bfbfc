"""Corpus jobs over the tables of a folder, with production parameters.

Each takes ``(spark, root)``, where ``root`` holds ``documents.parquet`` and the
other corpus tables, and returns the job's whole result.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import decontamination, divergence, language, language_model, negatives, packing, pseudonyms, simhash, token_store, topk, warc
from shelfmark.llm.storage import TEXT_ROWS, stored
from shelfmark.session import new_work_dir


def tokenizer_file() -> str:
    """The vocabulary the jobs encode with, in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed(docs: DataFrame) -> DataFrame:
    """Where each piece of each of ``docs`` lies in sequences of 4096 tokens."""
    pieces = packing.encode_pieces(docs, tokenizer_file()).withColumn("ids_crc32", F.crc32("token_ids"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return packing.pack_pieces(pieces.select(*columns)).select(*columns, "sequence_id", "offset")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents, packed."""
    return packed(spark.read.parquet(f"{root}/documents.parquet"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token store and read each back by its key."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    store = token_store.write_store(docs, tokenizer_file(), new_work_dir(spark, "token-store"))
    return token_store.read_documents(store, docs).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return decontamination.contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    prints = stored(docs.select("doc_id", simhash.fingerprint("text").alias("fingerprint")), "fingerprints", TEXT_ROWS)
    return simhash.near_duplicate_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by inner product."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        "vec_id", topk.quantised(F.col("embedding")).alias("weights")
    )
    return topk.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def pseudonym_key() -> str:
    """The secret in ``PSEUDONYM_KEY``; without one, values are linked within this run only."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with keyed pseudonyms in place of personal data."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pseudonyms.pseudonymised(docs, pseudonym_key()).select("doc_id", "text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, normalise these, and read every record back."""
    pages = warc.mark_revisits(spark.read.parquet(f"{root}/pages.parquet"))
    archives = warc.write_archives(pages, new_work_dir(spark, "monolithic"))
    index = warc.normalise(archives, new_work_dir(spark, "normalised"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each page, from its text, its markup and its address."""
    model = language.train(spark.read.parquet(f"{root}/documents.parquet"))
    pages = spark.read.parquet(f"{root}/pages.parquet").select(
        F.col("page_id").alias("key"),
        F.col("html").alias("text"),
        language.declared_language("html"),
        *language.address_parts("url"),
    )
    return language.identify(pages, model, is_html=True).withColumnRenamed("key", "page_id")


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, by label.

    One label in seven is moved on to the next, as noisy labels would be.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        "vec_id", moved.alias("label"), topk.quantised(F.col("embedding")).alias("weights")
    )
    return negatives.hard_negatives(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far apart the sources of each language are in their use of words, and by which words."""
    return divergence.source_divergence(spark.read.parquet(f"{root}/documents.parquet"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document's text is, under a model learned from six in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.text_scores(spark.read.parquet(f"{root}/documents.parquet"), held_out)

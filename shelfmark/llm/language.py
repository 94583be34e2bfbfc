"""The language of pages and documents, from several kinds of evidence at once.

- The text: byte trigrams under a naive Bayes model, trained on labelled documents.
- The language the markup declares: how often each language is declared, for each
  language that texts turn out to be in.
- The address: how languages are spread over the host, smoothed with those of its
  domain, that with its suffix (``.fr``), and that with all pages.

The counts behind the last two come from the rows themselves by grouped
aggregation, so a site with few pages borrows from its surroundings and a large
one speaks for itself.  The row's own text is left out of the counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.storage import TEXT_ROWS, rows_at_a_time, stored

# Labelled documents of each language that the text model is trained on, about: a bounded sample.
TRAINING_DOCS = 20_000
BUCKETS = 1 << 16
SMOOTHING = 0.05
# A text counts as at most so many independent trigrams: they overlap and repeat.
TEXT_WEIGHT = 60.0
# Log odds for "all trigrams are equally probable" at which a text is in none of the languages.
STRANGE = 5.0
PRIOR_ROWS = 5.0  # rows of the wider group that weigh as much as own ones
UNKNOWN = "und"

LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 32 for b in range(256))
TAGS = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def trigrams(text: str | None) -> np.ndarray:
    """Hashed byte trigrams of a lower-cased text that have a letter in the middle."""
    data = np.frombuffer(f" {text or ''} ".lower().encode().translate(LETTERS), np.uint8).astype(np.uint32)
    found = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> 16
    return found[data[1:-1] != 32]


@dataclass(frozen=True)
class TextModel:
    """Languages, and the log probability of each trigram bucket in them."""

    languages: tuple[str, ...]
    weights: np.ndarray  # BUCKETS x languages, float32

    def score(self, text: str | None) -> np.ndarray | None:
        """Log likelihood of a whole text in each language.

        None without letters, and for a text in no language of the model.  Each of
        its trigrams is judged by the language that has it most often, so a text
        that mixes known languages isn't a strange one.
        """
        found = trigrams(text)
        if not len(found):
            return None
        # In parts, so that a very long text needs no more memory than a short one.
        parts = range(0, len(found), BUCKETS)
        total, familiar = np.zeros(len(self.languages)), 0.0
        for at in parts:
            logs = self.weights[found[at : at + BUCKETS]]
            total += logs.sum(axis=0, dtype=np.float64)
            familiar += logs.max(axis=1).sum(dtype=np.float64)
        weight = TEXT_WEIGHT / (TEXT_WEIGHT + len(found))
        if weight * (familiar + len(found) * np.log(BUCKETS)) < -STRANGE:
            return None
        return total * weight


def train(labelled: DataFrame, sample: int = TRAINING_DOCS) -> TextModel:
    """Fit the text model to ``labelled`` (``text, lang``), to about ``sample`` rows of each language at most.

    Every labelled language is in the model.  Which rows are taken depends on their
    language and text alone.  Rows without a text or a
    label take no part.
    """
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    labels = stored(rows.groupBy("lang").agg(F.count("*").alias("labels")), "labels")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 32)) / float(1 << 32)
    chosen = rows.join(F.broadcast(labels), "lang").filter(place < sample / F.col("labels")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(batch.column(i).to_pylist() for i in range(2))):
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                np.add.at(own, trigrams(text), 1)
        for lang, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["lang", "at", "n"])

    counted = chosen.mapInArrow(count, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n"))
    with rows_at_a_time(labelled.sparkSession, TEXT_ROWS):
        table = counted.toPandas()  # bounded by the sample
    languages = tuple(sorted(table.lang.unique()))
    weights = np.full((BUCKETS, len(languages)), SMOOTHING)
    for i, language in enumerate(languages):
        own = table[table.lang == language]
        weights[own["at"], i] += own.n
    return TextModel(languages, np.log(weights / weights.sum(axis=0)).astype(np.float32))


def html_text(html: str | None) -> str:
    """A page without its markup, scripts and comments."""
    return TAGS.sub(" ", html or "")


def _each(values: Column, result) -> Column:
    """``result`` of every element and its place."""
    return F.transform(values, lambda value, i: result(value, i))


def _smoothed(counts: list[Column], n: int, own: Column) -> Column:
    """Shares of ``n`` languages in the narrowest group, each level smoothed with the wider one before.

    The row's own text, in language ``own``, doesn't count.
    """
    shares = F.array_repeat(F.lit(1.0 / n), n)
    for level in counts:
        others = _each(level, lambda votes, i: votes - (own == i).cast("int"))
        total = F.aggregate(others, F.lit(0).cast("long"), lambda a, b: a + b) + PRIOR_ROWS
        both = F.zip_with(others, shares, lambda other, share: other + PRIOR_ROWS * share)
        shares = F.get(F.transform(F.array(F.struct(both.alias("both"), total.alias("total"))), lambda r: F.transform(r["both"], lambda x: x / r["total"])), F.lit(0))
    return shares


def identify(rows: DataFrame, model: TextModel, is_html: bool = False) -> DataFrame:
    """``key, language, confidence, declared, text_language`` for every row of ``rows``.

    ``rows`` has ``key`` (any column), ``text``, ``declared`` and the address as
    ``host, domain, suffix`` (strings, each may be null).  ``language`` is the
    most probable of the model's, ``confidence`` its probability.  A text
    without letters or in none of these languages, or any text if the model has
    no languages, is ``und`` with confidence 0.  Close relatives of a language
    can pass for it.  Evidence that a row lacks says nothing.
    """
    n = len(model.languages)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                scores = model.score(html_text(text.as_py()) if is_html else text.as_py()) if n else None
                found.append(None if scores is None else scores.tolist())
            kept = batch.drop_columns(["text"])
            yield kept.append_column("scores", pa.array(found, pa.list_(pa.float64())))

    levels = ["suffix", "domain", "host"]
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels]
    plain = rows.select("key", F.col("text").cast("string"), F.col("declared").cast("string"), *cells)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema if f.name != "text")
    best = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    scored = stored(plain.mapInArrow(score, f"{schema}, scores array<double>").withColumn("best", best), "language-scores", TEXT_ROWS)
    if not n:
        return scored.select(
            "key", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"), "declared", F.lit(UNKNOWN).alias("text_language")
        )

    def votes(groups: DataFrame, keys: list[str], name: str) -> DataFrame:
        """How many texts of each group are in each language."""
        sums = [F.coalesce(F.sum(F.get(F.col("votes"), F.lit(i))), F.lit(0)) for i in range(n)]
        return groups.groupBy(*keys).agg(F.array(*sums).alias(name))

    one = F.array(*[F.coalesce((F.col("best") == i).cast("long"), F.lit(0)) for i in range(n)])
    hosts = votes(scored.withColumn("votes", one), levels, "host_votes")
    domains = votes(hosts.withColumnRenamed("host_votes", "votes"), levels[:2], "domain_votes")
    suffixes = votes(domains.withColumnRenamed("domain_votes", "votes"), levels[:1], "suffix_votes")
    total = votes(suffixes.withColumnRenamed("suffix_votes", "votes"), [], "all_votes").first()[0]
    # Stored, so that the rows of a very large host can be joined by many tasks.
    places = stored(hosts.join(domains, levels[:2]).join(suffixes, levels[:1]), "places")
    declared = votes(
        scored.filter("declared is not null").withColumn("votes", one), ["declared"], "declared_votes"
    )
    evidence = scored.join(places, levels).join(declared, "declared", "left")
    shares = _smoothed(
        [F.array(*map(F.lit, total)), F.col("suffix_votes"), F.col("domain_votes"), F.col("host_votes")], n, F.col("best")
    )
    # Of the texts in each language, the part that declares what this row does.
    others = _each(F.col("declared_votes"), lambda votes, i: votes - (F.col("best") == i).cast("int"))
    told = F.zip_with(others, F.array(*map(F.lit, total)), lambda votes, all_votes: F.log((votes + 0.5) / (all_votes.cast("double") + 1.0)))
    logs = F.zip_with("scores", shares, lambda score, share: score + F.log(share))
    fused = evidence.withColumn("logs", F.when(told.isNull(), logs).otherwise(F.zip_with(logs, told, lambda a, b: a + b)))
    top = F.array_max("logs")
    mass = F.aggregate(F.transform("logs", lambda x: F.exp(x - top)), F.lit(0.0), lambda a, b: a + b)
    names = F.array(*map(F.lit, model.languages))
    known = F.col("best").isNotNull()
    return fused.select(
        "key",
        F.when(known, F.get(names, F.array_position("logs", top).cast("int") - 1)).otherwise(UNKNOWN).alias("language"),
        F.when(known, 1 / mass).otherwise(0.0).alias("confidence"),
        "declared",
        F.when(known, F.get(names, F.col("best"))).otherwise(UNKNOWN).alias("text_language"),
    )


def address_parts(url: str) -> list[Column]:
    """``host, domain, suffix`` of the address column ``url``."""
    host = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    labels = F.split(host, r"\.")
    return [
        F.nullif(host, F.lit("")).alias("host"),
        F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), ".").alias("domain"),
        F.element_at(labels, -1).alias("suffix"),
    ]


def declared_language(html: str) -> Column:
    """The primary language tag of a page's ``html`` element, in lower case; null without one."""
    tag = F.regexp_extract(F.col(html), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,8})", 1)
    return F.nullif(F.lower(tag), F.lit("")).alias("declared")

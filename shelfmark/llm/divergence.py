"""How differently the sources of a language use its words.

Texts are read as Arrow buffers, a shard of bounded size at a time.  A pointer is
kept to the start of every word in the buffer, and the pointers are sorted by the
words they point to: a multikey quicksort that takes eight bytes of every word at
a time and goes on only within runs that are equal so far.  A run of equal words
then tells how often each source uses the word, and in how many documents.

Spark adds up the shards' counts, keeps each language's common words, and compares
the sources pair by pair, a bounded block of words at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.storage import TEXT_ROWS, stored

MIN_DOCUMENTS = 30  # of a language in which a word of it is common
SMOOTHING = 5  # added to every count
SCALE = 1_000_000_000  # shares are whole billionths
TOP_TERMS = 50

SHARD_BYTES = 1 << 23  # of text whose words are sorted together
CELLS = 1 << 22  # of a block's table of words and sources
BLOCK_TERMS = 4096  # words of a block, at most
TILE = 256  # sources that one task compares with all others

# Letters in lower case, and every byte of a character beyond ASCII; 0 for all that parts words.
LETTERS = np.array([b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 0 for b in range(256)], np.uint8)
# The first 0 to 8 bytes of eight.
LEADING = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)


def word_pointers(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased letters of ``data``, and where words start and how long they are.

    ``texts`` holds the first byte of each text: no word runs from one into the next.
    """
    letters = LETTERS[data]
    inside = letters != 0
    goes_on = inside.copy()
    goes_on[1:] &= inside[:-1]
    goes_on[:1] = False
    goes_on[texts[texts < len(data)]] = False
    last = inside.copy()
    last[:-1] &= ~goes_on[1:]
    starts = np.flatnonzero(inside & ~goes_on)
    return letters, starts, np.flatnonzero(last) + 1 - starts


def sort_pointers(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pointers by their words' bytes, and which begin a run of equal words."""
    # The eight bytes from each place on, read as one number.
    eights = np.ndarray(len(letters) + 1, ">u8", np.append(letters, np.zeros(8, np.uint8)), strides=(1,))
    order, first = np.arange(len(starts)), np.zeros(len(starts), bool)
    first[:1] = True
    at, run, depth = order.copy(), np.zeros(len(starts), np.int64), 0
    while len(at):
        pointers = order[at]
        # A word that ended before has the key 0, and stays before longer ones.
        some = eights[np.minimum(starts[pointers] + depth, len(letters))].astype(np.uint64)
        key = some & LEADING[np.minimum(lengths[pointers] - depth, 8)]
        by = np.lexsort((key, run)) if depth else np.argsort(key)
        order[at], key, run = pointers[by], key[by], run[by]
        change = np.append(True, (key[1:] != key[:-1]) | (run[1:] != run[:-1]))
        first[at[change]] = True
        run = np.cumsum(change) - 1
        unsettled = (key & np.uint64(255) != 0) & (np.bincount(run)[run] > 1)
        at, run, depth = at[unsettled], run[unsettled], depth + 8
    return order, first


def count_words(data: np.ndarray, texts: np.ndarray, groups: np.ndarray) -> pa.Table:
    """``term, group, n, docs``: uses of each word by each group, and documents with it.

    ``texts`` are the first bytes of the texts in ``data``, ``groups`` their groups.
    """
    letters, starts, lengths = word_pointers(data, texts)
    order, first = sort_pointers(letters, starts, lengths)
    by_group = np.argsort(groups, kind="stable")
    place = np.empty(len(texts), np.int64)
    place[by_group] = np.arange(len(texts))
    words_before = np.append(np.searchsorted(starts, texts), len(starts))
    own = np.repeat(place, np.diff(words_before))[order]
    uses, times = np.unique((np.cumsum(first) - 1) * max(len(texts), 1) + own, return_counts=True)
    term, group = uses // max(len(texts), 1), groups[by_group][uses % max(len(texts), 1)]
    cells = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (group[1:] != group[:-1])) if len(uses) else [])
    words, plain = order[first], letters.tobytes()
    spelt = [plain[s : s + n] for s, n in zip(starts[words].tolist(), lengths[words].tolist())]
    return pa.table(
        {
            "term": pa.array(spelt, pa.binary()).take(pa.array(term[cells])),
            "group": group[cells],
            "n": np.add.reduceat(times, cells) if len(cells) else np.empty(0, np.int64),
            "docs": np.diff(np.append(cells, len(uses))),
        }
    )


def count_long_text(data: np.ndarray, group: int) -> pa.Table:
    """The same for one text of any length, sorted in parts that end between words."""
    parts, start = [], 0
    while start < len(data):
        end = start + SHARD_BYTES
        while end < len(data) and not (ends := np.flatnonzero(LETTERS[data[end : end + SHARD_BYTES]] == 0)[:1]).size:
            end += SHARD_BYTES
        end = end + int(ends[0]) if end < len(data) else len(data)
        parts.append(count_words(data[start:end], np.zeros(1, np.int64), np.array([group])))
        start = end
    whole = pa.concat_tables(parts).group_by(["term", "group"]).aggregate([("n", "sum")])
    return pa.table({"term": whole["term"], "group": whole["group"], "n": whole["n_sum"], "docs": np.ones(len(whole), np.int64)})


def shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, docs`` of every shard of rows ``text, lang, source``."""
    waiting: list[pa.RecordBatch] = []

    def count() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        waiting.clear()
        lang, source = (rows[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
        both = lang.indices.to_numpy().astype(np.int64) * max(len(source.dictionary), 1) + source.indices.to_numpy()
        names, groups = np.unique(both, return_inverse=True)
        text = rows["text"].combine_chunks().cast(pa.large_binary())
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        long = np.flatnonzero(np.diff(ends) > SHARD_BYTES)
        edges = [-1, *long.tolist(), len(text)]
        found = [count_long_text(data[ends[i] : ends[i + 1]], groups[i]) for i in long]
        for low, high in zip(edges, edges[1:]):
            if (low := low + 1) < high:
                part = data[ends[low] : ends[high]]
                # An empty text starts where the next one does: the words are the later one's.
                found.append(count_words(part, ends[low:high] - ends[low], groups[low:high]))
        for table in found:
            named = names[table["group"].to_numpy()]
            columns = {
                "lang": lang.dictionary.take(pa.array(named // max(len(source.dictionary), 1))),
                "source": source.dictionary.take(pa.array(named % max(len(source.dictionary), 1))),
                "term": table["term"].cast(pa.string()),
                "n": table["n"],
                "docs": table["docs"],
            }
            yield from pa.table(columns).to_batches(1 << 16)

    size = 0
    for batch in batches:
        size += batch.column("text").nbytes
        waiting.append(batch)
        if size >= SHARD_BYTES:
            yield from count()
            size = 0
    if waiting:
        yield from count()


def common_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term, source, n, lang_n``: uses by each source of the words that at
    least ``min_documents`` documents of a language have."""
    counts = docs.select("text", "lang", "source").mapInArrow(
        shard_counts, "lang string, source string, term string, n long, docs long"
    )
    # Dealt by language and word alone, so that one shuffle serves both sums.
    per_source = (
        counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    whole = Window.partitionBy("lang", "term")
    return (
        per_source.withColumns({"lang_n": F.sum("n").over(whole), "lang_docs": F.sum("docs").over(whole)})
        .filter(F.col("lang_docs") >= min_documents)
        .select("lang", "term", "source", "n", "lang_n")
    )


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * terms)), exactly."""
    wide = (n.cast("decimal(20,0)") + SMOOTHING) * F.lit(SCALE)
    return F.lit(1) + F.call_function("div", wide, total.cast("decimal(20,0)") + terms * SMOOTHING).cast("long")


def _difference_sums(key: tuple, rows: pa.Table) -> pa.Table:
    """For each source of one tile and every other: summed differences over a block of words.

    The rows without a term hold the share each source has of a word it never uses.
    """
    tile = key[2].as_py()
    source, p = rows["source_no"].to_numpy(), rows["p"].to_numpy()
    term = rows["term"].combine_chunks().dictionary_encode()
    unused = term.indices.is_null().to_numpy(zero_copy_only=False)
    shares = np.empty((int(unused.sum()), len(term.dictionary)), np.int64)
    shares[source[unused]] = p[unused, None]
    shares[source[~unused], term.indices.drop_null().to_numpy()] = p[~unused]
    own = range(tile * TILE, min((tile + 1) * TILE, len(shares)))
    sums = [np.abs(shares - shares[i]).sum(axis=1) for i in own]
    return pa.table(
        {
            "lang": pa.array([key[0].as_py()] * len(shares) * len(own), pa.string()),
            "source_no": np.repeat(np.array(own, np.int32), len(shares)),
            "other_no": np.tile(np.arange(len(shares), dtype=np.int32), len(own)),
            "value": np.concatenate(sums),
        }
    )


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source in ``docs``.

    Part ``pair``: how far the source's word shares are from those of each other
    source of the language, over all its common words.  Part ``term``: the
    ``top_terms`` words that the source uses most beyond the language's share.
    Ranks go by value, ties by item.

    ``docs`` has ``text, lang, source``; null is read as an empty string in all three.
    Repeated rows are documents of their own, other columns are ignored, and a table
    without rows gives none.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = stored(common_terms(docs), "common-terms", TEXT_ROWS)
    numbered = Window.partitionBy("lang").orderBy("source")
    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = kept.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = stored(
        docs.select("lang", "source").distinct()
        .join(used, ["lang", "source"], "left")
        .join(terms, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("source_no", F.row_number().over(numbered) - 1)
        .withColumn("sources", F.count("*").over(Window.partitionBy("lang"))),
        "sources",
    )
    total, n_terms = F.col("total"), F.col("terms")
    cells = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), total, n_terms))

    # Blocks of words, each with all sources; many sources are dealt in tiles.
    per_block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_TERMS), F.floor(F.lit(CELLS) / F.col("sources"))))
    blocks = F.greatest(F.lit(1), F.ceil(n_terms / per_block)).cast("int")
    tiles = F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / TILE).cast("int"))).alias("tile")
    uses = cells.withColumn("block", F.pmod(F.xxhash64("term"), blocks).cast("int")).select("lang", "block", tiles, "source_no", "term", "p")
    never = (
        groups.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("lang", "block", tiles, "source_no", F.lit(None).cast("string").alias("term"), F.when(n_terms > 0, share(F.lit(0), total, n_terms)).otherwise(0).alias("p"))
    )
    sums = (
        uses.unionByName(never)
        .groupBy("lang", "block", "tile")
        .applyInArrow(_difference_sums, "lang string, source_no int, other_no int, value long")
        .groupBy("lang", "source_no", "other_no").agg(F.sum("value").alias("value"))
    )
    names = groups.select("lang", "source_no", "source")
    others = names.select("lang", F.col("source_no").alias("other_no"), F.col("source").alias("item"))
    pairs = sums.filter("source_no != other_no").join(names, ["lang", "source_no"]).join(others, ["lang", "other_no"])

    beyond = F.col("p") - share(F.col("lang_n"), F.col("lang_total"), n_terms)
    words = cells.select("lang", "source", F.col("term").alias("item"), beyond.alias("value")).filter("value > 0")
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("part", F.lit("pair")).withColumn("rank", ranked).select(*columns)
        .unionByName(words.withColumn("part", F.lit("term")).withColumn("rank", ranked).filter(F.col("rank") <= top_terms).select(*columns))
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
  FROM documents),
g AS (SELECT DISTINCT lang, source FROM d),
w AS (
  SELECT doc, lang, source,
         translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM d),
k AS (SELECT lang, term, count(*) AS n FROM w GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
v AS (SELECT lang, count(*) AS v, sum(n) AS total FROM k GROUP BY lang),
c AS (SELECT lang, source, term, count(*) AS n FROM w SEMI JOIN k USING (lang, term) GROUP BY ALL),
t AS (SELECT lang, source, coalesce(sum(n), 0) AS total FROM g LEFT JOIN c USING (lang, source) GROUP BY ALL),
p AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 5)) // (t.total + 5 * v.v) AS p,
         1 + (1000000000::HUGEINT * (k.n + 5)) // (v.total + 5 * v.v) AS q
  FROM g JOIN k USING (lang) JOIN v USING (lang) JOIN t USING (lang, source) LEFT JOIN c USING (lang, source, term)),
f AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value
             FROM p x JOIN p y USING (lang, term) GROUP BY ALL) s
    ON s.lang = a.lang AND s.source = a.source AND s.other = b.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM f QUALIFY part = 'pair' OR rank <= 50
"""

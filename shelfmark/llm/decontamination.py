"""Benchmark passages in training texts, found in a positional inverted index.

The index is cut into segments of a hundred thousand words or so, each a row with the
posting lists (all positions of each word) of its documents.  A window of
benchmark words is looked up from its rarest word: every position of that word
is a candidate start, and the lists of the other words, each moved back by its
place in the window, are intersected with the candidates, rare words first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.storage import TEXT_ROWS, stored

WINDOW_WORDS = 10
SLOP = 2  # places by which a word of a proximity match may be off
SEGMENT_WORDS = 1 << 17
SEGMENTS_AT_A_TIME = 4  # a segment is a row of a megabyte or so
# Such rows need small row groups, and a look at their size after every row, not every hundred.
SEGMENT_PAGES = {
    "parquet.block.size": 16 << 20,
    "parquet.block.size.row.check.min": 1,
    "parquet.page.size.row.check.min": 1,
}
# Benchmark words sent to the executors at a time; more are searched in further passes.
BLOCK_WORDS = 1 << 17
# Unused positions between documents, so that no match runs from one into the next.
GAP = 64

# Digits and non-ASCII bytes stay, A-Z become a-z, everything else parts words.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)

INDEX_SCHEMA = "row array<long>, doc_id array<long>, n_words array<long>, terms binary, ends binary, positions binary"
MATCH_SCHEMA = "row long, item_id string, start long, end long, exact boolean"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text: runs of digits, letters and non-ASCII characters."""
    return (text or "").encode().translate(WORD_BYTES).split()


def index_documents(docs: DataFrame) -> DataFrame:
    """The stored index of all words of all ``docs`` (``doc_id, text``), a row a segment.

    ``row`` numbers the documents, so rows that share an id, or have none, stay
    apart.  ``terms`` holds the segment's words, ``positions`` their posting
    lists one after another (32-bit), ``ends`` where each list ends (64-bit).
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        words: list[bytes] = []
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(i) for i in range(3))):
                found = words_of(text.as_py())
                rows.append((row.as_py(), doc_id.as_py(), len(found)))
                words += found
                if len(words) >= SEGMENT_WORDS:
                    yield segment(rows, words)
                    rows, words = [], []
        if rows:
            yield segment(rows, words)

    def segment(rows: list[tuple], words: list[bytes]) -> pa.RecordBatch:
        terms: defaultdict[bytes, int] = defaultdict(count().__next__)
        ids = np.fromiter(map(terms.__getitem__, words), np.int32, len(words))
        lengths = np.array([n for _, _, n in rows])
        at = np.arange(len(words)) + np.repeat(np.arange(len(rows)) * GAP, lengths)
        positions = at[np.argsort(ids, kind="stable")].astype("<i4")
        ends = np.cumsum(np.bincount(ids, minlength=len(terms))).astype("<i8")
        columns = [pa.array([list(c)], pa.list_(pa.int64())) for c in zip(*rows)]
        columns += [pa.array([b], pa.binary()) for b in (b" ".join(terms), ends.tobytes(), positions.tobytes())]
        return pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_words", "terms", "ends", "positions"])

    rows = docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(rows.mapInArrow(segments, INDEX_SCHEMA), "positional-index", TEXT_ROWS, **SEGMENT_PAGES)


class Segment:
    """Posting lists of one index row, searchable by word and position."""

    def __init__(self, row: dict):
        self.terms = {term: i for i, term in enumerate(row["terms"].split(b" "))}
        self.ends = np.frombuffer(row["ends"], "<i8")
        self.sizes = np.diff(self.ends, prepend=0)
        self.positions = np.frombuffer(row["positions"], "<i4").astype(np.int64)
        lengths = np.array(row["n_words"])
        self.doc_starts = np.cumsum(lengths + GAP) - lengths - GAP
        self.span = int(lengths.sum()) + GAP * (len(lengths) + 1)
        # Lists in the order of their words: one sorted array holds them all.
        self.postings = np.repeat(np.arange(len(self.sizes)), self.sizes) * self.span + self.positions

    def near(self, terms: np.ndarray, places: np.ndarray, slop: int) -> np.ndarray:
        """Whether each term occurs within ``slop`` of its place."""
        wanted = terms * self.span + places
        at = np.searchsorted(self.postings, wanted - slop)
        return np.abs(self.postings[np.minimum(at, len(self.postings) - 1)] - wanted) <= slop

    def matches(self, windows: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window number, start and exactness of every match of ``windows`` (term numbers)."""
        live = np.flatnonzero((windows >= 0).all(axis=1))
        rarity = np.argsort(self.sizes[windows[live]], axis=1, kind="stable")
        ordered = np.take_along_axis(windows[live], rarity, axis=1)
        # Every posting of each window's rarest word is a candidate.
        sizes = self.sizes[ordered[:, 0]]
        which = np.repeat(np.arange(len(live)), sizes)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts = self.positions[(self.ends[ordered[:, 0]] - sizes)[which] + nth] - rarity[which, 0]
        exact = np.ones(len(which), bool)
        for k in range(1, windows.shape[1]):
            terms, places = ordered[which, k], starts + rarity[which, k]
            exact &= self.near(terms, places, 0)
            kept = exact | self.near(terms, places, slop) if slop else exact
            which, starts, exact = which[kept], starts[kept], exact[kept]
        return live[which], starts, exact


def _blocks(benchmark: DataFrame, window: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items with words, in blocks of bounded size."""
    block, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        words = words_of(item[1])
        # An item longer than a block is cut into parts that overlap by a window.
        for start in range(0, max(1, len(words) - window + 1), BLOCK_WORDS):
            part = words[start : start + BLOCK_WORDS + window - 1]
            if part:
                block.append((item[0], part))
                size += len(part)
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    if block:
        yield block


def find_passages(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = SLOP
) -> DataFrame:
    """``row, item_id, start, end, exact``: stretches of words that benchmark items share.

    An item (``item_id, text``) is searched by every ``window`` consecutive words, an
    item of fewer words as one window, one without words not at all.  An exact
    match has all its words in place; in a proximity match some are up to
    ``slop`` places off.  Overlapping matches of an item with a document, of one
    kind, are one stretch: words ``start`` to ``end``, exclusive, from 0.
    """
    if window + 2 * slop > GAP:
        raise ValueError(f"window and twice the slop may be {GAP} words together")
    spark = index.sparkSession
    passes = []
    for block in _blocks(benchmark, window):
        vocabulary: defaultdict[bytes, int] = defaultdict(count().__next__)
        texts = [(item, np.array([vocabulary[w] for w in words], np.int32)) for item, words in block]
        search = _searcher(list(vocabulary), texts, window, slop)
        passes.append(stored(index.mapInArrow(search, MATCH_SCHEMA), "passages", SEGMENTS_AT_A_TIME))
    return reduce(DataFrame.union, passes) if passes else spark.createDataFrame([], MATCH_SCHEMA)


def _searcher(vocabulary: list[bytes], texts: list[tuple[str, np.ndarray]], window: int, slop: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_width = defaultdict(list)
        for number, (_, ids) in enumerate(texts):
            width = min(window, len(ids))
            views = np.lib.stride_tricks.sliding_window_view(ids, width)
            by_width[width].append((views, np.full(len(views), number)))
        sets = [tuple(map(np.concatenate, zip(*parts))) for parts in by_width.values()]
        for batch in batches:
            for row in (batch.slice(at, 1).to_pylist()[0] for at in range(batch.num_rows)):
                segment = Segment(row)
                if not len(segment.positions):
                    continue
                local = np.array([segment.terms.get(word, -1) for word in vocabulary])
                found = []
                for windows, items in sets:
                    which, starts, exact = segment.matches(local[windows], slop)
                    found.append(pd.DataFrame({"item": items[which], "start": starts, "exact": exact}))
                    found[-1]["end"] = found[-1].start + windows.shape[1]
                yield stretches(pd.concat(found), segment, np.array(row["row"]))

    def stretches(found: pd.DataFrame, segment: Segment, rows: np.ndarray) -> pa.RecordBatch:
        # A proximity match may begin in the gap before a document's first word.
        found["doc"] = np.searchsorted(segment.doc_starts, found.end - 1, side="right") - 1
        found = found.sort_values(["doc", "item", "exact", "start"], ignore_index=True)
        keys = found[["doc", "item", "exact"]]
        reach = found.groupby(["doc", "item", "exact"]).end.cummax().shift()
        new = (keys != keys.shift()).any(axis=1) | (found.start > reach)
        merged = found.groupby(new.cumsum()).agg(
            {"doc": "first", "item": "first", "start": "min", "end": "max", "exact": "first"}
        )
        base = segment.doc_starts[merged.doc.to_numpy(int)]
        columns = {
            "row": pa.array(rows[merged.doc.to_numpy(int)], pa.int64()),
            "item_id": pa.array([texts[i][0] for i in merged["item"]], pa.string()),
            "start": pa.array(np.maximum(merged.start - base, 0), pa.int64()),
            "end": pa.array(merged.end - base, pa.int64()),
            "exact": pa.array(merged.exact, pa.bool_()),
        }
        return pa.RecordBatch.from_pydict(columns)

    return search


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = SLOP) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_hit, items, near_items, contaminated``.

    ``n_hit`` counts the words inside exact matches, each once; ``items`` lists
    the ids of the items matched exactly, ``near_items`` those matched in
    proximity only, both distinct and in string order.  A null text has no
    words, and an item without an id has its words counted but isn't listed.
    """
    index = index_documents(docs)
    found = find_passages(index, benchmark, window, slop)
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max(F.when(F.col("exact"), F.col("end"))).over(earlier), F.lit(0))
    new = F.when(F.col("exact"), F.greatest(F.lit(0), F.col("end") - F.greatest("start", reach))).otherwise(0)
    hits = (
        found.withColumn("new", new)
        .groupBy("row")
        .agg(
            F.sum("new").alias("n_hit"),
            F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
            F.sort_array(F.collect_set(F.when(~F.col("exact"), F.col("item_id")))).alias("near"),
        )
    )
    none = F.array().cast("array<string>")
    return (
        index.select(F.explode(F.arrays_zip("row", "doc_id", "n_words")).alias("doc"))
        .select("doc.*")
        .join(hits, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", none).alias("items"),
            F.coalesce(F.array_except("near", "items"), none).alias("near_items"),
            F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        )
    )

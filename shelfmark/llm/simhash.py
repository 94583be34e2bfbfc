"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in at most ``distance`` of 64 bits, cut into
segments, differ in at most one bit in some segment (in none, for the last one
if ``distance`` is even).  So each fingerprint is filed under the value of every
segment, and looks up the Hamming ball of radius one around it.  Of two values
one bit apart only the one with a 0 there looks up the other, which finds each
pair once.  Fingerprints that meet are compared in all bits.

Copies may be many: equal fingerprints are one entry, each lookup returns a
link to one member of a cluster instead of all its pairs, and a crowded lookup
value is compared block by block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.storage import stored
from shelfmark.operators.contacts import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BITS = 64
# Fingerprints under one lookup value that one task compares with each other.
BLOCK = 4096

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))  # A-Z to a-z


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a whole text as a signed 64-bit number.

    A bit is 1 if it is set in over half of the XXH64 hashes of the text's word
    shingles, repeats included.  A text of fewer words is one shingle; a null
    text or one without words has fingerprint zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    hashes = (xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*(words[i:] for i in range(width)))))
    total, ones = len(words) - width + 1, np.zeros(BITS, np.int64)
    while len(some := np.fromiter(islice(hashes, 255 * 64), np.uint64)):
        padded = np.zeros(-(-len(some) // 255) * 255, ">u8")
        padded[: len(some)] = some
        bits = np.unpackbits(padded.view(np.uint8)).reshape(-1, 255, BITS)
        ones += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)  # 255 ones fit a byte
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column of the text column named ``text``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(F.col(text).cast("string"))


def _place(segment: int, value: Column, probe: bool) -> Column:
    return F.struct(F.lit(segment).alias("segment"), value.alias("value"), F.lit(probe).alias("probe"))


def _ball(segment: int, value: Column, bits: int) -> Column:
    """The places one bit above ``value``: each of its zero bits set."""
    zeros = F.filter(F.array(*[F.lit(1 << bit) for bit in range(bits)]), lambda bit: value.bitwiseAND(bit) == 0)
    return F.transform(zeros, lambda bit: _place(segment, value.bitwiseOR(bit), True))


def lookups(prints: DataFrame, distance: int) -> DataFrame:
    """``place, probe, fingerprint``: where each fingerprint is filed, and where it looks."""
    n_segments = distance // 2 + 1
    places = []
    for segment in range(n_segments):
        low, high = BITS * segment // n_segments, BITS * (segment + 1) // n_segments
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << min(high - low, 63)) - 1))
        places.append(F.array(_place(segment, value, False)))
        if distance % 2 or segment < n_segments - 1:
            places.append(_ball(segment, value, high - low))
    at = prints.select("fingerprint", F.explode(F.concat(*places)).alias("at"))
    return at.select(F.struct("at.segment", "at.value").alias("place"), "at.probe", "fingerprint")


def in_blocks(entries: DataFrame, block: int = BLOCK) -> DataFrame:
    """Spread crowded places: each pair of their blocks becomes a place of its own."""
    crowded = entries.groupBy("place").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > block)
    blocks = crowded.select("place", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
    )
    return entries.join(blocks, "place", "left").select(
        "place", F.explode(F.coalesce(pairs, F.array(F.lit(0)))).alias("pair"), "probe", "fingerprint"
    )


def clusters(group: np.ndarray, probe: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``distance`` in the same group.

    Rows are sorted by group.  Each fingerprint is linked at most once, to the
    smallest one of its cluster.
    """
    values, at = np.unique(prints, return_inverse=True)
    root = np.arange(len(values))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    left, step = np.arange(len(group)), 0
    while True:
        step += 1
        left = left[: np.searchsorted(left, len(group) - step)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            break
        a, b = at[left], at[left + step]
        new = (root[a] != root[b]) & ~(probe[left] & probe[left + step])
        a, b = a[new], b[new]
        near = np.bitwise_count((values[a] ^ values[b]).view(np.uint64)) <= distance
        if near.any():
            for i, j in zip(a[near].tolist(), b[near].tolist()):
                i, j = find(i), find(j)
                root[max(i, j)] = min(i, j)
            while (root != root[root]).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return values[linked], values[root[linked]]


def links(prints: DataFrame, distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """``fingerprint, other``: links between distinct fingerprints, enough to connect
    all that differ in at most ``distance`` bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # the last group, which may go on in the next batch
        for batch in batches:
            rows = batch.to_pandas()
            rows = rows if kept is None else pd.concat([kept, rows], ignore_index=True)
            change = (rows[["segment", "value", "pair"]].diff() != 0).any(axis=1)
            last = int(np.flatnonzero(change)[-1]) if len(rows) else 0
            yield found(rows[:last], change[:last])
            kept = rows[last:].reset_index(drop=True)
        if kept is not None:
            yield found(kept, pd.Series(False, index=kept.index))

    def found(rows: pd.DataFrame, change: pd.Series) -> pa.RecordBatch:
        pairs = clusters(change.cumsum().to_numpy(), rows.probe.to_numpy(bool), rows.fingerprint.to_numpy(), distance)
        return pa.RecordBatch.from_arrays([pa.array(p, pa.int64()) for p in pairs], ["fingerprint", "other"])

    return (
        in_blocks(lookups(prints, distance), block)
        .select("place.segment", "place.value", "pair", "probe", "fingerprint")
        .repartition("segment", "value", "pair")
        .sortWithinPartitions("segment", "value", "pair")
        .mapInArrow(compare, "fingerprint long, other long")
        .distinct()
    )


def near_duplicate_groups(rows: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``rows`` (with ``doc_id, fingerprint``) and ``component_id``, the smallest
    ``doc_id`` that links lead to, their own included.

    ``rows`` is read more than once, so it should be a stored table.  Rows with
    equal ids are grouped like any others.  Null ids count for
    ``component_id`` only where a group has no other.  A column ``component_id``
    that ``rows`` has already is replaced.

    Only fingerprints with links are brought together by component.  The components'
    smallest ids are stored before they are joined back, so that adaptive execution can split
    the fingerprints of a very large component over tasks.
    """
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = stored(links(firsts.select("fingerprint"), distance), "links")
    members = found.select(F.col("fingerprint").alias("member_id"), F.col("other").alias("contact"))
    members = members.union(found.select("other", "other")).distinct()
    roots = connected_components(members).select(F.col("member_id").alias("fingerprint"), F.col("group_id").alias("root"))
    linked = stored(firsts.join(roots, "fingerprint"), "linked")
    smallest = stored(linked.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    components = linked.join(smallest, "root").select("fingerprint", "component_id")
    own = firsts.join(components, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return rows.drop("component_id").join(own, "fingerprint")

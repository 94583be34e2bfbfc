"""Packing of token sequences: as few fixed-length sequences as possible.

A packing problem is fully described by how many pieces have each length, and
that is at most one number per token of capacity, however large the corpus.
So the plan is made from those counts, and Spark then gives every piece its
place.

The plan first applies dominance (Martello and Toth's reduction): a set of up
to three pieces that is at least as good as every other set its longest piece
could share a sequence with is fixed for good.  What remains is packed best-fit,
longest pieces first.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.storage import TEXT_ROWS, stored
from shelfmark.llm.tokens import encode, word_ids

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"

# Bytes of ids handed back to Spark at a time.
BATCH_BYTES = 16 << 20


def encode_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, token_ids`` for every row of ``docs``.

    A document is the ids of its whole text and then ``end_id``; a null or
    empty text is ``end_id`` alone.  Only documents longer than ``capacity``
    are cut, into pieces of that length and a shorter rest.  Repeated rows and
    null ids are encoded like any other row; other columns are left out.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py(), words), words.dtype.type(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    cut = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(cut), cut.tobytes()))
                size += ids.nbytes
                if size >= BATCH_BYTES:
                    yield _piece_batch(rows)
                    rows, size = [], 0
            if rows:
                yield _piece_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECE_SCHEMA)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "token_ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))


class Lengths:
    """Pieces not yet packed: a count for each length, and the lengths in order."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {size: n for size, n in counts.items() if n > 0}
        self.sizes = sorted(self.counts)

    def take(self, pieces: Counter, times: int) -> None:
        for size, n in pieces.items():
            self.counts[size] -= n * times
            if not self.counts[size]:
                del self.counts[size]
                self.sizes.pop(bisect_left(self.sizes, size))

    def smallest(self, n: int, taken: Counter, above: int = 0) -> list[int]:
        """The ``n`` shortest pieces longer than ``above`` beside those taken."""
        found: list[int] = []
        for size in self.sizes[bisect_right(self.sizes, above) :]:
            found += [size] * min(n - len(found), self.counts[size] - taken[size])
            if len(found) == n:
                break
        return found

    def largest(self, limit: int, taken: Counter) -> int:
        """The longest piece of at most ``limit`` beside those taken, or 0."""
        at = bisect_right(self.sizes, limit) - 1
        while at >= 0 and self.counts[self.sizes[at]] <= taken[self.sizes[at]]:
            at -= 1
        return self.sizes[at] if at >= 0 else 0


def dominating_set(left: Lengths, size: int, capacity: int) -> Counter | None:
    """Pieces that are provably a best company for one piece of ``size``, with it.

    A set dominates if, for any other set the piece could be in, each part of
    that other set can be exchanged for a piece of this one that is as long.
    None if that isn't certain for any set of up to three pieces.
    """
    room, alone = capacity - size, Counter([size])
    shortest = left.smallest(3, alone)
    if not shortest or shortest[0] > room:
        return alone  # nothing else fits
    partner = left.largest(room, alone)
    pair = alone + Counter([partner])
    if partner == room or sum(shortest[:2]) > room or len(shortest) == 1:
        return pair  # it fills the sequence, or only one more piece ever fits
    if len(shortest) == 3 and sum(shortest) <= room:
        return None  # three more pieces may fit
    third = left.largest(room - partner, pair)
    # Two others fit at most.  They are no better than partner and third unless
    # both are longer than third.
    others = left.smallest(2, alone, above=third)
    if len(others) == 2 and sum(others) <= room:
        return None
    return pair + Counter([third]) if third else pair


def reduce_by_dominance(left: Lengths, capacity: int) -> Iterator[tuple[Counter, int]]:
    """Fix dominating sets until none is left: (lengths in a sequence, sequences).

    Removing pieces never gives a piece more choices, so a set that dominates
    once does so as often as its pieces last.
    """
    fixed = True
    while fixed:
        fixed = False
        for size in reversed(left.sizes.copy()):
            while left.counts.get(size) and (found := dominating_set(left, size, capacity)):
                times = min(left.counts[s] // n for s, n in found.items())
                left.take(found, times)
                yield found, times
                fixed = True


def best_fit(left: Lengths, capacity: int) -> Iterator[tuple[Counter, int]]:
    """Each piece, longest first, goes where it leaves the least room.

    Sequences with equal contents are kept as one group with a count.
    """
    groups: dict[int, list[tuple[Counter, int]]] = defaultdict(list)  # by room left
    rooms: list[int] = []

    def put(contents: Counter, times: int, room: int) -> None:
        if times:
            if not groups[room]:
                insort(rooms, room)
            groups[room].append((contents, times))

    for size in reversed(left.sizes):
        count = left.counts[size]
        while count:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                contents, times, room = Counter(), -(-count // (capacity // size)), capacity
            else:
                room = rooms[at]
                contents, times = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
            fit = room // size
            full = min(times, count // fit)
            put(contents + Counter({size: fit}), full, room - fit * size)
            count -= full * fit
            if count and full < times:  # the last of them go into one more sequence
                put(contents + Counter({size: count}), 1, room - count * size)
                full, count = full + 1, 0
            put(contents, times - full, room)
    for found in groups.values():
        yield from found


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces, as runs: length, first, last, copies, sequence_id, offset.

    Pieces of one length are numbered from 0.  Those from ``first`` to
    ``last`` fill ``copies`` places in each sequence from ``sequence_id`` on,
    at ``offset`` and after.
    """
    left = Lengths(counts)
    used: Counter = Counter()
    runs, sequence = [], 0
    for found in (reduce_by_dominance(left, capacity), best_fit(left, capacity)):
        for contents, times in found:
            offset = 0
            for size, copies in contents.items():
                first = used[size]
                used[size] += copies * times
                runs.append((size, first, used[size] - 1, copies, sequence, offset))
                offset += size * copies
            sequence += times
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 4096, length: str = "length") -> DataFrame:
    """All rows and columns of ``pieces``, with ``sequence_id`` and ``offset``.

    Lengths must lie between 1 and ``capacity``.  Offsets within a sequence
    start at 0 and leave no gaps.  Columns of these two names are replaced.
    Rows that are equal get places of their own.  An empty input gives an
    empty result.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(
        pieces.select(
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
            F.col(length).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("number"),
        ),
        "pieces",
        TEXT_ROWS,
    ).withColumn("part", F.shiftright("number", 33))
    by_part = rows.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["size"]: r["n"] for r in by_part.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    if any(size is None or not 1 <= size <= capacity for size in counts):
        raise ValueError(f"every length must be from 1 to {capacity}")
    runs = spark.createDataFrame(
        plan_sequences(counts, capacity) or [],
        "run_size long, first long, last long, copies long, sequence long, at long",
    )
    # Number the pieces of each length: within a part of the table, after all
    # earlier parts.  No window ever holds more than one part's pieces.
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("size", "part").orderBy("number")
    ranked = (
        rows.withColumn("rank", F.row_number().over(within) - 1)
        .join(bases, ["size", "part"])
        .select("row", "size", (F.col("rank") + F.col("base")).alias("rank"))
    )
    # The runs depend on the capacity alone, not on the corpus.
    place = (F.col("size") == F.col("run_size")) & F.col("rank").between(F.col("first"), F.col("last"))
    nth = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(runs), place).select(
        "row.*",
        (F.col("sequence") + F.floor(nth / F.col("copies"))).cast("long").alias("sequence_id"),
        (F.col("at") + nth % F.col("copies") * F.col("size")).cast("long").alias("offset"),
    )

"""Exact inner-product search by exhaustive term-at-a-time accumulation.

Vectors are integer weights.  Candidates are held as postings: for each
dimension, which of them have a weight there.  A query adds, one of its
non-zero dimensions after another, its own weight times the postings' into a dense array
of scores.  Each task selects the best of its candidates, and the selections
are merged.

Queries are sent to the candidates in blocks of bounded size, one pass over the
table a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.storage import stored

TOP_K = 5
QUERY_BLOCK = 1 << 14  # queries of one pass
CANDIDATES = 2048  # scored at a time, for
QUERIES = 256  # so many queries: the score array stays in the processor's cache

RESULT = "query long, query_id long, vec_id long, score long"


def quantised(vector: Column, scale: float = 256.0) -> Column:
    """Integer weights floor(scale * x); null for a null vector or one with a null,
    infinite or undefined component."""
    wide = vector.cast("array<double>")
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(wide, lambda x: F.floor(x * scale).cast("long")))


class Postings:
    """Weights of some vectors by dimension.

    Dimensions in which most vectors have a weight keep them all in one dense row;
    of the others only the vectors with a weight are listed.
    """

    def __init__(self, vectors: np.ndarray):
        self.lists = []
        for weights in np.ascontiguousarray(vectors.T):
            which = np.flatnonzero(weights)
            dense = 2 * len(which) > len(weights)
            self.lists.append((slice(None), weights) if dense else (which, weights[which]))

    def scores(self, queries: np.ndarray, n: int) -> np.ndarray:
        """Inner products of each query with the ``n`` vectors."""
        scores = np.zeros((len(queries), n), queries.dtype)
        part = np.empty_like(scores)
        for (which, weights), own in zip(self.lists, queries.T):
            asking = np.flatnonzero(own)
            if not len(weights) or not len(asking):
                continue
            if isinstance(which, slice) and 2 * len(asking) > len(own):
                np.multiply(own[:, None], weights[None, :], out=part)
                scores += part
            else:
                at = np.ix_(asking, np.arange(n)[which])
                scores[at] += own[asking, None] * weights[None, :]
        return scores


def _score_type(*sets: np.ndarray) -> type:
    """32 bits where no sum of products can leave them, else 64."""
    bound = float(max((s.shape[1] for s in sets), default=0))
    for weights in sets:
        bound *= float(np.abs(weights.astype(float)).max(initial=0))
    return np.int32 if bound < 2**31 else np.int64


def top_k(candidates: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best candidates of each query.

    Both inputs have ``vec_id`` and ``weights`` (array of integers).  Rows with
    null weights take no part, nor do candidates of another length than the
    query.  A query isn't compared with candidates of its own id.  Ties go to the
    smaller ``vec_id``, null ids last.  Rows that repeat an id are candidates, or queries, of
    their own.  A query with fewer candidates than ``k`` gets them all.
    """
    passes = []
    rows = queries.select("vec_id", "weights").filter("weights is not null").toLocalIterator()
    first = 0
    while block := list(islice(rows, QUERY_BLOCK)):
        by_length: dict[int, list] = {}
        for number, row in enumerate(block, first):
            own = LAST if row.vec_id is None else row.vec_id
            by_length.setdefault(len(row.weights), []).append((number, own, row.weights))
        sets = {
            length: tuple(np.array(column, np.int64) for column in zip(*part))
            for length, part in by_length.items()
        }
        found = candidates.select("vec_id", "weights").filter("weights is not null").mapInArrow(_search(sets, k), RESULT)
        passes.append(stored(found, "top-k"))
        first += len(block)
    if not passes:
        return candidates.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (
        reduce(DataFrame.union, passes)
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


LAST = np.iinfo(np.int64).max  # stands for a null id, which comes last


def _search(sets: dict, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.empty(0, np.int64),) * 3  # query number, score and id of the best so far
        for batch in batches:
            weights, ids = batch.column(1), batch.column(0).fill_null(LAST).to_numpy()
            lengths = weights.value_lengths().to_numpy()
            flat, ends = weights.flatten().to_numpy(), np.cumsum(lengths)
            for length, (numbers, own_ids, queries) in sets.items():
                rows = np.flatnonzero(lengths == length)
                for start in range(0, len(rows), CANDIDATES):
                    some = rows[start : start + CANDIDATES]
                    some = some[np.argsort(ids[some], kind="stable")]
                    vectors = flat[(ends[some] - length)[:, None] + np.arange(length)]
                    kind = _score_type(vectors, queries)
                    postings, asked = Postings(vectors.astype(kind)), queries.astype(kind)
                    for at in range(0, len(queries), QUERIES):
                        part = slice(at, at + QUERIES)
                        found = _select(postings.scores(asked[part], len(some)), own_ids[part], ids[some], k)
                        best = tuple(map(np.append, best, (numbers[part][found[0]], *found[1:])))
                best = _first_k(*best, k)
        names = {number: own for numbers, own_ids, _ in sets.values() for number, own in zip(numbers.tolist(), own_ids)}
        query, score, ids = best
        own = [None if (i := names[q]) == LAST else int(i) for q in query.tolist()]
        columns = [pa.array(query), pa.array(own, pa.int64()), pa.array(ids, mask=ids == LAST), pa.array(score)]
        yield pa.RecordBatch.from_arrays(columns, ["query", "query_id", "vec_id", "score"])

    return search


def _select(scores: np.ndarray, own_ids: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, score and id of the ``k`` best of each row of ``scores``; ``ids`` ascend."""
    others = np.ones(scores.shape, bool)
    firsts, lasts = np.searchsorted(ids, own_ids, "left"), np.searchsorted(ids, own_ids, "right")
    for query in np.flatnonzero((firsts < lasts) & (own_ids != LAST)):
        others[query, firsts[query] : lasts[query]] = False
    lowest = np.iinfo(scores.dtype).min
    scores = np.where(others, scores, lowest)
    n = scores.shape[1]
    if k < n:
        others &= scores >= np.partition(scores, n - k, axis=1)[:, n - k, None]
    query, at = np.nonzero(others)
    return _first_k(query, scores[query, at].astype(np.int64), ids[at], k)


def _first_k(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], score[order][kept], ids[order][kept]

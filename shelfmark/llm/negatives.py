"""Hard negatives for contrastive training: near an anchor, but not as near as its positives.

A positive's window ends at a part of its own score, so the windows of an anchor
overlap.  Their upper limits cut the scores into slots that don't: every task keeps
the best negatives of each slot, and so does the merge of all tasks.  Read downwards,
an anchor's slots are one falling row of scores.  The window of a positive is the
part of that row from its own limit on, so one search answers all of them.

Anchors are a table in the shared folder.  Every task reads it block by block for
each bounded set of candidates it holds, so neither has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.storage import open_folder
from shelfmark.session import new_work_dir

POSITIVES = 5
NEGATIVES = 10
LOWEST, HIGHEST = 30, 90  # per cent of the positive's score

CHUNK_BYTES = 1 << 25  # of candidates' weights that a task holds at a time
ANCHORS = 64  # compared with them at a time

FOUND = "anchor long, slot int, vec_id long, score long"


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of two integer matrices."""
    largest = [float(np.abs(m.astype(float)).max(initial=0)) for m in (a, b)]
    if a.shape[1] * largest[0] * largest[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def best_in_slots(score: np.ndarray, limits: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores in every slot, and of those equal to the last.

    Slot i holds the scores up to ``limits[i]`` and beyond the limit before; limits rise.
    """
    slot, found = np.searchsorted(limits, score), []
    for i in range(len(limits)):
        at = np.flatnonzero(slot == i)
        if len(at) > k:
            at = at[score[at] >= np.partition(score[at], len(at) - k)[len(at) - k]]
        found.append(at)
    return np.concatenate(found)


def _vectors(column: pa.Array, width: int, rows: np.ndarray) -> np.ndarray:
    return np.array(column.take(pa.array(rows)).flatten(), np.int64).reshape(len(rows), width)


def _blocks(folder: str) -> Iterator[pa.RecordBatch]:
    files, path = open_folder(folder)
    for info in files.get_file_info(fs.FileSelector(path)):
        if info.base_name.endswith(".parquet"):
            with files.open_input_file(info.path) as file:
                yield from pq.ParquetFile(file).iter_batches(ANCHORS)


def _search(folder: str, k: int, same_label: bool):
    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, label = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        column = rows["weights"].combine_chunks()
        widths = column.value_lengths().to_numpy()
        sets = {w: (at := np.flatnonzero(widths == w), _vectors(column, w, at)) for w in np.unique(widths).tolist()}
        for anchors in _blocks(folder):
            found = []
            own_widths = anchors["weights"].value_lengths().to_numpy()
            for width in set(own_widths.tolist()) & set(sets):
                at, vectors = sets[width]
                own = np.flatnonzero(own_widths == width)
                scores = inner_products(_vectors(anchors["weights"], width, own), vectors)
                for i, score in zip(own.tolist(), scores):
                    anchor = {name: anchors[name][i].as_py() for name in ("anchor", "vec_id", "label", "limits", "lowest")}
                    limits = np.array(anchor["limits"], np.int64)
                    fits = (label[at] == anchor["label"]) == same_label
                    fits &= (ids[at] != anchor["vec_id"]) & (score >= anchor["lowest"]) & (score <= limits[-1])
                    some = np.flatnonzero(fits)
                    some = some[best_in_slots(score[some], limits, k)]
                    slot = np.searchsorted(limits, score[some]).astype(np.int32)
                    found.append((np.full(len(some), anchor["anchor"]), slot, ids[at[some]], score[some]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor", "slot", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= CHUNK_BYTES:
                yield from compare(pa.Table.from_batches(held))
                held, size = [], 0
        if held:
            yield from compare(pa.Table.from_batches(held))

    return search


def slot_bests(vectors: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor, slot, vec_id, score``: each anchor's ``k`` best vectors of every slot.

    ``anchors`` has ``limits`` (the slots' upper ends, rising) and ``lowest`` (the
    least score wanted) besides ``anchor, vec_id, label, weights``.  They are compared with vectors of
    the same label, or else with those of any other.
    """
    folder = new_work_dir(vectors.sparkSession, "anchors")
    anchors.select("anchor", "vec_id", "label", "weights", "limits", "lowest").write.parquet(folder)
    best = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id"))
    found = vectors.select("vec_id", "label", "weights").mapInArrow(_search(folder, k, same_label), FOUND)
    return found.withColumn("place", best).filter(F.col("place") <= k).drop("place")


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both inputs have ``vec_id`` (long), ``label`` (int) and ``weights`` (array of long).
    An anchor's positives are its ``positives`` nearest rows of the same label, by inner
    product.  For each, the ``negatives`` nearest rows of other labels are taken that
    score ``lowest`` to ``highest`` per cent of what the positive does.  Ties go to the smaller ``vec_id``.

    Rows with a null in any of the three columns take no part, nor are vectors of
    different lengths compared.  Rows of the anchor's own id are no candidates.
    Rows that repeat an id are rows of their own.  Anchors without a positive, or
    without a negative in any window, give no rows.
    """
    spark = vectors.sparkSession
    vectors, anchors = (t.select("vec_id", "label", "weights").dropna() for t in (vectors, anchors))
    everything = [F.array(F.lit((1 << 63) - 1)).alias("limits"), F.lit(-(1 << 63)).alias("lowest")]
    folder = new_work_dir(spark, "numbered-anchors")
    anchors.withColumn("anchor", F.monotonically_increasing_id()).write.parquet(folder)
    anchors = spark.read.parquet(folder)

    # Below zero every window is empty, so whole-number division rounds as it should.
    high = F.call_function("div", F.col("score") * highest, F.lit(100))
    low = F.call_function("div", F.col("score") * lowest + 99, F.lit(100))
    windows = slot_bests(vectors, anchors.select("*", *everything), positives, True).filter("score >= 0").select(
        "anchor", F.struct("vec_id", "score", low.alias("low"), high.alias("high")).alias("positive")
    )
    windows = windows.filter("positive.low <= positive.high").groupBy("anchor").agg(F.collect_list("positive").alias("positives"))
    folder = new_work_dir(spark, "windows")
    windows.write.parquet(folder)  # an anchor has few
    windows = spark.read.parquet(folder)

    limits = F.array_sort(F.array_distinct("positives.high")).alias("limits")
    asked = anchors.join(windows, "anchor").select(*anchors.columns, limits, F.array_min("positives.low").alias("lowest"))
    # Highest score first, then the smaller id.
    falling = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("falling")
    found = slot_bests(vectors, asked, negatives, False).groupBy("anchor").agg(falling)

    inside = F.filter("falling", lambda n: (-n["minus"]).between(F.col("positive.low"), F.col("positive.high")))
    return (
        found.join(windows, "anchor")
        .join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
        .select("anchor_id", "falling", F.explode("positives").alias("positive"))
        .select("anchor_id", "positive", F.posexplode(F.slice(inside, 1, negatives)).alias("place", "negative"))
        .select(
            "anchor_id",
            F.col("positive.vec_id").alias("positive_id"),
            (F.col("place") + 1).alias("rank"),
            F.col("negative.vec_id").alias("negative_id"),
            F.col("positive.score").alias("positive_score"),
            (-F.col("negative.minus")).alias("negative_score"),
        )
    )


HARD_NEGATIVES_SQL = """
WITH v AS (
  SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
         list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS weights
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (
  SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same,
         CAST(list_inner_product(a.weights, b.weights) AS BIGINT) AS score
  FROM v a JOIN v b ON a.vec_id % 100 = 0 AND a.vec_id <> b.vec_id),
p AS (
  SELECT * FROM s WHERE same
  QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT p.anchor_id, p.vec_id AS positive_id,
       CAST(row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY s.score DESC, s.vec_id) AS INTEGER) AS rank,
       s.vec_id AS negative_id, p.score AS positive_score, s.score AS negative_score
FROM p JOIN s ON s.anchor_id = p.anchor_id AND NOT s.same
  AND 30 * p.score <= 100 * s.score AND 100 * s.score <= 90 * p.score
QUALIFY rank <= 10
"""

"""Running aggregates that no single key can slow down.

A plain window function handles all rows of a key in one task.  Here a key's rows
are cut into chunks that follow each other.  Every chunk runs on its own, and what
the chunks before it add comes from one row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_before(
    df: DataFrame,
    name: str,
    aggregate: Callable[[Column], Column],
    value: Column,
    key: str,
    chunk: Column,
    order: list[str],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """``df`` with column ``name``: ``aggregate`` of ``value`` over all earlier rows of the key.

    Rows come by ``chunk``, then by ``order``, which together leave no ties.  ``chunk``
    must not fall along the order.  ``combine`` joins the chunks before with the rows
    before in the own one; either may be null.  ``aggregate`` must not depend on
    the rows' order, as a sum or a maximum.
    """
    rows = df.withColumns({"_chunk": chunk, "_value": value})
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        rows.groupBy(key, "_chunk").agg(aggregate(F.col("_value")).alias("_total"))
        .select(key, "_chunk", aggregate(F.col("_total")).over(before).alias("_earlier"))
    )
    inside = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inside", aggregate(F.col("_value")).over(inside))
        .join(earlier, [key, "_chunk"])
        .withColumn(name, combine(F.col("_earlier"), F.col("_inside")))
        .drop("_chunk", "_value", "_earlier", "_inside")
    )

"""Adding delivered items to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import utf16_length
from shelfmark.operators.identity import dense_number
from shelfmark.schema import CATALOGUE, WIDTHS
from shelfmark.session import checkpoint_root


def add_catalogue_items(delivery: DataFrame, last_key: int) -> DataFrame:
    """``delivery`` with the ``item_id`` each item got, or the column it was rejected for.

    ``delivery`` has ``delivery_id`` and the catalogue's columns but for its key.  An item
    is rejected if a text is longer than its column; the first such column is named.
    Accepted items get keys after ``last_key`` without gaps, by ``added_date`` and ``delivery_id``.
    """
    checkpoint_root(delivery.sparkSession)
    columns = [c for c in CATALOGUE.names if c != "item_id"]
    rejected = F.coalesce(*[F.when(utf16_length(c) > width, F.lit(c)) for c, width in WIDTHS["catalogue"].items()])
    checked = delivery.select("delivery_id", *columns, rejected.alias("rejected_column")).checkpoint()
    accepted = dense_number(checked.filter("rejected_column is null"), ["added_date", "delivery_id"], last_key, "item_id")
    turned_away = checked.filter("rejected_column is not null").withColumn("item_id", F.lit(None).cast("long"))
    return accepted.unionByName(turned_away).select("delivery_id", "item_id", *columns, "rejected_column")

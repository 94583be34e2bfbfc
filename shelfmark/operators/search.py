"""Catalogue search and member lookup.

Both are a filter over one table; neither shuffles before the final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import collation_key, like_matches

DEFAULT_PATTERN = "the "


def catalogue_search(catalogue: DataFrame, pattern: str | None = DEFAULT_PATTERN) -> DataFrame:
    """Items of any status whose title contains ``pattern``, newest first.

    The pattern is cut to 20 characters and matched with LIKE wildcards
    (``%``, ``_``, ``[a-c]``, ``[^a]``), ignoring case and keeping accents.
    Ties in publication year are broken by ascending ``item_id``.
    """
    return catalogue.filter(like_matches("item_title", pattern)).orderBy(
        F.col("year_of_publication").desc_nulls_last(), F.col("item_id").asc()
    )


def find_members_by_last_name(members: DataFrame, name: str | None) -> DataFrame:
    """Members whose last name equals ``name`` under the library's collation."""
    if name is None:
        return members.filter(F.lit(False))
    key = name.rstrip(" ")
    return members.filter(collation_key("last_name") == F.lower(F.lit(key)))


# Reference SQL (DuckDB) for the default pattern 'the ' (plain text, no wildcards).
CATALOGUE_SEARCH_SQL = """
SELECT * FROM catalogue
WHERE item_title ILIKE '%the %'
ORDER BY year_of_publication DESC, item_id
"""

"""Titles that misspelt searches meant, by exact edit distance.

A title cut into one part more than a search has mistakes keeps one part
whole.  So titles are filed under their parts, and a search looks up its own pieces,
near the places where the parts would be.  What meets there is compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MISTAKES = 2


def plain_title(title: str) -> Column:
    """Lower case, with one blank for every run of blanks, tabs and line breaks, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(F.col(title)), r"[ \t\r\n]+", " "))


def _part(text: Column, length: Column, number: Column, parts: int, shift: Column) -> Column:
    """Where part ``number`` of a title of ``length`` lies, read from ``text`` ``shift`` further on."""
    start, end = (F.floor(n * length / parts).cast("int") for n in (number, number + 1))
    piece = F.substring(text, start + shift + 1, end - start)
    whole = (start + shift >= 0) & (end + shift <= F.length(text))
    return F.when(whole, F.struct(length.cast("int").alias("length"), number.cast("int").alias("number"), piece.alias("piece")))


def closest_titles(searches: DataFrame, catalogue: DataFrame, mistakes: int = MISTAKES) -> DataFrame:
    """``search, title, distance, items``: for each search the catalogue titles nearest to it, all ties.

    ``distance`` counts characters to insert, remove or replace; titles beyond ``mistakes`` of
    them are not found.  ``items`` is the number of catalogue rows with the title.  Equal
    searches count once; empty titles are left out.
    """
    titles = catalogue.select(plain_title("item_title").alias("title")).filter("title != ''").groupBy("title").agg(F.count("*").alias("items"))
    numbers = F.sequence(F.lit(0), F.lit(mistakes))
    length = F.length("title")
    filed = titles.select("*", F.explode(F.transform(numbers, lambda n: _part(F.col("title"), length, n, mistakes + 1, F.lit(0)))).alias("part"))

    def looked_up(search: Column) -> Column:
        """Pieces of ``search`` that may be a part of a title with few enough mistakes.

        Mistakes before the part shift it, and those after make up for the rest of the
        difference in length; both together are ``mistakes`` at most.
        """
        def for_length(more: Column) -> Column:
            shifts = F.sequence(F.ceil((-more - mistakes) / 2).cast("int"), F.floor((mistakes - more) / 2).cast("int"))
            at = lambda n: F.transform(shifts, lambda s: _part(search, F.length(search) + more, n, mistakes + 1, s))
            return F.when(F.length(search) + more > 0, F.flatten(F.transform(numbers, at)))

        lengths = F.sequence(F.lit(-mistakes), F.lit(mistakes))
        return F.array_distinct(F.array_compact(F.flatten(F.array_compact(F.transform(lengths, for_length)))))

    asked = searches.select("search").dropna().distinct().select("search", F.explode(looked_up(F.col("search"))).alias("part"))
    distance = F.levenshtein("search", "title", mistakes)
    nearest = F.min("distance").over(Window.partitionBy("search"))
    return (
        asked.join(filed, "part")
        .select("search", "title", "items", distance.alias("distance"))
        .filter("distance >= 0")
        .distinct()
        .withColumn("nearest", nearest)
        .filter("distance = nearest")
        .select("search", "title", "distance", "items")
    )


# Reference SQL (DuckDB) over a table of searches.
CLOSEST_TITLES_SQL = r"""
t AS (SELECT trim(regexp_replace(lower(item_title), '[ \t\r\n]+', ' ', 'g')) AS title, count(*) AS items FROM catalogue GROUP BY 1 HAVING title <> '')
SELECT search, title, CAST(levenshtein(search, title) AS INTEGER) AS distance, items
FROM searches JOIN t ON abs(length(search) - length(title)) <= 2 AND levenshtein(search, title) <= 2
QUALIFY distance = min(distance) OVER (PARTITION BY search)
"""

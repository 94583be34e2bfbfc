"""Text rules: the library's collation, LIKE matching, widths and shapes.

The library compares names and e-mails case-insensitively, ignoring trailing
blanks but keeping accents and leading blanks; ``collation_key`` is that rule
as one expression so every job (and every check) uses the same comparison.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The schema's loose e-mail shape: text, '@', text, '.', text.
EMAIL_SHAPE = "%_@_%._%"

# Width the catalogue search cuts its pattern to before matching.
SEARCH_PATTERN_WIDTH = 20


def collation_key(col: Column | str) -> Column:
    """Comparison key: trailing blanks removed, case folded; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units, the unit of the declared widths."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(F.encode(c, "UTF-16LE")) / 2).cast("int")


def cut(col: Column | str, width: int) -> Column:
    """Cut text to ``width`` UTF-16 code units, as a narrower parameter does."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, width)

    def add(kept: Column, character: Column) -> Column:
        units = kept["units"] + utf16_length(character)
        fits = units <= width
        # Nothing follows a character that didn't fit.
        return F.struct(
            F.when(fits, F.concat(kept["text"], character)).otherwise(kept["text"]).alias("text"),
            F.when(fits, units).otherwise(width + 1).alias("units"),
        )

    # Characters outside the basic plane take two units; few texts have any.
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("units"))
    fitted = F.aggregate(F.split(head, ""), start, add)["text"]
    return F.when(utf16_length(head) > width, fitted).otherwise(head)


def email_shape_ok(col: Column | str) -> Column:
    """True when the e-mail matches the loose shape; null passes."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.like(EMAIL_SHAPE)


_REGEX_SPECIAL = set("\\.[]{}()*+?^$|-&#/")


def _escape_literal(ch: str) -> str:
    return "\\" + ch if ch in _REGEX_SPECIAL else ch


def like_to_regex(pattern: str) -> str:
    """Translate a LIKE pattern with bracket classes into a Java regex.

    ``%`` is any run of characters, ``_`` one character, ``[abc]``/``[a-c]``
    one listed character and ``[^a]`` one unlisted character.  Backslash and
    every other character are literal; an unclosed ``[`` is literal too.  The
    result is unanchored (it matches anywhere), dot matches line breaks and
    letters match in any case.
    """
    out: list[str] = ["(?s)(?iu)"]
    i = 0
    n = len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "%":
            out.append(".*?")
        elif ch == "_":
            out.append(".")
        elif ch == "[":
            close = pattern.find("]", i + 1)
            body = pattern[i + 1 : close] if close != -1 else ""
            negate = body.startswith("^")
            members = body[1:] if negate else body
            if close == -1 or not members:
                out.append(_escape_literal(ch))
            else:
                out.append(_bracket_class(members, negate))
                i = close
        else:
            out.append(_escape_literal(ch))
        i += 1
    return "".join(out)


def _bracket_class(members: str, negate: bool) -> str:
    # Letters match in any case, so ranges are compared in lower case; one that
    # runs backwards holds nothing.
    parts = [part for part in re.findall(r"(?s).-.|.", members.lower()) if len(part) == 1 or part[0] <= part[2]]
    if not parts:
        return "." if negate else "(?!)"
    escaped = "".join("-".join(_escape_literal(end) for end in part[::2]) for part in parts)
    return "[" + ("^" if negate else "") + escaped + "]"


def like_matches(col: Column | str, pattern: str | None, width: int | None = SEARCH_PATTERN_WIDTH) -> Column:
    """True where ``col`` contains a match of the LIKE ``pattern`` anywhere.

    The pattern is first cut to ``width`` characters.  A null pattern or a
    null value matches nothing; an empty pattern matches every non-null value.
    """
    c = F.col(col) if isinstance(col, str) else col
    if pattern is None:
        return F.lit(False)
    if width is not None:
        pattern = pattern[:width]
    return F.coalesce(c.rlike(like_to_regex(pattern)), F.lit(False))

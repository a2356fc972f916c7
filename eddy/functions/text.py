"""Word splitting for line sources and term analysis for search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search analysis: every Han character is a term of its own; every maximal run
# of other letters or digits is a term.  Everything else separates terms.
TERM_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def split_words(line: Column) -> Column:
    """Words of a line, split on every single space, case kept.

    Trailing spaces (U+0020 only) are removed first.  Two spaces in a row give
    an empty word, an empty line gives one empty word, and a line made only of
    spaces gives no words at all.  Tabs and other characters stay in words.
    """
    trimmed = F.rtrim(line)
    return (F.when(line.isNull(), F.lit(None))
            .when((F.length(line) > 0) & (F.length(trimmed) == 0),
                  F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def analyze(text: Column) -> Column:
    """Search terms of a text: lower-cased, Han characters one by one."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def wildcard_regex(pattern: str) -> str:
    """Anchored Java regex for a wildcard pattern: ``*`` any run, ``?`` one char."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
    return "^" + "".join(out) + "$"

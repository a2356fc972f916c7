"""Places where any of many phrases stands in lines of text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MOST_PHRASES = 500_000  # in one automaton; some 100 MB in a worker


def normal_words(text: Column) -> Column:
    """Words between runs of spaces and tabs in lower case, joined by single spaces."""
    return F.lower(F.trim(F.regexp_replace(text, r"[ \t]+", " ")))


def phrase_places(lines: DataFrame, line: str, phrases: DataFrame, phrase: str,
                  most_phrases: int = MOST_PHRASES) -> DataFrame:
    """One row per line and phrase in it: the line's other columns, ``phrase`` and ``places``.

    Phrases match whole words, whatever their case; overlapping places all count.  Phrases with the
    same words are one, and phrases without words or null are none.  A task reads each line once and
    follows all phrases at the same time.  More than ``most_phrases`` are followed in several passes.
    """
    import ahocorasick

    wanted = phrases.select(normal_words(F.col(phrase)).alias("p")).where("p <> ''").distinct().checkpoint()
    passes = max(1, -(-wanted.count() // most_phrases))
    kept = [f for f in lines.schema.fields if f.name != line]
    schema = StructType([*kept, StructField("phrase", StringType()), StructField("places", LongType())])
    texts = lines.where(F.col(line).isNotNull()).withColumn(line, normal_words(F.col(line)))

    def find(shared):
        def places(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            words = ahocorasick.Automaton()
            for p in shared.value:
                words.add_word(f" {p} ", p)
            if not len(words):
                return
            words.make_automaton()
            for rows in parts:
                found = [(i, p, n) for i, text in enumerate(rows[line])
                         for p, n in Counter(p for _, p in words.iter(f" {text} ")).items()]
                at, names, counts = zip(*found) if found else ((), (), ())
                out = rows.drop(columns=line).iloc[list(at)].reset_index(drop=True)
                yield out.assign(phrase=pd.Series(names, dtype=object), places=pd.Series(counts, dtype="int64"))
        return places

    found = None
    for number in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("p"), F.lit(passes)) == number).toArrow()["p"].to_pylist()
        rows = texts.mapInPandas(find(lines.sparkSession.sparkContext.broadcast(part)), schema)
        found = rows if found is None else found.unionByName(rows)
    return found

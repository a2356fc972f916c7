"""Full-text search over a document table.

Text fields are analysed into term arrays with :func:`eddy.functions.text.analyze`
(lower-cased, one term per Han character, runs of other letters or digits).
A query is a predicate column plus a score column, so clauses compose with
``&`` / ``|`` and scores add.  Relevance is BM25 (k1 = 1.2, b = 0.75) with
collection statistics (document count, mean length, documents per term) from
one aggregate over the field; the query's terms are few, so each term's
frequency is read straight from the document's term array with no explode or
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import analyze, wildcard_regex

K1 = 1.2
B = 0.75
SCORE_PLACES = 6
ANALYSED_FIELDS = ("name", "tag")


@dataclass
class Clause:
    """A query clause: which rows match and what each matching row scores."""

    match: Column
    score: Column

    def boost(self, w: float) -> "Clause":
        return Clause(self.match, self.score * F.lit(float(w)))


def terms_col(field: str) -> Column:
    return analyze(F.col(field))


def query_terms(spark: SparkSession, text: str) -> list[str]:
    """Distinct analysed terms of a query text, in order of first appearance."""
    row = spark.range(1).select(F.array_distinct(analyze(F.lit(text))).alias("t")).first()
    return list(row["t"]) if row is not None else []


@dataclass
class FieldStats:
    n_docs: int
    avg_len: float
    doc_freq: dict[str, int]


def field_stats(docs: DataFrame, field: str, terms: Sequence[str]) -> FieldStats:
    """Documents with the field, their mean term count, and documents per term."""
    t = terms_col(field)
    aggs = [F.count(F.col(field)).alias("n"), F.avg(F.when(F.col(field).isNotNull(), F.size(t))).alias("avgdl")]
    aggs += [F.count_if(F.array_contains(t, F.lit(term))).alias(f"df{i}") for i, term in enumerate(terms)]
    row = docs.agg(*aggs).first()
    return FieldStats(int(row["n"] or 0), float(row["avgdl"] or 0.0),
                      {term: int(row[f"df{i}"] or 0) for i, term in enumerate(terms)})


def bm25(docs: DataFrame, field: str, terms: Sequence[str], stats: FieldStats | None = None) -> Clause:
    """Match on any of ``terms`` in ``field``, scored by BM25 over the matched terms."""
    if field not in docs.columns or not terms:
        return Clause(F.lit(False), F.lit(0.0))
    stats = stats or field_stats(docs, field, terms)
    t = terms_col(field)
    dl = F.size(t).cast("double")
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / F.lit(stats.avg_len or 1.0))
    score = F.lit(0.0)
    for term in terms:
        n = stats.doc_freq[term]
        idf = math.log(1 + (stats.n_docs - n + 0.5) / (n + 0.5))
        tf = F.size(F.filter(t, _equals(term))).cast("double")
        score = score + F.when(tf > 0, F.lit(idf) * tf * F.lit(K1 + 1) / (tf + norm)).otherwise(0.0)
    match = F.coalesce(F.arrays_overlap(t, F.array(*[F.lit(x) for x in terms])), F.lit(False))
    return Clause(match, F.when(match, score).otherwise(F.lit(0.0)))


def _equals(value: str):
    return lambda x: x == F.lit(value)


def match(spark: SparkSession, docs: DataFrame, field: str, text: str) -> Clause:
    return bm25(docs, field, query_terms(spark, text))


def match_all_terms(spark: SparkSession, field: str, text: str) -> Clause:
    """All query terms present, in any order (no terms: nothing matches)."""
    terms = query_terms(spark, text)
    if not terms:
        return Clause(F.lit(False), F.lit(0.0))
    t = terms_col(field)
    m = F.coalesce(F.size(F.array_except(F.array(*[F.lit(x) for x in terms]), t)) == 0, F.lit(False))
    return Clause(m & F.col(field).isNotNull(), F.lit(1.0))


def phrase(spark: SparkSession, field: str, text: str) -> Clause:
    """Query terms adjacent and in order."""
    terms = analyze_list(spark, text)
    if not terms:
        return Clause(F.lit(False), F.lit(0.0))
    sep = "\u0001"
    joined = F.concat(F.lit(sep), F.array_join(terms_col(field), sep), F.lit(sep))
    m = F.coalesce(F.contains(joined, F.lit(sep + sep.join(terms) + sep)), F.lit(False))
    return Clause(m, F.lit(1.0))


def analyze_list(spark: SparkSession, text: str) -> list[str]:
    """All analysed terms of a text, repeats kept, in order."""
    row = spark.range(1).select(analyze(F.lit(text)).alias("t")).first()
    return list(row["t"]) if row is not None else []


def term(field: str, value: str) -> Clause:
    """The unanalysed value equals one indexed term of the field."""
    m = F.coalesce(F.array_contains(terms_col(field), F.lit(value)), F.lit(False))
    return Clause(m, F.lit(1.0))


def keyword(field: str, value: str) -> Clause:
    """Whole stored value equals ``value`` exactly."""
    return Clause(F.coalesce(F.col(field) == F.lit(value), F.lit(False)), F.lit(1.0))


def numeric_equals(docs: DataFrame, field: str, value) -> Clause:
    """Equality on a numeric field; the value may be given as text or as a number."""
    typed = F.lit(str(value)).cast(docs.schema[field].dataType)
    return Clause(F.coalesce(F.col(field) == typed, F.lit(False)), F.lit(1.0))


def range_query(field: str, gte=None, lte=None, gt=None, lt=None) -> Clause:
    """Range filter; a missing bound is open."""
    c = F.col(field).isNotNull()
    if gte is not None:
        c = c & (F.col(field) >= gte)
    if lte is not None:
        c = c & (F.col(field) <= lte)
    if gt is not None:
        c = c & (F.col(field) > gt)
    if lt is not None:
        c = c & (F.col(field) < lt)
    return Clause(F.coalesce(c, F.lit(False)), F.lit(1.0))


def wildcard(field: str, pattern: str) -> Clause:
    """Some analysed term fits ``pattern`` (``*`` any run, ``?`` one character)."""
    rx = wildcard_regex(pattern)
    m = F.coalesce(F.exists(terms_col(field), lambda x: x.rlike(rx)), F.lit(False))
    return Clause(m, F.lit(1.0))


def must(*clauses: Clause) -> Clause:
    m = F.lit(True)
    s = F.lit(0.0)
    for c in clauses:
        m = m & c.match
        s = s + c.score
    return Clause(m, s)


def should(*clauses: Clause) -> Clause:
    m = F.lit(False)
    s = F.lit(0.0)
    for c in clauses:
        m = m | c.match
        s = s + F.when(c.match, c.score).otherwise(0.0)
    return Clause(m, s)


def multi_match(spark: SparkSession, docs: DataFrame, fields: Sequence[str], text: str) -> Clause:
    """Match in any listed field (unknown fields add nothing); the best field's score counts."""
    terms = query_terms(spark, text)
    per = [bm25(docs, f, terms) for f in fields if f in docs.columns]
    if not per:
        return Clause(F.lit(False), F.lit(0.0))
    m = F.lit(False)
    for c in per:
        m = m | c.match
    s = F.greatest(*[c.score for c in per]) if len(per) > 1 else per[0].score
    return Clause(m, s)


def hits(docs: DataFrame, clause: Clause, *cols: str) -> DataFrame:
    """Matching documents with ``_score`` rounded to six places."""
    return docs.where(clause.match).select(*cols, F.round(clause.score, SCORE_PLACES).alias("_score"))


def check_sortable(field: str) -> None:
    """Analysed text cannot be sorted; sort on its ``.keyword`` form instead."""
    if field in ANALYSED_FIELDS:
        raise ValueError(f"cannot sort on analysed text field '{field}'; use '{field}.keyword'")


def highlight(spark: SparkSession, text_col: Column, text: str,
              pre: str = "<font color='red'>", post: str = "</font>") -> Column:
    """Wrap every span that forms a query term, keeping its original case.

    One regular-expression pass replaces all terms, so inserted tags are never
    matched again.  A Latin term only matches a whole run of letters/digits.
    """
    terms = query_terms(spark, text)
    if not terms:
        return text_col
    run = r"[\p{L}\p{N}&&[^\p{IsHan}]]"
    alts = []
    for t in sorted(terms, key=len, reverse=True):
        q = "\\Q" + t + "\\E"
        if len(t) == 1 and _is_han(t):
            alts.append(q)
        else:
            alts.append(f"(?<!{run}){q}(?!{run})")
    pattern = "(?iu)(" + "|".join(alts) + ")"
    repl = pre.replace("\\", "\\\\").replace("$", "\\$") + "$1" + post.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(text_col, F.lit(pattern), F.lit(repl))


def _is_han(ch: str) -> bool:
    try:
        import regex
        return regex.fullmatch(r"\p{Han}", ch) is not None
    except ImportError:
        import unicodedata
        return "CJK" in unicodedata.name(ch, "")

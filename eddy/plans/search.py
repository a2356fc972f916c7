"""Search jobs over the profile collection: analysis, match queries with BM25,
term/keyword/wildcard/range/boolean queries, sorting, paging, highlights and
shard-targeted searches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import search as S
from eddy.operators.collection import Collection
from eddy.operators.documents import shard_of, with_shard
from eddy.operators.relational import first_n, global_rank
from eddy.plans.profiles import DOC_COLUMNS, FIELDS, SHARDS
from eddy.tables import table

# Query texts and values of the search jobs.
MATCH_TEXT = "dorqu 云海"
NAME_TERM = "dorqu"
PHRASE_TEXT = "云海"
KEYWORD_VALUE = "云海"
TERM_VALUES = ("dorqu", "Dorqu Ren")
WILDCARD_PATTERN = "t*"
MULTI_MATCH_TEXT = "small"
NUMERIC_AGE = 17
SHOULD_AGE = 19
ROUTING_VALUE = "class1"
SHARD_SUBSET = (0, 1)


def _profiles(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "profiles").select(*DOC_COLUMNS)


def search_analyze(spark: SparkSession, base: str) -> DataFrame:
    """Every term occurrence of every profile name with its 0-based position."""
    p = _profiles(spark, base).where(F.col("name").isNotNull())
    return p.select("_id", F.posexplode(S.terms_col("name")).alias("pos", "term")).select(
        "_id", F.col("pos").cast("int").alias("pos"), "term")


def search_match_all(spark: SparkSession, base: str) -> DataFrame:
    """Every document with a constant score of 1.0."""
    return _profiles(spark, base).select("_id", F.lit(1.0).alias("_score"))


SEARCH_MATCH_ALL_SQL = "SELECT _id, 1.0::DOUBLE AS _score FROM profiles"


def search_match(spark: SparkSession, base: str) -> DataFrame:
    """Profiles whose name has any query term, with BM25 scores."""
    p = _profiles(spark, base)
    return S.hits(p, S.match(spark, p, "name", MATCH_TEXT), "_id")


def search_match_and(spark: SparkSession, base: str) -> DataFrame:
    """Profiles whose name holds all query terms, in any order."""
    p = _profiles(spark, base)
    return p.where(S.match_all_terms(spark, "name", PHRASE_TEXT).match).select("_id", "name")


def search_match_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Age equal to 17, with the value given as text and as a number (same hits)."""
    p = _profiles(spark, base)
    as_text = p.where(S.numeric_equals(p, "age", str(NUMERIC_AGE)).match).select("_id", "age")
    as_number = p.where(S.numeric_equals(p, "age", NUMERIC_AGE).match).select("_id", "age")
    return as_text.unionByName(as_number).distinct()


SEARCH_MATCH_NUMERIC_SQL = "SELECT _id, age FROM profiles WHERE age = 17"


def search_term(spark: SparkSession, base: str) -> DataFrame:
    """Unanalysed term queries: the value must equal one name term exactly."""
    p = _profiles(spark, base)
    parts = [p.where(S.term("name", v).match).select(F.lit(v).alias("value"), "_id") for v in TERM_VALUES]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def search_keyword(spark: SparkSession, base: str) -> DataFrame:
    """Whole-value equality on the unanalysed name."""
    p = _profiles(spark, base)
    return p.where(S.keyword("name", KEYWORD_VALUE).match).select("_id", "name")


SEARCH_KEYWORD_SQL = "SELECT _id, name FROM profiles WHERE name = '云海'"


def search_wildcard(spark: SparkSession, base: str) -> DataFrame:
    """Profiles having a name term that fits ``t*``."""
    p = _profiles(spark, base)
    return S.hits(p, S.wildcard("name", WILDCARD_PATTERN), "_id")


def search_range(spark: SparkSession, base: str) -> DataFrame:
    """Two inclusive age ranges: [0, 20] and [0, open)."""
    p = _profiles(spark, base)
    q1 = p.where(S.range_query("age", gte=0, lte=20).match).select(F.lit("q1").alias("query"), "_id", "age")
    q2 = p.where(S.range_query("age", gte=0).match).select(F.lit("q2").alias("query"), "_id", "age")
    return q1.unionByName(q2)


SEARCH_RANGE_SQL = """
SELECT 'q1' AS query, _id, age FROM profiles WHERE age BETWEEN 0 AND 20
UNION ALL SELECT 'q2', _id, age FROM profiles WHERE age >= 0
"""


def search_bool_must(spark: SparkSession, base: str) -> DataFrame:
    """Name matches ``dorqu`` and age in [15, 30]; scores add."""
    p = _profiles(spark, base)
    q = S.must(S.match(spark, p, "name", NAME_TERM), S.range_query("age", gte=15, lte=30))
    return S.hits(p, q, "_id")


def search_bool_should(spark: SparkSession, base: str) -> DataFrame:
    """Name matches ``dorqu`` or age is 19; scores of matching clauses add."""
    p = _profiles(spark, base)
    q = S.should(S.match(spark, p, "name", NAME_TERM), S.numeric_equals(p, "age", SHOULD_AGE))
    return S.hits(p, q, "_id")


def search_boosted_rank(spark: SparkSession, base: str) -> DataFrame:
    """Ranked hits where the age clause (boost 5) outweighs the name clause (boost 1)."""
    p = _profiles(spark, base)
    q = S.should(S.match(spark, p, "name", NAME_TERM).boost(1), S.numeric_equals(p, "age", SHOULD_AGE).boost(5))
    h = S.hits(p, q, "_id")
    ranked = global_rank(h, [F.col("_score").desc(), F.col("_id")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "_id", "_score")


def search_multi_match(spark: SparkSession, base: str) -> DataFrame:
    """``small`` over name and tag; the better field's BM25 score counts."""
    p = _profiles(spark, base)
    return S.hits(p, S.multi_match(spark, p, ["name", "tag"], MULTI_MATCH_TEXT), "_id")


def search_phrase(spark: SparkSession, base: str) -> DataFrame:
    """Names whose terms contain the phrase's terms adjacent and in order."""
    p = _profiles(spark, base)
    return p.where(S.phrase(spark, "name", PHRASE_TEXT).match).select("_id", "name")


def search_sort(spark: SparkSession, base: str, fields=("age", "name.keyword")) -> DataFrame:
    """All profiles by age descending, then exact name descending, then id.

    Sorting on the analysed ``name`` is refused; ``name.keyword`` is the raw value.
    """
    for f in fields:
        S.check_sortable(f)
    cols = [f.removesuffix(".keyword") for f in fields]
    order = [F.col(c).desc_nulls_last() for c in cols] + [F.col("_id")]
    p = _profiles(spark, base)
    ranked = global_rank(p, order)
    return ranked.select(F.col("rank").cast("long").alias("rank"), "_id", "age", "name")


SEARCH_SORT_SQL = """
SELECT row_number() OVER (ORDER BY age DESC NULLS LAST, name DESC NULLS LAST, _id) AS rank, _id, age, name
FROM profiles
"""


def search_paginate(spark: SparkSession, base: str, offset: int = 0, size: int = 10) -> DataFrame:
    """One page (default offset 0, size 10) of hits ranked by score, then id."""
    p = _profiles(spark, base)
    h = S.hits(p, S.match(spark, p, "name", MATCH_TEXT), "_id")
    order = [F.col("_score").desc(), F.col("_id")]
    page = first_n(h, order, offset + size)
    ranked = global_rank(page, order)
    return ranked.where(F.col("rank") > offset).select(F.col("rank").cast("int").alias("rank"), "_id", "_score")


def search_total_hits(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of profiles matching the query, with no cap."""
    p = _profiles(spark, base)
    return p.where(S.match(spark, p, "name", MATCH_TEXT).match).agg(F.count(F.lit(1)).alias("total_hits"))


def search_highlight(spark: SparkSession, base: str) -> DataFrame:
    """Matching names with each matched term wrapped in highlight tags."""
    p = _profiles(spark, base)
    q = S.match(spark, p, "name", MATCH_TEXT)
    return p.where(q.match).select("_id", S.highlight(spark, F.col("name"), MATCH_TEXT).alias("name_hl"))


def routed_to(docs: DataFrame, routing: str, shards: int = SHARDS) -> DataFrame:
    """Documents on the one shard that ``routing`` maps to.

    ``docs`` has a ``shard`` column.  Of a stored collection, whose table is
    partitioned by shard, only that partition is read.
    """
    return docs.where(F.col("shard") == shard_of(F.lit(routing), shards))


def on_shards(docs: DataFrame, shards) -> DataFrame:
    """Documents on the listed shards; a stored collection is read only there."""
    return docs.where(F.col("shard").isin(*shards))


def search_routing(spark: SparkSession, base: str, routing: str = ROUTING_VALUE) -> DataFrame:
    """Match-all on the one shard that ``routing`` maps to (not a field filter)."""
    return routed_to(with_shard(_profiles(spark, base), SHARDS), routing).select("_id", "klass")


SEARCH_ROUTING_SQL = """
SELECT _id, klass FROM profiles
WHERE CAST(('0x' || substr(md5(coalesce(klass, _id)), 1, 8)) AS UBIGINT) % 3
    = CAST(('0x' || substr(md5('class1'), 1, 8)) AS UBIGINT) % 3
"""


def search_shard_subset(spark: SparkSession, base: str, shards=SHARD_SUBSET) -> DataFrame:
    """Match-all on the listed shards only."""
    docs = on_shards(with_shard(_profiles(spark, base), SHARDS), shards)
    return docs.select("_id", F.col("shard").cast("int").alias("shard"))


SEARCH_SHARD_SUBSET_SQL = """
SELECT _id, CAST(CAST(('0x' || substr(md5(coalesce(klass, _id)), 1, 8)) AS UBIGINT) % 3 AS INTEGER) AS shard
FROM profiles
WHERE CAST(('0x' || substr(md5(coalesce(klass, _id)), 1, 8)) AS UBIGINT) % 3 IN (0, 1)
"""


def search_collections(spark: SparkSession, collections: dict[str, DataFrame], field: str,
                       text: str) -> DataFrame:
    """Run one match query over several collections; hits carry the collection name."""
    out = None
    for name, docs in collections.items():
        terms = S.query_terms(spark, text)
        c = S.bm25(docs, field, terms)
        h = docs.where(c.match).select(F.lit(name).alias("collection"), "_id", field)
        out = h if out is None else out.unionByName(h)
    return out


def _terms_sql(field: str) -> str:
    """DuckDB form of the analysis: Han characters are spaced out first, so a run
    of letters or digits never swallows one."""
    return (f"regexp_extract_all(regexp_replace(lower({field}), '(\\p{{Han}})', ' \\1 ', 'g'), "
            f"'\\p{{Han}}|[\\p{{L}}\\p{{N}}]+')")


def _bm25_sql(field: str, terms: list[str], name: str = "s") -> str:
    values = ", ".join(f"('{t}')" for t in terms)
    return f"""
{name}_t AS (SELECT _id, {_terms_sql(field)} AS tk FROM profiles WHERE {field} IS NOT NULL),
{name}_q(term) AS (VALUES {values}),
{name}_st AS (SELECT count(*) AS n, avg(len(tk)) AS avgdl FROM {name}_t),
{name}_df AS (SELECT q.term, count(*) FILTER (WHERE list_contains(tk, q.term)) AS nt FROM {name}_q q, {name}_t GROUP BY q.term),
{name}_tf AS (SELECT t._id, q.term, len(list_filter(tk, lambda x: x = q.term)) AS f, len(tk) AS dl
              FROM {name}_t t, {name}_q q),
{name} AS (SELECT _id, sum(ln(1 + ({name}_st.n - nt + 0.5) / (nt + 0.5)) * f * 2.2
                       / (f + 1.2 * (0.25 + 0.75 * dl / {name}_st.avgdl))) AS score
           FROM {name}_tf JOIN {name}_df USING (term), {name}_st WHERE f > 0 GROUP BY _id)"""


SEARCH_ANALYZE_SQL = f"""
WITH t AS (SELECT _id, {_terms_sql('name')} AS tk FROM profiles WHERE name IS NOT NULL)
SELECT _id, CAST(unnest(range(0, len(tk))) AS INTEGER) AS pos, unnest(tk) AS term FROM t
"""

SEARCH_MATCH_SQL = "WITH " + _bm25_sql("name", ["dorqu", "云", "海"]) + """
SELECT _id, round(score, 6) AS _score FROM s
"""

SEARCH_TOTAL_HITS_SQL = "WITH " + _bm25_sql("name", ["dorqu", "云", "海"]) + """
SELECT count(*) AS total_hits FROM s
"""

SEARCH_PAGINATE_SQL = "WITH " + _bm25_sql("name", ["dorqu", "云", "海"]) + """
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, _id) AS INTEGER) AS rank, _id, round(score, 6) AS _score
FROM s ORDER BY round(score, 6) DESC, _id LIMIT 10
"""

SEARCH_BOOL_MUST_SQL = "WITH " + _bm25_sql("name", ["dorqu"]) + """
SELECT p._id, round(s.score + 1.0, 6) AS _score FROM s JOIN profiles p USING (_id) WHERE p.age BETWEEN 15 AND 30
"""

SEARCH_BOOL_SHOULD_SQL = "WITH " + _bm25_sql("name", ["dorqu"]) + """
SELECT p._id, round(coalesce(s.score, 0) + CASE WHEN p.age = 19 THEN 1.0 ELSE 0 END, 6) AS _score
FROM profiles p LEFT JOIN s USING (_id) WHERE s._id IS NOT NULL OR p.age = 19
"""

SEARCH_BOOSTED_RANK_SQL = "WITH " + _bm25_sql("name", ["dorqu"]) + """,
h AS (SELECT p._id, round(coalesce(s.score, 0) + CASE WHEN p.age = 19 THEN 5.0 ELSE 0 END, 6) AS _score
      FROM profiles p LEFT JOIN s USING (_id) WHERE s._id IS NOT NULL OR p.age = 19)
SELECT CAST(row_number() OVER (ORDER BY _score DESC, _id) AS INTEGER) AS rank, _id, _score FROM h
"""

SEARCH_MULTI_MATCH_SQL = ("WITH " + _bm25_sql("name", ["small"], "a") + "," + _bm25_sql("tag", ["small"], "b")
                          + """
SELECT _id, round(greatest(coalesce(a.score, 0), coalesce(b.score, 0)), 6) AS _score
FROM a FULL JOIN b USING (_id)
""")

SEARCH_MATCH_AND_SQL = f"""
WITH t AS (SELECT _id, name, {_terms_sql('name')} AS tk FROM profiles WHERE name IS NOT NULL)
SELECT _id, name FROM t WHERE list_contains(tk, '云') AND list_contains(tk, '海')
"""

SEARCH_PHRASE_SQL = f"""
WITH t AS (SELECT _id, name, {_terms_sql('name')} AS tk FROM profiles WHERE name IS NOT NULL)
SELECT _id, name FROM t
WHERE contains(chr(1) || array_to_string(tk, chr(1)) || chr(1), chr(1) || '云' || chr(1) || '海' || chr(1))
"""

SEARCH_TERM_SQL = f"""
WITH t AS (SELECT _id, {_terms_sql('name')} AS tk FROM profiles WHERE name IS NOT NULL)
SELECT v.value, t._id FROM t, (VALUES ('dorqu'), ('Dorqu Ren')) v(value) WHERE list_contains(t.tk, v.value)
"""

SEARCH_WILDCARD_SQL = f"""
WITH t AS (SELECT _id, {_terms_sql('name')} AS tk FROM profiles WHERE name IS NOT NULL)
SELECT _id, 1.0::DOUBLE AS _score FROM t WHERE len(list_filter(tk, lambda x: x LIKE 't%')) > 0
"""


def changed_collection(spark: SparkSession, docs: DataFrame, requests: DataFrame, name: str, cut: int) -> Collection:
    """Collection ``name`` of ``docs`` after two runs of requests: batches below ``cut``, then the others."""
    store = Collection(spark, name, FIELDS, shards=SHARDS)
    store.create(docs)
    store.change(requests.where(F.col("batch_id") < cut))
    store.change(requests.where(F.col("batch_id") >= cut))
    return store


def profile_store_search(spark: SparkSession, base: str) -> DataFrame:
    """Search the stored profiles after two runs of bulk changes, the second with the later half of the batches."""
    requests = table(spark, base, "profile_ops")
    middle = requests.agg(F.floor((F.min("batch_id") + F.max("batch_id") + 1) / 2)).first()[0] or 0
    store = changed_collection(spark, _profiles(spark, base), requests, "eddy_store_" + uuid.uuid4().hex[:12], middle)
    return store.search(MATCH_TEXT).select("_id", "name", "klass", "shard", "_score")

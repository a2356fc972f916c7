import pytest

from eddy.plans import profiles as P
from eddy.plans import search as S
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = [
    (P.profile_index_create, P.PROFILE_INDEX_CREATE_SQL),
    (P.profile_delete, P.PROFILE_DELETE_SQL),
    (P.profile_get, P.PROFILE_GET_SQL),
    (P.profile_get_fields, P.PROFILE_GET_FIELDS_SQL),
    (P.profile_terms_count, P.PROFILE_TERMS_COUNT_SQL),
    (P.profile_terms_metrics, P.PROFILE_TERMS_METRICS_SQL),
    (P.profile_terms_sum, P.PROFILE_TERMS_SUM_SQL),
    (P.profile_sql_top, P.PROFILE_SQL_TOP_SQL),
    (S.search_analyze, S.SEARCH_ANALYZE_SQL),
    (S.search_match_all, S.SEARCH_MATCH_ALL_SQL),
    (S.search_match, S.SEARCH_MATCH_SQL),
    (S.search_total_hits, S.SEARCH_TOTAL_HITS_SQL),
    (S.search_paginate, S.SEARCH_PAGINATE_SQL),
    (S.search_bool_must, S.SEARCH_BOOL_MUST_SQL),
    (S.search_bool_should, S.SEARCH_BOOL_SHOULD_SQL),
    (S.search_boosted_rank, S.SEARCH_BOOSTED_RANK_SQL),
    (S.search_multi_match, S.SEARCH_MULTI_MATCH_SQL),
    (S.search_match_and, S.SEARCH_MATCH_AND_SQL),
    (S.search_phrase, S.SEARCH_PHRASE_SQL),
    (S.search_term, S.SEARCH_TERM_SQL),
    (S.search_wildcard, S.SEARCH_WILDCARD_SQL),
    (S.search_keyword, S.SEARCH_KEYWORD_SQL),
    (S.search_match_numeric, S.SEARCH_MATCH_NUMERIC_SQL),
    (S.search_range, S.SEARCH_RANGE_SQL),
    (S.search_sort, S.SEARCH_SORT_SQL),
    (S.search_routing, S.SEARCH_ROUTING_SQL),
    (S.search_shard_subset, S.SEARCH_SHARD_SUBSET_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, base, odd_base, fn, sql, which):
    folder = base if which == "sf0.01" else odd_base
    assert_same_rows(rows_of_spark(fn(spark, folder)), rows_of_duck(duck(folder), sql))

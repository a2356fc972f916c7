import pytest

from eddy.plans import orders as P
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = [
    (P.order_type_tumble_summary, P.ORDER_TYPE_TUMBLE_SUMMARY_SQL),
    (P.order_type_hop_summary, P.ORDER_TYPE_HOP_SUMMARY_SQL),
    (P.order_window_assign, P.ORDER_WINDOW_ASSIGN_SQL),
    (P.order_first_n, P.ORDER_FIRST_N_SQL),
    (P.order_user_first_n, P.ORDER_USER_FIRST_N_SQL),
    (P.order_user_top_n, P.ORDER_USER_TOP_N_SQL),
    (P.order_split_select, P.ORDER_SPLIT_SELECT_SQL),
    (P.order_side_output, P.ORDER_SIDE_OUTPUT_SQL),
    (P.order_side_output_nested, P.ORDER_SIDE_OUTPUT_NESTED_SQL),
    (P.order_time_formats, P.ORDER_TIME_FORMATS_SQL),
    (P.order_price_array_stats, P.ORDER_PRICE_ARRAY_STATS_SQL),
    (P.order_type_literal_lookup, P.ORDER_TYPE_LITERAL_LOOKUP_SQL),
    (P.order_payment_status_latest, P.ORDER_PAYMENT_STATUS_LATEST_SQL),
    (P.order_count_retract, P.ORDER_COUNT_RETRACT_SQL),
    (P.order_count_retract_flag, P.ORDER_COUNT_RETRACT_FLAG_SQL),
    (P.order_count_upsert, P.ORDER_COUNT_UPSERT_SQL),
    (P.order_watermark_summary, P.ORDER_WATERMARK_SUMMARY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, base, odd_base, fn, sql, which):
    folder = base if which == "sf0.01" else odd_base
    assert_same_rows(rows_of_spark(fn(spark, folder)), rows_of_duck(duck(folder), sql))


def test_quantiles_within_one_percent(spark, base):
    got = {r["order_type"]: r for r in P.order_price_quantiles_approx(spark, base).collect()}
    con = duck(base)
    exact = con.execute("""
        WITH o AS (SELECT DISTINCT order_id, order_type, price FROM shop_orders WHERE price IS NOT NULL),
        r AS (SELECT order_type, price, row_number() OVER (PARTITION BY order_type ORDER BY price) AS i,
                     count(*) OVER (PARTITION BY order_type) AS n FROM o)
        SELECT order_type, n,
               min(price) FILTER (WHERE i >= ceil(0.5 * n)), min(price) FILTER (WHERE i >= ceil(0.9 * n)),
               min(price) FILTER (WHERE i >= ceil(0.99 * n))
        FROM r GROUP BY order_type, n""").fetchall()
    assert len(got) == len(exact)
    for t, n, p50, p90, p99 in exact:
        g = got[t]
        assert g["n"] == n
        for q, e in (("p50", p50), ("p90", p90), ("p99", p99)):
            e = float(e)
            assert abs(g[q] - e) <= max(0.01 * abs(e), 0.01), (t, q, g[q], e)

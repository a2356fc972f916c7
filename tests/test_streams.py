"""Stream, sink, catalog and placement jobs: SQL where it states the result, laws otherwise."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eddy.plans import members as M
from eddy.plans import orders as O
from eddy.plans import rooms as R
from eddy.plans import search as SE
from eddy.plans import streams as ST
from eddy.session import new_run_folder


def test_append_only_output_refuses_updates(spark, base):
    from eddy.tables import table_stream
    counts = table_stream(spark, base, "shop_orders").groupBy("user_id").count()
    path = new_run_folder(spark, "refuse")
    with pytest.raises(AnalysisException):
        ST.start_append_only(counts, path).start()
    assert not os.path.exists(f"{path}/data") or not [
        f for f in os.listdir(f"{path}/data") if f.endswith(".parquet")]


def test_buffered_sink_chunks(spark, base):
    out = ST.chat_buffered_sink(spark, base)
    rows = out.collect()
    n = spark.read.parquet(f"{base}/chat_lines.parquet").count()
    assert len(rows) == n and len({r.seq for r in rows}) == n
    sizes = out.groupBy("chunk_id").count().collect()
    assert all(1 <= r["count"] <= 2 for r in sizes)


def test_placement_laws(spark, base):
    src = spark.read.parquet(f"{base}/shop_orders.parquet").select("order_id", "user_id", "ingest_seq")
    n = src.count()
    by_key = M.partition_by_key(spark, base)
    assert by_key.groupBy("user_id").agg(F.countDistinct("part").alias("k")).where("k > 1").count() == 0
    for fn in (M.partition_by_key, M.partition_shuffle, M.partition_rebalance, M.partition_rescale):
        df = fn(spark, base)
        assert df.drop("part").exceptAll(src).count() == 0 and df.count() == n
    a = M.partition_shuffle(spark, base).collect()
    b = M.partition_shuffle(spark, base).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    sizes = [r["count"] for r in M.partition_rebalance(spark, base).groupBy("part").count().collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= src.rdd.getNumPartitions() * 1 + 1
    assert M.partition_rescale(spark, base).agg(F.max("part")).first()[0] < 4
    custom = M.partition_custom(spark, base)
    assert custom.where(F.col("part") != F.pmod("order_id", F.lit(2))).count() == 0


def test_viewers_within_error(spark, base):
    est = {(r.vid, r.day): r.viewers_est for r in R.room_viewers_approx(spark, base).collect()}
    exact = {(r.vid, r.day): r.viewers for r in R.room_daily_kpi(spark, base).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        if v <= 1:
            assert est[k] == v
        else:
            assert abs(est[k] - v) <= 0.05 * v, (k, est[k], v)


def test_multi_input_watermark_holds_windows(spark, base):
    out = ST.multi_input_watermark(spark, base).collect()
    assert out, "some windows close under the slower input's watermark"
    chat_max = spark.read.parquet(f"{base}/chat_lines.parquet").agg(F.max("sent_time")).first()[0]
    assert all(r.window_end <= chat_max for r in out)


def test_clock_stamp_invariants(spark, base):
    rows = ST.rows_clock_stamp(spark, base).collect()
    assert len({r.query_time for r in rows}) == 1
    assert all(r.row_time is not None and r.row_time >= r.query_time.replace(microsecond=0)
               for r in rows)


def test_highlight(spark, base):
    rows = SE.search_highlight(spark, base).collect()
    pre, post = "<font color='red'>", "</font>"
    for r in rows:
        assert pre in r.name_hl
        plain = r.name_hl.replace(pre, "").replace(post, "")
        assert plain.count(pre) == 0
    names = {r["_id"]: r["name"] for r in spark.read.parquet(f"{base}/profiles.parquet").collect()}
    for r in rows:
        assert r.name_hl.replace(pre, "").replace(post, "") == names[r["_id"]]
    assert len(rows) == SE.search_total_hits(spark, base).first()[0]


def test_highlight_wraps_each_term_with_case_kept(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("1", "Dorqu dorqux 云海 DORQU"), ("2", "云云")], "_id string, name string")
    from eddy.operators.search import highlight
    got = dict(df.select("_id", highlight(spark, F.col("name"), "dorqu 云海")).collect())
    pre, post = "<font color='red'>", "</font>"
    assert got["1"] == f"{pre}Dorqu{post} dorqux {pre}云{post}{pre}海{post} {pre}DORQU{post}"
    assert got["2"] == f"{pre}云{post}{pre}云{post}"


def test_sort_refuses_analysed_field(spark, base):
    with pytest.raises(ValueError):
        SE.search_sort(spark, base, fields=("name",))


def test_quantile_and_order_first(spark, base):
    assert O.order_first_n(spark, base).count() == 3

"""Generated rows, user-function surfaces, stream forms of summaries, JSON rewrite, collections."""

import uuid

import pandas as pd
from pyspark.sql import functions as F

from eddy.operators.udfs import flat_map, per_partition, scalar, window_apply
from eddy.plans import countries as K
from eddy.plans import orders as O
from eddy.plans.profiles import create_collection, drop_collection
from eddy.session import new_run_folder
from eddy.sources.generated import IntField, StringField, TimeField, generate
from eddy.sources.lines import timed_events, words
from eddy.tables import table, table_stream
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck


def test_generated_rows_are_bounded_and_repeatable(spark):
    fields = [IntField("order_id", 100, 105), StringField("name", 7), TimeField("order_time")]
    a = generate(spark, 500, fields, seed=3, partitions=4)
    rows = a.collect()
    assert len(rows) == 500
    assert all(100 <= r.order_id <= 105 and len(r.name) == 7 for r in rows)
    assert {r.order_id for r in rows} == set(range(100, 106))
    b = generate(spark, 500, fields, seed=3, partitions=2)
    assert sorted((r.order_id, r.name) for r in rows) == sorted((r.order_id, r.name) for r in b.collect())


def test_scalar_and_flat_map_match_built_ins(spark, base):
    lines = table(spark, base, "chat_lines")
    length = scalar(lambda s: s.str.len(), "int")
    diff = lines.where(length(F.col("line")) != F.length("line")).count()
    assert diff == 0

    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for seq, line in zip(pdf["seq"], pdf["line"]):
            t = line.rstrip(" ")
            ws = [] if (line and not t) else t.split(" ")
            out += [(seq, i, w) for i, w in enumerate(ws)]
        return pd.DataFrame(out, columns=["seq", "pos", "word"])

    by_python = flat_map(lines.select("seq", "line"), split, "seq long, pos int, word string")
    by_spark = words(lines).select("seq", F.col("pos").cast("int"), "word")
    assert by_python.exceptAll(by_spark).count() == 0 and by_spark.exceptAll(by_python).count() == 0
    counted = per_partition(lines.select("seq"), lambda: {"n": 0},
                            lambda st, b: pd.DataFrame({"n": [len(b)]}), "n long")
    assert counted.agg(F.sum("n")).first()[0] == lines.count()


def test_window_apply_equals_aggregate(spark, base):
    ev = timed_events(table(spark, base, "sensor_lines")).select("seq", "device", "event_ms")

    def summary(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"device": [pdf["device"].iloc[0]],
                             "window_start_ms": [pdf["window_start_ms"].iloc[0]],
                             "cnt": [len(pdf)], "first_ms": [pdf["event_ms"].min()],
                             "last_ms": [pdf["event_ms"].max()]})

    got = window_apply(ev, ["device"], "event_ms", 3000, summary,
                       "device string, window_start_ms long, cnt long, first_ms long, last_ms long")
    ws = F.col("event_ms") - F.pmod("event_ms", F.lit(3000))
    want = ev.groupBy("device", ws.alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_window_apply_hands_over_many_whole_windows(spark):
    rows = spark.createDataFrame([(None if i % 5 == 4 else f"k{i % 5}", i // 5 * 100 if i % 5 else i) for i in range(100)],
                                 "k string, ms long").coalesce(1)

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        found = pdf.groupby(["k", "window_start_ms"], dropna=False, as_index=False).size()
        return found.assign(windows=len(found), k=found["k"].astype(object).where(found["k"].notna(), None))

    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    want = sorted((r.k or "", r.ms, r["count"]) for r in rows.groupBy(
        "k", (F.col("ms") - F.pmod("ms", F.lit(1000))).alias("ms")).count().collect())
    try:
        for size in (1, 7, 1000):  # windows that go on in the next batches, and all in one
            spark.conf.set(key, size)
            got = window_apply(rows, ["k"], "ms", 1000, count, "k string, window_start_ms long, size long, windows long",
                               together=True).collect()
            assert sorted((r.k or "", r.window_start_ms, r["size"]) for r in got) == want
        assert max(r.windows for r in got) > 1
    finally:
        spark.conf.set(key, before)


def test_type_summaries_as_streams(spark, base):
    con = duck(base)
    tumble = O.type_summary_stream(spark, table_stream(spark, base, "shop_orders"), new_run_folder(spark, "tumble"))
    assert_same_rows(rows_of_spark(tumble), rows_of_duck(con, O.ORDER_TYPE_TUMBLE_SUMMARY_SQL))
    hop = O.type_summary_stream(spark, table_stream(spark, base, "shop_orders"), new_run_folder(spark, "hop"),
                                "10 seconds", "5 seconds")
    assert_same_rows(rows_of_spark(hop), rows_of_duck(con, O.ORDER_TYPE_HOP_SUMMARY_SQL))


def test_json_rewrite_round_trip(spark, base):
    out = K.country_event_rewrite(spark, base)
    enriched = K.country_area_enrich(spark, base)
    schema = "dt string, countryCode string, data " + K.DATA_TYPE
    back = out.select("seq", F.from_json("out_line", schema).alias("j")).select(
        "seq", F.col("j.dt").alias("dt"), F.col("j.countryCode").alias("area"), F.col("j.data").alias("data"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, enriched.select("seq", "dt", "area", "data").collect()))


def test_collection_create_is_idempotent_and_drop_removes(spark, base):
    docs = table(spark, base, "profiles")
    name = "eddy_coll_" + uuid.uuid4().hex[:12]
    assert create_collection(spark, name, docs) is True
    assert create_collection(spark, name, docs) is False
    assert spark.table(name).count() == docs.count()
    drop_collection(spark, name)
    assert not spark.catalog.tableExists(name)
    assert create_collection(spark, name, docs.limit(3)) is True
    assert spark.table(name).count() == 3
    drop_collection(spark, name)

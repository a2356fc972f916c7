"""Small worked cases for each operator's rules (all inputs are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from eddy.operators import changelog, routing
from eddy.operators import search as S
from eddy.operators.documents import bulk_apply, bulk_outcomes
from eddy.operators.lateness import classify
from eddy.operators.relational import first_n, group_first_n, outer_join_with_filler, outer_join_with_lookup, route
from eddy.operators.windows import count_window_sliding, count_window_tumbling
from eddy.sources.lines import words


def test_word_split_rules(spark):
    df = spark.createDataFrame([(1, "a  b  "), (2, ""), (3, " "), (4, "hello you"), (5, "hello me")],
                               "seq long, line string")
    got = sorted((r.seq, r.pos, r.word) for r in words(df).collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, ""), (4, 0, "hello"), (4, 1, "you"),
                   (5, 0, "hello"), (5, 1, "me")]


@pytest.fixture()
def users_cities(spark):
    users = spark.createDataFrame([(1, "Ilva"), (2, "Oren"), (3, "Pelle")], "id int, name string")
    cities = spark.createDataFrame([(1, "Norrby"), (2, "Calden"), (4, "Uvik")], "id int, city string")
    return users, cities


@pytest.mark.parametrize("how,extra", [
    ("inner", []), ("left", [(3, "Pelle", "null")]), ("right", [(4, "null", "Uvik")]),
    ("full", [(3, "Pelle", "null"), (4, "null", "Uvik")])])
def test_joins_with_filler(spark, users_cities, how, extra):
    users, cities = users_cities
    want = sorted([(1, "Ilva", "Norrby"), (2, "Oren", "Calden")] + extra)
    got = outer_join_with_filler(users, cities, "id", how, {"name"}, {"city"}).collect()
    assert sorted(tuple(r) for r in got) == want
    if how in ("right", "full"):
        got = outer_join_with_lookup(users, cities, "id", how, {"name"}, {"city"})
        assert sorted(tuple(r) for r in got.collect()) == want


def test_cross(spark):
    a = spark.createDataFrame([(1,), (2,)], "n int")
    b = spark.createDataFrame([("a",), ("b",)], "s string")
    assert sorted(tuple(r) for r in a.crossJoin(b).collect()) == [(1, "a"), (1, "b"), (2, "a"), (2, "b")]


def test_first_and_top_n(spark):
    rows = [(0, 7, "elm"), (1, 5, "ash"), (2, 9, "yew"), (3, 8, "box"), (4, 8, "oak"), (5, 8, "fir")]
    df = spark.createDataFrame(rows, "seq long, id int, name string")
    assert [(r.id, r.name) for r in first_n(df, ["seq"], 3).collect()] == [(7, "elm"), (5, "ash"), (9, "yew")]
    g = group_first_n(df, ["id"], ["seq"], 2).where("id = 8").orderBy("n").collect()
    assert [r.name for r in g] == ["box", "oak"]
    t = group_first_n(df, ["id"], [F.col("name").desc()], 2).where("id = 8").orderBy("n").collect()
    assert [r.name for r in t] == ["oak", "fir"]


def test_nested_routes_and_placement(spark):
    nums = spark.range(1, 11).withColumnRenamed("id", "n")
    even = route(nums, {"even": F.col("n") % 2 == 0, "odd": F.col("n") % 2 != 0}).where("output = 'even'")
    again = route(even.drop("output"), {"low": F.col("n") <= 5, "high": F.col("n") > 5})
    assert sorted((r.n, r.output) for r in again.collect()) == [(2, "low"), (4, "low"), (6, "high"),
                                                                 (8, "high"), (10, "high")]
    assert routing.copy_to_tasks(nums, 4).count() == 40
    placed = routing.by_rule(nums, 4, F.pmod("n", F.lit(2))).collect()
    assert all(r.part == r.n % 2 for r in placed)


def test_count_windows(spark):
    df = spark.createDataFrame([(i, "k", 1) for i in range(7)], "seq long, key string, v int")
    df = df.withColumn("v", F.col("seq") + 1)
    tumbling = count_window_tumbling(df, ["key"], "seq", "v", 5).collect()
    assert [(r.window_no, r.value_sum) for r in tumbling] == [(1, 15)]
    sliding = count_window_sliding(df, ["key"], "seq", "v", 5).orderBy("seq").collect()
    assert [r.value_sum for r in sliding] == [1, 3, 6, 10, 15, 20, 25]


def test_changelogs(spark):
    df = spark.createDataFrame([(0, 100), (1, 101), (2, 100)], "seq long, order_id long")
    k = changelog.running_count(df, ["order_id"], "seq")
    r = sorted((x.seq, x.op, x.order_id, x.cnt) for x in changelog.retract(k, ["order_id"], "seq").collect())
    assert r == [(0, "+I", 100, 1), (1, "+I", 101, 1), (2, "+U", 100, 2), (2, "-U", 100, 1)]
    u = sorted((x.seq, x.op, x.cnt) for x in changelog.upsert(k, ["order_id"], "seq").collect())
    assert u == [(0, "+I", 1), (1, "+I", 1), (2, "+U", 2)]


def test_bulk_outcomes(spark):
    docs = spark.createDataFrame([("a1", "Ilva", 41)], "_id string, name string, age long").withColumn(
        "klass", F.lit(None).cast("string"))
    ops = spark.createDataFrame(
        [(1, 0, 0, "index", "b2", '{"name":"Oren","age":33}', None), (2, 0, 1, "delete", "c3", None, None),
         (3, 0, 2, "update", "a1", '{"age":42}', None), (4, 0, 3, "update", "d4", '{"age":42}', None)],
        "op_id long, batch_id long, seq int, action string, doc_id string, body string, klass string")
    fields = {"name": "string", "age": "long"}
    out = [r.outcome for r in bulk_outcomes(docs, ops, fields).orderBy("op_id").collect()]
    assert out == ["created", "not_found", "updated", "failed"]
    final = sorted(tuple(r) for r in bulk_apply(docs, ops, fields).collect())
    assert final == [("a1", "Ilva", 42, None), ("b2", "Oren", 33, None)]


def test_late_data_rules(spark):
    times = [22, 26, 32, 33, 34, 21, 36, 23, 37, 31]
    df = spark.createDataFrame([(i, "k", t * 1000) for i, t in enumerate(times)], "seq long, key string, ms long")
    no_grace = [r._status for r in classify(df, "seq", "ms", 10000, 3000).orderBy("seq").collect()]
    assert no_grace == ["on_time"] * 5 + ["dropped", "on_time", "dropped", "on_time", "on_time"]
    grace = [r._status for r in classify(df, "seq", "ms", 10000, 3000, 2000).orderBy("seq").collect()]
    assert grace == ["on_time"] * 5 + ["late", "on_time", "dropped", "on_time", "on_time"]


@pytest.fixture()
def people(spark):
    rows = [("1", "Rill", 16), ("2", "rill moss", 44), ("3", "rook", 18), ("4", "山水田", 71),
            ("5", "田水山", 20), ("6", "山", 23)]
    return spark.createDataFrame(rows, "_id string, name string, age long")


def test_search_rules(spark, people):
    def ids(clause):
        return sorted(r["_id"] for r in people.where(clause.match).collect())

    scores = {r["_id"]: r["_score"] for r in S.hits(people, S.match(spark, people, "name", "rill"), "_id").collect()}
    assert scores == {"1": 1.264812, "2": 0.992701}
    assert ids(S.match(spark, people, "name", "山水田")) == ["4", "5", "6"]
    assert ids(S.match_all_terms(spark, "name", "山水田")) == ["4", "5"]
    assert ids(S.phrase(spark, "name", "山水田")) == ["4"]
    assert ids(S.keyword("name", "山水田")) == ["4"]
    assert ids(S.term("name", "山水田")) == [] and ids(S.term("name", "Rill")) == []
    assert ids(S.wildcard("name", "r*")) == ["1", "2", "3"]
    assert ids(S.range_query("age", gte=0, lte=20)) == ["1", "3", "5"]
    assert ids(S.must(S.match(spark, people, "name", "rill"), S.range_query("age", gte=15, lte=30))) == ["1"]
    boosted = S.should(S.match(spark, people, "name", "rill").boost(1), S.numeric_equals(people, "age", 18).boost(5))
    order = [r["_id"] for r in S.hits(people, boosted, "_id").orderBy(F.desc("_score"), "_id").collect()]
    assert order == ["3", "1", "2"]
    hl = people.where("_id = '1'").select(S.highlight(spark, F.col("name"), "rill").alias("h")).first()["h"]
    assert hl == "<font color='red'>Rill</font>"


def test_window_fold_matches_sum(spark):
    import datetime as dt
    from eddy.operators.windows import window_fold
    t0 = dt.datetime(2026, 3, 2)
    rows = [("a", t0 + dt.timedelta(seconds=s), v) for s, v in [(0, 1), (1, 2), (2, 3), (5, 4), (6, 5)]]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v long")
    got = window_fold(df, ["k"], "ts", "5 seconds", "v", F.lit(0).cast("long"), lambda acc, x: acc + x)
    assert sorted(r.value for r in got.collect()) == [6, 9]
    # A fold that is not a built-in aggregate: the last value minus the first, in time order.
    diff = window_fold(df, ["k"], "ts", "5 seconds", "v", F.lit(None).cast("array<long>"),
                       lambda acc, x: F.when(acc.isNull(), F.array(x, x)).otherwise(F.array(acc[0], x)))
    assert sorted(r.value[1] - r.value[0] for r in diff.collect()) == [1, 2]


def test_kafka_options():
    from eddy.sources.kafka import reader_options, writer_options
    o = reader_options("b:9092", topics=["live.room.events"], starting={"live.room.events": {"0": 5}},
                       ending="latest", read_committed=True)
    assert o["subscribe"] == "live.room.events" and o["kafka.isolation.level"] == "read_committed"
    assert o["startingOffsets"] == '{"live.room.events": {"0": 5}}' and o["endingOffsets"] == "latest"
    assert o["includeHeaders"] == "true"
    p = reader_options("b:9092", pattern="live\\..*", starting_timestamp_ms=1772668800000)
    assert p["subscribePattern"] == "live\\..*" and p["startingTimestamp"] == "1772668800000"
    with pytest.raises(ValueError):
        reader_options("b:9092")
    assert writer_options("b:9092", "out") == {"kafka.bootstrap.servers": "b:9092", "topic": "out"}

"""Jobs with user functions, stored collections, chunked delivery and ranks over many equal values."""

import os
import tempfile
import unicodedata
import uuid

from pyspark.sql import functions as F

from eddy.operators.relational import global_rank
from eddy.operators.scan import with_previous
from eddy.plans import profiles, rooms
from eddy.streaming.sinks import chunk_ids
from eddy.tables import table
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck


def test_keyed_state_gives_the_running_metric(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert_same_rows(rows_of_spark(rooms.room_metric_running_keyed_state(spark, small)),
                     rows_of_duck(duck(small), rooms.ROOM_METRIC_RUNNING_SQL))


def test_a_collection_takes_one_batch_of_changes_after_another(spark):
    first, second, third = ("collection_" + uuid.uuid4().hex[:12] for _ in range(3))
    docs = "_id string, name string, tag string, age long, score long, klass string"
    changes = "batch_id long, seq long, doc_id string, action string, body string, klass string"
    profiles.create_collection(spark, first, spark.createDataFrame([("a", "Ann", None, 30, 1, "x")], docs))
    profiles.change_collection(spark, first, spark.createDataFrame(
        [(1, 0, "b", "create", '{"name": "Bo", "age": 4}', "y")], changes), second)
    profiles.drop_collection(spark, first)
    profiles.change_collection(spark, second, spark.createDataFrame(
        [(2, 0, "b", "update", '{"age": 5}', None), (2, 1, "a", "delete", None, None)], changes), third)
    assert [(r._id, r.name, r.age, r.klass) for r in spark.table(third).collect()] == [("b", "Bo", 5, "y")]
    profiles.drop_collection(spark, second)
    profiles.drop_collection(spark, third)
    assert profiles.create_collection(spark, first, spark.createDataFrame([], docs))
    profiles.drop_collection(spark, first)


def test_chunks_are_delivered_once_filled(spark):
    store = tempfile.mkdtemp(prefix="chunks-")

    def deliver(chunk_id, rows):
        with open(f"{store}/{chunk_id}", "w") as f:
            f.write("\n".join(map(str, rows["seq"])))

    rows = spark.range(0, 11, 1, 3).withColumnRenamed("id", "seq")
    for _ in range(2):  # a repeated delivery replaces the chunks
        assert chunk_ids(rows, "seq", 2, deliver).count() == 11
    chunks = [open(f"{store}/{name}").read().split() for name in os.listdir(store)]
    assert all(1 <= len(c) <= 2 for c in chunks)
    assert sorted(int(seq) for c in chunks for seq in c) == list(range(11))


def test_rank_spreads_rows_with_one_value(spark):
    rows = spark.range(5000).select(F.lit(7).alias("age"), F.format_string("%05d", "id").alias("name"))
    order = [F.col("age").desc(), F.col("name").desc()]
    ranked = global_rank(rows, order)
    assert [(r["rank"], r.name) for r in ranked.orderBy("rank").collect()] == [
        (i + 1, f"{4999 - i:05d}") for i in range(5000)]
    assert global_rank(rows.limit(0), order).count() == 0


def test_previous_row_crosses_ranges(spark):
    rows = spark.createDataFrame([("k", i, None if i == 4 else i * i) for i in range(10)] + [("m", 3, 1)],
                                 "key string, seq long, v long")
    found = with_previous(rows, ["key"], ["seq"], F.col("seq"), ["v"], layout=(0, 3)).orderBy("key", "seq").collect()
    assert [r.rn for r in found] == [*range(1, 11), 1]
    assert [r.prev_v for r in found] == [None, 0, 1, 4, 9, None, 25, 36, 49, 64, None]

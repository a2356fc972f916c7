"""Folder tables, late lines, lost state and unusual values (all inputs are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eddy.functions import jsonx
from eddy.plans.rooms import committed_records
from eddy.plans.streams import feed_union_all
from eddy.session import new_run_folder
from eddy.streaming.state import carried_running_sum, previous_batch_table
from eddy.tables import table


def test_streams_read_folder_tables(spark, base):
    folder = new_run_folder(spark, "folder-tables")
    for name in ("room_feed", "signup_feed"):
        table(spark, base, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert feed_union_all(spark, folder).count() == feed_union_all(spark, base).count() > 0


def test_lost_state_raises(spark):
    with pytest.raises(AnalysisException):
        previous_batch_table(spark, new_run_folder(spark, "lost"), 3, "total long").count()


def test_running_sum_goes_on_after_a_negative_value(spark):
    path, totals = new_run_folder(spark, "negative"), []
    for batch_id, values in enumerate([[10, -4], [1]]):
        rows = spark.createDataFrame([(i, "k", v) for i, v in enumerate(values)], "seq long, key string, v long")
        out = carried_running_sum(rows, batch_id, path, ["key"], ["seq"], F.col("seq"), "v", ["seq"],
                                  "key string, total long")
        totals += [r.total for r in out.orderBy("seq").collect()]
    assert totals == [10, 6, 7]


def test_last_value_of_a_repeated_key_counts(spark):
    df = spark.createDataFrame([('{"a":1,"a":2}',)], "text string")
    got = jsonx.decode(df, F.col("text"), {"a": lambda v: jsonx.int_field(v, "a")}).first()
    assert got["a"] == 2


def test_only_committed_records_are_read(spark):
    kinds = [(0, 1, "data"), (1, 2, "data"), (2, 0, "plain"), (3, 1, "commit"), (4, 2, "abort"), (5, 2, "data"),
             (6, 2, "commit"), (7, 1, "data")]
    log = spark.createDataFrame([("t", 0, o, p, k) for o, p, k in kinds] * 2,
                                "topic string, partition int, offset long, producer_id long, record_kind string")
    assert sorted(r.offset for r in committed_records(log).collect()) == [0, 2, 5]

"""Plan checks: partition pruning for shard searches, no Python on batch hot paths,
filters and column pruning at the Parquet scan."""

import uuid

import pytest

from eddy.plans import members, orders, profiles, rooms, search
from eddy.tables import table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def collection(spark, base):
    name = "collection_" + uuid.uuid4().hex[:12]
    profiles.create_collection(spark, name, table(spark, base, "profiles"))
    yield name
    profiles.drop_collection(spark, name)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("search_shards", [
    lambda docs: search.routed_to(docs, "class1"), lambda docs: search.on_shards(docs, [0, 1])])
def test_shard_searches_prune_partitions(spark, collection, search_shards):
    plan = _plan(search_shards(spark.table(collection)))
    assert "PartitionFilters: [isnotnull(shard" in plan or "PartitionFilters: [shard" in plan, plan


@pytest.mark.parametrize("fn", [
    orders.order_type_tumble_summary, orders.order_count_retract, orders.order_user_top_n,
    
    rooms.room_daily_kpi, rooms.room_metric_running_batch,
    members.member_city_full, search.search_match,
])
def test_batch_jobs_stay_in_the_jvm(spark, base, fn):
    plan = _plan(fn(spark, base))
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, base):
    plan = _plan(orders.order_type_tumble_summary(spark, base))
    assert "ReadSchema: struct<order_id:bigint,order_type:string,price:decimal(10,2),order_time:timestamp>" in plan
    plan = _plan(rooms.room_feed_bounded_read(spark, base))
    assert "PushedFilters: [IsNotNull(offset), LessThan(offset,1000)]" in plan


def test_group_top_n_limits_before_the_shuffle(spark, base):
    plan = _plan(orders.order_user_top_n(spark, base))
    assert "WindowGroupLimit" in plan


def test_broadcast_only_under_the_bound(spark):
    from eddy.operators.relational import broadcast_if_small
    small = spark.range(3)
    assert "broadcast" in small.transform(broadcast_if_small)._jdf.queryExecution().analyzed().toString().lower()
    big = broadcast_if_small(spark.range(3), max_rows=2)
    assert "broadcast" not in big._jdf.queryExecution().analyzed().toString().lower()

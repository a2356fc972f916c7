"""Member and city jobs: outer joins with a text filler, a cartesian product,
CSV and warehouse tables, and placement of order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import routing
from eddy.operators.relational import broadcast_if_small, outer_join_with_filler, outer_join_with_lookup
from eddy.plans.countries import newest_snapshot
from eddy.tables import table

PARTITIONS = 16


def _members(spark, base):
    return table(spark, base, "members").select("member_id", "name", "city_id")


def _cities(spark, base):
    return table(spark, base, "cities").select("city_id", "city")


def member_city_inner(spark: SparkSession, base: str) -> DataFrame:
    """Members joined to their city (NULL city ids never match)."""
    m, c = _members(spark, base), broadcast_if_small(_cities(spark, base))
    return m.join(c, "city_id", "inner").select("member_id", "name", "city")


MEMBER_CITY_INNER_SQL = """
SELECT m.member_id, m.name, c.city FROM members m JOIN cities c ON m.city_id = c.city_id
"""


def member_city_left(spark: SparkSession, base: str) -> DataFrame:
    """All members; ``city`` is the text ``null`` when no city row matches."""
    j = outer_join_with_filler(_members(spark, base), broadcast_if_small(_cities(spark, base)),
                               "city_id", "left", {}, {"city"})
    return j.select("member_id", "name", "city")


MEMBER_CITY_LEFT_SQL = """
SELECT m.member_id, m.name, CASE WHEN c.city_id IS NULL THEN 'null' ELSE c.city END AS city
FROM members m LEFT JOIN cities c ON m.city_id = c.city_id
"""


def member_city_right(spark: SparkSession, base: str) -> DataFrame:
    """All cities with their members; a city without members has ``name`` = ``null``."""
    j = outer_join_with_lookup(_members(spark, base), _cities(spark, base), "city_id", "right",
                               {"name"}, set())
    return j.select("city_id", "member_id", "name", "city")


MEMBER_CITY_RIGHT_SQL = """
SELECT c.city_id, m.member_id, CASE WHEN m.member_id IS NULL THEN 'null' ELSE m.name END AS name, c.city
FROM members m RIGHT JOIN cities c ON m.city_id = c.city_id
"""


def member_city_full(spark: SparkSession, base: str) -> DataFrame:
    """Full outer join of members and cities, filling a missing side with ``null`` text."""
    j = outer_join_with_lookup(_members(spark, base), _cities(spark, base), "city_id", "full",
                               {"name"}, {"city"})
    return j.select("city_id", "member_id", "name", "city")


MEMBER_CITY_FULL_SQL = """
SELECT coalesce(m.city_id, c.city_id) AS city_id, m.member_id,
       CASE WHEN m.member_id IS NULL THEN 'null' ELSE m.name END AS name,
       CASE WHEN c.city_id IS NULL THEN 'null' ELSE c.city END AS city
FROM members m FULL JOIN cities c ON m.city_id = c.city_id
"""


def city_area_cross(spark: SparkSession, base: str) -> DataFrame:
    """Every city paired with every area of the newest country-to-area snapshot.

    Both sides are small lookup tables; the smaller is broadcast after its
    size is checked, so the product is formed without a shuffle.
    """
    areas = newest_snapshot(table(spark, base, "area_snapshots")).select("area").distinct()
    return _cities(spark, base).crossJoin(broadcast_if_small(areas)).select("city_id", "city", "area")


CITY_AREA_CROSS_SQL = """
SELECT c.city_id, c.city, a.area FROM cities c,
  (SELECT DISTINCT area FROM area_snapshots WHERE version = (SELECT max(version) FROM area_snapshots)) a
"""


def partition_broadcast(spark: SparkSession, base: str, tasks: int = 4) -> DataFrame:
    """Every one of ``tasks`` downstream tasks receives every city."""
    return routing.copy_to_tasks(_cities(spark, base), tasks).select(
        F.col("task").cast("int").alias("task"), "city_id", "city")


PARTITION_BROADCAST_SQL = """
SELECT CAST(t AS INTEGER) AS task, city_id, city FROM cities, range(4) r(t)
"""


def _order_rows(spark, base):
    return table(spark, base, "shop_orders").select("order_id", "user_id", "ingest_seq")


def partition_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Order rows hash-partitioned on ``user_id`` over 16 partitions."""
    return routing.by_key(_order_rows(spark, base), PARTITIONS, ["user_id"])


def partition_shuffle(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Order rows spread pseudo-randomly (but repeatably) over 16 partitions."""
    return routing.shuffled(_order_rows(spark, base), PARTITIONS, seed)


def partition_rebalance(spark: SparkSession, base: str) -> DataFrame:
    """Order rows spread round-robin over 16 partitions."""
    return routing.round_robin(_order_rows(spark, base), PARTITIONS)


def partition_rescale(spark: SparkSession, base: str) -> DataFrame:
    """Order rows in at most 4 partitions, merging neighbouring input partitions."""
    return routing.merge_neighbours(_order_rows(spark, base), 4)


def partition_custom(spark: SparkSession, base: str) -> DataFrame:
    """Even order ids in partition 0, odd ones in partition 1, of 4 partitions."""
    rows = table(spark, base, "shop_orders").select("order_id", "ingest_seq")
    return routing.by_rule(rows, 4, F.pmod(F.col("order_id"), F.lit(2)))


PARTITION_CUSTOM_SQL = """
SELECT order_id, ingest_seq, CAST(order_id % 2 AS INTEGER) AS part FROM shop_orders
"""

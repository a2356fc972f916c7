"""Orders as messages for other systems, and daily sales by city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.relational import broadcast_if_small
from eddy.session import new_run_folder
from eddy.sources.kafka import to_messages
from eddy.sources.shop import distinct_orders
from eddy.sources.topics import publish, stored_messages
from eddy.tables import table

ORDER_PARTITIONS = 8


def order_messages(orders: DataFrame, partitions: int = ORDER_PARTITIONS) -> DataFrame:
    """One JSON message per order, all of a user in one partition, with ``ingest_seq`` to put them in order."""
    first = orders.groupBy("order_id").agg(F.min_by(F.struct(*[c for c in orders.columns if c != "order_id"]),
                                                    "ingest_seq").alias("o")).select("order_id", "o.*")
    value = F.to_json(F.struct("order_id", "order_type", "pname", "price", F.unix_millis("order_time").alias("order_time")),
                      {"ignoreNullFields": "false"})
    return to_messages(first, value, F.col("user_id"), partition=F.pmod("user_id", F.lit(partitions)),
                       keep=("ingest_seq",))


def order_topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish every order to a topic of eight partitions and read the stored messages."""
    path = new_run_folder(spark, "order_topic")
    publish(order_messages(table(spark, base, "shop_orders")), path, "ingest_seq")
    return stored_messages(spark, path).select(
        F.get_json_object("value", "$.order_id").cast("long").alias("order_id"), "partition", "key", "value")


ORDER_TOPIC_PUBLISH_SQL = """
SELECT order_id, CAST(((user_id % 8) + 8) % 8 AS INTEGER) AS "partition", CAST(user_id AS VARCHAR) AS key,
       '{"order_id":' || order_id || ',"order_type":' || coalesce(to_json(order_type), 'null')
       || ',"pname":' || coalesce(to_json(pname), 'null') || ',"price":' || coalesce(CAST(price AS VARCHAR), 'null')
       || ',"order_time":' || coalesce(CAST(epoch_ms(order_time) AS VARCHAR), 'null') || '}' AS value
FROM (SELECT DISTINCT order_id, user_id, order_type, pname, price, order_time FROM shop_orders)
"""


def paid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct orders whose newest payment was a success."""
    newest = payments.groupBy("pid").agg(F.max_by("pstatus", F.struct("pay_time", "pay_id")).alias("status"))
    paid = newest.where(F.lower("status") == "success").select(F.col("pid").alias("order_text"))
    return distinct_orders(orders).withColumn("order_text", F.col("order_id").cast("string")).join(
        paid, "order_text", "left_semi").drop("order_text")


def city_sales_daily(spark: SparkSession, base: str) -> DataFrame:
    """Paid orders, buyers and revenue per city of the buyer and UTC day."""
    paid = paid_orders(table(spark, base, "shop_orders").select("order_id", "user_id", "price", "order_time"),
                       table(spark, base, "payments"))
    buyers = table(spark, base, "members").select(F.col("member_id").alias("user_id"), "city_id")
    day = F.date_from_unix_date(F.floor(F.unix_millis("order_time") / 86_400_000).cast("int"))
    # Summed per buyer first, so that a busy buyer's orders do not meet in the join.
    per_buyer = paid.groupBy("user_id", day.alias("day")).agg(F.count(F.lit(1)).alias("orders"),
                                                              F.sum("price").alias("revenue"))
    sales = per_buyer.join(buyers, "user_id", "left").groupBy("city_id", "day").agg(
        F.sum("orders").alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    return sales.join(broadcast_if_small(table(spark, base, "cities")), "city_id", "left").select(
        "city_id", "city", "day", "orders", "buyers", "revenue")


CITY_SALES_DAILY_SQL = """
WITH n AS (SELECT pid, arg_max(coalesce(pstatus, ''), (pay_time, pay_id)) AS status FROM payments GROUP BY pid),
o AS (SELECT DISTINCT order_id, user_id, price, order_time FROM shop_orders
      WHERE CAST(order_id AS VARCHAR) IN (SELECT pid FROM n WHERE lower(status) = 'success'))
SELECT m.city_id, c.city, CAST(make_timestamp(epoch_us(order_time)) AS DATE) AS day, count(*) AS orders,
       count(DISTINCT user_id) AS buyers, CAST(sum(price) AS DECIMAL(20, 2)) AS revenue
FROM o LEFT JOIN members m ON m.member_id = o.user_id LEFT JOIN cities c ON c.city_id = m.city_id GROUP BY 1, 2, 3
"""

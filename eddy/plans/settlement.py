"""Alerts for orders that no payment settles in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import new_run_folder
from eddy.sources.shop import distinct_orders
from eddy.streaming.runner import run_append_to_files
from eddy.tables import table_stream

MINUTES_TO_PAY = 30


def overdue_orders(orders: DataFrame, payments: DataFrame, minutes: int = MINUTES_TO_PAY) -> DataFrame:
    """Orders without a successful payment up to ``minutes`` after the order, with their payment attempts until then.

    The newest payment tells the time: orders that are due later can still be settled and are left out.
    """
    now = payments.agg(F.max("pay_time")).first()[0]
    due = distinct_orders(orders.where("order_time IS NOT NULL")).select(
        "order_id", "user_id", "price", (F.col("order_time") + F.make_dt_interval(mins=F.lit(minutes))).alias("due_time"),
        F.col("order_id").cast("string").alias("pid")).where(F.col("due_time") <= F.lit(now))
    # An inner join first: either side of it can be split where one order has very many payments.
    tried = due.select("order_id", "pid", "due_time").join(payments.select("pid", "pay_time", "pstatus"), "pid").where(
        "pay_time <= due_time").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.lower("pstatus") == "success").alias("settled"))
    return due.join(tried, "order_id", "left").where(~F.coalesce("settled", F.lit(False))).select(
        "order_id", "user_id", "price", "due_time", F.coalesce("attempts", F.lit(0)).alias("attempts"))


def raise_overdue_alerts(spark: SparkSession, orders: DataFrame, payments: DataFrame, path: str) -> DataFrame:
    """Take what the order and payment streams bring, store an alert for each order that is newly overdue, return all.

    Both streams are stored below ``path`` with their progress, so a further call goes on where the last one ended.
    An order is judged after both streams are read, so the order of arrival does not matter, and an alert once
    stored is neither repeated nor taken back.
    """
    run_append_to_files(orders.select("order_id", "user_id", "price", "order_time"), f"{path}/orders")
    run_append_to_files(payments.select("pid", "pay_time", "pstatus"), f"{path}/payments")
    found = overdue_orders(spark.read.parquet(f"{path}/orders/data"), spark.read.parquet(f"{path}/payments/data"))
    alerts = f"{path}/alerts"
    found.limit(0).write.mode("append").parquet(alerts)  # so that the first call finds a table, too
    raised = spark.read.parquet(alerts).select("order_id")
    found.join(raised, "order_id", "left_anti").write.mode("append").parquet(alerts)
    return spark.read.parquet(alerts)


def order_payment_overdue(spark: SparkSession, base: str) -> DataFrame:
    """An alert for every order that no successful payment has settled within thirty minutes."""
    return raise_overdue_alerts(spark, table_stream(spark, base, "shop_orders"), table_stream(spark, base, "payments"),
                                new_run_folder(spark, "order_payment_overdue"))


ORDER_PAYMENT_OVERDUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, price, order_time + INTERVAL 30 MINUTE AS due_time FROM shop_orders
           WHERE order_time IS NOT NULL)
SELECT order_id, user_id, price, due_time, count(pay_id) AS attempts
FROM o LEFT JOIN payments p ON p.pid = CAST(o.order_id AS VARCHAR) AND p.pay_time <= o.due_time
WHERE due_time <= (SELECT max(pay_time) FROM payments)
GROUP BY ALL HAVING NOT coalesce(bool_or(lower(pstatus) = 'success'), false)
"""

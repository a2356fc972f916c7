"""Which live rooms sell, and what to offer to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.temporal import utc_date_of_ms
from eddy.operators.overlap import most_similar_sets
from eddy.operators.relational import broadcast_if_small, global_rank, group_first_n
from eddy.operators.routing import deal_large
from eddy.operators.scan import prefix
from eddy.plans.audience import VIEWS_SQL, room_visits
from eddy.plans.sales import paid_orders
from eddy.tables import table

DAY_MS = 86_400_000


def last_visits(orders: DataFrame, visits: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """Add ``vid`` to every order: the room that its buyer visited last in the ``within_ms`` up to the order.

    ``orders`` has ``user_id`` and ``order_time``, ``visits`` has (uid, vid, ts).  Among visits of one millisecond
    the greatest room counts.  Orders without such a visit, buyer or time get null.  Visits and orders form one
    sequence per member, which the last visit is carried along, so no order is paired with all visits of its
    buyer and a busy member is split by time.
    """
    ms = F.unix_millis("order_time")
    rest = F.pmod(F.unix_micros("order_time"), F.lit(1000)) > 0
    placed = orders.select(F.col("user_id").cast("string").alias("uid"), ms.alias("ts"),
                           (ms + rest.cast("long") - within_ms).alias("earliest"), F.struct(*orders.columns).alias("o"))
    known = F.col("uid").isNotNull() & F.col("ts").isNotNull()
    seen = visits.groupBy("uid", "ts").agg(F.max("vid").alias("vid"))
    events = placed.where(known).unionByName(seen, allowMissingColumns=True).checkpoint()
    visit = F.when(F.col("vid").isNotNull(), F.struct("ts", "vid"))
    carried = prefix(events, ["uid"], ["ts", F.col("vid").isNull()], F.col("ts"), visit, "max", "last")
    found = carried.where("o IS NOT NULL").select("o.*", F.when(F.col("last.ts") >= F.col("earliest"), F.col("last.vid")).alias("vid"))
    return found.unionByName(placed.where(~known).select("o.*", F.lit(None).cast("string").alias("vid")))


def room_sales_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Paid orders, buyers and revenue per UTC day and the room that the buyer visited last in the day before."""
    paid = paid_orders(table(spark, base, "shop_orders").select("order_id", "user_id", "price", "order_time"),
                       table(spark, base, "payments"))
    credited = last_visits(paid, room_visits(spark, base))
    return credited.groupBy("vid", utc_date_of_ms(F.unix_millis("order_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"))


ROOM_SALES_ATTRIBUTION_SQL = VIEWS_SQL + """,
n AS (SELECT pid, arg_max(coalesce(pstatus, ''), (pay_time, pay_id)) AS status FROM payments GROUP BY pid),
o AS (SELECT DISTINCT order_id, user_id, price, order_time FROM shop_orders
      WHERE CAST(order_id AS VARCHAR) IN (SELECT pid FROM n WHERE lower(status) = 'success')),
c AS (SELECT order_id, arg_max(v.vid, (v.ts, v.vid)) AS vid FROM o JOIN v ON v.uid = CAST(o.user_id AS VARCHAR)
      AND v.ts * 1000 BETWEEN epoch_us(order_time) - 86400000000 AND epoch_us(order_time) GROUP BY order_id)
SELECT c.vid, CAST(make_timestamp(epoch_us(order_time)) AS DATE) AS day, count(*) AS orders,
       count(DISTINCT user_id) AS buyers, CAST(sum(price) AS DECIMAL(20, 2)) AS revenue
FROM o LEFT JOIN c USING (order_id) GROUP BY 1, 2
"""


def recommended_products(bought: DataFrame, top: int = 10, neighbours: int = 50) -> DataFrame:
    """(user_id, rank, pname, score): ``top`` products for every member among those they haven't bought.

    ``bought`` holds distinct (user_id, pname) without nulls.  A product scores the sum of its similarities to the
    member's products; each product counts for the ``neighbours`` that share most buyers with it.  Where these are
    too few, the products with most buyers follow with score 0.  Members get fewer only if they have bought nearly
    everything.
    """
    similar = most_similar_sets(bought, "pname", "user_id", neighbours).select("pname", "other", "similarity").checkpoint()
    popular = global_rank(bought.groupBy("pname").agg(F.count(F.lit(1)).alias("buyers")),
                          [F.desc("buyers"), F.col("pname")], "place").select("pname", "place").checkpoint()
    # A member's products, with all that are close to them, are added up and ranked in one task.
    rows = bought.count() * min(neighbours, max(popular.count(), 1))
    own = deal_large(bought, rows, "user_id")
    close = own.join(broadcast_if_small(similar), "pname").groupBy("user_id", F.col("other").alias("pname")).agg(
        F.round(F.sum("similarity"), 9).alias("score"))
    popular = broadcast_if_small(popular)
    # Of the first top + n products, a member with n products has not bought at least top.
    places = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select(
        "user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") + top)).alias("place"))
    fill = places.join(popular.select(F.col("place").cast("long").alias("place"), "pname"), "place").select(
        "user_id", "pname", F.lit(0.0).alias("score"))
    has = bought.select("user_id", "pname", F.lit(True).alias("has"))
    offers = deal_large(close.unionByName(fill).unionByName(has, allowMissingColumns=True), rows, "user_id")
    new = offers.groupBy("user_id", "pname").agg(F.max("score").alias("score"), F.max("has").alias("has")).where(
        "has IS NULL").join(popular, "pname")
    best = group_first_n(new, ["user_id"], [F.desc("score"), F.col("place")], top, "rank")
    return best.select("user_id", "rank", "pname", "score")


def member_product_recommend(spark: SparkSession, base: str) -> DataFrame:
    """Ten products for every buyer that they haven't bought yet, learned from what all members buy."""
    orders = table(spark, base, "shop_orders").where("user_id IS NOT NULL AND pname IS NOT NULL")
    return recommended_products(orders.select("user_id", "pname").distinct().checkpoint())

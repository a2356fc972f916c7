"""Overdue orders, room attribution and recommendations against plain computations.

All inputs that are not read from tables are made up for the tests.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eddy.operators import routing
from eddy.plans import marketing, settlement
from eddy.session import new_run_folder
from eddy.tables import folder_stream, table
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = [
    (settlement.order_payment_overdue, settlement.ORDER_PAYMENT_OVERDUE_SQL),
    (marketing.room_sales_attribution, marketing.ROOM_SALES_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, base, odd_base, fn, sql, which):
    folder = base if which == "sf0.01" else odd_base
    got = rows_of_spark(fn(spark, folder))
    assert got
    assert_same_rows(got, rows_of_duck(duck(folder), sql))


def test_alerts_are_raised_once_in_any_order_of_arrival(spark):
    noon = dt.datetime(2026, 3, 2, 12)

    def at(minutes):
        return noon + dt.timedelta(minutes=minutes)

    orders = [(i, 7, None, at(i)) for i in range(6)] + [(6, 7, None, at(100)), (7, 7, None, None)]
    payments = [("0", at(30), "Success"), ("1", at(32), "success"), ("2", at(-5), "success"), ("3", at(4), "failed"),
                ("3", at(5), None), (" 4", at(5), "success"), ("none", at(60), "success")]
    chance = random.Random(1)
    for _ in range(2):
        run = new_run_folder(spark, "overdue")
        chance.shuffle(orders)
        chance.shuffle(payments)
        for b in range(2):
            spark.createDataFrame(orders[b::2], "order_id long, user_id long, price decimal(10,2), order_time timestamp"
                                  ).coalesce(1).write.parquet(f"{run}/o/{b}")
            spark.createDataFrame(payments[b::2], "pid string, pay_time timestamp, pstatus string"
                                  ).coalesce(1).write.parquet(f"{run}/p/{b}")

        def alerts():
            o, p = (folder_stream(spark, f"{run}/{x}", spark.read.parquet(f"{run}/{x}/0").schema) for x in "op")
            return sorted((r.order_id, r.attempts) for r in settlement.raise_overdue_alerts(spark, o, p, f"{run}/out").collect())

        first = [(1, 0), (3, 2), (4, 0), (5, 0)]
        assert alerts() == first
        # A later call adds what has become due and repeats nothing, even if order 1 is paid for at last.
        spark.createDataFrame([("1", at(200), "success")], "pid string, pay_time timestamp, pstatus string"
                              ).write.parquet(f"{run}/p/2")
        assert alerts() == first + [(6, 0)]


def test_last_visit_borders(spark):
    t = 1_772_000_000_000
    day = marketing.DAY_MS
    orders = spark.createDataFrame([(1, 5, t * 1000), (2, 5, t * 1000 + 1), (3, 6, t * 1000), (4, None, t * 1000), (5, 5, None)],
                                   "order_id long, user_id long, us long").select(
        "order_id", "user_id", F.timestamp_micros("us").alias("order_time"))
    visits = spark.createDataFrame([("5", "a", t - day), ("5", "z", t + 1), ("6", "b", t), ("6", "c", t), ("6", "d", t - 1)],
                                   "uid string, vid string, ts long")
    got = {r.order_id: r.vid for r in marketing.last_visits(orders, visits).collect()}
    assert got == {1: "a", 2: None, 3: "c", 4: None, 5: None}


def test_recommendations_follow_taste(spark):
    """Members buy from one of two ranges; one product of the range is left out and has to come first."""
    chance, rows, left_out = random.Random(2), set(), {}
    for user in range(300):
        kind = "ab"[user % 2]
        own = chance.sample([f"{kind}{i}" for i in range(8)], 7)
        rows |= {(user, p) for p in own}
        left_out[user] = ({f"{kind}{i}" for i in range(8)} - set(own)).pop()
    rows |= {(999, f"{k}{i}") for k in "ab" for i in range(8)} | {(1000, "only")}
    got = defaultdict(list)
    for r in marketing.recommended_products(spark.createDataFrame(sorted(rows), "user_id long, pname string")).orderBy(
            "user_id", "rank").collect():
        assert r.rank == len(got[r.user_id]) + 1
        got[r.user_id].append(r.pname)
    assert all(got[u][0] == p and len(got[u]) == 10 for u, p in left_out.items())
    assert got[999] == ["only"] and len(got[1000]) == 10
    assert not any((u, p) in rows for u, ps in got.items() for p in ps)


def test_every_buyer_gets_ten_new_products(spark, base):
    got = marketing.member_product_recommend(spark, base)
    bought = table(spark, base, "shop_orders").select("user_id", "pname").distinct()
    assert got.join(bought, ["user_id", "pname"]).count() == 0
    wanted = bought.groupBy("user_id").count().selectExpr(
        f"sum(least(10, {bought.select('pname').distinct().count()} - count))").first()[0]
    assert got.count() == wanted


def test_recommendations_of_many_members_are_dealt_by_their_number(spark, monkeypatch, capsys):
    chance = random.Random(5)
    rows = sorted({(chance.randrange(150), f"p{chance.randrange(25)}") for _ in range(700)})
    bought = spark.createDataFrame(rows, "user_id long, pname string")
    few = rows_of_spark(marketing.recommended_products(bought))
    assert few
    monkeypatch.setattr(routing, "ROWS_PER_TASK", 300)
    found = marketing.recommended_products(bought)
    found.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same_rows(rows_of_spark(found), few)

"""Broadcasts, alarm episodes, weighted means and similar rooms against plain computations.

All inputs that are not read from tables are made up for the tests.
"""

import hashlib
import hmac
import itertools
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddy.operators import overlap, routing
from eddy.operators.scan import with_next, with_recent_sum
from eddy.plans import audience as A
from eddy.session import new_run_folder
from eddy.streaming import state
from eddy.streaming.runner import run_append_to_files
from eddy.streaming.sinks import buffered_rows, buffered_writer
from eddy.tables import folder_stream, table
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck


def test_broadcasts_do_not_depend_on_arrival(spark):
    chance, half_hour = random.Random(4), 1_800_000
    times = [0, half_hour, 2 * half_hour + 1, 5 * half_hour, -1, -half_hour - 1, 3 * half_hour + 1, 3 * half_hour + 1]
    sent = [("t", 0, i, json.dumps({"vid": room, "uid": f"u{i % 3}" if i % 4 else None, "ts": ts}))
            for i, (room, ts) in enumerate(itertools.product(("a", "b"), times))]
    want, schema = None, "topic string, partition int, offset long, value string"
    for batches in (1, 3, 5):
        run = new_run_folder(spark, "arrival")
        chance.shuffle(sent)
        for b in range(batches):  # the first record is delivered again in every batch
            spark.createDataFrame(sent[b::batches] + sent[:1], schema).coalesce(1).write.parquet(f"{run}/in/p{b}")
        stream = folder_stream(spark, f"{run}/in", schema)
        got = sorted(tuple(r) for r in A.broadcasts_of_stream(spark, stream, f"{run}/out").select(
            "vid", "start_ms", "end_ms", "events", "viewers").collect())
        want = want or got
        assert got == want
    a = [(start, end, events) for room, start, end, events, _ in want if room == "a"]
    assert a == [(-half_hour - 1, half_hour, 4), (2 * half_hour + 1, 3 * half_hour + 1, 3), (5 * half_hour, 5 * half_hour, 1)]


def episodes(rows, limit):
    """Episodes of one key's (number, value) rows, judged one after another."""
    level, found, now = rows[0][1], [], None
    for number, value in rows:
        if abs(value - level) >= limit:
            if now is None:
                now = [number, None, level, 0, 0]
                found.append(now)
            now[3], now[4] = now[3] + 1, max(now[4], abs(value - level))
        else:
            if now is not None:
                now[1] = number
            level, now = value, None
    return [tuple(e) for e in found]


def test_next_rows_cross_ranges(spark):
    df = spark.createDataFrame([(k, n, f"{k}{n}") for k in "ab" for n in range(0, 40, 3)], "k string, n long, v string")
    got = {(r.k, r.n): r.next_v for r in with_next(df, ["k"], "n", ["v"], layout=(-39, 7)).collect()}
    assert got == {(k, n): f"{k}{n + 3}" if n < 39 else None for k in "ab" for n in range(0, 40, 3)}


@pytest.mark.parametrize("per_task", [2, 256])
def test_similar_sets_with_widespread_members(spark, monkeypatch, per_task):
    monkeypatch.setattr(overlap, "SETS_PER_TASK", per_task)
    chance = random.Random(9)
    sets = {f"s{i:02}": {f"m{chance.randrange(40)}" for _ in range(chance.randrange(1, 12))} | ({"all"} if i % 7 else set())
            | ({"most"} if i % 3 else set()) for i in range(40)}
    want = set()
    for a, mine in sets.items():
        ranked = sorted((-len(mine & other) / len(mine | other), b, len(mine & other)) for b, other in sets.items()
                        if a != b and len(mine & other) >= 2)
        want |= {(a, i + 1, b, n) for i, (_, b, n) in enumerate(ranked[:5])}
    df = spark.createDataFrame([(a, m) for a, members in sets.items() for m in members], "owner string, member string")
    got = overlap.most_similar_sets(df, "owner", "member", 5).collect()
    assert {(r.owner, r["rank"], r.other, r.shared) for r in got} == want
    assert all(abs(r.similarity - len(sets[r.owner] & sets[r.other]) / len(sets[r.owner] | sets[r.other])) < 1e-12 for r in got)


def test_rooms_are_not_paired_through_a_viewer_of_all_rooms(spark):
    """Viewers of one room each, and one viewer of all: no pair of rooms is made."""
    rows = spark.range(300).select(F.col("id").cast("string").alias("room"), F.explode(F.array(
        F.lit("everywhere"), F.concat(F.lit("only"), "id"))).alias("viewer"))
    assert overlap.most_similar_sets(rows, "room", "viewer", 10).count() == 0


@pytest.mark.parametrize("size", [1, 4])
def test_sums_of_recent_rows_cross_ranges(spark, size):
    values = {("a", n): n * n % 17 for n in range(0, 60, 2)} | {("b", n): 5 for n in (0, 31, 58)}
    df = spark.createDataFrame([(k, n, v) for (k, n), v in values.items()], "k string, n long, v int")
    got = {(r.k, r.n): (r.cnt, r.value_sum) for r in with_recent_sum(df, ["k"], "n", "v", size, layout=(0, 5)).collect()}
    for key, n in values:
        recent = [v for (k, m), v in sorted(values.items()) if k == key and m <= n][-size:]
        assert got[key, n] == (len(recent), sum(recent))


def test_batches_store_the_totals_they_changed(spark, monkeypatch):
    monkeypatch.setattr(state, "MERGE_EVERY", 3)
    path, sums, stored = new_run_folder(spark, "changed-totals"), {"x": 0, "y": 0, "z": 0}, []
    for batch_id, key in enumerate("xyzxxyx"):
        sums[key] += batch_id
        rows = spark.createDataFrame([(1, key, batch_id)], "seq long, key string, v long")
        out = state.carried_running_sum(rows, batch_id, path, ["key"], ["seq"], F.col("seq"), "v", ["seq"],
                                        "key string, total long")
        assert out.first().total == sums[key]
        stored.append(spark.read.parquet(f"{path}/totals/batch_id={batch_id}").count())
    assert stored == [1, 1, 1, 3, 1, 1, 3]


def test_chunks_are_stored_whole(spark, base):
    path = new_run_folder(spark, "chunks")
    lines = table(spark, base, "chat_lines").select("seq", "line").limit(101).repartition(3).checkpoint()
    for _ in range(2):  # a repeated batch replaces its chunks
        buffered_writer(path, "seq", 2)(lines, 0)
    sizes = [len(r.rows) for r in spark.read.parquet(path).collect()]
    assert sum(sizes) == 101 and set(sizes) <= {1, 2} and sizes.count(1) <= 3
    assert buffered_rows(spark, path).select("seq", "line").exceptAll(lines).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_shared_activity_has_pseudonyms_only(spark, base, odd_base, which):
    folder = base if which == "sf0.01" else odd_base

    def reference(member):
        return hmac.new(b"share-2026", str(member).encode(), hashlib.sha256).hexdigest()

    con = duck(folder)
    views = con.execute(A.VIEWS_SQL + "SELECT uid, vid, ts FROM v WHERE uid IS NOT NULL AND ts IS NOT NULL").fetchall()
    bought = con.execute("SELECT DISTINCT order_id, user_id, pname, epoch_us(order_time) FROM shop_orders").fetchall()
    want = [("room", reference(uid), ts * 1000, vid) for uid, vid, ts in views]
    want += [("order", reference(user), at, pname) for _, user, pname, at in bought]
    got = A.member_activity_share(spark, folder).withColumn("event_time", F.unix_micros("event_time")).collect()
    assert Counter(tuple(r) for r in got) == Counter(want)


@pytest.mark.parametrize("job", [A.room_similar_rooms, A.room_peak_audience], ids=["similar", "peak"])
def test_many_rows_are_dealt_by_their_number(spark, monkeypatch, capsys, job):
    folder, chance = new_run_folder(spark, "dealt"), random.Random(6)
    sent = [("t", 0, i, bytearray(json.dumps({"vid": f"r{chance.randrange(20)}", "uid": f"u{chance.randrange(40)}",
                                              "ts": chance.randrange(10 ** 7)}).encode())) for i in range(1500)]
    spark.createDataFrame(sent, "topic string, partition int, offset long, value binary").write.parquet(
        f"{folder}/room_feed.parquet")
    few = rows_of_spark(job(spark, folder))
    assert few
    monkeypatch.setattr(routing, "ROWS_PER_TASK", 100)
    found = job(spark, folder)
    found.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same_rows(rows_of_spark(found), few)


def test_running_sums_of_many_keys_go_on_in_the_next_batch(spark, monkeypatch):
    monkeypatch.setattr(state, "KEY_GROUPS", 3)
    run = new_run_folder(spark, "sums")
    chance, schema = random.Random(8), "k string, t string, n long, v long"
    rows = [(f"k{chance.randrange(9)}", chance.choice("ab"), n, chance.randrange(-5, 50)) for n in range(300)]
    for b in range(3):  # one file for each micro-batch
        spark.createDataFrame(rows[b * 100:b * 100 + 100][::-1], schema).coalesce(1).write.parquet(f"{run}/in/p{b}")
    sums = state.running_sum_stream(folder_stream(spark, f"{run}/in", schema), ["k", "t"], ["n"], "v", ["k", "t", "n"],
                                    "k string, t string, n long, total long")
    run_append_to_files(sums, f"{run}/out")
    totals, want = Counter(), []
    for k, t, n, v in rows:
        totals[k, t] += v
        want.append((k, t, n, totals[k, t]))
    assert [tuple(r) for r in spark.read.parquet(f"{run}/out/data").orderBy("n").collect()] == want
    stored = spark.read.format("statestore").option("stateVarName", "running_totals").load(f"{run}/out/_checkpoint")
    assert stored.select("key").distinct().count() == 3

"""Topics, archives, product mentions and stored collections (made-up rows, and the shop's tables)."""

import datetime as dt
import math
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddy.operators.phrases import phrase_places
from eddy.plans import chat_search as C
from eddy.plans import sales as O
from eddy.plans import search as S
from eddy.session import new_run_folder
from eddy.sources.topics import publish, stored_messages
from eddy.tables import table
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck
from tests.test_bulk import simulate

CASES = [
    (C.chat_product_mentions, C.CHAT_PRODUCT_MENTIONS_SQL), (C.chat_archive_search, C.CHAT_ARCHIVE_SEARCH_SQL),
    (O.order_topic_publish, O.ORDER_TOPIC_PUBLISH_SQL), (O.city_sales_daily, O.CITY_SALES_DAILY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, base, odd_base, fn, sql, which):
    folder = base if which == "sf0.01" else odd_base
    assert_same_rows(rows_of_spark(fn(spark, folder)), rows_of_duck(duck(folder), sql))


def test_messages_keep_their_order_in_every_partition(spark, base):
    path = new_run_folder(spark, "topic-order")
    orders = table(spark, base, "shop_orders")
    publish(O.order_messages(orders), path, "ingest_seq")
    first = {str(r.order_id): r.n for r in orders.groupBy("order_id").agg(F.min("ingest_seq").alias("n")).collect()}
    stored = stored_messages(spark, path).orderBy("partition", "offset").collect()
    assert len(stored) == len(first)
    for partition in range(8):
        own = [r for r in stored if r.partition == partition]
        assert [r.offset for r in own] == list(range(len(own))) and all(int(r.key) % 8 == partition for r in own)
        sent = [first[re.match(r'\{"order_id":(\d+)', r.value)[1]] for r in own]
        assert sent == sorted(sent)


def test_json_text_of_an_order(spark):
    row = (7, -9, "a", 'say "hé"\\\n', None, dt.datetime(1969, 12, 31, 23, 59, 59, 999_999), 1)
    df = spark.createDataFrame([row], "order_id long, user_id long, order_type string, pname string, price decimal(10,2), "
                                      "order_time timestamp, ingest_seq long")
    got = O.order_messages(df).first()
    assert (got.key, got.partition) == ("-9", 7)
    assert got.value == '{"order_id":7,"order_type":"a","pname":"say \\"hé\\"\\\\\\n","price":null,"order_time":-1}'


def test_only_matching_hours_are_read(spark, base):
    path = new_run_folder(spark, "archive")
    C.store_chat_archive(table(spark, base, "chat_lines"), path)
    found = C.search_chat_archive(spark, path, "chat-2026-03-0?-07", "red")
    files = {f.split("collection=")[1].split("/")[0] for f in spark.read.parquet(path).where(
        F.col("collection").rlike("^chat-2026-03-0.-07$")).select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(collection" in plan or "PartitionFilters: [RLIKE(collection" in plan or (
        "RLIKE" in plan.split("PartitionFilters:")[1].split("]")[0])
    assert {r.collection for r in found.select("collection").distinct().collect()} <= files
    assert C.search_chat_archive(spark, path, "chat-1999-*", "red").count() == 0


@pytest.mark.parametrize("most_phrases", [2, 1000])
def test_overlapping_phrases_in_one_or_more_passes(spark, most_phrases):
    lines = spark.createDataFrame([(1, "A a\t a b"), (2, "ab a"), (3, None), (4, ""), (5, "É b a a")], "n int, line string")
    names = spark.createDataFrame([("a  A",), ("a a",), ("b",), ("é B",), (" ",), (None,), ("a a b",)], "name string")
    got = {(r.n, r.phrase): r.places for r in phrase_places(lines, "line", names, "name", most_phrases).collect()}
    assert got == {(1, "a a"): 2, (1, "b"): 1, (1, "a a b"): 1, (5, "é b"): 1, (5, "b"): 1, (5, "a a"): 1}
    assert phrase_places(lines, "line", names.where("false"), "name").count() == 0


def terms_of(name):
    return re.findall(r"[一-鿿]|[^\W一-鿿]+", name.lower())


def expected_hits(con, wanted):
    """BM25 scores over the names that one-by-one changes leave behind."""
    final = {row[0]: row for row in simulate(con)[0]}
    names = {i: terms_of(row[1]) for i, row in final.items() if row[1] is not None}
    mean = sum(map(len, names.values())) / len(names)
    having = Counter(t for terms in names.values() for t in set(terms))
    hits = []
    for i, terms in names.items():
        if set(terms) & set(wanted):
            score = sum(math.log(1 + (len(names) - having[t] + 0.5) / (having[t] + 0.5)) * terms.count(t) * 2.2
                        / (terms.count(t) + 1.2 * (0.25 + 0.75 * len(terms) / mean)) for t in wanted if t in terms)
            hits.append((i, final[i][1], final[i][5], round(score, 6)))
    return sorted(hits)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_search_of_a_changed_collection(spark, base, odd_base, which):
    folder = base if which == "sf0.01" else odd_base
    got = S.profile_store_search(spark, folder).collect()
    want = expected_hits(duck(folder), ["dorqu", "云", "海"])
    assert sorted((r["_id"], r.name, r.klass) for r in got) == [w[:3] for w in want] and want
    scores = {r["_id"]: r["_score"] for r in got}
    assert all(abs(scores[w[0]] - w[3]) < 2e-6 for w in want)


def test_the_cut_between_runs_changes_nothing_and_dropped_collections_come_back(spark, base):
    requests, docs = table(spark, base, "profile_ops"), table(spark, base, "profiles")
    low, high = requests.agg(F.min("batch_id"), F.max("batch_id")).first()
    results = []
    for cut in (low, low + 1, high + 1):
        name = "eddy_test_store_" + uuid.uuid4().hex[:8]
        store = S.changed_collection(spark, docs, requests, name, cut)
        results.append((rows_of_spark(store.documents().orderBy("_id")), rows_of_spark(store.search("dorqu 云海").orderBy("_id"))))
        assert not store.create(docs) and store.version() == 3
        store.drop()
        assert store.version() == 0 and store.create(docs.limit(5)) and store.documents().count() == 5
        store.drop()
    assert results[0] == results[1] == results[2]

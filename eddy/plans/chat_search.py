"""Finding things in chat: product names by room and day, and words in an archive of hourly collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import analyze, wildcard_regex
from eddy.operators.phrases import phrase_places
from eddy.operators.search import query_terms
from eddy.session import new_run_folder
from eddy.tables import spread, table

ARCHIVE_HOURS = "chat-*-20"  # from 20:00 to 21:00 of every day
ARCHIVE_TEXT = "red star"


def chat_product_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Mentions of the shop's products by name, per room and UTC day."""
    chat = spread(table(spark, base, "chat_lines").select(
        "room_id", F.date_from_unix_date(F.floor(F.unix_millis("sent_time") / 86_400_000).cast("int")).alias("day"), "line"))
    found = phrase_places(chat, "line", table(spark, base, "shop_orders").select("pname"), "pname")
    return found.groupBy("room_id", "day", F.col("phrase").alias("product")).agg(
        F.sum("places").alias("mentions"), F.count(F.lit(1)).alias("lines"))


CHAT_PRODUCT_MENTIONS_SQL = """
WITH p AS (SELECT DISTINCT list_filter(regexp_split_to_array(lower(pname), '[ \\t]+'), lambda x: x <> '') AS ws
           FROM shop_orders WHERE pname IS NOT NULL),
l AS (SELECT seq, room_id, CAST(make_timestamp(epoch_us(sent_time)) AS DATE) AS day,
             list_filter(regexp_split_to_array(lower(line), '[ \\t]+'), lambda x: x <> '') AS ws FROM chat_lines),
g AS (SELECT seq, room_id, day, ws[i:i + n - 1] AS gram FROM
      (SELECT *, unnest(range(1, len(ws) + 1)) AS i FROM l), (SELECT DISTINCT len(ws) AS n FROM p WHERE len(ws) > 0)
      WHERE i + n - 1 <= len(ws))
SELECT room_id, day, array_to_string(gram, ' ') AS product, count(*) AS mentions, count(DISTINCT seq) AS lines
FROM g JOIN p ON p.ws = g.gram GROUP BY 1, 2, 3
"""


def store_chat_archive(lines: DataFrame, path: str) -> None:
    """Store chat lines as one collection for each UTC hour, named ``chat-YYYY-MM-DD-HH``."""
    hour = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("sent_time").cast("timestamp_ntz")),
                         "yyyy-MM-dd-HH")
    named = lines.withColumn("collection", F.concat(F.lit("chat-"), hour))
    # Hours are dealt by time, so a task writes few collections and a busy hour can go to several tasks.
    named.repartitionByRange("collection", "seq").write.partitionBy("collection").parquet(path)


def search_chat_archive(spark: SparkSession, path: str, collections: str, text: str) -> DataFrame:
    """Lines with any term of ``text`` in all collections whose name fits the pattern; others are not read."""
    archive = spark.read.parquet(path).where(F.col("collection").rlike(wildcard_regex(collections)))
    terms = F.array(*[F.lit(t) for t in query_terms(spark, text)]).cast("array<string>")
    return archive.where(F.arrays_overlap(analyze(F.col("line")), terms)).select("collection", "seq", "room_id", "line")


def chat_archive_search(spark: SparkSession, base: str) -> DataFrame:
    """Store the chat by the hour and search the hour from 20:00 of every day."""
    path = new_run_folder(spark, "chat_archive")
    store_chat_archive(table(spark, base, "chat_lines"), path)
    return search_chat_archive(spark, path, ARCHIVE_HOURS, ARCHIVE_TEXT)


CHAT_ARCHIVE_SEARCH_SQL = """
WITH l AS (SELECT *, 'chat-' || strftime(make_timestamp(epoch_us(sent_time)), '%Y-%m-%d-%H') AS collection FROM chat_lines)
SELECT collection, seq, room_id, line FROM l
WHERE collection LIKE 'chat-%-20'
  AND len(list_filter(regexp_extract_all(lower(line), '\\p{Han}|[\\p{L}0-9]+'), lambda x: x IN ('red', 'star'))) > 0
"""

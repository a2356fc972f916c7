"""Country event jobs: enrichment from the newest or the in-force area snapshot
and hourly area scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions import jsonx
from eddy.operators.enrich import lookup_in_version, version_in_force
from eddy.operators.relational import broadcast_if_small
from eddy.functions.temporal import utc_hour_of_ms
from eddy.session import new_run_folder
from eddy.streaming.runner import batch_folder_writer, read_batches, run_available_now
from eddy.tables import spread, table, table_stream

DATA_TYPE = "array<struct<type:string,score:double,level:string>>"


def newest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Entries of the highest snapshot version."""
    top = snapshots.agg(F.max("version").alias("version"))
    return snapshots.join(F.broadcast(top), "version", "left_semi")


def parse_country_events(lines: DataFrame) -> DataFrame:
    """Decode event lines: ``dt`` text, ``countryCode`` and the ``data`` array.

    Lines that are not JSON objects are left out.  ``data`` keeps its elements
    as given (missing gives NULL, an empty array stays empty).
    """
    decoded = jsonx.decode(lines, F.col("line"), {
        "_is_object": lambda v: jsonx.is_object_text(F.col("line"), v),
        "dt": lambda v: jsonx.string_field(v, "dt"),
        "country_code": lambda v: jsonx.string_field(v, "countryCode"),
        "data": lambda v: F.try_variant_get(v, "$.data", DATA_TYPE),
    })
    return decoded.where("_is_object").drop("_is_object")


def country_area_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Replace each event's country code by its area from the newest snapshot (inner)."""
    ev = parse_country_events(table(spark, base, "country_events"))
    areas = broadcast_if_small(newest_snapshot(table(spark, base, "area_snapshots"))
                               .select(F.col("country").alias("country_code"), "area").distinct())
    return ev.join(areas, "country_code", "inner").select("seq", "dt", "area", "data")


def _enriched_in_force(spark: SparkSession, base: str) -> DataFrame:
    return enrich_in_force(table(spark, base, "country_events"), table(spark, base, "area_snapshots"))


def enrich_in_force(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Events (with ``arrival_time``) enriched from the snapshot version in force at arrival."""
    ev = parse_country_events(events)
    with_version = version_in_force(ev, F.col("arrival_time"), snapshots)
    return lookup_in_version(with_version, snapshots, "country_code", "country", "area")


def country_area_refreshing(spark: SparkSession, base: str) -> DataFrame:
    """Stream job: enrich each event with the snapshot version in force when it arrived.

    Every micro-batch reads the snapshot table again, so a version added while
    the stream runs is used from the next batch on; each batch overwrites its
    own output folder, so a replay writes it once.
    """
    path = new_run_folder(spark, "country_area_refreshing")
    write = batch_folder_writer(f"{path}/events")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        snapshots = table(spark, base, "area_snapshots")
        write(enrich_in_force(spread(batch), snapshots).select("seq", "version", "area", "dt", "data"), batch_id)

    events = table_stream(spark, base, "country_events")
    run_available_now(events.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
                      .foreachBatch(enrich))
    return read_batches(spark, f"{path}/events").select("seq", "version", "area", "dt", "data")


def country_area_refreshing_log(spark: SparkSession, base: str) -> DataFrame:
    """Batch form over the whole event table."""
    return _enriched_in_force(spark, base).select("seq", "version", "area", "dt", "data")


def area_score_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly mean score per area and score type of the in-force enriched events."""
    e = _enriched_in_force(spark, base)
    entries = e.select("area", "arrival_time", F.explode("data").alias("d")).where(
        F.col("d.type").isNotNull() & F.col("d.score").isNotNull())
    hour = utc_hour_of_ms(F.unix_millis("arrival_time"))
    return entries.groupBy("area", F.col("d.type").alias("type"), hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("d.score").alias("avg_score"))


_EVENTS_SQL = """
WITH j AS (SELECT seq, arrival_time, try_cast(line AS JSON) AS js FROM country_events),
e AS (SELECT seq, arrival_time,
             CASE WHEN json_type(js, '$.dt') = 'VARCHAR' THEN js ->> '$.dt' END AS dt,
             CASE WHEN json_type(js, '$.countryCode') = 'VARCHAR' THEN js ->> '$.countryCode' END AS cc,
             js -> '$.data' AS data_js,
             CASE WHEN json_type(js, '$.data') = 'ARRAY' THEN
               from_json(js -> '$.data', '[{"type":"VARCHAR","score":"DOUBLE","level":"VARCHAR"}]') END AS data
      FROM j WHERE json_type(js) = 'OBJECT'),
v AS (SELECT version, min(valid_from) AS vf FROM area_snapshots GROUP BY version),
vr AS (SELECT version, vf, lead(vf) OVER (ORDER BY vf, version) AS vt FROM v),
s AS (SELECT DISTINCT version, country, area FROM area_snapshots),
x AS (SELECT e.*, vr.version FROM e JOIN vr ON e.arrival_time >= vr.vf AND (vr.vt IS NULL OR e.arrival_time < vr.vt)),
y AS (SELECT x.*, s.area FROM x JOIN s ON x.version = s.version AND x.cc = s.country)
"""

AREA_SCORE_HOURLY_SQL = _EVENTS_SQL + """,
d AS (SELECT area, arrival_time, unnest(from_json(data_js, '[{"type":"VARCHAR","score":"DOUBLE","level":"VARCHAR"}]')) AS el
      FROM y WHERE json_type(data_js) = 'ARRAY')
SELECT area, el.type AS type, make_timestamp((epoch_ms(arrival_time) // 3600000) * 3600000 * 1000) AS hour_start,
       count(*) AS n, avg(el.score) AS avg_score
FROM d WHERE el.type IS NOT NULL AND el.score IS NOT NULL GROUP BY 1, 2, 3
"""

COUNTRY_AREA_REFRESHING_SQL = _EVENTS_SQL + """
SELECT seq, version, area, dt, data FROM y
"""

COUNTRY_AREA_ENRICH_SQL = """
WITH j AS (SELECT seq, try_cast(line AS JSON) AS js FROM country_events),
e AS (SELECT seq, CASE WHEN json_type(js, '$.dt') = 'VARCHAR' THEN js ->> '$.dt' END AS dt,
             CASE WHEN json_type(js, '$.countryCode') = 'VARCHAR' THEN js ->> '$.countryCode' END AS cc,
             CASE WHEN json_type(js, '$.data') = 'ARRAY' THEN
               from_json(js -> '$.data', '[{"type":"VARCHAR","score":"DOUBLE","level":"VARCHAR"}]') END AS data
      FROM j WHERE json_type(js) = 'OBJECT'),
s AS (SELECT DISTINCT country, area FROM area_snapshots WHERE version = (SELECT max(version) FROM area_snapshots))
SELECT seq, dt, area, data FROM e JOIN s ON e.cc = s.country
"""


def rewrite_field(events: DataFrame, key: str, value) -> DataFrame:
    """Re-encode decoded events as JSON text with one field replaced.

    The other fields keep their values, the ``data`` array of objects included.
    """
    return events.withColumn("out_line", F.to_json(F.struct(
        F.col("dt").alias("dt"), value.alias(key), F.col("data").alias("data"))))


def country_event_rewrite(spark: SparkSession, base: str) -> DataFrame:
    """Events as JSON text whose ``countryCode`` holds the area of the newest snapshot.

    Unknown countries are dropped, as in the enrichment; ``dt`` and ``data`` are
    carried over unchanged.
    """
    enriched = country_area_enrich(spark, base)
    return rewrite_field(enriched, "countryCode", F.col("area")).select("seq", "out_line")

import pytest

from eddy.plans import countries as K
from eddy.plans import members as M
from eddy.plans import rooms as R
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = [
    (R.room_daily_kpi, R.ROOM_DAILY_KPI_SQL),
    (R.room_interactions_per_minute, R.ROOM_INTERACTIONS_PER_MINUTE_SQL),
    (R.room_gift_leaderboard_hourly, R.ROOM_GIFT_LEADERBOARD_HOURLY_SQL),
    (R.room_feed_json_fields, R.ROOM_FEED_JSON_FIELDS_SQL),
    (R.room_feed_ingest, R.ROOM_FEED_INGEST_SQL),
    (R.room_metric_running, R.ROOM_METRIC_RUNNING_SQL),
    (R.room_feed_start_timestamp, R.ROOM_FEED_START_TIMESTAMP_SQL),
    (R.room_feed_bounded_read, R.ROOM_FEED_BOUNDED_READ_SQL),
    (K.country_area_enrich, K.COUNTRY_AREA_ENRICH_SQL),
    (K.country_area_refreshing, K.COUNTRY_AREA_REFRESHING_SQL),
    (K.area_score_hourly, K.AREA_SCORE_HOURLY_SQL),
    (M.member_city_inner, M.MEMBER_CITY_INNER_SQL),
    (M.member_city_left, M.MEMBER_CITY_LEFT_SQL),
    (M.member_city_right, M.MEMBER_CITY_RIGHT_SQL),
    (M.member_city_full, M.MEMBER_CITY_FULL_SQL),
    (M.city_area_cross, M.CITY_AREA_CROSS_SQL),
    (M.partition_broadcast, M.PARTITION_BROADCAST_SQL),
    (M.partition_custom, M.PARTITION_CUSTOM_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, base, odd_base, fn, sql, which):
    folder = base if which == "sf0.01" else odd_base
    assert_same_rows(rows_of_spark(fn(spark, folder)), rows_of_duck(duck(folder), sql))

"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from eddy.session import build_session, has_checkpoint_root

TABLES = ["room_feed", "room_tx_feed", "signup_feed", "chat_lines", "sensor_lines", "shop_orders", "payments",
          "country_events", "area_snapshots", "cities", "members", "profiles", "profile_ops"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def base() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_base() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.driver.memory": "8g"}
    session = build_session("local[4]", "eddy-tests", shuffle_partitions=4, conf=conf)
    if not has_checkpoint_root(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eddy-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(base_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con

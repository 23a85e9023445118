from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_shop
from tests.support import write_tables
from tillroll.session import build_session
from tillroll.storage.warehouse import Snapshot, Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        8,
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def as_if_large(spark) -> SparkSession:
    """Return a session that forces large-table query plans by disabling auto-broadcast and partition coalescing.

    The session time zone is far from UTC and observes daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(params=["spark", "as_if_large"])
def session(request) -> SparkSession:
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_shop.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def opened_folders(monkeypatch) -> set[str]:
    """Record every warehouse table folder that is requested with a partition filter."""
    opened, original_folders = set(), Snapshot.folders

    def record_folders(snapshot, table, partitions=None):
        folders = original_folders(snapshot, table, partitions)
        opened.update(folders if partitions is not None else ())
        return folders

    monkeypatch.setattr(Snapshot, "folders", record_folders)
    return opened

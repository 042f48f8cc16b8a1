"""Shared fixtures for the Spark session, test data and common inputs."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from hearthcast.session import build_session
from hearthcast.sources.store import TableStore
from tests import hostile


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "hearthcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    """Return the path to a realistic dataset of about 120 studies."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory) -> str:
    """Generate a small dataset with many nulls, duplicates, zeros, NaNs and infinities."""
    folder = tmp_path_factory.mktemp("hostile")
    hostile.write_tables(folder, seed=1)
    return str(folder)


@pytest.fixture(params=["sample_folder", "hostile_folder"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_at_version(monkeypatch):
    """Inject a one-time failure just before, or just `after`, a given version is published."""
    original_publish = TableStore._publish

    def inject_failure(version: int, *, after: bool = False) -> type[Exception]:
        def publish_or_stop(self, *args):
            if self.version + 1 != version:
                return original_publish(self, *args)
            monkeypatch.setattr(TableStore, "_publish", original_publish)
            if after:
                original_publish(self, *args)
            raise Stopped

        monkeypatch.setattr(TableStore, "_publish", publish_or_stop)
        return Stopped

    return inject_failure

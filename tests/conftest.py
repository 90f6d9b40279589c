"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from driftgauge.session import build_session
from driftgauge.storage.filesystem import FileSystem
from tests import scenarios

JVM_OPTIONS = "-Xms2g -XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from both UTC and Alaska to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("driftgauge-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, str], None]]:
    """Override a Spark config value for the duration of a test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(set_conf) -> None:
    """Disable broadcast joins for all lookup tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def crash_before_commit(monkeypatch) -> Callable[[str], AbstractContextManager]:
    """Provide a context manager that injects and expects a crash between a table's data write and its commit."""
    create_json = FileSystem.create_json

    @contextmanager
    def inject_crash(table_name: str) -> Iterator[None]:
        def create_or_crash(fs: FileSystem, path: str, content) -> None:
            if Path(path.replace("/_commits/", "/")).parent.name.startswith(table_name):
                raise OSError("simulated crash")
            create_json(fs, path, content)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(FileSystem, "create_json", create_or_crash)
            yield

    return inject_crash


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return scenarios.make_edge_case_network().write_tables(
        tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def snowy_tables(tmp_path_factory) -> str:
    return scenarios.make_snowy_network().write_tables(tmp_path_factory.mktemp("snowy"))


@pytest.fixture(scope="session")
def barren_tables(tmp_path_factory) -> str:
    return scenarios.make_empty_network().write_tables(
        tmp_path_factory.mktemp("barren")
    )


@pytest.fixture(scope="session")
def scrambled_tables(tmp_path_factory) -> str:
    return scenarios.make_fuzzed_network().write_tables(
        tmp_path_factory.mktemp("scrambled")
    )

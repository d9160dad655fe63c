"""Shared fixtures. The session time zone deliberately has daylight saving time and a half-hour offset."""

import os
import re
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tickframe.runtime import (
    MAX_BROADCAST_ROWS,
    MAX_SERIES_ROWS,
    SizeThreshold,
    build_session,
)
from tickframe.sources.tables import DatePartitionedTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tickframe tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture
def configure(spark) -> Iterator:
    """Override session settings or size thresholds for one test."""
    overridden_keys = []

    def set_conf(setting: SizeThreshold | str, value: object) -> None:
        key = setting.setting if isinstance(setting, SizeThreshold) else setting
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force small inputs through the code paths for long series and large lookups, without coalescing partitions."""
    configure(MAX_SERIES_ROWS, 30)
    configure(MAX_BROADCAST_ROWS, 2)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def written_shuffles(monkeypatch, capsys, configure) -> list[list[str]]:
    """Record the input columns of each shuffle in the query plans of ``DatePartitionedTable`` writes."""
    shuffles = []
    original_write = DatePartitionedTable._write

    def spy_write(table, df, mode):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
        )
        shuffles.extend(columns.split(", ") for columns in exchange_inputs)
        original_write(table, df, mode)

    configure("spark.sql.debug.maxToStringFields", 1_000)
    monkeypatch.setattr(DatePartitionedTable, "_write", spy_write)
    return shuffles

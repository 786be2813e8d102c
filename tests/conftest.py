"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from factwatch.cli import SESSION_SETTINGS
from factwatch.sources.files import Folder
from tests.awkward import generate_edge_case_tables
from tests.tables import SCHEMAS, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Differs from UTC and the business time zone, and has DST transitions in the tested dates.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(f"set TEST_DATA_DIR to the folder that holds {name}", returncode=2)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, [])
    return str(data_dir)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Inject a one-time failure after a table's files are written but before they are published."""

    def inject_failure(table_name: str, after_writes: int = 0) -> None:
        original_publish = Folder.publish_text
        attempts = []

        def publish_or_fail(folder: Folder, name: str, text: str) -> bool:
            if Path(folder.path).name == table_name:
                attempts.append(name)
                if len(attempts) == after_writes + 1:
                    raise InterruptedError("stopped by the test")
            return original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", publish_or_fail)

    return inject_failure

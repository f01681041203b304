"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from commerce_marts.sources.files import Folder
from commerce_marts.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_tables


class Stopped(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession without the library's defaults, so no job can depend on them.

    The session time zone is far from UTC and skipped midnight on 1 October 2023 (a DST gap).
    """
    spark_conf = {
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler is not worth its overhead for short jobs on a few rows.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Asuncion",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Hadoop spawns a process for each local file it creates, so checksum files are expensive.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # Share the codegen cache across all tests and their streaming queries.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small input tables that consist mostly of edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def database() -> str:
    """Return a catalog database name unique to the test."""
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def stop_at_move(monkeypatch):
    """Return a function that injects one crash before a file move whose target contains ``text``."""
    original_move = Folder.move
    monkeypatch.setattr("commerce_marts.sources.journal.ABANDONED_AFTER_SECONDS", 0)

    def inject_crash(text: str, skip: int = 0) -> None:
        match_counter = count()

        def failing_move(folder, source, target):
            if text in f"^{target}" and next(match_counter) == skip:
                raise Stopped(target)
            original_move(folder, source, target)

        monkeypatch.setattr(Folder, "move", failing_move)

    return inject_crash

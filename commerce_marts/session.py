"""Spark session setup, scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Jobs that load or rewrite data apply these while running, regardless of who created the session.
# A session that runs concurrent jobs should set them permanently, as ``build_session`` does.
JOB_SETTINGS = {
    # If a JSON object has duplicate keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Avoid a backward file seek for every number that the JSON source reads as a string.
    "spark.sql.json.enableExactStringParsing": "false",
    # Unlike the default INT96 encoding, this one has the statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **JOB_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for these jobs. ``master`` defaults to that of ``spark-submit``."""
    builder = SparkSession.builder.appName("commerce-marts")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, accessible to all executors.

    Local mode falls back to a temporary directory. A cluster must configure a shared directory,
    because node-local storage is not visible to other nodes and is lost if the node fails.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="commerce-marts-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back to avoid recomputation."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs can use cores left idle by others."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

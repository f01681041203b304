"""Read landed order files as rows of ``object_key``, ``uploaded_at`` and ``body``.

The landing zone is either a folder of JSON files or a table that already holds one file per row.
Spark's file listing skips empty files and files whose names start with ``_`` or ``.``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.operators.skew import LookupTable, spread
from commerce_marts.schemas import ORDER_DOCUMENT_SCHEMA, ORDER_FILES
from commerce_marts.sources.files import Folder
from commerce_marts.sources.tables import BYTES_PER_TRIGGER, read_table

# Takes distinct ``object_key`` rows and returns the matching files, skipping missing ones.
FetchFiles = Callable[[DataFrame], DataFrame]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order files table, repartitioned across all cores for parsing."""
    return spread(read_table(spark, data_dir, ORDER_FILES), "object_key")


def read_landing_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read all files under a folder recursively, keyed by relative path."""
    folder = Folder(spark, location)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return _to_order_files(reader.load(_escape_glob(folder.location)), folder)


def stream_landing_folder(
    spark: SparkSession, location: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Read the files under a folder as a stream that delivers each file once."""
    folder = Folder(spark, location)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_trigger
    )
    return _to_order_files(reader.load(_escape_glob(folder.location)), folder)


def fetch_from_table(files_df: DataFrame) -> FetchFiles:
    """Return a function that looks up object keys in a table of files.

    File bodies are shuffled only if the key set is large. A column-pruned scan first finds the
    upload time range of the requested files. The table is appended in time order, so the scan that
    reads the bodies can skip data outside that range.
    """

    def fetch(keys_df: DataFrame) -> DataFrame:
        matched_df = LookupTable(keys_df, "object_key").join(files_df, "left_semi")
        uploaded_micros = F.unix_micros("uploaded_at")
        bounds = matched_df.agg(F.min(uploaded_micros), F.max(uploaded_micros)).first()
        min_ts, max_ts = (
            F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in bounds
        )
        return matched_df.filter(F.col("uploaded_at").between(min_ts, max_ts))

    return fetch


def fetch_from_folder(spark: SparkSession, location: str) -> FetchFiles:
    """Return a function that reads the requested files on executors without listing the folder.

    Tasks read through Arrow, so the folder must be on a file system that Arrow supports. Keys that
    are not plain relative paths to files inside the folder are skipped.
    """
    uri = re.sub(r"\As3a:", "s3:", quote(Folder(spark, location).location, safe="/:@"))

    def fetch(keys_df: DataFrame) -> DataFrame:
        schema = "object_key string, uploaded_at timestamp, body binary"
        files_df = spread(keys_df, "object_key").mapInArrow(
            partial(_read_file_batches, uri), schema
        )
        return files_df.withColumn("body", F.col("body").cast("string"))

    return fetch


def read_order_arrays(spark: SparkSession, location: str) -> DataFrame:
    """Read order documents from a trusted JSON array file or folder with Spark's JSON source.

    Only the fields in use are parsed. Files are not validated as they are during a load: a
    malformed file fails the job with an error that names it. This runs much faster with
    ``session.JOB_SETTINGS``.
    """
    reader = spark.read.options(
        multiLine=True, mode="FAILFAST", pathGlobFilter="*.json"
    )
    return reader.json(_escape_glob(location), schema=ORDER_DOCUMENT_SCHEMA)


def _read_file_batches(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)
    for key in (key for batch in batches for key in batch["object_key"].to_pylist()):
        if "\0" in key or {"", ".", ".."} & set(key.split("/")):
            continue
        file_info = file_system.get_file_info(f"{root}/{key}")
        if file_info.is_file:
            with file_system.open_input_file(file_info.path) as file:
                row = {
                    "object_key": key,
                    "uploaded_at": file_info.mtime,
                    "body": file.read(),
                }
            yield pa.RecordBatch.from_pylist([row])


def _to_order_files(binary_files_df: DataFrame, folder: Folder) -> DataFrame:
    return binary_files_df.select(
        F.substr("path", F.lit(len(folder.path("")) + 1)).alias("object_key"),
        F.col("modificationTime").alias("uploaded_at"),
        F.col("content").cast("string").alias("body"),
    )


def _escape_glob(path: str) -> str:
    """Escape the characters that Spark would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)

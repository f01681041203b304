"""Shared helpers for corpus operators: reading text, keying rows and applying keep decisions."""

from __future__ import annotations

import gc
import os
import time
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.arrays import find_equal_runs, run_offsets
from commerce_marts.operators.skew import LookupTable
from commerce_marts.session import materialize, session_settings
from commerce_marts.sources.tables import table_path

# ASCII whitespace characters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each Arrow batch sent to Python has several off-heap copies, so Spark's 64 MB default is too large.
_SMALL_BATCH_CONF = {
    BATCH_BYTES_SETTING: str(4 * 1024**2),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Rows with a null id belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a non-null document key that is shared only by rows with the same id and text."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(text_or_empty()))
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage, using small Arrow batches for Python UDFs."""
    with session_settings(df.sparkSession, _SMALL_BATCH_CONF):
        return materialize(df, label)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes for the session, unless a limit is already configured.

    Use this for Python UDFs that are not materialized with :func:`stored` and so run lazily, when
    the caller triggers an action.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _SMALL_BATCH_CONF[BATCH_BYTES_SETTING])


def materialize_with_row_number(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` with a unique ``row_number`` that later task retries cannot change."""
    return stored(df.withColumn("row_number", F.monotonically_increasing_id()), label)


def first_by_id(*sort_cols: Column) -> Column:
    """Aggregate numbered rows to the first one by ``sort_cols``, then by id with nulls last."""
    id_is_null = F.col("doc_id").isNull().alias("no_id")
    return F.min(F.struct(*sort_cols, id_is_null, "doc_id", "row_key", "row_number"))


def apply_keep_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter out the rows of ``docs`` that ``decisions`` drops, preserving all columns.

    ``decisions`` must have ``row_key`` and ``kept``. Rows without a decision are kept. If duplicate
    rows are marked both kept and dropped, one copy is kept. Only keys with a dropped row are joined
    to the documents.
    """
    decisions_by_key = decisions.groupBy("row_key").agg(
        F.bool_or("kept").alias("some_stay"), F.bool_and("kept").alias("all_stay")
    )
    observation = Observation()
    dropped_keys = decisions_by_key.filter("NOT all_stay").observe(
        observation, F.count_if("some_stay").alias("repeated")
    )
    dropped_keys = LookupTable.stored(
        dropped_keys.drop("all_stay"), "row_key", "dropped"
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    kept_docs = dropped_keys.join(keyed_docs, "left_anti")
    if observation.get["repeated"]:
        duplicates = LookupTable(
            dropped_keys.table.filter("some_stay"), "row_key"
        ).join(keyed_docs, "left_semi")
        deduplicated = duplicates.groupBy("row_key").agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        kept_docs = kept_docs.unionByName(deduplicated)
    return kept_docs.select("row.*")


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of the shuffle files of materialized steps before the next step starts.

    Spark deletes them only after their plans are garbage collected, which can otherwise take 30
    minutes. The sleep is needed because Python reports released references to the JVM once a second.
    """
    gc.collect()
    time.sleep(1)
    spark._jvm.System.gc()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches at row boundaries into blocks of about ``block_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        for start, length in zip(*find_equal_runs(run_offsets(sizes) // block_bytes)):
            yield batch.slice(start, length)


def get_utf8_texts(block: pa.RecordBatch | pa.Table) -> list[bytes]:
    """Return the ``text`` column of an Arrow batch or table as raw UTF-8 bytes."""
    return block["text"].cast(pa.large_binary()).to_pylist()

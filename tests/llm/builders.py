"""Synthetic document builders and DuckDB comparison helpers for the corpus tests."""

from __future__ import annotations

import re
import zlib
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, sort_rows, rows_of

SYLLABLES = "ka lo mi nu pe ra si to vu za é ön".split()
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "row_number",
        "kept",
        "score",
        "size",
        "shard",
        "target",
        "statistics",
    ),
    *(
        "text_sha256",
        "node",
        "length",
        "offset",
        "chunk",
        "n_tokens",
        "block",
        "cell",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences deterministically from a seed."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + rng.choices(["", ",", "."], [16, 1, 2])[0] for word in words)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from texts (IDs from 0) or ``(id, text[, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array([(*row, "web")[2] for row in rows], pa.string()),
        "n_chars": pa.array(
            [row[1] and len(row[1]) or None for row in rows], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which an operator must neither read nor drop."""
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


LONG_TEXT = generate_text(1, 20_000)
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "web"),
    (3, " \t\n\v\f\r", "web"),
    (4, generate_text(4, 30), "books"),
    (4, generate_text(4, 30), "books"),
    (None, generate_text(5, 30), None),
    (None, generate_text(6, 30), "web"),
    (7, LONG_TEXT, "books"),
    (8, "x" * 40_000, ""),
    (9, "Ünï cöde \U0001f600 \x00 <s> </s> <|endoftext|> İ ǅ", "web"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blank and very long texts, duplicates and conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def split_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing ASCII letters only."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def get_python_plan_nodes(df: DataFrame) -> list[str]:
    """Return the physical plan nodes that run in Python rather than the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\w*(?:Python|Pandas|InArrow)\w*", plan)


def assert_matches_duckdb(result_df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that ``result_df`` matches a DuckDB query on the columns that the query returns."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for table in ("documents", "embeddings", "conversations"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql)
        assert_same_rows(
            rows_of(result_df, *expected.columns), sort_rows(expected.fetchall())
        )

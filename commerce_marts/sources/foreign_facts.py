"""Reader for externally written fact tables with schema drift between files.

A loader that infers types may write quantities as integers in one file and doubles in another, and
timestamps in nanoseconds. Spark's Parquet reader supports neither, so tasks decode these files
with Arrow and cast the columns. This is intended for a one-time migration into a warehouse.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType, StringType, StructField, StructType

from commerce_marts.schemas import EXTRA_FIELDS_COL, MONTH_KEYS, TABLE_SCHEMAS
from commerce_marts.sources.warehouse import Warehouse


def read_external_facts(source: Warehouse, table: str) -> DataFrame:
    """Read a fact table in the standard schema, with extras as strings in ``EXTRA_FIELDS_COL``."""
    files = source.data_files(table).select(*MONTH_KEYS, "content")
    extras_field = StructField(EXTRA_FIELDS_COL, MapType(StringType(), StringType()))
    schema = StructType([*TABLE_SCHEMAS[table], extras_field])
    return files.mapInArrow(
        partial(_read_conformed_batches, to_arrow_schema(schema)), schema
    )


def _open_parquet_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pq.ParquetFile, dict[str, str]]]:
    """Yield each Parquet file with its partition values."""
    for batch in batches:
        for file_row in batch.to_pylist():
            yield pq.ParquetFile(pa.BufferReader(file_row.pop("content"))), file_row


def _read_conformed_batches(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    *standard_fields, extras_field = schema
    for parquet_file, partition_values in _open_parquet_files(batches):
        for batch in parquet_file.iter_batches():
            extra_names = [
                name for name in batch.schema.names if name not in schema.names[:-1]
            ]
            columns = [
                _conform_column(batch, field, partition_values)
                for field in standard_fields
            ]
            yield pa.record_batch(
                [*columns, _to_map_array(batch, extra_names, extras_field.type)],
                schema=schema,
            )


def _to_map_array(
    batch: pa.RecordBatch, names: list[str], map_type: pa.DataType
) -> pa.Array:
    if not names:
        return pa.nulls(len(batch), map_type)
    string_table = pa.table(
        {
            name: _conform_column(batch, pa.field(name, pa.string()), {})
            for name in names
        }
    )
    non_null_entries = [
        [entry for entry in row.items() if entry[1] is not None]
        for row in string_table.to_pylist()
    ]
    return pa.array(non_null_entries, map_type)


def _conform_column(
    batch: pa.RecordBatch, field: pa.Field, partition_values: dict[str, str]
) -> pa.Array:
    if field.name in partition_values or field.name not in batch.schema.names:
        return pa.repeat(
            pa.scalar(partition_values.get(field.name), field.type), len(batch)
        )
    values = batch[field.name]
    if pa.types.is_nested(values.type):
        to_json = partial(
            json.dumps, separators=(",", ":"), ensure_ascii=False, default=str
        )
        values = pa.array(
            [None if value is None else to_json(value) for value in values.to_pylist()]
        )
    return values.cast(field.type, safe=False)

"""Schema evolution: mapping the extra fields added by producers to fact table columns.

A column takes its field's name unless that collides case-insensitively with another column, which
most engines cannot distinguish. The ``field_columns`` table stores the mappings so all loads agree.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.columns import quoted
from commerce_marts.operators.census import count_non_null_by_column, union_with_label
from commerce_marts.operators.drift import NAME_COLLISION_PREFIX
from commerce_marts.schemas import FACT_TABLES, EXTRA_FIELDS_COL, TABLE_SCHEMAS
from commerce_marts.sources.warehouse import Change, Warehouse

FIELD_COLUMNS = "field_columns"
# Caps schema growth when a producer uses data values as keys. Once a table has this many extra
# columns, a row's remaining fields are stored as a JSON object in ``EXTRA_FIELDS_COL``.
MAX_FURTHER_COLUMNS = 5_000


def expand_extra_fields(
    change: Change, facts: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Expand each table's ``EXTRA_FIELDS_COL`` map into one column per populated field.

    New column mappings are recorded as part of ``change``.
    """
    mappings = _read_column_mappings(change.warehouse)
    expanded = {}
    new_records = []
    for table, rows in facts.items():
        fields = _select_candidate_fields(rows, mappings[table])
        new_columns = _assign_new_columns(table, fields, mappings[table])
        new_records += [
            {"table_name": table, "field": field, "column_name": new_columns[field]}
            for field in new_columns
        ]
        expanded[table] = _spread(rows, table, fields, mappings[table] | new_columns)
    if new_records:
        new_mappings_df = change.warehouse.spark.createDataFrame(
            pa.Table.from_pylist(new_records)
        )
        change.append(FIELD_COLUMNS, new_mappings_df.coalesce(1))
    return expanded


def count_populated_fields(warehouse: Warehouse) -> DataFrame:
    """Count ``filled_rows`` per ``table_name`` and ``column_name``, using source field names."""
    mappings = _read_column_mappings(warehouse)
    counts = {}
    for table in FACT_TABLES:
        rows = warehouse.facts(table, all_columns=True)
        counts[table] = count_non_null_by_column(
            rows.select(*TABLE_SCHEMAS[table].names)
        )
        if mappings[table]:
            field_names = F.explode(
                _populated_field_names(set(rows.columns), mappings[table])
            ).alias("column_name")
            counts[table] = counts[table].union(
                rows.select(field_names).groupBy("column_name").count()
            )
    return union_with_label("table_name", counts)


def _populated_field_names(
    stored_columns: Collection[str], mapping: Mapping[str, str]
) -> Column:
    """List a row's populated extra fields via JSON, which is cheaper for thousands of sparse columns."""
    field_cols = (
        F.col(quoted(name)).alias(field)
        for field, name in mapping.items()
        if name in stored_columns
    )
    json_objects = [F.to_json(F.struct(*field_cols), {"ignoreNullFields": "true"})]
    if EXTRA_FIELDS_COL in stored_columns:
        json_objects.append(F.coalesce(EXTRA_FIELDS_COL, F.lit("{}")))
    return F.concat(*map(F.json_object_keys, json_objects))


def _read_column_mappings(warehouse: Warehouse) -> dict[str, dict[str, str]]:
    mappings = {table: {} for table in FACT_TABLES}
    if warehouse.has_table(FIELD_COLUMNS):
        for table, field, column in warehouse.read(FIELD_COLUMNS).collect():
            mappings[table][field] = column
    return mappings


def _select_candidate_fields(rows: DataFrame, mapping: Mapping[str, str]) -> list[str]:
    """Return populated fields, mapped first, then by frequency, up to one over the column limit."""
    field_counts = (
        rows.select(F.explode(F.map_keys(EXTRA_FIELDS_COL)).alias("field"))
        .groupBy("field")
        .count()
    )
    ranked_fields = field_counts.orderBy(
        ~F.col("field").isin(list(mapping)), F.desc("count"), "field"
    )
    return [field for field, _ in ranked_fields.take(MAX_FURTHER_COLUMNS + 1)]


def _assign_new_columns(
    table: str, fields: Sequence[str], mapping: Mapping[str, str]
) -> dict[str, str]:
    used_names = set(
        map(
            _casefold_name,
            (*TABLE_SCHEMAS[table].names, EXTRA_FIELDS_COL, *mapping.values()),
        )
    )
    unmapped_fields = [field for field in fields if field not in mapping]
    new_columns = {}
    for field in unmapped_fields[: MAX_FURTHER_COLUMNS - len(mapping)]:
        column = field
        while _casefold_name(column) in used_names:
            column = NAME_COLLISION_PREFIX + column
        used_names.add(_casefold_name(column))
        new_columns[field] = column
    return new_columns


def _casefold_name(name: str) -> str:
    return name.upper().casefold()


def _spread(
    rows: DataFrame, table: str, fields: Sequence[str], mapping: Mapping[str, str]
) -> DataFrame:
    mapped_fields = [field for field in fields if field in mapping]
    extra_cols = [
        F.col(EXTRA_FIELDS_COL)[field].alias(mapping[field]) for field in mapped_fields
    ]
    if len(mapped_fields) < len(fields):
        overflow = F.map_filter(
            EXTRA_FIELDS_COL, lambda field, _: ~field.isin(mapped_fields)
        )
        extra_cols.append(
            F.when(F.size(overflow) > 0, F.to_json(overflow)).alias(EXTRA_FIELDS_COL)
        )
    return rows.select(*TABLE_SCHEMAS[table].names, *extra_cols)

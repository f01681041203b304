"""Fully quoted CSV that writes null as an unquoted empty field and an empty string as ``""``.

Spark's CSV writer does not distinguish the two with ``quoteAll``, so records are formatted as text.
Each output is a single file, so use this only for reports whose size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from commerce_marts.functions.columns import quoted

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

_QUOTED_FIELD_PATTERN = '(?:"[^"]*+")++'
_RECORD_PATTERN = f"(?:{_QUOTED_FIELD_PATTERN}|,)++"


def write_quoted_csv(
    df: DataFrame, order_by: Sequence[Column | str], output_dir: str
) -> None:
    """Write a header and the sorted rows to a single UTF-8 file in a new directory."""
    header = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("position"),
        _format_csv_record([F.lit(name) for name in df.columns]),
    )
    records = df.select(
        F.row_number().over(Window.orderBy(*order_by)),
        _format_csv_record(list(map(_cast_to_string, df.schema))),
    )
    sorted_df = header.union(records).coalesce(1).sortWithinPartitions("position")
    sorted_df.drop("position").write.text(output_dir)


def read_csv_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the raw records of fully quoted CSV files, numbered from 0 starting at the header.

    Each row also includes the first field's value and the counts of quoted and null fields.
    """
    records = spark.read.text(paths, wholetext=True).select(
        F.regexp_replace("_metadata.file_name", r"\.csv\z", "").alias("file_name"),
        F.posexplode(F.regexp_extract_all("value", F.lit(_RECORD_PATTERN), 0)).alias(
            "position", "record"
        ),
    )
    first_field = F.regexp_substr("record", F.lit(rf"\A{_QUOTED_FIELD_PATTERN}"))
    unquoted = F.replace(
        F.substr(first_field, F.lit(2), F.length(first_field) - 2),
        F.lit('""'),
        F.lit('"'),
    )
    quoted_field_count = F.regexp_count("record", F.lit(_QUOTED_FIELD_PATTERN))
    delimiter_count = F.length(F.regexp_replace("record", _QUOTED_FIELD_PATTERN, ""))
    return records.select(
        "file_name",
        F.col("position").cast("bigint").alias("record_number"),
        "record",
        unquoted.alias("first_field"),
        quoted_field_count.alias("quoted_fields"),
        (delimiter_count + 1 - quoted_field_count).alias("null_fields"),
    )


def _cast_to_string(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, TimestampNTZType):
        # ``date_format`` converts via the session time zone, where midnight may fall in a DST gap.
        return F.nullif(
            F.to_csv(F.struct(value), {"timestampNTZFormat": TIMESTAMP_FORMAT}),
            F.lit(""),
        )
    return value.cast("string")


def _format_csv_record(values: Sequence[Column]) -> Column:
    quote = F.lit('"')
    fields = (
        F.concat(quote, F.replace(value, quote, F.lit('""')), quote) for value in values
    )
    return F.array_join(F.array(*fields), ",", "").alias("record")

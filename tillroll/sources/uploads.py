"""Parse raw text uploads, cast them to the declared schema and flag valid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillroll.functions.text import is_blank
from tillroll.operators.standardize import apply_types
from tillroll.schemas import TRANSACTION

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def convert_staging(df: DataFrame, schema: StructType = TRANSACTION) -> DataFrame:
    """Cast a string-typed upload to ``schema`` without dropping rows.

    Values that fail to cast become null, and their columns are listed in ``failed_columns``. Blank
    values become null but do not count as failures. A row is ``accepted`` if its transaction ID is
    non-null after casting.
    """
    cast_columns = sorted(
        field.name for field in schema if not isinstance(field.dataType, StringType)
    )
    cast_failures = [
        F.when(F.isnull(name) & ~is_blank(F.col("_text")[name]), name)
        for name in cast_columns
    ]
    return (
        apply_types(df.withColumn("_text", F.struct(*cast_columns)), schema)
        .withColumns(
            {
                "failed_columns": F.concat_ws(",", *cast_failures),
                "accepted": F.isnotnull("transaction_id"),
            }
        )
        .drop("_text")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, or return null if its quoting is invalid."""
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(fields, _unquote)
    )


def parse_csv_lines(
    lines_df: DataFrame,
    text_column: str = "line_text",
    schema: StructType = TRANSACTION,
) -> DataFrame:
    """Parse each CSV line independently and classify it in ``line_status``.

    The status is ``malformed``, ``header``, ``no_id`` or ``accepted``; only the last two have
    parsed values. Spark's CSV reader is not used because it silently repairs stray quotes, which
    would let a malformed line through with its values in the wrong columns.
    """
    fields = F.col("_fields")
    non_data_status = F.when(
        fields.isNull() | (F.size(fields) != len(schema)), "malformed"
    ).when(fields == F.lit(schema.names), "header")
    value_columns = {
        name: F.expr(
            f"if(_not_data IS NULL AND _fields[{i}] != '', _fields[{i}], NULL)"
        )
        for i, name in enumerate(schema.names)
    }
    parsed_df = (
        lines_df.withColumn("_fields", _split_fields(F.col(text_column)))
        .withColumn("_not_data", non_data_status)
        .withColumns(value_columns)
    )
    status_sql = (
        "coalesce(_not_data, nvl2(transaction_id, 'accepted', 'no_id')) AS line_status"
    )
    passthrough_columns = [name for name in lines_df.columns if name != text_column]
    return apply_types(parsed_df, schema).select(
        *passthrough_columns, F.expr(status_sql), *schema.names
    )

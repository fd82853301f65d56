"""Row-level cleaning: label standardisation, date parsing and PII masking."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillroll.config import DATE_FORMATS, DEFAULT_RULES, CurationRules
from tillroll.functions.dates import parse_timestamp
from tillroll.functions.numbers import convert_text
from tillroll.functions.privacy import mask, resolve_salt
from tillroll.functions.text import (
    is_blank,
    standard_category,
    standard_label,
    standard_product_name,
)
from tillroll.operators.frames import quoted
from tillroll.schemas import ID_COLUMNS, PII_COLUMNS, TEXT

LABEL_COLUMNS = ("city", "payment_method", "payment_status")


def apply_types(rows: DataFrame, schema: Iterable[StructField]) -> DataFrame:
    """Cast columns to the schema's non-string types; invalid values, including NaN, become null.

    Ids declared as strings are preserved verbatim, except that blank ids become null.
    """
    source_types = {field.name: field.dataType for field in rows.schema}
    conversions = {}
    for field in schema:
        if field.name not in source_types:
            continue
        name, target_type = field.name, field.dataType
        value = F.col(quoted(name))
        if target_type == TEXT and name in ID_COLUMNS:
            conversions[name] = F.when(~is_blank(value.cast(TEXT)), value.cast(TEXT))
        elif source_types[name] == TEXT != target_type:
            conversions[name] = convert_text(value, target_type)
        elif target_type not in (TEXT, source_types[name]):
            conversions[name] = value.try_cast(target_type)
    return rows.withColumns(conversions) if conversions else rows


def standardize_labels(
    rows: DataFrame, rules: CurationRules = DEFAULT_RULES
) -> DataFrame:
    """Standardise the category, city and payment label columns, where present."""
    labels = {
        name: standard_label(F.col(name))
        for name in LABEL_COLUMNS
        if name in rows.columns
    }
    if "category" in rows.columns:
        labels["category"] = standard_category(
            F.col("category"), rules.category_aliases
        )
    return rows.withColumns(labels)


def normalize_product_names(rows: DataFrame) -> DataFrame:
    """Standardise the optional ``product_name`` column, adding it as null if the feed omits it."""
    if "product_name" not in rows.columns:
        return rows.withColumn("product_name", F.lit(None).cast("string"))
    return rows.withColumn("product_name", standard_product_name(F.col("product_name")))


def parse_dates(rows: DataFrame, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Parse ``transaction_date`` as a timestamp; invalid strings become null and rows are kept."""
    raw_date = F.col("transaction_date")
    is_string = rows.schema["transaction_date"].dataType == TEXT
    parsed = (
        parse_timestamp(raw_date, formats)
        if is_string
        else raw_date.cast("timestamp_ntz")
    )
    return rows.withColumn("transaction_date", parsed)


def mask_personal_data(
    rows: DataFrame, salt: str | None = None, columns: Sequence[str] = PII_COLUMNS
) -> DataFrame:
    """Replace each PII column with ``<column>_masked``.

    The salt comes from the argument or the environment, and is required only if PII columns exist.
    """
    pii_columns = [name for name in columns if name in rows.columns]
    if not pii_columns:
        return rows
    resolved_salt = resolve_salt(salt)
    masks = {
        f"{name}_masked": mask(F.col(quoted(name)), resolved_salt)
        for name in pii_columns
    }
    return rows.withColumns(masks).drop(*pii_columns)

"""Schemas and column names for the input and output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
AMOUNT = DecimalType(14, 4)
TEXT = StringType()


def _build_fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


# Transaction schema, in the column order of the CSV exports.
TRANSACTION = StructType(
    _build_fields(
        transaction_id=INTEGER,
        customer_id=INTEGER,
        customer_name=TEXT,
        product_id=INTEGER,
        product_name=TEXT,
        price=AMOUNT,
        quantity=INTEGER,
        transaction_date=TEXT,
        city=TEXT,
        category=TEXT,
        payment_method=TEXT,
        discount=AMOUNT,
        email=TEXT,
        phone=TEXT,
        payment_status=TEXT,
    )
)

# Numeric columns used in calculations. Id columns may be of any comparable type.
MEASURES = tuple(TRANSACTION[name] for name in ("price", "quantity", "discount"))

# Source feed schema: a transaction with its row number and arrival time.
FEED = StructType(
    _build_fields(row_no=INTEGER)
    + TRANSACTION.fields
    + _build_fields(order_note=TEXT, received_at=TimestampNTZType())
)

PRODUCT = StructType(
    _build_fields(product_id=INTEGER, product_name=TEXT, category=TEXT, price=AMOUNT)
)

ID_COLUMNS = ("transaction_id", "customer_id", "product_id")
ID_TYPES = {"bigint": INTEGER, "string": TEXT}


def with_id_type(schema: StructType, id_type: str) -> StructType:
    """Return the schema with its id columns set to the given type from ``ID_TYPES``."""
    type_overrides = {
        name: ID_TYPES[id_type] for name in ID_COLUMNS if name in schema.names
    }
    return StructType(
        _build_fields(
            **{field.name: field.dataType for field in schema} | type_overrides
        )
    )


# Input table names for a run. Workbook sheets use the same names.
CATALOG_TABLE = "product_details"
FEED_TABLES = ("retail_data1", "retail_data2")

# An input fails validation if any of these columns is missing.
REQUIRED_FEED_COLUMNS = tuple(
    name for name in TRANSACTION.names if name != "product_name"
)
REQUIRED_COLUMNS = {
    CATALOG_TABLE: tuple(PRODUCT.names),
    **dict.fromkeys(FEED_TABLES, REQUIRED_FEED_COLUMNS),
}

# Personally identifiable information (PII), which jobs never output unmasked.
PII_COLUMNS = ("customer_name", "email", "phone")

# Rows are loaded by feed, then by row number. "First" always refers to this order.
LOAD_ORDER = ("feed", "row_no")

# Lineage metadata that describes a row's source rather than the sale.
PROVENANCE_COLUMNS = (*LOAD_ORDER, "received_at")

# Internal columns added during curation, so feeds must not contain them.
RESERVED_COLUMNS = ("feed", "catalog", "price_source")

# Columns that identify a sale regardless of its transaction id.
BUSINESS_KEY = ("customer_id", "product_id", "transaction_date", "quantity", "price")

# Columns of the curated table, in output order.
CURATED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "product_name_trans",
    "price",
    "quantity",
    "transaction_date",
    "city",
    "category_trans",
    "payment_method",
    "discount",
    "payment_status",
    "customer_name_masked",
    "email_masked",
    "phone_masked",
    "product_name_prod",
    "category_prod",
    "product_name_standardized",
    "revenue",
    "cost_ratio",
    "total_cost",
    "profit",
    "profit_margin_pct",
    "transaction_year",
    "transaction_month",
    "transaction_week",
    "day_of_week",
    "discount_rate",
)

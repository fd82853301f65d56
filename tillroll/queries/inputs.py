"""Input readers shared by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frames import union_feeds
from tillroll.operators.validation import validate_inputs
from tillroll.plans.curation import (
    curate,
    curate_without_medians,
    parse_and_deduplicate,
)
from tillroll.schemas import CATALOG_TABLE, FEED_TABLES, PII_COLUMNS
from tillroll.sources.tables import read_table, read_tables
from tillroll.storage import join_path, create_scratch_folder

STAGING_TABLE = "retail_staging"
CSV_LINES_TABLE = "retail_csv_lines"
WORKBOOKS_TABLE = "retail_workbooks"
UPDATES_TABLE = "product_updates"

# The curated table with amounts kept as decimals, so that reports can compute exact results.
EXACT_OUTPUT = "curated_exact"


def feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the transaction feeds in load order, keyed by table name."""
    return read_tables(spark, data_dir, FEED_TABLES)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw product catalog."""
    return read_table(spark, data_dir, CATALOG_TABLE)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of uploaded workbooks."""
    return read_table(spark, data_dir, WORKBOOKS_TABLE)


def read_run_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the feeds and the catalog, keyed by table name."""
    return read_tables(spark, data_dir, [*FEED_TABLES, CATALOG_TABLE])


def read_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the feeds without validating or cleaning them."""
    return union_feeds(feeds(spark, data_dir).values())


def checked(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the unioned feeds and the catalog, raising an error if they fail validation."""
    tables = read_run_tables(spark, data_dir)
    catalog_df = tables.pop(CATALOG_TABLE)
    validate_inputs(tables, catalog_df)
    return union_feeds(tables.values()), catalog_df


def sales(
    spark: SparkSession,
    data_dir: str,
    curated_dir: str | None = None,
    *,
    medians: bool = True,
) -> DataFrame:
    """Return curated rows for reporting, with exact amounts and no PII, so no salt is needed.

    Rows are read from ``curated_dir`` (an output directory of ``curated_transactions``) if given,
    and otherwise built from the feeds. Reports that do not use prices can set ``medians=False``
    to save one pass over the data.
    """
    if curated_dir:
        return spark.read.parquet(join_path(curated_dir, EXACT_OUTPUT))
    feeds_df, catalog_df = checked(spark, data_dir)
    curate_fn = curate if medians else curate_without_medians
    return curate_fn(feeds_df.drop(*PII_COLUMNS), catalog_df)


def read_purchases(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Read purchases, including their customer, product, quantity and date.

    Uses the stored :func:`sales` if ``curated_dir`` is given, otherwise the deduplicated raw feeds.
    """
    if curated_dir:
        return sales(spark, data_dir, curated_dir)
    return parse_and_deduplicate(read_raw_feeds(spark, data_dir))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or create a scratch directory if none is given."""
    return output_dir or create_scratch_folder(spark, "output")

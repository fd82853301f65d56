"""Transform the unioned raw feeds into the curated table: one clean, enriched row per transaction."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, CurationRules
from tillroll.functions.money import total
from tillroll.operators.catalog import UNMATCHED_CONDITION, resolve_products
from tillroll.operators.dedup import VALID_QUANTITY, deduplicate_transactions
from tillroll.operators.frames import cast_to_double, data_columns, quoted
from tillroll.operators.imputation import fill_from_catalog, impute_prices
from tillroll.operators.metrics import EXACT_METRICS, add_calendar, add_metrics
from tillroll.operators.places import (
    ROW_POSITION,
    split_by_position,
    materialize_with_positions,
)
from tillroll.operators.profiling import count_null_cells
from tillroll.operators.standardize import (
    mask_personal_data,
    normalize_product_names,
    parse_dates,
    standardize_labels,
)
from tillroll.schemas import (
    CURATED_COLUMNS,
    LOAD_ORDER,
    PROVENANCE_COLUMNS,
    RESERVED_COLUMNS,
)
from tillroll.storage import materialize

log = logging.getLogger(__name__)

CURATED_OUTPUT = "curated"

# Internal columns, excluded from published outputs.
WORKING_COLUMNS = (*PROVENANCE_COLUMNS, *RESERVED_COLUMNS)


def parse_and_deduplicate(
    rows: DataFrame, rules: CurationRules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Parse dates and keep the first valid record of each transaction.

    Parsing comes first because timestamps are cheaper to shuffle than strings, and because pushdown
    of a later date filter then stops at the shuffle instead of repeating the parsing.
    """
    return deduplicate_transactions(parse_dates(rows, rules.date_formats), scope)


def standardize(
    rows: DataFrame, salt: str | None = None, rules: CurationRules = DEFAULT_RULES
) -> DataFrame:
    """Standardise labels and product names, and mask PII."""
    return (
        rows.transform(standardize_labels, rules)
        .transform(normalize_product_names)
        .transform(mask_personal_data, salt)
    )


def enrich(cleaned: DataFrame, rules: CurationRules = DEFAULT_RULES) -> DataFrame:
    """Add catalogue attributes, financial metrics and calendar fields to cleaned rows."""
    return (
        cleaned.transform(resolve_products)
        .transform(add_metrics, rules)
        .transform(add_calendar)
    )


def clean(
    rows: DataFrame,
    products: DataFrame,
    salt: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate transactions, impute prices, standardise labels and pseudonymise PII.

    Median prices are computed over all raw rows, including those later dropped. Deduplication is
    the only full-row shuffle; string and price transformations run after it on the remaining rows.
    """
    imputed = impute_prices(
        parse_and_deduplicate(rows, rules, scope),
        products,
        evidence=rows,
        scope=scope,
        fill_all=rules.fill_all_prices,
    )
    return standardize(imputed, salt, rules)


def curate(
    rows: DataFrame,
    products: DataFrame,
    salt: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Clean and enrich rows. Amounts stay exact decimals until :func:`select_output_columns`."""
    return enrich(clean(rows, products, salt, rules, scope), rules)


def curate_without_medians(
    rows: DataFrame,
    products: DataFrame,
    salt: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Like :func:`curate`, but leave prices null if they cannot be filled from the catalogue.

    No row then depends on other transactions, so the input can be split into arbitrary batches.
    """
    imputed = fill_from_catalog(parse_and_deduplicate(rows, rules), products)
    return enrich(standardize(imputed, salt, rules), rules)


def stored(sales: DataFrame) -> DataFrame:
    """Drop internal columns and materialise the curated rows for reuse across outputs."""
    return materialize(sales.drop(*WORKING_COLUMNS), "sales")


def curate_and_store(
    rows: DataFrame,
    products: DataFrame,
    salt: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the result of :func:`curate` followed by :func:`stored`, without a full-row shuffle.

    Every valid row is curated and materialised within its input partition. Deduplication then uses
    only the ids and the load order to find the first record of each transaction.
    """
    valid_rows = parse_dates(rows.filter(VALID_QUANTITY), rules.date_formats)
    imputed = impute_prices(
        valid_rows, products, evidence=rows, fill_all=rules.fill_all_prices
    )
    unused_columns = [name for name in WORKING_COLUMNS if name not in LOAD_ORDER]
    enriched = materialize_with_positions(
        enrich(standardize(imputed, salt, rules), rules).drop(*unused_columns), "sales"
    )
    deduplicated, _ = split_by_position(enriched, deduplicate_transactions(enriched))
    return deduplicated.drop(ROW_POSITION, *LOAD_ORDER)


def select_output_columns(sales: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the scope, curated and extra feed columns in order, casting exact metrics to double."""
    leading_columns = [*scope, *CURATED_COLUMNS]
    extra_columns = [
        name
        for name in sales.columns
        if name not in (*leading_columns, *WORKING_COLUMNS)
    ]
    return cast_to_double(
        sales.selectExpr(*leading_columns, *map(quoted, extra_columns)), *EXACT_METRICS
    )


def report_unmatched(enriched: DataFrame) -> int:
    """Count the rows with no product name in the catalogue, and log a warning if there are any."""
    unmatched_count = enriched.filter(UNMATCHED_CONDITION).count()
    if unmatched_count:
        log.warning("%d rows have no product name in the catalogue", unmatched_count)
    return unmatched_count


def compute_audit_metrics(
    rows: DataFrame, sales: DataFrame, rules: CurationRules = DEFAULT_RULES
) -> dict:
    """Compute audit metrics from raw ``rows`` and materialised ``sales``, and log any warnings."""
    columns = data_columns(rows)
    count_exprs = ["count(*)", f"count_if({VALID_QUANTITY})", "count_if(price IS NULL)"]
    totals = rows.agg(*map(F.expr, count_exprs), total(count_null_cells(columns)))
    loaded_count, valid_count, missing_price_count, null_count = totals.first()
    cell_count = loaded_count * len(columns)
    cleaned_count = sales.count()
    unmatched_count = report_unmatched(sales)
    metrics = {
        "rows_loaded": loaded_count,
        "rows_cleaned": cleaned_count,
        "missing_prices": missing_price_count,
        "invalid_quantities": loaded_count - valid_count,
        "duplicates_removed": valid_count - cleaned_count,
        "unmatched_rows": unmatched_count,
        "null_pct": 100 * null_count / cell_count if cell_count else None,
        "null_warning": 100 * null_count > rules.null_warning_pct * cell_count,
        "unmatched_warning": unmatched_count > 0,
    }
    log.info("Cleaning: %s", metrics)
    if metrics["null_warning"]:
        log.warning("%.2f%% of the feeds' cells are null", metrics["null_pct"])
    return metrics

"""Update the curated table incrementally by merging deliveries instead of rebuilding it."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, CurationRules
from tillroll.operators.dedup import repartition_by_id_range, keep_first
from tillroll.operators.frames import join_lookup, union_by_name, union_feeds
from tillroll.operators.imputation import (
    compute_fallback_prices,
    fill_from_medians,
    price_histogram,
)
from tillroll.operators.metrics import add_metrics
from tillroll.operators.profiling import content_fingerprint
from tillroll.operators.validation import (
    REUSED_DELIVERY_ID,
    InvalidInputError,
    validate_inputs,
)
from tillroll.plans.curation import curate_without_medians, select_output_columns
from tillroll.schemas import AMOUNT, LOAD_ORDER
from tillroll.session import run_concurrently
from tillroll.sinks import audit
from tillroll.sinks.merge_table import MergeTable, keep_earliest
from tillroll.storage import (
    join_path,
    list_completed_versions,
    materialize,
    scratch_scope,
    write_table,
)

log = logging.getLogger(__name__)

DELIVERY_AUDIT = {
    "delivery_id": "string",
    "fingerprint": "string",
    "run_status": "string",
    "error": "string",
    "rows_loaded": "bigint",
    "rows_inserted": "bigint",
    "rows_replaced": "bigint",
    "run_timestamp": "string",
}


class IncrementalLoad:
    """A persisted curated table that always matches a full rebuild of all merged deliveries.

    The folder contains the following tables, each with one version per delivery:

    * ``transactions``: the first valid row of each transaction, before median imputation;
    * ``price_counts`` and ``fallbacks``: the cumulative price histogram and its medians;
    * ``median_priced``: the few transactions that need a median price, using the current medians;
    * ``audit``: the delivery's audit record. It is written last and commits the version.

    A merge writes only the delivery's rows and those whose median changed, never the full history.
    Every delivery must list the same feeds in the same order, and the catalogue must not change.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.transactions = MergeTable(
            spark, join_path(folder, "transactions"), ["transaction_id"]
        )
        self.median_priced = MergeTable(
            spark, join_path(folder, "median_priced"), ["transaction_id"]
        )
        self._audit_folder = join_path(folder, audit.AUDIT_OUTPUT)

    def merge(
        self,
        delivery_id: str,
        feeds: Mapping[str, DataFrame],
        products: DataFrame,
        salt: str | None = None,
        rules: CurationRules = DEFAULT_RULES,
    ) -> bool:
        """Merge a delivery, and return whether it was new.

        Replays are idempotent: they are merged again without changing rows or double-counting
        prices. An existing id with different content is rejected. A failed delivery is recorded
        under ``failed_deliveries`` and leaves the table unchanged.
        """
        version = self._next_version()
        try:
            validate_inputs(feeds, products)
            raw_rows = union_feeds(feeds.values())
            fingerprint = content_fingerprint(union_by_name([raw_rows, products]))
            previous_audit = (
                self.audits().filter(F.col("delivery_id") == delivery_id).first()
            )
            if previous_audit and previous_audit.fingerprint != fingerprint:
                raise InvalidInputError(REUSED_DELIVERY_ID, delivery_id)
            new_price_counts = price_histogram(
                raw_rows.limit(0) if previous_audit else raw_rows, products
            )
            with scratch_scope(self.spark):
                counts = self._apply(
                    version, raw_rows, products, new_price_counts, salt, rules
                )
        except Exception as error:
            failure = self._record(
                delivery_id, audit.FAILED, error=audit.describe(error)
            )
            failure.write.mode("append").json(
                join_path(self.folder, "failed_deliveries")
            )
            raise
        status = audit.REPEATED if previous_audit else audit.SUCCESS
        log.info("Delivery %s: %s, %s", delivery_id, status, counts)
        record = self._record(delivery_id, status, fingerprint=fingerprint, **counts)
        audit.write_audit(record, self._audit_folder, f"version={version}")
        return not previous_audit

    def read(self) -> DataFrame:
        """Return the curated table as of the last committed delivery."""
        version = self._next_version()
        if not version:
            raise LookupError(f"No delivery has been merged into {self.folder}")
        priced = self.transactions.read(before=version).filter("price IS NOT NULL")
        imputed = (
            self.median_priced.read(before=version).filter("_current").drop("_current")
        )
        return select_output_columns(priced.unionByName(imputed).drop("category"))

    def audits(self) -> DataFrame:
        """Return one audit record per merged delivery, excluding replays."""
        versions = range(self._next_version())
        paths = [
            join_path(self._audit_folder, f"version={version}") for version in versions
        ]
        records = audit.read_records(self.spark, paths, DELIVERY_AUDIT)
        return records.filter(F.col("run_status") == audit.SUCCESS)

    def _next_version(self) -> int:
        return len(list_completed_versions(self.spark, self._audit_folder, "version"))

    def _record(self, delivery_id: str, status: str, **values: object) -> DataFrame:
        return audit.audit_record(
            self.spark,
            DELIVERY_AUDIT,
            delivery_id=delivery_id,
            run_status=status,
            **values,
        )

    def _stored(self, table: str, version: int) -> DataFrame:
        return self.spark.read.parquet(
            join_path(self.folder, table, f"version={version}")
        )

    def _store(self, table: str, version: int, df: DataFrame) -> DataFrame:
        return write_table(df, join_path(self.folder, table), f"version={version}")

    def _apply(
        self,
        version: int,
        raw_rows: DataFrame,
        products: DataFrame,
        new_price_counts: DataFrame,
        salt: str | None,
        rules: CurationRules,
    ) -> dict[str, int]:
        # Medians are grouped by the raw category, so store that value as well.
        with_raw_category = repartition_by_id_range(raw_rows).withColumn(
            "_typed_category", F.col("category")
        )
        incoming = curate_without_medians(
            with_raw_category, products, salt, rules
        ).withColumnRenamed("_typed_category", "category")
        merge_strategy = keep_earliest(LOAD_ORDER)
        _, fallbacks, rows_loaded = run_concurrently(
            self.spark,
            [
                lambda: self.transactions.merge(
                    version, incoming, merge_strategy, recall=LOAD_ORDER
                ),
                lambda: self._update_medians(version, new_price_counts, rules),
                raw_rows.count,
            ],
        )
        changes = self.transactions.changes(version)
        imputed = fill_from_medians(
            self._to_restate(version, changes, fallbacks), fallbacks
        )
        self.median_priced.merge(
            version, add_metrics(imputed, rules), recall=["_current"]
        )

        added_count, replaced_count = changes.selectExpr(
            "count_if(change = 'added')", "count_if(change = 'retired')"
        ).first()
        return {
            "rows_loaded": rows_loaded,
            "rows_inserted": added_count - replaced_count,
            "rows_replaced": replaced_count,
        }

    def _update_medians(
        self, version: int, price_counts: DataFrame, rules: CurationRules
    ) -> DataFrame:
        """Add a delivery's prices to the cumulative histogram and return the new fallback prices."""
        if version:
            price_counts = (
                union_by_name([self._stored("price_counts", version - 1), price_counts])
                .groupBy("category", "price")
                .agg(F.expr("sum(occurrences) AS occurrences"))
            )
        histogram = self._store("price_counts", version, price_counts)
        fallbacks = compute_fallback_prices(histogram, fill_all=rules.fill_all_prices)
        return self._store("fallbacks", version, fallbacks)

    def _to_restate(
        self, version: int, changes: DataFrame, fallbacks: DataFrame
    ) -> DataFrame:
        """Return rows to impute, with null prices: new, superseded or affected by a median change."""
        new_rows = changes.filter("change = 'added' AND price IS NULL")
        new_rows = new_rows.drop("change").withColumn("_current", F.lit(True))
        if not version:
            return new_rows
        current_rows = self.median_priced.read(before=version).filter("_current")
        replaced_ids = changes.filter("change = 'retired'").select("transaction_id")
        superseded = current_rows.join(replaced_ids, "transaction_id", "left_semi")
        old_fallbacks = self._stored("fallbacks", version - 1)
        changed_categories = (
            old_fallbacks.exceptAll(fallbacks)
            .union(fallbacks.exceptAll(old_fallbacks))
            .select("category")
        )
        by_priority = [
            new_rows,
            superseded.withColumn("_current", F.lit(False)),
            join_lookup(
                current_rows,
                materialize(changed_categories, "moved-medians"),
                ["category"],
                "left_semi",
            ),
        ]
        candidates = union_by_name(
            df.withColumn("_priority", F.lit(i)) for i, df in enumerate(by_priority)
        )
        deduplicated = keep_first(candidates, ["transaction_id"], ["_priority"]).drop(
            "_priority"
        )
        return deduplicated.withColumn("price", F.lit(None).cast(AMOUNT))

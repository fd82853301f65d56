"""A merge-on-read Parquet table whose upserts write only changed rows.

Each merge writes a ``version=<n>`` folder containing new rows (``added``) and the rows they replace
(``retired``). The current snapshot is the added rows minus the retired rows. A version is committed
once Spark writes its ``_SUCCESS`` marker. Rerunning a version overwrites the same folder, so an
interrupted merge is safe to retry.

Folders are partitioned by key range. A merge joins them to the incoming key ranges so that Spark
prunes the other partitions.

Changes are detected using the keys and the ``recall`` columns. Inserts are written to their
partitions in key order, so input that is already range-partitioned by key needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.frames import quoted, union_by_name
from tillroll.operators.places import (
    ROW_POSITION,
    split_by_key,
    split_by_position,
    materialize_with_positions,
)
from tillroll.session import with_settings
from tillroll.storage import (
    join_path,
    list_completed_versions,
    materialize,
    write_table,
)

# Takes the stored and incoming rows for a key as structs. Returns the replacement row, or null to
# keep the stored row.
Resolver = Callable[[Column, Column], Column]

# Keys belong to the same range if they differ only in this many trailing digits or characters.
_RANGE_DIGITS = 6
# Ranges below this row count share a few partitions, to avoid one small file per random key.
_DEDICATED_PARTITION_ROWS = 10_000
_SHARED_PARTITION = "pmod(_key_range, 32)"
# Keep splits small: each task sorts its output, and rows take about 10x their disk size in memory.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}


def take_incoming(stored: Column, incoming: Column) -> Column:
    """Resolve a key conflict by replacing the stored row with the incoming row."""
    return incoming


def keep_earliest(order_by: Sequence[str]) -> Resolver:
    """Return a resolver that keeps the first row by ``order_by``, regardless of arrival order."""

    def sort_key(row: Column) -> Column:
        return F.struct(*[row[name] for name in order_by])

    return lambda stored, incoming: F.when(
        sort_key(incoming) < sort_key(stored), incoming
    )


def sum_measures(measures: Sequence[str]) -> Resolver:
    """Return a resolver that adds the incoming ``measures`` to the stored values."""
    return lambda stored, incoming: F.struct(
        *[(stored[name] + incoming[name]).alias(name) for name in measures]
    )


def _struct_expr(columns: Sequence[str]) -> str:
    return f"struct({', '.join(map(quoted, columns))})"


def _to_insert_changes(incoming: DataFrame, version: int) -> DataFrame:
    """Convert incoming rows with new keys to ``added`` changes, flagged as sorted by key."""
    metadata_exprs = [
        f"{version}L AS _added_in",
        "'added' AS change",
        "true AS _in_order",
    ]
    return incoming.drop(ROW_POSITION).selectExpr("*", *metadata_exprs)


class MergeTable:
    """A single-writer table with one row per key. A null key fails the merge.

    Every ``fold_after`` versions, the live rows are compacted into a segment that supersedes all
    earlier folders. Deleting those folders is left to retention policies.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], fold_after: int = 100
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.fold_after = fold_after

    @cached_property
    def schema(self) -> StructType:
        """The table schema, fixed by the first merge."""
        return self.spark.read.parquet(join_path(self.path, "schema")).schema

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        _, live_df = split_by_key(
            *self._added_and_retired(self._scan(self._parts(before)))
        )
        return live_df.select(*map(quoted, self.schema.names))

    def changes(self, version: int) -> DataFrame:
        """Read one version's changes, with ``change`` set to ``added`` or ``retired``."""
        return self._scan([f"version={version}"]).drop("_added_in")

    def merge(
        self,
        version: int,
        incoming: DataFrame,
        resolver: Resolver = take_incoming,
        recall: Sequence[str] | None = None,
    ) -> None:
        """Upsert rows with unique keys. Versions must increase with each merge.

        ``recall`` lists the stored columns that ``resolver`` needs, so the other columns of a wide
        table can be pruned. Pruned columns are null in retired rows.
        """
        sorted_df = incoming.orderBy(*self.keys).withColumns(
            {
                key: F.coalesce(key, F.raise_error(f"A row has no {key}"))
                for key in self.keys
            }
        )
        self._fold(before=version)
        sorted_df = materialize_with_positions(sorted_df, "incoming")
        ranges_df = self._ranges(sorted_df)
        if folders := self._parts(before=version):
            changes_df = self._changes_from(
                sorted_df, self._scan(folders, ranges_df), version, resolver, recall
            )
        else:
            self.schema = write_table(incoming.limit(0), self.path, "schema").schema
            changes_df = _to_insert_changes(sorted_df, version)
        self._write(changes_df, ranges_df, f"version={version}")

    def _key_range(self) -> Column:
        key = f"string({quoted(self.keys[0])})"
        return F.expr(f"xxhash64(left({key}, length({key}) - {_RANGE_DIGITS}))").alias(
            "_key_range"
        )

    def _ranges(self, df: DataFrame) -> DataFrame:
        return materialize(df.groupBy(self._key_range()).count(), "key-ranges")

    def _write(self, changes_df: DataFrame, ranges_df: DataFrame, folder: str) -> None:
        """Write ``changes_df``, partitioned according to the row counts in ``ranges_df``."""
        large_ranges_df = ranges_df.filter(F.col("count") >= _DEDICATED_PARTITION_ROWS)
        assigned_df = (
            changes_df.select("*", self._key_range())
            .join(
                large_ranges_df.selectExpr("_key_range", "_key_range AS _own"),
                "_key_range",
                "left",
            )
            .withColumn("_key_range", F.coalesce("_own", F.expr(_SHARED_PARTITION)))
        )
        is_clustered = F.expr("_in_order AND _own IS NOT NULL")
        sorted_df = (
            assigned_df.filter(is_clustered)
            .union(assigned_df.filter(~is_clustered).hint("rebalance", "_key_range"))
            .drop("_own", "_in_order")
            .sortWithinPartitions("change", "_key_range", *self.keys)
        )
        write_table(
            with_settings(sorted_df, _SMALL_SPLITS),
            self.path,
            folder,
            "change",
            "_key_range",
        )

    def _history(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest compacted segment, if any, and the versions committed after it."""
        segments = list_completed_versions(
            self.spark, self.path, "segment", before=before
        )[-1:]
        after = max(segments, default=-1)
        return segments, list_completed_versions(
            self.spark, self.path, "version", after, before
        )

    def _parts(self, before: int | None) -> list[str]:
        segments, versions = self._history(before)
        return [
            *(f"segment={n}" for n in segments),
            *(f"version={n}" for n in versions),
        ]

    def _scan(
        self, folders: Sequence[str], ranges_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the changelog in ``folders``, optionally pruning partitions by ``ranges_df``."""
        schema = (
            StructType(list(self.schema))
            .add("_added_in", "long")
            .add("change", "string")
        )
        read_schema = StructType(list(schema)).add("_key_range", "long")

        def read_folders(prefix: str) -> DataFrame:
            paths = [
                join_path(self.path, name)
                for name in folders
                if name.startswith(prefix)
            ]
            df = (
                self.spark.read.schema(read_schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
            if ranges_df is not None:
                # Dynamic partition pruning requires a filter on the other side of the join.
                partitions_df = ranges_df.filter("count > 0").selectExpr(
                    f"explode(array(_key_range, {_SHARED_PARTITION})) AS _key_range"
                )
                df = df.join(partitions_df, "_key_range", "left_semi")
            return df.select(*map(quoted, schema.names))

        return union_by_name(
            map(
                read_folders,
                {name.partition("=")[0] for name in folders} or ["version"],
            )
        )

    def _added_and_retired(
        self, changelog_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return the added rows, the retired rows and their join keys."""
        join_keys = [*self.keys, "_added_in"]
        is_added = F.col("change") == "added"
        return (
            changelog_df.filter(is_added),
            changelog_df.filter(~is_added).select(*join_keys),
            join_keys,
        )

    def _live_rows(self, changelog_df: DataFrame) -> DataFrame:
        added_df, retired_df, join_keys = self._added_and_retired(changelog_df)
        live_df = added_df.join(retired_df, join_keys, "left_anti")
        return live_df.selectExpr(*map(quoted, self.schema.names), "_added_in")

    def _fold(self, before: int) -> None:
        _, versions = self._history(before)
        if len(versions) < self.fold_after:
            return
        metadata_columns = {"change": F.lit("added"), "_in_order": F.lit(False)}
        live_df = self._live_rows(self._scan(self._parts(before))).withColumns(
            metadata_columns
        )
        self._write(live_df, self._ranges(live_df), f"segment={versions[-1]}")

    def _changes_from(
        self,
        incoming: DataFrame,
        changelog_df: DataFrame,
        version: int,
        resolver: Resolver,
        recall: Sequence[str] | None,
    ) -> DataFrame:
        value_schema = StructType(
            [field for field in self.schema if field.name not in self.keys]
        )
        stored_columns = recall or value_schema.names
        stored = self._live_rows(changelog_df).selectExpr(
            *self.keys,
            f"{_struct_expr(stored_columns)} AS _stored",
            "_added_in AS _stored_in",
        )
        replacement = resolver(
            F.col("_stored"), F.expr(_struct_expr(value_schema.names))
        )
        matched_df = incoming.join(stored, self.keys).select(
            ROW_POSITION,
            "_stored",
            "_stored_in",
            replacement.isNotNull().alias("_replaces"),
        )
        matched_df = materialize(matched_df, "stored-keys")
        _, inserts_df = split_by_position(incoming, matched_df)
        updates_df, _ = split_by_position(incoming, matched_df.filter("_replaces"))

        retired_fields = ", ".join(
            f"_stored.{quoted(n)}" if n in stored_columns else "NULL"
            for n in value_schema.names
        )
        entries = {
            "_added": replacement,
            "_retired": F.expr(f"struct({retired_fields})"),
        }
        update_changes_df = (
            updates_df.join(matched_df.filter("_replaces"), ROW_POSITION)
            .withColumns(
                {name: entry.cast(value_schema) for name, entry in entries.items()}
            )
            .selectExpr(
                *self.keys,
                f"stack(2, _added, {version}L, 'added', _retired, _stored_in, 'retired')"
                " AS (entry, _added_in, change)",
            )
            .selectExpr(
                *self.keys, "entry.*", "_added_in", "change", "false AS _in_order"
            )
        )
        return _to_insert_changes(inserts_df.to(self.schema), version).unionByName(
            update_changes_df
        )

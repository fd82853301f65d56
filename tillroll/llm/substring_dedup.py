"""Find and remove repeated passages with a suffix tree that is partitioned by prefix.

As in Mansour et al., "ERA: efficient serial and parallel suffix tree construction for very long
strings" (VLDB 2011), a prefix is extended word by word until its subtree is small, and subtrees
are packed into groups that fit in a task's memory. Each group is built independently, and its deep
internal nodes identify the repeats (see :mod:`tillroll.llm.suffix_trees`).

A subtree that is still too large at the maximum prefix length, such as that of a boilerplate
passage, is salted across all groups and flagged as ``scattered``. Each group deduplicates locally
and forwards only its first occurrence of each window to a second pass, whose tree is partitioned
by the full window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.spreading import get_shuffle_partitions
from tillroll.llm.suffix_trees import (
    Suffixes,
    anchor_word_count,
    build_anchored_suffixes,
    find_earlier_leaves,
    find_repeated_runs,
    extract_unresolved_windows,
)
from tillroll.llm.texts import (
    SLICE_BYTES,
    WordBuffer,
    as_text,
    to_binary_array,
    sizes_to_offsets,
    get_value_sizes,
    sliced_udf,
    slice_by_size,
    to_utf8_buffers,
)
from tillroll.operators.frames import union_by_name
from tillroll.storage import materialize

MAX_WINDOW = 1000
# Caps the number of extended prefixes, limiting the plan sent to each task to 32 MB.
_MAX_EXTENDED_PREFIXES = 4_000_000
_BUNDLE_SCHEMA = "group long, leaves binary, words binary"
_BUNDLE_ARROW_SCHEMA = pa.schema(
    {"group": pa.int64(), "leaves": pa.binary(), "words": pa.binary()}
)
_REPEAT_SCHEMA = (
    "doc_id long, variant long, start long, length long, "
    "source_id long, source_variant long, source_start long, scattered boolean"
)
_TEXT = ["doc_id", "variant"]
_SOURCE_TEXT = ["source_id", "source_variant"]


@dataclass(frozen=True)
class PrefixPlan:
    """Partitioning plan: the hot prefixes (too many suffixes for one subtree) and the group count.

    The plan affects only how work is distributed, never the result.
    """

    lengthened: np.ndarray
    groups: int

    def place(self, suffixes: Suffixes, prefixes: np.ndarray) -> np.ndarray:
        """Return each leaf's group, keyed on its shortest prefix that is not hot.

        Leaves with only hot prefixes are keyed on their location and flagged as ``scattered``.
        """
        keys = suffixes.lots().view(np.int64)
        unassigned = np.arange(prefixes.shape[1])
        for level_hashes in prefixes:
            hashes = level_hashes[unassigned]
            is_rare = self.lengthened.searchsorted(
                hashes
            ) == self.lengthened.searchsorted(hashes, "right")
            keys[unassigned[is_rare]] = hashes[is_rare]
            unassigned = unassigned[~is_rare]
        suffixes.leaves["scattered"][unassigned] = True
        return keys % self.groups


def _with_document_keys(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add ``doc_id``, ``variant`` and ``text`` columns.

    ``variant`` distinguishes texts that share an id. It is 0 for unique ids, which adds almost no
    shuffle or storage overhead.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    duplicate_ids = (
        docs.groupBy(doc_id).count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    return (
        docs.select(doc_id, F.struct("*").alias("doc"))
        .join(materialize(duplicate_ids, "shared-ids"), "doc_id", "left")
        .withColumn("text", as_text("doc.text"))
        .selectExpr(
            "doc_id", "nvl2(count, xxhash64(text), 0) AS variant", "text", "doc"
        )
    )


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple[Suffixes, np.ndarray]]:
    for batch in batches:
        for row_slice in slice_by_size(get_value_sizes(batch["text"]), SLICE_BYTES):
            words = WordBuffer(*to_utf8_buffers(batch["text"][row_slice]))
            variants = (
                batch["variant"][row_slice].to_numpy()
                if "variant" in batch.schema.names
                else 0
            )
            yield build_anchored_suffixes(
                batch["doc_id"][row_slice].to_numpy(), words, window, variants
            )


def plan_prefixes(texts: DataFrame, window: int, group_leaves: int) -> PrefixPlan:
    """Estimate prefix frequencies and extend the prefixes that exceed a quarter of a group.

    Like a range partitioner, this works from a sample, here about 1,000 suffixes per group.
    """
    stride = max(group_leaves // 1024, 1)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes, prefixes in _iter_suffixes(batches, window):
            hashes, counts = np.unique(
                prefixes[:, suffixes.lots() % stride == 0], return_counts=True
            )
            yield pa.record_batch({"prefix": hashes, "leaves": counts * stride})

    partial_counts = texts.mapInArrow(sample_prefixes, "prefix long, leaves long")
    prefix_counts = partial_counts.groupBy("prefix").agg(
        F.sum("leaves").alias("leaves")
    )
    prefix_counts = materialize(prefix_counts, "prefixes")
    n_leaves = (
        prefix_counts.agg(F.sum("leaves")).first()[0] or 0
    ) // anchor_word_count(window)
    hot_prefixes = prefix_counts.filter(F.col("leaves") > group_leaves // 4)
    if hot_prefixes.count() > _MAX_EXTENDED_PREFIXES:
        raise ValueError(
            "The corpus needs larger groups: raise group_leaves and executor memory"
        )
    extended_prefixes = np.sort(
        hot_prefixes.select("prefix").toArrow()["prefix"].to_numpy()
    )
    n_groups = max(
        n_leaves // group_leaves + 1, get_shuffle_partitions(texts.sparkSession)
    )
    return PrefixPlan(extended_prefixes, n_groups)


def _search_groups(bundles: DataFrame, window: int, n_groups: int) -> DataFrame:
    """Build each group's subtrees and return repeated runs plus bundles of unresolved windows."""

    def search_group(group: pa.Table) -> pa.Table:
        suffixes = Suffixes.from_bundles(group)
        sources = find_earlier_leaves(suffixes, window)
        windows, prefixes = extract_unresolved_windows(suffixes, sources, window)
        unresolved = pa.Table.from_pylist(
            list(windows.bundles(prefixes % n_groups)), _BUNDLE_ARROW_SCHEMA
        )
        runs = find_repeated_runs(suffixes.leaves, sources, window)
        return pa.concat_tables([runs, unresolved], promote_options="default")

    return bundles.groupBy("group").applyInArrow(
        search_group, f"{_REPEAT_SCHEMA}, {_BUNDLE_SCHEMA}"
    )


def _resolve_first_occurrences(
    first_pass: DataFrame, second_pass: DataFrame, window: int
) -> DataFrame:
    """Explode ``scattered`` runs into windows, each with its global first occurrence as source."""
    windows = (
        first_pass.filter("scattered")
        .selectExpr("*", f"explode(sequence(0, length - {window})) AS n")
        .withColumns(
            {"start": F.expr("start + n"), "source_start": F.expr("source_start + n")}
        )
    )
    source_cols = [*_SOURCE_TEXT, "source_start"]
    first_occurrences = second_pass.select(
        *_TEXT, "start", F.struct(*source_cols)
    ).toDF(*source_cols, "first")
    return windows.join(first_occurrences, source_cols, "left").selectExpr(
        *_TEXT,
        "start",
        f"{window} AS length",
        *(f"coalesce(first.{name}, {name}) AS {name}" for name in source_cols),
    )


def _merge_consecutive_runs(runs: DataFrame, window: int) -> DataFrame:
    """Merge runs of consecutive windows that duplicate consecutive windows of the same source."""
    runs = runs.repartition(*_TEXT).selectExpr("*", "source_start - start AS shift")
    window_spec = Window.partitionBy(*_TEXT, *_SOURCE_TEXT, "shift").orderBy("start")
    is_contiguous = F.col("start") <= F.lag(
        F.expr(f"start + length - {window - 1}")
    ).over(window_spec)
    return (
        runs.withColumn(
            "opening", F.when(is_contiguous, None).otherwise(F.col("start"))
        )
        .withColumn("opening", F.max("opening").over(window_spec))
        .groupBy(*_TEXT, *_SOURCE_TEXT, "shift", "opening")
        .agg(F.expr("max(start + length) - opening AS length"))
        .selectExpr(
            *_TEXT,
            "opening AS start",
            "length",
            "source_id",
            "opening + shift AS source_start",
        )
    )


def _find_repeated_runs(
    keyed_df: DataFrame, window: int, group_leaves: int
) -> tuple[DataFrame, DataFrame]:
    """Return the runs of repeated windows found by the first pass and by the second pass."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"A window has 1 to {MAX_WINDOW} words")
    texts = keyed_df.filter("doc_id IS NOT NULL").select(*_TEXT, "text")
    plan = plan_prefixes(texts, window, group_leaves)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes, prefixes in _iter_suffixes(batches, window):
            bundles = suffixes.bundles(plan.place(suffixes, prefixes))
            yield pa.RecordBatch.from_pylist(list(bundles), _BUNDLE_ARROW_SCHEMA)

    search_results = _search_groups(
        texts.mapInArrow(partition_suffixes, _BUNDLE_SCHEMA), window, plan.groups
    )
    first_pass = materialize(search_results, "repeats", free_shuffles=True)
    unresolved_df = first_pass.filter("group IS NOT NULL").select(
        _BUNDLE_ARROW_SCHEMA.names
    )
    second_pass = materialize(
        _search_groups(unresolved_df, window, plan.groups), "settled-repeats"
    )
    return first_pass.filter("group IS NULL"), second_pass


def find_repeated_passages(
    docs: DataFrame, window: int = 20, group_leaves: int = 65_536
) -> DataFrame:
    """Find maximal passages whose ``window``-word spans all first occur in one earlier passage.

    Earlier means a smaller ``doc_id`` or an earlier position in the same text. Each row has
    ``doc_id``, ``start`` (zero-based) and ``length``, both in words, plus the ``source_id`` and
    ``source_start`` of the first occurrence. Passages with different sources may overlap.

    A task needs about ``group_leaves`` KB of memory. Null texts, texts shorter than ``window`` and
    rows with a null id are ignored. Duplicate rows do not count as repeats of each other, and
    different texts that share an id are treated as separate documents, ordered by hash.
    """
    first_pass, second_pass = _find_repeated_runs(
        _with_document_keys(docs), window, group_leaves
    )
    runs = union_by_name(
        [
            first_pass.filter("NOT scattered"),
            _resolve_first_occurrences(first_pass, second_pass, window),
            second_pass,
        ]
    )
    return _merge_consecutive_runs(runs, window).drop("variant")


def _remove_spans(rows: pa.StructArray) -> pa.Array:
    """Remove the words covered by each text's spans, along with their trailing whitespace."""
    texts, spans = rows.flatten()
    data, offsets = to_utf8_buffers(texts)
    words = WordBuffer(data, offsets)
    span_text_idx = np.repeat(np.arange(len(rows)), get_value_sizes(spans))
    start_counts, end_counts = (
        np.bincount(
            words.bounds[span_text_idx]
            + np.minimum(boundary.to_numpy(), words.counts[span_text_idx]),
            minlength=len(words.offsets),
        )
        for boundary in spans.flatten().flatten()
    )
    removed_idx = np.flatnonzero(np.cumsum(start_counts - end_counts))
    text_idx = words.text_numbers[removed_idx]
    starts = words.origins[removed_idx]
    ends = np.minimum(
        np.append(words.origins, len(data))[removed_idx + 1], offsets[text_idx + 1]
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    n_removed = np.bincount(text_idx, minlength=len(rows))
    cleaned = to_binary_array(
        retained_bytes,
        offsets - sizes_to_offsets(ends - starts)[sizes_to_offsets(n_removed)],
    )
    cleaned = pc.if_else(texts.is_null(), None, cleaned.cast(pa.string()))
    return pa.StructArray.from_arrays(
        [cleaned, words.counts, n_removed], ["text", "n_words", "n_removed"]
    )


def remove_repeats(
    docs: DataFrame, window: int = 20, group_leaves: int = 65_536
) -> DataFrame:
    """Remove repeated passages from ``text`` and add ``n_words`` and ``n_removed`` columns.

    See :func:`find_repeated_passages` for what counts as a repeat. No rows are dropped. The first
    occurrence of a passage is preserved, as is the whitespace between retained words. Null texts
    stay null and have zero words. Texts with a null id are unchanged. Different texts that share
    an id are processed independently; identical ones produce the same output.
    """
    keyed_df = _with_document_keys(docs)
    # Unmerged runs cover the same words as the passages, whichever earlier copy is their source.
    runs = union_by_name(
        _find_repeated_runs(keyed_df, window, group_leaves)
    ).repartition(*_TEXT)
    spans = runs.groupBy(*_TEXT).agg(
        F.expr("collect_list(struct(start, start + length AS end)) AS spans")
    )
    remove_spans_udf = sliced_udf(
        lambda: _remove_spans, "text string, n_words long, n_removed long"
    )
    cleaned_df = keyed_df.join(spans, _TEXT, "left").select(
        "doc",
        remove_spans_udf(F.struct(as_text("doc.text").alias("text"), "spans")).alias(
            "cut"
        ),
    )
    updated_doc = F.col("doc")
    for name in ("text", "n_words", "n_removed"):
        updated_doc = updated_doc.withField(name, cleaned_df["cut"][name])
    return cleaned_df.select(updated_doc.alias("doc")).select("doc.*")

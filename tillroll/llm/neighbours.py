"""Approximate maximum inner product search using shifted Hilbert curves.

Every row and query gets a key on each curve, and a range-partitioned sort turns keys into
positions. A query is scored against the rows in a window around its position on each curve, using
the original vectors, and the top candidates from all windows are merged (Liao, Lopez and
Leutenegger, "High dimensional similarity search with space filling curves", ICDE 2001).

The required window size depends on the data, so it is tuned: a sample of queries is answered by
brute force, and the smallest window that reaches the target recall is chosen. Each curve costs a
shuffle of the vectors, so more curves are used only when the smaller window offsets that cost.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hilbert import HilbertCurves
from tillroll.llm.spreading import assign_tiles, with_exclusive_prefix_sum
from tillroll.llm.texts import sizes_to_offsets, concat_ranges
from tillroll.storage import materialize

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
# A loss is a negated score, so that ascending order puts the best first and breaks ties by id.
_CANDIDATES_SCHEMA = "query_id long, best array<struct<loss: double, vec_id: long>>"
# Assumed cost of shuffling one vector, measured in vector comparisons.
_SHUFFLE_COST = 256
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class CurveSearchConfig:
    """Configuration for the Hilbert curve search.

    ``recall`` is the target recall, measured on ``trial_queries`` sampled queries using between
    ``fewest_curves`` and ``curves`` curves. Setting ``window`` (rows on each side) skips tuning and
    searches all curves. Curve scaling is fitted on ``fit_rows`` rows. A task holds about
    ``block_rows`` rows and ``block_queries`` queries at a time.
    """

    curves: int = 16
    fewest_curves: int = 4
    recall: float = 0.96
    window: int | None = None
    trial_queries: int = 128
    fit_rows: int = 2048
    block_rows: int = 4096
    block_queries: int = 4096
    seed: int = 0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = (
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    by_id = vectors.filter(is_valid).groupBy(F.col("vec_id").cast("long").alias("id"))
    return by_id.agg(F.min("embedding").alias("vector"))


def _sample(rows: DataFrame, size: int, seed: int) -> pa.Table:
    return rows.orderBy(F.xxhash64(F.lit(seed), "id")).limit(size).toArrow()


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["vector"]), np.float64).reshape(
        len(rows), -1
    )


def _top_k_candidates(
    queries: pa.Table,
    rows: pa.Table | pa.RecordBatch,
    k: int,
    mask: np.ndarray | bool = True,
) -> pa.Table:
    """Return each query's top ``k`` rows among those allowed by ``mask``, excluding its own id."""
    query_matrix = _to_matrix(queries)
    row_matrix = _to_matrix(rows)
    query_ids = np.asarray(queries["id"])
    row_ids = np.asarray(rows["id"])
    mask = mask & (query_ids[:, None] != row_ids)
    approx_scores = np.where(mask, query_matrix @ row_matrix.T, -np.inf)
    # Matrix product rounding varies between blocks, so use it only to select candidates. Recompute
    # their scores in a fixed summation order so that identical vectors tie exactly.
    kth = -min(k, len(rows))
    tolerance = 1e-12 * np.abs(query_matrix).sum(1) * np.abs(row_matrix).max()
    threshold = np.partition(approx_scores, kth, 1)[:, kth] - tolerance
    query_idx, row_idx = np.nonzero(mask & ~(approx_scores < threshold[:, None]))
    scores = np.zeros(len(query_idx))
    for query_dim, row_dim in zip(query_matrix.T, row_matrix.T):
        scores += query_dim[query_idx] * row_dim[row_idx]
    counts = np.bincount(query_idx, minlength=len(queries))
    top_counts = np.minimum(counts, k)
    top_idx = np.lexsort([row_ids[row_idx], -scores, query_idx])[
        concat_ranges(sizes_to_offsets(counts)[:-1], top_counts)
    ]
    candidates = pa.StructArray.from_arrays(
        [-scores[top_idx], row_ids[row_idx[top_idx]]], ["loss", "vec_id"]
    )
    candidate_lists = pa.ListArray.from_arrays(sizes_to_offsets(top_counts), candidates)
    return pa.table({"query_id": query_ids, "best": candidate_lists})


def _merge_and_rank_candidates(candidate_lists: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists into a top ``k``, streaming them to bound memory use."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            candidates = batch["best"].flatten()
            query_ids = batch["query_id"].take(batch["best"].value_parent_indices())
            exploded = pa.table(
                [query_ids, *candidates.flatten()], ["query_id", "loss", "vec_id"]
            )
            top_k = _top_k_per_query(pa.concat_tables([*pending, exploded]), k)
            is_last_query = pc.field("query_id") == batch["query_id"][-1]
            pending = [top_k.filter(is_last_query).drop_columns("rank")]
            yield from top_k.filter(~is_last_query).to_batches()
        for remaining in pending:
            yield from _top_k_per_query(remaining, k).to_batches()

    return (
        candidate_lists.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, "query_id long, loss double, vec_id long, rank long")
        .selectExpr("query_id", "int(rank) AS rank", "vec_id", "0 - loss AS score")
    )


def _top_k_per_query(candidates: pa.Table, k: int) -> pa.Table:
    distinct = candidates.group_by(
        candidates.column_names, use_threads=False
    ).aggregate([])
    distinct = distinct.sort_by(
        [(name, "ascending") for name in candidates.column_names]
    )
    query_ids = distinct["query_id"].to_numpy()
    ranks = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) + 1
    return distinct.append_column("rank", [ranks]).filter(ranks <= k)


def _compute_curve_keys(
    vectors: DataFrame, curves: HilbertCurves, *, as_queries: bool
) -> DataFrame:
    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, keys in enumerate(
                curves.keys(_to_matrix(batch), as_queries=as_queries)
            ):
                yield pa.record_batch(
                    {"curve": np.full(len(keys), curve), "key": keys, "id": batch["id"]}
                )

    keyed = vectors.mapInArrow(compute_keys, "curve long, key long, id long")
    return keyed.withColumn("is_probe", F.lit(as_queries))


def _compute_curve_positions(
    rows: DataFrame, queries: DataFrame, curves: HilbertCurves
) -> DataFrame:
    """Count the rows that precede each row and query on each curve.

    A query sorts before rows with the same key, so its window covers the lowest-id duplicates.
    """
    keyed = _compute_curve_keys(rows, curves, as_queries=False).union(
        _compute_curve_keys(queries, curves, as_queries=True)
    )
    keyed = materialize(
        keyed.selectExpr("*", "int(NOT is_probe) AS room"), "curve-keys"
    )
    positions = with_exclusive_prefix_sum(
        keyed, "position", "room", ["key", "room", "id"], ["curve"]
    )
    return materialize(
        positions.select("curve", "position", "is_probe", "id"), "curve-positions"
    )


def _measure_required_windows(
    rows: DataFrame,
    trial_queries: pa.Table,
    positions: DataFrame,
    k: int,
    num_curves: int,
) -> np.ndarray:
    """Return the minimum window for each trial query's true neighbour (row) and curve (column)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_candidates(trial_queries, batch, k).to_batches()

    # Both broadcasts, and the result, have at most k rows per trial query and curve.
    ground_truth = materialize(
        _merge_and_rank_candidates(rows.mapInArrow(scan, _CANDIDATES_SCHEMA), k),
        "true-neighbours",
    )
    query_positions = positions.filter("is_probe").selectExpr(
        "curve", "id AS query_id", "position AS origin"
    )
    true_pairs = query_positions.join(
        F.broadcast(ground_truth), "query_id"
    ).withColumnRenamed("vec_id", "id")
    required_windows = (
        positions.filter("NOT is_probe")
        .join(F.broadcast(materialize(true_pairs, "trial-origins")), ["curve", "id"])
        .withColumn(
            "reach", F.expr("greatest(origin - position, position - origin + 1)")
        )
    )
    sort_cols = ["query_id", "id", "curve"]
    required_windows = (
        required_windows.select(*sort_cols, "reach")
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_cols])
    )
    return required_windows["reach"].to_numpy().reshape(-1, num_curves)


def tune_search_params(
    required_windows: np.ndarray, queries_per_row: float, config: CurveSearchConfig
) -> tuple[int, int]:
    """Return the curve count and window size that reach the target recall at the lowest cost."""
    min_curves = min(config.fewest_curves, config.curves)
    if not len(required_windows):
        return min_curves, 0
    running_min = np.minimum.accumulate(required_windows, axis=1)
    windows = np.quantile(running_min, config.recall, axis=0, method="inverted_cdf")[
        min_curves - 1 :
    ]
    curve_counts = np.arange(min_curves, config.curves + 1)
    best = np.argmin(curve_counts * (_SHUFFLE_COST + 2 * windows * queries_per_row))
    return int(curve_counts[best]), int(windows[best])


def _search_windows(
    vectors: DataFrame,
    positions: DataFrame,
    k: int,
    window: int,
    config: CurveSearchConfig,
) -> DataFrame:
    """Return the top ``k`` candidates from each block of rows that overlaps a query's window."""

    def search_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(pc.field("is_probe"))
        rows = tile.filter(~pc.field("is_probe"))
        if not len(queries) or not len(rows):
            return pa.table({})
        row_positions = rows["position"].to_numpy()
        candidates = []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            centres = batch["position"].to_numpy()[:, None]
            in_window = (row_positions >= centres - window) & (
                row_positions < centres + window
            )
            candidates.append(_top_k_candidates(batch, rows, k, in_window))
        return pa.concat_tables(candidates)

    first_block = f"if(is_probe, greatest(position - {window}, 0), position) DIV {config.block_rows}"
    last_block = (
        f"if(is_probe, position + {window - 1}, position) DIV {config.block_rows}"
    )
    blocks = positions.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
    tiles = assign_tiles(
        blocks, ["curve", "block"], ["id"], config.block_queries, config.block_rows
    )
    return (
        tiles.join(vectors, ["is_probe", "id"])
        .groupBy("curve", "block", "tile")
        .applyInArrow(search_tile, _CANDIDATES_SCHEMA)
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both tables have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank`` (1-based,
    ties broken by smaller id), ``vec_id`` and the exact ``score``. A query never matches its own
    id, and returns all other vectors if there are at most ``k``.

    Rows are dropped if their id is null, or their vector is null or zero, contains a null or
    non-finite value, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the smallest vector. If either table is empty, the result is empty.
    """
    rows = materialize(_clean_vectors(vectors), "vectors", free_shuffles=True)
    dimension = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    has_dimension = F.size("vector") == F.lit(dimension)
    rows = rows.filter(has_dimension)
    valid_queries = materialize(
        _clean_vectors(queries).filter(has_dimension), "queries"
    )
    trial_queries = _sample(valid_queries, config.trial_queries, config.seed)
    if not len(trial_queries):
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    sample = _to_matrix(_sample(rows, config.fit_rows, config.seed))
    positions = _compute_curve_positions(
        rows, valid_queries, HilbertCurves.fit(sample, config.curves, config.seed)
    )
    num_curves, window = config.curves, config.window
    if not window:
        required_windows = _measure_required_windows(
            rows, trial_queries, positions, k, num_curves
        )
        num_curves, window = tune_search_params(
            required_windows, valid_queries.count() / rows.count(), config
        )
    positions = positions.filter(F.col("curve") < num_curves)
    window = max(window, k + 1)
    log.info("Searching %d rows on each side along %d curves", window, num_curves)

    all_vectors = rows.withColumn("is_probe", F.lit(False)).union(
        valid_queries.select("*", F.lit(True))
    )
    return _merge_and_rank_candidates(
        _search_windows(all_vectors, positions, k, window, config), k
    )

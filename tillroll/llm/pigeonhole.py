"""Cluster 64-bit fingerprints by Hamming distance, using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and give each a threshold, where -1 skips it. If the thresholds
sum to ``distance - m + 1``, fingerprints within ``distance`` are within the threshold in some
partition. Any such allocation is exact, so each fingerprint uses the one with the fewest estimated
candidates. Correlated bits share a partition, so that an allocation can skip them all at once (Qin
et al., "GPH: similarity search in Hamming space", ICDE 2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spreading import aggregate_counters, assign_tiles
from tillroll.llm.texts import concat_ranges, slice_by_size
from tillroll.operators.clusters import connected_components
from tillroll.storage import materialize

# Each bit partition is split into chunks of at most this many bits, each with an exact histogram.
_CHUNK_BITS = 11
_PAIR_BATCH_SIZE = 1 << 20
_ROWS_PER_TASK = 1 << 20
_EDGE_SCHEMA = "node long, other long"


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the given bits of each fingerprint into an integer."""
    return sum(
        (fingerprints >> bit & 1).astype(np.int64) << i for i, bit in enumerate(bits)
    )


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(math.comb(num_bits, num_flips) for num_flips in range(radius + 1))


def _count_balanced_probes(num_parts: int, distance: int) -> int:
    """Count the probes per fingerprint when thresholds are allocated as evenly as possible."""
    return sum(
        _hamming_ball_size(64 // num_parts, (distance + 1 + part) // num_parts - 1)
        for part in range(num_parts)
    )


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of bit partitions that minimises probes plus expected random collisions.

    Using fewer partitions makes each wider, so they stay selective in a larger corpus.
    """
    return min(
        range(2, max(4, distance // 2 + 2)),
        key=lambda num_parts: _count_balanced_probes(num_parts, distance)
        * (1 + num_fingerprints / 2 ** (64 // num_parts)),
    )


def partition_bits_by_correlation(
    cooccurrence: np.ndarray, total: int, num_parts: int
) -> list[list[int]]:
    """Build equal-sized partitions by greedily adding the most correlated unassigned bit.

    ``cooccurrence[i, j]`` counts the fingerprints, out of ``total``, with bits ``i`` and ``j`` set.
    """
    joint_probs = cooccurrence / max(total, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    variance = np.maximum(covariance.diagonal(), 1e-12)
    squared_corr = covariance**2 / np.outer(variance, variance)
    unassigned, partitions = list(range(64)), []
    for part in range(num_parts):
        bits: list[int] = []
        for _ in range((64 + part) // num_parts):
            bits.append(
                unassigned.pop(
                    squared_corr[np.ix_(bits or unassigned, unassigned)].sum(0).argmax()
                )
            )
        partitions.append(bits)
    return partitions


def _chunk_bits(bits: Sequence[int]) -> list[Sequence[int]]:
    return [
        bits[start : start + _CHUNK_BITS] for start in range(0, len(bits), _CHUNK_BITS)
    ]


class BitPartition:
    """A subset of fingerprint bits and the distribution of their values in the corpus."""

    def __init__(
        self, bits: Sequence[int], histograms: Sequence[np.ndarray], distance: int
    ):
        self.bits = bits
        self.mask = np.uint64(sum(1 << bit for bit in bits))
        self._total = max(int(histograms[0].sum()), 1)
        self._distance = distance
        values = np.arange(1 << _CHUNK_BITS, dtype=np.uint16)
        pairwise_distances = np.bitwise_count(values[:, None] ^ values)
        self._shares = [
            np.stack(
                [
                    (pairwise_distances == flips) @ (counts / self._total)
                    for flips in range(distance + 1)
                ]
            )
            for counts in histograms
        ]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return probe counts plus estimated candidates, one row per threshold starting at -1.

        The estimate assumes that the partition's chunks are independent.
        """
        distance_counts = np.zeros((self._distance + 1, len(fingerprints)))
        distance_counts[0] = self._total
        for chunk, chunk_probs in zip(_chunk_bits(self.bits), self._shares):
            probs = chunk_probs[:, _extract_bits(fingerprints, chunk)]
            distance_counts = np.stack(
                [
                    (distance_counts[: n + 1] * probs[n::-1]).sum(0)
                    for n in range(len(probs))
                ]
            )
        probe_counts = [
            [float(_hamming_ball_size(len(self.bits), radius))]
            for radius in range(len(distance_counts))
        ]
        return np.vstack(
            [np.zeros(len(fingerprints)), distance_counts.cumsum(0) + probe_counts]
        )

    def signatures(self, fingerprints: np.ndarray, threshold: int) -> np.ndarray:
        """Enumerate this partition's values within ``threshold`` bits of each fingerprint (row)."""
        flip_masks = [
            sum(1 << bit for bit in flipped)
            for count in range(threshold + 1)
            for flipped in combinations(self.bits, count)
        ]
        return (fingerprints & self.mask)[:, None] ^ np.array(flip_masks, np.uint64)


def allocate_thresholds(costs: Sequence[np.ndarray], distance: int) -> np.ndarray:
    """Return the minimum-cost exact thresholds by partition (row) and fingerprint (column).

    ``costs[p][t + 1]`` is the cost of threshold ``t`` in partition ``p``. Threshold ``t`` uses
    ``t + 1`` units, and dynamic programming allocates exactly ``distance + 1`` units in total.
    """
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(distance + 2)
        ]
        choices.append(np.stack([option.argmin(0) for option in options]))
        min_costs = np.stack([option.min(0) for option in options])
    remaining = np.full(min_costs.shape[1], distance + 1)
    units = []
    for choice in reversed(choices):
        units.append(choice[remaining, np.arange(len(remaining))])
        remaining = remaining - units[-1]
    return np.stack([remaining, *reversed(units)]) - 1


def _fit_partitions(
    nodes_df: DataFrame, total: int, distance: int
) -> list[BitPartition]:
    """Partition the bits by correlation and build their histograms over all fingerprints."""

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        shifted = _to_uint64(batch["node"])[:, None] >> np.arange(64, dtype=np.uint64)
        bits = (shifted & 1).astype(float)
        return (bits.T @ bits).astype(np.int64).ravel()

    cooccurrence = aggregate_counters(nodes_df, count_cooccurrences, 64 * 64).reshape(
        64, 64
    )
    groups = partition_bits_by_correlation(
        cooccurrence, total, choose_partition_count(total, distance)
    )
    chunks = [chunk for bits in groups for chunk in _chunk_bits(bits)]
    num_bins = 1 << _CHUNK_BITS

    def count_chunk_values(batch: pa.RecordBatch) -> np.ndarray:
        chunk_values = (
            _extract_bits(_to_uint64(batch["node"]), chunk) for chunk in chunks
        )
        return np.concatenate(
            [np.bincount(values, minlength=num_bins) for values in chunk_values]
        )

    histograms = iter(
        aggregate_counters(
            nodes_df, count_chunk_values, len(chunks) * num_bins
        ).reshape(-1, num_bins)
    )
    return [
        BitPartition(bits, [next(histograms) for _ in _chunk_bits(bits)], distance)
        for bits in groups
    ]


def _build_entries_and_probes(
    nodes_df: DataFrame, partitions: Sequence[BitPartition], distance: int
) -> DataFrame:
    """Emit an index entry per fingerprint and partition, plus the probes its thresholds require."""

    def emit_rows(
        part: int, nodes: np.ndarray, radius: int, is_probe: bool
    ) -> Iterator[pa.RecordBatch]:
        rows_per_node = _hamming_ball_size(len(partitions[part].bits), radius)
        for batch_slice in slice_by_size(
            np.full(len(nodes), rows_per_node), _PAIR_BATCH_SIZE
        ):
            signatures = partitions[part].signatures(nodes[batch_slice], radius).ravel()
            yield pa.record_batch(
                {
                    "part": np.full(len(signatures), part, np.int8),
                    "signature": signatures.view(np.int64),
                    "node": np.repeat(nodes[batch_slice], rows_per_node).view(np.int64),
                    "is_probe": np.full(len(signatures), is_probe),
                }
            )

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = _to_uint64(batch["node"])
            costs = [partition.costs(nodes) for partition in partitions]
            for part, thresholds in enumerate(allocate_thresholds(costs, distance)):
                yield from emit_rows(part, nodes, 0, False)
                for threshold in range(distance + 1):
                    yield from emit_rows(
                        part, nodes[thresholds == threshold], threshold, True
                    )

    return nodes_df.mapInArrow(
        expand, "part byte, signature long, node long, is_probe boolean"
    )


class _UnionFind:
    """Union-find over nodes addressed by their index in the input array."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of indices."""
        root_pairs = self._roots[self._numbers[np.stack([left, right])]]
        while (root_pairs := root_pairs[:, root_pairs[0] != root_pairs[1]]).size:
            np.minimum.at(self._roots, root_pairs.max(0), root_pairs.min(0))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents
            root_pairs = self._roots[root_pairs]

    def stars(self) -> pa.Table:
        """Return exactly one edge from each non-root node to the smallest node in its component."""
        root_nodes = self._nodes[self._roots]
        return pa.table({"node": self._nodes, "other": root_nodes}).filter(
            root_nodes != self._nodes
        )


def _verify_tile_candidates(tile: pa.Table, distance: int) -> pa.Table:
    """Join probes to entries on signature and return the verified matches as star edges."""
    signatures = tile["signature"].to_numpy()
    nodes = _to_uint64(tile["node"])
    is_probe = tile["is_probe"].to_numpy()
    probes = np.flatnonzero(is_probe)
    entries = np.flatnonzero(~is_probe)
    entries = entries[np.argsort(signatures[entries])]
    starts = np.searchsorted(signatures[entries], signatures[probes])
    counts = np.searchsorted(signatures[entries], signatures[probes], "right") - starts
    union_find = _UnionFind(nodes.view(np.int64))
    for batch_slice in slice_by_size(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(probes[batch_slice], counts[batch_slice])
        right = entries[concat_ranges(starts[batch_slice], counts[batch_slice])]
        is_match = np.bitwise_count(nodes[left] ^ nodes[right]) <= distance
        union_find.link(left[is_match], right[is_match])
    return union_find.stars()


def _merge_components(edges: pa.Table) -> pa.Table:
    union_find = _UnionFind(
        np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    )
    union_find.link(np.arange(len(edges)), len(edges) + np.arange(len(edges)))
    return union_find.stars()


def hamming_components(
    fingerprints: DataFrame, distance: int, tile_entries: int = 1024
) -> DataFrame:
    """Return ``(node, root)`` per distinct ``fingerprint`` with another within ``distance`` bits.

    Fingerprints in the same connected component share a root. The search is exact. Candidates are
    compared only within tiles of about ``tile_entries`` entries, each emitting a spanning forest.
    """
    spark = fingerprints.sparkSession
    nodes_df = materialize(
        fingerprints.selectExpr("fingerprint AS node").distinct(), "distinct"
    )
    total = nodes_df.count()
    partitions = _fit_partitions(nodes_df, total, distance)
    probes_per_node = _count_balanced_probes(len(partitions), distance)

    num_tasks = max(
        total * probes_per_node // _ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    entries_and_probes = _build_entries_and_probes(
        nodes_df.repartition(num_tasks, "node"), partitions, distance
    )
    cell = F.pmod(F.xxhash64("signature"), F.lit(2 * total // tile_entries + 1))
    tiles = assign_tiles(
        entries_and_probes.withColumn("cell", cell),
        cell=["part", "cell"],
        identity=["node"],
        probes=probes_per_node * tile_entries,
        entries=tile_entries,
    )
    # A join may have already partitioned by cell; repartition to spread out a skewed cell's tiles.
    by_tile = tiles.repartition("part", "cell", "tile").groupBy("part", "cell", "tile")
    edges = by_tile.applyInArrow(
        lambda tile: _verify_tile_candidates(tile, distance), _EDGE_SCHEMA
    )
    edges = materialize(edges, "hamming-links")

    # Merge components locally in task-sized buckets to reduce distributed contraction iterations.
    bucket = F.pmod(F.xxhash64("node"), F.lit(edges.count() // _ROWS_PER_TASK + 1))
    by_bucket = edges.withColumn("share", bucket).groupBy("share")
    return connected_components(by_bucket.applyInArrow(_merge_components, _EDGE_SCHEMA))

"""Per-task operations on a word-level suffix tree that is partitioned by prefix.

The tree is sparse and truncated at a depth of one window. Every window of words has an anchor: the
start of its minimizer, the ``ANCHOR_WORDS``-word n-gram with the smallest hash. Equal windows
therefore have their anchor at the same offset (Grabowski and Raniszewski, "Sampling the suffix
array with minimizers", 2015). Only suffixes that start at an anchor become leaves, about one in
nine, and each stores the words of its windows. This sampling does not miss any repeats.

A repeated window appears as an internal node that is deep enough to reach the window's end, with
leaves that also match on the words before the anchor. Hashes are used only to select anchors and
groups; the tree compares the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tillroll.llm.texts import (
    SPACE_BYTE,
    WordBuffer,
    to_binary_array,
    chained,
    sizes_to_offsets,
    concat_ranges,
)

ANCHOR_WORDS = 4

# A location is a document id, the text variant for that id, and the anchor's word index.
_LOCATION_FIELDS = {"doc_id": "<i8", "variant": "<i8", "anchor": "<i4"}
# A leaf is a location plus the number of words stored before the anchor and from the anchor on.
# The `scattered` flag is set if its subtree had to be salted across several groups.
_LEAF_DTYPE = np.dtype(
    [*_LOCATION_FIELDS.items(), ("before", "<i2"), ("after", "<i2"), ("scattered", "?")]
)


def anchor_word_count(window: int) -> int:
    """Return the number of words, starting at the anchor, shared by all windows of a leaf."""
    return min(ANCHOR_WORDS, window)


@dataclass(frozen=True)
class Suffixes:
    """Suffix tree leaves and their words. Leaf ``i`` is anchored at word ``at[i]`` of ``data``."""

    leaves: np.ndarray
    at: np.ndarray
    data: bytes
    word_offsets: np.ndarray

    def take(self, indices: np.ndarray) -> Suffixes:
        """Select the leaves at the given indices."""
        return Suffixes(
            self.leaves[indices], self.at[indices], self.data, self.word_offsets
        )

    def lots(self) -> np.ndarray:
        """Return a hash of each leaf's location, independent of its words."""
        doc_ids, variants, anchors = (
            self.leaves[name].astype(np.uint64) for name in _LOCATION_FIELDS
        )
        return chained(doc_ids + variants, anchors + np.uint64(1))

    def texts(self) -> list[bytes]:
        """Return each leaf's words as a byte string."""
        starts = self.word_offsets[self.at - self.leaves["before"]].tolist()
        ends = self.word_offsets[self.at + self.leaves["after"]].tolist()
        return [self.data[start:end] for start, end in zip(starts, ends)]

    def paths(self, offsets: np.ndarray) -> np.ndarray:
        """Dictionary-encode each leaf's words at ``offsets`` from its anchor; 0 if out of range."""
        before = self.leaves["before"][:, None]
        after = self.leaves["after"][:, None]
        in_range = (offsets >= -before) & (offsets < after)
        words = to_binary_array(np.frombuffer(self.data, np.uint8), self.word_offsets)
        words = words.take((self.at[:, None] + offsets)[in_range])
        paths = np.zeros(in_range.shape, np.int32)
        paths[in_range] = words.dictionary_encode().indices.to_numpy() + 1
        return paths

    def bundles(self, groups: np.ndarray) -> Iterator[dict]:
        """Serialize each group's leaves into one compressed record for the shuffle."""
        sorted_suffixes = self.take(np.argsort(groups, kind="stable"))
        group_ids, sizes = np.unique(groups, return_counts=True)
        texts = sorted_suffixes.texts()
        codec = zstandard.ZstdCompressor(level=1)
        for group, start, size in zip(
            group_ids.tolist(), sizes_to_offsets(sizes).tolist(), sizes.tolist()
        ):
            group_slice = slice(start, start + size)
            leaves = sorted_suffixes.leaves[group_slice].tobytes()
            words = b"".join(texts[group_slice])
            yield {
                "group": group,
                "leaves": codec.compress(leaves),
                "words": codec.compress(words),
            }

    @classmethod
    def from_bundles(cls, bundles: pa.Table) -> Suffixes:
        """Deserialize one group's leaves and sort them by location, earliest first."""
        codec = zstandard.ZstdDecompressor()
        leaves, data = (
            b"".join(codec.decompress(value.as_py()) for value in bundles[name])
            for name in ("leaves", "words")
        )
        leaves = np.frombuffer(leaves, _LEAF_DTYPE)
        anchor_idx = (
            sizes_to_offsets(leaves["before"] + leaves["after"])[:-1] + leaves["before"]
        )
        word_offsets = np.flatnonzero(
            np.append(True, np.frombuffer(data, np.uint8) == SPACE_BYTE)
        )
        location_order = np.lexsort(
            [leaves[name] for name in reversed(_LOCATION_FIELDS)]
        )
        return cls(leaves, anchor_idx, data, word_offsets).take(location_order)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each ``width``-sized window, comparing the top 32 bits."""
    minima = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def build_anchored_suffixes(
    doc_ids: np.ndarray, words: WordBuffer, window: int, variants: np.ndarray | int = 0
) -> tuple[Suffixes, np.ndarray]:
    """Return the documents' leaves and their prefix hashes, with one row per prefix length."""
    hashes = words.hashes()
    depth = anchor_word_count(window)
    prefixes = [hashes]
    for length in range(1, depth):
        prefixes.append(chained(prefixes[-1][:-1], hashes[length:]))
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    window_anchors = _sliding_argmin(prefixes[-1], window - depth + 1)[starts]
    first_window = np.flatnonzero(np.diff(window_anchors, prepend=-1))
    last_window = np.flatnonzero(np.diff(window_anchors, append=-1))
    anchor_idx = window_anchors[first_window]
    leaves = np.zeros(len(anchor_idx), _LEAF_DTYPE)
    text_idx = words.text_numbers[anchor_idx]
    leaves["doc_id"], leaves["anchor"] = (
        doc_ids[text_idx],
        anchor_idx - words.bounds[text_idx],
    )
    leaves["variant"] = np.broadcast_to(variants, len(doc_ids))[text_idx]
    leaves["before"], leaves["after"] = (
        anchor_idx - starts[first_window],
        starts[last_window] + window - anchor_idx,
    )
    suffixes = Suffixes(leaves, anchor_idx, words.data.tobytes(), words.offsets)
    return suffixes, np.stack([prefix[anchor_idx] for prefix in prefixes]).view(
        np.int64
    )


class Subtree:
    """A compacted trie, stored as leaf sort ranks and a longest common prefix (LCP) array."""

    def __init__(self, paths: np.ndarray):
        order = np.argsort(paths.view(f"S{paths.itemsize * paths.shape[1]}").ravel())
        paths = paths[order]
        self._ranks = np.argsort(order)
        self._forks = np.zeros(len(paths), np.int64)
        self._forks[1:] = np.logical_and.accumulate(
            paths[1:] == paths[:-1], axis=1
        ).sum(1)

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of the first node on each leaf's path at least ``depth`` words deep."""
        return np.cumsum(self._forks < depth)[self._ranks]

    def under_internal_node(self, depth: int) -> np.ndarray:
        """Return the indices of leaves that share their first ``depth`` words with another leaf."""
        nodes = self.nodes(depth)
        return np.flatnonzero(np.bincount(nodes)[nodes] > 1)


def _valid_window_mask(leaves: np.ndarray, window: int) -> np.ndarray:
    """Return whether each leaf (row) has the window starting ``column`` words before its anchor."""
    anchor_offsets = np.arange(window - anchor_word_count(window) + 1)
    return (anchor_offsets <= leaves["before"][:, None]) & (
        window - anchor_offsets <= leaves["after"][:, None]
    )


def find_earlier_leaves(suffixes: Suffixes, window: int) -> np.ndarray:
    """For each leaf (row) and window (column), return the earliest prior matching leaf, or -1.

    Most leaves branch off near the root, so only the rest are compared at full depth.
    """
    valid_mask = _valid_window_mask(suffixes.leaves, window)
    depth = anchor_word_count(window)
    candidates = Subtree(suffixes.paths(np.arange(depth))).under_internal_node(depth)
    forward_tree = Subtree(suffixes.take(candidates).paths(np.arange(window)))
    backward_tree = Subtree(
        suffixes.take(candidates).paths(-1 - np.arange(valid_mask.shape[1]))
    )
    locations = suffixes.leaves[list(_LOCATION_FIELDS)]
    sources = np.full(valid_mask.shape, -1, np.int32)
    for offset in range(valid_mask.shape[1]):
        has_window = valid_mask[candidates, offset]
        window_keys = forward_tree.nodes(window - offset) << 32 | backward_tree.nodes(
            offset
        )
        _, first_idx, inverse = np.unique(
            window_keys[has_window], return_index=True, return_inverse=True
        )
        leaf_idx = candidates[has_window]
        earliest_idx = leaf_idx[first_idx][inverse]
        sources[leaf_idx, offset] = np.where(
            locations[leaf_idx] != locations[earliest_idx], earliest_idx, -1
        )
    return sources


def find_repeated_runs(
    leaves: np.ndarray, sources: np.ndarray, window: int
) -> pa.Table:
    """Return one row per run of a leaf's consecutive windows that match the same earlier leaf."""
    is_boundary = (
        np.diff(sources, axis=1, prepend=np.int32(-1), append=np.int32(-1)) != 0
    )
    leaf_idx, min_offset = np.nonzero((sources >= 0) & is_boundary[:, :-1])
    _, max_offset = np.nonzero((sources >= 0) & is_boundary[:, 1:])
    duplicate = leaves[leaf_idx]
    original = leaves[sources[leaf_idx, max_offset]]
    return pa.table(
        {
            "doc_id": duplicate["doc_id"].copy(),
            "variant": duplicate["variant"].copy(),
            "start": duplicate["anchor"] - max_offset,
            "length": window + max_offset - min_offset,
            "source_id": original["doc_id"].copy(),
            "source_variant": original["variant"].copy(),
            "source_start": original["anchor"] - max_offset,
            "scattered": duplicate["scattered"].copy(),
        }
    )


def extract_unresolved_windows(
    suffixes: Suffixes, sources: np.ndarray, window: int
) -> tuple[Suffixes, np.ndarray]:
    """Extract ``scattered`` windows that occur first in their group but not necessarily globally.

    Each becomes its own leaf, with the full window as its prefix. Also returns the prefix hashes.
    """
    leaves = suffixes.leaves
    is_local_first = _valid_window_mask(leaves, window) & (sources < 0)
    leaf_idx, anchor_offsets = np.nonzero(is_local_first & leaves["scattered"][:, None])
    window_leaves = np.zeros(len(leaf_idx), _LEAF_DTYPE)
    window_leaves["doc_id"], window_leaves["anchor"] = (
        leaves["doc_id"][leaf_idx],
        leaves["anchor"][leaf_idx] - anchor_offsets,
    )
    window_leaves["variant"], window_leaves["after"] = (
        leaves["variant"][leaf_idx],
        window,
    )
    windows = Suffixes(
        window_leaves,
        suffixes.at[leaf_idx] - anchor_offsets,
        suffixes.data,
        suffixes.word_offsets,
    )
    return windows, np.fromiter(
        map(xxhash.xxh32_intdigest, windows.texts()), np.int64, len(leaf_idx)
    )

"""Utilities shared by both tokenizers: vocabulary file lookup and a segment encoding cache."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillroll.llm.texts import to_binary_array, to_utf8_buffers

# Memory overhead of a Python dict entry with a bytes key and value, excluding their contents.
_ENTRY_BYTES = 130

Encode = Callable[[list[str]], Iterable[Sequence[int]]]


def get_vocabulary_path(filename: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)


class SegmentCache:
    """Memory-bounded cache of token ids, keyed by text segment.

    A segment is a span of text whose token ids are independent of its context. Most segments in
    a corpus are duplicates, so only a small fraction of the text reaches the tokenizer.
    """

    def __init__(self, capacity_bytes: int = 96 << 20):
        self._capacity = capacity_bytes
        self._known: dict[bytes, bytes] = {}
        self._used = 0

    def ids(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_boundary: np.ndarray,
        encode: Encode,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them.

        ``is_boundary`` marks the bytes that start a segment; each text also starts a new segment.
        Only cache misses are passed to ``encode``.
        """
        boundaries = np.append(is_boundary, True)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed, id_offsets = to_utf8_buffers(
            self._packed_ids(distinct, encode).take(segments.indices)
        )
        return (
            packed.view(np.int32),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _packed_ids(self, segments: list[bytes], encode: Encode) -> pa.Array:
        if self._used > self._capacity:
            self._known, self._used = {}, 0
        packed = list(map(self._known.get, segments))
        miss_indices = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            miss_indices, encode([segments[i].decode() for i in miss_indices])
        ):
            packed[i] = self._known[segments[i]] = array("i", ids).tobytes()
            self._used += _ENTRY_BYTES + len(segments[i]) + 4 * len(ids)
        return pa.array(packed, pa.large_binary())

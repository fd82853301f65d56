"""MinHash LSH bands over character n-grams, robust to edits spread throughout a text.

An edit changes only the few n-grams that overlap it, so the unchanged fraction depends on the edit
rate rather than the text length. N-grams are hashed onto a ring, and each sample is the first hash
after a fixed point. Two texts agree on a sample at the rate their n-gram sets overlap
(Broder, "On the resemblance and containment of documents", 1997).
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillroll.llm.edit_embedding import encode_symbols
from tillroll.llm.texts import as_text, chained, splitmix64, sliced_udf

# At a 5% edit rate, about half the samples match, which gives about four matching bands.
_BANDS, _BAND_SAMPLES = 64, 4
# N-grams are eight symbols long. Padding puts boundary symbols in as many n-grams as the others.
_PADDING = b"\xff" * 7


def _compute_band_hashes(texts: pa.Array, points: np.ndarray) -> pa.Array:
    signatures = np.empty((len(texts), *points.shape), np.uint64)
    for signature, text in zip(signatures, texts):
        padded = _PADDING + encode_symbols(text.as_py() or " ").tobytes() + _PADDING
        hash_ring = np.sort(
            splitmix64(np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,)))
        )
        signature[:] = hash_ring.take(np.searchsorted(hash_ring, points), mode="wrap")
    bands = reduce(
        chained, np.moveaxis(signatures, -1, 0), np.arange(_BANDS, dtype=np.uint64)
    )
    return pa.ListArray.from_arrays(
        range(0, bands.size + 1, _BANDS), bands.ravel().view(np.int64)
    )


def gram_bands(text: Column | str, seed: int = 0) -> Column:
    """Return the n-gram band hashes of the full text, treating null or empty text as a space."""
    num_samples = _BANDS * _BAND_SAMPLES
    slots = (
        np.random.RandomState(seed)
        .permutation(num_samples)
        .reshape(_BANDS, _BAND_SAMPLES)
    )
    points = slots.astype(np.uint64) * np.uint64(2**64 // num_samples)
    return sliced_udf(
        lambda: partial(_compute_band_hashes, points=points), "array<bigint>"
    )(as_text(text))

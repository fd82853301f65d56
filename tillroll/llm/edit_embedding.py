"""CGK embedding: text fingerprints whose Hamming distance tracks edit distance.

A random walk scans a text from the start. At each step it emits the current character, and a random
bit that depends only on the step and that character decides whether it advances. All texts share
these bits, so two walks misaligned by an edit drift until they realign, and then agree again.
``k`` edits change about ``k * k`` emitted characters (Chakraborty, Goldenberg and Koucky,
"Streaming algorithms for embedding and computing edit distance in the low distance regime", 2016).

A fingerprint samples steps from several independent walks. Each sample is uniform over the whole
walk, and walks of different lengths sample the same step as often as possible. The fraction of
matching samples therefore estimates one minus the Hamming distance divided by the longer length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.texts import (
    as_text,
    to_binary_array,
    to_padded_matrix,
    sizes_to_offsets,
    sliced_udf,
    to_utf8_buffers,
)

# The random bits repeat after this many steps, so that their table fits in the CPU cache.
PERIOD = 1024
# Step counts are recorded once per block of characters, so a sample only replays its own block.
_BLOCK_SIZE = 16
_PAD_BYTE = 255


def encode_symbols(text: str) -> np.ndarray:
    """Encode each character as one byte, keeping ASCII and hashing the rest into 127 buckets."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbols = code_points.astype(np.uint8)
    non_ascii = np.flatnonzero(code_points > 127)
    symbols[non_ascii] = 128 + code_points[non_ascii] % 127
    return symbols


class SharedWalks:
    """Vectorised random walks whose random bits and sampled steps are shared by all texts."""

    def __init__(self, walks: int, samples: int, seed: int):
        rng = np.random.RandomState(seed)
        self.coins = rng.randint(2, size=(walks, PERIOD, 256), dtype=bool)
        # Force a periodic advance so that a block always takes fewer than PERIOD steps.
        self.coins[:, 31::32] = True
        steps = np.arange(PERIOD, dtype=np.int32)[:, None]
        advance_steps = np.minimum.accumulate(
            np.where(self.coins, steps, PERIOD)[:, ::-1], 1
        )[:, ::-1]
        next_steps = (advance_steps + 1) % PERIOD
        next_steps[:, :, _PAD_BYTE] = steps.T
        # A state is the flat offset of a (walk, step) row; state + symbol indexes the next state.
        self._origins = np.arange(walks, dtype=np.int32) * PERIOD * 256
        self._next = (self._origins[:, None, None] + next_steps * 256).ravel()
        # As in reservoir sampling, step t replaces the previous choice with probability 1/(t + 1).
        choices = [np.zeros((walks, samples))]
        while choices[-1].min() < 2**40:
            next_choice = np.floor(
                (choices[-1] + 1) / (1 - rng.random_sample((walks, samples)))
            )
            choices.append(np.minimum(next_choice, 2**40))
        self._choices = np.stack(choices, -1).astype(np.int64)

    def sampled_ticks(self, walk: int, lengths: np.ndarray) -> np.ndarray:
        """Return the sampled steps (columns) for each walk length (rows), which must be positive."""
        return np.stack(
            [
                steps[np.searchsorted(steps, lengths) - 1]
                for steps in self._choices[walk]
            ],
            1,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprint of each text."""
        symbols = [encode_symbols(text.as_py() or "") for text in texts]
        offsets = sizes_to_offsets([len(encoded) for encoded in symbols])
        blocks, bounds = to_padded_matrix(
            np.concatenate(symbols), offsets, _BLOCK_SIZE, _PAD_BYTE
        )
        non_empty = np.flatnonzero(np.diff(bounds))
        samples = np.full((len(texts), *self._choices.shape[:2]), _PAD_BYTE, np.uint8)
        for walk, step_counts in enumerate(self._durations(blocks, bounds)):
            step_offsets = sizes_to_offsets(step_counts)
            samples[non_empty, walk] = self._sample(
                walk, blocks, step_offsets, np.unique(step_offsets[bounds])
            )
        return to_binary_array(
            samples, np.arange(len(texts) + 1) * samples[0].size
        ).cast(pa.binary())

    def _durations(self, blocks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Count the steps that each walk (row) spends in each block (column)."""
        longest_first = np.argsort(-np.diff(bounds))
        first_blocks = bounds[longest_first]
        block_counts = np.diff(bounds)[longest_first]
        state = np.repeat(self._origins[:, None], len(block_counts), 1)
        step_counts = np.empty((len(state), len(blocks)), np.int16)
        for block_offset, num_active in enumerate(
            np.searchsorted(-block_counts, -np.arange(block_counts[0]))
        ):
            block_indices = first_blocks[:num_active] + block_offset
            start_state = state = state[:, :num_active]
            for symbol in np.ascontiguousarray(blocks[block_indices].T, np.int64):
                state = self._next.take(state + symbol)
            step_counts[:, block_indices] = (state - start_state >> 8) % PERIOD
        return step_counts

    def _sample(
        self,
        walk: int,
        blocks: np.ndarray,
        step_offsets: np.ndarray,
        text_bounds: np.ndarray,
    ) -> np.ndarray:
        """Return one walk's output at its sampled steps, for each non-empty text.

        ``step_offsets`` is the cumulative step count over all blocks, and ``text_bounds`` holds its
        values at text boundaries.
        """
        text_starts = text_bounds[:-1, None]
        sampled_steps = self.sampled_ticks(walk, np.diff(text_bounds))
        block_indices = (
            np.searchsorted(step_offsets, text_starts + sampled_steps, "right") - 1
        )
        current_steps = step_offsets[block_indices] - text_starts
        emitted = np.zeros(sampled_steps.shape, np.uint8)
        for symbol in np.moveaxis(blocks[block_indices], -1, 0):
            emitted = np.where(current_steps <= sampled_steps, symbol, emitted)
            state = self._origins[walk] + (current_steps & PERIOD - 1) * 256
            current_steps += self._next.take(state + symbol) - state >> 8 & PERIOD - 1
        # Add the step so that samples from different steps do not collide on a common letter.
        return (emitted + sampled_steps) % _PAD_BYTE


@dataclass(frozen=True)
class EditEmbedding:
    """Fingerprint configuration. Only fingerprints with the same shape and seed are comparable."""

    walks: int = 8
    bands_per_walk: int = 2
    band_samples: int = 10
    seed: int = 0

    @property
    def samples(self) -> int:
        """The fingerprint size in bytes, one per sample."""
        return self.walks * self.bands_per_walk * self.band_samples

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a deterministic binary fingerprint of the full text, treating null as empty."""
        walk_args = self.walks, self.bands_per_walk * self.band_samples, self.seed
        return sliced_udf(lambda: SharedWalks(*walk_args), "binary", 16 << 20)(
            as_text(text)
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching samples (0 to 1), or null if either input is null."""
        num_samples = self.samples

        def compute_similarity(pairs: pa.StructArray) -> pa.Array:
            is_valid = pairs.is_valid()
            left_bytes, right_bytes = (
                to_utf8_buffers(field)[0] for field in pairs.filter(is_valid).flatten()
            )
            scores = (left_bytes == right_bytes).reshape(-1, num_samples).mean(1)
            return pc.replace_with_mask(
                pa.nulls(len(pairs), pa.float64()), is_valid, scores
            )

        pair = F.struct(left.alias("left"), right.alias("right"))
        pair = F.when(left.isNotNull() & right.isNotNull(), pair)
        return sliced_udf(lambda: compute_similarity, "double")(pair)

    def bands(self, fingerprint: Column) -> Column:
        """Return one hash per LSH band. Texts a few edits apart are likely to share a hash."""
        starts = range(1, self.samples, self.band_samples)
        band_keys = (
            (F.lit(start), F.substring(fingerprint, start, self.band_samples))
            for start in starts
        )
        return F.array(*(F.xxhash64(*key) for key in band_keys))

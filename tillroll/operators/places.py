"""Filter wide rows without shuffling them, using a selection computed on a narrow projection.

Joining against the selected rows shuffles the whole table once the selection is too large to
broadcast. Encoded as a bitmap, the same selection takes one bit per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.storage import materialize

ROW_POSITION = "_place"

# Each bitmap block covers 1,024 consecutive positions in sixteen 64-bit words.
_BLOCK_INDEX = f"shiftright({ROW_POSITION}, 10)"
_WORD_INDEX = f"int(shiftright({ROW_POSITION}, 6) & 15)"
_BIT_MASK = f"shiftleft(1L, int({ROW_POSITION} & 63))"
# About 50 MB, covering 256 million positions. Above this, the planner picks the join strategy.
_MAX_BROADCAST_BLOCKS = 250_000
_BITS_PER_KEY = 32


def materialize_with_positions(df: DataFrame, label: str) -> DataFrame:
    """Materialize the rows in their current order, each with a unique ``ROW_POSITION``."""
    return materialize(
        df.withColumn(ROW_POSITION, F.monotonically_increasing_id()), label
    )


def split_by_position(
    df: DataFrame, selected_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``ROW_POSITION`` is in ``selected_df`` and all other rows."""
    words = ", ".join(
        f"bit_or(if({_WORD_INDEX} = {word}, {_BIT_MASK}, 0))" for word in range(16)
    )
    positions = selected_df.selectExpr(
        ROW_POSITION, f"{_BLOCK_INDEX} AS _block"
    ).repartition("_block")
    bitmap = positions.groupBy("_block").agg(F.expr(f"array({words}) AS _words"))
    bitmap = materialize(bitmap, "bitmap")
    if not (block_count := bitmap.count()):
        return df.limit(0), df
    if block_count <= _MAX_BROADCAST_BLOCKS:
        bitmap = F.broadcast(bitmap)
    joined = df.join(bitmap, F.expr(f"{_BLOCK_INDEX} = _block"), "left")
    is_selected = F.expr(f"coalesce(_words[{_WORD_INDEX}] & {_BIT_MASK}, 0) != 0")
    return tuple(
        joined.filter(condition).drop("_block", "_words")
        for condition in (is_selected, ~is_selected)
    )


def split_by_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the semi join and the anti join of two tables whose ``keys`` have the same types.

    Keys are first hashed to bitmap positions, as in a single-hash Bloom filter. Only matching rows
    and false positives (about 3% of the other rows) pass the filter and reach the exact join.
    """
    position = F.pmod(F.xxhash64(*keys), F.lit(_BITS_PER_KEY * lookup_df.count() + 1))
    splits = split_by_position(
        df.withColumn(ROW_POSITION, position),
        lookup_df.select(position.alias(ROW_POSITION)),
    )
    candidates, non_candidates = (split.drop(ROW_POSITION) for split in splits)
    matched, false_positives = (
        candidates.join(lookup_df, list(keys), how) for how in ("semi", "anti")
    )
    return matched, non_candidates.unionByName(false_positives)

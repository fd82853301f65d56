"""Fuzzy-match names to the nearest known name within edit distance two, without a cross join.

Each known name is split into segments. Two edits affect at most two segments, so the remaining
segments also appear in the other name, at a small offset. Both sides generate signatures (blocking
keys) that omit each pair of segments, and are equi-joined on them; only names that share most of
their characters are then compared. There are no false negatives, and the number of signatures per
name does not grow with its length.

Names that differ only in the omitted segments share a signature. Oversized blocks are excluded from
the join and subdivided in the next iteration using only the omitted text, where the edits must be.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import union_by_name
from tillroll.storage import materialize

MAX_EDITS = 2
_SEGMENTS = 6

# A block is oversized if more than this many known names share its signature.
MAX_BLOCK_SIZE = 8

# A layout is (first omitted segment, second omitted segment, middle text offset, length delta).
_INDEX_LAYOUTS = [
    (first, second, 0, 0) for first, second in combinations(range(_SEGMENTS), 2)
]

# Adjacent omitted segments may contain both edits in any combination. Otherwise each contains one
# edit, which changes the length by at most one.
_PROBE_LAYOUTS = [
    (first, second, shift, length_delta)
    for first, second in combinations(range(_SEGMENTS), 2)
    for length_delta in range(-MAX_EDITS, MAX_EDITS + 1)
    for shift in (-1, 0, 1)
    if (shift == 0 if second == first + 1 else abs(length_delta - shift) <= 1)
]


def _with_signatures(names: DataFrame, layouts: list[tuple[int, ...]]) -> DataFrame:
    """For each layout, hash the retained segments of ``rest`` into ``signature``.

    ``rest`` is replaced with the omitted segments.
    """

    def segment_offset(segment: str) -> str:
        return f"int(({segment}) * known_length div {_SEGMENTS})"

    def substr(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    boundaries = {
        "head_end": segment_offset("gap1"),
        "middle_start": f"if(gap2 = gap1 + 1, head_end, {segment_offset('gap1 + 1')} + shift)",
        "middle_end": f"middle_start + {segment_offset('gap2')} - {segment_offset('gap1 + 1')}",
        "tail_start": f"{segment_offset('gap2 + 1')} + growth",
    }
    head = substr("0", "head_end")
    tail = substr("tail_start", "own_length")
    retained = [head, substr("middle_start", "middle_end"), tail]
    layout_structs = ", ".join(f"struct{layout}" for layout in layouts)
    return (
        names.selectExpr("*", "length(rest) AS own_length")
        .selectExpr(
            "*", f"inline(array({layout_structs})) AS (gap1, gap2, shift, growth)"
        )
        .selectExpr("*", "own_length - growth AS known_length")
        .selectExpr("*", *[f"{expr} AS {name}" for name, expr in boundaries.items()])
        .filter(
            "known_length >= 0 AND head_end <= middle_start AND middle_end <= tail_start"
        )
        .selectExpr(
            *names.drop("signature", "rest").columns,
            f"xxhash64(signature, known_length, gap1, gap2, {', '.join(retained)}) AS signature",
            f"{substr('head_end', 'middle_start')} || {substr('middle_end', 'tail_start')} AS rest",
        )
    )


def generate_candidate_pairs(
    names: DataFrame, known_names: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return ``(name, known_name, known_id)`` candidates that include all pairs within two edits.

    Each signature yields at most ``max_block_size`` candidates per name, unless they differ from
    each other in no more than two characters, in which case the block cannot be split further.
    """
    distinct_known = known_names.groupBy("known_name").agg(
        F.min("known_id").alias("known_id")
    )
    index_names = distinct_known.selectExpr(
        "*", "0L AS signature", "known_name AS rest"
    )
    probe_names = materialize(
        names.selectExpr("name", "0L AS signature", "name AS rest"), "names"
    )
    pairs = []
    while True:
        index = materialize(_with_signatures(index_names, _INDEX_LAYOUTS), "name-index")
        block_sizes = (
            index.filter(f"length(rest) > {MAX_EDITS}").groupBy("signature").count()
        )
        oversized = materialize(
            block_sizes.filter(F.col("count") > max_block_size), "crowded-signatures"
        )
        probes = _with_signatures(probe_names, _PROBE_LAYOUTS)
        candidates = probes.join(
            index.join(oversized, "signature", "left_anti"), "signature"
        )
        pairs.append(candidates.select("name", "known_name", "known_id"))
        probe_names = materialize(
            probes.join(oversized, "signature", "left_semi").distinct(), "names"
        )
        if probe_names.isEmpty():
            return union_by_name(pairs)
        index_names = index.join(
            probe_names.select("signature").distinct(), "signature", "left_semi"
        )


def find_nearest_names(
    names: DataFrame, known_names: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Match each distinct ``name`` to the nearest ``(known_name, known_id)`` within two edits.

    Returns ``name``, ``known_id`` and the Levenshtein ``distance``; ties go to the smallest id.
    Unmatched names are omitted.
    """
    return (
        generate_candidate_pairs(names, known_names, max_block_size)
        .withColumn("distance", F.levenshtein("name", "known_name", MAX_EDITS))
        .filter("distance >= 0")
        .groupBy("name")
        .agg(F.expr("min(struct(distance, known_id)) AS nearest"))
        .select("name", "nearest.known_id", "nearest.distance")
    )

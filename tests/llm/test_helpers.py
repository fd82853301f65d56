"""Test word splitting, size-based slicing, prefix sums and tile assignment."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import split_words
from tillroll.llm.spreading import assign_tiles, with_exclusive_prefix_sum
from tillroll.llm.texts import WordBuffer, as_text, slice_by_size, to_utf8_buffers


@given(st.lists(st.none() | st.text(" \t\n\x0b\x08\x0e aé漢"), max_size=6))
@settings(deadline=None)
def test_word_buffer_matches_regex_split(texts):
    data, offsets = to_utf8_buffers(pa.array(["sliced off", *texts])[1:])
    words = WordBuffer(data, offsets)
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.data.tobytes() == b"".join(word + b" " for word in expected)
    assert all(
        data.tobytes().startswith(*pair) for pair in zip(expected, words.origins)
    )
    assert len(set(zip(expected, words.hashes()))) == len(set(expected))


def test_slices_cover_all_items_and_isolate_oversized_ones():
    slices = slice_by_size(np.array([3, 3, 50, 0, 4, 3]), 6)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_invalid_utf8_is_replaced(spark):
    # The input is deliberately invalid UTF-8.
    assert spark.range(1).select(as_text(F.lit(b"a\xffb"))).first()[0] == "a�b"


def test_prefix_sums_carry_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr(
        "id", "int(id % 9 = 0) AS kind", "id % 7 AS weight"
    )
    totals = Counter()
    for row in sorted(
        with_exclusive_prefix_sum(df, "before", "weight", ["id"], ["kind"]).collect(),
        key=lambda r: r.id,
    ):
        assert row.before == totals[row.kind]
        totals[row.kind] += row.weight


def test_tiles_split_skewed_cell_and_cover_each_pair_once(spark):
    df = spark.range(400).selectExpr(
        "id", "int(id < 390) AS cell", "id % 2 = 0 AS is_probe"
    )
    tiled_rows = assign_tiles(df, ["cell"], ["id"], probes=40, entries=50).collect()
    pair_counts = Counter(
        (probe.id, entry.id)
        for probe in tiled_rows
        if probe.is_probe
        for entry in tiled_rows
        if not entry.is_probe and (entry.cell, entry.tile) == (probe.cell, probe.tile)
    )
    assert len(pair_counts) == 195**2 + 5**2 and set(pair_counts.values()) == {1}
    assert max(Counter((row.cell, row.tile) for row in tiled_rows).values()) < 130

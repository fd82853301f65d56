"""Test Maglev table balance and stability, and shard assignment against a direct lookup."""

import re
from collections import Counter
from pathlib import Path

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_maglev_table,
    iter_slot_preferences,
    write_shards,
)


def expected_slot(key):
    if key is None:
        return 42
    return (
        int.from_bytes(xxhash.xxh64_digest(str(key).encode(), 42), signed=True)
        % TABLE_SIZE
    )


def test_slots_are_assigned_round_robin_by_preference():
    preferences = {shard: list(iter_slot_preferences(shard, 31)) for shard in (2, 5, 9)}
    assert all(sorted(slots) == list(range(31)) for slots in preferences.values())
    slot_to_shard = [None] * 31
    for i in range(31):
        shard = (2, 5, 9)[i % 3]
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot_to_shard[slot] is None)
        ] = shard
    assert build_maglev_table([9, 2, 5, 2], 31) == slot_to_shard


def test_table_is_balanced_and_shard_removal_remaps_few_slots():
    before = build_maglev_table(range(64))
    after = build_maglev_table(set(range(64)) - {17})
    assert set(Counter(before).values()) == {1024, 1025}
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    "shards, size", [([], 7), (range(8), 7), ([1], 9), ([1], 2**31 - 1)]
)
def test_rejects_invalid_table_parameters(shards, size):
    with pytest.raises(ValueError):
        build_maglev_table(shards, size)


def test_edge_case_rows_round_trip(spark, out):
    rows = [*enumerate(EDGE_CASE_TEXTS), (-7, "twice"), (-7, "twice"), (None, "no id")]
    docs_df = with_conflicting_columns(table(spark, rows), "slot", "shard")
    slot_to_shard = build_maglev_table(range(5))
    written_df = write_shards(docs_df, out, range(5))
    assert sorted(written_df.columns) == sorted(docs_df.columns)
    assert Counter(
        collect_sorted_rows(written_df, "doc_id", "text", "slot", "shard")
    ) == Counter(
        (key, text, expected_slot(key), slot_to_shard[expected_slot(key)])
        for key, text in rows
    )
    assert write_shards(make_corpus(spark, []), out, range(5)).isEmpty()


def test_shard_assignment_avoids_shuffles_and_python_udfs(spark):
    plan = get_executed_plan(assign_shards(spark.range(100), range(4), key="id"))
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|RDD|ShuffleQuery", plan
    )


def test_sample_documents_populate_all_shards(spark, sample_dir, out):
    slot_to_shard = build_maglev_table(range(queries.SHARDS))
    written_df = queries.document_shards(spark, sample_dir, out)
    assert collect_sorted_rows(written_df, "doc_id", "text", "shard") == sorted(
        (doc["doc_id"], doc["text"], slot_to_shard[expected_slot(doc["doc_id"])])
        for doc in stored(sample_dir)
    )
    assert len(list(Path(out).glob("shards/shard=*"))) == queries.SHARDS

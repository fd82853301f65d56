"""Test SimHash fingerprints, thresholds and near-duplicate groups against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    naive_connected_components,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import settings, measure_shuffle_bytes, collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.pigeonhole import (
    BitPartition,
    allocate_thresholds,
    partition_bits_by_correlation,
    hamming_components,
    choose_partition_count,
)
from tillroll.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tillroll.session import with_settings


def naive_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def naive_groups(fingerprints, max_distance=4):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return naive_connected_components(fingerprints, edges)


def test_allocates_lowest_cost_valid_thresholds():
    costs = [
        np.random.default_rng(part).exponential(size=(6, 40)).cumsum(0)
        for part in range(3)
    ]
    valid_allocations = [
        alloc for alloc in product(range(-1, 5), repeat=3) if sum(alloc) == 4 - 3 + 1
    ]
    for i, actual in enumerate(allocate_thresholds(costs, 4).T):
        expected = min(
            valid_allocations,
            key=lambda alloc: sum(cost[t + 1, i] for cost, t in zip(costs, alloc)),
        )
        assert tuple(actual) == expected


def test_skips_skewed_partition():
    uniform = np.full(2048, 100)
    skewed = np.eye(1, 2048, dtype=int)[0] * 204_800
    bit_ranges = [range(start, start + 21) for start in (0, 21, 42)]
    partitions = [
        BitPartition(bits, [n, n], 4)
        for bits, n in zip(bit_ranges, (uniform, skewed, uniform))
    ]
    costs = [partition.costs(np.zeros(1, np.uint64)) for partition in partitions]
    assert allocate_thresholds(costs, 4)[1] == -1


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.integers(2, size=(2000, 4)), 16) ^ (rng.random((2000, 64)) < 0.2)
    partitions = partition_bits_by_correlation(bits.T @ bits, 2000, 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]
    assert [choose_partition_count(size, 4) for size in (0, 10**6, 10**10)] == [3, 3, 2]


@pytest.mark.parametrize(
    "distance, tile_entries", [(4, 1024), (4, 64), (1, 64), (7, 256)]
)
def test_hamming_components_match_brute_force(spark, distance, tile_entries):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(60)] + [0, -1]
    fingerprints += [rng.getrandbits(24) for _ in range(300)]
    for _ in range(600):
        flipped_bits = rng.sample(range(63), rng.choice([distance, distance + 1]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    components = defaultdict(list)
    for node, root in hamming_components(df, distance, tile_entries).collect():
        components[root].append(node)
    actual = {node: min(group) for group in components.values() for node in group}
    singletons = {value: value for value in fingerprints}
    assert singletons | actual == naive_groups(singletons, distance)


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1].upper() + " more",
        "école",
        "ÉCOLE",
        "a b c d e",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, generate_text(9))]
    docs_df = with_conflicting_columns(
        table(spark, rows), "fingerprint", "root", "doc", "turn"
    )
    fingerprints = dict(enumerate(map(naive_simhash, texts)))
    groups = naive_groups(fingerprints)
    actual = [
        (n, value % 2**64, group)
        for n, value, group in collect_sorted_rows(near_duplicate_groups(docs_df))
    ]
    expected = sorted((n, fingerprints[n], groups[n]) for n in [*fingerprints, 3])
    assert actual == [*expected, (None, naive_simhash(generate_text(9)), None)]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [n for (n,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        *sorted(set(groups.values())),
        None,
    ]
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark, broadcast_limit):
    a, b, c, d = (generate_text(80, seed) for seed in "abcd")
    expected = [
        (1, a, "en"),
        (2, b, "de"),
        (2, c, "en"),
        (4, None, None),
        (None, d, "en"),
    ]
    duplicates = [
        (2, a),
        (2, b, "en"),
        (3, c),
        (4, None),
        (5, ""),
        (None, a),
        (None, d, "fr"),
    ]
    conf = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    deduped_df = drop_near_duplicates(
        with_settings(table(spark, [*duplicates, *expected]), conf)
    )
    assert Counter(
        collect_sorted_rows(deduped_df, "doc_id", "text", "lang")
    ) == Counter(expected)


def test_sample_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc["doc_id"]: naive_simhash(doc["text"]) for doc in stored(sample_dir)
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", group)
        for n, group in naive_groups(fingerprints).items()
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == sorted(
        expected
    )


def test_deduplication_does_not_shuffle_retained_texts(spark):
    # Use random words so that shuffle compression cannot hide the size of the texts.
    texts = [random.Random(n).randbytes(5000).hex(" ", 50) for n in range(300)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(make_corpus(spark, [*texts, *texts[:10]]))
        assert (
            measure_shuffle_bytes(spark, deduped_df.collect) < sum(map(len, texts)) / 4
        )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(enumerate(texts))

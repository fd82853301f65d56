"""Test the distributed algorithms against brute force, with limits set low enough to be reached."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import combinations
from pathlib import Path

import pytest

from tests.support import collect_sorted_rows
from tillroll.analytics.baskets import frequent_product_sets, product_pairs
from tillroll.operators.clusters import cluster_by_link
from tillroll.operators.name_matching import (
    generate_candidate_pairs,
    find_nearest_names,
)
from tillroll.operators.order_statistics import histogram, medians
from tillroll.storage import CHECKPOINT_SETTING


def test_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        f"group {size} {span}": [
            Decimal(rng.randint(-span, span)) / 10_000 for _ in range(size)
        ]
        for size in (1, 2, 3, 10, 501, 1000)
        for span in (1, 300, 10**7, 10**14 - 1)
    } | {None: [Decimal(1), Decimal(2)], "unknown": []}
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(records, "name string, amount decimal(14,4)")
    actual = medians(histogram(df, ["name"], "amount"), ["name"], "amount").collect()
    assert {row.name: row[1:] for row in actual} == {
        name: (len(values), 1, statistics.median(values) if values else None)
        for name, values in groups.items()
    }


def test_clusters_include_all_transitive_links(spark):
    rng = random.Random(2)
    chain = [(node + step, f"chain {node}") for node in range(300) for step in (0, 1)]
    star = [(node, "hub") for node in range(1000, 1500)]
    random_graph = [
        (rng.randrange(-400, 0), f"knot {rng.randrange(400)}") for _ in range(500)
    ]
    records = [
        *chain,
        *star,
        *random_graph,
        (2**63 - 1, None),
        (2000, "alone"),
        (2000, "alone"),
    ]

    clusters = {node: {node} for node, _ in records}
    first_node_by_link = {}
    for node, link in records:
        if link is not None:
            merged = (
                clusters[node] | clusters[first_node_by_link.setdefault(link, node)]
            )
            clusters.update(dict.fromkeys(merged, merged))

    df = spark.createDataFrame(records, "member bigint, shared string")
    assert collect_sorted_rows(cluster_by_link(df, "member", "shared")) == sorted(
        (node, min(cluster), len(cluster)) for node, cluster in clusters.items()
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, costs = costs, [i]
        for j, right_char in enumerate(right, 1):
            costs.append(
                min(prev[j] + 1, costs[-1] + 1, prev[j - 1] + (left_char != right_char))
            )
    return costs[-1]


@pytest.mark.parametrize("crowd", [0, 8])
def test_matches_all_names_within_two_edits(spark, crowd):
    rng, alphabet = random.Random(3), "abé😀 "
    known_names = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(1, 26), 3, 3, 60]
    ]
    known_names.append(known_names[10])

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            n_removed = rng.randrange(2)
            name = (
                name[:pos] + rng.choice([*alphabet, "", ""]) + name[pos + n_removed :]
            )
        return name

    names = {add_typos(name) for name in known_names for _ in range(80)} - {""}
    nearest = {}
    for name in names:
        candidates = [
            (i, other)
            for i, other in enumerate(known_names)
            if abs(len(other) - len(name)) <= 2
        ]
        nearest[name] = min(
            [(3, 0), *[(edit_distance(name, other), i) for i, other in candidates]]
        )
    matches_df = find_nearest_names(
        spark.createDataFrame([(name,) for name in names], "name string"),
        spark.createDataFrame(
            list(enumerate(known_names)), "known_id bigint, known_name string"
        ),
        crowd,
    )
    assert collect_sorted_rows(matches_df) == sorted(
        (n, i, d) for n, (d, i) in nearest.items() if d <= 2
    )


def test_names_with_common_prefix_avoid_all_pairs_comparison(spark):
    def count_candidates(size: int) -> int:
        names_df = spark.range(size).selectExpr(
            "id AS known_id",
            "'steel water bottle ' || left(md5(string(id)), 8) AS known_name",
        )
        return generate_candidate_pairs(
            names_df.selectExpr("known_name || 'x' AS name"), names_df
        ).count()

    assert 2000 <= count_candidates(2000) < 5 * count_candidates(500) < 100 * 2000


@pytest.fixture(scope="module")
def baskets() -> list[set[int]]:
    rng = random.Random(4)
    small_baskets = [{-1, *rng.sample(range(12), rng.randint(0, 7))} for _ in range(60)]
    return [
        *small_baskets,
        {-1, *range(8, 90)},
        {-1, *range(70, 150)},
        {-1, 85, 86, 149},
    ]


def make_purchases(spark, baskets):
    timestamp = datetime(2021, 1, 1, 9)
    records = [
        (customer_id, timestamp, product)
        for customer_id, basket in enumerate(baskets)
        for product in basket
    ]
    edge_cases = [
        records[0],
        (None, timestamp, 1),
        (0, None, 1),
        (999, timestamp, None),
    ]
    schema = "customer_id bigint, transaction_date timestamp_ntz, product_id bigint"
    return spark.createDataFrame(records + edge_cases, schema)


@pytest.mark.parametrize("piece_size", [3, 1000])
def test_pair_counts_are_exact_regardless_of_chunk_size(spark, baskets, piece_size):
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    actual = product_pairs(make_purchases(spark, baskets), piece_size).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*p, n) for p, n in pair_counts.items() if n > 1
    )
    for row in actual:
        has_a, has_b = (
            [product in basket for basket in baskets] for product in row[:2]
        )
        assert (row.baskets_a, row.baskets_b) == (sum(has_a), sum(has_b))
        assert row.lift == pytest.approx(
            len(baskets) * row.baskets_both / sum(has_a) / sum(has_b)
        )
        expected = (
            None if all(has_a) else pytest.approx(statistics.correlation(has_a, has_b))
        )
        assert row.correlation == expected


@pytest.mark.parametrize("load, piece_size", [(20, 1000), (10**6, 1000), (10**6, 5)])
def test_frequent_itemsets_are_exact_regardless_of_partitioning(
    spark, baskets, load, piece_size
):
    expected, level = {}, {(): baskets}
    while level:
        candidates = defaultdict(list)
        for itemset, matching_baskets in level.items():
            for basket in matching_baskets:
                for product in basket:
                    if not itemset or product > itemset[-1]:
                        candidates[*itemset, product].append(basket)
        level = {
            itemset: matches
            for itemset, matches in candidates.items()
            if len(matches) >= 3
        }
        expected |= {
            ",".join(map(str, p)): len(matches)
            for p, matches in level.items()
            if len(p) > 1
        }

    purchases_df = make_purchases(spark, baskets)
    itemsets_df = frequent_product_sets(
        purchases_df, mining_load=load, piece_size=piece_size
    )
    assert collect_sorted_rows(itemsets_df, "product_ids", "baskets") == sorted(
        expected.items()
    )


def test_large_basket_of_frequent_products_does_not_materialize_all_suffixes(spark):
    products = range(20_000)
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    purchases_df = make_purchases(
        spark, [products, *zip([*products, *products]), *[(1, 2, 19_999)] * 2]
    )
    existing_paths = set(checkpoint_dir.glob("basket-prefixes-*/rows"))
    itemsets_df = frequent_product_sets(purchases_df, one_in=10**6)
    assert collect_sorted_rows(itemsets_df, "product_ids") == [
        ("1,19999",),
        ("1,2",),
        ("1,2,19999",),
        ("2,19999",),
    ]
    (suffixes_path,) = (
        set(checkpoint_dir.glob("basket-prefixes-*/rows")) - existing_paths
    )
    assert (
        spark.read.parquet(str(suffixes_path)).selectExpr("sum(size(rest))").first()[0]
        == 3 * 3
    )

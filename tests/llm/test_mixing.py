"""Test budgets against hand-computed values, and sampling against a sequential scan per leaf."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_executed_plan, collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.mixing import (
    OTHER,
    Domain,
    allocate_leaf_budgets,
    mix_corpus,
    allocate_budget,
)

RECIPE = {
    "web": Domain(3, {"en": 2, "de": 1}, {"crawl": 1, "forum": 1}),
    "books": Domain(1, {OTHER: 1}, {"novels": 1, "banned": 0}),
}
CATCH_ALL_RECIPE = {"all": Domain(1, {OTHER: 1}, {OTHER: 1})}
LEAVES = [
    *(("web", lang, source) for lang in ("en", "de") for source in ("crawl", "forum")),
    ("books", OTHER, "novels"),
]


@given(
    st.integers(0, 500),
    st.lists(st.tuples(st.floats(0.01, 9), st.integers(0, 99)), max_size=6),
)
def test_allocations_use_budget_and_respect_capacities(budget, children):
    weights = [child[0] for child in children]
    capacities = [child[1] for child in children]
    allocations = allocate_budget(budget, weights, capacities)
    assert sum(allocations) == min(budget, sum(capacities))
    for allocation, (weight, capacity) in zip(allocations, children):
        assert 0 <= allocation <= capacity
        if allocation < capacity:
            assert all(
                (allocation + 1) / weight >= (a - 1) / w
                for a, w in zip(allocations, weights)
            )


@pytest.mark.parametrize(
    "capacities, budgets",
    [
        ([999, 999, 999, 999, 999], [300, 300, 150, 150, 300]),
        ([100, 999, 999, 999, 999], [100, 500, 150, 150, 300]),
        ([100, 200, 999, 999, 999], [100, 200, 300, 300, 300]),
        ([100, 200, 50, 150, 999], [100, 200, 50, 150, 700]),
        ([1, 2, 3, 4, 0], [1, 2, 3, 4, 0]),
    ],
    ids=["enough", "other source", "other language", "other domain", "exhausted"],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(capacities, budgets):
    leaf_capacities = {**dict(zip(LEAVES, capacities)), ("books", OTHER, "banned"): 999}
    assert allocate_leaf_budgets(RECIPE, leaf_capacities, 1200) == dict(
        zip(LEAVES, budgets)
    )


def test_each_leaf_is_sampled_in_epoch_order_until_budget_is_met(spark):
    lang_sources = [("en", "crawl")] * 12 + [
        ("en", "forum"),
        ("de", "crawl"),
        (None, "novels"),
    ]
    lang_sources += [("fr", "crawl"), ("en", "banned"), ("en", None)]
    docs = table(
        spark,
        [(n, generate_text(1 + n % 23, n), *lang_sources[n % 18]) for n in range(720)],
    )
    candidates_df = docs.selectExpr("*", "explode(sequence(0, 2)) AS epoch").selectExpr(
        "epoch",
        "xxhash64(7, epoch, xxhash64(doc_id, text))",
        "doc_id",
        "text",
        "lang",
        "source",
    )
    rows_by_leaf = {leaf: [] for leaf in LEAVES}
    for epoch, _, doc_id, text, lang, source in collect_sorted_rows(candidates_df):
        leaf = LEAVES[-1] if source == "novels" else ("web", lang, source)
        rows_by_leaf.get(leaf, []).append((doc_id, epoch, len(split_words(text))))
    capacities = {
        leaf: sum(row[2] for row in leaf_rows) * 5 // 6
        for leaf, leaf_rows in rows_by_leaf.items()
    }
    expected = []
    for leaf, remaining_budget in allocate_leaf_budgets(
        RECIPE, capacities, 6000
    ).items():
        for row in rows_by_leaf[leaf]:
            expected += [row] * (remaining_budget > 0)
            remaining_budget -= row[2]
    mixed_df = mix_corpus(docs.repartition(5), RECIPE, 6000, max_epochs=2.5, seed=7)
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch", "n_tokens") == sorted(
        expected
    )
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs = with_conflicting_columns(
        table(spark, rows), "epoch", "leaf", "identity", "before"
    )
    mixed_df = mix_corpus(docs, CATCH_ALL_RECIPE, 10**9)
    assert mixed_df.columns == [*docs.columns, "n_tokens", "draw"]
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "text", "epoch")) == Counter(
        (*row, epoch) for row in rows if split_words(row[1]) for epoch in (0, 1)
    )
    assert (
        mix_corpus(docs, CATCH_ALL_RECIPE, 0).isEmpty()
        and mix_corpus(make_corpus(spark, []), RECIPE).isEmpty()
    )
    assert (
        mix_corpus(
            make_corpus(spark, EDGE_CASE_TEXTS), CATCH_ALL_RECIPE, 4, tokens=F.lit(1)
        ).count()
        == 4
    )


def test_rejects_invalid_recipes(spark):
    with pytest.raises(ValueError, match="negative"):
        Domain(1, {"en": -1}, {})
    with pytest.raises(ValueError, match="one domain"):
        mix_corpus(make_corpus(spark, []), {"a": RECIPE["web"], "b": RECIPE["web"]})


def test_sample_mix_matches_domain_weights_without_shuffle(spark, sample_dir):
    input_tokens = sum(len(split_words(doc["text"])) for doc in stored(sample_dir))
    mixed_df = queries.source_mix(spark, sample_dir)
    tokens_by_domain = Counter()
    for row in mixed_df.collect():
        tokens_by_domain[row.leaf.partition("/")[0]] += row.n_tokens
    assert (
        tokens_by_domain.total() >= input_tokens
        and "Exchange" not in get_executed_plan(mixed_df)
    )
    for name, domain in queries.RECIPE.items():
        assert tokens_by_domain[name] / tokens_by_domain.total() == pytest.approx(
            domain.weight, abs=0.02
        )

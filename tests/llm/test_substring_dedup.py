"""Test substring deduplication against a naive index of all sliding windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import connect_duckdb, get_executed_plan, collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.substring_dedup import (
    plan_prefixes,
    remove_repeats,
    find_repeated_passages,
)
from tillroll.llm.suffix_trees import build_anchored_suffixes
from tillroll.llm.texts import WordBuffer, to_utf8_buffers


def naive_passages(texts, window):
    first_seen, passages = {}, []
    for doc_id, text in sorted(texts.items()):
        words, next_source = split_words(text), None
        for start in range(len(words) - window + 1):
            source = first_seen.setdefault(
                tuple(words[start : start + window]), (doc_id, start)
            )
            if source == next_source:
                passages[-1][2] += 1
            elif source != (doc_id, start):
                passages.append([doc_id, start, window, *source])
            next_source = source != (doc_id, start) and (source[0], source[1] + 1)
    return list(map(tuple, passages))


def naive_removal(texts, window):
    removed = {doc_id: set() for doc_id in texts}
    for doc_id, start, length, *_ in naive_passages(texts, window):
        removed[doc_id].update(range(start, start + length))
    return [
        (
            n,
            len(words),
            len(removed[n]),
            [word for i, word in enumerate(words) if i not in removed[n]],
        )
        for n, words in sorted((n, split_words(text)) for n, text in texts.items())
    ]


def generate_overlapping_texts(seed):
    """Generate texts with shared boilerplate, overlapping passages and repeating patterns."""
    rng = random.Random(seed)
    word_pool = generate_text(400, seed).split()

    def make_segment():
        start = rng.randrange(350)
        size = rng.randint(1, 45)
        low_entropy = " ".join(rng.choices(["ab", "c"], k=size))
        same_affixes = " ".join(
            f"same-head-{rng.randrange(2)}-same-tail" for _ in range(size)
        )
        shared = " ".join(word_pool[start : start + size])
        return rng.choice(
            [
                shared,
                generate_text(size, rng.random()),
                "la " * size,
                low_entropy,
                same_affixes,
            ]
        )

    return [
        " ".join(
            [
                make_segment(),
                generate_text(30, "boilerplate"),
                make_segment(),
                make_segment(),
            ]
        )
        for _ in range(150)
    ]


@pytest.mark.parametrize(
    "window, group_leaves", [(20, 65_536), (20, 40), (7, 8), (3, 500), (1, 64)]
)
def test_repeated_passages_are_independent_of_group_size(spark, window, group_leaves):
    texts = generate_overlapping_texts(window + group_leaves)
    passages_df = find_repeated_passages(
        make_corpus(spark, texts), window, group_leaves
    )
    assert collect_sorted_rows(passages_df) == naive_passages(
        dict(enumerate(texts)), window
    )


def test_frequent_passage_does_not_skew_groups(spark):
    texts = [f"{generate_text(60, n)} {'spam ' * 40}" for n in range(600)]
    plan = plan_prefixes(make_corpus(spark, texts), 20, group_leaves=1000)
    leaves = build_anchored_suffixes(
        np.arange(len(texts)), WordBuffer(*to_utf8_buffers(pa.array(texts))), 20
    )
    assert (
        leaves[1].shape[1] > 10_000
        and max(Counter(plan.place(*leaves)).values()) < 1500
    )


def test_removes_frequent_passage_without_exploding_windows(spark):
    texts = [
        f"{generate_text(10, n)} {generate_text(80, 'boilerplate')}" for n in range(100)
    ]
    deduped_df = remove_repeats(make_corpus(spark, texts), group_leaves=40).select(
        "doc_id", "n_removed"
    )
    assert "explode" not in get_executed_plan(deduped_df)
    expected = naive_removal(dict(enumerate(texts)), 20)
    assert collect_sorted_rows(deduped_df) == [
        (doc_id, n_removed) for doc_id, _, n_removed, _ in expected
    ]


def test_handles_edge_case_rows(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                generate_text(19),
                generate_text(19),
                generate_text(20),
                generate_text(21),
            ]
        )
    )
    rows = [*texts.items(), (10, texts[10]), (None, generate_text(21))]
    docs_df = with_conflicting_columns(
        table(spark, rows), "n_words", "spans", "doc", "cut", "start"
    )
    deduped_df = remove_repeats(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "n_removed"]
    actual = collect_sorted_rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    expected = naive_removal(texts, 20)
    expected = [
        *sorted([*expected, expected[10]]),
        (None, 21, 0, split_words(generate_text(21))),
    ]
    assert [(*row[:3], split_words(row[3])) for row in actual] == expected
    assert all(
        text == texts[n] for n, _, n_removed, text in actual[:-1] if not n_removed
    )
    assert remove_repeats(make_corpus(spark, [])).isEmpty()


def test_texts_with_same_id_are_treated_as_separate_documents(spark):
    texts = [*generate_overlapping_texts(0), generate_text(200, "clean")]
    docs_df = table(spark, [(n % 2, text) for n, text in enumerate(texts)])
    sorted_rows = collect_sorted_rows(
        docs_df.selectExpr("doc_id", "xxhash64(text) AS variant", "text")
    )
    expected = naive_removal(
        {n: text for n, (*_, text) in enumerate(sorted(sorted_rows))}, 20
    )
    actual = collect_sorted_rows(
        remove_repeats(docs_df, group_leaves=200), "n_words", "n_removed", "text"
    )
    assert (200, 0, texts[-1]) in actual
    assert sorted((*row[:2], split_words(row[2])) for row in actual) == sorted(
        r[1:] for r in expected
    )


def test_preserves_whitespace_around_removed_passages(spark):
    docs_df = make_corpus(spark, ["a b c", " Title\n\na\tb  c\nend. \n", "x a b c"])
    actual = [
        text
        for _, text in collect_sorted_rows(
            remove_repeats(docs_df, window=3), "doc_id", "text"
        )
    ]
    assert actual == ["a b c", " Title\n\nend. \n", "x "]


def test_sample_digests_match_reference(spark, sample_dir):
    expected = naive_removal(
        {doc["doc_id"]: doc["text"] for doc in stored(sample_dir)}, 20
    )
    actual = collect_sorted_rows(queries.repeat_removal(spark, sample_dir))
    assert actual == sorted(
        connect_duckdb(sample_dir).sql(queries.REPEAT_REMOVAL_SQL).fetchall()
    )
    assert actual == [
        (*counts, hashlib.sha256(" ".join(words).encode()).hexdigest())
        for *counts, words in expected
    ]

"""Test the edit embedding against a naive walk, and edit classes against pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    naive_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillroll.llm.edit_classes import edit_classes, within_edit_distance
from tillroll.llm.edit_distance import batch_within_edit_distance
from tillroll.llm.edit_embedding import (
    PERIOD,
    EditEmbedding,
    SharedWalks,
    encode_symbols,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def apply_random_edits(text, num_edits, seed):
    """Corrupt ``text`` with random character insertions, deletions and substitutions."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos, (inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            [("Q", 0), ("", 1), ("Z", 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def test_fingerprint_samples_match_naive_walk():
    walks = SharedWalks(walks=2, samples=30, seed=5)
    for text, fingerprint in zip(
        EDGE_CASE_TEXTS, walks(pa.array(EDGE_CASE_TEXTS)).to_pylist()
    ):
        expected = []
        for walk, coin_flips in enumerate(walks.coins):
            emitted = []
            for symbol in encode_symbols(text or "").tolist():
                emitted.append(symbol)
                while not coin_flips[(len(emitted) - 1) % PERIOD, symbol]:
                    emitted.append(symbol)
            steps = walks.sampled_ticks(walk, np.array([len(emitted)]))[0].tolist()
            expected += [
                (emitted[step] + step) % 255 if emitted else 255 for step in steps
            ]
        assert list(fingerprint) == expected


def test_similarity_reflects_text_overlap(spark):
    embedding = EditEmbedding()
    text = generate_text(9000, 1)
    other_text = generate_text(9000, 2)
    suffix_length = len(text) // 3
    variants = [
        text,
        apply_random_edits(text, 1, 0),
        text[:-suffix_length] + other_text[:suffix_length],
        other_text,
        None,
    ]
    rows = [(n, text, variant) for n, variant in enumerate(variants)] + [(9, "", None)]
    pairs_df = spark.createDataFrame(rows, "doc_id long, text string, copy string")
    fingerprints_df = pairs_df.select(
        "doc_id", *(embedding.fingerprint(c).alias(c) for c in ("text", "copy"))
    )
    scores_df = fingerprints_df.select(
        "doc_id", embedding.likeness(fingerprints_df["text"], fingerprints_df["copy"])
    )
    identical, one_edit, new_suffix, unrelated, empty, both_empty = (
        row[1] for row in collect_sorted_rows(scores_df)
    )
    assert identical == both_empty == 1 and one_edit > 0.85
    assert 0.55 < new_suffix < 0.8 and unrelated < 0.2 and empty == 0


@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 12))
@settings(deadline=None, max_examples=1000)
def test_bounded_edit_distance(left, right, limit):
    assert within_edit_distance(left, right, limit) == (
        edit_distance(left, right) <= limit
    )


def test_large_edit_distances_are_exact():
    for seed in range(6):
        text = generate_text(120, seed)
        edited = apply_random_edits(text, 20 * seed + 1, seed)[3 * seed :]
        distance = edit_distance(text, edited)
        assert within_edit_distance(
            text, edited, distance
        ) and not within_edit_distance(edited, text, distance - 1)


def test_batch_edit_distance_handles_mixed_length_pairs():
    # Synthetic texts: short strings over a small alphabet, and periodic strings with random edits.
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab😀 ", k=rng.randrange(14))) for _ in range(8000)]
    pairs = [
        *zip(texts, texts[1:]),
        *(("ab" * 90, apply_random_edits("ab" * 90, n, n)) for n in range(20)),
    ]
    limits = [rng.randrange(13) for _ in pairs]
    expected = [edit_distance(*pair) <= limit for pair, limit in zip(pairs, limits)]
    assert batch_within_edit_distance(pairs, limits).tolist() == expected


def test_long_texts_match_up_to_relative_edit_threshold(spark):
    # Synthetic corruption: 1.5% random edits, and substitutions at and just over the 5% limit.
    text = generate_text(2000, "scattered")[:10_000]
    at_limit = "".join("#" if pos % 20 == 19 else char for pos, char in enumerate(text))
    over_limit = at_limit.replace("#", "%")[:-2] + "%%"
    # Single-sample bands make every pair a candidate, so the result depends only on verification.
    embedding = EditEmbedding(bands_per_walk=32, band_samples=1)
    docs = make_corpus(
        spark, [text, apply_random_edits(text, 150, 0), at_limit, over_limit]
    )
    assert collect_sorted_rows(edit_classes(docs, embedding=embedding)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
    ]


def test_default_bands_find_near_duplicates_across_text_lengths(spark):
    cases = [
        (num_words, edit_rate)
        for num_words in (20, 200, 2000)
        for edit_rate in (0.01, 0.02, 0.045)
    ] * 8
    texts = []
    for seed, (num_words, edit_rate) in enumerate(cases):
        # The second text of each pair is a synthetically corrupted copy of the first.
        text = generate_text(num_words, seed)
        texts += [
            text,
            apply_random_edits(text, max(1, int(edit_rate * len(text))), seed),
        ]
    classes = dict(edit_classes(make_corpus(spark, texts)).collect())
    assert all(class_id // 2 == doc_id // 2 for doc_id, class_id in classes.items())
    missed_rates = [
        edit_rate
        for n, (_, edit_rate) in enumerate(cases)
        if classes[2 * n + 1] != 2 * n
    ]
    assert len(missed_rates) <= 2 and set(missed_rates) <= {0.045}


def test_classes_are_connected_components_of_verified_candidates(spark):
    # Texts in a group share a prefix, and therefore buckets, but only some are near duplicates.
    texts = []
    for group in range(5):
        for member in range(8):
            text = generate_text(120, group) + generate_text(8, (group, member))
            texts += [
                text,
                apply_random_edits(text, 2, member),
                apply_random_edits(text, 4, member),
            ]
    embedding = EditEmbedding(walks=4, bands_per_walk=1, band_samples=5)
    fingerprints_df = make_corpus(spark, texts).select(
        "doc_id", embedding.fingerprint("text").alias("print")
    )
    bands = dict(
        fingerprints_df.select(
            "doc_id", embedding.bands(fingerprints_df["print"])
        ).collect()
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(bands, 2)
        if within_edit_distance(texts[a], texts[b], 2)
    ]
    edges = [(a, b) for a, b in similar_pairs if set(bands[a]) & set(bands[b])]
    assert len(edges) > 0.9 * len(similar_pairs) > 50
    classes_df = edit_classes(
        make_corpus(spark, texts), max_edits=2, embedding=embedding
    )
    assert dict(classes_df.collect()) == naive_connected_components(bands, edges)


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, apply_random_edits(EDGE_CASE_TEXTS[-1], 3, 0)),
        (3, "one"),
        (None, "lone"),
    ]
    classes_df = edit_classes(
        with_conflicting_columns(table(spark, rows), "node", "class_id", "fingerprint")
    )
    expected = [(n, 0 if n == 1 else n) for n in [*range(len(EDGE_CASE_TEXTS)), 3]]
    assert collect_sorted_rows(classes_df) == [
        *sorted(expected),
        (20, len(EDGE_CASE_TEXTS) - 1),
        (None, None),
    ]
    assert edit_classes(make_corpus(spark, [])).isEmpty()

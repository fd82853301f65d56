"""Test cross-parsing against a naive parser, and language identification on held-out data."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.language_id import (
    MAX_LANGUAGES,
    SEGMENT_BYTES,
    LanguageModel,
    identify_languages,
    filter_known_languages,
    train_language_models,
    count_phrases,
    build_suffix_automaton,
)

# Syllables for two synthetic languages.
SYLLABLES = {"north": "sk or th ul gra ven", "south": "ci ma lo pe ña zu"}


def naive_phrase_count(exemplar, text):
    count = start = 0
    while start < len(text):
        end = start + 1
        while (
            end < len(text)
            and end % SEGMENT_BYTES
            and text[start : end + 1] in exemplar
        ):
            end += 1
        count, start = count + 1, end
    return count


@given(
    st.text("abé", min_size=1),
    st.lists(st.text("abcé", min_size=1), min_size=1, max_size=4),
)
@settings(deadline=None)
def test_phrase_counts_match_naive_greedy_parser(exemplar, texts):
    exemplar, texts = exemplar.encode(), [*texts, texts[0] * 200]
    model = LanguageModel("x", len(exemplar), build_suffix_automaton(exemplar))
    assert model.edges[:, 2].max() <= 2 * len(exemplar)
    (counts,), _ = count_phrases(pa.array(texts), [model])
    assert counts.tolist() == [
        naive_phrase_count(exemplar, f"{text} ".encode()) for text in texts
    ]


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(n, generate_text(200, n, SYLLABLES["north"]), "north") for n in range(60)]
    rows += [(None, generate_text(300, "few", SYLLABLES["south"]), "south")] * 2
    rows += [
        (70, None, "null text"),
        (71, "123", "no letters"),
        (72, "unlabelled", None),
    ]
    return train_language_models(
        with_conflicting_columns(table(spark, rows), "lot", "passage", "rank"),
        passages=32,
    )


def test_exemplars_are_size_limited_and_built_from_valid_rows(languages):
    assert [model.name for model in languages] == ["north", "south"]
    assert languages[1].exemplar_bytes < languages[0].exemplar_bytes <= 32 * 257


def test_prediction_uses_full_text(spark, languages):
    north, south = (
        generate_text(5000, "new", SYLLABLES[name]) for name in ("north", "south")
    )
    texts = [
        north[:9000] + south,
        south[:9000] + north.upper(),
        "это совсем другой язык",
    ]
    result = collect_sorted_rows(
        identify_languages(make_corpus(spark, texts), languages)
    )
    assert [row[-2] for row in result[:2]] == ["south", "north"]
    assert min(result[0][-1], result[1][-1]) > 0.5 and result[2][-1] < 0.1


def test_filter_keeps_text_mixing_two_known_languages(spark, languages):
    bilingual_text = " ".join(
        generate_text(1000, "both", syllables) for syllables in SYLLABLES.values()
    )
    filtered_df = filter_known_languages(
        make_corpus(spark, [bilingual_text, "это совсем другой язык", None]), languages
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(0,)]


def test_handles_edge_case_rows(spark, languages):
    docs = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_TEXTS), "lang_pred", "score"
    )
    predictions_df = identify_languages(docs.union(docs), languages)
    assert predictions_df.columns == [*docs.columns, "lang_score"]
    rows = collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "lang_score")
    assert rows[::2] == rows[1::2] and all(0 <= score <= 1 for _, _, score in rows)
    assert [row for row in rows[::2] if row[1] == "und"] == [
        (n, "und", 0) for n in (0, 1, 2, 5)
    ]
    assert identify_languages(make_corpus(spark, []), languages).isEmpty()


def test_training_allows_no_labels_and_rejects_too_many(spark):
    empty_models = train_language_models(make_corpus(spark, []))
    assert collect_sorted_rows(
        identify_languages(make_corpus(spark, ["word"]), empty_models), "lang_pred"
    ) == [("und",)]
    with pytest.raises(ValueError, match="language labels"):
        train_language_models(
            table(spark, [(n, "word", str(n)) for n in range(MAX_LANGUAGES + 1)])
        )


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in stored(sample_dir)}
    predictions_df = queries.language_predictions(spark, sample_dir)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id]
        for row in predictions_df.collect()
        if row.held_out
    ]
    assert len(is_correct) > len(true_labels) / 4 and sum(is_correct) > 0.97 * len(
        is_correct
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in get_executed_plan(
        predictions_df
    )

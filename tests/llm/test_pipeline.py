"""Test that each pipeline stage handles injected defects and leaves clean documents unchanged."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
)
from tillroll.storage import materialize

SHARED_PASSAGE = generate_text(60, "shared")
TEXTS = {
    **{n: generate_text(300, n) for n in range(40)},
    50: None,
    51: "12345 ...",
    52: generate_text(300, 0),
    53: generate_text(3000, "long"),
    54: generate_text(3000, "long") + " added",
    55: f"{generate_text(200, 55)}\n{SHARED_PASSAGE}",
    56: f"{generate_text(100, 56)}\n{SHARED_PASSAGE} {generate_text(100, 57)}",
    57: SHARED_PASSAGE,
}
CONFLICTING_COLUMNS = (
    "given",
    "lang_pred",
    "n_words",
    "epoch",
    "leaf",
    "fingerprint",
    "doc",
    "decoded",
)

BLANK_ROWS = [(1, None, "en", "src0"), (2, "", "en", "src0"), (3, " \n", None, None)]
REPEATED = (4, generate_text(80, 4), "en", "src0")
NON_BLANK_ROWS = [
    REPEATED,
    REPEATED,
    (5, generate_text(80, 5), "en", None),
    (6, generate_text(30_000, 6), "en", "src0"),
    (None, generate_text(80, 7), "en", "src0"),
]


def run_all_stages(spark, docs):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, ""), name))
    return results


@pytest.fixture(scope="module")
def results(spark):
    rows = [
        (n, text, "en" if n else None, "src9" if n < 5 else "src0", len(text or ""))
        for n, text in TEXTS.items()
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, rows[7]]), *CONFLICTING_COLUMNS
    )
    return [result.collect() for result in run_all_stages(spark, docs)]


def test_stages_remove_invalid_and_duplicate_text(results):
    lang_filtered, near_deduped, substring_deduped = (
        {row.doc_id: row.text for row in rows} for rows in results[:3]
    )
    assert TEXTS.items() - lang_filtered.items() == {(n, TEXTS[n]) for n in (50, 51)}
    assert lang_filtered.keys() - near_deduped.keys() == {52, 54} and len(
        results[1]
    ) == len(near_deduped)
    del near_deduped[57]
    assert substring_deduped == near_deduped | {
        56: f"{generate_text(100, 56)}\n{generate_text(100, 57)}"
    }


def test_mixing_upsamples_rare_source_and_downsamples_common_source(results):
    input_ids, mixed_ids, tokenised_ids = (
        sorted(row.doc_id for row in rows) for rows in results[2:]
    )
    assert mixed_ids[:10] == sorted([*range(5)] * 2) and set(mixed_ids) < set(input_ids)
    assert tokenised_ids == mixed_ids and all(
        row.round_trip and row.ids for row in results[-1]
    )


def test_columns_pass_through(results):
    for row in sum(results[:-1], []):
        assert list(row.asDict())[:-1] == [*DOCUMENT_SCHEMA.names, *CONFLICTING_COLUMNS]
        assert (row.lang, row.n_chars, *row[5:-1]) == (
            "en",
            len(row.text),
            *CONFLICTING_COLUMNS,
        )


def test_handles_edge_case_and_empty_tables(spark):
    rows = [(n or None, text, "en") for n, text in enumerate(reversed(EDGE_CASE_TEXTS))]
    output_rows = run_all_stages(spark, table(spark, rows))[-1].collect()
    assert output_rows and all(row.round_trip for row in output_rows)
    assert run_all_stages(spark, make_corpus(spark, []))[-1].isEmpty()


def run_single_stage(spark, stage, rows):
    """Run one stage on raw rows, check that extra columns pass through, and return the output."""
    result = stage(
        spark, with_conflicting_columns(table(spark, rows), *CONFLICTING_COLUMNS), ""
    ).collect()
    assert all(row[name] == name for row in result for name in CONFLICTING_COLUMNS)
    return result


@pytest.mark.parametrize(
    "stage, expected",
    [
        (corpus_pipeline.keep_known_languages, NON_BLANK_ROWS),
        (corpus_pipeline.keep_one_per_group, [BLANK_ROWS[0], *NON_BLANK_ROWS[1:]]),
        (corpus_pipeline.cut_repeated_passages, [*BLANK_ROWS, *NON_BLANK_ROWS]),
    ],
)
def test_filters_on_raw_rows(spark, stage, expected):
    assert Counter(
        row[:4]
        for row in run_single_stage(spark, stage, [*BLANK_ROWS, *NON_BLANK_ROWS])
    ) == Counter(expected)


def test_language_filter_keeps_valid_text_in_unlabelled_corpus(spark):
    unlabelled_rows = [
        row[:2] for row in (*BLANK_ROWS, (8, "12345 ..."), *NON_BLANK_ROWS)
    ]
    filtered_rows = run_single_stage(
        spark, corpus_pipeline.keep_known_languages, unlabelled_rows
    )
    assert Counter(row[:3] for row in filtered_rows) == Counter(
        (*row[:2], None) for row in NON_BLANK_ROWS
    )


def test_language_filter_keeps_ambiguous_text_and_drops_unknown_languages(
    spark, sample_dir
):
    # Synthetic Finnish, Indonesian, Dutch and Russian sentences.
    unknown_lang_texts = [
        "Hyvää huomenta, tänään on kaunis päivä ja me menemme yhdessä metsään poimimaan marjoja. ",
        "Selamat pagi, hari ini cuaca sangat cerah dan kami akan pergi bersama ke pasar. ",
        "Goedemorgen, vandaag is het een mooie dag en wij gaan samen naar de markt. ",
        "Это совсем другой язык. ",
    ]
    known_rows = [
        (doc["doc_id"], doc["text"], doc["lang"]) for doc in stored(sample_dir)
    ]
    known_rows += [
        (-n, text, None) for n, text in enumerate(["A.", "De.", "Re.", "Edrere."], 1)
    ]
    unknown_rows = [
        (-n, text * 10, None) for n, text in enumerate(unknown_lang_texts, 10)
    ]
    filtered_rows = run_single_stage(
        spark, corpus_pipeline.keep_known_languages, [*known_rows, *unknown_rows]
    )
    assert {row.doc_id for row in filtered_rows} == {
        doc_id for doc_id, _, _ in known_rows
    }


def test_mixing_on_raw_rows(spark):
    null_metadata_rows = [(n, text, None, None) for n, text, *_ in NON_BLANK_ROWS]
    mixed_rows = run_single_stage(
        spark, corpus_pipeline.mix_sources, [*BLANK_ROWS, *null_metadata_rows]
    )
    assert Counter(row[:4] for row in mixed_rows) == Counter(null_metadata_rows)


def test_tokenisation_on_raw_rows(spark):
    rows = run_single_stage(
        spark, corpus_pipeline.tokenise, [*BLANK_ROWS, *NON_BLANK_ROWS]
    )
    assert len(rows) == len(BLANK_ROWS) + len(NON_BLANK_ROWS) and all(
        row.round_trip for row in rows
    )
    assert {row.doc_id: row.ids for row in rows if not row.ids} == {1: None, 2: []}
    overwritten_df = corpus_pipeline.tokenise(
        spark, with_conflicting_columns(make_corpus(spark, [""]), "ids"), ""
    )
    assert overwritten_df.columns.count("ids") == 1 and overwritten_df.first().ids == []


def test_pipeline_runs_end_to_end_on_sample_data(spark, sample_dir):
    rows = (
        corpus_pipeline.run(spark, sample_dir).select("doc_id", "round_trip").collect()
    )
    assert all(row.round_trip for row in rows)
    assert len(stored(sample_dir)) / 2 < len(set(rows)) < len(stored(sample_dir))

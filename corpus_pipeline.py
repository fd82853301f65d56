"""Build a mixed, deduplicated and tokenised training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns, passing extra columns through unchanged
regardless of their names. Texts are never truncated, and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import queries
from tillroll.llm.language_id import (
    has_letter,
    filter_known_languages,
    train_language_models,
)
from tillroll.llm.mixing import mix_corpus
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.substring_dedup import remove_repeats
from tillroll.operators.frames import quoted
from tillroll.session import build_session
from tillroll.sources.tables import read_table
from tillroll.storage import materialize, write_table


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``text`` and ``required_cols``, and pack all columns except ``text`` into ``given``.

    The struct protects them from name collisions with columns that an operator adds.
    """
    passthrough = F.struct(*map(quoted, docs.drop("text").columns))
    return docs.select("text", *required_cols, passthrough.alias("given"))


def _restore_columns(
    packed_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Unpack ``packed_df`` into the original columns of ``docs``, applying any ``overrides``."""
    column_exprs = {"text": F.col("text"), **overrides}
    passthrough = F.col("given")
    return packed_df.select(
        [column_exprs.get(name, passthrough[name]).alias(name) for name in docs.columns]
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no trained language model, and fill in missing ``lang`` labels.

    The filter depends only on the text, so duplicate rows are kept or dropped together. Texts that
    are null, empty or without letters are dropped. If there are no labelled rows to train on, all
    remaining rows are returned unchanged.
    """
    language_models = train_language_models(docs)
    if not language_models:
        return docs.filter(has_letter("text"))
    filtered_df = filter_known_languages(
        _pack_passthrough_columns(docs), language_models
    )
    return _restore_columns(
        filtered_df, docs, lang=F.coalesce("given.lang", "lang_pred")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates.

    Null ids sort last. At most one copy of a duplicate row is kept. Null and blank texts form a
    single group.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long passages, and drop documents that lose all their words.

    ``n_chars`` is recomputed, and is null for a null text. Null, empty and short texts are left
    unchanged, as are rows with a null id. Duplicate rows have the same passages removed, but are
    not deduplicated against each other.
    """
    deduped_df = remove_repeats(
        _pack_passthrough_columns(docs, "doc_id"), queries.REPEAT_WINDOW
    )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return _restore_columns(filtered_df, docs, n_chars=F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target weights, emitting one row per epoch in which a document is sampled.

    A null language or source is treated as unlisted in the recipe. Null and blank texts have no
    tokens and are never sampled. Duplicate rows are counted separately and sampled together.
    """
    return _restore_columns(
        mix_corpus(
            _pack_passthrough_columns(docs, "doc_id", "lang", "source"), queries.RECIPE
        ),
        docs,
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, and flag whether they decode to the original.

    All rows are kept. ``ids`` is null for a null text and empty for an empty one. ``ids``,
    ``n_tokens`` and ``round_trip`` overwrite input columns of the same name; other extra columns
    pass through unchanged.
    """
    token_cols = ["ids", "n_tokens", "round_trip"]
    passthrough_cols = (
        F.col("given")[name].alias(name)
        for name in docs.drop("text", *token_cols).columns
    )
    return queries.with_piece_ids(_pack_passthrough_columns(docs)).select(
        *passthrough_cols, *token_cols
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, free_shuffles=True)
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description="Prepare a tokenised training corpus.")
    parser.add_argument("input", help="a folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder in which to store the table training_corpus"
    )
    args = parser.parse_args()
    write_table(run(build_session(), args.input), args.output, "training_corpus")


if __name__ == "__main__":
    main()

"""Predefined queries for the corpus operators, each a function of ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels`` and ``embeddings`` Parquet tables. Vocabulary
files are read from ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.edit_classes import edit_classes
from tillroll.llm.language_id import identify_languages, train_language_models
from tillroll.llm.mixing import OTHER, Domain, mix_corpus
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.quality import train_quality_model, score_quality
from tillroll.llm.sentence_pieces import encode_and_decode_pieces
from tillroll.llm.sharding import write_shards
from tillroll.llm.simhash import near_duplicate_groups
from tillroll.llm.substring_dedup import remove_repeats
from tillroll.llm.texts import WORD_PATTERN
from tillroll.llm.token_files import read_tokens, write_tokens
from tillroll.llm.vocabulary import get_vocabulary_path
from tillroll.sources.tables import read_table
from tillroll.storage import create_scratch_folder

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
REPEAT_WINDOW = 20
NEIGHBOURS, QUERY_ID_STEP = 20, 20
QUALITY_THRESHOLD = 0.3
SHARDS = 64

# Target mixture for the sample corpus. Its few wiki sources are intentionally upsampled 2x.
RECIPE = {
    "web": Domain(
        weight=0.40,
        languages={"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.14, OTHER: 0.02},
        sources={"src0": 2, "src1": 1, "src2": 1, "src3": 1, OTHER: 8},
    ),
    "books": Domain(
        weight=0.35,
        languages={"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
        sources={"src4": 3, "src5": 2, "src6": 2, "src7": 1, "src8": 1},
    ),
    "wikis": Domain(
        weight=0.25,
        languages={"en": 0.40, "de": 0.20, "fr": 0.20, "es": 0.20},
        sources={"src9": 2, "src10": 1, "src11": 1},
    ),
}


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def token_offsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token ids, and read back each document's offset and checksum."""
    output_path = output_dir or create_scratch_folder(spark, "tokens")
    tokenizer_path = get_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    write_tokens(
        read_table(spark, data_dir, "documents"), output_path, tokenizer_path, END_ID
    )
    tokens = read_tokens(spark, output_path, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on two thirds of them."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold(3) == 1
    )
    predictions = identify_languages(
        docs, train_language_models(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score"
    )


def edit_distance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the same class id to documents within a small character edit distance."""
    return edit_classes(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 vectors by inner product for every 20th id."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


# DuckDB reference implementation of ``repeat_removal``, written for clarity rather than scale.
REPEAT_REMOVAL_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
        unnest([array_to_string(words[n:n + 19], ' ') FOR n IN range(1, len(words) - 18)]) AS text
    FROM docs
), repeats AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY text ORDER BY doc_id, start) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats)
    USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 20 or more words, keeping the first, and hash the remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), REPEAT_WINDOW
    )
    normalised_text = F.concat_ws(
        " ", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target weights of its domains, languages and sources."""
    return mix_corpus(read_table(spark, data_dir, "documents"), RECIPE)


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to balanced shards, with few reassignments when one is added or removed."""
    output_path = output_dir or create_scratch_folder(spark, "sharded")
    return write_shards(
        read_table(spark, data_dir, "documents"), output_path, range(SHARDS)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, training on the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group id."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def with_piece_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add SentencePiece ``ids``, ``n_tokens``, ``decoded`` text and a ``round_trip`` match flag."""
    tokenized = encode_and_decode_pieces(
        "text", get_vocabulary_path(PIECE_MODEL, tokenizer_dir)
    )
    return docs.withColumns(
        {"ids": tokenized["ids"], "decoded": tokenized["decoded"]}
    ).withColumns(
        {
            "n_tokens": F.size("ids"),
            "round_trip": F.col("decoded").eqNullSafe(F.col("text")),
        }
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to SentencePiece ids, decode them, and compare with the original."""
    tokenized = with_piece_ids(read_table(spark, data_dir, "documents"), tokenizer_dir)
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return tokenized.select("doc_id", "ids", "n_tokens", digest, "round_trip")

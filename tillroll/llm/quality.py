"""A multiple-instance quality classifier that treats a document as a bag of passages.

Labels are per document, but a single passage may determine the label. Each passage is encoded,
gated attention learns the passage weights, and the weighted mean of the encodings is scored (see
:mod:`tillroll.llm.attention`).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.attention import Bags, GatedAttention, fit_attention
from tillroll.llm.texts import (
    WordBuffer,
    as_text,
    chained,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    get_value_sizes,
    sliced_udf,
    to_utf8_buffers,
)

PASSAGE_BYTES = 384

# The members of each byte class. Two more classes cover the remaining ASCII and non-ASCII bytes.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".",
    b",;:'\"()-",
    b"!?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES)
                if byte in members
            ),
            len(_BYTE_CLASSES) + (byte > 0x7F),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_BUCKETS = 64
_WORD_LENGTH_BUCKETS = 16
# Combinations of two flags: a word is new to the passage; the trigram it ends, to the document.
_NUM_NOVELTY_FEATURES = 4
NUM_FEATURES = (
    _NUM_BYTE_CLASSES**2
    + _WORD_BUCKETS
    + _WORD_LENGTH_BUCKETS
    + _NUM_NOVELTY_FEATURES
    + 1
)


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def encode_passages(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_BYTES`` and extract features.

    The features are the square roots of the relative frequencies of byte-class bigrams, hashed
    words, word lengths and repetitions, plus the log passage length. An empty text has one empty
    passage.
    """
    data, offsets = to_utf8_buffers(texts)
    lengths = np.diff(offsets)
    bag_sizes = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    text_idx = parent_indices(bag_sizes)
    starts = (
        offsets[text_idx]
        + concat_ranges(np.zeros_like(bag_sizes), bag_sizes)
        * lengths[text_idx]
        // bag_sizes[text_idx]
    )
    passage_bytes = np.diff(starts, append=len(data))

    def compute_sqrt_freqs(
        passage_idx: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_idx * num_bins + values, minlength=len(starts) * num_bins
        )
        counts = counts.reshape(-1, num_bins)
        return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))

    byte_to_passage = parent_indices(passage_bytes)
    byte_classes = _BYTE_TO_CLASS.take(data)
    prev_classes = np.roll(byte_classes, 1)
    prev_classes[offsets[:-1][lengths > 0]] = _BYTE_TO_CLASS[ord("\n")]

    words = WordBuffer(data, offsets)
    word_to_passage = byte_to_passage[words.origins]
    hashes = words.hashes()
    trigram_hashes = words.text_numbers.astype(np.uint64)
    word_positions = np.arange(len(hashes)) - words.bounds[words.text_numbers]
    for lag in range(3):
        trigram_hashes = chained(
            trigram_hashes, np.roll(hashes, lag) * (word_positions >= lag)
        )
    novelty = 2 * _is_duplicate(trigram_hashes) + _is_duplicate(
        chained(word_to_passage.astype(np.uint64), hashes)
    )

    features = [
        compute_sqrt_freqs(
            byte_to_passage,
            prev_classes * _NUM_BYTE_CLASSES + byte_classes,
            _NUM_BYTE_CLASSES**2,
        ),
        compute_sqrt_freqs(
            word_to_passage, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        compute_sqrt_freqs(
            word_to_passage,
            np.minimum(np.diff(words.offsets) - 2, _WORD_LENGTH_BUCKETS - 1),
            _WORD_LENGTH_BUCKETS,
        ),
        compute_sqrt_freqs(word_to_passage, novelty, _NUM_NOVELTY_FEATURES),
        np.log((passage_bytes + 1) / PASSAGE_BYTES),
    ]
    return Bags(np.column_stack(features).astype(np.float32), bag_sizes)


@dataclass(frozen=True)
class QualityModel:
    """The training feature means and the network that scores mean-centred passage features."""

    centre: np.ndarray
    network: GatedAttention

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's score and per-passage attention weights."""
        bags = encode_passages(texts)
        result = self.network.forward(Bags(bags.instances - self.centre, bags.sizes))
        weights = pa.ListArray.from_arrays(
            sizes_to_offsets(bags.sizes), result.attention.astype("f4")
        )
        # Matrix product rounding varies between batches; round so identical texts score the same.
        scores = result.probability.round(9)
        return pa.StructArray.from_arrays([scores, weights], ["score", "attention"])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4096,
    max_doc_bytes: int = 16_384,
    seed: int = 0,
) -> QualityModel | None:
    """Fit a model to ``labels`` (``doc_id``, binary ``quality``), or return None if none apply.

    Training uses a seeded sample of at most ``sample_size`` labelled documents no larger than
    ``max_doc_bytes``. Only their passage features are collected to the driver, at most 130 MB with
    the defaults. Labels that are null or not 0 or 1 are ignored, and multiple labels for a document
    are averaged. Null text is treated as empty.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    texts = docs.select("doc_id", F.coalesce(as_text("text"), F.lit("")).alias("text"))
    texts = texts.filter(F.octet_length("text") <= max_doc_bytes)
    sampled_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "semi")
    sampled_labels = sampled_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(
        sample_size
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        bags = encode_passages(texts)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(bags.sizes) * NUM_FEATURES, bags.instances.ravel()
        )

    features = sliced_udf(lambda: extract_features, "array<float>")(
        F.col("text")
    ).alias("features")
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "label", features)
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(sample):
        return None
    feature_lists = sample["features"].combine_chunks()
    passage_features = feature_lists.flatten().to_numpy().reshape(-1, NUM_FEATURES)
    feature_means = passage_features.mean(0)
    bags = Bags(
        passage_features - feature_means, get_value_sizes(feature_lists) // NUM_FEATURES
    )
    return QualityModel(
        feature_means, fit_attention(bags, sample["label"].to_numpy(), seed=seed)
    )


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality_score`` (probability of label 1) and ``passage_weights`` (attention weights).

    Scoring uses every passage of ``text`` and no other column. Null and empty texts are scored as
    one empty passage, and identical texts get the same score. Without a model every score is 0.5.
    """
    score = F.lit(0.5)
    weights = F.lit(None).cast("array<float>")
    if model is not None:
        prediction = sliced_udf(lambda: model, "score double, attention array<float>")(
            as_text("text")
        )
        score = prediction["score"]
        weights = prediction["attention"]
    return docs.withColumns({"quality_score": score, "passage_weights": weights})

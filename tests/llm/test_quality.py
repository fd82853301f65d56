"""Test the quality model's gradients, attention weights and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.attention import Bags, GatedAttention
from tillroll.llm.quality import (
    PASSAGE_BYTES,
    encode_passages,
    train_quality_model,
    score_quality,
)

# Synthetic spam to inject into otherwise clean texts.
SPAM = " BUY!! $$$ 100 NOW!!" * 12
LABEL_SCHEMA = "doc_id long, quality int"


def test_gradient_matches_finite_differences():
    rng = np.random.RandomState(0)
    bags = Bags(rng.normal(size=(9, 5)), np.array([1, 3, 5]))
    labels = np.array([1, 0, 1])
    network = GatedAttention.untrained(5, 4, rng)

    def compute_loss():
        probabilities = network.forward(bags).probability
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for weights, gradients in zip(network, network.gradient(bags, labels)):
        for idx in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[idx], abs=1e-6
            )
            weights[idx] -= 1e-7


def test_features_do_not_depend_on_other_texts_in_batch():
    batched = encode_passages(pa.array(EDGE_CASE_TEXTS * 2))
    unbatched = [
        encode_passages(pa.array([text], pa.string())).instances
        for text in EDGE_CASE_TEXTS * 2
    ]
    assert np.array_equal(batched.instances, np.vstack(unbatched))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(20 + n, n) + SPAM * (n % 2) + " " + generate_text(200, -n)
        for n in range(200)
    ]
    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [*texts, None]), "label", "quality", "features"
    )
    return train_quality_model(
        docs.union(docs), spark.createDataFrame([*labels, (200, 0)], LABEL_SCHEMA), 150
    )


def test_attention_detects_trailing_spam_passage(spark, model):
    docs = make_corpus(
        spark, [generate_text(1500, "new"), generate_text(1500, "new") + SPAM]
    )
    clean_doc, spam_doc = score_quality(docs, model).orderBy("doc_id").collect()
    assert clean_doc.quality_score > 0.8 and spam_doc.quality_score < 0.2
    assert spam_doc.passage_weights[-1] > 0.5


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_TEXTS), "quality_score", "score"
    )
    scored_df = score_quality(docs.union(docs), model)
    assert scored_df.columns == [*docs.columns, "passage_weights"]
    rows = collect_sorted_rows(scored_df, "doc_id", "quality_score", "passage_weights")
    assert rows[::2] == rows[1::2] and rows[0][1:] == rows[2][1:]
    for doc_id, score, weights in rows:
        assert 0 <= score <= 1 and sum(weights) == pytest.approx(1)
        assert len(weights) * PASSAGE_BYTES >= len(
            (EDGE_CASE_TEXTS[doc_id] or "").encode()
        )
    assert score_quality(make_corpus(spark, []), model).isEmpty()


def test_model_trained_without_labels_returns_neutral_score(spark):
    docs = make_corpus(spark, ["text"])
    untrained_model = train_quality_model(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert collect_sorted_rows(
        score_quality(docs, untrained_model), "quality_score"
    ) == [(0.5,)]


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in stored(sample_dir, "labels")
    }
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(stored(sample_dir))
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0

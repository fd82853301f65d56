"""Predict missing product categories with a classifier trained on labelled catalogue products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, CurationRules
from tillroll.functions.text import standard_category
from tillroll.operators.frames import union_by_name, top_per_group
from tillroll.storage import materialize

_SMOOTHING = 0.1

# Added to every feature set when scoring. It carries the priors, so every class gets a score.
_BIAS_FEATURE = ""


def _extract_features(name_column: str) -> Column:
    """Return the name's distinct case-folded words plus a log2 price bucket."""
    casefolded = F.lower(F.upper(F.ifnull(name_column, F.lit(""))))
    words = F.regexp_extract_all(casefolded, F.lit(r"[\pL\pN]+"), 0)
    price_bucket = F.expr(
        "concat('price ', nvl(string(floor(log2(price))), 'unknown'))"
    )
    return F.array_append(F.array_distinct(words), price_bucket)


def _compute_feature_weights(training: DataFrame) -> DataFrame:
    """Compute each feature's per-class log-likelihood ``gain`` relative to an unseen feature.

    Bias feature rows hold the class log prior instead, plus the ``unseen`` feature log likelihood.
    """
    counts = training.select("category", F.explode("_clues").alias("clue"))
    counts = materialize(counts.groupBy("clue", "category").count(), "clue-counts")
    vocab_size = counts.select("clue").distinct().count()
    unseen_log_prob = F.log(
        _SMOOTHING / (F.sum(F.size("_clues")) + _SMOOTHING * vocab_size)
    )
    class_priors = training.groupBy("category").agg(
        F.lit(_BIAS_FEATURE).alias("clue"),
        F.log(F.count("*")).alias("gain"),
        unseen_log_prob.alias("unseen"),
    )
    is_first_per_feature = (
        F.row_number().over(Window.partitionBy("clue").orderBy("category")) == 1
    )
    weights = counts.withColumns(
        {"gain": F.log1p(F.col("count") / _SMOOTHING), "is_first": is_first_per_feature}
    )
    return materialize(
        union_by_name([class_priors, weights.drop("count")]), "clue-evidence"
    )


def predict_categories(
    sales: DataFrame, products: DataFrame, rules: CurationRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``predicted_category`` from each sale's standardised product name and its price.

    The model is naive Bayes, trained only on the catalogue; the point-of-sale category is ignored.
    It is stored as a weight table over the full catalogue vocabulary and applied with a join. The
    prediction is null only if no catalogue product has a category.
    """
    training = products.filter("category IS NOT NULL").select(
        standard_category(F.col("category"), rules.category_aliases).alias("category"),
        _extract_features("product_name").alias("_clues"),
    )
    featurized = sales.withColumn(
        "_clues", _extract_features("product_name_standardized")
    )
    featurized = materialize(featurized, "described-sales")
    num_known_features = F.sum("known").over(Window.partitionBy("_clues"))
    scores = (
        featurized.select("_clues")
        .distinct()
        .withColumn("clue", F.explode(F.array_append("_clues", _BIAS_FEATURE)))
        .join(_compute_feature_weights(training), "clue")
        .groupBy("_clues", "category")
        .agg(
            *map(
                F.expr,
                ["sum(gain) gain", "max(unseen) unseen", "count_if(is_first) known"],
            )
        )
        .withColumn(
            "score", F.round(F.col("gain") + num_known_features * F.col("unseen"), 9)
        )
    )
    predictions = top_per_group(scores, ["_clues"], [F.desc("score"), "category"], 1)
    predictions = materialize(
        predictions.selectExpr("_clues", "category AS predicted_category"),
        "predictions",
    )
    return featurized.join(predictions, "_clues", "left").drop("_clues")

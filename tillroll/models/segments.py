"""Customer segmentation using k-means on log-transformed recency, frequency and monetary value."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.customers import rfm_measures
from tillroll.operators.frames import cast_to_double
from tillroll.storage import materialize

_MEASURES = ("recency_days", "frequency", "monetary")
_RESTARTS = 5


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add ``point``, the log RFM measures standardised to zero mean and unit variance."""
    log_features = [F.log1p(name) for name in _MEASURES]
    stats = customers.select(
        *[F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features]
    ).first()
    scaled = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]
    return customers.withColumn("point", F.array(*scaled))


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("point")))


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit weighted k-means, with random restarts in the rare case that a cluster is empty."""
    estimator = KMeans(k=num_clusters, weightCol="count", maxIter=50, tol=0.01, seed=0)
    model = estimator.fit(points)
    for seed in range(1, _RESTARTS + 1):
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
        model = estimator.setInitMode("random").setSeed(seed).fit(points)
    return model


def segment_customers(
    sales: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Return each customer's RFM measures and ``segment``; segment 0 has the highest spend."""
    measures = materialize(
        cast_to_double(rfm_measures(sales, as_of), "monetary"), "customer-measures"
    )
    customers = _with_scaled_features(measures)
    points = materialize(customers.groupBy("point").count(), "customer-points")
    num_clusters = min(num_segments, points.count())
    if num_clusters < 2:
        return measures.withColumn("segment", F.lit(0))

    model = _fit_kmeans(_with_feature_vector(points), num_clusters)
    cluster_spend = [
        centroid[_MEASURES.index("monetary")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(cluster_spend)), key=cluster_spend.__getitem__, reverse=True
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(_with_feature_vector(customers)).select(
        *measures.columns, segment.cast("int").alias("segment")
    )

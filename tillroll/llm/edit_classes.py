"""Cluster near-duplicate texts by edit distance, using LSH banding and exact verification.

Texts that share a fingerprint band become candidate pairs, which are verified by exact edit
distance (Zhang and Zhang, "EmbedJoin", KDD 2017). Dozens of edits permanently misalign a
fingerprint's random walks, so texts that share a character n-gram band are also candidates.

To avoid generating every pair in a bucket, members are first compared with a single hub node. After
that, only pairs still in different clusters can change the result, and all of those are checked.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.edit_distance import batch_within_edit_distance
from tillroll.llm.edit_embedding import EditEmbedding
from tillroll.llm.gram_bands import gram_bands
from tillroll.llm.spreading import assign_tiles
from tillroll.llm.texts import as_text, sliced_udf
from tillroll.operators.clusters import connected_components
from tillroll.storage import materialize

_TILE_SIZE = 512
_VERIFY_BATCH_BYTES = 8 << 20
# Measured on the longer text of each pair. A text repeated across many pairs compresses to almost
# nothing in a shuffle, so adaptive query execution would put far more than this in one task.
_CHARACTERS_PER_TASK = 64 << 20


def within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``limit``."""
    return bool(batch_within_edit_distance([(left, right)], [limit])[0])


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, max_edits: int | None, max_edit_ratio: float
) -> DataFrame:
    """Return the ``(node, other)`` pairs whose texts are within the edit distance limit.

    ``pairs`` must include the two text lengths as ``size`` and ``other_size``.
    """

    def get_edit_limit(pair: tuple[str, str]) -> int:
        limit = int(max_edit_ratio * max(map(len, pair)))
        return limit if max_edits is None else min(limit, max_edits)

    def verify_batch(batch: pa.StructArray) -> pa.Array:
        text_pairs = list(zip(*(field.to_pylist() for field in batch.flatten())))
        return pa.array(
            batch_within_edit_distance(
                text_pairs, list(map(get_edit_limit, text_pairs))
            )
        )

    # The length difference is a lower bound on edit distance, so prune before joining the texts.
    max_length = F.greatest("size", "other_size")
    candidates = pairs.filter(
        F.expr("abs(size - other_size)") <= max_edit_ratio * max_length
    ).distinct()
    candidates = materialize(candidates, "edit-candidates", free_shuffles=True)
    total_chars = candidates.agg(F.sum(max_length)).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    # Including the size in the join key sorts by it, so pairs of similar size are batched together.
    join_keys = ["other_size", "other"]
    edges = (
        candidates.join(texts.select("node", "text"), "node")
        .repartition(max(total_chars // _CHARACTERS_PER_TASK, parallelism), *join_keys)
        .join(
            texts.select("size", "node", "text").toDF(*join_keys, "other_text"),
            join_keys,
        )
        .select("node", "other", F.struct("text", "other_text").alias("both"))
    )
    verify_udf = sliced_udf(lambda: verify_batch, "boolean", _VERIFY_BATCH_BYTES)
    edges = (
        edges.withColumn("close", verify_udf("both"))
        .filter("close")
        .select("node", "other")
    )
    return materialize(edges, "edit-links", free_shuffles=True)


def _with_roots(df: DataFrame, edges: DataFrame) -> DataFrame:
    roots = materialize(connected_components(edges), "edit-roots")
    with_roots = df.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return materialize(with_roots, "edit-members")


def _cross_class_pairs(members: DataFrame) -> DataFrame:
    """Return pairs that share a bucket but belong to different clusters.

    Each such pair has a member outside the bucket's largest cluster, so only those act as probes.
    """
    cluster_sizes = members.groupBy("bucket", "root").count()
    largest = cluster_sizes.groupBy("bucket").agg(
        F.expr("max(struct(count, root)).root AS root")
    )
    probes = members.join(
        materialize(largest, "largest-classes"), ["bucket", "root"], "anti"
    )
    tagged = probes.withColumn("is_probe", F.lit(True)).unionByName(
        members.withColumn("is_probe", F.lit(False))
    )
    tiles = materialize(
        assign_tiles(tagged, ["bucket"], ["node"], _TILE_SIZE, _TILE_SIZE), "edit-tiles"
    )
    targets = tiles.filter("NOT is_probe").selectExpr(
        "bucket", "tile", "node AS other", "size AS other_size", "root AS other_root"
    )
    return (
        tiles.filter("is_probe")
        .join(targets, ["bucket", "tile"])
        .filter("root != other_root")
        .selectExpr(
            "greatest(node, other) AS node",
            "least(node, other) AS other",
            "if(node > other, size, other_size) AS size",
            "if(node > other, other_size, size) AS other_size",
        )
    )


def edit_classes(
    docs: DataFrame,
    max_edits: int | None = None,
    max_edit_ratio: float = 0.05,
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate cluster.

    Two texts match if they share a band and their edit distance is at most ``max_edit_ratio`` times
    the longer length, and at most ``max_edits`` if given. There are no false positives. Recall is
    about 95% at a 5% edit ratio and improves at lower ratios. Identical texts, including null and
    empty ones, always share a cluster. Duplicate rows are preserved. A cluster whose ids are all
    null has a null ``class_id``.
    """
    hashed_docs = docs.select(
        "doc_id", F.coalesce(as_text("text"), F.lit("")).alias("text")
    )
    hashed_docs = hashed_docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    texts = hashed_docs.drop("doc_id").dropDuplicates(["digest"])
    sketch_columns = {
        "node": F.monotonically_increasing_id(),
        "size": F.length("text"),
        "fingerprint": embedding.fingerprint("text"),
        "gram_bands": gram_bands("text", embedding.seed),
    }
    texts = materialize(texts.withColumns(sketch_columns), "texts", free_shuffles=True)

    buckets = F.concat(embedding.bands(F.col("fingerprint")), "gram_bands")
    banded = texts.select("node", "size", F.explode(buckets).alias("bucket"))
    hubs = banded.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("members")
    )
    hubs = materialize(
        hubs.filter("members > 1").drop("members"), "edit-hubs", free_shuffles=True
    )
    members = materialize(
        banded.join(hubs, "bucket"), "edit-buckets", free_shuffles=True
    )

    # Pairs are partitioned by ``other``, so put the hub in ``node`` to avoid skew from big buckets.
    hub_pairs = (
        members.filter("node != hub")
        .selectExpr("hub AS node", "node AS other", "size AS other_size")
        .distinct()
        .join(texts.select("node", "size"), "node")
    )
    edges = _verify_candidate_pairs(hub_pairs, texts, max_edits, max_edit_ratio)
    remaining_pairs = _cross_class_pairs(_with_roots(members.drop("hub"), edges))
    edges = edges.union(
        _verify_candidate_pairs(remaining_pairs, texts, max_edits, max_edit_ratio)
    )

    doc_nodes = hashed_docs.join(texts.select("digest", "node"), "digest").select(
        "doc_id", "node"
    )
    clustered = _with_roots(doc_nodes, edges)
    class_ids = materialize(
        clustered.groupBy("root").agg(F.min("doc_id").alias("class_id")), "classes"
    )
    return clustered.join(class_ids, "root").select("doc_id", "class_id")

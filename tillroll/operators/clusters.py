"""Cluster ids that are linked, directly or transitively, by shared values.

Connected components are found by randomised contraction (Boegeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Each iteration shrinks the graph by a constant fraction,
so the iteration count is logarithmic in the longest path and converged components add no work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.storage import materialize


def _build_star_edges(memberships: DataFrame) -> DataFrame:
    """Connect each id to the minimum id with the same link: n - 1 edges instead of all pairs."""
    linked = memberships.filter("link IS NOT NULL")
    bounds = linked.groupBy("link").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    hubs = materialize(bounds.filter("other < last").drop("last"), "link-hubs")
    return (
        linked.join(hubs, "link")
        .filter("node != other")
        .select("node", "other")
        .distinct()
    )


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's representative: the lowest-ordered of the node and its neighbours.

    Each ordering is used for two iterations, enough to contract a star of any size. The first
    ordering is by id. Later ones are by hash, because a path with increasing ids would otherwise
    shrink by only one edge per iteration.
    """
    neighbourhood = edges.selectExpr(
        "stack(4, node, node, node, other, other, node, other, other) AS (node, candidate)"
    )
    sort_key = (
        f"xxhash64({iteration // 2}, candidate)" if iteration > 1 else "candidate"
    )
    return neighbourhood.groupBy("node").agg(
        F.expr(f"min_by(candidate, {sort_key}) AS root")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Map both endpoints to their representatives, dropping self-loops and duplicate edges."""
    # After relabelling one endpoint, most edges into a hub are deduplicated before the shuffle.
    relabelled = (
        edges.join(roots, "node")
        .selectExpr("other AS node", "root AS other")
        .distinct()
    )
    return (
        relabelled.join(roots, "node")
        .filter("root != other")
        .selectExpr("greatest(root, other) AS node", "least(root, other) AS other")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the ``(node, other)`` edge list with the ``root`` of its component."""
    root_mappings: list[DataFrame] = []
    edges = materialize(edges, "edges")
    while not edges.isEmpty():
        root_mappings.append(
            materialize(
                _select_representatives(edges, len(root_mappings)), "representatives"
            )
        )
        edges = materialize(_contract_edges(edges, root_mappings[-1]), "edges")
    if not root_mappings:
        return edges.toDF("node", "root")
    components = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_roots = components.selectExpr("node AS root", "root AS final_root")
        components = mapping.join(final_roots, "root", "left").selectExpr(
            "node", "coalesce(final_root, root) AS root"
        )
    return components


def cluster_by_link(df: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Return one row per member with its ``cluster_id`` (the minimum member) and ``cluster_size``.

    Members that share a non-null ``link_col`` value belong to the same cluster. Unlinked members
    form singleton clusters.
    """
    memberships = df.select(
        F.col(member_col).alias("node"), F.col(link_col).alias("link")
    )
    roots = materialize(
        connected_components(_build_star_edges(memberships)), "components"
    )
    sizes = roots.groupBy("root").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    clustered = roots.join(materialize(sizes, "cluster-sizes"), "root")
    return (
        memberships.select("node")
        .distinct()
        .join(clustered, "node", "left")
        .select(
            F.col("node").alias(member_col),
            F.expr("coalesce(smallest, node) AS cluster_id"),
            F.expr("coalesce(size, 1) AS cluster_size"),
        )
    )

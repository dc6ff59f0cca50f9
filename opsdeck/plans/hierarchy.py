"""Issue hierarchy and CRM duplicate clusters (graph reports)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components, resolve_roots, subtree_totals
from .crm import crm_company_domain_edges
from .tracker import live_issues


def issue_tree_rollup(tracker_issues: DataFrame) -> DataFrame:
    """Root, depth, descendant count and rolled-up points of every live issue.

    A parent that is not a live issue ends the chain.  Issues whose chain
    revisits an issue get NULL root and depth, and count in no other issue's
    totals (their own totals cover only themselves).
    """
    live = live_issues(tracker_issues).select("id", "parent_id", "estimate")
    ids = live.select(F.col("id").alias("_pid"))
    # The graph is read by every round; materialise it once (three narrow columns).
    nodes = live.join(ids, live["parent_id"] == ids["_pid"], "left").select(
        "id", F.col("_pid").alias("parent"), "estimate").checkpoint()
    roots = resolve_roots(nodes.select("id", "parent")).checkpoint()
    acyclic = nodes.join(roots.where(F.col("root_id").isNotNull()).select("id"), "id", "left_semi")
    deepest = roots.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(acyclic, "estimate", max_depth=deepest)
    out = nodes.join(roots, "id").join(totals, "id", "left")
    return out.select(
        F.col("id").alias("issue_id"), "root_id", "depth",
        F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
        F.coalesce("subtree_estimate", F.coalesce(F.col("estimate"), F.lit(0.0))).alias("subtree_points"))


def crm_company_clusters(record_values: DataFrame) -> DataFrame:
    """Companies linked by sharing a domain (directly or through others)."""
    edges = crm_company_domain_edges(record_values)
    labels = connected_components(edges, "company_id", "domain")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("company_id", F.col("label").alias("cluster_id"), "cluster_size")

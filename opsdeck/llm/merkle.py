"""A Merkle manifest of a dataset, with a proof of inclusion for every row.

Rows are ranked in their group, and the digits of the rank say where a row hangs in
a tree with sixteen branches.  The digits are grouped away one after another, each
time nesting the children in a struct of their parent.  A block of two digits is one
nested row of bounded size; the digests of the blocks are the rows of the next tier.
Proofs come from opening the nested rows again from the top, not from joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import running

BRANCHES = 16
#: Digits of the rank in one nested row, which so holds up to 256 rows.
DIGITS = 2
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row's fields, each written as its length in bytes, a colon and its text; NULL as ``-``."""
    def written(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """Root that a row's digest leads to when it is hashed upwards with the digests of its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def proof_text(proof: Column | str) -> Column:
    """All digests of a proof in one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _single(rank: Column, children: Column) -> Column:
    """True where the only node that remains of a tree has no siblings, so that it is not hashed again."""
    return (rank == 0) & (F.size(children) == 1)


def _nested(nodes: DataFrame) -> DataFrame:
    """Blocks (tree, rank, node) of the nodes (tree, rank, node), the node being nested once for each digit."""
    for _ in range(DIGITS):
        runs = nodes.groupBy("tree", F.floor(F.col("rank") / BRANCHES).alias("parent")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "node"))).alias("children"))
        digests = F.col("children.node.digest")
        digest = F.when(_single(F.col("parent"), digests), digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256))
        nodes = runs.select("tree", F.col("parent").alias("rank"), F.struct(digest.alias("digest"), "children").alias("node"))
    return nodes


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Nested blocks of every tier, the rows' own first, up to one block for each tree."""
    tiers = []
    while True:
        tiers.append(_nested(nodes).checkpoint())
        if not tiers[-1].agg(F.max("rank")).first()[0]:
            return tiers
        nodes = tiers[-1].select("tree", "rank", F.struct("node.digest").alias("node"))


def _opened(blocks: DataFrame) -> DataFrame:
    """The children in each nested row, with the digests beside them put in front of the row's proof."""
    digests = F.col("node.children.node.digest")
    rows = blocks.select("tree", "root", "subroot", "proof", digests.alias("digests"),
                         _single(F.col("rank"), digests).alias("single"), F.posexplode("node.children").alias("place", "child"))
    level = F.struct(F.array_join(F.slice("digests", F.lit(1), F.col("place")), "").alias("before"),
                     F.array_join(F.slice("digests", F.col("place") + 2, F.lit(BRANCHES)), "").alias("after"))
    proof = F.when(F.col("single"), F.col("proof")).otherwise(F.concat(F.array(level), "proof"))
    return rows.select("tree", "root", "subroot", proof.alias("proof"), "child.rank", "child.node")


def _proved(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Nodes of the lowest tier with their proofs, from the proofs of the trees' ``tops``."""
    above = ["root", "subroot", "proof"]
    for blocks in reversed(tiers):
        # The proof of a block comes to it as one more row of its group.
        met = blocks.unionByName(tops.select("tree", "rank", *above), allowMissingColumns=True).groupBy("tree", "rank")
        opened = met.agg(*(F.first(c, ignorenulls=True).alias(c) for c in ["node", *above]))
        for _ in range(DIGITS):
            opened = _opened(opened)
        tops = opened
    return tops


def manifest(rows: DataFrame, leaf: Column, group_col: str = "source", id_col: str = "doc_id",
             also: Mapping[str, Column] | None = None) -> DataFrame:
    """Digests and proof of every row: (id, leaf, subroot, root, proof) and the columns of ``also``.

    In each group, rows follow each other by id.  Every sixteen digests in a row are
    hashed to one until one remains, the group's ``subroot``; the subroots, in the
    order of the groups, lead to ``root`` in the same way.  ``proof`` lists, from the row
    upwards, the digests before and after the one to be proved.  NULL is a group of its
    own and comes first, as does a NULL id; rows with one id are ordered by digest.
    An empty table gives no rows.
    """
    kept = F.struct(F.col(id_col).alias("id"), *(column.alias(name) for name, column in (also or {}).items()))
    leaves = rows.select(F.struct(F.col(group_col).alias("group")).alias("tree"), F.col(id_col).alias("id"),
                         leaf.alias("digest"), kept.alias("kept"))
    ranked = running(leaves, ["tree"], ["id", "digest"], rank=("sum", F.lit(1)))
    groups = _tiers(ranked.select("tree", (F.col("rank") - 1).alias("rank"), F.struct("digest", "kept").alias("node")))
    subroots = running(groups[-1].select("tree", "node.digest"), [], ["tree"], rank=("sum", F.lit(1)))
    whole = _tiers(subroots.select(F.lit(0).alias("tree"), (F.col("rank") - 1).alias("rank"),
                                   F.struct("digest", F.col("tree").alias("kept")).alias("node")))
    top = whole[-1].select("tree", "rank", F.col("node.digest").alias("root"), F.lit(None).cast("string").alias("subroot"),
                           F.array().cast(PROOF).alias("proof"))
    tops = _proved(whole, top).select(F.col("node.kept").alias("tree"), F.lit(0).cast("bigint").alias("rank"), "root",
                                      F.col("node.digest").alias("subroot"), "proof")
    return _proved(groups, tops).select(F.col("node.kept.id").alias(id_col), F.col("node.digest").alias("leaf"), "subroot",
                                        "root", "proof", *(f"node.kept.{name}" for name in also or {}))

"""Iterative graph operators on DataFrames: forests of parent pointers and
connected components.

Each round is a join plus an aggregate over all nodes, so the work per round
is distributed; the number of rounds is logarithmic in the tree depth
(pointer jumping) or in the length of the longest chain (components).  The
only driver-side values are a few numbers per round.
Lineage is cut with ``checkpoint()`` into the session's checkpoint folder
every few rounds (from the fourth on), so a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    """Keep a round's result: cached for the next round, and every few rounds
    written to the checkpoint folder so the lineage stays short."""
    if round_no and round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint()
    return df.persist()


def _release(df: DataFrame | None) -> None:
    if df is not None and df.storageLevel.useMemory or df is not None and df.storageLevel.useDisk:
        df.unpersist()


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Root and depth of every node of a parent-pointer forest.

    ``nodes`` has ``id`` and ``parent`` (NULL for a root; the parent must be an
    ``id`` of ``nodes``).  Pointer jumping doubles the distance covered in each
    round.  A node whose upward chain revisits a node never reaches a root; it
    gets NULL ``root_id`` and ``depth``.  Rounds stop when every node points at
    a root, or when no further node resolved (the rest sit on or above cycles).
    """
    s = nodes.select("id", F.col("parent").alias("anc"),
                     F.when(F.col("parent").isNotNull(), 1).otherwise(0).cast("long").alias("dist"))
    previous, held = None, None
    for r in count():
        t = s.select(F.col("id").alias("_t_id"), F.col("anc").alias("_t_anc"), F.col("dist").alias("_t_dist"))
        j = s.join(t, s["anc"] == t["_t_id"], "left")
        advancing = F.col("_t_anc").isNotNull()
        nxt = j.select("id", F.when(advancing, F.col("_t_anc")).otherwise(F.col("anc")).alias("anc"),
                       F.when(advancing, F.col("dist") + F.col("_t_dist")).otherwise(F.col("dist")).alias("dist"),
                       advancing.alias("_advanced"))
        nxt = _cut(nxt, r)
        unresolved = nxt.where("_advanced").count()
        _release(held)
        held = nxt
        s = nxt.drop("_advanced")
        if unresolved == 0 or unresolved == previous:
            break
        previous = unresolved
    parents = nodes.select(F.col("id").alias("_p_id"), F.col("parent").alias("_p_parent"))
    final = s.join(parents, s["anc"] == parents["_p_id"], "left")
    resolved = F.col("anc").isNull() | F.col("_p_parent").isNull()
    return final.select("id", F.when(resolved, F.coalesce("anc", "id")).alias("root_id"),
                        F.when(resolved, F.col("dist")).cast("int").alias("depth"))


def subtree_totals(nodes: DataFrame, value: str, max_depth: int | None = None) -> DataFrame:
    """Descendant count and subtree sum of ``value`` for an acyclic forest.

    ``nodes`` has ``id``, ``parent`` and ``value``.  Round k adds, to each node,
    the totals of the descendants exactly 2^k levels below it (each of which
    already holds its own totals within 2^k levels), then doubles every
    ancestor pointer; after ceil(log2(depth + 1)) rounds every subtree is
    complete.  No (node, ancestor) pairs are ever materialised.  When the
    deepest level ``max_depth`` is known, exactly that many rounds run and no
    per-round check is needed.
    """
    s = nodes.select("id", F.col("parent").alias("anc"),
                     F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("total"),
                     F.lit(1).cast("long").alias("size"))
    pending: list[DataFrame] = []
    rounds = None if max_depth is None else max(max_depth, 0).bit_length()
    for r in count() if rounds is None else range(rounds):
        if max_depth is None and s.where(F.col("anc").isNotNull()).limit(1).count() == 0:
            break
        contrib = s.where(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("_c_id")).agg(
            F.sum("total").alias("_c_total"), F.sum("size").alias("_c_size"))
        jump = s.select(F.col("id").alias("_j_id"), F.col("anc").alias("_j_anc"))
        nxt = (s.join(contrib, s["id"] == contrib["_c_id"], "left")
               .join(jump, s["anc"] == jump["_j_id"], "left")
               .select("id", F.col("_j_anc").alias("anc"),
                       (F.col("total") + F.coalesce("_c_total", F.lit(0.0))).alias("total"),
                       (F.col("size") + F.coalesce("_c_size", F.lit(0))).alias("size")))
        s = _cut(nxt, r)
        pending.append(s)
        if r % 2 == 1 or r + 1 == rounds:
            # Materialise every second round: each round's plan refers to the previous
            # round three times, so the plan must not grow over many unmaterialised rounds.
            s.count()
            for done in pending[:-1]:
                _release(done)
            pending = [s]
    return s.select("id", (F.col("size") - 1).alias("descendants"), F.col("total").alias(f"subtree_{value}"))


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest reachable node of every node that occurs in a table of links.

    ``links`` holds one undirected link per row.  Each round first hangs every
    larger neighbour of a node below the node's smallest neighbour, then joins
    the smaller neighbours themselves; the links of a component shrink to a star
    around its smallest node in a logarithmic number of rounds, and the loop ends
    only when a round changes nothing.  Minima are aggregated before the shuffle
    and joined back, so a node with very many links is no single group.  Returns
    (node, label); a link with a NULL end is ignored.
    """
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).distinct().checkpoint()
    nodes = edges.select(F.explode(F.array("hi", "lo")).alias("node")).distinct()
    seen = None
    while True:
        both = edges.select(F.col("hi").alias("n"), F.col("lo").alias("m")).union(edges.select("lo", "hi"))
        smallest = both.groupBy("n").agg(F.min("m").alias("m")).select("n", F.least("n", "m").alias("to"))
        hung = both.where("m > n").join(smallest, "n").select(F.col("m").alias("hi"), F.col("to").alias("lo"))
        hung = hung.where("hi != lo").distinct()
        lowest = hung.groupBy("hi").agg(F.min("lo").alias("to"))
        joined = hung.join(lowest, "hi").where("lo != to").select(F.col("lo").alias("hi"), F.col("to").alias("lo"))
        edges = joined.union(lowest).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if state == seen:
            break
        seen = state
    labels = edges.withColumnsRenamed({"hi": "node", "lo": "label"})
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Components of nodes linked through shared ``via`` values.

    ``edges`` holds (node, via) pairs.  The nodes of one ``via`` value are linked
    to the smallest of them, never to each other, so a value shared by very many
    nodes costs one link per node.  Returns (node, label), the label being the
    smallest node of the component.
    """
    e = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).where("n IS NOT NULL").distinct()
    first = e.groupBy("v").agg(F.min("n").alias("first"))
    # A node linked to itself stays in the result when nothing else links it.
    links = e.join(first, "v", "left").select("n", F.coalesce("first", "n").alias("first"))
    return linked_components(links, "n", "first").select(F.col("node").alias(node), "label")

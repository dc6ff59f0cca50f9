"""A trie of the turns that conversations have in common from their beginning.

Each different sequence of first turns is a node.  What stands below a node is found
by an Euler tour: every branch has an arc that enters it and one that leaves it, the
arcs are linked in the order of a walk around the trie, and pointer jumping finds
each arc's place in the walk.  Running totals over the places then hold, between the two
arcs of a branch, all that lies below it.  A run of nodes with a single way down is one
branch, so the tour is about as long as there are different conversations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import running

#: Rows that meet their parent, branch or node in one group, so that no key holds more.
FAMILY = 4096
#: Arcs of the tour that are linked up in memory at a time, some 10 MB.
STRETCH = 65536


def _place(number: Column | str) -> Column:
    """Which group of ``FAMILY`` rows a number from 1 on falls into."""
    return F.floor((F.col(number) if isinstance(number, str) else number) / F.lit(FAMILY))


def _copies(rows: DataFrame, most: str) -> DataFrame:
    """One copy of each row for every group that numbers up to ``most`` fall into."""
    return rows.withColumn("place", F.explode(F.sequence(F.lit(0).cast("bigint"), _place(most))))


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv, depth, node, parent, size) of every turn (conv, turn, said, size), and of every conversation's root.

    A node is named by 128 bits that combine the turns so far, each hashed with its depth.
    """
    hashes = [F.xxhash64(F.lit(i), "said") for i in range(2)]
    spoken = turns.where("said IS NOT NULL").select("conv", "turn", *(h.alias(f"h{i}") for i, h in enumerate(hashes)), "size")
    placed = running(spoken, ["conv"], ["turn", "h0"], depth=("sum", F.lit(1))).drop("_stretch")
    salted = placed.select("conv", "depth", "size", *(F.xxhash64("depth", f"h{i}").alias(f"h{i}") for i in range(2)))
    chained = running(salted, ["conv"], ["depth"], a=("xor", F.col("h0")), b=("xor", F.col("h1")))
    node, parent = F.struct("a", "b"), F.struct(F.col("a").bitwiseXOR(F.col("h0")).alias("a"), F.col("b").bitwiseXOR(F.col("h1")).alias("b"))
    root = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    roots = turns.select("conv").distinct().select(
        "conv", F.lit(0).cast("bigint").alias("depth"), root.alias("node"), F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"),
        F.lit(0).cast("bigint").alias("size"))
    return chained.select("conv", "depth", node.alias("node"), parent.alias("parent"), "size").unionByName(roots).checkpoint()


def _family(prefixes: DataFrame) -> DataFrame:
    """Nodes with their parent's conversation, and their number among its children."""
    nodes = prefixes.groupBy("node").agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count("*").alias("members"),
        (F.max("size") * (F.count("*") - 1)).alias("saved"))
    numbered = running(nodes, ["parent"], ["conv"], number=("sum", F.lit(1))).drop("_stretch").checkpoint()
    counts = numbered.groupBy(F.col("parent").alias("node")).agg(F.max("number").alias("children"))
    counted = numbered.join(counts, "node", "left").withColumn("children", F.coalesce("children", F.lit(0).cast("bigint")))
    parents = _copies(counted.where("children > 0").select(
        F.col("node").alias("parent"), F.col("conv").alias("parent_conv"), F.col("children").alias("siblings")), "siblings")
    return counted.withColumn("place", _place("number")).join(parents, ["parent", "place"], "left").drop("place")


def _branches(nodes: DataFrame) -> DataFrame:
    """Runs of nodes with a single way down: (branch, conv, run, and what the tour needs of their two ends)."""
    top, end = F.struct("parent", "number", "siblings"), F.struct("node", "children", "upto")
    runs = nodes.groupBy("conv", "run").agg(
        F.min_by(top, "depth").alias("top"), F.max_by(end, "depth").alias("end"), F.sum("saved").alias("saved"),
        F.max("depth").alias("deepest"))
    # Numbered in the order of conversations, branches that follow each other in the tour have close numbers.
    named = runs.repartitionByRange("conv", "run").sortWithinPartitions("conv", "run").select(F.monotonically_increasing_id().alias("branch"), "conv", "run", "top.*", "end.*", "saved", "deepest").checkpoint()
    ends = _copies(named.where("children > 0").select(F.col("branch").alias("above"), F.col("node").alias("parent"), "children"), "children")
    return named.withColumn("place", _place("number")).join(
        ends.drop("children"), ["parent", "place"], "left").drop("place").checkpoint()


def _tour(branches: DataFrame) -> DataFrame:
    """Arcs in the order of a walk around the trie, each with the one after it: (arc, next, left).

    A branch is entered by the arc of twice its number, and left by the one after that.  Nothing follows
    where the topmost branch is left.
    """
    enter, leave, above = F.col("branch") * 2, F.col("branch") * 2 + 1, F.col("above") * 2
    sibling = branches.select("above", (F.col("number") - 1).alias("number"), enter.alias("next")).where("number > 0")
    across = branches.where("number < siblings").select("above", "number", leave.alias("arc")).join(sibling, ["above", "number"])
    steps = [branches.where("children = 0").select(enter, leave), branches.where("number = 1 AND above IS NOT NULL").select(above, enter),
             across.select("arc", "next"), branches.where("number = siblings").select(leave, above + 1)]
    links = steps[0]
    for step in steps[1:]:
        links = links.union(step)
    return links.toDF("arc", "next").withColumn("left", F.lit(1).cast("bigint"))


def _chained(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links up to ``most`` arcs at a time into chains.

    Each arc comes back with the first arc of its chain (``head``), the length between the two
    (``passed``), what follows the chain (``next``) and the length of the chain (``left``).
    """

    def chain(arcs: pa.Table) -> Iterator[pa.RecordBatch]:
        arc, left = arcs["arc"].to_numpy(), arcs["left"].to_numpy()
        after = arcs["next"].fill_null(-1).to_numpy()
        order = np.argsort(arc)
        arc, left, after = arc[order], left[order], after[order]
        spot = np.minimum(np.searchsorted(arc, after), len(arc) - 1)
        inside = arc[spot] == after
        head, passed = np.arange(len(arc)), np.zeros(len(arc), np.int64)
        head[spot[inside]], passed[spot[inside]] = np.flatnonzero(inside), left[inside]
        while (head[head] != head).any():
            passed, head = passed + passed[head], head[head]
        ends, total, beyond = np.flatnonzero(~inside), np.zeros(len(arc), np.int64), np.full(len(arc), -1)
        total[head[ends]], beyond[head[ends]] = passed[ends] + left[ends], after[ends]
        beyond = beyond[head]
        yield pa.RecordBatch.from_arrays(
            [pa.array(arc), pa.array(arc[head]), pa.array(passed), pa.array(beyond, mask=beyond < 0), pa.array(total[head])],
            ["arc", "head", "passed", "next", "left"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                if rows + part.num_rows > most:
                    yield from chain(pa.Table.from_batches(held))
                    held, rows = [], 0
                held.append(part)
                rows += part.num_rows
        if rows:
            yield from chain(pa.Table.from_batches(held))

    return run


def _jumped(links: DataFrame) -> DataFrame:
    """(arc, left) by pointer jumping.

    In every round an arc takes over the pointer of the arc it points to, which doubles
    the way it has behind it, so the rounds follow from the number of arcs.  No two arcs
    ever point to the same one.
    """
    for _ in range(links.count().bit_length()):
        ahead = links.select(F.col("arc").alias("next"), F.col("next").alias("after"), F.col("left").alias("more"))
        moved = links.where("next IS NOT NULL").join(ahead, "next").select(
            "arc", F.col("after").alias("next"), (F.col("left") + F.col("more")).alias("left"))
        links = links.where("next IS NULL").union(moved).checkpoint()
    return links.select("arc", "left")


def list_ranks(links: DataFrame, most: int = STRETCH) -> DataFrame:
    """(arc, left) with the number of arcs from each on to the end, for links (arc, next, left) of one list.

    Arcs with close numbers mostly follow each other.  So each stretch of up to ``most`` arcs is first
    drawn together into its chains, and only the first arc of each chain is ranked among all others: in
    one more stretch if they fit, else by pointer jumping.
    """
    schema = "arc bigint, head bigint, passed bigint, next bigint, left bigint"
    chains = links.repartitionByRange("arc").sortWithinPartitions("arc").mapInArrow(_chained(most), schema).checkpoint()
    heads = chains.where("arc = head").select("arc", "next", "left")
    if heads.count() <= most:
        # They form a single chain, which is as long as the list.
        ranks = heads.repartition(1).mapInArrow(_chained(most), schema).select("arc", (F.col("left") - F.col("passed")).alias("left"))
    else:
        ranks = _jumped(heads)
    return chains.drop("left").join(ranks.withColumnRenamed("arc", "head"), "head").select(
        "arc", (F.col("left") - F.col("passed")).alias("left"))


def prefix_trie(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie, and the conversations that end at each: (nodes, ends).

    ``nodes`` has the node's name ``node``, ``conv`` (the smallest conversation in it), ``depth``, ``parent_conv``,
    ``members``, ``children``, ``leaves`` below or at it, and ``saved``: the characters that need not be
    processed again if each turn below or at it is stored once.  ``ends`` has (node, conv).

    Turns follow each other by ``turn_col``, NULL first; turns with the same number come in a fixed order.  A NULL
    role or text counts as empty, but a row where number, role and text are all NULL only states that there is such a
    conversation.  Rows without a conversation are left out.  An empty table gives no nodes.
    """
    stated = F.coalesce(F.col(turn_col).cast("string"), role_col, text_col).isNotNull()
    said = F.when(stated, F.struct(F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")))
    prefixes = _prefixes(turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), said.alias("said"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("bigint").alias("size")))
    starts = F.when((F.col("siblings") == 1) & (F.col("parent_conv") == F.col("conv")), 0).otherwise(1)
    nodes = running(_family(prefixes), ["conv"], ["depth"], run=("sum", starts), upto=("sum", F.col("saved"))).checkpoint()
    branches = _branches(nodes.withColumn("siblings", F.coalesce("siblings", F.lit(1).cast("bigint"))))
    arcs = list_ranks(_tour(branches)).select(
        F.floor(F.col("arc") / 2).alias("branch"), (F.col("arc") % 2 == 0).alias("entered"), (-F.col("left")).alias("place"))
    held = arcs.join(branches.select("branch", "saved", (F.col("children") == 0).cast("int").alias("leaf")), "branch")
    totals = running(held, [], ["place"], leaf_total=("sum", F.when(F.col("entered"), F.col("leaf")).otherwise(0)),
                     saved_total=("sum", F.when(F.col("entered"), F.col("saved")).otherwise(0)))
    below = totals.groupBy("branch").agg(*((F.max(f"{c}_total") - F.min(f"{c}_total")).alias(f"{c}_below") for c in ("leaf", "saved")))
    leaves = (F.col("leaf_below") + (F.col("children") == 0).cast("int")).alias("leaves")
    known = _copies(branches.join(below, "branch").select(
        "conv", "run", F.col("upto").alias("end"), leaves, "saved_below", "deepest"), "deepest")
    full = nodes.withColumn("place", _place("depth")).join(known, ["conv", "run", "place"])
    ends = prefixes.groupBy("conv").agg(F.max_by("node", "depth").alias("node"))
    return full.select(
        "node", "conv", "depth", "parent_conv", "members", "children", "leaves",
        (F.col("saved_below") + F.col("end") - F.col("upto") + F.col("saved")).alias("saved")), ends.select("node", "conv")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node, which come one after another."""
    node, digest = None, sha256()
    for batch in batches:
        nodes, found = batch["node"].to_pylist(), []
        for own, text in zip(nodes, batch["text"].to_pylist(), strict=True):
            if own != node:
                if node:
                    found.append((node, digest.hexdigest()))
                node, digest = own, sha256()
                text = text[1:]
            digest.update(text.encode())
        yield _batch(found)
    yield _batch([(node, digest.hexdigest())] if node else [])


def _batch(found: list[tuple[dict, str]]) -> pa.RecordBatch:
    nodes = pa.array([node for node, _ in found], pa.struct([("a", pa.int64()), ("b", pa.int64())]))
    return pa.RecordBatch.from_arrays([nodes, pa.array([digest for _, digest in found], pa.string())], ["node", "digest"])


def member_digests(ends: DataFrame) -> DataFrame:
    """(node, digest): SHA-256 of the numbers of the conversations that end at a node, ascending, joined by commas.

    The numbers are joined in ranges of bounded size, and only hashed one after another.
    """
    listed = ends.groupBy("node", _place("conv").alias("place")).agg(F.array_sort(F.collect_list("conv")).alias("convs"))
    texts = listed.select("node", "place", F.concat(F.lit(","), F.array_join(F.col("convs").cast("array<string>"), ",")).alias("text"))
    return texts.repartition("node").sortWithinPartitions("node", "place").select("node", "text").mapInArrow(
        _digests, "node struct<a: bigint, b: bigint>, digest string")

"""Manifest, prefix trie and repeated passages against brute-force versions, on small rows made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from opsdeck.llm import merkle, running
from opsdeck.llm.prefix_trie import list_ranks, member_digests, prefix_trie
from opsdeck.llm.repeated_passages import remove_repeats


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_running_totals_go_on_across_stretches(spark):
    rows = spark.range(5000).selectExpr("IF(id % 3 = 0, NULL, id % 2) AS g", "id AS n", "id % 7 AS v")
    found = running.running(rows.repartition(8), ["g"], ["n"], total=("sum", F.col("v")), mixed=("xor", F.col("n"))).collect()
    totals = defaultdict(lambda: (0, 0))
    assert len({r["_stretch"] for r in found}) >= 1
    for r in sorted(found, key=lambda r: r.n):
        total, mixed = totals[r.g]
        totals[r.g] = total + r.v, mixed ^ r.n
        assert (r.total, r.mixed) == totals[r.g]


def tree(leaves: list[str]) -> str:
    while len(leaves) > 1:
        leaves = [digest("".join(leaves[i:i + 16])) for i in range(0, len(leaves), 16)]
    return leaves[0]


def test_manifest_proves_every_row(spark):
    # Groups of one row, of one full run and one more, and of more than a block.
    sizes = {None: 1, "a": 17, "b": 300, "c": 16}
    rows = [(i, g, f"text {i}") for g, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(5)
    found = merkle.manifest(docs, merkle.row_digest("doc_id", "source", "text"), also={"group": F.col("source")}).withColumn(
        "folded", merkle.folded("leaf", "proof")).collect()

    def leaf(i, g, text):
        return digest("".join("-" if v is None else f"{len(str(v))}:{v}" for v in (i, g, text)))

    subroots = {g: tree([leaf(i, g, f"text {i}") for i in range(n)]) for g, n in sizes.items()}
    root = tree([subroots[g] for g in (None, "a", "b", "c")])
    assert len(found) == len(rows)
    assert {(r.doc_id, r.group, r.leaf, r.subroot, r.root, r.folded) for r in found} == {
        (i, g, leaf(i, g, t), subroots[g], root, root) for i, g, t in rows}


def test_manifest_of_odd_rows(spark, odd_docs):
    fields = merkle.row_digest("doc_id", "source", "text")
    found = merkle.manifest(odd_docs, fields).withColumn("folded", merkle.folded("leaf", "proof")).collect()
    assert len(found) == odd_docs.count() and all(r.folded == r.root for r in found)
    altered = merkle.manifest(odd_docs, fields, also={"given": F.lit("0" * 64)}).select(merkle.folded("given", "proof").alias("f"), "root")
    assert altered.where("f = root").count() == 0
    assert merkle.manifest(odd_docs.limit(0), fields).count() == 0


def brute_trie(conversations: dict) -> set:
    members = defaultdict(list)
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in below if n}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                   sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                   sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), digest(",".join(map(str, ends))) if ends else None))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_brute_force(spark, seed):
    # Made-up chat turns from few words, so that conversations share beginnings, end within others or repeat.
    draw = random.Random(seed)
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(["", "hi", "日本"])) for _ in range(draw.choice([0, 1, 2, 3, 9]))] for c in range(60)}
    rows = [(c, turn, *said) for c, turns in conversations.items() for turn, said in enumerate(turns)]
    rows += [(c, None, None, None) for c, turns in conversations.items() if not turns] + [(None, 1, "user", "no conversation")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    nodes, ends = prefix_trie(turns)
    found = nodes.join(member_digests(ends), "node", "left").drop("node").collect()
    assert {tuple(r) for r in found} == brute_trie(conversations) and len(found) == len(brute_trie(conversations))


@pytest.mark.parametrize("most", [4, 150, 5000])
def test_arcs_are_ranked_whatever_fits_a_stretch(spark, most):
    # A list that mostly goes on to the next number, and in its second half at random.
    order = [*range(0, 1000, 2), *random.Random(3).sample(range(1, 1000, 2), 500)]
    links = [(arc, after, 1) for arc, after in zip(order, [*order[1:], None])]
    found = list_ranks(spark.createDataFrame(links, "arc bigint, next bigint, left bigint").repartition(5), most)
    assert sorted(map(tuple, found.collect())) == sorted((arc, 1000 - place) for place, arc in enumerate(order))


def test_trie_of_no_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert nodes.count() == ends.count() == 0


def brute_repeats(docs: list, window: int) -> list:
    words = [(i, (text or "").encode().split()) for i, text in docs]
    first = {}
    for i, own in words:
        for start in range(len(own) - window + 1):
            key = tuple(own[start:start + window])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    found = []
    for i, own in words:
        gone = {p for s in range(len(own) - window + 1) if i is not None and first[tuple(own[s:s + window])] < i for p in range(s, s + window)}
        left = [w for p, w in enumerate(own) if p not in gone]
        found.append((i, len(own), len(own) - len(left), b" ".join(left).decode()))
    return sorted(found, key=repr)


@pytest.mark.parametrize("window", [3, 20])
def test_repeats_equal_brute_force(spark, window):
    draw = random.Random(window)
    passages = [" ".join(draw.choices("abcdefgh", k=draw.randint(1, 60))) for _ in range(12)]
    docs = [(draw.choice([*range(60), None]), "\n".join(draw.choices(passages, k=draw.randint(0, 5)))) for _ in range(80)]
    docs += [(5, None), (6, "a " * 300), (7, "a " * 200), (61, "é \x0b x  " * 30), (62, "é \x0b x  " * 30)]
    found = remove_repeats(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(6), window)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_repeats(docs, window)


def test_repeats_in_odd_rows(spark, odd_docs):
    found = remove_repeats(odd_docs)
    assert found.count() == odd_docs.count() and found.where("removed > 0").count() == 0
    assert remove_repeats(odd_docs.limit(0)).count() == 0

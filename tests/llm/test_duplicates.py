"""Near and exact duplicates, shared lines and mixing, against brute force over small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from opsdeck.llm import exact_dedup, line_dedup, mixing, simhash


def slow_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_match_the_definition():
    random.seed(1)
    texts = [" ".join(random.choices(["The", "cat", "SAT", "é", "on"], k=n)) for n in range(40)] + ["", " \n", None]
    assert [simhash.text_fingerprint(t or "", 3) for t in texts] == [slow_fingerprint(t) for t in texts]


def test_close_fingerprints_connect_all_within_two_bits(spark):
    random.seed(2)
    values = {0, -1}
    for _ in range(40):
        base = random.getrandbits(64)
        for _ in range(random.randint(1, 12)):
            for bit in random.sample(range(64), random.randint(0, 3)):
                base ^= 1 << bit
            values.add(base - (1 << 64) if base >> 63 else base)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                parent[root(a)] = root(b)
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fp bigint"), "fp", 2).collect()
    joined = {v: v for v in values}

    def top(v):
        while joined[v] != v:
            v = joined[v]
        return v

    for a, b in links:
        assert root(a) == root(b)
        joined[top(a)] = top(b)
    assert len({top(v) for v in values}) == len({root(v) for v in values})


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd_docs.collect())
    groups = {(r.doc_id, r.fingerprint): r.component_id for r in rows}
    assert groups[(2, slow_fingerprint("the quick brown fox jumps over the lazy dog"))] == 1
    assert groups[(4, 0)] == groups[(None, 0)] == groups[(3, 0)] == 3
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == {1: 1, 3: 1, None: 1, 5: 1, 6: 1, 7: 1}
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(odd_docs.limit(0)).count() == 0


def test_odd_distances_are_refused(odd_docs):
    with pytest.raises(ValueError):
        simhash.close_fingerprints(odd_docs, "doc_id", 3)


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_perfect_hash_gives_every_digest_its_own_slot(count):
    digests = np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(count + 500)), np.uint64)
    digests = digests.reshape(-1, 4)
    levels, slots = exact_dedup.build_slots(digests[:count])
    assert sorted(slots) == list(range(count))
    packed = [x.tobytes() for x in levels]
    assert (exact_dedup.find_slots(packed, digests[:count]) == slots).all()
    assert (exact_dedup.find_slots(packed, digests[count:]) < max(count, 1)).all()


@pytest.mark.parametrize("known", ["true", "false", "doc_id <= 3", "doc_id > 1"])
def test_exact_duplicates_do_not_depend_on_what_was_known(odd_docs, known):
    groups = defaultdict(list)
    for row in odd_docs.collect():
        groups[row.text or ""].append(row.doc_id)
    expected = []
    for text, ids in groups.items():
        winner = max((i for i in ids if i is not None), default=None)
        first = ids.index(winner)
        expected += [(i, hashlib.sha256(text.encode()).digest(), winner, len(ids), n == first) for n, i in enumerate(ids)]
    found = exact_dedup.exact_duplicates(odd_docs, F.expr(known)).collect()
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in found) == Counter(expected)
    assert exact_dedup.exact_duplicates(odd_docs.limit(0), F.expr(known)).count() == 0


def test_lines_on_many_sites_stay_in_the_first_document_only(spark):
    notice, rare = "All rights reserved by the made-up company.", "This sentence stands on only two of the sites."
    rows = [(i, f"own line number {i} of this site\n  {notice}\nshort\n\n" + (rare if i < 2 else "end"), f"site{i}") for i in range(12)]
    docs = spark.createDataFrame([*rows, (20, None, "site1"), (21, notice, None), (None, notice, "site3")],
                                 "doc_id bigint, text string, source string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_shared_lines(docs, min_sites=10).collect()}
    # The row without an id counts as the first.
    assert got[None] == (notice, 0) and got[20] == (None, 0) and got[21] == ("", 1)
    assert all(got[i] == (text.replace(f"  {notice}\n", ""), 1) for i, text, _ in rows)
    exact = {r.sites for r in line_dedup.shared_lines(docs, min_sites=12).collect()}
    assert exact == {12}
    assert line_dedup.shared_lines(docs, min_sites=13).count() == 0


def test_longer_lines_need_fewer_sites(spark):
    passage, licence, rare = "some words of a passage " * 12, "Released under a made-up licence.", "Found on two of the sites."
    rows = [(i, "\n".join([f"own line number {i}", "Share", "\t", *[passage, rare] * (i < 2), *[licence] * (i < 3),
                           *["Chance"] * (i < 9)]), f"site{i}") for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.remove_shared_lines(docs).collect()}
    assert got[0] == rows[0][1].split("\n")
    assert got[1] == ["own line number 1", "\t", rare, "Chance"] and got[2] == ["own line number 2", "\t", "Chance"]
    assert got[15] == ["own line number 15", "\t"]


def test_line_dedup_of_odd_rows(odd_docs):
    out = line_dedup.remove_shared_lines(odd_docs, min_sites=3)
    assert Counter((r.doc_id, r.text) for r in out.collect()) == Counter((r.doc_id, r.text) for r in odd_docs.collect())
    assert line_dedup.remove_shared_lines(odd_docs.limit(0)).count() == 0


def test_repetitions_follow_the_poisson_distribution(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'text' AS text", "IF(id % 2 = 0, 'small', 'large') AS source")
    rates = spark.createDataFrame([("small", 0.6), ("large", 20.0)], "source string, rate double")
    counts = mixing.mix_sources(docs, rates).groupBy("source", "doc_id").count().toPandas()
    for source, rate in (("small", 0.6), ("large", 20.0)):
        drawn = counts[counts.source == source]["count"].to_numpy()
        drawn = np.concatenate([drawn, np.zeros(20_000 - len(drawn))])
        assert abs(drawn.mean() / rate - 1) < 0.03 and abs(drawn.var() / rate - 1) < 0.05
    small = counts[counts.source == "small"]["count"]
    assert abs((20_000 - len(small)) / 20_000 - np.exp(-0.6)) < 0.015


def test_mixture_reaches_the_wanted_shares(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'some words' AS text", "IF(id % 3 = 0, 'a', 'b') AS source")
    rates = mixing.repetition_rates(docs, {"a": 3.0, "b": 1.0}, epochs=0.5)
    mixed = {r.source: r["count"] for r in mixing.mix_sources(docs, rates).groupBy("source").count().collect()}
    assert abs(mixed["a"] / 11_250 - 1) < 0.05 and abs(mixed["b"] / 3_750 - 1) < 0.05
    assert mixing.mix_sources(docs, rates).collect() == mixing.mix_sources(docs, rates).collect()


def test_mixing_odd_rows(odd_docs):
    mixed = mixing.mix_sources(odd_docs, mixing.repetition_rates(odd_docs, epochs=30.0))
    assert set(mixed.columns) == set(odd_docs.columns)
    assert {r.doc_id for r in mixed.collect()} == {1, 2, 3, 4, 5, 6, 7, None}
    empty = odd_docs.limit(0)
    assert mixing.mix_sources(empty, mixing.repetition_rates(empty)).count() == 0

"""Graph operators against brute force on small made-up forests and on real data."""


import pandas as pd

from opsdeck.operators.graph import connected_components, resolve_roots, subtree_totals
from opsdeck.plans.hierarchy import issue_tree_rollup
from opsdeck.plans.tracker import live_issues
from opsdeck.sources.tables import scan_table


def brute_tree(parent: dict, value: dict):
    out = {}
    for v in parent:
        seen, cur, steps = {v}, v, 0
        cyclic = False
        while parent.get(cur) is not None:
            cur = parent[cur]
            steps += 1
            if cur in seen:
                cyclic = True
                break
            seen.add(cur)
        out[v] = (None, None) if cyclic else (cur, steps)
    desc = {v: 0 for v in parent}
    tot = {v: (value.get(v) or 0.0) for v in parent}
    for u in parent:
        if out[u][0] is None:
            continue
        cur = parent.get(u)
        while cur is not None:
            desc[cur] += 1
            tot[cur] += value.get(u) or 0.0
            cur = parent.get(cur)
    return {v: (out[v][0], out[v][1], desc[v], tot[v]) for v in parent}


# Made-up forest: a chain, a branch, a 3-cycle with a tail, a self-loop.
PARENT = {1: None, 2: 1, 3: 2, 4: 3, 5: 1, 6: 5, 7: 8, 8: 9, 9: 7, 10: 7, 11: 11, 12: None, 13: 4}
VALUE = {1: 1.0, 2: 2.0, 3: None, 4: 3.0, 5: 5.0, 6: 8.0, 7: 1.0, 8: 1.0, 9: 1.0, 10: 2.0, 11: 3.0, 12: None,
         13: 0.0}


def test_roots_and_totals_match_brute_force(spark):
    nodes = spark.createDataFrame([(k, v, VALUE[k]) for k, v in PARENT.items()],
                                  "id bigint, parent bigint, estimate double")
    roots = {r.id: (r.root_id, r.depth) for r in resolve_roots(nodes.select("id", "parent")).collect()}
    expected = brute_tree(PARENT, VALUE)
    for k, (root, depth, _, _) in expected.items():
        assert roots[k] == (root, depth), k
    acyclic = nodes.where(nodes.id.isin([k for k, e in expected.items() if e[0] is not None]))
    totals = {r.id: (r.descendants, r.subtree_estimate) for r in subtree_totals(acyclic, "estimate").collect()}
    for k, (root, _, d, t) in expected.items():
        if root is not None:
            assert totals[k] == (d, t), k


def test_components_match_brute_force(spark):
    # Made-up company/domain links: {a,b,c} through shared domains, {d}, {e,f}.
    edges = [("c", "x"), ("b", "x"), ("b", "y"), ("a", "y"), ("d", "z"), ("f", "w"), ("e", "w"), ("e", "v")]
    df = spark.createDataFrame(edges, "company string, domain string")
    got = {r.company: r.label for r in connected_components(df, "company", "domain").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "e"}


def test_issue_tree_rollup_on_tables(spark, sf001):
    issues = scan_table(spark, sf001, "tracker_issues")
    live = live_issues(issues).select("id", "parent_id", "estimate").toPandas()
    ids = set(live["id"])
    parent = {int(r.id): (int(r.parent_id) if pd.notna(r.parent_id) and int(r.parent_id) in ids else None)
              for r in live.itertuples()}
    value = {int(r.id): (None if pd.isna(r.estimate) else float(r.estimate)) for r in live.itertuples()}
    expected = brute_tree(parent, value)
    got = {r.issue_id: (r.root_id, r.depth, r.descendants, r.subtree_points)
           for r in issue_tree_rollup(issues).collect()}
    assert len(got) == len(expected)
    for k, (root, depth, d, t) in expected.items():
        g = got[k]
        assert (g[0], g[1]) == (root, depth), k
        if root is not None:
            assert g[2] == d and abs(g[3] - t) < 1e-9, k


def test_deep_chain_rolls_up_without_plan_growth(spark):
    # A made-up chain of 300 issues, each the parent of the next.
    n = 300
    nodes = spark.createDataFrame([(i, i - 1 if i > 0 else None, 1.0) for i in range(n)],
                                  "id bigint, parent bigint, estimate double")
    roots = {r.id: (r.root_id, r.depth) for r in resolve_roots(nodes.select("id", "parent")).collect()}
    assert all(roots[i] == (0, i) for i in range(n))
    totals = {r.id: (r.descendants, r.subtree_estimate)
              for r in subtree_totals(nodes, "estimate", max_depth=n - 1).collect()}
    assert all(totals[i] == (n - 1 - i, float(n - i)) for i in range(n))


def test_long_chain_of_companies_is_one_cluster(spark):
    # Made-up companies 0..299; each shares one domain with the next. Company 900 stands alone.
    n = 300
    rows = [(i, f"d{i}") for i in range(n)] + [(i + 1, f"d{i}") for i in range(n - 1)] + [(900, "other"), (901, None)]
    df = spark.createDataFrame(rows, "company bigint, domain string")
    got = {r.company: r.label for r in connected_components(df, "company", "domain").collect()}
    assert got == {**{i: 0 for i in range(n)}, 900: 900, 901: 901}

"""Pair generation, connected components and PageRank against brute force."""

import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trailhead.operators import affinity as af
from trailhead.plans import catalog

from conftest import sf_dir


def test_basket_pairs_split_large_baskets_exactly(spark):
    # One basket of 50 items (split into chunks of 7), one of 3, one of 1.
    rows = [("big", f"p{i:02d}") for i in range(50)] + [("small", "a"), ("small", "b"),
                                                        ("small", "c"), ("one", "z")]
    items = spark.createDataFrame(rows, "basket string, item string")
    got = Counter(tuple(r) for r in af.basket_pairs(items, "basket", "item", chunk=7).collect())
    want = Counter()
    for basket in ("big", "small", "one"):
        members = [i for b, i in rows if b == basket]
        want.update((basket, a, b) for a, b in itertools.permutations(members, 2))
    assert got == want


def _co_view_counts_py(root, spark):
    views = (spark.read.parquet(f"{root}/session_pageview.parquet")
             .filter((F.col("page_template") == "prod_page") & F.col("product").isNotNull())
             .select("session_key", "product").distinct().collect())
    by_session = defaultdict(set)
    for r in views:
        by_session[r["session_key"]].add(r["product"])
    counts = Counter()
    for products in by_session.values():
        counts.update(itertools.permutations(sorted(products), 2))
    return counts


def test_affinity_components_match_union_find(spark):
    root = sf_dir("sf0.01")
    counts = _co_view_counts_py(root, spark)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for (a, b), n in counts.items():
        if n >= 20 and a < b:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r["product"]: (r["component"], r["component_size"])
           for r in catalog.product_affinity_components(spark, root).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    root = sf_dir("sf0.001")
    pv = spark.read.parquet(f"{root}/session_pageview.parquet")
    views = {(r[0], r[1]): r[2] for r in
             pv.select("session_key", "clickstream_visit_page_num", "page_name_key").distinct().collect()}
    nodes = sorted({r[0] for r in pv.select("page_name_key").distinct().collect()})
    weight = Counter()
    for (s, n), a in views.items():
        if (s, n + 1) in views:
            weight[(a, views[(s, n + 1)])] += 1
    out = Counter()
    for (a, _), w in weight.items():
        out[a] += w
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(r for v, r in rank.items() if out[v] == 0)
        flow = Counter()
        for (a, b), w in weight.items():
            flow[b] += rank[a] * w / out[a]
        rank = {v: 0.15 / n + 0.85 * (flow[v] + dangling / n) for v in nodes}
    got = {r["page_name_key"]: r["rank"] for r in catalog.navigation_pagerank(spark, root).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v in nodes:
        assert got[v] == pytest.approx(rank[v], rel=1e-6, abs=1e-9)

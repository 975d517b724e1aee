"""Vector operators against brute force, with null, zero, non-finite and repeated vectors."""

import numpy as np
from pyspark.sql import functions as F

from trailhead.llm.vectordedup import near_duplicate_vectors
from trailhead.llm.vectorsearch import top_inner_products

NAN, INF = float("nan"), float("inf")


def test_near_duplicate_vectors_match_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((20, 16))
    rows = [(i, (centres[i % 20] + 0.12 * random.standard_normal(16)).tolist(), i % 2) for i in range(300)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [NAN] * 16, 1), (903, [None] * 16, 1), (904, [INF] * 16, 1),
           (905, rows[0][1], None), (906, [1.0, 0.0], 0), (907, [2.0, 0.0], 0), (0, *rows[0][1:])]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    matrix = np.array([r[1] for r in rows])
    units = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(300, dtype=bool)
    component = np.arange(300)
    for _ in range(300):
        component = np.minimum(component, np.where(linked, component, 999).min(1))
    assert linked.any()
    for i in range(300):
        assert found[i] == (linked[i].sum(), component[i], component[i] == i)
    assert all(found[i] == (0, i, True) for i in range(900, 906))
    assert found[906] == (1, 906, True) and found[907] == (1, 906, False)


def test_search_matches_brute_force(spark):
    random = np.random.default_rng(4)
    matrix = random.integers(-3, 4, (400, 12))
    rows = [(i, matrix[i].tolist()) for i in range(400)]
    odd = [(1000, None), (1010, [None] * 12), (1020, [1, 2])]
    found = top_inner_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>"),
                               F.col("vec_id") % 10 == 0, k=5).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(by_query) == set(range(0, 400, 10))
    for query, best in by_query.items():
        scores = matrix @ matrix[query]
        order = [i for i in np.lexsort((np.arange(400), -scores)).tolist() if i != query][:5]
        assert best == [(i, scores[i]) for i in order]


def test_repeated_queries_count_once(spark):
    rows = [(i, [i]) for i in (1, 5, 6, 7, 8, 9)] + [(1, [1]), (1, [-1])]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<long>"), F.col("vec_id") == 1, k=5).collect()
    assert sorted((r.rank, r.score) for r in found) == sorted([*zip(range(1, 6), (9, 8, 7, 6, 5)), *zip(range(1, 6), (-5, -6, -7, -8, -9))])

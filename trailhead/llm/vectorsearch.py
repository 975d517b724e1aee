"""Exact top-k search by inner product with multi-resolution segment statistics.

For vectors cut into segments of equal length l, means and deviations alone
bound the inner product from above,

    q . x <= sum over segments of l * (mean_q * mean_x + deviation_q * deviation_x),

which is the lower bound on their distance read the other way.  Segments are
halved step by step: each finer level is computed only for the candidates that
the coarser one left, and what survives the finest gets its exact product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhead.llm.links import finite
from trailhead.llm.vectordedup import as_matrix

LEVELS = (1, 4, 16)
QUERY_BLOCK = 1024
ROW_BLOCK = 4096


def to_integers(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x), computed in double precision."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))


def summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that products of summaries bound inner products."""
    ends = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(ends, ends[1:])]
    return np.hstack([np.column_stack([p.mean(1), p.std(1)]) * np.sqrt(p.shape[1]) for p in parts])


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows of largest inner product for each query within one block: positions of queries, row ids, products.

    Equal products go to the smaller row id, and a query never finds its own id.
    """
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    levels = [(summary(queries, n), summary(rows, n)) for n in LEVELS]
    coarse = levels[0][0] @ levels[0][1].T
    found = []
    for i, query_id in enumerate(query_ids.tolist()):
        others = row_ids != query_id
        bound = np.where(others, coarse[i], -np.inf)
        # The exact products of the most promising rows say what the rest must reach.
        n_first = min(4 * k, int(others.sum()))
        if not n_first:
            continue
        first = np.argpartition(-bound, n_first - 1)[:n_first]
        products = np.sort(rows[first] @ queries[i])
        least = products[-k] if len(products) >= k else -np.inf
        slack = 1e-6 * (1 + abs(least)) if np.isfinite(least) else 0
        left = np.flatnonzero(others & (bound >= least - slack))
        for of_queries, of_rows in levels[1:]:
            left = left[of_rows[left] @ of_queries[i] >= least - slack]
        products = rows[left] @ queries[i]
        best = np.lexsort((row_ids[left], -products))[:k]
        found.append((np.full(len(best), i), row_ids[left[best]], products[best]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return tuple(np.concatenate(column) for column in zip(*found))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each vector that ``is_query`` picks, the ``k`` others of largest integer inner product.

    ``vectors`` has vec_id and embedding, with whole numbers as components.
    Returns query_id, rank from 1, vec_id and score, ties to the smaller
    vec_id.  Vectors that are null, empty, or hold null components take no
    part; vectors of different dimensions are not compared.  Rows that share a
    vec_id are separate candidates; as queries they count once if their vectors are equal and else
    have ``k`` rows each.  Products are exact while they stay below
    2 ** 53.

    Queries and rows are dealt into blocks; each pair of blocks is one task
    that returns ``k`` rows a query, so neither side is held whole anywhere.
    """
    sound = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
             .filter(F.col("vec_id").isNotNull() & finite(F.col("embedding").cast("array<double>")))
             .withColumn("dimensions", F.size("embedding")))
    sizes = sound.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    row_blocks, query_blocks = -(-sizes[0] // ROW_BLOCK) or 1, -(-sizes[1] // QUERY_BLOCK) or 1
    queries = (sound.filter(is_query).dropDuplicates(["vec_id", "embedding"]).withColumn("query", F.xxhash64("embedding"))
               .withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
               .withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))))
    rows = (sound.withColumn("row_block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(row_blocks)).cast("int"))
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(queries) and len(rows):
            found = best_in_block(as_matrix(queries["embedding"]), queries["vec_id"].to_numpy(),
                                  as_matrix(rows["embedding"]), rows["vec_id"].to_numpy(), k)
        return pa.table({"query_id": queries["vec_id"].to_numpy()[found[0]], "query": queries["query"].to_numpy()[found[0]],
                         "vec_id": found[1], "score": found[2].astype(np.int64)})

    keys = ["dimensions", "query_block", "row_block"]
    found = (queries.groupBy(*keys).cogroup(rows.groupBy(*keys))
             .applyInArrow(search, "query_id long, query long, vec_id long, score long"))
    best = Window.partitionBy("query_id", "query").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

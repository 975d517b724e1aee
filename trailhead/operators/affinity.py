"""Product affinity and page navigation graphs.

Co-occurrence counts (products viewed in one visit, bought in one order)
need every pair of items of a basket.  Pairs are generated by a self-join on
the basket key; a basket with more than ``chunk`` items is split into
chunks by a hash of the item, and each pair of chunks is joined in its own
task, so one huge basket (a crawler visit) never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.operators.graphs import connected_components
from trailhead.session import cut_lineage

CHUNK = 1000


def basket_pairs(items: DataFrame, basket: str, item: str, chunk: int = CHUNK) -> DataFrame:
    """Ordered pairs (item_a, item_b), a != b, of distinct items sharing a basket.

    ``items`` holds distinct (basket, item) rows.  Returns (basket, item_a,
    item_b); every basket contributes each of its ordered pairs once.
    """
    sizes = items.groupBy(basket).agg(F.count(F.lit(1)).alias("_size"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(chunk))).cast("int")
    x = (items.join(sizes, basket)
         .withColumn("_parts", parts)
         .withColumn("_chunk", F.pmod(F.xxhash64(F.col(item)), F.col("_parts")).cast("int")))
    # Each row of chunk c meets every chunk of its basket: as the left side of
    # block (c, j) and as the right side of block (i, c).
    left = x.select(basket, F.col("_chunk").alias("_ca"),
                    F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_cb"),
                    F.col(item).alias("item_a"))
    right = x.select(basket, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_ca"),
                     F.col("_chunk").alias("_cb"), F.col(item).alias("item_b"))
    return (left.join(right, [basket, "_ca", "_cb"])
            .filter(F.col("item_a") != F.col("item_b"))
            .select(basket, "item_a", "item_b"))


def viewed_products(pageviews: DataFrame) -> DataFrame:
    """Distinct (session, product) of product page views."""
    return (pageviews.filter((F.col("page_template") == "prod_page") & F.col("product").isNotNull())
            .select("session_key", "product").distinct())


def co_view_counts(pageviews: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Sessions in which each ordered pair of different products was viewed."""
    pairs = basket_pairs(viewed_products(pageviews), "session_key", "product", chunk)
    return (pairs.groupBy(F.col("item_a").alias("product"), F.col("item_b").alias("partner"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def product_co_views(pageviews: DataFrame, top: int = 10, chunk: int = CHUNK) -> DataFrame:
    """For each product, the ``top`` partners most often viewed in the same visit."""
    w = Window.partitionBy("product").orderBy(F.col("sessions").desc(), F.col("partner").asc())
    return (co_view_counts(pageviews, chunk).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top)
            .select("product", "rank", "partner", "sessions"))


def frequently_bought_together(lines: DataFrame, min_orders: int = 2,
                               chunk: int = CHUNK) -> DataFrame:
    """Ordered product pairs bought in one order, with support and confidence."""
    baskets = (lines.filter(F.col("order_id").isNotNull()).select("order_id", "product").distinct())
    n_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    per_product = baskets.groupBy(F.col("product").alias("item_a")).agg(
        F.count(F.lit(1)).alias("_orders_a"))
    pairs = (basket_pairs(baskets, "order_id", "product", chunk)
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))
             .filter(F.col("orders") >= min_orders))
    return (pairs.join(per_product, "item_a")
            .select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                    "orders", (F.col("orders") / n_orders).alias("support"),
                    (F.col("orders") / F.col("_orders_a")).alias("confidence")))


def affinity_components(pageviews: DataFrame, spark: SparkSession, min_sessions: int = 20,
                        chunk: int = CHUNK) -> DataFrame:
    """Products linked by at least ``min_sessions`` co-viewing sessions, as components."""
    links = (co_view_counts(pageviews, chunk)
             .filter((F.col("sessions") >= min_sessions) & (F.col("product") < F.col("partner")))
             .select(F.col("product").alias("a"), F.col("partner").alias("b")))
    labels = connected_components(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("v").alias("product"), F.col("label").alias("component"), "component_size"))


def navigation_edges(pageviews: DataFrame) -> DataFrame:
    """Weighted page-to-page steps: view n to view n + 1 of the same visit."""
    views = pageviews.select("session_key", "clickstream_visit_page_num", "page_name_key").distinct()
    nxt = views.select("session_key",
                       (F.col("clickstream_visit_page_num") - 1).alias("clickstream_visit_page_num"),
                       F.col("page_name_key").alias("dst"))
    return (views.join(nxt, ["session_key", "clickstream_visit_page_num"])
            .groupBy(F.col("page_name_key").alias("src"), "dst")
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(nodes: DataFrame, edges: DataFrame, spark: SparkSession, damping: float = 0.85,
             tol: float = 1e-9, max_iter: int = 400, check_every: int = 5) -> DataFrame:
    """PageRank with dangling mass spread uniformly; iterated to a fixed point.

    ``nodes`` has column ``node``; ``edges`` has ``src``, ``dst``, ``w``.  Each
    step joins the normalised edge list with the ranks and sums by
    destination; the ranks are checkpointed every step, so the plan stays one
    step deep.  Every ``check_every`` steps the L1 change of the last step
    decides convergence; without it after ``max_iter`` steps the job fails
    rather than return unfinished ranks.
    """
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_wout"))
    norm = cut_lineage(edges.join(out_w, "src")
                       .select("src", "dst", (F.col("w") / F.col("_wout")).alias("p")))
    has_out = cut_lineage(out_w.select(F.col("src").alias("node")))
    ranks = cut_lineage(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    for step in range(1, max_iter + 1):
        dangling = ranks.join(has_out, "node", "left_anti").agg(
            F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flow = (norm.join(ranks.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        updated = (nodes.join(flow, "node", "left")
                   .select("node", (F.lit((1 - damping) / n)
                                    + damping * (F.coalesce("_in", F.lit(0.0)) + dangling / n))
                           .alias("rank")))
        updated = cut_lineage(updated)
        previous, ranks = ranks, updated
        if step % check_every == 0:
            change = (ranks.join(previous.withColumnRenamed("rank", "_old"), "node")
                      .agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0])
            if change is None or change < tol:
                return ranks
    raise RuntimeError(f"PageRank still changes by more than {tol} after {max_iter} steps")


def navigation_pagerank(pageviews: DataFrame, spark: SparkSession, **kw) -> DataFrame:
    """PageRank of page names over the visitors' page-to-page steps."""
    nodes = cut_lineage(pageviews.select(F.col("page_name_key").alias("node")).distinct())
    ranks = pagerank(nodes, navigation_edges(pageviews), spark, **kw)
    return ranks.select(F.col("node").alias("page_name_key"), "rank")

"""Approximate and one-pass traffic metrics.

Sketches are mergeable aggregation buffers, so Spark combines them map-side
and shuffles one small sketch per group and task instead of the distinct
values.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.session import stored

# log2 of the HLL sketch's register count: relative error about 0.8%, and
# exact (list/set mode) for groups of a few hundred distinct values.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def session_devices(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_key", "device_type").distinct()


def approx_daily_visitors(pageviews: DataFrame, sessions: DataFrame,
                          lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct visitors per view day and device (HLL sketch).

    Page views are first reduced to distinct (session, day, visitor), which
    combines map-side and leaves about one row per session and day, so the
    join that brings in the device moves sessions rather than page views.
    """
    visits = pageviews.select("session_key", "visitor_key", "session_pageview_date_key").distinct()
    j = visits.join(session_devices(sessions), "session_key")
    return (j.groupBy("session_pageview_date_key", "device_type")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("visitor_key", lg_k)).alias("visitors")))


def approx_session_depth_quantiles(pageviews: DataFrame, sessions: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of page views per visit, per device.

    ``percentile_approx`` returns actual depths with rank error at most
    ``1 / accuracy``.
    """
    depth = (pageviews.groupBy("session_key")
             .agg(F.count_distinct("clickstream_visit_page_num").alias("depth"))
             .join(session_devices(sessions), "session_key"))
    q = F.percentile_approx("depth", [0.5, 0.9, 0.99], accuracy)
    return (depth.groupBy("device_type").agg(q.alias("_q"))
            .select("device_type", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def heavy_hitter_products(pageviews: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Products with at least ``min_share`` of all product page views.

    One pass over the views: the per-product count is combined map-side, so
    the shuffle carries one partial count per product and task (bounded by
    the catalog, not the traffic), and the total is the sum of the written
    counts.  The counts are exact, which meets any
    error allowance.
    """
    views = pageviews.filter((F.col("page_template") == "prod_page") & F.col("product").isNotNull())
    counts = stored(views.groupBy("product").agg(F.count(F.lit(1)).alias("views")), "product-views")
    total = counts.agg(F.sum("views")).scalar()
    # Exact decimal threshold: a share right at the limit is not lost to rounding.
    return counts.filter(F.col("views") >= F.lit(Decimal(str(min_share))) * total)

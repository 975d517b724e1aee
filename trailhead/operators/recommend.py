"""Product recommendations learnt from what visitors looked at."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhead.operators.learning import SEED, ntz
from trailhead.session import cut_lineage

NUMBERING_PARTS = 1024


def numbered(keys: DataFrame, key: str, number: str) -> DataFrame:
    """The distinct values of ``key`` with consecutive numbers from 0.

    Keys are numbered within hash parts, which are then put one behind the other, so no task sees all of them.
    """
    part = F.pmod(F.xxhash64(key), F.lit(NUMBERING_PARTS))
    ranked = cut_lineage(keys.select(key).distinct().withColumn("_part", part)
                         .withColumn("_nth", F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1))
    # One row per part.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranked.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return ranked.join(F.broadcast(starts), "_part").select(key, (F.col("_start") + F.col("_nth")).cast("int").alias(number))


def product_recommendations(pageviews: DataFrame, cutoff: dt.datetime, k: int = 10) -> DataFrame:
    """The ``k`` products to show each visitor next: visitor_key, rank, product, score.

    Views are implicit feedback: a repeated view makes interest surer, not
    stronger.  Factors of visitors and products are fitted to it in turn
    (alternating least squares), and the products of the largest products of
    factors are recommended.  Strong regularisation keeps visitors of few
    views close to what is popular.  Only product page views before ``cutoff``
    are read; views without a visitor or product count for nobody.  Products
    that the visitor has seen may return, and with fewer than ``k`` products
    all are listed.
    """
    views = (pageviews.filter((F.col("page_template") == "prod_page") & (F.col("session_pageview_datetime") < ntz(cutoff))
                              & F.col("product").isNotNull() & F.col("visitor_key").isNotNull())
             .groupBy("visitor_key", "product").agg(F.log1p(F.count(F.lit(1))).cast("float").alias("interest")))
    views = cut_lineage(views)
    visitors, products = numbered(views, "visitor_key", "visitor"), numbered(views, "product", "item")
    ratings = cut_lineage(views.join(visitors, "visitor_key").join(products, "product").select("visitor", "item", "interest"))
    if ratings.isEmpty():
        return pageviews.sparkSession.createDataFrame([], "visitor_key long, rank int, product string, score double")
    model = ALS(rank=8, regParam=0.6, alpha=1.0, implicitPrefs=True, userCol="visitor", itemCol="item", ratingCol="interest",
                maxIter=10, seed=SEED).fit(ratings)
    best = model.recommendForAllUsers(k).select("visitor", F.posexplode("recommendations").alias("at", "best"))
    return (best.select("visitor", "best.item", (F.col("at") + 1).alias("rank"), F.col("best.rating").cast("double").alias("score"))
            .join(visitors, "visitor").join(products, "item").select("visitor_key", "rank", "product", "score"))

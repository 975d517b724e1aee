"""Held-out quality of the learning jobs (sf0.1)."""
from random import Random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F
from trailhead.plans import catalog

from conftest import sf_dir


@pytest.fixture(scope="module")
def root():
    return sf_dir("sf0.1")


def _auc(scored):
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("label", F.col("label").cast("double")))


def test_review_classifier_scores_only_held_out_reviews(spark, root):
    scored = catalog.review_recommend_classifier(spark, root).cache()
    assert scored.filter(F.pmod("sku_review_id", F.lit(5)) != 0).count() == 0
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert _auc(scored) >= 0.78


def test_conversion_propensity_auc(spark, root):
    scored = catalog.visitor_conversion_propensity(spark, root).cache()
    assert scored.filter(F.pmod("visitor_key", F.lit(5)) != 0).count() == 0
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert _auc(scored) >= 0.60


def test_behaviour_segments_cover_every_visitor_once(spark):
    root = sf_dir("sf0.01")
    seg = catalog.visitor_behaviour_segments(spark, root)
    visitors = spark.read.parquet(f"{root}/clickstream_session.parquet").select("visitor_key").distinct()
    assert seg.count() == visitors.count() == seg.select("visitor_key").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(5))


def test_recommendations_hold_up_on_the_last_two_weeks(spark, root):
    from trailhead.plans.catalog import RECOMMENDATION_CUTOFF
    lists = catalog.visitor_product_recommendations(spark, root).cache()
    views = (spark.read.parquet(f"{root}/session_pageview.parquet")
             .filter("page_template = 'prod_page' and product is not null and visitor_key is not null"))
    is_past = F.col("session_pageview_datetime") < F.lit(str(RECOMMENDATION_CUTOFF)).cast("timestamp_ntz")
    past, later = views.filter(is_past).cache(), views.filter(~is_past).select("visitor_key", "product").distinct()
    visitors = past.select("visitor_key").distinct()
    assert lists.count() == 10 * visitors.count() == lists.select("visitor_key", "product").distinct().count()
    assert lists.join(visitors, "visitor_key", "left_anti").count() == lists.join(past, "product", "left_anti").count() == 0
    steps = Window.partitionBy("visitor_key").orderBy("rank")
    assert lists.withColumn("rise", F.col("score") - F.lag("score").over(steps)).filter("rise > 0").count() == 0

    def hits(table, on):
        return later.join(visitors, "visitor_key", "left_semi").join(table, on).select("visitor_key").distinct().count()

    popular = past.groupBy("product").count().orderBy(F.desc("count"), "product").limit(10).select("product")
    assert hits(lists, ["visitor_key", "product"]) >= 0.9 * hits(popular, "product")
    # Lists follow the visitors' own views.
    assert lists.groupBy("visitor_key").agg(F.array_sort(F.collect_list("product")).alias("l")).select("l").distinct().count() > 100

"""Plan shape: no all-pairs joins or Python evaluation where built-ins suffice."""

import contextlib
import io
import re

import pytest

from trailhead.plans import catalog

from conftest import sf_dir

# Jobs whose work is entirely relational; statistics and learning jobs call
# Arrow UDFs or Spark ML on small summaries by design.
JOBS = ["experiment_funnel_report", "search_front_page_report", "review_dashboard",
        "last_view_next_order", "hit_sessionization", "price_book_validate",
        "product_co_views", "slot_click_through", "sku_daily_price_asof",
        "session_funnel_daily", "top_search_terms_weekly", "heavy_hitter_products"]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", JOBS)
def test_no_all_pairs_join_or_python(spark, name):
    df = getattr(catalog, name)(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"


def test_filters_and_columns_reach_the_scan(spark):
    df = catalog.cohort_search_views(spark, sf_dir("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert "GreaterThanOrEqual(session_search_date_key,20250209)" in plan
    assert "EqualTo(search_sort_type,default)" in plan
    assert "exclude_hit" in plan and "review_text" not in plan


def test_listings_of_searches_move_once(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            catalog.search_term_conversion(spark, sf_dir("sf0.001")).explain("formatted")
    finally:
        spark.conf.set(threshold, before)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*product_list", out.getvalue())) == 1

"""Named jobs: each takes a session and the folder holding the source tables.

Every function here reads whole tables below ``root`` and returns a lazy
DataFrame (jobs that must write, such as loads and streams, write under the
session's shared folder first and return what they wrote).  Parameters
such as date windows are the defaults of the underlying operators and
reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.functions.dates import EXPERIMENT_WINDOW, TRAFFIC_WINDOW, DateWindow
from trailhead.functions.pricing import price_type
from trailhead.operators import affinity as af
from trailhead.operators import approx as ap
from trailhead.operators import clickstream as cs
from trailhead.operators import experiment as ex
from trailhead.operators import experiment_stats as es
from trailhead.operators import learning as ml
from trailhead.operators import markdowns as md
from trailhead.operators import merchandising as mx
from trailhead.operators import pricebook as pb
from trailhead.operators import recommend as rc
from trailhead.operators import reviewtext as rt
from trailhead.operators import reviews as rv
from trailhead.operators import themes as th
from trailhead.plans import reports
from trailhead.session import cut_lineage, job_dir
from trailhead.sources import ingest
from trailhead.sources.tables import Tables
from trailhead.streaming import jobs as streams

# Cutoff and first day of the learning jobs' time splits.
PROPENSITY_CUTOFF = dt.datetime(2025, 3, 2)
RECOMMENDATION_CUTOFF = dt.datetime(2025, 3, 16)


# ---------------------------------------------------------------- experiment

def bot_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Bot sessions that started inside the experiment window."""
    return ex.bot_sessions(Tables(spark, root).clickstream_session, EXPERIMENT_WINDOW)


def experiment_first_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Earliest tagged hit per visitor and arm in the experiment window."""
    t = Tables(spark, root)
    return ex.first_exposure(ex.valid_hits(t.hit_data), EXPERIMENT_WINDOW)


def single_arm_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Experiment visitors seen in exactly one known arm."""
    return reports.experiment_cohort(Tables(spark, root))


def cohort_search_views(spark: SparkSession, root: str) -> DataFrame:
    """Search result views of cohort visitors after first exposure."""
    return reports.cohort_search_views(Tables(spark, root))


def view_to_cart(spark: SparkSession, root: str) -> DataFrame:
    """Search-reached product views with a later cart and an exit flag."""
    return reports.view_to_cart(Tables(spark, root))


def visitor_order_demand(spark: SparkSession, root: str) -> DataFrame:
    """Demand and cost per visitor, order time and product in the experiment window."""
    return ex.order_demand(Tables(spark, root).digital_demand, EXPERIMENT_WINDOW)


def last_view_next_order(spark: SparkSession, root: str) -> DataFrame:
    """Latest search-reached view per visitor, page and product with its next order."""
    t = Tables(spark, root)
    return ex.last_view_next_order(reports.view_to_cart(t),
                                   ex.order_demand(t.digital_demand, EXPERIMENT_WINDOW))


def last_touch_search_credit(spark: SparkSession, root: str) -> DataFrame:
    """Product views and outcomes credited to the latest earlier matching search."""
    return reports.last_touch_search_credit(Tables(spark, root))


def impacted_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Visitors who saw a search page whose top two rows differed between arms."""
    t = Tables(spark, root)
    return ex.impacted_visitors(t.session_search, t.clickstream_session)


FUNNEL_VIEW = "experiment_funnel"


def experiment_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """The experiment funnel report, published as a view recomputed on read."""
    return ingest.publish_view(reports.experiment_funnel_report(Tables(spark, root)), FUNNEL_VIEW)


def experiment_funnel_by_arm(spark: SparkSession, root: str) -> DataFrame:
    """The funnel report rolled up per arm and navigation category."""
    return ex.funnel_by_arm(reports.experiment_funnel_report(Tables(spark, root)))


def experiment_top_rows_shift(spark: SparkSession, root: str) -> DataFrame:
    """Products the experiment moved into or out of the top two rows of each result page."""
    return ex.top_rows_shift(reports.cohort_search_views(Tables(spark, root)))


# ------------------------------------------------------------ merchandising

def first_search_per_session(spark: SparkSession, root: str) -> DataFrame:
    """First position and repeat count of plain first-page category searches."""
    return mx.first_search_per_session(Tables(spark, root).session_search, TRAFFIC_WINDOW)


def search_result_slots(spark: SparkSession, root: str) -> DataFrame:
    """Every product listed on first search result views, with slot and grid cell."""
    return reports.front_page_slots(Tables(spark, root))


def price_tier(spark: SparkSession, root: str) -> DataFrame:
    """Every price-book row with its price type."""
    prices = Tables(spark, root).sku_price
    return prices.select("sku", "product", "sku_status_desc", "current_corp_price",
                         "eff_start_datetime", "eff_end_datetime",
                         price_type("current_corp_price").alias("price_type"))


def effective_sku_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices in force for products shown in the first 30 slots, per day."""
    return reports.effective_sku_prices(Tables(spark, root))


def daily_price_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per day and shown product: price range, mean and SKUs per price type."""
    return reports.daily_price_mix(Tables(spark, root))


def converting_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ordering sessions per product and order day."""
    return mx.converting_sessions(Tables(spark, root).digital_demand, TRAFFIC_WINDOW)


def viewing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewing sessions per product and day."""
    return mx.viewing_sessions(Tables(spark, root).session_pageview, TRAFFIC_WINDOW)


def search_front_page_report(spark: SparkSession, root: str) -> DataFrame:
    """The front-page slot report, fully refreshed into a named table and read back."""
    report = reports.search_front_page_report(Tables(spark, root))
    return ingest.publish_table(report, "search_front_page",
                                f"{job_dir(spark, 'search_front_page_report', root)}/table")


# ------------------------------------------------------------------ reviews

def review_feature_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean answer per review to each rating question."""
    return rv.feature_ratings(Tables(spark, root).sku_review_feature_rating)


def review_scale_labels(spark: SparkSession, root: str) -> DataFrame:
    """Scale label of each rating question per review."""
    return rv.scale_labels(Tables(spark, root).sku_review_feature_rating)


def review_tag_lists(spark: SparkSession, root: str) -> DataFrame:
    """Pros, cons and reasons for attending of each current review."""
    return rv.tag_lists(rv.current_reviews(Tables(spark, root).sku_review))


def session_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Seated, paid registrations per held course session."""
    t = Tables(spark, root)
    return rv.session_attendance(t.course_session, t.registration)


def course_market_labels(spark: SparkSession, root: str) -> DataFrame:
    """Market label and size class of every course session."""
    return rv.market_labels(Tables(spark, root).course_session)


def approved_reviews(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Approved current reviews of known course sessions, refreshed ``as_of`` (default today)."""
    t = Tables(spark, root)
    return rv.approved_reviews(rv.current_reviews(t.sku_review), t.course_session, as_of)


def review_dashboard(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """One wide row per approved current review, refreshed ``as_of`` (default today)."""
    return reports.review_dashboard(Tables(spark, root), as_of)


def course_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per course: approved reviews, mean stars, recommendation share, instructor rating."""
    t = Tables(spark, root)
    return rv.course_rating_summary(rv.current_reviews(t.sku_review), t.course_session,
                                    t.sku_review_feature_rating)


def instructor_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean instructor rating per district."""
    t = Tables(spark, root)
    return rv.instructor_rating_trend(rv.current_reviews(t.sku_review), t.course_session,
                                      t.sku_review_feature_rating)


def market_attendance_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Held course sessions and paid registrations per market label and year."""
    t = Tables(spark, root)
    return rv.market_attendance_yearly(t.course_session, t.registration)


# -------------------------------------------------------------- clickstream

def hit_sessionization(spark: SparkSession, root: str) -> DataFrame:
    """Visits rebuilt from valid hits with a 30-minute inactivity rule."""
    return cs.hit_visits(ex.valid_hits(Tables(spark, root).hit_data))


def bounce_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of human sessions with one page view per start day and device."""
    t = Tables(spark, root)
    return cs.bounce_rate_daily(t.clickstream_session, t.session_pageview)


def page_exit_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often each page template ends a visit."""
    return cs.page_exit_rate(Tables(spark, root).session_pageview)


def page_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Moves between page templates within visits."""
    return cs.page_transition_counts(Tables(spark, root).session_pageview)


def session_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Human sessions reaching search, product page, cart and order."""
    t = Tables(spark, root)
    return cs.session_funnel_daily(t.clickstream_session, t.session_pageview,
                                   t.session_link_click, t.digital_demand)


def cart_abandonment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Carting sessions without an order in the session, per day."""
    t = Tables(spark, root)
    return cs.cart_abandonment_daily(t.session_link_click, t.digital_demand)


def visitor_visit_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Visitors by number of human visits."""
    return cs.visitor_visit_frequency(Tables(spark, root).clickstream_session)


QUALITY_KEYS = {
    "hit_data": "visitor_id",
    "clickstream_session": "session_key",
    "session_pageview": "session_key",
    "session_search": "session_key",
    "session_link_click": "session_key",
    "digital_demand": "order_id",
}


def clickstream_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, repeated deliveries and missing keys per clickstream table."""
    t = Tables(spark, root)
    profiles = [cs.table_profile(getattr(t, name), name, key) for name, key in QUALITY_KEYS.items()]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def late_filed_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits filed under another day's date key, per filed key."""
    return cs.late_filed_hits(Tables(spark, root).hit_data)


def search_refinement_usage(spark: SparkSession, root: str) -> DataFrame:
    """Searches and sessions per day, device, refinement and sort."""
    return cs.search_refinement_usage(Tables(spark, root).session_search)


def zero_result_terms(spark: SparkSession, root: str) -> DataFrame:
    """Search terms that returned no results."""
    return cs.zero_result_terms(Tables(spark, root).session_search)


def top_search_terms_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The ten terms with most sessions in each fiscal week."""
    t = Tables(spark, root)
    return cs.top_search_terms_weekly(t.session_search, t.fiscal_calendar)


def search_term_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per day and term: searching sessions that clicked through to or ordered a listed product."""
    t = Tables(spark, root)
    return cs.search_term_conversion(t.session_search, t.session_pageview, t.digital_demand,
                                     TRAFFIC_WINDOW)


def slot_click_through(spark: SparkSession, root: str) -> DataFrame:
    """Click-through from front-page slots to the product shown there."""
    t = Tables(spark, root)
    return cs.slot_click_through(reports.front_page_slots(t, max_slot=mx.MAX_SLOT),
                                 t.session_pageview)


def product_slot_appeal(spark: SparkSession, root: str) -> DataFrame:
    """Products that draw more or fewer clicks than their search slots explain."""
    t = Tables(spark, root)
    return cs.product_slot_appeal(reports.front_page_slots(t, max_slot=mx.MAX_SLOT), t.session_pageview)


def search_slot_price_mix_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Share of impressions by price type per fiscal week and result row."""
    t = Tables(spark, root)
    slots = cut_lineage(reports.front_page_slots(t, max_slot=mx.MAX_SLOT))
    return mx.slot_price_mix_weekly(slots, mx.effective_prices(slots, t.sku_price), t.fiscal_calendar)


def weekly_visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Returning visitors per week of first visit and later week."""
    return cs.weekly_visitor_retention(Tables(spark, root).clickstream_session)


def session_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """One row per visit, fully refreshed into the table ``session_fact``.

    Rows of visits that the session table lacks go to ``session_fact_unknown``.
    """
    t = Tables(spark, root)
    out = job_dir(spark, "session_fact_load", root)
    parts = {"session_pageview": t.session_pageview, "session_search": t.session_search,
             "session_link_click": t.session_link_click, "digital_demand": t.digital_demand}
    ingest.publish_table(cs.rows_of_unknown_sessions(t.clickstream_session, parts), "session_fact_unknown",
                         f"{out}/unknown")
    return ingest.publish_table(cs.session_facts(t.clickstream_session, *parts.values()), "session_fact",
                                f"{out}/table")


# ---------------------------------------------------------------- price book

def markdown_demand_response(spark: SparkSession, root: str) -> DataFrame:
    """Visits, units and demand two weeks before and after every price cut."""
    t = Tables(spark, root)
    return md.markdown_response(t.sku_price, t.session_pageview, t.digital_demand, TRAFFIC_WINDOW)


def abandoned_cart_price_drops(spark: SparkSession, root: str, as_of: dt.date = TRAFFIC_WINDOW.end) -> DataFrame:
    """Carted products that were not bought and cost less on ``as_of``."""
    t = Tables(spark, root)
    return md.abandoned_cart_price_drops(t.session_link_click, t.clickstream_session, t.digital_demand, t.sku_price,
                                         DateWindow(TRAFFIC_WINDOW.start, as_of))


def sku_daily_price_asof(spark: SparkSession, root: str) -> DataFrame:
    """Price in force at each day's end per SKU and status over the traffic span."""
    return pb.daily_price_asof(Tables(spark, root).sku_price, TRAFFIC_WINDOW)


def price_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Price changes between consecutive price-book intervals."""
    return pb.price_changes(Tables(spark, root).sku_price)


# -------------------------------------------------------- experiment stats

def experiment_arm_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per arm: visitors, searchers, buyers, demand and conversion rate."""
    t = Tables(spark, root)
    return es.arm_summary(reports.experiment_cohort(t), reports.cohort_search_views(t),
                          t.digital_demand, EXPERIMENT_WINDOW)


def experiment_conversion_lift(spark: SparkSession, root: str) -> DataFrame:
    """Test versus control conversion with a two-proportion z test."""
    return es.conversion_lift(experiment_arm_summary(spark, root))


def experiment_sample_ratio_check(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square check of the cohort split against 50/50."""
    return es.sample_ratio_check(reports.experiment_cohort(Tables(spark, root)))


def experiment_daily_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Newly exposed cohort visitors per day and arm with running totals."""
    return es.daily_exposures(reports.experiment_cohort(Tables(spark, root)))


def experiment_revenue_per_visitor_test(spark: SparkSession, root: str) -> DataFrame:
    """Welch's t test of post-exposure demand per cohort visitor."""
    t = Tables(spark, root)
    return es.revenue_per_visitor_test(reports.experiment_cohort(t), t.digital_demand,
                                       EXPERIMENT_WINDOW)


def experiment_bot_exposure_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each arm's cohort visitors with bot sessions in the window."""
    t = Tables(spark, root)
    return es.bot_exposure_share(reports.experiment_cohort(t), t.clickstream_session,
                                 EXPERIMENT_WINDOW)


# ------------------------------------------------------------- approximate

def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors per day and device."""
    t = Tables(spark, root)
    return ap.approx_daily_visitors(t.session_pageview, t.clickstream_session)


def approx_session_depth_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of visit depth per device."""
    t = Tables(spark, root)
    return ap.approx_session_depth_quantiles(t.session_pageview, t.clickstream_session)


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least half a percent of product page views."""
    return ap.heavy_hitter_products(Tables(spark, root).session_pageview)


# ---------------------------------------------------------------- affinity

def product_co_views(spark: SparkSession, root: str) -> DataFrame:
    """Top ten co-viewed partners per product."""
    return af.product_co_views(Tables(spark, root).session_pageview)


def frequently_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs ordered together with support and confidence."""
    return af.frequently_bought_together(Tables(spark, root).digital_demand)


def product_affinity_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of frequently co-viewed products."""
    return af.affinity_components(Tables(spark, root).session_pageview, spark)


def navigation_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of pages over page-to-page navigation."""
    return af.navigation_pagerank(Tables(spark, root).session_pageview, spark)


# ------------------------------------------------------------- review text

def review_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies across approved current reviews."""
    return rt.keyword_counts(rv.current_reviews(Tables(spark, root).sku_review))


def review_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Review texts posted under more than one review id."""
    return rt.duplicate_texts(rv.current_reviews(Tables(spark, root).sku_review))


def review_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of current reviews with nearly the same text."""
    return rt.near_duplicates(rv.current_reviews(Tables(spark, root).sku_review))


# ---------------------------------------------------------------- learning

def review_recommend_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out reviews scored with the probability of a recommendation."""
    t = Tables(spark, root)
    return ml.recommend_classifier(rv.current_reviews(t.sku_review), t.sku_review_feature_rating)


def visitor_conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Held-out visitors scored with the probability of ordering after the cutoff."""
    t = Tables(spark, root)
    return ml.conversion_propensity(t.clickstream_session, t.session_pageview,
                                    t.session_link_click, t.digital_demand, PROPENSITY_CUTOFF)


def visitor_behaviour_segments(spark: SparkSession, root: str) -> DataFrame:
    """Visitors clustered into behaviour segments."""
    t = Tables(spark, root)
    return ml.behaviour_segments(t.clickstream_session, t.session_pageview,
                                 t.session_link_click, t.digital_demand)


def visitor_product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products to show each visitor next, learnt from all but the last two weeks of product views."""
    return rc.product_recommendations(Tables(spark, root).session_pageview, RECOMMENDATION_CUTOFF)


def class_change_themes(spark: SparkSession, root: str) -> DataFrame:
    """Themes of what the approved reviews of each class ask to change."""
    reviews = rv.current_reviews(Tables(spark, root).sku_review)
    return th.change_themes(reviews.filter(F.col("moderation_status_desc") == rv.APPROVED))


def weekly_product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units forecast per product for the last two weeks of the traffic span."""
    return ml.demand_forecast(Tables(spark, root).digital_demand, TRAFFIC_WINDOW.start)


# ------------------------------------------------------- loads and writes

def hit_ingest_validate(spark: SparkSession, root: str) -> DataFrame:
    """Valid hits with visitor keys, written by date key (invalid ones quarantined)."""
    valid, _ = ingest.ingest_hits(Tables(spark, root).hit_data,
                                  job_dir(spark, "hit_ingest_validate", root))
    return ingest.read_valid_hits(spark, valid)


def pageview_dedupe_load(spark: SparkSession, root: str) -> DataFrame:
    """Page views loaded once each, written by view date key."""
    table, _ = ingest.load_pageviews(Tables(spark, root).session_pageview,
                                     job_dir(spark, "pageview_dedupe_load", root))
    return ingest.read_pageviews(spark, table)


def review_feed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Review deliveries merged into the current-review table."""
    table = job_dir(spark, "review_feed_upsert", root)
    ingest.upsert_reviews(spark, Tables(spark, root).sku_review, table)
    return ingest.read_reviews(spark, table)


def price_book_validate(spark: SparkSession, root: str) -> DataFrame:
    """Usable price rows with overlap counts (rejected rows written aside)."""
    usable, _ = ingest.publish_price_book(Tables(spark, root).sku_price,
                                          job_dir(spark, "price_book_validate", root))
    return spark.read.parquet(usable)


def order_demand_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Daily product demand, recomputed only for days whose order lines changed."""
    daily = ingest.restate_order_demand(spark, Tables(spark, root).digital_demand,
                                        job_dir(spark, "order_demand_restatement", root))
    return ingest.read_daily_demand(spark, daily)


# --------------------------------------------------------------- streams

def cart_clicks_stream(spark: SparkSession, root: str) -> DataFrame:
    """Add-to-cart clicks per product and ten-minute window, from a click stream."""
    return streams.run_cart_clicks(spark, root, job_dir(spark, "cart_clicks_stream", root))


def session_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running demand per session from a stream of order lines."""
    return streams.run_session_revenue(spark, root, job_dir(spark, "session_revenue_stream", root))


def experiment_exposure_stream(spark: SparkSession, root: str) -> DataFrame:
    """First exposure per visitor and arm, maintained from a hit stream."""
    return streams.run_first_exposures(spark, root,
                                       job_dir(spark, "experiment_exposure_stream", root))


def search_term_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Searches and sessions per term and hour from a search stream."""
    return streams.run_search_term_hourly(spark, root, Tables(spark, root).session_pageview,
                                          job_dir(spark, "search_term_hourly_stream", root))

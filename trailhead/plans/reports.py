"""The three end-to-end reports, composed from the operators.

* ``experiment_funnel_report``: per experiment visitor, arm, device and
  navigation category, what the visitor's searches led to.
* ``search_front_page_report``: which product filled each front-page slot of
  category searches, with the day's price mix and site-wide demand.
* ``review_dashboard``: one wide row per approved class review.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from trailhead.functions.dates import EXPERIMENT_WINDOW, TRAFFIC_WINDOW, DateWindow
from trailhead.operators import experiment as ex
from trailhead.operators import merchandising as mx
from trailhead.operators import reviews as rv
from trailhead.session import cut_lineage
from trailhead.sources.tables import Tables


def experiment_cohort(t: Tables, win: DateWindow = EXPERIMENT_WINDOW) -> DataFrame:
    """Single-arm cohort of the experiment in ``win``."""
    return ex.single_arm_cohort(ex.first_exposure(ex.valid_hits(t.hit_data), win))


def cohort_search_views(t: Tables, win: DateWindow = EXPERIMENT_WINDOW) -> DataFrame:
    return ex.cohort_search_views(t.session_pageview, t.session_search, experiment_cohort(t, win),
                                  ex.bot_sessions(t.clickstream_session, win), win)


def view_to_cart(t: Tables, win: DateWindow = EXPERIMENT_WINDOW) -> DataFrame:
    return ex.view_to_cart(t.session_pageview, t.session_link_click, t.clickstream_session, win)


def view_outcomes(t: Tables, win: DateWindow = EXPERIMENT_WINDOW) -> DataFrame:
    """Latest search-reached product views with cart and next order."""
    return ex.attach_next_order(ex.latest_views(view_to_cart(t, win)),
                                ex.order_demand(t.digital_demand, win))


def last_touch_search_credit(t: Tables, win: DateWindow = EXPERIMENT_WINDOW) -> DataFrame:
    return ex.last_touch_search(cohort_search_views(t, win), view_outcomes(t, win),
                                t.clickstream_session, win)


def experiment_funnel_report(t: Tables, win: DateWindow = EXPERIMENT_WINDOW) -> DataFrame:
    """Funnel counts per experiment visitor, arm, device and navigation category."""
    return ex.visitor_funnel_metrics(last_touch_search_credit(t, win),
                                     ex.impacted_visitors(t.session_search, t.clickstream_session))


def front_page_slots(t: Tables, win: DateWindow = TRAFFIC_WINDOW,
                     max_slot: int | None = None) -> DataFrame:
    return mx.result_slots(t.session_pageview, mx.first_search_per_session(t.session_search, win),
                           win, max_slot=max_slot)


def effective_sku_prices(t: Tables, win: DateWindow = TRAFFIC_WINDOW,
                         max_slot: int = mx.MAX_SLOT) -> DataFrame:
    return mx.effective_prices(front_page_slots(t, win, max_slot), t.sku_price, max_slot)


def daily_price_mix(t: Tables, win: DateWindow = TRAFFIC_WINDOW,
                    max_slot: int = mx.MAX_SLOT) -> DataFrame:
    return mx.daily_price_mix(effective_sku_prices(t, win, max_slot))


def search_front_page_report(t: Tables, win: DateWindow = TRAFFIC_WINDOW,
                             max_slot: int = mx.MAX_SLOT) -> DataFrame:
    """Front-page slot report per fiscal week and month, term, product and slot.

    The slot impressions feed both the pricing (their distinct day and
    product pairs) and the final aggregation.  Recomputing them would scan the
    page views a second time, so they are checkpointed to the shared folder
    once; the checkpoint is far smaller than the page views it comes from.
    """
    slots = cut_lineage(front_page_slots(t, win, max_slot))
    mix = mx.daily_price_mix(mx.effective_prices(slots, t.sku_price, max_slot))
    return mx.slot_performance(slots, mix, mx.viewing_sessions(t.session_pageview, win),
                               mx.converting_sessions(t.digital_demand, win), t.fiscal_calendar,
                               max_slot)


def review_dashboard(t: Tables, as_of: dt.date | None = None) -> DataFrame:
    """One wide row per approved current class review."""
    return rv.review_dashboard(rv.current_reviews(t.sku_review), t.course_session,
                               t.sku_review_feature_rating, t.registration, as_of)

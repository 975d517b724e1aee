"""The funnel report on a made-up week of traffic, delivered file by file and read through its view."""

import datetime as dt
import os
from decimal import Decimal as D

from trailhead.plans.catalog import FUNNEL_VIEW, experiment_funnel_by_arm, experiment_funnel_report
from trailhead.sources.ingest import read_view

from frames import frame

T = dt.datetime(2025, 2, 10, 10, 0)
TABLES = ("hit_data", "session_pageview", "session_search", "clickstream_session", "session_link_click", "digital_demand")


def visit(visitor, tag, *, term="cat:tents", refinement="", is_bot=0, flags=(1, 1, 1, 1, 1, 1), buys=True, exit_page=None):
    """One visitor's rows in every table: a tagged hit, a search, a product page and, if it ``buys``, cart and order."""
    def at(minutes):
        return T + dt.timedelta(minutes=minutes)

    day, search = {"session_start_date_key": 20250210, "session_pageview_date_key": 20250210, "session_pageview_date": T.date()}, 500
    page, who = f"nav_search:{term}", {"visitor_key": visitor, "session_key": 10 * visitor}
    same = {"clickstream_visit_page_num": 1, "page_name_key": search, "page_name": page, "search_page_num": 1, "page_url": "/tents",
            "page_template": "nav_search"}
    slots = ["first_slot_first_row_flag", "second_slot_first_row_flag", "third_slot_first_row_flag", "fourth_slot_second_row_flag",
             "fifth_slot_second_row_flag", "sixth_slot_second_row_flag"]
    rows = {
        "hit_data": [{"visitor_id": str(visitor), "post_evar43": t, "exclude_hit": 0, "hit_source": 1, "date_time": T,
                      "date_key": 20250210} for t in tag.split("+")],
        "session_pageview": [
            {**who, **day, **same, "product_list": ";111111,;222222", "session_pageview_datetime": at(5)},
            {**who, **day, "clickstream_visit_page_num": 2, "page_name": "pdp:111111", "page_name_key": 600, "page_template": "prod_page",
             "product": "111111", "product_list": ";111111", "previous_page_name": page, "previous_page_name_key": search,
             "session_pageview_datetime": at(6)}],
        "session_search": [
            {**same, "session_key": 10 * visitor, "session_search_date_key": 20250210, "session_search_date": T.date(),
             "navigation_search_term": term.split(":")[1], "navigation_category_type": "cat", "search_refinement_type": refinement,
             "search_sort_type": "default", "device_type": "mobile", "same_top_rows_flag": int(sum(flags) == 6), **dict(zip(slots, flags))}],
        "clickstream_session": [{**who, "session_start_datetime": T, "session_start_date": T.date(), "session_start_date_key": 20250210,
                                 "device_type": "mobile", "session_bot_flag": is_bot, "exit_page_key": exit_page}],
        "session_link_click": [{**who, "session_link_click_name": "pdp_add to cart", "product_list": ";111111",
                                "session_link_click_date_key": 20250210, "session_link_click_datetime": at(7)}],
        "digital_demand": [{**who, "order_id": visitor, "order_date_key": 20250210, "order_datetime": at(8), "product": "111111",
                            "enterprise_demand_net_amt": D("100.50"), "customer_demand_cogs_amt": D("40.00"),
                            "customer_demand_line_qty": 2}]}
    return rows if buys else {**rows, "session_link_click": [], "digital_demand": []}


def deliver(spark, root, *visits):
    """Add the visits' rows as new files."""
    for table in TABLES:
        frame(spark, table, [row for v in visits for row in v[table]]).write.mode("append").parquet(os.path.join(root, f"{table}.parquet"))


def counts(df):
    return {r.visitor_key: tuple(r)[1:] for r in df.collect()}


def test_funnel_view_follows_new_files(spark, scratch):
    deliver(spark, scratch,
            visit(1, "StockBadgeTest", flags=(1, 1, 0, 1, 1, 1)),
            visit(2, "StockBadgeTest", is_bot=1),
            visit(3, "StockBadgeTest+StockBadgeControl"),
            visit(4, "StockBadgeControl", refinement="deals", buys=False, exit_page=500),
            visit(5, "StockBadgeControl", term="deals:boots", buys=False, exit_page=600))
    bought = (1, 1, 1, 0, 0, D("201.00"), D("80.00"))
    first = {1: ("TEST", "mobile", "cat", 1, *bought),
             4: ("CONTROL", "mobile", "Deals Facet", 0, 1, 0, 0, 1, 0, None, None),
             5: ("CONTROL", "mobile", "Deals Search", 0, 1, 0, 0, 0, 1, None, None)}
    assert counts(experiment_funnel_report(spark, scratch)) == first

    deliver(spark, scratch, visit(6, "StockBadgeControl"), visit(7, "SomethingElse"))
    assert counts(read_view(spark, FUNNEL_VIEW)) == {**first, 6: ("CONTROL", "mobile", "cat", 0, *bought)}
    spark.sql(f"REFRESH TABLE {FUNNEL_VIEW}")
    assert spark.sql(f"SELECT count(*) FROM {FUNNEL_VIEW}").first()[0] == 4

    by_arm = {(r.experience, r.navigation_category_type): r for r in experiment_funnel_by_arm(spark, scratch).collect()}
    control = by_arm["CONTROL", "cat"]
    assert (control.visitors, control.impacted_visitors, control.products_ordered, control.order_rate) == (1, 0, 1, 1.0)
    assert by_arm["TEST", "cat"].impacted_visitors == 1

"""Hand-made rows for the corner cases of the funnel, slot, price and review operators."""

import datetime as dt
from decimal import Decimal as D


from trailhead.functions.dates import DateWindow
from trailhead.functions.pricing import price_type
from trailhead.operators import experiment as ex
from trailhead.operators import merchandising as mx
from trailhead.operators import reviews as rv

from frames import frame

WIN = DateWindow.of("2025-02-09", "2025-02-24")
T = dt.datetime(2025, 2, 10, 10, 0)


def at(minutes):
    return T + dt.timedelta(minutes=minutes)


def test_valid_hits_drop_non_browser_and_null_sources(spark):
    hits = frame(spark, "hit_data", [
        {"visitor_id": " 11 ", "exclude_hit": 0, "hit_source": 1, "date_time": T, "date_key": 20250210},
        {"visitor_id": "12", "exclude_hit": 0, "hit_source": 5, "date_time": T, "date_key": 20250210},
        {"visitor_id": "13", "exclude_hit": 0, "hit_source": None, "date_time": T, "date_key": 20250210},
        {"visitor_id": "anonymous", "exclude_hit": 0, "hit_source": 1, "date_time": T, "date_key": 20250210},
        {"visitor_id": "99999999999999999999", "exclude_hit": 0, "hit_source": 1, "date_time": T,
         "date_key": 20250210},
    ])
    assert [r["visitor_key"] for r in ex.valid_hits(hits).collect()] == [11]
    assert ex.rejected_hits(hits).count() == 4


def test_single_arm_cohort_keeps_unknown_tag_rows(spark):
    tags = [(1, "StockBadgeControl"), (2, "StockBadgeControl"), (2, "StockBadgeTest"),
            (3, "StockBadgeTest"), (3, "StockBadgeTestHoldout"), (4, "StockBadgeTestHoldout")]
    hits = frame(spark, "hit_data", [
        {"visitor_id": str(v), "post_evar43": tag, "exclude_hit": 0, "hit_source": 1,
         "date_time": T, "date_key": 20250210} for v, tag in tags])
    cohort = ex.single_arm_cohort(ex.first_exposure(ex.valid_hits(hits), WIN))
    assert sorted((r[0], r[1] or "") for r in cohort.select("visitor_key", "experience").collect()) \
        == [(1, "CONTROL"), (3, ""), (3, "TEST")]


def _pv(**kw):
    base = {"visitor_key": 1, "session_key": 10, "page_template": "prod_page",
            "previous_page_name": "nav_search:cat:tents", "previous_page_name_key": 500,
            "page_name": "pdp:123456", "page_name_key": 600, "product": "123456",
            "session_start_date_key": 20250210, "session_pageview_date_key": 20250210,
            "session_pageview_date": T.date(), "page_url": "u"}
    base.update(kw)
    return base


def _cart(minutes, product="123456"):
    return {"visitor_key": 1, "session_key": 10, "session_link_click_name": "pdp_add to cart",
            "product_list": f";{product}", "session_link_click_date_key": 20250210,
            "session_link_click_datetime": at(minutes)}


def _line(minutes, amount, qty=1):
    return {"order_id": 1, "visitor_key": 1, "session_key": 10, "order_date_key": 20250210,
            "order_datetime": at(minutes), "product": "123456",
            "enterprise_demand_net_amt": D(amount), "customer_demand_cogs_amt": D("1.00"),
            "customer_demand_line_qty": qty}


def _sessions(spark, exit_key=None):
    return frame(spark, "clickstream_session", [
        {"session_key": 10, "visitor_key": 1, "session_start_date_key": 20250210,
         "session_start_date": T.date(), "device_type": "mobile", "exit_page_key": exit_key}])


def test_cart_at_the_same_instant_is_not_later(spark):
    views = frame(spark, "session_pageview", [_pv(session_pageview_datetime=at(0))])
    clicks = frame(spark, "session_link_click", [_cart(0)])
    row = ex.view_to_cart(views, clicks, _sessions(spark), WIN).first()
    assert row["atc_product"] is None


def test_exit_page_viewed_twice_flags_both_views(spark):
    views = frame(spark, "session_pageview", [_pv(session_pageview_datetime=at(0)),
                                              _pv(session_pageview_datetime=at(5))])
    rows = ex.view_to_cart(views, frame(spark, "session_link_click", []),
                           _sessions(spark, exit_key=600), WIN).collect()
    assert sorted(r["pdp_exit_flag"] for r in rows) == [1, 1]


def test_only_the_latest_view_counts(spark):
    views = frame(spark, "session_pageview", [_pv(session_pageview_datetime=at(0)),
                                              _pv(session_pageview_datetime=at(20))])
    clicks = frame(spark, "session_link_click", [_cart(5)])
    lines = frame(spark, "digital_demand", [_line(10, "20.00")])
    v2c = ex.view_to_cart(views, clicks, _sessions(spark), WIN)
    row = ex.last_view_next_order(v2c, ex.order_demand(lines, WIN)).first()
    assert (row["last_view_datetime"], row["carted"], row["demand"]) == (at(20), 0, None)


def test_first_later_order_wins(spark):
    views = frame(spark, "session_pageview", [_pv(session_pageview_datetime=at(0))])
    lines = frame(spark, "digital_demand", [_line(30, "30.00"), _line(10, "20.00"),
                                            _line(0, "99.00")])
    v2c = ex.view_to_cart(views, frame(spark, "session_link_click", []), _sessions(spark), WIN)
    row = ex.last_view_next_order(v2c, ex.order_demand(lines, WIN)).first()
    assert (row["ordered_datetime"], row["demand"]) == (at(10), D("20.00"))


def test_impacted_needs_slot_sum_below_six_and_no_nulls(spark):
    def search(session, flags):
        row = {"session_key": session, "same_top_rows_flag": 0}
        names = ["first_slot_first_row_flag", "second_slot_first_row_flag",
                 "third_slot_first_row_flag", "fourth_slot_second_row_flag",
                 "fifth_slot_second_row_flag", "sixth_slot_second_row_flag"]
        row.update(dict(zip(names, flags)))
        return row
    searches = frame(spark, "session_search", [search(1, [1, 1, 1, 1, 1, 0]),
                                               search(2, [1] * 6), search(3, [1, 1, 1, 1, 1, None])])
    sessions = frame(spark, "clickstream_session", [
        {"session_key": s, "visitor_key": 100 + s} for s in (1, 2, 3)])
    assert [r[0] for r in ex.impacted_visitors(searches, sessions).collect()] == [101]


def test_first_search_counts_positions(spark):
    row = {"session_key": 1, "session_search_date_key": 20250110, "search_refinement_type": "",
           "search_page_num": 1, "navigation_category_type": "cat", "page_template": "nav_search",
           "user_search_results_returned_count": 5, "navigation_search_term": "tents",
           "page_name_key": 7}
    searches = frame(spark, "session_search", [
        {**row, "clickstream_visit_page_num": 5}, {**row, "clickstream_visit_page_num": 2},
        {**row, "clickstream_visit_page_num": 2}, {**row, "clickstream_visit_page_num": 9,
                                                   "search_refinement_type": None}])
    r = mx.first_search_per_session(searches, DateWindow.of("2025-01-05", "2025-03-29")).first()
    assert (r["count_times"], r["first_time"]) == (2, 2)


def test_slots_and_grid(spark):
    firsts = spark.createDataFrame(
        [(1, 20250110, "nav_search", "tents", 7, 1, 3), (2, 20250110, "nav_search", "tents", 7, 1, 3)],
        "session_key bigint, session_search_date_key int, search_type string, search_term string, "
        "page_name_key bigint, count_times bigint, first_time int")
    entries = ",".join(f";{100000 + i}" for i in range(31)) + ","
    views = frame(spark, "session_pageview", [
        {"session_key": 1, "clickstream_visit_page_num": 3, "session_pageview_date_key": 20250110,
         "page_name_key": 7, "session_start_date_key": 20250110, "product_list": entries},
        {"session_key": 2, "clickstream_visit_page_num": 3, "session_pageview_date_key": 20250110,
         "page_name_key": 7, "session_start_date_key": 20250110, "product_list": None}])
    slots = {r["search_slot_number"]: r for r in
             mx.result_slots(views, firsts, DateWindow.of("2025-01-05", "2025-03-29")).collect()}
    assert len(slots) == 32
    assert (slots[1]["row_id"], slots[1]["column_id"], slots[1]["product"]) == (1, 1, "100000")
    assert (slots[4]["row_id"], slots[4]["column_id"]) == (2, 1)
    assert (slots[30]["row_id"], slots[30]["column_id"]) == (10, 3)
    assert (slots[31]["row_id"], slots[32]["product"]) == (None, "")


def test_price_types_by_cents(spark):
    prices = spark.createDataFrame([(D(p) if p else None,) for p in
                                    ["19.99", "19.09", "19.93", "19.83", "19.73", "19.90", "19.00",
                                     None]], "p decimal(12,2)")
    assert [r[0] for r in prices.select(price_type("p")).collect()] == [
        "Sale", "Sale", "Clearance", "Super Clearance", "Outlet", "Regular", "Regular", "Regular"]


def test_interval_ends_are_inclusive_and_mean_weighs_rows(spark):
    day = dt.date(2025, 1, 10)
    slots = spark.createDataFrame([(day, 20250110, "123456", 1)],
                                  "session_pageview_date date, session_pageview_date_key int, "
                                  "product string, search_slot_number int")
    midnight = dt.datetime(2025, 1, 10)
    prices = frame(spark, "sku_price", [
        {"sku": 1, "product": "123456", "sku_status_desc": "ACTIVE", "current_corp_price": D("10.00"),
         "eff_start_datetime": dt.datetime(2025, 1, 1), "eff_end_datetime": midnight},
        {"sku": 1, "product": "123456", "sku_status_desc": "DISCONTINUED",
         "current_corp_price": D("10.00"), "eff_start_datetime": midnight,
         "eff_end_datetime": dt.datetime(2025, 1, 20)},
        {"sku": 2, "product": "123456", "sku_status_desc": "ACTIVE", "current_corp_price": D("40.00"),
         "eff_start_datetime": midnight, "eff_end_datetime": dt.datetime(2025, 1, 20)},
        {"sku": 3, "product": "123456", "sku_status_desc": "ACTIVE", "current_corp_price": D("99.99"),
         "eff_start_datetime": dt.datetime(2025, 1, 10, 9), "eff_end_datetime": None},
    ])
    priced = mx.effective_prices(slots, prices)
    assert priced.count() == 3
    mix = mx.daily_price_mix(priced).first()
    assert (mix["avg_sku_price"], mix["total_sku"], mix["regular_sku"]) == (D("20.000000"), 2, 2)


def test_review_labels_and_tags(spark):
    ratings = spark.createDataFrame([
        (1, "RateYourInstructor", 4, 5, None, None), (1, "RateYourInstructor", 5, 5, None, None),
        (1, "SkillLevelFit", 3, 5, "Beginner", "Expert"),
        (2, "SkillLevelFit", 3, 5, None, "Expert")],
        "sku_review_id bigint, feature_id string, rating int, rating_range int, "
        "low_range_desc string, high_range_desc string")
    scores = {r["sku_review_id"]: r for r in rv.feature_scores(ratings).collect()}
    assert scores[1]["instructor_rating"] == 4.5
    assert scores[1]["instructor_rating_range"] == "Poor(1)-Excellent(5)"
    assert scores[1]["location_rating"] is None and scores[1]["location_rating_range"] is None
    assert scores[1]["skill_rating_range"] == "Beginner(1)-Expert(5)"
    assert scores[2]["skill_rating_range"] is None
    reviews = spark.createDataFrame(
        [(1, [("Pros", "fun"), ("Pros", "fun"), ("Pros", "clear"), ("Pros", None), ("Cons", "cold"),
              ("pros", "upper")]), (2, [])],
        "sku_review_id bigint, tags array<struct<dimension_id:string,tag_text:string>>")
    tags = {r["sku_review_id"]: r for r in rv.tag_lists(reviews).collect()}
    assert (tags[1]["pros"], tags[1]["cons"], tags[1]["why_attend"]) == ("clear; fun", "cold", None)
    assert tags[2]["pros"] is None


def test_attendance_and_market_size(spark):
    courses = frame(spark, "course_session", [
        {"sku": 1, "start_datetime": dt.datetime(2020, 5, 1), "session_status_id": 1,
         "marketsizeid": 4, "sponsor_store_name": "Store 9"},
        {"sku": 2, "start_datetime": dt.datetime(2020, 5, 1), "session_status_id": 1,
         "marketsizeid": 4},
        {"sku": 3, "start_datetime": dt.datetime(2018, 5, 1), "session_status_id": 1}])
    regs = frame(spark, "registration", [
        {"registrationid": 1, "coursesessionid": 1, "seatstatusid": 1, "transaction_statusid": 1},
        {"registrationid": 1, "coursesessionid": 1, "seatstatusid": 1, "transaction_statusid": 1},
        {"registrationid": 2, "coursesessionid": 2, "seatstatusid": 1, "transaction_statusid": None},
        {"registrationid": 3, "coursesessionid": 3, "seatstatusid": 1, "transaction_statusid": 1}])
    att = {r[0]: r[1] for r in rv.session_attendance(courses, regs).collect()}
    assert att == {1: 1}
    sizes = {r["sku"]: r["market_size"] for r in rv.market_labels(courses).collect()}
    assert sizes[1] == "Small" and sizes[2] == "X-Large" and sizes[3] is None


def test_current_review_is_latest_delivery(spark):
    base = {"sku_review_id": 1, "product": "CRS0001", "review_deep_linked_url": "u", "tags": []}
    deliveries = frame(spark, "sku_review", [
        {**base, "moderation_status_desc": "approved ", "review_text": "new",
         "submitted_datetime": T, "last_modified_datetime": at(10)},
        {**base, "moderation_status_desc": "PENDING", "review_text": "old",
         "submitted_datetime": T, "last_modified_datetime": at(0)}])
    row = rv.current_reviews(deliveries).first()
    assert (row["review_text"], row["moderation_status_desc"]) == ("new", "APPROVED")


def test_last_touch_credit_per_device_and_latest_search(spark):
    search_cols = ("visitor_key bigint, experience string, first_test_date_time timestamp_ntz, "
                   "device_type string, navigation_category_type string, session_key bigint, "
                   "session_start_date_key int, session_pageview_datetime timestamp_ntz, "
                   "search_page_num int, page_name string, page_name_key bigint, prod_list string")

    def search(device, session, minutes, listing):
        return (1, "TEST", T, device, "cat", session, 20250210, at(minutes), 1,
                "nav_search:cat:tents", 500, listing)
    searches = spark.createDataFrame([
        search("mobile", 10, 0, "123456,654321"),
        search("mobile", 10, 5, "123456"),           # later search on the same device wins
        search("desktop", 11, 1, "123456"),          # another device keeps its own credit
        search("mobile", 12, 30, "123456"),          # after the view: no match, kept unmatched
        search("mobile", 13, 2, "999999"),           # does not list the product: kept unmatched
    ], search_cols)
    outcomes = spark.createDataFrame(
        [(1, 500, at(10), "123456", 0, "123456", "123456", D("20.00"), D("5.00"))],
        "visitor_key bigint, previous_page_name_key bigint, last_view_datetime timestamp_ntz, "
        "pdp_product string, pdp_exit_flag int, atc_product string, ordered_product string, "
        "demand decimal(38,2), cogs decimal(38,2)")
    credited = ex.last_touch_search(searches, outcomes, _sessions(spark), WIN).collect()
    matched = sorted((r["device_type"], r["session_key"], r["demand"]) for r in credited
                     if r["pdp_product"] is not None)
    unmatched = sorted(r["session_key"] for r in credited if r["pdp_product"] is None)
    assert matched == [("desktop", 11, D("20.00")), ("mobile", 10, D("20.00"))]
    assert [r["search_datetime"] for r in credited
            if r["pdp_product"] is not None and r["device_type"] == "mobile"] == [at(5)]
    assert unmatched == [12, 13]


def test_visits_stitch_across_hours_and_midnight(spark):
    from trailhead.operators.clickstream import hit_visits

    def hit(visitor, stamp, url="u1"):
        return {"visitor_key": visitor, "date_time": stamp, "date_key": 20250210, "hit_source": 1,
                "page_url": url, "post_evar43": None}
    d = dt.datetime
    rows = [
        hit(1, d(2025, 2, 10, 10, 50)),
        hit(1, d(2025, 2, 10, 11, 20)),                      # exactly 30 minutes: same visit
        hit(1, d(2025, 2, 10, 11, 20), "u2"),
        hit(1, d(2025, 2, 10, 11, 50, 0, 1)),                # 30 minutes and 1 microsecond: new visit
        hit(1, d(2025, 2, 10, 23, 55)),
        hit(1, d(2025, 2, 11, 0, 10)),                       # across midnight: same visit
        hit(1, d(2025, 2, 11, 0, 10)),                       # an identical hit counts once
        hit(2, d(2025, 2, 10, 11, 20)),
    ]
    valid = spark.createDataFrame(
        [tuple(r[c] for c in ("visitor_key", "post_evar43", "date_time", "date_key", "hit_source",
                              "page_url")) for r in rows],
        "visitor_key bigint, post_evar43 string, date_time timestamp_ntz, date_key int, "
        "hit_source int, page_url string")
    got = sorted((r["visitor_key"], r["visit_number"], r["visit_start"], r["visit_end"],
                  r["hits"], r["distinct_pages"]) for r in hit_visits(valid).collect())
    assert got == [
        (1, 1, d(2025, 2, 10, 10, 50), d(2025, 2, 10, 11, 20), 3, 2),
        (1, 2, d(2025, 2, 10, 11, 50, 0, 1), d(2025, 2, 10, 11, 50, 0, 1), 1, 1),
        (1, 3, d(2025, 2, 10, 23, 55), d(2025, 2, 11, 0, 10), 2, 1),
        (2, 1, d(2025, 2, 10, 11, 20), d(2025, 2, 10, 11, 20), 1, 1),
    ]


def test_catalog_tables_read_like_folders(spark, scratch):
    import os
    from trailhead.sources.tables import CatalogTables, Tables
    from conftest import sf_dir
    folder = Tables(spark, sf_dir("sf0.001")).sku_price
    spark.sql("CREATE DATABASE IF NOT EXISTS shop_catalog_check")
    (folder.write.mode("overwrite").option("path", os.path.join(scratch, "sku_price"))
     .saveAsTable("shop_catalog_check.sku_price"))
    from_catalog = CatalogTables(spark, "shop_catalog_check").sku_price
    assert from_catalog.schema == folder.schema
    assert from_catalog.exceptAll(folder).count() == 0 and folder.exceptAll(from_catalog).count() == 0


def test_search_views_start_at_first_exposure(spark):
    cohort = spark.createDataFrame([(1, "TEST", at(0))],
                                   "visitor_key bigint, experience string, "
                                   "first_test_date_time timestamp_ntz")

    def view(num, minutes):
        return {"visitor_key": 1, "session_key": 10, "clickstream_visit_page_num": num,
                "page_name_key": 500, "page_name": "nav_search:cat:tents", "search_page_num": 1,
                "session_start_date_key": 20250210, "session_pageview_datetime": at(minutes),
                "page_url": "u", "product_list": ";123456"}

    def search(num):
        return {"session_key": 10, "clickstream_visit_page_num": num, "page_name_key": 500,
                "page_name": "nav_search:cat:tents", "search_page_num": 1,
                "navigation_search_term": "tents", "search_sort_type": "default",
                "session_search_date_key": 20250210, "device_type": "mobile",
                "navigation_category_type": "cat", "search_refinement_type": ""}
    views = frame(spark, "session_pageview", [view(1, -1), view(2, 0)])
    searches = frame(spark, "session_search", [search(1), search(2)])
    bots = spark.createDataFrame([], "session_key bigint")
    rows = ex.cohort_search_views(views, searches, cohort, bots, WIN).collect()
    assert [(r["clickstream_visit_page_num"], r["prod_list"]) for r in rows] == [(2, "123456")]


def test_site_wide_sessions_add_once_per_impression(spark):
    day = dt.date(2025, 1, 10)
    slots = spark.createDataFrame(
        [(s, 3, 20250110, day, 7, "nav_search", "tents", "123456", 1, 1, 1) for s in (1, 2, 3)],
        "session_key bigint, clickstream_visit_page_num int, session_pageview_date_key int, "
        "session_pageview_date date, page_name_key bigint, search_type string, search_term string, "
        "product string, search_slot_number int, row_id int, column_id int")
    mix = spark.createDataFrame(
        [(day, 20250110, "123456", D("10.00"), D("10.00"), D("10.000000"), 1, 0, 0, 0, 1, 0)],
        "session_pageview_date date, session_pageview_date_key int, product string, "
        "min_sku_price decimal(12,2), max_sku_price decimal(12,2), avg_sku_price decimal(16,6), "
        "total_sku bigint, sale_sku bigint, super_clearance_sku bigint, clearance_sku bigint, "
        "regular_sku bigint, outlet_sku bigint")
    views = spark.createDataFrame([("123456", 20250110, 10)],
                                  "product string, session_pageview_date_key int, sessions_pdp bigint")
    converts = spark.createDataFrame([], "product string, order_date_key int, sessions_convert bigint")
    calendar = frame(spark, "fiscal_calendar", [{"date_key": 20250110, "calendar_date": day,
                                                 "fiscal_year": 2024, "fiscal_quarter": 4,
                                                 "fiscal_month": 12, "fiscal_week": 49}])
    row = mx.slot_performance(slots, mix, views, converts, calendar).first()
    assert (row["searches"], row["sessions_pdp"], row["sessions_convert"]) == (3, 30, 0)
    assert (row["fiscal_week"], row["row_id"], row["column_id"]) == (49, 1, 1)

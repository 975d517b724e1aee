"""The front-page report and the review dashboard on made-up rows, with every column worked out by hand."""

import datetime as dt
from decimal import Decimal as D
from types import SimpleNamespace

from trailhead.functions.dates import DateWindow
from trailhead.operators import clickstream as cs
from trailhead.operators import merchandising as mx
from trailhead.operators import reviews as rv
from trailhead.plans import reports

from frames import frame

WIN = DateWindow.of("2025-01-05", "2025-03-29")
DAY, KEY = dt.date(2025, 2, 10), 20250210
MIDNIGHT = dt.datetime(2025, 2, 10)


def search(session, page, refinement=""):
    return {"session_key": session, "session_search_date_key": KEY, "clickstream_visit_page_num": page, "page_name_key": 500,
            "page_template": "nav_search", "search_page_num": 1, "navigation_search_term": "cat:tents",
            "navigation_category_type": "cat", "search_refinement_type": refinement, "user_search_results_returned_count": 40}


def view(session, page, products=None, product=None, day=KEY):
    return {"session_key": session, "clickstream_visit_page_num": page, "page_name_key": 500 if products else 600,
            "product_list": products, "product": product, "session_start_date_key": day, "session_pageview_date_key": day,
            "session_pageview_date": DAY}


def price(sku, product, amount, start=dt.datetime(2025, 1, 1), end=dt.datetime(2025, 12, 31)):
    return {"sku": sku, "product": product, "current_corp_price": D(amount), "eff_start_datetime": start, "eff_end_datetime": end}


def order(order_id, session, product="111111", day=KEY):
    return {"order_id": order_id, "session_key": session, "product": product, "order_date_key": day}


VIEWS = [
    view(1, 3, ";111111;1;19.99,;222222"), view(1, 5, ";333333"),    # only the first search of a session counts
    view(2, 1, ";111111,;444444"), view(2, 1, ";111111,;444444"),    # delivered twice: two impressions; 444444 has no price
    view(3, 1, ";222222"),                                           # a refined search
    view(1, 4, product="111111"), view(2, 2, product="111111"), view(9, 1, product="111111"), view(9, 1, product="111111"),
    view(9, 1, product="222222", day=20250330)]                      # after the window
ORDERS = [order(1, 1), order(1, 1), order(2, 9), order(3, 9), order(None, 8), order(4, 7, day=20250104)]


def test_front_page_report_values(spark):
    tables = SimpleNamespace(
        session_search=frame(spark, "session_search", [search(1, 3), search(1, 5), search(2, 1), search(3, 1, "brand")]),
        session_pageview=frame(spark, "session_pageview", VIEWS),
        digital_demand=frame(spark, "digital_demand", ORDERS),
        sku_price=frame(spark, "sku_price", [
            price(1, "111111", "99.00", end=MIDNIGHT - dt.timedelta(seconds=1)), price(1, "111111", "19.99", start=MIDNIGHT),
            price(2, "111111", "30.93"), price(3, "111111", "1.00", end=None), price(4, "222222", "10.00"),
            price(5, "333333", "10.00")]),
        fiscal_calendar=frame(spark, "fiscal_calendar", [{"date_key": KEY, "fiscal_week": 2, "fiscal_month": 1}]))
    got = reports.search_front_page_report(tables, WIN)
    assert got.columns == list(mx.REPORT_COLUMNS)
    assert sorted(tuple(r) for r in got.collect()) == [
        # Three impressions, each worth the day's three viewing and two ordering sessions.
        (2, 1, "nav_search", "cat:tents", "111111", 1, 1, 1, D("19.99"), D("30.93"), D("25.460000"), 2, 1, 0, 1, 0, 0, 2, 9, 6),
        (2, 1, "nav_search", "cat:tents", "222222", 2, 1, 2, D("10.00"), D("10.00"), D("10.000000"), 1, 0, 0, 0, 1, 0, 1, 0, 0)]


def test_viewing_and_ordering_sessions_per_day(spark):
    viewing = mx.viewing_sessions(frame(spark, "session_pageview", VIEWS), WIN).collect()
    assert [tuple(r) for r in viewing] == [("111111", KEY, 3)]
    ordering = mx.converting_sessions(frame(spark, "digital_demand", ORDERS + [order(5, 1, "222222")]), WIN).collect()
    assert sorted(tuple(r) for r in ordering) == [("111111", KEY, 2), ("222222", KEY, 1)]


def review(review_id, modified, status, sku=70, **more):
    return {"sku_review_id": review_id, "product": "c1", "sku": sku, "moderation_status_desc": status,
            "last_modified_datetime": dt.datetime(2025, 1, modified)} | more


# Made-up reviews: one approved on its second delivery, one of an unknown class session, one withdrawn, one without answers.
REVIEWS = [
    review(1, 1, "PENDING", review_title="draft"),
    review(1, 2, " approved ", review_title="title", review_text="text", review_pre_class_additional_info_text="before",
           review_class_change_suggestion_text="change", review_rating_nbr=4, product_recommended_flag=1,
           review_class_instructor_feedback_text="feedback", review_deep_linked_url="url",
           tags=[("Pros", "views"), ("Pros", "guide"), ("Pros", "views"), ("Cons", None), ("WhyAttend", "fun")]),
    review(2, 1, "APPROVED", sku=99),
    review(3, 1, "APPROVED"), review(3, 2, "REJECTED"),
    review(4, 1, "APPROVED", sku=71, product_recommended_flag=0)]
COURSES = [
    {"sku": 70, "product": "c1", "product_name": "Knots", "sku_name": "Knots in May", "program_name": "Climbing",
     "start_date_key": 20250501, "start_datetime": dt.datetime(2025, 5, 1, 9), "session_status_id": 1, "sponsor_store_id": 5,
     "sponsor_store_name": None, "storenbr": 6, "meeting_location_id": 7, "meeting_location_name": "Hall", "market_id": 8,
     "market_name": "North", "marketsizeid": 4, "district_id": 9, "district_name": "Hills", "program_type_code": "C",
     "program_type_desc": "Class"},
    {"sku": 71, "start_datetime": dt.datetime(2025, 5, 1), "session_status_id": 4, "sponsor_store_name": "Store", "marketsizeid": 3}]
FIXED = {"low_range_desc": "ignored", "high_range_desc": "ignored", "rating_range": 5}
RATINGS = [
    {"sku_review_id": 1, "feature_id": "RateYourInstructor", "rating": 5} | FIXED,
    {"sku_review_id": 1, "feature_id": "RateYourInstructor", "rating": 4} | FIXED,
    {"sku_review_id": 1, "feature_id": "SkillLevelFit", "rating": 2, "rating_range": 3, "low_range_desc": "Easy",
     "high_range_desc": "Hard"},
    {"sku_review_id": 1, "feature_id": "RateTheLocation", "rating": None} | FIXED]
SEATS = [
    {"registrationid": r, "coursesessionid": sku, "seatstatusid": seat, "transaction_statusid": paid}
    for r, sku, seat, paid in [(1, 70, 1, 1), (1, 70, 1, 1), (2, 70, 1, 1), (3, 70, 2, 1), (4, 70, 1, 0), (5, 71, 1, 1)]]


def test_review_dashboard_values(spark):
    tables = SimpleNamespace(
        sku_review=frame(spark, "sku_review", REVIEWS), course_session=frame(spark, "course_session", COURSES),
        sku_review_feature_rating=frame(spark, "sku_review_feature_rating", RATINGS),
        registration=frame(spark, "registration", SEATS))
    got = {r.sku_review_id: r.asDict() for r in reports.review_dashboard(tables, DAY).collect()}
    assert set(got) == {1, 4}
    assert got[1] == {
        "refresh_date": DAY, "sku_review_id": 1, "start_date_key": 20250501, "start_datetime": dt.datetime(2025, 5, 1, 9),
        "courseid": "c1", "course_name": "Knots", "sessionid": 70, "session_name": "Knots in May", "review_title": "title",
        "review_text": "text", "review_pre_class_additional_info_text": "before",
        "review_class_change_suggestion_text": "change", "review_rating_nbr": 4, "product_recommended_flag": "True",
        "review_class_instructor_feedback_text": "feedback", "course_url": "url", "program": "Climbing", "sponsor_store_id": 5,
        "storenbr": 6, "sponsor_store_name": None, "meeting_location_id": 7, "meeting_location_name": "Hall", "market_id": 8,
        "market_name": "North", "market_store_combo": "North", "marketsizeid": 4, "market_size": "X-Large", "district_id": 9,
        "district_name": "Hills", "program_type_code": "C", "program_type_desc": "Class", "registration_count": 2,
        "instructor_rating": 4.5, "instructor_rating_range": "Poor(1)-Excellent(5)", "skill_rating": 2.0,
        "skill_rating_range": "Easy(1)-Hard(3)", "expectations_rating": None, "expectations_rating_range": None,
        "location_rating": None, "location_rating_range": "Poor(1)-Excellent(5)", "pros": "guide; views", "cons": None,
        "why_attend": "fun"}
    known = {k: v for k, v in got[4].items() if v is not None}
    assert known == {"refresh_date": DAY, "sku_review_id": 4, "start_datetime": dt.datetime(2025, 5, 1), "courseid": "c1",
                     "sessionid": 71, "product_recommended_flag": "False", "sponsor_store_name": "Store",
                     "market_store_combo": "Store", "marketsizeid": 3, "market_size": "Small"}


def test_approved_reviews_values(spark):
    current = rv.current_reviews(frame(spark, "sku_review", REVIEWS))
    got = rv.approved_reviews(current, frame(spark, "course_session", COURSES), DAY).collect()
    assert sorted(tuple(r) for r in got) == [(DAY, 1, "c1", 70, 4, "True"), (DAY, 4, "c1", 71, None, "False")]


def test_search_term_conversion_of_opened_and_ordered_products(spark):
    at = {"session_pageview_datetime": dt.datetime(2025, 2, 10, 12)}
    searches = frame(spark, "session_search", [search(1, 1), search(1, 1), search(1, 4), search(2, 1), search(3, 1), search(4, 1)])
    views = frame(spark, "session_pageview", [
        view(1, 1, ";111111;1;19.99,;222222") | at, view(1, 2, product="222222") | {"page_template": "prod_page"},
        view(1, 4, ";333333") | at,                                                       # not opened, not ordered
        view(2, 1, ";111111") | at, view(2, 2, product="999999") | {"page_template": "prod_page"},    # opened, but not listed
        view(3, 1, ";111111,;222222") | at, view(3, 1, ";111111,;222222") | at])          # delivered twice; session 4 has no view
    hour = dt.timedelta(hours=1)
    when = at["session_pageview_datetime"]
    lines = frame(spark, "digital_demand", [
        order(1, 1, "999999") | {"order_datetime": when + hour},                          # never listed
        order(2, 2, "111111") | {"order_datetime": when - hour},                          # before the search
        order(3, 3, "222222") | {"order_datetime": when}, order(4, 3, "111111") | {"order_datetime": when - hour}])
    rows = cs.search_term_conversion(searches, views, lines, WIN).collect()
    assert [tuple(r) for r in rows] == [(KEY, "cat:tents", 5, 4, 1, 1, 0.25, 0.25)]

"""Hand-made rows for the price cut, slot and result page reports."""

import datetime as dt
from decimal import Decimal as D

import pytest

from trailhead.functions.dates import DateWindow
from trailhead.operators import clickstream as cs
from trailhead.operators import experiment as ex
from trailhead.operators import markdowns as md
from trailhead.operators import merchandising as mx

from frames import frame

WIN = DateWindow.of("2025-01-05", "2025-03-29")
CUT = dt.datetime(2025, 2, 10)


def prices(spark):
    """Product 100001 costs 20 until the cut and 15 from then on; a second SKU is not active."""
    row = {"sku": 1, "product": "100001", "sku_status_desc": "ACTIVE"}
    return frame(spark, "sku_price", [
        row | {"current_corp_price": D("20.00"), "eff_start_datetime": dt.datetime(2025, 1, 1),
               "eff_end_datetime": CUT - dt.timedelta(microseconds=1)},
        row | {"current_corp_price": D("15.00"), "eff_start_datetime": CUT, "eff_end_datetime": None},
        row | {"sku": 2, "sku_status_desc": "RETIRED", "current_corp_price": D("1.00"),
               "eff_start_datetime": dt.datetime(2025, 1, 1), "eff_end_datetime": None}])


def line(order_id, day, visitor=1, amount="10.00", quantity=2):
    return {"order_id": order_id, "visitor_key": visitor, "session_key": order_id, "product": "100001",
            "order_datetime": CUT + dt.timedelta(day), "enterprise_demand_net_amt": D(amount),
            "customer_demand_line_qty": quantity}


def test_price_cut_compares_fourteen_days_on_both_sides(spark):
    views = [{"session_key": s, "page_template": "prod_page", "product": "100001",
              "session_pageview_date": (CUT + dt.timedelta(day)).date()}
             for s, day in [(1, -15), (2, -14), (3, -1), (3, 0), (4, 13), (5, 14)]]
    lines = [line(1, -14), line(2, 0), line(2, 0), line(3, 13, quantity=1), line(4, 14)]
    got = md.markdown_response(prices(spark), frame(spark, "session_pageview", views),
                               frame(spark, "digital_demand", lines), WIN).collect()
    assert [tuple(r) for r in got] == [
        ("100001", CUT.date(), D("20.00"), D("15.00"), 2, 2, 2, 3, D("20.00"), D("30.00"), 0.5)]


def test_reminder_list_leaves_out_buyers_and_bots(spark):
    carts = [{"visitor_key": v, "session_key": v, "session_link_click_name": "pdp_add to cart",
              "product_list": ";100001", "session_link_click_datetime": CUT + dt.timedelta(day)}
             for v, day in [(1, -5), (1, -3), (2, -3), (3, -3), (4, 1), (5, -3)]]
    sessions = [{"session_key": v, "visitor_key": v, "session_bot_flag": int(v == 3)} for v in range(1, 6)]
    lines = [line(1, -4, visitor=1), line(2, -3, visitor=2)]
    got = md.abandoned_cart_price_drops(
        frame(spark, "session_link_click", carts), frame(spark, "clickstream_session", sessions),
        frame(spark, "digital_demand", lines), prices(spark), WIN).collect()
    assert sorted(tuple(r) for r in got) == [
        (v, "100001", CUT - dt.timedelta(3), D("20.00"), D("15.00"), D("5.00")) for v in (1, 5)]


def slots(spark, rows):
    return spark.createDataFrame(
        [(s, n, 20250210, CUT.date(), term, product, slot, (slot - 1) // 3 + 1) for s, n, term, product, slot in rows],
        "session_key long, clickstream_visit_page_num int, session_pageview_date_key int, session_pageview_date date, "
        "search_term string, product string, search_slot_number int, row_id int")


def test_row_share_counts_an_impression_once_per_price_type(spark):
    shown = slots(spark, [(1, 1, "tents", "a", 1), (1, 1, "tents", "a", 1), (1, 1, "tents", "b", 2),
                          (2, 1, "tents", "b", 1), (2, 1, "tents", "unpriced", 2), (2, 1, "tents", "a", 4)])
    priced = spark.createDataFrame(
        [(CUT.date(), 20250210, p, t) for p, t in [("a", "Sale"), ("a", "Regular"), ("a", "Sale"), ("b", "Sale")]],
        "session_pageview_date date, session_pageview_date_key int, product string, price_type string")
    calendar = spark.createDataFrame([(20250210, 2025, 2)], "date_key int, fiscal_year int, fiscal_week int")
    got = sorted(tuple(r) for r in mx.slot_price_mix_weekly(shown, priced, calendar).collect())
    assert got == [(2025, 2, 1, "Regular", 1, 3, 1 / 3), (2025, 2, 1, "Sale", 3, 3, 1.0),
                   (2025, 2, 2, "Regular", 1, 1, 1.0), (2025, 2, 2, "Sale", 1, 1, 1.0)]


def test_appeal_compares_clicks_with_those_of_the_slots(spark):
    shown = slots(spark, [(1, 1, "Tents ", "a", 1), (2, 1, "tents", "b", 1), (3, 1, "tents", "a", 1),
                          (4, 1, "tents", "b", 1), (4, 1, "tents", "", 2), (4, 1, "tents", "b", 3)])
    views = frame(spark, "session_pageview", [
        {"session_key": s, "clickstream_visit_page_num": n, "page_template": "prod_page", "product": "a"}
        for s, n in [(1, 2), (3, 2), (2, 2), (1, 3)]])
    got = {r["product"]: tuple(r)[2:] for r in cs.product_slot_appeal(shown, views).collect()}
    assert got == {"a": (2, 2, 1.0, pytest.approx(1.0), pytest.approx(2.0)),
                   "b": (3, 0, pytest.approx(5 / 3), pytest.approx(1.0), 0.0)}


def test_top_rows_are_compared_on_pages_seen_in_both_arms(spark):
    rows = [(1, "u", "CONTROL", "a,b,,c,d,e,f"), (1, "u", "CONTROL", "a,b,,c,d,e,f"), (2, "u", "CONTROL", "b,b"),
            (3, "u", "TEST", "f,a"), (4, "only", "TEST", "a"), (5, "u", None, "z"), (6, "u", "TEST", None)]
    views = spark.createDataFrame(
        [(s, 1, url, "tents", arm, products) for s, url, arm, products in rows],
        "session_key long, clickstream_visit_page_num int, page_url string, search_term string, experience string, "
        "prod_list string")
    got = {r["product"]: tuple(r)[3:] for r in ex.top_rows_shift(views).collect()}
    assert got == {"a": (2, 1, 0.5, 1.0, 0.5), "b": (2, 1, 1.0, 0.0, -1.0), "c": (2, 1, 0.5, 0.0, -0.5),
                   "d": (2, 1, 0.5, 0.0, -0.5), "e": (2, 1, 0.5, 0.0, -0.5), "f": (2, 1, 0.0, 1.0, 1.0)}


def test_unknown_visits_are_set_aside_with_their_table(spark):
    known = frame(spark, "clickstream_session", [{"session_key": 1}])
    clicks = frame(spark, "session_link_click", [{"session_key": 1}, {"session_key": 2}, {"session_key": 2}])
    got = cs.rows_of_unknown_sessions(known, {"session_link_click": clicks}).collect()
    assert [tuple(r) for r in got] == [("session_link_click", 2, '{"session_key":2}')]

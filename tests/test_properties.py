"""Random small inputs: the split and scan algorithms against plain Python."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trailhead.operators.clickstream import hit_visits
from trailhead.operators.experiment import attach_next_order
from trailhead.operators.pricebook import overlap_counts

BASE = dt.datetime(2025, 2, 10, 22, 0)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
# Minute offsets favour exact 30-minute gaps and hour and midnight boundaries.
minutes = st.one_of(st.integers(0, 600), st.sampled_from([0, 30, 60, 90, 120, 150, 180]))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), minutes, st.integers(0, 1)), min_size=1, max_size=25))
def test_visits_match_a_sorted_scan(spark, hits):
    rows = [(v, None, BASE + dt.timedelta(minutes=m, microseconds=us), 20250210, 1, f"u{m % 3}")
            for v, m, us in hits]
    df = spark.createDataFrame(rows, "visitor_key bigint, post_evar43 string, "
                                     "date_time timestamp_ntz, date_key int, hit_source int, "
                                     "page_url string")
    want = []
    for v in sorted({r[0] for r in rows}):
        times = sorted({(r[2], r[5]) for r in rows if r[0] == v})
        visits, last = [], None
        for t, url in times:
            if last is None or t - last > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append((t, url))
            last = t
        for i, vis in enumerate(visits, 1):
            want.append((v, i, vis[0][0], vis[-1][0], len(vis), len({u for _, u in vis})))
    got = sorted(tuple(r) for r in hit_visits(df).collect())
    assert got == sorted(want)


interval = st.tuples(st.integers(1, 2), st.integers(0, 20), st.one_of(st.none(), st.integers(0, 10)))


@SETTINGS
@given(st.lists(interval, min_size=1, max_size=15, unique=True))
def test_overlap_counts_match_pairwise(spark, intervals):
    day = dt.datetime(2025, 1, 1)
    rows = [(sku, "p", "ACTIVE", Decimal("10.00") + n, day + dt.timedelta(days=s),
             None if length is None else day + dt.timedelta(days=s + length))
            for n, (sku, s, length) in enumerate(intervals)]
    df = spark.createDataFrame(rows, "sku bigint, product string, sku_status_desc string, "
                                     "current_corp_price decimal(12,2), "
                                     "eff_start_datetime timestamp_ntz, eff_end_datetime timestamp_ntz")

    def overlaps(a, b):
        a_end, b_end = a[5] or dt.datetime.max, b[5] or dt.datetime.max
        return a[4] <= b_end and b[4] <= a_end
    want = {r: sum(1 for o in rows if o is not r and o[0] == r[0] and overlaps(r, o)) for r in rows}
    got = {tuple(r)[:6]: r["overlap_count"] for r in overlap_counts(df).collect()}
    assert got == {r: n for r, n in want.items()}


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 2), st.sampled_from(["a", "b"]), st.integers(0, 8)),
                min_size=1, max_size=6, unique_by=lambda x: (x[0], x[1])),
       st.lists(st.tuples(st.integers(1, 2), st.sampled_from(["a", "b"]), st.integers(0, 8),
                          st.integers(0, 1)), max_size=10))
def test_next_order_is_the_first_strictly_later(spark, views, orders):
    latest = spark.createDataFrame(
        [(v, "pdp", p, BASE + dt.timedelta(minutes=m), 0, None, 0, 1, "s") for v, p, m in views],
        "visitor_key bigint, page_name string, pdp_product string, last_view_datetime timestamp_ntz, "
        "carted int, atc_product string, pdp_exit_flag int, previous_page_name_key bigint, "
        "previous_page_name string")
    order_rows = [(v, 20250210 + k, BASE + dt.timedelta(minutes=m), p, Decimal(m * 10 + k), None)
                  for v, p, m, k in orders]
    odf = spark.createDataFrame(order_rows, "visitor_key bigint, order_date_key int, "
                                            "order_datetime timestamp_ntz, product string, "
                                            "demand decimal(38,2), cogs decimal(38,2)")
    got = {(r["visitor_key"], r["pdp_product"]): (r["ordered_datetime"], r["demand"])
           for r in attach_next_order(latest, odf).collect()}
    want = {}
    for v, p, m in views:
        t = BASE + dt.timedelta(minutes=m)
        later = sorted((o[2], o[1], o[4]) for o in order_rows if o[0] == v and o[3] == p and o[2] > t)
        want[(v, p)] = (later[0][0], later[0][2]) if later else (None, None)
    assert got == want

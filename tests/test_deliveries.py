"""Loads that receive more than one delivery, and results on rows the usual tables do not hold."""

import datetime as dt
import os
from decimal import Decimal

from trailhead.operators import experiment_stats, merchandising
from trailhead.functions.dates import EXPERIMENT_WINDOW
from trailhead.operators.graphs import connected_components
from trailhead.sources import ingest
from trailhead.sources.tables import Tables

from conftest import sf_dir
from frames import frame


def hit(visitor, excluded=0, hour=1):
    return {"visitor_id": visitor, "post_evar43": "StockBadgeTest", "date_time": dt.datetime(2025, 2, 10, hour),
            "date_key": 20250210, "exclude_hit": excluded, "hit_source": 1, "page_url": "u"}


def test_late_delivery_keeps_earlier_hits_of_its_day(spark, scratch):
    first, second = [hit("1"), hit("2"), hit("3", excluded=1)], [hit("4"), hit("5", excluded=2)]
    for rows in (first, second, second):
        valid, quarantine = ingest.ingest_hits(frame(spark, "hit_data", rows), scratch)
    assert sorted(r.visitor_key for r in ingest.read_valid_hits(spark, valid).collect()) == [1, 2, 4]
    assert sorted(r.visitor_id for r in spark.read.parquet(quarantine).collect()) == ["3", "5"]


def test_pageviews_delivered_twice_in_different_company_count_once(spark, scratch):
    views = Tables(spark, sf_dir("sf0.001")).session_pageview
    half = views.filter("session_key % 2 = 0")
    for delivery in (half, views):
        table, _ = ingest.load_pageviews(delivery, scratch)
    assert ingest.read_pageviews(spark, table).count() == views.distinct().count()


def test_arm_without_buyers_converts_nobody(spark):
    cohort = spark.createDataFrame([(1, "StockBadgeTest", dt.datetime(2025, 2, 10), dt.datetime(2025, 2, 10))],
                                   "visitor_key long, experience string, first_test_date_time timestamp, x timestamp")
    searches = spark.createDataFrame([], "visitor_key long, experience string")
    rows = experiment_stats.arm_summary(cohort, searches,
                                        frame(spark, "digital_demand", []), EXPERIMENT_WINDOW).collect()
    assert [(r.visitors, r.buyers, r.conversion_rate) for r in rows] == [(1, 0, 0.0)]


def test_mean_price_is_rounded_once(spark):
    prices = [Decimal("19.99")] * 50 + [Decimal("20.00")] * 50 + [Decimal("19.99")]
    rows = [(dt.date(2025, 2, 10), 20250210, "100001", i, p, "regular") for i, p in enumerate(prices)]
    priced = spark.createDataFrame(rows, "session_pageview_date date, session_pageview_date_key int, product string, "
                                         "sku long, current_corp_price decimal(12,2), price_type string")
    mean = sum(prices) / len(prices)
    assert merchandising.daily_price_mix(priced).first().avg_sku_price == mean.quantize(Decimal("0.000001"), "ROUND_HALF_UP")


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(150)] + [(500, 501), (None, 3), (7, 7)], "a long, b long")
    labels = {r.v: r.label for r in connected_components(links).collect()}
    assert labels == {i: 0 for i in range(151)} | {500: 500, 501: 500}


def test_stream_reads_tables_stored_as_folders(spark, scratch):
    from trailhead.streaming.jobs import read_stream
    clicks = Tables(spark, sf_dir("sf0.001")).session_link_click
    clicks.repartition(3).write.parquet(os.path.join(scratch, "session_link_click.parquet"))
    query = (read_stream(spark, scratch, "session_link_click").writeStream.format("memory").queryName("folder_clicks")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("folder_clicks").count() == clicks.count()

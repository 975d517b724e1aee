"""Loads and publications: conservation of rows, idempotence and merge order."""

import os

from pyspark.sql import functions as F

from trailhead.operators.reviews import current_reviews
from trailhead.sources import ingest
from trailhead.sources.tables import Tables

from conftest import sf_dir

ROOT = sf_dir("sf0.01")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hit_ingest_keeps_every_row(spark, scratch):
    hits = Tables(spark, ROOT).hit_data
    valid, quarantine = ingest.ingest_hits(hits, scratch)
    v, q = spark.read.parquet(valid), spark.read.parquet(quarantine)
    assert v.count() + q.count() == hits.count()
    assert q.filter(F.col("reason").isNull()).count() == 0
    assert set(r[0] for r in q.select("reason").distinct().collect()) <= {
        "missing exclude_hit", "excluded hit", "missing hit_source", "non-browser source",
        "invalid visitor_id"}
    assert any(d.startswith("date_key=") for d in os.listdir(valid))


def test_pageview_load_rerun_is_idempotent(spark, scratch):
    pv = Tables(spark, ROOT).session_pageview
    table, _ = ingest.load_pageviews(pv, scratch)
    first = _rows(ingest.read_pageviews(spark, table))
    table, _ = ingest.load_pageviews(pv, scratch)
    again = ingest.read_pageviews(spark, table)
    assert _rows(again) == first
    assert again.count() == again.distinct().count()
    # A day's few rows share one file, however many tasks read them.
    days = [os.path.join(table, d) for d in os.listdir(table) if d.startswith("session_pageview_date_key=")]
    files = [sum(f.endswith(".parquet") for _, _, names in os.walk(d) for f in names) for d in days]
    assert len(days) > 50 and set(files) == {1}


def test_review_upsert_any_order_or_twice(spark, scratch):
    reviews = Tables(spark, ROOT).sku_review
    cut = reviews.agg(F.expr("percentile_approx(last_modified_datetime, 0.5)")).first()[0]
    new, old = (reviews.filter(F.col("last_modified_datetime") >= cut),
                reviews.filter(F.col("last_modified_datetime") < cut))
    want = _rows(current_reviews(reviews))
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    ingest.upsert_reviews(spark, new, a)
    ingest.upsert_reviews(spark, old, a)          # older deliveries arrive last
    ingest.upsert_reviews(spark, old, b)
    ingest.upsert_reviews(spark, new, b)
    ingest.upsert_reviews(spark, new, b)          # and a delivery applied twice
    assert _rows(ingest.read_reviews(spark, a)) == want
    assert _rows(ingest.read_reviews(spark, b)) == want


def test_restatement_rewrites_only_changed_days(spark, scratch):
    lines = Tables(spark, ROOT).digital_demand
    late_day = lines.agg(F.max("order_date_key")).first()[0]
    early = lines.filter(~((F.col("order_date_key") == late_day) & (F.col("order_id") % 2 == 0)))
    daily = ingest.restate_order_demand(spark, early, scratch)
    files = {d: os.listdir(os.path.join(daily, d)) for d in os.listdir(daily) if "=" in d}
    ingest.restate_order_demand(spark, lines, scratch)     # late lines for one day arrive
    after = {d: os.listdir(os.path.join(daily, d)) for d in os.listdir(daily) if "=" in d}
    changed = {d for d in after if after[d] != files.get(d)}
    assert changed == {f"order_date_key={late_day}"}
    full = _rows(ingest.read_daily_demand(spark, daily))
    ingest.restate_order_demand(spark, lines, scratch)     # rerun: nothing rewritten
    assert {d: os.listdir(os.path.join(daily, d)) for d in os.listdir(daily) if "=" in d} == after
    assert _rows(ingest.read_daily_demand(spark, daily)) == full
    assert full == _rows(ingest.daily_product_demand(lines.distinct())
                         .select("order_date_key", "product", "demand", "cogs", "lines", "orders"))


def test_price_book_split_keeps_every_row(spark, scratch):
    prices = Tables(spark, ROOT).sku_price
    usable, rejected = ingest.publish_price_book(prices, scratch)
    r = spark.read.parquet(rejected)
    assert spark.read.parquet(usable).count() + r.count() == prices.count()
    assert r.filter(F.col("reason").isNull()).count() == 0


def test_full_refresh_replaces(spark, scratch):
    location = os.path.join(scratch, "table")
    ingest.publish_table(spark.range(5), "refresh_check", location)
    assert ingest.publish_table(spark.range(3), "refresh_check", location).count() == 3

"""Structured Streaming jobs over table files arriving in a folder.

Each job reads new Parquet files of one table from a source folder (with the
table's declared schema) and keeps its running result in checkpointed state.
Restarting with the same checkpoint resumes from the last committed batch: no
input is lost or counted twice, and repeated rows are removed by streaming
deduplication, so the result equals the batch computation over all files seen.

A micro-batch writes only the result rows that it changed, into a folder of
its own; ``trailhead.streaming.changes`` reads the newest row of each key.
The aggregation state is bounded by the number of result groups plus, for jobs
that deduplicate, the distinct keys seen; run with the RocksDB state store
provider when that state is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailhead.functions.dates import EXPERIMENT_WINDOW, DateWindow
from trailhead.functions.text import CART_CLICK_PREFIX, drop_first_char, normalized_term
from trailhead.operators.experiment import (EXPERIMENT_TAG_PREFIX, experience, valid_hits)
from trailhead.sources.schemas import SCHEMAS
from trailhead.streaming.changes import read_latest, write_changes


def read_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``table`` from ``source``: Parquet files, or folders of them, named ``<table>*.parquet``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source}/{table}*.parquet")


def run_to_end(result: DataFrame, keys: list[str], out: str, checkpoint: str, name: str) -> DataFrame:
    """Process every available file, committing each batch, then return the current result.

    ``keys`` are the columns that ``result`` is grouped by.
    """
    query = (result.writeStream.outputMode("update")
             .foreachBatch(lambda batch, batch_id: write_changes(batch, batch_id, keys, out))
             .option("checkpointLocation", checkpoint)
             .queryName(name)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_latest(result.sparkSession, out, result.schema, keys)


def cart_clicks_by_window(clicks: DataFrame, minutes: int = 10) -> DataFrame:
    """Distinct add-to-cart clicks per product in tumbling windows aligned to the hour.

    A click is identified by (session, time, click name); a repeated delivery
    counts once however late it arrives.
    """
    carts = (clicks.filter(F.col("session_link_click_name").startswith(CART_CLICK_PREFIX))
             .select("session_key", "session_link_click_datetime", "session_link_click_name",
                     drop_first_char("product_list").alias("product"))
             .dropDuplicates(["session_key", "session_link_click_datetime",
                              "session_link_click_name", "product"]))
    return (carts.groupBy(F.window("session_link_click_datetime", f"{minutes} minutes")
                          .alias("_w"), "product")
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select(F.col("_w.start").alias("window_start"), "product", "clicks"))


def session_revenue(lines: DataFrame) -> DataFrame:
    """Running lines, demand and first and last order time per session (distinct rows)."""
    distinct = lines.dropDuplicates()
    return (distinct.groupBy("session_key")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.col("enterprise_demand_net_amt") * F.col("customer_demand_line_qty"))
                 .cast("decimal(38,2)").alias("demand"),
                 F.min("order_datetime").alias("first_order_at"),
                 F.max("order_datetime").alias("last_order_at")))


def first_exposures(hits: DataFrame, win: DateWindow = EXPERIMENT_WINDOW) -> DataFrame:
    """Earliest tagged valid hit per visitor and arm; ``min`` ignores repeats and order."""
    return (valid_hits(hits)
            .filter(win.keys("date_key") & F.col("post_evar43").startswith(EXPERIMENT_TAG_PREFIX))
            .groupBy("visitor_key", experience("post_evar43").alias("experience"))
            .agg(F.min("date_time").alias("first_test_date_time")))


def _hour_start(column: str):
    c = F.col(column)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0),
                                F.lit(0))


def search_keys(searches: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Streaming searches timed by their (static) page view, with the normalised term."""
    views = pageviews.select("session_key", "clickstream_visit_page_num", "page_name_key",
                             "session_pageview_datetime").distinct()
    timed = searches.join(views, ["session_key", "clickstream_visit_page_num", "page_name_key"])
    return timed.select(normalized_term("navigation_search_term").alias("search_term"),
                        _hour_start("session_pageview_datetime").alias("hour_start"),
                        "session_key", "clickstream_visit_page_num")


def hourly_term_searches(keys: DataFrame) -> DataFrame:
    """Distinct (session, visit page) searches per term and hour."""
    return (keys.dropDuplicates(["search_term", "hour_start", "session_key",
                                 "clickstream_visit_page_num"])
            .groupBy("search_term", "hour_start").agg(F.count(F.lit(1)).alias("searches")))


def hourly_term_sessions(keys: DataFrame) -> DataFrame:
    """Distinct sessions per term and hour."""
    return (keys.dropDuplicates(["search_term", "hour_start", "session_key"])
            .groupBy("search_term", "hour_start").agg(F.count(F.lit(1)).alias("sessions")))


def run_search_term_hourly(spark: SparkSession, source: str, pageviews: DataFrame,
                           work: str) -> DataFrame:
    """Searches and sessions per term and hour from searches arriving in ``source``.

    Two streaming aggregations (each deduplicating on its own key) share the
    source; their complete results are joined when read.
    """
    searches = search_keys(read_stream(spark, source, "session_search"), pageviews)
    keys = ["search_term", "hour_start"]
    counted = run_to_end(hourly_term_searches(searches), keys, f"{work}/searches", f"{work}/_checkpoints/searches",
                         "search_term_hourly_searches")
    sessions = run_to_end(hourly_term_sessions(searches), keys, f"{work}/sessions", f"{work}/_checkpoints/sessions",
                          "search_term_hourly_sessions")
    return counted.join(sessions, keys).select(*keys, "searches", "sessions")


def run_cart_clicks(spark: SparkSession, source: str, work: str) -> DataFrame:
    return run_to_end(cart_clicks_by_window(read_stream(spark, source, "session_link_click")), ["window_start", "product"],
                      f"{work}/result", f"{work}/_checkpoints/result", "cart_clicks_stream")


def run_session_revenue(spark: SparkSession, source: str, work: str) -> DataFrame:
    return run_to_end(session_revenue(read_stream(spark, source, "digital_demand")), ["session_key"],
                      f"{work}/result", f"{work}/_checkpoints/result", "session_revenue_stream")


def run_first_exposures(spark: SparkSession, source: str, work: str) -> DataFrame:
    return run_to_end(first_exposures(read_stream(spark, source, "hit_data")), ["visitor_key", "experience"],
                      f"{work}/result", f"{work}/_checkpoints/result", "experiment_exposure_stream")

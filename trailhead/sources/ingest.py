"""Loads and publications: quarantine, dedupe, upsert, restatement, full refresh.

Every writer is safe to rerun: each delivery of hits or page views has
partitions of its own, which a rerun replaces and other deliveries leave
alone; whole outputs are overwritten, and the review table is merged into a
new committed snapshot.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.operators.experiment import rejected_hits, valid_hits
from trailhead.operators.pricebook import validate_price_book
from trailhead.operators.reviews import REVIEW_COLUMNS, current_reviews
from trailhead.session import cut_lineage
from trailhead.sources.schemas import SESSION_PAGEVIEW, SKU_REVIEW
from trailhead.sources.storage import child_dirs, exists


MASK = (1 << 64) - 1


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it has.

    Rows are gathered by partition first, so a day gets a few large files
    instead of one from every task; adaptive execution splits crowded days.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def delivery_name(rows: DataFrame) -> str:
    """A name for a delivery by its content, the same however often it arrives."""
    value = F.xxhash64(*rows.columns)
    n, mixed, least, most = rows.agg(F.count(F.lit(1)), F.bit_xor(value), F.min(value), F.max(value)).first()
    return f"d{n}_{(mixed or 0) & MASK:x}_{(least or 0) & MASK:x}_{(most or 0) & MASK:x}"


def ingest_hits(hits: DataFrame, out: str) -> tuple[str, str]:
    """Split raw hits into valid hits (partitioned by ``date_key``) and quarantined ones.

    Valid rows get the parsed ``visitor_key``; quarantined rows are the input
    rows unchanged with a ``reason``.  Hits that arrive late for a loaded day
    join those already there.  Returns the two output paths.
    """
    delivery = F.lit(delivery_name(hits))
    valid_path, rejected_path = f"{out}/valid", f"{out}/quarantine"
    overwrite_partitions(valid_hits(hits).withColumn("delivery", delivery), valid_path, "date_key", "delivery")
    overwrite_partitions(rejected_hits(hits).withColumn("delivery", delivery), rejected_path, "delivery")
    return valid_path, rejected_path


def read_valid_hits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("visitor_key", "post_evar43", "date_time", "date_key",
                                           "hit_source", "page_url")


def load_pageviews(pageviews: DataFrame, out: str) -> tuple[str, str]:
    """Load page views once each, partitioned by view date key.

    Rows missing the session key or visit page number are quarantined; the
    rest are deduplicated as whole rows, and rows that an earlier delivery
    brought too are left out on reading.  Rerunning (also after a stop) over
    the same input rewrites the same partitions with the same rows.
    """
    delivery = F.lit(delivery_name(pageviews))
    keyed = F.col("session_key").isNotNull() & F.col("clickstream_visit_page_num").isNotNull()
    table, quarantine = f"{out}/pageviews", f"{out}/quarantine"
    overwrite_partitions(pageviews.filter(keyed).distinct().withColumn("delivery", delivery), table,
                         "session_pageview_date_key", "delivery")
    rejected = pageviews.filter(~keyed).withColumn("reason", F.lit("missing session or page number key"))
    overwrite_partitions(rejected.withColumn("delivery", delivery), quarantine, "delivery")
    return table, quarantine


def read_pageviews(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SESSION_PAGEVIEW).parquet(path).select(*SESSION_PAGEVIEW.fieldNames()).distinct()


SNAPSHOT_PREFIX = "snapshot="


def current_snapshot(spark: SparkSession, table: str) -> str | None:
    """Path of the newest committed snapshot of a review table, if any."""
    done = [d for d in child_dirs(spark, table)
            if d.startswith(SNAPSHOT_PREFIX) and exists(spark, f"{table}/{d}/_SUCCESS")]
    return f"{table}/{max(done, key=lambda d: int(d[len(SNAPSHOT_PREFIX):]))}" if done else None


def read_reviews(spark: SparkSession, table: str) -> DataFrame:
    path = current_snapshot(spark, table)
    if path is None:
        return spark.createDataFrame([], SKU_REVIEW)
    return spark.read.schema(SKU_REVIEW).parquet(path).select(*REVIEW_COLUMNS)


def upsert_reviews(spark: SparkSession, deliveries: DataFrame, table: str) -> str:
    """Merge review deliveries into the current-review table by ``sku_review_id``.

    The newest ``last_modified_datetime`` wins, so applying deliveries in any
    order, or twice, gives the same table.  The merge is written as a new
    snapshot folder; it becomes current only once its write has committed,
    so a stop midway leaves the previous snapshot current.
    """
    existing = read_reviews(spark, table)
    merged = current_reviews(existing.unionByName(deliveries.select(*REVIEW_COLUMNS)))
    target = f"{table}/{SNAPSHOT_PREFIX}{time.time_ns()}"
    merged.write.mode("errorifexists").parquet(target)
    return target


def publish_price_book(prices: DataFrame, out: str) -> tuple[str, str]:
    """Write usable price rows (with overlap counts) and rejected rows with reasons."""
    usable, rejected = validate_price_book(prices)
    usable_path, rejected_path = f"{out}/usable", f"{out}/rejected"
    usable.write.mode("overwrite").parquet(usable_path)
    rejected.write.mode("overwrite").parquet(rejected_path)
    return usable_path, rejected_path


LINE_COLUMNS = ("order_id", "visitor_key", "session_key", "order_date_key", "order_datetime",
                "product", "enterprise_demand_net_amt", "customer_demand_cogs_amt",
                "customer_demand_line_qty")


def daily_product_demand(lines: DataFrame) -> DataFrame:
    """Demand, cost, line and order counts per order date key and product."""
    return (lines.groupBy("order_date_key", "product")
            .agg(F.sum(F.col("enterprise_demand_net_amt") * F.col("customer_demand_line_qty"))
                 .cast("decimal(38,2)").alias("demand"),
                 F.sum(F.col("customer_demand_cogs_amt") * F.col("customer_demand_line_qty"))
                 .cast("decimal(38,2)").alias("cogs"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders")))


def restate_order_demand(spark: SparkSession, lines: DataFrame, out: str) -> str:
    """Recompute daily product demand only for order days whose lines changed.

    Each day's distinct lines get a fingerprint (count and XOR of row
    hashes).  Days whose fingerprint differs from the one stored with the
    output are recomputed and their partitions replaced; the fingerprints
    are written after the data, so a stop in between only causes those days
    to be recomputed again on the next run.  A rerun over the same lines
    rewrites nothing.
    """
    daily_path, prints_path = f"{out}/daily", f"{out}/fingerprints"
    distinct = lines.select(*LINE_COLUMNS).distinct()
    prints = distinct.groupBy("order_date_key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*LINE_COLUMNS)).alias("h"))
    if exists(spark, prints_path):
        stored = spark.read.parquet(prints_path).select("order_date_key", "n", "h")
        touched = prints.join(stored, ["order_date_key", "n", "h"], "left_anti")
    else:
        touched = prints
    # Materialise the changed days so the writes below do not read what they replace.
    touched = cut_lineage(touched)
    recomputed = daily_product_demand(
        distinct.join(touched.select("order_date_key"), "order_date_key", "left_semi"))
    overwrite_partitions(recomputed, daily_path, "order_date_key")
    overwrite_partitions(touched, prints_path, "order_date_key")
    return daily_path


def read_daily_demand(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("order_date_key", "product", "demand", "cogs",
                                           "lines", "orders")


def publish_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Fully refresh the named table at ``location`` and return it.

    Overwrite mode replaces the previous contents, so a rerun after a stop
    replaces whatever a partial run left and never appends.
    """
    df.write.mode("overwrite").option("path", location).saveAsTable(name)
    return df.sparkSession.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view and return the view as it reads now."""
    df.createOrReplaceTempView(name)
    return read_view(df.sparkSession, name)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """A published view over the files that its sources hold at this moment.

    Spark lists a folder once, when a plan is made, so a view alone would keep
    to the files of the day it was published.  Here they are listed again on
    every read; the statement for it in SQL is ``REFRESH TABLE <view>``.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name)

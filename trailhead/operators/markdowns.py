"""What price cuts do to traffic and demand, and who is waiting for one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhead.functions.dates import DateWindow
from trailhead.functions.text import CART_CLICK_PREFIX, drop_first_char
from trailhead.operators.experiment import MONEY_SUM
from trailhead.operators.pricebook import daily_price_asof

SPAN_DAYS = 14


def product_prices(prices: DataFrame, win: DateWindow) -> DataFrame:
    """(product, price_date, price): the lowest known price of the product's active SKUs each day."""
    return (daily_price_asof(prices, win)
            .filter((F.col("sku_status_desc") == "ACTIVE") & F.col("current_corp_price").isNotNull())
            .groupBy("product", "price_date").agg(F.min("current_corp_price").alias("price")))


def markdowns(prices: DataFrame, win: DateWindow) -> DataFrame:
    """Days on which a product costs less than the day before, both prices known."""
    w = Window.partitionBy("product").orderBy("price_date")
    before = F.lag(F.struct("price_date", "price")).over(w)
    return (product_prices(prices, win).withColumn("_before", before)
            .filter((F.col("_before.price_date") == F.date_sub("price_date", 1))
                    & (F.col("price") < F.col("_before.price")))
            .select("product", F.col("price_date").alias("markdown_date"),
                    F.col("_before.price").alias("old_price"), F.col("price").alias("new_price")))


def markdown_response(prices: DataFrame, pageviews: DataFrame, lines: DataFrame,
                      win: DateWindow, days: int = SPAN_DAYS) -> DataFrame:
    """Visits, units and demand of a product in the ``days`` before and after each price cut.

    Only cuts whose two spans lie inside ``win`` count.  Cuts are few, so each
    is spread over the days of its spans and meets visits and orders by
    product and day; orders are summed up per day before that.
    """
    cuts = markdowns(prices, win).filter(F.col("markdown_date").between(
        F.lit(win.start + dt.timedelta(days)), F.lit(win.end - dt.timedelta(days - 1))))
    spans = cuts.select("product", "markdown_date", F.explode(F.sequence(
        F.date_sub("markdown_date", days), F.date_add("markdown_date", days - 1))).alias("day"))
    after = F.col("day") >= F.col("markdown_date")

    visits = (pageviews.filter((F.col("page_template") == "prod_page") & F.col("product").isNotNull()
                               & win.dates("session_pageview_date"))
              .select("product", F.col("session_pageview_date").alias("day"), "session_key").distinct())
    cut = ["product", "markdown_date"]
    sessions = (spans.join(visits, ["product", "day"])
                .groupBy(*cut, "session_key").agg(F.max((~after).cast("int")).alias("_before"),
                                                  F.max(after.cast("int")).alias("_after"))
                .filter("session_key is not null").groupBy(*cut)
                .agg(F.sum("_before").alias("sessions_before"), F.sum("_after").alias("sessions_after")))

    amount = F.col("enterprise_demand_net_amt") * F.col("customer_demand_line_qty")
    first, end = (F.lit(day).cast("timestamp_ntz") for day in (win.start, win.end + dt.timedelta(1)))
    inside = (F.col("order_datetime") >= first) & (F.col("order_datetime") < end)
    daily = (lines.filter(inside).distinct().groupBy("product", F.to_date("order_datetime").alias("day"))
             .agg(F.sum("customer_demand_line_qty").alias("units"), F.sum(amount).cast(MONEY_SUM).alias("demand")))
    orders = (spans.join(daily, ["product", "day"]).groupBy(*cut)
              .agg(*[F.sum(F.when(side, F.col(c))).alias(f"{c}_{name}")
                     for c in ("units", "demand") for name, side in (("before", ~after), ("after", after))]))

    def filled(column: str, kind: str):
        return F.coalesce(F.col(column), F.lit(0)).cast(kind).alias(column)

    return (cuts.join(sessions, cut, "left").join(orders, cut, "left")
            .select(*cut, "old_price", "new_price",
                    *[filled(f"{c}_{side}", kind) for c, kind in
                      (("sessions", "bigint"), ("units", "bigint"), ("demand", MONEY_SUM))
                      for side in ("before", "after")])
            .withColumn("units_change", F.try_divide(F.col("units_after").cast("double"), "units_before") - 1))


def abandoned_cart_price_drops(clicks: DataFrame, sessions: DataFrame, lines: DataFrame, prices: DataFrame,
                               win: DateWindow) -> DataFrame:
    """Products that a visitor carted, has not bought since, and that cost less on the last day of ``win``.

    Carts and orders are reduced to the latest per visitor and product before
    they meet, so the join has one row a side however often somebody returns.
    """
    end = F.lit(win.end + dt.timedelta(1)).cast("timestamp_ntz")
    bots = sessions.filter(F.col("session_bot_flag") == 1).select("session_key")
    key = ["visitor_key", "product"]
    carts = (clicks.filter(F.col("session_link_click_name").startswith(CART_CLICK_PREFIX)
                           & F.col("product_list").isNotNull() & (F.col("session_link_click_datetime") < end))
             .join(bots, "session_key", "left_anti")
             .groupBy("visitor_key", drop_first_char("product_list").alias("product"))
             .agg(F.max("session_link_click_datetime").alias("carted_at")))
    orders = lines.filter(F.col("order_datetime") < end).groupBy(*key).agg(F.max("order_datetime").alias("_ordered"))
    waiting = (carts.join(orders, key, "left")
               .filter(F.col("_ordered").isNull() | (F.col("_ordered") < F.col("carted_at")))
               .withColumn("price_date", F.to_date("carted_at")))
    daily = product_prices(prices, win)
    now = daily.filter(F.col("price_date") == F.lit(win.end)).select("product", F.col("price").alias("price_now"))
    return (waiting.join(daily.withColumnRenamed("price", "price_then"), ["product", "price_date"])
            .join(now, "product").filter(F.col("price_now") < F.col("price_then"))
            .select(*key, "carted_at", "price_then", "price_now",
                    (F.col("price_then") - F.col("price_now")).cast("decimal(12,2)").alias("price_drop")))

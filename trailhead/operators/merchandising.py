"""Search front-page merchandising operators.

Which product filled each slot of the first result page of a category
search, what its SKUs cost on that day and how many sessions viewed or
ordered it.  The report that chains them is
``trailhead.plans.reports.search_front_page_report``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions.dates import DateWindow, midnight
from trailhead.functions.pricing import (CLEARANCE, OUTLET, REGULAR, SALE, SUPER_CLEARANCE,
                                         price_type)
from trailhead.functions.text import entry_product

MAX_SLOT = 30
GRID_WIDTH = 3


def first_search_per_session(searches: DataFrame, win: DateWindow,
                             categories: tuple[str, ...] = ("cat",),
                             template: str | None = "nav_search",
                             typed_term_off_navigation: bool = False) -> DataFrame:
    """First visit position and repeat count of plain first-page category searches.

    Plain: no refinement ('' exactly; null fails), result page 1, a category
    in ``categories``, the given page template (``None`` admits any) and at
    least one result.  One row per session, day, search type, term and page
    key.  The term is the stored navigation term, or with
    ``typed_term_off_navigation`` the user's typed term on pages other than
    navigation searches.
    """
    cond = (win.keys("session_search_date_key")
            & (F.col("search_refinement_type") == "")
            & (F.col("search_page_num") == 1)
            & F.col("navigation_category_type").isin(*categories)
            & (F.col("user_search_results_returned_count") > 0))
    if template is not None:
        cond = cond & (F.col("page_template") == template)
    term = F.col("navigation_search_term")
    if typed_term_off_navigation:
        term = F.when(F.col("page_template") == "nav_search", term) \
            .otherwise(F.col("user_search_term"))
    return (searches.filter(cond)
            .groupBy("session_key", "session_search_date_key",
                     F.col("page_template").alias("search_type"),
                     term.alias("search_term"), "page_name_key")
            .agg(F.count_distinct("clickstream_visit_page_num").alias("count_times"),
                 F.min("clickstream_visit_page_num").alias("first_time")))


def grid_row(slot: str | Column = "search_slot_number", max_slot: int = MAX_SLOT,
             width: int = GRID_WIDTH) -> Column:
    c = F.col(slot) if isinstance(slot, str) else slot
    return F.when(c.between(1, max_slot), F.floor((c - 1) / width).cast("int") + 1)


def grid_column(slot: str | Column = "search_slot_number", max_slot: int = MAX_SLOT,
                width: int = GRID_WIDTH) -> Column:
    c = F.col(slot) if isinstance(slot, str) else slot
    return F.when(c.between(1, max_slot), ((c - 1) % width).cast("int") + 1)


SLOT_COLUMNS = ("session_key", "clickstream_visit_page_num", "session_pageview_date_key",
                "session_pageview_date", "page_name_key", "search_type", "search_term",
                "product", "search_slot_number", "row_id", "column_id")


def result_slots(pageviews: DataFrame, firsts: DataFrame, win: DateWindow,
                 max_slot: int | None = None) -> DataFrame:
    """One row per product listed on each first search result view.

    The view is the page view at the search's first visit position (same
    session, day key and page key).  Entry n of the comma-separated list is
    slot n; its product is up to six characters after the entry's first ';'.
    A view delivered twice lists its slots twice.  With ``max_slot`` the list
    is cut before it is exploded, so slots past it never become rows.
    """
    # A view without a list has no slots, so it is dropped before the join.
    views = (pageviews.filter(win.keys("session_start_date_key")
                              & F.col("product_list").isNotNull())
             .select("session_key", "clickstream_visit_page_num", "session_pageview_date_key",
                     "session_pageview_date", "page_name_key", "product_list"))
    starts = firsts.select("session_key",
                           F.col("first_time").alias("clickstream_visit_page_num"),
                           F.col("session_search_date_key").alias("session_pageview_date_key"),
                           "page_name_key", "search_type", "search_term")
    joined = views.join(starts, ["session_key", "clickstream_visit_page_num",
                                 "session_pageview_date_key", "page_name_key"])
    entries = F.split(F.col("product_list"), ",")
    if max_slot is not None:
        entries = F.slice(entries, 1, max_slot)
    exploded = joined.select(*[c for c in joined.columns if c != "product_list"],
                             F.posexplode(entries).alias("_pos", "_entry"))
    return exploded.select(
        "session_key", "clickstream_visit_page_num", "session_pageview_date_key",
        "session_pageview_date", "page_name_key", "search_type", "search_term",
        entry_product("_entry").alias("product"),
        (F.col("_pos") + 1).alias("search_slot_number"),
        grid_row(F.col("_pos") + 1).alias("row_id"),
        grid_column(F.col("_pos") + 1).alias("column_id"))


PRICED_COLUMNS = ("session_pageview_date", "session_pageview_date_key", "product", "sku",
                  "sku_status_desc", "current_corp_price", "eff_start_datetime",
                  "eff_end_datetime", "price_type")


def effective_prices(slots: DataFrame, prices: DataFrame, max_slot: int = MAX_SLOT) -> DataFrame:
    """Every price row in force at midnight of each day a product was shown.

    Only distinct (day, product) pairs are priced: every impression of a
    product on a day would get the same price rows, so pricing impressions
    would only repeat them.  Both interval ends are inclusive, a null end
    never matches and overlapping intervals all match.
    """
    pairs = (slots.filter(F.col("search_slot_number") <= max_slot)
             .select("session_pageview_date", "session_pageview_date_key", "product")
             .distinct())
    book = prices.filter(F.col("eff_end_datetime").isNotNull()).select(
        F.col("product").alias("_pp"), "sku", "sku_status_desc", "current_corp_price",
        "eff_start_datetime", "eff_end_datetime")
    at = midnight("session_pageview_date")
    joined = pairs.join(book, (F.col("product") == F.col("_pp"))
                        & (F.col("eff_start_datetime") <= at) & (at <= F.col("eff_end_datetime")))
    return joined.select(*PRICED_COLUMNS[:-1], price_type("current_corp_price").alias("price_type"))


MIX_COLUMNS = ("session_pageview_date", "session_pageview_date_key", "product", "min_sku_price",
               "max_sku_price", "avg_sku_price", "total_sku", "sale_sku", "super_clearance_sku",
               "clearance_sku", "regular_sku", "outlet_sku")

_TIER_COLUMNS = (("sale_sku", SALE), ("super_clearance_sku", SUPER_CLEARANCE),
                 ("clearance_sku", CLEARANCE), ("regular_sku", REGULAR), ("outlet_sku", OUTLET))


def daily_price_mix(priced: DataFrame) -> DataFrame:
    """Per day and product: price range, mean price and SKUs per price type.

    The mean is over the joined price rows, so a SKU under two statuses or
    with two live prices weighs twice; a SKU may count in two types.  Two
    plain aggregations (per SKU, then per product) replace five conditional
    distinct counts, so Spark needs no row-multiplying ``Expand``.
    """
    day = ["session_pageview_date", "session_pageview_date_key", "product"]
    per_sku = priced.groupBy(*day, "sku").agg(
        F.min("current_corp_price").alias("_min"), F.max("current_corp_price").alias("_max"),
        F.sum("current_corp_price").alias("_sum"), F.count("current_corp_price").alias("_n"),
        *[F.max((F.col("price_type") == tier).cast("int")).alias(name)
          for name, tier in _TIER_COLUMNS])
    # Millionths of the mean, rounded half up once, in whole numbers.
    cents, n = (F.sum("_sum") * 100).cast("bigint"), F.sum("_n")
    millionths = F.floor((cents * 20_000 + n).cast("decimal(38,0)") / (2 * n)).cast("decimal(22,0)")
    mean = (millionths * F.lit(Decimal("0.000001"))).cast("decimal(16,6)")
    return (per_sku.groupBy(*day).agg(
        F.min("_min").cast("decimal(12,2)").alias("min_sku_price"),
        F.max("_max").cast("decimal(12,2)").alias("max_sku_price"),
        F.when(F.sum("_n") > 0, mean).alias("avg_sku_price"),
        F.count(F.lit(1)).alias("total_sku"),
        *[F.sum(name).cast("bigint").alias(name) for name, _ in _TIER_COLUMNS])
        .select(*MIX_COLUMNS))


def converting_sessions(lines: DataFrame, win: DateWindow) -> DataFrame:
    """Distinct sessions with an identified order of each product per order day."""
    return (lines.filter(win.keys("order_date_key") & F.col("order_id").isNotNull())
            .groupBy("product", "order_date_key")
            .agg(F.count_distinct("session_key").alias("sessions_convert")))


def viewing_sessions(pageviews: DataFrame, win: DateWindow) -> DataFrame:
    """Distinct sessions that viewed each product per day, on any page template."""
    return (pageviews.filter(win.keys("session_pageview_date_key") & F.col("product").isNotNull())
            .groupBy("product", "session_pageview_date_key")
            .agg(F.count_distinct("session_key").alias("sessions_pdp")))


def fiscal_periods(df: DataFrame, calendar: DataFrame, key: str = "session_pageview_date_key",
                   columns: tuple[str, ...] = ("fiscal_week", "fiscal_month")) -> DataFrame:
    """Add fiscal periods by date key; days missing from the calendar drop."""
    cal = calendar.select(F.col("date_key").alias(key), *columns)
    return df.join(cal, key)


REPORT_COLUMNS = ("fiscal_week", "fiscal_month", "search_type", "search_term", "product",
                  "search_slot_number", "row_id", "column_id", "min_sku_price", "max_sku_price",
                  "avg_sku_price", "total_sku", "sale_sku", "super_clearance_sku",
                  "clearance_sku", "regular_sku", "outlet_sku", "searches", "sessions_pdp",
                  "sessions_convert")


def slot_performance(slots: DataFrame, mix: DataFrame, views: DataFrame, converts: DataFrame,
                     calendar: DataFrame, max_slot: int = MAX_SLOT) -> DataFrame:
    """Per fiscal week, month, term, product, slot and price profile: demand figures.

    ``searches`` is distinct searching sessions.  ``sessions_pdp`` and
    ``sessions_convert`` add the product's site-wide daily viewing and
    ordering sessions once per impression (three impressions of a product
    seen by ten sessions that day give 30); they are not attributed to the
    search.  Products with no price that day drop.
    """
    # Everything known of a product's day comes together first, so the far
    # more numerous impressions are joined, and shuffled, once.
    product_days = (
        mix.withColumn("avg_sku_price", F.col("avg_sku_price").cast("decimal(18,6)"))
        .join(views, ["product", "session_pageview_date_key"], "left")
        .join(converts.withColumnRenamed("order_date_key", "session_pageview_date_key"),
              ["product", "session_pageview_date_key"], "left"))
    shown = (fiscal_periods(slots.filter(F.col("search_slot_number") <= max_slot), calendar)
             .join(product_days, ["product", "session_pageview_date_key", "session_pageview_date"]))
    keys = REPORT_COLUMNS[:17]
    return (shown.groupBy(*keys)
            .agg(F.count_distinct("session_key").alias("searches"),
                 F.sum(F.coalesce("sessions_pdp", F.lit(0))).cast("bigint").alias("sessions_pdp"),
                 F.sum(F.coalesce("sessions_convert", F.lit(0))).cast("bigint")
                 .alias("sessions_convert"))
            .select(*REPORT_COLUMNS))


def slot_price_mix_weekly(slots: DataFrame, priced: DataFrame, calendar: DataFrame,
                          max_slot: int = MAX_SLOT) -> DataFrame:
    """Per fiscal week and result row, the share of priced impressions of each price type.

    An impression is one slot of one result view, however often the view was
    delivered.  A product whose SKUs have several price types counts in each
    of them, once in the row's total.  Impressions are joined to one row per
    product and day and summed up before types are told apart.
    """
    day = ["session_pageview_date", "session_pageview_date_key", "product"]
    types = priced.groupBy(*day).agg(F.sort_array(F.collect_set("price_type")).alias("types"))
    shown = (slots.filter(F.col("search_slot_number") <= max_slot)
             .select("session_key", "clickstream_visit_page_num", "search_slot_number", "row_id", *day).distinct())
    week = ["fiscal_year", "fiscal_week", "row_id"]
    counts = (fiscal_periods(shown.join(types, day), calendar, columns=("fiscal_year", "fiscal_week"))
              .groupBy(*week, "types").agg(F.count(F.lit(1)).alias("_n")))
    totals = counts.groupBy(*week).agg(F.sum("_n").alias("row_impressions"))
    return (counts.select(*week, "_n", F.explode("types").alias("price_type"))
            .groupBy(*week, "price_type").agg(F.sum("_n").alias("impressions"))
            .join(totals, week)
            .select(*week, "price_type", "impressions", "row_impressions",
                    (F.col("impressions") / F.col("row_impressions")).alias("share")))

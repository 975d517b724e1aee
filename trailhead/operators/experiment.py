"""A/B test cohort and search-to-order funnel operators.

The funnel follows one experiment visitor from a search result page to a
product page, an add-to-cart click and an order, and credits the outcome to
the latest earlier search that listed the product.  Every step is a
``DataFrame -> DataFrame`` function; the report that chains them is
``trailhead.plans.reports.experiment_funnel_report``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhead.functions.dates import DateWindow
from trailhead.functions.keys import visitor_key_from_id
from trailhead.functions.text import (CART_CLICK_PATTERN, drop_first_char, is_search_page,
                                      page_name_term, strip_semicolons)

# Experiment tags: the common prefix and the two arms.  Other tags with the
# prefix (unknown variants) map to a null arm.
EXPERIMENT_TAG_PREFIX = "StockBadge"
ARM_TAGS = {"StockBadgeControl": "CONTROL", "StockBadgeTest": "TEST"}
# Hit sources that are not a browser (apps, server calls) and never count.
NON_BROWSER_SOURCES = (5, 7, 8, 9)

MONEY_SUM = "decimal(38,2)"


# --------------------------------------------------------------------------
# Hits, bots, exposure and cohort
# --------------------------------------------------------------------------

def hit_rejection_reason(hits: DataFrame) -> Column:
    """Why a raw hit is not valid, or null for a valid hit."""
    return (F.when(F.col("exclude_hit").isNull(), F.lit("missing exclude_hit"))
            .when(F.col("exclude_hit") > 0, F.lit("excluded hit"))
            .when(F.col("hit_source").isNull(), F.lit("missing hit_source"))
            .when(F.col("hit_source").isin(*NON_BROWSER_SOURCES), F.lit("non-browser source"))
            .when(visitor_key_from_id("visitor_id").isNull(), F.lit("invalid visitor_id")))


VALID_HIT_COLUMNS = ("visitor_key", "post_evar43", "date_time", "date_key", "hit_source",
                     "page_url")


def valid_hits(hits: DataFrame) -> DataFrame:
    """Hits that count, with the visitor key parsed from ``visitor_id``.

    A hit counts when ``exclude_hit <= 0``, its source is a browser and its
    visitor id is a 64-bit integer; a null in either flag drops it.  Repeated
    deliveries stay repeated.
    """
    return (hits.filter((F.col("exclude_hit") <= 0)
                        & ~F.col("hit_source").isin(*NON_BROWSER_SOURCES)
                        & visitor_key_from_id("visitor_id").isNotNull())
            .select(visitor_key_from_id("visitor_id").alias("visitor_key"),
                    *VALID_HIT_COLUMNS[1:]))


def rejected_hits(hits: DataFrame) -> DataFrame:
    """Hits that do not count, unchanged, with the reason."""
    reason = hit_rejection_reason(hits)
    return hits.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def not_bot(flag: str | Column = "session_bot_flag") -> Column:
    """True unless the bot flag is 1 (a null flag is human)."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return ~c.eqNullSafe(1)


def bot_sessions(sessions: DataFrame, win: DateWindow) -> DataFrame:
    """Distinct sessions flagged as bots (flag 1) that started in ``win``."""
    return (sessions.filter((F.col("session_bot_flag") == 1)
                            & win.dates("session_start_date"))
            .select("session_key").distinct())


def experience(tag: str | Column = "post_evar43", arms: dict[str, str] = ARM_TAGS) -> Column:
    """Experiment arm of a tag; null for a tag that names no known arm."""
    c = F.col(tag) if isinstance(tag, str) else tag
    expr = None
    for value, arm in arms.items():
        expr = F.when(c == value, F.lit(arm)) if expr is None else expr.when(c == value, F.lit(arm))
    return expr


def first_exposure(valid: DataFrame, win: DateWindow, prefix: str = EXPERIMENT_TAG_PREFIX,
                   arms: dict[str, str] = ARM_TAGS) -> DataFrame:
    """Earliest tagged hit per visitor and arm (null arm included) in ``win``.

    Partial aggregation before the shuffle keeps a very active visitor to one
    row per arm and map task.
    """
    return (valid.filter(win.keys("date_key") & F.col("post_evar43").startswith(prefix))
            .groupBy("visitor_key", experience("post_evar43", arms).alias("experience"))
            .agg(F.min("date_time").alias("first_test_date_time")))


def single_arm_cohort(exposures: DataFrame) -> DataFrame:
    """Keep visitors seen in exactly one known arm, with all their rows.

    A visitor with one arm and an unknown tag keeps both rows; one with both
    arms, or only unknown tags, is dropped.  The window runs over at most three
    rows per visitor.
    """
    arms = F.size(F.collect_set("experience").over(Window.partitionBy("visitor_key")))
    return exposures.withColumn("_arms", arms).filter(F.col("_arms") == 1).drop("_arms")


def known_arm(cohort: DataFrame) -> DataFrame:
    """Cohort rows with a known arm: one row per cohort visitor."""
    return cohort.filter(F.col("experience").isNotNull())


# --------------------------------------------------------------------------
# Search result views of the cohort
# --------------------------------------------------------------------------

def navigation_category(refinement: str = "search_refinement_type",
                        page_name: str = "page_name",
                        category: str = "navigation_category_type") -> Column:
    """'Deals Facet' for a deals refinement, else 'Deals Search' for a deals page,
    else the stored category."""
    return (F.when(F.col(refinement) == "deals", F.lit("Deals Facet"))
            .when(F.col(page_name).contains("deals"), F.lit("Deals Search"))
            .otherwise(F.col(category)))


COHORT_SEARCH_COLUMNS = (
    "visitor_key", "session_key", "clickstream_visit_page_num", "page_name_key",
    "search_page_num", "search_term", "session_start_date_key", "session_pageview_datetime",
    "page_name", "page_url", "prod_list", "experience", "first_test_date_time", "device_type",
    "navigation_category_type")


def cohort_search_views(pageviews: DataFrame, searches: DataFrame, cohort: DataFrame,
                        bots: DataFrame, win: DateWindow,
                        sort_type: str = "default") -> DataFrame:
    """Search result views of cohort visitors at or after their first exposure.

    A view is matched to its search row on session, page key, visit page
    number, result page and the term parsed from the page name; only searches
    with the given sort count, and bot sessions are removed.
    """
    views = (pageviews.filter(win.keys("session_start_date_key") & is_search_page("page_name"))
             .select("visitor_key", "session_key", "clickstream_visit_page_num", "page_name_key",
                     "search_page_num", page_name_term("page_name").alias("search_term"),
                     "session_start_date_key", "session_pageview_datetime", "page_name",
                     "page_url", strip_semicolons("product_list").alias("prod_list")))
    matched = (searches.filter((F.col("search_sort_type") == sort_type)
                               & win.keys("session_search_date_key"))
               .select("session_key", "page_name_key", "clickstream_visit_page_num",
                       "search_page_num", F.col("navigation_search_term").alias("search_term"),
                       "device_type", navigation_category().alias("navigation_category_type")))
    keys = ["session_key", "page_name_key", "clickstream_visit_page_num", "search_page_num",
            "search_term"]
    # The cohort (at most three rows per visitor) is joined first: broadcast,
    # it filters the page views map-side before the five-key join shuffles
    # them; otherwise adaptive execution splits a hot visitor's partition.
    c = cohort.select(F.col("visitor_key").alias("_cv"), "experience", "first_test_date_time")
    exposed = views.join(c, (F.col("visitor_key") == F.col("_cv"))
                         & (F.col("first_test_date_time") <= F.col("session_pageview_datetime")))
    joined = (exposed.join(matched, keys)
              .join(bots.select("session_key"), "session_key", "left_anti"))
    return joined.select(*COHORT_SEARCH_COLUMNS).distinct()


# --------------------------------------------------------------------------
# Product views, carts and orders
# --------------------------------------------------------------------------

VIEW_TO_CART_COLUMNS = ("visitor_key", "session_pageview_datetime", "previous_page_name",
                        "previous_page_name_key", "page_name", "pdp_product", "atc_product",
                        "pdp_exit_flag")


def cart_clicks(clicks: DataFrame, win: DateWindow) -> DataFrame:
    """Add-to-cart clicks in ``win`` with the carted product."""
    return (clicks.filter(F.col("session_link_click_name").like(CART_CLICK_PATTERN)
                          & win.keys("session_link_click_date_key"))
            .select("visitor_key", "session_key",
                    drop_first_char("product_list").alias("product"),
                    "session_link_click_datetime"))


def exit_pages(sessions: DataFrame, win: DateWindow) -> DataFrame:
    """(session, exit page key) of sessions that started in ``win``."""
    return (sessions.filter(win.keys("session_start_date_key") & F.col("exit_page_key").isNotNull())
            .select("session_key", F.col("exit_page_key").alias("page_name_key"))
            .distinct())


def view_to_cart(pageviews: DataFrame, clicks: DataFrame, sessions: DataFrame,
                 win: DateWindow) -> DataFrame:
    """Product page views reached from a search page, marked with a later cart.

    ``atc_product`` is the viewed product when the visitor carted it strictly
    later (any session); ``pdp_exit_flag`` is 1 when the viewed page is the
    session's exit page.  The carts are first reduced to the latest cart time
    per visitor and product, so the join has one right row per key however
    many times a product was carted.
    """
    views = (pageviews.filter((F.col("page_template") == "prod_page")
                              & is_search_page("previous_page_name")
                              & win.keys("session_start_date_key"))
             .select("visitor_key", "session_key", "page_name_key", "session_pageview_datetime",
                     "previous_page_name", "previous_page_name_key", "page_name",
                     F.col("product").alias("pdp_product")))
    last_cart = (cart_clicks(clicks, win)
                 .groupBy(F.col("visitor_key").alias("_cv"), F.col("product").alias("_cp"))
                 .agg(F.max("session_link_click_datetime").alias("_last_cart")))
    marked = views.join(last_cart, (F.col("visitor_key") == F.col("_cv"))
                        & (F.col("pdp_product") == F.col("_cp")), "left")
    exits = exit_pages(sessions, win).withColumn("pdp_exit_flag", F.lit(1))
    marked = marked.join(exits, ["session_key", "page_name_key"], "left")
    return (marked.select(
        "visitor_key", "session_pageview_datetime", "previous_page_name",
        "previous_page_name_key", "page_name", "pdp_product",
        F.when(F.col("_last_cart") > F.col("session_pageview_datetime"),
               F.col("pdp_product")).alias("atc_product"),
        F.coalesce(F.col("pdp_exit_flag"), F.lit(0)).alias("pdp_exit_flag"))
        .distinct())


def order_demand(lines: DataFrame, win: DateWindow) -> DataFrame:
    """Demand and cost per visitor, order date key, order time and product.

    Every delivered line counts.  Sums are exact decimals; null terms are
    skipped and an all-null sum is null.
    """
    return (lines.filter(win.keys("order_date_key"))
            .groupBy("visitor_key", "order_date_key", "order_datetime", "product")
            .agg(F.sum(F.col("enterprise_demand_net_amt") * F.col("customer_demand_line_qty"))
                 .cast(MONEY_SUM).alias("demand"),
                 F.sum(F.col("customer_demand_cogs_amt") * F.col("customer_demand_line_qty"))
                 .cast(MONEY_SUM).alias("cogs")))


def latest_views(views: DataFrame) -> DataFrame:
    """The latest view per visitor, page name and product.

    ``carted`` is 1 when some view at that latest time has a later cart.  The
    previous page and exit flag come from the latest view (ties prefer a
    carted view, then an exit, then the larger previous page key).
    """
    latest = F.max(F.struct(
        F.col("session_pageview_datetime").alias("ts"),
        F.col("atc_product").isNotNull().cast("int").alias("carted"),
        F.col("pdp_exit_flag").alias("pdp_exit_flag"),
        F.col("previous_page_name_key").alias("previous_page_name_key"),
        F.col("previous_page_name").alias("previous_page_name")))
    return (views.groupBy("visitor_key", "page_name", "pdp_product").agg(latest.alias("_l"))
            .select("visitor_key", "page_name", "pdp_product",
                    F.col("_l.ts").alias("last_view_datetime"),
                    F.col("_l.carted").alias("carted"),
                    F.when(F.col("_l.carted") == 1, F.col("pdp_product")).alias("atc_product"),
                    F.col("_l.pdp_exit_flag").alias("pdp_exit_flag"),
                    F.col("_l.previous_page_name_key").alias("previous_page_name_key"),
                    F.col("_l.previous_page_name").alias("previous_page_name")))


def attach_next_order(latest: DataFrame, orders: DataFrame) -> DataFrame:
    """Attach to each latest view the first order of its product strictly after it.

    An as-of (forward) match on visitor and product, done without a join:
    views and orders are unioned and scanned newest first per visitor and
    product; the running ``last(..., ignorenulls)`` over the rows seen so far
    is the nearest later order.  Work is linear in the rows of a key, so a
    visitor with thousands of views and orders of one product costs no
    pairwise join.  At equal times views sort before orders (strictly after);
    among orders at one time the smallest order date key wins.
    """
    view_rows = latest.select(
        "visitor_key", F.col("pdp_product").alias("_product"),
        F.col("last_view_datetime").alias("_ts"), F.lit(0).alias("_kind"),
        F.lit(None).cast("int").alias("_odk"),
        F.lit(None).cast("struct<ordered_datetime:timestamp_ntz,order_date_key:int,"
                         "demand:decimal(38,2),cogs:decimal(38,2)>").alias("_order"),
        F.struct(*[F.col(c) for c in latest.columns]).alias("_view"))
    order_rows = (orders.filter(F.col("product").isNotNull()).select(
        "visitor_key", F.col("product").alias("_product"), F.col("order_datetime").alias("_ts"),
        F.lit(1).alias("_kind"), F.col("order_date_key").alias("_odk"),
        F.struct(F.col("order_datetime").alias("ordered_datetime"), "order_date_key",
                 F.col("demand").cast(MONEY_SUM).alias("demand"),
                 F.col("cogs").cast(MONEY_SUM).alias("cogs")).alias("_order"),
        F.lit(None).cast(view_rows.schema["_view"].dataType).alias("_view")))
    w = (Window.partitionBy("visitor_key", "_product")
         .orderBy(F.col("_ts").desc(), F.col("_kind").asc(), F.col("_odk").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = (view_rows.unionByName(order_rows)
               .withColumn("_next", F.last("_order", ignorenulls=True).over(w))
               .filter(F.col("_kind") == 0))
    return scanned.select("_view.*",
                          F.when(F.col("_next").isNotNull(), F.col("pdp_product"))
                          .alias("ordered_product"),
                          F.col("_next.ordered_datetime").alias("ordered_datetime"),
                          F.col("_next.demand").alias("demand"),
                          F.col("_next.cogs").alias("cogs"))


def last_view_next_order(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Latest search-reached view per visitor, page and product, with its outcome."""
    return attach_next_order(latest_views(views), orders).select(
        "visitor_key", "page_name", "pdp_product", "last_view_datetime", "carted",
        "ordered_datetime", "demand", "cogs")


# --------------------------------------------------------------------------
# Attribution to searches
# --------------------------------------------------------------------------

CREDIT_COLUMNS = (
    "visitor_key", "experience", "first_test_date_time", "device_type",
    "navigation_category_type", "session_key", "session_start_date_key",
    "search_datetime", "search_page_num", "page_name", "page_name_key", "prod_list",
    "pdp_product", "pdp_exit_flag", "atc_product", "ordered_product", "demand", "cogs",
    "search_exit_flag")


SEARCH_COLUMNS = ("visitor_key", "experience", "first_test_date_time", "device_type",
                  "navigation_category_type", "session_key", "session_start_date_key",
                  "search_datetime", "search_page_num", "page_name", "page_name_key", "prod_list")


def last_touch_search(searches: DataFrame, outcomes: DataFrame, sessions: DataFrame,
                      win: DateWindow) -> DataFrame:
    """Credit each latest product view and its outcome to the latest earlier search.

    A view matches a search of the same visitor whose page was the view's
    previous page, that listed the product and came strictly earlier.  Among
    matches per visitor, arm, device and product only the latest search
    keeps the credit; searches with no matching view stay with empty product
    columns, and a search whose matches all lose the credit drops out.
    ``search_exit_flag`` is 1 when the search page was the session's exit page.

    Listing is tested per entry: each search's product list is split into
    entries, so matching is an equi-join on (visitor, page, product) with a
    time condition.  Only a search's key, visitor, page and time go along with
    its entries and through the ranking; everything else comes back by the
    key, and searches without a match are never ranked.
    """
    s = searches.select(
        "visitor_key", "experience", "first_test_date_time", "device_type",
        "navigation_category_type", "session_key", "session_start_date_key",
        F.col("session_pageview_datetime").alias("search_datetime"), "search_page_num",
        "page_name", "page_name_key", "prod_list").distinct()
    # A hash skips nulls, so the flags tell (null, x) from (x, null).
    s = s.withColumn("_search", F.xxhash64(*SEARCH_COLUMNS, *[F.isnull(c) for c in SEARCH_COLUMNS]))
    o = outcomes.select(
        F.col("visitor_key").alias("_ov"), F.col("previous_page_name_key").alias("_opk"),
        F.col("last_view_datetime").alias("_ots"), "pdp_product", "pdp_exit_flag",
        "atc_product", "ordered_product", "demand", "cogs")
    listed = s.select("_search", F.col("visitor_key").alias("_visitor"), F.col("page_name_key").alias("_page"),
                      F.col("search_datetime").alias("_searched"), "experience", "device_type",
                      F.explode(F.array_distinct(F.split("prod_list", ","))).alias("_entry"))
    rank = Window.partitionBy("_visitor", "experience", "device_type", "pdp_product").orderBy(
        F.col("_searched").desc(), F.col("_search"), F.col("_ots").desc(),
        F.col("pdp_exit_flag").desc_nulls_last(), F.col("ordered_product").desc_nulls_last(),
        F.col("demand").desc_nulls_last(), F.col("cogs").desc_nulls_last(),
        F.col("atc_product").desc_nulls_last())
    ranked = (listed.join(o, (F.col("_visitor") == F.col("_ov")) & (F.col("_page") == F.col("_opk"))
                          & (F.col("_entry") == F.col("pdp_product"))
                          & (F.col("_ots") > F.col("_searched")))
              .withColumn("_rank", F.row_number().over(rank))
              .select(F.col("_visitor").alias("visitor_key"), "_search", "_rank", "pdp_product",
                      "pdp_exit_flag", "atc_product", "ordered_product", "demand", "cogs"))
    exits = exit_pages(sessions, win).withColumn("search_exit_flag", F.lit(1))
    return (s.join(ranked, ["visitor_key", "_search"], "left")
            .filter(F.col("_rank").isNull() | (F.col("_rank") == 1))
            .join(exits, ["session_key", "page_name_key"], "left")
            .withColumn("search_exit_flag", F.coalesce("search_exit_flag", F.lit(0)))
            .select(*CREDIT_COLUMNS).distinct())


def impacted_visitors(searches: DataFrame, sessions: DataFrame) -> DataFrame:
    """Visitors with a search whose top two rows differed between the arms.

    A search is impacting when the same-top-rows flag is 0 and its six slot
    flags sum below 6; a null in any of them makes it not impacting.
    """
    flags = ["first_slot_first_row_flag", "second_slot_first_row_flag",
             "third_slot_first_row_flag", "fourth_slot_second_row_flag",
             "fifth_slot_second_row_flag", "sixth_slot_second_row_flag"]
    total = F.col(flags[0])
    for f in flags[1:]:
        total = total + F.col(f)
    impacting = (searches.filter((F.col("same_top_rows_flag") == 0) & (total < 6))
                 .select("session_key").distinct())
    return (sessions.select("session_key", "visitor_key")
            .join(impacting, "session_key", "left_semi")
            .select("visitor_key").distinct())


FUNNEL_COLUMNS = ("visitor_key", "experience", "device_type", "navigation_category_type",
                  "top_two_rows_impact_flag", "pdp_count", "atc_count", "ordered_product_count",
                  "exit_count", "pdp_exit_count", "demand", "cogs")


def visitor_funnel_metrics(credited: DataFrame, impacted: DataFrame) -> DataFrame:
    """Per visitor, arm, device and navigation category: the funnel counts.

    Distinct products viewed, carted and ordered; sums of search exits, product
    page exits, demand and cost (null when nothing matched); and whether the
    visitor saw an impacted search page.
    """
    flagged = credited.join(impacted.select(F.col("visitor_key"), F.lit(1).alias("_imp")),
                            "visitor_key", "left")
    return (flagged.groupBy("visitor_key", "experience", "device_type", "navigation_category_type",
                            F.coalesce(F.col("_imp"), F.lit(0)).alias("top_two_rows_impact_flag"))
            .agg(F.count_distinct("pdp_product").alias("pdp_count"),
                 F.count_distinct("atc_product").alias("atc_count"),
                 F.count_distinct("ordered_product").alias("ordered_product_count"),
                 F.sum("search_exit_flag").alias("exit_count"),
                 F.sum("pdp_exit_flag").alias("pdp_exit_count"),
                 F.sum("demand").cast(MONEY_SUM).alias("demand"),
                 F.sum("cogs").cast(MONEY_SUM).alias("cogs"))
            .select(*FUNNEL_COLUMNS))


def funnel_by_arm(funnel: DataFrame) -> DataFrame:
    """Per arm and navigation category: the visitor funnel summed over visitors.

    Visitors and impacted visitors are distinct counts (a visitor may appear
    under several devices); products viewed, carted and ordered, exits,
    demand and cost are sums of the per-visitor figures, and the two rates
    relate carts and orders to product views.
    """
    return (funnel.groupBy("experience", "navigation_category_type")
            .agg(F.count_distinct("visitor_key").alias("visitors"),
                 F.count_distinct(F.when(F.col("top_two_rows_impact_flag") == 1,
                                         F.col("visitor_key"))).alias("impacted_visitors"),
                 F.sum("pdp_count").alias("products_viewed"),
                 F.sum("atc_count").alias("products_carted"),
                 F.sum("ordered_product_count").alias("products_ordered"),
                 F.coalesce(F.sum("exit_count"), F.lit(0)).cast("bigint").alias("search_exits"),
                 F.coalesce(F.sum("demand"), F.lit(0)).cast(MONEY_SUM).alias("demand"),
                 F.coalesce(F.sum("cogs"), F.lit(0)).cast(MONEY_SUM).alias("cogs"))
            .withColumn("cart_rate", F.try_divide(F.col("products_carted").cast("double"),
                                                  F.col("products_viewed")))
            .withColumn("order_rate", F.try_divide(F.col("products_ordered").cast("double"),
                                                   F.col("products_viewed"))))


def top_rows_shift(search_views: DataFrame, top: int = 6) -> DataFrame:
    """How often each product stands in the top two rows of a result page, by arm.

    A result page is a URL and term viewed in both arms.  Each view adds one
    row without a product, so one aggregation counts the views and the
    products shown.
    """
    views = (search_views.filter(F.col("experience").isNotNull() & F.col("prod_list").isNotNull())
             .select("session_key", "clickstream_visit_page_num", "page_url", "search_term", "experience",
                     "prod_list").distinct())
    shown = F.array_distinct(F.filter(F.slice(F.split("prod_list", ","), 1, top), lambda p: p != ""))
    page = ["page_url", "search_term"]
    arms = {"control": F.col("experience") == "CONTROL", "test": F.col("experience") == "TEST"}
    counts = (views.select(*page, "experience", F.explode(
                  F.concat(F.array(F.lit(None).cast("string")), shown)).alias("product"))
              .groupBy(*page, "product").agg(*[F.count_if(arm).alias(f"_{name}") for name, arm in arms.items()]))
    whole = Window.partitionBy(*page)
    for name in arms:
        counts = counts.withColumn(f"{name}_views", F.max(F.when(F.col("product").isNull(), F.col(f"_{name}"))).over(whole))
    return (counts.filter("product is not null and control_views > 0 and test_views > 0")
            .select(*page, "product", "control_views", "test_views",
                    (F.col("_control") / F.col("control_views")).alias("control_share"),
                    (F.col("_test") / F.col("test_views")).alias("test_share"))
            .withColumn("share_diff", F.col("test_share") - F.col("control_share")))

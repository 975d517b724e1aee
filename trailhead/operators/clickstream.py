"""Visit, navigation, funnel and search usage metrics over the clickstream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhead.functions.dates import DateWindow, date_key
from trailhead.functions.text import CART_CLICK_PREFIX, entry_product, normalized_term
from trailhead.operators.experiment import not_bot
from trailhead.operators.merchandising import fiscal_periods

VISIT_GAP = "INTERVAL 30 MINUTES"
SEARCH_TEMPLATES = ("nav_search", "user_search")
PRODUCT_TEMPLATE = "prod_page"


def _hour_bucket(ts: str) -> Column:
    """Hours since 1970-01-01 of a zone-less timestamp."""
    return (F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date")).cast("bigint") * 24
            + F.hour(F.col(ts)))


def sessionize(hits: DataFrame, key: str = "visitor_key", ts: str = "date_time",
               gap: str = VISIT_GAP) -> DataFrame:
    """Number visits per ``key``: a visit starts at the first hit and at every
    hit more than ``gap`` after the previous one (exactly ``gap`` continues).

    Adds ``visit_number`` (from 1 per key).  A single window per visitor would
    put a crawler's whole history in one task, so the ordering work is split
    by (visitor, hour): the gap before an hour's first hit comes from the
    previous active hour's last hit, and visit numbers are offset by the visit
    starts of earlier hours.  The per-hour summaries hold at most one row per
    active hour, however many hits a visitor has.
    """
    step = F.expr(gap)
    h = hits.withColumn("_b", _hour_bucket(ts))
    per_hour = (h.groupBy(key, "_b").agg(F.max(ts).alias("_bmax"))
                .withColumn("_prev_bmax",
                            F.lag("_bmax").over(Window.partitionBy(key).orderBy("_b")))
                .drop("_bmax"))
    in_hour = Window.partitionBy(key, "_b").orderBy(ts)
    x = (h.join(per_hour, [key, "_b"])
         .withColumn("_prev", F.coalesce(F.lag(ts).over(in_hour), F.col("_prev_bmax")))
         .withColumn("_start", (F.col("_prev").isNull()
                                | (F.col("_prev") + step < F.col(ts))).cast("int"))
         .withColumn("_local", F.sum("_start").over(
             in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    offsets = (x.groupBy(key, "_b").agg(F.sum("_start").alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(
                   Window.partitionBy(key).orderBy("_b")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_n"))
    return (x.join(offsets, [key, "_b"])
            .withColumn("visit_number", (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_b", "_prev_bmax", "_prev", "_start", "_local", "_offset"))


def hit_visits(valid: DataFrame) -> DataFrame:
    """Visits rebuilt from valid hits (identical hits count once)."""
    numbered = sessionize(valid.distinct())
    return (numbered.groupBy("visitor_key", "visit_number")
            .agg(F.min("date_time").alias("visit_start"), F.max("date_time").alias("visit_end"),
                 F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("page_url").alias("distinct_pages")))


def human_sessions(sessions: DataFrame) -> DataFrame:
    """Distinct non-bot sessions (a null flag is human) with start day and device."""
    return (sessions.filter(not_bot())
            .select("session_key", "visitor_key", "session_start_date_key", "device_type")
            .distinct())


def session_depth(pageviews: DataFrame) -> DataFrame:
    """Distinct visit page numbers per session."""
    return (pageviews.groupBy("session_key")
            .agg(F.count_distinct("clickstream_visit_page_num").alias("depth")))


def bounce_rate_daily(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Share of human sessions with one page view, per start day and device."""
    j = human_sessions(sessions).join(session_depth(pageviews), "session_key")
    return (j.groupBy("session_start_date_key", "device_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum((F.col("depth") == 1).cast("bigint")).alias("bounces"))
            .withColumn("bounce_rate", F.try_divide(F.col("bounces").cast("double"),
                                                    F.col("sessions"))))


def _views(pageviews: DataFrame) -> DataFrame:
    """Distinct (session, visit page, template) views."""
    return pageviews.select("session_key", "clickstream_visit_page_num", "page_template").distinct()


def page_exit_rate(pageviews: DataFrame) -> DataFrame:
    """How often each page template is the last view of its visit.

    Views are summed up per session and template before the last one is
    looked for, so the longest visit is a handful of rows there.
    """
    v = _views(pageviews).groupBy("session_key", "page_template").agg(
        F.count(F.lit(1)).alias("_views"), F.max("clickstream_visit_page_num").alias("_last"))
    last = F.max("_last").over(Window.partitionBy("session_key"))
    return (v.withColumn("_exit", (F.col("_last") == last).cast("bigint"))
            .groupBy("page_template")
            .agg(F.sum("_views").alias("views"), F.sum("_exit").alias("exits"))
            .withColumn("exit_rate", F.try_divide(F.col("exits").cast("double"), F.col("views"))))


def page_transition_counts(pageviews: DataFrame) -> DataFrame:
    """Moves from view n to view n + 1 of a visit, per pair of page templates.

    Views meet by session and page number, which spreads one endless visit
    over many tasks.
    """
    v = _views(pageviews)
    following = v.select("session_key", F.col("page_template").alias("to_template"),
                         (F.col("clickstream_visit_page_num") - 1).alias("clickstream_visit_page_num"))
    counts = (v.join(following, ["session_key", "clickstream_visit_page_num"])
              .groupBy(F.col("page_template").alias("from_template"), "to_template")
              .agg(F.count(F.lit(1)).alias("transitions")))
    leaving = F.sum("transitions").over(Window.partitionBy("from_template"))
    return counts.withColumn("share", F.col("transitions") / leaving)


def session_marks(pageviews: DataFrame, clicks: DataFrame, lines: DataFrame) -> DataFrame:
    """Per session: searched, viewed a product, carted and ordered (0/1).

    The three sources are narrowed to (session, marks) and unioned, so one
    aggregation (with map-side combining) replaces three joins.
    """
    zero = F.lit(0)
    pv = pageviews.select(
        "session_key", F.col("page_template").isin(*SEARCH_TEMPLATES).cast("int").alias("searched"),
        (F.col("page_template") == PRODUCT_TEMPLATE).cast("int").alias("viewed"),
        zero.alias("carted"), zero.alias("ordered"))
    cl = (clicks.filter(F.col("session_link_click_name").startswith(CART_CLICK_PREFIX))
          .select("session_key", zero.alias("searched"), zero.alias("viewed"),
                  F.lit(1).alias("carted"), zero.alias("ordered")))
    od = lines.select("session_key", zero.alias("searched"), zero.alias("viewed"),
                      zero.alias("carted"), F.lit(1).alias("ordered"))
    return (pv.unionByName(cl).unionByName(od).groupBy("session_key")
            .agg(*[F.max(c).alias(c) for c in ("searched", "viewed", "carted", "ordered")]))


def session_funnel_daily(sessions: DataFrame, pageviews: DataFrame, clicks: DataFrame,
                         lines: DataFrame) -> DataFrame:
    """Human sessions reaching each funnel step, per start day and device.

    The steps are counted independently, not as a strict sequence.
    """
    j = human_sessions(sessions).join(session_marks(pageviews, clicks, lines), "session_key",
                                      "left")
    marks = ("searched", "viewed", "carted", "ordered")
    return (j.groupBy("session_start_date_key", "device_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 *[F.sum(F.coalesce(F.col(m), F.lit(0))).cast("bigint").alias(m) for m in marks]))


def cart_abandonment_daily(clicks: DataFrame, lines: DataFrame) -> DataFrame:
    """Sessions that carted but never ordered in the session, per first cart day."""
    carts = (clicks.filter(F.col("session_link_click_name").startswith(CART_CLICK_PREFIX))
             .groupBy("session_key")
             .agg(F.min("session_link_click_date_key").alias("click_date_key")))
    ordered = lines.select("session_key").distinct().withColumn("_ordered", F.lit(1))
    j = carts.join(ordered, "session_key", "left")
    return (j.groupBy("click_date_key")
            .agg(F.count(F.lit(1)).alias("carted_sessions"),
                 F.sum(F.col("_ordered").isNull().cast("bigint")).alias("abandoned_sessions"))
            .withColumn("abandonment_rate", F.try_divide(
                F.col("abandoned_sessions").cast("double"), F.col("carted_sessions"))))


def visitor_visit_frequency(sessions: DataFrame, top_bucket: int = 5) -> DataFrame:
    """Visitors by number of human visits: '1' .. 'top_bucket-1' and 'top_bucket+'."""
    visits = (sessions.filter(not_bot()).groupBy("visitor_key")
              .agg(F.count_distinct("session_key").alias("visits")))
    bucket = F.when(F.col("visits") >= top_bucket, F.lit(f"{top_bucket}+")) \
        .otherwise(F.col("visits").cast("string"))
    counts = visits.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("visitors"))
    # At most ``top_bucket`` rows remain, so the global total is a tiny window.
    return counts.withColumn("share", F.col("visitors") / F.sum("visitors").over(Window.partitionBy()))


def table_profile(df: DataFrame, table: str, key: str) -> DataFrame:
    """Row count, distinct whole rows, repeated rows and rows missing ``key``.

    One aggregation by all columns counts each distinct row with its
    multiplicity; the second folds those counts into one row.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("null_key_rows"),
    ).select(F.lit(table).alias("table"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "null_key_rows")


def late_filed_hits(hits: DataFrame) -> DataFrame:
    """Hits filed under a date key other than the day they happened, per filed key."""
    late = (F.col("date_key") != date_key("date_time")).cast("bigint")
    return (hits.groupBy("date_key")
            .agg(F.count(F.lit(1)).alias("hits"), F.coalesce(F.sum(late), F.lit(0)).alias("late_hits"))
            .withColumn("late_share", F.try_divide(F.col("late_hits").cast("double"),
                                                   F.col("hits"))))


def search_refinement_usage(searches: DataFrame) -> DataFrame:
    """Searches and sessions per day, device, refinement and sort (nulls grouped)."""
    keys = ["session_search_date_key", "device_type", "search_refinement_type",
            "search_sort_type"]
    s = searches.select("session_key", "clickstream_visit_page_num", *keys).distinct()
    return s.groupBy(*keys).agg(F.count(F.lit(1)).alias("searches"),
                                F.count_distinct("session_key").alias("sessions"))


def zero_result_terms(searches: DataFrame) -> DataFrame:
    """Normalised search terms that returned no results, with how often."""
    s = (searches.groupBy(normalized_term("navigation_search_term").alias("search_term"),
                          "session_key", "clickstream_visit_page_num")
         .agg(F.max((F.col("user_search_results_returned_count") == 0).cast("int"))
              .alias("_zero")))
    return (s.groupBy("search_term")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.coalesce(F.sum("_zero"), F.lit(0)).cast("bigint").alias("zero_searches"))
            .filter(F.col("zero_searches") >= 1)
            .withColumn("zero_share", F.col("zero_searches") / F.col("searches")))


def top_search_terms_weekly(searches: DataFrame, calendar: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` normalised terms by distinct sessions in each fiscal week.

    ``row_number() <= top`` lets Spark keep only the top rows of each week
    in every task before the shuffle (window group limit).
    """
    s = fiscal_periods(
        searches.select(normalized_term("navigation_search_term").alias("search_term"),
                        "session_key", "session_search_date_key"),
        calendar, key="session_search_date_key", columns=("fiscal_year", "fiscal_week"))
    counts = (s.groupBy("fiscal_year", "fiscal_week", "search_term")
              .agg(F.count_distinct("session_key").alias("sessions")))
    w = Window.partitionBy("fiscal_year", "fiscal_week").orderBy(F.col("sessions").desc(),
                                                                 F.col("search_term").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("fiscal_year", "fiscal_week", "rank", "search_term", "sessions"))


def slot_impressions(slots: DataFrame, pageviews: DataFrame, max_slot: int = 30) -> DataFrame:
    """Distinct slot impressions per term, with ``_clicked`` set where a click followed.

    An impression is clicked when the next view of the same visit is the
    product page of the product in the slot; an equi-join on (session, next
    position, product) finds it.
    """
    imp = (slots.filter(F.col("search_slot_number") <= max_slot)
           .select("session_key", "clickstream_visit_page_num", "search_slot_number", "product",
                   "search_term").distinct())
    nxt = (pageviews.filter(F.col("page_template") == PRODUCT_TEMPLATE)
           .select("session_key",
                   (F.col("clickstream_visit_page_num") - 1).alias("clickstream_visit_page_num"),
                   "product").distinct().withColumn("_clicked", F.lit(1)))
    return imp.join(nxt, ["session_key", "clickstream_visit_page_num", "product"], "left")


def slot_click_through(slots: DataFrame, pageviews: DataFrame, max_slot: int = 30) -> DataFrame:
    """Share of slot impressions followed by a view of that slot's product page."""
    return (slot_impressions(slots, pageviews, max_slot).groupBy("search_term", "search_slot_number")
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.count("_clicked").alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("impressions")))


def product_slot_appeal(slots: DataFrame, pageviews: DataFrame, max_slot: int = 30) -> DataFrame:
    """Clicks of each product per term against the clicks its slots alone would bring.

    Every impression is expected to bring its slot's overall click rate.  An
    index above 1 marks a product that draws more than its places explain.
    """
    named = slots.filter(F.col("product") != "").withColumn("search_term", normalized_term("search_term"))
    counts = (slot_impressions(named, pageviews, max_slot).groupBy("search_term", "product", "search_slot_number")
              .agg(F.count(F.lit(1)).alias("_n"), F.count("_clicked").alias("_clicks")))
    rates = counts.groupBy("search_slot_number").agg((F.sum("_clicks") / F.sum("_n")).alias("_rate"))
    return (counts.join(rates, "search_slot_number").groupBy("search_term", "product")
            .agg(F.sum("_n").alias("impressions"), F.sum("_clicks").alias("clicks"),
                 (F.sum(F.col("search_slot_number") * F.col("_n")) / F.sum("_n")).alias("mean_slot"),
                 F.sum(F.col("_n") * F.col("_rate")).alias("expected_clicks"))
            .withColumn("click_index", F.try_divide(F.col("clicks").cast("double"), "expected_clicks")))


def weekly_visitor_retention(sessions: DataFrame) -> DataFrame:
    """How many visitors first seen in a week visit again in each later one.

    Weeks start on Sunday; bots do not count.  A visitor is one row per active
    week before the first week is looked up, and what follows works on counts
    per pair of weeks.
    """
    day = F.col("session_start_date")
    visits = (sessions.filter(not_bot() & F.col("visitor_key").isNotNull() & day.isNotNull())
              .select("visitor_key", F.date_sub(day, F.dayofweek(day) - 1).alias("_week")).distinct())
    first = F.min("_week").over(Window.partitionBy("visitor_key"))
    counts = (visits.withColumn("cohort_week", first).groupBy("cohort_week", "_week")
              .agg(F.count(F.lit(1)).alias("active_visitors"))
              .withColumn("weeks_since", (F.datediff("_week", "cohort_week") / 7).cast("int")))
    last = F.max("_week").over(Window.partitionBy(F.lit(0)))
    grid = (counts.withColumn("_last", last).filter("weeks_since = 0")
            .select("cohort_week", F.col("active_visitors").alias("cohort_visitors"), F.explode(F.sequence(
                F.lit(0), (F.datediff("_last", "cohort_week") / 7).cast("int"))).alias("weeks_since")))
    return (grid.join(counts.drop("_week"), ["cohort_week", "weeks_since"], "left")
            .select("cohort_week", "weeks_since", "cohort_visitors",
                    F.coalesce("active_visitors", F.lit(0)).alias("active_visitors"))
            .withColumn("retention", F.col("active_visitors") / F.col("cohort_visitors")))


def session_facts(sessions: DataFrame, pageviews: DataFrame, searches: DataFrame, clicks: DataFrame,
                  lines: DataFrame) -> DataFrame:
    """One row per visit: its pages, searches, products, carts, orders and demand.

    Every source is summed up by session before it joins, so a long visit is
    one row in each join.  Of visits delivered in several versions the
    smallest row counts.
    """
    stored = ["visitor_key", "session_start_date_key", "session_start_datetime", "device_type", "session_bot_flag"]
    visits = (sessions.groupBy("session_key").agg(F.min(F.struct(*stored)).alias("_s"))
              .select("session_key", "_s.*"))
    number = "clickstream_visit_page_num"
    pages = (pageviews.filter(F.col(number).isNotNull()).groupBy("session_key", number)
             .agg(F.min("page_name").alias("page_name")).groupBy("session_key")
             .agg(F.count(F.lit(1)).alias("pages"), F.min_by("page_name", number).alias("entry_page_name"),
                  F.max_by("page_name", number).alias("exit_page_name")))
    searched = searches.groupBy("session_key").agg(F.count_distinct(number).alias("searches"))
    viewed = (pageviews.filter(F.col("page_template") == PRODUCT_TEMPLATE)
              .groupBy("session_key").agg(F.count_distinct("product").alias("products_viewed")))
    carted = (clicks.filter(F.col("session_link_click_name").startswith(CART_CLICK_PREFIX)).distinct()
              .groupBy("session_key").agg(F.count(F.lit(1)).alias("cart_clicks")))
    amount = F.col("enterprise_demand_net_amt") * F.col("customer_demand_line_qty")
    ordered = (lines.distinct().groupBy("session_key", "order_id").agg(F.sum(amount).alias("_demand"))
               .groupBy("session_key").agg(F.count("order_id").alias("orders"), F.sum("_demand").alias("demand")))
    facts = visits
    for part in (pages, searched, viewed, carted, ordered):
        facts = facts.join(part, "session_key", "left")

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).alias(name)

    return facts.select("session_key", *stored, count("pages"), "entry_page_name", "exit_page_name",
                        count("searches"), count("products_viewed"), count("cart_clicks"), count("orders"),
                        F.coalesce("demand", F.lit(0)).cast("decimal(38,2)").alias("demand"))


def rows_of_unknown_sessions(sessions: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose session the session table lacks: source_table, session_key and the row as JSON."""
    known = sessions.select("session_key").distinct()
    found = None
    for name, table in tables.items():
        # Hardly any row is left after the anti-join, so repeats are dropped behind it.
        rows = (table.join(known, "session_key", "left_anti").distinct()
                .select(F.lit(name).alias("source_table"), "session_key",
                        F.to_json(F.struct(*table.columns)).alias("row")))
        found = rows if found is None else found.unionByName(rows)
    return found


def search_term_conversion(searches: DataFrame, pageviews: DataFrame, lines: DataFrame,
                           win: DateWindow) -> DataFrame:
    """Per search day and normalised term: how many searching sessions went on to a
    listed product's page next, and how many ordered a listed product later in
    the same session.

    A search is a distinct (session, visit page, page key) of the search
    table in ``win``; its listing comes from the page view at that position.
    The product opened next and the session's last order time are looked up
    first, so a listing is compared where it is read and moves only once.
    Only listings that an order followed are split into products, which are
    then looked up among the session's orders.
    """
    position = ["session_key", "clickstream_visit_page_num", "page_name_key"]
    s = (searches.filter(win.keys("session_search_date_key"))
         .select(*position, "session_search_date_key",
                 normalized_term("navigation_search_term").alias("search_term"))
         .distinct())
    opened = (pageviews.filter(F.col("page_template") == PRODUCT_TEMPLATE)
              .groupBy("session_key",
                       (F.col("clickstream_visit_page_num") - 1).alias("clickstream_visit_page_num"))
              .agg(F.collect_set("product").alias("_opened")))
    orders = (lines.groupBy("session_key", F.col("product").alias("_product"))
              .agg(F.max("order_datetime").alias("_ordered_at")))
    last_order = lines.groupBy("session_key").agg(F.max("order_datetime").alias("_last_order"))
    # Only views that list products can lead to a click-through or an order;
    # a search whose view is dropped here still counts, with neither.
    views = (pageviews.filter(F.col("product_list").isNotNull())
             .select(*position, "product_list", "session_pageview_datetime"))
    products = F.array_distinct(F.transform(F.split("product_list", ","), lambda e: entry_product(e)))
    followed = F.col("_last_order") >= F.col("session_pageview_datetime")
    listed = (s.join(opened, ["session_key", "clickstream_visit_page_num"], "left")
              .join(last_order, "session_key", "left")
              .join(views, position, "left")
              .withColumn("_listed", F.when(F.col("_opened").isNotNull() | followed, products))
              .select(*s.columns, "session_pageview_datetime",
                      F.arrays_overlap("_listed", "_opened").cast("int").alias("_clicked"),
                      F.explode_outer(F.when(followed, F.col("_listed"))).alias("_product")))
    marked = (listed.join(orders, ["session_key", "_product"], "left")
              .withColumn("_ordered", (F.col("_ordered_at") >= F.col("session_pageview_datetime"))
                          .cast("int")))
    per_search = marked.groupBy(*s.columns).agg(F.max("_clicked").alias("clicked"),
                                                F.max("_ordered").alias("ordered"))
    # One row per session and term makes counting rows the same as counting sessions.
    per_session = (per_search.groupBy("session_search_date_key", "search_term", "session_key")
                   .agg(F.count(F.lit(1)).alias("searches"), F.max("clicked").alias("clicked"),
                        F.max("ordered").alias("ordered")))
    return (per_session.groupBy("session_search_date_key", "search_term")
            .agg(F.sum("searches").alias("searches"),
                 F.count("session_key").alias("sessions"),
                 F.count_if(F.col("clicked") == 1).alias("click_sessions"),
                 F.count_if(F.col("ordered") == 1).alias("order_sessions"))
            .withColumn("click_rate", F.col("click_sessions") / F.col("sessions"))
            .withColumn("order_rate", F.col("order_sessions") / F.col("sessions")))

"""Price-book operators: daily as-of price, change log, validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhead.functions.dates import DateWindow
from trailhead.functions.pricing import price_type

PRICE_KEY = ("sku", "sku_status_desc")


def daily_price_asof(prices: DataFrame, win: DateWindow) -> DataFrame:
    """The price in force at the end of each day of ``win`` per SKU and status.

    A row applies on day d when it starts by d's last instant
    (23:59:59.999999) and does not end before it (a null end is open).  Each
    row is expanded only to the days of ``win`` it applies to, so the work
    is bounded by SKUs x days, and the latest start wins (then the latest
    end, an open end latest) in a partially aggregated ``max`` over a struct.
    """
    first = F.to_date("eff_start_datetime")
    last_closed = F.date_sub(F.to_date(F.col("eff_end_datetime") + F.expr("INTERVAL 1 MICROSECOND")), 1)
    last = F.when(F.col("eff_end_datetime").isNull(), F.lit(win.end)).otherwise(last_closed)
    lo = F.greatest(first, F.lit(win.start))
    hi = F.least(last, F.lit(win.end))
    days = (prices.withColumn("_lo", lo).withColumn("_hi", hi).filter(F.col("_lo") <= F.col("_hi"))
            .withColumn("price_date", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY")))))
    pick = F.max(F.struct(F.col("eff_start_datetime").alias("s"),
                          F.col("eff_end_datetime").isNull().cast("int").alias("open"),
                          F.col("eff_end_datetime").alias("e"),
                          F.col("current_corp_price").alias("price"),
                          F.col("product").alias("product")))
    return (days.groupBy(*PRICE_KEY, "price_date").agg(pick.alias("_p"))
            .select(*PRICE_KEY, "price_date", F.col("_p.product").alias("product"),
                    F.col("_p.price").alias("current_corp_price"),
                    price_type("_p.price").alias("price_type")))


def price_changes(prices: DataFrame) -> DataFrame:
    """Each change of a SKU's price from one price-book interval to the next.

    Intervals of a SKU and status are ordered by start, then end (open last);
    two missing prices are equal, a missing and a present price differ.
    """
    w = Window.partitionBy(*PRICE_KEY).orderBy(
        F.col("eff_start_datetime"), F.col("eff_end_datetime").asc_nulls_last(),
        F.col("current_corp_price").asc_nulls_first())
    prev = F.lag(F.struct(F.col("current_corp_price").alias("p"))).over(w)
    x = prices.withColumn("_prev", prev).filter(
        F.col("_prev").isNotNull() & ~F.col("_prev.p").eqNullSafe(F.col("current_corp_price")))
    old = F.col("_prev.p").cast("double")
    new = F.col("current_corp_price").cast("double")
    return x.select(*PRICE_KEY, F.col("eff_start_datetime").alias("changed_at"),
                    F.col("_prev.p").alias("old_price"), F.col("current_corp_price").alias("new_price"),
                    F.when(old != 0, (new - old) / old * 100).alias("change_pct"),
                    price_type("current_corp_price").alias("price_type"))


def price_rejection_reason() -> Column:
    return (F.when(F.col("current_corp_price").isNull(), F.lit("missing price"))
            .when(F.col("current_corp_price") <= 0, F.lit("non-positive price"))
            .when(F.col("eff_end_datetime") < F.col("eff_start_datetime"),
                  F.lit("ends before it starts")))


def overlap_counts(usable: DataFrame) -> DataFrame:
    """Add ``overlap_count``: other rows of the same SKU and status whose
    interval shares an instant with this one (ends inclusive, null end open).

    Counted with a sweep instead of a self-join: row i overlaps row j when
    ``s_j <= e_i`` and not ``e_j < s_i``, so
    ``overlap = #{s_j <= e_i} - #{e_j < s_i} - 1``.  Both counts are running
    sums over one time-ordered stream of start, end and query events per
    SKU, linear in the SKU's rows instead of quadratic.
    """
    cols = usable.columns
    row = F.struct(*[F.col(c) for c in cols]).alias("_row")
    s, e = F.col("eff_start_datetime"), F.col("eff_end_datetime")
    # Event ranks at one instant: starts, start queries, end queries, ends.
    base = usable.select(*PRICE_KEY, row, s.alias("_s"), e.alias("_e"))
    start_ev = base.select(*PRICE_KEY, F.col("_s").alias("_t"), F.lit(0).alias("_k"),
                           F.lit(None).cast(base.schema["_row"].dataType).alias("_row"))
    start_q = base.select(*PRICE_KEY, F.col("_s").alias("_t"), F.lit(1).alias("_k"), "_row")
    end_q = base.filter(F.col("_e").isNotNull()).select(
        *PRICE_KEY, F.col("_e").alias("_t"), F.lit(2).alias("_k"), "_row")
    end_ev = base.filter(F.col("_e").isNotNull()).select(
        *PRICE_KEY, F.col("_e").alias("_t"), F.lit(3).alias("_k"),
        F.lit(None).cast(base.schema["_row"].dataType).alias("_row"))
    stream = start_ev.unionByName(start_q).unionByName(end_q).unionByName(end_ev)
    run = (Window.partitionBy(*PRICE_KEY).orderBy("_t", "_k")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stream = (stream
              .withColumn("_starts", F.sum((F.col("_k") == 0).cast("long")).over(run))
              .withColumn("_ends", F.sum((F.col("_k") == 3).cast("long")).over(run))
              .withColumn("_total", F.sum((F.col("_k") == 0).cast("long"))
                          .over(Window.partitionBy(*PRICE_KEY))))
    queries = stream.filter(F.col("_k").isin(1, 2))
    per_row = queries.groupBy("_row").agg(
        F.max(F.when(F.col("_k") == 2, F.col("_starts"))).alias("_a"),
        F.max(F.when(F.col("_k") == 1, F.col("_ends"))).alias("_b"),
        F.max("_total").alias("_n"))
    return per_row.select("_row.*", (F.coalesce("_a", "_n") - F.col("_b") - 1).alias("overlap_count"))


def validate_price_book(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the price book into usable rows (with overlap counts) and rejects.

    Usable: a positive price and an end that is open or not before the start.
    Rejected rows keep their columns and get a ``reason``.
    """
    reason = price_rejection_reason()
    usable = prices.filter(reason.isNull())
    rejected = prices.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return overlap_counts(usable), rejected

"""Experiment read-outs: arm summary, conversion lift, sample ratio, revenue test.

All per-visitor work (post-exposure lines, per-visitor demand) is a Spark
aggregation; the statistics are then computed on the one-row summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhead.functions.dates import DateWindow
from trailhead.functions.stats import chi_square_1df_upper, normal_two_sided_p, student_two_sided_p
from trailhead.operators.experiment import MONEY_SUM, known_arm

CONTROL, TEST = "CONTROL", "TEST"
Z_95 = 1.959964
SRM_ALPHA = 0.001


def _line_demand() -> Column:
    return F.col("enterprise_demand_net_amt") * F.col("customer_demand_line_qty")


def post_exposure_lines(cohort: DataFrame, lines: DataFrame, win: DateWindow) -> DataFrame:
    """Distinct order lines of known-arm cohort visitors at or after first exposure."""
    c = known_arm(cohort).select(F.col("visitor_key").alias("_cv"), "experience",
                                 "first_test_date_time")
    return (lines.filter(win.keys("order_date_key")).distinct()
            .join(c, (F.col("visitor_key") == F.col("_cv"))
                  & (F.col("order_datetime") >= F.col("first_test_date_time")))
            .drop("_cv"))


def arm_summary(cohort: DataFrame, search_views: DataFrame, lines: DataFrame,
                win: DateWindow) -> DataFrame:
    """Per arm: cohort visitors, searchers, buyers, demand and conversion rate."""
    known = known_arm(cohort)
    visitors = known.groupBy("experience").agg(F.count_distinct("visitor_key").alias("visitors"))
    searchers = (search_views.filter(F.col("experience").isNotNull()).groupBy("experience")
                 .agg(F.count_distinct("visitor_key").alias("searchers")))
    buyers = (post_exposure_lines(cohort, lines, win).groupBy("experience")
              .agg(F.count_distinct("visitor_key").alias("buyers"),
                   F.sum(_line_demand()).alias("demand")))
    j = visitors.join(searchers, "experience", "left").join(buyers, "experience", "left")
    return j.select(
        "experience", "visitors",
        F.coalesce("searchers", F.lit(0)).cast("bigint").alias("searchers"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce(F.col("demand"), F.lit(0)).cast(MONEY_SUM).alias("demand"),
        F.try_divide(F.coalesce(buyers["buyers"], F.lit(0)).cast("double"), F.col("visitors"))
        .alias("conversion_rate"))


def _arm(column: str, arm: str) -> Column:
    return F.sum(F.when(F.col("experience") == arm, F.col(column)))


def conversion_lift(summary: DataFrame) -> DataFrame:
    """Test versus control conversion: pooled two-proportion z test, 95% interval."""
    s = summary.agg(
        F.coalesce(_arm("visitors", CONTROL), F.lit(0)).cast("bigint").alias("control_visitors"),
        F.coalesce(_arm("buyers", CONTROL), F.lit(0)).cast("bigint").alias("control_buyers"),
        F.coalesce(_arm("visitors", TEST), F.lit(0)).cast("bigint").alias("test_visitors"),
        F.coalesce(_arm("buyers", TEST), F.lit(0)).cast("bigint").alias("test_buyers"))
    nc, bc = F.col("control_visitors").cast("double"), F.col("control_buyers").cast("double")
    nt, bt = F.col("test_visitors").cast("double"), F.col("test_buyers").cast("double")
    s = (s.withColumn("control_rate", F.try_divide(bc, nc))
         .withColumn("test_rate", F.try_divide(bt, nt)))
    pc, pt = F.col("control_rate"), F.col("test_rate")
    pooled = F.try_divide(bc + bt, nc + nt)
    root = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), nc) + F.try_divide(F.lit(1.0), nt)))
    spread = F.sqrt(F.try_divide(pc * (1 - pc), nc) + F.try_divide(pt * (1 - pt), nt))
    s = (s.withColumn("diff", pt - pc)
         .withColumn("lift", F.when(pc != 0, pt / pc - 1))
         .withColumn("z", F.when(root > 0, F.col("diff") / root))
         .withColumn("_spread", spread))
    return s.select("control_visitors", "control_buyers", "test_visitors", "test_buyers",
                    "control_rate", "test_rate", "diff", "lift", "z",
                    normal_two_sided_p("z").alias("p_value"),
                    (F.col("diff") - Z_95 * F.col("_spread")).alias("ci_low"),
                    (F.col("diff") + Z_95 * F.col("_spread")).alias("ci_high"))


def sample_ratio_check(cohort: DataFrame) -> DataFrame:
    """Chi-square test of the cohort's arm split against 50/50."""
    s = cohort.agg(
        F.count_distinct(F.when(F.col("experience") == CONTROL, F.col("visitor_key")))
        .alias("control_visitors"),
        F.count_distinct(F.when(F.col("experience") == TEST, F.col("visitor_key")))
        .alias("test_visitors"))
    c, t = F.col("control_visitors").cast("double"), F.col("test_visitors").cast("double")
    e = (c + t) / 2
    s = (s.withColumn("test_share", F.try_divide(t, c + t))
         .withColumn("chi_square", F.try_divide((c - e) * (c - e) + (t - e) * (t - e), e)))
    return (s.withColumn("p_value", chi_square_1df_upper("chi_square"))
            .withColumn("mismatch", F.col("p_value") < SRM_ALPHA))


def daily_exposures(cohort: DataFrame) -> DataFrame:
    """Newly exposed known-arm visitors per day and arm, with running totals."""
    daily = (known_arm(cohort)
             .groupBy(F.to_date("first_test_date_time").alias("exposure_date"), "experience")
             .agg(F.count_distinct("visitor_key").alias("new_visitors")))
    w = (Window.partitionBy("experience").orderBy("exposure_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_visitors", F.sum("new_visitors").over(w))


def revenue_per_visitor_test(cohort: DataFrame, lines: DataFrame, win: DateWindow) -> DataFrame:
    """Welch's t test of post-exposure demand per cohort visitor, test versus control."""
    per_visitor = (post_exposure_lines(cohort, lines, win).groupBy("visitor_key")
                   .agg(F.sum(_line_demand()).alias("_x")))
    x = (known_arm(cohort).select("visitor_key", "experience").distinct()
         .join(per_visitor, "visitor_key", "left")
         .withColumn("_x", F.coalesce(F.col("_x").cast("double"), F.lit(0.0))))
    arms = x.groupBy("experience").agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("mean"),
                                       F.var_samp("_x").alias("var"))
    s = arms.agg(
        F.coalesce(_arm("n", CONTROL), F.lit(0)).cast("bigint").alias("control_n"),
        _arm("mean", CONTROL).alias("control_mean"), _arm("var", CONTROL).alias("control_var"),
        F.coalesce(_arm("n", TEST), F.lit(0)).cast("bigint").alias("test_n"),
        _arm("mean", TEST).alias("test_mean"), _arm("var", TEST).alias("test_var"))
    qc = F.try_divide(F.col("control_var"), F.col("control_n").cast("double"))
    qt = F.try_divide(F.col("test_var"), F.col("test_n").cast("double"))
    df_den = (F.try_divide(qc * qc, F.col("control_n") - 1.0)
              + F.try_divide(qt * qt, F.col("test_n") - 1.0))
    s = (s.withColumn("diff", F.col("test_mean") - F.col("control_mean"))
         .withColumn("se", F.sqrt(qc + qt))
         .withColumn("t", F.try_divide(F.col("diff"), F.col("se")))
         .withColumn("df", F.try_divide((qc + qt) * (qc + qt), df_den)))
    return s.withColumn("p_value", student_two_sided_p("t", "df"))


def bot_exposure_share(cohort: DataFrame, sessions: DataFrame, win: DateWindow) -> DataFrame:
    """Share of each arm's cohort visitors with a bot session in ``win``."""
    bots = (sessions.filter((F.col("session_bot_flag") == 1) & win.dates("session_start_date"))
            .select("visitor_key").distinct().withColumn("_bot", F.lit(1)))
    j = known_arm(cohort).join(bots, "visitor_key", "left")
    return (j.groupBy("experience")
            .agg(F.count_distinct("visitor_key").alias("visitors"),
                 F.count_distinct(F.when(F.col("_bot") == 1, F.col("visitor_key")))
                 .alias("bot_visitors"))
            .withColumn("bot_share", F.try_divide(F.col("bot_visitors").cast("double"),
                                                  F.col("visitors"))))

"""Experiment statistics against direct Python computations."""

import math

import pytest
from pyspark.sql import functions as F

from trailhead.functions.stats import normal_two_sided_py, student_two_sided_py
from trailhead.plans import catalog

from conftest import sf_dir


def test_tail_probabilities_known_values():
    assert normal_two_sided_py(1.959964) == pytest.approx(0.05, abs=1e-6)
    assert normal_two_sided_py(0.0) == pytest.approx(1.0)
    # Student t, two-sided: t = 2.228 at 10 df is the 5% point; t = 1 at 1 df gives 0.5.
    assert student_two_sided_py(2.228139, 10) == pytest.approx(0.05, abs=1e-6)
    assert student_two_sided_py(1.0, 1) == pytest.approx(0.5, abs=1e-12)
    assert student_two_sided_py(3.0, 1e7) == pytest.approx(normal_two_sided_py(3.0), rel=1e-5)


@pytest.fixture(scope="module")
def root():
    return sf_dir("sf0.01")


def test_conversion_lift_formulas(spark, root):
    arms = {r["experience"]: r for r in catalog.experiment_arm_summary(spark, root).collect()}
    lift = catalog.experiment_conversion_lift(spark, root).first()
    nc, bc = arms["CONTROL"]["visitors"], arms["CONTROL"]["buyers"]
    nt, bt = arms["TEST"]["visitors"], arms["TEST"]["buyers"]
    pc, pt = bc / nc, bt / nt
    p = (bc + bt) / (nc + nt)
    z = (pt - pc) / math.sqrt(p * (1 - p) * (1 / nc + 1 / nt))
    half = 1.959964 * math.sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt)
    assert (lift["control_visitors"], lift["control_buyers"], lift["test_visitors"],
            lift["test_buyers"]) == (nc, bc, nt, bt)
    assert lift["diff"] == pytest.approx(pt - pc)
    assert lift["lift"] == pytest.approx(pt / pc - 1)
    assert lift["z"] == pytest.approx(z)
    assert lift["p_value"] == pytest.approx(2 * (1 - 0.5 * (1 + math.erf(abs(z) / math.sqrt(2)))))
    assert lift["ci_low"] == pytest.approx(pt - pc - half)
    assert lift["ci_high"] == pytest.approx(pt - pc + half)


def test_sample_ratio_check(spark, root):
    cohort = catalog.single_arm_cohort(spark, root)
    c = cohort.filter(F.col("experience") == "CONTROL").select("visitor_key").distinct().count()
    t = cohort.filter(F.col("experience") == "TEST").select("visitor_key").distinct().count()
    row = catalog.experiment_sample_ratio_check(spark, root).first()
    e = (c + t) / 2
    chi = ((c - e) ** 2 + (t - e) ** 2) / e
    assert (row["control_visitors"], row["test_visitors"]) == (c, t)
    assert row["chi_square"] == pytest.approx(chi)
    assert row["p_value"] == pytest.approx(math.erfc(math.sqrt(chi / 2)))
    assert row["mismatch"] == (row["p_value"] < 0.001)


def test_revenue_welch_test(spark, root):
    cohort = catalog.single_arm_cohort(spark, root).filter(F.col("experience").isNotNull())
    lines = spark.read.parquet(f"{root}/digital_demand.parquet").distinct().filter(
        F.col("order_date_key").between(20250209, 20250224))
    arm_of = {r["visitor_key"]: (r["experience"], r["first_test_date_time"]) for r in cohort.collect()}
    demand = {v: 0.0 for v in arm_of}
    for r in lines.collect():
        if r["visitor_key"] in arm_of and r["order_datetime"] >= arm_of[r["visitor_key"]][1]:
            demand[r["visitor_key"]] += float(r["enterprise_demand_net_amt"]) * r["customer_demand_line_qty"]
    xs = {a: [demand[v] for v, (arm, _) in arm_of.items() if arm == a] for a in ("CONTROL", "TEST")}

    def mean_var(x):
        m = sum(x) / len(x)
        return m, sum((v - m) ** 2 for v in x) / (len(x) - 1)
    (mc, vc), (mt, vt) = mean_var(xs["CONTROL"]), mean_var(xs["TEST"])
    nc, nt = len(xs["CONTROL"]), len(xs["TEST"])
    se = math.sqrt(vc / nc + vt / nt)
    t = (mt - mc) / se
    df = (vc / nc + vt / nt) ** 2 / ((vc / nc) ** 2 / (nc - 1) + (vt / nt) ** 2 / (nt - 1))
    row = catalog.experiment_revenue_per_visitor_test(spark, root).first()
    assert (row["control_n"], row["test_n"]) == (nc, nt)
    assert row["control_mean"] == pytest.approx(mc)
    assert row["test_var"] == pytest.approx(vt)
    assert row["t"] == pytest.approx(t)
    assert row["df"] == pytest.approx(df)
    assert row["p_value"] == pytest.approx(student_two_sided_py(t, df))


def test_funnel_by_arm_sums_the_visitor_report(spark, root):
    funnel = catalog.experiment_funnel_report(spark, root)
    rolled = catalog.experiment_funnel_by_arm(spark, root)
    f = funnel.agg(F.sum("pdp_count"), F.sum("atc_count"), F.sum("ordered_product_count"),
                   F.sum("demand")).first()
    r = rolled.agg(F.sum("products_viewed"), F.sum("products_carted"),
                   F.sum("products_ordered"), F.sum("demand")).first()
    assert tuple(f)[:3] == tuple(r)[:3]
    assert (f[3] or 0) == r[3]
    per_arm = {(x["experience"], x["navigation_category_type"]): x["visitors"]
               for x in rolled.collect()}
    for (arm, cat), n in per_arm.items():
        cond = F.col("experience").eqNullSafe(arm) & F.col("navigation_category_type").eqNullSafe(cat)
        assert funnel.filter(cond).select("visitor_key").distinct().count() == n
    assert rolled.filter(F.col("products_carted") > F.col("products_viewed")).count() == 0

"""Operators honour their parameters (windows, categories, slot counts)."""

from pyspark.sql import functions as F

from trailhead.functions.dates import DateWindow
from trailhead.operators import experiment as ex
from trailhead.operators import merchandising as mx
from trailhead.sources.tables import Tables

from conftest import sf_dir


def test_windows_and_categories(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    full = DateWindow.of("2025-01-05", "2025-03-29")
    first_week = DateWindow.of("2025-01-05", "2025-01-11")
    plain = mx.first_search_per_session(t.session_search, full)
    week = mx.first_search_per_session(t.session_search, first_week)
    assert week.count() < plain.count()
    assert week.filter(~F.col("session_search_date_key").between(20250105, 20250111)).count() == 0
    wider = mx.first_search_per_session(t.session_search, full, categories=("cat", "query"),
                                        template=None)
    assert wider.count() > plain.count()
    typed = mx.first_search_per_session(t.session_search, full, categories=("cat", "query"),
                                        template=None, typed_term_off_navigation=True)
    typed_off_nav = typed.filter(F.col("search_type") != "nav_search")
    typed_terms = {r[0] for r in t.session_search.select("user_search_term").distinct().collect()}
    assert typed_off_nav.count() > 0
    assert {r[0] for r in typed_off_nav.select("search_term").distinct().collect()} <= typed_terms


def test_slot_cut(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    win = DateWindow.of("2025-01-05", "2025-03-29")
    firsts = mx.first_search_per_session(t.session_search, win)
    cut = mx.result_slots(t.session_pageview, firsts, win, max_slot=12)
    assert cut.agg(F.max("search_slot_number")).first()[0] == 12
    whole = mx.result_slots(t.session_pageview, firsts, win)
    assert whole.filter(F.col("search_slot_number") <= 12).count() == cut.count()


def test_experiment_window_moves_the_cohort(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    valid = ex.valid_hits(t.hit_data)
    early = ex.first_exposure(valid, DateWindow.of("2025-02-09", "2025-02-12"))
    whole = ex.first_exposure(valid, DateWindow.of("2025-02-09", "2025-02-24"))
    assert 0 < early.count() <= whole.count()
    assert early.filter(F.col("first_test_date_time") >= "2025-02-14").count() == 0

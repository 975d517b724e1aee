"""Streaming jobs resume from their checkpoint without loss or double counting."""

import datetime as dt
import os
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from trailhead.plans.oracles import reference_sql
from trailhead.sources.tables import Tables
from trailhead.streaming import jobs as streams
from trailhead.streaming.changes import read_latest, write_changes

from compare import assert_same_rows, duckdb_rows
from conftest import sf_dir
from frames import frame

ROOT = sf_dir("sf0.01")


def _deliver(table, folder, part, rows):
    pq.write_table(rows, os.path.join(folder, f"{table}-{part}.parquet"))


def _run(spark, name, source, work):
    if name == "cart_clicks_stream":
        return streams.run_cart_clicks(spark, source, work)
    if name == "session_revenue_stream":
        return streams.run_session_revenue(spark, source, work)
    if name == "experiment_exposure_stream":
        return streams.run_first_exposures(spark, source, work)
    return streams.run_search_term_hourly(spark, source, Tables(spark, ROOT).session_pageview, work)


CASES = {
    "cart_clicks_stream": "session_link_click",
    "session_revenue_stream": "digital_demand",
    "experiment_exposure_stream": "hit_data",
    "search_term_hourly_stream": "session_search",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_restart_gives_batch_result(spark, scratch, name):
    table = CASES[name]
    rows = pq.read_table(os.path.join(ROOT, f"{table}.parquet"))
    half = rows.num_rows // 2
    source = os.path.join(scratch, "in")
    work = os.path.join(scratch, "work")
    os.makedirs(source)
    # Second half arrives first: arrival order must not matter.
    _deliver(table, source, "a", rows.slice(half))
    _run(spark, name, source, work)
    _deliver(table, source, "b", rows.slice(0, half))
    _deliver(table, source, "c", rows.slice(0, min(half, 200)))   # a repeated delivery
    result = _run(spark, name, source, work)
    names, want = duckdb_rows(ROOT, reference_sql(name))
    assert_same_rows(result, names, want)
    # A restart with nothing new changes nothing.
    assert_same_rows(_run(spark, name, source, work), names, want)


def test_a_batch_writes_only_the_sessions_it_changes(spark, scratch):
    source, work = f"{scratch}/in", f"{scratch}/work"
    at = dt.datetime(2025, 2, 10)

    def deliver(part, *lines):
        rows = [{"order_id": i, "session_key": s, "order_datetime": at + dt.timedelta(i), "enterprise_demand_net_amt": D("2.50"),
                 "customer_demand_line_qty": 2} for i, s in lines]
        frame(spark, "digital_demand", rows).coalesce(1).write.parquet(f"{source}/digital_demand-{part}.parquet")
        return sorted(tuple(r) for r in streams.run_session_revenue(spark, source, work).collect())

    one = (1, 1, D("5.00"), at + dt.timedelta(1), at + dt.timedelta(1))
    assert deliver("a", (1, 1), (2, 2)) == [one, (2, 1, D("5.00"), at + dt.timedelta(2), at + dt.timedelta(2))]
    assert deliver("b", (3, 2), (2, 2)) == [one, (2, 2, D("10.00"), at + dt.timedelta(2), at + dt.timedelta(3))]
    batches = [os.path.join(work, "result", "changed", d) for d in sorted(os.listdir(f"{work}/result/changed"))]
    written = [sorted(r.session_key for r in spark.read.parquet(b).collect()) for b in batches]
    assert [w for w in written if w] == [[1, 2], [2]]


def test_newest_rows_survive_merges_stops_and_repeats(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame(rows, "key int, n int")

    def latest():
        return {r.key: r.n for r in read_latest(spark, scratch, batch((0, 0)).schema, ["key"]).collect()}

    assert latest() == {}
    steps = [[(1, 1), (None, 1)], [(2, 1)], [(1, 2)], [(2, None)], [(3, 1)]]
    for i, rows in enumerate(steps):
        write_changes(batch(*rows), i, ["key"], scratch, merge_every=2)
    assert sorted(os.listdir(f"{scratch}/merged")) == ["batch=1", "batch=3"]
    want = {None: 1, 1: 2, 2: None, 3: 1}
    assert latest() == want
    write_changes(batch((2, None)), 3, ["key"], scratch, merge_every=2)      # repeated after a stop
    assert latest() == want
    # A batch that stopped before its commit: its folder lacks the marker file.
    batch((1, 9)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/changed/batch=5")
    assert latest() == want

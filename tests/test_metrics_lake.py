import datetime as dt
import json
import os

import pytest
from rillet.operators import  lake
from rillet.plans import messages as M
from rillet.sources.tables import read_table, table_path
from tests import oracles as O


def tdir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


def _walk(snaps, table, sid):
    depth, records, root, truncated, cur = 0, 0, None, False, sid
    while cur is not None:
        s = snaps.get((table, cur))
        if s is None:
            truncated = True
            break
        depth += 1
        records += s["added_records"] or 0
        root = cur
        cur = s["parent_id"]
    return depth, records, root, truncated


def test_lineage_publish_history(spark, scale):
    snaps_rows = O.rows(table_path(tdir(scale), "lake_snapshots"))
    refs_rows = O.rows(table_path(tdir(scale), "lake_refs"))
    snaps = {(s["table_name"], s["snapshot_id"]): s for s in snaps_rows}
    snaps_df = read_table(spark, tdir(scale), "lake_snapshots")
    refs_df = read_table(spark, tdir(scale), "lake_refs")
    got = {(r.table_name, r.ref_name): (r.depth, r.records, r.root, r.truncated) for r in lake.branch_lineage(snaps_df, refs_df).collect()}
    exp = {(r["table_name"], r["ref_name"]): _walk(snaps, r["table_name"], r["snapshot_id"]) for r in refs_rows}
    assert got == exp

    def line(table, sid):
        out, cur = [], sid
        while cur is not None and (table, cur) in snaps:
            out.append(cur)
            cur = snaps[(table, cur)]["parent_id"]
        return out

    heads = {}
    for r in refs_rows:
        if r["ref_type"] == "branch":
            heads.setdefault(r["table_name"], {})[r["ref_name"]] = r["snapshot_id"]
    exp_pub = {}
    for t, h in heads.items():
        if "main" in h and "staging" in h:
            can = h["main"] == h["staging"] or h["main"] in line(t, h["staging"])
            exp_pub[t] = (h["main"], h["staging"], can, h["staging"] if can else h["main"])
    got_pub = {r.table_name: (r.main_before, r.staging_head, r.can_publish, r.main_after) for r in lake.publish_check(snaps_df, refs_df).collect()}
    assert got_pub == exp_pub

    counts = {}
    for s in snaps_rows:
        counts[s["table_name"]] = counts.get(s["table_name"], 0) + 1
    got_h = {(r.table_name, r.ref_name): (r.head_committed_at, r.commits) for r in lake.table_history(snaps_df, refs_df).collect()}
    for r in refs_rows:
        s = snaps.get((r["table_name"], r["snapshot_id"]))
        ts = None if s is None else s["committed_at"].replace(tzinfo=None)
        assert got_h[(r["table_name"], r["ref_name"])] == (ts, counts.get(r["table_name"], 0))


def test_per_second_and_delivery_metrics(spark, scale):
    src = O.rows(table_path(tdir(scale), "topic_records"), "message")
    stats = {}
    for r in src:
        d = O.decode(r["value"], [("message", "string"), ("created_at", "long")])
        ms = d["created_at"]
        sec = None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ms // 1000)
        chars, n = stats.get(sec, (None, 0))
        if d["message"] is not None:
            chars = (chars or 0) + len(d["message"])
        stats[sec] = (chars, n + 1)
    got = {r.window_start: (r.total_characters, r.total_messages) for r in M.per_second_stats(spark, tdir(scale)).collect()}
    assert got == stats

    deliveries = {}
    for r in src:
        e = O.decode(r["value"], [("event_id", "string")])["event_id"]
        if e is not None:
            deliveries.setdefault(e, {})[(r["partition"], r["offset"])] = r["timestamp"].replace(tzinfo=None)
    exp = {e: (len(d), min(d.values()), max(d.values())) for e, d in deliveries.items() if len(d) >= 2}
    got = {r.event_id: (r.deliveries, r.first_seen, r.last_seen) for r in M.redelivered_events(spark, tdir(scale)).collect()}
    assert got == exp

    allrows = O.rows(table_path(tdir(scale), "topic_records"))
    spans = {}
    for r in allrows:
        lo, hi = spans.get((r["topic"], r["partition"]), (r["offset"], r["offset"]))
        spans[(r["topic"], r["partition"])] = (min(lo, r["offset"]), max(hi, r["offset"]))
    depth = {t: sum(h + 1 - l for (tt, _), (l, h) in spans.items() if tt == t) for t in ("message", "cdc", "lines", "emotions")}
    got = {r.topic: r.depth for r in M.topic_depth(spark, tdir(scale)).collect()}
    assert got == depth

    uniq = {(r["partition"], r["offset"]): r for r in src}
    top = sorted(uniq.values(), key=lambda r: (r["timestamp"], r["partition"], r["offset"]), reverse=True)[:5]
    got = [(r.partition, r.offset) for r in M.tail_rows(spark, tdir(scale)).collect()]
    assert got == [(r["partition"], r["offset"]) for r in top]


def test_arrival_delay_against_exact_ranks(spark):
    src = O.rows(table_path(tdir("sf0.01"), "topic_records"), "message")
    per_hour = {}
    for r in src:
        ms = O.decode(r["value"], [("created_at", "long")])["created_at"]
        if ms is None:
            continue
        ts = r["timestamp"].replace(tzinfo=None)
        rec_ms = int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        hour = ts.replace(minute=0, second=0, microsecond=0)
        per_hour.setdefault(hour, []).append((rec_ms - ms) / 1000.0)
    got = {r.hour: r for r in M.arrival_delay(spark, tdir("sf0.01")).collect()}
    assert set(got) == set(per_hour)
    for hour, delays in per_hour.items():
        g, ds = got[hour], sorted(delays)
        assert g.records == len(ds) and g.max_delay == ds[-1]
        assert g.late_records == sum(d > 60 for d in ds)
        for q, v in ((0.5, g.p50_delay), (0.95, g.p95_delay), (0.99, g.p99_delay)):
            assert v in ds
            first, last = ds.index(v), len(ds) - 1 - ds[::-1].index(v)
            target, tol = q * (len(ds) - 1), max(2, 0.01 * len(ds))
            assert first - tol <= target <= last + tol


def test_approx_distinct_within_five_percent(spark):
    src = O.rows(table_path(tdir("sf0.01"), "topic_records"), "message")
    ids = {}
    for r in src:
        e = O.decode(r["value"], [("event_id", "string")])["event_id"]
        if e is not None:
            ids.setdefault(r["timestamp"].replace(tzinfo=None, minute=0, second=0, microsecond=0), set()).add(e)
    got = {r.hour: r.distinct_events for r in M.approx_distinct_events(spark, tdir("sf0.01")).collect()}
    assert set(got) == set(ids)
    for h, s in ids.items():
        assert abs(got[h] - len(s)) <= 0.05 * len(s)

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rillet.operators import payloads
from rillet.plans import jobs as PJ
from rillet.plans import lake as PL
from rillet.plans import messages as PM
from rillet.plans import topics as PT
from rillet.sources.tables import read_table
from tests import oracles as O


def tdir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def naive(ts):
    return None if ts is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def iso(s):
    if not isinstance(s, str):
        return None
    t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    return naive(t) if t.tzinfo else t


def test_encode_json_keeps_nulls_and_instants(spark):
    rows = {r.event_id: r for r in read_table(spark, tdir("odd"), "keyed_rows").collect()}
    for r in PM.encode_json(spark, tdir("odd")).collect():
        obj = json.loads(r.value)
        src = rows[r.event_id]
        assert set(obj) == {"event_id", "origin_id", "message", "created_at", "inserted_at", "updated_at"}
        for c in ("origin_id", "message"):
            assert obj[c] == getattr(src, c)
        for c in ("created_at", "inserted_at", "updated_at"):
            want = getattr(src, c)
            assert (obj[c] is None) == (want is None)
            if want is not None:
                assert naive(dt.datetime.fromisoformat(obj[c])) == want


def test_wrap_messages_laws(spark):
    df = PM.wrap_messages(spark, tdir()).cache()
    n = read_table(spark, tdir(), "documents").count()
    assert df.count() == n
    assert df.select("event_id").distinct().count() == n
    assert df.select("origin_id").distinct().count() == 1
    assert df.where(~F.col("event_id").rlike("^[0-9a-f]{32}$") | ~F.col("origin_id").rlike("^[0-9a-f]{32}$")).count() == 0
    assert df.where(F.col("created_at").isNull()).count() == 0


def test_resolve_schema_specs(spark):
    got = {r.spec_id: (r.valid, None if r.columns is None else [(c.name, c.type) for c in r.columns])
           for r in PM.resolve_schema_specs(spark, tdir()).collect()}
    msg = [("message", "string"), ("created_at", "bigint"), ("event_id", "string"), ("origin_id", "string")]
    assert got[1] == (True, msg)
    assert got[4] == (True, [])
    assert got[9] == (True, msg[:3])
    assert got[10] == got[11] == (True, [("line", "int"), ("text", "string")])
    assert got[21] == (True, [("message", "string"), ("n", "bigint"), ("ok", "boolean")])
    assert got[24] == (True, [("message", "string"), ("created_at", "timestamp"), ("event_id", "string"), ("origin_id", "string")])
    for bad in (3, 5, 6, 7, 12, 13, 14, 15, 18, 19, 20, 23):
        assert got[bad] == (False, None), bad


def test_topic_write_dense_offsets(spark):
    out = PT.topic_write(spark, tdir()).collect()
    n = read_table(spark, tdir(), "keyed_rows").count()
    assert len(out) == n
    by_part = {}
    for r in out:
        assert r.topic == "keyed_dump" and r.key is None and 0 <= r.partition <= 2
        by_part.setdefault(r.partition, []).append(r.offset)
    for offs in by_part.values():
        assert sorted(offs) == list(range(len(offs)))
    values = sorted(json.dumps(json.loads(bytes(r.value).decode()), sort_keys=True) for r in out)
    expected = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in PM.encode_json(spark, tdir()).collect())
    assert values == expected


def test_archive_exports_and_table_round_trip(spark):
    frames = read_table(spark, tdir("odd"), "topic_records").where("topic = 'message'")
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    arch = PJ.raw_archive_job(spark, tdir("odd")).collect()
    want = frames.select(*cols).collect()
    as_key = lambda r: tuple(bytes(x) if isinstance(x, (bytes, bytearray)) else x for x in r)
    assert sorted(map(as_key, arch), key=repr) == sorted(map(as_key, want), key=repr)
    exported = PJ.export_json(spark, tdir("odd")).collect()
    typed = PM.typed_source(spark, tdir("odd")).select("message", "created_at", "event_id", "origin_id", "kafka_timestamp").collect()
    norm = lambda r: (O.parse(r[0]) if r[0] is not None and O.parse(r[0]) is not O._MISSING and not isinstance(O.parse(r[0]), str) else r[0], *r[1:])
    assert sorted(map(norm, exported), key=repr) == sorted(map(norm, typed), key=repr)
    lines = PJ.export_text(spark, tdir("odd")).collect()
    assert len(lines) == frames.count()
    assert all("\n" not in r.line for r in lines)
    table = PJ.sentiment_to_table(spark, tdir("odd"))
    assert table.count() == frames.count()


def test_lake_branches(spark):
    decoded = payloads.decode_json(read_table(spark, tdir(), "topic_records").where("topic = 'message'"), keep=("timestamp",))
    cut = dt.datetime(2026, 3, 5)
    all_rows = decoded.drop("timestamp").collect()
    early = decoded.where(F.col("timestamp") < F.lit(cut)).drop("timestamp").collect()
    got = PL.read_branch(spark, tdir()).collect()
    main = sorted((tuple(r)[1:] for r in got if r.branch == "main"), key=repr)
    staging = sorted((tuple(r)[1:] for r in got if r.branch == "staging"), key=repr)
    assert main == sorted(map(tuple, early), key=repr)
    assert staging == sorted(map(tuple, all_rows), key=repr)
    audit = {(r.point, r.branch): r.rows for r in PL.audit_branches(spark, tdir()).collect()}
    assert audit == {
        ("before_publish", "main"): 0, ("before_publish", "staging"): len(early),
        ("after_publish", "main"): len(early), ("after_publish", "staging"): len(early),
        ("end", "main"): len(early), ("end", "staging"): len(all_rows),
    }
    ingested = sorted(map(tuple, PJ.lake_ingest_job(spark, tdir()).collect()), key=repr)
    assert ingested == sorted(map(tuple, all_rows), key=repr)

import datetime as dt
import os

from rillet.plans import jobs as PJ
from rillet.plans import messages as PM
from rillet.sources.tables import table_path
from tests import oracles as O


def tdir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_topic_scan_decodes_utf8_with_replacement(spark):
    src = O.rows(table_path(tdir("odd"), "topic_records"))
    got = sorted((r.topic, r.partition, r.offset, r.key, r.value) for r in PM.topic_scan(spark, tdir("odd")).collect())
    exp = sorted((r["topic"], r["partition"], r["offset"], O.text_of(r["key"]), O.text_of(r["value"])) for r in src)
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def test_epoch_and_typed_source_times(spark):
    src = O.rows(table_path(tdir("odd"), "topic_records"), "message")
    epoch = {(r.partition, r.offset): r for r in PM.epoch_to_timestamp(spark, tdir("odd")).collect()}
    for r in src:
        ms = O.decode(r["value"], [("created_at", "long")])["created_at"]
        g = epoch[(r["partition"], r["offset"])]
        assert g.created_at == ms
        if ms is None:
            assert g.event_time is None and g.event_second is None
        else:
            assert g.event_time == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
            assert g.event_second == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ms // 1000)
    typed = PM.typed_source(spark, tdir("odd"))
    assert typed.columns == ["message", "created_at", "event_id", "origin_id", "kafka_header", "kafka_timestamp"]
    assert typed.count() == len(src)


def test_head_rows_are_the_first_windows(spark):
    view = sorted(PM.per_second_stats(spark, tdir()).collect(), key=lambda r: (r.window_start is None, r.window_start or dt.datetime.min))
    assert [tuple(r) for r in PM.head_rows(spark, tdir()).collect()] == [tuple(r) for r in view[:10]]


def test_lateness_bound_only_drops_records(spark):
    full = {r.window_start: r.total_messages for r in PM.per_second_stats(spark, tdir()).collect() if r.window_start is not None}
    late = {r.window_start: r.total_messages for r in PJ.per_second_stats_with_lateness(spark, tdir()).collect()}
    assert set(late) <= set(full)
    assert all(late[w] <= full[w] for w in late)


def test_sentence_tokens_cover_every_record(spark):
    rows = PM.sentence_tokens(spark, tdir()).collect()
    extracted = PM.extract_message(spark, tdir()).collect()
    msgs = {(r.partition, r.offset): r.message for r in extracted}
    assert len(rows) == len(extracted)
    for r in rows:
        m = msgs[(r.partition, r.offset)]
        if m is None:
            assert r.sentences is None
        else:
            assert len(r.sentences) >= 1
            if not any(ch.isalnum() for ch in m):
                assert r.sentences == [[m]]


def test_avro_field_list_decode_drops_undeclared_members(spark):
    full = PM.decode_json(spark, tdir("odd")).select("partition", "offset", "message", "created_at", "event_id")
    avro = PM.decode_json_avro_spec(spark, tdir("odd"))
    assert avro.columns == ["partition", "offset", "message", "created_at", "event_id"]
    assert sorted(avro.collect(), key=repr) == sorted(full.collect(), key=repr)

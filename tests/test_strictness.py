"""JSON that only lenient readers accept, and times at the edges of 64 bits; all payloads are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from rillet.functions.json import is_json
from rillet.functions.time import millis_to_second, millis_to_timestamp
from rillet.operators import files, metrics, payloads, sentiment

TEXTS = [
    '{"a": 1}', "{'a': 1}", "['a']", '{"a": "x\ny"}', '{"a": 1} x', "1 2", "NaN", '{"a": NaN}', "01", "-1.5e3",
    '{"a": 1, "a": 2}', '"]"', '"],["', "[1]]", "", " ", "null", "[1,]", "{}", '"tab\there"', "tru", "[]", "'x'",
]


def _strict(text: str) -> bool:
    def refuse(name):
        raise ValueError(name)

    try:
        json.loads(text, parse_constant=refuse)
    except ValueError:
        return False
    return True


def test_only_strict_json_counts(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", is_json(F.col("t"))).collect()
    assert {t: got for t, got in rows} == {t: _strict(t) for t in TEXTS}


@pytest.mark.parametrize("convert", [millis_to_second, millis_to_timestamp])
def test_extreme_times_give_null(spark, convert):
    rows = spark.createDataFrame([(-(1 << 63),), ((1 << 63) - 1,), (0,)], "ms bigint")
    got = rows.select(convert(F.col("ms")).cast("bigint")).collect()
    assert [r[0] for r in got] == [None, None, 0]


def test_extreme_event_times_and_copies_pass_through_metrics(spark):
    values = [json.dumps({"message": "m", "created_at": t, "event_id": "e", "origin_id": "o"}) for t in (-(1 << 63), (1 << 63) - 1, 5)]
    frames = spark.createDataFrame([(v.encode(), "message", 0, i) for i, v in enumerate(values)], "value binary, topic string, partition int, offset bigint")
    frames = frames.withColumn("timestamp", F.timestamp_seconds(F.col("offset") + 1_772_000_000)).withColumn("key", F.lit(None).cast("binary"))
    frames = frames.withColumn("timestampType", F.lit(0)).withColumn("headers", F.lit(None).cast("array<struct<key:string,value:binary>>"))
    copies = frames.union(frames).union(frames)
    assert [r["offset"] for r in metrics.tail_records(copies, 2).collect()] == [2, 1]
    assert metrics.arrival_delay(frames).count() == 1


def test_objects_that_repeat_a_name_are_values(spark):
    texts = ['{"message": {"a": 1, "a": 2}, "event_id": "e"}', '{"message": "sad", "event_id": {"b": [{"c": 1, "c": 2}]}}', '{"event_id": "x"}', '{"message": null}']
    frames = spark.createDataFrame([(t.encode(), 0, i) for i, t in enumerate(texts)], "value binary, partition int, offset bigint")
    decoded = payloads.decode_json(frames, [("message", "string"), ("event_id", "string")]).orderBy("offset").collect()
    assert [r["message"] for r in decoded] == ['{"a": 1, "a": 2}', "sad", None, None]
    assert [r["event_id"] for r in decoded] == ["e", '{"b": [{"c": 1, "c": 2}]}', "x", None]
    labels = sentiment.sentiment_results(frames).orderBy("offset").collect()
    assert [r["sentiment"] for r in labels] == ["Error", "Negative", "Neutral", "Error"]


def _files(spark, *rows):
    return spark.createDataFrame([(p, f, "made-up", c) for p, f, c in rows], "path string, format string, topic string, content string")


def test_string_elements_stay_strings_beside_repeated_names(spark):
    text = r'''["5", 5, "true", true, null, "s", "a\"b\\", {"s": "s", "s": ["x", 1]}, ["5"]]'''
    got = files.json_array_elements(_files(spark, ("a.json", "json", text))).orderBy("position").collect()
    assert [json.loads(r["value"]) for r in got] == json.loads(text)
    assert [r["value"] for r in got][:2] == ['"5"', "5"]


def test_unreadable_csv_gives_no_records(spark):
    source = _files(spark, ("good.csv", "csv", 'a,b,a\n1,"x\ny",3\n4\n'), ("bad.csv", "csv", 'a,b\n1,"x\n2,3\n'))
    got = files.csv_records(source).orderBy("path", "record_no").collect()
    assert [(r["path"], r["record_no"], r["fields"]) for r in got] == [("good.csv", 1, {"b": "x\ny", "a": "3"}), ("good.csv", 2, {"b": None, "a": None})]
    assert {r["path"]: r["messages"] for r in files.ingest_summary(source).collect()} == {"good.csv": 2, "bad.csv": 0}
    assert [r["path"] for r in files.unreadable_files(source).collect()] == ["bad.csv"]

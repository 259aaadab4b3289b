import os

import pytest

from rillet.operators import files as FO
from rillet.operators import payloads, sentiment
from rillet.plans.common import messages
from rillet.sources.tables import read_table, table_path
from rillet.sources.topics import read_topics
from tests import oracles as O

SCALES = ["sf0.01", "odd"]
SPEC = [("message", "string"), ("created_at", "bigint"), ("event_id", "string"), ("origin_id", "string")]


def tdir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


def _by_key(rows):
    return {(r["partition"], r["offset"]): r for r in rows}


def test_decode_json_matches_python_json(spark, scale):
    src = O.rows(table_path(tdir(scale), "topic_records"), "message")
    got = payloads.decode_json(messages(spark, tdir(scale)), SPEC).collect()
    assert len(got) == len(src)
    expected = sorted(
        (r["partition"], r["offset"], tuple(O.decode(r["value"], [(n, "string" if t == "string" else "long") for n, t in SPEC]).values()))
        for r in src
    )
    actual = sorted((g.partition, g.offset, (g.message, g.created_at, g.event_id, g.origin_id)) for g in got)
    norm = lambda t: tuple(O.parse(x) if isinstance(x, str) and O.parse(x) is not O._MISSING and not isinstance(O.parse(x), str) else x for x in t)
    assert [(a[0], a[1], norm(a[2])) for a in actual] == [(e[0], e[1], norm(e[2])) for e in expected]


def test_extract_and_sentiment_match_python(spark, scale):
    src = O.rows(table_path(tdir(scale), "topic_records"), "message")
    frames = messages(spark, tdir(scale))
    got = sentiment.sentiment_results(frames).collect()
    exp = sorted((r["partition"], r["offset"], *O.sentiment(r["value"])) for r in src)
    act = sorted((g.partition, g.offset, g.message, g.sentiment) for g in got)
    assert act == exp
    ext = sorted((g.partition, g.offset, g.message) for g in payloads.extract_message(frames).collect())
    assert ext == sorted((r["partition"], r["offset"], O.extract(r["value"])) for r in src)
    for g in got:
        assert g.timestamp is not None and len(g.processed_at) == 19


def test_tokens_and_keyword_sentiment(spark, scale):
    src = O.rows(table_path(tdir(scale), "topic_records"), "message")
    frames = messages(spark, tdir(scale))
    toks = sorted((g.partition, g.offset, g.tokens) for g in sentiment.whitespace_tokens(frames).collect())
    assert toks == sorted((r["partition"], r["offset"], O.tokens(O.extract(r["value"]))) for r in src)
    labs = sorted((g.partition, g.offset, g.sentiment) for g in sentiment.keyword_sentiment(frames).collect())
    assert labs == sorted((r["partition"], r["offset"], O.label(O.tokens(O.extract(r["value"])))) for r in src)


def test_admitted_and_rejects_partition_input(spark, scale):
    src = O.rows(table_path(tdir(scale), "topic_records"), "message")
    frames = messages(spark, tdir(scale))
    adm, rej = payloads.split_admitted(frames)
    a = sorted((g.partition, g.offset) for g in adm.collect())
    r = sorted((g.partition, g.offset) for g in rej.collect())
    assert a == sorted((x["partition"], x["offset"]) for x in src if O.admitted(x["value"]))
    assert r == sorted((x["partition"], x["offset"]) for x in src if not O.admitted(x["value"]))


def test_decode_avro_matches_python(spark, scale):
    src = O.rows(table_path(tdir(scale), "topic_records"), "lines")
    got = payloads.decode_avro_lines(read_topics(spark, table_path(tdir(scale), "topic_records"), "lines")).collect()
    assert sorted((g.partition, g.offset, g.line, g.text) for g in got) == sorted(
        (r["partition"], r["offset"], *O.decode_avro(r["value"])) for r in src
    )


def test_file_lines_csv_json_and_summary(spark, scale):
    import json

    src = O.rows(table_path(tdir(scale), "source_files"))
    files = read_table(spark, tdir(scale), "source_files")
    got = sorted((g.path, g.line_no, g.text) for g in FO.text_records(files).collect())
    exp = sorted(
        (f["path"], i + 1, O.strip(line))
        for f in src if f["format"] == "text"
        for i, line in enumerate(O.split_lines(f["content"]))
    )
    assert got == exp
    got_csv = sorted((g.path, g.record_no, dict(g.fields), g.extra) for g in FO.csv_records(files).collect())
    exp_csv = sorted(
        (f["path"], i, fields, extra) for f in src if f["format"] == "csv" for i, fields, extra in O.csv_rows(f["content"])
    )
    assert got_csv == exp_csv
    got_js = sorted((g.path, g.position, json.loads(g.value)) for g in FO.json_array_elements(files).collect())
    exp_js = []
    for f in src:
        if f["format"] == "json" and f["path"].endswith(".json"):
            try:
                arr = json.loads(f["content"])
            except ValueError:
                continue
            if isinstance(arr, list):
                exp_js += [(f["path"], i + 1, v) for i, v in enumerate(arr)]
    assert sorted(got_js, key=repr) == sorted(exp_js, key=repr)
    avro = {(g.path, g.line): bytes(g.value) for g in FO.encode_avro(files).collect()}
    exp_avro = {
        (f["path"], i + 1): O.avro_line(i + 1, O.strip(line))
        for f in src if f["format"] == "avro"
        for i, line in enumerate(O.split_lines(f["content"]))
    }
    assert avro == exp_avro
    summary = {g.path: (g.messages, g.file_size) for g in FO.ingest_summary(files).collect()}
    for f in src:
        size = len(f["content"].encode("utf-8"))
        if f["format"] == "csv":
            n = len(O.csv_rows(f["content"]))
        elif f["format"] == "json" and f["path"].endswith(".json"):
            try:
                arr = json.loads(f["content"])
                n = len(arr) if isinstance(arr, list) else None
            except ValueError:
                n = None
        else:
            n = len(O.split_lines(f["content"]))
        assert summary[f["path"]] == (n, size), f["path"]


def test_avro_fixture_bytes(spark):
    df = spark.createDataFrame([(1, "hi"), (64, ""), (300, "é")], "line int, text string")
    from rillet.functions import avro as A
    from pyspark.sql import functions as F

    got = [bytes(r.v).hex().upper() for r in df.select(F.concat(A.encode_long("line"), A.encode_string("text")).alias("v")).collect()]
    assert got == ["02046869", "800100", "D80404C3A9"]


def test_record_names(spark):
    from pyspark.sql import functions as F

    names = ["9lives", "ingest-v2", "notes..archive", "__", ".x", "müll", "_a_"]
    df = spark.createDataFrame([(n,) for n in names], "t string")
    got = [r.n for r in df.select(FO.avro_record_name(F.col("t")).alias("n")).collect()]
    assert got == ["_9lives", "ingest_v2", "notes..archive", "_", "x", "müll", "a"]


def test_generic_avro_records_round_trip(spark):
    from pyspark.sql import functions as F

    from rillet.functions import avro as A

    # Made-up records for the test, including odd values.
    rows = [(0, "", -(2**40)), (-1, "é☃😀", 2**62), (2**31 - 1, "x" * 300, 0), (-(2**31), "tab\there", -5)]
    df = spark.createDataFrame(rows, "a int, s string, b bigint").withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("bigint"))
    enc = df.select("partition", "offset", F.concat(A.encode_long("a"), A.encode_string("s"), A.encode_long("b")).alias("value"))
    cols = [("a", "int"), ("s", "string"), ("b", "bigint")]
    got = sorted(tuple(r)[2:] for r in payloads.decode_avro(enc, cols).collect())
    assert got == sorted(rows)
    broken = enc.select("partition", "offset", F.concat("value", F.lit(b"\x00")).alias("value"))
    assert all(r.a is None and r.s is None for r in payloads.decode_avro(broken, cols).collect())
    cut = enc.select("partition", "offset", F.expr("substring(value, 1, octet_length(value) - 1)").alias("value"))
    assert all(r.a is None for r in payloads.decode_avro(cut, cols).collect())


def test_json_array_with_repeated_keys(spark):
    import json

    # Made-up file content for the test: an object repeats a key.
    content = '[{"a": 1, "a": 2}, "s", 5, null, [1, "x"], "say \\"hi\\"", "é"]'
    files = spark.createDataFrame([("f.json", "json", "t", content)], "path string, format string, topic string, content string")
    got = [json.loads(r.value) for r in FO.json_array_elements(files).orderBy("position").collect()]
    assert got == json.loads(content)

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rillet.operators import lake, payloads
from rillet.sources.tables import read_table, table_path
from rillet.sources.topics import stream_topics
from rillet.streaming import jobs


def tdir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _land(table, folder, parts, names):
    os.makedirs(folder, exist_ok=True)
    for part, name in zip(parts, names):
        pq.write_table(table.filter(part), os.path.join(folder, name))
        time.sleep(0.05)


def test_staged_rows_stay_off_main_until_publish(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = lake.StagedTable(spark, os.path.join(scratch, "t")).create("a bigint")
    counts = lambda: {r.branch: r.rows for r in t.audit().collect()}
    assert counts() == {"main": 0, "staging": 0}
    t.stage(spark.range(3).toDF("a"), 0)
    t.stage(spark.range(2).toDF("a"), 1)
    t.stage(spark.range(2).toDF("a"), 1)
    assert counts() == {"main": 0, "staging": 5}
    t.publish()
    assert counts() == {"main": 5, "staging": 5}
    t.stage(spark.range(4).toDF("a"), 2)
    assert counts() == {"main": 5, "staging": 9}
    assert t.read("main").count() == 5 and t.read("staging").count() == 9
    assert t.create("a bigint").read("staging").count() == 9


def test_sentiment_job_one_output_per_input(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = stream_topics(spark, tdir(), "message", glob="topic_records.parquet")
    out = os.path.join(scratch, "topics")
    jobs.sentiment_to_topic(src, out, "sentiment", scratch)
    got = jobs.read_sentiment_topic(spark, out, "sentiment")
    frames = read_table(spark, tdir(), "topic_records").where("topic = 'message'")
    from rillet.operators import sentiment

    exp = sentiment.sentiment_results(frames).select("partition", "offset", "message", "sentiment")
    rows = got.select("partition", "offset", "message", "sentiment").collect()
    assert sorted(rows, key=repr) == sorted(exp.collect(), key=repr)
    assert got.count() == frames.count()
    assert got.where(F.col("processed_at").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")).count() == frames.count()


def test_lake_ingest_of_avro_payloads(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = stream_topics(spark, tdir(), "lines", glob="topic_records.parquet")
    spec = '[{"name":"line","type":"int"},{"name":"text","type":"string"}]'
    t, audits = jobs.lake_ingest(src, os.path.join(scratch, "t"), "avro", spec, "lines", scratch, payload_format="avro")
    frames = read_table(spark, tdir(), "topic_records").where("topic = 'lines'")
    want = payloads.decode_avro_lines(frames).select("line", "text").collect()
    assert sorted(t.read("main").collect(), key=repr) == sorted(want, key=repr)
    assert {r.branch: r.rows for r in audits[0][1].collect()} == {"main": 0, "staging": len(want)}


def test_launched_lake_ingest_resumes_from_its_checkpoint(spark):
    from rillet.streaming import entry

    src = pq.read_table(table_path(tdir(), "topic_records"))
    src = src.filter(pc.equal(src["topic"], "message"))
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(scratch, "topics")
    half = pc.less(src["offset"], 700)
    _land(src, landing, [half], ["a.parquet"])
    spec = '{"message":"string","created_at":"number","event_id":"string","origin_id":"string"}'
    out = os.path.join(scratch, "lake")
    # Launch twice over the same topic folder, adding a file between launches.
    t, _ = entry.lake_ingest(spark, "message", None, out, "json", spec, source=landing)
    first = t.read("main").count()
    _land(src, landing, [pc.invert(half)], ["b.parquet"])
    t, _ = entry.lake_ingest(spark, "message", None, out, "json", spec, source=landing)
    assert first == src.filter(half).num_rows
    assert t.read("main").count() == src.num_rows


def test_command_line_archives_a_topic(spark):
    from rillet.streaming import entry

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(scratch, "archive")
    entry.main(["raw-archive", "--topic", "lines", "--source", tdir(), "--glob", "topic_records.parquet", "--output", out])
    got = spark.read.schema(jobs.RAW_DDL).json(out).count()
    assert got == read_table(spark, tdir(), "topic_records").where("topic = 'lines'").count()


def test_staged_table_refuses_a_second_checkpoint(spark):
    import pytest

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = os.path.join(scratch, "t")
    lake.StagedTable(spark, root).create("a bigint", checkpoint="/cp/one")
    assert lake.StagedTable(spark, root).create("a bigint", checkpoint="/cp/one").checkpoint() == "/cp/one"
    with pytest.raises(ValueError):
        lake.StagedTable(spark, root).create("a bigint", checkpoint="/cp/two")


def test_text_export_rolls_at_the_line_bound(spark):
    from rillet.operators import sentiment

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = stream_topics(spark, tdir(), "message", glob="topic_records.parquet")
    out = os.path.join(scratch, "text")
    jobs.export_text(sentiment.sentiment_results(src, keep=()), out, scratch, max_lines=1000)
    lines = spark.read.text(out).select(F.col("_metadata.file_name").alias("file"))
    per_file = [r["count"] for r in lines.groupBy("file").count().collect()]
    total = read_table(spark, tdir(), "topic_records").where("topic = 'message'").count()
    assert sum(per_file) == total and max(per_file) <= 1000 and len(per_file) >= total // 1000


def test_sentiment_job_resumes_for_its_group(spark):
    from rillet.streaming import entry

    src = pq.read_table(table_path(tdir(), "topic_records"))
    src = src.filter(pc.equal(src["topic"], "message"))
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(scratch, "topics")
    out = os.path.join(scratch, "out")
    early = pc.less(src["offset"], 900)
    _land(src, landing, [early], ["a.parquet"])
    group = os.path.basename(scratch)
    entry.sentiment(spark, "message", group, out, "sentiment", source=landing)
    _land(src, landing, [pc.invert(early)], ["b.parquet"])
    entry.sentiment(spark, "message", group, out, "sentiment", source=landing)
    got = jobs.read_sentiment_topic(spark, out, "sentiment")
    assert got.count() == src.num_rows
    assert got.select("partition", "offset").distinct().count() == len({(p, o) for p, o in zip(src["partition"].to_pylist(), src["offset"].to_pylist())})

"""Named queries that run a flow's streaming job over the stored topics.

The stored topic dump is read as a stream from its folder, so a job sees
every stored record from the earliest offset.  Outputs and checkpoints go
to a fresh folder below ``spark.checkpoint.dir``; each function returns what
the job left behind, read back by a separate batch read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.specs import resolve
from rillet.operators import changes, emotion, lake, payloads, sentiment
from rillet.plans.common import CDC_TOPIC, MESSAGE_TOPIC, table
from rillet.plans.messages import MESSAGE_AVRO_SPEC, MESSAGE_JSON_SPEC, MESSAGE_SQL_SPEC
from rillet.sources import topic_store
from rillet.sources.tables import new_run_dir, stream_path, table_path
from rillet.sources.topics import stream_topics
from rillet.streaming import jobs, live_backfill, merged, views
from rillet.streaming.runner import sub


def _stream(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return stream_topics(spark, stream_path(tables_dir, "topic_records"), topic)


def sentiment_stream_job(spark: SparkSession, tables_dir: str, group: str = "sentiment") -> DataFrame:
    """Label the message topic as a stream and publish one result per record."""
    root = new_run_dir(spark, f"sentiment-{group}")
    out = sub(root, "topics")
    jobs.sentiment_to_topic(_stream(spark, tables_dir, MESSAGE_TOPIC), out, "sentiment", root)
    return jobs.read_sentiment_topic(spark, out, "sentiment")


def _lake_ingest(spark: SparkSession, tables_dir: str, style: str, spec: str, publish: bool = True):
    root = new_run_dir(spark, "lake-ingest")
    return jobs.lake_ingest(
        _stream(spark, tables_dir, MESSAGE_TOPIC), sub(root, "table"), style, spec, MESSAGE_TOPIC, root, publish=publish
    )


def lake_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the message topic into a branched table, audit, publish; read main."""
    t, _ = _lake_ingest(spark, tables_dir, "json", MESSAGE_JSON_SPEC)
    return t.read(lake.MAIN)


def lake_ingest_avro_spec_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = _lake_ingest(spark, tables_dir, "avro", MESSAGE_AVRO_SPEC)
    return t.read(lake.MAIN)


def stream_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-batches appended to staging only; main stays empty."""
    t, _ = _lake_ingest(spark, tables_dir, "json", MESSAGE_JSON_SPEC, publish=False)
    return t.read(lake.STAGING)


def raw_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the unparsed message records as JSON files and read them back."""
    root = new_run_dir(spark, "raw-archive")
    out = sub(root, "archive")
    jobs.archive_raw(_stream(spark, tables_dir, MESSAGE_TOPIC), out, root, "json")
    return spark.read.schema(jobs.RAW_DDL).json(out)


def _typed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = resolve("sql", MESSAGE_SQL_SPEC, MESSAGE_TOPIC)
    return payloads.typed_source(_stream(spark, tables_dir, MESSAGE_TOPIC), cols)


def materialized_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-second view after the stream is consumed, late records included."""
    root = new_run_dir(spark, "message-view")
    return views.maintain_per_second_view(_typed_stream(spark, tables_dir), root).read()


def live_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed source, view kept current, then read in window order."""
    root = new_run_dir(spark, "live-view")
    view = views.maintain_per_second_view(_typed_stream(spark, tables_dir), root)
    return views.read_ordered(view)


def per_second_stats_with_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "late-view")
    return views.windowed_with_lateness(_typed_stream(spark, tables_dir), root, "10 seconds")


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "export-json")
    out = sub(root, "json")
    typed = _typed_stream(spark, tables_dir).select("message", "created_at", "event_id", "origin_id", "kafka_timestamp")
    jobs.export_json(typed, out, root)
    ddl = "message string, created_at timestamp, event_id string, origin_id string, kafka_timestamp timestamp"
    return spark.read.schema(ddl).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)


def _sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = _stream(spark, tables_dir, MESSAGE_TOPIC)
    return sentiment.sentiment_results(src, keep=())


def export_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "export-text")
    out = sub(root, "text")
    jobs.export_text(_sentiment_stream(spark, tables_dir), out, root, 10_000)
    return spark.read.text(out).select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))


def sentiment_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "sentiment-table")
    path = sub(root, "table")
    results = _sentiment_stream(spark, tables_dir)
    jobs.append_to_table(results, path, root)
    return spark.read.schema(results.schema).parquet(path)


def _writes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = spark.read.parquet(table_path(tables_dir, "table_writes")).schema
    return spark.readStream.schema(schema).parquet(stream_path(tables_dir, "table_writes"))


def change_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "change-feed")
    kt = jobs.keyed_table_stream(_writes_stream(spark, tables_dir), table(spark, tables_dir, "keyed_rows"), root)
    return kt.events()


def upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "upsert-stream")
    kt = jobs.keyed_table_stream(_writes_stream(spark, tables_dir), table(spark, tables_dir, "keyed_rows"), root)
    return kt.table()


def change_capture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill, then the change feed of the streamed writes, delivered to a
    cdc topic and read back decoded."""
    root = new_run_dir(spark, "change-capture")
    cc = jobs.change_capture(_writes_stream(spark, tables_dir), table(spark, tables_dir, "keyed_rows"), root)
    ddl = f"seq bigint, event_id string, action string, before {changes.ROW_TYPE}, after {changes.ROW_TYPE}"
    v = F.from_json(F.col("value").cast("string"), ddl, jobs.EVENT_JSON_OPTIONS)
    return cc.delivered().select(v.alias("e")).select("e.*")


def live_backfill_job(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Copy the keyed table to a consumer while its writes go on; the rows the consumer holds at the end.

    The stored writes arrive in ``batches`` by write order, with a part of the
    backfill after each.
    """
    writes = table(spark, tables_dir, "table_writes")
    job = live_backfill.LiveBackfill(spark, new_run_dir(spark, "live-backfill"), table(spark, tables_dir, "keyed_rows"), parts=batches + 2)
    first, last = writes.agg(F.coalesce(F.min("seq"), F.lit(0)), F.coalesce(F.max("seq"), F.lit(0))).first()
    span = (last - first) // batches + 1
    for n in range(batches):
        job.apply(writes.where(F.col("seq").between(first + n * span, first + (n + 1) * span - 1)), n)
    job.finish()
    return live_backfill.consume(job.delivered())


def message_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep admitted messages in a table keyed by producer run and event id, one row however often they are sent."""
    records = merged.admitted_messages(_stream(spark, tables_dir, MESSAGE_TOPIC))
    root = new_run_dir(spark, "message-table")
    kept = merged.keyed_deliveries(records, root, "messages", ["origin_id", "event_id"], ["message", "created_at"])
    return merged.read_deliveries(kept)


def row_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every row of the keyed table and when it held, from the streamed change topic."""
    history = merged.row_history(_stream(spark, tables_dir, CDC_TOPIC), new_run_dir(spark, "row-history"))
    return merged.row_versions(history.read())


def view_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the newest event time trails the newest record time, summed up from one reading per micro-batch."""
    readings = merged.watch_lag(_stream(spark, tables_dir, MESSAGE_TOPIC), new_run_dir(spark, "view-lag"))
    return merged.lag_of(readings.read())


def cdc_topic_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the cdc topic until idle, route its events, then count them."""
    root = new_run_dir(spark, "cdc-tally")
    routed = jobs.route_stream(_stream(spark, tables_dir, CDC_TOPIC), sub(root, "routes"), root)
    return routed.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("route") == "delete").alias("deletions"),
        F.count_if(F.col("route") == "insert").alias("insertions"),
    )


def emotion_inference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify admitted messages, publish them, and count per emotion."""
    root = new_run_dir(spark, "emotion")
    out = sub(root, "topics")
    jobs.emotion_inference(_stream(spark, tables_dir, MESSAGE_TOPIC), out, root, emotion.hashed_token_model())
    published = topic_store.read_deliveries(spark, out).where(F.col("topic") == "emotions")
    labelled = published.select(F.from_json(F.col("value").cast("string"), "emotion string").getField("emotion").alias("emotion"))
    return emotion.emotion_counts(labelled)

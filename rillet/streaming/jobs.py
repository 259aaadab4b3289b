"""The long-running jobs of each flow, written against Structured Streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.specs import resolve, to_ddl
from rillet.operators import changes, emotion, lake, payloads, sentiment
from rillet.sources import topic_store
from rillet.streaming.runner import fs_exists, run, sub
from rillet.streaming.versions import BucketedVersions, key_buckets

SENTIMENT_VALUE_DDL = "message string, sentiment string, timestamp bigint, processed_at string"


def _source_headers() -> Column:
    """Headers that carry the input record's partition and offset."""
    return F.array(
        F.struct(F.lit("source_partition").alias("key"), F.col("partition").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("source_offset").alias("key"), F.col("offset").cast("string").cast("binary").alias("value")),
    )


def sentiment_to_topic(
    source: DataFrame,
    out_topic_path: str,
    out_topic: str,
    root: str,
    available_now: bool = True,
    run_seconds: float | None = None,
) -> None:
    """Label every record of a message stream and publish one JSON result
    per input to ``out_topic``.

    Each micro-batch is delivered under its own delivery number, so a
    replayed micro-batch rewrites its delivery rather than adding to it.

    A zero-lateness watermark is declared on record time; only stateless
    steps follow it, so no record is dropped.
    """
    spark = source.sparkSession
    src = source.withWatermark("timestamp", "0 seconds")
    results = sentiment.sentiment_results(src)
    values = results.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct("message", "sentiment", "timestamp", "processed_at"), {"ignoreNullFields": "false"}).alias("value"),
        _source_headers().alias("headers"),
        F.col("partition").alias("_src_partition"),
        F.col("offset").alias("_src_offset"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        topic_store.deliver(spark, out_topic_path, out_topic, batch, batch_id,
                            [F.col("_src_partition"), F.col("_src_offset")])

    run(values.writeStream.foreachBatch(publish), sub(root, "checkpoint"), available_now, 30, run_seconds)


def read_sentiment_topic(spark: SparkSession, out_topic_path: str, out_topic: str) -> DataFrame:
    """The output topic's records decoded, tagged with the source position."""
    rec = topic_store.read_deliveries(spark, out_topic_path).where(F.col("topic") == out_topic)
    hdr = F.map_from_entries("headers")
    v = F.from_json(F.col("value").cast("string"), SENTIMENT_VALUE_DDL)
    return rec.select(
        F.element_at(hdr, "source_partition").cast("string").cast("int").alias("partition"),
        F.element_at(hdr, "source_offset").cast("string").cast("bigint").alias("offset"),
        v.getField("message").alias("message"),
        v.getField("sentiment").alias("sentiment"),
        v.getField("timestamp").alias("timestamp"),
        v.getField("processed_at").alias("processed_at"),
    )


def lake_ingest(
    source: DataFrame,
    table_root: str,
    style: str,
    spec: str,
    topic: str,
    root: str,
    available_now: bool = True,
    run_seconds: float | None = None,
    publish: bool = True,
    payload_format: str = "json",
) -> tuple[lake.StagedTable, list[tuple[str, DataFrame]]]:
    """Decode a message stream under a schema spec into a branched table.

    Payloads are JSON objects or, with ``payload_format="avro"``, bare Avro
    records of the spec's fields.  The spec is validated before anything
    starts.  Each micro-batch is
    staged as its own batch on ``staging`` (a replay rewrites it); ``main``
    is untouched until the stream stops, the branches are audited, ``main``
    is fast-forwarded and audited again.
    """
    spark = source.sparkSession
    columns = resolve(style, spec, topic)
    table = lake.StagedTable(spark, table_root).create(to_ddl(columns), checkpoint=sub(root, "checkpoint"))
    if payload_format == "json":
        decoded = payloads.decode_json(source, columns, keep=())
    elif payload_format == "avro":
        decoded = payloads.decode_avro(source, columns, keep=())
    else:
        raise ValueError(f"unknown payload format {payload_format!r}")

    def stage(batch: DataFrame, batch_id: int) -> None:
        table.stage(batch, batch_id)

    run(decoded.writeStream.foreachBatch(stage), sub(root, "checkpoint"), available_now, 30, run_seconds)
    audits = [("before_publish", table.audit())]
    if publish:
        table.publish()
        audits.append(("after_publish", table.audit()))
    return table, audits


def archive_raw(source: DataFrame, out: str, root: str, fmt: str = "json", available_now: bool = True,
                run_seconds: float | None = None) -> None:
    """Write the unparsed records to ``out`` as files of ``fmt``.

    The file sink's own log makes each micro-batch's files visible exactly
    once, so a restart neither loses nor repeats records.
    """
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    writer = source.select(*cols).writeStream.format(fmt).option("path", out)
    run(writer, sub(root, "checkpoint"), available_now, 30, run_seconds)


RAW_DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def export_json(typed: DataFrame, out: str, root: str, available_now: bool = True) -> None:
    """Append the typed source to ``out`` as JSON files, timestamps to the microsecond."""
    writer = (
        typed.writeStream.format("json")
        .option("path", out)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    )
    run(writer, sub(root, "checkpoint"), available_now)


def export_text(results: DataFrame, out: str, root: str, max_lines: int = 10_000, available_now: bool = True) -> None:
    """Write sentiment results as one JSON line each, at most ``max_lines`` per file."""
    lines = results.select(
        F.to_json(F.struct("message", "sentiment", "timestamp", "processed_at"), {"ignoreNullFields": "false"}).alias("value")
    )
    writer = lines.writeStream.format("text").option("path", out).option("maxRecordsPerFile", max_lines)
    run(writer, sub(root, "checkpoint"), available_now)


def append_to_table(results: DataFrame, table_path: str, root: str, available_now: bool = True) -> None:
    """Append a stream to a Parquet table, creating it if absent."""
    writer = results.writeStream.format("parquet").option("path", table_path)
    run(writer, sub(root, "checkpoint"), available_now)


EVENT_DDL = f"seq bigint, event_id string, action string, before {changes.ROW_TYPE}, after {changes.ROW_TYPE}"


class KeyedTableStream:
    """The keyed table maintained from a stream of writes.

    The table is kept as bucketed versions (:mod:`rillet.streaming.versions`)
    starting from ``start``.  Micro-batch ``n`` reads version ``n-1`` of only
    the buckets its writes touch, applies the writes to those rows and
    commits version ``n`` of those buckets, plus the batch's events in a
    folder keyed on the batch id.  A replayed batch recomputes the same
    output from the same version and overwrites it, so nothing is emitted
    twice; untouched buckets are never rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, start: DataFrame, buckets: int = 64):
        self.spark, self.root, self.start = spark, root, start
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in start.schema.fields)
        self.versions = BucketedVersions(
            spark, sub(root, "table"), ddl, key_buckets(changes.KEY, buckets), buckets, start
        )

    def _events_path(self, n: int) -> str:
        return sub(self.root, "events", f"batch_id={n}")

    def apply(self, writes: DataFrame, batch_id: int) -> None:
        writes = writes.persist()
        try:
            self._apply(writes, batch_id)
        finally:
            writes.unpersist()

    def _apply(self, writes: DataFrame, batch_id: int) -> None:
        touched = self.versions.touched(writes)
        before = self.versions.read(batch_id - 1, only=touched)
        changes.change_feed(before, writes).write.mode("overwrite").parquet(self._events_path(batch_id))
        self.versions.write(changes.upsert(before, writes), batch_id, touched)

    def last_version(self) -> int:
        return self.versions.latest()

    def table(self) -> DataFrame:
        return self.versions.read()

    def events(self, keep_batch: bool = False) -> DataFrame:
        """Events of all micro-batches, with the batch id if asked for."""
        if fs_exists(self.spark, sub(self.root, "events")):
            events = self.spark.read.parquet(sub(self.root, "events"))
        else:
            events = self.spark.createDataFrame([], f"{EVENT_DDL}, batch_id int")
        return events if keep_batch else events.drop("batch_id")


def keyed_table_stream(writes_stream: DataFrame, start: DataFrame, root: str, available_now: bool = True,
                       run_seconds: float | None = None) -> KeyedTableStream:
    spark = writes_stream.sparkSession
    kt = KeyedTableStream(spark, sub(root, "state"), start)
    run(writes_stream.writeStream.foreachBatch(kt.apply), sub(root, "checkpoint"), available_now, 30, run_seconds)
    return kt


def route_stream(cdc_stream: DataFrame, out: str, root: str, available_now: bool = True) -> DataFrame:
    """Read a change topic until no records arrive, writing each route
    (insert, delete, other) to its own output; returns the routed rows."""
    spark = cdc_stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        changes.route_changes(batch).write.mode("overwrite").partitionBy("route").parquet(
            sub(out, f"batch_id={batch_id}")
        )

    run(cdc_stream.writeStream.foreachBatch(write), sub(root, "checkpoint"), available_now)
    if not fs_exists(spark, out):
        return spark.createDataFrame([], "partition int, offset bigint, action string, route string, batch_id int")
    return spark.read.parquet(out)


def emotion_inference(source: DataFrame, out_topic_path: str, root: str, load_model, available_now: bool = True,
                      run_seconds: float | None = None) -> None:
    """Admit, classify and publish labelled messages as JSON values, one
    delivery per micro-batch (a replay rewrites it)."""
    spark = source.sparkSession
    admitted = payloads.require_fields(source)
    labelled = emotion.classify_emotion(admitted, load_model)
    order = ["event_id", "created_at", "origin_id", "message"]
    values = labelled.select(
        F.col("event_id").alias("key"),
        F.to_json(F.struct("origin_id", "event_id", "created_at", "message", "emotion")).alias("value"),
        *[F.col(c).alias(f"_o_{c}") for c in order],
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        topic_store.deliver(spark, out_topic_path, "emotions", batch, batch_id, [F.col(f"_o_{c}") for c in order])

    run(values.writeStream.foreachBatch(publish), sub(root, "checkpoint"), available_now, 30, run_seconds)


EVENT_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def _event_values(events: DataFrame) -> DataFrame:
    return events.select(
        F.col("event_id").alias("key"),
        F.to_json(F.struct("seq", "event_id", "action", "before", "after"), EVENT_JSON_OPTIONS).alias("value"),
        "_order",
    )


class ChangeCapture:
    """Change capture of the keyed table into a change topic.

    First every existing row is delivered as a ``read`` event, in ascending
    (updated_at, event_id) order, in deliveries of ``backfill_rows`` rows;
    after each, a cursor records its last row, so a stopped backfill resumes
    right after it.  Then the stream of writes maintains the table
    (:class:`KeyedTableStream`) and each micro-batch's events are delivered,
    in ``seq`` order, as the delivery numbered after that micro-batch; a
    replayed micro-batch rewrites its own delivery.  Rolled-back writes
    produce nothing.
    """

    LIVE_BASE = 1 << 32

    def __init__(self, spark: SparkSession, root: str, start: DataFrame, topic: str = "cdc",
                 backfill_rows: int = 1_000_000, batch_size: int = 10):
        self.spark, self.root, self.start, self.topic = spark, root, start, topic
        self.backfill_rows, self.batch_size = backfill_rows, batch_size
        self.topic_path = sub(root, "topics", topic)
        self.table = KeyedTableStream(spark, sub(root, "state"), start)

    def _cursor_path(self, n: int) -> str:
        return sub(self.root, "backfill", f"cursor-{n:012d}")

    def _cursor(self) -> tuple[int, tuple | None]:
        from rillet.streaming.runner import list_dirs

        done = sorted(
            int(d.split("-", 1)[1]) for d in list_dirs(self.spark, sub(self.root, "backfill"))
            if d.startswith("cursor-") and fs_exists(self.spark, sub(self._cursor_path(int(d.split("-", 1)[1])), "_SUCCESS"))
        )
        if not done:
            return 0, None
        row = self.spark.read.parquet(self._cursor_path(done[-1])).first()
        return done[-1] + 1, (None if row["done"] else (row["updated_at"], row["event_id"]))

    def backfill(self, max_deliveries: int | None = None) -> None:
        """Deliver the existing rows not yet delivered, resuming at the cursor.

        ``max_deliveries`` stops after that many deliveries, as a stopped job
        would; calling again continues after the cursor.
        """
        while (max_deliveries is None or max_deliveries > 0) and self._deliver_existing():
            max_deliveries = None if max_deliveries is None else max_deliveries - 1

    def _deliver_existing(self) -> bool:
        """Deliver the next existing rows; true if more may follow."""
        n, cursor = self._cursor()
        if n > 0 and cursor is None:
            return False
        rows = changes.backfill(self.start, cursor=cursor, batch_size=self.batch_size)
        rows = rows.where(F.col("position") <= self.backfill_rows).persist()
        try:
            count = rows.count()
            if count:
                events = rows.select(
                    F.lit(None).cast("bigint").alias("seq"), "event_id", "action",
                    F.lit(None).cast(changes.ROW_TYPE).alias("before"), "after", F.col("position").alias("_order"),
                )
                topic_store.deliver(self.spark, self.topic_path, self.topic, _event_values(events), n,
                                    [F.col("_order")], batch_size=self.batch_size)
                last = rows.orderBy(F.desc("position")).select("after.updated_at", "event_id").first()
                cursor = (last["updated_at"], last["event_id"])
            finished = count < self.backfill_rows
            self.spark.createDataFrame(
                [(cursor[0] if cursor else None, cursor[1] if cursor else None, finished)],
                "updated_at timestamp, event_id string, done boolean",
            ).write.mode("overwrite").parquet(self._cursor_path(n))
        finally:
            rows.unpersist()
        return not finished

    def apply(self, writes: DataFrame, batch_id: int) -> None:
        self.table.apply(writes, batch_id)
        events = self.spark.read.parquet(self.table._events_path(batch_id)).withColumn("_order", F.col("seq"))
        topic_store.deliver(self.spark, self.topic_path, self.topic, _event_values(events),
                            self.LIVE_BASE + batch_id, [F.col("_order")], batch_size=self.batch_size)

    def delivered(self) -> DataFrame:
        return topic_store.read_deliveries(self.spark, self.topic_path)


def change_capture(writes_stream: DataFrame, start: DataFrame, root: str, available_now: bool = True,
                   run_seconds: float | None = None, backfill_rows: int = 1_000_000) -> ChangeCapture:
    """Backfill the keyed table, then deliver the change events of a stream of writes."""
    spark = writes_stream.sparkSession
    cc = ChangeCapture(spark, root, start, backfill_rows=backfill_rows)
    cc.backfill()
    run(writes_stream.writeStream.foreachBatch(cc.apply), sub(root, "checkpoint"), available_now, 30, run_seconds)
    return cc

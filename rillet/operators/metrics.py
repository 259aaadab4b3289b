"""Counts, per-second statistics and ordered reads of message streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillet.functions.time import millis_to_second
from rillet.operators.payloads import decode_json

# Typed-source columns of a message topic.
VIEW_SOURCE_COLUMNS = [
    ("message", "string"),
    ("created_at", "timestamp"),
    ("event_id", "string"),
    ("origin_id", "string"),
]


def per_second_stats(typed: DataFrame, time_col: str = "created_at", text_col: str = "message") -> DataFrame:
    """Per event-time second: window_start, total_characters, total_messages.

    Characters are Unicode code points of non-null texts (null when a second
    has none).  Records without a time form one row with a null window.
    Seconds without records have no row.  Partial aggregation runs before
    the shuffle, so a crowded second costs no more than a quiet one.
    """
    return typed.groupBy(F.date_trunc("second", F.col(time_col)).alias("window_start")).agg(
        F.sum(F.char_length(F.col(text_col))).cast("bigint").alias("total_characters"),
        F.count(F.lit(1)).alias("total_messages"),
    )


def ordered_view(view: DataFrame) -> DataFrame:
    """The view in window order, the null window last."""
    return view.orderBy(F.asc_nulls_last("window_start"))


def head_rows(view: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest windows (a top-k, not a full sort)."""
    return ordered_view(view).limit(n)


def distinct_seconds(frames: DataFrame) -> DataFrame:
    """Distinct whole seconds of record time and of event time."""
    created = decode_json(frames, [("created_at", "bigint")], keep=("timestamp",))
    record = created.select(F.lit("record").alias("clock"), F.date_trunc("second", "timestamp").alias("second"))
    event = created.select(F.lit("event").alias("clock"), millis_to_second(F.col("created_at")).alias("second"))
    # Null times are dropped after the grouping, through an aggregate, so the
    # test is not pushed below the decode (where it would parse again).
    return (
        record.unionByName(event)
        .groupBy("clock", "second")
        .agg(F.count("second").alias("_n"))
        .where(F.col("_n") > 0)
        .drop("_n")
    )


def topic_depth(spark: SparkSession, frames: DataFrame, topics: list[str]) -> DataFrame:
    """Records held per topic: sum over partitions of last - first offset + 1.

    Offset gaps count and copies change nothing; a topic without records
    has depth 0.  Only two numbers per partition leave the scan.
    """
    per_partition = (
        frames.where(F.col("topic").isin(topics))
        .groupBy("topic", "partition")
        .agg((F.max("offset") + 1 - F.min("offset")).alias("span"))
    )
    per_topic = per_partition.groupBy("topic").agg(F.sum("span").alias("depth"))
    wanted = spark.createDataFrame([(t,) for t in topics], "topic string")
    # per_topic holds at most one row per requested topic.
    return wanted.join(F.broadcast(per_topic), "topic", "left").select(
        "topic", F.coalesce(F.col("depth"), F.lit(0)).cast("bigint").alias("depth")
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows per named table, nothing filtered or de-duplicated."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def typed_records(frames: DataFrame) -> DataFrame:
    """Typed source of a message topic plus the record's partition and offset."""
    dec = decode_json(
        frames,
        [("created_at", "timestamp"), ("message", "string"), ("event_id", "string")],
        keep=("timestamp", "partition", "offset"),
    )
    return dec.select(
        F.col("timestamp").alias("kafka_timestamp"), "created_at", "message", "event_id", "partition", "offset"
    )


def tail_records(frames: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` records by (timestamp, partition, offset), copies once.

    The last ``n`` record positions are found first, without reading any
    payload; only the records there are decoded.
    """
    place = ["timestamp", "partition", "offset"]
    last = frames.select(*place).distinct().orderBy(*[F.desc(c) for c in place]).limit(n)
    typed = typed_records(frames.join(F.broadcast(last), place)).dropDuplicates(["partition", "offset"])
    order = [F.desc("kafka_timestamp"), F.desc("partition"), F.desc("offset")]
    return typed.orderBy(*order).select(
        "kafka_timestamp", "created_at", "message", "event_id", "partition", "offset"
    )


def redelivered_events(frames: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with count and time span.

    A delivery is a distinct (partition, offset); the first aggregation folds
    stored copies (combining map-side), the second counts per event id.
    """
    dec = decode_json(frames, [("event_id", "string")], keep=("partition", "offset", "timestamp"))
    deliveries = dec.groupBy("event_id", "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    # Records without an event id are dropped through an aggregate flag, so
    # the test stays above the decode instead of being pushed into the scan.
    return (
        deliveries.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.max(F.col("event_id").isNotNull()).alias("_has_id"),
        )
        .where(F.col("_has_id") & (F.col("deliveries") >= 2))
        .drop("_has_id")
    )


def approx_distinct_events(frames: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct event ids per hour of record time.

    With ``rsd`` 0.01 the standard error is 1%; sketches merge map-side, so
    memory per hour is fixed however many ids it holds.
    """
    dec = decode_json(frames, [("event_id", "string")], keep=("timestamp",))
    # Null ids are ignored by the sketch; hours without any id are dropped
    # after the aggregation.
    return (
        dec.groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(
            F.approx_count_distinct("event_id", rsd).cast("double").alias("distinct_events"),
            F.count("event_id").alias("_ids"),
        )
        .where(F.col("_ids") > 0)
        .drop("_ids")
    )


def arrival_delay(frames: DataFrame, late_seconds: int = 60, accuracy: int = 10_000) -> DataFrame:
    """How far records trail their event time, per hour of record time.

    Delay is record time minus the payload's epoch-ms ``created_at``, in
    seconds (negative when a producer clock runs ahead).  Per hour: records
    with an event time, approximate median, 95th and 99th percentiles (rank
    error at most 1/``accuracy``), the largest delay and the records more
    than ``late_seconds`` late.  Percentile sketches merge map-side.  This is
    the figure to read before choosing a lateness bound for a windowed view.
    """
    dec = decode_json(frames, [("created_at", "bigint")], keep=("timestamp",))
    delay = (F.try_subtract(F.unix_millis("timestamp"), F.col("created_at")) / 1000.0).alias("delay")
    timed = dec.select(F.date_trunc("hour", "timestamp").alias("hour"), delay)
    stats = timed.groupBy("hour").agg(
        F.count("delay").alias("records"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("_q"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > late_seconds).alias("late_records"),
    )
    return stats.where(F.col("records") > 0).select(
        "hour",
        "records",
        F.col("_q")[0].alias("p50_delay"),
        F.col("_q")[1].alias("p95_delay"),
        F.col("_q")[2].alias("p99_delay"),
        "max_delay",
        "late_records",
    )


def offset_gaps(frames: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Each unbroken run of offsets missing from a topic partition, with the record times around it.

    Neighbours are found inside blocks of ``block`` offsets, so a partition
    with most of the records is read by many tasks; a second, small window
    over one row per block closes the gaps between blocks.
    """
    place = ["topic", "partition", "_block"]
    rows = frames.select("topic", "partition", "offset", "timestamp", F.floor(F.col("offset") / block).alias("_block"))
    rows = rows.repartition(*place).groupBy(*place, "offset").agg(F.min("timestamp").alias("timestamp"))
    here = F.struct("offset", "timestamp")
    inside = rows.select(*place[:2], here.alias("a"), F.lead(here).over(Window.partitionBy(*place).orderBy("offset")).alias("b"))
    ends = rows.groupBy(*place).agg(F.min(here).alias("first"), F.max(here).alias("last"))
    following = F.lead("first").over(Window.partitionBy(*place[:2]).orderBy("_block"))
    pairs = inside.union(ends.select(*place[:2], F.col("last").alias("a"), following.alias("b")))
    return pairs.where("b.offset > a.offset + 1").select(
        *place[:2],
        (F.col("a.offset") + 1).alias("first_missing"),
        (F.col("b.offset") - 1).alias("last_missing"),
        (F.col("b.offset") - F.col("a.offset") - 1).alias("missing"),
        F.col("a.timestamp").alias("before"),
        F.col("b.timestamp").alias("after"),
    )

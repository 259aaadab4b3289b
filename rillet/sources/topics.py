"""Topic frames: the record layout of a partitioned append-only log.

A topic frame has Spark's Kafka source columns.  With a broker, frames come
from ``format("kafka")``; a dump of one or more topics is stored as Parquet
in the same layout and read here as a batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.json import utf8_text

TOPIC_FRAME_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int, headers array<struct<key:string,value:binary>>"
)


def read_topics(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Bounded read of a stored topic dump from the earliest offset.

    Reading commits nothing; the filter on ``topic`` reaches the Parquet scan.
    A dump stored in fewer splits than the cluster has cores is spread
    evenly first, so payload parsing uses every core; a large dump keeps its
    splits and is not shuffled.
    """
    df = spark.read.schema(TOPIC_FRAME_SCHEMA).parquet(path)
    df = df if topic is None else df.where(F.col("topic") == topic)
    return spread_small(df)


def spread_small(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer
    partitions (the check looks at the plan only and runs no job)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def stream_topics(
    spark: SparkSession,
    folder: str,
    topic: str | None = None,
    glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Unbounded read of topic-frame Parquet files arriving in ``folder``.

    Every file present at start is read, which is the earliest offset.
    """
    reader = spark.readStream.schema(TOPIC_FRAME_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(folder)
    return df if topic is None else df.where(F.col("topic") == topic)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    read_committed: bool = False,
    min_partitions: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Unbounded read of a Kafka topic (needs the Kafka connector on the classpath).

    Each topic partition is split into offset ranges so that a micro-batch
    has at least ``min_partitions`` tasks (default: the cluster's cores),
    which spreads payload parsing without a shuffle.  The job stops when
    offsets it has yet to read are gone, unless ``fail_on_data_loss`` is off.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
        .option("includeHeaders", "true")
        .option("minPartitions", min_partitions or spark.sparkContext.defaultParallelism)
    )
    if read_committed:
        reader = reader.option("kafka.isolation.level", "read_committed")
    return reader.load()


def scan_as_text(frames: DataFrame) -> DataFrame:
    """topic, partition, offset, and key and value decoded as UTF-8 text.

    Invalid byte sequences become U+FFFD; null stays null.  Nothing is
    parsed, filtered or de-duplicated.
    """
    return frames.select(
        "topic",
        "partition",
        "offset",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    )


def write_kafka(values: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append value-only records to a Kafka topic (needs the Kafka connector)."""
    (
        values.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )

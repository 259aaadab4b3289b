"""Queries that write topics: value-only appends and the file-to-topic tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import files, payloads
from rillet.plans.common import table
from rillet.sources import topic_store
from rillet.sources.tables import new_run_dir
from rillet.streaming.runner import sub


def topic_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table's JSON payloads appended to a new three-partition topic."""
    root = new_run_dir(spark, "topic-write")
    values = payloads.encode_json(table(spark, tables_dir, "keyed_rows")).select("value")
    out = topic_store.append_values(spark, sub(root, "topics"), "keyed_dump", values, partitions=3)
    return out.select("topic", "partition", "offset", "key", "value")


def file_to_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source file turned into records of its topic, written value-only.

    Records go to one folder per topic with dense offsets; the per-file
    totals and the files that cannot be read are written beside them.
    """
    root = new_run_dir(spark, "file-to-topic")
    src = files.spread_files(table(spark, tables_dir, "source_files"))
    records = files.file_records(src)
    placed = files.topic_offsets(records)
    placed.select(
        F.lit(None).cast("binary").alias("key"), "value", "topic", F.lit(0).alias("partition"), "offset",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"), "path", "record_no",
    ).write.partitionBy("topic").parquet(sub(root, "topics"))
    files.ingest_summary(src).write.parquet(sub(root, "summary"))
    files.unreadable_files(src).write.parquet(sub(root, "unreadable"))
    # With a schema, topic names that look like numbers stay text.
    number = placed.schema["record_no"].dataType.simpleString()
    shape = f"topic string, path string, record_no {number}, value binary"
    written = spark.read.schema(shape).parquet(sub(root, "topics"))
    return written.select("path", "topic", F.col("record_no").cast("int"), "value")

"""Table access shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.sources.tables import read_table, table_path
from rillet.sources.topics import read_topics

MESSAGE_TOPIC = "message"
CDC_TOPIC = "cdc"
LINES_TOPIC = "lines"


def topic_frames(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    return read_topics(spark, table_path(tables_dir, "topic_records"), topic)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_frames(spark, tables_dir, MESSAGE_TOPIC)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)

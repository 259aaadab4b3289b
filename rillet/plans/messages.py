"""Queries over the message topic: decoding, sentiment and statistics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rillet.functions.specs import resolve
from rillet.operators import metrics, payloads, sentiment
from rillet.plans.common import messages, table, topic_frames
from rillet.sources.tables import new_run_dir
from rillet.sources.topics import scan_as_text

# The schema specs the message jobs are launched with.
MESSAGE_JSON_SPEC = '{"message":"string","created_at":"number","event_id":"string","origin_id":"string"}'
MESSAGE_AVRO_SPEC = (
    '[{"name":"message","type":"string"},{"name":"created_at","type":"long"},{"name":"event_id","type":"string"}]'
)
MESSAGE_SQL_SPEC = '{"message":"VARCHAR","created_at":"TIMESTAMP","event_id":"VARCHAR","origin_id":"VARCHAR"}'


def decode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message payloads decoded under the JSON spec, bad records as nulls."""
    return payloads.decode_json(messages(spark, tables_dir), resolve("json", MESSAGE_JSON_SPEC))


def decode_json_avro_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message payloads decoded with columns given as an Avro field list."""
    return payloads.decode_json(messages(spark, tables_dir), resolve("avro", MESSAGE_AVRO_SPEC))


def typed_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message topic as declared columns plus headers and record time."""
    return payloads.define_source(spark, "message", messages(spark, tables_dir), resolve("sql", MESSAGE_SQL_SPEC, "message"))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets missing from each topic partition: records lost before they were stored."""
    return metrics.offset_gaps(topic_frames(spark, tables_dir))


def extract_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.extract_message(messages(spark, tables_dir))


def require_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted message records; the rejected ones are written to a
    separate rejects output beside them."""
    admitted, rejected = payloads.split_admitted(messages(spark, tables_dir))
    rejected.write.parquet(os.path.join(new_run_dir(spark, "message-rejects"), "rejects"))
    return admitted


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.message_rejects(messages(spark, tables_dir))


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.epoch_to_timestamp(messages(spark, tables_dir))


def wrap_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document text wrapped as a message of one producer run."""
    docs = table(spark, tables_dir, "documents")
    return payloads.wrap_messages(docs, text="text", key="doc_id")


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.encode_json(table(spark, tables_dir, "keyed_rows"))


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.whitespace_tokens(messages(spark, tables_dir))


def keyword_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.keyword_sentiment(messages(spark, tables_dir))


def sentiment_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.sentiment_results(messages(spark, tables_dir))


def sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.sentiment_counts(sentiment.sentiment_results(messages(spark, tables_dir)))


def sentence_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.sentence_tokens(messages(spark, tables_dir))


def per_second_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-time second of the message topic: characters and messages."""
    typed = payloads.typed_source(messages(spark, tables_dir), metrics.VIEW_SOURCE_COLUMNS)
    return metrics.per_second_stats(typed)


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.head_rows(per_second_stats(spark, tables_dir), 10)


def tail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.tail_records(messages(spark, tables_dir), 5)


def distinct_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.distinct_seconds(messages(spark, tables_dir))


def redelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.redelivered_events(messages(spark, tables_dir))


def approx_distinct_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_distinct_events(messages(spark, tables_dir))


def topic_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth of the message, cdc, lines and emotions topics."""
    return metrics.topic_depth(spark, topic_frames(spark, tables_dir), ["message", "cdc", "lines", "emotions"])


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_as_text(topic_frames(spark, tables_dir))


PROJECT_TABLES = (
    "topic_records", "table_writes", "keyed_rows", "model_logits",
    "source_files", "schema_specs", "lake_snapshots", "lake_refs",
)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.row_counts({name: table(spark, tables_dir, name) for name in PROJECT_TABLES})


def resolve_schema_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and resolve each launch-time schema spec."""
    from rillet.operators.specs import resolve_specs

    return resolve_specs(table(spark, tables_dir, "schema_specs"))


def decode_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bare Avro values of the lines topic decoded to line and text."""
    from rillet.plans.common import LINES_TOPIC

    return payloads.decode_avro_lines(topic_frames(spark, tables_dir, LINES_TOPIC))


# Expected-result SQL (DuckDB dialect).

# Stored rows of each project table, nothing filtered.
TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {name}" for name in PROJECT_TABLES
)

# Sum over partitions of last - first offset + 1, zero for a missing topic.
TOPIC_DEPTH_SQL = """
WITH spans AS (
  SELECT topic, partition, max("offset") + 1 - min("offset") AS span
  FROM topic_records GROUP BY topic, partition
)
SELECT t.topic, CAST(coalesce(sum(s.span), 0) AS BIGINT) AS depth
FROM (VALUES ('message'), ('cdc'), ('lines'), ('emotions')) AS t(topic)
LEFT JOIN spans s ON s.topic = t.topic
GROUP BY t.topic
"""


def arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of record time, how far message records trail their event time."""
    return metrics.arrival_delay(messages(spark, tables_dir))

"""Launchable jobs with stable checkpoints, and a command line for them.

Each job reads a topic from Kafka when ``brokers`` is given, else from a
folder of topic-frame Parquet files, and keeps its checkpoint at a fixed
place below the session's ``spark.checkpoint.dir`` (per topic, or per
consumer group and topic), so launching it again resumes where it stopped.

    python -m rillet.streaming.entry lake-ingest --topic message \\
        --source /data/topics --output /lake/message --format json \\
        --spec '{"message":"string","created_at":"number"}' --run-seconds 300
"""

from __future__ import annotations

import argparse
import importlib
import os

from pyspark.sql import DataFrame, SparkSession

from rillet.functions.specs import resolve
from rillet.operators import payloads
from rillet.sources.tables import work_dir
from rillet.sources.topics import stream_kafka, stream_topics
from rillet.streaming import jobs, views


def _source(spark: SparkSession, topic: str, source: str | None, brokers: str | None,
            glob: str | None = None, read_committed: bool = False) -> DataFrame:
    if brokers:
        return stream_kafka(spark, brokers, topic, read_committed=read_committed)
    if not source:
        raise ValueError("give either brokers or a source folder")
    return stream_topics(spark, source, topic, glob=glob)


def _home(spark: SparkSession, job: str, *names: str) -> str:
    return os.path.join(work_dir(spark), job, *names)


def lake_ingest(spark: SparkSession, topic: str, run_seconds: float | None, output: str, payload_format: str,
                spec: str, style: str = "json", source: str | None = None, brokers: str | None = None,
                glob: str | None = None):
    """Stream ``topic`` into the branched table at ``output``, then audit and publish."""
    resolve(style, spec, topic)
    return jobs.lake_ingest(
        _source(spark, topic, source, brokers, glob), output, style, spec, topic, _home(spark, "lake-ingest", topic),
        available_now=run_seconds is None, run_seconds=run_seconds, payload_format=payload_format,
    )


def raw_archive(spark: SparkSession, topic: str, run_seconds: float | None, output: str, fmt: str = "json",
                source: str | None = None, brokers: str | None = None, glob: str | None = None) -> None:
    """Archive the unparsed records of ``topic`` to ``output``."""
    jobs.archive_raw(_source(spark, topic, source, brokers, glob), output, _home(spark, "raw-archive", topic), fmt,
                     available_now=run_seconds is None, run_seconds=run_seconds)


def sentiment(spark: SparkSession, source_topic: str, group: str, out_topic_path: str, out_topic: str,
              source: str | None = None, brokers: str | None = None, run_seconds: float | None = None,
              glob: str | None = None) -> None:
    """Label ``source_topic`` and publish one result per record, resuming for ``group``."""
    jobs.sentiment_to_topic(_source(spark, source_topic, source, brokers, glob), out_topic_path, out_topic,
                            _home(spark, "sentiment", group, source_topic), available_now=run_seconds is None,
                            run_seconds=run_seconds)


def live_view(spark: SparkSession, topic: str, spec: str, source: str | None = None, brokers: str | None = None,
              run_seconds: float | None = None, glob: str | None = None, rebuild: bool = False) -> views.MaterializedView:
    """Typed source over ``topic`` under a SQL spec, and its per-second view; ``rebuild`` drops the view first."""
    typed = payloads.typed_source(_source(spark, topic, source, brokers, glob), resolve("sql", spec, topic))
    return views.maintain_per_second_view(typed, _home(spark, "live-view", topic), run_seconds is None, 30, run_seconds,
                                          rebuild=rebuild)


def emotion(spark: SparkSession, topic: str, group: str, out_topic_path: str, model: str, source: str | None = None,
            brokers: str | None = None, run_seconds: float | None = None, glob: str | None = None) -> None:
    """Classify the committed records of ``topic`` and publish them, resuming for ``group``.

    ``model`` names a function as ``module:function``; it loads the classifier
    in each worker.
    """
    module, function = model.split(":")
    load = getattr(importlib.import_module(module), function)
    jobs.emotion_inference(_source(spark, topic, source, brokers, glob, read_committed=True), out_topic_path,
                           _home(spark, "emotion", group, topic), load, run_seconds is None, run_seconds)


def change_capture(spark: SparkSession, source: str, table: str, run_seconds: float | None = None) -> jobs.ChangeCapture:
    """Deliver the rows of the Parquet table ``table``, then the changes that the writes landing in ``source`` make."""
    writes = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    home = _home(spark, "change-capture", os.path.basename(os.path.normpath(table)))
    return jobs.change_capture(writes, spark.read.parquet(table), home, run_seconds is None, run_seconds)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="rillet")
    sub = p.add_subparsers(dest="job", required=True)
    capture = sub.add_parser("change-capture")
    capture.add_argument("--source", required=True, help="folder where files of writes land")
    capture.add_argument("--table", required=True, help="the keyed table as it stands at the start")
    capture.add_argument("--run-seconds", type=float)
    for name in ("lake-ingest", "raw-archive", "sentiment", "live-view", "emotion"):
        s = sub.add_parser(name)
        s.add_argument("--topic", required=True)
        s.add_argument("--source")
        s.add_argument("--glob", help="only files of the source folder whose names match")
        s.add_argument("--brokers")
        s.add_argument("--run-seconds", type=float)
        if name in ("lake-ingest", "raw-archive"):
            s.add_argument("--output", required=True)
            s.add_argument("--format", default="json")
        if name in ("lake-ingest", "live-view"):
            s.add_argument("--spec", required=True)
            s.add_argument("--style", default="json" if name == "lake-ingest" else "sql")
        if name == "live-view":
            s.add_argument("--rebuild", action="store_true", help="drop the view and build it anew")
        if name in ("sentiment", "emotion"):
            s.add_argument("--group", required=True)
            s.add_argument("--out-path", required=True)
        if name == "sentiment":
            s.add_argument("--out-topic", default="sentiment")
        if name == "emotion":
            s.add_argument("--model", required=True, help="module:function that loads the classifier")
    a = p.parse_args(argv)
    spark = SparkSession.builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()
    if a.job == "lake-ingest":
        lake_ingest(spark, a.topic, a.run_seconds, a.output, a.format, a.spec, a.style, a.source, a.brokers, a.glob)
    elif a.job == "raw-archive":
        raw_archive(spark, a.topic, a.run_seconds, a.output, a.format, a.source, a.brokers, a.glob)
    elif a.job == "sentiment":
        sentiment(spark, a.topic, a.group, a.out_path, a.out_topic, a.source, a.brokers, a.run_seconds, a.glob)
    elif a.job == "emotion":
        emotion(spark, a.topic, a.group, a.out_path, a.model, a.source, a.brokers, a.run_seconds, a.glob)
    elif a.job == "change-capture":
        change_capture(spark, a.source, a.table, a.run_seconds)
    else:
        live_view(spark, a.topic, a.spec, a.source, a.brokers, a.run_seconds, a.glob, a.rebuild)


if __name__ == "__main__":
    main()

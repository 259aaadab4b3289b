"""Starting, bounding and stopping streaming queries."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def run(
    writer: DataStreamWriter,
    checkpoint: str,
    available_now: bool = True,
    trigger_seconds: int = 30,
    run_seconds: float | None = None,
) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint`` and block until it is done.

    With ``available_now`` the query processes everything present and
    stops.  Otherwise it runs on a ``trigger_seconds`` processing-time
    trigger for ``run_seconds`` (forever when None) and is then stopped.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
        if run_seconds is None:
            query.awaitTermination()
        else:
            query.awaitTermination(run_seconds)
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def sub(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)

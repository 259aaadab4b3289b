"""Named Parquet tables inside a folder, and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """Where a stream finds table ``name``, be it one file or a folder of files.

    The braces make the path a pattern, as Spark's streams accept no plain file.
    """
    return os.path.join(tables_dir, f"{{{name}}}.parquet")


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, table versions and lineage cuts live below it, so
    they survive the loss of any executor.  The folder must be set on the
    session or the context; nothing falls back to a machine-local path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work folder for one run of ``job``."""
    return os.path.join(work_dir(spark), f"{job}-{uuid.uuid4().hex}")

"""Files from storage as rows of whole content, ready for the file operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_files(spark: SparkSession, paths: list[str], fmt: str, topic: str) -> DataFrame:
    """One row per file: path, format, topic, content and modified_at.

    Each file is read whole (``wholetext``), so line numbers and CSV records
    never depend on how a file would be split; files are spread over tasks.
    """
    return spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.lit(fmt).alias("format"),
        F.lit(topic).alias("topic"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """path, line (1-based) and text of every line of large text files.

    Files are read in splits, so one file spreads over many tasks.  Rows of
    one split arrive in order inside their Spark partition; each split's
    first index and row count give, through a running total over the earlier
    splits of the same file (a table of one row per split), the number of
    its first line.  Line breaks are \\n, \\r\\n or \\r; the text reader drops a
    leading byte-order mark.
    """
    from pyspark.sql import Window

    pid = F.spark_partition_id()
    tagged = (
        spark.read.text(paths)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_split"),
            pid.alias("_pid"),
            (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)).alias("_local"),
            F.col("value").alias("text"),
        )
        .checkpoint(eager=True)
    )
    splits = tagged.groupBy("path", "_split", "_pid").agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    starts = splits.select(
        "path", "_split", "_pid", "_first",
        (F.sum("_n").over(Window.partitionBy("path").orderBy("_split")) - F.col("_n")).alias("_before"),
    )
    return tagged.join(starts, ["path", "_split", "_pid"]).select(
        "path",
        (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("bigint").alias("line"),
        "text",
    )

"""Dense ranks within a few large groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: str, order: list[str], name: str) -> tuple[DataFrame, DataFrame]:
    """``df`` with a rank from 0, without gaps, in each value of ``group``; and (group, n), the sizes.

    Rows are ranked inside their partition and shifted by the counts of the
    partitions before it, so a group may hold any share of the rows.  The
    input is written to the checkpoint folder first, which fixes its
    partitions.  ``order`` sorts rows of a partition only.
    """
    tagged = df.withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = tagged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")
    starts = counts.select("_part", group, before.alias("_before"))
    here = F.row_number().over(Window.partitionBy("_part", group).orderBy(*order)) - 1
    ranked = tagged.withColumn("_here", here).join(starts, ["_part", group])
    ranked = ranked.select(*df.columns, (F.col("_here") + F.col("_before")).alias(name))
    return ranked, counts.groupBy(group).agg(F.sum("_n").alias("n"))

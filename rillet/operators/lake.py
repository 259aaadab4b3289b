"""Branched lake tables: write-audit-publish and snapshot lineage.

Two parts:

* :class:`StagedTable`, a table with a ``staging`` and a ``main`` branch kept
  as plain Parquet where no table format with branches is available.
  Micro-batches are appended to ``staging`` only; publishing moves ``main``
  to the head of ``staging`` without copying rows.
* Operators over a table format's snapshot and ref metadata: branch heads,
  lineage walks and fast-forward checks.  Lines are walked by pointer
  jumping, so a line of length d costs log2(d) joins, not d.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.topic_store import _exists

MAIN = "main"
STAGING = "staging"


class StagedTable:
    """A lake table with ``main`` and ``staging`` branches.

    Layout under ``root``:

    * ``data/batch_id=<n>/``: rows of micro-batch ``n``;
    * ``commits/batch_id=<n>/``: one row per committed batch, written after
      its data, so a batch without a commit is invisible;
    * ``refs/``: one row per branch move; the latest row per branch wins;
    * ``schema/``: the declared columns.

    Re-running a batch overwrites its own folders, so a replayed micro-batch
    adds no rows.  One writer per table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _p(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    # -- lifecycle

    def exists(self) -> bool:
        return _exists(self.spark, self._p("schema"))

    def create(self, ddl: str, replace: bool = False, checkpoint: str | None = None) -> "StagedTable":
        """Create the empty table with both branches; never replaces unasked.

        ``checkpoint`` ties the table to the one streaming checkpoint whose
        batch ids name its batches: a stream with another checkpoint would
        restart at batch 0 and overwrite staged batches, so it is refused.
        """
        if self.exists() and not replace:
            owner = self.checkpoint()
            if checkpoint is not None and owner is not None and owner != checkpoint:
                raise ValueError(f"table {self.root} is written by checkpoint {owner}, not {checkpoint}")
            return self
        self.spark.createDataFrame([(ddl, checkpoint)], "ddl string, checkpoint string").write.mode(
            "overwrite"
        ).parquet(self._p("schema"))
        self.spark.createDataFrame([], "batch_id bigint, committed_at timestamp, added_records bigint").write.mode(
            "overwrite"
        ).parquet(self._p("commits"))
        self._move(MAIN, -1, mode="overwrite")
        self._move(STAGING, -1)
        return self

    def ddl(self) -> str:
        return self.spark.read.parquet(self._p("schema")).first()["ddl"]

    def checkpoint(self) -> str | None:
        """The streaming checkpoint this table is tied to, if any."""
        return self.spark.read.parquet(self._p("schema")).first()["checkpoint"]

    # -- writes

    def stage(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows`` to ``staging`` as batch ``batch_id`` (idempotent)."""
        rows.write.mode("overwrite").parquet(self._p("data", f"batch_id={batch_id}"))
        added = self.spark.read.parquet(self._p("data", f"batch_id={batch_id}")).count()
        self.spark.createDataFrame(
            [(batch_id, added)], "batch_id bigint, added_records bigint"
        ).select("batch_id", F.current_timestamp().alias("committed_at"), "added_records").write.mode(
            "overwrite"
        ).parquet(self._p("commits", f"batch_id={batch_id}"))

    def stage_by(self, rows: DataFrame, batch_col: str) -> None:
        """Stage several batches in one pass, one per value of ``batch_col``."""
        rows.withColumnRenamed(batch_col, "batch_id").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(self._p("data"))
        counts = (
            self.spark.read.parquet(self._p("data"))
            .join(rows.select(F.col(batch_col).alias("batch_id")).distinct(), "batch_id", "left_semi")
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("added_records"))
        )
        counts.select("batch_id", F.current_timestamp().alias("committed_at"), "added_records").write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self._p("commits"))

    def _move(self, ref: str, batch_id: int, mode: str = "append") -> None:
        self.spark.createDataFrame([(ref, int(batch_id))], "ref_name string, batch_id bigint").select(
            "ref_name", "batch_id", F.current_timestamp().alias("moved_at"),
            F.lit(self._ref_count()).cast("bigint").alias("move_no"),
        ).write.mode(mode).parquet(self._p("refs"))

    def _ref_count(self) -> int:
        if not _exists(self.spark, self._p("refs")):
            return 0
        return self.spark.read.parquet(self._p("refs")).count()

    # -- reads

    def commits(self) -> DataFrame:
        return self.spark.read.parquet(self._p("commits"))

    def head(self, ref: str) -> int:
        """Batch id at the head of a branch (-1 when empty)."""
        if ref == STAGING:
            m = self.commits().agg(F.max("batch_id")).first()[0]
            return -1 if m is None else int(m)
        refs = self.spark.read.parquet(self._p("refs")).where(F.col("ref_name") == ref)
        row = refs.agg(F.max_by("batch_id", "move_no")).first()[0]
        return -1 if row is None else int(row)

    def read(self, ref: str = MAIN) -> DataFrame:
        """Rows of a branch; partition pruning keeps later batches unread."""
        head = self.head(ref)
        if head < 0 or not _exists(self.spark, self._p("data")):
            return self.spark.createDataFrame([], self.ddl())
        data = self.spark.read.parquet(self._p("data")).where(F.col("batch_id") <= head)
        committed = self.commits().where(F.col("batch_id") <= head).select("batch_id")
        return data.join(committed, "batch_id", "left_semi").drop("batch_id")

    def audit(self) -> DataFrame:
        """Row counts of both branches now, from the commit log alone.

        Each commit records the rows its batch added, so an audit reads one
        small row per batch instead of scanning the data.  The counts are
        taken when called: an audit is a snapshot, not a view.
        """
        main_head = self.head(MAIN)
        c = self.commits().agg(
            F.coalesce(F.sum("added_records"), F.lit(0)).alias("staging"),
            F.coalesce(F.sum(F.when(F.col("batch_id") <= main_head, F.col("added_records"))), F.lit(0)).alias("main"),
        ).first()
        return self.spark.createDataFrame(
            [(MAIN, int(c["main"])), (STAGING, int(c["staging"]))], "branch string, rows bigint"
        )

    def publish(self) -> int:
        """Fast-forward ``main`` to the head of ``staging``; no rows move."""
        head = self.head(STAGING)
        if head > self.head(MAIN):
            self._move(MAIN, head)
        return head

    def history(self) -> DataFrame:
        """Branch heads and the number of commits."""
        n = self.commits().count()
        return self.spark.createDataFrame(
            [(MAIN, self.head(MAIN), n), (STAGING, self.head(STAGING), n)],
            "ref_name string, batch_id bigint, commits bigint",
        )


# ---------------------------------------------------------------- snapshot metadata


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def line_walk(snapshots: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Per snapshot: depth, records and root of its line, and whether the
    line ends at an absent parent.

    Pointer jumping: each round every snapshot's pointer skips as far again
    as it already reaches, adding the skipped depth and records.  Returns
    the walk and the jump tables (2^k-th ancestor per round) used for
    level-ancestor queries.
    """
    s = snapshots.select("table_name", "snapshot_id", "parent_id", F.coalesce("added_records", F.lit(0)).alias("rec"))
    present = s.select("table_name", F.col("snapshot_id").alias("parent_id"), F.lit(True).alias("_p"))
    state = _checkpointed(
        s.join(present, ["table_name", "parent_id"], "left").select(
            "table_name",
            "snapshot_id",
            F.when(F.col("_p"), F.col("parent_id")).alias("jump"),
            F.lit(1).cast("bigint").alias("depth"),
            F.col("rec").cast("bigint").alias("records"),
            F.col("snapshot_id").alias("root"),
            (F.col("parent_id").isNotNull() & F.col("_p").isNull()).alias("truncated"),
        )
    )
    jumps = [state.select("table_name", "snapshot_id", "jump")]
    # A line holds at most the largest table's snapshot count n, and after r
    # rounds every pointer has skipped 2^r snapshots, so ceil(log2 n) rounds
    # reach every line's end (and bound the work should parents form a cycle).
    largest = s.groupBy("table_name").count().agg(F.max("count")).first()[0] or 1
    rounds = max(1, math.ceil(math.log2(largest)))
    for _ in range(rounds):
        j = state.select(
            "table_name",
            F.col("snapshot_id").alias("jump"),
            F.col("jump").alias("j_jump"),
            F.col("depth").alias("j_depth"),
            F.col("records").alias("j_records"),
            F.col("root").alias("j_root"),
            F.col("truncated").alias("j_truncated"),
        )
        # Finished lines have no pointer; kept out of the join, they cannot meet in one task.
        finished = state.where("jump is null").select(state.columns)
        joined = state.where("jump is not null").join(j, ["table_name", "jump"])
        state = _checkpointed(
            joined.select(
                "table_name",
                "snapshot_id",
                F.col("j_jump").alias("jump"),
                (F.col("depth") + F.col("j_depth")).alias("depth"),
                (F.col("records") + F.col("j_records")).alias("records"),
                F.col("j_root").alias("root"),
                F.col("j_truncated").alias("truncated"),
            ).union(finished)
        )
        jumps.append(state.select("table_name", "snapshot_id", "jump"))
    return state.drop("jump"), jumps[:-1] if len(jumps) > 1 else jumps


def branch_lineage(snapshots: DataFrame, refs: DataFrame) -> DataFrame:
    """Per ref: depth, records, root and truncation of its line."""
    walk, _ = line_walk(snapshots)
    r = refs.join(walk, ["table_name", "snapshot_id"], "left")
    found = F.col("depth").isNotNull()
    return r.select(
        "table_name",
        "ref_name",
        F.coalesce(F.col("depth"), F.lit(0)).cast("bigint").alias("depth"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.when(found, F.col("root")).alias("root"),
        F.when(found, F.col("truncated")).otherwise(F.lit(True)).alias("truncated"),
    )


def table_history(snapshots: DataFrame, refs: DataFrame) -> DataFrame:
    """Each ref's head with its commit time, and the table's commit count."""
    heads = snapshots.select("table_name", "snapshot_id", F.col("committed_at").alias("head_committed_at"))
    counts = snapshots.groupBy("table_name").agg(F.count(F.lit(1)).alias("commits"))
    return (
        refs.join(heads, ["table_name", "snapshot_id"], "left")
        .join(counts, "table_name", "left")
        .select(
            "table_name", "ref_name", "ref_type", "snapshot_id", "head_committed_at",
            F.coalesce(F.col("commits"), F.lit(0)).cast("bigint").alias("commits"),
        )
    )


def _ancestor(pairs: DataFrame, jumps: list[DataFrame], start: str, steps: str, out: str) -> DataFrame:
    """The ``steps``-th ancestor of ``start`` by binary lifting over ``jumps``."""
    cur = pairs.withColumn(out, F.col(start))
    for k, jt in enumerate(jumps):
        bit = F.shiftright(F.col(steps), k).bitwiseAND(F.lit(1)) == 1
        j = jt.select("table_name", F.col("snapshot_id").alias(out), F.col("jump").alias("_next"))
        cur = cur.join(j, ["table_name", out], "left").withColumn(
            out, F.when(bit, F.col("_next")).otherwise(F.col(out))
        ).drop("_next")
    return cur


def publish_check(snapshots: DataFrame, refs: DataFrame) -> DataFrame:
    """Whether each table's ``main`` lies on ``staging``'s line, and where
    ``main`` would point after a fast-forward."""
    walk, jumps = line_walk(snapshots)
    branches = refs.where(F.col("ref_type") == "branch")
    main = branches.where(F.col("ref_name") == MAIN).select("table_name", F.col("snapshot_id").alias("main_before"))
    staging = branches.where(F.col("ref_name") == STAGING).select(
        "table_name", F.col("snapshot_id").alias("staging_head")
    )
    pairs = main.join(staging, "table_name")
    depth = walk.select("table_name", "snapshot_id", "depth")
    pairs = (
        pairs.join(depth.withColumnRenamed("snapshot_id", "main_before").withColumnRenamed("depth", "d_main"),
                   ["table_name", "main_before"], "left")
        .join(depth.withColumnRenamed("snapshot_id", "staging_head").withColumnRenamed("depth", "d_staging"),
              ["table_name", "staging_head"], "left")
        .withColumn("_steps", F.col("d_staging") - F.col("d_main"))
    )
    climbed = _ancestor(pairs.where(F.col("_steps") >= 0), jumps, "staging_head", "_steps", "_at")
    on_line = climbed.select("table_name", (F.col("_at") == F.col("main_before")).alias("_on"))
    result = pairs.join(on_line, "table_name", "left")
    can = (F.col("main_before") == F.col("staging_head")) | F.coalesce(F.col("_on"), F.lit(False))
    return result.select(
        "table_name",
        "main_before",
        "staging_head",
        can.alias("can_publish"),
        F.when(can, F.col("staging_head")).otherwise(F.col("main_before")).alias("main_after"),
    )

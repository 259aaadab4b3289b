"""A backfill of the keyed table that runs while the table is written to.

Each micro-batch of writes is applied and delivered as live events; then the
next part of the backfill is read from the table as it stands and delivered as
``read`` events.  Every event carries the table version it belongs to, so a
consumer keeps the newest image of each key whatever order it sees them in: a
read never overwrites a later change, and a deleted row does not come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import changes
from rillet.streaming.jobs import KeyedTableStream
from rillet.streaming.runner import fs_exists, sub

DELIVERED_DDL = f"version bigint, place bigint, seq bigint, event_id string, action string, after {changes.ROW_TYPE}, chunk bigint"
LAST = (1 << 63) - 1


class LiveBackfill:
    """Deliver the keyed table to a consumer in parts, between batches of live changes.

    The cursor runs over ``updated_at``: the start table is cut at ``parts - 1``
    bounds, which are stored, and a delivered part has a folder of its own.  A
    stopped job goes on with the first part that has none.  A row that a write
    moves to another part is delivered by that write's event.  ``chunk_rows``
    rows make a chunk of read events.
    """

    def __init__(self, spark: SparkSession, root: str, start: DataFrame, parts: int = 8, chunk_rows: int = 10):
        self.spark, self.root, self.parts, self.chunk_rows = spark, root, parts, chunk_rows
        self.table = KeyedTableStream(spark, sub(root, "state"), start)
        path = sub(root, "bounds")
        if not fs_exists(spark, sub(path, "_SUCCESS")):
            shares = [i / parts for i in range(1, parts)] or [1.0]
            cuts = F.percentile_approx(F.unix_micros("updated_at"), shares, 10000)
            start.agg(cuts.alias("cuts")).write.mode("overwrite").parquet(path)
        self.cuts = (spark.read.parquet(path).first()["cuts"] or [0] * (parts - 1))[: parts - 1]

    def _read_path(self, part: int) -> str:
        return sub(self.root, "reads", f"part={part}")

    def next_part(self) -> int:
        """The first part not yet delivered; ``parts`` when the backfill is done."""
        done = (fs_exists(self.spark, sub(self._read_path(p), "_SUCCESS")) for p in range(self.parts))
        return next((p for p, there in enumerate(done) if not there), self.parts)

    def deliver_part(self) -> bool:
        """Deliver the next part from the table as it stands; false when none is left."""
        part = self.next_part()
        if part == self.parts:
            return False
        at = F.coalesce(F.unix_micros("updated_at"), F.lit(-LAST - 1))
        low, high = ([-LAST - 1, *self.cuts][part], [*self.cuts, LAST][part])
        rows = self.table.table().where((at > low) & (at <= high) if part else at <= high)
        reads = changes.backfill(rows, batch_size=self.chunk_rows)
        version = F.lit(self.table.last_version()).cast("bigint").alias("version")
        reads = reads.select(version, F.lit(LAST).alias("place"), F.lit(None).cast("bigint").alias("seq"), "event_id", "action", "after", F.col("batch").alias("chunk"))
        reads.write.mode("overwrite").parquet(self._read_path(part))
        return True

    def apply(self, writes: DataFrame, batch_id: int) -> None:
        """Apply and deliver a micro-batch of writes, then a part of the backfill.  A replay delivers the same events."""
        self.table.apply(writes, batch_id)
        self.deliver_part()

    def finish(self) -> None:
        """Deliver the parts that are left once no more writes come."""
        while self.deliver_part():
            pass

    def delivered(self) -> DataFrame:
        """All events delivered so far; ``version`` and ``place`` give their order."""
        live = self.table.events(keep_batch=True)
        live = live.select(
            F.col("batch_id").cast("bigint").alias("version"), F.col("seq").alias("place"), "seq", "event_id", "action", "after",
            F.lit(None).cast("bigint").alias("chunk"),
        )
        reads = self.spark.read.schema(DELIVERED_DDL).parquet(*(self._read_path(p) for p in range(self.next_part()))) if self.next_part() else None
        return live if reads is None else live.unionByName(reads)


def consume(events: DataFrame) -> DataFrame:
    """The rows a consumer holds after applying delivered events in any order, with the last write to each key."""
    last = events.groupBy("event_id").agg(F.max_by("after", F.struct("version", "place")).alias("row"), F.max("seq").alias("last_seq"))
    return last.where("row is not null").select("row.*", "last_seq")

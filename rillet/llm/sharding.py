"""Dealing documents to shards of nearly equal size by vector bin packing.

Copies of a text form a group with a vector of bytes, words and rows.  Groups
are placed largest first on the shard whose free capacity has the highest dot
product with that vector.  A group larger than a small part of a shard is cut
into several first, down to single rows where the text itself is long.  Groups are spread over blocks by hash, and every block
fills all shards evenly on its own, so blocks are independent tasks of bounded
size and their sums stay even.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.ranks import rank_within

BLOCK_GROUPS = 20_000
ROW_BYTES = 16  # what a row takes besides its text
_WEIGHTS = np.array([1.0, 0.05, 0.05])  # bytes decide, words and rows break near ties


def place_groups(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``sizes`` (bytes, words, rows), placed largest first by dot product."""
    scale = _WEIGHTS / np.maximum(sizes.sum(axis=0) / shards, 1)
    vectors = sizes * scale
    free = np.tile(_WEIGHTS, (shards, 1))
    out = np.zeros(len(sizes), dtype=np.int32)
    for i in np.argsort(-sizes[:, 0], kind="stable"):
        out[i] = best = int(np.argmax(free @ vectors[i]))
        free[best] -= vectors[i]
    return out


def deal_to_shards(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 16; ``slot`` counts the rows of a
    shard from 0 without gaps.  Null texts have no bytes and the checksum of an
    empty text.  Copies of a text share a shard unless together they outgrow a
    twentieth of one.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("_text"),
        F.size(F.split(F.coalesce("text", F.lit("")), " ")).cast("bigint").alias("_words"),
    ).checkpoint()
    groups = rows.groupBy("_text", "text_crc32").agg(F.sum("size").alias("all")).checkpoint()
    total, n = groups.agg(F.sum("all"), F.count(F.lit(1))).first()
    most = max(1, (total or 0) // (shards * 20))
    cuts = groups.select("_text", "text_crc32", F.ceil(F.col("all") / most).alias("_cuts"))
    row = F.monotonically_increasing_id()
    salt = F.when(F.col("_cuts") == 1, 0).when(F.col("size") * 2 > most, row).otherwise(F.pmod(F.xxhash64(row), "_cuts"))
    rows = rows.join(cuts, ["_text", "text_crc32"]).withColumn("_cut", salt).drop("_cuts").checkpoint()
    key = ["_text", "text_crc32", "_cut"]
    parts = rows.groupBy(*key).agg(F.sum("size").alias("bytes"), F.sum("_words").alias("words"), F.count(F.lit(1)).alias("rows"))
    blocks = -(-(n or 1) // BLOCK_GROUPS)

    def place(table: pa.Table) -> pa.Table:
        sizes = np.column_stack([table[c].to_numpy() for c in ("bytes", "words", "rows")]).astype(float)
        return table.select(key).append_column("shard", pa.array(place_groups(sizes, shards)))

    block = F.pmod(F.xxhash64(F.lit(7), *key), F.lit(blocks))
    placed = parts.groupBy(block).applyInArrow(place, "_text bigint, text_crc32 bigint, _cut bigint, shard int")
    dealt = rows.join(placed.checkpoint(), key).select("doc_id", "size", "text_crc32", "shard")
    return rank_within(dealt, "shard", ["doc_id", "text_crc32"], "slot")[0]

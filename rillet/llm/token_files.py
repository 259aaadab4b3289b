"""Token ids of a corpus in files that give any token without decoding its block.

Ids are stored as directly addressable codes.  The lowest byte of every id
forms level 0; ids above 255 continue on level 1, and so on.  A bit per entry
tells whether its id continues, and a rank directory holds the number of set
bits before every 64 of them, so the place of an id on the next level is one
lookup and one bit count away.

Files are Parquet folders with one row per block: whole documents in ascending
order, about a million ids together.  ``part`` and ``block`` number the rows
in document order.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.text import slices

BLOCK_IDS = 1 << 20


def encode_levels(ids: np.ndarray) -> list[tuple[bytes, bytes, bytes]]:
    """(chunks, continuation bits, rank directory) of each level for unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.append(bits, np.zeros(-len(bits) % 8, np.uint8))
        ones = np.bitwise_count(bits.view(np.uint64)).astype(np.int64)
        levels.append((rest.astype(np.uint8).tobytes(), bits.tobytes(), (np.cumsum(ones) - ones).astype("<u4").tobytes()))
        rest = rest[more] >> 8
    return levels


class Codes:
    """Random access to the ids of one block."""

    def __init__(self, levels: list[tuple[bytes, bytes, bytes]]) -> None:
        self._levels = [(np.frombuffer(c, np.uint8), np.frombuffer(b, "<u8"), np.frombuffer(r, "<u4")) for c, b, r in levels]

    def take(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given places, each found on its own."""
        out, live = np.zeros(len(at), dtype=np.uint32), np.arange(len(at))
        at = np.asarray(at, dtype=np.int64)
        for depth, (chunks, bits, ranks) in enumerate(self._levels):
            if not len(live):
                break
            out[live] |= chunks[at].astype(np.uint32) << np.uint32(8 * depth)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            goes_on = (word >> bit) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            at = (ranks[at >> 6].astype(np.int64) + np.bitwise_count(below))[goes_on]
            live = live[goes_on]
        return out


def write_token_files(docs: DataFrame, path: str, encoder: Callable[[], Callable[[str], bytes]], end_id: int) -> None:
    """Encode every text and write its ids, followed by ``end_id``, to a new folder ``path`` in order of doc_id.

    ``docs`` needs doc_id and text; other columns are ignored.  ``encoder()``
    gives, in each task, a function from text to little-endian 32-bit ids; if
    it has a method ``column`` for many texts at once, that one is used.
    Null texts count as empty, null doc_ids come first, and rows that share a
    doc_id stand side by side.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    stop = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(), TaskContext.get().partitionId()
        column = getattr(encode, "column", lambda texts: [encode(t or "") for t in texts.to_pylist()])
        names, ids, block = [], [], 0

        def flush() -> pa.RecordBatch:
            levels = encode_levels(np.frombuffer(b"".join(ids), dtype="<u4"))
            row = {
                "part": part,
                "block": block,
                "doc_ids": names,
                "ends": np.cumsum([len(i) // 4 for i in ids]).tolist(),
                "levels": [{"chunks": c, "more": b, "ranks": r} for c, b, r in levels],
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = None
        for batch in batches:
            if schema is None:
                level = pa.struct([(k, pa.binary()) for k in ("chunks", "more", "ranks")])
                fields = {"part": pa.int32(), "block": pa.int32(), "doc_ids": pa.list_(batch.schema.field("doc_id").type)}
                schema = pa.schema(fields | {"ends": pa.list_(pa.int64()), "levels": pa.list_(level)})
            size = sum(map(len, ids)) // 4
            for piece in slices(batch, "text", 1 << 23):
                for doc_id, found in zip(piece["doc_id"].to_pylist(), column(piece["text"])):
                    names.append(doc_id)
                    ids.append(found + stop)
                    size += len(ids[-1]) // 4
                    if size >= BLOCK_IDS:
                        yield flush()
                        names, ids, size, block = [], [], 0, block + 1
        if names:
            yield flush()

    level = "array<struct<chunks:binary,more:binary,ranks:binary>>"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    shape = f"part int, block int, doc_ids array<{kind}>, ends array<bigint>, levels {level}"
    ordered.mapInArrow(run, shape).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """Documents of token files: (doc_id, start, n_tokens) and the ids, or with ``digest`` their CRC-32.

    ``start`` counts the ids of all documents before it.  Blocks get their
    start from running totals over parts, and over the blocks of a part.
    """
    blocks = spark.read.parquet(path)
    totals = blocks.select("part", "block", F.element_at("ends", -1).alias("n"))
    parts = totals.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    starts = totals.select("part", "block", within.alias("within")).join(parts, "part")
    placed = blocks.join(starts.select("part", "block", (F.col("before") + F.col("within")).alias("first")), ["part", "block"])
    last = "ids_crc32" if digest else "ids"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ends = batch["ends"][i].values.to_numpy()
                codes = Codes([(x["chunks"], x["more"], x["ranks"]) for x in batch["levels"][i].as_py()])
                starts = np.concatenate([[0], ends[:-1]])
                ids = codes.take(np.arange(ends[-1]))
                texts = (ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist()))
                held = pa.array([zlib.crc32(t) for t in texts], pa.int64()) if digest else pa.array(texts, pa.binary())
                columns = [batch["doc_ids"][i].values, pa.array(starts + batch["first"][i].as_py()), pa.array(ends - starts), held]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", last])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    shape = f"doc_id {kind}, start bigint, n_tokens bigint, {last} {'bigint' if digest else 'binary'}"
    return placed.select("doc_ids", "ends", "levels", "first").mapInArrow(run, shape)

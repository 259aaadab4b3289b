"""Near-duplicate texts by SimHash fingerprints, found with Golay-code keys.

A 64-bit fingerprint is cut into three segments.  When two fingerprints differ
in at most two bits, one segment is free of errors, and the segment after it
or the one before it has at most one; of the three neighbouring pairs of
segments (first exact, second with at most one error) at least one fits.  The
second segment of a pair is decoded with the perfect (23, 12) Golay code: its
keys are the indices of all codewords within four bits, one or six of them,
and two segments one bit apart always share one.  A join on (exact segment,
codeword index) therefore finds every fingerprint that can have a partner.

Candidates are verified without forming pairs: two fingerprints differ in at
most two bits exactly when some 64-bit value lies within one bit of both, so
every candidate is filed under the 65 values next to it and tied to the least
fingerprint filed there.  The work grows with the number of different
fingerprints, not with the square of a group of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.text import slices

_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, the Golay generator polynomial
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _syndrome(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words on division by the generator polynomial."""
    rest = word.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (_GENERATOR << (bit - 11))
    return rest


def _error_table() -> np.ndarray:
    """The error pattern of up to three bits behind each of the 2,048 syndromes."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, dtype=np.int64)
    table[_syndrome(errors)] = errors
    return table


def codeword_indices(segment: np.ndarray) -> np.ndarray:
    """Indices of the Golay codewords nearest to a 23-bit word and to each of its one-bit neighbours.

    One row of 24 for each word, with repeats; they are the codewords within
    four bits of it.
    """
    near = segment[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])[None, :]
    return (near ^ _error_table()[_syndrome(near)]) >> 11


def _text_hashes(text: str, width: int) -> np.ndarray:
    words = text.encode().translate(_LOWER).split()  # bytes.split() cuts at exactly the blanks of rillet.llm.text
    if not words:
        return np.zeros(0, dtype=np.uint64)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    return np.array([digest(line[a:b], 42) for a, b in spans], dtype=np.uint64)


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per group ``hashes[first[i]:first[i + 1]]``, the bits set in over half of its values; zero for no values.

    Eight bits are counted at once in the bytes of a 64-bit lane, over blocks
    of at most 255 values, and the blocks are then summed.
    """
    sizes = np.diff(first)
    out = np.zeros(len(sizes), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    blocks = (sizes[full] + 254) // 255
    block_first = np.concatenate([[0], np.cumsum(blocks)[:-1]])
    within = np.arange(blocks.sum()) - np.repeat(block_first, blocks)
    cuts = np.repeat(first[full], blocks) + 255 * within
    ones = np.uint64(0x0101010101010101)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & ones, cuts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), block_first, axis=0)
        major = counts * 2 > sizes[full][:, None]
        out[full] |= (major.astype(np.uint64) << np.arange(bit, 64, 8, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return out


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint bigint) of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [_text_hashes(t or "", width) for t in part["text"].to_pylist()]
                first = np.concatenate([[0], np.cumsum([len(f) for f in found])])
                bits = majority_bits(np.concatenate(found), first)
                yield pa.record_batch([part["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _keys(prints: DataFrame) -> DataFrame:
    """(key, fingerprint): the exact value of one segment with a codeword index of the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["fingerprint"].to_numpy().view(np.uint64)
            parts = [((bits >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in _SEGMENTS]
            for i in range(3):
                codes = np.sort(codeword_indices(parts[(i + 1) % 3]), axis=1)
                new = np.ones(codes.shape, dtype=bool)
                new[:, 1:] = codes[:, 1:] != codes[:, :-1]
                row, at = np.nonzero(new)
                key = (parts[i][row] << 14) | (codes[row, at] << 2) | i
                yield pa.record_batch([pa.array(key), batch["fingerprint"].take(pa.array(row))], ["key", "fingerprint"])

    return prints.mapInArrow(run, "key bigint, fingerprint bigint")


def _near_values(bits: Column) -> Column:
    return F.concat(F.array(bits), *[F.array(bits.bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)))) for i in range(64)])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all different fingerprints at most two bits apart, directly or through others.

    A fingerprint has up to 18 keys and 65 near values, which Spark's size
    estimates leave out.  So the keys are merged, never broadcast, and the
    least fingerprint near a value, of 65 at most, is found without a join.
    """
    keys = _keys(prints.select("fingerprint").distinct())
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    candidates = keys.hint("merge").join(shared, "key").select("fingerprint").distinct()
    filed = candidates.select("fingerprint", F.explode(_near_values(F.col("fingerprint"))).alias("near"))
    least = F.min("fingerprint").over(Window.partitionBy("near"))
    return filed.select(F.col("fingerprint").alias("a"), least.alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, width: int = 3) -> DataFrame:
    """Group texts whose SimHash fingerprints differ in at most two bits, directly or through others.

    ``docs`` needs doc_id and text; other columns are ignored.  ASCII capitals
    are lower-cased, words are joined by single spaces into shingles of
    ``width`` (a shorter text is one shingle), and a fingerprint bit is one
    when set in over half of the shingles' XXH64 values (seed 42).  Returns
    (doc_id, fingerprint as 16 hex digits, component_id), one row per input
    row; component_id is the smallest doc_id of the group.  Null and empty
    texts have fingerprint zero and link like any other.  Rows with a null
    doc_id keep their group but never name it, unless all of it is null.
    """
    prints = fingerprints(docs, width).checkpoint()
    groups = connected_components(fingerprint_links(prints), "a", "b")
    own = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    named = own.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, width: int = 3) -> DataFrame:
    """``docs`` with one document of every group of near duplicates: the one with the smallest doc_id.

    A doc_id names one document: of rows that repeat it one stays.  Rows with
    a null doc_id stay, as nothing names them.
    """
    kept = near_duplicates(docs, width).where("doc_id = component_id").select("doc_id").distinct()
    order = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    named = docs.join(kept, "doc_id").withColumn("_copy", order).where("_copy = 1").drop("_copy")
    return named.select(docs.columns).union(docs.where("doc_id is null"))

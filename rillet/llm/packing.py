"""Packing tokenized documents into training sequences by minimum bin slack.

Documents are cut at multiples of the sequence length; the remainders are what
has to be packed.  Only their histogram matters for the plan: it has one entry
per length whatever the size of the corpus.  Each step takes the longest
length left and finds, by a subset-sum program over bit sets, the multiset of
remaining lengths that fills the sequence closest to capacity.  Tracing the
program back gives how often each length is used, and the same multiset is
repeated as long as the counts last.  Pieces of equal length are then dealt to
the planned places by their rank, in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.ranks import rank_within


def fill_closest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, with the largest sum that fits ``room``.

    Bit i of ``reach`` is set when some multiset sums to i.  Counts enter as
    powers of two, so a length costs a few shifts however common it is.
    """
    everything = (1 << (room + 1)) - 1
    reach, layers = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            times = min(times, left)
            layers.append((reach, length, times))
            reach |= reach << length * times & everything
            left, times = left - times, times * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for before, length, times in reversed(layers):
        if not before >> total & 1:
            total -= length * times
            used[length] = used.get(length, 0) + times
    return used


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for pieces of each length: (length, first rank, ranks, pieces per sequence, first sequence, offset)."""
    left, dealt = dict(histogram), dict.fromkeys(histogram, 0)
    places, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        used = fill_closest({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        repeats = min(left[n] // times for n, times in used.items())
        offset = 0
        for length, times in sorted(used.items(), reverse=True):
            places.append((length, dealt[length], repeats * times, times, sequence, offset))
            offset += length * times
            dealt[length] += repeats * times
            left[length] -= repeats * times
            if not left[length]:
                del left[length]
        sequence += repeats
    return places


def cut_documents(
    docs: DataFrame, encoder: Callable[[], Callable[[str], bytes]], end_id: int, capacity: int, digest: bool = False
) -> DataFrame:
    """Pieces (doc_id, start, length, doc_tokens, and ids or ids_crc32) of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; a null text counts as empty and gives its
    end id alone.  ``encoder()`` gives a function from text to little-endian
    32-bit ids.
    """
    last = "ids_crc32" if digest else "ids"
    stop, step = end_id.to_bytes(4, "little"), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        for batch in batches:
            owner, start, length, tokens, held = [], [], [], [], []
            for i, text in enumerate(batch["text"]):
                ids = encode(text.as_py() or "") + stop
                for at in range(0, len(ids), step):
                    piece = ids[at : at + step]
                    owner.append(i)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    tokens.append(len(ids) // 4)
                    held.append(zlib.crc32(piece) if digest else piece)
            columns = [batch["doc_id"].take(pa.array(owner, pa.int64())), *(pa.array(c, pa.int64()) for c in (start, length, tokens))]
            yield pa.record_batch([*columns, pa.array(held, pa.int64() if digest else pa.binary())], ["doc_id", "start", "length", "doc_tokens", last])

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, {last} {'bigint' if digest else 'binary'}"
    return docs.select("doc_id", "text").mapInArrow(run, shape)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence_id and its offset there; all columns of ``pieces`` stay.

    ``length`` must lie between 1 and ``capacity``.  Pieces of a sequence lie
    side by side from offset 0.  The driver holds the histogram of lengths and
    the plan, both bounded by ``capacity``.  Ranks within a length come from
    counts per input partition, so a length shared by a third of all pieces is
    dealt by many tasks.
    """
    ranked, sizes = rank_within(pieces, "length", ["doc_id", "start"], "_rank")
    places = plan_sequences(dict(map(tuple, sizes.collect())), capacity)
    plan = pieces.sparkSession.createDataFrame(
        places, "length bigint, first bigint, ranks bigint, times bigint, sequence bigint, at bigint"
    )
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "fits")),
        F.expr("length = fits and _rank >= first and _rank < first + ranks"),
    )
    turn = F.col("_rank") - F.col("first")
    return placed.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(turn / F.col("times"))).alias("sequence_id"),
        (F.col("at") + F.pmod(turn, F.col("times")) * F.col("length")).alias("offset"),
    )

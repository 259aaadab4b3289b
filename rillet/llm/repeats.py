"""Long passages that repeat anywhere in a corpus, by a compacted De Bruijn graph of word windows.

Every window of ``span`` consecutive words is an edge of the graph.  Edges are
never shipped one by one.  Consecutive windows that share their least seed (a
run of a few words with the smallest hash in the window) form one path, as
equal windows always fall into paths of the same seed:

1. each text is cut into paths, one row for about a dozen windows, and a join
   on the seed keeps the paths whose seed occurs again;
2. where all paths of a seed hold the same words, the path is nonbranching and
   every window on it repeats;
3. where paths of a seed differ, one source coordinate per different path is
   looked up in the texts, and the windows there are compared one by one; the
   result is a bit mask per path, joined back to all places of the path.

Windows match only if seed and window hash agree, 128 bits in all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.text import RunHashes, Words, slices

SEED_WORDS = 8
PATH_WINDOWS = 62  # longest path; the windows of one fit the bits of a long


def _row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Names a row by its doc_id and text, so that nulls and repeated doc_ids do no harm."""
    return F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text"))


def _least_seed(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes the place of its first minimum."""
    low, at, done = hashes, np.arange(len(hashes)), 1
    while done < width:
        step = min(done, width - done)
        n = len(low) - step
        later = low[step:] < low[:n]
        low, at = np.where(later, low[step:], low[:n]), np.where(later, at[step:], at[:n])
        done += step
    return at


def _paths(words: Words, span: int) -> dict[str, np.ndarray]:
    """Runs of windows with the same least seed: text number, seed and path hash, first word in the text, windows."""
    seed = min(SEED_WORDS, span)
    n = len(words.start) - span + 1
    if n < 1:
        none = np.zeros(0, dtype=np.int64)
        return {"text": none, "seed": none, "path": none, "start": none, "n": none}
    runs = RunHashes(words.hashes())
    at = np.arange(len(words.start) - seed + 1)
    seeds = runs(at, at + seed)
    least = _least_seed(seeds, span - seed + 1)
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    place = np.flatnonzero(owner[:n] == owner[span - 1 :])
    new = np.ones(len(place), dtype=bool)
    new[1:] = (least[place[1:]] != least[place[:-1]]) | (owner[place[1:]] != owner[place[:-1]])
    since = np.arange(len(place)) - np.maximum.accumulate(np.where(new, np.arange(len(place)), 0))
    first = np.flatnonzero(since % PATH_WINDOWS == 0)
    size = np.diff(np.append(first, len(place)))
    start = place[first]
    return {
        "text": owner[start],
        "seed": seeds[least[start]].view(np.int64),
        "path": runs(start, start + size + span - 1).view(np.int64),
        "start": start - words.first[owner[start]],
        "n": size,
    }


def _cut_into_paths(docs: DataFrame, span: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _paths(Words(part["text"]), span)
                columns = [part["row"].take(pa.array(found.pop("text"))), *map(pa.array, found.values())]
                yield pa.record_batch(columns, ["row", *found])

    row = docs.schema["row"].dataType.simpleString()
    return docs.mapInArrow(run, f"row {row}, seed bigint, path bigint, start bigint, n bigint")


def _windows(places: DataFrame, span: int) -> DataFrame:
    """The window hashes on each path, read at its source coordinate in the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part["text"])
                runs = RunHashes(words.hashes())
                counts = np.diff(part["places"].offsets.to_numpy())
                places = part["places"].flatten()
                start, n = (places.field(k).to_numpy() for k in ("start", "n"))
                first = np.repeat(start + np.repeat(words.first[:-1], counts), n)
                path = np.repeat(np.arange(len(n)), n)
                i = np.arange(len(path)) - np.repeat(np.cumsum(n) - n, n)
                hashes = runs(first + i, first + i + span).view(np.int64)
                known = [places.field(k).take(pa.array(path)) for k in ("seed", "path", "copies")]
                yield pa.record_batch([*known, pa.array(i), pa.array(hashes)], ["seed", "path", "copies", "i", "window"])

    return places.mapInArrow(run, "seed bigint, path bigint, copies bigint, i bigint, window bigint")


def repeated_windows(docs: DataFrame, span: int) -> DataFrame:
    """(row, places): for each row of ``docs`` (row, rest, text) with repeated windows, where they start.

    ``places`` lists (start, mask): bit i of mask stands for the window that
    starts at word start + i.  A caller that joins the result with ``docs`` on
    row shuffles the texts once: the lookup of source coordinates reads the
    same exchange, which is why it carries ``rest`` along.
    """
    paths = _cut_into_paths(docs.select("row", "text"), span)
    again = paths.groupBy("seed").agg(
        F.count(F.lit(1)).alias("copies"), (F.min("path") != F.max("path")).alias("branches")
    )
    # written first, so that the join below shuffles both sides itself and can split a seed with very many places
    again = again.where("copies > 1").select("seed", "branches").checkpoint()
    paths = paths.join(again, "seed").checkpoint()

    different = (
        paths.where("branches")
        .groupBy("seed", "path")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "n")).alias("at"))
    )
    wanted = different.groupBy(F.col("at.row").alias("row")).agg(
        F.collect_list(F.struct("seed", "path", "copies", "at.start", "at.n")).alias("places")
    )
    windows = _windows(docs.join(wanted, "row").select("rest", "text", "places"), span)
    # counted beside the rows, as a count to join would shuffle all windows twice
    total = F.sum("copies").over(Window.partitionBy("seed", "window"))
    masks = (
        windows.withColumn("total", total)
        .where("total > 1")
        .groupBy("seed", "path")
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(i as int))")).alias("mask"))
    )
    whole = paths.where("not branches").withColumn("mask", F.expr("shiftleft(1L, cast(n as int)) - 1"))
    # joined by a key of its own: masks are then shuffled for the join, which lets Spark split a path with very many places
    key = F.struct("seed", "path").alias("key")
    partly = paths.where("branches").select(key, "row", "start").join(masks.select(key, "mask"), "key")
    found = whole.select("row", "start", "mask").union(partly.select("row", "start", "mask"))
    return found.groupBy("row").agg(F.collect_list(F.struct("start", "mask")).alias("places"))


def _kept(text: str | None, places: list[dict] | None, span: int, as_is: bool) -> tuple[str | None, int, int]:
    words = (text or "").encode().split()
    if not places:
        return (text if as_is or text is None else b" ".join(words).decode()), len(words), 0
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    start = np.array([p["start"] for p in places])
    mask = np.array([p["mask"] for p in places])
    for bit in range(int(mask.max()).bit_length()):
        at = start[(mask >> bit) & 1 == 1] + bit
        np.add.at(cover, at, 1)
        np.add.at(cover, at + span, -1)
    gone = np.cumsum(cover[:-1]) > 0
    left = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
    return left.decode(), len(words), int(gone.sum())


def remove_repeated_passages(docs: DataFrame, span: int = 35, digest: bool = False, as_is: bool = False) -> DataFrame:
    """Remove every word covered by a window of ``span`` words that also starts anywhere else.

    ``docs`` needs doc_id and text; its other columns are returned unchanged.
    Windows are judged on the input, in the same text included, so all copies
    of a passage go.  ``kept_text`` holds the words left, joined by single
    spaces, or with ``digest`` ``kept_sha256`` their SHA-256 in hex instead;
    with ``as_is`` a text that loses nothing keeps its own white space.
    n_words and n_removed count words.  A null text has no words: its kept_text
    is null, its digest that of an empty text.  Empty and short texts lose
    nothing.  Repeated rows are copies of each other, so long ones lose all.
    """
    out = "kept_sha256" if digest else "kept_text"
    rest = [c for c in docs.columns if c not in ("text", "n_words", "n_removed", out)]
    full = docs.select(_row_key().alias("row"), F.struct(*rest).alias("rest"), "text")
    joined = full.join(repeated_windows(full, span), "row", "left").select("rest", "text", "places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                pairs = zip(part["text"].to_pylist(), part["places"].to_pylist())
                rows = [_kept(t, p, span, as_is) for t, p in pairs]
                texts = [r[0] for r in rows]
                if digest:
                    texts = [hashlib.sha256((t or "").encode()).hexdigest() for t in texts]
                columns = [part["rest"], pa.array(texts, pa.string()), *(pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2))]
                yield pa.record_batch(columns, ["rest", out, "n_words", "n_removed"])

    kind = joined.schema["rest"].dataType.simpleString()
    done = joined.mapInArrow(run, f"rest {kind}, {out} string, n_words bigint, n_removed bigint")
    return done.select("rest.*", "n_words", "n_removed", out)

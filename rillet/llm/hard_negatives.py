"""Hard negatives: rows of another label that score just below an anchor's positives.

Scores are integer inner products.  The anchors of a block hang in a spanning
tree of short edges, rooted in the zero vector, whose scores are all zero.  A
row's score with an anchor differs from its score with the parent by at most
the length of the edge times the length of the row's vector.  So scores of the
parent bound those of the child, and only rows whose bounds reach into the
wanted window of scores are scored with the child.

Anchors and rows meet in blocks of bounded size, so a task never holds more
than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS, BLOCK_ANCHORS = 8192, 1024


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent and edge length of every vector in the shortest tree that also holds the zero vector (-1)."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    parent, length = np.full(len(vectors), -1), np.sqrt(squares)
    open_ = length.copy()
    for _ in range(len(vectors)):
        new = int(np.argmin(open_))
        open_[new] = np.inf
        apart = np.sqrt(np.maximum(squares + squares[new] - 2 * (vectors @ vectors[new]), 0))
        nearer = (apart < open_) & np.isfinite(open_)
        parent[nearer], length[nearer], open_[nearer] = new, apart[nearer], apart[nearer]
    return parent, length


def bounded_scores(anchors: np.ndarray, rows: np.ndarray, reach) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scores of the rows that may count for each anchor: (anchor, places of rows, their scores).

    ``reach(anchor, low, high)`` gets bounds on the scores of all rows and says
    which rows need a score.  Bounds are kept for as long as children wait for
    them; the largest branch comes last, so few are held at a time.
    """
    parent, length = spanning_tree(anchors)
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    children: dict[int, list[int]] = {}
    for child, above in enumerate(parent.tolist()):
        children.setdefault(above, []).append(child)
    order = [-1]
    for node in order:
        order += children.get(node, [])
    size = dict.fromkeys(order, 1)
    for node in reversed(order[1:]):
        size[int(parent[node])] += size[node]

    zero = np.zeros(len(rows))
    waiting = [(c, zero, zero) for c in sorted(children.get(-1, []), key=size.get, reverse=True)]
    while waiting:
        anchor, low, high = waiting.pop()
        slack = length[anchor] * norms * (1 + 1e-9) + 1e-3  # room for rounding; scores are whole numbers
        low, high = low - slack, high + slack
        near = np.flatnonzero(reach(anchor, low, high))
        low[near] = high[near] = scores = rows[near] @ anchors[anchor]
        yield anchor, near, scores
        waiting += [(c, low, high) for c in sorted(children.get(anchor, []), key=size.get, reverse=True)]


def _matrix(table: pa.Table) -> np.ndarray:
    """The column ``vector`` as a matrix; all its vectors have the length in column ``width``."""
    width = table["width"][0].as_py()
    return table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(table.num_rows, width)


def _meet(rows: DataFrame, anchors: DataFrame, keys: list[str], find, columns: list[str]) -> DataFrame:
    """``find(rows, anchors)`` for every block of rows with every block of anchors that agree in ``keys``."""
    sizes = rows.groupBy(keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    turns = anchors.groupBy(keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ANCHORS).alias("turns"))
    sizes = sizes.join(turns, keys)

    def own(n: str):
        return F.pmod(F.xxhash64("vec_id"), F.col(n))

    def every(n: str):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))

    held = rows.join(sizes, keys).select("*", own("blocks").alias("block"), every("turns").alias("turn"))
    asked = anchors.join(sizes, keys).select("*", own("turns").alias("turn"), every("blocks").alias("block"))
    asked = asked.select([F.col(c).alias(c) for c in asked.columns])  # columns of their own, though from the same table
    place = [*keys, "block", "turn"]

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = list(find(rows, anchors)) if rows.num_rows and anchors.num_rows else []
        values = [np.concatenate(parts) for parts in zip(*found)] if found else [[] for _ in columns]
        return pa.table({name: pa.array(v, pa.int64()) for name, v in zip(columns, values)})

    held, asked = held.drop("blocks", "turns").groupBy(place), asked.drop("blocks", "turns").groupBy(place)
    return held.cogroup(asked).applyInArrow(search, ", ".join(f"{name} bigint" for name in columns))


def _find_positives(k: int):
    def find(rows: pa.Table, anchors: pa.Table):
        ids, names = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()

        def reach(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """Rows that may be among the best: at most k rows and the anchor itself are surely better than the rest."""
            return high >= np.partition(low, -k - 1)[-k - 1] if len(low) > k + 1 else np.ones(len(low), dtype=bool)

        for anchor, near, scores in bounded_scores(_matrix(anchors), _matrix(rows), reach):
            other = ids[near] != names[anchor]
            near, scores = near[other], scores[other]
            best = np.lexsort((ids[near], -scores))[:k]
            yield np.full(len(best), names[anchor]), ids[near][best], scores[best].astype(np.int64)

    return find


def _find_negatives(k: int, percent: int):
    def find(rows: pa.Table, anchors: pa.Table):
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        names, own = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        positives = [[(p["id"], p["score"]) for p in held] for held in anchors["positives"].to_pylist()]
        least = np.array([min(-(-percent * s // 100) for _, s in held) for held in positives])
        most = np.array([max(s for _, s in held) for held in positives])

        def reach(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return (high >= least[anchor]) & (low <= most[anchor]) & (labels != own[anchor])

        for anchor, near, scores in bounded_scores(_matrix(anchors), _matrix(rows), reach):
            scores = scores.astype(np.int64)
            inside = (scores >= least[anchor]) & (scores <= most[anchor])
            near, scores = near[inside], scores[inside]
            order = np.lexsort((ids[near], -scores))
            found, scores = ids[near][order], scores[order]
            for positive, top in positives[anchor]:
                start = np.searchsorted(-scores, -top)
                end = min(start + k, np.searchsorted(-scores, percent * -top // 100, side="right"))
                n = max(0, end - start)
                fixed = (np.full(n, x) for x in (names[anchor], positive, top))
                yield *fixed, found[start : start + n], scores[start : start + n]

    return find


def _first(found: DataFrame, keys: list[str], row: str, score: str, k: int) -> DataFrame:
    """The ``k`` best rows of every group, ties by smaller id, as an array of (minus, id)."""
    entry = F.struct((-F.col(score)).alias("minus"), F.col(row).alias("id"))
    return found.groupBy(keys).agg(F.slice(F.sort_array(F.collect_list(entry)), 1, k).alias("best"))


def hard_negatives(
    rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """The best-scoring rows of another label within a window below each positive of each anchor.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` is a SQL condition
    on them.  Components x count as floor(scale * x), and the score of two rows
    is the inner product of these whole numbers, which must stay below 2**53.
    An anchor's positives are its ``positives`` best other rows of its label.
    For each, the ``negatives`` best rows of other labels are returned whose
    score is at most the positive's and at least ``percent`` of it; a negative
    positive score leaves no such window.

    Rows with a null vec_id or label, a null vector, or a null or non-finite
    component take no part.  Vectors meet only vectors of equal length.  Rows
    that repeat a vec_id count once, by the least label and vector.  Higher
    scores come first, ties by smaller vec_id.  Other columns do not matter.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    held = rows.where("vec_id is not null and label is not null").where(finite)
    held = held.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    anchor = F.coalesce(F.expr(is_anchor), F.lit(False))
    held = held.select("vec_id", "label", anchor.alias("asked"), whole.alias("vector"), F.size("embedding").alias("width")).checkpoint()
    anchors, held = held.where("asked").drop("asked"), held.drop("asked")

    found = _meet(held, anchors, ["width", "label"], _find_positives(positives), ["anchor_id", "row_id", "score"])
    best = F.transform("best", lambda x: F.struct(x["id"].alias("id"), (-x["minus"]).alias("score")))
    found = _first(found, ["anchor_id"], "row_id", "score", positives).select(F.col("anchor_id").alias("vec_id"), best.alias("positives"))

    columns = ["anchor_id", "positive_id", "positive_score", "row_id", "score"]
    found = _meet(held, anchors.join(found, "vec_id"), ["width"], _find_negatives(negatives, percent), columns)
    found = _first(found, columns[:3], "row_id", "score", negatives).select(*columns[:3], F.posexplode("best").alias("i", "row"))
    return found.select(
        "anchor_id", "positive_id", (F.col("i") + 1).alias("rank"), F.col("row.id").alias("negative_id"),
        "positive_score", (-F.col("row.minus")).alias("negative_score"),
    )

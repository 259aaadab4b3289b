"""Near-duplicate vectors by search in a flat, robust-pruned neighbour graph.

Vectors of one label are dealt to overlapping shards, each to the shards of
its nearest centres.  A shard's graph is grown by insertion: a new vector
searches the graph from the medoid, keeps a pruned set of what it met, and its
neighbours link back.  Every vector then searches the graph of its home shard
greedily from the medoid, and once inside the wanted range spreads to all
neighbours in range.  Found pairs are checked by exact cosine.

Links of all shards are united into one graph for the components.  Recall is
audited against exact counts for a fixed number of vectors and for copies of
them moved to the wanted cosine, so there are always hard links to find.  Every
vector counts the same, so large groups do not hide lone pairs.  If recall falls
short, shards overlap more, searches keep more nodes, and all runs again; at
last every vector is compared with all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.vectors import first_by_hash, matrix, usable

DEGREE, BEAM, SLACK = 16, 64, 1.2
SHARD_ROWS, TILE_ROWS, MOST_CENTRES = 4096, 2048, 1024
ASKING_TILES = 8  # tiles of searching vectors that share one built graph
AUDITED, WANTED_RECALL = 256, 0.99


class NeighbourGraph:
    """A flat graph over unit vectors, grown in batches."""

    def __init__(self, unit: np.ndarray, beam: int = BEAM) -> None:
        self.unit, self.beam = unit, beam
        self.links = np.full((len(unit), 2 * DEGREE), -1)
        self.medoid = int(np.argmax(unit @ unit.mean(axis=0)))
        order = np.concatenate([[self.medoid], np.delete(np.arange(len(unit)), self.medoid)])
        done = 1
        while done < len(order):
            batch = order[done : done + min(done, 256)]
            met, near = self.search(unit[batch])
            self._join(batch, met, near)
            done += len(batch)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy search from the medoid for all queries at once: the nodes and cosines of each beam, best first."""
        n = len(queries)
        at, seen, rows = np.full((n, self.beam), -1), np.zeros((n, len(self.unit)), dtype=bool), np.arange(n)
        near, left = np.full((n, self.beam), -2.0), np.zeros((n, self.beam), dtype=bool)
        at[:, 0], near[:, 0], left[:, 0], seen[:, self.medoid] = self.medoid, queries @ self.unit[self.medoid], True, True
        while len(rows := np.flatnonzero(left.any(axis=1))):
            first = np.argmax(left[rows], axis=1)
            left[rows, first] = False
            nodes = self.links[at[rows, first]]
            new = (nodes >= 0) & ~seen[rows[:, None], nodes]
            r, c = np.nonzero(new)
            seen[rows[r], nodes[r, c]] = True
            found = np.full(nodes.shape, -2.0)
            found[r, c] = np.einsum("ij,ij->i", queries[rows[r]], self.unit[nodes[r, c]])
            every = np.hstack([near[rows], found])
            best = np.argsort(-every, axis=1, kind="stable")[:, :self.beam]
            near[rows] = np.take_along_axis(every, best, axis=1)
            at[rows] = np.take_along_axis(np.hstack([at[rows], nodes]), best, axis=1)
            left[rows] = np.take_along_axis(np.hstack([left[rows], new]), best, axis=1)
        return at, near

    def _prune(self, nodes: np.ndarray, met: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Of what each node met, best first, keep those not clearly nearer to one already kept."""
        apart = 1 - near
        between = 1 - np.einsum("nid,njd->nij", self.unit[met], self.unit[met])
        open_, rows = near > -2, np.arange(len(nodes))
        kept = np.full((len(nodes), DEGREE), -1)
        for i in range(DEGREE):
            some = open_.any(axis=1)
            if not some.any():
                break
            first = np.argmax(open_, axis=1)
            kept[some, i] = met[rows, first][some]
            open_ &= SLACK * between[rows, first] > apart
            open_[rows, first] = False
        return kept

    def _join(self, batch: np.ndarray, met: np.ndarray, near: np.ndarray) -> None:
        kept = self._prune(batch, met, near)
        self.links[batch, :DEGREE] = kept
        for node, new in zip(np.repeat(batch, DEGREE)[kept.ravel() >= 0].tolist(), kept[kept >= 0].tolist()):
            free = np.flatnonzero(self.links[new] < 0)
            if not len(free):
                held = self.links[new]
                close = self.unit[held] @ self.unit[new]
                best = np.argsort(-close, kind="stable")
                self.links[new] = -1
                self.links[new, :DEGREE] = self._prune(np.array([new]), held[best][None], close[best][None])[0]
                free = np.flatnonzero(self.links[new] < 0)
            self.links[new, free[0]] = node

    def within(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """All (query, node) pairs of cosine ``least`` or more that spread from the best nodes, along links both ways."""
        a, b = np.nonzero(self.links >= 0)
        ends = np.concatenate([a, self.links[a, b]]), np.concatenate([self.links[a, b], a])
        order = np.argsort(ends[0], kind="stable")
        to, first = ends[1][order], np.searchsorted(ends[0][order], np.arange(len(self.unit) + 1))
        at, near = self.search(queries)
        q, c = np.nonzero(near >= least)
        node = at[q, c]
        seen = np.zeros((len(queries), len(self.unit)), dtype=bool)
        seen[q, node] = True
        held = [(q, node)]
        while len(q):
            fresh = []
            for part in np.array_split(np.arange(len(q)), len(q) // 20_000 + 1):
                size = np.diff(first)[node[part]]
                who = np.repeat(q[part], size)
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                what = to[np.repeat(first[node[part]], size) + step]
                code = np.unique((who * len(self.unit) + what)[~seen[who, what]])
                who, what = np.divmod(code, len(self.unit))
                seen[who, what] = True
                ok = np.einsum("ij,ij->i", queries[who], self.unit[what]) >= least
                fresh.append((who[ok], what[ok]))
            q, node = (np.concatenate([f[i] for f in fresh]) for i in (0, 1))
            held.append((q, node))
        return tuple(np.concatenate([h[i] for h in held]) for i in (0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _moved(unit: np.ndarray, cosine: float) -> np.ndarray:
    """Each unit vector turned in a random direction until its cosine with the old one is ``cosine``."""
    aside = np.random.default_rng(0).normal(size=unit.shape)
    aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    return cosine * unit + (1 - cosine**2) ** 0.5 * aside


def _first_overlap(unit: np.ndarray, moved: np.ndarray, centres: np.ndarray) -> int:
    """In how many shards a vector must lie for nearly all its moved copies to have their home in one of them."""
    near = unit @ centres.T
    home = np.take_along_axis(near, np.argmax(moved @ centres.T, axis=1)[:, None], axis=1)
    needed = np.sort((near > home).sum(axis=1) + 1)
    return min(len(centres), max(2, int(needed[int(len(needed) * (1 + WANTED_RECALL) / 2)])))


def _least_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1 the least node reached over the links a-b."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            return least


def _search_shards(classes: DataFrame, centres: np.ndarray, overlap: int, beam: int, least: float) -> DataFrame:
    """(node, root, found, moved) per class and tile: a link of the tile's spanning forest and the vectors found.

    Classes without copies are moved ones: they search, but nothing finds or
    links them.  A beam as wide as a tile stands for comparing all pairs.
    """

    def deal(batches):
        for batch in batches:
            near = np.argsort(-(_unit(matrix(batch["embedding"])) @ centres.T), axis=1, kind="stable")[:, :overlap]
            yield batch.append_column("shards", pa.array(near.tolist(), pa.list_(pa.int32())))

    dealt = classes.mapInArrow(deal, "label int, node bigint, copies bigint, embedding array<float>, shards array<int>")
    members = dealt.select("label", "node", "copies", "embedding", F.posexplode("shards").alias("turn", "shard")).checkpoint()
    sizes = members.groupBy("label", "shard").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("tiles")).checkpoint()
    members = members.join(sizes, ["label", "shard"]).withColumn("own", F.pmod(F.xxhash64("node"), "tiles"))
    key = ["label", "shard", "asking", "held"]
    groups = F.ceil(F.col("tiles") / ASKING_TILES)
    every_group = F.explode(F.sequence(F.lit(0).cast("bigint"), groups - 1))
    every_tile = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))
    held = members.where("copies > 0").select("*", F.col("own").alias("held"), every_group.alias("asking"))
    asking = members.where("turn = 0").select("*", F.pmod("own", groups).alias("asking"), every_tile.alias("held"))

    def answer(asking: pa.Table, names: np.ndarray, copies: np.ndarray, within) -> pa.Table:
        own, moved = asking["node"].to_numpy(), asking["copies"].to_numpy() == 0
        q, t = within(_unit(matrix(asking["embedding"])), least)
        met = np.bincount(q, copies[t], len(own)).astype(np.int64)
        other = (own[q] != names[t]) & ~moved[q]
        q, t = q[other], t[other]
        every, place = np.unique(np.concatenate([own, names]), return_inverse=True)
        root = every[_least_reached(place[: len(own)][q], place[len(own) :][t], len(every))]
        found = np.zeros(len(every), dtype=np.int64)
        np.add.at(found, place[: len(own)][q], copies[t])
        some = (found > 0) | (root != every)
        parts = (every[some], own[moved]), (root[some], own[moved]), (found[some], met[moved]), (0 * found[some], moved[moved])
        return pa.table({k: pa.array(np.concatenate(p), pa.int64()) for k, p in zip(shape.names, parts)}, shape)

    shape = pa.schema([(k, pa.int64()) for k in ("node", "root", "found", "moved")])

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not asking.num_rows or not held.num_rows:
            return shape.empty_table()
        unit = _unit(matrix(held["embedding"]))
        within = NeighbourGraph(unit, beam).within if beam < TILE_ROWS else lambda asked, least: np.nonzero(asked @ unit.T >= least)
        names, copies = held["node"].to_numpy(), held["copies"].to_numpy()
        parts = [asking.slice(i, TILE_ROWS) for i in range(0, asking.num_rows, TILE_ROWS)]
        return pa.concat_tables([answer(part, names, copies, within) for part in parts])

    asking = asking.toDF(*asking.columns)  # new column identities, as both sides stem from one table
    both = asking.groupBy(*key).cogroup(held.groupBy(*key))
    return both.applyInArrow(search, "node bigint, root bigint, found bigint, moved bigint").checkpoint()


def _recall(classes: DataFrame, asked: DataFrame, found: DataFrame, least: float) -> float:
    """Mean share of its links that the search found for a vector of ``asked``: of the plain or the moved ones, whichever is less."""
    rows = asked.collect()  # twice AUDITED at most
    names, labels, own = (np.array([r[k] for r in rows]) for k in ("node", "label", "copies"))
    unit, moved = _unit(np.array([r["embedding"] for r in rows], dtype=np.float64)), (own == 0).astype(np.int64)

    def count(batches):
        total = np.zeros(len(names), dtype=np.int64)
        for batch in batches:
            near = _unit(matrix(batch["embedding"])) @ unit.T >= least
            near &= batch["label"].to_numpy()[:, None] == labels
            near &= (batch["node"].to_numpy()[:, None] != names) | (moved == 1)
            total += (near * batch["copies"].to_numpy()[:, None]).sum(axis=0)
        yield pa.record_batch([pa.array(names), pa.array(moved), pa.array(total)], ["node", "moved", "n"])

    exact = classes.mapInArrow(count, "node bigint, moved bigint, n bigint").groupBy("node", "moved").agg(F.sum("n").alias("n"))
    both = exact.where("n > 0").join(found.groupBy("node", "moved").agg(F.sum("found").alias("found")), ["node", "moved"], "left")
    share = F.least("n", F.coalesce("found", F.lit(0))) / F.col("n")
    return min((r.share for r in both.groupBy("moved").agg(F.avg(share).alias("share")).collect()), default=1.0)


def near_duplicate_vectors(rows: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal label with a cosine of ``least`` or more: (vec_id, n_links, component_id, kept).

    ``rows`` needs vec_id, embedding and label.  Equal vectors of a label form
    a class that is searched once; n_links counts all other vectors, copies
    included.  component_id is the least vec_id reachable.  Rows without a
    label, and vectors that are null, zero or hold null or non-finite values,
    stand alone.
    """
    rows = rows.select("vec_id", "embedding", F.col("label").cast("int").alias("label"))
    live = rows.where(usable("embedding")).where("label is not null and vec_id is not null")
    classes = live.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    classes = classes.select("label", "node", "copies", "embedding").checkpoint()
    n = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0  # of the largest label, as labels are searched apart
    centres = first_by_hash(classes, "node", "embedding", min(MOST_CENTRES, -(-n // SHARD_ROWS)))
    alone = rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    if n:
        centres = _unit(centres)
        picked = classes.orderBy(F.xxhash64(F.lit(1), "node")).limit(AUDITED).collect()
        unit = _unit(np.array([r["embedding"] for r in picked], dtype=np.float64))
        moved = _moved(unit, min(1.0, least + 1e-6))  # the margin outweighs rounding to single precision
        copies = [(r["label"], r["node"], 0, v) for r, v in zip(picked, moved.tolist())]
        asked = rows.sparkSession.createDataFrame([*map(tuple, picked), *copies], classes.schema)
        every = classes.union(asked.where("copies = 0"))
        overlap, beam = _first_overlap(unit, moved, centres), BEAM
        while True:
            if overlap == len(centres):  # every shard would hold all vectors
                centres, overlap = centres[:1], 1
            found = _search_shards(every, centres, overlap, beam, least)
            if beam >= TILE_ROWS or _recall(classes, asked, found, least) >= WANTED_RECALL:
                break
            beam = 2 * beam if overlap < len(centres) else TILE_ROWS
            overlap = min(2 * overlap, len(centres))
        found = found.where("moved = 0")
        groups = connected_components(found, "node", "root").withColumnRenamed("component", "least")
        links = found.groupBy("node").agg(F.sum("found").alias("found"))
        known = classes.join(links, "node", "left").join(groups, "node", "left")
        own = live.join(known, ["label", "embedding"]).select(
            "vec_id",
            (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("least", "node").alias("component_id"),
        )
        rest = ~(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
        alone = own.union(rows.where(rest).select("vec_id", F.lit(0).cast("bigint"), "vec_id"))
    return alone.withColumn("kept", F.col("vec_id") == F.col("component_id"))

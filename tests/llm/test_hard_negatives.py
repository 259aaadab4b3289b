"""Hard negatives against a sort of all scores, on vectors made up for the test."""

import numpy as np
import pytest

from rillet.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 12] * rng.choice([0.1, 1, 4]) + 0.1 * rng.normal(size=8)).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[10][2]) for i in range(20)]  # ties
    return [*rows, (500, 1, [0.0] * 8)]


def wanted(vectors):
    ids, labels = (np.array([v[i] for v in vectors]) for i in (0, 1))
    whole = np.floor(np.array([v[2] for v in vectors], dtype=np.float32).astype(float) * 256).astype(int)
    out = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            inside = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(inside[:5])}
    return out


@pytest.mark.parametrize("blocks", [(8192, 1024), (64, 7)])
def test_all_scores_agree(spark, vectors, monkeypatch, blocks):
    monkeypatch.setattr(mining, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", blocks[1])
    odd = [(510, 1, None), (520, None, [1.0] * 8), (530, 1, [float("nan")] * 8), (540, 1, [None] * 8), (None, 1, [1.0] * 8)]
    odd += [(550, 1, [2.0] * 3), (551, 2, [1.9] * 3), (552, 1, [2.0] * 3), (560, 1, [])]  # other lengths keep to themselves
    rows = spark.createDataFrame([(*v, "x") for v in [*vectors, *vectors[:50], *odd]], SCHEMA).repartition(3)
    got = [tuple(r) for r in mining.hard_negatives(rows, "vec_id % 10 = 0").collect()]
    short = {r for r in got if r[0] == 550}
    assert {(r[1], r[3]) for r in short} == {(552, 551)}
    assert len(got) == len(set(got)) and set(got) - short == wanted(vectors)


def test_no_rows(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id = 1").count() == 0


def test_tree_bounds_spare_scores():
    rng = np.random.default_rng(7)
    anchors = rng.normal(size=8) + 0.001 * rng.normal(size=(60, 8))  # short edges
    rows = rng.normal(size=(400, 8))
    found = list(mining.bounded_scores(anchors, rows, lambda anchor, low, high: high >= np.partition(low, -5)[-5]))
    assert sum(len(near) for _, near, _ in found) < 400 + 59 * 20
    for anchor, near, scores in found:
        assert set(np.argsort(-(rows @ anchors[anchor]))[:5]) <= set(near)
        assert np.allclose(scores, rows[near] @ anchors[anchor])
    parent, length = mining.spanning_tree(anchors)
    ends = np.vstack([anchors, np.zeros(8)])
    assert np.allclose(np.linalg.norm(anchors - ends[parent], axis=1), length, atol=1e-6)

"""Hard negatives against all pairs, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualis.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _rows():
    """Made-up vectors around three centres, with repeats, ties, NULLs, NaN, a short one and a shared id."""
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(3, 6))
    rows = [(i, (centres[i % 3] + 0.4 * chance.normal(size=6)).tolist(), int(chance.integers(3)), "x") for i in range(150)]
    odd = [(200, None, 1, ""), (201, rows[0][1], None, ""), (None, rows[0][1], 1, ""), (202, [1.0, None] * 3, 1, ""),
           (203, [float("nan")] * 6, 1, ""), (204, [float("inf")] * 6, 1, ""), (205, [0.5, 0.5], 1, ""), (206, [], 2, "")]
    return [*rows, *[(300 + i, rows[0][1], i % 2, "") for i in range(30)], *odd, rows[5], (7, rows[9][1], 99, "")]


def _expected(rows, every, positives=5, negatives=3):
    sound = {}
    for i, vector, label, _ in rows:
        if None not in (i, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            key = (label, [float(np.float32(x)) for x in vector])
            sound[i] = min(sound.get(i, key), key)
    ids = sorted(sound)
    vectors = np.array([np.pad(np.floor(256 * np.array(sound[i][1])), (0, 6 - len(sound[i][1]))) for i in ids])
    label, found = [sound[i][0] for i in ids], set()
    for a in [k for k, i in enumerate(ids) if i % every == 0]:
        score = (vectors @ vectors[a]).astype(int)
        order = sorted(range(len(ids)), key=lambda j: (-score[j], ids[j]))
        for p in [j for j in order if label[j] == label[a] and j != a][:positives]:
            inside = [j for j in order if label[j] != label[a] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            found |= {(ids[a], ids[p], r + 1, ids[j], score[p], score[j]) for r, j in enumerate(inside[:negatives])}
    return found


@pytest.mark.parametrize("leaf_rows", [8, 4096])
def test_matches_all_pairs(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(H, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(H, "ANCHORS_AT_ONCE", 5)
    monkeypatch.setattr(H.grow, "__defaults__", (leaf_rows, 3))
    rows = _rows()
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == _expected(rows, 5)


def test_no_rows(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_search_skips_leaves_but_no_row():
    chance = np.random.default_rng(1)
    centres = 10 * chance.normal(size=(12, 4))
    rows = np.concatenate([c + chance.normal(size=(50, 4)) for c in centres])
    tree, _, n_leaves = H.grow(rows, len(rows), leaf_rows=60, fanout=4)

    def widen(node, child, distances):
        node.low[:, child] = np.minimum(node.low[:, child], distances.min(axis=0))
        node.high[:, child] = np.maximum(node.high[:, child], distances.max(axis=0))
    leaf = H.leaves(tree, rows, widen)
    queries, least, most = rows[::7], np.full(86, 2.0), np.full(86, 5.0)
    reach = H.reachable(tree, n_leaves, queries, least, most)
    apart = np.linalg.norm(queries[:, None] - rows[None], axis=2)
    query, row = np.nonzero((apart >= 2) & (apart <= 5))
    assert reach[query, leaf[row]].all()
    assert reach.mean() < 0.7

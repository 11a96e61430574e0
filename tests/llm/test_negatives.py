"""Hard negatives against a brute-force search."""

from __future__ import annotations

import os

import numpy as np
import pytest

from mempulse.llm.negatives import hard_negatives, mined_negatives

from .rows import folder


def brute_force(ids, labels, vectors, anchors, positives=5, negatives=10):
    """Every anchor's rows in order, from all products at once."""
    found = set()
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {
                (int(ids[a]), int(ids[p]), n + 1, int(ids[i]), int(scores[p]), int(scores[i]))
                for n, i in enumerate(fits[:negatives])
            }
    return found


@pytest.mark.parametrize("shape", ["spread", "clusters", "equal", "few"])
def test_hard_negatives_are_exact(spark, shape):
    pick = np.random.default_rng(8)
    count = 5 if shape == "few" else 600
    vectors = pick.integers(-9, 9, (count, 6)).astype(float)
    if shape == "clusters":
        vectors = (40 * pick.integers(0, 2, (8, 6)))[pick.integers(0, 8, count)] + vectors
    if shape == "equal":
        vectors[: count // 3] = vectors[0]
    vectors[1::2, 5] = 0
    labels, ids = pick.integers(0, 3, count), np.arange(count)
    rows = [(int(i), int(n), v[: 6 - i % 2].tolist()) for i, n, v in zip(ids, labels, vectors)]
    data = spark.createDataFrame([*rows, *rows[:20], (None, 1, [1.0])], "id long, label int, vector array<double>")
    got = hard_negatives(data, "id % 20 = 0", folder(), block_rows=150, anchor_block=12)
    assert {tuple(r) for r in got.collect()} == brute_force(ids, labels, vectors, range(0, count, 20))
    assert hard_negatives(data.limit(0), "true", folder()).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_mined_negatives_of_embeddings(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = spark.read.parquet(f"{root}/embeddings.parquet").distinct().collect()
    usable = [r for r in rows if None not in (r.vec_id, r.label, r.embedding) and all(x is not None and np.isfinite(x) for x in r.embedding)]
    ids = np.array([r.vec_id for r in usable])
    labels = np.array([(r.label + (r.vec_id % 7 == 0)) % 10 for r in usable])
    vectors = np.floor(256 * np.array([r.embedding for r in usable]))
    got = [tuple(r) for r in mined_negatives(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(ids, labels, vectors, np.flatnonzero(ids % 100 == 0))

"""Vector links against comparing all pairs of made-up vectors."""

from __future__ import annotations

import numpy as np

from tidewater.llm.near_vectors import near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def made_up_vectors():
    """Clusters of near vectors in two labels, larger than a leaf."""
    random = np.random.default_rng(5)
    centres = random.standard_normal((500, 32))
    of = random.integers(0, 500, 2400)
    vectors = (centres[of] + random.standard_normal((2400, 32)) * random.choice([0.1, 0.3, 0.5], (2400, 1))).astype(np.float32)
    return vectors, (of % 2).astype(int)


def test_links_are_right_and_nearly_all_found(spark):
    vectors, labels = made_up_vectors()
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    expected = linked.sum(axis=1)
    found = np.array([got[i] for i in range(len(rows))])
    assert (found <= expected).all()
    assert found.sum() >= 0.97 * expected.sum() > 0


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1), (2, [0.0, 0.0], 1), (3, [nan, 1.0], 1), (4, [inf, 1.0], 1), (5, [None, 1.0], 1), (6, [1.0, 1.0], None), (7, [1.0, 1.0], None), (8, [], 1)]
    rows += [(10, [1.0, 2.0], 1), (9, [2.0, 4.0], 1), (11, [1.0, 2.0], 1), (12, [1.0, 2.0], 2)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {got[i] for i in (9, 10, 11)} == {(2, 9, True), (2, 9, False)}
    assert all(got[i] == (0, i, True) for i in (1, 2, 3, 4, 5, 6, 7, 8, 12))

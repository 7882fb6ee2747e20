"""Links of vectors that fall into many lists and have different lengths, against every pair of them."""

import numpy as np

from tripspark.llm import vectors


def near_copies(rng: np.random.Generator, count: int, size: int, noise: float) -> np.ndarray:
    """Invented vectors, each with a copy that is a little or too far off."""
    base = rng.normal(size=(count, size))
    return np.concatenate([base, base + rng.normal(size=base.shape) * rng.uniform(0, noise, (count, 1))])


def test_every_length_is_searched_in_all_its_lists(spark):
    rng = np.random.default_rng(9)
    parts = [near_copies(rng, 500, 64, 0.5), near_copies(rng, 200, 16, 0.5), rng.normal(size=(1, 5))]
    rows = [(i, [float(x) for x in point], 1) for i, point in enumerate(point for part in parts for point in part)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(4)
    got = {row.vec_id: row for row in vectors.link_vectors(table, list_rows=25, block_rows=64).collect()}
    first, linked = 0, 0
    for part in parts:
        units = part / np.linalg.norm(part, axis=1, keepdims=True)
        near = units @ units.T >= 0.93
        linked += near.sum() - len(part)
        for i, row in enumerate(near):
            assert got[first + i].n_links == row.sum() - 1
            assert got[first + i].component_id == first + np.flatnonzero(row)[0]  # copies come in pairs
        first += len(part)
    assert linked > 300

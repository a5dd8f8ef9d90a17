import math

import numpy as np
import pytest

from shelfrank.llm.embeddings import find_near_duplicate_vectors
from tests.llm.brute_force import connected_components, is_close
from tests.llm.corpus import sort_rows, preserves_extra_columns, with_extra_columns

SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_rows() -> list[tuple]:
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(12, 20))[rng.integers(-6, 12, 260).clip(0)]
    noisy = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.05, 0.6, (len(centroids), 1)
    )
    vectors = (
        (noisy * 10.0 ** rng.integers(-20, 20, (len(noisy), 1)))
        .astype(np.float32)
        .tolist()
    )
    first = vectors[0]
    invalid = [
        None,
        [],
        [0.0] * 20,
        *([value, *first[1:]] for value in (None, math.nan, math.inf)),
    ]
    # The cosine similarity of the first two vectors is exactly 0.9.
    low_dim = [
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [9.0, -3.0, -3.0, -1.125],
        [1.0],
    ]
    rows = list(
        enumerate(
            [
                *vectors,
                *[first] * 20,
                [2 * x for x in first],
                *invalid,
                *invalid,
                *low_dim,
            ]
        )
    )
    return [*rows, rows[5], (None, first), (None, None), (7, vectors[100])]


@pytest.mark.parametrize(
    "settings", [{}, {"task_vectors": 40, "block_width": 3, "grid_sample": 50}]
)
def test_near_duplicates_match_brute_force(spark, settings):
    rows = make_clustered_rows()
    vectors = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "node", "weight", "kept"
    )
    actual = find_near_duplicate_vectors(vectors, **settings).collect()
    ids = [vec_id for vec_id, _ in rows]
    components = connected_components(ids, [vector for _, vector in rows], is_close)
    assert sort_rows(
        (r.vec_id, r.n_links, r.component_id, r.kept) for r in actual
    ) == sort_rows(
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (n_links, min_id) in zip(ids, components)
    )
    assert preserves_extra_columns(actual, "node", "weight")


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )

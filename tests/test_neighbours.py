"""Test that nearest-neighbour search bounds checkpoint size and returns k results under skew."""

from collections import Counter

import numpy as np

from playmart.operators.neighbours import find_nearest_neighbours
from playmart.storage.scratch import IterationCheckpointer
from tests.builders import make_df


def make_unit_vectors_df(spark, matrix):
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = zip(map(str, range(len(matrix))), matrix.tolist())
    return make_df(spark, "id string, vector array<double>", rows)


def test_each_vector_is_checkpointed_at_most_twice(spark, monkeypatch):
    original_advance = IterationCheckpointer.advance
    checkpointed_counts = []

    def advance_and_count(checkpointer, df):
        df = original_advance(checkpointer, df)
        checkpointed_counts.append(df.count() if "vector" in df.columns else 0)
        return df

    monkeypatch.setattr(IterationCheckpointer, "advance", advance_and_count)
    vectors = make_unit_vectors_df(
        spark, np.random.default_rng(0).normal(size=(2000, 8))
    )
    assert find_nearest_neighbours(vectors, 5, cell_size=64).count() == 10_000
    assert sum(checkpointed_counts) <= 4000


def test_every_vector_gets_k_neighbours_when_most_are_duplicates(spark):
    matrix = np.vstack(
        [np.ones((1000, 8)), np.random.default_rng(0).normal(size=(60, 8))]
    )
    neighbours = find_nearest_neighbours(
        make_unit_vectors_df(spark, matrix), 10, cell_size=16
    ).collect()
    assert Counter(row.id for row in neighbours) == {str(n): 10 for n in range(1060)}
    assert len(
        {(row.id, row.neighbour) for row in neighbours if row.id != row.neighbour}
    ) == len(neighbours)
    assert all(row.similarity == 1 for row in neighbours if int(row.id) < 1000)

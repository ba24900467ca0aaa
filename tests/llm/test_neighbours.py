import numpy as np
import pytest

from logflow.llm import jobs
from logflow.llm.neighbours import Quantised, nearest_neighbours
from tests.llm.corpora import add_conflicting_columns
from tests.support import rows


def table(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id long, embedding array<float>")


def brute_force_knn(vectors, query_stride, k):
    """Return each query's top-k neighbours by exhaustive dot product in double precision."""
    ids = np.array([vec_id for vec_id, _ in vectors])
    matrix = np.array([vector for _, vector in vectors], np.float32).astype(float)
    neighbours = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = np.cumsum(matrix * matrix[query], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
        neighbours += [
            (ids[query], rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize("dimensions", [3, 64, 2500])
def test_quantised_score_bounds_are_valid_and_tight(dimensions):
    rng = np.random.default_rng(dimensions)
    a, b = (
        rng.normal(size=(40, dimensions)) * 10.0 ** rng.integers(-9, 9, (40, 1))
        for _ in "ab"
    )
    lower, upper = Quantised.of(a).score_bounds(Quantised.of(b))
    assert (lower <= a @ b.T).all() and (a @ b.T <= upper).all()
    assert (
        upper - lower < 0.05 * np.outer(*(np.linalg.norm(x, axis=1) for x in (a, b)))
    ).all()


def test_matches_brute_force_across_blocks_and_with_ties(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = list(zip(rng.permutation(3000).tolist(), matrix.tolist()))
    embeddings_df = add_conflicting_columns(
        table(spark, vectors), "id", "vector", "block", "score"
    )
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 7, block_numbers=1000
    )
    assert rows(neighbours_df) == brute_force_knn(vectors, 20, 7)


def test_ignores_invalid_vectors_and_duplicate_or_null_ids(spark):
    valid = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [-1.0, 5.0])]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [9.0],
    ]
    bad_id_rows = [(0, [1.0, 0.0]), (1, [3.0, 0.0]), (None, [9.0, 9.0])]
    df = table(spark, valid + list(enumerate(invalid, 3)) + bad_id_rows)
    assert rows(nearest_neighbours(df, df, 5)) == brute_force_knn(valid, 1, 5)
    self_match_df = nearest_neighbours(
        df.filter("vec_id = 2"), df, 1, exclude_self=False
    )
    assert rows(self_match_df) == [(2, 1, 2, 26.0)]


def test_returns_no_rows_when_either_input_is_empty(spark):
    df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    assert (
        nearest_neighbours(df, empty_df).count()
        == nearest_neighbours(empty_df, df).count()
        == 0
    )


def test_nearest_embeddings_job_has_full_recall(spark, sample_dir):
    vectors_df = jobs.read_corpus_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    assert rows(jobs.nearest_embeddings(spark, sample_dir)) == brute_force_knn(
        vectors_df.collect(), 20, 20
    )

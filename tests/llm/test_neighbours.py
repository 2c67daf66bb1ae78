"""Tests for nearest-neighbour search against brute-force inner products."""

import numpy as np
import pytest

from gaugeflow.llm.jobs import find_nearest_embeddings, read_table
from gaugeflow.llm.neighbours import build_index, find_nearest_neighbours, search_index
from gaugeflow.llm.projections import ProjectionIndex, SearchSettings
from gaugeflow.sources.tables import create_small_df
from tests.compare import to_sorted_pandas, rows
from tests.llm.corpus import with_colliding_columns

pytestmark = pytest.mark.side_by_side


def embeddings(spark, records):
    return with_colliding_columns(
        create_small_df(spark, records, "vec_id bigint, embedding array<float>")
    )


def recall(results, vectors, k: int) -> float:
    """Return mean recall@k, asserting that each query has ``k`` ranked hits with exact scores."""
    matrix = np.stack(to_sorted_pandas(vectors)["embedding"]).astype(float)
    recalls = []
    for query_id, hits in to_sorted_pandas(results).groupby("query_id"):
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        assert list(hits["rank"]) == list(range(1, k + 1))
        assert hits["score"].is_monotonic_decreasing
        assert list(hits["score"]) == pytest.approx(scores[hits["vec_id"]], rel=1e-12)
        recalls.append(np.isin(np.argsort(-scores)[:k], hits["vec_id"]).mean())
    assert len(recalls) == len(matrix) // 20
    return np.mean(recalls)


def test_recall_on_sample(spark, data_dir):
    vectors = read_table(spark, data_dir, "embeddings")
    assert recall(find_nearest_embeddings(spark, data_dir), vectors, 20) >= 0.95


def test_recall_across_shards_with_unnormalized_vectors(as_if_large):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, size=(3000, 1))
    vectors = embeddings(as_if_large, list(enumerate(matrix.tolist())))
    settings = SearchSettings(shard_rows=1000)
    results = find_nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), 10, settings
    )
    assert recall(results, vectors, 10) >= 0.95


def test_persisted_index_with_many_shards_supports_approximate_and_exact_search(
    spark, tmp_path
):
    matrix = np.random.default_rng(1).normal(size=(3200, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = embeddings(spark, list(enumerate(matrix.tolist())))
    build_index(vectors, SearchSettings(shard_rows=30)).write.parquet(
        str(tmp_path / "index")
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    queries = vectors.where("vec_id % 20 = 0")
    assert index.count() > 100
    assert recall(search_index(index, queries, 20), vectors, 20) >= 0.95
    assert (
        recall(search_index(index, queries, 20, SearchSettings(recall=1)), vectors, 20)
        == 1
    )
    with pytest.raises(Exception, match="other projections"):
        search_index(index, queries, 20, SearchSettings(seed=1))


def test_recall_when_all_neighbours_are_in_one_shard(spark):
    rng = np.random.default_rng(2)
    matrix = 1 + rng.normal(0, 0.1, size=(1000, 8))
    matrix[:40] *= 9
    vectors = embeddings(spark, list(enumerate(matrix.tolist())))
    queries = vectors.where("vec_id % 20 = 0")
    settings = SearchSettings(shard_rows=50)
    assert (
        recall(find_nearest_neighbours(vectors, queries, 20, settings), vectors, 20)
        >= 0.95
    )


def test_verifies_few_candidates_when_clusters_are_well_separated():
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.3, (4000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = ProjectionIndex(matrix, SearchSettings())
    for query in matrix[::200]:
        verified, _ = index.search(query, 10, radius=0.01)
        assert len(verified) < 100
        assert np.isin(np.argsort(-matrix @ query)[:10], verified).mean() >= 0.8


def test_breaks_ties_by_smaller_id_and_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    records = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [0.0, 1.0]),
    ]
    records += [
        (4, [-1.0, 0.0]),
        (5, [9.0, 9.0, 9.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = embeddings(spark, records)
    results = find_nearest_neighbours(
        vectors, vectors.where("vec_id NOT IN (2, 3, 4)"), 20
    )
    assert rows(results) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


def test_handles_identical_vectors_and_empty_input(spark):
    identical_vectors = embeddings(spark, [(n, [0.1, 0.7, 0.3]) for n in range(900)])
    results = find_nearest_neighbours(
        identical_vectors,
        identical_vectors.where("vec_id = 1"),
        3,
        SearchSettings(shard_rows=256),
    )
    assert rows(results.select("rank", "vec_id")) == [(1, 0), (2, 2), (3, 3)]
    assert (
        find_nearest_neighbours(embeddings(spark, []), identical_vectors, 3).count()
        == 0
    )

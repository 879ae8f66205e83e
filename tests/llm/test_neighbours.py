import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import create_df, records, with_conflicting_columns
from tests.support import read_raw_rows
from vitrine.llm import jobs, neighbours
from vitrine.llm.dimension_scan import SphereTransform, prune_pairs
from vitrine.llm.neighbours import build_index, nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def collect_by_query(result):
    matches_by_query = defaultdict(list)
    for row in sorted(records(result), key=lambda row: row["rank"]):
        matches_by_query[row["query_id"]].append((row["vec_id"], row["score"]))
        assert row["rank"] == len(matches_by_query[row["query_id"]])
    return matches_by_query


def recall_against_brute_force(matches_by_query, vectors, k):
    hits = 0
    for query_id, matches in matches_by_query.items():
        exact_scores = {
            vec_id: math.sumprod(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        assert len(matches) == k and matches == sorted(
            matches, key=lambda match: (-match[1], match[0])
        )
        assert all(
            score == pytest.approx(exact_scores[vec_id], rel=1e-12)
            for vec_id, score in matches
        )
        hits += len(
            dict(matches).keys()
            & sorted(exact_scores, key=lambda vec_id: (-exact_scores[vec_id], vec_id))[
                :k
            ]
        )
    return hits / (k * len(matches_by_query))


def test_job_meets_recall_target_with_exact_scores(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_raw_rows(data_dir, "embeddings")
    }
    matches_by_query = collect_by_query(jobs.embedding_neighbours(spark, data_dir))
    assert set(matches_by_query) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert recall_against_brute_force(matches_by_query, vectors, 20) >= 0.93


def test_recall_generalizes_beyond_trial_queries_with_varying_norms_and_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 40)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 40)) * rng.lognormal(0, 0.4, (1500, 1))
    points[::3] = 2 * points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    index = build_index(vectors_df, sample=800, block_width=8)
    matches_by_query = collect_by_query(
        nearest_neighbours(index, vectors_df.filter("vec_id % 10 = 0"), 10, trials=50)
    )
    assert index.list_sizes.sum() == 1500 and len(matches_by_query) == 150
    assert recall_against_brute_force(matches_by_query, vectors, 10) >= 0.9


def test_two_level_clustering_adds_inverted_lists_and_maintains_recall(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(30, 12))[rng.integers(30, size=4000)] + rng.normal(
        0, 0.3, (4000, 12)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    index = build_index(vectors_df, sample=256)
    assert (
        len(index.centroids) > 2 * 256 // 32
        and index.list_sizes.sum() == 4000 > 8 * index.list_sizes.max()
    )
    matches_by_query = collect_by_query(
        nearest_neighbours(index, vectors_df.filter("vec_id % 20 = 0"), 10, trials=60)
    )
    assert recall_against_brute_force(matches_by_query, vectors, 10) >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (4, [-1e30, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, rows), "vector", "score", "rank"
    )
    matches_by_query = collect_by_query(
        nearest_neighbours(build_index(vectors_df), vectors_df, 20)
    )
    assert set(matches_by_query) == {0, 2, 3, 4}
    assert matches_by_query[0] == [(2, 2.0), (3, 2.0), (4, -1e30)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = create_df(spark, VECTOR_SCHEMA, rows)
    result = nearest_neighbours(build_index(vectors_df), vectors_df, 5)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result.count() == 0


def test_partial_distance_pruning_drops_most_candidates_and_maintains_recall():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4000, 128))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    transform = SphereTransform(1.0, np.linalg.qr(rng.normal(size=(129, 129))).Q, 4)
    distances = 2 - 2 * points[:50] @ points[50:].T
    radii = np.sort(distances, axis=1)[:, 9]
    query_blocks = transform.in_blocks(transform.aim(points[:50]))
    candidate_blocks = transform.in_blocks(transform.place(points[50:]))
    query_indices, candidate_indices = prune_pairs(
        query_blocks[:3], candidate_blocks[:3], radii, transform.rejection_shares(3.0)
    )
    assert len(query_indices) < distances.size / 4
    assert (
        distances[query_indices, candidate_indices] <= radii[query_indices]
    ).sum() >= 0.99 * 500

"""Check similarity search and graph traversal against brute-force results."""

import random
import re

import pytest

from tests.support import (
    to_multiset,
    cleaned,
    reference_connected_components,
    overridden,
    table,
)
from vitrine.jobs import names
from vitrine.operators import clusters
from vitrine.operators.clusters import similarity_clusters
from vitrine.operators.graph import connected_components, follow_chains
from vitrine.operators.similarity_join import similar_pairs


def generate_misspellings(seed, count, alphabet="abcå🌿 "):
    """Generate random words with typos from a small alphabet, so many pairs fall near a similarity threshold."""
    rng = random.Random(seed)
    words = ["", "a", "ab"]
    for _ in range(count):
        letters = rng.choices(alphabet, k=rng.choice([2, 5, 9, 14, 22, 40]))
        for _ in range(6):
            pos = rng.randrange(len(letters) + 1)
            letters[pos : pos + rng.randrange(2)] = rng.choices(
                "abcd", k=rng.randrange(3)
            )
            words.append("".join(letters))
    return words


def test_similar_pairs_can_be_restricted_by_blocking_key(spark):
    df = table(
        spark,
        "g int, word string",
        [(1, "andersson"), (1, "anderson"), (2, "anderssen")],
    )
    assert to_multiset(similar_pairs(df, "word", 85, within="g")) == [
        (1, "anderson", "andersson", 94)
    ]


def test_skips_pair_enumeration_within_each_dense_cluster(spark, monkeypatch):
    pair_dfs = []

    def spy_on(search_fn):
        return (
            lambda *args, **kwargs: pair_dfs.append(
                pairs_df := search_fn(*args, **kwargs)
            )
            or pairs_df
        )

    for name in ("similar_pairs", "similar_across"):
        monkeypatch.setattr(clusters, name, spy_on(getattr(clusters, name)))
    words = [f"{letter * 25} {n:02}" for letter in "abcdefghijkl" for n in range(40)]
    clusters_df = similarity_clusters(
        table(spark, "word string", words), "word", 90, mass=30
    )
    assert to_multiset(clusters_df) == [(word, word[:-2] + "00") for word in words]
    assert all(pairs_df.isEmpty() for pairs_df in pair_dfs)


def test_dense_group_with_too_many_pairs_to_enumerate_forms_one_cluster(spark):
    words_df = spark.range(100_000).selectExpr(
        "format_string('the very same long name of a collector %05d', id) AS word"
    )
    assert (
        similarity_clusters(words_df, "word", 90).select("cluster").distinct().count()
        == 1
    )


@pytest.fixture(params=["small_data_dir", "odd_data_dir", "empty_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_connected_components_merge_across_partitions_and_chunks(spark, as_if_large):
    rng = random.Random(5)
    path = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(2000, 2400)),
        (7, 7),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        components_df = connected_components(
            table(spark, "a int, b int", [*edges, (None, 7)]), "a", "b", chunk=20
        )
    assert to_multiset(components_df) == to_multiset(
        reference_connected_components(edges).items()
    )


def test_classifies_terminating_broken_and_cyclic_chains(spark):
    long_chain = [(n, n + 1) for n in range(100, 170)] + [(170, None)]
    edges = [
        *long_chain,
        (1, 1),
        (2, 3),
        (3, 4),
        (4, 2),
        (5, 2),
        (6, 7),
        (7, 8),
        (8, 999),
    ]
    assert to_multiset(
        follow_chains(table(spark, "n int, next int", edges), "n", "next")
    ) == [
        *((n, "loop", None, None) for n in range(1, 6)),
        *((n, "broken", None, None) for n in range(6, 9)),
        *((n, "ends", 170, 170 - n) for n in range(100, 171)),
    ]


def test_detects_broken_chains_when_no_chain_terminates(spark):
    edges_df = table(spark, "n int, next int", [(1, 2), (2, 999), (3, 3)])
    assert to_multiset(follow_chains(edges_df, "n", "next").select("outcome")) == [
        ("broken",),
        ("broken",),
        ("loop",),
    ]

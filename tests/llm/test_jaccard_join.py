import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.support import (
    TEXT_SCHEMA,
    create_df,
    extra_columns_preserved,
    generate_text,
    records,
    with_conflicting_columns,
    words,
)
from tests.support import reference_connected_components, read_raw_rows
from vitrine.llm import jaccard_join, jobs
from vitrine.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_groups,
    jaccard_links,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similar_pairs(texts, width=5, threshold_pct=80):
    shingle_sets = {
        doc_id: {hash(shingle) for shingle in shingles(text, width)}
        for doc_id, text in texts.items()
    }
    return {
        (a, b): overlap / (len(x) + len(y) - overlap)
        for (a, x), (b, y) in combinations(sorted(shingle_sets.items()), 2)
        if (overlap := len(x & y))
        and 100 * overlap >= threshold_pct * (len(x) + len(y) - overlap)
    }


def brute_force_components(texts, width=5, threshold_pct=80):
    component_ids = reference_connected_components(
        brute_force_similar_pairs(texts, width, threshold_pct)
    )
    return {
        doc_id: (len(shingles(text, width)), component_ids.get(doc_id, doc_id))
        for doc_id, text in texts.items()
    }


def collect_components(df):
    rows = records(df)
    sizes = Counter(row["component_id"] for row in rows)
    assert all(row["component_size"] == sizes[row["component_id"]] for row in rows)
    return {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows}


def edited(tokens, rng, num_edits, vocab):
    tokens = list(tokens)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(vocab)
    return tokens


def test_job_matches_brute_force(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in read_raw_rows(data_dir, "documents")}
    assert collect_components(
        jobs.near_duplicate_groups(spark, data_dir)
    ) == brute_force_components(texts)


def test_matches_brute_force_on_chains_borderline_pairs_and_edge_cases(spark):
    rng = random.Random(1)
    vocab = words("pool", 3)
    chain_tokens = words("chain", 400)
    texts = [
        " ".join(edited(words(i % 5, 70), rng, rng.randint(1, 3), vocab))
        for i in range(200)
    ]
    texts += [" ".join(chain_tokens[start : start + 60]) for start in range(0, 300, 5)]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(-i, i % 25)}"
        for i in range(10, 90)
    ]
    texts += [
        generate_text("exactly", 14),
        generate_text("exactly", 12),
        generate_text("just under", 104),
        generate_text("just under", 83),
    ]
    texts += [
        generate_text("long", 60_000),
        generate_text("long", 50_000),
        "again " * 3000,
        "again " * 5,
        "again " * 4,
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n",
        "One\ttwo",
        " one  TWO\r\n",
        "two one",
        "É a",
        "é a",
        "a b",
        "a\x1fb",
        "a b",
    ]
    rng.shuffle(texts)
    texts_by_id = dict(enumerate(texts, -5))
    assert collect_components(
        jaccard_groups(create_df(spark, TEXT_SCHEMA, texts_by_id.items()))
    ) == brute_force_components(texts_by_id)


def test_custom_settings_match_brute_force_when_all_shingles_are_frequent(spark):
    rng, vocab = random.Random(2), words("few", 26)
    texts = {
        doc_id: " ".join(rng.sample(vocab, rng.randint(3, 12))) for doc_id in range(200)
    }
    result = jaccard_groups(
        create_df(spark, TEXT_SCHEMA, texts.items()),
        JoinSettings(width=1, threshold=0.55, orders=2),
    )
    assert collect_components(result) == brute_force_components(texts, 1, 55)


def test_returns_all_links_between_distinct_shingle_sets(spark):
    rng = random.Random(4)
    texts = {
        n: " ".join(edited(words(n % 3, 90), rng, n % 4 + 1, [f"w{n}"]))
        for n in range(120)
    }
    links, members = jaccard_links(
        create_df(
            spark, TEXT_SCHEMA, [*texts.items(), (500, texts[4].upper()), (501, None)]
        )
    )
    assert (
        {(a, b): similarity for a, b, similarity in links.collect()}
        == brute_force_similar_pairs(texts)
        != {}
    )
    assert dict(members.collect()) == {doc_id: doc_id for doc_id in texts} | {500: 4}


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_with_sets = jaccard_join._PrefixJoin._with_sets

    def count_pairs(self, pairs):
        pair_counts.append(pairs.count())
        return original_with_sets(self, pairs)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "_with_sets", count_pairs)
    rng = random.Random(3)
    texts = [
        " ".join(edited(words("mass", 150), rng, 1, [f"w{i}"])) for i in range(1500)
    ]
    assert {
        component_id
        for _, component_id in collect_components(
            jaccard_groups(create_df(spark, TEXT_SCHEMA, enumerate(texts)))
        ).values()
    } == {0}
    assert max(pair_counts) < 5 * len(texts)


def test_fetches_full_shingle_sets_only_for_pairs_passing_all_prefix_filters(
    spark, monkeypatch
):
    fetched_pairs = {}
    original_with = jaccard_join._PrefixJoin._with

    def record_fetch(self, pairs, columns):
        fetched_pairs[columns] = original_with(self, pairs, "prefixes").collect()
        return original_with(self, pairs, columns)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "_with", record_fetch)
    rng, vocab = random.Random(2), words("few", 26)
    texts = [" ".join(rng.sample(vocab, 10)) for _ in range(100)]
    jaccard_links(
        create_df(spark, TEXT_SCHEMA, enumerate(texts)), JoinSettings(width=1)
    )
    passing_pairs = [
        row
        for row in fetched_pairs["prefixes"]
        if all(set(x) & set(y) for x, y in zip(row.of_a[0], row.of_b[0]))
    ]
    assert sorted(fetched_pairs["size, shingles"]) == sorted(passing_pairs) and 0 < len(
        passing_pairs
    ) < len(fetched_pairs["prefixes"])


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c = (generate_text(seed, 40) for seed in "abc")
    rows = [
        (5, a),
        (5, a),
        (7, a + " more"),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (8, None),
        (9, None),
        (9, None),
    ]
    deduplicated = records(
        drop_near_duplicates(
            with_conflicting_columns(
                create_df(spark, TEXT_SCHEMA, rows), "repeat", "size"
            )
        )
    )
    expected = [(5, a), (5, b), (None, c), (8, None), (9, None)]
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        expected
    )
    assert extra_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard_groups(
            create_df(spark, TEXT_SCHEMA, []), JoinSettings(orders=1)
        ).count()
        == 0
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JoinSettings(threshold=0)

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, strategies

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    make_texts_df,
    with_conflicting_columns,
    random_words,
)
from wearline.llm import jaccard_join
from wearline.llm.components import connected_components
from wearline.llm.frames import scratch_tables
from wearline.llm.jaccard_join import (
    SimilarityRule,
    drop_near_duplicates,
    assign_near_duplicate_groups,
    find_similar_pairs,
)
from wearline.llm.kernels.shingles import hamming_lower_bound


def make_near_duplicate_texts():
    """Generate clusters where each text is a small edit of an earlier one. A tiny vocabulary makes shingles repeat."""
    rng, vocabulary, texts = random.Random(5), random_words(12, "vocabulary"), []
    for size in (1, 2, 4, 12, 30, 30, 60, 60, 120):
        cluster = [rng.choices(vocabulary, k=size)]
        for _ in range(24):
            edited = list(rng.choice(cluster[-4:]))
            pos = rng.randrange(size + 1)
            edited[pos : pos + rng.randrange(3)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
            cluster.append(edited)
        texts += [rng.choice([" ", "\t\n"]).join(words) for words in cluster]
    rng.shuffle(texts)
    return [text.upper() if i % 7 == 0 else text for i, text in enumerate(texts)]


def brute_force_similar_pairs(texts, similarity):
    tokenised = [text.lower().split() for text in texts]
    width = similarity.width
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenised
    ]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a] and shingles[b]
    )
    scores = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    return shingles, {
        pair: float(jaccard)
        for pair, jaccard in scores.items()
        if jaccard >= Fraction(str(similarity.threshold))
    }


def brute_force_components(size, edges):
    labels = list(range(size))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "similarity",
    [SimilarityRule(3, 0.9), SimilarityRule(5, 0.8), SimilarityRule(2, 0.5)],
    ids=str,
)
def test_groups_match_brute_force(spark, similarity, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_SIZE", 4)
    texts = make_near_duplicate_texts()
    shingles, expected_pairs = brute_force_similar_pairs(texts, similarity)
    actual = (
        assign_near_duplicate_groups(make_texts_df(spark, texts), similarity)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_shingles for row in actual] == list(map(len, shingles))
    assert [row.component_id for row in actual] == brute_force_components(
        len(texts), expected_pairs
    )


def test_pairs_of_distinct_texts_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    similarity = SimilarityRule(2, 0.8)
    _, expected_pairs = brute_force_similar_pairs(texts, similarity)
    assert 0.8 in expected_pairs.values()
    pairs_df, members_df = find_similar_pairs(make_texts_df(spark, texts), similarity)
    text_ids = list(map(texts.index, texts))
    assert sorted(pairs_df.collect()) == [
        (*pair, jaccard)
        for pair, jaccard in expected_pairs.items()
        if set(pair) <= set(text_ids)
    ]
    assert all(
        row.text_id == (text_ids[row.doc_id] if row.text else row.doc_id)
        for row in members_df.collect()
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    base_words = random_words(200, "base")
    original_verify = jaccard_join._verify
    candidate_counts = []
    texts = [
        " ".join([*base_words[: n % 200], f"edit{n}", *base_words[n % 200 + 1 :]])
        for n in range(1_000)
    ]

    def verify_and_count(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_and_count)
    assert drop_near_duplicates(make_texts_df(spark, texts * 2)).collect() == [
        (0, texts[0])
    ]
    assert sum(candidate_counts) < 10 * len(texts)


@pytest.mark.parametrize(
    "similarity", [SimilarityRule(3, 0.9), SimilarityRule(5, 0.8)], ids=str
)
def test_most_templated_page_pairs_are_pruned_before_verification(
    spark, similarity, monkeypatch
):
    rng = random.Random(7)
    template = random_words(300, "template")
    original_verify = jaccard_join._verify
    candidate_counts = []
    pages = [
        [f"{rng.choice('ab')}{n}" if n % 7 == 6 else w for n, w in enumerate(template)]
        for _ in range(400)
    ]

    def verify_and_count(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_and_count)
    groups_df = assign_near_duplicate_groups(
        make_texts_df(spark, map(" ".join, [*pages, [*pages[0], "more"]])), similarity
    )
    assert [row.component_id for row in groups_df.orderBy("doc_id").collect()] == [
        *range(400),
        0,
    ]
    assert sum(candidate_counts) < 0.005 * 400 * 399 / 2


def test_handles_nulls_duplicate_ids_and_blank_or_long_texts(spark):
    long_text = " ".join(random_words(100_000, "long"))
    short_text = " ".join(random_words(50, "other"))
    rows = [
        (5, long_text),
        (4, f"{long_text} end"),
        (4, f"{long_text} end"),
        (4, short_text),
        (None, short_text),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, [*rows, (6, None), (7, None), (8, " \n"), (9, " \n")])
    )
    actual = assign_near_duplicate_groups(docs).collect()
    assert sorted((row.n_shingles, row.component_id or -1) for row in actual) == [
        *[(0, 6), (0, 7), (0, 8), (0, 9), (1, -1)],
        *[(46, 4), (46, 4), (99_996, 4), (99_997, 4), (99_997, 4)],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or -1 for row in deduplicated_df.collect()) == [
        -1,
        4,
        4,
        6,
        7,
        8,
        9,
    ]
    assert_conflicting_columns_preserved(actual)


def test_connected_components_maps_chain_and_hub_nodes_to_their_roots(spark):
    nodes = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:290]),
    ] * 2
    with scratch_tables() as checkpoint:
        roots = connected_components(
            table(spark, edges, "a long, b long"), checkpoint
        ).collect()
    assert sorted(roots) == [
        (node, root)
        for node, root in enumerate(brute_force_components(300, edges))
        if node != root
    ]


@given(*[strategies.sets(strategies.integers(0, 30))] * 2, strategies.integers(0, 4))
def test_suffix_filter_never_overestimates_hamming_distance(a, b, depth):
    assert (
        abs(len(a) - len(b))
        <= hamming_lower_bound(np.array(sorted(a)), np.array(sorted(b)), depth)
        <= len(a ^ b)
    )

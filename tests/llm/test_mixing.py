import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, islice

import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from wearline.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from wearline.llm.mixing import MixRule, mix_sources, cyclic_weights
from wearline.session import overridden

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
RULE = MixRule(shards=5, block_words=16)


@pytest.fixture(scope="module")
def docs(spark):
    """Each word encodes its document ID and position. Source 'B' is too small for its weight, and 'z' has no words."""
    rng = random.Random(1)
    sources = ["a"] * 150 + ["B"] * 4 + ["é"] * 70 + [None] * 30
    texts = (
        " ".join(f"{doc_id}:{pos}" for pos in range(rng.randrange(80)))
        for doc_id in range(len(sources))
    )
    return table(
        spark,
        [*zip(range(len(sources)), texts, sources), (900, None, "z"), (901, " ", "z")],
        DOCUMENTS_WITH_SOURCE_SCHEMA,
    )


@given(
    strategies.lists(strategies.integers(0, 40), min_size=1, max_size=6).filter(any),
    strategies.integers(0, 60),
)
def test_sainte_lague_matches_sequential_allocation(votes, n_seats):
    seats = [0] * len(votes)
    for _ in range(n_seats):
        seats[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
            )
        ] += 1
    assert allocate_sainte_lague(votes, n_seats) == seats


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_shares(100, [5, 2, 1, 0], [10, 50, 500, 500]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [10, 20]) == [10, 20]


def test_mix_meets_targets_in_every_shard_and_upsamples_evenly(docs):
    mixture = mix_sources(docs, cyclic_weights(5, 2, 1), RULE)
    tables = (mixture.usage, mixture.documents, mixture.quotas)
    usage, mixed, quotas = (df.toPandas().fillna({"source": "null"}) for df in tables)
    sources = usage.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    share = (sources["size"].sum() - 3 * sources["size"]["B"]) / 9
    expected = {
        "B": 3 * sources["size"]["B"],
        "a": 2 * share,
        "z": 0,
        "é": 5 * share,
        "null": 2 * share,
    }
    assert mixture.block_words == 16 and sources.target.to_dict() == pytest.approx(
        expected
    )
    assert (
        sources["size"].equals(sources.source_size)
        and (sources.taken - sources.target).abs().max() <= 16
    )

    blocks = quotas.set_index(["source", "shard"]).blocks
    assert (
        blocks.groupby("shard").sum().max() - blocks.groupby("shard").sum().min() <= 1
    )
    assert (blocks - sources.target / 16 / 5).abs().max() < 2
    assert (
        (16 * blocks)
        .sub(mixed.groupby(["source", "shard"]).n_words.sum(), fill_value=0)
        .between(0, 15)
        .all()
    )
    sampled_counts = usage.query("taken > 0").set_index("doc_id").taken
    assert mixed.groupby("doc_id").n_words.sum().to_dict() == sampled_counts.to_dict()
    for row in mixed.itertuples():
        assert row.text.split() == [
            f"{row.doc_id}:{row.first_word + offset}" for offset in range(row.n_words)
        ]
    for source, source_rows in mixed.groupby("source"):
        word_counts = Counter(" ".join(source_rows.text).split())
        min_count = (
            min(word_counts.values())
            if len(word_counts) == sources["size"][source]
            else 0
        )
        assert max(word_counts.values()) <= min(min_count + 1, 3)


def test_tiny_source_does_not_affect_block_size_or_other_sources(spark, docs):
    weights = {"a": 1, "é": 1, "tiny": 1}
    total = sum(len((row.text or "").split()) for row in docs.collect())
    with_tiny = docs.union(
        table(spark, [(999, "two words", "tiny")], DOCUMENTS_WITH_SOURCE_SCHEMA)
    )
    before = mix_sources(docs, weights, MixRule(block_words=500))
    after = mix_sources(
        with_tiny, weights, MixRule(block_words=500, budget=(total + 6) / (total + 2))
    )
    sampled_counts = [
        dict(mixture.usage.select("doc_id", "taken").collect())
        for mixture in (before, after)
    ]
    assert after.block_words == 500 and sampled_counts[1].pop(999) == 6
    assert (
        sum(
            abs(sampled_counts[0][doc_id] - n_words)
            for doc_id, n_words in sampled_counts[1].items()
        )
        <= 2
    )


def test_sampling_matches_cycling_through_source_word_by_word(docs):
    source_df = docs.where("source = 'é'").selectExpr(
        "*", "'old' AS shard", "'old' AS position", "'old' AS n_words"
    )
    mixture = mix_sources(
        source_df, {"é": 1}, MixRule(budget=1.7, shards=3, block_words=50)
    )
    stream = " ".join(
        row.text for row in mixture.documents.orderBy("position").collect()
    ).split()
    corpus = [word for row in source_df.collect() for word in row.text.split()]
    expected = list(islice(cycle(stream[: len(corpus)]), round(1.7 * len(corpus))))
    assert sorted(stream[: len(corpus)]) == sorted(corpus) and stream == expected
    sampled_counts = dict(
        mixture.usage.where("size > 0").select("doc_id", "taken").collect()
    )
    assert sampled_counts == Counter(int(word.partition(":")[0]) for word in expected)


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs):
    def collect_sampled_counts(df, rule):
        return dict(
            mix_sources(df, {"a": 1, None: 1}, rule)
            .usage.select("doc_id", "taken")
            .collect()
        )

    baseline = collect_sampled_counts(docs, MixRule())
    with overridden(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert collect_sampled_counts(docs.repartition(5), MixRule()) == baseline
    assert (
        collect_sampled_counts(docs, MixRule(seed=1)) != baseline and not baseline[150]
    )


def test_duplicate_rows_count_as_separate_documents(spark):
    long_text = " ".join(["word"] * 200_000)
    docs = with_conflicting_columns(
        table(
            spark,
            [(1, "a b", "s")] * 3 + [(None, "c", "s"), (1, long_text, "s")],
            DOCUMENTS_WITH_SOURCE_SCHEMA,
        )
    )
    mixture = mix_sources(docs, {"s": 1}, MixRule(budget=2, shards=1, block_words=1))
    assert sorted(mixture.usage.select("size", "taken").collect()) == [
        (1, 2),
        *[(2, 4)] * 3,
        (200_000, 400_000),
    ]
    mixed = mixture.documents.collect()
    assert Counter(" ".join(row.text for row in mixed).split()) == {
        "a": 6,
        "b": 6,
        "c": 2,
        "word": 400_000,
    }
    assert_conflicting_columns_preserved(mixed)


def test_skewed_duplicate_rows_are_spread_across_tasks(spark):
    docs = spark.range(100_000).selectExpr(
        "bigint(NULL) AS doc_id", "'a b c' AS text", "'s' AS source"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with overridden(spark, skew_join_conf):
        mixed = mix_sources(docs, {"s": 1}, MixRule(block_words=3)).documents
        result = mixed.select(
            "position", "text", F.spark_partition_id().alias("task")
        ).toPandas()
    assert sorted(result.position) == list(range(0, 300_000, 3)) and set(
        result.text
    ) == {"a b c"}
    assert result.task.value_counts().max() < 60_000

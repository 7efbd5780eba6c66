"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks of words.

Each source's documents are concatenated in a seeded random order to form a ring (a circular sequence), which is split
into equal-sized blocks. Every shard gets the same number of blocks to within one, allocated to sources by highest
quotient. A source fills its quotas with consecutive blocks from a seeded starting block, wrapping around if its target
exceeds its size. As a result, all words of a source are sampled equally often to within one, each shard has the same
proportions as the whole mix, and documents are split only at quota boundaries. A source's last block is truncated at
its target, so every target is met to the word, even for a source much smaller than a block.

Ring offsets are a two-level prefix sum: running sums within ranges of the seeded order plus the totals of earlier
ranges, so a large source is never sorted in a single task. Duplicates of a row are placed on the ring in runs of
bounded length, which spreads them across tasks too. Results do not depend on partitioning.

Edge cases: a null text has size 0 and is never sampled. A null source is treated like any other and sorts last.
Duplicate rows count as separate documents; if they share doc_id, source and text but differ in other columns, an
arbitrary one represents them all. A very long text may span several quotas, and empty input gives an empty mix.
Added columns overwrite input columns of the same name.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.errors import DataQualityError
from wearline.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from wearline.llm.frames import FACTS, KEY, document_key, materialize
from wearline.llm.text import NON_WHITESPACE_PATTERN, word_count
from wearline.operators.joins import join_skewed
from wearline.session import get_shuffle_partition_count

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# The quota table (one row per source and shard) is built on the driver and broadcast, so its size is capped.
_MAX_QUOTAS = 1_000_000
_COPIES_PER_RUN = 4096


@dataclass(frozen=True)
class MixRule:
    """Settings for mixing sources.

    The mix has `budget` times the corpus's word count, split into `shards` shards. No word is sampled more than
    `max_epochs` times.
    """

    budget: float = 1.0
    max_epochs: int = 3
    shards: int = 8
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or min(self.max_epochs, self.shards, self.block_words) < 1:
            raise ValueError(
                f"The budget must not be negative, and all counts must be positive: {self}"
            )


@dataclass(frozen=True)
class Mixture:
    """The result of `mix_sources`.

    `quotas` has the block count per source and shard. `usage` has each document's doc_id, source, size, source_size,
    target and taken (the number of words sampled). `documents` is the mixed dataset, with one row per occurrence of a
    document: the input columns plus shard, position (the offset among the words sampled from its source), and
    first_word and n_words, the range to which the text is sliced.
    """

    block_words: int
    quotas: DataFrame
    usage: DataFrame
    documents: DataFrame


def cyclic_weights(*pattern: float) -> Weights:
    """Return weights that cycle through `pattern` over the sources, sorted by code point with null last."""
    return lambda sources: list(islice(cycle(pattern), len(sources)))


def mix_sources(
    docs: DataFrame, weights: Weights, rule: MixRule = MixRule()
) -> Mixture:
    """Mix documents by ``source``. If `weights` is a mapping, sources missing from it get weight 0."""
    sizes = docs.select(
        _row_key().alias("key"),
        F.expr(word_count("text", NON_WHITESPACE_PATTERN)).alias("size"),
    )
    doc_stats = materialize(
        sizes.groupBy("key", "size").agg(F.count("*").alias("copies"))
    ).selectExpr("*", "key.source")
    sources, quotas = _apportion(doc_stats, weights, rule)
    offsets = _assign_ring_offsets(doc_stats, sources, rule)
    epochs = range(-1, rule.max_epochs)
    # Epoch -1 covers the tail of the one document that straddles the start of the first block.
    starts = [f"place + {epoch} * source_size" for epoch in epochs]
    taken_sql = " + ".join(
        f"greatest(least({start} + size, length) - greatest({start}, 0), 0)"
        for start in starts
    )
    usage = offsets.selectExpr(
        "key.id AS doc_id",
        "source",
        "size",
        "source_size",
        "target",
        f"{taken_sql} AS taken",
    )
    spans = offsets.selectExpr(
        "key",
        "source",
        "size",
        "length",
        f"explode(array({', '.join(starts)})) AS start",
    )
    documents = _slice_documents(
        _deduplicate_documents(docs, doc_stats),
        _intersect_with_quotas(spans, quotas, rule),
    )
    return Mixture(
        rule.block_words, quotas.select("source", "shard", "blocks"), usage, documents
    )


def _row_key() -> Column:
    return document_key().withField("source", F.col("source").cast("string"))


def _deduplicate_documents(docs: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Return one row per KEY. If there are no duplicates, skip deduplication to avoid shuffling the texts."""
    keyed_df = docs.withColumn(KEY, _row_key())
    return (
        keyed_df
        if doc_stats.where("copies > 1").isEmpty()
        else keyed_df.dropDuplicates([KEY])
    )


def _apportion(
    doc_stats: DataFrame, weights: Weights, rule: MixRule
) -> tuple[DataFrame, DataFrame]:
    """Return each source's target and sampled length, and each quota's word range within that length."""
    spark = doc_stats.sparkSession
    max_sources = _MAX_QUOTAS // rule.shards
    source_sizes = dict(
        doc_stats.groupBy("source")
        .agg(F.expr("sum(size * copies)"))
        .limit(max_sources + 1)
        .collect()
    )
    if len(source_sizes) > max_sources:
        raise DataQualityError(
            f"Over {max_sources} sources cannot be mixed into {rule.shards} shards; group them first"
        )
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    sizes = np.array([source_sizes[name] for name in names], np.int64)
    caps = rule.max_epochs * sizes
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_shares(
        rule.budget * int(sizes.sum()), source_weights, caps.tolist()
    )

    lengths = np.rint(targets).astype(np.int64)
    blocks = (-(-lengths // rule.block_words)).tolist()
    # Each shard's quotas are the difference between cumulative allocations, so rounding errors do not accumulate.
    cum_blocks = [
        allocate_sainte_lague(blocks, sum(blocks) * shard // rule.shards)
        for shard in range(rule.shards + 1)
    ]
    cum_blocks = np.array(cum_blocks, np.int64)
    boundaries = np.minimum(cum_blocks * rule.block_words, lengths)
    source_array = pa.array(names, pa.string())
    sources = {
        "source": source_array,
        "source_size": sizes,
        "target": np.array(targets),
        "length": boundaries[-1],
    }
    quotas = {
        "source": pa.concat_arrays([source_array] * rule.shards),
        "shard": np.repeat(np.arange(rule.shards, dtype=np.int32), len(names)),
        "blocks": np.diff(cum_blocks, axis=0).ravel(),
        "quota_start": boundaries[:-1].ravel(),
        "quota_stop": boundaries[1:].ravel(),
        "length": np.tile(boundaries[-1], rule.shards),
    }
    return spark.createDataFrame(pa.table(sources)), spark.createDataFrame(
        pa.table(quotas)
    )


def _null_safe_join_by_source(
    left_df: DataFrame, right_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Join on source and `join_keys`, wrapping source in an array so that null sources compare equal."""
    left, right = (
        df.withColumn("source", F.array("source")) for df in (left_df, right_df)
    )
    return left.join(right, ["source", *join_keys]).withColumn(
        "source", F.col("source")[0]
    )


def _assign_ring_offsets(
    doc_stats: DataFrame, sources: DataFrame, rule: MixRule
) -> DataFrame:
    """Return each input row with its source's columns and its ring offset (``place``) from the starting block."""
    range_bits = (8 * get_shuffle_partition_count(doc_stats.sparkSession)).bit_length()
    runs = doc_stats.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_RUN})) AS first_copy"
    )
    runs = runs.withColumn(
        "copies", F.expr(f"least(copies - first_copy, {_COPIES_PER_RUN})")
    )
    hashed = runs.withColumn("draw", F.xxhash64(F.lit(rule.seed), "key", "first_copy"))
    hashed = hashed.selectExpr(
        "*", f"shiftright(draw, {64 - range_bits}) AS part", "size * copies AS words"
    )
    ranges = hashed.groupBy("source", "part").agg(F.sum("words").alias("words"))
    source_window = Window.partitionBy("source").orderBy("part")
    ranges = ranges.select(
        "source",
        "part",
        (F.sum("words").over(source_window) - F.col("words")).alias("part_start"),
    )
    range_window = Window.partitionBy("source", "part").orderBy(
        "draw", "key", "first_copy"
    )
    hashed = hashed.withColumn(
        "before", F.sum("words").over(range_window) - F.col("words")
    )

    ring_size = "greatest(source_size, 1)"
    block_words = rule.block_words
    first_block = f"pmod(xxhash64({rule.seed}, source), ({ring_size} + {block_words - 1}) div {block_words})"
    offset_sql = f"pmod(part_start + before + copy * size - {first_block} * {block_words}, {ring_size})"
    joined = _null_safe_join_by_source(
        _null_safe_join_by_source(hashed, ranges, "part"), F.broadcast(sources)
    )
    return joined.selectExpr(
        "*", "explode(sequence(0, copies - 1)) AS copy"
    ).withColumn("place", F.expr(offset_sql))


def _intersect_with_quotas(
    spans: DataFrame, quotas: DataFrame, rule: MixRule
) -> DataFrame:
    """Return the overlaps of document spans with quota ranges, using a range join on bins of about one quota's size."""
    bin_width = f"(length div {rule.shards} + 1)"

    def assign_bins(ranges: DataFrame, start: str, stop: str) -> DataFrame:
        bins_sql = f"explode(sequence({start} div {bin_width}, ({stop} - 1) div {bin_width})) AS bin"
        return ranges.where(f"{start} < {stop}").selectExpr("*", bins_sql)

    quota_bins = F.broadcast(
        assign_bins(quotas, "quota_start", "quota_stop").drop("length")
    )
    joined = _null_safe_join_by_source(
        assign_bins(spans, "greatest(start, 0)", "least(start + size, length)"),
        quota_bins,
        "bin",
    )
    return (
        joined.selectExpr(
            "*",
            "greatest(start, quota_start) AS position",
            "least(start + size, quota_stop) AS stop",
        )
        .where(f"position < stop AND position div {bin_width} = bin")
        .selectExpr(
            "key",
            "shard",
            "position",
            "position - start AS first_word",
            "stop - position AS n_words",
            "size",
        )
    )


def _slice_documents(docs: DataFrame, slices: DataFrame) -> DataFrame:
    words_sql = rf"regexp_extract_all(text, r'{NON_WHITESPACE_PATTERN}\s*', 0)"
    slice_sql = f"array_join(slice({words_sql}, int({FACTS}.first_word) + 1, int({FACTS}.n_words)), '')"
    columns = {
        name: F.col(FACTS)[name]
        for name in ("shard", "position", "first_word", "n_words")
    }
    return (
        join_skewed(
            slices.select(
                F.col("key").alias(KEY), F.struct(*columns, "size").alias(FACTS)
            ),
            docs,
            [KEY],
        )
        .withColumns(
            {
                "text": F.expr(
                    f"if({FACTS}.n_words = {FACTS}.size, text, {slice_sql})"
                ),
                **columns,
            }
        )
        .drop(KEY, FACTS)
    )

"""Pipeline from raw documents to a training mix: language ID, fuzzy and span dedup, decontamination, mixing.

Each stage takes (spark, docs, sf_dir), where sf_dir is the data directory, and processes the full output of the
previous stage. All stages except the last preserve the input columns, regardless of their names. Empty input produces
empty output, and no stage truncates very long texts. See the operator modules in ``wearline.llm`` for how nulls, ties
and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.decontamination import drop_contaminated
from wearline.llm.frames import scratch_tables, materialize
from wearline.llm.jaccard_join import SimilarityRule, drop_near_duplicates
from wearline.llm.jobs import SOURCE_WEIGHTS, read_table
from wearline.llm.language_id import filter_recognised_texts, fit_language_profiles
from wearline.llm.mixing import mix_sources
from wearline.llm.span_dedup import deduplicate_spans


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages labelled in ``lang``.

    The ``unrecognised_texts`` job lists the dropped texts with their scores.
    """
    return filter_recognised_texts(docs, fit_language_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each cluster connected by Jaccard similarity >= 0.8 on five-word shingles."""
    return drop_near_duplicates(docs, SimilarityRule(width=5, threshold=0.8))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate sentence spans, keeping the first occurrence, and drop documents that end up empty."""
    return _recompute_n_chars(deduplicate_spans(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its shard, position, first_word and n_words."""
    return _recompute_n_chars(mix_sources(docs, SOURCE_WEIGHTS).documents)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run STAGES on the documents table in sf_dir, writing intermediate results to Parquet between stages."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables() as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the n_chars column from the text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )

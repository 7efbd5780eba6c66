"""Classify URLs with host and path rules, falling back to logistic regression on character n-grams.

Rules are grouped into a lookup table with one row per host, and each page looks up its host and parent domains. This
takes one join per distinct rule host depth (number of labels), regardless of the number of rules. Up to a million
rules are broadcast to avoid shuffling the pages. Model weights are query literals, so no Python UDF is needed.

Edge cases: a null URL, or one without ``://``, has an empty host and path, matches no rule and falls back to the
model. Duplicate rows get identical results. If two matching rules are equally long, block takes precedence. Very long
URLs are not truncated, and an empty table stays empty. Added columns overwrite input columns of the same name.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.frames import (
    FACTS,
    KEY,
    broadcast_within,
    scratch_tables,
    create_lookup_table,
)
from wearline.llm.text import lower_ascii
from wearline.operators.joins import join_skewed

_NGRAM_SIZES = (3, 4, 5)
_MAX_BROADCAST_RULES = 1_000_000


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a case-insensitive host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block") or not self.host:
            raise ValueError(
                f"A rule needs a host and the verdict allow or block: {self}"
            )


# UrlRule objects, or a DataFrame with verdict, host and path columns.
Rules = Sequence[UrlRule] | DataFrame


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression parameters: one weight per hashed n-gram feature, and the intercept."""

    weights: tuple[float, ...]
    intercept: float

    def block_probability(self) -> Column:
        """Return the block probability for the host and path columns, using the same feature hashing as training.

        Features are binary and unnormalized, so a predictive word is not diluted by the rest of a long URL.
        """
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        feature_indices = F.array_distinct(
            F.transform(
                _hashed_ngrams(),
                lambda ngram: F.pmod(F.hash(ngram), F.lit(len(self.weights))),
            )
        )
        margin = F.aggregate(
            feature_indices,
            F.lit(self.intercept),
            lambda acc, index: acc + F.get(weights, index),
        )
        return 1 / (1 + F.exp(-margin))


def apply_rules(pages: DataFrame, rules: Rules) -> DataFrame:
    """Add the host and path of each ``url``, plus the longest matching rule and its verdict (null if none matches)."""
    rules_by_host, depths = _group_rules_by_host(pages.sparkSession, rules)
    best_match = (
        f"array_min(filter({FACTS}_of_host, fit -> startswith(path, fit.prefix)))"
    )
    result = _with_host_and_path(pages).withColumn(
        FACTS, F.lit(None).cast(rules_by_host.schema[1].dataType.elementType)
    )
    for depth in depths:
        keyed = result.withColumn(KEY, F.substring_index("host", ".", -depth))
        result = join_skewed(keyed, rules_by_host, [KEY], "left").withColumn(
            FACTS, F.expr(f"least({FACTS}, {best_match})")
        )
        result = result.drop(KEY, f"{FACTS}_of_host")
    return result.withColumns(
        {"rule": F.col(FACTS)["name"], "verdict": F.col(FACTS)["verdict"]}
    ).drop(FACTS)


def fit_url_model(
    labelled: DataFrame,
    n_features: int = 2**15,
    reg_param: float = 1e-4,
    max_examples: int = 20_000,
) -> UrlModel:
    """Fit a model on a hash-based sample of at most `max_examples` distinct rows of ``url`` and boolean ``blocked``.

    Rows with a null are dropped. If either class is missing, the model predicts the smoothed block rate for every URL.
    """
    with scratch_tables() as stage:
        sample = stage(
            _sample_by_hash(
                labelled.select("url", F.col("blocked").cast("double")).dropna(),
                max_examples,
            )
        )
        n_blocked, n_allowed = sample.selectExpr(
            "count_if(blocked = 1)", "count_if(blocked = 0)"
        ).first()
        if not n_blocked or not n_allowed:
            return UrlModel((0.0,), math.log((n_blocked + 1) / (n_allowed + 1)))
        examples = _with_host_and_path(sample).select(
            "blocked", _hashed_ngrams().alias("grams")
        )
        hashing_tf = HashingTF(
            numFeatures=n_features, binary=True, inputCol="grams", outputCol="features"
        )
        features = hashing_tf.transform(examples)
        model = LogisticRegression(
            labelCol="blocked", regParam=reg_param, standardization=False, maxIter=50
        ).fit(features)
        return UrlModel(tuple(model.coefficients.toArray().tolist()), model.intercept)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Rules = (), threshold: float = 0.5
) -> DataFrame:
    """Add host, path, rule, block_probability and verdict. URLs matching no rule are blocked above `threshold`."""
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        apply_rules(pages, rules)
        .withColumn("block_probability", model.block_probability())
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
    )


def _group_rules_by_host(
    spark: SparkSession, rules: Rules
) -> tuple[DataFrame, list[int]]:
    """Return the rules grouped by host as KEY, and the distinct host depths. The smallest rule struct has priority."""
    if not isinstance(rules, DataFrame):
        rules = create_lookup_table(
            spark, map(asdict, rules), "verdict string, host string, path string"
        )
    rules = rules.selectExpr("verdict", f"{lower_ascii('host')} AS host", "path")
    is_valid = "verdict IN ('allow', 'block') AND host != '' AND path IS NOT NULL"
    agg_exprs = (
        "count(*)",
        f"count_if({is_valid})",
        "collect_set(size(split(host, '[.]')))",
    )
    n_rules, n_valid, depths = rules.selectExpr(*agg_exprs).first()
    if n_valid < n_rules:
        raise ValueError(
            f"{n_rules - n_valid} rules lack a host, a path or the verdict allow or block"
        )
    rule = """struct(-length(host || path) AS brevity, verdict = 'allow' AS allows, host || path AS name,
                     path AS prefix, verdict)"""
    rules_by_host = rules.groupBy(F.col("host").alias(KEY)).agg(
        F.expr(f"collect_set({rule}) AS {FACTS}_of_host")
    )
    return broadcast_within(rules_by_host, n_rules, _MAX_BROADCAST_RULES), sorted(
        depths
    )


def _sample_by_hash(examples: DataFrame, size: int) -> DataFrame:
    """Return the `size` distinct examples with the lowest hashes, prefiltering before the single-task limit."""
    (n_urls,) = examples.select(F.approx_count_distinct("url")).first()
    normalized_hash = F.xxhash64("url") / 2.0**64 + 0.5
    return (
        examples.where(normalized_hash * n_urls <= 2 * size)
        .distinct()
        .orderBy(normalized_hash, "url", "blocked")
        .limit(size)
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host, path = (
        f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {group})"
        for group in (1, 2)
    )
    return pages.withColumns({"host": F.expr(lower_ascii(host)), "path": F.expr(path)})


def _hashed_ngrams() -> Column:
    """Return the hashed character n-grams of host and path, each with boundary markers and its own hash namespace."""

    def build_ngrams_expr(column: str) -> str:
        ngram_arrays = ", ".join(
            f"transform(sequence(1, greatest(size(chars) - {n - 1}, 1)), i -> hash('{column}', slice(chars, i, {n})))"
            for n in _NGRAM_SIZES
        )
        return f"flatten(transform(array(split('^' || {column} || '$', '')), chars -> concat({ngram_arrays})))"

    return F.expr(f"concat({build_ngrams_expr('host')}, {build_ngrams_expr('path')})")

"""All URLs in these tests are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    make_texts_df,
    with_conflicting_columns,
    random_words,
)
from wearline.llm.jobs import URL_RULES, url_verdicts
from wearline.llm.url_filter import UrlModel, UrlRule, fit_url_model, classify_urls
from wearline.llm.url_labels import generate_seed_labels

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
BLOCK_ALL_MODEL = UrlModel((0.0,), 5.0)


def make_labelled_urls(count, seed):
    """Yield (url, blocked) pairs. One third are blocked and have a spam keyword in either the host or the path."""
    rng = random.Random(seed)
    for i in range(count):
        parts = random_words(2, f"{seed} {i}")
        blocked = i % 3 == 0
        parts[rng.randrange(2)] += rng.choice(
            ["casino", "pills", "clickbait"] if blocked else ["wiki", "docs", ""]
        )
        yield f"https://{parts[0]}.example/{parts[1]}", blocked


def assert_pages_not_shuffled(classified_df):
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("SortMergeJoin|ShuffledHashJoin|NestedLoop|Python", plan)
    assert "Exchange" not in plan.partition("BroadcastExchange")[0]


def test_longest_matching_rule_wins_with_model_fallback(spark):
    expected = {
        "http://A.Com/x?y/z": ("a.com", "/x", "com/", "allow"),
        "http://com/": ("com", "/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "block"),
        "http://telecom/": ("telecom", "/", None, "block"),
        "http://m.example.com/en/#a?b": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://a.www.example.com/en/\n": (
            "a.www.example.com",
            "/en/\n",
            "www.example.com/en/",
            "allow",
        ),
        "://É.net/fr/http://a.com/": ("É.net", "/fr/http://a.com/", "net/fr/", "block"),
        "http://a.com:80/": ("a.com:80", "/", None, "block"),
        "http://a.org/" + "x" * 100_000: ("a.org", "/" + "x" * 100_000, None, "block"),
        **dict.fromkeys(["a.com/", "", None], ("", "", None, "block")),
    }
    pages = with_conflicting_columns(
        make_texts_df(spark, list(expected) * 2, PAGES)
    ).selectExpr("*", "1 AS host")
    classified_df = classify_urls(pages, BLOCK_ALL_MODEL, URL_RULES)
    assert_pages_not_shuffled(classified_df)
    rows = classified_df.collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert_conflicting_columns_preserved(rows)


def test_block_rule_wins_tie_between_equal_length_rules(spark):
    rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/xy")]
    assert (
        classify_urls(
            make_texts_df(spark, ["http://a.org/xy"], PAGES), BLOCK_ALL_MODEL, rules
        )
        .first()
        .rule
        == "org/xy"
    )


def test_broadcast_join_on_100k_rules_matches_brute_force(spark):
    rules = spark.range(100_000).selectExpr(
        "if(id % 3 = 0, 'allow', 'block') AS verdict",
        "if(id % 2 = 0, 'WWW.', '') || 'Site' || id DIV 5 || '.example' AS host",
        "'/' || repeat('a', int(id % 7)) AS path",
    )
    urls = [
        f"http://{sub}site{n * 997}.example/{'a' * (n % 8)}"
        for n in range(25)
        for sub in ("", "www.", "x.www.")
    ]
    classified_df = classify_urls(
        make_texts_df(spark, urls, PAGES), BLOCK_ALL_MODEL, rules
    )
    assert_pages_not_shuffled(classified_df)
    candidate_rules = [
        (verdict, host.lower(), path)
        for verdict, host, path in rules.where("id DIV 5 % 997 = 0").collect()
    ]
    for row in classified_df.collect():
        matches = [
            (h + p, v)
            for v, h, p in candidate_rules
            if f".{row.host}".endswith(f".{h}") and row.path.startswith(p)
        ]
        best_match = min(
            matches,
            key=lambda m: (-len(m[0]), m[1] == "allow", m[0]),
            default=(None, "block"),
        )
        assert (row.rule, row.verdict) == best_match


def test_probability_matches_sigmoid_of_summed_ngram_weights(spark):
    rng = random.Random(0)
    parts = {"host": "é.casino.example", "path": "/a/aaaa"}
    model = UrlModel(tuple(rng.gauss(0, 1) for _ in range(64)), -0.3)
    padded = {part: f"^{text}$" for part, text in parts.items()}
    ngrams = [
        (part, text[i : i + n])
        for part, text in padded.items()
        for n in (3, 4, 5)
        for i in range(len(text) - n + 1)
    ]
    ngrams_df = table(
        spark,
        [(part, list(ngram)) for part, ngram in ngrams],
        "part string, gram array<string>",
    )
    buckets = {
        value % 64
        for (value,) in ngrams_df.select(F.hash(F.hash("part", "gram"))).collect()
    }
    margin = sum(model.weights[bucket] for bucket in buckets) + model.intercept
    row = classify_urls(
        make_texts_df(spark, ["http://{host}{path}".format(**parts)], PAGES), model
    ).first()
    assert row.block_probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_seed_label_model_learns_spam_topics_rather_than_rules(spark, medium_dir):
    model = fit_url_model(generate_seed_labels(spark))
    training_hosts = (
        classify_urls(generate_seed_labels(spark), model).select("host").toPandas()
    )
    predictions = classify_urls(
        generate_seed_labels(spark, 2_000, seed=1), model
    ).toPandas()
    unseen = predictions[~predictions.host.isin(training_hosts.host)]
    flagged = unseen.verdict == "block"
    assert (
        len(unseen) > 1_000
        and unseen.blocked[flagged].mean() > 0.95
        and flagged[unseen.blocked].mean() > 0.9
    )

    unmatched = url_verdicts(spark, medium_dir).where("rule IS NULL").toPandas()
    assert (unmatched.verdict == "block").equals(
        unmatched.host.str.contains("spam|casino|pills")
    )


def test_model_is_accurate_on_unseen_urls_and_scoring_is_consistent_with_training(
    spark,
):
    training_df = table(spark, make_labelled_urls(600, "training"), LABELLED)
    model = fit_url_model(
        training_df.union(table(spark, [(None, True), ("http://a/", None)], LABELLED))
    )
    unseen_df = classify_urls(
        table(spark, make_labelled_urls(300, "unseen"), LABELLED), model
    )
    assert (
        unseen_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        > 0.97
    )
    # The intercept is not regularised, so at the optimum the mean training probability equals the positive rate.
    assert classify_urls(training_df, model).selectExpr(
        "avg(block_probability)"
    ).first()[0] == pytest.approx(1 / 3, abs=1e-4)


def test_training_respects_max_examples(spark):
    urls = spark.range(5_000).selectExpr(
        "'http://a/' || id % 2000 AS url", "true AS blocked"
    )
    assert fit_url_model(urls, max_examples=99).intercept == pytest.approx(
        math.log(100)
    )


@pytest.mark.parametrize(
    "rows, probability", [([], 0.5), ([("http://a/", True)] * 5, 2 / 3)]
)
def test_predicts_smoothed_base_rate_when_a_class_is_missing(spark, rows, probability):
    model = fit_url_model(table(spark, rows, LABELLED))
    assert classify_urls(
        make_texts_df(spark, ["http://b/"], PAGES), model
    ).first().block_probability == pytest.approx(probability)
    assert classify_urls(make_texts_df(spark, [], PAGES), model).isEmpty()

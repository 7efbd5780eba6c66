"""Detect benchmark passages in training documents and remove either the passages or the documents.

Texts are compared as lower-cased word tokens, so matching ignores case, whitespace and punctuation. Each benchmark
item yields all of its `width`-word windows (n-grams), or a single window if it is shorter. The corpus is scanned
against a broadcast set of window hashes, and only hash matches are shuffled and verified word for word. Short items
need no extra scans: a prefix lookup at each position determines which window widths to hash there.

Edge cases: a document or item with null or empty text has no words. An item with a null id still matches but is left
out of item_ids, and items that share an id are listed once. Documents with null or duplicate ids are each evaluated
on their own text. An empty benchmark matches nothing. Very long texts are scanned in full, and empty input produces
empty output. Added columns overwrite input columns of the same name.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.frames import (
    FACTS,
    join_facts,
    broadcast_within,
    document_key,
    scratch_tables,
    materialize,
)
from wearline.llm.text import (
    SEPARATOR_PATTERN,
    WORD_PATTERN,
    map_span_gaps,
    merge_overlapping_spans,
    tokenize_words,
    word_count,
    build_word_ngrams,
)


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matching `width`-word windows cover a non-zero share of at least `min_share`.

    Up to `max_broadcast_windows` hashes are broadcast. Larger sets use a shuffle join, with the same result.
    """

    width: int = 13
    min_share: float = 0.05
    max_broadcast_windows: int = 10_000_000

    def holds(self, n_hit: str, n_words: str) -> str:
        """Return the rule as a SQL predicate, using integer arithmetic so a share exactly at the threshold matches."""
        threshold = Fraction(self.min_share).limit_denominator(10**6)
        return f"({n_hit} > 0 AND {threshold.denominator} * {n_hit} >= {threshold.numerator} * {n_words})"


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add n_words, n_hit, hit_spans (zero-based, half-open word ranges), item_ids and contaminated to each document."""
    with_word_counts = docs.withColumn(
        "n_words", F.expr(word_count("text", WORD_PATTERN))
    )
    n_hit = f"coalesce({FACTS}.n_hit, 0)"
    result_columns = {
        "n_hit": F.expr(n_hit),
        "hit_spans": F.expr(f"coalesce({FACTS}.spans, array())"),
        "item_ids": F.expr(f"coalesce({FACTS}.item_ids, array())"),
        "contaminated": F.expr(rule.holds(n_hit, "n_words")),
    }
    return (
        join_facts(
            with_word_counts,
            _find_benchmark_hits(docs, benchmark, rule),
            document_key(),
        )
        .withColumns(result_columns)
        .drop(FACTS)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Filter out contaminated documents, leaving the rest unchanged."""
    is_contaminated = rule.holds(
        f"coalesce({FACTS}.n_hit, 0)", word_count("text", WORD_PATTERN)
    )
    hits = _find_benchmark_hits(docs, benchmark, rule).select("key", "n_hit")
    return (
        join_facts(docs, hits, document_key())
        .where(f"NOT {is_contaminated}")
        .drop(FACTS)
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove matched words and their trailing separators from every document, regardless of `min_share`."""
    words = f"regexp_extract_all(text, r'{WORD_PATTERN}{SEPARATOR_PATTERN}', 0)"
    unmatched_slices = map_span_gaps(
        f"{FACTS}.spans", "size(words)", "slice(words, gap.start + 1, gap.size)"
    )
    # Bind the words to a lambda variable via a one-element array, so they are extracted once rather than per gap.
    remaining_text = f"transform(array({words}), words -> array_join(flatten({unmatched_slices}), ''))[0]"
    cleaned_text = f"if({FACTS} IS NULL, text, regexp_extract(text, r'^{SEPARATOR_PATTERN}', 0) || {remaining_text})"
    return (
        join_facts(docs, _find_benchmark_hits(docs, benchmark, rule), document_key())
        .withColumn("text", F.expr(cleaned_text))
        .drop(FACTS)
    )


def _benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct benchmark window with its hash, phrase, width and the item_ids that contain it."""
    windows = f"transform(sequence(1, greatest(size(words) - {width - 1}, 1)), i -> slice(words, i, {width}))"
    return (
        benchmark.selectExpr(
            "string(item_id) AS item_id", f"{tokenize_words('text')} AS words"
        )
        .selectExpr("item_id", f"explode({windows}) AS words")
        .where("size(words) > 0")
        .selectExpr(
            "item_id",
            "xxhash64(words) AS hash",
            "array_join(words, ' ') AS phrase",
            "size(words) AS width",
        )
        .groupBy("hash", "phrase", "width")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _window_prefixes(windows: DataFrame, prefix_length: int) -> DataFrame:
    """Return the distinct (prefix hash, width) pairs of the benchmark windows."""
    return windows.selectExpr(
        f"xxhash64(slice(split(phrase, ' '), 1, {prefix_length})) AS opening", "width"
    ).distinct()


def _match_window_prefixes(
    ngrams: DataFrame, prefixes: DataFrame, prefix_length: int
) -> DataFrame:
    """Slice and hash each corpus n-gram at the widths of the benchmark windows that share its prefix."""
    return (
        ngrams.selectExpr(
            "key",
            "start",
            "words",
            f"xxhash64(slice(words, 1, {prefix_length})) AS opening",
        )
        .join(prefixes, "opening")
        .where("size(words) >= width")
        .selectExpr("key", "start", "slice(words, 1, width) AS words")
        .withColumn("hash", F.xxhash64("words"))
    )


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return key, spans, n_hit and item_ids (sorted as strings) for each document with a benchmark match."""
    with scratch_tables() as stage:
        windows = stage(_benchmark_windows(benchmark, rule.width))
        counts_by_width = dict(windows.groupBy("width").count().collect())
        maybe_broadcast = partial(
            broadcast_within,
            count=sum(counts_by_width.values()),
            limit=rule.max_broadcast_windows,
        )
        min_width = min(counts_by_width, default=rule.width)
        max_width = max(counts_by_width, default=rule.width)
        ngrams = build_word_ngrams(docs, max_width, min_width)
        if min_width < max_width:
            ngrams = _match_window_prefixes(
                ngrams, maybe_broadcast(_window_prefixes(windows, min_width)), min_width
            )
        verified_hits = (
            ngrams.join(maybe_broadcast(windows.select("hash")), "hash", "left_semi")
            .selectExpr("key", "start", "array_join(words, ' ') AS phrase")
            .join(windows, "phrase")
        )
        hits_by_doc = verified_hits.groupBy("key").agg(
            F.expr("collect_set(struct(start, start + width AS stop)) AS hits"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
        return materialize(
            hits_by_doc.selectExpr(
                "key",
                "item_ids",
                "sort_array(hits.start) AS starts",
                "sort_array(hits.stop) AS stops",
            )
            .selectExpr(
                "key",
                "item_ids",
                f"{merge_overlapping_spans('starts', 'stops')} AS spans",
            )
            .selectExpr(
                "*",
                "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_hit",
            )
        )

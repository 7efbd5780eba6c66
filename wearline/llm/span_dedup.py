"""Deduplicate passages across a corpus using sliding windows (spans) of sentences.

Every span of consecutive sentences is hashed, and the hashes are joined across the whole corpus. The first occurrence
of a span, by doc_id and then by offset, is kept. Every sentence covered by any other occurrence is removed. Only
hashes and offsets are shuffled for this, and first occurrences are found by aggregation, so even boilerplate in a
third of all documents does not skew a single task. Spans are compared by 96-bit hashes: with 10^13 spans, the
probability of any collision is below one in a thousand.

Words are delimited by whitespace. Chinese and Japanese do not use it, so each of their characters counts as a word.

Edge cases: null and empty texts are unchanged. Null ids sort last, and different texts with the same id are ordered
by hash. Rows with the same id and text count as one document and get identical results. Very long texts are hashed
in full, and an empty table stays empty. Added columns overwrite input columns of the same name.
"""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.frames import (
    FACTS,
    Stage,
    join_facts,
    document_key,
    scratch_tables,
    materialize,
)
from wearline.llm.kernels.sentences import sentence_spans
from wearline.llm.text import map_span_gaps, merge_overlapping_spans
from wearline.operators.joins import join_skewed


@dataclass(frozen=True)
class SpanRule:
    """Span size: `sentences` sentences, extended if under `min_words` words, shortened if fewer reach `long_words`.

    This avoids flagging common phrases as duplicates, and avoids missing duplicates with few sentence boundaries. A
    span starts and another ends at every sentence, so a repeated run of sentences containing a span is fully removed.

    A duplicate that begins and ends inside long sentences may contain no such span. In any window of `passage_words`
    words without one, a content-defined range of `long_words` words serves as a fallback span. No duplicate passage
    of that length with the same line breaks is therefore left intact. Only fallback spans remove partial sentences.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40
    passage_words: int = 51

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.long_words, self.passage_words) < 1:
            raise ValueError(f"A span needs at least one sentence and one word: {self}")


def remove_duplicate_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return all documents with deduplicated text, removed_spans (UTF-8 offsets in the original) and removed_bytes."""
    spans = f"coalesce({FACTS}.spans, array())"
    output_columns = {
        "text": F.expr(_text_without_spans()),
        "removed_spans": F.expr(spans),
        "removed_bytes": F.expr(
            f"aggregate({spans}, 0L, (total, span) -> total + span.stop - span.start)"
        ),
    }
    return (
        join_facts(docs, _find_duplicate_spans(docs, rule), document_key())
        .withColumns(output_columns)
        .drop(FACTS)
    )


def deduplicate_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans and drop documents that the removal leaves blank, keeping the input columns."""
    deduplicated = join_facts(
        docs, _find_duplicate_spans(docs, rule), document_key()
    ).withColumn("text", F.expr(_text_without_spans()))
    return deduplicated.where(rf"{FACTS} IS NULL OR text RLIKE r'\S'").drop(FACTS)


def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the key and the disjoint byte spans to remove for each document that contains a duplicate."""
    texts = docs.where("text IS NOT NULL").select(
        document_key().alias("key"), F.col("text").cast("binary")
    )
    hashed = texts.select("key.*", "text").mapInArrow(
        partial(sentence_spans, **asdict(rule)),
        "id long, text_hash long, spans array<struct<high long, low int, start int, stop int>>",
    )
    with scratch_tables() as stage:
        position = "struct(id IS NULL AS unnamed, id, text_hash, start) AS place"
        candidates = _filter_repeated_hashes(hashed, stage).selectExpr(
            "high", "low", position, "stop"
        )
        first_occurrences = candidates.groupBy("high", "low").agg(
            F.min("place").alias("first_place")
        )
        duplicates = (
            join_skewed(candidates, first_occurrences, ["high", "low"])
            .where("place != first_place")
            .select("place.*", "stop")
        )
        # collect_set bounds a document's span count by its length, however many duplicate rows it has.
        spans_by_doc = duplicates.groupBy("id", "text_hash").agg(
            F.expr("collect_set(struct(start, stop)) AS cuts")
        )
        sorted_bounds = spans_by_doc.selectExpr(
            "*", "sort_array(cuts.start) AS starts", "sort_array(cuts.stop) AS stops"
        )
        return materialize(
            sorted_bounds.selectExpr(
                "struct(id, text_hash) AS key",
                f"{merge_overlapping_spans('starts', 'stops')} AS spans",
            )
        )


def _filter_repeated_hashes(hashed: DataFrame, stage: Stage) -> DataFrame:
    """Keep spans whose ``high`` hash bits occur more than once. Intermediate shuffles and tables are freed after use."""
    with scratch_tables() as stage_intermediate:
        spans = stage_intermediate(hashed).selectExpr(
            "id", "text_hash", "inline(spans)"
        )
        repeated_hashes = stage_intermediate(
            spans.groupBy("high").count().where("count > 1").select("high")
        )
        return stage(join_skewed(spans, repeated_hashes, ["high"], "left_semi"))


def _text_without_spans() -> str:
    """Return SQL that removes the spans from the text. A span from mid-line to a line's end leaves the newline."""
    keeps_newline = "span.start > 0 AND substr(bytes, span.start, 1) != X'0A' AND substr(bytes, span.stop, 1) = X'0A'"
    removed_spans = f"transform({FACTS}.spans, span -> struct(span.start AS start, span.stop - int({keeps_newline}) AS stop))"
    remaining_segments = map_span_gaps(
        removed_spans, "length(bytes)", "string(substr(bytes, gap.start + 1, gap.size))"
    )
    # The single-element array binds the bytes to a lambda variable, so the text is encoded once, not once per span.
    return f"if({FACTS} IS NULL, text, transform(array(binary(text)), bytes -> array_join({remaining_segments}, ''))[0])"

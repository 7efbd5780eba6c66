"""SQL expressions for word tokenization, and the word n-grams built on them."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.frames import document_key

# Words for passage matching: ASCII letters, digits and any non-ASCII characters. Punctuation is a separator.
WORD_PATTERN = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
SEPARATOR_PATTERN = r"[^0-9A-Za-z\x80-\x{10FFFF}]*"
# Words for measuring text size: tokens delimited by ASCII whitespace.
NON_WHITESPACE_PATTERN = r"\S+"

_WORDS_PER_CHUNK = 256


def lower_ascii(text: str) -> str:
    """Return SQL that lowercases only A-Z. `lower` is faster, but equivalent only for pure ASCII text."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(length({text}) = octet_length({text}), lower({text}), {translated})"


def tokenize_words(text: str) -> str:
    """Return SQL that extracts the lowercased WORD_PATTERN matches from a text. Null yields an empty array."""
    return (
        f"regexp_extract_all(coalesce({lower_ascii(text)}, ''), r'{WORD_PATTERN}', 0)"
    )


def word_count(text: str, pattern: str) -> str:
    """Return SQL that counts the words matching `pattern` in a text. Null yields 0."""
    return f"bigint(regexp_count(coalesce({text}, ''), r'{pattern}'))"


def build_word_ngrams(
    docs: DataFrame, width: int, min_width: int | None = None
) -> DataFrame:
    """Return one row per n-gram of `width` words: key, start (zero-based), words and hash.

    If `min_width` is set, n-grams truncated by the end of the text are included down to that many words. Texts are
    first split into overlapping chunks, so the cost per n-gram does not depend on the text length.
    """
    min_width = min_width or width
    chunk = f"slice(words, n * {_WORDS_PER_CHUNK} + 1, {_WORDS_PER_CHUNK + width - 1})"
    chunks = (
        f"transform(sequence(0, int(size(words) / {_WORDS_PER_CHUNK})), n -> {chunk})"
    )
    return (
        docs.select(
            document_key().alias("key"), F.expr(tokenize_words("text")).alias("words")
        )
        .selectExpr("key", f"posexplode({chunks}) AS (piece, words)")
        .where(f"size(words) >= {min_width}")
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(words) - {min_width}, {_WORDS_PER_CHUNK - 1}))) AS place",
        )
        .selectExpr(
            "key",
            f"piece * {_WORDS_PER_CHUNK} + place AS start",
            f"slice(words, place + 1, {width}) AS words",
        )
        .withColumn("hash", F.xxhash64("words"))
    )


def map_span_gaps(spans: str, length: str, gap_expr: str) -> str:
    """Return SQL that maps `gap_expr` over the gaps around sorted (start, stop) spans.

    The expression can reference ``gap.start`` and ``gap.size``.
    """
    gap_starts = f"concat(array(0), {spans}.stop)"
    gap_stops = f"concat({spans}.start, array({length}))"
    return f"transform(zip_with({gap_starts}, {gap_stops}, (a, b) -> named_struct('start', a, 'size', b - a)), gap -> {gap_expr})"


def merge_overlapping_spans(starts: str, stops: str) -> str:
    """Return SQL that merges spans into disjoint (start, stop) spans, given their separately sorted starts and stops.

    Both arguments must be columns, since they are evaluated once per element.
    """
    merged_starts = f"filter({starts}, (start, i) -> i = 0 OR start > {stops}[i - 1])"
    merged_stops = (
        f"filter({stops}, (stop, i) -> i = size({stops}) - 1 OR stop < {starts}[i + 1])"
    )
    return f"zip_with({merged_starts}, {merged_stops}, (a, b) -> named_struct('start', a, 'stop', b))"

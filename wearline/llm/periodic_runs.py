"""Detect and collapse periodic runs in text: word sequences that repeat back to back.

Words are delimited by ASCII whitespace and compared exactly. A run is a maximal range of words in which words one
period apart are equal, taking the smallest such period. Runs may overlap or be nested. Segments are split recursively
at words too infrequent in the segment to be part of a run, which prunes almost all ordinary prose; only the remaining
segments are scanned lag by lag. Words are never compared by hash, so the result is exact. Each text is processed
within its partition, with no shuffle.

Edge cases: a null or empty text has no runs and is unchanged. Very long texts are searched in full, in roughly
O(n log n) time and memory for n words. Duplicate rows get identical results, ids are not used, and an empty table
stays empty. Added columns overwrite input columns of the same name, and all others pass through.
"""

from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.frames import FACTS
from wearline.llm.kernels.runs import collapse_batch
from wearline.llm.text import NON_WHITESPACE_PATTERN


@dataclass(frozen=True)
class RunRule:
    """Detection thresholds: a run needs at least `min_words` words and `min_repeats` full periods."""

    min_words: int = 12
    min_repeats: int = 2

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.min_repeats < 2:
            raise ValueError(f"A run has at least one word and two periods: {self}")


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse the runs in ``text`` and add ``runs`` (start, length, period), sorted by start and period.

    Values are in words, and starts are zero-based. A word is removed, along with its preceding whitespace, if it lies
    within any run after that run's first period.
    """
    kernel = partial(collapse_batch, **asdict(rule))

    @F.arrow_udf(
        "runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    )
    def collapse(texts: pa.Array) -> pa.Array:
        return kernel(texts)

    udf_result = F.col(FACTS)
    return (
        docs.withColumn(FACTS, collapse(F.col("text").cast("binary")))
        .withColumns(
            {
                "text": F.coalesce(udf_result["collapsed"].cast("string"), "text"),
                "runs": udf_result["runs"],
            }
        )
        .drop(FACTS)
    )


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """Summarise each `collapse_runs` row with its run count, its longest run and two SHA-256 checksums.

    Ties for the longest run go to the first; its four columns are null if there are no runs. ``exponent_milli`` is
    1000 * length / period, rounded down. One checksum covers a 'start,length,period' line per run, and the other
    covers the remaining words joined by single spaces.
    """
    run_lines = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || chr(10))"
    remaining_words = (
        f"regexp_extract_all(coalesce(text, ''), r'{NON_WHITESPACE_PATTERN}', 0)"
    )
    longest_run = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    return collapsed.selectExpr(
        "doc_id", "text", "runs", f"{longest_run} AS longest"
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
        f"sha2(array_join({remaining_words}, ' '), 256) AS collapsed_sha256",
    )

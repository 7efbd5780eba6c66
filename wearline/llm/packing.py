"""Pack documents into as few training sequences as possible, without splitting any that fit in one sequence.

Texts are tokenized and split into pieces within their partitions. Only the histogram of piece lengths is collected
to the driver, where `packing_plan` computes how many sequences use each pattern of lengths. The pieces of each length
are then indexed, salted across the shuffle partitions to avoid skew, and a piece's index determines its slot.

Edge cases: a null or empty text yields only the end token. A text longer than the sequence capacity is split into
full-length pieces, of which only the first may be shorter; nothing is truncated. Invalid UTF-8 bytes are treated as
U+FFFD, and special token literals as ordinary text. Duplicate rows and null ids are treated as regular documents. Slot
assignment among pieces of equal length depends on the input partitioning. An empty table yields no sequences.
"""

import os
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.errors import DataQualityError, MissingInputError
from wearline.llm.frames import FACTS, materialize
from wearline.llm.kernels.token_ids import cut_into_pieces
from wearline.llm.packing_plan import PackingPlan, plan_packing
from wearline.operators.columns import aggregate, create_small_df
from wearline.session import get_shuffle_partition_count

DEFAULT_CAPACITY = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id` and return one row per piece: doc_id, piece, start, length and ``ids``.

    Token ids are encoded as little-endian unsigned 32-bit integers. All other columns are dropped. The tokenizer is a
    ``tokenizers`` JSON file on the driver, and defaults to DEFAULT_TOKENIZER in the TOKENIZER_DIR directory.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": _read_tokenizer(tokenizer_file)}
    )
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    schema = texts.selectExpr(
        "doc_id", "0 AS piece", "0L AS start", "0L AS length", "binary(text) AS ids"
    ).schema
    kernel = partial(
        cut_into_pieces, shared=tokenizer_broadcast, end_id=end_id, capacity=capacity
    )
    return texts.mapInArrow(kernel, schema.toNullable())


def pack_pieces(pieces: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``.

    Both are zero-based and contiguous, and overwrite input columns of the same name. Other columns pass through. The
    input is materialized so it is computed only once. Raises if a length is null or outside 1 to `capacity`.
    """
    input_struct = F.struct("*").alias(FACTS)
    rows = pieces.drop("sequence_id", "offset").select(
        input_struct, F.col("length").cast("long")
    )
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    rows = rows.selectExpr(
        "*",
        f"pmod(xxhash64(row), {get_shuffle_partition_count(pieces.sparkSession)}) AS part",
    )
    slot_ranges = _places(
        pieces.sparkSession, plan_packing(length_histogram(rows, capacity))
    )

    bucket_offsets = aggregate(rows, ["length", "part"], {"n": "count(*)"}).selectExpr(
        "length",
        "part",
        "sum(n) OVER (PARTITION BY length ORDER BY part) - n AS earlier",
    )
    numbered = rows.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY length, part ORDER BY xxhash64(row)) AS nth",
    )
    return (
        numbered.join(bucket_offsets, ["length", "part"])
        .join(F.broadcast(slot_ranges), "length")
        .selectExpr("*", "earlier + nth - 1 - first_piece AS place")
        .where("place >= 0 AND place < n_pieces")
        .selectExpr(
            f"{FACTS}.*",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )


def length_histogram(pieces: DataFrame, capacity: int = DEFAULT_CAPACITY) -> np.ndarray:
    """Count the pieces of each ``length`` from 0 to `capacity`."""
    length_bin = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise DataQualityError(
            f"{histogram[0]} pieces have no length from 1 to {capacity}"
        )
    return histogram


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed `tokenize_into_pieces` rows into one row per sequence: n_tokens, binary ``ids`` and sorted ``pieces``.

    The piece offsets mark the attention boundaries for training. Sequences are not padded.
    """
    sorted_pieces = (
        "sort_array(collect_list(struct(offset, length, doc_id, piece, start, ids)))"
    )
    return aggregate(
        packed, ["sequence_id"], {"n_tokens": "sum(length)", "parts": sorted_pieces}
    ).select(
        "sequence_id",
        "n_tokens",
        F.expr(
            "aggregate(parts.ids, X'', (joined, more) -> concat(joined, more)) AS ids"
        ),
        F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _places(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build a lookup table of the piece index range for each (pattern, length). Its size scales with the capacity."""
    slot_ranges = []
    assigned_counts = {}
    first_sequence = 0
    for pattern, repeats in chain(plan.fitted.items(), plan.residual.items()):
        offset = 0
        for length, per_sequence in pattern:
            slot_ranges.append(
                (
                    length,
                    assigned_counts.get(length, 0),
                    per_sequence * repeats,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] = (
                assigned_counts.get(length, 0) + per_sequence * repeats
            )
            offset += per_sequence * length
        first_sequence += repeats
    column_names = (
        "length",
        "first_piece",
        "n_pieces",
        "per_sequence",
        "first_sequence",
        "first_offset",
    )
    return create_small_df(
        spark, slot_ranges, ", ".join(f"{name} long" for name in column_names)
    )


def _read_tokenizer(path: str | None) -> str:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError("Name a tokenizer file, or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if not file.is_file():
        raise MissingInputError(f"There is no tokenizer at {file}")
    return file.read_text(encoding="utf-8")

"""Repair chat transcripts so that each is an optional system message followed by user/assistant pairs.

Messages (conv_id, turn, role, text) are ordered by turn within a conversation. In order of precedence, a message is
flagged as 'blank', as a 'duplicate' of an earlier role and text, or as 'truncated' if it does not end in '.', '!' or
'?'. Blank and duplicate messages must be deleted. Any other message may be kept, deleted or reassigned to the user or
assistant role, and an empty message may be inserted anywhere. Roles are compared by their first letter. The repair is
the minimum-cost edit script, with ties broken by the ASCII order of the edit codes (D, I, K, R).

The dynamic programming pass runs backward and stores cost vectors only at checkpoints about sqrt(n) messages apart;
the forward pass recomputes each block. A typical conversation needs one shuffle. Long conversations are split into
sections that are processed in parallel: each is summarised as a 4 x 4 cost matrix, and only these matrices are
combined to compute the checkpoints at section boundaries.

Edge cases: null text is blank, and a null or unknown role is invalid at every position. Null turns sort first.
Messages with the same turn are ordered by role and then text, so a repeated row is a duplicate. A null conv_id is
treated like any other id. A very long text stays one message and reduces its conversation's section size. Extra
columns are ignored regardless of their names. Empty input produces empty results.
"""

from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.sql import literal_array
from wearline.llm.frames import materialize
from wearline.llm.kernels import edits
from wearline.operators.columns import aggregate, union_all
from wearline.operators.joins import join_skewed
from wearline.session import get_shuffle_partition_count

FAULT_TYPES = ("blank", "duplicate", "truncated")

_SECTION_BYTES = 2**25
_SECTION_KEYS = ["conversation", "section"]
_COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a message is free; keeping or reassigning a truncated one adds `truncated`."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                f"No cost is negative, and an insertion is never free: {self}"
            )


@dataclass(frozen=True)
class RepairResult:
    """Repaired messages and a per-conversation report.

    `messages` contains each message's conv_id, zero-based position, role and text, the ``edit`` that produced it and
    its original turn. `report` has one row per conv_id: the number of turns missing between the lowest and highest
    (``gaps``), a count for each of FAULT_TYPES, the number of ``illegal`` role transitions, the total ``cost``, the
    edit codes (``audit``), and the hash of the repaired 'role:text' lines (``repaired_sha256``).
    """

    messages: DataFrame
    report: DataFrame


def repair_conversations(
    messages: DataFrame,
    costs: EditCosts = EditCosts(),
    expected: DataFrame | None = None,
    section_rows: int = 4096,
) -> RepairResult:
    """Repair all conversations.

    Conversations with more than `section_rows` messages are split across tasks, which does not affect the result.
    Any ``conv_id`` in `expected` that has no messages is reported as an empty conversation.
    """
    solver = edits.EditSolver(**asdict(costs))
    # Wrap the id in a struct to make joins on it null-safe.
    keyed_messages = messages.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn)",
        "string(role)",
        "string(text)",
    )
    long_conversations = materialize(
        _find_long_conversations(keyed_messages, section_rows)
    )
    edited_short = _apply_edits(
        _as_single_sections(
            join_skewed(
                keyed_messages, long_conversations, ["conversation"], "left_anti"
            )
        ),
        solver,
    )
    repaired = [_explode_messages(edited_short)]
    reports = [_build_single_section_report(edited_short)]
    if not long_conversations.isEmpty():
        sections = _split_into_sections(
            join_skewed(keyed_messages, long_conversations, ["conversation"])
        )
        edited_long = materialize(
            _apply_edits(_add_section_context(sections, solver), solver)
        )
        repaired.append(_explode_messages(edited_long))
        reports.append(_merge_section_reports(edited_long))
    if expected is not None:
        reports.append(_build_missing_conversation_report(expected, messages))
    return RepairResult(union_all(repaired), union_all(reports))


def _find_long_conversations(messages: DataFrame, section_rows: int) -> DataFrame:
    """Find conversations too large for one task, each with a ``section_size`` giving at most sqrt(n) sections."""
    size_aggs = {
        "n": "count(*)",
        "n_bytes": "sum(octet_length(text))",
        "longest": "max(octet_length(text))",
    }
    rows_within_limits = (
        f"least({section_rows}, {_SECTION_BYTES} DIV greatest(longest, 1))"
    )
    return (
        aggregate(messages, ["conversation"], size_aggs)
        .where(f"n > {section_rows} OR n_bytes > {_SECTION_BYTES}")
        .selectExpr(
            "conversation",
            f"greatest(ceil(sqrt(n)), {rows_within_limits}) AS section_size",
        )
    )


def _as_single_sections(messages: DataFrame) -> DataFrame:
    """Represent each conversation as a single section."""
    is_repeat = (
        "row_number() OVER (PARTITION BY conversation, role, text ORDER BY turn) > 1"
    )
    flagged = messages.repartition("conversation").selectExpr(
        "*", "0L AS section", f"{is_repeat} AS is_repeat"
    )
    return _group_by_section(flagged).selectExpr(
        "*",
        f"bigint({edits.OPENING}) AS entry",
        f"CAST({literal_array(edits.FINAL_STATE)} AS array<long>) AS checkpoint",
        "0L AS first_position",
        "CAST(array() AS array<struct<turn: long, role: string>>) AS previous",
        "true AS is_last",
    )


def _split_into_sections(messages: DataFrame) -> DataFrame:
    """Split long conversations into sections of consecutive messages.

    A materialized ``row`` id distinguishes otherwise identical rows.
    """
    dedup_key = F.struct(
        "conversation", "role", F.unhex(F.sha2("text", 256)).alias("digest")
    )
    messages = materialize(
        messages.withColumns(
            {"said": dedup_key, "row": F.monotonically_increasing_id()}
        )
    )
    first_occurrences = aggregate(
        messages, ["said"], {"first_row": "min(struct(turn, row)).row"}
    )
    flagged = join_skewed(messages, first_occurrences, ["said"]).selectExpr(
        "* EXCEPT (said)", "row != first_row AS is_repeat"
    )
    sort_keys = ["conversation", "turn", "role", "text", "row"]
    sorted_messages = flagged.repartitionByRange(
        get_shuffle_partition_count(messages.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sectioned = materialize(
        sorted_messages.selectExpr(
            "*", "monotonically_increasing_id() DIV section_size AS section"
        )
    )
    return materialize(_group_by_section(sectioned))


def _group_by_section(messages: DataFrame) -> DataFrame:
    """Return one row per section, with its sorted ``messages`` and a ``script`` of one symbol per message."""
    last_char = "right(rtrim(' ' || string(X'090A0B0C0D'), coalesce(text, '')), 1)"
    fault = """CASE WHEN last_sign = '' THEN 'blank' WHEN is_repeat THEN 'duplicate'
                    WHEN last_sign NOT IN ('.', '!', '?') THEN 'truncated' END"""
    role_code = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    symbol = f"""CASE WHEN fault IS NULL THEN {role_code} WHEN fault = 'truncated' THEN upper({role_code})
                      ELSE '{edits.UNUSABLE}' END"""
    classified = messages.selectExpr("*", f"{last_char} AS last_sign").selectExpr(
        "*", f"{fault} AS fault"
    )
    message = f"struct(turn, role, text, is_repeat, fault, {symbol} AS symbol)"
    sections = aggregate(
        classified, _SECTION_KEYS, {"messages": f"sort_array(collect_list({message}))"}
    )
    return sections.selectExpr("*", "array_join(messages.symbol, '') AS script")


def _add_section_context(sections: DataFrame, solver: edits.EditSolver) -> DataFrame:
    """Add the columns that depend on other sections, which `_as_single_sections` sets to constants."""
    keys = sections.select(_SECTION_KEYS)

    def apply_per_conversation(
        summaries: DataFrame, kernel: Callable[[pa.Table], pa.Table], *output_exprs: str
    ) -> DataFrame:
        schema = keys.selectExpr("*", *output_exprs).schema.toNullable()
        return materialize(
            summaries.groupBy("conversation").applyInArrow(
                lambda group: kernel(group), schema
            )
        )

    matrix_type = "array<array<long>>"
    transfers = sections.select(
        *_SECTION_KEYS,
        _apply_arrow_kernel(solver.transfers, matrix_type, "script").alias("transfer"),
    )
    checkpoints = apply_per_conversation(
        transfers, solver.chain_backward, "array(0L) AS checkpoint"
    )
    outcomes = _apply_arrow_kernel(
        solver.outcomes, matrix_type, "script", "checkpoint"
    ).alias("outcomes")
    section_outcomes = sections.join(checkpoints, _SECTION_KEYS).select(
        *_SECTION_KEYS, "checkpoint", outcomes
    )
    entry_states = apply_per_conversation(
        section_outcomes,
        edits.chain_forward,
        "array(0L) AS checkpoint",
        "0L AS entry",
        "0L AS first_position",
    )

    window = "OVER (PARTITION BY conversation ORDER BY section)"
    last_message = "transform(slice(messages, -1, 1), m -> struct(m.turn AS turn, m.role AS role)) AS closing"
    neighbours = sections.selectExpr(*_SECTION_KEYS, last_message).selectExpr(
        *_SECTION_KEYS,
        f"coalesce(lag(closing) {window}, array()) AS previous",
        f"lead(section) {window} IS NULL AS is_last",
    )
    return sections.join(entry_states.join(neighbours, _SECTION_KEYS), _SECTION_KEYS)


def _apply_edits(sections: DataFrame, solver: edits.EditSolver) -> DataFrame:
    """Add each section's ``edits`` and the resulting ``repaired`` messages."""
    script = F.expr(f"script || if(is_last, '{edits.END}', '')")
    return_type = "array<struct<edit: string, cost: long, role: string, message: int>>"
    repaired = """transform(filter(edits, e -> e.edit != 'D'), e -> struct(
        coalesce(e.role, get(messages, e.message).role) AS role, coalesce(get(messages, e.message).text, '') AS text,
        e.edit AS edit, get(messages, e.message).turn AS turn))"""
    edited = sections.withColumn(
        "edits",
        _apply_arrow_kernel(
            solver.edit_sections, return_type, script, "entry", "checkpoint"
        ),
    )
    return edited.selectExpr("conversation.conv_id", "*", f"{repaired} AS repaired")


def _apply_arrow_kernel(
    kernel: Callable[..., pa.Array], return_type: str, *columns: str | Column
) -> Column:
    def apply(*arrays: pa.Array) -> pa.Array:
        return kernel(*arrays)

    return F.arrow_udf(apply, return_type)(*columns)


def _explode_messages(edited: DataFrame) -> DataFrame:
    exploded = edited.selectExpr(
        "conv_id", "first_position", "posexplode(repaired) AS (nth, message)"
    )
    return exploded.selectExpr(
        "conv_id", "first_position + nth AS position", "message.*"
    )


def _build_section_reports(edited: DataFrame) -> DataFrame:
    """Build a partial report per section. Gaps and role transitions include the previous section's last message."""
    role_pair = "concat(left(roles[i - 1], 1), left(role, 1))"
    missing_turns = "try_cast(CAST(array_max(turns) AS decimal(20)) - array_min(turns) + 1 - size(turns) AS long)"
    return edited.selectExpr(
        "*",
        "array_distinct(array_compact(concat(previous.turn, messages.turn))) AS turns",
        "concat(previous.role, messages.role) AS roles",
    ).selectExpr(
        "conv_id",
        "section",
        f"if(size(turns) = 0, 0L, {missing_turns}) AS gaps",
        *(
            f"bigint(size(filter(messages, m -> m.fault = '{fault}'))) AS {fault}"
            for fault in FAULT_TYPES
        ),
        f"bigint(size(filter(roles, (role, i) -> i > 0 AND ({role_pair} IN ('su', 'ua', 'au')) IS NOT TRUE))) AS illegal",
        "aggregate(edits.cost, 0L, (total, cost) -> total + cost) AS cost",
        "array_join(edits.edit, '') AS audit",
        "binary(array_join(transform(repaired, m -> m.role || ':' || m.text), chr(10))) AS transcript",
    )


def _build_single_section_report(edited: DataFrame) -> DataFrame:
    return _build_section_reports(edited).selectExpr(
        "conv_id", *_COUNT_COLUMNS, "audit", "sha2(transcript, 256) AS repaired_sha256"
    )


def _merge_section_reports(edited: DataFrame) -> DataFrame:
    """Merge section reports into one row per conversation.

    SHA-256 digests cannot be combined, so each conversation is streamed through one task, a section at a time.
    """
    section_reports = _build_section_reports(edited)
    aggs = {name: f"try_sum({name})" for name in _COUNT_COLUMNS}
    aggs["audit"] = (
        "array_join(sort_array(collect_list(struct(section, audit))).audit, '')"
    )
    sorted_transcripts = (
        section_reports.repartition("conv_id")
        .sortWithinPartitions("conv_id", "section")
        .select("conv_id", "transcript")
    )
    schema = section_reports.selectExpr(
        "conv_id", "audit AS repaired_sha256"
    ).schema.toNullable()
    digests = sorted_transcripts.mapInArrow(edits.digest_transcripts, schema)
    combined = union_all([section_reports.drop("transcript"), digests])
    return aggregate(
        combined, ["conv_id"], aggs | {"repaired_sha256": "max(repaired_sha256)"}
    )


def _build_missing_conversation_report(
    expected: DataFrame, messages: DataFrame
) -> DataFrame:
    ids = expected.selectExpr("conv_id", "0 AS n").union(
        messages.selectExpr("conv_id", "1 AS n")
    )
    missing_ids = aggregate(ids, ["conv_id"], {"n": "sum(n)"}).where("n = 0")
    zero_counts = [f"0L AS {name}" for name in _COUNT_COLUMNS]
    return missing_ids.selectExpr(
        "conv_id", *zero_counts, "'' AS audit", "sha2('', 256) AS repaired_sha256"
    )

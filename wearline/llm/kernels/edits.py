"""Minimum-cost edits that make a conversation's roles match (system? (user assistant)+)?, using checkpointed DP.

A script encodes a conversation as one symbol per message, from SYMBOLS, followed by END. A cost vector holds, for
each of the pattern's four states, the minimum cost of processing the rest of the script from that state.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# SYMBOLS are role initials (system, user, assistant, other), uppercase if truncated. UNUSABLE messages must be deleted.
SYMBOLS, UNUSABLE, END = "suaoSUAO", "x", "$"

OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FINAL_STATE = (0, 0, 0, 0)
_INFINITE_COST = 2**60

Costs = Sequence[int]


class Transition(NamedTuple):
    """A state transition: its one-letter edit code, cost, next state and assigned role, if any."""

    edit: str
    cost: int
    state: int
    role: str | None = None


class EditSolver:
    """Dynamic programming solver for the given edit costs. Ties go to the first edit sequence in ASCII order."""

    def __init__(self, rerole: int, delete: int, insert: int, truncated: int):
        def build_transitions(symbol: str, state: int) -> list[Transition]:
            role, next_state = (
                ("assistant", AFTER_ASSISTANT)
                if state == AFTER_USER
                else ("user", AFTER_USER)
            )
            transitions = [Transition("I", insert, next_state, role)]
            if symbol == END:
                return (
                    [Transition("", 0, state)]
                    if state in (OPENING, AFTER_ASSISTANT)
                    else transitions
                )
            transitions.append(Transition("D", delete, state))
            if symbol != UNUSABLE:
                penalty = truncated * symbol.isupper()
                transitions.append(Transition("R", rerole + penalty, next_state, role))
                if symbol.lower() == role[0]:
                    transitions.append(Transition("K", penalty, next_state))
                elif symbol.lower() == "s" and state == OPENING:
                    transitions.append(Transition("K", penalty, AFTER_SYSTEM))
            return sorted(transitions)

        self._moves = {
            symbol: [build_transitions(symbol, state) for state in STATES]
            for symbol in SYMBOLS + UNUSABLE + END
        }

    def costs_before(self, script: str, costs: Costs) -> Costs:
        """Return the cost vector at the start of a script, given the cost vector at its end."""
        for symbol in reversed(script):
            costs = self._step_back(symbol, costs)
        return costs

    def walk(
        self, script: str, state: int = OPENING, end_costs: Costs = FINAL_STATE
    ) -> Iterator[Transition]:
        """Yield the optimal edits for a script, checkpointing every sqrt(n)-th cost vector and recomputing the rest."""
        block_size = math.isqrt(len(script)) or 1
        blocks = [
            script[start : start + block_size]
            for start in range(0, len(script), block_size)
        ]
        checkpoints = [end_costs]
        for block in reversed(blocks[1:]):
            checkpoints.append(self.costs_before(block, checkpoints[-1]))
        for block in blocks:
            cost_stack = [checkpoints.pop()]
            for symbol in reversed(block):
                cost_stack.append(self._step_back(symbol, cost_stack[-1]))
            for symbol in block:
                costs, edit = cost_stack.pop(), "I"
                while edit == "I":
                    move = next(
                        m
                        for m in self._moves[symbol][state]
                        if _total_cost(m, costs, cost_stack[-1]) == costs[state]
                    )
                    edit, state = move.edit, move.state
                    if edit:
                        yield move

    def _step_back(self, symbol: str, next_costs: Costs) -> Costs:
        """Return the cost vector before a symbol, given the cost vector after it.

        Insertions do not consume the symbol, so the states depend on each other. A third consecutive insertion is
        never optimal, so relaxing AFTER_USER twice is enough.
        """
        costs = [_INFINITE_COST] * len(STATES)
        for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_USER, AFTER_SYSTEM, OPENING):
            costs[state] = min(
                costs[state],
                *(
                    _total_cost(move, costs, next_costs)
                    for move in self._moves[symbol][state]
                )
            )
        return costs

    def edit_sections(
        self, scripts: pa.Array, entry_states: pa.Array, checkpoints: pa.Array
    ) -> pa.Array:
        """Return each section's edits with their costs, assigned roles and message indices."""
        key_to_index: dict[tuple, int] = {}
        keys = zip(
            scripts.to_pylist(),
            entry_states.to_pylist(),
            map(tuple, checkpoints.to_pylist()),
        )
        indices = pa.array(
            [key_to_index.setdefault(key, len(key_to_index)) for key in keys],
            pa.int32(),
        )
        edit_type = pa.struct(
            {
                "edit": pa.string(),
                "cost": pa.int64(),
                "role": pa.string(),
                "message": pa.int32(),
            }
        )
        return pa.array(
            [list(_numbered(self.walk(*key))) for key in key_to_index],
            pa.list_(edit_type),
        ).take(indices)

    def transfers(self, scripts: pa.Array) -> pa.Array:
        """Return each section's transfer matrix: the cost vector at its start for each exit state."""
        exit_costs = [
            [0 if state == exit_state else _INFINITE_COST for state in STATES]
            for exit_state in STATES
        ]
        matrices = [
            [self.costs_before(script, costs) for costs in exit_costs]
            for script in scripts.to_pylist()
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.int64())))

    def chain_backward(self, sections: pa.Table) -> pa.Table:
        """Replace ``transfer`` with ``checkpoint``, the cost vector at the end of each section of one conversation."""
        sections = sections.sort_by([("section", "descending")])
        checkpoints = [self.costs_before(END, FINAL_STATE)]
        for transfer in sections["transfer"].to_pylist()[:-1]:
            checkpoints.append(
                (np.transpose(transfer) + checkpoints[-1]).min(axis=1).tolist()
            )
        return sections.drop_columns("transfer").append_column(
            "checkpoint", pa.array(checkpoints)
        )

    def outcomes(self, scripts: pa.Array, checkpoints: pa.Array) -> pa.Array:
        """Return the exit state and output message count for each section and entry state."""

        def compute_outcome(script: str, state: int, end_costs: Costs) -> list[int]:
            moves = list(self.walk(script, state, end_costs))
            return [moves[-1].state, sum(move.edit != "D" for move in moves)]

        inputs = zip(scripts.to_pylist(), checkpoints.to_pylist())
        results = [
            [compute_outcome(script, state, end_costs) for state in STATES]
            for script, end_costs in inputs
        ]
        return pa.array(results, pa.list_(pa.list_(pa.int64())))


def chain_forward(sections: pa.Table) -> pa.Table:
    """Replace ``outcomes`` with the ``entry`` state and ``first_position`` of each section of one conversation."""
    sections = sections.sort_by("section")
    entry_states = [OPENING]
    positions = [0]
    for outcomes in sections["outcomes"].to_pylist()[:-1]:
        state, n_messages = outcomes[entry_states[-1]]
        entry_states.append(state)
        positions.append(positions[-1] + n_messages)
    with_entry = sections.drop_columns("outcomes").append_column(
        "entry", [entry_states]
    )
    return with_entry.append_column("first_position", [positions])


def digest_transcripts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the SHA-256 of each conv_id's newline-joined ``transcript`` parts, which must arrive in order."""
    rows = chain.from_iterable(
        zip(batch["conv_id"], batch["transcript"]) for batch in batches
    )
    for conv_id, parts in groupby(rows, key=lambda row: row[0]):
        digest, separator = hashlib.sha256(), b""
        for part in filter(None, (part.as_py() for _, part in parts)):
            digest.update(separator + part)
            separator = b"\n"
        yield pa.record_batch(
            {"conv_id": pa.repeat(conv_id, 1), "repaired_sha256": [digest.hexdigest()]}
        )


def _total_cost(move: Transition, costs: Costs, next_costs: Costs) -> int:
    return move.cost + (costs if move.edit == "I" else next_costs)[move.state]


def _numbered(
    moves: Iterable[Transition],
) -> Iterator[tuple[str, int, str | None, int | None]]:
    message_index = 0
    for move in moves:
        yield move.edit, move.cost, move.role, (
            None if move.edit == "I" else message_index
        )
        message_index += move.edit != "I"

"""Brute-force reference implementations of periodic run detection and conversation repair."""

import hashlib
import re
from functools import cache
from itertools import pairwise


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_periodic_runs(words, min_words=12, min_repeats=2):
    """Return all runs as (start, length, period) by trying every period at every start position."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(min_words, min_repeats * period):
                run = words[start:stop]
                if not any(
                    run[shorter_period:] == run[:-shorter_period]
                    for shorter_period in range(1, period)
                ):
                    runs.append((start, len(run), period))
            start = stop - period + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_repeated_words(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def summarise_periodic_runs(words):
    runs = find_periodic_runs(words)
    start, length, period = max(
        runs, key=lambda run: run[1], default=(None, None, None)
    )
    runs_csv = "".join(",".join(map(str, run)) + "\n" for run in runs)
    exponent = 1000 * length // period if runs else None
    return (
        len(runs),
        start,
        length,
        period,
        exponent,
        sha256(runs_csv),
        sha256(" ".join(collapse_repeated_words(words, runs))),
    )


def sort_messages(messages):
    return sorted(
        messages,
        key=lambda message: [
            (field is not None, field or type(field)()) for field in message
        ],
    )


def detect_faults(messages):
    seen = set()
    for _, role, text in messages:
        non_space_chars = "".join(split_on_whitespace(text))
        if not non_space_chars:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if non_space_chars[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(messages, rerole=3, delete=4, insert=3, truncated=3):
    """Return the cost, edit script and (role, text) pairs of the cheapest repair with at most two consecutive inserts."""
    faults = list(detect_faults(messages))

    @cache
    def solve(pos, role_initials, consecutive_inserts):
        if not re.fullmatch("s?(ua)*u?", role_initials):
            return None
        candidates = (
            [(0, "", ())]
            if pos == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials)
            else []
        )
        transitions = [
            (insert, "I", (role, ""))
            for role in ("user", "assistant")
            if consecutive_inserts < 2
        ]
        if pos < len(messages):
            _, role, text = messages[pos]
            transitions.append((delete, "D", None))
            if faults[pos] in (None, "truncated"):
                penalty = truncated if faults[pos] else 0
                transitions.append((penalty, "K", (role, text)))
                transitions += [
                    (rerole + penalty, "R", (new_role, text))
                    for new_role in ("user", "assistant")
                ]
        for cost, edit, emitted in transitions:
            # Collapse repeated user/assistant pairs, since they do not affect which roles can follow.
            next_initials = (
                role_initials + ((emitted[0] or "?")[0] if emitted else "")
            ).replace("uaua", "ua")
            if suffix := solve(
                pos + (edit != "I"),
                next_initials,
                consecutive_inserts + 1 if edit == "I" else 0,
            ):
                candidates.append(
                    (
                        cost + suffix[0],
                        edit + suffix[1],
                        (emitted, *suffix[2]) if emitted else suffix[2],
                    )
                )
        return min(candidates, default=None)

    return solve(0, "", 0)


def repair_report(messages, **costs):
    """Return the report columns after conv_id, given one conversation's (turn, role, text) tuples in any order."""
    messages = sort_messages(messages)
    turns = {turn for turn, _, _ in messages} - {None}
    faults = list(detect_faults(messages))
    role_initials = [(role or "?")[0] for _, role, _ in messages]
    cost, edit_script, repaired = find_min_cost_repair(messages, **costs)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(
            first + second not in ("su", "ua", "au")
            for first, second in pairwise(role_initials)
        ),
        cost,
        edit_script,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired)),
    )

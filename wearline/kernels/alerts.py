"""Collapse consecutive flagged readings into runs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def collapse_runs(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each run into one row for `operators.alerts.find_flagged_runs`. Runs are split at batch boundaries."""
    for batch in filter(len, batches):
        machine, row_no, time, proba, label, complete = map(np.asarray, batch.columns)
        starts = np.flatnonzero(
            np.append(True, (machine[1:] != machine[:-1]) | (np.diff(row_no) != 1))
        )
        lengths = np.diff(starts, append=len(batch))
        run_columns = [
            machine[starts],
            row_no[starts],
            lengths,
            time[starts],
            time[starts + lengths - 1],
        ]
        maxima = [np.maximum.reduceat(values, starts) for values in (proba, label)]
        yield pa.record_batch(
            [*run_columns, *maxima, np.minimum.reduceat(complete, starts)], names
        )

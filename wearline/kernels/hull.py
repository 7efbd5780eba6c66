"""Isotonic regression from the slopes of the lower convex hull of the points (below, pos_below)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lower_hull(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lower hull's vertices in order. Only one batch and the current vertices are held in memory."""
    vertices = []
    for batch in batches:
        vertices = [_hull_vertices(pa.concat_batches([*vertices, batch]))]
    yield from vertices


def steps(
    batches: Iterable[pa.RecordBatch], n: int, n_pos: int
) -> Iterator[pa.RecordBatch]:
    """Yield the score range, row count and positive rate for each segment of the hull ending at (n, n_pos)."""
    for vertices in lower_hull(batches):
        end = pa.record_batch(
            {"value": [np.inf], "below": [n], "pos_below": [n_pos]}, vertices.schema
        )
        values, below, pos_below = (
            column.to_numpy()
            for column in _hull_vertices(pa.concat_batches([vertices, end]))
        )
        bounds = {
            "from_score": np.append(-np.inf, values[1:-1]),
            "to_score": values[1:],
        }
        yield pa.record_batch(
            {
                **bounds,
                "n_rows": np.diff(below),
                "calibrated": np.diff(pos_below) / np.diff(below),
            }
        )


def _hull_vertices(points: pa.RecordBatch) -> pa.RecordBatch:
    """Return the lower hull's vertices by pooling adjacent violators until the slopes strictly increase."""
    x = points["below"].to_numpy()
    y = points["pos_below"].to_numpy()
    indices = np.argsort(x)
    while not (
        is_convex := np.diff(np.diff(y[indices]) / np.diff(x[indices])) > 0
    ).all():
        indices = indices[np.concatenate([[True], is_convex, [True]])]
    return points.take(indices)

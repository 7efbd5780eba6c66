"""Element-wise summation of fixed-size arrays across partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def sum_over_partitions(
    df: DataFrame, kernel: Kernel, shape: tuple[int, ...]
) -> np.ndarray:
    """Run `kernel` on each partition and sum its (slot, value) entries into an array of the given shape.

    Aggregation runs on the executors, so the driver collects one array regardless of the number of partitions.
    """
    sums = (
        df.mapInArrow(kernel, "slot bigint, value double")
        .groupBy("slot")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total

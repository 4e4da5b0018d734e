"""Distributed sums of numeric vectors over a DataFrame, such as loss gradients."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.session import register_module_by_value

register_module_by_value(__name__)


def sum_over_batches(
    frame: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], vector_size: int
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and sum the vectors of length ``vector_size``.

    Each task computes a partial sum and a shuffle merges them, so the driver collects one vector.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(vector_size))
        (nonzero_indices,) = partial_sum.nonzero()
        yield pa.record_batch({"i": nonzero_indices, "x": partial_sum[nonzero_indices]})

    sums = (
        frame.mapInArrow(sum_partition, "i BIGINT, x DOUBLE")
        .groupBy("i")
        .sum("x")
        .toArrow()
    )
    total = np.zeros(vector_size)
    total[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return total

"""Sum fixed-length vectors across partitions, one vector per partition."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

NUM_SLICES = 256


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum ``partition_fn(batches)`` over all partitions of ``df``; return zeros if there are none.

    The vectors are shuffled in slices and summed incrementally, so no task holds more than one
    vector's worth of data, and the driver collects a single vector regardless of partition count.
    """
    slice_size = -(-length // NUM_SLICES)

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches).astype(np.float32)
        starts = [
            start
            for start in range(0, length, slice_size)
            if vector[start : start + slice_size].any()
        ]
        if starts:
            values = [vector[start : start + slice_size].tobytes() for start in starts]
            yield pa.record_batch({"start": starts, "values": values})

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(np.float64)
        for batch in batches:
            for start, values in zip(
                batch["start"].to_pylist(), batch["values"].to_pylist()
            ):
                sums[start] += np.frombuffer(values, np.float32).astype(np.float64)
        if sums:
            values = [total.tobytes() for total in sums.values()]
            yield pa.record_batch({"start": list(sums), "values": values})

    schema = "start long, values binary"
    slices = (
        df.mapInArrow(emit_slices, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
    )
    total = np.zeros(length)
    for start, values in slices.collect():
        total[start : start + slice_size] = np.frombuffer(values)
    return total

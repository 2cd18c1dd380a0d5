"""Run NumPy kernels on executors for logic that built-in Spark expressions cannot express."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

# Takes a table of complete paths, each contiguous and sorted by time, and their start offsets.
PathKernel = Callable[[pa.Table, np.ndarray], pa.Table]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


def map_paths(
    points: DataFrame, keys: Sequence[str], kernel: PathKernel, schema: StructType
) -> DataFrame:
    """Apply a kernel to batches of complete paths. The ``keys`` must bound a path's length.

    Spark shuffles and sorts the points. Unlike a grouped map, which calls Python once per path,
    this passes thousands of points per call even when the paths are short.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in _rebatch_by_path(batches):
            offsets = np.flatnonzero(paths["_starts_path"].to_numpy())
            yield from kernel(paths, offsets).select(schema.names).to_batches()

    is_first = row_number().over(Window.partitionBy(*keys).orderBy("observed_at")) == 1
    ordered = points.withColumn("_starts_path", is_first).sortWithinPartitions(
        *keys, "observed_at"
    )
    return ordered.mapInArrow(apply_kernel, schema)


def _rebatch_by_path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches so that no path is split across them."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        offsets = np.flatnonzero(batch["_starts_path"].to_numpy(zero_copy_only=False))
        if len(offsets) and (buffer or offsets[-1]):
            yield pa.Table.from_batches(
                [*buffer, batch.slice(0, offsets[-1])]
            ).combine_chunks()
            buffer = [batch.slice(offsets[-1])]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()

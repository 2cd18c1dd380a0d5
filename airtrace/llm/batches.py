"""Size-bounded batching and shared array helpers for NumPy kernels.

Kernel memory usage is proportional to the text size in bytes, and each Arrow batch is copied
several times off-heap before it reaches a kernel. A batch byte limit is therefore set on sessions
that do not have one. Incoming batches are split again here, always on row boundaries.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtrace.operators.kernels import register_module_by_value

register_module_by_value(__name__)

BATCH_BYTES = 2 * 2**20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark ends a batch after the row that exceeds its limit; the headroom avoids most re-splitting.
_ARROW_BATCH_BYTES = BATCH_BYTES * 15 // 16

Columns = Mapping[str, Any]


def map_values(
    values: Column,
    kernel: Callable[[pa.Array], Any],
    return_type: str,
    batch_size: int = BATCH_BYTES,
) -> Column:
    """Apply a kernel to a string or array column in batches, returning a ``return_type`` column."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in _batch_slices(batch, batch_size):
                result = kernel(batch[rows])
                yield result if isinstance(result, pa.Array) else pa.array(result)

    _limit_arrow_batch_bytes(SparkSession.active())
    return arrow_udf(apply_kernel, return_type)(values)


def map_rows(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply a kernel to each partition, in batches bounded by the byte size of ``text``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in _batch_slices(batch["text"], BATCH_BYTES)
        )
        for result in kernel(chunks):
            yield pa.record_batch(result, arrow_schema)

    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(apply_kernel, schema)


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int32)[filled.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def buffer_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying ``data``. Inverse of ``texts_to_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of lists into their flattened values. Nulls are treated as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def _batch_slices(values: pa.Array, batch_size: int) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    bounds = [*run_starts(end_offsets // batch_size).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(bounds))

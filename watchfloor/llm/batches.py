"""Helpers for running vectorised Python functions on size-bounded chunks of a DataFrame."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Target bytes of text that a task processes at a time. A chunk can exceed this by at most one document.
CHUNK_BYTES = 2**21

# Per-row overhead added when sizing chunks, which bounds the row count even if all texts are empty.
_ROW_BYTES = 512

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at two chunks unless it is already configured, and return ``df`` unchanged.

    Each task holds several copies of a batch off-heap. The setting is not restored because evaluation is lazy.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, 2 * CHUNK_BYTES)
    return df


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks that each hold about ``CHUNK_BYTES`` of ``column``."""
    for batch in batches:
        for start, stop in _chunk_boundaries(batch[column]):
            yield batch.slice(start, stop - start)
        _release_memory()


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``, which must have a ``text`` column."""
    return df.mapInArrow(lambda batches: map(func, iter_chunks(batches)), schema)


def map_column(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func``, which must return one value per input value, to chunks of a column.

    The column must be string or binary, or a struct whose first field is.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, stop in _chunk_boundaries(
                values.field(0) if pa.types.is_struct(values.type) else values
            ):
                yield func(values.slice(start, stop - start))
            _release_memory()

    return arrow_udf(apply_in_chunks, return_type)(column)


def map_groups(
    df: DataFrame, group_column: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. ``group_column`` must number groups of bounded size from zero.

    Groups are assigned to partitions round-robin to avoid the skew that hash partitioning can introduce.
    """

    def apply_to_group(table: pa.Table) -> pa.Table:
        result = func(table)
        _release_memory()
        return result

    return (
        df.repartitionById(shuffle_partitions(df), group_column)
        .groupBy(group_column)
        .applyInArrow(apply_to_group, schema)
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded model and its class once per Python worker, so its caches persist across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def _release_memory() -> None:
    """Return unused memory to the OS.

    Arrow and NumPy each retain freed memory and workers are reused across tasks, so their peaks would otherwise add up.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _chunk_boundaries(values: pa.Array) -> Iterator[tuple[int, int]]:
    row_sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // CHUNK_BYTES, prepend=-1)
    )
    return pairwise([*chunk_starts.tolist(), len(values)])

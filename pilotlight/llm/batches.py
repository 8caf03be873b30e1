"""Run NumPy code over a DataFrame in Arrow batches of bounded row count and byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pilotlight.llm.arrays import counts_to_offsets, run_offsets

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024
CHUNK_ROWS = 256

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024 * 1024

Columns = dict[str, np.ndarray | pa.Array | list]
BatchFunction = Callable[[pa.RecordBatch], Iterable[Columns]]


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It must yield the columns named in the DDL ``schema``."""
    return _map_in_arrow(df, iter, func, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but batches hold complete groups, sorted by the non-null ``keys``.

    Avoids the per-group round trip of ``applyInArrow``. The caller must bound the group size.
    """
    partitioned_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return _map_in_arrow(
        partitioned_df, lambda batches: _rebatch_by_group(batches, keys), func, schema
    )


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to chunks of non-null, valid UTF-8 texts, producing one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        return pa.concat_arrays([func(chunk["text"]) for chunk in iter_chunks(batch)])

    _limit_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, result_type)(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks with about ``chunk_bytes`` bytes of ``text``."""
    lengths = np.maximum(
        pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES // CHUNK_ROWS
    )
    return iter_slices(
        batch, run_offsets(counts_to_offsets(lengths)[:-1] // chunk_bytes)
    )


def groups(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Iterate over the groups of a batch that is already sorted by ``keys``."""
    return iter_slices(batch, run_offsets(*to_numpy_columns(batch, *keys)))


def iter_slices(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Iterate over the slices between consecutive offsets."""
    return (batch.slice(start, end - start) for start, end in pairwise(offsets))


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def take_rows(batch: pa.RecordBatch, indices: np.ndarray, *names: str) -> Columns:
    """Return the values of the named columns at the given row ``indices``."""
    return {name: batch[name].take(indices) for name in names}


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _map_in_arrow(
    df: DataFrame, rebatch: Callable, func: BatchFunction, schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            for columns in func(batch):
                yield pa.record_batch(columns).select(arrow_schema.names).cast(
                    arrow_schema
                )
        # The worker outlives the task and may be idle, so don't hold on to the task's peak memory.
        pa.default_memory_pool().release_unused()

    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets a limit.

    Spark defaults to 64 MB, and several copies of a batch are in memory during transfer to Python.
    The limit is only read at execution time, so it is left set on the session.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(*to_numpy_columns(combined, *keys))[-2]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending

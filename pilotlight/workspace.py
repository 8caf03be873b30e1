"""Utilities for materializing intermediate results so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pilotlight.session import session_settings
from pilotlight.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM and therefore share its files and memory."""
    return _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory on storage shared by all executors.

    The directory is under ``spark.checkpoint.dir``. That setting is optional only in local mode,
    which falls back to a temporary directory that is removed when the session ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            checkpoint_dir or _get_session_dir(spark, f"file:{tempfile.gettempdir()}")
        )
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory and return the checkpointed DataFrame."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def measured_checkpoint(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(value.alias(name) for name, value in metrics.items())
    )
    return checkpoint(observed), observation.get


def reset_size_estimate(rows: DataFrame) -> DataFrame:
    """Return ``rows`` without its size estimate, for loops that self-join a checkpoint.

    A checkpoint inherits its plan's size estimate, and a join multiplies the estimates of its inputs.
    Without a reset, the estimate's digit count multiplies on each iteration until it fills the heap.
    """
    spark = rows.sparkSession
    # Equivalent to createDataFrame(rows.rdd, rows.schema), without serializing rows through Python.
    jdf = spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema())
    return DataFrame(jdf, spark)


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` as Parquet in the shared directory for the lifetime of the application.

    Prefer this to :func:`checkpoint` for large results: the output is smaller, downstream reads
    benefit from column pruning, and upstream shuffle files are freed as soon as it is written.
    """
    spark = rows.sparkSession
    staging_dir = _get_session_dir(spark, get_shared_dir(spark))
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(staging_dir, mode="append", compression="zstd")
    return spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def computed(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but eagerly materializes every row.

    A stateful stream requires each batch to be fully consumed, which a join does not guarantee.
    """
    with cached(rows):
        rows.count()
        yield rows


def _get_session_dir(spark: SparkSession, parent: str) -> str:
    return HadoopFileSystem(spark, parent).session_folder(parent)

"""Atomic Parquet writes to a directory.

Executors write to a hidden staging directory, which is committed by renaming it to ``commit_no=N``.
Like streaming checkpoints, this requires a single writer at a time and a file system with atomic
renames. Committed data is never modified or deleted.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from pilotlight.sources.files import HadoopFileSystem
from pilotlight.sources.tables import MicroBatch

COMMIT_NO = "commit_no"
COMMIT_METADATA_FILE = "_commit.json"

# Last known commit number per path, to avoid a full directory listing in every micro-batch.
_latest_commit_cache: dict[str, int] = {}


@dataclass(frozen=True)
class Commit:
    """Commit metadata: each stream's last committed batch and writer-specific ``details``."""

    number: int = -1
    batches: Mapping[str, int] = field(default_factory=dict)
    details: dict[str, Any] = field(default_factory=dict)

    def holds(self, batch: MicroBatch | None) -> bool:
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number

    def followed_by(self, batch: MicroBatch | None, **details: Any) -> "Commit":
        batches = (
            {**self.batches, batch.stream: batch.number} if batch else self.batches
        )
        return Commit(self.number + 1, batches, {**self.details, **details})


def commit_folder(path: str, commit_no: int) -> str:
    """Return the directory that contains a commit's files."""
    return f"{path}/{COMMIT_NO}={commit_no}"


def read_latest_commit(spark: SparkSession, path: str) -> Commit:
    """Read the latest commit metadata under ``path``. Older commits may have been expired."""
    fs = HadoopFileSystem(spark, path)
    commit_no = _latest_commit_cache.get(path, -1)
    if not fs.exists(commit_folder(path, commit_no)):
        dir_names = fs.matching_names(path, f"{COMMIT_NO}=*")
        commit_no = max((int(name.partition("=")[2]) for name in dir_names), default=-1)
    while fs.exists(commit_folder(path, commit_no + 1)):
        commit_no += 1
    if commit_no < 0:
        return Commit()
    _latest_commit_cache[path] = commit_no
    return Commit(
        **json.loads(
            fs.read_text(f"{commit_folder(path, commit_no)}/{COMMIT_METADATA_FILE}")
        )
    )


@contextmanager
def committing(spark: SparkSession, path: str, commit: Commit) -> Iterator[str]:
    """Yield a hidden staging directory, then atomically commit it with its metadata on success."""
    fs = HadoopFileSystem(spark, path)
    staging_name = f"_pending-{uuid.uuid4().hex}"
    yield f"{path}/{staging_name}"
    fs.create_text(
        f"{path}/{staging_name}/{COMMIT_METADATA_FILE}", json.dumps(asdict(commit))
    )

    commit_dir = commit_folder(path, commit.number)
    can_commit = not fs.exists(commit_dir)
    if can_commit:
        fs.move(f"{path}/{staging_name}", commit_dir)
    # If a concurrent writer wins the race, our staging directory ends up hidden inside its commit.
    if not can_commit or fs.exists(f"{commit_dir}/{staging_name}"):
        raise RuntimeError(f"another job wrote to {path} at the same time")

"""Loading of JSON config files, whose keys map to job arguments.

An object with a ``type`` defines a topic, table or other source, and its remaining keys are
that class's fields. ``run`` holds the fields of a :class:`StreamRun`, and ``spark`` holds session
settings. ``{"env": "NAME"}`` resolves to an environment variable, which keeps secrets out of files.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pilotlight.sources.exports import ExportLines
from pilotlight.sources.jdbc import JdbcTable
from pilotlight.sources.parquet import ParquetTable
from pilotlight.sources.recordings import Recording
from pilotlight.sources.topics import FolderTopic, KafkaTopic
from pilotlight.sources.wide_export import WideExport
from pilotlight.streaming.runner import StreamRun

ENDPOINT_TYPES = {
    "kafka": KafkaTopic,
    "folder_topic": FolderTopic,
    "jdbc": JdbcTable,
    "parquet": ParquetTable,
    "recording": Recording,
    "export_lines": ExportLines,
    "wide_export": WideExport,
}


class ConfigError(ValueError):
    """Raised when the configuration is unreadable or invalid."""


@dataclass(frozen=True)
class JobConfig:
    """Spark session ``settings`` and the keyword ``arguments`` to pass to a job."""

    settings: dict[str, Any]
    arguments: dict[str, Any]


def read_config(path: str | Path) -> JobConfig:
    """Read a config file and build the topics and tables that it describes."""
    try:
        entries = json.loads(
            Path(path).read_text(encoding="utf-8"), object_hook=_build_endpoint
        )
        if not isinstance(entries, dict):
            raise ValueError("expected an object of job arguments")
        if "run" in entries:
            entries["run"] = StreamRun(**entries["run"])
    except (OSError, TypeError, ValueError) as error:
        raise ConfigError(f"{path}: {error}") from error
    return JobConfig(entries.pop("spark", {}), entries)


def _build_endpoint(entries: dict[str, Any]) -> Any:
    if set(entries) == {"env"}:
        if entries["env"] not in os.environ:
            raise ValueError(f"environment variable {entries['env']} is not set")
        return os.environ[entries["env"]]
    if "type" not in entries:
        return entries
    endpoint_type = entries.pop("type")
    if endpoint_type not in ENDPOINT_TYPES:
        raise ValueError(
            f"type must be one of {list(ENDPOINT_TYPES)}, not {endpoint_type!r}"
        )
    return ENDPOINT_TYPES[endpoint_type](**entries)

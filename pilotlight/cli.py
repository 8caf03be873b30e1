"""Run a job from a JSON config file, or a ready-made query on recorded tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from pilotlight.config import ConfigError, JobConfig, read_config
from pilotlight.jobs import archive, history, load, publish, purge, quarantine, totals
from pilotlight.plans.catalog import all_queries
from pilotlight.session import build_session
from pilotlight.streaming import (
    alerts,
    gas_days,
    incidents,
    monitoring,
    readings,
    volumes,
)
from pilotlight.streaming.runner import await_queries

JOBS: dict[str, Callable] = {
    "load-readings": load.load_readings,
    "publish-readings": publish.publish_readings,
    "archive-readings": archive.archive_readings,
    "volume-totals": volumes.start_volume_totals,
    "route-alerts": alerts.start_alert_routing,
    "take-snapshot": history.take_snapshot,
    "convert-exports": history.convert_exports,
    "quarantine-lines": quarantine.quarantine_lines,
    "store-current-readings": history.store_current_readings,
    "store-version-history": history.store_version_history,
    "consolidate-history": history.consolidate_history,
    "purge-deleted-meters": purge.purge_deleted_meters,
    "refresh-daily-totals": totals.refresh_daily_totals,
    "compact-volume-report": totals.compact_volume_report,
    "compact-topic": publish.compact_topic,
    "restore-archive": archive.restore_archive,
    "split-by-id-rule": archive.split_by_id_rule,
    "assign-ids": archive.assign_ids,
    "record-topic": readings.start_topic_recording,
    "land-readings": readings.start_reading_landing,
    "dedup-readings": readings.start_reading_dedup,
    "latest-readings": readings.start_latest_readings,
    "deliver-report": volumes.start_report_delivery,
    "gas-day-totals": gas_days.start_gas_day_totals,
    "network-volume": volumes.start_network_volume,
    "export-totals": volumes.start_export_totals,
    "volume-threshold": gas_days.start_volume_threshold,
    "land-alerts": alerts.start_alert_landing,
    "alert-windows": alerts.start_closed_windows,
    "alert-incidents": incidents.start_incidents,
    "throttle-critical": alerts.start_critical_throttle,
    "unknown-meters": monitoring.start_unknown_meters,
    "silent-meters": monitoring.start_silent_meters,
    "backlog-ledger": monitoring.start_backlog_ledger,
    "feed-health": monitoring.start_feed_health,
}


def run_job(spark: SparkSession, name: str, config: JobConfig) -> Any:
    """Run a job from ``JOBS`` to completion; a streaming job's ``run`` config sets its duration."""
    result = JOBS[name](spark, **config.arguments)
    if "run" in config.arguments:
        await_queries(result, config.arguments["run"])
    return result


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Job failures propagate, so the process exits with a non-zero status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.action(args)
    except ConfigError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pilotlight", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser("run", help="run a job from a JSON config file")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("config")
    run_parser.set_defaults(action=_run)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on recorded tables"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="the folder of recorded Parquet tables")
    query_parser.add_argument(
        "--output", help="a new folder for the result; else its start is shown"
    )
    query_parser.add_argument(
        "--at",
        type=_parse_timestamp,
        help="the query's cut-off day or time, if it has one",
    )
    query_parser.set_defaults(action=_run_query)

    subparsers.add_parser("list", help="describe all jobs and queries").set_defaults(
        action=_list_jobs_and_queries
    )
    return parser


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _run(given: argparse.Namespace) -> None:
    config = read_config(given.config)
    try:
        inspect.signature(JOBS[given.job]).bind(None, **config.arguments)
    except TypeError as error:
        raise ConfigError(
            f"{given.config} does not fit {given.job}: {error}"
        ) from error
    run_job(build_session(given.job, config.settings), given.job, config)


def _run_query(given: argparse.Namespace) -> None:
    query, cutoff_args = all_queries()[given.name], []
    if given.at:
        optional_params = list(inspect.signature(query).parameters.values())[2:]
        if not optional_params or optional_params[0].annotation not in (date, datetime):
            raise ConfigError(f"{given.name} has no cut-off to set")
        cutoff_args = [
            given.at.date() if optional_params[0].annotation is date else given.at
        ]
    result = query(build_session(given.name), given.data_dir, *cutoff_args)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(truncate=60)


def _list_jobs_and_queries(_: argparse.Namespace) -> None:
    _print_summaries("Jobs", JOBS)
    _print_summaries("Queries", all_queries())


def _print_summaries(title: str, functions: Mapping[str, Callable]) -> None:
    print(f"{title}:")
    for name, function in functions.items():
        print(
            f"  {name:31}{inspect.getdoc(function).splitlines()[0].replace('``', '')}"
        )

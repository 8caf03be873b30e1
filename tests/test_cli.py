"""End-to-end tests that run jobs through the CLI using config files."""

import inspect
import json
from pathlib import Path

import pytest

from pilotlight import cli
from pilotlight.config import read_config
from pilotlight.sources.parquet import ParquetTable
from pilotlight.sources.recordings import meter_periods
from pilotlight.sources.topics import FolderTopic
from tests.compare import to_sorted_tuples
from tests.odd_tables import SCHEMAS
from tests.rows import (
    alert,
    date_at_offset,
    make_export_line,
    make_periods_df,
    make_topic_records,
    write_export,
)

EXAMPLE_CONFIG_PATHS = sorted(Path(__file__).parent.parent.glob("examples/*.json"))


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a helper that writes a config file and runs the named job in the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_job(job_name, **entries):
        config_path = tmp_path / f"{job_name}.json"
        config_path.write_text(json.dumps(entries))
        cli.main(["run", job_name, str(config_path)])

    return run_job


def make_endpoint_config(endpoint_type, path):
    return {"type": endpoint_type, "path": str(path)}


def test_export_to_volume_report_pipeline(spark, run, tmp_path):
    export_dir = write_export(
        tmp_path / "in", "a.csv", make_export_line("0042"), make_export_line("0042")
    )
    topic_config = make_endpoint_config("folder_topic", tmp_path / "t")
    report_config = make_endpoint_config("parquet", tmp_path / "r")
    run("publish-readings", source=export_dir, topic=topic_config)
    run_config = {"checkpoint": str(tmp_path / "progress")}
    run(
        "volume-totals",
        source=topic_config,
        report=report_config,
        run=run_config,
        clock="event",
    )
    expected = ("2024-04-05 06:00:00 - 2024-04-05 06:00:05", "0042", 8.0)
    assert to_sorted_tuples(ParquetTable(report_config["path"]).read(spark)) == [
        expected
    ]


def test_routes_alerts_using_config_file(spark, run, tmp_path):
    topic_names = "source", "critical", "high_volume"
    source, *outputs = (FolderTopic(str(tmp_path / name)) for name in topic_names)
    source.publish(
        make_topic_records(spark, [alert(0), alert(1), alert(60, "CRITICAL")])
    )
    topic_configs = {
        name: make_endpoint_config("folder_topic", tmp_path / name)
        for name in topic_names
    }
    run(
        "route-alerts",
        **topic_configs,
        run={"checkpoint": str(tmp_path / "progress")},
        threshold=1,
    )
    assert [topic.read(spark).count() for topic in outputs] == [1, 1]


def test_load_logs_row_count_and_raises_on_write_failure(run, tmp_path, caplog):
    export_dir = write_export(
        tmp_path / "in", "a.csv", make_export_line(1), make_export_line(2)
    )
    entries = {
        "source": export_dir,
        "set_aside": make_endpoint_config("parquet", tmp_path / "aside"),
    }
    run(
        "load-readings",
        **entries,
        target=make_endpoint_config("parquet", tmp_path / "conso"),
    )
    assert "loaded 2 readings" in caplog.text
    with pytest.raises(Exception, match="not a directory"):
        run(
            "load-readings",
            **entries,
            target=make_endpoint_config("parquet", f"{export_dir}/a.csv/conso"),
        )


@pytest.mark.parametrize(
    "entries, complaint",
    [
        ({"source": "in"}, "missing a required argument: 'archive'"),
        ({"archive": {"type": "tape"}}, "type must be one of"),
        (
            {"archive": {"type": "parquet", "folder": "x"}},
            "unexpected keyword argument 'folder'",
        ),
        (
            {"source": {"env": "PILOTLIGHT_NEVER_SET"}},
            "PILOTLIGHT_NEVER_SET is not set",
        ),
    ],
)
def test_invalid_config_exits_with_error_message(run, capsys, entries, complaint):
    with pytest.raises(SystemExit):
        run("archive-readings", **entries)
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("path", EXAMPLE_CONFIG_PATHS, ids=lambda path: path.stem)
def test_example_configs_match_job_signatures_and_hide_secrets(path, monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv("DB_USER", "someone")
    monkeypatch.setenv("DB_PASSWORD", "made-up-secret")
    config = read_config(path)
    inspect.signature(cli.JOBS[path.stem]).bind(None, **config.arguments)
    assert "made-up-secret" not in repr(config)


def test_wide_export_snapshot_can_be_queried(spark, run, tmp_path):
    record = dict.fromkeys(
        [name for name, _ in SCHEMAS["meter_periods"][1:]] + ["unused"], ""
    ) | {
        "num_pce": "0042",
        "date_debut_consommation": "2024-01-01T06:00:00.000+0000",
        "date_fin_consommation": "2024-01-02T06:00:00.000+0000",
        "journee_gaziere": "2024-01-01T00:00:00.000+0000",
        "flag_retour_zero": "perhaps",
        "volume_brut": "12.5",
    }
    line = ";".join(record.values())
    header = ";".join(record)
    source_config = make_endpoint_config(
        "wide_export", write_export(tmp_path / "in", "a.csv", line, header=header)
    )
    for _ in range(2):
        target_config = make_endpoint_config(
            "parquet", tmp_path / "meter_periods.parquet"
        )
        run("take-snapshot", source=source_config, target=target_config)
    snapshot_df = meter_periods(spark, str(tmp_path))
    assert snapshot_df.count() == 1 and dict(snapshot_df.dtypes) == dict(
        make_periods_df(spark, []).dtypes
    )

    cli.main(
        ["query", "top_consumers", str(tmp_path), "--output", str(tmp_path / "top")]
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "top"))) == [
        (date_at_offset(0), 1, "0042", 12.5, 1.0)
    ]


def test_query_cutoff_can_be_overridden(run, recorded, capsys):
    cli.main(["query", "volume_forecast", recorded, "--at", "2024-04-01"])
    assert "2024-04-07" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "top_consumers", recorded, "--at", "2024-04-01"])


def test_list_command_prints_all_jobs_and_queries(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 + len(cli.JOBS) + len(
        cli.all_queries()
    )

"""Tests for CSV export readers, topics and the shared working directory."""

from types import SimpleNamespace

import pytest

from pilotlight import workspace
from pilotlight.operators.export_lines import DECLARED_HEADER
from pilotlight.session import session_settings
from pilotlight.sources import exports, text_files
from pilotlight.sources.files import HadoopFileSystem
from pilotlight.sources.tables import MicroBatch
from pilotlight.sources.topics import KafkaTopic, from_kafka, to_kafka
from pilotlight.sources.wide_export import WideExport
from tests.compare import sort_rows, get_physical_plan, to_sorted_tuples
from tests.rows import at, make_export_line, frame, write_export

EXPORT_LINES_SCHEMA = "file_name string, line_no long, line_text string"


def test_maps_fields_by_position_or_per_file_header(spark, tmp_path):
    write_export(tmp_path, "a.csv", make_export_line("0042"), "", "   ")
    header = "\ufeffnote;ENERGIE;x;x;x;x;x;x;Num_Pce;energie"
    export_dir = write_export(
        tmp_path, "b é.csv", '"a;b";7;;;;;;; 43;8', "short", header=header
    )

    named_df = exports.read_named(spark, export_dir).select(
        "file_name", "num_pce", "energie"
    )
    assert to_sorted_tuples(named_df) == [
        ("a.csv", "0042", "30"),
        ("b é.csv", None, None),
        ("b é.csv", " 43", "7"),
    ]
    declared_df = exports.read_declared(spark, export_dir).select("num_pce", "energie")
    assert to_sorted_tuples(declared_df) == [
        ("0042", "30"),
        ("a;b", None),
        ("short", None),
    ]


def test_inferred_schema_drops_leading_zeros_and_declared_schema_preserves_them(
    spark, tmp_path
):
    export_dir = write_export(tmp_path, "a.csv", make_export_line("0042"))
    assert to_sorted_tuples(
        exports.read_inferred(spark, export_dir).select("num_pce", "energie")
    ) == [(42, 30)]
    assert to_sorted_tuples(
        exports.read_typed(spark, export_dir).select("num_pce", "energie")
    ) == [("0042", 30)]


def test_schema_inference_uses_per_file_headers(spark, tmp_path):
    write_export(
        tmp_path,
        "a [1].csv",
        "1;300;2",
        "2;301;3",
        header="num_pce;energie;volume_brut",
    )
    write_export(tmp_path, "b.csv", "3;302;4", header="NUM_PCE;ENERGIE;VOLUME_BRUT")
    write_export(
        tmp_path,
        "c.csv",
        "12345678901234;0.5;303",
        header="num_pce;volume_brut;energie",
    )
    export_dir = write_export(
        tmp_path, "d.csv", '5;"vu; ok"', header="num_pce;commentaire"
    )
    result_df = exports.read_inferred(spark, export_dir)
    assert result_df.columns == ["num_pce", "energie", "volume_brut", "commentaire"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "double",
        "string",
    ]
    assert to_sorted_tuples(result_df) == [
        (1, 300, 2, None),
        (2, 301, 3, None),
        (3, 302, 4, None),
        (5, None, None, "vu; ok"),
        (12345678901234, 303, 0.5, None),
    ]


@pytest.mark.parametrize(
    "read", [exports.read_declared, exports.read_named, exports.read_inferred]
)
def test_ignores_any_number_of_extra_fields(spark, tmp_path, read):
    export_dir = write_export(tmp_path, "a.csv", make_export_line("a") + ";x" * 300_000)
    assert to_sorted_tuples(
        read(spark, export_dir).selectExpr("num_pce", "int(energie)")
    ) == [("a", 30)]


def test_wide_export_handles_different_headers_and_extra_fields(spark, tmp_path):
    oversized_line = "0042;1.5;41" + ";x" * 300_000
    write_export(
        tmp_path, "a.csv", oversized_line, header="num_pce;coef_pta;statut_conso"
    )
    export_dir = write_export(
        tmp_path, "b.csv", '2.5;"vu; ok";43', header="COEF_PTA;note;NUM_PCE"
    )
    result_df = (
        WideExport(export_dir).read(spark).select("num_pce", "coef_pta", "statut_conso")
    )
    assert to_sorted_tuples(result_df) == [("0042", 1.5, 41), ("43", 2.5, None)]


def test_read_headers_uses_arrow_and_falls_back_to_text_scan(
    spark, tmp_path, monkeypatch
):
    export_dir = write_export(tmp_path, "é 100%.csv", "header\r", "line", header=" \t")
    arrow_df = exports.read_headers(spark, export_dir)
    assert "Scan text" not in get_physical_plan(arrow_df)

    def failing_from_uri(uri):
        raise OSError(f"no access to {uri}")

    monkeypatch.setattr(
        text_files, "FileSystem", SimpleNamespace(from_uri=failing_from_uri)
    )
    scanned_df = exports.read_headers(spark, export_dir)
    assert to_sorted_tuples(scanned_df) == to_sorted_tuples(
        arrow_df
    ) and to_sorted_tuples(arrow_df)[0][1:] == ("header", "é 100%.csv")


def test_line_numbers_and_headers_are_correct_across_file_splits(spark, tmp_path):
    lines = [make_export_line(i) if i % 9 else "" for i in range(300)]
    export_dir = write_export(tmp_path, "a.csv", *lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = (
            exports.ExportLines(export_dir).read(spark).select("line_no", "line_text")
        )
        assert to_sorted_tuples(lines_df) == list(
            enumerate([DECLARED_HEADER, *lines], start=1)
        )
        assert to_sorted_tuples(
            exports.read_headers(spark, export_dir).select("header")
        ) == [(DECLARED_HEADER,)]


def test_large_export_round_trips_through_part_files(spark, replay, monkeypatch):
    monkeypatch.setattr(exports, "MIN_PART_LINES", 10)
    file_name = "100% a/b.csv"
    meters = [str(i) for i in range(200)]
    lines = enumerate(["energie;num_pce", *(f"1;{meter}" for meter in meters)], start=1)
    with replay.export_folder(
        frame(spark, ((file_name, *line) for line in lines), EXPORT_LINES_SCHEMA)
    ) as export_dir:
        result_df = exports.read_named(spark, export_dir).select("file_name", "num_pce")
        assert to_sorted_tuples(result_df) == sort_rows(
            (file_name, meter) for meter in meters
        )
        assert exports.read_headers(spark, export_dir).count() == 9


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    parent_dir = write_export(tmp_path, "kept.csv")
    with pytest.raises(KeyError), fs.temporary_folder(parent_dir) as temp_dir:
        fs.create_text(f"{temp_dir}/draft.txt", "text")
        raise KeyError
    assert [path.name for path in tmp_path.iterdir()] == ["kept.csv"]


def test_folder_topic_assigns_message_metadata_and_skips_duplicate_batch(spark, replay):
    topic = replay.topic("out")
    assert topic.read(spark).count() == 0
    for _ in range(2):
        topic.publish(
            frame(spark, [("é",), ("é",)], "payload string"), MicroBatch("one", 0)
        )
    messages_df = topic.read(spark)
    assert (
        to_sorted_tuples(messages_df.select("msg_key", "payload"))
        == [(None, "é".encode())] * 2
    )
    assert (
        messages_df.dropna(subset=["received_at"]).select("msg_id").distinct().count()
        == 2
    )


def test_kafka_options():
    topic = KafkaTopic(
        "broker:9092", "in", "latest", 200, options={"kafka.client.id": "x"}
    )
    common_options = {"kafka.bootstrap.servers": "broker:9092", "kafka.client.id": "x"}
    assert topic.write_options() == {**common_options, "topic": "in"}
    assert topic.read_options() == {
        **common_options,
        "subscribe": "in",
        "failOnDataLoss": "false",
    }
    offset_options = {"startingOffsets": "latest", "maxOffsetsPerTrigger": "200"}
    assert topic.stream_options() == {**topic.read_options(), **offset_options}
    with pytest.raises(ValueError, match="start_at"):
        KafkaTopic("broker:9092", "in", start_at="yesterday")


def test_converts_kafka_rows_to_and_from_records(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    kafka_df = frame(
        spark, [(b"42", b"a", 3, 2, at()), (None, None, 2, 3, at())], schema
    )
    records_df = from_kafka(kafka_df)
    assert to_sorted_tuples(records_df) == [
        (131_075, 3, 2, at(), "42", b"a"),
        (196_610, 2, 3, at(), None, None),
    ]
    assert to_sorted_tuples(to_kafka(records_df)) == [(None, None), ("42", b"a")]
    assert to_sorted_tuples(to_kafka(records_df.select("payload"))) == [
        (None, None),
        (None, b"a"),
    ]


def make_mock_cluster_session(conf, master="yarn"):
    """Return a mock cluster session that tracks its checkpoint directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_mock_cluster_session({}, master))
    configured_session = make_mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert workspace.make_unique_path(configured_session, "job").startswith(
        "hdfs:///work/job-"
    )


def test_session_settings_restores_config_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.made.up": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.made.up", None) is None

"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import corpus_pipeline
from pilotlight.workspace import stage_as_parquet
from tests.llm.corpus import (
    documents,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Fake credential, for testing only.
TOKEN = "9c41e7b05a3d8f26c0b7e419d5a83f60b2c7d14e"


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(150, 250)) for _ in range(60)]
    clean_rows = [(n, text, "north", "ab"[n % 2]) for n, text in enumerate(texts)]
    dirty_rows = [
        (100, "αβγ δεζ ηθι " * 90, None, "a"),
        (101, texts[0]),
        (102, f"{texts[1]} postscript"),
        (103, f'{generate_text(rng, 200)} token = "{TOKEN}"', "north", "b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, *dirty_rows, *generate_edge_case_rows(rng)])
    )
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage_as_parquet(stage(spark, docs, "unused"))
        stage_outputs[name] = docs.collect()
    doc_ids = {
        name: [row.doc_id for row in rows] for name, rows in stage_outputs.items()
    }

    assert {*range(60), 101, 102, 103} <= set(doc_ids["language_id"])
    assert not {100, 800, 801, 802} & set(doc_ids["language_id"])
    assert set(doc_ids["language_id"]) - set(doc_ids["near_dedup"]) == {101, 102}
    assert doc_ids["near_dedup"].count(901) == 1
    assert len(doc_ids["secret_scan"]) == len(doc_ids["near_dedup"])
    for row in stage_outputs["secret_scan"]:
        assert TOKEN not in row.text and row.n_chars == len(row.text)
    assert len(doc_ids["source_mix"]) > len(doc_ids["secret_scan"])
    assert sum(row.piece == 0 for row in stage_outputs["packing"]) == len(
        doc_ids["source_mix"]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

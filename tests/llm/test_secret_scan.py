"""Tests for secret detection and redaction. All keys, tokens and passwords below are fake."""

import random

import pytest
from pyspark.sql import functions as F

from pilotlight.llm import queries
from pilotlight.llm.secret_examples import generate_synthetic_findings
from pilotlight.llm.secret_scan import find_secrets, fit_secret_model, redact_secrets
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_edge_case_rows,
    with_conflicting_columns,
)

HEX_TOKEN = "3b9e0c7d41a5f86e2d07b4c19a6e53f0c8d2714b"
ALPHANUMERIC_TOKEN = "q7ZtR2mXw9LbK4vNc8HsY3dPf6GjA1uE5oTi"

SECRETS = [
    ('née token = "', HEX_TOKEN, '" and so on'),
    (
        "export AWS_SECRET_ACCESS_KEY=",
        f"{ALPHANUMERIC_TOKEN[:20]}/+{ALPHANUMERIC_TOKEN[18:]}",
        "\n",
    ),
    ("we use ", "AKIA" + "Q7ZTR2MXW9LBK4VN", " for backups"),
    ("clone with ", f"ghp_{ALPHANUMERIC_TOKEN}", "."),
    ('{"client_secret": "', f"{ALPHANUMERIC_TOKEN}==", '", "retries": 3}'),
    ("password: ", "Tr0ub4dor#31x", ""),
    ("url mysql://admin:", "h7Kp2Wq9zX", "@db.example/orders"),
    (
        "Authorization: Bearer ",
        f"eyJ{ALPHANUMERIC_TOKEN}.eyJ{ALPHANUMERIC_TOKEN[::-1]}.{ALPHANUMERIC_TOKEN}",
        "",
    ),
    (
        "",
        f"-----BEGIN RSA PRIVATE KEY-----\n{ALPHANUMERIC_TOKEN * 2}\n-----END RSA PRIVATE KEY-----",
        "\nbye",
    ),
]
NON_SECRETS = [
    f"fixed in commit {HEX_TOKEN} yesterday",
    f'checksum = "{HEX_TOKEN}"',
    "request_id: 123e4567-e89b-12d3-a456-426614174000",
    'api_key = "your_api_key_here"',
    "token=xxxxxxxxxxxxxxxxxxxxxxxx or token=XXXXXXXXXXXXXXXXXXXXXXXX",
    "password: ${DATABASE_PASSWORD}",
    "see AbstractRequestHandlerFactory in src/main/resources/application_settings",
    "order 4000123412341234 of 2024-03-26T07:00:00",
    "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT and internationalisation, a state-of-the-art-method",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(generate_synthetic_findings(spark))


def test_detects_secrets_at_correct_offsets_without_false_positives(spark, model):
    texts = [*map("".join, SECRETS), *NON_SECRETS]
    findings = find_secrets(documents(spark, texts), model).collect()
    assert all(
        texts[row.doc_id][row.start :][: row.length] == row.value for row in findings
    )
    assert {row.doc_id for row in findings} == set(range(len(texts)))
    assert sorted((row.doc_id, row.value) for row in findings if row.is_secret) == [
        (doc_id, secret) for doc_id, (_, secret, _) in enumerate(SECRETS)
    ]


def test_model_is_accurate_on_held_out_findings(spark, model):
    held_out_df = generate_synthetic_findings(spark, 1500, seed=1).select(
        "is_secret", F.concat("before", "value", "after").alias("text"), "path"
    )
    is_correct = F.col("text").contains("[SECRET]") == F.col("is_secret")
    grouped_by_label = redact_secrets(held_out_df, model, "path").groupBy("is_secret")
    assert (
        min(
            row[1]
            for row in grouped_by_label.agg(F.avg(is_correct.cast("int"))).collect()
        )
        > 0.95
    )


def test_redaction_modifies_only_secrets(either_mode, model):
    input_text = "\n".join([*map("".join, SECRETS), *NON_SECRETS] * 40)
    redacted_lines = [f"{prefix}[SECRET]{suffix}" for prefix, _, suffix in SECRETS]
    expected_text = "\n".join([*redacted_lines, *NON_SECRETS] * 40)
    edge_case_rows = generate_edge_case_rows(random.Random(1))
    docs = with_conflicting_columns(
        documents(either_mode, [(1, input_text, None, None), *edge_case_rows])
    )
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.dtypes == docs.dtypes
    expected = to_multiset(row[:2] for row in [(1, expected_text), *edge_case_rows])
    assert to_multiset(row[:2] for row in redacted_df.collect()) == expected
    plan = redacted_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_scan_handles_edge_case_rows(spark, model):
    text = "".join(SECRETS[0])
    rows = [
        (1, text),
        (1, text),
        (None, "word " * 50_000 + text),
        *generate_edge_case_rows(random.Random(2)),
    ]
    findings_df = find_secrets(
        with_conflicting_columns(documents(spark, rows)), model
    ).where("is_secret")
    assert to_multiset(findings_df.select("doc_id", "start").collect()) == to_multiset(
        [(1, 13), (None, 250_013)]
    )
    assert find_secrets(documents(spark, []), model).collect() == []


def test_file_path_affects_classification(spark):
    rows = [
        (f"{HEX_TOKEN}{index}", "token = ", None, path, path == ".env")
        for index in range(40)
        for path in (".env", "tests/login.py")
    ]
    labelled_df = spark.createDataFrame(
        [*rows, (None,) * 5], generate_synthetic_findings(spark, 1).schema
    )
    docs = documents(
        spark, [(n, f"token = {HEX_TOKEN}", None, rows[n][3]) for n in (0, 1)]
    )
    findings_df = find_secrets(docs, fit_secret_model(labelled_df, trees=1))
    assert dict(findings_df.select("doc_id", "is_secret").collect()) == {
        0: True,
        1: False,
    }


def test_empty_training_set_flags_every_candidate_as_secret(spark):
    model = fit_secret_model(generate_synthetic_findings(spark, 0))
    assert find_secrets(documents(spark, NON_SECRETS[:1]), model).first().is_secret


def test_scan_query_reports_exactly_the_assigned_tokens(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    assignment_count = F.regexp_count(
        "text", F.lit('(?i)token = "[0-9a-f]{40}"')
    ).alias("count")
    expected_df = (
        queries.read_table(spark, dataset_dir)
        .select("doc_id", assignment_count)
        .where("count > 0")
    )
    actual_df = (
        queries.secret_findings(spark, dataset_dir)
        .where("is_secret")
        .groupBy("doc_id")
        .count()
    )
    assert dict(actual_df.collect()) == dict(expected_df.collect())

"""Tests for language identification and quality scoring, evaluated on held-out texts."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pilotlight.llm import queries
from pilotlight.llm.language import fit_languages, identify_languages
from pilotlight.llm.quality import (
    STATISTICS,
    fit_quality,
    quality_score,
    text_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def generate_multilingual_rows(rng, rows_per_lang):
    texts = [
        (generate_text(rng, 2 ** rng.randint(1, 8), lang), lang)
        for lang in [*SYLLABLES] * rows_per_lang
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(1)
    docs = documents(
        spark, generate_multilingual_rows(rng, 120) + generate_edge_case_rows(rng)
    )
    return fit_languages(with_conflicting_columns(docs), sample_per_language=60)


def test_held_out_texts_are_correctly_identified_and_accepted(spark, languages):
    docs = documents(spark, generate_multilingual_rows(random.Random(2), 100))
    predictions = identify_languages(docs, languages).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.99
    assert np.mean([row.rejected for row in predictions]) < 0.01
    assert len(languages.centroids) > len(languages.languages)


def test_unknown_languages_are_rejected_but_still_get_a_prediction(spark, languages):
    rng = random.Random(3)
    alphabets = ["αβγδεζηθικλμ   ", "abcdefghijklmnopqrstuvwxyz    "]
    docs = documents(
        spark, ["".join(rng.choices(letters, k=900)) for letters in alphabets]
    )
    for row in identify_languages(docs, languages).collect():
        assert row.rejected and row.lang_pred in SYLLABLES


def test_language_prediction_uses_full_text(spark, languages):
    rng = random.Random(4)
    text = f"{'the an ' * 3000} {generate_text(rng, 40_000, 'east')}"
    assert (
        identify_languages(documents(spark, [text]), languages).first().lang_pred
        == "east"
    )


def test_language_identification_handles_edge_case_rows(spark, languages):
    rows = generate_edge_case_rows(random.Random(5))
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), languages
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == has_letter and 0 <= row.score <= 1
        assert has_letter or (row.rejected and row.score == 0)


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    model = fit_languages(documents(spark, []))
    predictions = identify_languages(
        documents(spark, ["some words", "42"]), model
    ).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_invalid_utf8_is_decoded_as_replacement_characters(spark, languages):
    docs = spark.sql(
        "SELECT concat('the an ', CAST(X'FFC3' AS STRING), ' theing') AS text"
    )
    assert identify_languages(docs, languages).select("lang_pred").first()[0] == "north"
    assert fit_languages(docs.withColumn("lang", F.lit("north"))).languages == (
        "north",
    )


def test_language_query_is_accurate_on_held_out_documents(spark, recorded):
    docs = queries.read_table(spark, recorded)
    predictions = (
        queries.document_languages(spark, recorded).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.97
    )


def make_text_statistics_df(spark, rows):
    labelled_df = with_conflicting_columns(
        spark.createDataFrame(rows, "text string, quality int")
    )
    return labelled_df.withColumn("statistics", text_statistics(F.col("text")))


def scores(df, model):
    return [
        row[0] for row in df.select(quality_score(F.col("statistics"), model)).collect()
    ]


def test_computes_statistics_for_short_text(spark):
    (values,) = (
        make_text_statistics_df(spark, [("Go go go!\nno no\nno no", 1)])
        .select("statistics")
        .first()
    )
    actual = dict(zip(STATISTICS, values))
    expected_ratios = {
        "distinct_words": 4 / 7,
        "doubled_words": 3 / 7,
        "distinct_lines": 2 / 3,
        "symbol": 1 / 21,
    }
    assert {
        name: np.sin(actual[name]) ** 2 for name in expected_ratios
    } == pytest.approx(expected_ratios)
    assert np.expm1(actual["words"]) == pytest.approx(7)


def test_scores_match_regularized_discriminant_analysis(spark):
    rng = np.random.default_rng(0)
    num_features = len(STATISTICS)
    classes = [
        rng.normal(0.1, 1.3, (80, num_features)),
        rng.normal(0, 1, (240, num_features)),
    ]
    rows = [
        (point.tolist(), label)
        for label, points in enumerate(classes)
        for point in points
    ]
    labelled_df = spark.createDataFrame(rows, "statistics array<double>, quality int")

    points = np.concatenate(classes)
    covariances = [np.cov(class_points.T, bias=True) for class_points in classes]
    pooled_cov = np.average(covariances, axis=0, weights=[80, 240])
    densities = []
    for class_points, covariance in zip(classes, covariances):
        shrunk_cov = 0.7 * (0.9 * covariance + 0.1 * pooled_cov) + 0.3 * np.diag(
            points.var(axis=0)
        )
        centered = points - class_points.mean(axis=0)
        exponent = (
            np.einsum("ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered) / -2
        )
        densities.append(
            (len(class_points) + 1)
            * np.exp(exponent)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    model = fit_quality(labelled_df, pooling=0.1, shrinkage=0.3)
    assert scores(labelled_df, model) == pytest.approx(densities[1] / sum(densities))


def test_quality_scoring_handles_edge_case_texts_and_labels(spark):
    rng = random.Random(6)
    good_text = generate_text(rng, 50_000)
    spam_text = "BUY!! " * 50_000
    rows = [(generate_text(rng, rng.randint(20, 3000)), 1) for _ in range(40)]
    rows += [
        (f"{generate_text(rng, 1).upper()}!! " * rng.randint(20, 3000), 0)
        for _ in range(20)
    ]
    rows += [rows[0], (None, 0), ("no label", None), ("no such class", 7)]
    model = fit_quality(make_text_statistics_df(spark, rows))
    actual = scores(
        make_text_statistics_df(
            spark, [(text, None) for text in [good_text, spam_text, *EDGE_CASE_TEXTS]]
        ),
        model,
    )
    assert (
        actual[0] > 0.9 and actual[1] < 0.1 and all(0 <= score <= 1 for score in actual)
    )
    assert scores(make_text_statistics_df(spark, []), model) == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0.5), ([("fine", 1), ("good", 1)], 0.75)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, rows, expected):
    model = fit_quality(make_text_statistics_df(spark, rows))
    assert scores(
        make_text_statistics_df(spark, [("anything", None)]), model
    ) == pytest.approx([expected])


def test_quality_query_is_accurate_on_held_out_documents(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    labels_df = queries.read_table(spark, dataset_dir, "labels")
    predictions_df = (
        queries.document_quality(spark, dataset_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    recall = dict(
        predictions_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recall[1] > 0.95 and recall[0] > 0.7

"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits a few centroids per language to cover different registers and scripts, and a text is
assigned the language of the centroid with the highest cosine similarity. It is *rejected* if its
similarity is much lower than is typical for that language. Short texts score lower than long ones,
so the threshold is learned per length bucket.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.llm.arrays import counts_to_row_indices, row_sums, normalize_rows
from pilotlight.llm.batches import (
    Columns,
    iter_chunks,
    from_matrix,
    groups,
    map_batches,
    map_groups,
    map_texts,
    sanitize_text,
)
from pilotlight.llm.documents import deterministic_random
from pilotlight.llm.texts import Characters
from pilotlight.operators.joins import lookup_join

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 13
NUM_FEATURES = 2**FEATURE_BITS

# Bucket n holds texts with a letter count in [2**n, 2**(n + 1)); the last has no upper bound.
NUM_LENGTH_BUCKETS = 12
_MIN_TEXTS_PER_BUCKET = 5

_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """The model fitted by :func:`fit_languages`. Its size depends only on the language count."""

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    centroid_language: np.ndarray
    least_cosine: np.ndarray


def fit_languages(
    labeled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 500,
    tolerance: float = 0.5,
    max_languages: int = 1000,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, skipping rows with no label or no letters.

    Centroids are fitted on at most ``sample_per_language`` distinct texts, sampled by hash.
    Document frequencies and rejection thresholds use all rows: a text is rejected if it scores
    below ``tolerance`` times the mean cosine similarity for its language and length. Raises
    ``ValueError`` for more than ``max_languages`` labels, since the model is sent to every task.
    """
    labeled_df = labeled_df.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    labeled_df = labeled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts_df = labeled_df.groupBy("lang").count()
    languages = tuple(sorted(row.lang for row in counts_df.take(max_languages + 1)))
    if len(languages) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    idf = _compute_idf(labeled_df)
    sample_df = _sample_per_language(
        lookup_join(labeled_df, counts_df, ["lang"]), sample_per_language
    )
    centroid_rows = sorted(
        _fit_centroids(sample_df, idf, centroids_per_language).collect()
    )
    model = LanguageModel(
        languages,
        idf,
        centroids=np.array([row.centroid for row in centroid_rows], np.float32).reshape(
            -1, NUM_FEATURES
        ),
        centroid_language=np.array(
            [languages.index(row.lang) for row in centroid_rows], np.intp
        ),
        least_cosine=np.zeros((len(languages), NUM_LENGTH_BUCKETS)),
    )
    return replace(
        model, least_cosine=tolerance * _compute_baseline_cosines(labeled_df, model)
    )


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred``, ``score`` (cosine, 0 to 1), ``rejected`` and ``n_letters``.

    Rejected texts still report their nearest language, with ties broken alphabetically.
    Texts that are null or have no letters are labeled ``und``, score 0 and are rejected. A model
    with no languages also labels all other texts ``und``, but does not reject them.
    """
    result_type = (
        "struct<lang_pred: string, score: double, rejected: boolean, n_letters: long>"
    )
    return map_texts(text, lambda texts: _predict_batch(texts, model), result_type)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``rejected`` using :func:`predict_language`."""
    prediction = predict_language(F.col("text"), model)
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def _compute_idf(labeled_df: DataFrame) -> np.ndarray:
    def count_doc_freqs(batch: pa.RecordBatch) -> Iterator[Columns]:
        doc_freqs = sum(
            (_count_ngrams(chunk["text"])[0] > 0).sum(axis=0)
            for chunk in iter_chunks(batch)
        )
        # An extra feature, present in every text, holds the total document count.
        yield {
            "feature": np.arange(NUM_FEATURES + 1),
            "texts": np.append(doc_freqs, len(batch)),
        }

    texts_df = labeled_df.select("text")
    doc_freqs_df = (
        map_batches(texts_df, count_doc_freqs, "feature int, texts long")
        .groupBy("feature")
        .sum("texts")
    )
    doc_freqs = np.ones(NUM_FEATURES + 1)
    for feature, count in doc_freqs_df.collect():
        doc_freqs[feature] += count
    return (1 + np.log(doc_freqs[-1] / doc_freqs[:-1])).astype(np.float32)


def _sample_per_language(df: DataFrame, sample_size: int) -> DataFrame:
    # Downsample first so that only about twice the sample size is shuffled for any language.
    downsampled_df = df.where(
        deterministic_random("text") * F.col("count") < 2 * sample_size
    ).select("lang", "text")
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(deterministic_random("text"), "text")
    )
    return (
        downsampled_df.distinct()
        .withColumn("place", row_number)
        .where(F.col("place") <= sample_size)
    )


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, num_clusters: int
) -> DataFrame:
    def fit_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for group in groups(batch, ["lang"]):
            chunks = iter_chunks(group.sort_by("place"))
            vectors = [
                _to_tfidf_vectors(_count_ngrams(chunk["text"])[0], idf)
                for chunk in chunks
            ]
            centroids = _spherical_kmeans(np.concatenate(vectors), num_clusters)
            yield {
                "lang": group["lang"][: len(centroids)],
                "centroid": from_matrix(centroids),
            }

    return map_groups(
        sample_df, ["lang"], fit_batch, "lang string, centroid array<float>"
    )


def _spherical_kmeans(
    vectors: np.ndarray, num_clusters: int, max_iterations: int = 20
) -> np.ndarray:
    """Fit up to ``num_clusters`` unit centroids, reassigning members of small outlier clusters."""
    min_cluster_size = max(1, len(vectors) // (10 * num_clusters))
    labels = np.arange(len(vectors)) % num_clusters
    for _ in range(max_iterations):
        active_clusters = np.flatnonzero(np.bincount(labels) >= min_cluster_size)
        centroids = normalize_rows(
            (labels == active_clusters[:, None]).astype(np.float32) @ vectors
        )
        prev_labels = labels
        labels = (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(prev_labels, labels):
            break
    return centroids


def _compute_baseline_cosines(
    labeled_df: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Return the mean cosine of correctly classified texts per language and length bucket.

    A bucket with too few texts inherits the value of the shorter buckets, which favors acceptance.
    """
    predictions_df = labeled_df.select(
        "lang", predict_language(F.col("text"), model).alias("verdict")
    )
    length_bucket = F.least(
        F.floor(F.log2("verdict.n_letters")), F.lit(NUM_LENGTH_BUCKETS - 1)
    )
    cosine = F.when(F.col("verdict.lang_pred") == F.col("lang"), F.col("verdict.score"))
    # Decimal sums are order-independent, so the thresholds do not depend on the partitioning.
    means_df = predictions_df.groupBy("lang", length_bucket).agg(
        F.avg(cosine.cast("decimal(7, 6)")), F.count(cosine).alias("texts")
    )
    baselines = np.zeros_like(model.least_cosine)
    for lang, bucket, mean, _ in means_df.where(
        F.col("texts") >= _MIN_TEXTS_PER_BUCKET
    ).collect():
        baselines[model.languages.index(lang), bucket] = mean
    return np.maximum.accumulate(baselines, axis=1)


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    ngram_counts, letter_counts = _count_ngrams(texts)
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    rejected = letter_counts == 0
    valid_indices = np.flatnonzero(letter_counts)
    if model.languages:
        cosines = (
            _to_tfidf_vectors(ngram_counts, model.idf)[valid_indices]
            @ model.centroids.T
        )
        lang_indices = model.centroid_language[cosines.argmax(axis=1)]
        buckets = np.minimum(
            np.log2(letter_counts[valid_indices]).astype(np.intp),
            NUM_LENGTH_BUCKETS - 1,
        )
        labels[valid_indices] = np.array(model.languages, object)[lang_indices]
        scores[valid_indices] = cosines.max(axis=1).clip(0, 1)
        rejected[valid_indices] = (
            scores[valid_indices] < model.least_cosine[lang_indices, buckets]
        )
    fields = [pa.array(labels, pa.string()), scores, rejected, letter_counts]
    return pa.StructArray.from_arrays(
        fields, ["lang_pred", "score", "rejected", "n_letters"]
    )


def _to_tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return normalize_rows(np.log1p(counts, dtype=np.float32) * idf)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed lowercase n-gram counts and the letter count of each text.

    Everything between two words is collapsed to one space, so markup and digits carry no weight.
    """
    characters = Characters.of([f" {text} " for text in texts.to_pylist()])
    symbols = characters.mapped(_encode_character, np.uint32)
    letter_counts = row_sums(symbols & 1, characters.offsets)
    keep_mask = symbols > 0
    keep_mask[1:] |= symbols[:-1] > 0
    keep_mask[characters.offsets[:-1]] = True
    symbols = symbols[keep_mask]
    row_indices = counts_to_row_indices(row_sums(keep_mask, characters.offsets))

    ngram_indices = []
    hashes = np.zeros(len(symbols), np.uint32)
    row_offsets = row_indices * NUM_FEATURES
    for end_offset in range(MAX_NGRAM_LENGTH):
        ends = slice(end_offset, None)
        starts = slice(len(symbols[ends]))
        hashes = (hashes[starts] + symbols[ends] + 1) * _NGRAM_MULTIPLIER
        flat_indices = row_offsets[starts] + (hashes >> (32 - FEATURE_BITS))
        ngram_indices.append(flat_indices[row_indices[starts] == row_indices[ends]])
    counts = np.bincount(
        np.concatenate(ngram_indices), minlength=len(texts) * NUM_FEATURES
    )
    return counts.reshape(-1, NUM_FEATURES), letter_counts


def _encode_character(character: str) -> int:
    """Return an odd code for a letter, an even code for a combining mark, and 0 otherwise."""
    if character.isalpha():
        return 2 * ord(character.lower()[0]) + 1
    return 2 * ord(character) if unicodedata.category(character).startswith("M") else 0

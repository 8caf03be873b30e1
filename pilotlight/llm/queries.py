"""Run the corpus operators with their production settings on a directory of tables.

The directory contains ``documents``, ``labels`` and ``embeddings``, each as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.llm.language import fit_languages, identify_languages
from pilotlight.llm.mixing import (
    CorpusStats,
    MixConfig,
    compute_corpus_stats,
    assign_weights_round_robin,
    allocate_document_words,
)
from pilotlight.llm.near_dedup import near_duplicate_classes
from pilotlight.llm.packing import pack
from pilotlight.llm.quality import fit_quality, quality_score, text_statistics
from pilotlight.llm.range_join import link_embeddings
from pilotlight.llm.secret_examples import generate_synthetic_findings
from pilotlight.llm.secret_scan import find_secrets, fit_secret_model
from pilotlight.llm.substring_dedup import remove_repeated_passages
from pilotlight.llm.suffix_dedup import remove_repeated_bytes
from pilotlight.llm.tokens import tokenize_and_split, resolve_tokenizer_path
from pilotlight.workspace import stage_as_parquet

# Dropping a good document costs more than keeping a bad one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", "lang", _is_held_out(3, 1)
    )
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).drop("text", "lang")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of four fifths and holding out the rest."""
    statistics = text_statistics(F.col("text")).alias("statistics")
    docs = stage_as_parquet(
        read_table(spark, data_dir).select("doc_id", _is_held_out(5, 0), statistics)
    )
    labels = (
        read_table(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    )
    model = fit_quality(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    scored = docs.withColumn("score", quality_score(F.col("statistics"), model)).drop(
        "statistics"
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document by dropping 20-word passages that occurred earlier."""
    return remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by dropping 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return near_duplicate_classes(read_table(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document chunk."""
    return build_packing_plan(read_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    stats = compute_corpus_stats(read_table(spark, data_dir))
    return allocate_document_words(stats, build_standard_mix(stats))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate secret's location and classification, omitting the text to avoid leaks."""
    findings = find_secrets(
        read_table(spark, data_dir),
        fit_secret_model(generate_synthetic_findings(spark)),
    )
    return findings.select("doc_id", "start", "length", "score", "is_secret")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each embedding to those with the same label and a cosine similarity of at least 0.93."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents with the standard tokenizer, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, word_by_word=True
    )
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_standard_mix(stats: CorpusStats) -> MixConfig:
    """Build a mix with round-robin weights 3, 1 and 2, 150% of the corpus size and at most two epochs."""
    return MixConfig(
        assign_weights_round_robin(stats, 3, 1, 2), share=1.5, max_repeats=2
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold by a checksum of their id. Null ids are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold).alias("held_out")

"""Five-stage pipeline from a directory's raw ``documents`` table to packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the ``documents`` schema, including extra columns. Null ids, languages and sources pass
through, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.llm.language import fit_languages, predict_language
from pilotlight.llm.mixing import mix_documents, compute_corpus_stats
from pilotlight.llm.near_dedup import drop_near_duplicates
from pilotlight.llm.queries import build_packing_plan, read_table, build_standard_mix
from pilotlight.llm.secret_examples import generate_synthetic_findings
from pilotlight.llm.secret_scan import fit_secret_model, redact_secrets
from pilotlight.workspace import stage_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or fits no language labelled in ``docs``."""
    return docs.where(~predict_language(F.col("text"), fit_languages(docs))["rejected"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest id."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No documents are dropped."""
    redacted = redact_secrets(
        docs, fit_secret_model(generate_synthetic_findings(spark))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document ids."""
    corpus_stats = compute_corpus_stats(docs)
    return mix_documents(docs, corpus_stats, build_standard_mix(corpus_stats))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including repeated rows, into 2048-token sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, staging each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs

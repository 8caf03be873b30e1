"""Document key, tokenization and hashing helpers shared by all corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ("id_order", "id_tiebreak")

_MAX_ID = 2**63 - 1


def key_columns(*content: Column | str) -> list[Column]:
    """Build the two non-null ``DOCUMENT_KEY`` columns, which tolerate null or duplicate IDs.

    They sort by ``doc_id`` with nulls last. A hash of ``content`` breaks ties between equal IDs.
    """
    id_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [
        id_order.alias(DOCUMENT_KEY[0]),
        F.xxhash64("doc_id", *content).alias(DOCUMENT_KEY[1]),
    ]


def select_one_per_key(
    docs_df: DataFrame,
    keys_df: DataFrame,
    *extra_columns: Column | str,
    content: Sequence[str] = ("text",)
) -> DataFrame:
    """Return one full document row per ``DOCUMENT_KEY`` in ``keys_df``, plus its ``extra_columns``.

    Rows are packed into a struct to avoid column name collisions. Exact duplicates are reduced to
    one per task before the shuffle, and the other columns break ties to keep reruns deterministic.
    """
    keyed_df = docs_df.select(*key_columns(*content), F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields(*content))
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(tiebreaker)
    )
    deduplicated_df = keyed_df.withColumn("place", row_number).where(
        F.col("place") == 1
    )
    return deduplicated_df.join(keys_df, list(DOCUMENT_KEY)).select(
        "row.*", *extra_columns
    )


def words(text: Column | str) -> Column:
    """Tokenize text on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text, used to detect exact duplicates."""
    return F.unhex(F.sha2(text, 256))


def deterministic_random(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)

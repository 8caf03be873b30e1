"""Document fingerprinting by consistent weighted sampling, using only built-in Spark functions.

The method is from Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
For each sample and term of weight ``w``, ``r`` and ``c`` are drawn from Gamma(2, 1) and ``beta``
from Uniform(0, 1), all seeded by the term's hash. The term's step is
``t = floor(ln(w) / r + beta)`` and its rank is ``c / exp(r (t - beta + 1))``. Two texts have the
same minimum rank with probability equal to their generalized Jaccard similarity,
``sum(min(w, w')) / sum(max(w, w'))``. A rank depends only on the term and step, so it identifies
that pair.
"""

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotlight.llm.documents import words

HEX_DIGITS_PER_SAMPLE = 4

# A text's minimum rank is exponentially distributed, with its total weight as the rate. It exceeds
# this multiple of its mean twice in a billion samples, far less often than four hex digits collide.
# The logarithms can therefore be skipped for terms whose rank is guaranteed to exceed the cutoff.
_RANK_CUTOFF = 20


def compute_fingerprints(
    docs_df: DataFrame, *keep_columns: str, samples: int = 64, seed: int = 0
) -> DataFrame:
    """Return ``keep_columns`` (default ``doc_id``) and the ``fingerprint`` of each row's ``text``.

    Terms are words, weighted by frequency. A fingerprint is a hex string that depends only on the
    text, ``samples`` and ``seed``; all null and blank texts share one fingerprint. Terms are
    aggregated map-side, so only each document's samples are shuffled.
    """
    terms_df = _count_term_frequencies(
        docs_df.select(F.struct(*keep_columns or ["doc_id"]).alias("kept"), "text")
    )
    rng = random.Random(seed)
    min_ranks = [
        F.expr(f"min({_build_rank_sql(rng)})").alias(f"rank_{i}")
        for i in range(samples)
    ]
    samples_df = terms_df.groupBy("kept", "text_hash").agg(
        F.count_if("is_first").alias("rows"), *min_ranks
    )
    hex_digits = F.transform(F.array(*samples_df.columns[-samples:]), _rank_to_hex)
    fingerprints_df = samples_df.select(
        "kept", "rows", F.lower(F.array_join(hex_digits, "")).alias("fingerprint")
    )
    duplicate_index = F.explode(F.sequence(F.lit(1), "rows"))
    return fingerprints_df.withColumn("repeat", duplicate_index).select(
        "kept.*", "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    sample_pattern = F.lit("." * HEX_DIGITS_PER_SAMPLE)
    matches = F.zip_with(
        *(
            F.regexp_extract_all(fingerprint, sample_pattern, 0)
            for fingerprint in (left, right)
        ),
        lambda a, b: a == b,
    )
    return F.array_size(F.array_remove(matches, False)) / F.array_size(matches)


def _count_term_frequencies(docs_df: DataFrame) -> DataFrame:
    """Return a row per distinct word of each text, counted by an in-row sort to avoid a shuffle."""
    hashes = F.sort_array(F.transform(words("text"), lambda word: F.xxhash64(word)))
    hashed_df = docs_df.select(
        "kept", F.xxhash64("text").alias("text_hash"), hashes.alias("hashes")
    )
    hashes, word_count = F.col("hashes"), F.size("hashes")
    run_ends = F.transform(
        hashes, lambda term, i: F.when(~term.eqNullSafe(F.get(hashes, i + 1)), i)
    )
    # Use an outer explode so that blank texts still produce a row.
    runs_df = hashed_df.withColumn("lasts", F.array_compact(run_ends)).select(
        "*", F.posexplode_outer("lasts").alias("run", "last")
    )
    weight = F.col("last") - F.coalesce(F.get("lasts", F.col("run") - 1), F.lit(-1))
    return runs_df.select(
        "kept",
        "text_hash",
        (F.coalesce("run", F.lit(0)) == 0).alias("is_first"),
        F.get(hashes, "last").alias("term"),
        F.log(weight).alias("log_weight"),
        (weight / word_count * _RANK_CUTOFF).alias("reach"),
    )


def _build_rank_sql(rng: random.Random) -> str:
    """Build SQL for a term's rank in one sample; it is null if its lower bound exceeds the cutoff.

    With ``r = -ln(p)`` and ``c = -ln(q)``, where ``p`` and ``q`` are each the product of two
    uniform variates, the rank is at least ``p (1 - q) / w``.
    """
    (u, v), (x, y), (beta, _) = (
        _build_uniform_pair_sql(rng.getrandbits(63)) for _ in range(3)
    )
    p, q = f"({u} * {v})", f"({x} * {y})"
    step = f"if(log_weight = 0, 0, floor({beta} - log_weight / ln({p})))"
    return f"if({p} * (1 - {q}) < reach, -ln({q}) * exp(ln({p}) * ({step} - {beta} + 1)), null)"


def _build_uniform_pair_sql(salt: int) -> list[str]:
    bits = f"xxhash64(term ^ {salt}L)"
    halves = f"shiftrightunsigned({bits}, 32)", f"({bits} & {2**32 - 1}L)"
    return [f"(({half} + 0.5D) * {2.0**-32}D)" for half in halves]


def _rank_to_hex(rank: Column) -> Column:
    bits = F.xxhash64(rank).bitwiseAND(16**HEX_DIGITS_PER_SAMPLE - 1)
    return F.lpad(F.hex(bits), HEX_DIGITS_PER_SAMPLE, "0")

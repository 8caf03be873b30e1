"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in Spark functions.

Each source's documents are shuffled with a seed and concatenated into a repeating word stream,
which is split into fixed-size blocks. Blocks are apportioned like seats: the next one comes from
the source with the highest quotient ``target / (2 * seats + 1)``. A shard is a contiguous range of
blocks, so every shard has the target proportions and rounding errors do not accumulate.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.functions.constants import array_literal
from pilotlight.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    select_one_per_key,
    words,
)
from pilotlight.operators.running import sum_before, with_running_aggregates
from pilotlight.workspace import stage_as_parquet

# The source plan is sent to every task, so its size is limited.
MAX_SOURCES = 100_000

_CONTENT_COLUMNS = ("text", "source")
_SOURCE_PLAN_SCHEMA = "array<struct<number int, source string, source_size long, target double, supply long>>"

Source = str | None


@dataclass(frozen=True)
class CorpusStats:
    """Word counts per document and per source. Null is treated as a source of its own."""

    documents: DataFrame
    sizes: dict[Source, int]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus size, using no word over ``max_repeats`` times."""

    weights: Mapping[Source, float]
    share: float = 1.0
    max_repeats: int = 1
    block_words: int = 16
    shard_blocks: int = 65_536
    seed: int = 0


def compute_corpus_stats(docs: DataFrame) -> CorpusStats:
    """Count the words in ``text`` in one pass. Sources are sorted by code point, nulls last."""
    size = F.size(words("text")).cast("long").alias("size")
    source = F.col("source").cast("string")
    doc_sizes = stage_as_parquet(
        docs.select("doc_id", *key_columns(*_CONTENT_COLUMNS), source, size)
    )
    totals = doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; mix groups of them instead"
        )
    return CorpusStats(
        doc_sizes, dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))
    )


def assign_weights_round_robin(
    stats: CorpusStats, *weights: float
) -> dict[Source, float]:
    """Assign ``weights`` to the sources in order, cycling through them as needed."""
    return dict(zip(stats.sizes, cycle(weights)))


def compute_source_targets(
    sizes: Mapping[Source, int], config: MixConfig
) -> dict[Source, float]:
    """Return each source's target word count, redistributing any shortfall to the rest by weight."""
    weights = {
        name: Fraction(config.weights[name])
        for name in sizes
        if config.weights.get(name, 0) > 0
    }
    remaining_words = Fraction(config.share) * sum(sizes.values())
    remaining_weight = sum(weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for name in sorted(weights, key=lambda name: sizes[name] / weights[name]):
        target = min(
            remaining_words * weights[name] / remaining_weight,
            config.max_repeats * sizes[name],
        )
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - weights[name]
        targets[name] = float(target)
    return targets


def compute_shard_quotas(stats: CorpusStats, config: MixConfig) -> DataFrame:
    """Return the ``first_block`` and number of ``blocks`` for each ``shard`` and ``source``."""
    spark = stats.documents.sparkSession
    total_blocks = _count_total_blocks(stats, config)
    boundaries = spark.range(-(-total_blocks // config.shard_blocks) + 1).select(
        F.col("id").alias("shard"),
        F.least(F.col("id") * config.shard_blocks, F.lit(total_blocks)).alias("house"),
    )
    starts = _apportion_blocks(boundaries, _build_source_plan(stats, config))
    ends = starts.select(
        (F.col("shard") - 1).alias("shard"), "number", F.col("seats").alias("end")
    )
    return starts.join(ends, ["shard", "number"]).select(
        "shard",
        "source",
        F.col("seats").alias("first_block"),
        (F.col("end") - F.col("seats")).alias("blocks"),
    )


def allocate_document_words(stats: CorpusStats, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target`` and words ``taken``.

    Each source's total is within about one block of its target, and at most one of its documents
    is partially sampled. Unweighted sources and null or blank texts contribute nothing. Duplicate
    rows count separately. The result does not depend on the order or partitioning of the input.
    """
    return _compute_document_offsets(stats, config).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def build_shard_excerpts(stats: CorpusStats, config: MixConfig) -> DataFrame:
    """Return each ``shard``'s excerpts: ``n_words`` from ``first_word``, per document and ``epoch``."""
    epoch = F.explode(F.sequence(F.lit(0), F.expr("(taken - 1) div size")))
    doc_epochs = (
        _compute_document_offsets(stats, config)
        .where(F.col("taken") > 0)
        .withColumn("epoch", epoch)
    )
    begin = F.col("start") + F.col("epoch") * F.col("source_size")
    doc_epochs = doc_epochs.withColumns({"begin": begin, "end": begin + F.col("size")})

    quotas = _with_source_plan(
        compute_shard_quotas(stats, config).where(F.col("blocks") > 0), stats, config
    )
    low = F.col("first_block") * config.block_words
    high = F.least(low + F.col("blocks") * config.block_words, "source_taken")
    quotas = quotas.withColumns({"low": low, "high": high})

    # Range join on offsets in each source's word stream, using bins about one quota wide.
    num_shards = max(1, _count_total_blocks(stats, config) // config.shard_blocks)
    bin_width = F.ceil(F.col("source_taken") / num_shards)
    joined = _explode_range_bins(doc_epochs, "begin", "end", bin_width).join(
        _explode_range_bins(quotas, "low", "high", bin_width).select(
            "number", "cell", "shard", "low", "high"
        ),
        ["number", "cell"],
    )
    start = F.greatest("begin", "low")
    end = F.least("end", "high")
    return joined.where(
        (start < end) & (_integer_divide(start, bin_width) == F.col("cell"))
    ).select(
        "shard",
        "source",
        "doc_id",
        "epoch",
        (start - F.col("begin")).alias("first_word"),
        (end - start).alias("n_words"),
    )


def mix_documents(docs: DataFrame, stats: CorpusStats, config: MixConfig) -> DataFrame:
    """Return the mix as full rows of ``docs``, repeated as often as sampled, with ids unchanged.

    A source's partially sampled document is rounded up if at least half of it is sampled.
    """
    num_copies = F.round(F.try_divide("taken", "size")).cast("long")
    counts = (
        _compute_document_offsets(stats, config)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum(num_copies).alias("times"))
    )
    repeats = F.explode(F.sequence(F.lit(1), "times"))
    repeated_keys = counts.where(F.col("times") > 0).select(*DOCUMENT_KEY, repeats)
    return select_one_per_key(docs, repeated_keys, content=_CONTENT_COLUMNS)


def _count_total_blocks(stats: CorpusStats, config: MixConfig) -> int:
    return round(
        sum(compute_source_targets(stats.sizes, config).values()) / config.block_words
    )


def _build_source_plan(stats: CorpusStats, config: MixConfig) -> list[dict]:
    return [
        {
            "number": index,
            "source": name,
            "source_size": stats.sizes[name],
            "target": target,
            "supply": stats.sizes[name] * config.max_repeats,
        }
        for index, (name, target) in enumerate(
            compute_source_targets(stats.sizes, config).items()
        )
    ]


def _apportion_blocks(block_totals: DataFrame, plan: list[dict]) -> DataFrame:
    """Count each source's blocks (``seats``) among the first ``house``; ties go to the earlier source.

    Picking the highest quotients is equivalent to rounding each source's share of some total
    within ``len(plan) / 2`` of ``house``. Blocks below that range are guaranteed and those above it
    are excluded, so only the few quotients inside it are ranked, however large ``house`` is.
    """
    share = F.col("target") / (sum(source["target"] for source in plan) or 1)
    margin = len(plan) / 2
    min_blocks = F.greatest(F.floor(share * (F.col("house") - margin)), F.lit(0))
    bounds = block_totals.select(
        "*", F.inline(array_literal(plan, _SOURCE_PLAN_SCHEMA))
    ).withColumn("safe", min_blocks)
    candidate_counts = F.sequence("safe", F.ceil(share * (F.col("house") + margin)))
    quotients = bounds.withColumn("held", F.explode(candidate_counts))

    window = Window.partitionBy("house")
    quotient = F.col("target") / (2 * F.col("held") + 1)
    total_guaranteed = F.sum(
        F.when(F.col("held") == F.col("safe"), F.col("safe"))
    ).over(window)
    rank = F.row_number().over(window.orderBy(quotient.desc(), "number"))
    ranked = quotients.withColumn("wins", total_guaranteed + rank <= F.col("house"))
    allocations = ranked.groupBy(*bounds.columns).agg(F.count_if("wins").alias("won"))
    return allocations.withColumn("seats", F.col("safe") + F.col("won"))


def _with_source_plan(
    df: DataFrame, stats: CorpusStats, config: MixConfig
) -> DataFrame:
    """Join each row to its source's plan and ``source_taken``, its word count across all shards."""
    total_blocks = _count_total_blocks(stats, config)
    total_df = df.sparkSession.range(
        total_blocks, total_blocks + 1, numPartitions=1
    ).toDF("house")
    sources = _apportion_blocks(total_df, _build_source_plan(stats, config)).select(
        F.col("source").alias("name"),
        "number",
        "source_size",
        "target",
        F.least(F.col("seats") * config.block_words, "supply").alias("source_taken"),
    )
    return df.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")


def _compute_document_offsets(stats: CorpusStats, config: MixConfig) -> DataFrame:
    """Compute each document's ``start`` offset in its source's word stream and its words ``taken``."""
    hashed = _with_source_plan(stats.documents, stats, config).withColumn(
        "draw", F.xxhash64(*DOCUMENT_KEY, F.lit(config.seed))
    )
    offsets = with_running_aggregates(
        hashed, ["number"], ["draw", *DOCUMENT_KEY], start=sum_before(F.col("size"))
    )
    offsets = offsets.fillna({"start": 0})
    epoch_size = F.greatest("source_size", F.lit(1))
    remaining_words = F.col("source_taken") % epoch_size - F.col("start")
    partial_epoch_words = F.least(F.greatest(remaining_words, F.lit(0)), "size")
    full_epochs = _integer_divide(F.col("source_taken"), epoch_size)
    return offsets.withColumn(
        "taken", full_epochs * F.col("size") + partial_epoch_words
    )


def _explode_range_bins(
    ranges: DataFrame, start_col: str, end_col: str, bin_width: Column
) -> DataFrame:
    bins = F.sequence(
        _integer_divide(F.col(start_col), bin_width),
        _integer_divide(F.col(end_col) - 1, bin_width),
    )
    return ranges.where(F.col(start_col) < F.col(end_col)).withColumn(
        "cell", F.explode(bins)
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)

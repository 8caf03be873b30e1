"""Recover meter ids in the wide export that were mangled by a spreadsheet.

Two rows are adjacent if one closes at the time and index at which the other opens. Any number of
rows can share this (time, index) junction, so rows are joined to junctions, never to each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotlight.functions.identifiers import is_mangled, names_one_meter
from pilotlight.operators.components import connected_components
from pilotlight.operators.dedup import last_per_key
from pilotlight.operators.joins import semi_join, salted_lookup, with_group_aggregate
from pilotlight.operators.periods import CLOSING_INDEX, OPENING_INDEX, ROW_ID
from pilotlight.schema import END, METER, START
from pilotlight.workspace import checkpoint

# An endpoint with more meters than this is a hot key and is split into buckets of about this size.
HOT_KEY_THRESHOLD = 64

_ENDPOINT_KEY = ["junction", "closes"]


def recover_mangled_ids(periods: DataFrame) -> DataFrame:
    """Return each mangled row with its chain of adjacent mangled rows and its recovered meter id.

    A chain is recovered if its adjacent intact rows belong to exactly one meter.
    """
    endpoints = checkpoint(
        _explode_period_endpoints(periods.where(is_mangled(F.col(METER))), ROW_ID)
    )
    chains = checkpoint(_assign_chain_ids(endpoints))

    lookup_keys = (
        endpoints.join(chains, ROW_ID)
        .withColumn("closes", ~F.col("closes"))
        .drop(ROW_ID)
        .dropna()
    )
    intact = _explode_period_endpoints(
        periods.where(names_one_meter(F.col(METER))), METER
    )
    matching_intact = checkpoint(semi_join(intact, endpoints, ["junction"]).distinct())
    candidates = _find_candidate_meters(lookup_keys.distinct(), matching_intact)

    with_chain_size = with_group_aggregate(
        chains, ["chain_id"], "chain_rows", F.sum, F.lit(1)
    )
    return salted_lookup(with_chain_size, candidates, ["chain_id"]).select(
        ROW_ID,
        "chain_id",
        "chain_rows",
        F.zeroifnull("meter_count").alias("candidate_count"),
        F.when(F.col("meter_count") == 1, F.col("candidate")).alias("recovered_pce"),
    )


def _explode_period_endpoints(periods: DataFrame, label: str) -> DataFrame:
    """Emit two endpoints per period, with a ``junction`` (null if incomplete) and ``closes`` flag."""

    def build_endpoint(time_col: str, index_col: str, closes: bool) -> Column:
        key = F.struct(F.col(time_col).alias("time"), F.col(index_col).alias("index"))
        junction = F.when(
            F.col(time_col).isNotNull() & F.col(index_col).isNotNull(), key
        )
        return F.struct(junction.alias("junction"), F.lit(closes).alias("closes"))

    endpoints = F.array(
        build_endpoint(START, OPENING_INDEX, False),
        build_endpoint(END, CLOSING_INDEX, True),
    )
    return periods.select(label, F.inline(endpoints))


def _assign_chain_ids(endpoints: DataFrame) -> DataFrame:
    """Assign each row a ``chain_id``, the minimum row id in its connected component.

    Each junction with both opening and closing rows is a graph node, identified by its minimum row
    id (``anchor``). Rows are the edges between these nodes, so duplicate rows yield a single edge.
    """
    anchor = F.when(F.min("closes") != F.max("closes"), F.min(ROW_ID))
    anchors = endpoints.dropna().groupBy("junction").agg(anchor.alias("anchor"))
    per_row = salted_lookup(endpoints, anchors, ["junction"]).groupBy(ROW_ID)
    edges = checkpoint(
        per_row.agg(F.min("anchor").alias("node"), F.max("anchor").alias("other"))
    )
    components = connected_components(edges.select("node", "other").dropna())
    chain_id = F.coalesce("component", "node", ROW_ID).alias("chain_id")
    return salted_lookup(edges, components, ["node"]).select(ROW_ID, chain_id)


def _find_candidate_meters(lookup_keys: DataFrame, intact: DataFrame) -> DataFrame:
    """Return each chain's distinct ``meter_count`` over its matched endpoints and one ``candidate``.

    Joining on a hot key, such as index 0 on a day when many dials were replaced, would pair every
    chain with every meter. A chain's largest endpoint therefore contributes only its count, and the
    other endpoints add the meters missing from it. Among chains with the same hot keys, only one
    representative (``model``) is joined to those keys' meters.
    """
    endpoint_stats = intact.groupBy(*_ENDPOINT_KEY).agg(
        F.count("*").alias("meter_count"), F.min(METER).alias("candidate")
    )
    matches = checkpoint(
        salted_lookup(lookup_keys, endpoint_stats, _ENDPOINT_KEY).dropna()
    )
    largest = last_per_key(matches, ["chain_id"], ["meter_count"])
    remaining = matches.join(largest, ["chain_id", *_ENDPOINT_KEY], "left_anti")
    is_hot_key = F.col("meter_count") > HOT_KEY_THRESHOLD

    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), *_ENDPOINT_KEY)) for seed in range(2))
    fingerprints = (
        remaining.where(is_hot_key)
        .groupBy("chain_id")
        .agg(F.array(*hashes).alias("crowds"))
    )
    hot_chains = largest.join(fingerprints, "chain_id")
    representatives = with_group_aggregate(
        hot_chains, [*_ENDPOINT_KEY, "crowds"], "model", F.min, F.col("chain_id")
    )
    chains = largest.join(
        representatives.select("chain_id", "model"), "chain_id", "left"
    )
    chains = checkpoint(chains.withColumn("model", F.coalesce("model", "chain_id")))

    is_representative = F.col("chain_id") == F.col("model")
    probes = salted_lookup(remaining, chains.select("chain_id", "model"), ["chain_id"])
    per_meter = _with_meters(
        probes.where(is_representative | ~is_hot_key), intact
    ).groupBy("chain_id", METER)
    candidates = salted_lookup(
        per_meter.agg(F.max(is_hot_key).alias("is_shared")), chains, ["chain_id"]
    )
    extra_meters = checkpoint(
        candidates.join(intact, [*_ENDPOINT_KEY, METER], "left_anti")
    )

    shared_meters = extra_meters.where("is_shared").select("model", METER)
    unshared_counts = (
        extra_meters.join(shared_meters, ["model", METER], "left_anti")
        .groupBy("chain_id")
        .count()
    )
    shared_counts = shared_meters.groupBy("model").agg(F.count("*").alias("shared"))
    counts = salted_lookup(chains, shared_counts, ["model"]).join(
        unshared_counts, "chain_id", "left"
    )
    meter_count = F.col("meter_count") + F.zeroifnull("shared") + F.zeroifnull("count")
    return counts.select("chain_id", meter_count.alias("meter_count"), "candidate")


def _with_meters(visits: DataFrame, intact: DataFrame) -> DataFrame:
    """Join ``visits`` to each endpoint's meters, spreading both sides of a hot key across tasks."""
    num_buckets = F.ceil(F.col("meter_count") / HOT_KEY_THRESHOLD)
    with_count = with_group_aggregate(
        intact, _ENDPOINT_KEY, "meter_count", F.sum, F.lit(1)
    )
    bucket_id = F.pmod(F.xxhash64(METER), num_buckets).alias("list_no")
    buckets = with_count.groupBy(*_ENDPOINT_KEY, bucket_id).agg(
        F.collect_list(METER).alias("meters")
    )
    all_bucket_ids = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    replicated = checkpoint(visits.withColumn("list_no", all_bucket_ids))
    return salted_lookup(replicated, buckets, [*_ENDPOINT_KEY, "list_no"]).withColumn(
        METER, F.explode("meters")
    )

"""The operators that split large groups, each against a plain loop."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pilotlight.analytics import id_recovery
from pilotlight.operators import joins
from pilotlight.operators.components import connected_components
from pilotlight.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from pilotlight.operators.spans import aggregate_event_spans, sessionize_spans
from pilotlight.operators.throttle import throttle
from pilotlight.session import session_settings
from pilotlight.workspace import measured_checkpoint
from tests.compare import (
    count_size_estimate_digits,
    sort_rows,
    get_physical_plan,
    to_sorted_tuples,
)
from tests.rows import at, frame, make_periods_df

# Settings under which small test data is partitioned as large data would be.
LARGE_DATASET_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_max_partition_fraction(rows):
    """The share of all rows that the fullest partition of a result holds."""
    sizes = Counter(
        row[-1]
        for row in to_sorted_tuples(rows.withColumn("task", F.spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize(
    "key, names",
    [
        (["name"], ["hot"] * 8 + [None] * 3 + list("abé")),
        (["name"], [str(number) for number in range(900)]),
        ([], ["any"]),
    ],
    ids=["hot keys", "small keys", "whole table"],
)
def test_running_values_equal_a_loop(spark, key, names):
    rng = random.Random(1)
    given = [
        (
            rng.choice(names),
            at(rng.choice([0, 0, rng.random()])),
            tie,
            rng.choice([None, tie % 97]),
        )
        for tie in range(2500)
    ]
    groups, expected = defaultdict(list), []
    for row in sorted(given, key=lambda row: row[1:3]):
        groups[row[0]].append(row)
    for group in groups.values():
        values = [row[3] for row in group]
        for place, row in enumerate(group):
            before = [value for value in values[:place] if value is not None]
            after = [value for value in values[place + 1 :] if value is not None]
            total = sum(before) if before else None
            expected.append(
                (*row, total, max(before, default=None), min(after, default=None))
            )

    rows = frame(spark, given, "name string, time timestamp, tie int, v int")
    value = F.col("v")
    columns = {
        "total": sum_before(value),
        "most": max_before(value),
        "least": min_after(value),
    }
    with session_settings(spark, LARGE_DATASET_CONF):
        found = with_running_aggregates(rows, key, ["time", "tie"], **columns)
        assert to_sorted_tuples(found) == sort_rows(expected)
        assert get_max_partition_fraction(found) < 0.3


@pytest.mark.parametrize("count", [0, 1, 3])
def test_running_values_of_tiny_tables(spark, count):
    found = with_running_aggregates(
        spark.range(count), [], ["id"], ahead=sum_before(F.lit(1))
    )
    assert to_sorted_tuples(found) == [(place, place or None) for place in range(count)]


@pytest.fixture
def skewed(spark):
    keys = ["hot"] * 600 + [None] * 300 + [str(number) for number in range(100)]
    return keys, frame(spark, zip(keys, range(len(keys))), "key string, place int")


@pytest.mark.parametrize("limit, is_broadcast", [(10**6, True), (10, False)])
def test_lookup_broadcasts_only_what_fits(spark, skewed, limit, is_broadcast):
    (keys, rows), known = skewed, {"hot": 1, "7": 2, "unused": 3}
    with session_settings(spark, LARGE_DATASET_CONF):
        found = joins.lookup_join(
            rows, frame(spark, known.items(), "key string, v int"), ["key"], limit
        )
        assert to_sorted_tuples(found) == sort_rows(
            (key, i, known.get(key)) for i, key in enumerate(keys)
        )
        assert ("Broadcast" in get_physical_plan(found)) == is_broadcast
        assert is_broadcast or get_max_partition_fraction(found) < 0.33


def test_matching_and_other_rows_make_up_the_table(spark, skewed):
    others = frame(spark, [("hot",), ("hot",), (None,)], "key string")
    assert joins.semi_join(skewed[1], others, ["key"]).count() == 600
    assert joins.anti_join(skewed[1], others, ["key"]).count() == 400


def test_group_value_reaches_every_row(skewed):
    (keys, rows), sizes = skewed, Counter(skewed[0])
    found = joins.with_group_aggregate(rows.dropna(), ["key"], "size", F.sum, F.lit(1))
    assert to_sorted_tuples(found) == sort_rows(
        (key, i, sizes[key]) for i, key in enumerate(keys) if key
    )


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    path = rng.sample(range(-100, 200), 300)
    star = [(1500, leaf) for leaf in range(1000, 1300)]
    tangle = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges = [*zip(path, path[1:]), *star, *star, *tangle, (5000, 5000)]

    parent = {}

    def root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for one, other in edges:
        low, high = sorted((root(one), root(other)))
        parent[high] = low
    expected = [(node, root(node)) for node in parent if root(node) != node]
    assert to_sorted_tuples(
        connected_components(frame(spark, edges, "a long, b long"))
    ) == sort_rows(expected)


@pytest.mark.parametrize("wait", [1, 7, 50, 10**6])
def test_throttle_equals_a_loop(spark, wait):
    rng = random.Random(wait)
    instants = {
        "dense": range(-300, 2500),
        "random": sorted(rng.sample(range(6000), 1500)),
        "sparse": sorted(rng.sample(range(10**5), 60)),
        "on the dot": range(0, 100 * wait, wait),
        "once": [5],
    }
    events = [
        (key, t, -t, rng.randint(1, 3))
        for key, times in instants.items()
        for t in times
    ]

    passed = []
    for key, instant, event_id, count in events:
        last = passed[-1] if passed and passed[-1][0] == key else None
        if last and instant < last[1] + wait:
            last[4] += count
        else:
            passed.append([key, instant, event_id, last[4] if last else 0, count - 1])

    rows = frame(
        spark, events, "key string, instant long, event_id long, event_count long"
    )
    assert to_sorted_tuples(throttle(rows, "key", wait)) == sort_rows(
        map(tuple, passed)
    )


def test_a_storm_of_one_key_is_never_gathered(spark, monkeypatch):
    storm = spark.range(40_000, numPartitions=8).selectExpr(
        "'one' AS key", "id AS instant", "id AS event_id", "1L AS event_count"
    )
    shares = []

    def watched(rows, **metrics):
        assert "collect_list" not in get_physical_plan(rows)
        kept, measured = measured_checkpoint(rows, **metrics)
        shares.append(get_max_partition_fraction(kept))
        return kept, measured

    monkeypatch.setattr("pilotlight.operators.throttle.measured_checkpoint", watched)
    with session_settings(spark, LARGE_DATASET_CONF):
        passed = to_sorted_tuples(throttle(storm, "key", 9_000).select("instant"))
    assert (
        passed == [(instant,) for instant in range(0, 40_000, 9_000)]
        and max(shares) < 0.35
    )


def test_a_long_storm_does_not_inflate_the_size_estimate(spark):
    storm = spark.range(100).selectExpr(
        "'one' AS key", "id AS instant", "id AS event_id", "1L AS event_count"
    )
    passed = throttle(storm, "key", 2)
    assert count_size_estimate_digits(passed) < 200
    assert to_sorted_tuples(passed.select("instant")) == [
        (instant,) for instant in range(0, 100, 2)
    ]


def test_chains_between_two_crowded_junctions_share_one_count(spark, monkeypatch):
    def period(meter, number, opening=0.0, closing=0.0):
        return {
            "num_pce": meter,
            "date_debut_consommation": at(days=number),
            "date_fin_consommation": at(days=number + 1),
            "ard_index_brut_valeur_index": opening,
            "arf_index_brut_valeur_index": closing,
        }

    rows = [period(f"meter {n}", 0) for n in range(300)]
    rows += [period(f"meter {n}", 3) for n in range(200, 400)]
    for middle in map(float, range(1, 151)):
        rows += [period("1E+9", 1, closing=middle), period("1E+9", 2, opening=middle)]
    rows += [
        period(meter, 1, 5.0, closing=1.0)
        for meter in ("meter 0", "meter 399", "another")
    ]

    paired, with_meters = [], id_recovery._with_meters

    def watched(*given):
        paired.append(with_meters(*given))
        return paired[-1]

    monkeypatch.setattr(id_recovery, "_with_meters", watched)
    recovered = id_recovery.recover_mangled_ids(make_periods_df(spark, rows))
    assert to_sorted_tuples(recovered.groupBy("candidate_count").count()) == [
        (400, 298),
        (401, 2),
    ]
    assert paired[0].count() == 203


def test_a_pause_of_exactly_the_gap_continues_a_run(spark):
    seconds = [0, 29, 59, 89.000001, 90, 200]
    events = frame(
        spark, (("a", at(second)) for second in seconds), "key string, time timestamp"
    )
    runs = sessionize_spans(
        aggregate_event_spans(events, ["key"], "time", 30), ["key"], 30
    ).groupBy("run_no")
    assert to_sorted_tuples(runs.agg(F.min("span_start"), F.max("span_end"))) == [
        (0, at(0), at(59)),
        (1, at(89.000001), at(90)),
        (2, at(200), at(200)),
    ]

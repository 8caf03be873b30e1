"""Throttle events to at most one per key within a cooldown period.

Whether an event is emitted depends on the last emitted event, which would normally require a
sequential scan of each key in one task. This module uses pointer jumping instead: each event row
points to the first event after its cooldown. Starting from events known to be emitted, each
iteration follows and doubles the pointers, so a burst lasting ``n`` cooldowns takes ``log2(n)``
iterations regardless of event rate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.operators.joins import salted_lookup
from pilotlight.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from pilotlight.workspace import measured_checkpoint, reset_size_estimate


def throttle(events: DataFrame, key: str, cooldown: int) -> DataFrame:
    """Return the events that occur at least ``cooldown`` after the key's last emitted event.

    ``events`` has one row per key and integer ``instant``, with the first ``event_id`` and the
    total ``event_count`` at that instant. The result has the key, ``instant``, ``event_id`` and
    the number of events suppressed since the previous emitted event (``held_before``) and until
    the next (``held_after``).
    """
    frontier_size = F.count_if(F.col("is_new") & F.col("next").isNotNull())
    linked, metrics = measured_checkpoint(
        _link_next_events(events, key, cooldown), open_ends=frontier_size
    )
    while metrics["open_ends"]:
        jumped = _pointer_jump(reset_size_estimate(linked), key)
        linked, metrics = measured_checkpoint(jumped, open_ends=frontier_size)

    # Emitted events per key are bounded by the time range, so a per-key window is safe here.
    totals = linked.groupBy(key).agg(F.sum("event_count").alias("key_count"))
    rank = F.col("rank")
    window = Window.partitionBy(key).orderBy("instant")
    previous_rank = F.coalesce(F.lag(rank).over(window), F.lit(-1))
    next_rank = F.coalesce(F.lead(rank).over(window), F.col("key_count"))
    return totals.join(linked.where("passes"), key).select(
        key,
        "instant",
        "event_id",
        (rank - previous_rank - 1).alias("held_before"),
        (next_rank - rank - 1).alias("held_after"),
    )


def _link_next_events(events: DataFrame, key: str, cooldown: int) -> DataFrame:
    """Add ``rank``, the ``next`` event after the cooldown, and ``passes`` (known to be emitted).

    A marker row for each cooldown's end is sorted with the events and looks ahead to the next one.
    """
    instant = F.col("instant")
    is_event = F.col("is_event")
    with_markers = events.withColumn("is_event", F.explode(F.lit([True, False])))
    ranked = with_running_aggregates(
        with_markers.withColumn(
            "time", F.when(is_event, instant).otherwise(instant + cooldown)
        ),
        [key],
        ["time", "is_event"],
        rank=sum_before(F.when(~is_event, F.col("event_count"))),
        previous=max_before(F.when(~is_event, instant)),
        next=min_after(F.when(is_event, instant)),
    )
    is_session_start = ~(instant < F.col("previous") + cooldown).eqNullSafe(True)
    return ranked.where(~is_event).select(
        *events.columns,
        F.zeroifnull("rank").alias("rank"),
        "next",
        F.col("next").alias("leap"),
        is_session_start.alias("passes"),
        is_session_start.alias("is_new"),
    )


def _pointer_jump(linked: DataFrame, key: str) -> DataFrame:
    """Mark the ``leap`` target of each emitted event as emitted, then double every pointer."""
    targets = linked.where("passes").select(key, "leap", F.lit(True)).distinct()
    next_pointers = linked.select(key, "instant", "leap").toDF(key, "leap", "further")
    joined = salted_lookup(linked, next_pointers, [key, "leap"]).join(
        targets.toDF(key, "instant", "is_reached"), [key, "instant"], "left"
    )
    is_new = F.col("is_reached").isNotNull() & ~F.col("passes")
    updates = {
        "leap": F.col("further"),
        "passes": F.col("passes") | is_new,
        "is_new": is_new,
    }
    return joined.withColumns(updates).select(linked.columns)

"""Streaming jobs that ingest the reading topic into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pilotlight.functions.delimited import null_if_empty
from pilotlight.functions.identifiers import fits_meter_key
from pilotlight.operators.messages import decode_readings
from pilotlight.schema import (
    ARRIVAL_ORDER,
    END,
    MEASURES,
    METER,
    PERIOD,
    READING_FIELDS,
    START,
)
from pilotlight.sources.tables import MicroBatch, Table, read_or_empty
from pilotlight.sources.topics import Topic
from pilotlight.streaming.runner import StreamRun, apply_watermark
from pilotlight.workspace import cached


def start_topic_recording(
    spark: SparkSession, source: Topic, target: Table, run: StreamRun
) -> StreamingQuery:
    """Archive a topic's raw records to a table, to keep them beyond its retention period."""
    return run.append_to(source.stream(spark, run), target)


def start_reading_landing(
    spark: SparkSession,
    source: Topic,
    target: Table,
    dead_letters: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Append valid readings to ``target``, and all other records to ``dead_letters``.

    Each dead-letter row holds the full record, any decoded fields, and a ``status``: ``empty``,
    ``broken`` (not a JSON object) or ``incomplete`` (missing meter or period start).
    """
    is_valid = F.col("status") == "ok"

    def write_batch(records: DataFrame, batch: MicroBatch) -> None:
        with cached(records):
            dead_letters.append(records.where(~is_valid), batch)
            target.append(
                records.where(is_valid).select(*ARRIVAL_ORDER, *READING_FIELDS), batch
            )

    status = (
        F.when(F.zeroifnull(F.length("payload")) == 0, "empty")
        .when(~F.col("is_object"), "broken")
        .when(
            null_if_empty(F.col(METER)).isNull() | F.col(START).isNull(), "incomplete"
        )
        .otherwise("ok")
    )
    decoded = decode_readings(source.stream(spark, run), well_formed_as="is_object")
    classified = decoded.withColumn("status", status).drop("is_object")
    return run.start(
        classified.withColumn("payload", F.when(~is_valid, F.col("payload"))),
        write_batch,
        target,
    )


def start_reading_dedup(
    spark: SparkSession,
    source: Topic,
    target: Table,
    run: StreamRun,
    lateness: str | None = None,
) -> StreamingQuery:
    """Deduplicate readings across batches, appending each distinct reading once.

    ``lateness`` bounds the state with a watermark: readings that start that long before the latest
    one are evicted from state and ignored on arrival. Unlike ``dropDuplicates``, an aggregation
    combines duplicates before the shuffle, so a producer repeating one message causes no skew.
    """
    readings = decode_readings(source.stream(spark, run)).dropna(subset=[METER, START])
    timestamped = apply_watermark(readings, START, lateness).withColumn(
        "seen", F.current_timestamp()
    )
    # Rows in a batch share one timestamp, so min equals max only in a reading's first batch.
    distinct_readings = timestamped.groupBy(*READING_FIELDS).agg(
        (F.min("seen") == F.max("seen")).alias("new")
    )
    return run.append_to(
        distinct_readings.where("new").drop("new"), target, mode="update"
    )


def start_latest_readings(
    spark: SparkSession, source: Topic, target: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert the latest reading per meter, never replacing a row that has a later period end.

    State holds each meter's latest reading. Its period, measures and ``msg_id`` (if the table has
    that column) are written whenever it comes from a message. The table is read only once, to seed
    the state, so start from a new checkpoint after another job has modified it.
    """
    message_cols = [METER, *PERIOD, *MEASURES, "msg_id"]
    readings = decode_readings(source.stream(spark, run), [METER, *PERIOD, *MEASURES])
    valid_readings = readings.where(
        fits_meter_key(F.col(METER)) & F.col(END).isNotNull()
    )
    stored = read_or_empty(spark, target, valid_readings.select(*message_cols).schema)
    extra_cols = [name for name in stored.columns if name not in message_cols]

    # Stored rows have a null arrival time, so a message with the same period end takes precedence.
    candidates = valid_readings.select(*message_cols, "received_at").unionByName(
        run.seeded("stored", stored.select(METER, END, *extra_cols)),
        allowMissingColumns=True,
    )
    latest = F.max(F.struct(END, *ARRIVAL_ORDER, START, *MEASURES)).alias("best")
    latest_per_meter = candidates.groupBy(METER).agg(
        latest, *(F.max(name).alias(name) for name in extra_cols)
    )
    updates = latest_per_meter.select(METER, "best.*", *extra_cols).dropna(
        subset=["received_at"]
    )
    return run.upsert_into(updates.select(*stored.columns), target, [METER])

"""Replay recorded data through a job, using isolated topics and tables in the shared directory."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial, reduce
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pilotlight.sources import exports
from pilotlight.sources.files import HadoopFileSystem
from pilotlight.sources.jdbc import JdbcTable
from pilotlight.sources.parquet import ParquetTable
from pilotlight.sources.topics import FolderTopic
from pilotlight.streaming.runner import StreamRun, await_queries
from pilotlight.workspace import is_local_mode, make_unique_path

JDBC_URL_CONFIG_KEY = "spark.pilotlight.replay.jdbcUrl"

# StreamJob is a job function from ``streaming``; StartJob has all arguments bound except the run.
StreamJob = Callable[..., StreamingQuery | Sequence[StreamingQuery]]
StartJob = Callable[[StreamRun], StreamingQuery | Sequence[StreamingQuery]]


class Replay:
    """Isolated workspace for one replay. Staged inputs are deleted after the job; outputs persist.

    ``records_per_batch`` optionally sets the micro-batch size for streaming jobs.
    """

    def __init__(self, spark: SparkSession, records_per_batch: int | None = None):
        self.spark = spark
        self.records_per_batch = records_per_batch
        self.folder = make_unique_path(spark, "replay")
        self.files = HadoopFileSystem(spark, self.folder)
        self.files.make_folder(self.folder)

    def topic(self, name: str, **options) -> FolderTopic:
        return FolderTopic(f"{self.folder}/topics/{name}", **options)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> ParquetTable:
        return ParquetTable(f"{self.folder}/tables/{name}", partition_by)

    def copy_of(self, df: DataFrame, name: str) -> ParquetTable:
        """Create a table seeded with ``df``, for jobs that modify existing data."""
        table = self.table(name)
        table.overwrite(df)
        return table

    def database_table(self, name: str, split_by: str) -> JdbcTable:
        """Return a new table in the database configured by ``JDBC_URL_CONFIG_KEY``.

        If the key is unset, a local-mode session falls back to embedded Derby.
        """
        url = (
            self.spark.conf.get(JDBC_URL_CONFIG_KEY, None) or self._embedded_database()
        )
        return JdbcTable(url, f"{name}_{self.folder[-12:]}", split_by=split_by)

    @contextmanager
    def export_folder(self, lines: DataFrame, *partition_cols: str) -> Iterator[str]:
        """Yield a temporary directory of CSV files reconstructed from ``lines``."""
        with self.files.temporary_folder(self.folder) as temp_dir:
            exports.write_export_files(lines, f"{temp_dir}/exports", *partition_cols)
            yield f"{temp_dir}/exports"

    @contextmanager
    def input_topic(self, **options) -> Iterator[FolderTopic]:
        """Yield an empty temporary topic to replay records into."""
        with self.files.temporary_folder(self.folder) as temp_dir:
            yield FolderTopic(
                temp_dir, records_per_batch=self.records_per_batch, **options
            )

    def catch_up(self, start_job: StartJob) -> None:
        """Start or resume the job, process all available input, then stop it."""
        run = StreamRun(f"{self.folder}/progress")
        await_queries(start_job(run), run)

    def feed(
        self,
        records_by_topic: Mapping[FolderTopic, DataFrame],
        start_job: StartJob,
        parts: int = 2,
    ) -> None:
        """Publish all records in ``parts`` chunks by arrival time, running the job after each."""
        for predicate in _build_arrival_predicates(
            list(records_by_topic.values()), parts
        ):
            for topic, records in records_by_topic.items():
                topic.publish(records.where(predicate))
            self.catch_up(start_job)

    def stream(
        self, records: DataFrame, job: StreamJob, *job_args, parts: int = 2
    ) -> None:
        """Replay ``records`` through ``job(spark, topic, *job_args, run)``."""
        with self.input_topic() as topic:
            self.feed(
                {topic: records}, partial(job, self.spark, topic, *job_args), parts
            )

    def into_table(
        self, records: DataFrame, job: StreamJob, parts: int = 2
    ) -> DataFrame:
        """Replay ``records`` through a topic-to-table job and return its output table."""
        table = self.table("output")
        self.stream(records, job, table, parts=parts)
        return table.read(self.spark)

    def tail_into_table(
        self, records: DataFrame, job: StreamJob, start_time: datetime
    ) -> DataFrame:
        """Like :meth:`into_table`, but start from the latest offset as of ``start_time``."""
        table = self.table("output")
        is_backlog = F.col("received_at") < start_time
        with self.input_topic(start_at="latest") as topic:
            for chunk in (records.where(is_backlog), records.where(~is_backlog)):
                self.feed(
                    {topic: chunk}, partial(job, self.spark, topic, table), parts=1
                )
        return table.read(self.spark)

    def watch_folder(
        self, lines: DataFrame, job: StreamJob, *job_args, parts: int = 3
    ) -> None:
        """Deliver whole CSV files in ``parts`` chunks to ``job(spark, folder, *job_args, run)``."""
        bucketed_lines = lines.withColumn(
            "delivery", F.pmod(F.xxhash64("file_name"), parts)
        )
        with self.export_folder(bucketed_lines, "delivery") as staging_dir:
            input_dir = f"{staging_dir}/inbox"
            self.files.make_folder(input_dir)
            for name in sorted(self.files.matching_names(staging_dir, "delivery=*")):
                self.files.move(f"{staging_dir}/{name}", f"{input_dir}/{name}")
                self.catch_up(partial(job, self.spark, input_dir, *job_args))

    def _embedded_database(self) -> str:
        if not is_local_mode(self.spark):
            raise RuntimeError(
                f"set {JDBC_URL_CONFIG_KEY} to a database that all executors can reach"
            )
        local_dir = urlparse(self.folder).path
        properties = self.spark._jvm.System.getProperties()
        properties.putIfAbsent("derby.stream.error.file", f"{local_dir}/derby.log")
        return f"jdbc:derby:{local_dir}/database;create=true"


def _build_arrival_predicates(
    topic_dfs: Sequence[DataFrame], parts: int
) -> list[Column]:
    """Build predicates that split the records into consecutive, equal-width arrival time ranges."""
    if parts == 1:
        return [F.lit(True)]
    received_at = F.col("received_at")
    arrival_times = reduce(
        DataFrame.union, (records.select(received_at) for records in topic_dfs)
    )
    bounds = arrival_times.agg(
        F.unix_micros(F.min(received_at)), F.unix_micros(F.max(received_at))
    ).first()
    min_micros, max_micros = (bound or 0 for bound in bounds)
    boundary_micros = (
        min_micros + (max_micros + 1 - min_micros) * i // parts
        for i in range(parts + 1)
    )
    boundaries = [F.timestamp_micros(F.lit(micros)) for micros in boundary_micros]
    return [
        (received_at >= start) & (received_at < end)
        for start, end in pairwise(boundaries)
    ]

"""Shared streaming infrastructure: feed reader, triggers, checkpoints and exactly-once writes."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tillstar.operators.joins import lookup_join, filter_by_ids
from tillstar.operators.lineage import materialized
from tillstar.schema import FEED_SCHEMA
from tillstar.settings import file_listing_conf, preferring
from tillstar.sources.folders import is_file
from tillstar.sources.tables import KeyedTable, StoredTable, by_range

# Limits the micro-batch size when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30

BatchHandler = Callable[[DataFrame, int], object]


class StreamingJob(ABC):
    """Base class for jobs that stream files from ``source`` and maintain tables in ``folder``.

    The checkpoint is also stored in ``folder``, under the job's ``NAME``, because it must stay in
    sync with the tables. It tracks only which files have been read.
    """

    NAME: str

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.source = str(source)
        self.folder = str(folder)
        self.files_per_batch = files_per_batch

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Create any missing tables and return the job's stream writer, ready to start."""

    def start(self, interval: str | None = "1 minute") -> StreamingQuery:
        """Poll for new files every ``interval``; if ``None``, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = f"{self.folder}/_checkpoints/{self.NAME}"
        return self._writer().trigger(**trigger).start(checkpointLocation=checkpoint)

    def catch_up(self) -> DataFrame:
        """Process the files that have arrived since the last run, then return the result."""
        with preferring(self.spark, file_listing_conf(self.spark)):
            query = self.start(interval=None)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self.read()

    def _reader(self) -> DataStreamReader:
        if self.files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self.files_per_batch}
        else:
            rate_limit = {"maxBytesPerTrigger": BYTES_PER_BATCH}
        # By default, Spark ignores files more than a week older than the newest one.
        return self.spark.readStream.options(maxFileAge="36500d", **rate_limit)

    def _feed(self) -> DataFrame:
        """Read the POS lines at ``source`` as a stream, including duplicates."""
        path = self.source
        if is_file(self.spark, path):
            # File streams require a directory or glob, so convert a single file path to a glob.
            path = re.sub(r"(.)$", r"[\1]", path)
        return self._reader().schema(FEED_SCHEMA).parquet(path)

    def _each_batch(
        self, stream: DataFrame, table: StoredTable, handler: BatchHandler
    ) -> DataStreamWriter:
        """Pass each batch's distinct rows to ``handler``, whose last step must write ``table``.

        A batch replayed after a restart is skipped if it is already committed to ``table``. Rows
        are materialized first so that Spark plans the handler's joins using their actual size.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not _is_batch_committed(table, batch_id):
                with materialized(batch_df.distinct(), self.spark) as distinct_df:
                    handler(distinct_df, batch_id)

        return stream.writeStream.foreachBatch(process_batch)

    def _each_line_once(
        self, stream: DataFrame, table: StoredTable, handler: BatchHandler
    ) -> DataStreamWriter:
        """Like ``_each_batch``, but also deduplicate lines across batches by ``id_item``.

        Lines can arrive arbitrarily late, so no watermark could safely evict streaming state. Seen
        ids are stored in a table instead, and each batch reads only the range partitions that
        cover its own ids.
        """
        seen_ids = KeyedTable(
            self.spark, f"{table.path}_ids", ["id_item"], by_range("id_item")
        )
        seen_ids.create_if_absent("id_item bigint, batch bigint")

        def process_new_lines(lines: DataFrame, batch_id: int) -> None:
            prior_ids = seen_ids.read_matching(lines.select("id_item")).filter(
                f"batch < {batch_id}"
            )
            with materialized(
                lookup_join(lines, prior_ids, "id_item", "left_anti")
            ) as new_lines:
                append_once(
                    seen_ids,
                    new_lines.selectExpr("id_item", f"{batch_id}L AS batch"),
                    batch_id,
                )
                handler(new_lines, batch_id)

        return self._each_batch(stream, table, process_new_lines)


def append_once(table: StoredTable, df: DataFrame, batch_id: int, **metadata) -> None:
    """Append a batch idempotently, skipping it if it is already committed to ``table``."""
    if not _is_batch_committed(table, batch_id):
        table.append(df, batch=batch_id, **metadata)


def exclude_loaded_lines(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Return the lines whose id is not already in ``history``.

    The history is filtered to the batch's ids first to avoid shuffling it.
    """
    loaded_ids = filter_by_ids(history.select("id_item"), lines.select("id_item"))
    return lines.join(loaded_ids, "id_item", "left_anti")


def _is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    return table.version().notes.get("batch", -1) >= batch_id

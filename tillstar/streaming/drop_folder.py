"""Incremental ingestion of CSV extracts from a drop folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.numeric import money, total
from tillstar.ingest.files import CheckedDelivery, checked
from tillstar.operators.parallel import together
from tillstar.schema import MONEY, STAGING_SCHEMA
from tillstar.sources.csv_files import parse_csv_lines, read_csv_lines
from tillstar.sources.deliveries import ExtractFolder, file_rows
from tillstar.sources.tables import StoredTable
from tillstar.streaming.job import StreamingJob, append_once

FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LOG_SCHEMA = (
    f"file_name string, accepted boolean, rows_loaded bigint, price_sum {MONEY}"
)
_REJECT_SCHEMA = "file_name string, row_no bigint, reason string, faults bigint"


class DropFolderImport(StreamingJob):
    """Appends each valid file to ``staging`` exactly once and records the rest in ``quarantine``.

    Line ids are contiguous across batches. Files must appear atomically, for example by being
    written elsewhere and then moved into the folder.
    """

    NAME = "drop_folder"

    def __init__(
        self,
        spark: SparkSession,
        source: str | ExtractFolder,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self.extracts = ExtractFolder.of(source)
        super().__init__(spark, self.extracts.path, folder, files_per_batch)
        self.staging = StoredTable(spark, f"{folder}/sales_raw")
        self.quarantine = StoredTable(spark, f"{folder}/rejected_files")
        self.log = StoredTable(spark, f"{folder}/load_log")

    def read(self) -> DataFrame:
        """Return the load log: each file's status, loaded row count and price control total."""
        return self.log.read()

    def catch_up(self) -> DataFrame:
        """Process all available files, log those the stream skips, and return the load log."""
        super().catch_up()
        self.log_unread_files()
        return self.read()

    def log_unread_files(self) -> None:
        """Log empty files and quarantine those Spark treats as hidden. Stop the job first."""
        unread_files = self.extracts.unread_files(self.log.read())
        if unread_files.isEmpty():
            return
        with checked(file_rows(unread_files, "fault")) as delivery:
            rejected = delivery.rejected_files().join(
                self.quarantine.read(), "file_name", "anti"
            )
            self.quarantine.append(rejected, **self.quarantine.version().notes)
            self.log.append(_build_import_log(delivery), **self.log.version().notes)

    def _writer(self) -> DataStreamWriter:
        self.staging.create_if_absent(STAGING_SCHEMA)
        self.quarantine.create_if_absent(_REJECT_SCHEMA)
        self.log.create_if_absent(_LOG_SCHEMA)
        # Stream only the paths. If one contains brackets, Spark emits duplicates of the others.
        reader = self._reader().format("binaryFile").schema(_FILE_SCHEMA)
        files = self.extracts.scan(self.spark, reader, "path")
        return self._each_batch(files, self.log, self._load)

    def _load(self, files: DataFrame, batch_id: int) -> None:
        # Safe to collect: there are at most ``files_per_batch`` rows.
        if not (paths := [file.path for file in files.collect()]):
            return
        lines = read_csv_lines(self.spark, self.extracts, paths)
        with checked(file_rows(files).union(parse_csv_lines(lines))) as delivery:
            together(
                self.spark,
                lambda: self._append_lines(delivery, batch_id),
                lambda: append_once(
                    self.quarantine, delivery.rejected_files(), batch_id
                ),
            )
            self.log.append(_build_import_log(delivery), batch=batch_id)

    def _append_lines(self, delivery: CheckedDelivery, batch_id: int) -> None:
        last_id = self.staging.version().notes.get("last_id", 0)
        row_count = _build_import_log(delivery).agg(total("rows_loaded")).first()[0]
        lines = delivery.lines().withColumn("id_item", F.col("id_item") + last_id)
        append_once(self.staging, lines, batch_id, last_id=last_id + row_count)


def _build_import_log(delivery: CheckedDelivery) -> DataFrame:
    return delivery.files.select(
        "file_name",
        F.expr("faults = 0 AS accepted"),
        F.expr("if(faults = 0, size, 0) AS rows_loaded"),
        money("if(faults = 0, price_sum, 0)").alias("price_sum"),
    )

"""Read Excel workbook extracts, decoding them on the executors.

A compressed sheet is not splittable, but the format is limited to about a million rows, so the
work per task is bounded and large deliveries arrive as many files.
"""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import LINE_COLUMNS
from tillstar.sources import xlsx
from tillstar.sources.deliveries import DELIVERY_SCHEMA, ExtractFolder, file_rows

ROWS_PER_BATCH = 10_000

cloudpickle.register_pickle_by_value(xlsx)


def read_workbooks(spark: SparkSession, folder: ExtractFolder) -> DataFrame:
    """Read the first sheet of every workbook in a folder into the delivery schema.

    Row 1 is the header and empty rows are skipped. Sheets omit blank cells, so the column count
    is validated per sheet, using its last populated column.
    """
    expected_width = len(LINE_COLUMNS)
    timestamp_index = LINE_COLUMNS.index("ts_order")
    names = ["file_name", "row_no", "position", "cells", "file_fault"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.string()]

    def decode_file(file_name: str, content: bytes) -> Iterator[tuple]:
        position = actual_width = 0
        try:
            for row_no, cells in xlsx.iter_first_sheet_rows(content, timestamp_index):
                actual_width = max(actual_width, max(cells, default=-1) + 1)
                if cells and row_no > 1:
                    position += 1
                    yield file_name, row_no, position, list(
                        map(cells.get, range(expected_width))
                    ), None
        except xlsx.READ_ERRORS as error:
            yield file_name, None, None, None, f"unreadable: {error}"
        else:
            if actual_width != expected_width:
                yield file_name, None, None, None, f"{actual_width} columns instead of {expected_width}"

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(
            decode_file(file_name.as_py(), content.as_py())
            for batch in batches
            for file_name, content in zip(*batch.columns)
        )
        while chunk := list(itertools.islice(rows, ROWS_PER_BATCH)):
            arrays = map(pa.array, zip(*chunk), types)
            yield pa.record_batch(dict(zip(names, arrays)))

    files = folder.scan(spark, spark.read.format("binaryFile"), "content")
    unread_files = folder.unread_files(files, if_empty="unreadable: the file is empty")
    return files.mapInArrow(decode_batches, DELIVERY_SCHEMA).union(
        file_rows(unread_files, "fault")
    )

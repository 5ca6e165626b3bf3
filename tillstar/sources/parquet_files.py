"""Read Parquet extracts with differing column names and types, one file at a time.

Spark's reader resolves columns by name, needs one schema for all files, and either fails on a
corrupt file or silently skips it. Prefer that reader when all files share a schema.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tillstar.schema import LINE_COLUMNS, LINE_SCHEMA
from tillstar.sources.deliveries import ExtractFolder

ROWS_PER_BATCH = 10_000


def read_parquet_extracts(spark: SparkSession, folder: ExtractFolder) -> DataFrame:
    """Read extracts as ``file_name``, ``row_no``, ``fault`` and the line columns cast to strings.

    A file that cannot be fully read produces a single error row with a null ``row_no``.
    """
    names = ["file_name", "row_no", "fault", *LINE_COLUMNS]
    schema = pa.schema(
        (name, pa.int64() if name == "row_no" else pa.string()) for name in names
    )
    string_columns = {
        field.name for field in LINE_SCHEMA if isinstance(field.dataType, StringType)
    }

    def decode_file(file_name: str, content: pa.Buffer) -> Iterator[pa.RecordBatch]:
        parquet_file = pq.ParquetFile(pa.BufferReader(content))
        row_no = 1
        if len(parquet_file.schema_arrow) != len(LINE_COLUMNS):
            raise ValueError(
                f"{len(parquet_file.schema_arrow)} columns instead of {len(LINE_COLUMNS)}"
            )
        for batch in parquet_file.iter_batches(ROWS_PER_BATCH, use_threads=False):
            arrays = []
            errors = pa.nulls(len(batch), pa.string())
            for column, values in zip(LINE_COLUMNS, batch.columns):
                if column in string_columns and pa.types.is_floating(values.type):
                    errors = pc.if_else(
                        pc.is_inf(values).fill_null(False), "infinite code", errors
                    )
                    floats = values.to_numpy(zero_copy_only=False) + 0
                    values = pa.array(
                        [np.format_float_positional(x, trim="-") for x in floats]
                    )
                arrays.append(values.cast(pa.string()))
            row_nos = np.arange(row_no, row_no + len(batch))
            row_no = row_no + len(batch)
            yield pa.record_batch(
                [pa.repeat(file_name, len(batch)), row_nos, errors, *arrays], schema
            )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            try:
                # Validate the whole file first so that a corrupt file never emits partial output.
                sum(map(len, decode_file(file_name.as_py(), content.as_buffer())))
            except (pa.ArrowException, OSError, ValueError) as error:
                error_row = {
                    "file_name": file_name.as_py(),
                    "fault": f"unreadable: {error}",
                }
                yield pa.RecordBatch.from_pylist([error_row], schema)
            else:
                yield from decode_file(file_name.as_py(), content.as_buffer())

    files = folder.scan(spark, spark.read.format("binaryFile"), "content")
    schema_ddl = ", ".join(
        f"{name} {'bigint' if name == 'row_no' else 'string'}" for name in names
    )
    unread_files = folder.unread_files(files, if_empty="unreadable: the file is empty")
    return files.mapInArrow(decode_batches, schema_ddl).unionByName(
        unread_files, allowMissingColumns=True
    )

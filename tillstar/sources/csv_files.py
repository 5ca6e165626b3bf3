"""Read CSV extracts in parallel, including very large files with multiline fields.

Spark's CSV reader needs a whole file in one task to support quoted line breaks, and does not
report unclosed quotes. Files are therefore read as splittable text. A line break ends a record
if and only if an even number of quotes precedes it. That count is the running count within the
line's block plus the totals of all preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.sources.deliveries import ExtractFolder, file_rows

# Each record is assembled in one task. A larger one implies stray quotes, so its file is rejected.
MAX_RECORD_BYTES = 2**26

_IS_BLANK_LINE = r"line IN ('', '\r')"
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_CELLS_SQL = rf"""
    if(contains(record, '"'),
       transform(
           regexp_extract_all(record || ',', r'{_FIELD_PATTERN}'),
           field -> if(field LIKE '"%"',
                       replace(substr(field, 2, length(field) - 2), '""', '"'),
                       field)),
       split(record, ','))"""


def read_csv_files(spark: SparkSession, folder: ExtractFolder) -> DataFrame:
    """Read a folder's CSV files into the delivery schema."""
    unread_files = folder.unread_files(
        folder.scan(spark, spark.read.format("binaryFile"))
    )
    return parse_csv_lines(read_csv_lines(spark, folder)).union(
        file_rows(unread_files, "fault")
    )


def read_csv_lines(
    spark: SparkSession, folder: ExtractFolder, paths: Sequence[str] = ()
) -> DataFrame:
    """Read raw lines, with file name and block offset, from a folder or the given ``paths``."""
    reader = spark.read.format("text").schema("line string").option("lineSep", "\n")
    return folder.scan(
        spark, reader, "_metadata.file_block_start AS block", "line", paths=paths
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse ``read_csv_lines`` output into the delivery schema, skipping blank lines.

    ``lines`` must still be in its original read order.
    """
    # Every branch below has the same filter and uses all the counts, so they share one scan.
    lines = _count_within_blocks(
        lines.filter("file_name IS NOT NULL AND block IS NOT NULL")
    )
    block_states = _compute_block_start_states(lines)
    indexed_lines = (
        lines.join(block_states.filter("NOT unclosed"), ["file_name", "block"])
        .withColumns(
            {
                "continues": F.expr("(quotes_so_far - quotes + entered_open) % 2 = 1"),
                "is_continued": F.expr("(quotes_so_far + entered_open) % 2 = 1"),
                "position": F.expr("records_before + records_so_far[entered_open] - 1"),
            }
        )
        .filter(f"continues OR NOT {_IS_BLANK_LINE}")
    )
    single_line_records = indexed_lines.filter(
        "NOT (continues OR is_continued)"
    ).select("file_name", "position", "line")
    fragments = indexed_lines.filter("continues OR is_continued")
    oversized = fragments.groupBy("file_name", "position").agg(
        F.expr(f"sum(octet_length(line) + 1) > {MAX_RECORD_BYTES} AS is_overlong")
    )
    oversized = oversized.filter("is_overlong")
    multiline_records = (
        lookup_join(fragments, oversized, ["file_name", "position"], "left_anti")
        .groupBy("file_name", "position")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(block, seq, line))).line, '\n')"
            )
        )
    )
    records = (
        single_line_records.union(multiline_records)
        .withColumn(
            "record", F.expr(r"if(line LIKE '%\r', left(line, length(line) - 1), line)")
        )
        .selectExpr(
            "file_name",
            "position + 1 AS row_no",
            "position",
            f"{_CELLS_SQL} AS cells",
            "if(is_valid_utf8(record), NULL, 'not UTF-8 text') AS file_fault",
        )
    )
    quote_errors = file_rows(
        block_states.filter("records_before = 0 AND unclosed"), "'a quote stays open'"
    )
    return records.union(quote_errors).union(
        file_rows(oversized, "'quotes span too many lines'")
    )


def _count_within_blocks(lines: DataFrame) -> DataFrame:
    """Add running quote and record counts within each block.

    Records are counted for both possible block start states: outside and inside a quoted field.
    """
    running_window = (
        Window.partitionBy("file_name", "block")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    record_counts = [
        F.count_if(
            F.expr(f"(quotes_so_far - quotes) % 2 = {parity} AND NOT {_IS_BLANK_LINE}")
        ).over(running_window)
        for parity in (0, 1)
    ]
    return (
        lines.withColumn("seq", F.monotonically_increasing_id())
        .withColumn(
            "quotes", F.expr("octet_length(line) - octet_length(replace(line, '\"'))")
        )
        .withColumn("quotes_so_far", F.sum("quotes").over(running_window))
        .withColumn("records_so_far", F.array(*record_counts))
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each block starts inside quotes and how many records start before it."""
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        lines.groupBy("file_name", "block")
        .agg(
            F.sum("quotes").alias("block_quotes"),
            F.expr("array(max(records_so_far[0]), max(records_so_far[1])) AS records"),
        )
        .withColumns(
            {
                "entered_open": (
                    F.zeroifnull(F.sum("block_quotes").over(preceding_window)) % 2
                ).cast("int"),
                "unclosed": F.sum("block_quotes").over(file_window) % 2 == 1,
            }
        )
        .withColumn(
            "records_before",
            F.zeroifnull(F.sum(F.expr("records[entered_open]")).over(preceding_window)),
        )
        .drop("block_quotes", "records")
    )

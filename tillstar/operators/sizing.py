"""Shuffle partition sizing that keeps task size bounded as the table grows."""

import math

from pyspark.sql import DataFrame

# Number of rows a task can sort or aggregate with memory headroom.
ROWS_PER_TASK = 400_000
# Number of salt buckets used to pre-aggregate a potentially hot key across tasks.
KEY_PARTS = 64


def repartition_by_row_count(
    rows: DataFrame, row_count: float, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to process ``row_count`` rows in memory.

    Adaptive query execution coalesces partitions by compressed size and never adds any. Narrow rows
    compress so well that it can leave millions of them in one task.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(row_count / ROWS_PER_TASK)), *keys
    )

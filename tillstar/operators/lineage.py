"""Materialize intermediate results so they are computed once and survive executor loss.

Results are written as Parquet to the cluster's shared folder. Unlike cached blocks, the files
outlive any executor, support column pruning, and give Spark accurate size statistics.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.settings import CODEGEN_CONF, preferring
from tillstar.sources.folders import create_scratch_folder, temporary_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and return a copy that is valid until the application ends."""
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession), rows.sparkSession
    )


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and evaluate the named SQL aggregates in the same pass."""
    observation = Observation()
    metrics = [F.expr(sql).alias(name) for name, sql in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the ``with`` block, reading back via ``spark``."""
    spark = spark or rows.sparkSession
    with temporary_folder(spark) as folder:
        yield _materialize_to_parquet(rows, folder, spark)


class IterationMaterializer:
    """Materializes each iteration's result and releases it once the next one is written."""

    def __init__(self):
        self._latest = ExitStack()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``. The copy is valid until the next call or the application ends."""
        with self._latest.pop_all():
            folder = create_scratch_folder(rows.sparkSession, until=self._latest)
            return _materialize_to_parquet(rows, folder, rows.sparkSession)


def _materialize_to_parquet(
    rows: DataFrame, folder: str, spark: SparkSession
) -> DataFrame:
    with preferring(rows.sparkSession, CODEGEN_CONF):
        rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")

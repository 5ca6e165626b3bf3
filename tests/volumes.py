"""Input and shuffle metrics. Counters are process-wide, so tests that use them run serially."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tests.builders import line, staging


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast disabled, so small tables join like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the number of shuffle bytes written."""
    return _measure_counter_delta(spark, "shuffleBytesWritten", job)


def measure_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the number of rows read from files."""
    return _measure_counter_delta(spark, "recordsRead", job)


def generate_lines(spark: SparkSession, count: int, **overrides: str) -> DataFrame:
    """Generate default sales lines, overriding columns with SQL expressions over the row ``id``."""
    template_df, overrides = staging(spark, [line()]), {"id_item": "id"} | overrides
    columns = (
        f"CAST({overrides.get(name, name)} AS {dtype}) AS {name}"
        for name, dtype in template_df.dtypes
    )
    return (
        spark.range(count, numPartitions=4)
        .join(template_df.hint("broadcast"))
        .selectExpr(*columns)
    )


def _measure_counter_delta(
    spark: SparkSession, name: str, job: Callable[[], object]
) -> int:
    metrics = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    counter = metrics.head().metricRegistry().counter(name)
    initial_count = counter.getCount()
    job()
    return counter.getCount() - initial_count

"""Spark config defaults scoped to a job. Values already set on the session take precedence."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile larger methods, so skip whole-stage codegen for very wide rows.
CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Decoding cost scales with file size and far exceeds the cost of opening an extract. The default
# open cost of 4 MB per file would pack all the large files into one task.
FILE_SCAN_CONF = {
    "spark.sql.files.openCostInBytes": "4k",
    "spark.sql.files.maxPartitionBytes": "32m",
}
# For write-once, long-lived tables. Each task keeps one writer open per partition, up to this
# limit, instead of sorting all its rows first.
BULK_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Number of active jobs using each temporary default, keyed by session and config key.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_lock = threading.Lock()


def file_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return config that caps listing parallelism, avoiding a task per file in a stream backlog."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    Jobs may share a session, so settings are reference-counted and unset when the last job exits.
    """
    with _lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        refs = [
            (spark, key)
            for key in settings
            if key in unset_keys or (spark, key) in _ref_counts
        ]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        _ref_counts.update(refs)
    try:
        yield
    finally:
        with _lock:
            _ref_counts.subtract(refs)
            for _, key in refs:
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)

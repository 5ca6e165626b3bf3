"""Fault injection helpers that crash a job immediately after a table commit."""

from collections.abc import Callable, Container

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillstar.sources import folders


class Stopped(Exception):
    """Raised to simulate a crash of the job's process."""


def fail_after_commits(
    monkeypatch: pytest.MonkeyPatch, versions: Container[int]
) -> None:
    """Make tables under a ``stopping`` directory raise after committing any of ``versions``."""
    create_text = folders.create_text

    def create_then_fail(spark, location: str, text: str) -> None:
        create_text(spark, location, text)
        version = int(location.rpartition("/")[2].removesuffix(".json"))
        if "/stopping/" in location and version in versions:
            raise Stopped(location)

    monkeypatch.setattr(folders, "create_text", create_then_fail)


def retry_until_success(job: Callable[[], DataFrame]) -> tuple[DataFrame, int]:
    """Run the job, retrying on injected failures, and return its result and the retry count."""
    for retries in range(10):
        try:
            return job(), retries
        except (Stopped, StreamingQueryException) as error:
            if not isinstance(error, Stopped) and "stops.Stopped" not in str(error):
                raise
    raise AssertionError("the job makes no progress")

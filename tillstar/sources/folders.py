"""File system helpers for shared cluster storage, using the session's Hadoop configuration."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, which all executors can access.

    Only local sessions may leave it unset; they fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the job's output folder: ``chosen`` if provided, otherwise a new unique path."""
    return str(chosen).rstrip("/") if chosen else new_folder_path(spark, "output")


def create_scratch_folder(spark: SparkSession, until: ExitStack | None = None) -> str:
    """Create a scratch folder that is deleted on application exit or when ``until`` closes."""
    folder = new_folder_path(spark, "scratch")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if until is not None:
        until.callback(file_system.delete, path, True)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique folder path and delete the folder when the ``with`` block exits."""
    folder = new_folder_path(spark, "scratch")
    file_system, path = _resolve_hadoop_path(spark, folder)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files in a folder recursively."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getFileCount()


def walk_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Yield the relative path and size in bytes of every file under a folder."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    pending = [("", path)]
    while pending:
        prefix, path = pending.pop()
        for status in file_system.listStatus(path):
            path = status.getPath()
            if status.isDirectory():
                pending.append((f"{prefix}{path.getName()}/", path))
            else:
                yield prefix + path.getName(), status.getLen()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

"""Helpers for Python code that runs inside Spark tasks."""

import gc
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Built = TypeVar("Built")

# Amount of data a task processes at once, in bytes or list elements. A slice can exceed this
# by at most one value.
SLICE_SIZE = 2**19
# Per-worker word cache limits: number of entries (150 bytes each) and maximum word length.
CACHED_WORDS = 1_000_000
MAX_CACHED_LENGTH = 64


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, resolving bare file names against ``TOKENIZER_DIR``."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_bytes()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *data
) -> Callable[[], Built]:
    """Broadcast fixed-size ``data`` and return a getter caching ``factory(*data)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            # A reused worker may still hold the caches of a finished job in reference cycles.
            gc.collect()
            pa.default_memory_pool().release_unused()
            broadcast.value["built"] = factory(*broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_create


def lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).to_numpy()


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    size_fn: Callable[[pa.Array], np.ndarray] = lengths,
    filters_first: bool = False,
) -> Column:
    """Apply ``func`` to a non-null column as an Arrow UDF, in slices of bounded size.

    Memory use then depends on the longest value rather than on Spark's batch size.

    The UDF is marked nondeterministic so that Catalyst does not push down a filter on its result
    and evaluate it twice. Set ``filters_first`` to leave it deterministic when predicate pushdown
    on other columns matters more.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slice_ids = np.cumsum(size_fn(batch) + 1) // SLICE_SIZE
            starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield func(batch[start:end])

    udf = F.arrow_udf(process_batches, return_type)
    return (udf if filters_first else udf.asNondeterministic())(column)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values, sizes) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given ``sizes``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


class WordCache(dict):
    """Lazily computed per-word cache that evicts the newest half of its entries when full.

    Frequent words tend to appear early, so they stay cached without the cost of LRU tracking.
    """

    def __init__(self, compute: Callable[[str], bytes], capacity: int = CACHED_WORDS):
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, word: str) -> bytes:
        result = self._compute(word)
        if len(self) >= self._capacity:
            for _ in range((len(self) + 1) // 2):
                self.popitem()
        if len(word) <= MAX_CACHED_LENGTH:
            self[word] = result
        return result

    def joined(self, words: Iterable[str]) -> bytes:
        """Concatenate the results for ``words`` in order."""
        return b"".join(map(self.__getitem__, words))


class UnionFind:
    """Union-find over a task's rows, used to emit one edge per row instead of one per pair."""

    def __init__(self, ids: np.ndarray):
        self._ids = ids
        self._roots = np.arange(len(ids))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of row indices in ``left`` and ``right``."""
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def smallest_ids(self) -> np.ndarray:
        """Return the smallest ID in each row's connected component."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._roots, self._ids)
        return min_ids[self._roots]

"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet folder deletes the old rows before the new ones exist, so a failed job loses
the table. Here every write goes to a new subfolder and is committed by creating a small JSON
manifest that lists the table's subfolders. A job that fails before the commit changes nothing, and
readers of the previous version are unaffected. Only one writer per table is supported at a time.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tillstar.operators.joins import lookup_join
from tillstar.operators.screening import candidates, with_keys, without_keys
from tillstar.settings import BULK_WRITE_CONF, preferring
from tillstar.sources import catalog, folders


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. Version 0 means the table does not exist yet."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    exposed_as: list[str] = field(default_factory=list)


class StoredTable:
    """A versioned table that supports overwrite and append.

    Writes return the number of rows written. Extra keyword arguments are committed atomically with
    the data as ``notes`` metadata. Jobs record progress there so that reruns skip completed work.
    """

    HIDDEN_FIELDS: list[StructField] = []

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def version(self, version_number: int | None = None) -> TableVersion:
        """Load the manifest of the given version, defaulting to the latest."""
        version_number = (
            self._latest_number() if version_number is None else version_number
        )
        if version_number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(folders.read_text(self.spark, self._record(version_number)))
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return not self._lacks(1)

    def create_if_absent(self, schema: StructType | str) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(
                TableVersion(),
                [],
                StructType(parsed_schema.fields + self.HIDDEN_FIELDS),
                {},
            )

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the latest."""
        version = self._existing(version_number)
        return self._scan(version, version.parts)

    def replace(self, rows: DataFrame, **notes) -> int:
        """Overwrite the table with ``rows``, creating it if absent."""
        return self._write(rows, self.version(), [], notes)

    def append(self, rows: DataFrame, **notes) -> int:
        """Append ``rows`` to the table, creating it if absent."""
        current = self.version()
        if current.exposed_as:
            raise TypeError(f"{self.path} is in the catalog, and can only be replaced")
        return self._write(rows, current, current.parts, notes)

    def expose(self, name: str) -> None:
        """Register the table in the catalog as ``name``; each overwrite updates the entry."""
        if len(self._existing().parts) != 1:
            self.compact()
        current = self.version()
        schema = StructType.fromJson(current.schema)
        catalog.create_external_table(self.spark, name, schema, self.path)
        registered_version = replace(
            current, exposed_as=sorted({*current.exposed_as, name})
        )
        self._publish(registered_version, current.parts, schema, current.notes)

    def annotate(self, **notes) -> None:
        """Commit additional metadata, such as a validation result, without changing the data."""
        current = self._existing()
        schema = StructType.fromJson(current.schema)
        self._publish(current, current.parts, schema, current.notes | notes)

    def compact(self) -> None:
        """Compact small writes, such as micro-batches, into one, preserving rows and notes."""
        self.replace(self.read(), **self.version().notes)

    def superseded(self) -> list[str]:
        """List subfolders not referenced by the latest version, for a retention job to delete.

        Call this only after a job succeeds. Until then, the result may include its uncommitted
        write and the version that its readers still depend on.
        """
        referenced = {
            "_versions",
            *(part.partition("/")[0] for part in self.version().parts),
        }
        names = folders.list_names(self.spark, self.path)
        return [f"{self.path}/{name}" for name in names if name not in referenced]

    def _lacks(self, version_number: int) -> bool:
        return not folders.is_file(self.spark, self._record(version_number))

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; version numbers are contiguous."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )

    def _existing(self, version_number: int | None = None) -> TableVersion:
        version = self.version(version_number)
        if version.number == 0:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return version

    def _scan(self, version: TableVersion, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema).toNullable()
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{part}" for part in parts)
        )

    def _write(
        self,
        rows: DataFrame,
        current: TableVersion,
        retained_parts: list[str],
        notes: dict,
    ) -> int:
        part, row_count = self._save(rows, current)
        self._publish(current, [*retained_parts, part], rows.schema, notes)
        return row_count

    def _save(
        self, rows: DataFrame, current: TableVersion, *partition_by: str
    ) -> tuple[str, int]:
        part = f"v{current.number + 1:08d}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        observed_rows = rows.observe(observation, F.expr("count(*) AS rows"))
        observed_rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{part}")
        return part, observation.get["rows"]

    def _publish(
        self, current: TableVersion, parts: list[str], schema: StructType, notes: dict
    ) -> None:
        version = TableVersion(
            current.number + 1, parts, schema.jsonValue(), notes, current.exposed_as
        )
        folders.create_text(
            self.spark, self._record(version.number), json.dumps(asdict(version))
        )
        for name in filter(self.spark.catalog.tableExists, version.exposed_as):
            (part,) = parts
            catalog.set_table_location(self.spark, name, f"{self.path}/{part}")

    def _record(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:08d}.json"


class PartitionedTable(StoredTable):
    """A table partitioned by a SQL expression, with support for dynamic partition overwrite."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str):
        super().__init__(spark, path)
        self.partition_by = partition_by

    def expose(self, name: str) -> None:
        """Raise ``TypeError``, because a catalog entry can only point to one folder."""
        raise TypeError(f"{self.path} is partitioned, and cannot be entered as {name}")

    def replace_partitions(self, rows: DataFrame, **notes) -> int:
        """Atomically overwrite the partitions present in ``rows``, leaving the others unchanged."""
        current = self.version()
        new_parts, row_count = self._save_partitions(rows, current)
        replaced_partitions = set(map(_partition_of, new_parts))
        retained_parts = [
            part
            for part in current.parts
            if _partition_of(part) not in replaced_partitions
        ]
        self._publish(current, retained_parts + new_parts, rows.schema, notes)
        return row_count

    def _write(
        self,
        rows: DataFrame,
        current: TableVersion,
        retained_parts: list[str],
        notes: dict,
    ) -> int:
        new_parts, row_count = self._save_partitions(rows, current)
        self._publish(current, retained_parts + new_parts, rows.schema, notes)
        return row_count

    def _save_partitions(
        self, rows: DataFrame, current: TableVersion
    ) -> tuple[list[str], int]:
        rows_with_partition = rows.withColumn("partition", F.expr(self.partition_by))
        part, row_count = self._save_placed(rows_with_partition, current)
        names = folders.list_names(self.spark, f"{self.path}/{part}")
        return [
            f"{part}/{name}" for name in names if name.startswith("partition=")
        ], row_count

    def _save_placed(
        self, rows_with_partition: DataFrame, current: TableVersion
    ) -> tuple[str, int]:
        # Rebalancing splits large partitions across tasks and coalesces small ones into few files.
        return self._save(
            rows_with_partition.hint("rebalance", "partition"), current, "partition"
        )


def by_range(column: str, width: int = 2**26) -> str:
    """Return a range partition expression for an increasing ID; new rows hit the last few ranges."""
    return f"floor({column} / {width})"


def by_month(column: str) -> str:
    """Return a monthly partition expression for a date or timestamp; new rows hit recent months."""
    return f"year({column}) * 100 + month({column})"


def by_hash(column: str, num_buckets: int = 8) -> str:
    """Return a hash partition expression for any key; pruning only helps when few keys are read."""
    return f"pmod(xxhash64({column}), {num_buckets})"


class KeyedTable(PartitionedTable):
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    ``partition_by`` must derive a non-null integer from the key and must not change over the
    table's lifetime. Lookups read only the partitions that contain their keys.

    Reads merge each partition's base write with its deltas. After ``max_upserts`` upserts, only
    that partition is compacted, which keeps reads cheap. Key comparisons are null-safe.
    """

    HIDDEN_FIELDS = [
        StructField("_version", LongType()),
        StructField("_deleted", BooleanType()),
    ]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: str = "0",
        max_upserts: int = 24,
    ):
        super().__init__(spark, path, partition_by)
        self.key = list(key)
        self.max_upserts = max_upserts

    def replace(self, rows: DataFrame, **notes) -> int:
        """Overwrite the table with ``rows``, creating it if absent."""
        return super().replace(_with_version_metadata(rows, 0, deleted=False), **notes)

    def append(self, rows: DataFrame, **notes) -> int:
        """Delegate to ``upsert``, since keys must be unique."""
        return self.upsert(rows, **notes)

    def upsert(self, rows: DataFrame, delete: DataFrame | None = None, **notes) -> int:
        """Upsert ``rows`` and delete the keys in ``delete``. Keys must be unique across both."""
        current = self._fold_crowded_partitions()
        changes = _with_version_metadata(rows, current.number + 1, deleted=False)
        if delete is not None:
            tombstones = _with_version_metadata(
                delete.select(*self.key), current.number + 1, deleted=True
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._write(changes, current, current.parts, notes)

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the current row for each key as of the given version, defaulting to the latest."""
        version = self._existing(version_number)
        return self._overlaid(version, version.parts)

    def read_partitions(self, first: int, last: float = math.inf) -> DataFrame:
        """Read the current rows in partitions ``first`` through ``last``, inclusive."""
        version = self._existing()
        parts = [
            part for part in version.parts if first <= int(_partition_of(part)) <= last
        ]
        return self._overlaid(version, parts)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the current rows that match a row in ``keys``.

        ``keys`` may have a subset of the key columns, but must include all those used for
        partitioning. It is evaluated twice.
        """
        version = self._existing()
        parts = self._parts_holding(keys, version)
        return _drop_deleted_rows(
            self._newest(self._with_keys(self._scan(version, parts), keys), parts)
        )

    def _with_keys(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        return lookup_join(rows, keys, keys.columns, "left_semi")

    def _without_keys(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        return lookup_join(rows, keys, keys.columns, "left_anti")

    def _parts_holding(self, keys: DataFrame, version: TableVersion) -> list[str]:
        parts = version.parts
        if len(set(map(_partition_of, parts))) > 1:
            # Collects only one row per partition to the driver.
            partition_rows = (
                keys.selectExpr(f"string({self.partition_by})").distinct().collect()
            )
            partition_values = {value for (value,) in partition_rows}
            parts = [part for part in parts if _partition_of(part) in partition_values]
        return parts

    def _fold_crowded_partitions(self) -> TableVersion:
        current = self.version()
        write_counts = Counter(map(_partition_of, current.parts))
        retained_parts = [
            part
            for part in current.parts
            if write_counts[_partition_of(part)] <= self.max_upserts
        ]
        if retained_parts == current.parts:
            return current
        rows = self._overlaid(current, sorted({*current.parts} - {*retained_parts}))
        self._write(
            _with_version_metadata(rows, 0, deleted=False),
            current,
            retained_parts,
            current.notes,
        )
        return self.version()

    def _overlaid(self, version: TableVersion, parts: list[str]) -> DataFrame:
        base_parts = {_partition_of(part): part for part in reversed(parts)}
        delta_parts = [
            part for part in parts if part != base_parts[_partition_of(part)]
        ]
        rows = self._scan(version, list(base_parts.values()))
        if delta_parts:
            changes = self._scan(version, delta_parts)
            unchanged = self._without_keys(rows, changes.select(*self.key))
            rows = unchanged.unionByName(self._newest(changes, delta_parts))
        return _drop_deleted_rows(rows)

    def _newest(self, rows: DataFrame, parts: list[str]) -> DataFrame:
        if len(set(map(_partition_of, parts))) == len(parts):
            return rows
        version_window = Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        ranked = rows.withColumn("_age", F.row_number().over(version_window))
        return ranked.filter("_age = 1").drop("_age")


class BulkTable(KeyedTable):
    """A keyed table whose initial bulk load is much larger than its later changes.

    The bulk-loaded data is never shuffled. It is written as one file per task and partition, and
    reads prefilter it by key, at the cost of two small extra stages per read.
    """

    def read_candidates(self, keys: DataFrame) -> DataFrame:
        """Read like ``read_matching``, but skip the exact match, allowing a few false positives."""
        version = self._existing()
        parts = self._parts_holding(keys, version)
        return _drop_deleted_rows(
            self._newest(candidates(self._scan(version, parts), keys), parts)
        )

    def differences(self, version_number: int) -> DataFrame:
        """Return the rows changed since the given version as ``old`` and ``new`` structs.

        ``old`` is null for inserts, and ``new`` is null for deletes.
        """
        previous = self._existing(version_number)
        current = self._existing()
        shared_parts = {*previous.parts} & {*current.parts}
        new_parts = [part for part in current.parts if part not in shared_parts]
        written_rows = self._scan(current, new_parts)
        retained_rows = self._overlaid(
            previous, [part for part in previous.parts if part in shared_parts]
        )
        # A rewritten partition has no tombstones for its deleted keys.
        replaced_rows = self._overlaid(
            previous, [part for part in previous.parts if part not in shared_parts]
        )
        struct_sql = f"struct({', '.join(retained_rows.columns)})"
        new_rows = self._newest(written_rows, new_parts).selectExpr(
            *self.key, "_deleted", f"if(_deleted, NULL, {struct_sql}) AS new"
        )
        old_rows = (
            candidates(retained_rows, written_rows.select(*self.key))
            .selectExpr(*self.key, f"{struct_sql} AS old", "false AS _replaced")
            .union(replaced_rows.selectExpr(*self.key, struct_sql, "true"))
        )
        affected_rows = lookup_join(new_rows, old_rows, self.key, "full").filter(
            "_deleted IS NOT NULL OR _replaced"
        )
        return affected_rows.filter("NOT old <=> new").select("old", "new")

    def _with_keys(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        return with_keys(rows, keys)

    def _without_keys(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        return without_keys(rows, keys)

    def _save_placed(
        self, rows_with_partition: DataFrame, current: TableVersion
    ) -> tuple[str, int]:
        if current.number:
            return super()._save_placed(rows_with_partition, current)
        with preferring(self.spark, BULK_WRITE_CONF):
            return self._save(rows_with_partition, current, "partition")


def _partition_of(part: str) -> str:
    return part.split("/partition=")[1]


def _with_version_metadata(
    rows: DataFrame, version_number: int, deleted: bool
) -> DataFrame:
    return rows.selectExpr(
        "*", f"{version_number}L AS _version", f"{deleted} AS _deleted"
    )


def _drop_deleted_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT _deleted").drop("_version", "_deleted")

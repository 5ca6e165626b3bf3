"""External catalog tables whose Parquet location can be swapped atomically.

Each table has a single partition, and only that partition's location changes. Spark resolves
partitions at query planning time, so every session and view sees the swap without a refresh.
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillstar.sources.folders import qualify_path

_PARTITION = "PARTITION (snapshot = 'current')"


def create_external_table(
    spark: SparkSession, name: str, schema: StructType, root: str
) -> None:
    """Register an external table located at ``root`` if it does not already exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING parquet "
        f"PARTITIONED BY (snapshot string) LOCATION {_location_literal(spark, root)}"
    )


def set_table_location(spark: SparkSession, name: str, folder: str) -> None:
    """Point the table's partition at ``folder``."""
    location_sql = _location_literal(spark, folder)
    spark.sql(
        f"ALTER TABLE {name} ADD IF NOT EXISTS {_PARTITION} LOCATION {location_sql}"
    )
    spark.sql(f"ALTER TABLE {name} {_PARTITION} SET LOCATION {location_sql}")


def parquet_table_ref(spark: SparkSession, location: str) -> str:
    """Return the SQL identifier for querying Parquet files by path, without a catalog entry."""
    return f"parquet.`{qualify_path(spark, location).replace('`', '``')}`"


def _location_literal(spark: SparkSession, folder: str) -> str:
    return (
        "'"
        + qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )

"""Customer lifecycle labels as a type 2 slowly changing dimension (SCD)."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillstar.model.lifecycle import labels_as_of, yearly_revenue
from tillstar.operators.lineage import materialized
from tillstar.sources.tables import KeyedTable


class LabelHistory:
    """SCD type 2 table with one row per customer and span of consecutive years with the same label.

    Current versions are stored with a null ``to_year``, so a yearly merge writes nothing for
    customers whose label is unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["codigo_cliente", "from_year"])

    def last_year(self) -> int | None:
        """Return the latest merged year, if any."""
        return self.table.version().notes.get("year")

    def read(self) -> DataFrame:
        """Return all versions, with current ones ending at the latest merged year."""
        return self.table.read().selectExpr(
            "codigo_cliente",
            "qualificacao",
            "from_year",
            f"coalesce(to_year, {self.last_year()}) AS to_year",
            "to_year IS NULL AS is_current",
        )

    def catch_up(self, fact: DataFrame, years: Iterable[int]) -> None:
        """Backfill any of the consecutive ``years`` not yet merged, scanning the fact table once."""
        last_year = self.last_year()
        missing_years = [
            year for year in years if last_year is None or year > last_year
        ]
        if missing_years:
            with materialized(
                labels_as_of(yearly_revenue(fact), missing_years)
            ) as labels:
                for year in missing_years:
                    year_labels = labels.selectExpr(
                        "codigo_cliente", f"label_{year} AS qualificacao"
                    )
                    self.merge(year_labels.dropna(), year)

    def merge(self, labels: DataFrame, year: int) -> None:
        """Expire current versions that differ from ``labels`` and insert new ones.

        Years must be merged in order. Merging an already merged year is a no-op.
        """
        last_year = self.last_year()
        if last_year is not None and year <= last_year:
            return
        if last_year is None:
            inserted = labels.selectExpr(
                "*", f"{year} AS from_year", "int(NULL) AS to_year"
            )
            self.table.replace(inserted, year=year)
            return
        if year > last_year + 1:
            raise ValueError(f"{last_year + 1} must be merged before {year}")
        current = self.table.read().filter("to_year IS NULL")
        expired = f"before, from_year, {last_year}"
        inserted = f"qualificacao, {year}, int(NULL)"
        versions = (
            current.withColumnRenamed("qualificacao", "before")
            .join(labels, "codigo_cliente", "full")
            .filter("NOT before <=> qualificacao")
            .selectExpr(
                "codigo_cliente",
                f"stack(2, {expired}, {inserted}) AS (qualificacao, from_year, to_year)",
            )
        )
        self.table.upsert(versions.filter("qualificacao IS NOT NULL"), year=year)

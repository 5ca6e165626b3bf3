"""The product dimension, seeded from history and updated from the POS feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillstar.model.dimensions import known_categories
from tillstar.schema import NO_CATEGORY
from tillstar.sources.tables import KeyedTable, by_hash
from tillstar.streaming.job import StreamingJob

_CATEGORY = f"coalesce(known_category, '{NO_CATEGORY}')"


class StreamingProductDimension(StreamingJob):
    """Upserts new products and category changes from the POS feed.

    A missing category is stored as null so that the default label never overrides a real one.
    Duplicate lines do not affect the result, so ids need no tracking.
    """

    NAME = "products"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        history: DataFrame,
        **options,
    ):
        super().__init__(spark, source, folder, **options)
        self.history = history
        self.table = KeyedTable(
            spark, f"{folder}/dim_product_live", ["sku"], by_hash("sku")
        )

    def read(self) -> DataFrame:
        """Return each product's category and status (new, changed or same) relative to history."""
        status = f"""
            CASE WHEN loaded_as IS NULL THEN 'new'
                 WHEN loaded_as = {_CATEGORY} THEN 'same' ELSE 'changed' END"""
        products = self.table.read()
        return products.selectExpr(
            "sku", f"{_CATEGORY} AS categoria", f"{status} AS status"
        )

    def _writer(self) -> DataStreamWriter:
        if not self.table.exists():
            initial_products = known_categories(self.history)
            self.table.replace(
                initial_products.selectExpr("*", f"{_CATEGORY} AS loaded_as")
            )
        lines = self._feed().select("cd_sku", "ds_category")
        return self._each_batch(lines, self.table, self._upsert)

    def _upsert(self, lines: DataFrame, batch_id: int) -> None:
        existing = self.table.read_matching(
            lines.selectExpr("cd_sku AS sku").distinct()
        )
        previous = existing.selectExpr(
            "sku", "loaded_as", "struct(known_category) AS before"
        )
        updates = (
            known_categories(lines.union(existing.select("sku", "known_category")))
            .join(previous, "sku", "left")
            .filter("NOT before <=> struct(known_category)")
        )
        self.table.upsert(updates.drop("before"), batch=batch_id)

"""Entry points that run each streaming job on all available files in a data folder's ``sales_feed``.

A job stores its tables and checkpoints in ``output_dir`` and resumes from them on the next run.
If ``output_dir`` is omitted, it starts from scratch under the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.datasets import read_staging, table_path
from tillstar.sources.folders import resolve_output_folder
from tillstar.streaming.customers import StreamingLifecycle, StreamingOrderSequence
from tillstar.streaming.products import StreamingProductDimension
from tillstar.streaming.returns import StreamingReturnPairs
from tillstar.streaming.sales import FactAppend, HourlyStoreSales, SegmentSales
from tillstar.streaming.visits import StreamingVisits


def stream_fact_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert POS lines to fact rows exactly once, skipping lines that are already loaded."""
    job = FactAppend(
        spark,
        *_resolve_stream_paths(spark, data_dir, output_dir),
        read_staging(spark, data_dir)
    )
    return job.catch_up().select(
        "id_item",
        "pedido",
        "tipo_movimento",
        "data_hora_emissao",
        "codigo_cliente",
        "ident_loja",
        "sku",
        "qtd_venda",
        "vlr_venda",
        "lucro_bruto",
    )


def stream_store_hourly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly revenue per store, quarantining lines that arrive over three days late."""
    return HourlyStoreSales(
        spark, *_resolve_stream_paths(spark, data_dir, output_dir)
    ).catch_up()


def stream_segment_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily revenue by last lifecycle label, to show whether churned customers return."""
    history = read_staging(spark, data_dir)
    return SegmentSales(
        spark, *_resolve_stream_paths(spark, data_dir, output_dir), history
    ).catch_up()


def stream_customer_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each customer's lifecycle label for the year in progress."""
    history = read_staging(spark, data_dir)
    return StreamingLifecycle(
        spark, *_resolve_stream_paths(spark, data_dir, output_dir), history
    ).catch_up()


def stream_order_sequence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each customer's purchase sequence and intervals across the history and the feed."""
    history = read_staging(spark, data_dir)
    sequence = StreamingOrderSequence(
        spark, *_resolve_stream_paths(spark, data_dir, output_dir), history
    ).catch_up()
    return sequence.drop(
        "pedido_anterior", "data_pedido_anterior", "pos_pedido_anterior"
    )


def stream_dim_product_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new products and category changes into the product dimension."""
    history = read_staging(spark, data_dir)
    return StreamingProductDimension(
        spark, *_resolve_stream_paths(spark, data_dir, output_dir), history
    ).catch_up()


def stream_customer_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize lines by customer and store, so that split orders count as one visit."""
    return StreamingVisits(
        spark, *_resolve_stream_paths(spark, data_dir, output_dir)
    ).catch_up()


def stream_return_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match returns to sales of the same order and product in the preceding 30 days."""
    return StreamingReturnPairs(
        spark, *_resolve_stream_paths(spark, data_dir, output_dir)
    ).catch_up()


def _resolve_stream_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[str, str]:
    return table_path(data_dir, "sales_feed"), resolve_output_folder(spark, output_dir)

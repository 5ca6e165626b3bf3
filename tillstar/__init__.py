"""Retail sales and customer analytics on Spark.

Extracts are loaded into a staging table of order lines (``tillstar.ingest``). The six functions
exported here transform that table into a star schema and customer analytics tables. The other
packages provide reporting, incremental updates and machine learning.
"""

from tillstar.model.customers import customer_profile
from tillstar.model.dimensions import dim_customer, dim_product, dim_store
from tillstar.model.fact import fact_sales
from tillstar.model.orders import order_sequence

__all__ = [
    "customer_profile",
    "dim_customer",
    "dim_product",
    "dim_store",
    "fact_sales",
    "order_sequence",
]

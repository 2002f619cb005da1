"""Parquet tables of the sales, purchasing and warehouse model.

A data folder holds one Parquet dataset per entity (``invoices.parquet``,
``invoice_lines.parquet`` ...).  Reading goes through Spark's Parquet source so filters and
column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENTITIES = (
    "cities", "people", "suppliers", "stock_items", "customers", "sales_orders",
    "order_lines", "invoices", "invoice_lines", "customer_transactions",
    "purchase_orders", "purchase_order_lines", "catalog_feed",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path in a form the streaming file source accepts.

    The file stream source needs a folder or a glob.  A table may be a single Parquet
    file, so its path is given as a glob that matches exactly that name (the last letter
    as a one-character class); new files added to a table folder are then picked up too.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one entity table."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).invoices`` scans ``invoices.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

"""Where layered data lives.

``SourceTables`` reads a folder that holds one Parquet dataset per table, named
``<table>.parquet`` (the bronze exports, the category lookup and the raw-drop listing).
``Lake`` builds the paths and catalog names of one lake: ``raw/``, ``bronze/``,
``silver/`` and ``tables/`` under a root, plus a database for the catalog tables.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BRONZE_TABLES = (
    "order_loads",
    "order_item_loads",
    "customer_loads",
    "payment_loads",
    "review_loads",
    "product_loads",
    "seller_loads",
)

# Silver and sales names for each bronze export.
SILVER_NAMES = {
    "order_loads": "orders",
    "order_item_loads": "order_items",
    "customer_loads": "customers",
    "payment_loads": "payments",
    "review_loads": "reviews",
    "product_loads": "products",
    "seller_loads": "sellers",
}


class SourceTables:
    """Reads ``<folder>/<table>.parquet`` datasets."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def _identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


@dataclass(frozen=True)
class Lake:
    """Paths and names of one layered lake rooted at ``root``.

    ``dataset`` groups the files of one source system; ``database`` holds the catalog
    tables; ``table_format`` is the format of tables written by path or into the catalog.
    ``buckets`` is the number of buckets, by order_id, of the silver tables that the sales model
    joins; tables can only be joined in place while it stays the same. 0 turns buckets off.
    """

    root: str
    dataset: str = "shop"
    database: str = "shop"
    table_format: str = "parquet"
    buckets: int = 0

    def __post_init__(self):
        _identifier(self.database)

    def raw(self, name: str = "") -> str:
        return f"{self.root}/raw/{self.dataset}" + (f"/{name}" if name else "")

    def bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{self.dataset}/{name}"

    def silver(self, name: str) -> str:
        return f"{self.root}/silver/{self.dataset}/{name}"

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{self.dataset}/{name}"

    def warehouse(self) -> str:
        return f"{self.root}/warehouse/{self.database}.db"

    def table(self, name: str) -> str:
        return f"{self.database}.{_identifier(name)}"

"""Reading the catalog's stored tables (one Parquet dataset per table under a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_catalog(spark: SparkSession, source_format: str, location: str, options: dict[str, str] | None = None,
                 id_col: str = "product_id", text_col: str = "name") -> DataFrame:
    """``(product_id, name)`` of a catalog in any format Spark reads, named with its options.

    An unknown format is an error.  Ids are whole numbers and names are taken as they are.
    """
    rows = spark.read.format(source_format).options(**(options or {})).schema(f"`{id_col}` bigint, `{text_col}` string").load(location)
    return rows.select(F.col(id_col).alias("product_id"), F.col(text_col).alias("name"))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, folder).products``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

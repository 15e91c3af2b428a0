"""The product table stored by id bucket, so that a load moves only its own rows.

Equal ids lie in equal buckets.  Spark joins a day's rows with the table bucket by bucket:
the day's rows are shuffled to the buckets, while the stored ones are read in place.  How long
the shuffle of a load takes then follows the load, however large the table has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.operators import products as pr


def create_product_table(products: DataFrame, table: str, buckets: int) -> DataFrame:
    """Store the products as the catalog table ``table``; an existing one is an error.

    Take at least as many buckets as the session has shuffle partitions: with fewer, Spark may
    prefer to shuffle the table after all.
    """
    products.select(*pr.PRODUCT_COLUMNS).write.format("parquet").bucketBy(buckets, "product_id").sortBy("product_id").saveAsTable(table)
    return products.sparkSession.table(table)


def load_products(table: str, clean: DataFrame, buckets: int) -> DataFrame:
    """Add each product that the table lacks, from its first clean row; loading again adds nothing.

    ``buckets`` is the number that the table was created with.
    """
    spark = clean.sparkSession
    # The new rows come out of the join in buckets already, so each bucket gets one file per load.
    new = pr.new_products(spark.table(table), clean)
    new.write.format("parquet").mode("append").bucketBy(buckets, "product_id").sortBy("product_id").saveAsTable(table)
    return spark.table(table)

"""Reader for the raw inputs as Parquet tables.

These hold the fields of the delimited files, one table per file kind, with file name and line number.
The files themselves are read by :mod:`tillpoint.sources.delimited`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.schemas import RAW_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


# Field order of each delimited file, and whether it has a header line.
DELIMITED_LAYOUTS = {
    "product_file": (["product_id", "app", "price"], True),
    "customer_file": (["customer_id", "first_name", "last_name", "email", "address",
                       "city", "state", "zip", "birth_date"], True),
    "order_file": (["order_id", "customer_id"], False),
    "order_unit_file": (["order_id", "product_id"], False),
}

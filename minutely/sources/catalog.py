"""The product catalog CSV: header, inferred types, products numbered in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.operators.ids import dense_ids


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog CSV file(s) with a header and inferred types.

    Quoted fields may hold commas, doubled quotes and line breaks; spaces
    around values are kept; empty fields read as null.
    """
    return (spark.read.option("header", True).option("inferSchema", True).option("multiLine", True)
            .option("escape", '"').option("pathGlobFilter", "*.csv").csv(path))


def prepare_catalog(raw: DataFrame) -> DataFrame:
    """Number products 1..N in file order; keep id, name, category and price.

    A multi-line CSV file is read by one task, so the position of a row in
    its file is its position in that task; files are ordered by path.
    """
    positioned = raw.select("product_name", "category", "price",
                            F.col("_metadata.file_path").alias("_file"),
                            F.monotonically_increasing_id().alias("_at"))
    numbered = dense_ids(positioned, ["_file", "_at"], id_col="product_id")
    return numbered.select("product_id", "product_name", "category", F.col("price").cast("double").alias("price"))


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    return prepare_catalog(read_catalog(spark, path))

"""The product dimension kept current from the product change stream.

Each micro-batch adds its changes to the stored change history and derives the
next snapshot from the catalog seed and that whole history, by the upsert rules
(see operators.products).  A change batch that arrives in parts or late
therefore counts like any other, and a replayed one adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.operators import products
from minutely.streaming.tables import BatchTable

DIM_DDL = "product_id string, product_name string, category string, unit_price decimal(10,2)"


class ProductMerge:
    def __init__(self, spark: SparkSession, root: str, seed: DataFrame):
        self.spark, self.seed = spark, seed
        self.snapshots = BatchTable(spark, f"{root}/dim_product", DIM_DDL)
        self.root = root

    def _latest(self, table: BatchTable, before: int) -> DataFrame:
        latest = table.committed(before).select(F.max("batch").alias("batch"))
        return table.read(before=before, with_batch=True).join(latest, "batch", "left_semi").drop("batch")

    def dimension(self, before: int | None = None) -> DataFrame:
        """The stored dimension (the catalog seed before any batch was applied)."""
        if self.snapshots.committed(before).limit(1).count() == 0:
            return self.seed.select(*products.DIM_COLUMNS)
        return self._latest(self.snapshots, before if before is not None else 1 << 62)

    def apply(self, changes: DataFrame, batch: int) -> None:
        history = BatchTable(self.spark, f"{self.root}/product_changes", changes.schema)
        history.write(changes, batch)
        self.snapshots.write(products.apply_changes(self.seed, history.read(before=batch + 1)), batch)

"""The sales refresh chain: land stage files, type them into staging, load the star schema.

Each step is a function of (micro-batch DataFrame, batch id) that reads only
state committed by earlier batches and overwrites only its own batch output,
so Structured Streaming may retry a micro-batch (at-least-once foreachBatch)
and still produce every row and id exactly once.  The same steps run as
plain batch jobs.

Facts get dense sale ids 1..N in order of first load (loaded_at, file_name,
file_pos): a batch numbers its new facts with a range-partitioned dense
numbering, offset by the number of facts committed before it.  The product
dimension of a batch is written before its facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutely.operators import landing as ld
from minutely.operators.facts import SALE_KEY, STAGING_COLUMNS, first_copies, first_staged
from minutely.operators.ids import dense_ids
from minutely.operators.spread import sort_tasks
from minutely.session import keep_json_values
from minutely.streaming.tables import BatchTable, KeyRegistry

FEED_DDL = ("order_id string, product_id string, product_name string, category string, quantity bigint, "
            "unit_price decimal(10,2), total_amount decimal(10,2), region string, order_timestamp timestamp_ntz, "
            "file_name string, file_pos int, loaded_at timestamp_ntz, batch_id bigint")
LANDING_DDL = ("file_id bigint, file_name string, staged_at timestamp_ntz, file_pos int, element variant, "
               "loaded_at timestamp_ntz")
FILE_REJECT_DDL = "file_id bigint, file_name string, file_pos int, reason string, field string"
DIM_DDL = "product_id string, product_name string, category string, unit_price decimal(10,2)"
FACT_DDL = ("file_name string, file_pos int, sale_id bigint, order_id string, product_id string, region string, "
            "quantity bigint, total_amount decimal(10,2), sale_date date, sale_timestamp timestamp_ntz, "
            "loaded_at timestamp_ntz")
FACT_OUTPUT = ("sale_id", "order_id", "product_id", "region", "quantity", "total_amount", "sale_date",
               "sale_timestamp")


class SalesPipeline:
    """The tables of one deployment, all under `root` on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        keep_json_values(spark)
        self.landing = BatchTable(spark, f"{self.root}/landing", LANDING_DDL)
        self.landed_paths = KeyRegistry(spark, f"{self.root}/landed_paths", key=("file_name",))
        self.file_rejects = BatchTable(spark, f"{self.root}/quarantine_files", FILE_REJECT_DDL)
        self.element_rejects = BatchTable(spark, f"{self.root}/quarantine_elements", FILE_REJECT_DDL)
        self.staging = BatchTable(spark, f"{self.root}/staging", FEED_DDL)
        self.dim = BatchTable(spark, f"{self.root}/dim_product", DIM_DDL)
        self.fact = BatchTable(spark, f"{self.root}/fact_sales", FACT_DDL, partition_by=("sale_date",))
        self.fact_keys = KeyRegistry(spark, f"{self.root}/fact_keys")
        self.id_ranges = BatchTable(spark, f"{self.root}/sale_id_ranges", "first_id bigint, last_id bigint")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    # --- step 1: land ---------------------------------------------------------------

    SEED_BATCH = -1

    def seed_loaded_paths(self, paths: DataFrame) -> None:
        """Register paths loaded by other means (e.g. the staging feed's file names), once."""
        if not self.landed_paths.has_batch(self.SEED_BATCH):
            self.landed_paths.add(paths.select("file_name").distinct(), self.SEED_BATCH)

    def land_batch(self, files: DataFrame, batch: int) -> DataFrame:
        """Land the counted uploads among `files`; returns this batch's landing rows.

        Paths seeded as loaded, or landed by earlier batches, are skipped.
        """
        seen = self.landed_paths.seen(files, before=batch)
        # Each counted body is parsed once; landing rows and file rejects both read the parse.
        # Stored uploads are small but slow to parse, so they are dealt out to all tasks first.
        parsed = ld.parse_bodies(ld.counted_uploads(files, seen).repartition("file_name")).persist()
        try:
            landed = ld.land(parsed).withColumn("loaded_at", F.localtimestamp())
            self.landing.write(landed, batch)
            self.file_rejects.write(ld.malformed_files(parsed), batch)
            self.landed_paths.add(parsed.select("file_name"), batch)
        finally:
            parsed.unpersist()
        return self.landing.read(with_batch=True).where(F.col("batch") == batch).drop("batch")

    # --- step 2: type ---------------------------------------------------------------

    def type_batch(self, landed: DataFrame, batch: int, batch_id: int) -> DataFrame:
        """Type landed elements into staging rows (sale_feed layout) and quarantine the rest."""
        typed = ld.typed_elements(landed).persist()
        try:
            rows = ld.staging_rows(typed).select(
                *ld.STAGING_TYPED, F.localtimestamp().alias("loaded_at"), F.lit(batch_id).cast("bigint").alias("batch_id"))
            self.staging.write(rows, batch)
            self.element_rejects.write(ld.element_rejects(typed), batch)
        finally:
            typed.unpersist()
        return self.staging.read(with_batch=True).where(F.col("batch") == batch).drop("batch")

    # --- step 3: star schema -------------------------------------------------------

    def load_facts_batch(self, staged: DataFrame, batch: int) -> None:
        """Append this batch's new sales to the fact and first-seen products to the dimension."""
        known_products = self.dim.read(before=batch).select("product_id")
        new_products = (first_staged(staged.where(F.col("product_id").isNotNull()),
                                     "product_name", "category", "unit_price",
                                     key=("product_id",), order=("loaded_at", "file_name", "file_pos"))
                        .join(known_products, "product_id", "left_anti"))
        self.dim.write(new_products, batch)

        firsts = first_copies(staged, *STAGING_COLUMNS)
        # Only earlier facts of the files in this batch can repeat a sale of it.
        new = firsts.join(self.fact_keys.seen(staged, before=batch), list(SALE_KEY), "left_anti")
        base = self.id_ranges.read(before=batch).select(F.coalesce(F.max("last_id"), F.lit(0))).first()[0]
        tasks = sort_tasks(staged)
        numbered = dense_ids(new, ["loaded_at", "file_name", "file_pos"], id_col="sale_id", start=base + 1,
                             num_partitions=tasks)
        facts = numbered.select(
            *SALE_KEY, "sale_id", "order_id", "product_id", "region", "quantity", "total_amount",
            F.to_date("order_timestamp").alias("sale_date"), F.col("order_timestamp").alias("sale_timestamp"),
            "loaded_at")
        self.fact.write(facts, batch, sort_by=("sale_date", "region"))
        self.fact_keys.add(numbered, batch, tasks)
        self.id_ranges.write(numbered.agg(F.min("sale_id").alias("first_id"), F.max("sale_id").alias("last_id")),
                             batch)

    # --- readers --------------------------------------------------------------------

    def facts(self) -> DataFrame:
        return self.fact.read()

    def products(self) -> DataFrame:
        return self.dim.read()


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an availableNow query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start(stream: DataFrame, handler, checkpoint: str, continuous: bool = False,
          interval: str = "1 minute") -> StreamingQuery:
    """Run `handler(df, batch_id)` per micro-batch: on all available input, or every `interval`."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)
    return writer.start()

"""Loading jobs: stage files to landing, landing to staging, staging to the star schema,
the stored KPIs kept current per load, and consumers of the staging feed.

Batch jobs and streams share the step functions of streaming.pipeline.  Every
job keeps its tables, stream checkpoints and positions in a folder of the
shared job area and returns the resulting table read back.  The folder is a
fresh one unless `run_id` names it: a call with the `run_id` of an earlier one
continues there and handles only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutely.operators import landing as ld
from minutely.operators import products, recovery
from minutely.operators.facts import STAGING_COLUMNS
from minutely.plans import dashboard
from minutely.session import keep_json_values
from minutely.sources.tables import read_table, stream_table
from minutely.sources.workspace import job_area
from minutely.streaming import aggregates as agg
from minutely.streaming.pipeline import FACT_OUTPUT, FEED_DDL, SalesPipeline, run_available, start
from minutely.streaming.positions import FeedConsumer
from minutely.streaming.products import ProductMerge

CONSUMER_POSITION = "2025-09-15 00:00:00"

# --- reference SQL ---------------------------------------------------------------------

# Facts numbered 1..N in order of first load (loaded_at, file_name, file_pos).
PROCESS_NEW_SALES_SQL = """WITH firsts AS (
    SELECT * FROM sale_feed
    QUALIFY row_number() OVER (PARTITION BY file_name, file_pos ORDER BY loaded_at) = 1)
SELECT CAST(row_number() OVER (ORDER BY loaded_at, file_name, file_pos) AS BIGINT) AS sale_id,
       order_id, product_id, region, quantity, total_amount,
       CAST(order_timestamp AS DATE) AS sale_date, order_timestamp AS sale_timestamp
FROM firsts"""

STAGING_CHANGE_FEED_SQL = f"SELECT * FROM sale_feed WHERE loaded_at > TIMESTAMP '{CONSUMER_POSITION}'"

SALES_JSON_EXPORT_SQL = "SELECT batch_id, CAST(count(*) AS BIGINT) AS lines FROM sale_feed GROUP BY batch_id"

INCREMENTAL_AGGREGATE_REFRESH_SQL = f"""WITH {dashboard.SALE_FACTS_SQL}
SELECT {dashboard.REGION_NAME_SQL} AS region, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units
FROM sale_facts GROUP BY 1"""
FEED_COLUMNS = tuple(c.split()[0] for c in FEED_DDL.split(", "))


def _feed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_feed").select("file_name").distinct()


def _next_feed_batch(spark: SparkSession, data_dir: str) -> int:
    return read_table(spark, data_dir, "sale_feed").select(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0] + 1


# --- JSON arrays and landing ------------------------------------------------------------

def json_array_explode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every staged body that is exactly one JSON array."""
    keep_json_values(spark)
    files = read_table(spark, data_dir, "sale_files")
    return ld.explode_arrays(files, pos_name="pos").select(
        "file_id", F.col("pos").cast("int").alias("pos"), F.to_json("v").alias("element"))


def landing_bulk_load_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """One batch copy of all counted stage files into landing; a rerun would add nothing."""
    pipe = SalesPipeline(spark, job_area(spark, "landing_bulk_load", run_id))
    pipe.seed_loaded_paths(_feed_paths(spark, data_dir))
    pipe.land_batch(read_table(spark, data_dir, "sale_files"), pipe.landed_paths.table.next_batch())
    return ld.landing_texts(pipe.landing.read())


def stage_file_ingest_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Stream the stage into landing, each counted file once, resumable from its checkpoint."""
    pipe = SalesPipeline(spark, job_area(spark, "stage_file_ingest", run_id))
    pipe.seed_loaded_paths(_feed_paths(spark, data_dir))
    run_available(start(stream_table(spark, data_dir, "sale_files"), pipe.land_batch, pipe.checkpoint("ingest")))
    return ld.landing_texts(pipe.landing.read())


def _land_and_type(spark: SparkSession, data_dir: str, job: str, run_id: str | None = None) -> SalesPipeline:
    pipe = SalesPipeline(spark, job_area(spark, job, run_id))
    pipe.seed_loaded_paths(_feed_paths(spark, data_dir))
    batch = pipe.landed_paths.table.next_batch()
    landed = pipe.land_batch(read_table(spark, data_dir, "sale_files"), batch)
    pipe.type_batch(landed, batch, _next_feed_batch(spark, data_dir) + batch)
    return pipe


def staging_load_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Land the counted stage files and type their elements into staging rows."""
    pipe = _land_and_type(spark, data_dir, "staging_load", run_id)
    return pipe.staging.read().select(*ld.STAGING_TYPED)


def staging_rejects_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Every counted file and element the staging load rejects, with the reason."""
    pipe = _land_and_type(spark, data_dir, "staging_rejects", run_id)
    return pipe.file_rejects.read().unionByName(pipe.element_rejects.read()).select(*ld.REJECT_COLUMNS)


def recover_sales(pipe: SalesPipeline, files: DataFrame, batch_id: int) -> None:
    """Append the readable sales of rejected files and elements to staging, and quarantine the rest.

    Each path is handled once: a later run passes over it, and a run that broke off is done again.
    """
    batch = pipe.landed_paths.table.next_batch()
    counted = ld.counted_uploads(files, pipe.landed_paths.seen(files, before=batch))
    typed = recovery.typed_strictly(recovery.candidates(counted)).persist()
    try:
        loaded = (F.localtimestamp().alias("loaded_at"), F.lit(batch_id + batch).cast("long").alias("batch_id"))
        pipe.staging.write(typed.where("readable").select(*ld.STAGING_TYPED, *loaded), batch)
        unreadable = typed.where("NOT readable").select(
            "file_id", "file_name", "file_pos", F.lit("unreadable").alias("reason"), F.lit(None).cast("string").alias("field"))
        pipe.element_rejects.write(unreadable, batch)
        nothing = ld.malformed_files(ld.parse_bodies(counted)).join(typed.select("file_name"), "file_name", "left_anti")
        pipe.file_rejects.write(nothing, batch)
        pipe.landed_paths.add(counted, batch)
    finally:
        typed.unpersist()


def rejected_sales_recovery_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Sales recovered from the stage files and elements that the staging load rejects."""
    pipe = SalesPipeline(spark, job_area(spark, "rejected_sales_recovery", run_id))
    pipe.seed_loaded_paths(_feed_paths(spark, data_dir))
    recover_sales(pipe, read_table(spark, data_dir, "sale_files"), _next_feed_batch(spark, data_dir))
    return pipe.staging.read().select("file_name", "file_pos", *STAGING_COLUMNS)


def _stage_cycle(pipe: SalesPipeline, loaded: DataFrame, first_batch_id: int):
    pipe.seed_loaded_paths(loaded)

    def handle(files: DataFrame, epoch: int) -> None:
        landed = pipe.land_batch(files, epoch)
        pipe.type_batch(landed, epoch, first_batch_id + epoch)
    return handle


def staging_load_stream_job(spark: SparkSession, data_dir: str, continuous: bool = False,
                            run_id: str | None = None) -> DataFrame:
    """Stream stage files through landing into staging, one micro-batch per load cycle."""
    pipe = SalesPipeline(spark, job_area(spark, "staging_load_stream", run_id))
    handler = _stage_cycle(pipe, _feed_paths(spark, data_dir), _next_feed_batch(spark, data_dir))
    run_available(start(stream_table(spark, data_dir, "sale_files"), handler, pipe.checkpoint("stage_cycle"),
                        continuous))
    return pipe.staging.read().select(*ld.STAGING_TYPED)


# --- star schema ---------------------------------------------------------------------------

def process_new_sales_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Consume staging as a stream; append facts with dense ids and insert first-seen products."""
    pipe = SalesPipeline(spark, job_area(spark, "process_new_sales", run_id))
    run_available(start(stream_table(spark, data_dir, "sale_feed"), pipe.load_facts_batch,
                        pipe.checkpoint("fact_load")))
    return pipe.facts().select(*FACT_OUTPUT)


def sales_refresh_cycle_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The scheduled chain: stage -> landing -> staging, then staging (old and new) -> star schema."""
    pipe = SalesPipeline(spark, job_area(spark, "sales_refresh_cycle", run_id))
    handler = _stage_cycle(pipe, _feed_paths(spark, data_dir), _next_feed_batch(spark, data_dir))
    run_available(start(stream_table(spark, data_dir, "sale_files"), handler, pipe.checkpoint("stage_cycle")))
    new_staging = (spark.readStream.schema(pipe.staging._stored).parquet(pipe.staging.path)
                   .select(*FEED_COLUMNS))
    staging = stream_table(spark, data_dir, "sale_feed").select(*FEED_COLUMNS).unionByName(new_staging)
    run_available(start(staging, pipe.load_facts_batch, pipe.checkpoint("fact_load")))
    return pipe.facts().select("file_name", "file_pos", *FACT_OUTPUT)


def independent_consumers_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Two consumers of the staging feed, facts and products, each with its own position.

    Returns one row per consumer and committed batch, with the rows the
    consumer's table holds.
    """
    area = job_area(spark, "independent_consumers", run_id)
    facts = SalesPipeline(spark, f"{area}/facts")
    product_side = SalesPipeline(spark, f"{area}/products")

    def products_only(df: DataFrame, epoch: int) -> None:
        known = product_side.dim.read(before=epoch).select("product_id")
        first = dashboard.product_dimension(df).join(known, "product_id", "left_anti")
        product_side.dim.write(first, epoch)

    run_available(start(stream_table(spark, data_dir, "sale_feed"), facts.load_facts_batch,
                        facts.checkpoint("fact_consumer")))
    run_available(start(stream_table(spark, data_dir, "sale_feed"), products_only,
                        product_side.checkpoint("product_consumer")))
    fact_rows = facts.facts().select(F.count(F.lit(1))).scalar()
    product_rows = product_side.products().select(F.count(F.lit(1))).scalar()
    return (facts.fact.committed().select(F.lit("facts").alias("consumer"), "batch", "committed_at",
                                          fact_rows.alias("rows"))
            .unionByName(product_side.dim.committed().select(F.lit("products").alias("consumer"), "batch",
                                                             "committed_at", product_rows.alias("rows"))))


def staging_change_feed_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Pending staging rows for a consumer positioned at CONSUMER_POSITION (a peek; it does not move)."""
    consumer = FeedConsumer(spark, job_area(spark, "staging_change_feed", run_id), "gold_consumer")
    consumer.start_at(CONSUMER_POSITION)
    return consumer.peek(read_table(spark, data_dir, "sale_feed"))


# --- stored KPIs ----------------------------------------------------------------------------

def _run_aggregate(spark: SparkSession, data_dir: str, job: str, factory, run_id: str | None = None) -> DataFrame:
    area = job_area(spark, job, run_id)
    state = factory(spark, area)
    run_available(start(stream_table(spark, data_dir, "sale_feed"), state.apply, f"{area}/checkpoints/sums"))
    return state.snapshot()


def sales_per_minute_stream_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return _run_aggregate(spark, data_dir, "sales_per_minute_stream", agg.sales_per_minute_state, run_id) \
        .select("region", "mins", "tot_sales")


def revenue_by_region_stream_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return _run_aggregate(spark, data_dir, "revenue_by_region_stream", agg.revenue_by_region_state, run_id) \
        .select("total_revenue", "region")


def units_sold_stream_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return _run_aggregate(spark, data_dir, "units_sold_stream", agg.units_sold_state, run_id).select("total_units")


def tot_revenue_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Stored revenue per region, refreshed with each load."""
    return _run_aggregate(spark, data_dir, "tot_revenue", agg.revenue_by_region_state, run_id) \
        .select("total_revenue", "region")


def tot_units_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Stored units sold, refreshed with each load."""
    return _run_aggregate(spark, data_dir, "tot_units", agg.units_sold_state, run_id).select("total_units")


def incremental_aggregate_refresh_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return _run_aggregate(spark, data_dir, "incremental_aggregate_refresh", agg.region_sums_state, run_id) \
        .select("region", "total_revenue", "total_units")


# --- product change stream ------------------------------------------------------------------

def product_merge_stream_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    area = job_area(spark, "product_merge_stream", run_id)
    merge = ProductMerge(spark, area, products.catalog_dimension(read_table(spark, data_dir, "catalog_rows")))
    run_available(start(stream_table(spark, data_dir, "product_changes"), merge.apply,
                        f"{area}/checkpoints/changes"))
    return merge.dimension().select(*products.DIM_COLUMNS)


# --- producer files ------------------------------------------------------------------------

def sales_json_export_job(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Write every staged row back out as gzip JSON array files per load batch; count what reads back."""
    from minutely.sources.stage import read_json_batches, write_json_batches
    path = job_area(spark, "sales_json_export", run_id) + "/stage"
    write_json_batches(read_table(spark, data_dir, "sale_feed"), path)
    return read_json_batches(spark, path).groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))

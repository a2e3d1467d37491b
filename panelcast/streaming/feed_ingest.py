"""Incremental ingestion of store feed deliveries.

Stores deliver feed records as Parquet files dropped into a folder. Each
micro-batch validates its records with the same column expressions as the
batch merge, writes rejected ones (with their reason) to a quarantine folder
and, per (unique_id, ds), the record that wins by latest arrival, then larger
units, then larger record id. No state is kept between batches, so late
corrections count however late they are.

Every micro-batch writes to its own folders named by the batch id with mode
"overwrite", so a batch replayed after a failure replaces its own output.
`current_feed_values` folds all batches to one row per key, which equals the
batch result `latest_feed_values` over every record delivered so far.

`start_panel_ingest` goes further and keeps the daily panel itself current: each
micro-batch rewrites the months that its records touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources.feed import QUARANTINE_COLS, merge_into_months, validate_feed, winning_records
from panelcast.sources.stage import StageStore

FEED_SCHEMA = ("record_id bigint, store_id string, item_id string, business_date string, units string, "
               "received_at timestamp, batch_id string")


def read_feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, schema: str | T.StructType = FEED_SCHEMA) -> DataFrame:
    """Stream of raw feed records from Parquet files arriving in `source_dir`."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream; returns the running query.

    `output_dir` receives `updates/batch=<id>/` and `quarantine/batch=<id>/`
    folders; `checkpoint_dir` holds the stream's offsets and must be
    on storage every executor reaches. With `available_now` the query
    processes every file present at start and stops; otherwise it keeps
    running and picks up new deliveries.
    """
    out = output_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = validate_feed(batch).persist()
        rejected = checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLS)
        rejected.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        winning_records(checked.where("reason is null")).write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")
        checked.unpersist()

    stream = read_feed_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(write_batch)
    stream = stream.option("checkpointLocation", checkpoint_dir.rstrip("/"))
    return (stream.trigger(availableNow=True) if available_now else stream).start()


def start_panel_ingest(
    spark: SparkSession, source_dir: str, base: str, panel: str, quarantine: str,
    available_now: bool = True, max_files_per_trigger: int | None = None, root: str | None = None,
) -> StreamingQuery:
    """Merge deliveries into a daily panel as they arrive; returns the running query.

    `base`, `panel` and `quarantine` name stages in parts under `root` (see
    `StageStore`). `panel` starts as `base`, a panel in months, which is never
    changed, and always equals one merge of all records delivered so far.
    `quarantine` gets every rejected record once, however often it is delivered.
    The stream's offsets lie beside the panel, so a stopped ingest goes on where
    it ended; a micro-batch that is repeated after a failure changes nothing.
    """
    folder = StageStore(spark, root).root
    schema = spark.read.parquet(source_dir).schema

    def merge_delivery(batch: DataFrame, batch_id: int) -> None:
        store, part = StageStore(batch.sparkSession, folder), f"{batch_id}"
        checked = validate_feed(batch).persist()
        merge_into_months(store, base if store.parts(panel) is None else panel, panel, winning_records(checked.where("reason is null")))
        rejected = checked.where("reason is not null").select(*QUARANTINE_COLS).dropDuplicates(["record_id"])
        known = store.parts(quarantine) or {}
        if known:
            earlier = store.read_parts(quarantine, [p for p in known if p != part])
            rejected = rejected.join(earlier.select("record_id"), "record_id", "left_anti").select(*QUARANTINE_COLS)
        store.write_parts(rejected.withColumn("delivery", F.lit(part)), quarantine, "delivery", keep=known)
        checked.unpersist()

    stream = read_feed_stream(spark, source_dir, max_files_per_trigger, schema).writeStream.foreachBatch(merge_delivery)
    stream = stream.option("checkpointLocation", f"{folder}/{panel}/offsets")
    return (stream.trigger(availableNow=True) if available_now else stream).start()


def current_feed_values(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per (unique_id, ds): the winning units so far and the winning record id."""
    emitted = spark.read.parquet(f"{output_dir.rstrip('/')}/updates")
    best = emitted.groupBy("unique_id", "ds").agg(F.max("best").alias("best"))
    return best.select("unique_id", "ds", F.col("best.units_num").alias("y"), F.col("best.record_id").alias("record_id"))


def quarantined_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every rejected record with its reason."""
    return spark.read.parquet(f"{output_dir.rstrip('/')}/quarantine").select(*QUARANTINE_COLS)

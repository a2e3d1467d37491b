"""The feed stream, fed in several deliveries, ends with the same winners and quarantine as the batch merge."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.sources import feed as FD
from panelcast.streaming import feed_ingest as FI


def test_stream_matches_batch(spark, data_root):
    feed = spark.read.parquet(os.path.join(data_root, "odd", "pos_feed.parquet")).select(
        F.col("record_id").cast("bigint").alias("record_id"), "store_id", F.col("item_id").cast("string").alias("item_id"),
        "business_date", "units", F.col("received_at").cast("timestamp").alias("received_at"), "batch_id")
    work = tempfile.mkdtemp(prefix="feed-stream-")
    src, out, ckpt = (os.path.join(work, d) for d in ("src", "out", "ckpt"))
    # three deliveries, split by arrival order, each landing as its own files
    ranked = feed.withColumn("_part", F.ntile(3).over(Window.orderBy("received_at", "record_id")))
    for part in (1, 2, 3):
        ranked.where(F.col("_part") == part).drop("_part").write.parquet(os.path.join(src, f"delivery={part}"))
    q = FI.start_feed_ingest(spark, os.path.join(src, "*"), out, ckpt, available_now=True)
    q.awaitTermination()

    got = {(r.unique_id, r.ds): (r.y, r.record_id) for r in FI.current_feed_values(spark, out).collect()}
    checked = FD.validate_feed(feed)
    want = {(r.unique_id, r.ds): (r.y, r.record_id)
            for r in FD.latest_feed_values(checked.where("reason IS NULL")).collect()}
    assert got == want
    bad_got = sorted((r.record_id, r.reason) for r in FI.quarantined_records(spark, out).collect())
    bad_want = sorted((r.record_id, r.reason) for r in checked.where("reason IS NOT NULL").collect())
    assert bad_got == bad_want


def test_replayed_batch_does_not_duplicate(spark, data_root):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.001", "pos_feed.parquet")).select(
        F.col("record_id").cast("bigint").alias("record_id"), "store_id", F.col("item_id").cast("string").alias("item_id"),
        "business_date", "units", F.col("received_at").cast("timestamp").alias("received_at"), "batch_id")
    work = tempfile.mkdtemp(prefix="feed-stream-")
    src, out, ckpt = (os.path.join(work, d) for d in ("src", "out", "ckpt"))
    feed.write.parquet(os.path.join(src, "delivery=1"))
    FI.start_feed_ingest(spark, os.path.join(src, "*"), out, ckpt).awaitTermination()
    first = FI.current_feed_values(spark, out).count()
    # a second run over the same checkpoint finds nothing new and leaves the result unchanged
    FI.start_feed_ingest(spark, os.path.join(src, "*"), out, ckpt).awaitTermination()
    assert FI.current_feed_values(spark, out).count() == first
    assert first == FD.latest_feed_values(FD.validate_feed(feed).where("reason IS NULL")).count()

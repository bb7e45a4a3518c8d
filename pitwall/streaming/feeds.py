"""Streaming feed ingest: land feed pages as they arrive, with the batch ingest's final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.ingest import land_pages
from pitwall.schemas import FEED_PAGES
from pitwall.session import dataset_store
from pitwall.sources import feeds
from pitwall.streaming.common import add_updates, read_stream, run_until_caught_up, stored_updates


def streaming_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land lap and weather pages as they stream in; return per-feed page and record counts.

    Each micro-batch's pages are kept in partitions of their own by session
    and batch (a replayed batch overwrites them).  The sessions that it touches
    are landed again from all their pages, so a page fetched again later
    replaces the earlier fetch whatever order they arrive in; pages of other
    sessions are not read.
    """
    root = dataset_store(spark, data_dir, "streams", "streaming_feed_ingest")
    path, checkpoint = f"{root}/pages", f"{root}/checkpoint"
    stream = read_stream(spark, data_dir, "feed_pages", FEED_PAGES)

    def land(batch: DataFrame, batch_id: int) -> None:
        add_updates(path, batch, batch_id)
        stored = stored_updates(batch.sparkSession, path, FEED_PAGES)
        if stored is not None:
            touched = [row.SessionKey for row in stored.where(F.col("batch") == batch_id).select("SessionKey").distinct().collect()]
            land_pages(stored.where(F.col("SessionKey").isin(touched)).dropDuplicates(["page_id"]).drop("batch"), root)

    run_until_caught_up(stream.writeStream.foreachBatch(land), checkpoint)
    stored = stored_updates(spark, path, FEED_PAGES)
    pages = spark.createDataFrame([], FEED_PAGES) if stored is None else stored
    return feeds.page_counts(feeds.page_marks(pages.dropDuplicates(["page_id"])))

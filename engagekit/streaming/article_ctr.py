"""Per-article clicks, impressions and CTR kept current over a stream of impression logs.

The stream reads Parquet files of the behaviors layout from a folder.  One
query removes the impressions seen before, and each micro-batch of new ones is

1. split into its tokens, as in the batch job;
2. summed per (split, news_id) and written as the batch's part of the totals;
3. searched for bad tokens, which are written beside it.

The totals are the sum of these parts, so the only state is one row per
impression id.  It has no watermark, because re-delivered copies may come at any
delay and late rows are never dropped.  On a cluster, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so the
ids live on local disk instead of the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from engagekit.operators import impressions as imp
from engagekit.schemas import BEHAVIORS
from engagekit.streaming.sink import batch_writer

PART_SCHEMA = "split STRING, news_id STRING, total_clicks BIGINT, total_impressions BIGINT, first_seen TIMESTAMP"


def _batch_writer(sink: str):
    """``foreachBatch`` function writing the totals and the bad tokens of each batch; a replay overwrites both."""
    write_totals, write_bad_tokens = batch_writer(f"{sink}/totals"), batch_writer(f"{sink}/bad_tokens")

    def write(lists: DataFrame, batch_id: int) -> None:
        # Kept for both writes, so the state is read and updated once.
        lists.persist()
        try:
            tokens = imp.split_tokens(lists)
            write_totals(imp.article_engagement(imp.shown_articles(tokens)).drop("ctr"), batch_id)
            write_bad_tokens(imp.set_aside_tokens(tokens), batch_id)
        finally:
            lists.unpersist()

    return write


def start_stream_article_ctr(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream.

    ``sink`` receives ``<sink>/totals/batch=<id>`` and ``<sink>/bad_tokens/batch=<id>``;
    ``checkpoint`` holds the offsets and the ids seen.  With ``available_now``
    the query processes what is in ``source_dir`` and stops.
    """
    source = spark.readStream.schema(BEHAVIORS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = imp.packed_lists(source).writeStream.outputMode("append").foreachBatch(_batch_writer(sink))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def article_ctr_state(spark: SparkSession, sink: str) -> DataFrame:
    """The current per-article totals: the sum of what the batches wrote."""
    return imp.add_up_engagement(spark.read.schema(PART_SCHEMA).parquet(f"{sink}/totals"))


def run_article_ctr_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Process everything in ``source_dir`` (resuming from ``checkpoint``) and return the totals."""
    start_stream_article_ctr(spark, source_dir, sink, checkpoint, files_per_batch).awaitTermination()
    return article_ctr_state(spark, sink)

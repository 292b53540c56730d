"""Streaming review moderation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.operators import cdc, facts, text
from tidemart.operators.dedup import DEDUP_KEYS
from tidemart.streaming.jobs import _per_batch, _trigger, _use_rocksdb, read_batches
from tidemart.streaming.state import SeenFilter

FEED_SCHEMA = ("user_id long, order_id long, consignee string, ts_ms long, ds string, msg string,"
               " is_violation int, violation_grade string, violation_msg string")


def review_moderation_stream(raw: DataFrame, dictionary: DataFrame, lexicon: DataFrame, out: str, checkpoint: str,
                             capacity: int = 1_000_000, fp_rate: float = 0.01, ranges: int = 64,
                             available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Publish each review of an order once, graded by the banned words of ``lexicon``, to the feed at ``out``.

    Reviews meet the versions of their order from within a minute, however late either comes. Repeats
    of a review are told by Bloom filters in the state store, one row of filters for each of ``ranges``
    ranges of keys, so they last over restarts and a repeated batch gives the same rows. Both the number of
    ``ranges`` and their first ``capacity`` stay as they are for the life of a checkpoint.
    """
    _use_rocksdb(raw.sparkSession)
    changes = cdc.decode_changes(raw, ["comment_info", "order_info"], redeliveries=True)
    reviews = facts.comment_order_wide(changes, dictionary).select(
        F.pmod(F.xxhash64(*DEDUP_KEYS), F.lit(ranges)).alias("key_range"), "user_id", "order_id",
        F.col("info_consignee").alias("consignee"), "ts_ms", "ds", F.col("comment_txt").alias("msg"))
    first = reviews.groupBy("key_range").transformWithStateInPandas(
        statefulProcessor=SeenFilter(DEDUP_KEYS, math.ceil(capacity / ranges), fp_rate), outputStructType=reviews.schema,
        outputMode="Append", timeMode="None")

    def grade(batch: DataFrame, _: int) -> DataFrame:
        return text.flag_contains(text.flag_exact(batch.drop("key_range"), lexicon), lexicon)

    w = first.writeStream.foreachBatch(_per_batch(out, grade)).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def read_feed(spark: SparkSession, out: str) -> DataFrame:
    """All graded reviews published so far."""
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    return read_batches(spark, out, schema).select(*schema.names)

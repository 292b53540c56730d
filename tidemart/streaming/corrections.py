"""Window summaries that late and repeated messages correct.

A stream keeps what it knows of every key (an order's lines, a user's login days)
in a table beside its checkpoint. For the keys that a micro-batch touches, the
summary is worked out from what was known before and from what is known
now, by the same operators as in batch; the old share is taken back from the serving
table and the new one added. So the table is always that of one batch run over
all messages so far, wherever batches are cut, and nothing is too late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.times import date_text
from tidemart.functions.values import as_long
from tidemart.operators import cdc, facts, logs, summaries
from tidemart.sources.sinks import exists, merge_differences, read_totals
from tidemart.streaming.jobs import read_upserts

# Keys are dealt into BUCKETS folders, of which a batch reads those it has keys of.
# Every FOLD batches all that is kept goes into one table, so a batch never reads more than FOLD tables.
BUCKETS = 16
FOLD = 20


@dataclass
class Summary:
    """``known`` turns messages into rows with a ``key``; ``fold`` drops rows that no longer matter,
    also when it is applied again later; ``totals`` sums the rows of whole keys per window start ``_w`` and ``groups``,
    with columns as in ``schema``. A window is there as long as one of ``counts`` is above zero."""

    known: Callable[[DataFrame], DataFrame]
    fold: Callable[[DataFrame], DataFrame]
    totals: Callable[[DataFrame], DataFrame]
    groups: list[str]
    measures: list[str]
    counts: list[str]
    schema: str


def _known_before(spark: SparkSession, path: str, batch_id: int, fold: Callable[[DataFrame], DataFrame], schema) -> DataFrame:
    """What earlier batches left: the last folded table and the batches since."""
    def read(start: int, end: int) -> DataFrame:
        places = [f"{path}/part=folded-{start}", *[f"{path}/part=batch-{n}" for n in range(start, end)]]
        found = [p for p in places if exists(spark, p)]
        return spark.read.schema(schema).option("basePath", path).parquet(*found).select(*schema.names) if found else spark.createDataFrame([], schema)

    start = batch_id - batch_id % FOLD
    if start and start == batch_id:
        # Bucket by bucket: keys stay together.
        folded = fold(read(start - FOLD, start)).select(*schema.names)
        folded.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/part=folded-{start}")
    return read(start, batch_id)


def _take_in(new: DataFrame, path: str, batch_id: int, fold: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Keep the batch's rows below ``path``; returns what was known before of its keys, and its own rows."""
    spark = new.sparkSession
    new = new.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(BUCKETS)).cast("int"))
    new.write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/part=batch-{batch_id}")
    new = spark.read.schema(new.schema).parquet(f"{path}/part=batch-{batch_id}")
    buckets = [r.bucket for r in new.select("bucket").distinct().collect()]
    before = _known_before(spark, path, batch_id, fold, new.schema)
    return before.where(F.col("bucket").isin(buckets)).join(new.select("key").distinct(), "key", "left_semi").select(*new.columns), new


def _start(raw: DataFrame, run: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = raw.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def corrected_stream(raw: DataFrame, summary: Summary, out: str, checkpoint: str, available_now: bool = True,
                     interval: str | None = None) -> StreamingQuery:
    """Keep the summary of a topic in the serving table at ``out``/totals; read it with ``read_corrected``.

    Tables of a batch are named by its id and written before the totals change, so a
    restart or a replayed batch leaves the same totals. What is known never expires.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        before, new = _take_in(summary.fold(summary.known(batch)), f"{out}/known", batch_id, summary.fold)
        before = before.persist()
        now = summary.totals(summary.fold(before.unionByName(new)))
        back = summary.totals(summary.fold(before)).select("_w", *summary.groups, *[(-F.col(m)).cast(now.schema[m].dataType).alias(m) for m in summary.measures])
        changed = now.select(*back.columns).unionByName(back).withColumn("day", date_text("_w", "yyyyMMdd").cast("int"))
        merge_differences(changed, f"{out}/totals", ["_w", *summary.groups], summary.measures, batch_id)
        before.unpersist()

    return _start(raw, run, checkpoint, available_now, interval)


def read_corrected(spark: SparkSession, summary: Summary, out: str) -> DataFrame:
    """The totals per window start ``_w`` and group."""
    return read_totals(spark, f"{out}/totals", summary.schema, summary.counts).select("_w", *summary.groups, *summary.measures)


# Fields of order lines and headers that the order summaries need.
ORDER_FIELDS = ["id", "order_id", "sku_id", "sku_num", "order_price", "split_activity_amount", "split_coupon_amount", "split_total_amount", "user_id", "province_id"]
# And those of whole lines with their activity and coupon.
LINE_FIELDS = [*ORDER_FIELDS, "sku_name", "create_time", "order_detail_id", "activity_id", "activity_rule_id", "coupon_id"]


def _order_inserts(batch: DataFrame, tables: tuple[str, ...] = ("order_detail", "order_info"), fields: list[str] = ORDER_FIELDS) -> DataFrame:
    inserts = cdc.decode_changes(batch, tables, redeliveries=True).where("op = 'c'")
    order = F.when(F.col("table_name") == "order_info", F.col("after")["id"]).otherwise(F.col("after")["order_id"])
    return inserts.select(as_long(order).alias("key"), "seq", "arrival_time", "table_name", "op", "ts_ms", "digest",
                          F.map_filter("after", lambda k, v: k.isin(fields)).alias("after")).where("key is not null")


def _first_deliveries(rows: DataFrame) -> DataFrame:
    """A text delivered again, in whichever batch, counts at its first position."""
    rest = [c for c in rows.columns if c not in ("digest", "seq")]
    return rows.groupBy("digest").agg(F.min("seq").alias("seq"), F.min_by(F.struct(*rest), "seq").alias("_r")).select("digest", "seq", "_r.*")


def _order_lines(rows: DataFrame) -> DataFrame:
    return facts.order_lines(rows).join(facts.order_headers(rows), "order_id")


def _firsts(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Only the first row of each local day matters, per ``keys``."""
    def fold(rows: DataFrame) -> DataFrame:
        carried = [c for c in rows.columns if c not in (*keys, "ts", "log_id")]
        return summaries.first_of_day(rows, keys, "ts", "log_id", carried).drop("_date")
    return fold


SKU_ORDERS = Summary(_order_inserts, _first_deliveries, lambda rows: summaries.sku_order_sums(_order_lines(rows)),
                     ["sku_id"], ["line_count", *summaries.SKU_AMOUNTS], ["line_count"],
                     "_w long, sku_id long, line_count long, original_amount decimal(38,4), activity_reduce_amount decimal(38,2),"
                     " coupon_reduce_amount decimal(38,2), order_amount decimal(38,2)")
# All lines of an order are at hand at once, so its share in a province's count is 0 or 1.
PROVINCE_ORDERS = Summary(_order_inserts, _first_deliveries, lambda rows: summaries.province_order_sums(_order_lines(rows)),
                          ["province_id"], ["order_count", "order_amount"], ["order_count"],
                          "_w long, province_id long, order_count long, order_amount decimal(38,2)")
USER_LOGINS = Summary(lambda batch: summaries.logins(logs.page_rows(batch, repair=False)).select(F.col("uid").alias("key"), "uid", "ts", "log_id"),
                      _firsts(["uid"]), summaries.login_counts, [], ["back_ct", "uu_ct"], ["uu_ct"], "_w long, back_ct long, uu_ct long")
HOME_DETAIL_VIEWS = Summary(
    lambda batch: logs.page_rows(batch, repair=False).where(F.col("page_id").isin("home", "good_detail")).select(F.col("mid").alias("key"), "mid", "page_id", "ts", "log_id"),
    _firsts(["mid", "page_id"]), summaries.home_detail_counts, [], ["home_uv_ct", "good_detail_uv_ct"], ["home_uv_ct", "good_detail_uv_ct"],
    "_w long, home_uv_ct long, good_detail_uv_ct long")


def read_sku_orders(spark: SparkSession, out: str, sku_dim: DataFrame) -> DataFrame:
    """Order amounts per second and SKU, with names."""
    return summaries.name_skus(read_corrected(spark, SKU_ORDERS, out), sku_dim)


def read_province_orders(spark: SparkSession, out: str, provinces: DataFrame) -> DataFrame:
    """Orders and their amount per second and province, with names."""
    return summaries.name_provinces(read_corrected(spark, PROVINCE_ORDERS, out), provinces)


def read_views(spark: SparkSession, summary: Summary, out: str) -> DataFrame:
    """Login or page-view counts per 10 seconds."""
    return summaries.labelled(read_corrected(spark, summary, out), summaries.TEN_SECONDS, summary.measures)


def order_detail_stream(raw: DataFrame, out: str, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Order lines as soon as their order is known, corrected when an activity or coupon comes later.

    Each batch writes the lines of the orders it touches; read them with
    ``read_order_details``, where a line's latest row stands for it. All messages name
    their order, by which they are kept; they never expire.
    """
    tables = ("order_detail", "order_info", "order_detail_activity", "order_detail_coupon")

    def run(batch: DataFrame, batch_id: int) -> None:
        before, new = _take_in(_first_deliveries(_order_inserts(batch, tables, LINE_FIELDS)), f"{out}/known", batch_id, _first_deliveries)
        lines = facts.order_details(_first_deliveries(before.unionByName(new)))
        lines.write.mode("overwrite").parquet(f"{out}/lines/batch_id={batch_id}")

    return _start(raw, run, checkpoint, available_now, interval)


def read_order_details(spark: SparkSession, out: str) -> DataFrame:
    """One row per order line, as last corrected."""
    return read_upserts(spark, f"{out}/lines", ["id"]).select(*facts.DETAIL_COLUMNS)

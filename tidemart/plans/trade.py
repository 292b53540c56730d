"""Trade jobs: cart, order, payment and refund facts and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.values import as_money
from tidemart.operators import dims, facts, summaries
from tidemart.operators.cdc import CHANGE_OPS, decode_changes
from tidemart.plans.changes import all_changes, changes
from tidemart.session import scratch_path
from tidemart.sources import sinks
from tidemart.sources.topics import DB_CHANGES, DIM_CHANGES, read_topic

DETAIL_TABLES = ["order_detail", "order_info", "order_detail_activity", "order_detail_coupon"]


def _details(spark: SparkSession, root: str, with_arrival: bool = False) -> DataFrame:
    return facts.order_details(changes(spark, root, DB_CHANGES, DETAIL_TABLES), with_arrival)


def _dictionary(spark: SparkSession, root: str) -> DataFrame:
    return dims.dictionary(changes(spark, root, DIM_CHANGES, [dims.DICTIONARY]))


def cart_add_facts(spark: SparkSession, root: str) -> DataFrame:
    """Cart additions."""
    # Some capture tools write inserts as "i".
    topic = read_topic(spark, root, DB_CHANGES)
    return facts.cart_adds(decode_changes(topic, ["cart_info"], ops=[*CHANGE_OPS, "i"]))


def _cart_lake(spark: SparkSession, root: str) -> str:
    path = scratch_path(spark, "cart_lake")
    versions = facts.cart_versions(changes(spark, root, DB_CHANGES, ["cart_info"]))
    sinks.merge_partial_update(spark, versions, path, ["id", "ds"], facts.CART_STATE_COLUMNS)
    return path


CART_LAKE_COLUMNS = ["id", "ds", "ts_ms", *facts.CART_STATE_COLUMNS]


def cart_lake_merge(spark: SparkSession, root: str) -> DataFrame:
    """The cart lake table after merging all cart changes."""
    return sinks.read_lake(spark, _cart_lake(spark, root), CART_LAKE_COLUMNS)


def cart_day_scan(spark: SparkSession, root: str, ds: str = "20250310") -> DataFrame:
    """One day's partition of the merged cart lake table."""
    t = sinks.read_lake(spark, _cart_lake(spark, root), CART_LAKE_COLUMNS, partition=ds)
    return t.select("id", "ds", "ts_ms", "is_ordered", "sku_num", "user_id", "sku_id")


def order_detail_facts(spark: SparkSession, root: str) -> DataFrame:
    """Order line facts."""
    return _details(spark, root).select(*facts.DETAIL_COLUMNS)


def order_cancel_facts(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled order lines."""
    ch = changes(spark, root, DB_CHANGES, DETAIL_TABLES)
    return facts.order_cancellations(ch, facts.order_details(ch))


def payment_success_facts(spark: SparkSession, root: str) -> DataFrame:
    """Paid order lines."""
    ch = changes(spark, root, DB_CHANGES, DETAIL_TABLES + ["payment_info"])
    return facts.payment_lines(ch, facts.order_details(ch), _dictionary(spark, root))


def order_refund_facts(spark: SparkSession, root: str) -> DataFrame:
    """Refund requests with the order's move to refund-requested."""
    ch = changes(spark, root, DB_CHANGES, ["order_refund_info", "order_info"])
    return facts.order_refunds(ch, _dictionary(spark, root))


def refund_success_facts(spark: SparkSession, root: str) -> DataFrame:
    """Completed refunds."""
    ch = changes(spark, root, DB_CHANGES, ["refund_payment", "order_refund_info", "order_info"])
    return facts.refund_successes(ch, _dictionary(spark, root))


def order_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Order status transitions."""
    return facts.order_status_changes(changes(spark, root, DB_CHANGES, ["order_info"]))


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Current status and milestone times per order."""
    return facts.order_lifecycle(changes(spark, root, DB_CHANGES, ["order_info"]))


def order_detail_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with product, brand, category and province names."""
    dim_ch = changes(spark, root, DIM_CHANGES)
    sku = dims.dim_sku_flat(dim_ch).select("sku_id", "spu_name", "trademark_name", "category1_name")
    prov = dims.provinces(dim_ch)
    d = _details(spark, root).join(sku, "sku_id", "left").join(prov, "province_id", "left")
    return d.select("id", "order_id", "sku_id", "spu_name", "trademark_name", "category1_name",
                    "province_name", "split_total_amount", "date_id")


def order_detail_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with the product name, list price, province name and customer level valid when they were ordered."""
    orders = changes(spark, root, DB_CHANGES, ["order_detail", "order_info"])
    lines = facts.order_lines(orders).join(facts.order_headers(orders), "order_id").select(
        "id", "order_id", "ts_ms", "sku_id", "province_id", "user_id", "order_price")
    base = all_changes(spark, root, ["sku_info", "base_province", "user_info"])
    for key, table, cells in (("sku_id", "sku_info", {"sku_name": "sku_name", "price": "list_price"}),
                              ("province_id", "base_province", {"name": "province_name"}), ("user_id", "user_info", {"user_level": "user_level"})):
        lines = dims.image_as_of(lines, base, table, key, "ts_ms", cells)
    price = as_money(F.col("list_price"))
    return lines.select("id", "order_id", "ts_ms", "sku_id", "sku_name", "province_name", "user_level", "order_price",
                        price.alias("list_price"), (F.col("order_price") - price).cast("decimal(17,2)").alias("price_gap"))


def sku_order_retractions(spark: SparkSession, root: str) -> DataFrame:
    """Signed correction rows for order lines repeated by header changes."""
    return facts.order_line_retractions(changes(spark, root, DB_CHANGES, ["order_detail", "order_info"]))


def sku_order_window(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU and second: order amounts with product names."""
    sku = dims.dim_sku_flat(changes(spark, root, DIM_CHANGES))
    return summaries.sku_orders(_details(spark, root), sku)


def sku_order_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU order amounts per second of message arrival."""
    return summaries.sku_orders_by_arrival(_details(spark, root, with_arrival=True))


def province_order_window(spark: SparkSession, root: str) -> DataFrame:
    """Per province and second: order amount and distinct orders."""
    prov = dims.provinces(changes(spark, root, DIM_CHANGES, ["base_province"]))
    return summaries.province_orders(_details(spark, root), prov)


def province_order_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per province and local day: order amount and distinct orders."""
    prov = dims.provinces(changes(spark, root, DIM_CHANGES, ["base_province"]))
    return summaries.province_orders(_details(spark, root), prov, daily=True)


def payment_type_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per local day and payment type: paid lines, orders, users and amount."""
    return summaries.payment_types_daily(payment_success_facts(spark, root))


def user_register_window(spark: SparkSession, root: str) -> DataFrame:
    """Registrations per 10 seconds."""
    return summaries.registrations(changes(spark, root, DB_CHANGES, ["user_info"]))


def cart_add_uu_window(spark: SparkSession, root: str) -> DataFrame:
    """First cart additions of the day per 10 seconds."""
    return summaries.cart_add_uu(cart_add_facts(spark, root))


def publish_trade_facts(spark: SparkSession, root: str, out: str) -> None:
    """Write the trade fact topics (the order-detail topic is an upsert topic keyed by id)."""
    sinks.write_topic(cart_add_facts(spark, root), f"{out}/dwd_trade_cart_add")
    sinks.write_topic(order_detail_facts(spark, root), f"{out}/dwd_trade_order_detail", key_cols=["id"])
    sinks.write_topic(order_cancel_facts(spark, root), f"{out}/dwd_trade_order_cancel")
    sinks.write_topic(payment_success_facts(spark, root), f"{out}/dwd_trade_order_payment_success")
    sinks.write_topic(order_refund_facts(spark, root), f"{out}/dwd_trade_order_refund")
    sinks.write_topic(refund_success_facts(spark, root), f"{out}/dwd_trade_refund_payment_success")


"""Fact tables built from business change events.

Every fact is a chain of filters on decoded changes, typed reads of the
images and equi-joins on order keys (two of them add a time range). Times
inside images are epoch ms or wall-clock text; amounts are decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.times import date_text, to_timestamp, ts_date_text
from tidemart.functions.values import as_int, as_long, as_money
from tidemart.operators.cdc import latest_per_key, row_image, status_transition, table_changes
from tidemart.operators.dims import decode



class _Image:
    """Lazy accessor of an image column: ``A["id"]`` is ``col("after")["id"]``."""

    def __init__(self, name: str):
        self.name = name

    def __getitem__(self, key: str) -> Column:
        return F.col(self.name)[key]

    def isNotNull(self) -> Column:
        return F.col(self.name).isNotNull()


A, B = _Image("after"), _Image("before")

# Order status codes as the jobs use them.
ORDER_PLACED, ORDER_PAID, ORDER_CANCELLED, ORDER_FINISHED = "1001", "1002", "1003", "1004"
ORDER_REFUND_REQUESTED, ORDER_REFUNDED = "1005", "1006"
PAYMENT_SUCCEEDED = "1602"
REFUND_COMPLETED = "0705"

# Time windows of the fact joins, in ms.
PAYMENT_LOOKBACK_MS, PAYMENT_LOOKAHEAD_MS = 1_800_000, 5_000
REFUND_MATCH_MS = 1_805_000
REVIEW_MATCH_MS = 60_000

DETAIL_COLUMNS = ["id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
                  "activity_rule_id", "coupon_id", "date_id", "create_time", "sku_num",
                  "split_original_amount", "split_activity_amount", "split_coupon_amount",
                  "split_total_amount", "ts_ms"]


def cart_adds(changes: DataFrame) -> DataFrame:
    """Cart additions: an insert adds its quantity, an update only its increase."""
    c = table_changes(changes, "cart_info", ["c", "i", "u"])
    new, old = as_int(A["sku_num"]), as_int(B["sku_num"])
    n = (F.when(F.col("op").isin("c", "i"), new)
         .when((F.col("op") == "u") & (new > old), new - old))
    return c.select("seq", as_long(A["id"]).alias("id"), as_long(A["user_id"]).alias("user_id"),
                    as_long(A["sku_id"]).alias("sku_id"), n.cast("int").alias("sku_num"),
                    "ts_ms").where(F.col("sku_num").isNotNull())


CART_STATE_COLUMNS = ["is_ordered", "sku_num", "create_time", "user_id", "sku_id", "sku_name",
                      "operate_time"]


def cart_versions(changes: DataFrame) -> DataFrame:
    """Typed cart rows of each insert and update, dated by ``ds`` (``yyyyMMdd`` of ``ts_ms``)."""
    c = table_changes(changes, "cart_info", ["c", "u"])
    return c.select(
        as_long(A["id"]).alias("id"), date_text("ts_ms", "yyyyMMdd").alias("ds"), "ts_ms", "seq",
        F.coalesce(as_int(A["is_ordered"]), F.lit(0)).alias("is_ordered"),
        F.coalesce(as_int(A["sku_num"]), F.lit(0)).alias("sku_num"),
        to_timestamp(A["create_time"]).alias("create_time"),
        as_long(A["user_id"]).alias("user_id"), as_long(A["sku_id"]).alias("sku_id"),
        A["sku_name"].alias("sku_name"), to_timestamp(A["operate_time"]).alias("operate_time"),
    ).where(F.col("id").isNotNull())


def _latest_insert(changes: DataFrame, table: str, key: str, cols: dict[str, Column]) -> DataFrame:
    ins = table_changes(changes, table, ["c"])
    rows = ins.select(as_long(A[key]).alias("_k"), "ts_ms", "seq", "arrival_time",
                      *[v.alias(k) for k, v in cols.items()]).where(F.col("_k").isNotNull())
    return latest_per_key(rows, ["_k"], ["ts_ms", "seq", "arrival_time", *cols])


def order_lines(changes: DataFrame) -> DataFrame:
    """Order lines as inserted (the latest insert per id), without their header.

    ``split_original_amount = sku_num x order_price``.
    """
    lines = _latest_insert(changes, "order_detail", "id", {
        "order_id": as_long(A["order_id"]), "sku_id": as_long(A["sku_id"]),
        "sku_name": A["sku_name"], "create_time": to_timestamp(A["create_time"]),
        "sku_num": as_int(A["sku_num"]), "order_price": as_money(A["order_price"]),
        "split_activity_amount": as_money(A["split_activity_amount"]),
        "split_coupon_amount": as_money(A["split_coupon_amount"]),
        "split_total_amount": as_money(A["split_total_amount"]),
    }).withColumnRenamed("_k", "id")
    original = (F.col("sku_num").cast("decimal(16,2)") * F.col("order_price")).cast("decimal(16,4)")
    return lines.withColumn("split_original_amount", original)


def order_headers(changes: DataFrame) -> DataFrame:
    """User and province of each order, from its latest insert."""
    return _latest_insert(changes, "order_info", "id", {
        "user_id": as_long(A["user_id"]), "province_id": as_long(A["province_id"]),
    }).select(F.col("_k").alias("order_id"), "user_id", "province_id")


def order_details(changes: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Order line facts: each line with its order header and any activity and coupon.

    Lines and headers are their inserts (the latest one per id); a line
    without a header gives no row.
    """
    act = _latest_insert(changes, "order_detail_activity", "order_detail_id", {
        "activity_id": as_long(A["activity_id"]), "activity_rule_id": as_long(A["activity_rule_id"]),
    }).select(F.col("_k").alias("id"), "activity_id", "activity_rule_id")
    cou = _latest_insert(changes, "order_detail_coupon", "order_detail_id", {
        "coupon_id": as_long(A["coupon_id"]),
    }).select(F.col("_k").alias("id"), "coupon_id")
    # Lines, activities and coupons share the line id, so they join without
    # a new shuffle; the header join then shuffles once on order_id.
    j = order_lines(changes).join(act, "id", "left").join(cou, "id", "left").join(order_headers(changes), "order_id")
    return j.select(
        "id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
        "activity_rule_id", "coupon_id", ts_date_text("create_time").alias("date_id"),
        "create_time", "sku_num", "split_original_amount",
        "split_activity_amount", "split_coupon_amount", "split_total_amount", "ts_ms",
        *(["arrival_time"] if with_arrival else []))


def order_cancellations(changes: DataFrame, details: DataFrame) -> DataFrame:
    """Lines of orders whose status went from placed to cancelled."""
    cancels = status_transition(changes, "order_info", "order_status", ORDER_CANCELLED, ORDER_PLACED)
    c = cancels.select(as_long(A["id"]).alias("order_id"),
                       to_timestamp(A["operate_time"]).alias("cancel_time"),
                       F.col("ts_ms").alias("cancel_ts"))
    d = details.drop("date_id", "create_time", "ts_ms")
    j = d.join(c, "order_id")
    return j.select("id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
                    "activity_rule_id", "coupon_id", ts_date_text("cancel_time").alias("date_id"),
                    "sku_num", "split_original_amount", "split_activity_amount",
                    "split_coupon_amount", "split_total_amount", F.col("cancel_ts").alias("ts_ms"),
                    "cancel_time")


def successful_payments(changes: DataFrame, *carry: str) -> DataFrame:
    """Payment updates to ``1602`` whose old status is present (unchanged-status updates count).

    Columns of the change named in ``carry`` are kept as well.
    """
    p = status_transition(changes, "payment_info", "payment_status", PAYMENT_SUCCEEDED)
    return p.select("seq", as_long(A["order_id"]).alias("order_id"), "ts_ms",
                    A["payment_type"].alias("payment_type_code"),
                    to_timestamp(A["callback_time"]).alias("callback_time"), *carry)


def payment_lines(changes: DataFrame, details: DataFrame, dic: DataFrame) -> DataFrame:
    """Successful payments joined to the order's lines from 30 min before to 5 s after."""
    p = decode(successful_payments(changes), dic, "payment_type_code", "payment_type_name")
    p = p.alias("p")
    d = details.alias("d")
    cond = ((F.col("d.order_id") == F.col("p.order_id"))
            & F.col("d.ts_ms").between(F.col("p.ts_ms") - PAYMENT_LOOKBACK_MS,
                                       F.col("p.ts_ms") + PAYMENT_LOOKAHEAD_MS))
    j = d.join(p, cond)
    return j.select(
        F.col("d.id").alias("order_detail_id"), "d.order_id", "d.user_id", "d.sku_id", "d.sku_name",
        "d.province_id", "d.activity_id", "d.activity_rule_id", "d.coupon_id",
        "p.payment_type_code", "p.payment_type_name", "p.callback_time", "d.sku_num",
        "d.split_original_amount", "d.split_activity_amount", "d.split_coupon_amount",
        F.col("d.split_total_amount").alias("split_payment_amount"), F.col("p.ts_ms").alias("ts_ms"))


def order_refunds(changes: DataFrame, dic: DataFrame) -> DataFrame:
    """Refund requests joined to the order's move to refund-requested status."""
    req = table_changes(changes, "order_refund_info", ["c"]).select(
        as_long(A["id"]).alias("id"), as_long(A["user_id"]).alias("user_id"),
        as_long(A["order_id"]).alias("order_id"), as_long(A["sku_id"]).alias("sku_id"),
        to_timestamp(A["create_time"]).alias("create_time"),
        A["refund_type"].alias("refund_type_code"),
        A["refund_reason_type"].alias("refund_reason_type_code"),
        A["refund_reason_txt"].alias("refund_reason_txt"),
        as_int(A["refund_num"]).alias("refund_num"), as_money(A["refund_amount"]).alias("refund_amount"),
        F.col("ts_ms").alias("ts")).alias("r")
    upd = status_transition(changes, "order_info", "order_status", ORDER_REFUND_REQUESTED).select(
        as_long(A["id"]).alias("order_id"), as_long(A["province_id"]).alias("province_id"),
        F.col("ts_ms").alias("u_ts")).alias("u")
    cond = ((F.col("r.order_id") == F.col("u.order_id"))
            & (F.abs(F.col("r.ts") - F.col("u.u_ts")) <= REFUND_MATCH_MS))
    j = req.join(upd, cond).select("r.*", "u.province_id")
    j = decode(j, dic, "refund_type_code", "refund_type_name")
    j = decode(j, dic, "refund_reason_type_code", "refund_reason_type_name")
    return j.select("id", "user_id", "order_id", "sku_id", "province_id",
                    ts_date_text("create_time").alias("date_id"), "create_time", "refund_type_code",
                    "refund_type_name", "refund_reason_type_code", "refund_reason_type_name",
                    "refund_reason_txt", "refund_num", "refund_amount", "ts")


def refund_successes(changes: DataFrame, dic: DataFrame) -> DataFrame:
    """Refund payment succeeded, refund request completed and order refunded, per order and SKU."""
    rp = status_transition(changes, "refund_payment", "refund_status", PAYMENT_SUCCEEDED).select(
        as_long(A["id"]).alias("id"), as_long(A["order_id"]).alias("order_id"),
        as_long(A["sku_id"]).alias("sku_id"), A["payment_type"].alias("payment_type_code"),
        to_timestamp(A["callback_time"]).alias("callback_time"), F.col("ts_ms").alias("ts")).alias("p")
    rq = status_transition(changes, "order_refund_info", "refund_status", REFUND_COMPLETED).select(
        as_long(A["order_id"]).alias("order_id"), as_long(A["sku_id"]).alias("sku_id"),
        as_long(A["user_id"]).alias("user_id"), as_int(A["refund_num"]).alias("refund_num"),
        as_money(A["refund_amount"]).alias("refund_amount"), F.col("ts_ms").alias("q_ts")).alias("q")
    oi = status_transition(changes, "order_info", "order_status", ORDER_REFUNDED).select(
        as_long(A["id"]).alias("order_id"), as_long(A["province_id"]).alias("province_id"),
        F.col("ts_ms").alias("o_ts")).alias("o")
    j = rp.join(rq, (F.col("p.order_id") == F.col("q.order_id")) & (F.col("p.sku_id") == F.col("q.sku_id"))
                & (F.abs(F.col("p.ts") - F.col("q.q_ts")) <= REFUND_MATCH_MS))
    j = j.join(oi, (F.col("p.order_id") == F.col("o.order_id"))
               & (F.abs(F.col("p.ts") - F.col("o.o_ts")) <= REFUND_MATCH_MS))
    j = j.select("p.id", "q.user_id", "p.order_id", "p.sku_id", "o.province_id", "p.payment_type_code",
                 "p.callback_time", "q.refund_num", "q.refund_amount", "p.ts")
    j = decode(j, dic, "payment_type_code", "payment_type_name")
    return j.select("id", "user_id", "order_id", "sku_id", "province_id", "payment_type_code",
                    "payment_type_name", ts_date_text("callback_time").alias("date_id"),
                    "callback_time", "refund_num", "refund_amount", "ts")


def comments(changes: DataFrame, dic: DataFrame) -> DataFrame:
    """Review facts with the rating code decoded; deletes give nothing."""
    c = table_changes(changes, "comment_info").where(A.isNotNull()).select(
        as_long(A["id"]).alias("id"), as_long(A["user_id"]).alias("user_id"),
        as_long(A["sku_id"]).alias("sku_id"), A["appraise"].alias("appraise"),
        A["comment_txt"].alias("comment_txt"), "op", "ts_ms")
    c = decode(c, dic, "appraise", "appraise_name")
    return c.select("id", "user_id", "sku_id", "appraise", "appraise_name", "comment_txt", "op", "ts_ms")


def comment_order_wide(changes: DataFrame, dic: DataFrame) -> DataFrame:
    """Each review with its rating name and every order version within one minute, as ``info_*``."""
    img = row_image()
    rv = table_changes(changes, "comment_info").select(
        as_long(img["id"]).alias("id"), "ts_ms", "op", as_long(img["user_id"]).alias("user_id"),
        img["nick_name"].alias("nick_name"), as_long(img["sku_id"]).alias("sku_id"),
        as_long(img["spu_id"]).alias("spu_id"), as_long(img["order_id"]).alias("order_id"),
        img["appraise"].alias("appraise"), img["comment_txt"].alias("comment_txt"),
        to_timestamp(img["create_time"]).alias("create_time"))
    rv = decode(rv, dic, "appraise", "dic_name", how="left", default="N/A").alias("r")
    oi = table_changes(changes, "order_info").select(
        as_long(img["id"]).alias("o_order_id"), F.col("ts_ms").alias("info_ts_ms"),
        img["order_status"].alias("info_order_status"), img["consignee"].alias("info_consignee"),
        as_long(img["province_id"]).alias("info_province_id"),
        as_money(img["total_amount"]).alias("info_total_amount")).alias("o")
    cond = ((F.col("r.order_id") == F.col("o.o_order_id"))
            & (F.abs(F.col("r.ts_ms") - F.col("o.info_ts_ms")) <= REVIEW_MATCH_MS))
    j = rv.join(oi, cond)
    return j.select("id", "ts_ms", "op", "user_id", "nick_name", "sku_id", "spu_id", "order_id",
                    "appraise", "dic_name", "comment_txt", "create_time", "info_ts_ms",
                    "info_order_status", "info_consignee", "info_province_id", "info_total_amount",
                    date_text("ts_ms", "yyyyMMdd").alias("ds"))


def order_status_changes(changes: DataFrame) -> DataFrame:
    """Order updates with both statuses, flagged when the status actually changed."""
    u = status_transition(changes, "order_info", "order_status", None)
    return u.select("seq", as_long(A["id"]).alias("order_id"), B["order_status"].alias("from_status"),
                    A["order_status"].alias("to_status"),
                    (B["order_status"] != A["order_status"]).alias("changed"), "ts_ms")


LIFECYCLE_MILESTONES = {"paid_ms": ORDER_PAID, "cancelled_ms": ORDER_CANCELLED,
                        "finished_ms": ORDER_FINISHED, "refund_requested_ms": ORDER_REFUND_REQUESTED,
                        "refunded_ms": ORDER_REFUNDED}


def order_lifecycle(changes: DataFrame) -> DataFrame:
    """One row per order: current status and the first time it reached each key status.

    A single aggregate per order id (combined map-side), no self-joins.
    """
    o = table_changes(changes, "order_info").select(
        as_long(row_image()["id"]).alias("order_id"), "op", "ts_ms", "seq",
        A["order_status"].alias("st"), as_long(A["user_id"]).alias("user_id"),
        as_long(A["province_id"]).alias("province_id")).where(F.col("order_id").isNotNull())
    order = F.struct("ts_ms", "seq")
    aggs = [F.max_by(F.struct("st", "user_id", "province_id"), order).alias("_l"),
            F.min(F.when(F.col("op") == "c", F.col("ts_ms"))).alias("created_ms")]
    aggs += [F.min(F.when(F.col("st") == code, F.col("ts_ms"))).alias(name)
             for name, code in LIFECYCLE_MILESTONES.items()]
    g = o.groupBy("order_id").agg(*aggs)
    return g.select("order_id", F.col("_l.user_id").alias("user_id"),
                    F.col("_l.province_id").alias("province_id"), F.col("_l.st").alias("status"),
                    "created_ms", *LIFECYCLE_MILESTONES)


def order_line_retractions(changes: DataFrame) -> DataFrame:
    """Signed corrections for order lines repeated by header changes.

    Versions of a line pair its insert with each non-delete change of its
    order header, in the header's ``(ts_ms, seq)`` order, also where the header's own
    insert was lost. Every version adds the line's amounts (``+1``), and every one
    but the last is taken back (``-1``) when the next comes. All rows have the
    line's own ``ts_ms``, so a correction falls into the window it corrects.
    """
    hdr = table_changes(changes, "order_info").where(F.col("op") != "d").select(
        as_long(A["id"]).alias("order_id"), F.col("ts_ms").alias("h_ts"), F.col("seq").alias("h_seq"))
    d = order_lines(changes).select("id", "order_id", "sku_id", "ts_ms", "split_original_amount", "split_activity_amount",
                                    "split_coupon_amount", "split_total_amount")
    v = d.join(hdr, "order_id")
    w = Window.partitionBy("id").orderBy("h_ts", "h_seq")
    v = (v.withColumn("version", F.row_number().over(w).cast("int"))
         .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("id"))))
    signs = F.when(F.col("version") < F.col("n"), F.array(F.lit(1), F.lit(-1))).otherwise(F.array(F.lit(1)))
    e = v.withColumn("sign", F.explode(signs)).withColumn("sign", F.col("sign").cast("int"))
    amounts = ["split_original_amount", "split_activity_amount", "split_coupon_amount",
               "split_total_amount"]
    types = {"split_original_amount": "decimal(16,4)"}
    return e.select("id", "version", "sign", "sku_id", "ts_ms",
                    *[(F.col(a) * F.col("sign")).cast(types.get(a, "decimal(16,2)")).alias(a)
                      for a in amounts])

"""Windowed summaries (tumbling, epoch-aligned, half-open) and first-of-day state.

Every summary is a hash aggregate keyed by window start and group keys, so
it combines map-side. "First event of the day per key" is itself an
aggregate (``min`` of ``(ts, tiebreak, attributes...)`` per key and local
date) whose result is summed per window; no big-table self-join is needed.
Empty windows never appear. Labels ``stt``, ``edt`` and ``cur_date`` are
local (UTC+8) text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.times import (DAY_MS, date_text, local_date, local_day_start,
                                      window_labels, window_start)
from tidemart.functions.values import is_blank

TEN_SECONDS, FIVE_SECONDS, ONE_SECOND = 10_000, 5_000, 1_000


def window_key(ms: Column | str, size_ms: int, daily: bool = False) -> Column:
    """Window start of ``ms``: epoch-aligned, or local midnight for daily windows."""
    return (local_day_start(ms) if daily else window_start(ms, size_ms)).alias("_w")


def labelled(df: DataFrame, size_ms: int, cols: Iterable[str], date_fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Replace the ``_w`` window start by its ``stt, edt, cur_date`` labels."""
    return df.select(*window_labels("_w", size_ms, date_fmt), *cols)


def first_of_day(df: DataFrame, keys: list[str], ts: str, tiebreak: str,
                 carry: Iterable[str] = ()) -> DataFrame:
    """Per key and local date, the first row by ``(ts, tiebreak)``, with ``carry`` columns.

    Rows with a null key or time never count.
    """
    carry = list(carry)
    cond = F.col(ts).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    first = F.min(F.struct(F.col(ts).alias("ts"), F.col(tiebreak).alias("tb"),
                           *[F.col(c).alias(c) for c in carry])).alias("_f")
    g = df.where(cond).groupBy(*keys, local_date(ts).alias("_date")).agg(first)
    return g.select(*keys, "_date", F.col("_f.ts").alias(ts), F.col("_f.tb").alias(tiebreak),
                    *[F.col(f"_f.{c}").alias(c) for c in carry])


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def traffic_by_channel(pages: DataFrame, size_ms: int = TEN_SECONDS, daily: bool = False) -> DataFrame:
    """Page views, sessions, new daily devices and dwell time per window and channel.

    ``uv_ct`` counts page rows that are their device's first of the local
    date across all groups, so summed over a day's groups it equals the
    distinct devices of that day.
    """
    keys = ["vc", "ch", "ar", "is_new"]
    p = pages.where(F.col("ts").isNotNull())
    views = (p.groupBy(window_key("ts", size_ms, daily), *keys)
             .agg(F.count(F.lit(1)).alias("pv_ct"),
                  F.sum(F.when(is_blank("last_page_id"), 1).otherwise(0)).alias("sv_ct"),
                  F.sum(F.coalesce(F.col("during_time"), F.lit(0))).alias("dur_sum")))
    firsts = first_of_day(p, ["mid"], "ts", "log_id", keys)
    uv = (firsts.groupBy(window_key("ts", size_ms, daily), *keys)
          .agg(F.count(F.lit(1)).alias("uv_ct")))
    j = _null_safe_join(views, uv, ["_w", *keys])
    out = j.select("_w", *keys, F.coalesce("uv_ct", F.lit(0)).cast("bigint").alias("uv_ct"),
                   F.col("sv_ct").cast("bigint").alias("sv_ct"), F.col("pv_ct").cast("bigint").alias("pv_ct"),
                   F.col("dur_sum").cast("bigint").alias("dur_sum"))
    return labelled(out, DAY_MS if daily else size_ms, [*keys, "uv_ct", "sv_ct", "pv_ct", "dur_sum"])


def home_detail_counts(pages: DataFrame, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Per window start ``_w``: devices making their first ``home`` and first ``good_detail`` view of the day."""
    p = pages.where(F.col("page_id").isin("home", "good_detail"))
    f = first_of_day(p, ["mid", "page_id"], "ts", "log_id")
    return (f.groupBy(window_key("ts", size_ms))
            .agg(F.count(F.when(F.col("page_id") == "home", 1)).alias("home_uv_ct"),
                 F.count(F.when(F.col("page_id") == "good_detail", 1)).alias("good_detail_uv_ct")))


def home_detail_uv(pages: DataFrame, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Devices making their first ``home`` and first ``good_detail`` view of the day."""
    return labelled(home_detail_counts(pages, size_ms), size_ms, ["home_uv_ct", "good_detail_uv_ct"])


def logins(pages: DataFrame) -> DataFrame:
    """Page rows with a non-empty ``uid`` whose ``last_page_id`` is empty or ``login``."""
    return pages.where(~is_blank("uid") & (is_blank("last_page_id") | (F.col("last_page_id") == "login")))


def login_counts(logged_in: DataFrame, size_ms: int = TEN_SECONDS, gap_days: int = 8) -> DataFrame:
    """Per window start ``_w``: users with their first login of the day, and those of them back after ``gap_days``.

    The previous login date comes from a ``lag`` over the per-user table of
    login days, which holds one row per user and day.
    """
    f = first_of_day(logged_in, ["uid"], "ts", "log_id")
    w = Window.partitionBy("uid").orderBy("_date")
    prev = F.lag("_date").over(w)
    f = f.withColumn("back", prev.isNotNull() & (F.datediff("_date", prev) >= gap_days))
    return (f.groupBy(window_key("ts", size_ms))
            .agg(F.count(F.when(F.col("back"), 1)).alias("back_ct"), F.count(F.lit(1)).alias("uu_ct")))


def user_logins(pages: DataFrame, size_ms: int = TEN_SECONDS, gap_days: int = 8) -> DataFrame:
    """Daily unique logged-in users and users back after ``gap_days`` or more days."""
    return labelled(login_counts(logins(pages), size_ms, gap_days), size_ms, ["back_ct", "uu_ct"])


def cart_add_uu(adds: DataFrame, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Users making their first cart addition of the local day, per window."""
    f = first_of_day(adds, ["user_id"], "ts_ms", "seq")
    g = f.groupBy(window_key("ts_ms", size_ms)).agg(F.count(F.lit(1)).alias("cart_add_uu_ct"))
    return labelled(g, size_ms, ["cart_add_uu_ct"])


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


SKU_NAME_COLUMNS = ["sku_name", "spu_id", "spu_name", "trademark_id", "trademark_name",
                    "category1_id", "category1_name", "category2_id", "category2_name",
                    "category3_id", "category3_name"]


SKU_AMOUNTS = ["original_amount", "activity_reduce_amount", "coupon_reduce_amount", "order_amount"]


def sku_order_sums(details: DataFrame, size_ms: int = ONE_SECOND) -> DataFrame:
    """Per window start ``_w`` and SKU: lines and their original, activity, coupon and order amounts."""
    return (details.where(F.col("ts_ms").isNotNull())
            .groupBy(window_key("ts_ms", size_ms), "sku_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum(_z("split_original_amount")).cast("decimal(38,4)").alias("original_amount"),
                 F.sum(_z("split_activity_amount")).cast("decimal(38,2)").alias("activity_reduce_amount"),
                 F.sum(_z("split_coupon_amount")).cast("decimal(38,2)").alias("coupon_reduce_amount"),
                 F.sum(_z("split_total_amount")).cast("decimal(38,2)").alias("order_amount")))


def name_skus(sums: DataFrame, sku_dim: DataFrame, size_ms: int = ONE_SECOND) -> DataFrame:
    """Label the windows of SKU sums and attach product, brand and category names."""
    j = sums.join(sku_dim.select("sku_id", *SKU_NAME_COLUMNS), "sku_id", "left")
    return labelled(j, size_ms, ["sku_id", *SKU_NAME_COLUMNS, *SKU_AMOUNTS])


def sku_orders(details: DataFrame, sku_dim: DataFrame, size_ms: int = ONE_SECOND) -> DataFrame:
    """Per SKU and window: original, activity, coupon and order amounts, then names.

    Aggregates first, so the dimension lookup runs once per window and SKU.
    """
    return name_skus(sku_order_sums(details, size_ms), sku_dim, size_ms)


def sku_orders_by_arrival(details: DataFrame, size_ms: int = ONE_SECOND) -> DataFrame:
    """Per SKU order amounts in windows of message arrival time."""
    d = details.withColumn("_arr_ms", F.unix_millis("arrival_time"))
    g = (d.where(F.col("_arr_ms").isNotNull()).groupBy(window_key("_arr_ms", size_ms), "sku_id")
         .agg(F.count(F.lit(1)).alias("line_count"),
              F.sum(_z("split_total_amount")).cast("decimal(38,2)").alias("order_amount")))
    return labelled(g, size_ms, ["sku_id", "line_count", "order_amount"])


def province_order_sums(details: DataFrame, size_ms: int = ONE_SECOND, daily: bool = False) -> DataFrame:
    """Per window start ``_w`` and province: exact distinct orders and their amount."""
    return (details.where(F.col("ts_ms").isNotNull())
            .groupBy(window_key("ts_ms", size_ms, daily), "province_id")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.sum(_z("split_total_amount")).cast("decimal(38,2)").alias("order_amount")))


def name_provinces(sums: DataFrame, provinces: DataFrame, size_ms: int = ONE_SECOND) -> DataFrame:
    """Label the windows of province sums and attach province names."""
    j = sums.join(provinces, "province_id", "left").withColumn(
        "province_name", F.coalesce("province_name", F.lit("")))
    return labelled(j, size_ms, ["province_id", "province_name", "order_count", "order_amount"])


def province_orders(details: DataFrame, provinces: DataFrame, size_ms: int = ONE_SECOND,
                    daily: bool = False) -> DataFrame:
    """Per province and window: order amount, exact distinct orders, province name."""
    return name_provinces(province_order_sums(details, size_ms, daily), provinces, DAY_MS if daily else size_ms)


def payment_types_daily(payments: DataFrame) -> DataFrame:
    """Per local date and payment type: lines, distinct orders and users, paid amount."""
    g = (payments.groupBy(date_text("ts_ms").alias("cur_date"), "payment_type_code")
         .agg(F.max("payment_type_name").alias("payment_type_name"),
              F.count(F.lit(1)).alias("line_count"),
              F.count_distinct("order_id").alias("order_count"),
              F.count_distinct("user_id").alias("user_count"),
              F.sum(_z("split_payment_amount")).cast("decimal(38,2)").alias("paid_amount")))
    return g


def registrations(changes: DataFrame, size_ms: int = TEN_SECONDS) -> DataFrame:
    """User registrations (``user_info`` inserts) per window."""
    r = changes.where((F.col("table_name") == "user_info") & (F.col("op") == "c")
                      & F.col("ts_ms").isNotNull())
    g = r.groupBy(window_key("ts_ms", size_ms)).agg(F.count(F.lit(1)).alias("register_ct"))
    return labelled(g, size_ms, ["register_ct"])


def keyword_counts(tokens: DataFrame, size_ms: int = FIVE_SECONDS) -> DataFrame:
    """Keyword contributions per window; ``cur_date`` is ``yyyyMMdd`` here."""
    g = (tokens.where(F.col("ts").isNotNull()).groupBy(window_key("ts", size_ms), F.col("token").alias("keyword"))
         .agg(F.count(F.lit(1)).alias("keyword_count")))
    return labelled(g, size_ms, ["keyword", "keyword_count"], date_fmt="yyyyMMdd")


def top_keywords(tokens: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most searched keywords per local day (a top-k report; ties by keyword).

    Counts are aggregated per day and keyword first; the rank filter then
    lets Spark keep only each partition's leading rows before the final sort
    (window group limit), so a day's full keyword list is never shuffled.
    """
    g = (tokens.where(F.col("ts").isNotNull())
         .groupBy(date_text("ts").alias("cur_date"), F.col("token").alias("keyword"))
         .agg(F.count(F.lit(1)).alias("keyword_count")))
    w = Window.partitionBy("cur_date").orderBy(F.col("keyword_count").desc(), F.col("keyword"))
    ranked = g.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("cur_date", "rank", "keyword", "keyword_count")

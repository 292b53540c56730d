"""Reports that combine several jobs, on orders, customers, products, accounts and visits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.times import date_text, local_date
from tidemart.functions.values import as_long, as_money, is_blank, shard_of
from tidemart.operators import dims, facts, logs
from tidemart.operators.attribution import last_event_before
from tidemart.operators.cdc import CHANGE_OPS, decode_changes, final_table
from tidemart.operators.groups import connected_groups
from tidemart.operators.ranking import score, score_steps
from tidemart.plans import trade, traffic, traffic_logs
from tidemart.plans.changes import changes
from tidemart.session import scratch_path, staged
from tidemart.sources.topics import DB_CHANGES, DIM_CHANGES, read_topic

# Users whose orders get a shard of their own, hottest first.
HOT_USERS = tuple(str(i) for i in range(1, 11))
FIRST_HOT_SHARD = 9001
DAY = "yyyy-MM-dd"


def order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each order's total against the sum of its lines, to find orders damaged by lost messages."""
    ev = changes(spark, root, tables=["order_info", "order_detail"])
    row = F.col("row")
    headers = final_table(ev, "order_info").select(
        as_long("row_id").alias("order_id"), as_money(row["total_amount"]).alias("header_amount"), F.lit(True).alias("header"))
    lines = (final_table(ev, "order_detail")
             .select(as_long(row["order_id"]).alias("order_id"), F.coalesce(as_money(row["split_total_amount"]), F.lit(0)).alias("amount"))
             .groupBy("order_id").agg(F.sum("amount").alias("amount"), F.count("*").alias("lines")))
    both = headers.join(lines, "order_id", "full")
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(38,2)")
    status = (F.when(F.col("header").isNull(), "missing_header").when(F.col("lines").isNull(), "missing_lines")
              .when(F.coalesce("header_amount", F.lit(0)) == amount, "ok").otherwise("differs"))
    return both.select("order_id", F.col("header_amount").cast("decimal(16,2)").alias("header_amount"), amount.alias("lines_amount"),
                       F.coalesce("lines", F.lit(0)).cast("bigint").alias("line_count"), status.alias("status"))


def write_order_shards(spark: SparkSession, root: str, out: str, hot_users: Sequence[str] = HOT_USERS, shards: int = 128) -> DataFrame:
    """Write the live orders to ``out``, partitioned by their user's shard, and return them as read back.

    Each of ``hot_users`` has a shard of its own, numbered from 9001 in the
    order of the list; all other users share ``shards`` by the hash of their id.
    """
    user = as_long(F.col("row")["user_id"]).cast("string")
    own = reduce(lambda other, hot: F.when(user == hot[1], F.lit(str(FIRST_HOT_SHARD + hot[0]))).otherwise(other),
                 enumerate(hot_users), shard_of(user, shards))
    orders = final_table(changes(spark, root, tables=["order_info"]), "order_info").select(
        as_long("row_id").alias("order_id"), user.alias("user_id"), "row", own.alias("shard"))
    orders.hint("rebalance", "shard").write.partitionBy("shard").parquet(out)
    return spark.read.schema(orders.schema).parquet(out)


def hot_key_shards(spark: SparkSession, root: str) -> DataFrame:
    """Orders and users per shard when listed hot users have shards of their own."""
    per_user = write_order_shards(spark, root, scratch_path(spark, "order_shards")).groupBy("shard", "user_id").count()
    return per_user.groupBy("shard").agg(F.sum("count").alias("order_count"), F.count("user_id").alias("user_count"))


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """For the devices new on each date, how many were active on that and every later date."""
    seen = traffic_logs.is_new_repair(spark, root).where("mid is not null and ts is not null")
    days = seen.groupBy("mid", date_text("ts", DAY).alias("active_date")).agg(F.max(F.col("is_new") == "1").alias("new"))
    new_date = F.min(F.when(F.col("new"), F.col("active_date"))).over(Window.partitionBy("mid"))
    kept = (days.withColumn("new_date", new_date).where("active_date >= new_date")
            .groupBy("new_date", "active_date").agg(F.count("*").alias("retained_count")))
    size = F.max(F.when(F.col("active_date") == F.col("new_date"), F.col("retained_count"))).over(Window.partitionBy("new_date"))
    return kept.select("new_date", "active_date", size.alias("new_count"), "retained_count")


def daily_action_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices and users per day at each step from the home page to payment.

    Steps are counted on their own: nobody needs to have passed the earlier ones.
    """
    def users(facts: DataFrame, step: str) -> DataFrame:
        return facts.select(date_text("ts_ms", DAY).alias("cur_date"), F.lit(step).alias("step"), F.col("user_id").cast("string").alias("who"))

    views = traffic.pages(spark, root).where(F.col("page_id").isin("home", "good_detail"))
    steps = [views.select(date_text("ts", DAY).alias("cur_date"), F.col("page_id").alias("step"), F.col("mid").alias("who")),
             users(trade.cart_add_facts(spark, root), "cart"),
             users(trade.order_detail_facts(spark, root), "order"),
             users(trade.payment_success_facts(spark, root), "payment")]
    people = reduce(DataFrame.unionByName, steps).where("cur_date is not null and who is not null").distinct()
    return people.groupBy("cur_date").agg(*[F.count_if(F.col("step") == s).alias(f"{s}_count")
                                            for s in ("home", "good_detail", "cart", "order", "payment")])


def order_channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and their amount per day and app channel, each credited to its user's last visit before it."""
    amount = F.coalesce("split_total_amount", F.lit(0))
    orders = trade.order_detail_facts(spark, root).groupBy("order_id").agg(
        F.max(F.col("user_id").cast("string")).alias("uid"), F.min("ts_ms").alias("order_ms"), F.sum(amount).alias("amount"))
    visits = logs.records(traffic_logs.app_logs(spark, root)).select(
        F.col("common.uid").alias("uid"), "ts", "log_id", F.col("common.ch").alias("ch"))
    credited = last_event_before(orders, visits, "uid", "order_ms", "ts", "log_id", ["ch"])
    return credited.groupBy(date_text("order_ms").alias("cur_date"), "ch").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast("decimal(38,2)").alias("order_amount"))


def page_path_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and page, which page came next in the visit and how many visits ended there.

    A visit is sorted in one task, with spilling; its length needs no memory.
    """
    pages = logs.records(traffic_logs.app_logs(spark, root)).where(F.col("start").isNull()).select(
        F.col("common.sid").alias("sid"), F.col("page.page_id").alias("page_id"), "ts", "log_id").dropna()
    visit = Window.partitionBy("sid").orderBy("ts", "log_id")
    return (pages.select(date_text("ts").alias("cur_date"), "page_id", F.lead("page_id").over(visit).alias("next_page_id"))
            .groupBy("cur_date", "page_id", "next_page_id").agg(F.count(F.lit(1)).alias("path_count")))


def account_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and devices that belong together through shared logins, however long the chain between them.

    A group is named by its smallest account.
    """
    uid, mid = F.col("common.uid"), F.col("common.mid")
    links = staged(logs.records(traffic_logs.app_logs(spark, root)).where(~is_blank(uid) & ~is_blank(mid))
                   .select(uid.alias("uid"), mid.alias("mid")).distinct(), "links")
    # All accounts of a device are tied to one of them, so the graph has accounts only.
    devices = links.groupBy("mid").agg(F.min("uid").alias("owner"))
    groups = connected_groups(links.join(devices, "mid").select(F.col("uid").alias("a"), F.col("owner").alias("b")))
    users = staged(links.select("uid").distinct().join(groups.withColumnRenamed("id", "uid"), "uid", "left")
                   .select("uid", F.coalesce("root", "uid").alias("root")), "users")
    members = users.select(F.lit("user").alias("kind"), F.col("uid").alias("member_id"), "root").unionByName(
        devices.join(users.withColumnRenamed("uid", "owner"), "owner").select(F.lit("device").alias("kind"), F.col("mid").alias("member_id"), "root"))
    is_user = F.col("kind") == "user"
    totals = members.groupBy("root").agg(F.min(F.when(is_user, F.col("member_id"))).alias("group_id"),
                                         F.count_if(is_user).alias("user_count"), F.count_if(~is_user).alias("device_count"))
    return members.join(totals, "root").select("kind", "member_id", "group_id", "user_count", "device_count")


def sku_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products in one order, with how much more often than by chance they meet (``lift``)."""
    baskets = staged(trade.order_detail_facts(spark, root).select("order_id", "sku_id").where("sku_id is not null").distinct(), "baskets")
    single = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    orders = baskets.select("order_id").distinct().count()
    pairs = (baskets.withColumnRenamed("sku_id", "sku_a").join(baskets.withColumnRenamed("sku_id", "sku_b"), "order_id")
             .where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("order_count")))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("sku_id").alias(f"sku_{side}"), F.col("n").alias(f"{side}_count")), f"sku_{side}")
    # Products of counts may exceed the range of a bigint.
    n, a, b = (F.col(c).cast("double") for c in ("order_count", "a_count", "b_count"))
    return pairs.select("sku_a", "sku_b", "order_count", "a_count", "b_count", (n * float(orders) / (a * b)).alias("lift"))


PRODUCT_STEPS = ["display", "view", "cart", "order", "payment", "refund"]


def sku_performance_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each product's way from exposure to refund per day; every step counts on its own date."""
    def step(rows: DataFrame, name: str, time: str, once_per: str | None = None) -> DataFrame:
        amount = F.coalesce("split_total_amount", F.lit(0)) if name == "order" else F.lit(0)
        found = rows.select(date_text(time, DAY).alias("cur_date"), "sku_id", F.lit(name).alias("step"),
                            amount.cast("decimal(16,2)").alias("amount"), *([once_per] if once_per else []))
        return found.dropna().distinct().drop(once_per) if once_per else found.dropna()

    seen = logs.split_log(logs.records(traffic_logs.app_logs(spark, root)), ["page", "display"]).where("item_type = 'sku_id'")
    sku = F.col("item").try_cast("bigint")
    seen = seen.withColumn("sku_id", F.when(sku.cast("string") == F.col("item"), sku)).where("sku_id >= 0")
    # One read of the topic for all steps; some capture tools write cart inserts as "i".
    tables = [*trade.DETAIL_TABLES, "cart_info", "payment_info", "order_refund_info"]
    events = decode_changes(read_topic(spark, root, DB_CHANGES), tables, ops=[*CHANGE_OPS, "i"])
    names = dims.dictionary(changes(spark, root, DIM_CHANGES, [dims.DICTIONARY]))
    lines = facts.order_details(events)
    steps = [step(seen.where("kind = 'display'"), "display", "ts"),
             step(seen.where("kind = 'page' and page_id = 'good_detail'"), "view", "ts"),
             step(facts.cart_adds(events), "cart", "ts_ms"),
             step(lines, "order", "ts_ms"),
             step(facts.payment_lines(events, lines, names), "payment", "ts_ms", "order_detail_id"),
             step(facts.order_refunds(events, names), "refund", "ts", "id")]
    return reduce(DataFrame.unionByName, steps).groupBy("cur_date", "sku_id").agg(
        *[F.count_if(F.col("step") == s).alias(f"{s}_count") for s in PRODUCT_STEPS], F.sum("amount").cast("decimal(38,2)").alias("order_amount"))


def user_value_segments(spark: SparkSession, root: str) -> DataFrame:
    """Paying customers scored from 1 to 5 by how recently, how often and for how much they bought."""
    orders = changes(spark, root, tables=["order_info"])
    amounts = final_table(orders, "order_info").select(as_long("row_id").alias("order_id"), as_money(F.col("row")["total_amount"]).alias("amount"))
    paid = facts.order_lifecycle(orders).where("paid_ms is not null and user_id is not null").join(amounts, "order_id", "left")
    users = staged(paid.groupBy("user_id").agg(
        local_date(F.max("paid_ms")).alias("last_day"), F.count(F.lit(1)).alias("order_count"),
        F.sum(F.coalesce("amount", F.lit(0))).cast("decimal(38,2)").alias("order_amount")), "users")
    scores = {"recency_score": "last_day", "frequency_score": "order_count", "amount_score": "order_amount"}
    return users.select("user_id", F.date_format("last_day", DAY).alias("last_date"), "order_count", "order_amount",
                        *[score(measure, score_steps(users, measure)).alias(name) for name, measure in scores.items()])

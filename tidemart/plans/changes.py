"""Jobs over the database change topics: decoding, rules, dimensions and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.times import to_timestamp
from tidemart.functions.values import as_long, md5_key, shard_of
from tidemart.operators import cdc, dims, rules
from tidemart.operators.facts import successful_payments
from tidemart.session import scratch_path
from tidemart.sources.topics import DB_CHANGES, DIM_CHANGES, RULE_CHANGES, read_topic


def changes(spark: SparkSession, root: str, topic: str = DB_CHANGES,
            tables: list[str] | None = None) -> DataFrame:
    """Decoded, deduplicated change events of one topic (optionally some tables)."""
    return cdc.decode_changes(read_topic(spark, root, topic), tables)


def all_changes(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Base-table and business changes together (each topic deduplicated on its own)."""
    return changes(spark, root, DIM_CHANGES, tables).unionByName(changes(spark, root, DB_CHANGES, tables))


def parse_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed change events of the business change topic."""
    return changes(spark, root).select(*cdc.CHANGE_COLUMNS).drop("arrival_time")


def current_rules(spark: SparkSession, root: str) -> DataFrame:
    """Routing rules in force after the last rule change."""
    return rules.current_rules(changes(spark, root, RULE_CHANGES))


def _dimension_rows(spark: SparkSession, root: str) -> DataFrame:
    rule_changes = changes(spark, root, RULE_CHANGES)
    return rules.dimension_sync(rule_changes, all_changes(spark, root, rules.source_tables(rule_changes, "dim")))


def dimension_sync(spark: SparkSession, root: str) -> DataFrame:
    """Final rows of every dimension table under the final dimension rules."""
    return _dimension_rows(spark, root).select("sink_table", "row_key", "cells")


def dim_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every dimension row with the time span in which it held, read from the table it is written to."""
    path = scratch_path(spark, "dim_history")
    publish_dimension_history(spark, root, path)
    return read_dimension_history(spark, path)


def publish_dimension_history(spark: SparkSession, root: str, out: str) -> None:
    """Write all versions of the dimension rows, one folder per dimension table; look them up with ``rules.look_up_as_of``."""
    from tidemart.sources.sinks import write_dimension_tables
    rule_changes = changes(spark, root, RULE_CHANGES)
    write_dimension_tables(rules.dimension_history(rule_changes, all_changes(spark, root, rules.source_tables(rule_changes, "dim"))), out)


def read_dimension_history(spark: SparkSession, path: str) -> DataFrame:
    """The written history. The schema is given, so a history without rows can be read too."""
    schema = "row_key string, valid_from long, valid_to long, cells map<string,string>, sink_table string"
    return spark.read.schema(schema).parquet(path).select("sink_table", "row_key", "valid_from", "valid_to", "cells")


def dim_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count and column set of each dimension table."""
    return rules.dim_row_counts(_dimension_rows(spark, root))


def shard_assignment(spark: SparkSession, root: str, shards: int = 128) -> DataFrame:
    """A 4-digit shard per dimension row key, from its MD5 hash."""
    d = _dimension_rows(spark, root)
    return d.select("sink_table", "row_key", md5_key("row_key").alias("row_hash"),
                    shard_of("row_key", shards).alias("shard"))


def snapshot_as_changes(spark: SparkSession, root: str) -> DataFrame:
    """The final state of every base table as snapshot events."""
    return cdc.snapshot_as_changes(changes(spark, root, DIM_CHANGES))


def current_table_state(spark: SparkSession, root: str) -> DataFrame:
    """Upsert-latest view of every business table."""
    return cdc.current_table_state(changes(spark, root))


def fact_routing(spark: SparkSession, root: str) -> DataFrame:
    """Business changes routed to fact topics by the rules in force at their time."""
    return _routed(spark, root)


def _routed(spark: SparkSession, root: str, sinks: list[str] | None = None) -> DataFrame:
    """Routed facts, of some sinks or all; only tables that their rules name are decoded and shuffled."""
    rule_changes = changes(spark, root, RULE_CHANGES)
    routed = rules.fact_routing(rule_changes, changes(spark, root, tables=rules.source_tables(rule_changes, "dwd", sinks)))
    return routed if sinks is None else routed.where(F.col("sink_table").isin(sinks))


def favor_add_facts(spark: SparkSession, root: str) -> DataFrame:
    """Favourites added."""
    d = F.col("data")
    return _routed(spark, root, ["dwd_interaction_favor_add"]).select(
        "seq", as_long(d["id"]).alias("id"), as_long(d["user_id"]).alias("user_id"),
        as_long(d["sku_id"]).alias("sku_id"), to_timestamp(d["create_time"]).alias("create_time"))


def coupon_use_facts(spark: SparkSession, root: str) -> DataFrame:
    """Coupons taken and used."""
    d = F.col("data")
    return _routed(spark, root, ["dwd_tool_coupon_get", "dwd_tool_coupon_use"]).select(
        "sink_table", "seq", as_long(d["id"]).alias("id"), as_long(d["coupon_id"]).alias("coupon_id"),
        as_long(d["user_id"]).alias("user_id"), as_long(d["order_id"]).alias("order_id"),
        d["coupon_status"].alias("coupon_status"), to_timestamp(d["get_time"]).alias("get_time"),
        to_timestamp(d["using_time"]).alias("using_time"))


def user_register_facts(spark: SparkSession, root: str) -> DataFrame:
    """User registrations."""
    d = F.col("data")
    return _routed(spark, root, ["dwd_user_register"]).select(
        "seq", as_long(d["id"]).alias("id"), to_timestamp(d["create_time"]).alias("create_time"))


def change_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per primary key and change time."""
    return cdc.change_audit(changes(spark, root)).drop("seq")


def dim_sku_flat(spark: SparkSession, root: str) -> DataFrame:
    """Each live SKU with its SPU, trademark and category levels."""
    return dims.dim_sku_flat(changes(spark, root, DIM_CHANGES))


def dictionary_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each successful payment's type name as valid at the payment's time."""
    versions = dims.dictionary_versions(changes(spark, root, DIM_CHANGES, [dims.DICTIONARY]))
    pays = successful_payments(changes(spark, root, DB_CHANGES, ["payment_info"]))
    j = dims.decode_as_of(pays, versions, "payment_type_code", "ts_ms", "payment_type_name")
    return j.select("seq", "order_id", "ts_ms", "payment_type_code", "payment_type_name")


def publish_dimensions(spark: SparkSession, root: str, out: str) -> None:
    """Write every dimension table keyed by row key (one folder per sink table)."""
    from tidemart.sources.sinks import write_dimension_tables
    write_dimension_tables(dimension_sync(spark, root), out)


def publish_fact_topics(spark: SparkSession, root: str, out: str) -> None:
    """Write each routed change to the topic named by its sink table."""
    from tidemart.sources.sinks import write_routed
    write_routed(fact_routing(spark, root), out)


def publish_change_audit(spark: SparkSession, root: str, store: str) -> None:
    """Upsert the audit rows into the audit store by id (the latest change per id wins)."""
    from tidemart.sources.sinks import upsert_store
    upsert_store(cdc.change_audit(changes(spark, root)), store, "id", "seq")


def stage_changes(spark: SparkSession, root: str, out: str, topic: str = DB_CHANGES) -> None:
    """Write the decoded, deduplicated change events once, partitioned by table and day.

    Later jobs can read only the tables and days they need (partition
    pruning) instead of scanning and parsing the whole topic each time.
    """
    from tidemart.functions.times import date_text
    ev = changes(spark, root, topic).withColumn("ds", date_text("ts_ms", "yyyyMMdd"))
    (ev.hint("rebalance", "table_name", "ds").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("table_name", "ds").parquet(out))


def read_staged(spark: SparkSession, path: str, tables: list[str] | None = None,
                days: list[str] | None = None) -> DataFrame:
    """Staged change events, pruned to some tables and days at the scan."""
    t = (spark.read.parquet(path).withColumn("ds", F.col("ds").cast("string"))
         .withColumn("table_name", F.col("table_name").cast("string")))
    if tables is not None:
        t = t.where(F.col("table_name").isin(tables))
    if days is not None:
        t = t.where(F.col("ds").isin(days))
    return t.select(*cdc.CHANGE_COLUMNS)

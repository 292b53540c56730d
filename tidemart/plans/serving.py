"""Serving-store loads and catalog management."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.operators import rules
from tidemart.plans import trade, traffic
from tidemart.plans.changes import all_changes, changes, dimension_sync
from tidemart.session import scratch_path, shared_dir, staged
from tidemart.sources import sinks
from tidemart.sources.topics import RULE_CHANGES

DIMENSION_SCHEMA = T.StructType([T.StructField("row_key", T.StringType()),
                                 T.StructField("cells", T.MapType(T.StringType(), T.StringType()))])
TRAFFIC_KEYS = ["stt", "vc", "ch", "ar", "is_new"]


def summary_load_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Load the 10 s traffic summary into a serving table, then replay the same batch.

    The load is keyed by batch id and upserts by the summary key, so the
    replay leaves the table as it was.
    """
    path = scratch_path(spark, "serving_traffic")
    # Worked out once, for both loads.
    summary = staged(traffic.traffic_channel_window(spark, root), "traffic_summary")
    sinks.write_serving(summary, path, TRAFFIC_KEYS, batch_id=0)
    sinks.write_serving(summary, path, TRAFFIC_KEYS, batch_id=0)
    return sinks.read_serving(spark, path, summary.columns)


def catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create a database with lake, dimension and summary tables, list them, drop one, then the database.

    Tables are external (their files sit in the shared folder). Returns the
    listing after the drop, with each table's kind and location.
    """
    db = f"tidemart_{uuid.uuid4().hex[:8]}"
    base = scratch_path(spark, "catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{base}'")
    tables = {
        "ods_cart_info": trade.cart_lake_merge(spark, root),
        "dim_tables": dimension_sync(spark, root),
        "dws_traffic_vc_ch_ar_is_new_window": traffic.traffic_channel_window(spark, root),
    }
    for name, df in tables.items():
        loc = f"{base}/{name}"
        writer = df.write.mode("overwrite").option("path", loc)
        if name == "ods_cart_info":
            writer = writer.partitionBy("ds")
        writer.saveAsTable(f"{db}.{name}")
    spark.sql(f"CREATE TABLE {db}.scratch_drop_me (id BIGINT) USING parquet LOCATION '{base}/scratch_drop_me'")
    spark.sql(f"DROP TABLE {db}.scratch_drop_me")
    listed = [(t.name, t.tableType, spark.table(f"{db}.{t.name}").count()) for t in spark.catalog.listTables(db)]
    spark.sql(f"DROP DATABASE {db} CASCADE")
    return spark.createDataFrame(listed, "table_name string, table_type string, row_count bigint").withColumn(
        "database", F.lit(db))


def load_keywords(spark: SparkSession, root: str, store: str, batch_id: int = 0) -> None:
    """Upsert the keyword counts into the serving table at ``store``; read it with ``sinks.read_serving``."""
    sinks.write_serving(traffic.keyword_page_window(spark, root), store, ["stt", "keyword"], batch_id)


def sync_dimension_catalog(rule_changes: DataFrame, changes: DataFrame, database: str, base: str) -> DataFrame:
    """Make the dimension tables of a catalog database follow their rules; returns (table_name, row_count).

    Tables that some rule once named and none names now are dropped. Those of
    the rules in force are rebuilt from the change log, so an edited rule also
    changes the rows from before the edit. Every run writes a new folder below
    ``base`` and points the tables there: readers never meet a half-written
    table, and a recreated one never shows old rows. Older folders are left to
    the store's retention. There are few rules, so the driver walks through them.
    """
    spark = rule_changes.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    named = {r.sink_table for r in rules.sync_actions(rule_changes).select("sink_table").distinct().collect()}
    live = {r.sink_table for r in rules.current_rules(rule_changes).where("kind = 'dim'").select("sink_table").distinct().collect()}
    version = f"{base}/{uuid.uuid4().hex[:12]}"
    sinks.write_dimension_tables(rules.dimension_sync(rule_changes, changes), version)
    counts = {r.sink_table: r["count"] for r in spark.read.schema(T.StructType([*DIMENSION_SCHEMA, T.StructField("sink_table", T.StringType())]))
              .parquet(version).groupBy("sink_table").count().collect()}
    for name in sorted(named - {None}):
        table = f"{_quoted(database)}.{_quoted(name)}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        if name in live:
            # A table without rows has no folder of its own yet.
            place = f"{version}/sink_table={name}" if name in counts else f"{version}-empty/{name}"
            if name not in counts:
                spark.createDataFrame([], DIMENSION_SCHEMA).write.parquet(place)
            spark.catalog.createTable(table, path=place, source="parquet", schema=DIMENSION_SCHEMA)
    listed = [(name, counts.get(name, 0)) for name in sorted(live - {None})]
    return spark.createDataFrame(listed, "table_name string, row_count long")


def replay_table_rules(rule_changes: DataFrame, changes: DataFrame, database: str) -> DataFrame:
    """Let a catalog database follow the dimension rules change by change; returns one row per table generation.

    A new rule creates its table with the rows from the whole change log, an edited
    one drops and refills it, a removed one drops it with its data. In the end the
    database has the tables of the rules in force. ``row_count`` is that of a
    generation's end. Rules are few, so the driver walks through their changes;
    the rows of all generations come from one pass over the change log.
    """
    spark = rule_changes.sparkSession
    shared_dir(spark)
    generations = rules.table_generations(rule_changes).checkpoint()
    rows = rules.generation_rows(generations, changes).checkpoint()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    steps = [(g.created_ms, g.rule_seq, g, True) for g in generations.collect()]
    steps += [(g.ended_ms, g.rule_seq, g, False) for _, _, g, _ in steps if g.ended_ms is not None]
    # At one time a table's end comes before its next beginning.
    for _, number, g, begins in sorted(steps, key=lambda s: (s[0], s[1], s[3])):
        table = f"{_quoted(database)}.{_quoted(g.sink_table)}"
        if begins:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            rows.where(F.col("rule_seq") == number).select("row_key", "cells").write.saveAsTable(table)
        else:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    counts = rows.groupBy("rule_seq").agg(F.count("*").alias("row_count"))
    return generations.join(counts, "rule_seq", "left").select(
        "rule_seq", "source_table", "sink_table", F.split("sink_columns", ",").alias("columns"), "created_ms", "ended_ms",
        F.coalesce("row_count", F.lit(0)).alias("row_count"))


def dim_table_generations(spark: SparkSession, root: str) -> DataFrame:
    """Every generation of the catalog's dimension tables, after replaying the rule changes in a database of their own."""
    rule_changes = changes(spark, root, RULE_CHANGES)
    return replay_table_rules(rule_changes, all_changes(spark, root, rules.source_tables(rule_changes, "dim")), f"dim_{uuid.uuid4().hex[:8]}")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

"""Rule-driven routing of change events.

Routing rules are themselves a change log (the config tables
``table_process_dim`` and ``table_process_dwd``). A dimension rule names a
source table, its sink table, the columns to keep and the row-key field; a
fact rule names a source table and change type, its sink topic and columns.
Rule tables are tiny and do not grow with the data, so joins against them
are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.operators.cdc import keep_columns, row_image

DIM_RULES = "table_process_dim"
FACT_RULES = "table_process_dwd"
RULE_FIELDS = ["source_table", "source_type", "sink_table", "sink_columns", "sink_family", "sink_row_key"]
# Change type of a fact rule -> op of the change events it routes.
SOURCE_TYPE_OPS = {"insert": "c", "update": "u", "delete": "d"}


def _rule_events(rule_changes: DataFrame) -> DataFrame:
    """Each rule change as a put of its after image or a removal of its before image."""
    kind = (F.when(F.col("table_name") == DIM_RULES, F.lit("dim"))
            .when(F.col("table_name") == FACT_RULES, F.lit("dwd")))
    img = row_image()
    cols = [F.when(kind == "dwd", img["source_type"]).alias("source_type") if f == "source_type"
            else F.when(kind == "dim", img[f]).alias(f) if f in ("sink_family", "sink_row_key")
            else img[f].alias(f) for f in RULE_FIELDS]
    return (rule_changes.where(kind.isNotNull())
            .select(kind.alias("kind"), "op", "ts_ms", "seq", *cols)
            .withColumn("put", F.col("op") != "d"))


def current_rules(rule_changes: DataFrame) -> DataFrame:
    """Rules in force after the last change.

    A dim rule is keyed by ``source_table``, a fact rule by ``(source_table,
    source_type)``; in ``(ts_ms, seq)`` order ``r``/``c``/``u`` put the after
    image and ``d`` removes the before image's rule.
    """
    ev = _rule_events(rule_changes)
    keys = ["kind", "source_table", "source_type"]
    rest = ["put", "sink_table", "sink_columns", "sink_family", "sink_row_key"]
    latest = F.max_by(F.struct(*rest), F.struct("ts_ms", "seq")).alias("_l")
    # Null-safe grouping: dim rules have a null source_type.
    folded = ev.groupBy(*keys).agg(latest).select(*keys, "_l.*")
    return folded.where("put").select("kind", *RULE_FIELDS)


def rule_versions(rule_changes: DataFrame, kind: str) -> DataFrame:
    """Every version of every rule of ``kind`` with its validity ``[valid_from, valid_to)``."""
    ev = _rule_events(rule_changes).where(F.col("kind") == kind)
    w = Window.partitionBy("source_table", "source_type").orderBy("ts_ms", "seq")
    nxt = F.lead("ts_ms").over(w)
    return (ev.withColumn("valid_to", nxt)
            .where("put")
            .select(*RULE_FIELDS, F.col("ts_ms").alias("valid_from"), "valid_to"))


def source_tables(rule_changes: DataFrame, kind: str, sinks: list[str] | None = None) -> list[str]:
    """The source tables that rules of ``kind`` (and for some ``sinks``) name or once named.

    Rules are few, so the names are fetched and serve as a filter on the change log.
    """
    named = _rule_events(rule_changes).where((F.col("kind") == kind) & F.col("source_table").isNotNull())
    if sinks is not None:
        named = named.where(F.col("sink_table").isin(sinks))
    return sorted(r.source_table for r in named.select("source_table").distinct().collect())


def route_dimensions(changes: DataFrame, dim_rules: DataFrame) -> DataFrame:
    """Tag each change with its dimension rule: sink table, row key and kept cells.

    Changes of tables with no rule are dropped. Cells are the image's
    non-null fields listed in ``sink_columns``.
    """
    rules = F.broadcast(dim_rules.select(
        F.col("source_table").alias("table_name"), "sink_table", "sink_columns", "sink_row_key"))
    j = changes.join(rules, "table_name")
    img = row_image()
    cells = F.map_filter(keep_columns(img, F.col("sink_columns")), lambda k, v: v.isNotNull())
    return j.select("sink_table", F.element_at(img, F.col("sink_row_key")).alias("row_key"),
                    "op", "ts_ms", "seq", cells.alias("cells")).where(F.col("row_key").isNotNull())


def apply_dimension_changes(routed: DataFrame) -> DataFrame:
    """Fold routed changes into keyed dimension rows.

    Puts set their non-null cells and leave other cells alone; a delete
    removes the row with all its cells. Per row key, only puts after the
    last delete count, and each cell takes its latest put value; a live row
    none of whose cells was ever set has an empty map. Aggregates
    throughout, so a hot row key is combined map-side.
    """
    order = F.struct("ts_ms", "seq")
    last = (routed.groupBy("sink_table", "row_key")
            .agg(F.max(F.when(F.col("op") == "d", order)).alias("last_delete"),
                 F.max_by("op", order).alias("last_op")))
    alive = last.where(F.col("last_op") != "d")
    cells = (routed.where(F.col("op") != "d")
             .select("sink_table", "row_key", "ts_ms", "seq", F.explode_outer("cells").alias("col", "val")))
    cells = cells.join(alive, ["sink_table", "row_key"])
    cells = cells.where(F.col("last_delete").isNull() | (order > F.col("last_delete")))
    per_cell = (cells.groupBy("sink_table", "row_key", "col")
                .agg(F.max_by("val", order).alias("val")))
    return (per_cell.groupBy("sink_table", "row_key")
            .agg(F.map_from_entries(F.collect_list(F.when(F.col("col").isNotNull(), F.struct("col", "val")))).alias("cells")))


def dimension_sync(rule_changes: DataFrame, changes: DataFrame) -> DataFrame:
    """Dimension tables under the final rules, rebuilt from the whole change log.

    An edited or re-created rule rebuilds its table, so every table reflects
    its final rule over all changes of its source table.
    """
    rules = current_rules(rule_changes).where(F.col("kind") == "dim")
    return apply_dimension_changes(route_dimensions(changes, rules))


def dimension_history(rule_changes: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every dimension row: (sink_table, row_key, valid_from, valid_to, cells).

    A put starts a version and carries on the cells that it doesn't set; a delete
    ends the row with all its cells. ``valid_to`` is the time of the key's next
    change, null while a version holds. Of changes at one time only the last leaves
    a version. Each cell is carried by a running window, so a row key with very many
    changes is sorted (with spilling), never held in memory.
    """
    dims = current_rules(rule_changes).where(F.col("kind") == "dim")
    # Rules are few, and so are the columns they name.
    names = sorted({c for r in dims.select("sink_columns").distinct().collect() for c in (r.sink_columns or "").split(",")})
    key = Window.partitionBy("sink_table", "row_key").orderBy("ts_ms", "seq")
    lives = (route_dimensions(changes, dims).withColumn("valid_to", F.lead("ts_ms").over(key))
             .withColumn("_life", F.count_if(F.col("op") == "d").over(key)))
    life = Window.partitionBy("sink_table", "row_key", "_life").orderBy("ts_ms", "seq")
    kept = F.filter(F.array(*[F.struct(F.lit(c).alias("k"), F.last(F.when(F.col("op") != "d", F.col("cells")[c]), ignorenulls=True).over(life).alias("v"))
                              for c in names]), lambda e: e["v"].isNotNull())
    return (lives.withColumn("_cells", F.map_from_entries(kept))
            .where((F.col("op") != "d") & ~F.col("ts_ms").eqNullSafe(F.col("valid_to")))
            .select("sink_table", "row_key", F.col("ts_ms").alias("valid_from"), "valid_to", F.col("_cells").alias("cells")))


def look_up_as_of(df: DataFrame, history: DataFrame, sink_table: str, key: str, time: str, columns: dict[str, str]) -> DataFrame:
    """Attach cells of one dimension as valid at each row's ``time``: ``columns`` maps cells to new columns.

    Rows without a version at that time keep nulls.
    """
    v = history.where(F.col("sink_table") == sink_table).select(
        F.col("row_key").alias("_key"), "valid_from", "valid_to", *[F.col("cells")[c].alias(n) for c, n in columns.items()])
    held = (df[key].cast("string") == v["_key"]) & (v["valid_from"] <= df[time]) & (v["valid_to"].isNull() | (df[time] < v["valid_to"]))
    return df.join(v, held, "left").drop("_key", "valid_from", "valid_to")


def table_generations(rule_changes: DataFrame) -> DataFrame:
    """Every generation of every dimension table: a put of a rule starts one, the next change of that rule ends it."""
    ev = _rule_events(rule_changes).where(F.col("kind") == "dim")
    ended = F.lead("ts_ms").over(Window.partitionBy("source_table").orderBy("ts_ms", "seq"))
    return ev.withColumn("ended_ms", ended).where("put").select(
        F.col("seq").alias("rule_seq"), "source_table", "sink_table", "sink_columns", "sink_row_key", F.col("ts_ms").alias("created_ms"), "ended_ms")


def generation_rows(generations: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows (rule_seq, row_key, cells) that each generation's table had at its end, or has now."""
    by_number = generations.select("source_table", F.col("rule_seq").cast("string").alias("sink_table"), "sink_columns", "sink_row_key")
    ends = F.broadcast(generations.select(F.col("rule_seq").cast("string").alias("sink_table"), "ended_ms"))
    routed = route_dimensions(changes, by_number).join(ends, "sink_table").where("ended_ms is null or ts_ms < ended_ms").drop("ended_ms")
    rows = apply_dimension_changes(routed)
    return rows.select(F.col("sink_table").cast("long").alias("rule_seq"), "row_key", "cells")


def sync_actions(rule_changes: DataFrame) -> DataFrame:
    """Catalog actions implied by dimension-rule changes.

    ``r``/``c`` create the sink table, ``d`` drops it, ``u`` drops and
    recreates it (and the table is then backfilled from the change log).
    """
    ev = rule_changes.where(F.col("table_name") == DIM_RULES)
    img = row_image()
    action = (F.when(F.col("op").isin("r", "c"), F.lit("create"))
              .when(F.col("op") == "d", F.lit("drop"))
              .otherwise(F.lit("recreate")))
    return ev.select("ts_ms", "seq", img["sink_table"].alias("sink_table"),
                     img["sink_family"].alias("sink_family"), action.alias("action"))


def dim_row_counts(dims: DataFrame) -> DataFrame:
    """Per dimension table: row count and the sorted set of cell names in use."""
    # A row without cells gives one entry with null position and name.
    names = dims.select("sink_table", F.posexplode_outer(F.map_keys("cells")).alias("pos", "name"))
    return names.groupBy("sink_table").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("row_count"), F.array_sort(F.collect_set("name")).alias("columns"))


def _op_of_source_type(col: Column) -> Column:
    expr = F.lit(None).cast("string")
    for k, v in SOURCE_TYPE_OPS.items():
        expr = F.when(col == k, F.lit(v)).otherwise(expr)
    return expr


def fact_routing(rule_changes: DataFrame, changes: DataFrame) -> DataFrame:
    """Route changes to fact topics by the fact rules in force at each change's time.

    A rule version applies to a change of its ``(source_table, op)`` when the
    version's ``valid_from <= ts_ms < valid_to``. ``data`` is the row image
    restricted to the rule's columns that are present.
    """
    versions = rule_versions(rule_changes, "dwd").select(
        F.col("source_table").alias("table_name"),
        _op_of_source_type(F.col("source_type")).alias("op"),
        "sink_table", "sink_columns", "valid_from", "valid_to")
    v = F.broadcast(versions.alias("v"))
    c = changes.alias("c")
    cond = ((F.col("c.table_name") == F.col("v.table_name")) & (F.col("c.op") == F.col("v.op"))
            & (F.col("v.valid_from") <= F.col("c.ts_ms"))
            & (F.col("v.valid_to").isNull() | (F.col("c.ts_ms") < F.col("v.valid_to"))))
    j = c.join(v, cond)
    img = F.when(F.col("c.op") == "d", F.col("c.before")).otherwise(F.col("c.after"))
    return j.select("v.sink_table", "c.seq", "c.ts_ms",
                    keep_columns(img, F.col("v.sink_columns")).alias("data"))


def scan_dim(dims: DataFrame, sink_table: str, row_keys: list[str] | None = None,
             columns: list[str] | None = None, limit: int | None = None) -> DataFrame:
    """Inspect one dimension table: point gets by row key, a bounded preview, a column projection.

    ``limit`` is a preview size for interactive inspection, not part of any job.
    """
    t = dims.where(F.col("sink_table") == sink_table)
    if row_keys is not None:
        t = t.where(F.col("row_key").isin(row_keys))
    if columns is not None:
        t = t.select("row_key", *[F.col("cells")[c].alias(c) for c in columns])
    return t.limit(limit) if limit is not None else t

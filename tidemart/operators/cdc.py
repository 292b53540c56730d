"""Change-event decoding and keyed folding.

A change event is ``{before, after, source, op, ts_ms}``: images are JSON
objects read as ``map<string,string>`` (numbers keep their text), ``op`` is
``r`` (snapshot), ``c``, ``u`` or ``d``. The topic position ``seq`` breaks
ties between events with the same ``ts_ms``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
IMAGE = T.MapType(S, S)

CHANGE_SCHEMA = T.StructType([
    T.StructField("before", IMAGE),
    T.StructField("after", IMAGE),
    T.StructField("source", IMAGE),
    T.StructField("op", S),
    T.StructField("ts_ms", S),
    T.StructField("_corrupt", S),
])
CHANGE_OPS = ["r", "c", "u", "d"]
CHANGE_COLUMNS = ["seq", "arrival_time", "db", "table_name", "op", "ts_ms",
                  "source_ts_ms", "event_time", "before", "after"]


def json_object_text(value: Column) -> Column:
    """True when the whole text is one JSON object, white space around it aside.

    Read as the only element of an array, strictly: single quotes, ``NaN``,
    trailing text and several objects in a line all fail.
    """
    one = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    return F.coalesce(value.rlike(r"^\s*\{") & one.isNotNull()
                      & F.try_variant_get(one, "$[1]", "variant").isNull(), F.lit(False))


def drop_redeliveries(topic: DataFrame, position: str = "seq") -> DataFrame:
    """Keep one row per distinct message text: the one at the smallest position.

    A hash aggregate on the text with map-side combining, so repeated texts
    (even a very hot one) collapse before the shuffle.
    """
    aggs = [F.min(position).alias(position)]
    if "arrival_time" in topic.columns:
        aggs.append(F.min_by("arrival_time", position).alias("arrival_time"))
    return topic.where(F.col("value").isNotNull()).groupBy("value").agg(*aggs)


def parse_json_once(df: DataFrame, col: str, schema: T.StructType, name: str = "j") -> DataFrame:
    """Add ``name`` = ``from_json(col)`` computed exactly once per row.

    The parse is wrapped in a one-element ``explode``: a generator is a
    barrier for predicate pushdown, so later filters on the parsed fields
    cannot copy the (costly) parse into each pushed-down predicate, and the
    plan below it stays identical across branches, letting Spark reuse one
    shuffle for several tables.
    """
    j = F.from_json(col, schema, {"columnNameOfCorruptRecord": "_corrupt"})
    return df.select("*", F.explode(F.array(j)).alias(name))


# Just enough of an event to check the text and route it: the full images
# are parsed only for rows that pass.
ROUTING_SCHEMA = T.StructType([
    T.StructField("source", T.StructType([T.StructField("table", S)])),
    T.StructField("op", S),
    T.StructField("_corrupt", S),
])


def decode_changes(topic: DataFrame, tables: Iterable[str] | None = None,
                   redeliveries: bool = False, ops: Iterable[str] = CHANGE_OPS) -> DataFrame:
    """Topic rows ``(seq, arrival_time, value)`` -> typed change events.

    Tombstones (null values), unparsable texts and events whose ``op`` is not
    one of ``ops`` give no row. Unless ``redeliveries`` is set, a text
    equal to one at a smaller ``seq`` is dropped (a hash aggregate on the
    text after the table filter, so only wanted tables are shuffled).
    ``tables`` keeps only those source tables. With ``redeliveries`` each
    event has the SHA-256 ``digest`` of its text, to tell them by later.

    Each text is first read with a narrow schema (source table and op, plus
    the syntax check); only rows that pass are parsed in full.
    """
    t = topic.where(F.col("value").isNotNull()).select("seq", "arrival_time", "value")
    routed = parse_json_once(t, "value", ROUTING_SCHEMA, "r")
    ok = F.col("r").isNotNull() & F.col("r._corrupt").isNull() & F.col("r.op").isin(list(ops))
    if tables is not None:
        ok = ok & F.col("r.source.table").isin(list(tables))
    # The strict check costs most. Inside a generator it stays behind the filter, so only wanted rows pay for it.
    checked = routed.where(ok).select("seq", "arrival_time", "value", F.explode(F.array(json_object_text(F.col("value")))).alias("sound"))
    kept = checked.where("sound").drop("sound")
    if not redeliveries:
        kept = drop_redeliveries(kept)
    parsed = parse_json_once(kept, "value", CHANGE_SCHEMA)
    ts = F.trim(F.col("j.ts_ms")).try_cast("bigint")
    return parsed.select(
        "seq", "arrival_time",
        F.col("j.source")["db"].alias("db"),
        F.col("j.source")["table"].alias("table_name"),
        F.col("j.op").alias("op"),
        ts.alias("ts_ms"),
        F.trim(F.col("j.source")["ts_ms"]).try_cast("bigint").alias("source_ts_ms"),
        F.timestamp_millis(ts).alias("event_time"),
        F.col("j.before").alias("before"),
        F.col("j.after").alias("after"),
        *([F.sha2("value", 256).alias("digest")] if redeliveries else []),
    )


def row_image() -> Column:
    """``before`` for deletes, otherwise ``after``."""
    return F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))


def table_changes(changes: DataFrame, table: str, ops: Iterable[str] | None = None) -> DataFrame:
    """The events of one source table, optionally only some ops."""
    cond = F.col("table_name") == table
    if ops is not None:
        cond = cond & F.col("op").isin(list(ops))
    return changes.where(cond)


def status_transition(changes: DataFrame, table: str, column: str, to: str | None,
                      from_: str | None = None, changed_only: bool = False) -> DataFrame:
    """Updates of ``table`` whose new ``column`` is ``to``.

    With ``from_`` the old value must equal it; otherwise it only has to be
    present, so updates that leave the status as it was also count unless
    ``changed_only`` is set.
    """
    old, new = F.col("before")[column], F.col("after")[column]
    cond = (F.col("table_name") == table) & (F.col("op") == "u")
    cond = cond & (new == to if to is not None else new.isNotNull())
    cond = cond & (old == from_ if from_ is not None else old.isNotNull())
    if changed_only:
        cond = cond & (old != new)
    return changes.where(cond)


def keep_columns(image: Column, columns_csv: Column) -> Column:
    """The image restricted to the keys named in a comma list (names compared exactly)."""
    names = F.split(columns_csv, ",")
    return F.map_filter(image, lambda k, v: F.array_contains(names, k))


def event_order() -> Column:
    """Total order of events: ``(ts_ms, seq)``."""
    return F.struct(F.col("ts_ms"), F.col("seq"))


def latest_per_key(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key, the columns of the row latest by ``(ts_ms, seq)``.

    An aggregate (``max_by``) rather than a window, so a hot key is combined
    map-side instead of landing whole in one task.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), event_order()).alias("_l")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in cols])


def upsert_latest(changes: DataFrame, key: Column) -> DataFrame:
    """Keyed upsert view: per ``(table_name, key)`` the latest event decides.

    A delete removes the row; any other op sets it to that event's after
    image. Returns ``table_name, row_id, ts_ms, seq, op, row``.
    """
    keyed = changes.select("table_name", key.alias("row_id"), "ts_ms", "seq", "op",
                           F.col("after").alias("row"))
    keyed = keyed.where(F.col("row_id").isNotNull())
    live = latest_per_key(keyed, ["table_name", "row_id"], ["ts_ms", "seq", "op", "row"])
    return live.where(F.col("op") != "d")


def primary_key(key_fields: dict[str, str] | None = None, default: str = "id") -> Column:
    """The row's key as text: ``default`` field of the row image, or a per-table field."""
    img = row_image()
    expr = img[default]
    for table, field in (key_fields or {}).items():
        expr = F.when(F.col("table_name") == table, img[field]).otherwise(expr)
    return expr


def current_table_state(changes: DataFrame) -> DataFrame:
    """Last image per ``(table_name, id)``; deletes remove the row."""
    return upsert_latest(changes, primary_key()).select("table_name", "row_id", "ts_ms", "seq", "row")


# Base tables whose primary key is not ``id``.
BASE_TABLE_KEYS = {"base_dic": "dic_code"}


def snapshot_as_changes(changes: DataFrame, key_fields: dict[str, str] | None = None) -> DataFrame:
    """Final state of every table as snapshot events ``op = 'r'`` for a fresh consumer."""
    keys = BASE_TABLE_KEYS if key_fields is None else key_fields
    live = upsert_latest(changes, primary_key(keys))
    return live.select("table_name", "row_id", F.lit("r").alias("op"), "ts_ms",
                       F.col("row").alias("after"))


def final_table(changes: DataFrame, table: str, key_field: str = "id") -> DataFrame:
    """Live rows of one table: ``row_id`` and its final image ``row``."""
    live = upsert_latest(table_changes(changes, table), row_image()[key_field])
    return live.select("row_id", "row", "ts_ms")


def change_audit(changes: DataFrame) -> DataFrame:
    """One audit row per ``<row id>_<ts_ms>``, with the ``seq`` of its event; of several events
    with one id the latest ``seq`` wins."""
    rid = F.concat(row_image()["id"], F.lit("_"), F.col("ts_ms").cast("string"))
    rows = changes.select(
        rid.alias("id"), "seq", "op", F.col("db").alias("db_name"),
        F.col("table_name").alias("t_name"),
        F.when(F.col("before").isNotNull(), F.to_json("before")).alias("log_before"),
        F.when(F.col("after").isNotNull(), F.to_json("after")).alias("log_after"),
        F.col("ts_ms").alias("ts"),
    ).where(F.col("id").isNotNull())
    latest = F.max_by(F.struct("op", "db_name", "t_name", "log_before", "log_after", "ts", "seq"), "seq")
    return rows.groupBy("id").agg(latest.alias("_l")).select("id", "_l.*")


def snapshot_events(table: DataFrame, table_name: str, db: str, ts_ms: int,
                    first_seq: int = 0) -> DataFrame:
    """An initial load of a table as ``op = 'r'`` change events, to put ahead of its change log.

    Every column becomes a text cell of the ``after`` image; ``seq`` numbers
    the rows after ``first_seq`` so they sort before later changes.
    """
    cells = F.create_map(*[x for c in table.columns for x in (F.lit(c), F.col(c).cast("string"))])
    return table.select(
        (F.lit(first_seq) + F.monotonically_increasing_id()).alias("seq"),
        F.timestamp_millis(F.lit(ts_ms)).alias("arrival_time"),
        F.lit(db).alias("db"), F.lit(table_name).alias("table_name"), F.lit("r").alias("op"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"), F.lit(ts_ms).cast("bigint").alias("source_ts_ms"),
        F.timestamp_millis(F.lit(ts_ms)).alias("event_time"),
        F.lit(None).cast("map<string,string>").alias("before"), cells.alias("after"))

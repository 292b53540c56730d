"""App behaviour logs: quarantine, new-visitor repair and the five-way split.

A record holds ``common`` (device and user), ``ts`` (epoch ms) and either a
``start`` object or a ``page`` object with optional ``displays`` and
``actions`` arrays; any record may carry an ``err`` object. Every leaf is
read as text so that a number where a string was expected never turns a
record dirty; only text that is not one JSON object is dirty.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.times import DAY_MS, date_text, local_date
from tidemart.functions.values import as_int, as_long
from tidemart.operators.cdc import drop_redeliveries, json_object_text, parse_json_once
from tidemart.operators.skew import attach_per_key

S = T.StringType()
COMMON_FIELDS = ["ar", "ba", "ch", "is_new", "md", "mid", "os", "sid", "uid", "vc"]
PAGE_FIELDS = ["page_id", "last_page_id", "item", "item_type", "during_time"]
LOG_SCHEMA = T.StructType([
    T.StructField("common", T.StructType([T.StructField(c, S) for c in COMMON_FIELDS])),
    T.StructField("page", T.StructType([T.StructField(c, S) for c in PAGE_FIELDS])),
    T.StructField("start", T.MapType(S, S)),
    T.StructField("err", T.MapType(S, S)),
    T.StructField("displays", T.ArrayType(T.MapType(S, S))),
    T.StructField("actions", T.ArrayType(T.MapType(S, S))),
    T.StructField("ts", S),
    T.StructField("_corrupt", S),
])
KINDS = ("err", "start", "page", "display", "action")


# Only the syntax check: a text is a record when it is one JSON object.
VALIDITY_SCHEMA = T.StructType([T.StructField("_corrupt", S)])


def _checked(topic: DataFrame) -> DataFrame:
    return parse_json_once(topic.select("log_id", "value"), "value", VALIDITY_SCHEMA, "v")


def _good() -> Column:
    return F.col("v").isNotNull() & F.col("v._corrupt").isNull() & json_object_text(F.col("value"))


def quarantine(topic: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, with their text as stored; tombstones give nothing."""
    c = _checked(topic.where(F.col("value").isNotNull()))
    return c.where(~_good()).select("log_id", "value")


def records(topic: DataFrame) -> DataFrame:
    """Parsed records, redeliveries (identical texts) kept once at the smallest ``log_id``.

    Texts are checked with an empty schema before the shuffle and parsed in
    full after it; a field of an unexpected type reads as null. Columns:
    ``log_id, value, common, page, start, err, displays, actions, ts``.
    """
    good = _checked(topic.where(F.col("value").isNotNull())).where(_good()).select("log_id", "value")
    p = parse_json_once(drop_redeliveries(good, "log_id"), "value", LOG_SCHEMA)
    return p.select(
        "log_id", "value", "j.common", "j.page", "j.start", "j.err", "j.displays", "j.actions",
        as_long(F.col("j.ts")).alias("ts"))


def repair_is_new(recs: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Correct ``is_new``: a device is new only on the date it was first seen.

    Per ``mid`` the first record in ``(ts, log_id)`` order stores a date: its
    own local date if it says ``'1'``, else the day before. A later ``'1'`` on
    another date becomes ``'0'``; nothing becomes ``'1'``. Adds ``is_new_raw``
    and replaces ``common.is_new``; records without a mid keep their flag.
    """
    mid, flag = F.col("common.mid"), F.col("common.is_new")
    first = F.min(F.when(F.col("ts").isNotNull(), F.struct("ts", "log_id", flag.alias("flag"))))
    per_mid = (recs.where(mid.isNotNull()).groupBy(mid.alias("_mid"))
               .agg(first.alias("_first"), F.count(F.lit(1)).alias("_n")))
    stored = F.when(F.col("_first.flag") == "1", local_date("_first.ts")).otherwise(
        F.date_sub(local_date("_first.ts"), 1))
    per_mid = per_mid.select("_mid", "_n", stored.alias("_stored"))
    kw = {} if rows_per_task is None else {"rows_per_task": rows_per_task}
    joined = attach_per_key(recs.withColumn("_mid", mid), per_mid, "_mid", "_n", **kw)
    repaired = (F.when((flag == "1") & F.col("_stored").isNotNull()
                       & (local_date("ts") != F.col("_stored")), F.lit("0")).otherwise(flag))
    return (joined.withColumn("is_new_raw", flag)
            .withColumn("common", F.col("common").withField("is_new", repaired))
            .drop("_mid", "_stored"))


def cleaned(topic: DataFrame) -> DataFrame:
    """Parsed, deduplicated records with the repaired new-visitor flag."""
    return repair_is_new(records(topic))


def _row(kind: str, idx: Column, item: Column, item_type: Column, ts: Column,
         extra: dict[str, Column]) -> Column:
    fields = {
        "kind": F.lit(kind), "idx": idx.cast("int"),
        "item": item, "item_type": item_type, "ts": ts,
        "during_time": F.lit(None).cast("bigint"), "pos_id": F.lit(None).cast("int"),
        "pos_seq": F.lit(None).cast("int"), "action_id": F.lit(None).cast("string"),
        "entry": F.lit(None).cast("string"), "loading_time": F.lit(None).cast("bigint"),
        "error_code": F.lit(None).cast("string"), "msg": F.lit(None).cast("string"),
        "record": F.lit(None).cast("string"),
    }
    fields.update(extra)
    return F.struct(*[v.alias(k) for k, v in fields.items()])


def split_log(recs: DataFrame, kinds: Iterable[str] = KINDS) -> DataFrame:
    """Split records into ``err``, ``start``, ``page``, ``display`` and ``action`` rows.

    A record with ``err`` gives an ``err`` row (carrying the whole record
    text) and continues; one with ``start`` gives a ``start`` row and nothing
    else; any other gives a ``page`` row plus one row per display and per
    action (``idx`` is the 0-based position). One pass: each record becomes
    an array of output rows that is exploded.
    """
    kinds = set(kinds)
    # Flatten the nested fields first: the output array below then refers
    # only to top-level columns.
    flat = recs.select(
        "log_id", "ts", "value", "err", "start", "displays", "actions",
        F.col("common.mid").alias("mid"), F.col("common.uid").alias("uid"),
        F.col("common.is_new").alias("is_new"), F.col("common.vc").alias("vc"),
        F.col("common.ch").alias("ch"), F.col("common.ar").alias("ar"),
        F.col("page.page_id").alias("page_id"), F.col("page.last_page_id").alias("last_page_id"),
        F.col("page.item").alias("p_item"), F.col("page.item_type").alias("p_item_type"),
        F.col("page.during_time").alias("p_during"))
    is_start = F.col("start").isNotNull()
    zero = F.lit(0)
    item, item_type, ts = F.col("p_item"), F.col("p_item_type"), F.col("ts")
    parts = []
    if "err" in kinds:
        r = _row("err", zero, item, item_type, ts,
                 {"error_code": F.col("err")["error_code"], "msg": F.col("err")["msg"],
                  "record": F.col("value")})
        parts.append(F.when(F.col("err").isNotNull(), F.array(r)).otherwise(F.array()))
    if "start" in kinds:
        r = _row("start", zero, item, item_type, ts,
                 {"entry": F.col("start")["entry"],
                  "loading_time": as_long(F.col("start")["loading_time"])})
        parts.append(F.when(is_start, F.array(r)).otherwise(F.array()))
    if "page" in kinds:
        r = _row("page", zero, item, item_type, ts, {"during_time": as_long(F.col("p_during"))})
        parts.append(F.when(~is_start, F.array(r)).otherwise(F.array()))
    if "display" in kinds:
        d = F.transform(F.coalesce(F.col("displays"), F.array()), lambda e, i: _row(
            "display", i, e["item"], e["item_type"], ts,
            {"pos_id": as_int(e["pos_id"]), "pos_seq": as_int(e["pos_seq"])}))
        parts.append(F.when(~is_start, d).otherwise(F.array()))
    if "action" in kinds:
        a = F.transform(F.coalesce(F.col("actions"), F.array()), lambda e, i: _row(
            "action", i, e["item"], e["item_type"], as_long(e["ts"]),
            {"action_id": e["action_id"]}))
        parts.append(F.when(~is_start, a).otherwise(F.array()))
    rows = parts[0] if len(parts) == 1 else F.concat(*parts)
    base = flat.select("log_id", "mid", "uid", "is_new", "vc", "ch", "ar", "page_id",
                       "last_page_id", F.explode(rows).alias("o"))
    return base.select("o.kind", "log_id", "o.idx", "mid", "uid", "is_new", "vc", "ch", "ar",
                       "page_id", "last_page_id", "o.item", "o.item_type", "o.ts", "o.during_time",
                       "o.pos_id", "o.pos_seq", "o.action_id", "o.entry", "o.loading_time",
                       "o.error_code", "o.msg", "o.record")


SPLIT_COLUMNS = ["kind", "log_id", "idx", "mid", "uid", "is_new", "page_id", "last_page_id",
                 "item", "item_type", "ts"]


def page_rows(topic: DataFrame, repair: bool = True) -> DataFrame:
    """The page output of the log; ``is_new`` is repaired unless ``repair`` is off."""
    return split_log(cleaned(topic) if repair else records(topic), ["page"])


DAY_SCHEMA = T.StructType([T.StructField("ts", T.DoubleType()), T.StructField("_corrupt", S)])
ERROR_BUCKET = "error_bucket"
# Times reach this many ms from 1970, some 290,000 years.
TIMES_END_MS = 9.2e15


def day_bucket(value: Column, tz_fmt: str = "yyyyMMdd") -> Column:
    """``yyyyMMdd`` day of a line's numeric ``ts`` (seconds when below 1e10), else ``error_bucket``."""
    j = F.from_json(value, DAY_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})
    ts = j["ts"]
    ms = F.when(ts < F.lit(1e10), ts * 1000).otherwise(ts)
    ok = j.isNotNull() & j["_corrupt"].isNull() & json_object_text(value) & ts.isNotNull()
    ok = ok & ~F.isnan(ts) & (F.abs(ms) < F.lit(TIMES_END_MS))
    return F.when(ok, date_text(F.floor(ms).cast("bigint"), tz_fmt)).otherwise(F.lit(ERROR_BUCKET))


def day_partition_counts(topic: DataFrame) -> DataFrame:
    """Lines per day bucket; every non-null line counts, repeats included."""
    lines = topic.where(F.col("value").isNotNull())
    return lines.groupBy(day_bucket(F.col("value")).alias("day")).agg(F.count(F.lit(1)).alias("row_count"))


__all__ = ["quarantine", "records", "repair_is_new", "cleaned", "split_log", "page_rows",
           "day_bucket", "day_partition_counts", "DAY_MS"]

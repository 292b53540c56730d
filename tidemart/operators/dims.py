"""Dimension lookups built from the base-table change log.

The final state of a base table is its keyed upsert view; the product
snowflake (SKU -> SPU, trademark, category3 -> category2 -> category1) is
flattened once so that facts need one lookup. Lookups are plain joins:
Spark broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.times import DAY_MS
from tidemart.functions.values import as_long, as_money
from tidemart.operators.attribution import last_event_before
from tidemart.operators.cdc import final_table, row_image, table_changes

DICTIONARY = "base_dic"


def dictionary(changes: DataFrame) -> DataFrame:
    """Final ``base_dic`` state: ``dic_code, dic_name, parent_code``."""
    d = final_table(changes, DICTIONARY, "dic_code")
    return d.select(F.col("row_id").alias("dic_code"), F.col("row")["dic_name"].alias("dic_name"),
                    F.col("row")["parent_code"].alias("parent_code"))


def dictionary_versions(changes: DataFrame) -> DataFrame:
    """Each ``base_dic`` version valid ``[valid_from, valid_to)``; a delete ends a code."""
    ev = table_changes(changes, DICTIONARY).select(
        row_image()["dic_code"].alias("dic_code"), "op", "ts_ms", "seq",
        F.col("after")["dic_name"].alias("dic_name"))
    w = Window.partitionBy("dic_code").orderBy("ts_ms", "seq")
    return (ev.where(F.col("dic_code").isNotNull())
            .withColumn("valid_to", F.lead("ts_ms").over(w))
            .where(F.col("op") != "d")
            .select("dic_code", "dic_name", F.col("ts_ms").alias("valid_from"), "valid_to"))


def decode(df: DataFrame, dic: DataFrame, code_col: str, name_col: str, how: str = "inner",
           default: str | None = None) -> DataFrame:
    """Attach the dictionary name of ``code_col`` as ``name_col``.

    ``inner`` drops rows with an unknown code; ``left`` keeps them with
    ``default`` as the name.
    """
    d = dic.select(F.col("dic_code").alias("_code"), F.col("dic_name").alias(name_col))
    j = df.join(d, df[code_col] == d["_code"], how).drop("_code")
    if default is not None:
        j = j.withColumn(name_col, F.coalesce(F.col(name_col), F.lit(default)))
    return j


def decode_as_of(df: DataFrame, versions: DataFrame, code_col: str, time_col: str,
                 name_col: str) -> DataFrame:
    """Attach the name of the dictionary version valid at each row's event time."""
    v = versions.select(F.col("dic_code").alias("_code"), F.col("dic_name").alias(name_col),
                        "valid_from", "valid_to")
    cond = ((df[code_col] == v["_code"]) & (v["valid_from"] <= df[time_col])
            & (v["valid_to"].isNull() | (df[time_col] < v["valid_to"])))
    return df.join(v, cond).drop("_code", "valid_from", "valid_to")


def image_as_of(df: DataFrame, changes: DataFrame, table: str, key: str, time: str, cells: dict[str, str]) -> DataFrame:
    """Attach fields of a base table's row as it was at each row's ``time``: ``cells`` maps fields to new columns.

    The row's latest change not after that time decides. A deleted or unknown row
    gives nulls. Neither side is broadcast, and no row meets more than one change.
    """
    image = row_image()
    events = table_changes(changes, table).select(
        as_long(image["id"]).alias(key), F.col("ts_ms").alias("_changed"), "seq",
        *[F.when(F.col("op") != "d", F.col("after")[c]).alias(n) for c, n in cells.items()])
    return last_event_before(df, events, key, time, "_changed", "seq", list(cells.values()), slice_ms=DAY_MS)


def _final(changes: DataFrame, table: str) -> DataFrame:
    return final_table(changes, table).select(F.col("row").alias("r"))


def dim_sku_flat(changes: DataFrame) -> DataFrame:
    """Each live SKU with its SPU, trademark and three category levels.

    Every lookup is left; a missing or null key leaves that level (and the
    levels above it) null.
    """
    sku = _final(changes, "sku_info").select(
        as_long(F.col("r")["id"]).alias("sku_id"), F.col("r")["sku_name"].alias("sku_name"),
        as_money(F.col("r")["price"]).alias("price"), as_long(F.col("r")["spu_id"]).alias("spu_id"),
        as_long(F.col("r")["tm_id"]).alias("trademark_id"),
        as_long(F.col("r")["category3_id"]).alias("category3_id"))
    spu = _final(changes, "spu_info").select(
        as_long(F.col("r")["id"]).alias("spu_id"), F.col("r")["spu_name"].alias("spu_name"))
    tm = _final(changes, "base_trademark").select(
        as_long(F.col("r")["id"]).alias("trademark_id"), F.col("r")["tm_name"].alias("trademark_name"))
    c3 = _final(changes, "base_category3").select(
        as_long(F.col("r")["id"]).alias("category3_id"), F.col("r")["name"].alias("category3_name"),
        as_long(F.col("r")["category2_id"]).alias("category2_id"))
    c2 = _final(changes, "base_category2").select(
        as_long(F.col("r")["id"]).alias("category2_id"), F.col("r")["name"].alias("category2_name"),
        as_long(F.col("r")["category1_id"]).alias("category1_id"))
    c1 = _final(changes, "base_category1").select(
        as_long(F.col("r")["id"]).alias("category1_id"), F.col("r")["name"].alias("category1_name"))
    flat = (sku.where(F.col("sku_id").isNotNull())
            .join(spu, "spu_id", "left").join(tm, "trademark_id", "left")
            .join(c3, "category3_id", "left").join(c2, "category2_id", "left")
            .join(c1, "category1_id", "left"))
    return flat.select("sku_id", "sku_name", "price", "spu_id", "spu_name", "trademark_id",
                       "trademark_name", "category3_id", "category3_name", "category2_id",
                       "category2_name", "category1_id", "category1_name")


def provinces(changes: DataFrame) -> DataFrame:
    """Final ``base_province`` state: ``province_id, province_name``."""
    p = _final(changes, "base_province")
    return p.select(as_long(F.col("r")["id"]).alias("province_id"),
                    F.col("r")["name"].alias("province_name")).where(F.col("province_id").isNotNull())

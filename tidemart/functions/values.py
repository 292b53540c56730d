"""Typed reads of text values held in change images and log payloads.

Images are ``map<string,string>``; amounts may have been written as JSON
strings or numbers, so every cast is a ``try_cast`` and money is decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_long(col: Column | str) -> Column:
    c = F.trim(_c(col))
    return F.coalesce(c.try_cast("bigint"), c.try_cast("decimal(38,6)").try_cast("bigint"))


def as_int(col: Column | str) -> Column:
    c = F.trim(_c(col))
    return F.coalesce(c.try_cast("int"), c.try_cast("decimal(38,6)").try_cast("int"))


def as_money(col: Column | str, precision: int = 16, scale: int = 2) -> Column:
    return F.trim(_c(col)).try_cast(f"decimal({precision},{scale})")


def blank_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)


def is_blank(col: Column | str) -> Column:
    c = _c(col)
    return c.isNull() | (c == "")


def md5_key(col: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text: spreads dimension row keys."""
    return F.md5(_c(col).cast("string"))


def shard_of(key: Column | str, shards: int = 128, width: int = 4) -> Column:
    """Shard id: the last three hex digits of the key's MD5, modulo ``shards``, zero padded."""
    tail = F.substring(md5_key(key), -3, 3)
    num = F.conv(tail, 16, 10).cast("int")
    return F.lpad(F.pmod(num, F.lit(shards)).cast("string"), width, "0")

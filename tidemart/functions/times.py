"""Time helpers.

Change images carry times either as epoch milliseconds or as
``yyyy-MM-dd HH:mm:ss`` wall-clock text in the shop's zone; every date and
window label is reported in that zone. All helpers here are pure column
arithmetic, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock zone of the shop: dates and labels are meant at UTC+8.
SHOP_TZ = "+08:00"
DAY_MS = 86_400_000


def offset_ms(tz: str = SHOP_TZ) -> int:
    """Milliseconds east of UTC for a fixed offset such as ``+08:00``."""
    sign = -1 if tz.startswith("-") else 1
    hours, minutes = tz.lstrip("+-").split(":")
    return sign * (int(hours) * 3_600_000 + int(minutes) * 60_000)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def local_wall(ms: Column | str, tz: str = SHOP_TZ) -> Column:
    """Epoch ms -> local wall-clock TIMESTAMP_NTZ (session-zone independent)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", _c(ms) + F.lit(offset_ms(tz)), epoch)


def local_date(ms: Column | str, tz: str = SHOP_TZ) -> Column:
    """Epoch ms -> local DATE."""
    days = F.floor((_c(ms) + F.lit(offset_ms(tz))) / F.lit(DAY_MS)).cast("int")
    return F.date_from_unix_date(days)


def date_text(ms: Column | str, fmt: str = "yyyy-MM-dd", tz: str = SHOP_TZ) -> Column:
    """Epoch ms -> local date text, ``yyyy-MM-dd`` or ``yyyyMMdd``."""
    return F.date_format(local_date(ms, tz), fmt)


def datetime_text(ms: Column | str, tz: str = SHOP_TZ) -> Column:
    """Epoch ms -> local ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(local_wall(ms, tz), "yyyy-MM-dd HH:mm:ss")


def time_ms(text: Column | str, tz: str = SHOP_TZ) -> Column:
    """An image time (epoch-ms digits, or wall-clock text at ``tz``) -> epoch ms.

    Unreadable values become null instead of failing under ANSI mode.
    """
    t = F.trim(_c(text))
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" " + tz)), F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    return (
        F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))
        .when(t.rlike(r"^-?[0-9]+\.[0-9]*$"), t.try_cast("decimal(20,3)").cast("bigint"))
        .otherwise(F.unix_millis(parsed))
    )


def to_timestamp(text: Column | str, tz: str = SHOP_TZ) -> Column:
    """An image time -> TIMESTAMP (an instant)."""
    return F.timestamp_millis(time_ms(text, tz))


def ts_date_text(ts: Column | str, fmt: str = "yyyy-MM-dd", tz: str = SHOP_TZ) -> Column:
    """TIMESTAMP -> local date text."""
    return date_text(F.unix_millis(_c(ts)), fmt, tz)


def window_start(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ms``."""
    m = _c(ms)
    return m - F.pmod(m, F.lit(size_ms))


def local_day_start(ms: Column | str, tz: str = SHOP_TZ) -> Column:
    """Epoch ms of local midnight of the day holding ``ms``."""
    off = offset_ms(tz)
    m = _c(ms)
    return m - F.pmod(m + F.lit(off), F.lit(DAY_MS))


def window_labels(start_ms: Column | str, size_ms: int, date_fmt: str = "yyyy-MM-dd",
                  tz: str = SHOP_TZ) -> list[Column]:
    """``stt``, ``edt`` and ``cur_date`` labels of a window starting at ``start_ms``."""
    s = _c(start_ms)
    return [
        datetime_text(s, tz).alias("stt"),
        datetime_text(s + F.lit(size_ms), tz).alias("edt"),
        date_text(s, date_fmt, tz).alias("cur_date"),
    ]


def parse_interval_ms(size: str | int) -> int:
    """``'10 seconds'``, ``'1 day'``, ``'500 ms'`` or an int of ms -> ms."""
    if isinstance(size, int):
        return size
    n, unit = size.split()
    unit = unit.lower().rstrip("s")
    factor = {"m": 1, "millisecond": 1, "second": 1000, "minute": 60_000,
              "hour": 3_600_000, "day": DAY_MS}[unit]
    return int(float(n) * factor)


def date_range(start_yyyymmdd: Column | str, end_yyyymmdd: Column | str) -> Column:
    """Inclusive array of ``yyyyMMdd`` day names, for backfills over partitions."""
    d1 = F.to_date(_c(start_yyyymmdd), "yyyyMMdd")
    d2 = F.to_date(_c(end_yyyymmdd), "yyyyMMdd")
    return F.transform(F.sequence(d1, d2), lambda d: F.date_format(d, "yyyyMMdd"))

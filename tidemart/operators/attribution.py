"""Nearest earlier match between two large tables.

Comparing every row with every earlier event of its key would square a busy key's
rows. Here both sides are sorted together by key and time, and the last event is
carried forward. A key's time is cut into slices, which get the last event of the
slices before them, so a key with very many events is worked on in many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_MS = 3_600_000


def last_event_before(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str, tiebreak: str, carry: list[str],
                      slice_ms: int = SLICE_MS) -> DataFrame:
    """Attach to each row the ``carry`` columns of its key's latest event not after it.

    Of events at one time the larger ``tiebreak`` decides; an event at the row's own
    time counts. Rows without a key, a time or an earlier event get nulls. Every
    row comes back once.
    """
    mine = F.struct(*rows.columns)
    seen = F.struct(F.col(event_time).alias("_t"), F.col(tiebreak).alias("_b"), *carry)
    cut: Column = F.floor(F.col("_time") / slice_ms)
    nothing = F.lit(None)
    right = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(event_time).alias("_time"), seen.alias("_event"))
    matchable = F.col(key).isNotNull() & F.col(time).isNotNull()
    left = rows.where(matchable).select(F.col(key).alias("_key"), F.col(time).alias("_time"), mine.alias("_row"))
    both = (right.withColumn("_row", nothing.cast(left.schema["_row"].dataType))
            .unionByName(left.withColumn("_event", nothing.cast(right.schema["_event"].dataType))).withColumn("_slice", cut))
    # One row per key and slice; events combine before the shuffle.
    slices = both.groupBy("_key", "_slice").agg(F.max("_event").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_key", "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_earlier"))
    # At one time events come first, in order of their tiebreak.
    inside = Window.partitionBy("_key", "_slice").orderBy("_time", F.col("_row").isNotNull(), "_event").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_event", F.last("_event", ignorenulls=True).over(inside)).where("_row is not null").join(slices, ["_key", "_slice"])
    hit = F.coalesce("_event", "_earlier")
    matched = found.select("_row.*", *[hit[c].alias(c) for c in carry])
    rest = rows.where(~F.coalesce(matchable, F.lit(False))).select("*", *[nothing.cast(events.schema[c].dataType).alias(c) for c in carry])
    return matched.unionByName(rest)

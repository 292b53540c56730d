"""Skew-safe attachment of per-key results to the rows of a big table.

Per-key state such as a device's first visit is computed with aggregates,
which combine map-side and so tolerate a key holding a third of all rows.
Joining the result back to every row is where such a key would land whole
in one task. The join is split by key heat: keys with more than
``rows_per_task`` rows are few (at most ``total_rows / rows_per_task``), so
their per-key rows are broadcast and joined map-side; all other keys are
joined with a shuffle on the key, where no key holds more than
``rows_per_task`` rows. The per-key table (one row per key, far smaller
than the rows) is checkpointed to the shared folder first, so both branches
read it instead of each recomputing it from the big table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import shared_dir

DEFAULT_ROWS_PER_TASK = 2_000_000


def attach_per_key(big: DataFrame, per_key: DataFrame, key: str, count_col: str,
                   rows_per_task: int = DEFAULT_ROWS_PER_TASK, materialize: bool = True) -> DataFrame:
    """Left-join ``per_key`` (one row per ``key``, the key's row count in ``count_col``) onto ``big``."""
    if materialize:
        shared_dir(per_key.sparkSession)
        per_key = per_key.checkpoint()
    hot_cond = F.col(count_col) > rows_per_task
    hot = F.broadcast(per_key.where(hot_cond).withColumn("_hot", F.lit(True)))
    tagged = big.join(hot, key, "left")
    hot_rows = tagged.where(F.col("_hot").isNotNull()).drop("_hot", count_col)
    cold_rows = tagged.where(F.col("_hot").isNull()).select(*big.columns)
    cold = cold_rows.join(per_key.where(~hot_cond), key, "left").drop(count_col)
    return hot_rows.unionByName(cold)

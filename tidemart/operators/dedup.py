"""Review dedup: exact, and approximate with a scalable Bloom filter.

Exact dedup keeps one row per ``(order_id, ts_ms)``. The approximate form
models a stream operator whose memory is a membership filter: every repeat
is dropped, and a first occurrence is wrongly dropped only as a false
positive. Keys are hash-partitioned, so each partition owns a slice of the
key space and its own filter; the filters grow in stages (each twice as big
at half the false-positive rate), which keeps the overall rate under the
target however many keys arrive.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEDUP_KEYS = ["order_id", "ts_ms"]


def dedup_reviews(wide: DataFrame) -> DataFrame:
    """One wide review per ``(order_id, ts_ms)``: smallest ``info_ts_ms``, ties by the larger
    ``info_order_status``."""
    w = Window.partitionBy(*DEDUP_KEYS).orderBy(
        F.col("info_ts_ms").asc_nulls_last(), F.col("info_order_status").desc_nulls_last(),
        F.col("id").asc_nulls_last(), F.col("op").asc_nulls_last())
    return wide.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def bloom_parameters(capacity: int, fp_rate: float) -> tuple[int, int]:
    """Bits and hash count of a Bloom filter for ``capacity`` keys at ``fp_rate``."""
    bits = math.ceil(-capacity * math.log(fp_rate) / (math.log(2) ** 2))
    hashes = max(1, round(bits / capacity * math.log(2)))
    return bits, hashes


def _bloom_partition(keys: list[str], capacity: int, fp_rate: float):
    def run(batches):
        import numpy as np
        import pandas as pd

        stages = []  # [bits array, m, k, capacity, inserted]

        def add_stage():
            i = len(stages)
            cap = capacity * (2 ** i)
            # Stage i gets fp_rate / 2^(i+1): the series sums below fp_rate.
            m, k = bloom_parameters(cap, fp_rate / (2 ** (i + 1)))
            stages.append([np.zeros(m, dtype=bool), m, k, cap, 0])

        add_stage()
        for pdf in batches:
            if pdf.empty:
                yield pdf
                continue
            kdf = pdf[keys].astype("string")
            h1 = pd.util.hash_pandas_object(kdf, index=False, hash_key="tidemart-bloom-a").to_numpy()
            h2 = pd.util.hash_pandas_object(kdf, index=False, hash_key="tidemart-bloom-b").to_numpy() | np.uint64(1)
            seen = np.zeros(len(pdf), dtype=bool)
            for bits, m, k, _, _ in stages:
                hit = np.ones(len(pdf), dtype=bool)
                for i in range(k):
                    pos = ((h1 + np.uint64(i) * h2) % np.uint64(m)).astype(np.int64)
                    hit &= bits[pos]
                seen |= hit
            # A key repeated inside the batch is a repeat as well.
            seen |= kdf.duplicated(keep="first").to_numpy()
            new = ~seen
            fresh1, fresh2, start = h1[new], h2[new], 0
            while start < len(fresh1):
                bits, m, k, cap, used = stages[-1]
                if used >= cap:
                    add_stage()
                    continue
                # No stage takes more keys than it was sized for, however large the batch.
                part = slice(start, start + cap - used)
                for i in range(k):
                    pos = ((fresh1[part] + np.uint64(i) * fresh2[part]) % np.uint64(m)).astype(np.int64)
                    bits[pos] = True
                stages[-1][4] += len(fresh1[part])
                start += cap - used
            yield pdf[new]

    return run


ORDER_COLUMNS = ["ts_ms", "order_id", "info_ts_ms", "info_order_status"]


def _first_in_batch(keys: list[str]):
    """Map-side combiner: keep each key's first row (in event order) of every Arrow batch."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                yield pdf
                continue
            ordered = pdf.sort_values(["ts_ms", "info_ts_ms", "info_order_status"],
                                      ascending=[True, True, False], kind="stable", na_position="last")
            yield ordered.drop_duplicates(subset=keys, keep="first")
    return run


def dedup_approx(wide: DataFrame, capacity: int = 1_000_000, fp_rate: float = 0.01,
                 partitions: int | None = None) -> DataFrame:
    """Approximate dedup on ``(order_id, ts_ms)`` with per-partition scalable Bloom filters.

    Repeats inside each input batch are dropped before the shuffle (a
    combiner), so a key holding a large share of the rows reaches its
    partition at most once per batch. Rows are then hash-partitioned by key
    and taken in event order; each of the ``partitions`` filters starts sized
    for ``capacity / partitions`` keys.
    """
    spark = wide.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_part = max(1, math.ceil(capacity / n))
    combined = wide.mapInPandas(_first_in_batch(DEDUP_KEYS), wide.schema)
    ordered = (combined.repartition(n, *DEDUP_KEYS)
               .sortWithinPartitions("ts_ms", "order_id", F.col("info_ts_ms").asc_nulls_last(),
                                     F.col("info_order_status").desc_nulls_last()))
    return ordered.mapInPandas(_bloom_partition(DEDUP_KEYS, per_part, fp_rate), ordered.schema)

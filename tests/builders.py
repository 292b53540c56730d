"""Small hand-built topic rows for operator tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from tidemart.sources.topics import CHANGE_TOPIC_SCHEMA, LOG_TOPIC_SCHEMA

T0 = dt.datetime(2025, 3, 3, 0, 0, 0)
# 2025-03-03 00:00:00 at UTC+8, in epoch ms.
DAY0_MS = 1740931200000


def change(table: str, op: str, ts: int, before: dict | None = None, after: dict | None = None,
           db: str = "shop_db") -> str:
    return json.dumps({"before": before, "after": after,
                       "source": {"db": db, "table": table, "ts_ms": ts - 5},
                       "op": op, "ts_ms": ts})


def change_topic(spark: SparkSession, values: list[str | None], first_seq: int = 1):
    rows = [(first_seq + i, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, CHANGE_TOPIC_SCHEMA)


def log(mid: str, ts: int, is_new: str = "1", uid: str | None = None, page: dict | None = None,
        start: dict | None = None, displays: list | None = None, actions: list | None = None,
        err: dict | None = None, **common) -> str:
    rec = {"common": {"mid": mid, "is_new": is_new, "vc": "v1", "ch": "web", "ar": "1", **common},
           "ts": ts}
    if uid is not None:
        rec["common"]["uid"] = uid
    for k, v in (("page", page), ("start", start), ("displays", displays),
                 ("actions", actions), ("err", err)):
        if v is not None:
            rec[k] = v
    return json.dumps(rec)


def log_topic(spark: SparkSession, values: list[str | None], first_id: int = 1):
    rows = [(first_id + i, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_TOPIC_SCHEMA)

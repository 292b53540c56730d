"""Run one named job: ``python -m tidemart JOB TABLES_DIR OUT_DIR [--master local[8]]``.

The job reads the source tables under TABLES_DIR and its result is written
as Parquet to OUT_DIR.
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ["changes", "traffic_logs", "traffic", "trade", "reviews", "serving"]


def find_job(name: str):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"tidemart.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    ap = argparse.ArgumentParser(prog="tidemart", description=__doc__)
    ap.add_argument("job")
    ap.add_argument("tables")
    ap.add_argument("out")
    ap.add_argument("--master", default=None)
    args = ap.parse_args()
    from tidemart.session import build_session
    spark = build_session(args.master)
    find_job(args.job)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()

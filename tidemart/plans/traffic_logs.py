"""Log cleaning jobs over the app behaviour log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import logs
from tidemart.sources.topics import APP_LOGS, read_topic


def app_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, root, APP_LOGS)


def log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are not JSON objects, kept with their original text."""
    return logs.quarantine(app_logs(spark, root))


def is_new_repair(spark: SparkSession, root: str) -> DataFrame:
    """Each record's raw and corrected new-visitor flag."""
    r = logs.cleaned(app_logs(spark, root))
    return r.select("log_id", F.col("common.mid").alias("mid"), "ts", "is_new_raw",
                    F.col("common.is_new").alias("is_new"))


def log_cleaning_split(spark: SparkSession, root: str) -> DataFrame:
    """All five outputs of the log split as one frame tagged by ``kind``."""
    return logs.split_log(logs.cleaned(app_logs(spark, root))).select(*logs.SPLIT_COLUMNS)


def _kind(spark: SparkSession, root: str, kind: str, repair: bool = False) -> DataFrame:
    """Rows of one kind; only outputs that return ``is_new`` pay for its repair."""
    read = logs.cleaned if repair else logs.records
    return logs.split_log(read(app_logs(spark, root)), [kind])


def page_log_facts(spark: SparkSession, root: str) -> DataFrame:
    """Page views: one row per record that is neither a start record nor dirty."""
    return _kind(spark, root, "page", repair=True).select(
        "log_id", "mid", "uid", "is_new", "vc", "ch", "ar", "page_id", "last_page_id", "item",
        "item_type", "during_time", "ts")


def display_facts(spark: SparkSession, root: str) -> DataFrame:
    """Exposures: one row per displayed element of each page record."""
    return _kind(spark, root, "display").select(
        "log_id", "idx", "mid", "page_id", "item", "item_type", "pos_id", "pos_seq", "ts")


def action_facts(spark: SparkSession, root: str) -> DataFrame:
    """User actions on page records, timed by the action itself."""
    return _kind(spark, root, "action").select(
        "log_id", "idx", "mid", "page_id", "action_id", "item", "item_type", "ts")


def start_log_facts(spark: SparkSession, root: str) -> DataFrame:
    """App starts."""
    return _kind(spark, root, "start", repair=True).select(
        "log_id", "mid", "uid", "is_new", "entry", "loading_time", "ts")


def error_log_facts(spark: SparkSession, root: str) -> DataFrame:
    """Records carrying an error, emitted whole."""
    return _kind(spark, root, "err").select("log_id", "mid", "error_code", "msg", "record", "ts")


def day_partition_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Line counts per day partition (``error_bucket`` for unreadable lines)."""
    return logs.day_partition_counts(app_logs(spark, root))


def publish_log_outputs(spark: SparkSession, root: str, out: str) -> None:
    """Write the dirty topic and the five split topics; error rows carry the whole record."""
    from tidemart.sources.sinks import write_topic
    topic = app_logs(spark, root)
    write_topic(logs.quarantine(topic), f"{out}/dirty")
    split = logs.split_log(logs.cleaned(topic))
    for kind in logs.KINDS:
        write_topic(split.where(F.col("kind") == kind).drop("kind"), f"{out}/{kind}")

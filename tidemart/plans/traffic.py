"""Traffic summaries over the cleaned app log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.times import DAY_MS
from tidemart.operators import logs, summaries, text
from tidemart.plans.traffic_logs import app_logs
from tidemart.session import staged
from tidemart.sources.topics import LEXICON_FILES, read_table


def pages(spark: SparkSession, root: str, repair: bool = False) -> DataFrame:
    """Page rows of the log; only summaries by ``is_new`` pay for its repair.

    The repair and the summaries read the records several times, so those are
    parsed once and staged without the parts that no page row has.
    """
    if not repair:
        return logs.page_rows(app_logs(spark, root), repair)
    records = logs.records(app_logs(spark, root))
    unused = ["value", "err", "displays", "actions"]
    empty = {c: F.lit(None).cast(records.schema[c].dataType) for c in unused}
    kept = staged(records.drop(*unused), "log_records").withColumns(empty)
    return logs.split_log(logs.repair_is_new(kept), ["page"])


def traffic_channel_window(spark: SparkSession, root: str) -> DataFrame:
    """Views, sessions, new daily devices and dwell time per 10 s and channel."""
    return summaries.traffic_by_channel(pages(spark, root, repair=True), summaries.TEN_SECONDS)


def traffic_channel_daily(spark: SparkSession, root: str) -> DataFrame:
    """The same per local day."""
    return summaries.traffic_by_channel(pages(spark, root, repair=True), DAY_MS, daily=True)


def home_detail_uv_window(spark: SparkSession, root: str) -> DataFrame:
    """First home and product-detail views of the day per 10 s."""
    return summaries.home_detail_uv(pages(spark, root))


def user_login_window(spark: SparkSession, root: str) -> DataFrame:
    """Daily unique and returning logged-in users per 10 s."""
    return summaries.user_logins(pages(spark, root))


def keyword_pages(page_rows: DataFrame) -> DataFrame:
    """List pages reached from search or home that carry a search phrase."""
    return page_rows.where(F.col("last_page_id").isin("search", "home")
                           & (F.col("item_type") == "keyword") & F.col("item").isNotNull())


def _tokens(spark: SparkSession, root: str) -> DataFrame:
    dic = text.dictionary_words(read_table(spark, root, LEXICON_FILES))
    return text.keyword_tokens(keyword_pages(pages(spark, root)), dic)


def search_keyword_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tokens of each search phrase."""
    return _tokens(spark, root).select("log_id", "token")


def keyword_page_window(spark: SparkSession, root: str) -> DataFrame:
    """Keyword counts per 5 s window."""
    return summaries.keyword_counts(_tokens(spark, root))


def keyword_daily_top(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most searched keywords per local day."""
    return summaries.top_keywords(_tokens(spark, root), k)

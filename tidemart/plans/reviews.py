"""Review jobs: review facts, the wide review stream and its moderation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import dedup, dims, facts, text
from tidemart.operators.cdc import final_table
from tidemart.plans.changes import changes
from tidemart.sources import sinks
from tidemart.sources.topics import DB_CHANGES, DIM_CHANGES, LEXICON_FILES, read_table

GRADED_COLUMNS = ["user_id", "order_id", "consignee", "ts_ms", "ds", "msg", "is_violation",
                  "violation_grade", "violation_msg"]


def _dictionary(spark: SparkSession, root: str) -> DataFrame:
    return dims.dictionary(changes(spark, root, DIM_CHANGES, [dims.DICTIONARY]))


def comment_facts(spark: SparkSession, root: str) -> DataFrame:
    """Review facts with rating names."""
    return facts.comments(changes(spark, root, DB_CHANGES, ["comment_info"]), _dictionary(spark, root))


def comment_order_wide(spark: SparkSession, root: str) -> DataFrame:
    """Reviews joined to every order version changed within a minute."""
    ch = changes(spark, root, DB_CHANGES, ["comment_info", "order_info"])
    return facts.comment_order_wide(ch, _dictionary(spark, root))


def lexicon_build(spark: SparkSession, root: str) -> DataFrame:
    """The banned-word set."""
    return text.build_lexicon(read_table(spark, root, LEXICON_FILES))


def review_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One wide review per order id and event time."""
    d = dedup.dedup_reviews(comment_order_wide(spark, root))
    return d.select("order_id", "ts_ms", "id", "user_id", "comment_txt", "info_consignee",
                    "info_ts_ms", "ds")


def review_dedup_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate review dedup with scalable Bloom filters."""
    d = dedup.dedup_approx(comment_order_wide(spark, root))
    return d.select("order_id", "ts_ms", "id", "user_id")


def _graded_input(spark: SparkSession, root: str) -> DataFrame:
    d = review_dedup(spark, root)
    return d.select("user_id", "order_id", F.col("info_consignee").alias("consignee"), "ts_ms", "ds",
                    F.col("comment_txt").alias("msg"))


def review_flag_exact(spark: SparkSession, root: str) -> DataFrame:
    """P0 when the review's last piece is a banned word."""
    return text.flag_exact(_graded_input(spark, root), lexicon_build(spark, root)).select(*GRADED_COLUMNS)


def review_flag_contains(spark: SparkSession, root: str) -> DataFrame:
    """P1 for reviews not graded P0 that contain banned words."""
    lex = lexicon_build(spark, root)
    g = text.flag_exact(_graded_input(spark, root), lex).where(F.col("violation_grade") == "")
    return text.flag_contains(g, lex).select(*GRADED_COLUMNS)


def review_blacklist_feed(spark: SparkSession, root: str) -> DataFrame:
    """Moderated reviews: dedup, then exact and contains grading."""
    lex = lexicon_build(spark, root)
    g = text.flag_exact(_graded_input(spark, root), lex)
    return text.flag_contains(g, lex).select(*GRADED_COLUMNS)


def publish_wide_reviews(spark: SparkSession, root: str, out: str) -> None:
    """Append the wide reviews to their topic."""
    sinks.write_topic(comment_order_wide(spark, root), f"{out}/dwd_comment_order_wide")


def publish_blacklist_feed(spark: SparkSession, root: str, out: str, store: str) -> None:
    """Build the lexicon first, then grade and publish the feed to its topic below
    ``out`` and upsert it into the serving table at ``store``."""
    lexicon_path = f"{out}/lexicon"
    lexicon_build(spark, root).write.mode("overwrite").parquet(lexicon_path)
    lex = spark.read.parquet(lexicon_path)
    g = text.flag_contains(text.flag_exact(_graded_input(spark, root), lex), lex).select(*GRADED_COLUMNS)
    g = g.checkpoint()
    sinks.write_topic(g, f"{out}/blacklist_feed")
    sinks.write_serving(g, store, ["order_id", "ts_ms"], partition_col="ds")


KEYWORDS_BY_RATING = """
SELECT r.appraise, k.keyword, count(*) AS review_count
FROM {reviews} r, LATERAL split_keywords(r.comment_txt) k
GROUP BY r.appraise, k.keyword
"""


def review_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keywords of the reviews at each rating, with the number of reviews using them; edited reviews count as they are now."""
    text.register_keyword_split(spark, text.dictionary_words(read_table(spark, root, LEXICON_FILES)))
    live = final_table(changes(spark, root, DB_CHANGES, ["comment_info"]), "comment_info")
    reviews = live.select(F.col("row")["appraise"].alias("appraise"), F.col("row")["comment_txt"].alias("comment_txt"))
    return spark.sql(KEYWORDS_BY_RATING, reviews=reviews)

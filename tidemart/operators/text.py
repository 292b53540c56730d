"""Text jobs: word lists, search-phrase tokens and review screening.

Word lists and the segmentation dictionary are master data (a handful of
files that do not grow with traffic); they are the only things collected to
the driver, and travel to executors as broadcast variables.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.text import CJK_RUN, FULL_WIDTH, HALF_WIDTH, LATIN_RUN, half_width_lower

WORD_LIST_SUFFIX = ".txt"
SEGMENT_DICTIONARY = "segment/main.dic"
# Review grades.
GRADE_EXACT, GRADE_CONTAINS = "P0", "P1"

_WS = r"\p{IsWhite_Space}"


def build_lexicon(files: DataFrame) -> DataFrame:
    """Distinct words of all ``.txt`` word-list files (case kept).

    Content is split on CRLF, LF, CR and commas after dropping a leading
    byte-order mark; pieces are trimmed of white space and empty ones dropped.
    """
    f = files.where(F.col("path").endswith(WORD_LIST_SUFFIX) & F.col("content").isNotNull())
    body = F.regexp_replace("content", "^\ufeff", "")
    pieces = F.explode(F.split(body, r"\r\n|\n|\r|,"))
    w = f.select(pieces.alias("w")).select(
        F.regexp_replace("w", f"^{_WS}+|{_WS}+$", "").alias("word"))
    return w.where(F.col("word") != "").distinct()


def dictionary_words(files: DataFrame, path: str = SEGMENT_DICTIONARY) -> DataFrame:
    """Words of the segmentation dictionary, one per line, trimmed."""
    f = files.where(F.col("path") == path)
    w = f.select(F.explode(F.split("content", r"\r\n|\n|\r")).alias("w")).select(
        F.regexp_replace(half_width_lower(F.regexp_replace("w", "^\ufeff", "")),
                         f"^{_WS}+|{_WS}+$", "").alias("word"))
    return w.where(F.col("word") != "").distinct()


def _collect_words(words: DataFrame) -> list[str]:
    return sorted(r[0] for r in words.collect())


def _segmenter(spark: SparkSession, words: list[str]):
    bc = spark.sparkContext.broadcast((frozenset(words), max((len(w) for w in words), default=1)))

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def segment(runs):
        vocab, longest = bc.value
        out = []
        for rs in runs:
            toks = []
            if rs is not None:
                for run in rs:
                    i, n = 0, len(run)
                    while i < n:
                        size = 1
                        for k in range(min(longest, n - i), 1, -1):
                            if run[i:i + k] in vocab:
                                size = k
                                break
                        toks.append(run[i:i + size])
                        i += size
            out.append(toks)
        return pd.Series(out)

    return segment


def keyword_tokens(pages: DataFrame, dictionary: DataFrame, item_col: str = "item") -> DataFrame:
    """Distinct tokens of each search phrase: ASCII letter/digit runs, and
    dictionary words (longest match from the left, else one character) inside
    runs of CJK ideographs. Full-width forms and case do not matter.

    Latin runs are cut on the JVM; only phrases holding CJK text reach the
    pandas UDF that walks the dictionary.
    """
    spark = pages.sparkSession
    segment = _segmenter(spark, _collect_words(dictionary))
    norm = half_width_lower(F.col(item_col))
    p = pages.withColumn("_n", norm)
    latin = F.regexp_extract_all("_n", F.lit(LATIN_RUN), 0)
    cjk = F.regexp_extract_all("_n", F.lit(CJK_RUN), 0)
    p = p.withColumn("_latin", latin).withColumn("_cjk", cjk)
    p = p.withColumn("_cjk_tokens", F.when(F.size("_cjk") > 0, segment("_cjk")).otherwise(
        F.array().cast("array<string>")))
    toks = F.array_distinct(F.concat("_latin", "_cjk_tokens"))
    return p.withColumn("token", F.explode(toks)).drop("_n", "_latin", "_cjk", "_cjk_tokens")


def _literal(text: str) -> str:
    """``text`` as a string of SQL text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_keyword_split(spark: SparkSession, dictionary: DataFrame, name: str = "split_keywords") -> None:
    """Make the keyword split callable in SQL text, as a table function: ``FROM t, LATERAL split_keywords(t.phrase)``.

    Gives one row (keyword) per distinct token, by the rules of ``keyword_tokens``.
    The function lives as long as the session.
    """
    spark.udf.register(f"{name}_cjk", _segmenter(spark, _collect_words(dictionary)))
    plain = f"lower(translate(phrase, {_literal(FULL_WIDTH)}, {_literal(HALF_WIDTH)}))"
    runs = lambda pattern: f"regexp_extract_all({plain}, {_literal(pattern)}, 0)"
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(phrase STRING) RETURNS TABLE(keyword STRING)
        RETURN SELECT explode(array_distinct(concat({runs(LATIN_RUN)}, {name}_cjk({runs(CJK_RUN)}))))""")


def last_piece(text: Column) -> Column:
    """The last comma-separated piece after stripping trailing commas."""
    return F.element_at(F.split(F.regexp_replace(text, ",+$", ""), ","), -1)


def flag_exact(reviews: DataFrame, lexicon: DataFrame, text_col: str = "msg") -> DataFrame:
    """``P0`` when the review's last comma-separated piece is a lexicon word (exact)."""
    lex = F.broadcast(lexicon.select(F.col("word").alias("_hit")))
    j = reviews.withColumn("_last", last_piece(F.col(text_col))).join(
        lex, F.col("_last") == F.col("_hit"), "left")
    hit = F.col("_hit").isNotNull()
    return (j.withColumn("is_violation", F.when(hit, 1).otherwise(0))
            .withColumn("violation_grade", F.when(hit, F.lit(GRADE_EXACT)).otherwise(F.lit("")))
            .withColumn("violation_msg", F.when(hit, F.col("_hit")).otherwise(F.lit("")))
            .drop("_last", "_hit"))


def _word_finder(spark: SparkSession, words: list[str]):
    """A function that lists the words a text contains, by first position (ties: longer first), parted by commas.

    The words form one automaton, so a text is read once however many they are. It is
    built once in each Python worker.
    """
    listed = spark.sparkContext.broadcast(words)

    @F.pandas_udf("string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for word in listed.value:
            automaton.add_word(word, word)
        automaton.make_automaton()

        def words_in(text: str | None) -> str | None:
            if text is None or not listed.value:
                return text and ""
            first: dict[str, int] = {}
            for end, word in automaton.iter(text):
                first.setdefault(word, end + 1 - len(word))
            return ", ".join(sorted(first, key=lambda w: (first[w], -len(w))))

        for batch in batches:
            yield batch.map(words_in, na_action="ignore")

    return find


def flag_contains(reviews: DataFrame, lexicon: DataFrame, text_col: str = "msg") -> DataFrame:
    """For rows not graded yet, ``P1`` when lexicon words occur anywhere (case-sensitive),
    listing them once each by first position (ties: longer first).

    Word lists may have hundreds of thousands of words; every task gets them all.
    """
    find = _word_finder(reviews.sparkSession, _collect_words(lexicon))
    todo = F.col("violation_grade") == ""
    r = reviews.withColumn("_found", find(F.when(todo, F.col(text_col))))
    r = r.withColumn("_hit", todo & F.col("_found").isNotNull() & (F.col("_found") != ""))
    return (r.withColumn("violation_grade", F.when(F.col("_hit"), F.lit(GRADE_CONTAINS)).otherwise(F.col("violation_grade")))
            .withColumn("violation_msg", F.when(F.col("_hit"), F.col("_found")).otherwise(F.col("violation_msg")))
            .drop("_found", "_hit"))

"""Judge URLs by host rules and by a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass.
A term counts where no letter touches it. One strict term blocks a URL, and so
do several different soft terms. Rules for hosts and their subdomains overrule
the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that block by themselves, and terms that block when several occur: a start, to be replaced by a list of one's own.
STRICT = ("adult", "casino", "escort", "gambling", "malware", "phishing", "porn", "spam", "viagra", "warez", "xxx")
SOFT = ("bet", "bets", "bonus", "cheap", "click", "crack", "deal", "deals", "farm", "free", "hot", "loan", "loans",
        "lottery", "pill", "pills", "poker", "prize", "sex", "slots", "torrent", "win", "winner")
SOFT_TERMS = 2


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (ASCII letters in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def vocabulary_verdict(url: Column, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT,
                       soft_terms: int = SOFT_TERMS) -> Column:
    """``block`` for URLs with a strict term or ``soft_terms`` different soft ones, else ``allow``."""
    def judge(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick
        terms = ahocorasick.Automaton()
        for term in (*soft, *strict):
            terms.add_word(term, term)
        terms.make_automaton()
        hard = set(strict)
        for series in urls:
            verdicts = []
            for value in series.fillna("").str.lower():
                met = {term for end, term in terms.iter(value)
                       if not value[end + 1:end + 2].isalpha() and not (end >= len(term) and value[end - len(term)].isalpha())}
                verdicts.append("block" if met & hard or len(met) >= soft_terms else "allow")
            yield pd.Series(verdicts)

    return F.pandas_udf(judge, "string")(url)


def judge_urls(df: DataFrame, rules: list[tuple[str, str, str]], url: str = "url",
               strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT, soft_terms: int = SOFT_TERMS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``df``; columns of those names are replaced.

    A rule is (verdict, host, path). It fits its host and all subdomains when
    the URL's path starts with the rule's path; of several the longest wins,
    and its verdict and ``host + path`` are returned. Other URLs get a null
    rule and the verdict of the vocabulary, which is ``allow`` for a null or
    empty URL. ``strict`` and ``soft`` are that vocabulary; the defaults are a few
    English terms to start from. The path is never changed, nor is the port parted from the host.
    """
    df = df.drop("host", "path", "rule", "verdict").withColumn("_url", F.col(url))
    host, path = host_and_path(F.col("_url"))
    df = df.select("*", host.alias("host"), path.alias("path"))
    ordered = sorted(rules, key=lambda r: len(r[1] + r[2]))
    fits = lambda r: (F.concat(F.lit("."), "host").endswith("." + r[1])) & F.col("path").startswith(r[2])
    winner = reduce(lambda other, r: F.when(fits(r), F.struct(F.lit(r[1] + r[2]).alias("rule"), F.lit(r[0]).alias("verdict")))
                    .otherwise(other), ordered, F.lit(None).cast("struct<rule:string,verdict:string>"))
    return (df.withColumn("_rule", winner).withColumn("_vocabulary", vocabulary_verdict(F.col("_url"), strict, soft, soft_terms))
            .select("*", "_rule.rule", F.coalesce("_rule.verdict", "_vocabulary").alias("verdict"))
            .drop("_rule", "_vocabulary", "_url"))

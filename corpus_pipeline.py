"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns documents; ``run``
writes every stage's result to the shared folder and reads it back, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import decontamination, language, minhash, mixing, pseudonyms
from tidemart.llm.jobs import pseudonym_key, table
from tidemart.session import staged


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in some language; those without a letter go. A missing ``lang`` is filled with the one found."""
    found = language.identify(docs, language.fit(docs))
    return found.where(F.col("lang_pred") != language.UNDETERMINED).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class, that of smallest doc_id.

    Of rows with one doc_id one stays; rows without a doc_id stay unless their texts are equal.
    """
    others = minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    single = docs.withColumn("_text", F.when(F.col("doc_id").isNull(), F.col("text"))).dropDuplicates(["doc_id", "_text"])
    return single.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item. Rows without a doc_id stay."""
    found = decontamination.find_items(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with pseudonyms for personal data and ``n_chars`` brought up to date."""
    changed = pseudonyms.pseudonymise(docs, pseudonym_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with the number of ``copies`` and the words ``taken``; columns of those names are replaced."""
    docs = docs.drop("copies", "taken", "row_hash")
    plan = mixing.mix_sources(docs).where("copies > 0").select("row_hash", "copies", "taken").dropDuplicates(["row_hash"])
    return docs.withColumn("row_hash", F.xxhash64("doc_id", "text")).join(plan, "row_hash").select(*docs.columns, "copies", "taken")


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Jobs over the corpus tables, each a function of ``(spark, folder)``, where
the folder holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import decontamination, embeddings, extraction, language, minhash, mixing, pseudonyms, toxicity, urls, warc
from tidemart.session import scratch_path

# Host rules for page URLs: verdict, host, path.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
KEY_SETTING = "spark.tidemart.pseudonymKey"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The key from the session. Without one the session gets a random key: nobody can undo its
    pseudonyms, but they agree with those of no other session."""
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.drop("lang").withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extraction.extract(pages, extraction.fit(pages))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.9."""
    return embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with target weights takes from every document."""
    return mixing.mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms; ``replaced`` counts the values."""
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), pseudonym_key(spark), count="replaced")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives that were written and normalised first."""
    root = scratch_path(spark, "warc")
    written = warc.write_archives(table(spark, folder, "pages"), f"{root}/whole")
    index = warc.normalise_archives(written, f"{root}/records")
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by host rules and vocabulary."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the passage's place and distance."""
    return decontamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs.where(~held_out), table(spark, folder, "labels"))
    return toxicity.judge(docs.withColumn("held_out", held_out), model).select("doc_id", "held_out", "score", "predicted")

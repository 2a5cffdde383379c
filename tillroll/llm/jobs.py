"""Runnable corpus jobs: each takes a session and a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, identifiers, language, leaks, lexical_search, secrets, simhash, slots, url_rules, vector_copies, warc
from tillroll.sources.tables import table_path

#: Verdict, host and path of the rules for crawled pages.
PAGE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and decoded text of every document."""
    return bpe.encoding_digests(_table(spark, folder, "documents"), bpe.tokenizer_file())


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of near equal size."""
    return slots.shard(_table(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of e-mail and IP addresses, card and phone numbers in every document."""
    return identifiers.identifier_report(_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled ones."""
    return language.language_report(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.duplicate_groups(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of its words found."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the rules allow or block every crawled page, and by which rule."""
    return url_rules.judge(_table(spark, folder, "pages"), url_rules.rule_table(spark, PAGE_RULES))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of passwords, keys and tokens in every document."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page as read back from web archives written for it."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    index = lexical_search.build_index(_table(spark, folder, "documents"))
    return lexical_search.search(index, _table(spark, folder, "benchmark"), k=50)


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near copies and near-duplicate group of every embedding."""
    return vector_copies.near_copies(_table(spark, folder, "embeddings"))

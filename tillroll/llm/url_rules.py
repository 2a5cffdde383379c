"""Allow and block rules for web addresses, looked up by hashed expressions.

A rule is a host and a path: it covers the host with all its subdomains, where
the address's path starts with the rule's.  An address expands into the host
suffixes and path prefixes that could be a rule, each expression is hashed, and
a short prefix of the hash is joined with the rules'.  The full digest confirms
a hit, and the longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.hot_keys import join_counted
from tillroll.operators.joins import bounded_broadcast

#: Hexadecimal digits of the joined hash prefix.
PREFIX = 8


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules ``(verdict, host, path)`` as a table; a path starts with a slash."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` per page; pages without a fitting rule get ``default``.

    Of the rules that fit, the longest ``host + path`` wins, then the longer
    host, then ``block``.  A null url, or one without ``://``, has an empty host
    and path and fits no rule.  Each distinct host and path is judged once, so
    copies of an address cost one lookup.
    """
    known = rules.select("verdict", F.lower("host").alias("host"), "path").where("host != ''").distinct()
    shape = known.agg(
        F.coalesce(F.collect_set(F.size(F.split("host", r"\."))), F.array()).alias("labels"),
        F.coalesce(F.collect_set(F.char_length("path")), F.array()).alias("lengths"),
    ).first()
    digest = F.sha2(F.concat_ws("\n", "host", "path"), 256)
    known = known.select("verdict", F.concat("host", "path").alias("rule"), F.char_length("host").alias("host_length"), digest.alias("digest"))
    known = known.withColumn("short", F.substring("digest", 1, PREFIX))

    rows = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    places = rows.groupBy("host", "path").agg(F.count("*").alias("n"))
    suffixes = F.array(*[
        F.when(F.size(F.split("host", r"\.")) >= n, F.substring_index("host", ".", -n)) for n in sorted(shape["labels"])
    ] or [F.lit(None).cast("string")])
    prefixes = F.array(*[
        F.when(F.char_length("path") >= n, F.substring("path", 1, n)) for n in sorted(shape["lengths"])
    ] or [F.lit(None).cast("string")])
    tried = places.select("host", "path", "n", F.explode_outer(F.array_compact(suffixes)).alias("h"), prefixes.alias("ps"))
    tried = tried.select("host", "path", "n", "h", F.explode_outer(F.array_compact("ps")).alias("p"))
    tried = tried.select("host", "path", "n", F.sha2(F.concat("h", F.lit("\n"), "p"), 256).alias("full"))
    hits = tried.join(bounded_broadcast(known), F.substring("full", 1, PREFIX) == F.col("short"), "left")
    order = F.struct(F.char_length("rule").alias("n"), "host_length", (F.col("verdict") == "block").alias("b"), "rule", "verdict")
    decided = hits.groupBy("host", "path").agg(F.max(F.when(F.col("full") == F.col("digest"), order)).alias("best"), F.first("n").alias("n"))
    return join_counted(rows, decided, ["host", "path"]).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce(F.col("best.verdict"), F.lit(default)).alias("verdict"))

"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``distance`` of 64 bits, cut into
``blocks`` blocks, agree on at least ``blocks - distance`` of them.  Joining on
every choice of that many blocks therefore meets each close pair, and the
Hamming distance then decides.  A group of very many similar fingerprints would
make a join bucket quadratic, so a bucket above ``pair_limit`` fingerprints is
linked through neighbours instead: close fingerprints are chained through the
values halfway between them, which takes a fixed number of rows each and keeps
exactly the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.hot_keys import join_counted
from tillroll.llm.storage import stored

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingles whose bits are counted at once, so a very long text needs little memory.
_AT_ONCE = 1 << 16


def simhash(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The signed 64-bit fingerprint of a text; 0 without any word.

    Words are runs between ASCII white space, A-Z lower-cased.  Each shingle of
    ``words`` words, repeats included, votes with the bits of its XXH64 hash; a
    text of fewer words is one shingle.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(parts) - words + 1)
    last = ends[min(words, len(parts)) - 1 :]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _AT_ONCE):
        spans = zip(starts[at : min(n, at + _AT_ONCE)].tolist(), last[at : at + _AT_ONCE].tolist(), strict=True)
        hashes = np.fromiter((digest(line[a:b], seed) for a, b in spans), dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp)`` of every row."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, words) for t in batch], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fp"))


def _block_keys(fp: Column, distance: int, blocks: int) -> Column:
    """One key for each choice of ``blocks - distance`` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = []
    for i, chosen in enumerate(combinations(masks, blocks - distance)):
        keys.append(F.struct(F.lit(i).alias("i"), fp.bitwiseAND(F.lit(signed(sum(chosen))).cast("long")).alias("bits")))
    return F.array(*keys)


def close_links(fps: DataFrame, distance: int = 2, blocks: int = 6, pair_limit: int = 64) -> DataFrame:
    """Edges ``(a, b)`` between distinct fingerprints ``fp`` that join exactly the groups at ``distance``."""
    keyed = fps.select("fp", F.explode(_block_keys(F.col("fp"), distance, blocks)).alias("key"))
    size = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    busy = stored(keyed.join(size, "key"))
    few = busy.where(F.col("n") <= pair_limit)
    pairs = few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = pairs.where((F.col("a") < F.col("b")) & near).select("a", "b")

    half = distance // 2
    flips = [sum(1 << i for i in one) for k in range(half + 1) for one in combinations(range(64), k)]
    flips = F.array(*[F.lit(f - (1 << 64) if f >> 63 else f).cast("long") for f in flips])
    crowd = busy.where(F.col("n") > pair_limit).select("fp").distinct()
    around = crowd.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("mid"))
    hub = around.groupBy("mid").agg(F.min("fp").alias("a"), F.max("fp").alias("z")).where("a != z").select("mid", "a")
    chained = around.join(hub, "mid").where("fp != a").select("a", F.col("fp").alias("b"))
    return pairs.unionByName(chained).distinct()


def near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 2, blocks: int = 6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, fp, component)`` per row; component is the smallest id reachable over close fingerprints.

    ``distance`` must be even, as crowded buckets chain through values halfway.
    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows and ids keep their rows; null ids take part but never name a
    group that has another id.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    rows = stored(fingerprints(docs, words, id_col, text_col))
    groups = stored(rows.groupBy("fp").agg(F.min("id").alias("first"), F.count("*").alias("n")))
    roots = connected_components(close_links(groups.select("fp"), distance, blocks))
    owned = groups.join(roots, groups.fp == roots.node, "left").select("fp", "first", "n", F.coalesce("root", "fp").alias("root"))
    named = owned.groupBy("root").agg(F.min("first").alias("component"))
    labels = stored(owned.join(named, "root").select("fp", "component", "n"))
    return join_counted(rows, labels, ["fp"]).select("id", "fp", "component")


def duplicate_groups(docs: DataFrame, words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its fingerprint in hexadecimal and its group's smallest id."""
    found = near_duplicates(docs, words, distance, id_col=id_col, text_col=text_col)
    return found.select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each group, with all its columns: the one with the smallest id.

    Rows without an id come last; among rows that share an id a digest of the
    text decides, and of rows equal in both any one stays.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
    place = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), digest.alias("digest"))
    row = "_row"
    while row in docs.columns:
        row += "_"
    rows = docs.withColumn(row, place)
    found = near_duplicates(rows, words, distance, id_col=row, text_col=text_col).where("id = component")
    keep = stored(found.groupBy(F.col("id").alias(row)).agg(F.count("*").alias("n")))
    kept = rows.join(keep.where("n = 1"), row, "left_semi")
    repeated = keep.where("n > 1")
    if copies := repeated.count():
        side = F.broadcast(repeated) if copies <= 1_000_000 else repeated
        kept = kept.unionByName(rows.join(side, row, "left_semi").dropDuplicates([row]))
    return kept.drop(row)

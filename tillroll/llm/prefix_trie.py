"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node.  Turns are dictionary-encoded,
equal conversations are merged, and the distinct sequences are sorted over all
tasks.  Each task cuts its stretch into shards of a bounded number of turns and
holds each shard in a ternary search tree.  Inserting the median first keeps the
trees balanced, so a turn is found among many siblings in few steps.

Neighbouring shards share only the nodes that the sequences at their border
have in common.  A shard knows these two sequences, counts a shared node's turn
only if no earlier shard has it, and so all its figures simply add up: one
aggregate over the border nodes completes the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hot_keys import join_counted
from tillroll.llm.storage import stored
from tillroll.operators.joins import BROADCAST_LIMIT_ROWS

#: Turns after which a task starts its next search tree.
SHARD_TURNS = 200_000
#: Conversation ids in this range are joined into one text before a node's ids are hashed in order.
ID_RANGE = 100_000

_EMPTY = hashlib.sha256().hexdigest()
_NODE = "key binary, parent_key binary, conv long, parent long, depth long, n long, children long, leaves long, saved long, ends string"


class TernaryTree:
    """Sequences of numbers; node 0 is the root and every node comes after its parent."""

    def __init__(self):
        self.turn, self.words, self.parent, self.depth = [0], [0], [-1], [0]
        self.low, self.high, self.below = [-1], [-1], [-1]

    def _new(self, turn: int, words: int, parent: int) -> int:
        self.turn.append(turn)
        self.words.append(words)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.low, self.high, self.below):
            links.append(-1)
        return len(self.turn) - 1

    def insert(self, turns: list[int], words: list[int]) -> int:
        """Add a sequence and return the node of its last turn."""
        at = 0
        for turn, count in zip(turns, words, strict=True):
            links, place = self.below, at
            while (node := links[place]) >= 0 and self.turn[node] != turn:
                links, place = (self.low if turn < self.turn[node] else self.high), node
            if node < 0:
                node = links[place] = self._new(turn, count, at)
            at = node
        return at

    def insert_sorted(self, rows: list[tuple]) -> list[int]:
        """Add rows that start with (turns, words) and are in order, medians first; returns their nodes."""
        nodes = [0] * len(rows)
        ranges = [(0, len(rows))]
        while ranges:
            start, end = ranges.pop()
            if start < end:
                middle = (start + end) // 2
                nodes[middle] = self.insert(rows[middle][0], rows[middle][1])
                ranges += [(start, middle), (middle + 1, end)]
        return nodes


def _common(a: list[int] | None, b: list[int] | None) -> int:
    """Length of the common beginning; 0 beside a missing sequence."""
    if a is None or b is None:
        return 0
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _keys(turns: list[int], depth: int) -> list[bytes]:
    """A digest of each of the first ``depth`` beginnings, from the empty one on."""
    digest = hashlib.sha256()
    keys = [digest.digest()]
    for turn in turns[:depth]:
        digest.update(turn.to_bytes(8, "little"))
        keys.append(digest.digest())
    return keys


def shard_nodes(rows: list[tuple], before: list[int] | None, after: list[int] | None) -> list[tuple]:
    """Nodes of sorted, distinct ``(turns, words, conv, n, ends)``; ``before`` and ``after`` are the neighbouring sequences.

    Nodes that a neighbour may share have a key, and their figures are this
    shard's part.  Nodes below such a node have its key instead of a parent.
    """
    tree = TernaryTree()
    ended = tree.insert_sorted(rows)
    size = len(tree.turn)
    n, conv, ends = [0] * size, [None] * size, [_EMPTY] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node, (_, _, first, count, digest) in zip(ended, rows, strict=True):
        n[node], conv[node], ends[node] = count, first, digest

    keys: dict[int, bytes] = {}
    begun, goes_on = _common(before, rows[0][0]), _common(rows[-1][0], after)
    for turns, depth, node in ((rows[0][0], begun, ended[0]), (rows[-1][0], goes_on, ended[-1])):
        path = []
        while node >= 0:
            path.append(node)
            node = tree.parent[node]
        keys |= zip(path[::-1][: depth + 1], _keys(turns, depth), strict=True)
    counted, node = set(), ended[0]
    while node > 0:
        if tree.depth[node] <= begun:
            counted.add(node)
        node = tree.parent[node]
    extended = after is not None and goes_on == len(rows[-1][0])

    out = []
    for node in range(size - 1, -1, -1):
        if tree.below[node] < 0 and not (extended and node == ended[-1]):
            leaves[node] = 1
        own = node not in counted
        saved[node] += (n[node] - own) * tree.words[node]
        if (up := tree.parent[node]) >= 0:
            n[up] += n[node]
            conv[up] = conv[node] if conv[up] is None else min(conv[up], conv[node])
            children[up] += own
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    for node in range(size):
        up = tree.parent[node]
        shared = keys.get(up)
        out.append((
            keys.get(node), shared, conv[node], conv[up] if up >= 0 and shared is None else None,
            tree.depth[node], n[node], children[node], leaves[node], saved[node], ends[node],
        ))
    return out


def _sequences(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``(turns, words, conv, n, ends)``: each distinct conversation with its smallest id, copies and digest of all ids."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    words = F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")
    rows = stored(turns.where("conv_id is not null").select("conv_id", "turn", said.alias("said"), words.alias("words")))
    dictionary = rows.groupBy("said").agg(F.count("*").alias("n")).withColumn("code", F.monotonically_increasing_id())
    coded = join_counted(rows, stored(dictionary), ["said"])
    place = F.struct(F.col("turn").isNotNull().alias("has"), "turn", "said", "code", "words")
    talks = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list(place)).alias("t"))
    talks = talks.select("conv_id", F.col("t.code").alias("turns"), F.col("t.words").alias("words"))
    if ids is not None:
        silent = ids.select("conv_id").where("conv_id is not null").distinct().join(talks, "conv_id", "left_anti")
        none = F.array().cast("array<long>")
        talks = talks.unionByName(silent.select("conv_id", none.alias("turns"), none.alias("words")))

    alike = F.sha2(F.col("turns").cast("string").cast("binary"), 256)
    listed = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = talks.groupBy(alike.alias("alike"), F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(
        F.first("turns").alias("turns"), F.first("words").alias("words"), F.min("conv_id").alias("conv"),
        F.count("*").alias("n"), listed.alias("ids"))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, now, digest = ["turns", "words", "conv", "n", "ends"], None, None
        for batch in batches:
            done = []
            for alike, turns, words, conv, n, ids in batch.itertuples(index=False, name=None):
                if now is None or now[0] != alike:
                    if now is not None:
                        done.append((*now[1:], digest.hexdigest()))
                    now, digest = [alike, turns, words, conv, 0], hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
                now[4] += n
            yield pd.DataFrame(done, columns=names)
        if now is not None:
            yield pd.DataFrame([(*now[1:], digest.hexdigest())], columns=names)

    grouped = parts.repartition("alike").sortWithinPartitions("alike", "part").select("alike", "turns", "words", "conv", "n", "ids")
    return grouped.mapInPandas(merge, "turns array<long>, words array<long>, conv long, n long, ends string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of ``turns(conv_id, turn, role, text)``.

    A node is a distinct beginning of ``depth`` turns, the root (depth 0)
    included; ``conv_id`` is the smallest of its ``n_convs`` conversations.
    ``saved_tokens`` counts the words that need not be stored again below and at
    the node.  ``ends_sha256`` is the digest of the ids, in ascending order and
    joined by commas, of the conversations that end there.

    Turns follow each other by ``turn``, null first, and equal numbers by a digest
    of their content, so a repeated row is a repeated turn.  Null roles and
    texts are empty.  Turns without a conversation id belong to none.  ``ids``
    may name further conversations, which have no turns.  Without any
    conversation there is no node.  A task holds a conversation's turn numbers,
    16 bytes a turn, but never its texts.
    """
    spark = turns.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _sequences(turns, ids).repartitionByRange(tasks, "turns").sortWithinPartitions("turns")
    ranged = stored(ranged.withColumn("part", F.spark_partition_id()))
    edges = ranged.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last")).orderBy("part").collect()
    befores = {e.part: b.last for b, e in zip(edges, edges[1:])}
    afters = {b.part: e.first for b, e in zip(edges, edges[1:])}
    borders = spark.sparkContext.broadcast((befores, afters))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in _NODE.split(", ")]
        numbers = {c.split()[0]: "Int64" for c in _NODE.split(", ") if c.endswith(" long")}
        rows, held, before, part = [], 0, None, None

        def frames(after: list[int] | None) -> Iterator[pd.DataFrame]:
            nodes = shard_nodes(rows, before, after)
            for at in range(0, len(nodes), 50_000):
                yield pd.DataFrame(nodes[at : at + 50_000], columns=names, dtype=object).astype(numbers)

        for batch in batches:
            for part_, turns_, words, conv, n, ends in batch.itertuples(index=False, name=None):
                turns_ = turns_.tolist()
                if part is None:
                    part, before = part_, borders.value[0].get(part_)
                if held >= SHARD_TURNS:
                    yield from frames(turns_)
                    rows, held, before = [], 0, rows[-1][0]
                rows.append((turns_, words.tolist(), conv, n, ends))
                held += len(turns_) + 1
        if rows:
            yield from frames(borders.value[1].get(part))

    nodes = stored(ranged.select("part", "turns", "words", "conv", "n", "ends").mapInPandas(build, _NODE))
    totals = [F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")]
    lone = F.min(F.when(F.col("ends") != _EMPTY, F.col("ends")))
    shared = stored(nodes.where("key is not null").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv").alias("conv"), F.first("depth").alias("depth"), *totals,
        F.coalesce(lone, F.lit(_EMPTY)).alias("ends")))
    whole = nodes.where("key is null").select("parent_key", "parent", "conv", "depth", "n", "children", "leaves", "saved", "ends")
    whole = whole.unionByName(shared.drop("key").withColumn("parent", F.lit(None).cast("long")))
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv").alias("above"), F.col("children").alias("n_below"))
    inner = whole.where("parent_key is not null")
    if above.count() <= BROADCAST_LIMIT_ROWS:
        inner = inner.join(F.broadcast(above.drop("n_below")), "parent_key")
    else:
        inner = join_counted(inner.withColumnRenamed("n", "n_convs"), above.withColumnRenamed("n_below", "n"), ["parent_key"]).withColumnRenamed("n_convs", "n")
    whole = whole.where("parent_key is null").withColumn("above", F.col("parent")).unionByName(inner)
    return whole.select(
        F.col("conv").alias("conv_id"), "depth", F.col("above").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"),
    )

"""Ranked lexical search over an inverted index of whole documents.

``build_index`` cuts each task's documents into shards of bounded size and
stores, for every term of a shard, its postings in compressed blocks.  Beside a
block stand the (frequency, document length) pairs that no other posting of the
block beats in both.  Scores grow with frequency and fall with length, so these
pairs give the block's exact highest score for any corpus statistics.

``search`` visits a shard's lists by falling score bound (Block-Max MaxScore).
Lists are essential while the bounds of the remaining ones could still lift an
unseen document into the result.  The others only add to documents already
found, and a block's maximum drops most of those before the block is
decompressed.  Each task keeps its best documents per item; merging these
gives the result.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.workspace import run_dir

_FOUND = pa.schema([("item", pa.string()), ("id", pa.int64()), ("score", pa.int64())])
#: Postings in a block.
BLOCK = 128
#: Postings after which a shard is complete; the document that reaches it is kept whole.
SHARD_POSTINGS = 2_000_000
#: Distinct (item, term) pairs searched in one pass over the index.
PASS_TERMS = 500_000

_PIECE = 1 << 20
_ASCII = "".join(c.lower() if c.isalnum() else " " for c in map(chr, range(128)))
_FOLD = _ASCII.encode() + bytes(range(128, 256))

INDEX = """shard long, term binary, n long, blocks array<struct<last: int, bounds: binary, data: binary>>,
    ids array<long>, sizes array<long>, total long"""
_BLOCK_FIELDS = [("last", pa.int32()), ("bounds", pa.binary()), ("data", pa.binary())]
_ARROW = pa.schema([
    ("shard", pa.int64()), ("term", pa.binary()), ("n", pa.int64()), ("blocks", pa.list_(pa.struct(_BLOCK_FIELDS))),
    ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("total", pa.int64()),
])


def term_counts(text: str | None) -> Counter:
    """How often each term occurs: runs of ASCII letters and digits and of all other letters, A-Z lower-cased."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)
    counts: Counter = Counter()
    at = 0
    while at < len(data):
        to = data.find(b" ", at + _PIECE)
        to = len(data) if to < 0 else to
        counts.update(data[at:to].split())
        at = to
    return counts


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers in seven-bit groups, lowest first, and where each one ends."""
    width = 1 + sum((values >> shift > 0).astype(np.int64) for shift in range(7, 63, 7))
    ends = np.cumsum(width)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    for i in range(int(width.max(initial=0))):
        has = width > i
        out[(ends - width)[has] + i] = (values[has] >> (7 * i) & 127) | np.where(width[has] > i + 1, 128, 0)
    return out, ends


def unpack(data: bytes) -> np.ndarray:
    """The integers that ``pack`` wrote."""
    raw = np.frombuffer(data, dtype=np.uint8)
    ends = np.flatnonzero(raw < 128) + 1
    starts = np.concatenate(([0], ends[:-1]))
    place = np.arange(len(raw)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((raw & 127).astype(np.int64) << (7 * place), starts)


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


class _Shard:
    """Postings of the documents read so far."""

    def __init__(self):
        self.words: dict[bytes, int] = {}
        self.term, self.doc, self.tf = array("q"), array("q"), array("q")
        self.ids: list[int | None] = []
        self.sizes = array("q")

    def add(self, doc_id: int | None, text: str | None) -> None:
        counts = term_counts(text)
        if not counts:
            return
        words = self.words
        self.term.extend([words.setdefault(w, len(words)) for w in counts])
        self.tf.extend(counts.values())
        self.doc.extend([len(self.ids)] * len(counts))
        self.ids.append(doc_id)
        self.sizes.append(counts.total())

    def batches(self, shard: int) -> Iterator[pa.RecordBatch]:
        """The shard's documents in one row without a term, then one row per term."""
        sizes = np.array(self.sizes)
        one = [[shard], [None], [len(sizes)], [None], [self.ids], [sizes.tolist()], [int(sizes.sum())]]
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(one, _ARROW, strict=True)], schema=_ARROW)

        order = np.argsort(np.array(self.term), kind="stable")
        term, doc, tf = (np.array(a)[order] for a in (self.term, self.doc, self.tf))
        first = np.flatnonzero(np.diff(term, prepend=-1))
        per_term = np.diff(first, append=len(term))
        opens = (np.arange(len(term)) - np.repeat(first, per_term)) % BLOCK == 0
        block = np.cumsum(opens) - 1
        last = np.append(np.flatnonzero(opens)[1:], len(term)) - 1

        gap = np.where(opens, doc, doc - np.concatenate(([0], doc[:-1])))
        data, ends = pack(np.stack([gap, tf], 1).ravel())
        # Longest documents of earlier blocks never beat a later block's once each block is moved down by the range.
        best = np.lexsort((sizes[doc], -tf, block))
        level = sizes[doc][best] - block[best] * (int(sizes.max()) + 1)
        wins = level < np.concatenate(([level[0] + 1], np.minimum.accumulate(level)[:-1]))
        best = best[wins]
        bounds, bound_ends = pack(np.stack([tf[best], sizes[doc][best]], 1).ravel())
        counts = np.cumsum(np.bincount(block[best]))
        blocks = pa.StructArray.from_arrays(
            [pa.array(doc[last], pa.int32()), _binaries(bounds, bound_ends[2 * counts - 1]), _binaries(data, ends[2 * last + 1])],
            names=[name for name, _ in _BLOCK_FIELDS],
        )
        lists = pa.ListArray.from_arrays(pa.array(np.append(block[first], block[-1] + 1), pa.int32()), blocks)
        n = len(first)
        columns = [pa.array(np.full(n, shard)), pa.array(list(self.words), pa.binary()), pa.array(per_term), lists]
        columns += [pa.nulls(n, f.type) for f in list(_ARROW)[4:]]
        whole = pa.RecordBatch.from_arrays(columns, schema=_ARROW)
        for at in range(0, n, 50_000):
            yield whole.slice(at, 50_000)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every row of ``docs``; stored in the shared folder and read back.

    Texts without a term, null ones included, are not in the index.  Rows that
    repeat an id or have none are indexed one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, _Shard()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                shard.add(doc_id, text)
                if len(shard.term) >= SHARD_POSTINGS:
                    yield from shard.batches(number)
                    number, shard = number + 1, _Shard()
        if shard.ids:
            yield from shard.batches(number)

    spark = docs.sparkSession
    path = run_dir(spark, "lexical_index")
    docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, INDEX).write.parquet(path)
    return spark.read.schema(INDEX).parquet(path)


class _Postings:
    """One term in one shard; blocks are decompressed when first needed."""

    def __init__(self, blocks: list[dict], lengths: "_Lengths"):
        self.blocks, self.lengths = blocks, lengths
        self.last = np.array([b["last"] for b in blocks])
        pairs = [unpack(b["bounds"]).reshape(-1, 2) for b in blocks]
        tf, size = np.concatenate(pairs).T
        starts = np.cumsum([0] + [len(p) for p in pairs[:-1]])
        self.most = np.maximum.reduceat(lengths.part(tf, size), starts)
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.all: tuple[np.ndarray, np.ndarray] | None = None

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and their scores before the term's weight."""
        if i not in self.read:
            gap, tf = unpack(self.blocks[i]["data"]).reshape(-1, 2).T
            doc = np.cumsum(gap)
            self.read[i] = doc, self.lengths.part(tf, self.lengths.sizes[doc])
        return self.read[i]

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        if self.all is None:
            parts = [self.block(i) for i in range(len(self.blocks))]
            self.all = np.concatenate([d for d, _ in parts]), np.concatenate([p for _, p in parts])
        return self.all


class _Lengths:
    """Document lengths of a shard and the corpus figures that scale them."""

    def __init__(self, sizes: list[int], documents: int, terms: int):
        self.sizes, self.documents, self.terms = np.array(sizes), documents, terms

    def part(self, tf: np.ndarray, size: np.ndarray) -> np.ndarray:
        """A term's score in a document, before its weight."""
        scale = 50 + 50 * size * self.documents // self.terms
        return 1_000_000_000 * tf // (1000 * tf + 20 * scale)


def _best(lists: list[tuple[int, _Postings]], docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of one shard that may be among the ``k`` best, with their scores; ``floor`` is the score to reach."""
    lists = sorted(lists, key=lambda x: -x[0] * int(x[1].most.max()))
    rest = np.cumsum([0] + [w * int(p.most.max()) for w, p in reversed(lists)])[::-1].tolist()
    scores, i = np.zeros(docs, dtype=np.int64), 0
    while i < len(lists) and rest[i] >= floor:
        weight, postings = lists[i]
        doc, part = postings.whole()
        scores[doc] += weight * part
        if docs > k:
            floor = max(floor, int(np.partition(scores, docs - k)[docs - k]))
        i += 1
    found = np.flatnonzero((scores > 0) & (scores + rest[i] >= floor))
    for j in range(i, len(lists)):
        weight, postings = lists[j]
        at = np.searchsorted(postings.last, found)
        most = np.append(postings.most, 0)[at]
        stays = scores[found] + weight * most + rest[j + 1] >= floor
        found, at = found[stays], at[stays]
        for b in np.unique(at[at < len(postings.last)]):
            doc, part = postings.block(int(b))
            here = found[at == b]
            place = np.minimum(np.searchsorted(doc, here), len(doc) - 1)
            scores[here] += np.where(doc[place] == here, weight * part[place], 0)
    found = found[(scores[found] > 0) & (scores[found] >= floor)]
    return found, scores[found]


def _search_pass(index: DataFrame, wanted: DataFrame, k: int, documents: int, terms: int) -> DataFrame:
    """The best documents of every task for the items of ``wanted(item, term)``, a bounded set."""
    spark = index.sparkSession
    lists = index.join(F.broadcast(wanted.select("term").distinct()), "term", "left_semi")
    weights = {
        bytes(r.term): math.floor(1000 * math.log((2 * documents + 2) / (2 * r.df + 1)))
        for r in lists.groupBy("term").agg(F.sum("n").alias("df")).collect()
    }
    items: dict[str | None, list[tuple[int, bytes]]] = {}
    for row in wanted.collect():
        if weights.get(bytes(row.term), 0) > 0:
            items.setdefault(row.item, []).append((weights[bytes(row.term)], bytes(row.term)))
    shared = spark.sparkContext.broadcast(list(items.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, bool, int]]] = [[] for _ in shared.value]
        ids: list[int | None] = []
        lengths, found = None, {}

        def finish() -> None:
            for kept, (_, terms_) in zip(best, shared.value, strict=True):
                held = [(w, found[t]) for w, t in terms_ if t in found]
                if held:
                    floor = -kept[-1][0] if len(kept) == k else 1
                    for doc, score in zip(*_best(held, len(ids), k, floor), strict=True):
                        kept.append((-int(score), ids[doc] is None, ids[doc] or 0))
                    kept.sort()
                    del kept[k:]

        for batch in batches:
            for row in batch.to_pylist():
                if row["term"] is None:
                    finish()
                    ids, lengths, found = row["ids"], _Lengths(row["sizes"], documents, terms), {}
                else:
                    found[row["term"]] = _Postings(row["blocks"], lengths)
        finish()
        out = [
            {"item": item, "id": None if none else doc, "score": -score}
            for (item, _), kept in zip(shared.value, best, strict=True) for score, none, doc in kept
        ]
        yield pa.RecordBatch.from_pylist(out, schema=_FOUND)

    rows = index.where("term is null").unionByName(lists).select("shard", "term", "blocks", "ids", "sizes")
    return rows.repartition("shard").sortWithinPartitions("shard", F.asc_nulls_first("term")).mapInArrow(run, "item string, id long, score long")


def search(index: DataFrame, items: DataFrame, k: int = 50, item_col: str = "item_id", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(item, rank, id, score)``: the ``k`` best documents of every item, by falling score, then by id.

    Rows of ``items`` that share an id, or have none, are one item with the terms
    of all of them; each term counts once.  Items without a known term have no
    result, and neither have documents with a score of 0.  Documents that repeat
    an id are ranked one by one, those without an id last among equals.  Items
    are searched in passes of a bounded number of terms.
    """

    @F.udf("array<binary>")
    def terms_of(text):
        return list(term_counts(text))

    wanted = items.select(F.col(item_col).cast("string").alias("item"), F.explode(terms_of(text_col)).alias("term")).distinct()
    corpus = index.where("term is null").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    found = index.sparkSession.createDataFrame([], "item string, id long, score long")
    passes = -(-wanted.count() // PASS_TERMS) if corpus.n else 0
    for i in range(passes):
        some = wanted.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i)
        found = found.unionByName(_search_pass(index, some, k, corpus.n, corpus.total))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").cast(items.schema[item_col].dataType).alias(item_col), "rank", F.col("id").alias(id_col), "score")

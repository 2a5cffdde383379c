"""Benchmark passages that leaked into a corpus, found in a latent semantic space.

Benchmark items are cut into passages and weighted by TF-IDF, with document
frequencies counted over the whole corpus.  A randomised SVD, whose products
run as Spark jobs over the passages, gives their latent space.  Every passage of
every document is projected into it; where the cosine with a benchmark passage
is high enough, the longest common subsequence of words decides.  Looser matches
must have the item's answer, its last words, in which a word may be changed.
Every place that has an unchanged answer is compared with its item too, whatever
the cosine.

Items are handled in blocks of bounded size, so what goes to every task does
not grow with the benchmark; each block is a pass over the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


@dataclass(frozen=True)
class Retrieval:
    """How passages are cut, compared and confirmed.

    ``words`` is a multiple of ``stride``.  ``cosine`` is taken over the shorter of the two vectors, so words around a
    short item do not hide it.
    An item counts as leaked if ``copied`` of its words occur in order, or
    ``paraphrased`` of them and its last ``answer`` words in a row, of which
    ``answered`` must be the same.  Items of fewer words than an answer are
    everyday phrases that prove no leak; they match nothing.
    """

    words: int = 32
    stride: int = 16
    dimensions: int = 512
    cosine: float = 0.3
    copied: float = 0.8
    paraphrased: float = 0.5
    answer: int = 4
    answered: float = 0.75
    items_per_block: int = 5000
    seed: int = 11


#: Letters, digits and all bytes above ASCII stay; the rest separates words.
_KEPT = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_KEPT).split()


def passage_starts(n: int, how: Retrieval) -> range:
    """Where passages of a text of ``n`` words start; together they cover all of it."""
    return range(0, max(1, n - how.words + how.stride), how.stride)


def document_frequencies(docs: DataFrame, vocabulary: list[bytes], text_col: str) -> tuple[int, np.ndarray]:
    """Rows of ``docs``, and for each word the number of them that have it."""
    shared = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(vocabulary)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, seen, rows = shared.value, np.zeros(len(vocabulary), dtype=np.int64), 0
        words = frozenset(known)
        for batch in batches:
            for text in batch["text"]:
                seen[[known[w] for w in words.intersection(words_of(text))]] += 1
            rows += len(batch)
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"word": [-1, *used.tolist()], "n": [rows, *seen[used].tolist()]})

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total, seen = 0, np.zeros(len(vocabulary), dtype=np.int64)
    for r in counts.collect():
        if r.word < 0:
            total = r.n
        else:
            seen[r.word] = r.n
    return total, seen


def latent_space(passages: DataFrame, features: int, count: int, how: Retrieval) -> np.ndarray:
    """Orthonormal ``features x dimensions`` basis of TF-IDF passages ``(features array<int>, weights array<float>)``.

    Randomised subspace iteration: each turn multiplies the basis by the
    passages and their transpose.  Tasks add up their own products and Spark
    adds these by stretch of features.
    """
    k, stretch = max(1, min(how.dimensions, count, features)), 1024
    basis = np.random.default_rng(how.seed).normal(size=(features, k)).astype(np.float32)
    for _ in range(2):
        basis = np.linalg.qr(basis)[0].astype(np.float32)
        shared = passages.sparkSession.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            q, total = shared.value, {}
            for batch in batches:
                for at, w in batch[["features", "weights"]].itertuples(index=False, name=None):
                    latent = w @ q[at]
                    for part in np.unique(at // stretch):
                        mine = at // stretch == part
                        sums = total.setdefault(int(part), np.zeros((stretch, k), np.float32))
                        np.add.at(sums, at[mine] % stretch, w[mine, None] * latent)
            yield pd.DataFrame({"part": list(total), "sums": [s.tobytes() for s in total.values()]}, columns=["part", "sums"])

        def add(parts: pd.DataFrame) -> pd.DataFrame:
            whole = sum(np.frombuffer(s, np.float32) for s in parts["sums"])
            return pd.DataFrame({"part": parts["part"].iloc[:1], "sums": [whole.tobytes()]})

        schema = "part int, sums binary"
        product = np.zeros((-(-features // stretch) * stretch, k), np.float32)
        for r in passages.mapInPandas(multiply, schema).groupBy("part").applyInPandas(add, schema).collect():
            product[r.part * stretch : (r.part + 1) * stretch] = np.frombuffer(r.sums, np.float32).reshape(stretch, k)
        basis = product[:features]
    return np.linalg.qr(basis)[0].astype(np.float32)


def common_words(item: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence of two word lists."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in text:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def has_answer(text: list[bytes], answer: list[bytes], least: float) -> bool:
    """Whether ``text`` somewhere has ``answer`` with at least a share of ``least`` of its words in their places."""
    places = Counter(i - j for j, word in enumerate(answer) for i, other in enumerate(text) if word == other)
    return any(n >= least * len(answer) for n in places.values())


def _run_marks(ids: np.ndarray, length: int) -> np.ndarray:
    """A number for every run of ``length`` words, the same for equal runs."""
    marks = np.zeros(max(0, len(ids) - length + 1), dtype=np.int64)
    for j in range(length):
        marks = marks * 0x9E3779B97F4A7C1 + ids[j : j + len(marks)]
    return marks


class _Search:
    """One block of items, their latent passages, and the search of a text for them."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]], known: dict[bytes, int], weights: np.ndarray, other: float, basis: np.ndarray, how: Retrieval):
        self.items, self.known, self.how, self.basis = items, known, how, basis
        self.weights = np.append(weights, other).astype(np.float32)
        self.distinct = [frozenset(words) for _, words in items]
        self.widest = max(len(words) for _, words in items)
        # Answers by their length, each with the sum that marks its run of words and the items that end in it.
        self.answers: dict[int, tuple[np.ndarray, dict[int, list[int]]]] = {}
        by_length: dict[int, dict[int, list[int]]] = {}
        for i, (_, words) in enumerate(items):
            answer = np.array([known[w] for w in words[-how.answer :]])
            by_length.setdefault(len(answer), {}).setdefault(int(_run_marks(answer, len(answer))[0]), []).append(i)
        for length, ending in by_length.items():
            self.answers[length] = np.array(sorted(ending)), ending
        cut = [(i, np.array([known[w] for w in words[at : at + how.words]]))
               for i, (_, words) in enumerate(items) for at in passage_starts(len(words), how)]
        self.owner = np.array([i for i, _ in cut])
        latent = np.array([weights[ids] @ basis[ids] for _, ids in cut])
        self.kept = np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
        self.latent = (latent / self.kept[:, None]).T.copy()
        # The same passages as postings by word, each vector of length 1.
        rows = []
        self.length = np.zeros(len(cut))
        for column, (_, ids) in enumerate(cut):
            word, times = np.unique(ids, return_counts=True)
            self.length[column] = np.linalg.norm(weights[word] * times)
            share = weights[word] ** 2 * times / self.length[column]
            rows += zip(word.tolist(), repeat(column), share.tolist())
        word, column, share = (np.array(x) for x in zip(*sorted(rows), strict=True))
        spread = np.bincount(word, minlength=len(known) + 1)
        self.frequent = spread > max(8, len(cut) // 50)
        self.most = np.zeros(len(known) + 1)
        np.maximum.at(self.most, word, share)
        self.first, self.column, self.share = np.concatenate(([0], np.cumsum(spread))), column, share

    def _within_reach(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Passages whose cosine with some item's passage may be high enough.

        Words that few passages have are added up exactly; each of the frequent
        ones counts as much as it can for any passage.
        """
        how, able = self.how, []
        usual = np.concatenate(([0.0], np.cumsum(np.where(self.frequent[ids], self.most[ids], 0.0))))
        at = np.flatnonzero((ids >= 0) & ~self.frequent[ids])
        count = self.first[ids[at] + 1] - self.first[ids[at]]
        posting = np.repeat(self.first[ids[at]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        stride, columns, per = np.repeat(at // how.stride, count), len(self.length), how.words // how.stride
        for low in range(0, len(starts), 256):
            n = min(256, len(starts) - low)
            here = slice(*np.searchsorted(stride, (low, low + n + per)))
            cell = (stride[here] - low) * columns + self.column[posting[here]]
            sums = np.bincount(cell, self.share[posting[here]], minlength=(n + per) * columns).reshape(-1, columns)
            top = sum(sums[j : j + n] for j in range(per)) + (usual[ends] - usual[starts])[low : low + n, None]
            reach = top >= how.cosine * np.minimum(whole[low : low + n, None], self.length)
            able += (np.flatnonzero(reach.any(axis=1)) + low).tolist()
        return np.array(able, dtype=int)

    def _near_answers(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
        """Every passage that has an item's answer in it or within the item's length around it, with the item."""
        for length, (marks, ending) in self.answers.items():
            runs = _run_marks(ids, length)
            for at in np.flatnonzero(marks[np.searchsorted(marks[:-1], runs)] == runs).tolist():
                for i in ending[int(runs[at])]:
                    reach = len(self.items[i][1])
                    first, last = np.searchsorted(ends, at + length - reach), np.searchsorted(starts, at + reach, "right")
                    yield from ((p, i) for p in range(first, last))

    def leaks(self, text: str | None) -> dict[int | None, float]:
        """Share of each leaked item's words found in order, by item id."""
        how, words = self.how, words_of(text)
        ids = np.fromiter(map(self.known.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        weights = self.weights[ids]
        starts = np.array(passage_starts(len(words), how))
        ends = np.minimum(starts + how.words, len(words))
        power = np.concatenate(([0.0], np.cumsum(weights.astype(np.float64) ** 2)))
        whole = np.sqrt(power[ends] - power[starts])
        found: dict[int | None, float] = {}
        least, last, there = min(how.copied, how.paraphrased), -1, frozenset()
        pairs = set(self._near_answers(ids, starts, ends))
        for p in self._within_reach(ids, starts, ends, np.maximum(whole, 1e-9)).tolist():
            mine = ids[starts[p] : ends[p]]
            mine = mine[mine >= 0]
            near = self.weights[mine] @ self.basis[mine] @ self.latent >= how.cosine * np.minimum(whole[p], self.kept)
            pairs.update((p, i) for i in self.owner[near].tolist())
        for p, i in sorted(pairs):
            (key, item), a, b = self.items[i], int(starts[p]), int(ends[p])
            if p != last:
                last, there = p, frozenset(words[max(0, a - self.widest) : b + self.widest])
            # Each word that is nowhere around is missing from any common subsequence.
            if len(item) - len(self.distinct[i] - there) < least * len(item):
                continue
            around = words[max(0, a - len(item)) : b + len(item)]
            share = common_words(item, around) / len(item)
            if share >= how.copied or share >= how.paraphrased and has_answer(around, item[-how.answer :], how.answered):
                found[key] = max(share, found.get(key, 0.0))
        return found


def _searches(docs: DataFrame, benchmark: DataFrame, how: Retrieval, text_col: str, item_col: str, item_text_col: str) -> Iterator[Broadcast[_Search]]:
    """The search for each block of items."""
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    blocks = -(-items.count() // how.items_per_block)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        texts = [(r.item, w) for r in rows if len(w := words_of(r.text)) >= how.answer]
        if not texts:
            continue
        vocabulary = sorted({w for _, words in texts for w in words})
        known = {w: i for i, w in enumerate(vocabulary)}
        total, seen = document_frequencies(docs, vocabulary, text_col)
        rare = float(np.log1p(total)) or 1.0
        weights = np.maximum(np.log((1 + total) / (1 + seen)), 0.05).astype(np.float32)
        cut = [np.array([known[w] for w in words[at : at + how.words]]) for _, words in texts for at in passage_starts(len(words), how)]
        passages = spark.createDataFrame([(c.tolist(), weights[c].tolist()) for c in cut], "features array<int>, weights array<float>")
        basis = latent_space(passages, len(vocabulary), len(cut), how)
        yield spark.sparkContext.broadcast(_Search(texts, known, weights, rare, basis, how))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, how: Retrieval = Retrieval(),
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``(id, item, overlap)`` for every document and benchmark item found in it.

    Items of fewer words than an answer has, and null or empty documents, match nothing.  Rows that
    share a document id report together, each item once with its best overlap;
    items without an id are searched too and report as one item, null.
    """
    schema = "id long, item long, overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for shared in _searches(docs, benchmark, how, text_col, item_col, item_text_col):

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = [(key, item, share) for key, text in zip(batch["id"], batch["text"], strict=True)
                        for item, share in shared.value.leaks(text).items()]
                yield pd.DataFrame(hits, columns=["id", "item", "overlap"], dtype=object).astype({"item": "Int64", "overlap": float})

        # Ids as text, since pandas turns whole numbers beside a null into floating-point ones.
        texts_only = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
        hits = texts_only.mapInPandas(search, "id string, item long, overlap double")
        found = found.unionByName(hits.withColumn("id", F.col("id").cast("long")))
    return found.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(F.max("overlap").alias("overlap"))


def _holds_item(shared: Broadcast[_Search]):
    """Column function from texts to whether they hold an item of the search."""

    @F.pandas_udf("boolean")
    def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([bool(shared.value.leaks(t)) for t in texts], dtype=bool)

    return holds


def drop_leaked(docs: DataFrame, benchmark: DataFrame, how: Retrieval = Retrieval(), text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that hold no benchmark item.

    Only its text decides on a row, so ids may be null or repeated.
    """
    digest = F.unhex(F.sha2(F.col(text_col).cast("binary"), 256))
    leaked = docs.sparkSession.createDataFrame([], "_leaked binary")
    for shared in _searches(docs, benchmark, how, text_col, "item_id", "text"):
        leaked = leaked.unionByName(docs.where(_holds_item(shared)(F.col(text_col))).select(digest.alias("_leaked")))
    leaked = stored(leaked.distinct())
    side = F.broadcast(leaked) if leaked.count() <= 1_000_000 else leaked
    return docs.join(side, digest == side["_leaked"], "left_anti")

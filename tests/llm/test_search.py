"""Lexical search, the tree of conversation beginnings and near-copy vectors against brute-force versions."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import bpe, fuzzy_hash, lexical_search, prefix_trie, vector_copies, warc

BIG = 2**60 + 1
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _ranking(docs, items, k):
    known = [(i, c, c.total()) for i, t in docs if (c := _terms(t))]
    n, total = len(known), sum(size for *_, size in known)
    df = Counter(w for _, c, _ in known for w in c)
    out = []
    for item, words in items.items():
        weights = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w in words if w in df}
        scored = []
        for i, c, size in known:
            scale = 50 + 50 * size * n // total
            score = sum(v * (10**9 * c[w] // (1000 * c[w] + 20 * scale)) for w, v in weights.items() if w in c)
            if score > 0:
                scored.append((-score, i is None, i or 0))
        out += [(item, at, None if none else i, -score) for at, (score, none, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_search_ranks_like_a_full_scan(spark):
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(60)] + ["É", "ß9", "common"])
    texts = [" ".join(rng.choice(words, size=rng.integers(1, 40))) + " common" * int(i % 3 > 0) for i in range(900)]
    docs = [(BIG + i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (BIG, texts[1]), (4, None), (5, " .!"), (6, "w1, W1\x00w1 " * 3000)]
    asked = [(1, "W1 w2 é É common"), (None, "w3 w4"), (None, "w5"), (2, "unknown"), (3, None), (1, "w1 ß9")]
    # The last column has a name that the search uses itself.
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, shard int").repartition(3)
    items = spark.createDataFrame(asked, "item_id int, text string")
    got = lexical_search.search(lexical_search.build_index(table), items, k=20)
    expected = _ranking(docs, {1: ["w1", "w2", "é", "É", "common", "ß9"], None: ["w3", "w4", "w5"]}, 20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and sorted(map(tuple, got.collect()), key=str) == expected
    none = lexical_search.build_index(table.limit(0))
    assert lexical_search.search(none, items).count() == 0 == lexical_search.search(none, items.limit(0)).count()


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 300, 2**35, 5])
    data, ends = lexical_search.pack(values)
    assert lexical_search.unpack(data.tobytes()).tolist() == values.tolist() and ends[-1] == len(data)


def _tree(talks):
    """All nodes of ``{conversation: turns}``, by brute force."""
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[talks[c][:d]].append(c)
            if d:
                children[talks[c][: d - 1]].add(talks[c][:d])
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(own) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
    digest = lambda own, d: hashlib.sha256(",".join(str(c) for c in own if len(talks[c]) == d).encode()).hexdigest()
    return sorted((
        (own[0], len(p), members[p[:-1]][0] if p else None, len(own), len(children.get(p, ())), leaves[p], saved[p], digest(own, len(p)))
        for p, own in members.items()), key=str)


def test_tree_of_beginnings(spark):
    # Made-up turns.
    rng = np.random.default_rng(1)
    said = [("user", "a b"), ("assistant", "a b"), ("", "c"), ("user", ""), ("user", "d\te f")]
    talks = {BIG + c: tuple(said[i] for i in rng.integers(0, 5, size=rng.integers(1, 6))) for c in range(150)}
    talks |= {BIG + 500 + c: (said[0],) * 4 for c in range(60)} | {7: (), BIG + 900: ()}
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, code string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids)
    assert sorted(map(tuple, got.collect()), key=str) == _tree(talks)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_shards_of_a_tree_add_up():
    rng = np.random.default_rng(2)
    rows = sorted({tuple(map(int, rng.integers(0, 3, size=rng.integers(0, 7)))) for _ in range(300)})
    rows = [(list(r), [t + 1 for t in r], i, 1 + i % 3, str(i)) for i, r in enumerate(rows)]
    whole = {n[0] or n[2:]: n for n in prefix_trie.shard_nodes(rows, None, None)}
    for size in (1, 2, 7, 50):
        sums, single = defaultdict(lambda: np.zeros(4, dtype=int)), Counter()
        for at in range(0, len(rows), size):
            before, after = (rows[at - 1][0] if at else None), (rows[at + size][0] if at + size < len(rows) else None)
            for key, _, _, _, depth, n, *figures, _ in prefix_trie.shard_nodes(rows[at : at + size], before, after):
                if key is None:
                    single[depth, n, *figures] += 1
                else:
                    sums[key, depth] += np.array([n, *figures])
        got = single + Counter((depth, *map(int, v)) for (_, depth), v in sums.items())
        assert got == Counter(tuple(n[4:9]) for n in whole.values())


def _links(rows, threshold=0.9):
    fine = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    count, group = [0] * len(rows), list(range(len(rows)))
    for size in {len(rows[i][1]) for i in fine}:
        own = np.array([i for i in fine if len(rows[i][1]) == size])
        x = np.array([rows[i][1] for i in own], dtype=float)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for i, j in zip(*np.nonzero(np.triu(x @ x.T >= threshold, 1)), strict=True):
            a, b = own[i], own[j]
            count[a] += 1
            count[b] += 1
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {}
    for (name, _), g in zip(rows, group, strict=True):
        if name is not None:
            least[g] = min(name, least.get(g, name))
    return sorted(((name, n, least.get(g), name == least.get(g)) for (name, _), n, g in zip(rows, count, group, strict=True)), key=str)


def test_near_copies_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 64))
    # Dense groups, groups spread around the threshold, exact copies and lone vectors.
    spread = [0.05] * 300 + [0.3] * 60 + [0.0] * 40 + [3.0] * 100
    rows = [(BIG + i, (centres[i % 12] + s * rng.standard_normal(64)).tolist()) for i, s in enumerate(spread)]
    rows += [(1, None), (2, []), (3, [0.0] * 64), (4, [math.nan] * 64), (5, [None, 1.0]), (6, [1e300, 0.0]), (7, [1e-300, 1e-302]), (8, [2.0])]
    rows += [(None, rows[0][1]), (None, [0.0, -1.0]), (BIG, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("ball", F.lit("a name in use")).repartition(3)
    got = sorted(map(tuple, vector_copies.near_copies(vectors).collect()), key=str)
    assert got == _links(rows)
    assert vector_copies.near_copies(vectors.limit(0)).count() == 0


def test_large_ids_beside_null_ones(spark, tmp_path):
    ids = [BIG, None, BIG + 2, BIG + 4]
    docs = spark.createDataFrame([(i, "some words") for i in ids], "doc_id long, text string").coalesce(1)
    encoded = bpe.encode_documents(docs, bpe.tokenizer_file())
    assert sorted((r.doc_id for r in encoded.collect()), key=str) == sorted(ids, key=str)
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a").alias("url"), F.repeat("text", 20).alias("html"))
    read = warc.read_archives(warc.write_archives(pages, str(tmp_path))).collect()
    assert sorted(((r.page_id, r.refers_to) for r in read), key=str) == sorted(((i, None if i == BIG else BIG) for i in ids), key=str)


def test_fingerprints_cover_repeated_lines():
    text = "the same line again\n" * 4000
    half, edited = text[: len(text) // 2], text[:60_000] + text[60_000:].replace("again", "anew")
    assert fuzzy_hash.likeness(fuzzy_hash.fingerprint(text), fuzzy_hash.fingerprint(half)) > 0
    assert 0.5 < fuzzy_hash.likeness(fuzzy_hash.fingerprint(text), fuzzy_hash.fingerprint(edited)) < 0.9

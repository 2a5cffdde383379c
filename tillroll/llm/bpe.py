"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merges produce.  It
starts as one state that every base symbol returns to.  Each merge ``u v -> w``,
in order, adds a gadget: the state after ``u`` loses its arc ``v``, every state
that ``u`` could be read from gets an arc ``w``, and that arc leads to a copy of
the state after ``v`` as it stands then.  All arcs of one token lead to one
state, so a state is named by its token; later gadgets do not touch earlier
copies, so the copies are stored as a link to their original and the time of
the copy, and an arc is resolved once and then kept in the transition table.

A word has exactly one accepted sequence, which following the arcs finds.
Decoding writes the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Encoded words and resolved arcs that a worker keeps before it starts anew.
KEPT = 400_000
_NEVER = 1 << 62


class MergeAutomaton:
    """Tokens of one vocabulary; ``end`` marks the last symbol of a word."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str = ""):
        self.inner = {t: i for t, i in vocab.items() if not (end and t.endswith(end))}
        self.final = {t[: len(t) - len(end)]: i for t, i in vocab.items() if t.endswith(end)}
        self.made: dict[int, tuple[int, int, int]] = {}
        self.lost: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.longest = 1
        unreachable = set()
        for time, (left, right) in enumerate(merges):
            u, v, w = vocab[left], vocab[right], vocab[left + right]
            if w in self.made:
                raise ValueError(f"two merges make the token {left + right!r}")
            if u in unreachable or v in unreachable or not self._open(u, v, time):
                unreachable.add(w)
            self.lost[u, v] = time
            self.made[w] = (u, v, time)
            self.longest = max(self.longest, len(left + right))
        for table in (self.inner, self.final):
            for token in [t for t, i in table.items() if i in unreachable]:
                del table[token]

    def _open(self, state: int, token: int, time: int = _NEVER) -> bool:
        """Whether the state after ``state`` has an arc ``token`` just before ``time``."""
        entered = time
        while True:
            copied, here = time, state
            while True:
                lost = self.lost.get((here, token))
                if lost is not None and lost < copied and lost <= entered and lost < time:
                    return False
                if here not in self.made:
                    break
                _, here, copied = self.made[here]
            if token not in self.made:
                return True
            token, _, entered = self.made[token]

    def encode(self, word: str) -> list[int]:
        """The one accepted token sequence that spells ``word``."""
        end, arcs = len(word), self.arcs
        path: list[tuple[int, int]] = []
        closed: set[int] = set()
        at, size = 0, min(self.longest, end)
        while at < end:
            state = path[-1][1] if path else None
            while size:
                to = at + size
                token = (self.final if to == end else self.inner).get(word[at:to])
                if token is not None and to not in closed:
                    if state is None:
                        break
                    open_ = arcs.get((state, token))
                    if open_ is None:
                        if len(arcs) >= KEPT:
                            arcs.clear()
                        open_ = arcs[state, token] = self._open(state, token)
                    if open_:
                        break
                size -= 1
            if size:
                path.append((at, token))
                at, size = to, min(self.longest, end - to)
            elif path:
                closed.add(at)
                to, (at, _) = at, path.pop()
                size = to - at - 1
            else:
                raise ValueError(f"no tokens spell {word!r}")
        return [token for _, token in path]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Tokenizer:
    """Encodes and decodes whole texts by the settings of a tokenizer file (JSON text).

    Supports byte-level vocabularies with a split pattern, the usual normalizers
    and no decoder, where a decoded text is its tokens joined by blanks.
    """

    def __init__(self, settings: str):
        spec = json.loads(settings)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or spec["decoder"] is not None or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("unsupported tokenizer file")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in (model["vocab"] | special).items()}
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.letters = dict(enumerate(byte_letters()))
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if len(self.known) >= KEPT:
            self.known.clear()
        spelled = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)
        ids = self.known[word] = np.array(self.automaton.encode(spelled), dtype="<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out, known = [], self.known
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            # Lower-casing letter by letter has no special form for a sigma that ends a word.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(part):
                out.append(known.get(word) or self._word(word))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _tokenizer(settings: str) -> Tokenizer:
    return Tokenizer(settings)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, settings: str, decode: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)`` per row, and ``decoded`` text if asked for.

    ``ids`` is binary: little-endian unsigned 32-bit integers.  Null and empty
    texts have no ids.  Null and repeated document ids are kept as they are.
    Texts stay in their tasks, so nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(settings)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.iloc[at : at + 1000]
                ids = [tokenizer.encode(t) if isinstance(t, str) else b"" for t in some["text"]]
                out = {"id": some["id"], "ids": ids}
                if decode:
                    out["decoded"] = [tokenizer.decode(i) for i in ids]
                yield pd.DataFrame(out)

    # As text, since pandas turns whole numbers beside a null into floating-point ones.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    encoded = rows.mapInPandas(run, "id string, ids binary" + ", decoded string" * decode)
    return encoded.withColumn("id", F.col("id").cast("long")).withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, settings: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the text decoded from them."""
    return encode_documents(docs, settings, True, id_col, text_col).select(
        id_col,
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

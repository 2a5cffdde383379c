"""Language identification by a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths slide
over a window's bytes, the strongest response of each filter in the window
counts, and a softmax layer turns these into language probabilities.  A text's
probabilities are the mean over its windows, weighted by their letters.  The
network is trained with numpy on a bounded sample of labelled rows; a trained
model is a few hundred kilobytes and goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4)
WINDOW = 256
UNKNOWN = "und"
#: Bytes as the network sees them: a-z in lower case, other ASCII as blanks, the rest as it is.
_SEEN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_AT_ONCE = 512


@dataclass(frozen=True)
class Training:
    """``rows_per_language`` bounds the sample that is fitted, on average; each gives ``windows``."""

    rows_per_language: int = 1500
    windows: int = 2
    filters: int = 16
    epochs: int = 4
    batch: int = 64
    rate: float = 0.004
    seed: int = 7


@dataclass
class Network:
    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    tables: list = field(default_factory=list)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tables": []}

    def _respond(self, windows: np.ndarray) -> np.ndarray:
        """Largest response of every filter in each window; filters act on two bytes per lookup."""
        if not self.tables:
            for w in self.filters:
                pairs = [(w[j][:, None] + w[j + 1][None]).reshape(65536, -1) for j in range(0, len(w) - 1, 2)]
                self.tables.append((pairs, w[-1] if len(w) % 2 else None))
        pair = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        pooled = []
        for (pairs, single), width in zip(self.tables, WIDTHS, strict=True):
            n = windows.shape[1] - width + 1
            total = pairs[0][pair[:, :n]]
            for j, table in enumerate(pairs[1:], 1):
                total += table[pair[:, 2 * j : 2 * j + n]]
            if single is not None:
                total += single[windows[:, width - 1 : width - 1 + n]]
            pooled.append(total.max(axis=1))
        return np.maximum(np.concatenate(pooled, axis=1), 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [_softmax(self._respond(windows[i : i + _AT_ONCE]) @ self.dense + self.bias) for i in range(0, len(windows), _AT_ONCE)]
        return np.concatenate(parts)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(text: str) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` bytes, the last one filled up with blanks."""
    data = b" ".join(text.encode("utf-8", "replace").translate(_SEEN).split())
    data += b" " * (-len(data) % WINDOW or (0 if data else WINDOW))
    return np.frombuffer(data, dtype=np.uint8).reshape(-1, WINDOW)


def train(texts: list[str], labels: list[str], how: Training = Training()) -> Network:
    """Fit a network to labelled text; every window of each text is an example."""
    languages = sorted(set(labels))
    cut = [windows_of(t) for t in texts]
    x = np.concatenate(cut)
    y = np.repeat([languages.index(label) for label in labels], [len(c) for c in cut])
    rng = np.random.default_rng(how.seed)
    share = np.bincount(y, minlength=len(languages)) / len(y)
    weight = (1 / np.maximum(share, 1e-9) / len(languages)).astype(np.float32)
    params = [rng.normal(0, 0.3, (w, 256, how.filters)).astype(np.float32) for w in WIDTHS]
    params += [rng.normal(0, 0.2, (how.filters * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(how.epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(order), how.batch):
            rows = order[at : at + how.batch]
            bytes_, pooled, places = x[rows], [], []
            for w in params[:-2]:
                n = WINDOW - len(w) + 1
                total = sum(w[j][bytes_[:, j : j + n]] for j in range(len(w)))
                places.append(total.argmax(axis=1))
                pooled.append(np.take_along_axis(total, places[-1][:, None], axis=1)[:, 0])
            raw = np.concatenate(pooled, axis=1)
            hidden = np.maximum(raw, 0)
            error = _softmax(hidden @ params[-2] + params[-1])
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= weight[y[rows], None] / len(rows)
            back = (error @ params[-2].T) * (raw > 0)
            slopes = []
            for k, w in enumerate(params[:-2]):
                slope, part = np.zeros_like(w), back[:, k * how.filters : (k + 1) * how.filters]
                for j in range(len(w)):
                    seen = np.take_along_axis(bytes_, places[k] + j, axis=1)
                    np.add.at(slope[j], (seen, np.arange(how.filters)[None]), part)
                slopes.append(slope)
            slopes += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(params, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= how.rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(languages, params[:-2], params[-2], params[-1])


def held_out(id_: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, never used for training."""
    return F.crc32(id_.cast("string").cast("binary")) % 5 == 0


def training_rows(docs: DataFrame, how: Training, id_col: str, text_col: str, lang_col: str) -> list:
    """A sample of labelled pieces of text, about ``rows_per_language`` rows for each language.

    Rows are drawn by a hash of their id, or of their text if they have none, so
    the same table gives the same sample.  Repeated rows count once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~F.coalesce(held_out(F.col("id")), F.lit(False)))
    share = {r.lang: how.rows_per_language / r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return []
    draw = F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text")), F.lit(how.seed)), F.lit(1_000_000)) / 1e6
    drawn = rows.where(draw < F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")])
    room = F.greatest(F.char_length("text") - WINDOW, F.lit(1))
    pieces = [F.substring("text", F.pmod(F.xxhash64("id", F.lit(k)), room).cast("int") + 1, F.lit(WINDOW)) for k in range(how.windows)]
    cut = drawn.select("id", "lang", F.posexplode(F.array(*pieces)).alias("k", "piece")).where(F.col("piece").rlike(r"\p{L}"))
    return cut.distinct().orderBy("id", "piece", "lang").collect()


def fit(docs: DataFrame, how: Training = Training(), id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Network | None:
    """A network trained on the labelled rows of ``docs``; None if there are none."""
    rows = training_rows(docs, how, id_col, text_col, lang_col)
    return train([r.piece for r in rows], [r.lang for r in rows], how) if rows else None


def _predictor(network: Network):
    """Column function from whole texts to ``(lang_pred, score)``."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = []
            for text in batch:
                cut = windows_of(text)
                weight = (cut != 32).sum(axis=1) + 1e-3
                mean = weight @ network.probabilities(cut) / weight.sum()
                found.append((network.languages[int(mean.argmax())], min(1.0, float(mean.max()))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict


def identify(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` per row, from all windows of its text.

    A null text, or one without any letter, is ``und`` with score 0, and so is
    every text if there is no network.
    """
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("readable", readable)
    if network is None:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.withColumn("p", _predictor(network)(F.when(F.col("readable"), F.col("text")).otherwise("")))
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("readable"), F.col("p.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("readable"), F.col("p.score")).otherwise(0.0).alias("score"),
    )


def language_report(docs: DataFrame, how: Training = Training(), id_col: str = "doc_id") -> DataFrame:
    """Train on the rows that are not held out and predict every row."""
    found = identify(docs, fit(docs, how, id_col=id_col), id_col=id_col)
    return found.select(id_col, F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, how: Training = Training(), least: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose language is told with a score of at least ``least``.

    Texts without a letter go.  Without any labelled row nothing can be told
    apart and all rows with letters stay.
    """
    network = fit(docs, how, id_col=id_col, text_col=text_col)
    readable = docs.where(F.col(text_col).rlike(r"\p{L}"))
    return readable if network is None else readable.where(_predictor(network)(F.col(text_col))["score"] >= least)

"""Context-triggered piecewise hashes, and how alike two documents are by them.

A hash of the last seven bytes rolls over the text; where it hits a multiple of
the block size, a piece ends, and each piece adds one letter to the signature.
An edit so changes only the letters of the pieces it touches.  Fingerprints hold
the signatures at a block size that suits the text's length and at twice that
size; two fingerprints are compared by edit distance where they share a size.
Texts that repeat themselves have few or very many pieces at those sizes, so every
text also has a signature at one small size.  Where pieces are too many, equal
numbers of neighbours are merged, so the letters always cover the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 7
#: Letters a signature aims at, and the most it has.
LETTERS, MOST = 64, 128
#: A small block size at which every text has a signature.
SMALL = 4
#: Shorter signatures only count where two texts have no longer ones in common.
FEWEST = LETTERS // 8
#: Letters in a row that two long signatures must share to be alike at all.
SHARED_RUN = 4
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_ODD = np.uint32(0x9E3779B1)


def _rolling(data: bytes) -> np.ndarray:
    """A hash of the ``WINDOW`` bytes up to each position."""
    values = np.frombuffer(data, dtype=np.uint8).astype(np.uint32) + np.uint32(1)
    rolled, power = values.copy(), _ODD
    for back in range(1, min(WINDOW, len(values))):
        rolled[back:] += values[:-back] * power
        power = np.uint32((int(power) * int(_ODD)) & 0xFFFFFFFF)
    return (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(7)


def _signatures(data: bytes, ends: np.ndarray, size: int) -> dict[str, str]:
    """The letters of the pieces, under the block size; if there are too many, those of merged pieces.

    ``8x32`` stands for size 8 with 32 pieces merged.  Twice that number is merged
    as well, so that a text can be compared with one half or twice as long.
    """
    merged = 1
    while len(ends) >= MOST * merged:
        merged *= 2
    found = {}
    for step in (1,) if merged == 1 else (merged, 2 * merged):
        cuts = [0, *ends[step - 1 :: step].tolist(), len(data)]
        letters = "".join(ALPHABET[crc32(data[a:b]) & 63] for a, b in zip(cuts, cuts[1:]) if b > a)
        found[str(size) if step == 1 else f"{size}x{step}"] = letters
    return found


def fingerprint(text: str | None) -> str:
    """Block sizes, each followed by its signature, joined by colons; null and empty texts give ``1::``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return "1::"
    size = 1
    while size * LETTERS < len(data):
        size *= 2
    rolled = _rolling(data)

    def ends(size: int) -> np.ndarray:
        return np.flatnonzero((rolled & np.uint32(size - 1)) == 0) + 1

    sizes = dict.fromkeys((size, 2 * size, SMALL))
    return ":".join(f"{k}:{v}" for s in sizes for k, v in _signatures(data, ends(s), s).items())


def _alike(a: str, b: str) -> float:
    """1 less the share of letters to insert or delete; 0 without a common run of letters."""
    if a == b:
        return 1.0
    short, long = sorted((a, b), key=len)
    run = min(SHARED_RUN, max(1, len(short) // 4))
    if not short or not any(short[i : i + run] in long for i in range(len(short) - run + 1)):
        return 0.0
    places: dict[str, int] = {}
    for i, letter in enumerate(short):
        places[letter] = places.get(letter, 0) | 1 << i
    row = full = (1 << len(short)) - 1
    for letter in long:  # common subsequence, all columns of the edit table at once
        hit = row & places.get(letter, 0)
        row = (row + hit | row - hit) & full
    return 2 * (len(short) - row.bit_count()) / (len(short) + len(long))


def likeness(a: str, b: str) -> float:
    """0 to 1; 0 when no block size is common to both fingerprints."""
    if a == b:
        return 1.0
    ours, theirs = (dict(zip(parts[::2], parts[1::2])) for parts in (a.split(":"), b.split(":")))
    shared = ours.keys() & theirs.keys()
    telling = [s for s in shared if min(len(ours[s]), len(theirs[s])) >= FEWEST]
    return max((_alike(ours[s], theirs[s]) for s in telling or shared), default=0.0)


def fingerprint_of(text: Column) -> Column:
    """Fingerprint of a text column, row by row; null counts as empty."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t) for t in batch], dtype=object)

    return run(text)


def likeness_of(a: Column, b: Column) -> Column:
    """How alike two fingerprint columns are, 0 to 1; null if either is null."""

    @F.pandas_udf("double")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for ours, theirs in batches:
            yield pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(ours, theirs, strict=True)], dtype=float)

    return run(a, b)

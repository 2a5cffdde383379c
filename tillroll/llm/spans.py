"""Regular-expression matches with their positions, as Spark column expressions.

Positions count code points from 0, ends are exclusive.  A pattern must not
match the empty string.  Cutting the text at the matches and extracting them
gives gaps and hits in turn, so one pass over their lengths yields positions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array combined with all before it, such as running sums.

    ``combine`` gets a null for what comes before the first element.
    Every turn combines elements twice as far apart, so ``n`` elements take
    ``n log n`` steps; appending to a growing array would take ``n * n``.
    """

    def turn(acc: Column, k: Column) -> Column:
        def reach(x: Column, i: Column) -> Column:
            return combine(F.get(acc, i - F.call_function("shiftleft", F.lit(1), k)), x)

        return F.transform(acc, reach)

    turns = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    return F.aggregate(F.slice(F.sequence(F.lit(0), F.lit(31)), F.lit(1), turns), values, turn)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def find(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None, words: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text``, in order.

    ``keep`` tells from a match's value whether it stays; a dropped match is not
    tried again from a later start.  ``before`` holds the last ``words`` words, or as many
    as there are, between the previous match and this one, with single spaces.
    Null text has none.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
    )

    def length(piece: Column) -> Column:
        return F.char_length(piece["gap"]) + F.coalesce(F.char_length(piece["hit"]), F.lit(0))

    def spans(pieces: Column, ends: Column) -> Column:
        def span(piece: Column, end: Column) -> Column:
            gap = F.trim(F.regexp_replace(piece["gap"], r"\s+", " "))
            before = F.when(piece["hit"].isNotNull(), F.substring_index(gap, " ", -words)) if words else F.lit(None).cast("string")
            return F.struct(
                (end - F.char_length(piece["hit"])).alias("start"), end.alias("end"),
                piece["hit"].alias("value"), before.alias("before"))

        def good(s: Column) -> Column:
            return s["value"].isNotNull() if keep is None else s["value"].isNotNull() & keep(s["value"])

        return F.filter(F.zip_with(pieces, ends, span), good)

    found = bind(pieces, lambda p: spans(p, running(F.transform(p, length), lambda a, b: F.coalesce(a, F.lit(0)) + b)))
    return F.when(text.rlike(pattern), found).otherwise(no_spans())


def labelled(kind: str, spans: Column) -> Column:
    """Spans as sortable structs ``(start, end, kind)``."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each labelled span, comma-joined in array order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

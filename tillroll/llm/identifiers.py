"""Personal identifiers in text: fixed expressions, then patterns learnt from their surroundings.

The fixed expressions find e-mail addresses, IP addresses, card numbers and
phone numbers.  These seed a bootstrap: the two words before a seed form a
lexical pattern, and every other token with a digit is a candidate instance of
the pattern before it.  Patterns and instances make a graph whose scores are
computed in turns:

* a pattern scores, per kind, the mean confidence of the distinct values it introduces;
* a value not yet known is trusted as much as the patterns that introduce it,
  combined as independent evidence.

Values trusted above a threshold at the end become spans too.  Everything runs
as Spark column expressions and joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import spans as S
from tillroll.llm.storage import stored


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    last_first = F.reverse(digits)

    def weight(i: Column) -> Column:
        d = F.substring(last_first, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.char_length(digits))
    return F.aggregate(F.transform(places, weight), F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_card(value: Column) -> Column:
    return F.char_length(_digits(value)).between(13, 19) & passes_luhn(_digits(value))


def _is_phone(value: Column) -> Column:
    return F.char_length(_digits(value)).between(9, 15)


def _is_ip(value: Column) -> Column:
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^(?:{part}\.){{3}}{part}$")


#: Kind, expression, check of a match.  The expressions never give back what a
#: greedy part has taken and start only where a run of characters starts, so
#: long runs without a match cost linear time.
SEEDS = (
    ("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)
KINDS = tuple(kind for kind, _, _ in SEEDS)

#: A token with a digit, without the punctuation around it.
CANDIDATE = r"(?<![^\s(\[<\"':=])[A-Za-z+]*+[0-9](?:[._/@+-]?[A-Za-z0-9])*+"
#: Words before a match that make its pattern.
PATTERN_WORDS = 2


@dataclass(frozen=True)
class Bootstrap:
    """Turns of scoring, distinct seed values a pattern needs, trust a value needs, its fewest digits."""

    turns: int = 3
    support: int = 3
    trust: float = 0.8
    min_digits: int = 4


def _pattern_before(span: Column) -> Column:
    """The words before a match, in lower case; empty when there are fewer."""
    enough = F.substring_index(span["before"], " ", PATTERN_WORDS - 1) != span["before"]
    return F.when(enough, F.lower(span["before"])).otherwise("")


def mentions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document its seed spans by kind and its other candidates; texts are read once."""
    text = F.col(text_col)
    found = docs.select(
        F.col(id_col).alias("id"),
        F.struct(*[S.find(text, p, keep, PATTERN_WORDS).alias(k) for k, p, keep in SEEDS]).alias("seeds"),
        S.find(text, CANDIDATE, None, PATTERN_WORDS).alias("others"),
    )

    def slim(kind: str | None):
        return lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).cast("string").alias("kind"),
            s["value"].alias("value"), _pattern_before(s).alias("pattern"))

    seeds = F.flatten(F.array(*[F.transform(F.col(f"seeds.{k}"), slim(k)) for k in KINDS]))
    others = F.filter(F.transform("others", slim(None)), lambda s: s["pattern"] != "")
    return stored(found.select("id", seeds.alias("seeds"), others.alias("others"))
                  .withColumn("row", F.monotonically_increasing_id()))


def trusted_values(found: DataFrame, how: Bootstrap) -> DataFrame:
    """``(pattern, value, kind)`` of unseen identifiers after the last turn of scoring."""
    seeds = found.select(F.explode("seeds").alias("s")).select("s.pattern", "s.value", "s.kind").distinct()
    support = F.count("*")
    known = seeds.where("pattern != ''").groupBy("pattern", "kind").agg(support.alias("n")).where(F.col("n") >= how.support)
    known = stored(known.select("pattern").distinct())
    others = found.select(F.explode("others").alias("s")).select("s.pattern", "s.value")
    others = others.where(F.char_length(_digits(F.col("value"))) >= how.min_digits).distinct()
    seed_edges = seeds.join(known, "pattern", "left_semi")
    edges = stored(
        others.join(known, "pattern", "left_semi")
        .join(seeds.select("value").distinct(), "value", "left_anti")
        .select("pattern", "value")
    )
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("unknown"))
    seen = seed_edges.groupBy("pattern").agg(F.count_distinct("value").alias("seen"))
    sure = seed_edges.groupBy("pattern", "kind").agg(F.count_distinct("value").cast("double").alias("sure"))
    base = stored(
        sure.join(seen, "pattern").join(sizes, "pattern", "left").withColumn("all", F.col("seen") + F.coalesce("unknown", F.lit(0)))
    )
    scores = base.select("pattern", "kind", (F.col("sure") / F.col("all")).alias("score"))
    for turn in range(how.turns):
        doubt = F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9))))
        values = edges.join(scores, "pattern").groupBy("value", "kind").agg((1 - F.exp(doubt)).alias("trust"))
        values = stored(values)
        if turn == how.turns - 1:
            break
        gained = edges.join(values, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("gained"))
        scores = base.join(gained, ["pattern", "kind"], "left").select(
            "pattern", "kind", ((F.col("sure") + F.coalesce("gained", F.lit(0.0))) / F.col("all")).alias("score"))
    best = values.groupBy("value").agg(F.max(F.struct("trust", "kind")).alias("b")).where(F.col("b.trust") >= how.trust)
    return edges.join(best, "value").select("pattern", "value", F.col("b.kind").alias("kind"))


def find_identifiers(docs: DataFrame, how: Bootstrap = Bootstrap(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, seeds, spans)`` per document: fixed matches, and these with the learnt ones.

    Both are arrays of ``(rank of kind, start, end, kind)`` in order.  A learnt
    span never overlaps a fixed one.  Null and empty texts have none; every row
    of a repeated id is reported by itself.
    """
    found = mentions(docs, id_col, text_col)
    rank = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")
    shape = lambda s: F.struct(rank(s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    seeds = F.array_sort(F.transform("seeds", shape))
    hits = found.select("row", "seeds", F.explode("others").alias("s")).join(
        trusted_values(found, how).select(F.col("pattern").alias("p"), F.col("value").alias("v"), F.col("kind").alias("k")),
        (F.col("s.pattern") == F.col("p")) & (F.col("s.value") == F.col("v")))
    apart = ~F.exists("seeds", lambda b: (b["start"] < F.col("s.end")) & (b["end"] > F.col("s.start")))
    learnt = hits.where(apart).groupBy("row").agg(F.collect_list(
        F.struct(rank(F.col("k")).alias("rank"), F.col("s.start").alias("start"), F.col("s.end").alias("end"), F.col("k").alias("kind"))
    ).alias("learnt"))
    both = F.when(F.col("learnt").isNull(), F.col("fixed")).otherwise(F.array_sort(F.concat("fixed", "learnt")))
    return (
        found.select("row", "id", seeds.alias("fixed")).join(learnt, "row", "left")
        .select("id", F.col("fixed").alias("seeds"), both.alias("spans"))
    )


def identifier_report(docs: DataFrame, how: Bootstrap = Bootstrap(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts and a digest of the fixed matches, and all spans as text."""
    count = lambda kind: F.size(F.filter("seeds", lambda s: s["kind"] == kind)).cast("long")
    return find_identifiers(docs, how, id_col, text_col).select(
        F.col("id").alias(id_col),
        *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(S.joined(F.col("seeds")), 256).alias("base_sha256"),
        S.joined(F.col("spans")).alias("spans"),
    )

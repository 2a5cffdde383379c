"""Secret scanning through a trigram index.

Each rule is a regular expression.  From its syntax tree follows a Boolean
trigram query: for every stretch of literal text that a match must contain, one
of the possible strings, hence all trigrams of that string.  The index holds a
posting (trigram, document) for every trigram that some rule asks for; the
postings of a document are intersected and only documents that satisfy a rule's
query are searched with its expression.  A rule without mandatory trigrams
searches every document.

Candidates go to the texts, not the texts to the candidates: ids are hashed into
a table of bits whose size is fixed, and every task gets that table.  Documents
that share a bit with a candidate are searched in vain, which changes no result.

Everything runs as Spark column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as C
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import spans as S

#: Most strings that one literal stretch may stand for; beyond it the stretch gives no trigrams.
MAX_STRINGS = 64
#: Words of 64 bits that mark the candidates of every rule; the marks sent to all tasks have at most so many rows.
MARK_WORDS = 1 << 20


@dataclass(frozen=True)
class Rule:
    """A secret's kind and expression; ``value_group`` has at least ``min_value`` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    min_value: int = 0

    def keep(self, match: Column) -> Column:
        if not self.min_value:
            return F.lit(True)
        return F.char_length(F.regexp_extract(match, self.pattern, self.value_group)) >= self.min_value


#: ``access`` and ``hex`` state their least length in the expression: runs of one
#: class match as a whole, so this drops the same matches as a later check.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}"),
)

#: Widely published shapes of keys and tokens.
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("bearer", r"(?i:authorization: bearer) [A-Za-z0-9._~+/-]{16,}"),
)

Strings = frozenset[str]


def literal_stretches(pattern: str) -> list[Strings]:
    """For each stretch of literal text in every match: the strings it may be, in lower case."""
    done: list[Strings] = []

    def exact(nodes) -> Strings | None:
        """All strings that ``nodes`` match, or None if they are not a short list."""
        out: Strings = frozenset({""})
        for node in nodes:
            one = strings(node)
            if one is None or len(out) * len(one) > MAX_STRINGS:
                return None
            out = frozenset(a + b for a, b in product(out, one))
        return out

    def strings(node) -> Strings | None:
        op, arg = node
        if op is C.LITERAL:
            return frozenset({chr(arg).lower()})
        if op is C.SUBPATTERN:
            return exact(arg[-1])
        if op is C.BRANCH:
            each = [exact(branch) for branch in arg[1]]
            return None if None in each else frozenset().union(*each)
        if op is C.MAX_REPEAT and arg[1] == 1:
            inner = exact(arg[2])
            return None if inner is None else inner | {""} if arg[0] == 0 else inner
        if op in (C.ASSERT, C.ASSERT_NOT, C.AT):
            return frozenset({""})
        return None

    def walk(nodes) -> None:
        run: Strings = frozenset({""})
        for node in nodes:
            one = strings(node)
            if one is not None and len(run) * len(one) <= MAX_STRINGS:
                run = frozenset(a + b for a, b in product(run, one))
                continue
            done.append(run)
            run = one or frozenset({""})
            if one is None and node[0] is C.SUBPATTERN:
                walk(node[1][-1])
        done.append(run)

    walk(_parser.parse(pattern))
    return done


def trigram_query(pattern: str) -> list[list[Strings]]:
    """All of these must hold; each holds if all trigrams of one of its sets occur."""
    query = []
    for stretch in literal_stretches(pattern):
        if min(map(len, stretch)) >= 3:
            query.append(sorted((frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in stretch), key=sorted))
    return query


def _holds(query: list[list[Strings]], present: Column) -> Column:
    has_all = lambda grams: reduce(Column.__and__, [F.array_contains(present, g) for g in sorted(grams)])
    return reduce(Column.__and__, [reduce(Column.__or__, map(has_all, one)) for one in query])


def postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Inverted index ``(trigram, id)`` of the given lower-case trigrams over whole texts."""
    rows = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col)).alias("low"))
    present = F.array_compact(F.array(*[F.when(F.col("low").contains(t), F.lit(t)) for t in trigrams]))
    return rows.select(F.explode(present).alias("trigram"), "id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, kinds)``: the indexed rules whose trigram query a document satisfies."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({g for q in queries.values() for one in q for grams in one for g in grams})
    index = postings(docs, trigrams, id_col, text_col)
    lists = index.groupBy("id").agg(F.collect_set("trigram").alias("present"))
    kinds = F.array_compact(F.array(*[F.when(_holds(q, F.col("present")), F.lit(k)) for k, q in queries.items()]))
    return lists.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _word_and_bit(key: Column) -> tuple[Column, Column]:
    """Where a document's mark is; null ids have one too."""
    spread = F.xxhash64(key)
    return F.pmod(F.shiftright(spread, 6), F.lit(MARK_WORDS)), F.pmod(spread, F.lit(64)).cast("int")


def marks(found: DataFrame, kinds: list[str]) -> DataFrame:
    """``candidates`` as at most ``MARK_WORDS`` rows ``(word, <kind>...)`` with one bit per hashed id."""
    word, bit = _word_and_bit(F.col("id"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    each = [F.bit_or(F.when(F.array_contains("kinds", k), one).otherwise(F.lit(0).cast("long"))).alias(k) for k in kinds]
    return found.groupBy(word.alias("word")).agg(*each)


def scan(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + EXTRA_RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document once, as ``row`` (its columns) and one array of spans per rule in ``found``.

    Null and empty texts have no spans.  Rows that share an id, or have none,
    are searched for the rules that any of them may match, so each still gets
    exactly its own spans.  No text is shuffled.
    """
    indexed = [r.kind for r in rules if trigram_query(r.pattern)]
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    word, bit = _word_and_bit(F.col(f"row.{id_col}"))
    if indexed:
        side = marks(candidates(docs, rules, id_col, text_col), indexed)
        rows = rows.withColumn("word", word).join(F.broadcast(side), "word", "left")
    text = F.col(f"row.{text_col}")
    found = [
        (F.when(F.getbit(r.kind, bit) == 1, S.find(text, r.pattern, r.keep)).otherwise(S.no_spans())
         if r.kind in indexed else S.find(text, r.pattern, r.keep)).alias(r.kind)
        for r in rules
    ]
    return rows.select("row", F.struct(*found).alias("found"))


def in_order(found: Column, rules: tuple[Rule, ...]) -> Column:
    """Spans of several rules as one array by start, then by the rules' order."""

    def ranked(rank: int, kind: str) -> Column:
        return F.transform(found[kind], lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    every = F.flatten(F.array(*[ranked(i, r.kind) for i, r in enumerate(rules)]))
    return F.array_sort(every)


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts and a digest of the base rules' spans, and all spans as text."""
    base = S.joined(in_order(F.col("found"), BASE_RULES))
    return scan(docs, id_col=id_col, text_col=text_col).select(
        F.col(f"row.{id_col}").alias(id_col),
        *[F.size(f"found.{r.kind}").cast("long").alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(base, 256).alias("base_sha256"),
        S.joined(in_order(F.col("found"), BASE_RULES + EXTRA_RULES)).alias("spans"),
    )


def _without(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with its ``spans``, which are in order of their starts, replaced by ``mark``.

    The text is cut with four bytes to a character, so a cut far into it costs
    no more than one at its start, and time grows with the text and the number of spans.
    """
    start_mark = F.unhex(F.lit("0000FEFF"))

    def cuts(wide: Column, reached: Column) -> Column:
        def before(i: Column) -> Column:
            return F.coalesce(F.get(reached, i - 1), F.lit(0))

        def piece(at: Column, length: Column) -> Column:
            return F.decode(F.concat(start_mark, F.substring(wide, 4 * at + 1, 4 * length)), "UTF-32")

        gaps = F.transform(spans, lambda s, i: F.struct(before(i).alias("at"), (s["start"] - before(i)).alias("length")))
        rest = F.struct(F.element_at(reached, -1).alias("at"), F.char_length(text).alias("length"))
        return F.transform(F.concat(F.filter(gaps, lambda g: g["length"] >= 0), F.array(rest)), lambda g: piece(g["at"], g["length"]))

    ends = S.running(F.transform(spans, lambda s: s["end"]), F.greatest)
    whole = F.struct(F.encode(text, "UTF-32").alias("wide"), ends.alias("reached"))
    return F.array_join(S.bind(whole, lambda w: cuts(w["wide"], w["reached"])), mark)


def redact(docs: DataFrame, mark: str = "[secret]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by ``mark``.

    Overlapping secrets become one mark.  An ``n_chars`` column follows the new text.
    """
    text = F.col(f"row.{text_col}")
    spans = in_order(F.col("found"), BASE_RULES + EXTRA_RULES)
    clean = F.when(F.size(spans) > 0, S.bind(spans, lambda found: _without(text, found, mark))).otherwise(text)
    out = scan(docs, id_col=id_col, text_col=text_col).select("row", clean.alias("clean"))
    new = {text_col: F.col("clean")}
    if "n_chars" in docs.columns:
        changed = ~F.col("clean").eqNullSafe(text)
        new["n_chars"] = F.when(changed, F.char_length("clean").cast("long")).otherwise(F.col("row.n_chars"))
    return out.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])

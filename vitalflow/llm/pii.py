"""Personal data in text: fixed patterns plus spans accepted by weak supervision.

Four kinds are found by fixed patterns (``BASE``) and always reported.  Looser
candidate patterns (``CANDIDATES``) also match data written in other ways.  For
each candidate three labelers vote: a stricter pattern, a gazetteer of known
prefixes, endings and names, and the words before it.  Nobody labels spans by
hand; expectation-maximisation over how often the votes agree estimates each
labeler's reliability and so the probability that a candidate is real.  A
logistic span classifier is trained on these probabilities and decides.

Texts are scanned with Spark SQL functions only.  What reaches the driver is the
count of each combination of votes, at most 16 per kind.  Missing texts count
as empty; positions are code points with the end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

# A run of name characters is tried once, at its start or where the last match ended; quantifiers
# with a second plus never give characters back.  Both only save time.
_NAME = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
#: Fixed patterns by kind.
BASE = {
    "email": _NAME + r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: By kind: candidates, and what the three labelers look for (the third in the words before a candidate).
CANDIDATES = {
    "email": (_NAME + r"\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)*+",
              r"^[^@]+(?:@|at[\])]).*(?:\.|dot[\])]\x20?)[A-Za-z]{2,}$",
              r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu)$",
              r"(?i)(?:mail|contact|write|reach|from|to)\W*$"),
    "ip": (r"(?:\G|(?<![0-9a-fA-F:]))[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{0,4}){3,7}",
           r"^(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}$|::",
           r"(?i)^(?:2[0-9a-f]{3}|fe80|fc|fd)",
           r"(?i)(?:\bip|address|host|server|ping)\W*$"),
    "phone": (r"(?<![0-9+(])[(0-9][0-9]{2,4}[)]?[\x20.-]{1,2}[0-9]{2,4}(?:[\x20.-][0-9]{2,5}){1,3}(?![0-9])",
              r"^\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$|^0[0-9]",
              r"^\(?(?:0[0-9]|20[1-9]|21[0-9]|30[1-9]|31[0-9]|41[0-9]|51[0-9]|61[0-9]|71[0-9]|80[0-9]|888)",
              r"(?i)(?:tel|phone|call|fax|mobile|cell)\W*$"),
    "secret": (r"(?i)\b(?:password|passwd|token|secret|api[_-]?key)\b[\x20\"']{0,2}[=:][\x20\"']{0,2}[^\s\"']{6,}|\bAKIA[0-9A-Z]{12,}",
               r"(?=.*[0-9])(?=.*[A-Za-z])[0-9A-Za-z+/_-]{12,}$",
               r"(?:password|token|key|AKIA)",
               r"(?i)(?:login|credential|export|config|use|set)\W*$"),
}
#: Characters before a candidate that the third labeler reads, and passes of the two estimations.
CONTEXT = 24
PASSES = 60
#: Matches that are worked on together, so that texts with very many take no longer for each.
CHUNK = 128


def _chunks(items: Column) -> Column:
    """``items`` in arrays of ``CHUNK``; at least one, which may be empty."""

    def cut(whole: Column) -> Column:
        last = F.floor(F.greatest(F.size(whole) - 1, F.lit(0)) / CHUNK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(whole, k * CHUNK + 1, CHUNK))

    # the array around the items has them computed once, not for every chunk
    return F.flatten(F.transform(F.array(items), cut))


def _scan(items: Column, state: Column, step: Callable[[Column, Column], Column],
          result: Callable[[Column, Column], Column]) -> Column:
    """``result(item, state)`` for each item in order; ``step(state, item)`` gives the whole number that is the next state.

    Spark copies what an aggregate has collected at every item, so only the states
    of one chunk are collected at a time, and one for each chunk.
    """

    def begun(part: Column, at: Column) -> Column:
        return F.slice(F.aggregate(part, F.array(at), lambda done, x: F.concat(
            done, F.array(step(F.element_at(done, -1), x)))), F.lit(1), F.size(part))

    def run(chunks: Column) -> Column:
        ends = F.aggregate(chunks, F.array(state), lambda done, part: F.concat(
            done, F.array(F.aggregate(part, F.element_at(done, -1), step))))
        return F.flatten(F.zip_with(chunks, F.slice(ends, F.lit(1), F.size(chunks)), lambda part, at: F.zip_with(
            part, begun(part, at), result)))

    return F.flatten(F.transform(F.array(_chunks(items)), run))


def _beside(text: Column, spans: Column, result: Callable[[Column, Column, Column], Column]) -> Column:
    """``result(piece, at, span)`` for each of the ordered ``spans``.

    ``piece`` is the part of ``text`` around the span's chunk, from position ``at``
    on; finding a position in it does not mean reading the whole text.
    """

    def near(part: Column) -> Column:
        at = F.greatest(F.coalesce(F.get(part, F.lit(0))["from"], F.lit(0)) - CONTEXT, F.lit(0))
        end = F.coalesce(F.get(part, F.size(part) - 1)["end"], F.lit(0)) + 1
        return F.struct(part.alias("spans"), at.alias("at"), F.substring(text, at + 1, end - at).alias("piece"))

    return F.flatten(F.transform(F.transform(_chunks(spans), near), lambda c: F.transform(
        c["spans"], lambda x: result(c["piece"], c["at"], x))))


def _positions(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of ``from, start, end, value``; ``from`` equals ``start``."""
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(at: Column, x: Column) -> Column:
        return at + F.length(x["gap"]) + F.coalesce(F.length(x["value"]), F.lit(0))

    def match(x: Column, at: Column) -> Column:
        start = at + F.length(x["gap"])
        return F.struct(start.alias("from"), start.alias("start"), (start + F.length(x["value"])).alias("end"), x["value"].alias("value"))

    found = F.filter(_scan(steps, F.lit(0), step, match), lambda x: x["value"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(
        F.array().cast("array<struct<from:int,start:int,end:int,value:string>>"))


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of a fixed pattern is one of its ``kind``."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _span(kind: str, x: Column, *more: Column) -> Column:
    return F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), x["end"].alias("end"),
                    F.lit(kind).alias("kind"), *more)


def _base(text: Column) -> Column:
    """All spans of the fixed patterns, by start and kind."""

    def found(kind: str) -> Column:
        valid = F.filter(_positions(text, BASE[kind]), lambda x: _valid(kind, x["value"]))
        return F.transform(valid, lambda x: _span(kind, x))

    return F.array_sort(F.concat(*map(found, BASE)))


def _voted(text: Column) -> Column:
    """All candidates with the labelers' votes and whether they stand free of other letters and digits."""

    def votes(kind: str, piece: Column, at: Column, x: Column) -> Column:
        _, strict, gazetteer, cue = CANDIDATES[kind]
        before = F.substring(piece, F.greatest(x["start"] - CONTEXT, F.lit(0)) - at + 1, F.least(x["start"], F.lit(CONTEXT)))
        after = F.substring(piece, x["end"] - at + 1, F.lit(1))
        return _span(kind, x, x["value"].rlike(strict).alias("shape"), x["value"].rlike(gazetteer).alias("known"),
                     before.rlike(cue).alias("cue"), (~after.rlike("[0-9A-Za-z]")).alias("free"))

    def found(kind: str) -> Column:
        return _beside(text, _positions(text, CANDIDATES[kind][0]), lambda piece, at, x: votes(kind, piece, at, x))

    return F.concat(*map(found, CANDIDATES))


VOTES = ("shape", "known", "cue")


def reliabilities(counts: dict[tuple, int]) -> dict[tuple, float]:
    """Probability that candidates with given votes are real, from the counts of votes of one kind.

    Labelers are taken to err independently.  Starting from the share of votes
    in favour, each pass re-estimates how often every labeler is right on real
    and on other candidates, then the probabilities that follow from that.
    """
    real = {votes: (sum(votes) + 0.5) / (len(votes) + 1) for votes in counts}
    for _ in range(PASSES):
        yes = sum(n * real[v] for v, n in counts.items()) + 1
        no = sum(n * (1 - real[v]) for v, n in counts.items()) + 1
        right = [((sum(n * real[v] for v, n in counts.items() if v[k]) + 1.5) / (yes + 1),
                  (sum(n * (1 - real[v]) for v, n in counts.items() if v[k]) + 0.5) / (no + 1))
                 for k in range(len(VOTES))]
        for votes in counts:
            a, b = yes, no
            for vote, (hit, false) in zip(votes, right):
                a *= hit if vote else 1 - hit
                b *= false if vote else 1 - false
            real[votes] = a / (a + b)
    return real


def train(docs: DataFrame, text_col: str = "text") -> dict[str, list[float]]:
    """Weights of the span classifier by kind: a constant, one for each vote, one for standing free."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = docs.where(text.rlike("[0-9@=:]|[\\[(]at[\\])]|(?i:AKIA)")).select(F.explode(_voted(text)).alias("s"))
    seen = spans.groupBy("s.kind", *(f"s.{v}" for v in VOTES), "s.free").count().collect()
    weights = {}
    for kind in CANDIDATES:
        rows = [(tuple(map(int, r[1:4])), int(r.free), r["count"]) for r in seen if r.kind == kind]
        counts = {v: sum(n for w, _, n in rows if w == v) for v in product((0, 1), repeat=len(VOTES))}
        real = reliabilities(counts)
        w = [0.0] * (len(VOTES) + 2)
        total = sum(n for *_, n in rows) or 1
        for _ in range(20 * PASSES):
            slope = [1e-3 * x for x in w]
            for votes, free, n in rows:
                x = (1, *votes, free)
                error = 1 / (1 + math.exp(-sum(map(float.__mul__, w, map(float, x))))) - real[votes] * free
                slope = [g + n / total * error * v for g, v in zip(slope, x)]
            w = [a - g for a, g in zip(w, slope)]
        weights[kind] = w
    return weights


def _accepted(candidates: Column, base: Column, weights: dict[str, list[float]]) -> Column:
    """Candidates that the classifier takes for real and that touch no span of the fixed patterns."""

    def real(x: Column) -> Column:
        total = F.lit(0.0)
        for kind, (constant, *rest) in weights.items():
            value = F.lit(constant)
            for name, weight in zip((*VOTES, "free"), rest):
                value = value + F.when(x[name], weight).otherwise(0.0)
            total = F.when(x["kind"] == kind, value).otherwise(total)
        return total > 0

    def marked(spans: Column, new: bool) -> Column:
        return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end"),
                                                     x["kind"].alias("kind"), F.lit(new).alias("new")))

    # a candidate is free if no earlier span ends after its start, and no later one starts before its end
    spans = F.array_sort(F.concat(marked(base, False), marked(F.filter(candidates, real), True)))
    free = _scan(spans, F.lit(0), lambda end, x: F.when(x["new"], end).otherwise(F.greatest(end, x["end"])),
                 lambda x, end: F.when(~x["new"] | (x["start"] >= end), x))
    free = F.reverse(F.filter(free, lambda x: x.isNotNull()))
    free = _scan(free, F.lit(2**31 - 1), lambda start, x: F.when(x["new"], start).otherwise(x["start"]),
                 lambda x, start: F.when(x["new"] & (x["end"] <= start), x))
    free = F.filter(free, lambda x: x.isNotNull())
    return F.transform(free, lambda x: F.struct(x["start"], x["rank"], x["end"], x["kind"]))


def find(docs: DataFrame, weights: dict[str, list[float]], text_col: str = "text") -> DataFrame:
    """``docs`` in a struct ``row`` with ``base`` and ``spans``: arrays of ``start, rank, end, kind``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    maybe = text.rlike("[0-9@=:]|[\\[(]at[\\])]|(?i:AKIA)")
    kept = "array<struct<start:int,rank:int,end:int,kind:string>>"
    voted = "array<struct<start:int,rank:int,end:int,kind:string,shape:boolean,known:boolean,cue:boolean,free:boolean>>"
    found = docs.select(F.struct("*").alias("row"),
                        F.when(maybe, _base(text)).otherwise(F.array()).cast(kept).alias("base"),
                        F.when(maybe, _voted(text)).otherwise(F.array()).cast(voted).alias("candidates"))
    more = _accepted(F.col("candidates"), F.col("base"), weights).cast(kept)
    return found.select("row", "base", F.array_sort(F.concat("base", more)).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, counts by fixed kind, a digest of those spans, and all spans."""
    found = find(docs.select(id_col, text_col), train(docs, text_col), text_col)

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("row")[id_col].alias(id_col), *map(number, BASE),
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[EMAIL]``; null texts stay null.

    ``length_col`` names a column that holds the length of the text, to be kept true.
    """
    found = find(docs, train(docs, text_col), text_col)
    text = F.col("row")[text_col]
    def follows(s: Column, at: Column) -> Column:
        """The span with the end of those before it; null if they overlap."""
        return F.when(s["start"] >= at, F.struct(at.alias("from"), s["start"].alias("start"), s["end"].alias("end"),
                                                 s["kind"].alias("kind")))

    def part(piece: Column, at: Column, s: Column) -> Column:
        clean = F.substring(piece, s["from"] - at + 1, s["start"] - s["from"])
        return F.concat(clean, F.lit("["), F.upper(s["kind"]), F.lit("]"))

    apart = F.filter(_scan(F.col("spans"), F.lit(0), lambda at, s: F.greatest(at, s["end"]), follows), lambda s: s.isNotNull())
    rest = F.substring(text, F.array_max(F.transform("spans", lambda s: s["end"])) + 1, F.length(text))
    scrubbed = F.when(F.size("spans") == 0, text).otherwise(F.concat(F.array_join(_beside(text, apart, part), ""), rest))
    out = found.select("row", scrubbed.alias("scrubbed"))
    new = {text_col: F.col("scrubbed")}
    if length_col in docs.columns:
        new[length_col] = F.length("scrubbed").cast(docs.schema[length_col].dataType)
    return out.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))

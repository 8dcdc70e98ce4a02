"""Finding personal data and secrets by weak supervision, in DataFrame functions only.

Patterns propose spans. Several labelers then vote on each: checks of its form, word lists
(gazetteers) and the words around it. Expectation-maximisation over the vote patterns of
all documents estimates how reliable each labeler is, and its beliefs train a logistic
classifier that makes the final decision from the votes and the shape of the span. Spans
that satisfy the fixed rules for emails, addresses, cards and phone numbers always stay;
looser spellings of these kinds stay if the classifier accepts them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import with_fields

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]

# Leftmost, longest spans of each kind. A run that cannot start a span is entered only at its
# first character (or where the last span ended), and loops never back up: long runs stay linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+",
}
# Other spellings: written-out or non-ASCII emails, IPv6 and bracketed dots, short or oddly spaced cards,
# phone numbers without a plus; also what breaks the fixed rule of its kind. The labelers judge them.
LOOSE = {
    "email": r"(?i)(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++(?:@|\x20?[\[(]at[\])]\x20?|\x20at\x20(?=[\p{L}\p{N}-]++\x20dot\x20))"
             r"[\p{L}\p{N}-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)[\p{L}\p{N}-]++)*+",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:(?:\.|\[\.\]|\(\.\))[0-9]++){3}"
          r"|(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9])[0-9](?:[\x20./-]{0,2}[0-9]){11,18}(?![0-9])",
    "phone": r"(?<![\p{L}0-9+])(?:\+[0-9]|\(?[0-9])(?:[\x20()./-]{0,3}[0-9]){5,}+(?![\p{L}0-9])",
}
# Parts that every text with such a span has, and that are found faster.
LOOSE_HINTS = {
    "email": r"@|[\[(][Aa][Tt][\])]|\x20[Dd][Oo][Tt]\x20",
    "ip": r":[0-9A-Fa-f]{0,4}:|[0-9](?:\.|\[\.\]|\(\.\))[0-9]",
    "card": r"[0-9](?:[\x20./-]{0,2}[0-9]){11}",
    "phone": r"[0-9](?:[\x20()./-]{0,3}[0-9]){5}",
}
HINTS = {"email": "@", "ip": ".", "phone": "+"}  # text without the character holds no such span

# Gazetteers and context words of each kind.
LISTS = {
    "email": r"(?i)\.(com|org|net|edu|gov|io|de|fr|es|uk|eu|info)$",
    "ip": r"(?i)^(?!0|127\.|255\.)[0-9]+\.|^([23][0-9a-f]{3}|fe80|f[cd][0-9a-f]{2}):",
    "card": r"^(3[4-7]|4|5[1-5]|2[2-7]|6)",
    "phone": r"^\+(1|7|2[0-9]|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1-6]|9[0-8])"
             r"|^\(?0[1-9]|^(1[\x20.-])?\(?[2-9][0-9]{2}\)?[\x20.-]{0,2}[0-9]{3}[\x20.-]?[0-9]{4}$",
    "secret": r"^(AKIA|ASIA|ghp_|gho_|sk_|pk_|xox|AIza|eyJ|glpat)",
}
CONTEXT = {
    "email": r"(?i)(mail|contact|write|reach|from|to)\W*$",
    "ip": r"(?i)(ip|host|address|server|client|from)\W*$",
    "card": r"(?i)(card|visa|master|amex|payment|pay)\W*$",
    "phone": r"(?i)(tel|phone|call|mobile|fax|cell)\W*$",
    "secret": r"(?i)(password|passwd|pwd|token|secret|api_?key|access_?key|credential)\W*$",
}
FORMS = {"secret": r"^([A-Z0-9]{20}|[0-9a-f]{18,}|[A-Za-z0-9+/_-]{32,})$"}
VOTES = 4  # form, list, context, assignment; each -1, 0 or 1
SHAPES = 3
BLOCK = 4_096  # code points of text that redaction looks through to find a place


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array, its values up to there combined (sums, largest or smallest values).

    Every round doubles how far back each place reaches. A fold would copy its growing result at every value.
    """
    def doubled(held: Column) -> Column:
        steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(held))
        return F.aggregate(steps, held, lambda done, step: F.transform(done, lambda v, i: F.when(
            i >= step, combine(v, F.get(done, i - step))).otherwise(v)))

    return _named(values, doubled)


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    def value(d: Column, i: Column) -> Column:
        doubled = d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    each = F.transform(F.split(F.reverse(digits), "(?!$)"), value)
    return F.aggregate(each, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _holds(kind: str, span: Column) -> Column:
    """Whether a span satisfies the fixed rule of its kind."""
    digits = F.regexp_replace(span, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return span.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return span.rlike(FORMS[kind])


def _plain(kind: str, span: Column) -> Column:
    """A loosely written span in the usual spelling of its kind."""
    if kind == "email":
        at = F.regexp_replace(span, r"(?i)\x20?[\[(]at[\])]\x20?|\x20at\x20", "@")
        return F.regexp_replace(at, r"(?i)\x20?[\[(]dot[\])]\x20?|\x20dot\x20", ".")
    return F.regexp_replace(span, r"[\[\]()]", "") if kind == "ip" else span


def _form(kind: str, span: Column) -> Column:
    """The vote of a loose span's form: 1 well formed, 0 undecided, -1 not of its kind."""
    digits = F.regexp_replace(span, "[^0-9]", "")
    if kind == "email":
        return _vote(span.rlike(r"^[^@]+@[^@]+\.\p{L}{2,}$"), -1)
    if kind == "ip":
        full = span.rlike("^([0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}$")
        short = span.rlike("^(?!.*::.*::)(?!.*:::)(?=.*::)(?=.*[0-9])[0-9A-Fa-f]{1,4}:[0-9A-Fa-f:]*$")
        return _vote(_holds(kind, span) | full | short, -1)
    if kind == "card":
        return _vote(_luhn(digits), -1)
    date = (r"^([0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}"
            r"|(1[0-9]|20)[0-9]{2}\x20?[/-]\x20?(1[0-9]|20)[0-9]{2})\b")
    other = ~F.length(digits).between(7, 15) | span.rlike(date) | span.rlike(r"^[0-9]+(\.[0-9]+){3}$")
    return F.when(other, -1).otherwise(_vote(span.rlike(r"^\(?0[0-9]+[^0-9]|[+()-]"), 0))


def _vote(yes: Column, otherwise: int) -> Column:
    return F.when(yes, 1).otherwise(otherwise)


def _candidate(kind: str, start: Column, span: Column, before: Column, loose: bool) -> Column:
    holds = _holds(kind, span)
    usual = _plain(kind, span) if loose else span
    votes = [_form(kind, usual) if loose else _vote(holds, -1), _vote(usual.rlike(LISTS[kind]), -1 if kind in BASE_KINDS else 0),
             _vote(before.rlike(CONTEXT[kind]), 0), _vote(before.rlike(r"[=:]\s*[\"']?$"), 0)]
    shape = [_vote(F.length(span) >= 24, 0), _vote(span.rlike("[A-Za-z]"), 0), _vote(span.rlike("[a-z].*[A-Z]"), 0)]
    return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(span)).alias("end"),
                    (holds if kind in BASE_KINDS and not loose else F.lit(False)).alias("base"),
                    F.array(*[v.cast("int") for v in votes + shape]).alias("features"))


def _spans(text: Column, kind: str, loose: bool = False) -> Column:
    """Candidates of one kind, with offsets in code points.

    The text between spans gives both their offsets and the words before each.
    """
    pattern = LOOSE[kind] if loose else PATTERNS[kind]
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("span"))

    def placed(parts: Column) -> Column:
        ends = _running(F.transform(parts, lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["span"]), F.lit(0))),
                        lambda a, b: a + b)
        return F.zip_with(parts, ends, lambda x, end: F.struct(
            (end - F.length(x["span"])).alias("start"), x["span"].alias("span"),
            F.substring(x["gap"], -24, 24).alias("before")))

    spans = F.filter(_named(found, placed), lambda s: s["span"].isNotNull())
    judged = F.transform(spans, lambda s: _candidate(kind, s["start"], s["span"], s["before"], loose))
    if loose:
        return F.when(text.rlike(LOOSE_HINTS[kind]), judged).otherwise(F.array().cast(CANDIDATES))
    kept = F.filter(judged, lambda c: c["base"]) if kind in BASE_KINDS else judged
    present = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike("[0-9]")
    return F.when(present, kept).otherwise(F.array().cast(CANDIDATES))


CANDIDATES = "array<struct<kind:string,start:int,end:int,base:boolean,features:array<int>>>"


def candidates(text: Column) -> Column:
    """Every proposed span of ``text`` with its votes and shape; null texts have none.

    Spans that satisfy the fixed rule of their kind are marked ``base``. Looser ones of the same
    kinds come with them, except where a base span starts at the same place.
    """
    text = F.coalesce(text, F.lit(""))
    strict = F.concat(*[_spans(text, kind) for kind in KINDS])
    loose = F.concat(*[_spans(text, kind, loose=True) for kind in BASE_KINDS])

    ordered = F.sort_array(F.transform(F.concat(strict, loose), lambda c: F.struct(
        c["start"].alias("start"), (~c["base"]).alias("open"), c.alias("held"))))

    def without_repeats(spans: Column) -> Column:
        latest = _running(F.transform(spans, lambda c: F.when(c["open"], -1).otherwise(c["start"])), F.greatest)
        return _named(latest, lambda starts: F.filter(spans, lambda c, i: ~(
            c["open"] & c["held"]["kind"].isin(*BASE_KINDS) & (F.get(starts, i) == c["start"]))))

    return F.transform(_named(ordered, without_repeats), lambda c: c["held"])


@dataclass(frozen=True)
class SpanModel:
    """For each kind, an intercept and the logistic weights of the votes and shapes."""

    weights: dict[str, list[float]]

    def accepts(self, span: Column) -> Column:
        """Whether the classifier (or the fixed rule of its kind) keeps a candidate."""
        held = F.lit(None).cast("array<double>")
        for kind, values in self.weights.items():
            held = F.when(span["kind"] == kind, F.lit(values).cast("array<double>")).otherwise(held)
        inputs = F.concat(F.array(F.lit(1)), span["features"])
        score = F.aggregate(F.zip_with(inputs, held, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
        return span["base"] | (score >= 0)


# Spans assumed beforehand for each vote of a labeler, among true and among false ones. The form of an email,
# address, card or phone number is a strict test: true spans hardly ever fail it.
EVEN = {-1: 1.0, 0: 1.0, 1: 1.0}
STRICT = ({-1: 6.0, 0: 2.0, 1: 2.0}, {-1: 0.1, 0: 1.9, 1: 8.0})


def _beliefs(patterns: list[tuple[str, bool, tuple[int, ...], int]], steps: int = 30) -> list[float]:
    """Expectation-maximisation: how likely each vote pattern marks a true span.

    A labeler's reliability in a kind is the share of its votes (yes, no, none) among
    true and among false spans; votes are independent given the truth. Base spans are known
    to be true: they teach the reliabilities, not how common true spans are among the others.
    """
    beliefs = [1.0 if base else 1 / (1 + math.exp(-2.0 * sum(f[:VOTES]))) for _, base, f, _ in patterns]
    for _ in range(steps):
        tables: dict = {}
        for (kind, base, f, n), b in zip(patterns, beliefs, strict=True):
            for true, share in ((1, b), (0, 1 - b)):
                for place in ((kind, true), *((kind, true, j, f[j]) for j in range(VOTES)),
                              *([] if base else [(kind, true, "open")])):
                    tables[place] = tables.get(place, 0.0) + n * share
        beliefs = []
        for kind, base, f, _ in patterns:
            log = [0.0, 0.0]
            for true in (0, 1):
                log[true] = math.log(tables.get((kind, true, "open"), 0.0) + 3.0)
                for j in range(VOTES):
                    assumed = STRICT[true] if j == 0 and kind in BASE_KINDS else EVEN
                    log[true] += math.log((tables.get((kind, true, j, f[j]), 0.0) + assumed[f[j]])
                                          / (tables[kind, true] + sum(assumed.values())))
            beliefs.append(1.0 if base else 1 / (1 + math.exp(min(50.0, max(-50.0, log[0] - log[1])))))
    return beliefs


def fit(docs: DataFrame, text: str = "text", steps: int = 400) -> SpanModel:
    """Learn labeler reliabilities and the span classifier from all of ``docs``, without labels.

    Documents are reduced to counts of vote patterns, of which there are at most a few
    thousand at any corpus size; only those reach the driver. A kind without spans gets a model that
    keeps what two more labelers support than oppose.
    """
    patterns = [(r.kind, r.base, tuple(r.features), r.n) for r in
                docs.select(F.explode(candidates(F.col(text))).alias("c"))
                .groupBy("c.kind", "c.base", "c.features").agg(F.count(F.lit(1)).alias("n"))
                .orderBy("kind", "base", "features").collect()]
    believed = list(zip(patterns, _beliefs(patterns), strict=True))
    weights = {}
    for kind in KINDS:
        mine = [((1, *f), math.sqrt(n), b) for (k, _, f, n), b in believed if k == kind]
        total = sum(n for _, n, _ in mine) or 1.0
        held = [-1.5] + [1.0] * VOTES + [0.0] * SHAPES
        for _ in range(steps):
            slope = [0.0] * len(held)
            for f, n, b in mine:
                z = sum(w * x for w, x in zip(held, f, strict=True))
                off = (b - 1 / (1 + math.exp(-max(-50.0, min(50.0, z))))) * n / total
                slope = [s + off * x for s, x in zip(slope, f, strict=True)]
            held = [w + 2.0 * s for w, s in zip(held, slope, strict=True)]
        weights[kind] = held
    return SpanModel(weights)


def find(docs: DataFrame, model: SpanModel, text: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` with the accepted spans of ``text``: (kind, start, end, base), by start, then kind.

    Offsets are code points, the end exclusive. Spans found only by the classifier are left out where
    they overlap a fixed-rule span. Null and empty texts have no spans; a column called ``name`` is replaced.
    """
    kept = F.filter(candidates(F.col(text)), model.accepts)
    rank = F.lit(list(KINDS))
    placed = F.transform(kept, lambda s: F.struct(s["start"].alias("start"),
                                                  F.array_position(rank, s["kind"]).alias("rank"),
                                                  s["end"].alias("end"), s["base"].alias("base")))
    held = with_fields(docs, F.struct(F.sort_array(placed).alias(name)), [name])

    def apart(spans: Column) -> Column:
        ends = _running(F.transform(spans, lambda s: F.when(s["base"], s["end"]).otherwise(0)), F.greatest)
        starts = F.reverse(_running(F.reverse(F.transform(
            spans, lambda s: F.when(s["base"], s["start"]).otherwise(2**31 - 1))), F.least))
        return _named(F.struct(ends.alias("before"), starts.alias("after")), lambda near: F.filter(
            spans, lambda s, i: s["base"] | ((F.get(near["before"], i) <= s["start"])
                                             & (F.get(near["after"], i) >= s["end"]))))

    free = _named(F.col(name), apart)
    named = F.transform(free, lambda s: F.struct(F.element_at(rank, s["rank"].cast("int")).alias("kind"),
                                                 s["start"].alias("start"), s["end"].alias("end"),
                                                 s["base"].alias("base")))
    return held.withColumn(name, named)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    def piece(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start - first * BLOCK + 1, end - start)

    def replaced(x: Column) -> Column:
        def part(s: Column, i: Column) -> Column:
            done = F.when(i == 0, 0).otherwise(F.get(x["ends"], i - 1))
            return F.when(s["start"] < done, "").otherwise(
                F.concat(piece(x["blocks"], done, s["start"]), F.lit("<"), s["kind"], F.lit(">")))
        rest = piece(x["blocks"], F.element_at(x["ends"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, part), ""), rest)

    parts = F.struct(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)).alias("blocks"),
                     _running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("ends"))
    return F.when(F.size(spans) > 0, _named(parts, replaced)).otherwise(text)


def listing(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

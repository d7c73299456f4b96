"""Personal data and secrets in texts, found by labelers that vote, all in DataFrame functions.

Strict patterns give certain spans; looser patterns give further candidates.
Three labelers vote on every candidate: whether it is well formed, a gazetteer of
known prefixes and endings, and cue words before the span.  Nobody has labelled
the candidates, so expectation-maximisation estimates how reliable each labeler
is from how they agree, and a logistic span classifier is trained on the
resulting probabilities.  Certain spans always stay; the classifier decides on
the others.

The patterns use possessive repeats and start only at the beginning of a run
of their own characters, so long runs cost linear time and no stack.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "national_id", "secret")
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
ACCEPTED = 0.5
EM_ROUNDS = 50


@dataclass(frozen=True)
class Finder:
    """A pattern for one kind; `strict` finders give certain spans."""

    kind: str
    pattern: str
    strict: bool
    known: str  # what the gazetteer recognises in the matched text
    form: str = "."  # what a well-formed match looks like; strict patterns match nothing else


FINDERS = (
    Finder(
        "email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", True,
        r"\.(com|org|net|edu|gov|info|de|fr|es|it|uk|eu|us|ca|ch|at)$",
    ),
    Finder(
        "ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", True,
        r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|2[3-5][0-9]\.)",
    ),
    Finder(
        "card", r"[0-9](?:[ -]?[0-9])++", True,
        r"^(4|5 ?-?[1-5]|2 ?-?[2-7]|3 ?-?[47]|6)",
    ),
    Finder(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", True,
        r"^\+(1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
    ),
    Finder(
        "phone", r"(?<![0-9+().-])(?<!\+[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])", False,
        r"^\(?[2-9]",
        r"^(?:\([0-9]{3}\) ?[2-9][0-9]{2}-|[0-9]{3}([ .-])[2-9][0-9]{2}\1)",
    ),
    Finder(
        "email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++", False,
        r"(com|org|net|edu|gov|info|de|fr|es|it|uk|eu|us|ca|ch|at)$",
    ),
    Finder("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", False, r"^(?!000|666|9)[0-9]{3}-(?!00)", r"-(?!0000)[0-9]{4}$"),
    # Keys and tokens: long runs without spaces; well formed if hexadecimal, or with capitals, small letters and digits.
    Finder(
        "secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+", False, r"^(AKIA|gh[opsu]_|sk[_-]|xox[abp]-|eyJ)",
        r"^(?:[0-9a-fA-F]{32,128}|(?=[^A-Z]*+[A-Z])(?=[^a-z]*+[a-z]).{24,128})$",
    ),
)
CUES = (r"(?i)(mail|contact|write to|phone|tel|call|fax|mobile|card|visa|account|address|\bip\b|host|from|login|ssn|security"
        r"|token|secret|password|\bkey|bearer)\W{0,4}(\w+\W+){0,2}$")
SPAN = "struct<start:int,kind:int,end:int,strict:boolean,form:boolean,known:boolean,cue:boolean>"


def is_valid(kind: str, found: Column) -> Column:
    """Whether a match of a kind's pattern can be such a thing: octets in range, enough digits, a right check digit, letters among digits."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{OCTET}([.]{OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "secret":
        return found.rlike("[0-9]") & found.rlike("[A-Za-z]")
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def spans_of(text: Column, finder: Finder) -> Column:
    """Array of one finder's spans in a text: code point positions, end exclusive, with the labelers' votes.

    The text between matches gives the positions: its length so far is where the next match starts.
    """
    found = F.regexp_extract_all(text, F.lit(finder.pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, finder.pattern, -1).alias("gap"), found.alias("found"))
    none = F.array().cast(f"array<{SPAN}>")

    def walk(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(finder.kind)).alias("kind"), end.alias("end"),
            F.lit(finder.strict).alias("strict"), piece["found"].rlike(finder.form).alias("form"), piece["found"].rlike(finder.known).alias("known"),
            F.right(piece["gap"], F.lit(40)).rlike(CUES).alias("cue"),
        )
        more = F.concat(so_far["spans"], F.array(span))
        return F.struct(end.alias("at"), F.when(piece["found"].isNotNull() & is_valid(finder.kind, piece["found"]), more).otherwise(so_far["spans"]).alias("spans"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), walk)["spans"]
    return F.when(F.size(found) > 0, walked).otherwise(none)


def candidates(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns and `spans`, every candidate in order of start and kind; null texts have none."""
    whole = F.coalesce(F.col(text), F.lit(""))
    strict = F.concat(*(spans_of(whole, f) for f in FINDERS if f.strict))
    loose = F.concat(*(spans_of(whole, f) for f in FINDERS if not f.strict))
    found = df.select(*keep, strict.alias("__strict"), loose.alias("__loose"))
    apart = F.filter("__loose", lambda x: ~F.exists("__strict", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])))
    return found.select(*keep, F.sort_array(F.concat("__strict", apart)).alias("spans"))


Votes = tuple[bool, ...]


def estimate_beliefs(patterns: dict[Votes, int], certain: dict[Votes, int]) -> dict[Votes, float]:
    """Probability that a span of one kind is what it seems, for each pattern of votes, by expectation-maximisation.

    `patterns` counts the spans to decide on, `certain` those of strict patterns, which are right in any case.
    Labelers are taken to err independently; they start out trusted more than chance.
    """
    prior, hit, slip = 0.5, [0.8] * 3, [0.2] * 3
    belief: dict[Votes, float] = {}
    for _ in range(EM_ROUNDS):
        for votes in patterns:
            yes = prior * math.prod(h if v else 1 - h for h, v in zip(hit, votes, strict=True))
            no = (1 - prior) * math.prod(s if v else 1 - s for s, v in zip(slip, votes, strict=True))
            belief[votes] = yes / (yes + no)
        right = [(v, n * belief[v]) for v, n in patterns.items()]
        wrong = [(v, n * (1 - belief[v])) for v, n in patterns.items()]
        positive, negative = (sum(n for _, n in part) for part in (right, wrong))
        prior = (positive + 1) / (positive + negative + 2)
        sure = sum(certain.values())
        for k in range(3):
            hit[k] = (sum(n for v, n in [*right, *certain.items()] if v[k]) + 4) / (positive + sure + 5)
            slip[k] = (sum(n for v, n in wrong if v[k]) + 1) / (negative + 5)
    return belief


def train_span_classifier(counts: dict[tuple[int, bool, Votes], int]) -> dict[tuple[int, Votes], float]:
    """Scores of every (kind, votes), from logistic models by kind, trained on the estimated probabilities.

    `counts` has one entry per kind, strictness and pattern of votes, so training needs no more memory for more text.
    """
    scores = {}
    for kind in range(len(KINDS)):
        loose, certain = ({v: n for (k, strict, v), n in counts.items() if k == kind and strict == s} for s in (False, True))
        belief = estimate_beliefs(loose, certain)
        rows = [((1, *v), n, belief[v]) for v, n in loose.items()] + [((1, *v), n, 1.0) for v, n in certain.items()]
        total, weights = sum(n for _, n, _ in rows), [0.0] * 4
        chance = lambda x: 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x, strict=True))))
        for _ in range(500):
            errors = [(x, (wanted - chance(x)) * n / total) for x, n, wanted in rows]
            weights = [w + 2.0 * (sum(e * x[k] for x, e in errors) - 0.001 * w) for k, w in enumerate(weights)]
        scores |= {(kind, v): chance((1, *v)) for v in product((False, True), repeat=3)}
    return scores


def learn_span_scores(found: DataFrame) -> dict[tuple[int, Votes], float]:
    """Train on the candidates of all texts; only one count per kind and pattern of votes reaches the driver."""
    spans = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.strict", "s.form", "s.known", "s.cue").count()
    rows: list[Row] = spans.collect()
    return train_span_classifier({(r["kind"], r["strict"], (r["form"], r["known"], r["cue"])): r["count"] for r in rows})


def accepted_spans(found: DataFrame, scores: dict[tuple[int, Votes], float]) -> DataFrame:
    """The candidates that count: all strict ones, and loose ones that the classifier accepts."""
    good = [k * 8 + 4 * v[0] + 2 * v[1] + v[2] for (k, v), p in scores.items() if p >= ACCEPTED]
    code = lambda x: x["kind"] * 8 + x["form"].cast("int") * 4 + x["known"].cast("int") * 2 + x["cue"].cast("int")
    return found.withColumn("spans", F.filter("spans", lambda x: x["strict"] | (code(x).isin(good) if good else F.lit(False))))


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

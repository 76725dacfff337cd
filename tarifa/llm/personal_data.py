r"""Personal data in texts: strict patterns, and a span classifier learnt without labels.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers; these
spans always count. Wider patterns find what may be personal data in another
spelling (``name (at) host (dot) org``, ``10[.]0[.]0[.]7``, ``(0211) 555 3296``).
Labelers vote on each such candidate: patterns on its form, gazetteers on its parts,
and the words around it. Nobody has marked what is right, so expectation-maximisation
estimates from the votes of the whole corpus how reliable each labeler is and how
likely each combination of votes means personal data. With these likelihoods as
labels a naive Bayes classifier of span features is trained, and it decides.

All work on texts is done by Spark's own functions. What reaches the driver are counts by
votes and feature values, whose number does not depend on the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NAME = "A-Za-z0-9._%+-"
#: The strict patterns. A search starts only where a run of characters does, so long runs cost no more; a run that
#: does not match from its start matches from nowhere. ``\G`` is the end of the match before.
STRICT = {
    "email": rf"(?:\G|(?<![{NAME}]))[{NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wider patterns, which match the usual spellings too, so that the classifier sees sure cases.
WIDE = {
    "email": rf"(?<![{NAME}])[{NAME}]{{1,64}}+(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9A-Fa-f])(?<![0-9A-Za-z.:])(?:(?:[0-9]{1,3}+(?:\.|\[\.\]|\(\.\))){3}[0-9]{1,3}+|(?:[0-9A-Fa-f]{1,4}+:){7}[0-9A-Fa-f]{1,4}+)(?![0-9A-Za-z:])",
    "number": r"(?=[+(0-9])(?<![0-9A-Za-z.,])(?:\+[0-9]{1,3}+[\x20-]?)?+\(?[0-9]{2,}+(?:\)?[\x20./-]?\(?[0-9]{2,}+){0,6}+(?![0-9A-Za-z@])",
}
#: What a text must hold for its kind of pattern to match at all; looking for it costs far less than the pattern.
NEEDED = {"email": ("@", "(at", "[at"), "phone": ("+",)}
DIGITS = tuple("0123456789")
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
#: Word lists, each in the languages of the corpora that this was written for.
TOP_DOMAINS = "com|org|net|edu|gov|info|io|eu|de|fr|es|uk|it|nl|ch|at|be"
ISSUERS = "4|5[1-5]|2[2-7]|3[47]|35|6011|65"
CUES = {
    "email": "mail|contact|write to|kontakt|correo|courriel",
    "ip": "ip|host|server|address|adresse|login",
    "card": "card|visa|credit|karte|carte|tarjeta",
    "phone": "phone|tel|call|fax|mobile|handy|anruf|appel",
}
OTHER_NUMBERS = r"(?:isbn|issn|order|version|serial|invoice|ref|art|no|nr|id|password|token|key)\W{0,3}$|[$€£#=/]\s?$"
UNITS = r"^\s?(?:%|€|\$|£|kg|km|cm|mm|ms|eur|usd|units)(?![a-z])"
#: A candidate counts as personal data from this probability on.
SURE = 0.9
LABELERS = ("form", "gazetteer", "cue", "other_use", "stands_alone")
FEATURES = ("valid", "digits", "lead", "marks", "behind", "context")


def running_totals(lengths: Column) -> Column:
    """Before each entry, the sum of those before it; in blocks, so long arrays are not copied for every entry."""
    def totals(values: Column, start: Column) -> Column:
        none = F.struct(F.array().cast("array<bigint>").alias("out"), start.cast("bigint").alias("sum"))
        step = lambda state, x: F.struct(F.array_append(state["out"], state["sum"]).alias("out"), (state["sum"] + x).alias("sum"))
        return F.aggregate(values, none, step, lambda state: state["out"])

    size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(lengths))).cast("int"))
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(lengths)), size), lambda i: F.slice(lengths, i, size))
    sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("bigint"), lambda a, x: a + x))
    return F.flatten(F.zip_with(blocks, totals(sums, F.lit(0)), totals))


def matches(docs: DataFrame, patterns: dict[str, str], prefix: str) -> DataFrame:
    """For each pattern a column of all its matches in ``_text``: ``text, start, end, before, after``.

    Positions are code points. What lies between matches gives the positions, and the words around a match.
    """
    own = docs.columns
    possible = lambda k: reduce(or_, (F.contains("_text", F.lit(sign)) for sign in NEEDED.get(k, DIGITS)))
    found = docs.select(*own, *(
        F.when(possible(k), F.regexp_extract_all("_text", F.lit(p), F.lit(0))).otherwise(F.array().cast("array<string>")).alias(f"_found_{k}") for k, p in patterns.items()
    ))
    # Few texts have a match; only those are cut.
    gaps = found.select("*", *(F.when(F.size(f"_found_{k}") > 0, F.split("_text", p, -1)).alias(f"_gaps_{k}") for k, p in patterns.items()))
    lengths = {k: F.zip_with(f"_found_{k}", F.slice(f"_gaps_{k}", 1, F.size(f"_found_{k}")), lambda m, g: (F.length(m) + F.length(g)).cast("bigint")) for k in patterns}
    placed = gaps.select("*", *(F.when(F.size(f"_found_{k}") > 0, running_totals(n)).alias(f"_at_{k}") for k, n in lengths.items()))

    def spans(k: str) -> Column:
        def span(m: Column, i: Column) -> Column:
            before, after = F.get(f"_gaps_{k}", i), F.get(f"_gaps_{k}", i + 1)
            start = F.get(f"_at_{k}", i) + F.length(before)
            return F.struct(m.alias("text"), start.alias("start"), (start + F.length(m)).alias("end"), F.right(before, F.lit(40)).alias("before"), F.left(after, F.lit(10)).alias("after"))

        return F.transform(f"_found_{k}", span)

    return placed.select(*own, *(spans(k).alias(f"{prefix}{k}") for k in patterns))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the digits end in their Luhn check digit."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str) -> Callable[[Column], Column]:
    """What a match of a strict pattern must meet besides."""
    digits = lambda m: digits_of(m["text"])
    return {
        "email": lambda m: F.lit(True),
        "ip": lambda m: m["text"].rlike(rf"^{PART}(?:\.{PART}){{3}}$"),
        "card": lambda m: F.length(digits(m)).between(16, 19) & passes_luhn(digits(m)),
        "phone": lambda m: F.length(digits(m)).between(8, 15),
    }[kind]


def candidate(kind: str) -> Callable[[Column], Column]:
    """A match of a wide pattern with its kind, the labelers' votes and its features.

    A vote is 1 for personal data, 0 against it and null for no opinion. Each
    feature has a small, fixed number of values.
    """

    def describe(m: Column) -> Column:
        text, before, digits = m["text"], F.lower(m["before"]), digits_of(m["text"])
        n = F.length(digits)
        of = F.when(n >= 13, "card").otherwise("phone") if kind == "number" else F.lit(kind)
        by_kind = lambda values: reduce(lambda a, k: a.when(of == k, values[k]), KINDS[1:], F.when(of == KINDS[0], values[KINDS[0]]))
        cue = by_kind({k: before.rlike(rf"\b(?:{words})") for k, words in CUES.items()})
        other_use = before.rlike(OTHER_NUMBERS) | F.lower(m["after"]).rlike(UNITS)
        votes = {
            "form": by_kind({
                "email": text.contains("@"),
                "ip": text.rlike(rf"^{PART}(?:\W+{PART}){{3}}$") | text.contains(":"),
                "card": (n <= 19) & passes_luhn(digits),
                "phone": text.rlike(r"^(?:\+|00|\([0-9]{2,5}\)|0[0-9]+[ /-])") & n.between(8, 15),
            }),
            "gazetteer": by_kind({
                "email": F.lower(text).rlike(rf"\W(?:{TOP_DOMAINS})$"),
                "ip": ~text.rlike(r"^0*(?:0|2[3-5][0-9])\."),
                "card": digits.rlike(f"^(?:{ISSUERS})"),
                "phone": F.when(text.startswith("+"), digits.rlike("^[1-9]")),
            }),
            "cue": F.when(cue, True),
            "other_use": F.when(other_use, False),
            "stands_alone": before.rlike(r"(?:^|[\s,;:(])$") & m["after"].rlike(r"^(?:$|[\s,;:).!?])"),
        }
        mark = lambda pattern, bit: text.rlike(pattern).cast("int") * bit
        features = {
            "valid": votes["form"],
            "digits": F.least(n, F.lit(20)),
            "lead": F.when(text.startswith("+"), 0).when(text.startswith("("), 1).when(text.startswith("0"), 2).when(text.rlike("^[0-9]"), 3).otherwise(4),
            "marks": mark(" ", 1) + mark("-", 2) + mark(r"\.", 4) + mark(r"[(\[]", 8) + mark("[@:/]", 16),
            "behind": F.when(m["after"] == "", 0).when(m["after"].rlike(r"^\s"), 1).when(m["after"].rlike("^[.,;:!?)]"), 2).otherwise(3),
            "context": F.when(other_use, 0).when(cue, 2).otherwise(1),
        }
        return F.struct(
            of.alias("kind"), m["start"].alias("start"), m["end"].alias("end"), (n.between(7, 19) & ~text.rlike(r"^[0-9]+(?:\.[0-9]+){3}$") if kind == "number" else F.lit(True)).alias("fits"),
            F.struct(*(v.cast("int").alias(k) for k, v in votes.items())).alias("votes"),
            F.struct(*(v.cast("int").alias(k) for k, v in features.items())).alias("features"),
        )

    return describe


def candidates(docs: DataFrame) -> DataFrame:
    """The documents with ``_wide``: all candidates of their ``_text``."""
    own = docs.columns
    every = matches(docs, WIDE, "_wide_")
    return every.select(*own, F.filter(F.concat(*(F.transform(f"_wide_{k}", candidate(k)) for k in WIDE)), lambda c: c["fits"]).alias("_wide"))


def estimate(patterns: dict[tuple, float], rounds: int = 100) -> dict[tuple, float]:
    """By expectation-maximisation, how likely each combination of votes means yes.

    Each labeler has a rate of yes votes among its votes on true and on false
    candidates. They start as those of a labeler that is right four times in five.
    """
    n = len(next(iter(patterns), ()))
    share, rates = 0.5, [(0.8, 0.2)] * n
    likely = {}
    for _ in range(rounds):
        for votes in patterns:
            odds = math.log(share) - math.log(1 - share)
            for vote, (yes, no) in zip(votes, rates, strict=True):
                if vote is not None:
                    odds += math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
            likely[votes] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        true = sum(count * likely[v] for v, count in patterns.items())
        share = (true + 1) / (sum(patterns.values()) + 2)
        rates = []
        for i in range(n):
            voted = {v: count for v, count in patterns.items() if v[i] is not None}
            # Four votes that are right and one that is wrong are added, so that few votes change little.
            yes = (4 + sum(c * likely[v] for v, c in voted.items() if v[i])) / (5 + sum(c * likely[v] for v, c in voted.items()))
            no = (1 + sum(c * (1 - likely[v]) for v, c in voted.items() if v[i])) / (5 + sum(c * (1 - likely[v]) for v, c in voted.items()))
            rates.append((yes, no))
    return likely


#: For each kind the log-odds of a true candidate, and for each feature value what it adds.
Classifier = dict[str, tuple[float, dict[tuple[str, int], float]]]


def fit_classifier(docs: DataFrame) -> Classifier:
    """Learn from the votes on all candidates of the documents which features tell personal data."""
    # Without "outer" Spark would first filter by the size of the array, and so find all candidates twice.
    every = candidates(docs.select(F.coalesce("text", F.lit("")).alias("_text"))).select(F.explode_outer("_wide").alias("c"))
    each = every.where("c is not null").select("c.kind", "c.votes", "c.features")
    values = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f"features.{f}").alias("value")) for f in FEATURES))
    counts = each.select("kind", "votes", F.inline_outer(values)).groupBy("kind", "votes", "feature", "value").count().collect()
    by_votes, by_value = defaultdict(lambda: defaultdict(float)), defaultdict(list)
    for kind, votes, feature, value, n in sorted(counts, key=str):
        by_value[kind].append((tuple(votes), feature, value, n))
        if feature == FEATURES[0]:
            by_votes[kind][tuple(votes)] += n
    model = {}
    for kind, rows in by_value.items():
        likely = estimate(by_votes[kind])
        true, false = defaultdict(float), defaultdict(float)
        for votes, feature, value, n in rows:
            true[feature, value] += n * likely[votes]
            false[feature, value] += n * (1 - likely[votes])
        all_true = sum(n * likely[v] for v, n in by_votes[kind].items())
        all_false = sum(by_votes[kind].values()) - all_true
        weigh = lambda key: math.log((true[key] + 1) / (all_true + 10)) - math.log((false[key] + 1) / (all_false + 10))
        model[kind] = math.log((all_true + 1) / (all_false + 1)), {key: weigh(key) for key in {(f, v) for _, f, v, _ in rows}}
    return model


def is_personal(model: Classifier) -> Callable[[Column], Column]:
    """Whether the classifier is sure of a candidate. Of a kind that it has not seen it is not."""

    def decide(c: Column) -> Column:
        odds = F.lit(-math.inf)
        for kind, (start, weights) in model.items():
            total = F.lit(start)
            for feature in FEATURES:
                table = [F.lit(x) for (f, value), weight in sorted(weights.items()) if f == feature for x in (value, weight)]
                total = total + F.coalesce(F.try_element_at(F.create_map(*table), c["features"][feature]), F.lit(0.0))
            odds = F.when(c["kind"] == kind, total).otherwise(odds)
        return odds >= math.log(SURE / (1 - SURE))

    return decide


def find_personal_data(docs: DataFrame, model: Classifier) -> DataFrame:
    """The documents with ``spans``: array of ``kind, start, end, strict`` in order of kind and start.

    Positions count code points from 0, ``end`` is exclusive. ``strict`` tells spans
    of the strict patterns from those that the classifier adds; these overlap no other
    span. Null and empty texts have none. An existing column ``spans`` is replaced.
    """
    own = [F.col(c) for c in docs.columns if c.lower() != "spans"]
    texts = docs.select(F.struct(*own).alias("_own"), F.coalesce("text", F.lit("")).alias("_text"))
    strict = matches(texts, STRICT, "_strict_")

    def span(kind: Column, m: Column, by_pattern: bool) -> Column:
        return F.struct(kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lit(by_pattern).alias("strict"))

    def of(kind: str) -> Column:
        return F.transform(F.filter(f"_strict_{kind}", is_valid(kind)), lambda m: span(F.lit(kind), m, True))

    base = strict.select("_own", "_text", F.concat(*(of(k) for k in KINDS)).alias("_base"))
    wide = candidates(base)
    sure = F.transform(F.filter("_wide", is_personal(model)), lambda c: span(c["kind"], c, False))
    apart = lambda a, b: (a["end"] <= b["start"]) | (b["end"] <= a["start"])
    added = wide.select("_own", "_base", sure.alias("_sure")).select(
        "_own", "_base", F.filter("_sure", lambda c, i: F.forall("_base", lambda b: apart(c, b)) & F.forall(F.slice("_sure", F.lit(1), i), lambda b: apart(c, b))).alias("_added")
    )
    in_order = F.concat(*(F.array_sort(of_kind(F.concat("_base", "_added"), k)) for k in KINDS))
    return added.select("_own.*", F.when(F.size("_added") > 0, in_order).otherwise(F.col("_base")).alias("spans"))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

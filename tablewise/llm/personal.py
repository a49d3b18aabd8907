"""Find personal data and secrets in text.

Addresses, card and phone numbers follow fixed forms.  Secrets such as access
keys do not, so several weak labelers vote on every long mixed string: its
shape, a gazetteer of words that announce a secret, and the signs around it.
Expectation-maximisation finds how reliable each labeler is from how their
votes agree, over all documents.  The resulting probabilities train the
classifier that decides, which also looks at the string's own make-up and so
recognises secrets that no labeler announces.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.storage import stored
from tablewise.llm.native import matches

KINDS = ["email", "ip", "card", "phone", "secret"]

#: Possessive repeats and the checks of what stands before keep long runs of
#: digits or letters from being read again from every place.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SECRET = r"(?<![A-Za-z0-9])(?:(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])|(?=AKIA))[A-Za-z0-9]{12,}+"

#: Words that announce a secret.
ANNOUNCING = ["apikey", "auth", "credential", "key", "login", "passwd", "password", "pwd", "secret", "token"]

SPANS = "array<struct<start:bigint,end:bigint,value:string,before:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """From the right, every second digit counts double, less 9 above 9."""
    def counted(digit: Column, i: Column) -> Column:
        d = digit.cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    digits = F.array_remove(F.split(F.reverse(_digits(value)), ""), "")
    return F.aggregate(F.transform(digits, counted), F.lit(0), lambda a, b: a + b) % 10 == 0


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one column for each of ``KINDS``: the places that match,
    of which ``secret`` still needs a decision.  A null text has none."""
    body = F.col(text)

    def spans(pattern: str, possible: Column, valid) -> Column:
        found = F.when(possible, F.filter(matches(body, pattern), lambda s: valid(s["value"])))
        return F.coalesce(found, F.array().cast(SPANS))

    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return docs.withColumns({
        "email": spans(EMAIL, F.contains(body, F.lit("@")), lambda v: F.lit(True)),
        "ip": spans(IP, body.rlike(IP), lambda v: v.rlike(rf"^{part}(\.{part}){{3}}$")),
        "card": spans(CARD, body.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"),
                      lambda v: F.when(F.length(_digits(v)).between(14, 19), _passes_luhn(v)).otherwise(False)),
        "phone": spans(PHONE, F.contains(body, F.lit("+")), lambda v: F.length(_digits(v)).between(10, 15)),
        "secret": spans(SECRET, body.rlike("[0-9]|AKIA"), lambda v: F.lit(True)),
    })


def _votes(span: Column) -> dict[str, Column]:
    before = span["before"]
    return {
        "shape": span["value"].rlike("^(?:AKIA[A-Z0-9]{16}|[0-9a-f]{16,})$"),
        "gazetteer": before.rlike(rf"(?i)(?:{'|'.join(ANNOUNCING)})\W{{0,4}}$"),
        "context": before.rlike(r"[=:]\s?[\"']?$"),
    }


def _makeup(span: Column) -> dict[str, Column]:
    """What the final classifier sees besides the votes."""
    value = span["value"]
    digits = F.length(_digits(value)) / F.length(value)
    return {
        "length": F.least(F.floor(F.length(value) / 4), F.lit(12)),
        "digits": F.floor(digits * 5),
        "capitals": value.rlike("[A-Z]").cast("int") + 2 * value.rlike("[a-z]").cast("int"),
        "changes": F.least(F.floor(5 * F.size(F.split(value, "(?<=[0-9])(?=[A-Za-z])")) / F.length(value)), F.lit(4)),
    }


def _features(span: Column) -> dict[str, Column]:
    return {k: v.cast("string") for k, v in {**_votes(span), **_makeup(span)}.items()}


def label_reliabilities(patterns: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """The probability of a true finding for each pattern of votes, given how
    often each occurs.  Starts from the share of votes in favour."""
    true = {p: 0.05 + 0.9 * sum(p) / len(p) for p in patterns}
    for _ in range(rounds):
        mass = {c: 1 + sum(n * (true[p] if c else 1 - true[p]) for p, n in patterns.items()) for c in (True, False)}

        def agree(j: int, c: bool) -> float:
            """How often labeler ``j`` votes for strings of class ``c``."""
            hits = sum(n * (true[p] if c else 1 - true[p]) for p, n in patterns.items() if p[j])
            return min(max(hits / mass[c], 0.01), 0.99)

        rates = {c: [agree(j, c) for j in range(len(next(iter(patterns))))] for c in (True, False)}
        for p in patterns:
            odds = {c: mass[c] * math.prod(r if vote else 1 - r for r, vote in zip(rates[c], p)) for c in (True, False)}
            true[p] = odds[True] / (odds[True] + odds[False])
    return true


def fit_secrets(found: DataFrame) -> dict[str, dict[str, float]]:
    """Log-odds of each feature's values, from all candidates in ``found``.
    Only the counts of feature combinations, a few hundred, leave Spark."""
    spans = found.select(F.explode("secret").alias("s"))
    names = list(_features(F.col("s")))
    groups = spans.select(*[v.alias(k) for k, v in _features(F.col("s")).items()]).groupBy(*names).count().collect()
    if not groups:
        return {}
    votes = {r: tuple(r[k] == "true" for k in ("shape", "gazetteer", "context")) for r in groups}
    patterns: dict[tuple[bool, ...], int] = defaultdict(int)
    for r in groups:
        patterns[votes[r]] += r["count"]
    true = label_reliabilities(dict(patterns))
    total = [sum(r["count"] * x for r in groups for x in [true[votes[r]] if c else 1 - true[votes[r]]]) for c in (0, 1)]
    weights: dict[str, dict[str, float]] = {"prior": {"": math.log((total[1] + 1) / (total[0] + 1))}}
    for name in names:
        sums = defaultdict(lambda: [1.0, 1.0])
        for r in groups:
            sums[r[name]][1] += r["count"] * true[votes[r]]
            sums[r[name]][0] += r["count"] * (1 - true[votes[r]])
        weights[name] = {v: math.log(b / (total[1] + len(sums))) - math.log(a / (total[0] + len(sums)))
                         for v, (a, b) in sums.items()}
    return weights


def decide_secrets(found: DataFrame, weights: dict[str, dict[str, float]]) -> DataFrame:
    """``found`` with only those candidates in ``secret`` that the classifier
    takes for one and that touch no other finding."""
    if not weights:
        return found.withColumn("secret", F.array().cast(SPANS))

    def is_secret(span: Column) -> Column:
        parts = [F.coalesce(F.create_map(*[F.lit(x) for kv in weights[k].items() for x in kv])[v], F.lit(0.0))
                 for k, v in _features(span).items()]
        return reduce(Column.__add__, parts) + weights["prior"][""] > 0

    def apart(span: Column) -> Column:
        return ~F.exists(F.concat(*KINDS[:-1]), lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))

    return found.withColumn("secret", F.filter("secret", lambda s: is_secret(s) & apart(s)))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` without the text, and the findings of each kind
    with their places in characters, end exclusive."""
    found = stored(with_candidates(docs, text).drop(text))
    return decide_secrets(found, fit_secrets(found))


def span_list(*kinds: str) -> Column:
    """``kind:start:end`` of the findings of some kinds, by start and then by
    the order of ``KINDS``, joined by commas."""
    def places(kind: str) -> Column:
        nth = F.lit(KINDS.index(kind)).alias("kind")
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), nth, s["end"].alias("end")))

    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(F.concat(*map(places, kinds))), lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

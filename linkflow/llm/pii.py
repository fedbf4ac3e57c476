"""Personal data in texts: strict patterns, and further spans found by weak supervision.

The strict patterns find e-mail addresses, IP addresses, card and phone numbers. Looser patterns
propose further spans. Labelers (a format, a gazetteer, words around) vote on each of these, for or
against. Expectation-maximisation estimates how reliable each labeler is from how they agree, with no
labelled data, and the resulting soft labels train a classifier over features of the span itself.
Everything on rows is done by DataFrame functions; only counts by vote and feature, whose number is
fixed, reach the driver.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkflow.session import Scratch

KINDS = ("email", "ip", "card", "phone")

#: Possessive and anchored so that the time is linear; they match what the plain forms match.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: What may be personal data in another form: addresses spelled out, and numbers in groups.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(](?:at|AT|@)[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?)[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9A-Za-z+().-])(?<![0-9+)]\x20)(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-][0-9]{2,5}){2,4}+(?![0-9A-Za-z.-])",
}

_FORMAT = {"email": r"(?i)[a-z]{2,}$", "phone": r"^(?:\([0-9]{3}\)|[0-9]{3})[\x20.-][0-9]{3}[\x20.-][0-9]{4}$"}
_AGAINST = {"email": r"[0-9]$", "phone": r"^[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}$|^[0-9]{2}[./-][0-9]{2}[./-][0-9]{4}$"}
#: Known endings of addresses, and beginnings of numbers that are given to subscribers.
_GAZETTEER = {"email": r"(?i)(?:com|org|net|edu|gov|de|fr|es|uk|eu|io)$", "phone": r"^\(?(?:0[1-9]|[2-9][0-9]{2})"}
_CONTEXT = {"email": r"(?i)(?:mail|contact|write|kontakt|correo|courriel)[^\n]{0,20}$", "phone": r"(?i)(?:phone|tel|call|mobile|fax|cell|anruf|appel|llam)[^\n]{0,20}$"}
_OTHER = r"(?i)(?:order|isbn|version|invoice|item|page|date|no\.|nr\.|#)[^\n]{0,12}$"
_LABELERS = 3
_OPEN, _CLOSE = "\x01", "\x02"


def _matches(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Matches of a pattern in order: characters before it since the last one, its text, and the end
    of what is before it."""
    parts = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{_OPEN}$0{_CLOSE}")), f"[{_OPEN}{_CLOSE}]")
    gaps = F.transform(F.filter(parts, lambda x, i: i % 2 == 0), lambda x: F.struct(F.length(x).alias("gap"), (F.lit("") if strict else F.right(x, F.lit(40))).alias("before")))
    found = F.filter(parts, lambda x, i: i % 2 == 1)
    both = F.filter(F.arrays_zip(gaps.alias("g"), found.alias("m")), lambda x: x["m"].isNotNull())
    return F.transform(both, lambda x, i: F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), i.alias("i"), x["g"]["gap"].alias("gap"), x["g"]["before"].alias("before"), x["m"].alias("match")))


def _luhn(digits: Column) -> Column:
    """Whether a number passes the check of card numbers: from the right, every second digit doubled."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(F.get(F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]), c.cast("int"))))
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _passes(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    small = F.forall(F.split(match, r"\."), lambda x: F.regexp_replace(x, "^0+(?=[0-9])", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(kind == "ip", small).when(kind == "card", F.when(n.between(12, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def _by_kind(kind: Column, patterns: dict[str, str], text: Column) -> Column:
    out = F.lit(False)
    for k, p in patterns.items():
        out = F.when(kind == k, text.rlike(p)).otherwise(out)
    return out


def reliabilities(counts: dict[tuple, float], rounds: int = 50) -> tuple[dict[tuple, float], list[dict]]:
    """By expectation-maximisation over counts of vote patterns (a tuple of 1, 0 or -1 for each
    labeler): the probability of each pattern's spans to be personal data, and for each labeler its
    probabilities of each vote, given that they are or not. Labelers are taken to err independently;
    at first each is believed to be right more often than wrong."""
    n = len(next(iter(counts), ()))
    votes = [{True: {1: 0.6, 0: 0.3, -1: 0.1}, False: {1: 0.1, 0: 0.3, -1: 0.6}} for _ in range(n)]
    share, sure = 0.5, {}
    for _ in range(rounds if counts else 0):
        for pattern in counts:
            yes, no = share, 1 - share
            for labeler, vote in zip(votes, pattern, strict=True):
                yes, no = yes * labeler[True][vote], no * labeler[False][vote]
            sure[pattern] = yes / (yes + no)
        total = sum(counts.values())
        share = (sum(c * sure[p] for p, c in counts.items()) + 1) / (total + 2)
        for i in range(n):
            for truth in (True, False):
                weight = {v: 1.0 for v in (1, 0, -1)}
                for p, c in counts.items():
                    weight[p[i]] += c * (sure[p] if truth else 1 - sure[p])
                votes[i][truth] = {v: w / sum(weight.values()) for v, w in weight.items()}
    return sure, votes


def find(docs: DataFrame, doc_id: str, text: str, threshold: float = 0.9) -> DataFrame:
    """Spans of personal data by document: (id, spans), one row for each row of ``docs``.

    ``spans`` is an array of (start, order, kind, end, strict), sorted; positions count characters,
    the end is exclusive, and ``order`` is the kind's place in ``KINDS``. Strict spans are always in
    it. Others are where the classifier's probability is ``threshold`` or more and no strict span
    overlaps. Null and empty texts have none.
    """
    scratch = Scratch(docs.sparkSession, "pii")
    plain = F.coalesce(F.col(text), F.lit(""))
    plain = F.when(plain.rlike(f"[{_OPEN}{_CLOSE}]"), F.translate(plain, _OPEN + _CLOSE, "\x03\x03")).otherwise(plain)
    found = docs.select(F.col(doc_id).alias("id"), F.monotonically_increasing_id().alias("row"), plain.alias("text"))
    matched = F.concat(*[_matches(F.col("text"), k, p, True) for k, p in STRICT.items()], *[_matches(F.col("text"), k, p, False) for k, p in LOOSE.items()])
    found = scratch.write(found.select("id", "row", matched.alias("found")), "matches")
    until = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy("row", "kind", "strict").orderBy("i"))
    spans = (found.select("row", F.inline("found")).withColumn("end", until).withColumn("start", F.col("end") - F.length("match"))
             .where(~F.col("strict") | _passes(F.col("kind"), F.col("match"))))
    spans = scratch.write(spans.select("row", "kind", "strict", "start", "end", F.when(~F.col("strict"), F.col("match")).alias("match"), "before"), "spans")
    order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    item = F.struct(F.col("start"), order.alias("order"), "kind", "end", "strict")
    strict = spans.where("strict").groupBy("row").agg(F.collect_list(item).alias("strict_spans"))
    other = _classify(spans.where("not strict"), threshold).groupBy("row").agg(F.collect_list(item).alias("more"))
    none = F.array().cast("array<struct<start: bigint, order: bigint, kind: string, end: bigint, strict: boolean>>")
    all_ = found.select("id", "row").join(strict, "row", "left").join(other, "row", "left")
    kept, more = F.coalesce("strict_spans", none), F.coalesce("more", none)
    free = F.filter(more, lambda x: ~F.exists(kept, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    return all_.select("id", F.array_sort(F.concat(kept, free)).alias("spans"))


def _classify(spans: DataFrame, threshold: float) -> DataFrame:
    """The proposed spans that a naive Bayes classifier, trained on the labelers' weighed votes, takes
    for personal data."""
    kind, match, before = F.col("kind"), F.col("match"), F.col("before")
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    votes = [vote(_by_kind(kind, _FORMAT, match), _by_kind(kind, _AGAINST, match)),
             vote(_by_kind(kind, _GAZETTEER, match), ~_by_kind(kind, _GAZETTEER, match)),
             vote(_by_kind(kind, _CONTEXT, before), before.rlike(_OTHER))]
    features = [F.least(F.length(F.regexp_replace(match, "[^0-9]", "")), F.lit(20)), F.size(F.split(match, r"[\x20./()\[\]-]+")).cast("int"), match.rlike(r"^\(").cast("int")]
    names = [f"f{i}" for i in range(len(features))]
    told = spans.select("*", F.array(*votes).alias("votes"), *[F.least(f, F.lit(20)).alias(n) for f, n in zip(features, names, strict=True)])
    counts = told.groupBy("kind", "votes", *names).agg(F.count(F.lit(1)).alias("n")).collect()
    chance = F.lit(0.0)
    for k in LOOSE:
        rows = [r for r in counts if r["kind"] == k]
        patterns: dict[tuple, float] = defaultdict(float)
        for r in rows:
            patterns[tuple(r["votes"])] += r["n"]
        sure, _ = reliabilities(patterns)
        yes = sum(r["n"] * sure[tuple(r["votes"])] for r in rows)
        no = sum(r["n"] for r in rows) - yes
        score = F.lit(math.log((yes + 1) / (no + 1)))
        for name in names:
            table: dict[int, list[float]] = defaultdict(lambda: [1.0, 1.0])
            for r in rows:
                table[r[name]][0] += r["n"] * sure[tuple(r["votes"])]
                table[r[name]][1] += r["n"] * (1 - sure[tuple(r["votes"])])
            part = F.lit(0.0)
            for value, (a, b) in table.items():
                part = F.when(F.col(name) == value, math.log(a / (yes + len(table)) * (no + len(table)) / b)).otherwise(part)
            score += part
        chance = F.when(kind == k, 1 / (1 + F.exp(-score))).otherwise(chance)
    return told.where(chance >= threshold).select("row", "kind", "strict", "start", "end")

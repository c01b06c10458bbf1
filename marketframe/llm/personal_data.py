"""Personal data in texts: weak labelers, reliabilities by EM, a span classifier.

Patterns find candidate spans of four kinds (email, ip, card, phone).  Those
that pass the strict rules of their kind are always personal data.  The other
candidates (numbers that fail a check, phone numbers without a country code,
spelt-out addresses) are decided by weak supervision.  Four labelers vote on
every candidate: the form's own check, a gazetteer (domain endings, calling
codes, card issuers, public address ranges), the words before it, and its
shape.  Expectation-maximisation over the counts of all vote patterns of the
corpus estimates how reliable each labeler is and how likely each pattern is
personal data; a logistic regression trained on those likelihoods decides.

Everything that touches texts is a column function.  What reaches the driver
is one count per pattern of votes, a few hundred at most.  Null texts count as
empty.  Positions are in code points, ends exclusive.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("check", "gazetteer", "context", "shape")
CONTEXT_CHARS = 40
EM_ROUNDS = 50
SUM_BLOCK = 256

# Runs are matched without giving back characters and start only where a run starts
# (or where the last match ended), so long runs take one pass.
_LOCAL = r"[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser forms, only looked for where the strict form does not stand.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]{1,63}+){1,8}",
    "phone": r"(?<![0-9+(.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# What a text must hold for a form to be looked for.
_NEEDS = {"email": "@", "phone": r"\+", "ip": r"[0-9]\.[0-9]", "card": "[0-9]"}
_LOOSE_NEEDS = {"email": r"[(\[]at[)\]]", "phone": r"[0-9][ .-][0-9]"}

DOMAIN_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "biz", "io", "de", "fr", "es", "it", "nl", "uk", "eu", "us",
                  "ca", "au", "in", "br", "jp", "cn", "ru", "ch", "at", "be", "se", "pl", "mx")
CONTEXT_FOR = ("mail|e-mail|contact|write to|phone|tel|call|fax|mobile|whatsapp|telefon|teléfono|téléphone|correo|courriel|"
               "card|visa|mastercard|amex|karte|tarjeta|carte|address|host|client")
CONTEXT_AGAINST = "isbn|issn|version|order|invoice|sku|serial|item|article no|build|doi|page|token|id"


def _digits(text: Column) -> Column:
    return F.translate(text, " ().+-", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits satisfies the Luhn checksum."""
    from_right = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(from_right, lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(steps: Column, first: Column) -> Column:
    """``first`` and, after it, the running sums of ``steps``."""
    return F.aggregate(steps, F.array(first), lambda done, step: F.concat(done, F.array(F.element_at(done, -1) + step)))


def _running_long(steps: Column) -> Column:
    """Running sums of ``steps``, summed block by block so that long arrays take no quadratic time."""
    block = lambda i: F.slice(steps, i * SUM_BLOCK + 1, F.lit(SUM_BLOCK))
    numbers = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / SUM_BLOCK).cast("int"))
    total = lambda i: F.aggregate(block(i), F.lit(0), lambda a, b: a + b)
    sums = _with(_running(F.transform(numbers, total), F.lit(0)), lambda starts: F.transform(
        numbers, lambda i: F.slice(_running(block(i), F.get(starts, i)), F.lit(2), F.lit(SUM_BLOCK))))
    return F.when(F.size(steps) > 0, F.flatten(sums)).otherwise(F.array().cast("array<int>"))


def _spans(text: Column, pattern: str, describe) -> Column:
    """Array of what ``describe(match, before)`` says of each match, with its ``start`` and ``end``."""

    def placed(matches: Column) -> Column:
        steps = F.transform(matches, lambda m: m["gap"] + F.length(m["match"]))
        return F.zip_with(matches, _with(steps, _running_long), lambda m, end: F.struct(
            (end - F.length(m["match"])).alias("start"), end.alias("end"), *describe(m["match"], m["before"])))

    def matched(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        return F.zip_with(gaps, found, lambda gap, match: F.struct(
            F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"), match.alias("match")))

    return _with(_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), matched), placed)


def _vote(yes: Column, no: Column | None = None) -> Column:
    """``+`` for, ``-`` against; with ``no``, neither gives ``0``."""
    against = F.lit("-") if no is None else F.when(no, "-").otherwise("0")
    return F.when(yes, "+").otherwise(against)


def _describe(kind: str, loose: bool):
    """Whether a match is certain, and the labelers' votes on it."""

    def say(match: Column, before: Column) -> list[Column]:
        digits = _digits(match)
        n = F.length(digits)
        if kind == "email":
            check = F.lit(True)
            ending = F.lower(F.regexp_extract(match, "([A-Za-z]+)$", 1))
            known, shape = ending.isin(*DOMAIN_ENDINGS), F.length(match) <= 80
        elif kind == "ip":
            check = match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
            known, shape = ~match.rlike(r"^(?:0|10|127|192\.168|169\.254)\."), F.length(match) >= 8
        elif kind == "card":
            check = n.between(16, 19) & passes_luhn(digits)
            known, shape = match.rlike("^[3-6]"), (n == 16) | match.rlike("^[0-9]{4}[ -]")
        else:
            check = n.between(8, 15)
            known, shape = match.rlike(r"^(?:\+[1-9]|\(?0)"), match.rlike(r"[ ().-]")
        certain = F.lit(False) if loose else check
        words = F.lower(before)
        context = _vote(words.rlike(rf"\b(?:{CONTEXT_FOR})\b"), words.rlike(rf"\b(?:{CONTEXT_AGAINST})\b"))
        votes = F.concat(F.lit(kind + ":"), F.lit("0") if loose else _vote(check), _vote(known), context, _vote(shape))
        return [certain.alias("certain"), votes.alias("votes")]

    return say


def _where(text: Column, needed: str, spans: Column) -> Column:
    return F.when(text.rlike(needed), spans).otherwise(F.array().cast(
        "array<struct<start:int,end:int,certain:boolean,votes:string>>"))


def find_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``candidates``: per kind, an array of ``start, end, certain, votes`` in order of place."""
    text = F.coalesce("text", F.lit(""))
    strict = docs.withColumn("_strict", F.struct(*[
        _where(text, _NEEDS[k], _spans(text, STRICT[k], _describe(k, False))).alias(k) for k in KINDS]))
    taken = F.concat(*[F.col(f"_strict.{k}") for k in KINDS])
    free = lambda span: ~F.exists(taken, lambda t: (t["start"] < span["end"]) & (span["start"] < t["end"]))
    columns = []
    for kind in KINDS:
        spans = F.col(f"_strict.{kind}")
        if kind in LOOSE:
            loose = _where(text, _LOOSE_NEEDS[kind], _spans(text, LOOSE[kind], _describe(kind, True)))
            spans = F.array_sort(F.concat(spans, F.filter(loose, free)))
        columns.append(spans.alias(kind))
    return strict.withColumn("candidates", F.struct(*columns)).drop("_strict")


def _expectation_maximisation(votes: np.ndarray, n: np.ndarray, certain: np.ndarray) -> np.ndarray:
    """Likelihood of each vote pattern to be personal data.  ``votes`` are -1, 0 or 1 per labeler.

    Certain spans anchor the one side and those that fail their form's check
    start on the other, so the sides cannot change places.
    """
    likely = np.where(certain, 1.0, np.where(votes[:, 0] < 0, 0.05, 0.5 + 0.4 * votes.mean(axis=1)))
    for _ in range(EM_ROUNDS):
        share = np.array([(n * (1 - likely)).sum(), (n * likely).sum()]) + 1
        logs = np.log(share / share.sum())[None, :].repeat(len(n), axis=0)
        for labeler in votes.T:
            for vote in (-1, 0, 1):
                given = labeler == vote
                rate = np.array([(n * (1 - likely))[given].sum(), (n * likely)[given].sum()]) + 1
                logs[given] += np.log(rate / (share + 2))
        likely = np.where(certain, 1.0, 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50))))
    return likely


def fit(found: DataFrame) -> list[str]:
    """The vote patterns that a classifier trained on the whole corpus takes for personal data."""
    spans = F.explode(F.concat(*[F.col(f"candidates.{k}") for k in KINDS])).alias("s")
    # At most a few hundred patterns exist.
    rows = found.select(spans).groupBy("s.votes", "s.certain").agg(F.count("*").alias("n")).collect()
    value = {"-": -1, "0": 0, "+": 1}
    examples, patterns = [], []
    for kind in KINDS:
        mine = sorted((r.votes, r.certain, r.n) for r in rows if r.votes.startswith(kind))
        if not mine:
            continue
        votes = np.array([[value[v] for v in pattern.split(":")[1]] for pattern, _, _ in mine])
        likely = _expectation_maximisation(votes, np.array([n for *_, n in mine]), np.array([c for _, c, _ in mine]))
        for (pattern, _, n), ballot, p in zip(mine, votes.tolist(), likely.tolist()):
            features = Vectors.dense([float(kind == k) for k in KINDS] + [float(v) for v in ballot])
            examples += [(features, 1.0, n * p + 1e-6), (features, 0.0, n * (1 - p) + 1e-6)]
            patterns.append((pattern, features))
    if not examples:
        return []
    spark = found.sparkSession
    classifier = LogisticRegression(weightCol="weight", regParam=0.001).fit(
        spark.createDataFrame(examples, ["features", "label", "weight"]).coalesce(1))
    return sorted({pattern for pattern, features in patterns if classifier.predict(features) == 1})


def personal_spans(found: DataFrame, accepted: list[str]) -> DataFrame:
    """``found`` with ``personal``: per kind, the certain spans and those whose votes are accepted."""
    keep = lambda s: s["certain"] | s["votes"].isin(accepted) if accepted else s["certain"]
    return found.withColumn("personal", F.struct(*[F.filter(f"candidates.{k}", keep).alias(k) for k in KINDS]))


def _labelled(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def _marks(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"<{kind}>").alias("mark")))


def listed(spans: Column, certain_only: bool = False) -> Column:
    """``kind:start:end`` of all spans by kind and place, joined by commas."""
    parts = []
    for kind in KINDS:
        chosen = F.filter(spans[kind], lambda s: s["certain"]) if certain_only else spans[kind]
        parts.append(_labelled(chosen, kind))
    return F.array_join(F.concat(*parts), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal span of ``text`` replaced by its kind, as in ``<email>``.

    Texts without personal data stay as they are, nulls too.  ``n_chars``, if
    there is such a column, follows the new text.
    """
    found = find_candidates(docs.select(F.struct("*").alias("row"), "text"))
    spans = personal_spans(found, fit(found))
    marks = F.array_sort(F.concat(*[_marks(F.col(f"personal.{k}"), k) for k in KINDS]))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    # A span that overlaps the one before it is covered by that one's mark, up to its own end.
    step = lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] >= done["at"], F.concat(done["parts"], F.array(F.substr("text", done["at"] + 1, s["start"] - done["at"]), s["mark"])))
        .otherwise(done["parts"]).alias("parts"))
    clean = F.aggregate("_marks", start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substr("text", done["at"] + 1)))
    marked = spans.withColumn("_marks", marks).withColumn("text", F.when(F.size("_marks") > 0, clean).otherwise(F.col("text")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.size("_marks") > 0, F.char_length("text").cast("long")).otherwise(F.col("row.n_chars")))
    return marked.select(row.alias("row")).select("row.*")

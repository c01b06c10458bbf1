"""URL filtering: host and path rules, and boosted trees for what no rule names.

Rules decide first.  They also label the addresses they match, and from those
labels a gradient-boosted tree model learns what blocked addresses look like:
their length, depth, share of digits, character entropy, numbers of
parameters and host parts, and how often addresses under the same suffix were
blocked.  The model judges the addresses without a rule.

All work is done by column functions and Spark's own tree learner.  Training
takes at most ``TRAINING_URLS`` different addresses, drawn by hash; suffix
statistics cover all of them.  A null address, or one without ``://``, has an
empty host and path and is judged by the model.  If the rules label only one
way, or nothing, there is nothing to learn and the rest is allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.session import cut

TRAINING_URLS = 20_000
TREES = 15
TREE_DEPTH = 4
PRIOR_URLS = 20.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of the longest matching rule's ``rule`` and ``verdict``, null if none matches."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits a character, from how often each character occurs."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    bits = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: F.when(c == "", total).otherwise(total - share(c) * F.log2(share(c))))
    return F.when(size > 0, bits).otherwise(0.0)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how an address is written."""
    size = F.length(url)
    digits = size - F.length(F.translate(url, "0123456789", ""))
    return {
        "length": size, "host_length": F.length(host), "host_parts": F.size(F.split(host, r"\.")),
        "depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")),
        "digit_ratio": digits / F.greatest(size, F.lit(1)), "entropy": _entropy(host),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")), "hyphens": F.regexp_count(host, F.lit("-")),
        "secure": url.startswith("https:").cast("int"), "fragment": F.contains(url, F.lit("#")).cast("int"),
    }


_FEATURES = ["length", "host_length", "host_parts", "depth", "digit_ratio", "entropy", "parameters", "hyphens",
             "secure", "fragment", "suffix_blocked", "section_blocked"]


def describe(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """``urls`` (address in ``url``) with host, path, matching rule and verdict, and lexical features."""
    host, path = url_parts(F.col("url"))
    parted = urls.withColumns({"host": host, "path": path})
    found = parted.withColumn("match", match_rule(F.col("host"), F.col("path"), rules))
    return found.withColumns({
        "suffix": F.substring_index("host", ".", -1), "section": F.regexp_extract("path", "^/([^/]*)", 1),
    } | lexical_features(F.coalesce("url", F.lit("")), F.col("host"), F.col("path")))


def _blocked_shares(labelled: DataFrame, part: str, overall: float) -> DataFrame:
    """Smoothed share of blocked addresses for each value of ``part``, over all labelled addresses."""
    share = (F.sum("label") + PRIOR_URLS * overall) / (F.count("*") + PRIOR_URLS)
    return cut(labelled.groupBy(part).agg(share.alias(f"{part}_blocked")))


def judge_urls(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` (null without one) and ``verdict``, for every row.

    ``urls`` needs a column ``url``; columns named like those added are replaced.
    """
    described = describe(urls.select(F.struct(*urls.columns).alias("given"), "url"), rules)
    labelled = (described.where(F.col("match").isNotNull()).dropDuplicates(["url"])
                .withColumn("label", (F.col("match.verdict") == "block").cast("double")))
    seen = labelled.agg(F.avg("label").alias("blocked")).first().blocked
    verdict = F.lit("allow")
    if seen and seen < 1:
        shares = {part: _blocked_shares(labelled, part, seen) for part in ("suffix", "section")}

        def with_shares(rows: DataFrame) -> DataFrame:
            for part, share in shares.items():
                rows = rows.join(share, part, "left").fillna(seen, [f"{part}_blocked"])
            return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(rows)

        sample = cut(labelled.orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS))
        model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=0).fit(with_shares(sample).select("features", "label"))
        described = model.transform(with_shares(described))
        verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    added = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("match.rule"),
             "verdict": F.coalesce(F.col("match.verdict"), verdict)}
    return described.select(*[F.col("given").getField(c).alias(c) for c in urls.columns if c not in added],
                            *[c.alias(n) for n, c in added.items()])

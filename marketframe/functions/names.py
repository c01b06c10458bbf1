"""Column functions over company names.

Cleaning puts workbook names into the listing's style: every run of
letters is title-cased (runs are broken by any non-letter, digits too, so
``7X`` stays ``7X`` and ``CO-OP`` becomes ``Co-Op``), then ``Ltd`` becomes
``Limited``.  Plain ``initcap`` only breaks words at spaces, so the runs are
split with a regular expression and rejoined.

Similarity is a 0-100 score over normalised text: lower case, every run of
characters outside ``a-z0-9`` collapsed to one space, trimmed.  For
normalised ``a`` and ``b`` with longer length ``L`` the ratio is
``floor(100 * (L - levenshtein(a, b)) / L)`` (0 when both are empty); the
score is the better of the ratio of the texts and of their words sorted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix spelling the listing uses, and the abbreviation workbooks use.
SHORT_SUFFIX, LONG_SUFFIX = "Ltd", "Limited"


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every letter run, lower-case the rest."""
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(runs, lambda r: F.when(
        r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.when(c.isNotNull(), F.array_join(fixed, ""))


def expand_suffix(c: Column) -> Column:
    """Replace every ``Ltd`` with ``Limited``."""
    return F.replace(c, F.lit(SHORT_SUFFIX), F.lit(LONG_SUFFIX))


def clean_name(c: Column) -> Column:
    """A raw workbook name in the listing's style."""
    return expand_suffix(title_case(c))


def name_key(c: Column) -> Column:
    """Case-free match key: lower case, nothing trimmed."""
    return F.lower(c)


def normalise(c: Column) -> Column:
    """Lower case, runs outside ``a-z0-9`` as one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", " "))


def sort_words(normalised: Column) -> Column:
    """The space-separated words of a normalised text in sorted order."""
    return F.array_join(F.array_sort(F.split(normalised, " ")), " ")


def ratio(a: Column, b: Column) -> Column:
    """``floor(100 * (L - levenshtein) / L)`` with ``L`` the longer length."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(0)).otherwise(
        F.floor(F.lit(100) * (longest - F.levenshtein(a, b)) / longest).cast("int"))


def score(norm_a: Column, sorted_a: Column, norm_b: Column, sorted_b: Column) -> Column:
    """The name score from normalised texts and their sorted-word forms."""
    return F.greatest(ratio(norm_a, norm_b), ratio(sorted_a, sorted_b))


def trigrams(c: Column) -> Column:
    """The overlapping three-character pieces of a text, one per position."""
    n = F.length(c)
    return F.when(n >= 3, F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(c, i, 3))).otherwise(
        F.array().cast("array<string>"))

"""Name functions against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketframe.functions.names import clean_name, normalise, score, sort_words


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def py_norm(s: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", s.lower()).strip()


def py_ratio(a: str, b: str) -> int:
    n = max(len(a), len(b))
    return 0 if n == 0 else math.floor(100 * (n - levenshtein(a, b)) / n)


def py_score(a: str, b: str) -> int:
    na, nb = py_norm(a), py_norm(b)
    sa, sb = " ".join(sorted(na.split(" "))), " ".join(sorted(nb.split(" ")))
    return max(py_ratio(na, nb), py_ratio(sa, sb))


def py_clean(s: str) -> str:
    titled = re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)
    return titled.replace("Ltd", "Limited")


names = st.text(alphabet="abcAB XYZ&-.()01ltdLTD", max_size=14)


@settings(max_examples=20, deadline=None)
@given(pairs=st.lists(st.tuples(names, names), min_size=1, max_size=30))
def test_score_equals_python_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    na, nb = normalise(F.col("a")), normalise(F.col("b"))
    got = [r.s for r in df.select(score(na, sort_words(na), nb, sort_words(nb)).alias("s")).collect()]
    assert got == [py_score(a, b) for a, b in pairs]


@settings(max_examples=20, deadline=None)
@given(raw=st.lists(st.text(alphabet="abcÀéöXY 7&-.ltdLTD", max_size=16), min_size=1, max_size=30))
def test_cleaning_equals_python_rule(spark, raw):
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r.n for r in df.select(clean_name(F.col("raw")).alias("n")).collect()]
    assert got == [py_clean(r) for r in raw]

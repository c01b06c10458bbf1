"""Certain spans against plain Python regular expressions; redaction; odd and very long texts."""

import random
import re

from pyspark.sql import functions as F

from marketframe.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made up for the test: pieces that touch and overlap in every way.
PIECES = ["a", "b.c", "@", "x_", "1", "22", "255", ".", "-", " ", "+", "(", "é", "4111111111111111", "4111 1111 1111 1111",
          "1.2.3.4", "a@b.co", "\n", "😀", "+1 555 123 4567", "card "]


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def certain(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                spans.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(spans)


def test_certain_spans_equal_plain_python(spark):
    chance = random.Random(4)
    texts = [None, "", "a@b.c_d@e.f"] + ["".join(chance.choices(PIECES, k=chance.randint(1, 12))) for _ in range(1500)]
    found = pd.find_candidates(spark.createDataFrame([(t,) for t in texts], "text string"))
    for row in found.select("text", pd.listed(F.col("candidates"), True).alias("spans")).collect():
        assert row.spans == certain(row.text)


def test_redaction_leaves_other_text_alone(spark):
    # Made up for the test.
    texts = {1: "Write to ann@example.org or +1 555 123 4567 é.", 2: "No data, 3 apples.", 3: None, 4: "1.2.3.4"}
    rows = pd.redact(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {1: "Write to <email> or <phone> é.", 2: texts[2], 3: None, 4: "<ip>"}


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    assert pd.redact(odd_documents).exceptAll(odd_documents).count() == 0
    assert pd.redact(no_documents).count() == 0


def test_long_texts_take_one_pass(spark):
    texts = [("a" * 500000,), ("1.1." * 50000,), ("a@b.co " * 20000,), ("+1" + " " * 300000,)]
    sizes = pd.find_candidates(spark.createDataFrame(texts, "text string")).select(F.size("candidates.email").alias("n")).collect()
    assert [r.n for r in sizes] == [0, 0, 20000, 0]

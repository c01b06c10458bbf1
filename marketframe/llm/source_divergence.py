"""How far the sources of a language differ in their words, and the words that set each apart.

Tasks fold whole documents into stripes: for every term of a language, the
documents and occurrences in each source.  A task that holds ``STRIPES`` terms
sends them on and starts anew, so its memory is bounded.  Spark merges the
stripes of a term and keeps terms of at least ``MIN_DOCUMENTS`` documents.  The
merged stripes give the divergences directly: a task lays a batch of them out as
a table of terms by sources and adds up all pairs of columns, so what it passes
on follows the number of sources and never that of terms.

Shares are smoothed and counted in billionths, ``1 + floor(10**9 * (count + 2) /
(total + 2 * terms))``, and two shares p and q differ by ``floor((p - q)**2 /
(p + q))``.  All arithmetic is on integers, and exact for languages of up to
9 * 10**15 words.

Terms are runs of letters, any character beyond ASCII counting as one; A to Z
are lower-cased.  Null texts, languages and sources count as empty strings.
Repeated rows are separate documents.  Other columns are ignored.  A language
in which no term is frequent enough has divergences of 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.session import cut

MIN_DOCUMENTS = 10
TOP_TERMS = 10
STRIPES = 1 << 17
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_SPILLED = "lang string, term string, source string, documents long, n long"
_FOUND = "lang string, source string, part string, item string, value long"


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_LETTERS).split()


def _spill(stripes: dict[tuple[str, bytes], dict[str, list[int]]]) -> pa.RecordBatch:
    rows = [(lang, term, source, *counts) for (lang, term), stripe in stripes.items() for source, counts in stripe.items()]
    lang, term, source, documents, n = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(lang), pa.array(term, pa.binary()).cast(pa.string()), pa.array(source), pa.array(documents), pa.array(n)],
        names=["lang", "term", "source", "documents", "n"])


def fold_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents (``lang, source, text``) of one task, a row for every source of a stripe."""
    stripes: dict[tuple[str, bytes], dict[str, list[int]]] = {}
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            for term, n in Counter(terms(text)).items():
                counts = stripes.setdefault((lang, term), {}).setdefault(source, [0, 0])
                counts[0] += 1
                counts[1] += n
            if len(stripes) >= STRIPES:
                yield _spill(stripes)
                stripes = {}
    if stripes:
        yield _spill(stripes)


def merge_stripes(docs: DataFrame, least: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term, counts`` (an array of ``source, n``) of the terms in at least ``least`` documents of their language."""
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Tasks have combined their rows already, so one shuffle by term serves both aggregates.
    spilled = plain.mapInArrow(fold_documents, _SPILLED).repartition("lang", "term")
    return (spilled.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("documents") >= least).drop("documents"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / totals)`` by long division, so that no product leaves 64 bits."""
    whole, rest = np.zeros_like(counts), counts
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // totals, rest % totals
    return 1 + whole


def _differ(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Language:
    """The sources of a language with their words in kept terms, and how many terms are kept."""

    def __init__(self, sources: list[str], words: list[int], n_terms: int) -> None:
        self.sources = sources
        self.totals = np.array([*words, sum(words)], dtype=np.int64) + 2 * n_terms
        self.pairs = np.zeros((len(sources), len(sources)), dtype=np.int64)

    def add(self, stripes: pa.ListArray) -> np.ndarray:
        """Add stripes to ``pairs``; return what sets each source (across) apart in each term (down), -1 for nothing."""
        found, count = stripes.flatten(), np.zeros((len(stripes), len(self.sources) + 1), dtype=np.int64)
        at = pc.index_in(found.field("source"), pa.array(self.sources, pa.string())).to_numpy(zero_copy_only=False)
        count[np.repeat(np.arange(len(stripes)), pc.list_value_length(stripes)), at] = found.field("n")
        count[:, -1] = count.sum(axis=1)
        share = shares(count + 2, self.totals)
        for i in range(len(self.sources)):
            apart = _differ(share[:, i, None], share[:, i + 1:-1]).sum(axis=0)
            self.pairs[i, i + 1:] += apart
            self.pairs[i + 1:, i] += apart
        return np.where((count > 0) & (share > share[:, -1:]), _differ(share, share[:, -1:]), -1)[:, :-1]


def _rows(lang: str, source: list[str], part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    fixed = [pa.repeat(pa.scalar(lang), len(value)), pa.array(source, pa.string()), pa.repeat(pa.scalar(part), len(value))]
    return pa.RecordBatch.from_arrays([*fixed, item, pa.array(value)], names=["lang", "source", "part", "item", "value"])


def divergences(docs: DataFrame, least: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language in ``docs`` (``lang, source, text``).

    Rows of part ``pair`` hold the divergence from each other source, those of
    part ``term`` the ``top`` terms that the source uses more than its language
    does.  Ranks go by falling value, then by item.
    """
    spark, kept = docs.sparkSession, cut(merge_stripes(docs, least))
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    words = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = cut(groups.join(words, ["lang", "source"], "left").na.fill(0, ["n"]))
    # One number for each source of a language; the result has a row for each pair of them.
    n_terms = {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()}
    sizes: dict[str, list[tuple[str, int]]] = {}
    for r in groups.orderBy("lang", "source").collect():
        sizes.setdefault(r.lang, []).append((r.source, r.n))
    shared = spark.sparkContext.broadcast({lang: ([s for s, _ in of], [n for _, n in of], n_terms[lang])
                                           for lang, of in sizes.items() if lang in n_terms})

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, Language] = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                mine = batch.filter(pc.equal(batch.column("lang"), lang))
                language = languages.get(lang) or languages.setdefault(lang, Language(*shared.value[lang]))
                apart = language.add(mine.column("counts"))
                # All terms as good as the last of the batch's best, so that Spark settles ties by name.
                bar = -np.partition(-apart, top - 1, axis=0)[top - 1] if len(apart) > top else 0
                term, source = np.nonzero((apart >= bar) & (apart >= 0))
                yield _rows(lang, [language.sources[s] for s in source], "term", mine.column("term").take(pa.array(term)), apart[term, source])
        for lang, language in languages.items():
            names = language.sources
            one, other = np.nonzero(~np.eye(len(names), dtype=bool))
            yield _rows(lang, [names[i] for i in one], "pair", pa.array([names[i] for i in other], pa.string()), language.pairs[one, other])

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.join(others, "lang").where("source <> item")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    found = kept.mapInArrow(emit, _FOUND).unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))

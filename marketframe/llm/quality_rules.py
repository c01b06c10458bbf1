"""Quality rules for documents: word statistics and n-gram perplexity bands.

The language model is an interpolated modified Kneser-Ney model over byte
trigrams, one per language.  Spark counts the trigrams of all documents; the
model keeps each order as a sorted array of keys beside its log
probabilities.  An alphabet of 256 bytes bounds it: 2**24 trigrams a
language, and some tens of thousands in practice.  A document is judged by
its perplexity: each language and text length has a lower and an upper band
limit, set from the spread of all its documents, and texts outside the band are
rejected (too predictable: boilerplate and repetition; too surprising: noise).
Short texts have wider bands, since the mean over few bytes varies more.

Null texts count as empty.  A document without a language is judged with the
others that have none.  A document without a byte has no perplexity and is
left to the word rules.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.text_arrays import Texts, mix, slices, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
BAND_SPREADS = 3.0
SHORT_BITS, LONG_BITS = 7, 11  # texts under 2**7 characters share a band, and those of 2**10 or more

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True
_STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _counts(texts: Texts) -> list[np.ndarray]:
    """The word, symbol and repetition counts of every text of a slice."""
    begin, end = texts.words()
    owner = texts.owner(begin)
    per_text = lambda at, weights=None: np.bincount(at, weights, minlength=texts.n).astype(np.int64)
    first_bytes = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    chars = per_text(owner, first_bytes[end] - first_bytes[begin])
    symbols = per_text(texts.owner(np.flatnonzero(_SYMBOL[texts.data])))

    hashes = texts.hashes(begin, end)
    keys, first = windows(hashes, owner, REPEAT_WORDS)
    again = first[_repeated(keys ^ mix(owner[first]))]
    cover = np.zeros(len(begin) + 1, dtype=np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WORDS, -1)
    repeated = per_text(owner[np.cumsum(cover[:-1]) > 0])

    line_begin, line_end = texts.lines()
    filled = np.searchsorted(begin, line_begin) < np.searchsorted(begin, line_end)
    line_begin, line_end = line_begin[filled], line_end[filled]
    line_owner = texts.owner(line_begin)
    line_keys = texts.hashes(line_begin, line_end) ^ mix(line_owner)
    later = np.ones(len(line_keys), dtype=bool)
    later[np.unique(line_keys, return_index=True)[1]] = False
    return [per_text(owner), chars, symbols, per_text(line_owner[later]), repeated]


def word_statistics(text) -> F.Column:
    """Struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` over whole texts."""

    @F.arrow_udf(_STATS)
    def stats(column: pa.Array) -> pa.Array:
        parts = [_counts(Texts(column[a:b])) for a, b in slices(column)]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
        return pa.StructArray.from_arrays([pa.array(c) for c in columns],
                                          names=[f.split()[0] for f in _STATS.split(", ")])

    return stats(text)


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte trigrams of every text and their owner; two zero bytes stand before each text."""
    size = len(texts.data)
    flat = np.zeros(size + 2 * texts.n, dtype=np.int64)
    owner = np.repeat(np.arange(texts.n), texts.ends - texts.starts)
    place = np.arange(size) + 2 * (owner + 1)
    flat[place] = texts.data
    return flat[place - 2] << 16 | flat[place - 1] << 8 | flat[place], owner


def count_trigrams(docs: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all documents, counted within tasks before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes = langs.indices.fill_null(len(langs.dictionary)).to_numpy(zero_copy_only=False).astype(np.int64)
            names = pa.concat_arrays([langs.dictionary.cast(pa.string()), pa.nulls(1, pa.string())])
            parts = []
            for a, b in slices(batch.column(1)):
                grams, owner = _trigrams(Texts(batch.column(1)[a:b]))
                parts.append(np.unique(codes[a:b][owner] << 24 | grams, return_counts=True))
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(keys >> 24)), pa.array(keys & 0xFFFFFF), pa.array(n)],
                                             names=["lang", "gram", "n"])

    counted = docs.select(F.col("lang").cast("string"), "text").mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (max(1, int((n == k).sum())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7])


class KneserNey:
    """One language's byte trigram model: per order, sorted keys and natural log probabilities."""

    def __init__(self, grams: np.ndarray, n: np.ndarray) -> None:
        order = np.argsort(grams)
        grams, n = grams[order], n[order]
        pairs, pair_n = np.unique(grams & 0xFFFF, return_counts=True)  # in how many contexts a pair ends a trigram
        singles, single_n = np.unique(pairs & 0xFF, return_counts=True)
        base = np.full(256, 1 / 256)
        p1, rest1 = self._level(singles, single_n, np.zeros(len(singles), dtype=np.int64), base[singles])
        self.p1 = base * rest1[0]
        self.p1[singles] = p1
        p2, rest2 = self._level(pairs, pair_n, pairs >> 8, self.p1[pairs & 0xFF])
        self.pairs, self.log2 = pairs, np.log(p2)
        self.rest2 = np.zeros(256)
        self.rest2[np.unique(pairs >> 8)] = np.log(rest2)
        p3, rest3 = self._level(grams, n, grams >> 8, np.exp(self._pair_log(grams & 0xFFFF)))
        self.grams, self.log3 = grams, np.log(p3)
        self.contexts, self.rest3 = np.unique(grams >> 8), np.log(rest3)

    @staticmethod
    def _level(keys: np.ndarray, n: np.ndarray, context: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each seen key, and of each context the mass left to the lower order."""
        cut = _discounts(n)[np.minimum(n, 3)]
        _, at = np.unique(context, return_inverse=True)
        total, left = np.bincount(at, n), np.bincount(at, cut)
        return (n - cut + left[at] * lower) / total[at], left / total

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        return at, keys[at] == wanted

    def _pair_log(self, wanted: np.ndarray) -> np.ndarray:
        at, seen = self._find(self.pairs, wanted)
        return np.where(seen, self.log2[at], self.rest2[wanted >> 8] + np.log(self.p1[wanted & 0xFF]))

    def log_probability(self, wanted: np.ndarray) -> np.ndarray:
        at, seen = self._find(self.grams, wanted)
        out = self.log3[at]
        missing = np.flatnonzero(~seen)
        context, known = self._find(self.contexts, wanted[missing] >> 8)
        out[missing] = np.where(known, self.rest3[context], 0.0) + self._pair_log(wanted[missing] & 0xFFFF)
        return out


def fit(docs: DataFrame) -> dict[str | None, KneserNey]:
    """The models of all languages in ``docs``, from the counts over all documents."""
    counts = count_trigrams(docs).toArrow()
    langs = counts.column("lang").combine_chunks()
    grams, n = (counts.column(c).to_numpy() for c in ("gram", "n"))
    models = {}
    for lang in pc.unique(langs).to_pylist():
        mine = (pc.is_null(langs) if lang is None else pc.equal(langs, lang).fill_null(False)).to_numpy(zero_copy_only=False)
        models[lang] = KneserNey(grams[mine], n[mine])
    return models


def log_perplexity(docs: DataFrame, models: dict[str | None, KneserNey]) -> F.Column:
    """Mean negative log probability a byte under the document's language model; null without a byte."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("double")
    def measure(lang: pa.Array, text: pa.Array) -> pa.Array:
        names, out = lang.to_pylist(), []
        for a, b in slices(text):
            texts = Texts(text[a:b])
            grams, owner = _trigrams(texts)
            codes = {name: i for i, name in enumerate(dict.fromkeys(names[a:b]))}
            of_text = np.array([codes[name] for name in names[a:b]])
            logs = np.zeros(len(grams))
            for name, code in codes.items():
                mine = np.flatnonzero(of_text[owner] == code)
                if len(mine):  # a language of empty texts has no model
                    distinct, at = np.unique(grams[mine].astype(np.int32), return_inverse=True)
                    logs[mine] = shared.value[name].log_probability(distinct.astype(np.int64))[at]
            sizes = texts.ends - texts.starts
            with np.errstate(invalid="ignore", divide="ignore"):
                out.append(-np.bincount(owner, logs, minlength=texts.n) / sizes)
        values = np.concatenate(out) if out else np.zeros(0)
        return pa.array(values, mask=np.isnan(values))

    return measure(docs["lang"].cast("string"), docs["text"])


def measure(docs: DataFrame, models: dict[str | None, KneserNey]) -> DataFrame:
    """``docs`` with a struct ``words`` of word statistics and ``log_ppl``; columns of these names are replaced."""
    return docs.withColumns({"words": word_statistics(F.col("text")), "log_ppl": log_perplexity(docs, models)})


def _length_class() -> Column:
    """Binary digits of the number of characters in words, so that each class spans a doubling."""
    return F.least(F.greatest(F.length(F.bin("words.word_chars")), F.lit(SHORT_BITS)), F.lit(LONG_BITS))


def bands(measured: DataFrame, spreads: float = BAND_SPREADS) -> DataFrame:
    """``lang, length_class, low, high``: the language's usual median plus and minus ``spreads`` quartile gaps.

    A class is given at least the gap of the longer ones, so a class of few
    texts is not judged by those alone.
    """
    quartiles = F.percentile_approx("log_ppl", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(10000))
    classes = (measured.where("log_ppl IS NOT NULL").groupBy("lang", _length_class().alias("length_class"))
               .agg(quartiles.alias("q"), F.count("*").alias("n")))
    # A few rows a language.
    all_, longer = Window.partitionBy("lang"), Window.partitionBy("lang").orderBy(F.desc("length_class"))
    middle = F.sum(F.col("n") * F.col("q")[1]).over(all_) / F.sum("n").over(all_)
    gap = F.greatest(F.max(F.col("q")[2] - F.col("q")[0]).over(longer), F.lit(0.01))
    return (classes.select("lang", "length_class", middle.alias("middle"), gap.alias("gap"))
            .select("lang", "length_class", (F.col("middle") - spreads * F.col("gap")).alias("low"),
                    (F.col("middle") + spreads * F.col("gap")).alias("high")))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` (too short or too repetitive) and the final ``kept``."""
    words = F.col("words")
    failed = (words["n_words"] < MIN_WORDS) | (100 * words["n_repeat_words"] > MAX_REPEATED_PERCENT * words["n_words"])
    # A few rows a language, so small enough to broadcast.
    sides = limits.withColumnsRenamed({"lang": "_lang", "length_class": "_class", "low": "_low", "high": "_high"})
    inside = F.coalesce(F.col("log_ppl").between(F.col("_low"), F.col("_high")), F.lit(True))
    same = measured["lang"].eqNullSafe(sides["_lang"]) & (_length_class() == sides["_class"])
    return (measured.join(F.broadcast(sides), same, "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & inside).drop("_lang", "_class", "_low", "_high"))

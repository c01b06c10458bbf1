"""Language-model scoring by context-tree weighting over bytes.

Each byte is coded as eight binary decisions, and each decision is predicted
from the bytes before it.  Every context of up to ``DEPTH`` bytes that occurs
in the training texts keeps a Krichevsky-Trofimov estimate of its decisions,
and context-tree weighting mixes the estimates along a context's path: a node
weighs its own estimate against those of its longer contexts by how well each
would have coded the training texts.  A decision never met after a context is
predicted from the longest shorter context that met it, so the probabilities
of all next bytes add up to one.  The score of a text is the log10 probability
of its bytes, A to Z in lower case, and of its end.

No context is left out, whatever the corpus.  Spark counts all byte runs and
spreads them by the last ``SHARED + 1`` bytes of their context, so that tasks
weigh whole branches of the tree.  Only the ``SHARED`` topmost levels are
weighed together: at most 65,536 contexts of 255 decisions.  The result is a
table with the log probability of every byte run of the documents.

Beside it stands a plain word-frequency score for comparison.  The commonest
``FREQUENT_RUNS`` runs and ``FREQUENT_WORDS`` words are looked up within tasks
and all others are joined, so every run and word meets its exact value.

Null texts count as empty.  Documents whose training condition is null are
not learned from.  Without training texts every bit is even and no word is
known.  Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.text_arrays import Texts, slices
from marketframe.session import stored

DEPTH = 5
SHARED = 2
BRANCH_RUNS = 1 << 18
FREQUENT_RUNS = 1 << 21
FREQUENT_WORDS = 1 << 19
SMOOTHING = 0.1
END_WORD = 0x7E57E4D
_RUN, _WORD = 0, 1
_CACHE = 1 << 22


def _runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``DEPTH`` before it as one integer, and its text; a zero byte ends and precedes a text."""
    lengths = texts.ends - texts.starts
    owner = np.repeat(np.arange(texts.n), lengths)
    flat = np.zeros(len(texts.data) + (DEPTH + 1) * texts.n, dtype=np.int64)
    flat[np.arange(len(texts.data)) + (DEPTH + 1) * owner + DEPTH] = texts.data
    runs = np.zeros(len(flat) - DEPTH if len(flat) else 0, dtype=np.int64)
    for k in range(DEPTH + 1):
        runs = runs << 8 | flat[k:k + len(runs)]
    coded = np.repeat(np.arange(texts.n), lengths + 1)
    return runs[np.arange(len(coded)) + DEPTH * coded], coded


def _merged(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """The distinct keys of all parts, with the sums of the other columns."""
    keys, *counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return [keys[first], *(np.add.reduceat(n[order], first) for n in counts)]


def count_corpus(texts: DataFrame) -> DataFrame:
    """``kind, key, times, n``: how often each byte run and word occurs in ``text``, and how often where ``learn`` holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[int, list] = {_RUN: [], _WORD: []}
            for learn in (0, 1):
                column = batch.column(0).filter(pc.equal(batch.column(1), bool(learn)))
                found = [(_WORD, np.full(len(column), END_WORD))]
                for a, b in slices(column):
                    cut_texts = Texts(column[a:b]).lowered()
                    found += [(_RUN, _runs(cut_texts)[0]), (_WORD, cut_texts.hashes(*cut_texts.words()).view(np.int64))]
                    for kind, keys in found:
                        keys, times = np.unique(keys, return_counts=True)
                        parts[kind].append((keys, times, times * learn))
                    found = []
            for kind, counted in parts.items():
                if counted:
                    keys, times, n = _merged(counted)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, dtype=np.int32)), pa.array(keys), pa.array(times),
                                                      pa.array(n)], names=["kind", "key", "times", "n"])

    return (texts.select("text", "learn").mapInArrow(count, "kind int, key long, times long, n long")
            .groupBy("kind", "key").agg(F.sum("times").alias("times"), F.sum("n").alias("n")))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x of at least one half."""
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(product)


def _kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    out = np.zeros(zeros.shape)
    seen = (zeros + ones) > 0
    a, b = zeros[seen], ones[seen]
    out[seen] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1) - np.log(np.pi)
    return out


def _weigh(context: np.ndarray, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, coded: np.ndarray | None,
           depths: range) -> tuple[list[tuple], tuple]:
    """Weigh the decisions ``node`` after each context, from the longest of ``depths`` to the shortest.

    ``coded`` is the log probability that the next longer contexts give their
    decisions; without it the longest depth holds the leaves.  Returns, for
    each depth, the place of every row with the weight of the own estimate,
    the estimate of a one and whether the decision was met; and the decisions
    at the shortest depth in the form of the arguments.
    """
    path, at = [], np.arange(len(context))
    for depth in depths:
        keys, to = np.unique((context & ((1 << 8 * depth) - 1)) << 8 | node, return_inverse=True)
        total = lambda column: np.bincount(to, column, len(keys))
        zeros, ones, longer = total(zeros), total(ones), None if coded is None else total(coded)
        own = _kt(zeros, ones)
        coded = own if longer is None else np.logaddexp(own, longer) - np.log(2)
        stay = np.ones(len(keys)) if longer is None else np.exp(own - np.log(2) - coded)
        at, context, node = to[at], keys >> 8, keys & 0xFF
        path.append((at, stay, (ones + 0.5) / (zeros + ones + 1), zeros + ones > 0))
    return path, (context, node, zeros, ones, coded)


def _mix(path: list[tuple], longer: np.ndarray) -> np.ndarray:
    """Probability of a one for every row of a path, given that of its longer contexts; NaN where none met the decision."""
    for at, stay, estimate, met in path:
        own, stay = estimate[at], stay[at]
        longer = np.where(met[at], np.where(np.isnan(longer), own, stay * own + (1 - stay) * longer), np.nan)
    return longer


def _decisions(following: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The eight decisions that code a byte: the node of the binary tree over bytes, and the bit taken there."""
    for level in range(8):
        yield 1 << level | following >> 8 - level, following >> 7 - level & 1


def _branches(runs: pa.Table) -> pa.Table:
    """Weigh the contexts longer than ``SHARED`` bytes.

    Returns a row for each run, with the probability of a one at its eight
    decisions, and a row for each decision after ``SHARED`` bytes.
    """
    run, times, n = (runs.column(c).to_numpy() for c in ("key", "times", "n"))
    ones, cells = np.empty((len(run), 8), dtype=np.float32), []
    for level, (node, bit) in enumerate(_decisions(run & 0xFF)):
        path, (context, node, zeros, one, coded) = _weigh(run >> 8, node, n * (1 - bit), n * bit, None, range(DEPTH, SHARED, -1))
        ones[:, level] = _mix(path, np.full(len(run), np.nan))
        cells.append(((context & ((1 << 8 * SHARED) - 1)) << 8 | node, zeros, one, coded))
    cell, *sums = _merged(cells)
    columns = {"run": pa.array(run), "times": pa.array(times),
               "ones": pa.FixedSizeListArray.from_arrays(pa.array(ones.ravel()), 8).cast(pa.list_(pa.float32()))}
    below = {"cell": pa.array(cell)} | {c: pa.array(s) for c, s in zip(("zeros", "one", "coded"), sums)}
    return pa.concat_tables([pa.table(columns), pa.table(below)], promote_options="default")


def run_scores(counted: DataFrame) -> DataFrame:
    """``key, times, value``: the log10 probability of each counted run's last byte after the bytes before it."""
    runs = counted.where(F.col("kind") == _RUN)
    branches = runs.count() // BRANCH_RUNS + 1
    branch = F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * (SHARED + 1)) - 1))), F.lit(branches))
    weighed = stored(runs.select("key", "times", "n", branch.alias("branch")).groupBy("branch").applyInArrow(
        lambda table: _branches(table), "run long, times long, ones array<float>, cell long, zeros double, one double, coded double"))
    # At most 65,536 contexts of 255 decisions, whatever the corpus.
    top = (weighed.where(F.col("cell").isNotNull()).groupBy("cell")
           .agg(F.sum("zeros").alias("zeros"), F.sum("one").alias("one"), F.sum("coded").alias("coded")).orderBy("cell").toArrow())
    cell, zeros, one, coded = (top.column(c).to_numpy() for c in ("cell", "zeros", "one", "coded"))
    path, _ = _weigh(cell >> 8, cell & 0xFF, zeros, one, coded, range(SHARED, -1, -1))
    # The mix is linear in what the longer contexts say: its values at zero and one, and without them, tell all.
    ends = [np.nan_to_num(_mix(path, np.full(len(cell), x)), nan=0.5).astype(np.float32) for x in (0.0, 1.0, np.nan)]
    shared = counted.sparkSession.sparkContext.broadcast((cell, *ends))

    @F.arrow_udf("double")
    def value(run: pa.Array, ones: pa.Array) -> pa.Array:
        cells, at_zero, at_one, alone = shared.value
        run, ones = run.to_numpy(), ones.flatten().to_numpy().reshape(-1, 8)
        total = np.zeros(len(run))
        for level, (node, bit) in enumerate(_decisions(run & 0xFF)):
            at = np.searchsorted(cells, (run >> 8 & ((1 << 8 * SHARED) - 1)) << 8 | node)
            longer = ones[:, level].astype(np.float64)
            p = np.where(np.isnan(longer), alone[at], at_zero[at] * (1 - longer) + at_one[at] * longer)
            total += np.log10(np.clip(np.where(bit == 1, p, 1 - p), 1e-12, 1))
        return pa.array(total)

    return stored(weighed.where(F.col("run").isNotNull()).select(F.col("run").alias("key"), "times", value("run", "ones").alias("value")))


def _commonest(table: DataFrame, most: int) -> tuple[Column, np.ndarray, np.ndarray]:
    """A condition that at most ``most`` of the most frequent rows meet, and their keys, sorted, with their values."""
    size = F.floor(F.log2("times") * 16)
    sizes = table.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()  # at most 1,024 rows
    least, rows = 1 << 10, 0
    for r in sizes:
        rows += r["count"]
        if rows > most:
            break
        least = r.size
    found = table.where(size >= least).select("key", "value").toArrow()
    keys, values = found.column("key").to_numpy(), found.column("value").to_numpy()
    order = np.argsort(keys)
    return size < least, keys[order], values[order].astype(np.float64)


class _Lookup:
    """Finds the values of keys in a task and remembers where it has met them; NaN for keys it does not hold."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values = np.append(keys, np.iinfo(np.int64).max), np.append(values, np.nan)
        self.met, self.value = np.full(_CACHE, -1, dtype=np.int64), np.zeros(_CACHE, dtype=np.float32)

    def exact(self, wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.values[at], np.nan)

    def remembered(self, wanted: np.ndarray) -> np.ndarray:
        place = ((wanted.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)
        out = self.value[place].astype(np.float64)
        new = np.flatnonzero(self.met[place] != wanted)
        if len(new):
            out[new] = self.exact(wanted[new])
            self.met[place[new]] = wanted[new]
            self.value[place] = np.where(self.met[place] == wanted, out, self.value[place])
        return out


def _per_text(values: np.ndarray, of: np.ndarray, n: int) -> list[np.ndarray]:
    """``values`` as one array for each of ``n`` texts."""
    order = np.argsort(of, kind="stable")
    bounds = np.searchsorted(of[order], np.arange(n + 1))
    return [values[order[i:j]] for i, j in zip(bounds[:-1], bounds[1:])]


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """``docs`` with ``n_tokens, n_known, train_tokens, base_score`` and ``score``, learned from the rows where ``learn`` holds."""
    counted = stored(count_corpus(docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn"))))
    words = counted.where(F.col("kind") == _WORD).select("key", "times", "n", F.log10(F.col("n") + SMOOTHING).alias("value"))
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    divisor = float(np.log10(max(totals.tokens + SMOOTHING * (totals.distinct + 1), SMOOTHING)))
    runs = run_scores(counted)
    rare_run, *frequent_runs = _commonest(runs, FREQUENT_RUNS)
    rare_word, *frequent_words = _commonest(words, FREQUENT_WORDS)
    # At most FREQUENT_RUNS and FREQUENT_WORDS pairs of numbers.
    frequent = docs.sparkSession.sparkContext.broadcast((frequent_runs, frequent_words))
    unknown = float(np.log10(SMOOTHING)) + 1e-9
    held: list[_Lookup] = []

    @F.arrow_udf("n_tokens long, n_known long, base double, score double, runs array<long>, words array<long>")
    def measure(text: pa.Array) -> pa.Array:
        if not held:
            held.extend(_Lookup(*pairs) for pairs in frequent.value)
        columns, others = [], ([], [])
        for a, b in slices(text):
            texts = Texts(text[a:b]).lowered()
            run, coded = _runs(texts)
            begin, end = texts.words()
            word = np.concatenate((texts.hashes(begin, end).view(np.int64), np.full(texts.n, END_WORD)))
            owner = np.concatenate((texts.owner(begin), np.arange(texts.n)))
            score, base = held[0].remembered(run), held[1].exact(word)
            per_text = lambda of, weights=None: np.bincount(of, weights, minlength=texts.n)
            columns.append((per_text(owner), per_text(owner[base > unknown]), per_text(owner, np.nan_to_num(base)),
                            per_text(coded, np.nan_to_num(score))))
            for found, keys, values, of in ((others[0], run, score, coded), (others[1], word, base, owner)):
                rare = np.isnan(values)
                found.extend(_per_text(keys[rare], of[rare], texts.n))
        tokens, known, base, scores = (np.concatenate(c) for c in zip(*columns)) if columns else [np.zeros(0)] * 4
        return pa.StructArray.from_arrays(
            [pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base.astype(np.float64)),
             pa.array(scores.astype(np.float64)), *(pa.array(o, pa.list_(pa.int64())) for o in others)],
            names=["n_tokens", "n_known", "base", "score", "runs", "words"])

    measured = stored(docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"),
                                  F.monotonically_increasing_id().alias("row"), measure(F.col("text")).alias("m")))

    def joined(column: str, table: DataFrame, known: Column) -> DataFrame:
        """The sums over the rare keys of each row, met with their exact values."""
        keys = measured.select("row", F.explode(f"m.{column}").alias("key")).groupBy("row", "key").agg(F.count("*").alias("count"))
        return (keys.join(table, "key").groupBy("row")
                .agg(F.sum(F.col("count") * F.col("value")).alias(f"{column}_value"), F.sum(F.when(known, F.col("count"))).alias(f"{column}_known")))

    or_zero = lambda column: F.coalesce(F.col(column), F.lit(0))
    return (measured.join(joined("runs", runs.where(rare_run), F.lit(False)), "row", "left")
            .join(joined("words", words.where(rare_word), F.col("n") > 0), "row", "left")
            .select("doc.*", "m.n_tokens", (F.col("m.n_known") + or_zero("words_known")).alias("n_known"),
                    F.lit(totals.tokens).cast("long").alias("train_tokens"),
                    (F.col("m.base") + or_zero("words_value") - F.col("m.n_tokens") * F.lit(divisor)).alias("base_score"),
                    (F.col("m.score") + or_zero("runs_value")).alias("score")))

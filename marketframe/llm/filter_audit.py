"""What each filter of a chain removes, in every order the chain could run in.

Whether a document fails a filter does not depend on the others, so all that
matters of a document is its mask: the set of filters it fails.  Documents are
counted by part (their source) and mask, at most two to the power of the number
of filters in each part.  Every such cell is then folded across all orders with
higher-order functions: walking along an order, the first failed filter removes
the cell's documents and later ones find them gone.  Sums of equal places over
the cells give the counts of a part.  No order is ever run over the documents.

Copies are found by the SHA-256 of their text.  They are counted within tasks
before the shuffle, so a text that fills a third of the table is no burden.

Null texts count as empty and null parts as the empty string.  Repeated rows
are separate documents.  A document without an id is never a later copy.
Columns other than those named are ignored, and an empty table has no parts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
_STEP = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters A to D: few words, few different words, many capitals, symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _mask(failures: dict[str, Column]) -> Column:
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents by source and set of failed filters, bit 4 marking later copies.

    ``docs`` has ``doc_id, text, source``; ``labels`` has ``doc_id, quality,
    toxic``.  A text is a later copy if a smaller id has the same one.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                         F.unhex(F.sha2(text, 256)).alias("digest"), _mask(text_failures(text)).alias("mask"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["digest", "part", "mask", "good", "toxic"]
    rows = (judged.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
            .groupBy("doc_id", *kind).agg(F.count("*").alias("n")))
    alike = (rows.groupBy(*kind, F.isnull("doc_id").alias("nameless"))
             .agg(F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first")))
    # Few rows a text by now: its sources, times its labels.
    originals = (F.when(F.col("nameless"), F.col("n"))
                 .when(F.col("first") == F.min("first").over(Window.partitionBy("digest")), F.col("n_first")).otherwise(0))
    split = alike.withColumn("originals", originals).select(
        "part", "good", "toxic", F.inline(F.array(
            F.struct(F.col("mask"), F.col("originals").alias("n")),
            F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))))
    return (split.where("n > 0").groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")]))


def fold_orders(mask: Column, n: Column, good: Column, toxic: Column, orders: Column) -> Column:
    """One struct of ``COUNTS`` for every step of every order, for ``n`` documents that fail the filters in ``mask``.

    ``orders`` is an array of orders, each an array of the filters' bits.
    """
    def walk(state: Column, bit: Column) -> Column:
        fails = mask.bitwiseAND(bit) != 0
        now = state["present"] & fails
        counted = {"kept": (state["present"] & ~fails, n), "removed": (now, n), "redundant": (~state["present"] & fails, n),
                   "unique_fails": (mask == bit, n), "good_lost": (now, good), "toxic_lost": (now, toxic)}
        step = F.struct(*[F.when(holds, weight).otherwise(0).alias(name) for name, (holds, weight) in counted.items()])
        return F.struct((state["present"] & ~fails).alias("present"), F.concat(state["steps"], F.array(step)).alias("steps"))

    start = F.struct(F.lit(True).alias("present"), F.array().cast(f"array<{_STEP}>").alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, walk, lambda state: state["steps"])))


def audit_orders(cells: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """``part, filter_order, step``, the ``COUNTS`` and ``shapley`` for all orders of ``filters``.

    ``cells`` is a table of ``part, mask, n, good, toxic``, the first filter
    being bit 0.  ``shapley`` sums what the step's filter removes over all orders.
    """
    orders = ["".join(order) for order in permutations(filters)]
    bits = F.lit([[1 << filters.index(f) for f in order] for order in orders])
    steps = cells.select("part", F.posexplode(fold_orders(*map(F.col, ("mask", "n", "good", "toxic")), bits)).alias("place", "step"))
    summed = steps.groupBy("part", "place").agg(*[F.sum(f"step.{c}").alias(c) for c in COUNTS])
    order = F.element_at(F.lit(orders), (F.col("place") / len(filters)).cast("int") + 1)
    placed = summed.withColumns({"filter_order": order, "step": F.col("place") % len(filters) + 1})
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return placed.select("part", "filter_order", "step", *COUNTS, F.sum("removed").over(same_filter).alias("shapley"))

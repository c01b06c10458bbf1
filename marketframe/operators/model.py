"""Predicting each symbol's next day trend from its recent labels and changes.

Features of a bar are built with one window per symbol ordered by date:
the trend labels of the bar and the two before it (one indicator per
label, so a missing label is all zeros), the relative close changes of
those three bars and the five-bar return.  The target is the next bar's
label.  A multinomial logistic regression (MLlib, trained with distributed
aggregation passes) learns from every labelled pair, and the newest bar of
every symbol is scored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.trend import DOWN, STABLE, UP

LABELS = [UP, DOWN, STABLE]
LOOKBACK = 3


def _ratio(num, den):
    return F.when(den.isNotNull() & (den != 0), num / den).otherwise(F.lit(0.0))


def trend_features(history: DataFrame) -> DataFrame:
    """Per bar: feature columns, the next label (``target``) and ``is_last``."""
    w = Window.partitionBy("symbol").orderBy("date")
    cols = {}
    for k in range(LOOKBACK):
        trend = F.lag("day_trend", k).over(w) if k else F.col("day_trend")
        for label in LABELS:
            cols[f"t{k}_{label}"] = F.when(trend == label, 1.0).otherwise(0.0)
        close_k = F.lag("close", k).over(w) if k else F.col("close")
        change_k = F.lag("close_change", k).over(w) if k else F.col("close_change")
        cols[f"chg{k}"] = _ratio(change_k, close_k - change_k)
    cols["ret5"] = _ratio(F.col("close") - F.lag("close", 5).over(w), F.lag("close", 5).over(w))
    nxt = F.lead("day_trend").over(w)
    cols["target"] = F.when(nxt == UP, 0.0).when(nxt == DOWN, 1.0).when(nxt == STABLE, 2.0)
    cols["is_last"] = nxt.isNull() & F.lead("date").over(w).isNull()
    return history.select("symbol", "date", "day_trend", "close", "close_change").withColumns(cols)


FEATURES = [f"t{k}_{label}" for k in range(LOOKBACK) for label in LABELS] + [f"chg{k}" for k in range(LOOKBACK)] \
    + ["ret5"]


def fit(features: DataFrame, max_iter: int = 50, reg: float = 0.01) -> LogisticRegressionModel:
    """Train on every bar whose next label is known."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(features.where(F.col("target").isNotNull())).select("features", "target")
    lr = LogisticRegression(featuresCol="features", labelCol="target", family="multinomial",
                            maxIter=max_iter, regParam=reg)
    return lr.fit(train)


def score(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Predicted next label and class probabilities for the given bars."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    probs = vector_to_array(F.col("probability"))
    labels = F.array(*[F.lit(x) for x in LABELS])
    return (model.transform(assembled)
            .select("symbol", "date", "day_trend",
                    F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_trend"),
                    probs[0].alias("p_up"), probs[1].alias("p_down"), probs[2].alias("p_stable"),
                    "target"))


def next_trend(history: DataFrame) -> DataFrame:
    """Train on the whole history and score each symbol's newest bar."""
    features = trend_features(history).cache()
    model = fit(features)
    return score(model, features.where(F.col("is_last"))).drop("target")


def holdout_accuracy(history: DataFrame, cutoff) -> tuple[float, float]:
    """Accuracy on bars from ``cutoff`` on, for a model trained before it,
    and the accuracy of always predicting the training set's commonest label."""
    features = trend_features(history).where(F.col("target").isNotNull()).cache()
    train = features.where(F.col("date") < F.lit(cutoff))
    test = features.where(F.col("date") >= F.lit(cutoff))
    scored = score(fit(train), test)
    predicted = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("predicted_trend")) - 1
    acc = scored.agg(F.avg((predicted.cast("double") == F.col("target")).cast("double"))).first()[0]
    common = train.groupBy("target").count().orderBy(F.desc("count"), "target").first()["target"]
    base = test.agg(F.avg((F.col("target") == common).cast("double"))).first()[0]
    features.unpersist()
    return float(acc), float(base)

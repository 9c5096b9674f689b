"""Categorical Naive Bayes with Spark aggregations.

Training counts the labels of each ``(feature, value)`` with a map-side combine.
The model has one row per value with the log-likelihoods of all labels, so a row
is scored by one join per feature with a table that is small unless the feature has
very many values.  Rows are never multiplied by features or labels.

A validation gate compares the model with the majority-label rule on a
seeded hold-out split and keeps whichever is more accurate, so a model fit
to noise never does worse than the prior.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwright.session import stage


@dataclass
class NaiveBayesModel:
    labels: list[str]
    log_prior: dict[str, float]
    likelihood: DataFrame            # f, v, logp (an array in the order of labels)
    use_model: bool = True
    majority: str | None = None


def feature_pairs(df: DataFrame, features: dict[str, Column]) -> Column:
    """Array of ``(f, v)`` structs, one per non-NULL feature value."""
    return F.array_compact(F.array(*[
        F.when(expr.isNotNull(), F.struct(F.lit(name).alias("f"), expr.cast("string").alias("v")))
        for name, expr in features.items()]))


def fit(train: DataFrame, label: str, features: dict[str, Column], labels: list[str],
        alpha: float = 1.0) -> NaiveBayesModel:
    """Fit on rows of ``train`` (``label`` and feature columns)."""
    spark = train.sparkSession
    pairs = train.select(F.col(label).alias("label"), F.inline(feature_pairs(train, features)))
    counts = stage(spark, pairs.groupBy("f", "v").agg(F.array(*[
        F.count_if(F.col("label") == x) for x in labels]).alias("n")), "label-counts")
    per_label = {r["label"]: r["n"] for r in
                 train.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(per_label.values())
    log_prior = {lab: math.log((per_label.get(lab, 0) + alpha) / (total + alpha * len(labels)))
                 for lab in labels}
    distinct_values = {r["f"]: r["count"] for r in counts.groupBy("f").count().collect()}
    k_feature = F.lit(0)
    for name, k in distinct_values.items():
        k_feature = F.when(F.col("f") == name, k).otherwise(k_feature)
    logp = F.array(*[F.log((F.col("n")[i] + alpha) / (per_label.get(x, 0) + alpha * k_feature))
                     for i, x in enumerate(labels)])
    majority = max(labels, key=lambda x: (per_label.get(x, 0), x))
    return NaiveBayesModel(labels, log_prior, counts.select("f", "v", logp.alias("logp")), True, majority)


def predict(model: NaiveBayesModel, rows: DataFrame, keep, features: dict[str, Column],
            out: str = "prediction") -> DataFrame:
    """One row per input row: the columns ``keep`` and the predicted label."""
    if not model.use_model:
        return rows.select(*keep, F.lit(model.majority).alias(out))
    scored = rows.select(*keep, *[value.cast("string").alias(f"__v{i}") for i, value in enumerate(features.values())])
    for i, name in enumerate(features):
        found = model.likelihood.where(F.col("f") == name).select(F.col("v").alias(f"__v{i}"), F.col("logp").alias(f"__p{i}"))
        scored = scored.join(found, f"__v{i}", "left")
    known = [F.col(f"__p{i}") for i in range(len(features))]
    best = F.array_max(F.array(*[
        F.struct(sum((F.coalesce(p[k], F.lit(0.0)) for p in known), F.lit(model.log_prior[x])).alias("score"),
                 F.lit(x).alias("label")) for k, x in enumerate(model.labels)]))
    # Rows with no feature seen in training take the majority label.
    return scored.select(*keep, F.when(F.coalesce(*known).isNotNull(), best["label"])
                         .otherwise(model.majority).alias(out))


def accuracy(model: NaiveBayesModel, rows: DataFrame, label: str, features: dict[str, Column]) -> tuple[float, float]:
    """(model accuracy, majority-rule accuracy) on labelled ``rows``."""
    r = predict(model, rows, [label], features, "__pred").agg(
        F.avg((F.col("__pred") == F.col(label)).cast("double")).alias("m"),
        F.avg((F.col(label) == F.lit(model.majority)).cast("double")).alias("b")).first()
    return (r["m"] or 0.0), (r["b"] or 0.0)

"""Churn labels, an exact-size repeatable split, and a logistic regression.

``churn`` is 1 for High Risk persons, which by the risk rule means more than
180 days without a purchase; it describes present inactivity rather than
forecasting it. Recency is therefore never a model feature (it would give the
label away); the model uses frequency and spend only.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.hashing import seeded_md5
from orderlens.functions.rules import HIGH_RISK

FEATURES = ("frequency", "monetary")
PREFIX_CHARS = 4  # hash prefix for the split histogram: at most 16**4 buckets


class ChurnModelError(ValueError):
    pass


def churn_label() -> Column:
    return F.when(F.col("risk_segment") == F.lit(HIGH_RISK), F.lit(1)).otherwise(F.lit(0)).cast("int")


def churn_labels(features: DataFrame) -> DataFrame:
    return features.select("customer_unique_id", churn_label().alias("churn"))


def _order_key(seed: int) -> Column:
    """Total order of persons: seeded hash, then id with null last."""
    uid = F.col("customer_unique_id")
    return F.struct(
        seeded_md5(uid, seed).alias("h"),
        uid.isNull().alias("null_id"),
        F.coalesce(uid, F.lit("")).alias("id"),
    )


def test_cutoff(rows: DataFrame, test_size: float = 0.2, seed: int = 42):
    """Order key of the last test row: the ceil(test_size n)-th smallest key.

    Rows are counted per hash prefix (a bounded histogram), the bucket holding
    the cutoff rank is found from the cumulative counts, and only that bucket
    is ordered. No global sort or row numbering funnels the data through one
    task. Returns None when the test set is empty.
    """
    key = _order_key(seed)
    keyed = rows.select(key.alias("k"))
    prefix = F.substring(F.col("k.h"), 1, PREFIX_CHARS)
    buckets = sorted(keyed.groupBy(prefix.alias("p")).count().collect(), key=lambda r: r["p"])
    n = sum(r["count"] for r in buckets)
    want = math.ceil(test_size * n - 1e-9)
    if want <= 0:
        return None
    seen = 0
    for b in buckets:
        if seen + b["count"] >= want:
            inside = want - seen
            top = keyed.where(prefix == F.lit(b["p"])).orderBy("k").limit(inside)
            return top.agg(F.max("k")).first()[0]
        seen += b["count"]
    raise AssertionError("cutoff rank beyond the row count")


def with_split(features: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Persons with non-null spend, with split = 'test' or 'train'."""
    rows = features.where(F.col("monetary").isNotNull())
    cut = test_cutoff(rows, test_size, seed)
    if cut is None:
        is_test = F.lit(False)
    else:
        lit = F.struct(F.lit(cut["h"]).alias("h"), F.lit(cut["null_id"]).alias("null_id"), F.lit(cut["id"]).alias("id"))
        is_test = _order_key(seed) <= lit
    return rows.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def churn_split(features: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return with_split(features, test_size, seed).select("customer_unique_id", "split")


def fit_churn_model(split_features: DataFrame, C: float = 1.0):
    """L2-regularised logistic regression of churn on unscaled frequency and spend.

    Minimises 0.5 |w|^2 + C sum(log-loss) with an unpenalised intercept. MLlib
    minimises mean(log-loss) + regParam / 2 |w|^2, which is the same problem
    with regParam = 1 / (C n_train); standardization is off so the penalty
    applies to the weights as reported.
    """
    train = (
        split_features.where(F.col("split") == "train")
        .select(*[F.col(c).cast("double").alias(c) for c in FEATURES], churn_label().cast("double").alias("label"))
    )
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = stats["n"], stats["pos"] or 0
    if n == 0 or pos == 0 or pos == n:
        raise ChurnModelError(f"churn training rows must hold both classes; got {n} rows with {int(pos)} churned")
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=1.0 / (C * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
        family="binomial",
    )
    model = lr.fit(vec)
    if model.summary.totalIterations >= lr.getMaxIter():
        raise ChurnModelError(f"the churn model did not converge in {lr.getMaxIter()} iterations")
    return model


def churn_coefficients(spark, model) -> DataFrame:
    """feature, coefficient: the fitted weights (the intercept is not reported)."""
    coef = model.coefficients.toArray().tolist()
    return spark.createDataFrame(
        [(name, float(v)) for name, v in zip(FEATURES, coef)], "feature string, coefficient double"
    )


def churn_predictions(split_features: DataFrame, model) -> DataFrame:
    """Test persons with their churn label and the model's prediction (p > 0.5)."""
    w = model.coefficients.toArray().tolist()
    b = float(model.intercept)
    margin = F.lit(b)
    for name, wi in zip(FEATURES, w):
        margin = margin + F.lit(float(wi)) * F.col(name).cast("double")
    test = split_features.where(F.col("split") == "test")
    return test.select(
        "customer_unique_id",
        churn_label().alias("churn"),
        F.when(margin > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("prediction"),
    )


def churn_accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.agg(
        F.try_divide(F.count_if(F.col("prediction") == F.col("churn")).cast("double"), F.count(F.lit(1))).alias(
            "accuracy"
        )
    )


def churn_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Every (actual, predicted) pair of the labels that occur, zero cells included.

    The label set has at most two values, so the grid is built by exploding the
    distinct labels twice; counts are left-joined onto it.
    """
    labels = predictions.agg(
        F.array_sort(F.array_union(F.collect_set("churn"), F.collect_set("prediction"))).alias("labels")
    )
    grid = labels.select(F.explode("labels").alias("actual"), "labels").select(
        "actual", F.explode("labels").alias("predicted")
    )
    counts = predictions.groupBy(F.col("churn").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )

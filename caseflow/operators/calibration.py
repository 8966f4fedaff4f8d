"""Back-testing and learning rule weights from investigator outcomes.

A case's label is ``confirmed`` of its latest review; a NULL there, or no review,
leaves the case unlabelled. Precision per rule, reweighting and the flag feature
matrix are aggregations; the learned model is an MLlib pipeline over the 0/1
flag columns, so training is distributed like any other Spark job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_labels(outcomes: DataFrame) -> DataFrame:
    """(case_id, label): ``confirmed`` of each case's latest review; NULL labels dropped."""
    return (
        outcomes.groupBy("case_id")
        .agg(F.max_by("confirmed", "reviewed_at").alias("label"))
        .filter(F.col("label").isNotNull())
    )


def rule_precision(flags: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Confirmed-fraud rate among the labelled cases each rule flagged."""
    labels = latest_labels(outcomes)
    j = flags.select("case_id", "rule_id").join(labels, "case_id", "left")
    agg = j.groupBy("rule_id").agg(
        F.count_distinct("case_id").alias("flagged_cases"),
        F.count_distinct(F.when(F.col("label").isNotNull(), F.col("case_id"))).alias("labelled_cases"),
        F.count_distinct(F.when(F.col("label"), F.col("case_id"))).alias("confirmed_cases"),
    )
    return agg.select(
        "rule_id",
        "flagged_cases",
        "labelled_cases",
        "confirmed_cases",
        F.when(F.col("labelled_cases") > 0, F.col("confirmed_cases") / F.col("labelled_cases")).cast("double").alias("precision"),
    )


#: Standard deviations to either side of a 95% interval.
Z = 1.96


def false_positive_rates(scorecard: DataFrame, queue: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Estimated share of wrong alerts overall, per tier and per rule, with a 95% interval.

    Alerts are the scored cases above the lowest tier. Only cases that the audit
    ``queue`` chose count as reviewed, since other reviews are no fair sample. The
    queue takes but a part of some tiers, so a reviewed case stands for as many
    as its tier has cases to a reviewed one. The interval is Wilson's, for a
    sample of the size that these uneven weights are worth.
    """
    chosen = queue.select("case_id").distinct().join(latest_labels(outcomes), "case_id")
    cases = scorecard.filter(F.col("tier").isin("CRITICAL", "HIGH", "MEDIUM")).join(chosen, "case_id", "left")
    # One row per tier.
    tiers = cases.groupBy("tier").agg(F.try_divide(F.count(F.lit(1)), F.count("label")).alias("weight"))
    group = lambda grouping, name: F.struct(F.lit(grouping).alias("grouping"), name.alias("group_name"))
    rules = F.transform(F.array_distinct("rules"), lambda rule: group("rule", rule))
    groups = F.concat(F.array(group("all", F.lit("all")), group("tier", F.col("tier"))), rules)
    member = cases.join(F.broadcast(tiers), "tier").select(
        F.explode(groups).alias("g"), "label", F.when(F.col("label").isNotNull(), F.col("weight")).alias("w")
    )
    sums = member.groupBy("g").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count("label").alias("reviewed"),
        F.count_if(~F.col("label")).alias("false_positives"),
        F.sum("w").alias("w"),
        F.sum(F.col("w") * F.col("w")).alias("w2"),
        F.sum(F.when(~F.col("label"), F.col("w"))).alias("wrong"),
    )
    none, every = F.col("false_positives") == 0, F.col("false_positives") == F.col("reviewed")
    rate = F.when(none, 0.0).when(every, 1.0).otherwise(F.col("wrong") / F.col("w"))
    rated = sums.withColumn("rate", F.when(F.col("reviewed") > 0, rate)).withColumn("n", F.col("w") * F.col("w") / F.col("w2"))
    p, n = F.col("rate"), F.col("n")
    middle = p + Z**2 / (2 * n)
    spread = Z * F.sqrt(p * (1 - p) / n + Z**2 / (4 * n * n))
    reviewed = F.col("reviewed") > 0
    return rated.select(
        "g.grouping",
        "g.group_name",
        "cases",
        "reviewed",
        "false_positives",
        F.col("rate").alias("false_positive_rate"),
        F.when(reviewed & none, 0.0).when(reviewed, (middle - spread) / (1 + Z**2 / n)).alias("rate_low"),
        F.when(reviewed & every, 1.0).when(reviewed, (middle + spread) / (1 + Z**2 / n)).alias("rate_high"),
    )


def reweight_rules(config: DataFrame, precision: DataFrame) -> DataFrame:
    """points x precision / mean precision, rounded half away from zero; unchanged without data."""
    mean = precision.agg(F.avg("precision")).scalar()
    p = precision.select("rule_id", "precision")
    j = config.select("rule_id", "points").join(p, "rule_id", "left")
    new = F.when(
        F.col("precision").isNotNull() & (mean > 0),
        F.round(F.col("points") * F.col("precision") / mean, 0),
    ).otherwise(F.col("points"))
    return j.select("rule_id", F.col("points").cast("int"), "precision", new.cast("int").alias("new_points"))


def feature_column(rule_id: str) -> str:
    return rule_id.lower().replace("-", "_")


def flag_feature_matrix(flags: DataFrame, b: DataFrame, rule_ids: list[str]) -> DataFrame:
    """One row per current case, one 0/1 int column per rule, and ``rules_fired``.

    The pivot is a single aggregation with one conditional max per rule (the
    rule list is the config's, so the width is known up front).
    """
    cols = [feature_column(r) for r in rule_ids]
    wide = flags.groupBy("case_id").agg(
        *[F.max(F.when(F.col("rule_id") == r, 1).otherwise(0)).alias(c) for r, c in zip(rule_ids, cols)]
    )
    cases = b.select("case_id").distinct()
    j = cases.join(wide, "case_id", "left")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in cols]
    out = j.select("case_id", *filled)
    total = sum((F.col(c) for c in cols), F.lit(0)) if cols else F.lit(0)
    return out.withColumn("rules_fired", total.cast("int"))


def _estimator(kind: str, seed: int):
    # Few positive labels and 0/1 features: both models are strongly regularized.
    if kind == "logistic":
        return LogisticRegression(featuresCol="features", labelCol="y", regParam=0.2, maxIter=100)
    if kind == "boosted_trees":
        return GBTClassifier(
            featuresCol="features", labelCol="y", maxIter=60, maxDepth=3, stepSize=0.03,
            minInstancesPerNode=20, subsamplingRate=0.8, seed=seed,
        )
    raise ValueError(f"unknown model kind {kind!r}; use 'logistic' or 'boosted_trees'")


def labelled_features(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    labels = latest_labels(outcomes).select("case_id", F.col("label").cast("double").alias("y"))
    return features.join(labels, "case_id", "left")


def fit_risk_model(features: DataFrame, outcomes: DataFrame, feature_cols: list[str], kind: str = "logistic", seed: int = 7) -> PipelineModel:
    """Fit an MLlib pipeline on the labelled cases' flag features."""
    train = labelled_features(features, outcomes).filter(F.col("y").isNotNull())
    pipe = Pipeline(stages=[VectorAssembler(inputCols=feature_cols, outputCol="features"), _estimator(kind, seed)])
    return pipe.fit(train)


def score_cases(model: PipelineModel, features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(case_id, labelled, probability) for every feature row."""
    data = labelled_features(features, outcomes)
    scored = model.transform(data)
    return scored.select(
        "case_id",
        F.col("y").isNotNull().alias("labelled"),
        vector_to_array("probability")[1].cast("double").alias("probability"),
    )


def cross_validated_auc(features: DataFrame, outcomes: DataFrame, feature_cols: list[str], kind: str = "logistic", folds: int = 5) -> float:
    """Area under the ROC curve of out-of-fold predictions over the labelled cases.

    Folds are a hash of ``case_id``, so the back-test is repeatable; every case
    is scored by a model that never saw it.
    """
    lab = labelled_features(features, outcomes).filter(F.col("y").isNotNull())
    lab = lab.withColumn("_fold", F.pmod(F.xxhash64("case_id"), F.lit(folds))).checkpoint()
    preds = None
    for k in range(folds):
        train = lab.filter(F.col("_fold") != k).drop("y", "_fold")
        model = fit_risk_model(train, outcomes, feature_cols, kind)
        scored = model.transform(lab.filter(F.col("_fold") == k).drop("y", "_fold").join(lab.select("case_id", "y"), "case_id"))
        part = scored.select("y", "probability")
        preds = part if preds is None else preds.unionByName(part)
    evaluator = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="probability", metricName="areaUnderROC")
    return float(evaluator.evaluate(preds))

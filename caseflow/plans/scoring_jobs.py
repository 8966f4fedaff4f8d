"""Scoring-cycle jobs: detectors to flags, scorecard, corroboration, audit queue, calibration.

The flag table is the one materialized intermediate: each cycle replaces it
(truncate-and-reload, stamped with the run time) and every later step reads the
written table, so the detectors run once per cycle however many reports follow.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import calibration as cal
from caseflow.operators import detectors as d
from caseflow.operators import scoring as sc
from caseflow.operators import tuning
from caseflow.plans.warehouse import default_warehouse
from caseflow.sources import tables

SCORECARD_VIEW = "case_scorecard"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _warehouse(spark: SparkSession, root: str, warehouse: str | None) -> str:
    return warehouse or default_warehouse(spark, root, "scoring")


def write_flags(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    scored_at: dt.datetime | None = None,
    config_name: str = tuning.DEFAULT,
) -> DataFrame:
    """Run every active detector once over the current cases and replace the flag table.

    Points and thresholds are those of ``config_name`` in the rule configuration table.
    """
    wh = _warehouse(spark, root, warehouse)
    points, thresholds = tuning.live_config(rule_config(spark, root), config_name)
    # Current versions are selected once and shared by every detector branch of
    # the flag job (columnar cache, spilling to disk; rebuilt from lineage if lost).
    b = d.base_active(tables.case_extract(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        flags = sc.case_flags(b, tables.zip_state(spark, root), sc.rule_config(spark, points), scored_at or _now(), thresholds)
        path = f"{wh}/case_flags"
        flags.write.mode("overwrite").parquet(path)
    finally:
        b.unpersist()
    return spark.read.schema(sc.FLAG_SCHEMA).parquet(path)


def refresh_case_flags(spark: SparkSession, root: str, config_name: str = tuning.DEFAULT) -> DataFrame:
    return write_flags(spark, root, config_name=config_name)


def case_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard, published as the temp view ``case_scorecard``."""
    card = sc.case_scorecard(write_flags(spark, root))
    card.createOrReplaceTempView(SCORECARD_VIEW)
    return card


def corroborated_score(spark: SparkSession, root: str) -> DataFrame:
    return sc.corroborated_score(write_flags(spark, root))


def audit_queue(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The investigators' queue, written to ``<warehouse>/audit_queue``."""
    wh = _warehouse(spark, root, warehouse)
    queue = sc.audit_queue(sc.case_scorecard(write_flags(spark, root, wh)))
    queue.write.mode("overwrite").parquet(f"{wh}/audit_queue")
    return spark.read.parquet(f"{wh}/audit_queue")


def score_extract_cycle(spark: SparkSession, root: str, warehouse: str | None = None, scored_at: dt.datetime | None = None) -> DataFrame:
    """Whole cycle: flags (replaced), per-case summary, scorecard view and audit queue."""
    wh = _warehouse(spark, root, warehouse)
    flags = write_flags(spark, root, wh, scored_at)
    summary_path = f"{wh}/case_summary"
    sc.case_summary(flags).write.mode("overwrite").parquet(summary_path)
    summary = spark.read.parquet(summary_path)
    summary.select("case_id", "risk_score", "rules_fired", "rules", "tier").createOrReplaceTempView(SCORECARD_VIEW)
    queue = summary.filter("reason IS NOT NULL").select("case_id", "risk_score", "tier", "reason")
    queue.write.mode("overwrite").parquet(f"{wh}/audit_queue")
    return sc.extract_cycle(summary)


def rule_precision(spark: SparkSession, root: str) -> DataFrame:
    return cal.rule_precision(write_flags(spark, root), tables.case_outcomes(spark, root))


def false_positive_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of wrong alerts per risk tier and per rule, estimated from the audit queue's reviewed cases."""
    card = sc.case_scorecard(write_flags(spark, root))
    return cal.false_positive_rates(card, sc.audit_queue(card), tables.case_outcomes(spark, root))


def reweight_rules(spark: SparkSession, root: str) -> DataFrame:
    precision = rule_precision(spark, root)
    return cal.reweight_rules(sc.rule_config(spark), precision)


def rule_config(spark: SparkSession, root: str) -> DataFrame:
    """Points and thresholds of every rule, default and tuned configurations side by side."""
    return tuning.rule_settings(tables.rule_tuning(spark, root))


def compare_rule_configs(spark: SparkSession, root: str) -> DataFrame:
    """Alerts each tuned configuration would raise; the live flag table stays as it is."""
    b = d.base_active(tables.case_extract(spark, root))
    outcomes = tables.case_outcomes(spark, root)
    return tuning.compare_rule_configs(b, tables.zip_state(spark, root), outcomes, rule_config(spark, root))


def _active_rules(spark: SparkSession) -> list[str]:
    return [r for r, p, _ in sc.DEFAULT_RULES if p > 0]


def flag_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    b = d.base_active(tables.case_extract(spark, root))
    return cal.flag_feature_matrix(write_flags(spark, root), b, _active_rules(spark))


def train_risk_model(spark: SparkSession, root: str, kind: str = "logistic", warehouse: str | None = None) -> DataFrame:
    """Fit on labelled cases, save the model for later cycles, and score every case."""
    wh = _warehouse(spark, root, warehouse)
    b = d.base_active(tables.case_extract(spark, root))
    rules = _active_rules(spark)
    features = cal.flag_feature_matrix(write_flags(spark, root, wh), b, rules)
    fpath = f"{wh}/features"
    features.write.mode("overwrite").parquet(fpath)
    features = spark.read.parquet(fpath)
    outcomes = tables.case_outcomes(spark, root)
    model = cal.fit_risk_model(features, outcomes, [cal.feature_column(r) for r in rules], kind)
    model.write().overwrite().save(f"{wh}/risk_model_{kind}")
    return cal.score_cases(model, features, outcomes)

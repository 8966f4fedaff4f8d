"""Rule configurations: points and thresholds of every fraud rule, tried out side by side.

A configuration is a name and the settings it changes; the rest keep their
defaults. Comparing configurations runs each detector once per distinct set of
thresholds, not once per configuration, and writes nothing.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators import scoring as sc
from caseflow.operators.calibration import latest_labels

DEFAULT = "default"
ALERT_TIERS = ["CRITICAL", "HIGH"]


def rule_settings(tuning: DataFrame) -> DataFrame:
    """Every setting of every rule, for the default and each tuned configuration.

    The latest change of a setting holds, the larger value if two are equally
    late; a NULL there withdraws the change. Unknown rules and settings, and
    changes to the default configuration, have no effect.
    """
    amount = "decimal(12,4)"
    settings = [
        F.struct(F.lit(rule).alias("rule_id"), F.lit(name).alias("setting"), F.lit(str(value)).cast(amount).alias("default_value"))
        for rule, points, _ in sc.DEFAULT_RULES
        for name, value in {"points": points, **sc.THRESHOLDS.get(rule, {})}.items()
    ]
    tuned = tuning.filter(F.col("config_name") != DEFAULT)
    names = tuned.select("config_name").union(tuning.sparkSession.createDataFrame([(DEFAULT,)], "config_name string")).distinct()
    key = ["config_name", "rule_id", "setting"]
    latest = tuned.groupBy(*key).agg(F.max_by("value", F.struct("changed_at", "value")).alias("changed_to"))
    every = names.select("config_name", F.explode(F.array(*settings)).alias("s")).select("config_name", "s.*")
    value = F.coalesce("changed_to", "default_value")
    return every.join(latest, key, "left").select(
        *key, value.alias("value"), "default_value", (value != F.col("default_value")).alias("changed")
    )


def _parameter(value: Decimal) -> int | Decimal:
    return int(value) if value == int(value) else value


def weights_and_thresholds(settings: DataFrame) -> dict[str, dict[str, tuple[Decimal, dict[str, int | Decimal]]]]:
    """Points and detector parameters by configuration and rule; a few dozen rows per configuration."""
    found: dict[str, dict[str, dict[str, Decimal]]] = defaultdict(lambda: defaultdict(dict))
    for row in settings.collect():
        found[row.config_name][row.rule_id][row.setting] = row.value
    return {
        name: {rule: (own.pop("points"), {k: _parameter(v) for k, v in own.items()}) for rule, own in rules.items()}
        for name, rules in found.items()
    }


def live_config(settings: DataFrame, name: str = DEFAULT) -> tuple[dict[str, int], dict[str, dict[str, int | Decimal]]]:
    """Points and detector parameters by rule of one configuration, as scoring takes them.

    Flags carry whole points, so fractions are rounded to the nearest.
    """
    rules = weights_and_thresholds(settings.filter(F.col("config_name") == name)).get(name)
    if rules is None:
        raise ValueError(f"no rule configuration named {name!r}")
    return {rule: round(points) for rule, (points, _) in rules.items()}, {rule: own for rule, (_, own) in rules.items()}


def compare_rule_configs(b: DataFrame, zip_state: DataFrame, outcomes: DataFrame, settings: DataFrame) -> DataFrame:
    """Alerts and confirmed fraud of each configuration of ``settings`` over the current cases ``b``.

    Alerts are the cases whose points reach the two upper tiers. Cases count once
    however many rows they have; a label is that of the latest review.
    """
    spark = b.sparkSession
    configs = weights_and_thresholds(settings)
    variants: dict[tuple, int] = {}
    weights = []
    for name, rules in configs.items():
        for rule, (points, own) in rules.items():
            if points > 0:
                variant = variants.setdefault((rule, tuple(own.items())), len(variants))
                weights.append((variant, name, points))
    hits = spark.createDataFrame([], "case_id string, variant int")
    for (rule, own), variant in variants.items():
        found = sc.detector_hits(b, zip_state, {rule}, {rule: dict(own)})
        hits = hits.union(found.select("case_id", F.lit(variant)))
    weighted = spark.createDataFrame(weights, "variant int, config_name string, points decimal(12,4)")
    scores = hits.distinct().join(F.broadcast(weighted), "variant").groupBy("case_id", "config_name").agg(F.sum("points").alias("score"))
    alert = sc.tier(F.col("score")).isin(ALERT_TIERS)
    flagged = scores.groupBy("case_id").agg(
        F.collect_set("config_name").alias("flagged"), F.collect_set(F.when(alert, F.col("config_name"))).alias("alerts")
    )
    cases = b.select("case_id").distinct().join(latest_labels(outcomes), "case_id", "left").join(flagged, "case_id", "left")
    names = F.explode(F.array(*map(F.lit, configs))).alias("config_name")
    here, by_default = F.col("here"), F.col("by_default")
    per_config = cases.select("label", "flagged", "alerts", names).select(
        "config_name",
        "label",
        F.coalesce(F.array_contains("flagged", F.col("config_name")), F.lit(False)).alias("flag"),
        F.coalesce(F.array_contains("alerts", F.col("config_name")), F.lit(False)).alias("here"),
        F.coalesce(F.array_contains("alerts", DEFAULT), F.lit(False)).alias("by_default"),
    )
    counts = per_config.groupBy("config_name").agg(
        F.count_if("flag").alias("flagged_cases"),
        F.count_if("here").alias("alerts"),
        F.count_if(here & ~by_default).alias("alerts_added"),
        F.count_if(by_default & ~here).alias("alerts_dropped"),
        F.count_if(here & F.col("label").isNotNull()).alias("labelled_alerts"),
        F.count_if(here & F.col("label")).alias("confirmed_alerts"),
        F.count_if(~here & F.col("label")).alias("missed_confirmed"),
    )
    every = spark.createDataFrame([(name,) for name in configs], "config_name string").join(counts, "config_name", "left")
    return every.fillna(0).select(
        "config_name",
        "flagged_cases",
        "alerts",
        "alerts_added",
        "alerts_dropped",
        "labelled_alerts",
        "confirmed_alerts",
        F.try_divide("confirmed_alerts", "labelled_alerts").alias("precision"),
        "missed_confirmed",
    )

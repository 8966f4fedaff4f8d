from __future__ import annotations

import datetime as dt
from decimal import Decimal

from caseflow.operators import calibration as cal
from caseflow.operators import detectors as d
from caseflow.operators import scoring as sc
from caseflow.operators import tuning
from caseflow.plans import scoring_jobs
from caseflow.sources import tables

from conftest import tables_dir

DAY = lambda n: dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)


def _tuning(spark, *changes):
    rows = [(name, rule, setting, None if v is None else Decimal(v), at) for name, rule, setting, v, at in changes]
    return spark.createDataFrame(rows, tables.RULE_TUNING)


def test_latest_known_change_holds(spark):
    settings = tuning.rule_settings(
        _tuning(
            spark,
            ("a", "R-402", "days", "1", DAY(1)),
            ("a", "R-402", "days", "0", DAY(2)),
            ("a", "R-110", "min_surnames", "3", DAY(1)),
            ("a", "R-110", "min_surnames", None, DAY(2)),
            ("a", "R-120", "gap", "10", DAY(1)),
            ("a", "R-120", "gap", "20", DAY(1)),
            ("a", "R-12O", "points", "9", DAY(1)),
            ("b", "R-401", "day", "9", DAY(1)),
            ("default", "R-401", "points", "9", DAY(1)),
        )
    ).collect()
    changed = {(r.config_name, r.rule_id, r.setting): r.value for r in settings if r.changed}
    assert changed == {("a", "R-402", "days"): 0, ("a", "R-120", "gap"): 20}
    assert {r.config_name for r in settings} == {"a", "b", "default"}
    assert len(settings) == 3 * (len(sc.DEFAULT_RULES) + sum(map(len, sc.THRESHOLDS.values())))


def test_comparison_matches_flags_of_each_configuration(spark):
    root = tables_dir("sf0.001")
    b = d.base_active(tables.case_extract(spark, root)).checkpoint()
    zips, outcomes = tables.zip_state(spark, root), tables.case_outcomes(spark, root)
    settings = tuning.rule_settings(
        _tuning(spark, ("strict", "R-300", "points", "40", DAY(1)), ("strict", "R-300", "min_states", "2", DAY(1)), ("strict", "R-510", "points", "0", DAY(1)))
    )
    got = {r.config_name: r for r in tuning.compare_rule_configs(b, zips, outcomes, settings).collect()}
    labels = {r.case_id: r.label for r in cal.latest_labels(outcomes).collect()}
    current = {r.case_id for r in b.select("case_id").collect()}
    alerts = {}
    for name, points, own in (("default", {}, None), ("strict", {"R-300": 40, "R-510": 0}, {"R-300": {"min_states": 2}})):
        flags = sc.case_flags(b, zips, sc.rule_config(spark, points), DAY(1), own)
        tiers = {r.case_id: r.tier for r in sc.case_scorecard(flags).collect()}
        alerts[name] = {c for c, tier in tiers.items() if tier in ("CRITICAL", "HIGH")}
        labelled = [labels[c] for c in alerts[name] if c in labels]
        missed = [c for c in current - alerts[name] if labels.get(c)]
        r = got[name]
        assert (r.flagged_cases, r.alerts) == (len(tiers), len(alerts[name]))
        assert (r.labelled_alerts, r.confirmed_alerts, r.missed_confirmed) == (len(labelled), sum(labelled), len(missed))
    assert got["strict"].alerts_added == len(alerts["strict"] - alerts["default"]) > 0
    assert got["strict"].alerts_dropped == len(alerts["default"] - alerts["strict"])


def test_scoring_follows_the_configuration_table(spark, scratch):
    root = tables_dir("sf0.001")
    for name in ("case_extract", "zip_state"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    changes = _tuning(
        spark,
        ("strict", "R-510", "points", "0", DAY(1)),
        ("strict", "R-401", "points", "33", DAY(1)),
        ("strict", "R-402", "days", "30", DAY(1)),
    )
    changes.write.parquet(f"{scratch}/rule_tuning.parquet")
    flags = {}
    for name in ("default", "strict"):
        written = scoring_jobs.write_flags(spark, scratch, f"{scratch}/{name}", config_name=name)
        flags[name] = {(r.case_id, r.rule_id): r.points for r in written.collect()}
    of = lambda name, rule: {case: points for (case, own), points in flags[name].items() if own == rule}
    assert of("default", "R-510") and not of("strict", "R-510")
    assert of("default", "R-401").keys() == of("strict", "R-401").keys()
    assert set(of("strict", "R-401").values()) == {33}
    assert of("default", "R-402").keys() < of("strict", "R-402").keys()

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from caseflow.operators import calibration as cal
from caseflow.operators import detectors as d
from caseflow.operators import scoring as sc
from caseflow.sources import tables

from conftest import tables_dir

RUN = dt.datetime(2026, 7, 1, 9, 30, tzinfo=dt.timezone.utc)


def _flags(spark, rows):
    return spark.createDataFrame(
        [(c, r, p, "{}", RUN) for c, r, p in rows],
        sc.FLAG_SCHEMA,
    )


def test_tiers(spark):
    rows = [(f"C{s}", "R-401", s) for s in (19, 20, 39, 40, 59, 60)]
    got = {r.case_id: r.tier for r in sc.case_scorecard(_flags(spark, rows)).collect()}
    assert got == {"C19": "LOW", "C20": "MEDIUM", "C39": "MEDIUM", "C40": "HIGH", "C59": "HIGH", "C60": "CRITICAL"}


def test_corroboration_examples(spark):
    rows = [("A", "R-120", 25), ("A", "R-200", 15), ("A", "R-300", 10), ("B", "R-100", 25), ("B", "R-110", 25), ("B", "R-120", 25)]
    got = {r.case_id: (r.risk_score, r.families, r.boosted_score, r.tier) for r in sc.corroborated_score(_flags(spark, rows)).collect()}
    assert got == {"A": (50, 3, Decimal("65.0"), "CRITICAL"), "B": (75, 1, Decimal("75.0"), "CRITICAL")}
    card = sc.case_scorecard(_flags(spark, rows)).collect()
    assert {r.case_id: r.rules for r in card} == {"A": ["R-120", "R-200", "R-300"], "B": ["R-100", "R-110", "R-120"]}


def test_audit_queue_is_repeatable(spark):
    rows = [(f"C{i:05d}", "R-310", 20) for i in range(400)] + [("H", "R-401", 40), ("L", "R-300", 10)]
    card = sc.case_scorecard(_flags(spark, rows))
    q1 = {(r.case_id, r.reason) for r in sc.audit_queue(card).collect()}
    q2 = {(r.case_id, r.reason) for r in sc.audit_queue(card).collect()}
    assert q1 == q2
    assert ("H", "tier") in q1 and not any(c == "L" for c, _ in q1)
    import hashlib

    expected = {f"C{i:05d}" for i in range(400) if int(hashlib.md5(f"C{i:05d}".encode()).hexdigest()[:8], 16) / 2**32 < 0.1}
    assert {c for c, r in q1 if r == "sample"} == expected


def test_cases_of_one_birth_date_are_flagged_without_all_their_pairs(spark):
    # Made-up cases: 60 of 30 patients and one lone patient's two, all born on one placeholder date.
    names = ["Smith", "Smyth", "Smithe", "Smoot"]
    rows = [(f"C{i:03d}", i % 30, dt.date(1900, 1, 1), names[i % 7 % 4], f"555{i % 5}", None) for i in range(60)]
    rows += [("L1", 99, dt.date(1900, 1, 1), "Quill", "5551", None), ("L2", 99, dt.date(1900, 1, 1), "Quill", "5551", None)]
    b = spark.createDataFrame(rows, "case_id string, patient_id bigint, dob date, lname string, phone_preferred string, email_addr string")
    hits = [(r.case_id, r.evidence) for r in sc.detector_hits(b, None, {"R-100"}).collect()]
    cols = ["lname_dist", "phone_match", "email_match"]
    pairs = d.identity_pairs(b)
    sides = pairs.select("case_id", "matched_case_id", *cols).union(pairs.select("matched_case_id", "case_id", *cols))
    evidence = F.to_json(F.struct("matched_case_id", *cols), {"ignoreNullFields": "false"})
    expected = sides.groupBy("case_id").agg(F.min(evidence).alias("evidence"))
    assert sorted(hits) == sorted((r.case_id, r.evidence) for r in expected.collect())
    assert len(hits) == 60


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_flags_one_row_per_case_and_rule(spark, name):
    root = tables_dir(name)
    b = d.base_active(tables.case_extract(spark, root))
    flags = sc.case_flags(b, tables.zip_state(spark, root), sc.rule_config(spark), RUN)
    rows = flags.collect()
    keys = [(r.case_id, r.rule_id) for r in rows]
    assert len(keys) == len(set(keys)) and len(keys) > 0
    active = {r for r, p, _ in sc.DEFAULT_RULES if p > 0}
    assert {r.rule_id for r in rows} <= active
    weights = {r: p for r, p, _ in sc.DEFAULT_RULES}
    assert all(r.points == weights[r.rule_id] for r in rows)
    assert {r.scored_at for r in rows} == {RUN.replace(tzinfo=None)}
    # Row rules flag exactly their detector's current cases.
    r120 = {r.case_id for r in rows if r.rule_id == "R-120"}
    assert r120 == {r.case_id for r in d.income_manipulation(b).collect()}
    r100 = {r.case_id for r in rows if r.rule_id == "R-100"}
    pairs = d.identity_pairs(b).collect()
    assert r100 == {p.case_id for p in pairs} | {p.matched_case_id for p in pairs}
    # Group rules flag every current case of a detected group.
    clusters = {r.addr_norm for r in d.address_clusters(b).collect()}
    import re

    members = {
        r.case_id
        for r in b.select("case_id", "addr1").collect()
        if r.addr1 is not None and re.sub("[^A-Z0-9]", "", r.addr1.strip(" ").upper()) in clusters
    }
    assert {r.case_id for r in rows if r.rule_id == "baseline-address"} == members


def test_evidence_keeps_nulls(spark):
    b = spark.createDataFrame(
        [Row(**{**{f.name: None for f in tables.CASE_EXTRACT.fields}, "case_id": "X", "patient_id": 1, "phone_preferred": "777-777-7777"})],
        tables.CASE_EXTRACT,
    )
    zips = spark.createDataFrame([], tables.ZIP_STATE)
    flags = sc.case_flags(b, zips, sc.rule_config(spark), RUN).collect()
    r510 = [r for r in flags if r.rule_id == "R-510"]
    assert len(r510) == 1 and '"phone_alternate":null' in r510[0].evidence


def test_precision_and_reweight(spark):
    # Made-up flags and investigator reviews for the test.
    flags = _flags(spark, [("A", "R-100", 25), ("B", "R-100", 25), ("C", "R-200", 15), ("D", "R-300", 10)])
    outcomes = spark.createDataFrame(
        [
            ("A", True, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), "I1"),
            ("A", False, dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc), "I2"),
            ("B", True, dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc), "I1"),
            ("C", True, dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc), "I1"),
            ("D", None, dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc), "I1"),
        ],
        tables.CASE_OUTCOMES,
    )
    p = {r.rule_id: (r.flagged_cases, r.labelled_cases, r.confirmed_cases, r.precision) for r in cal.rule_precision(flags, outcomes).collect()}
    assert p == {"R-100": (2, 2, 1, 0.5), "R-200": (1, 1, 1, 1.0), "R-300": (1, 0, 0, None)}
    cfg = sc.rule_config(spark)
    w = {r.rule_id: (r.points, r.precision, r.new_points) for r in cal.reweight_rules(cfg, cal.rule_precision(flags, outcomes)).collect()}
    assert w["R-100"] == (25, 0.5, 17)  # 25 * 0.5 / 0.75 = 16.67
    assert w["R-200"] == (15, 1.0, 20)
    assert w["R-300"] == (10, None, 10)


def test_false_positive_rates_by_hand(spark):
    # Made-up scores and reviews: 2 of 4 medium cases and both high ones were in the audit queue.
    card = spark.createDataFrame(
        [("H1", "HIGH", ["R-401"]), ("H2", "HIGH", ["R-401", "R-310"]), ("L", "LOW", ["R-300"])]
        + [(f"M{i}", "MEDIUM", ["R-310"]) for i in range(4)]
        + [("C", "CRITICAL", ["R-100"])],
        "case_id string, tier string, rules array<string>",
    )
    queue = spark.createDataFrame([("H1",), ("H2",), ("M0",), ("M1",), ("C",)], "case_id string")
    reviews = [("H1", True), ("H2", False), ("M0", False), ("M1", True), ("M2", False), ("L", False)]
    outcomes = spark.createDataFrame([(c, v, RUN, "I1") for c, v in reviews], tables.CASE_OUTCOMES)
    got = {(r.grouping, r.group_name): r for r in cal.false_positive_rates(card, queue, outcomes).collect()}
    counts = {key: (r.cases, r.reviewed, r.false_positives) for key, r in got.items()}
    assert counts == {
        ("all", "all"): (7, 4, 2),
        ("tier", "CRITICAL"): (1, 0, 0),
        ("tier", "HIGH"): (2, 2, 1),
        ("tier", "MEDIUM"): (4, 2, 1),
        ("rule", "R-100"): (1, 0, 0),
        ("rule", "R-310"): (5, 3, 2),
        ("rule", "R-401"): (2, 2, 1),
    }
    # Weights: 1 for a high case, 2 for a medium one.
    assert got["rule", "R-310"].false_positive_rate == pytest.approx(3 / 5)
    assert got["tier", "CRITICAL"].false_positive_rate is got["tier", "CRITICAL"].rate_low is None
    r = got["tier", "HIGH"]
    assert (r.rate_low, r.rate_high) == (pytest.approx(0.0945, abs=1e-4), pytest.approx(0.9055, abs=1e-4))


def test_false_positive_interval_covers_the_true_rate(spark):
    """Many simulated audits: every tenth medium case is reviewed, and 30% of those are false; of the high ones, 10%."""
    import random

    rnd = random.Random(3)
    cards, queues, reviews = [], [], []
    for trial in range(60):
        for i in range(600):
            tier, chance = ("HIGH", 0.1) if i < 100 else ("MEDIUM", 0.3)
            case = f"{trial}-{i}"
            cards.append((case, tier, [f"T{trial}"]))
            if tier == "HIGH" or rnd.random() < 0.1:
                queues.append((case,))
                reviews.append((case, rnd.random() >= chance, RUN, "I1"))
    card = spark.createDataFrame(cards, "case_id string, tier string, rules array<string>")
    queue = spark.createDataFrame(queues, "case_id string")
    rates = cal.false_positive_rates(card, queue, spark.createDataFrame(reviews, tables.CASE_OUTCOMES))
    true_rate = (100 * 0.1 + 500 * 0.3) / 600
    covered = [r.rate_low <= true_rate <= r.rate_high for r in rates.filter("grouping = 'rule'").collect()]
    assert len(covered) == 60 and sum(covered) >= 52


def test_feature_matrix_and_model(spark):
    root = tables_dir("sf0.01")
    b = d.base_active(tables.case_extract(spark, root))
    flags = sc.case_flags(b, tables.zip_state(spark, root), sc.rule_config(spark), RUN)
    rules = [r for r, p, _ in sc.DEFAULT_RULES if p > 0]
    fm = cal.flag_feature_matrix(flags, b, rules)
    cols = [cal.feature_column(r) for r in rules]
    assert fm.columns == ["case_id", *cols, "rules_fired"]
    assert fm.count() == b.select("case_id").distinct().count()
    outcomes = tables.case_outcomes(spark, root)
    model = cal.fit_risk_model(fm, outcomes, cols, "logistic")
    scored = cal.score_cases(model, fm, outcomes)
    rows = scored.collect()
    assert len(rows) == fm.count()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)


@pytest.mark.parametrize("kind", ["logistic", "boosted_trees"])
def test_model_back_test_quality(spark, kind):
    root = tables_dir("sf0.01")
    b = d.base_active(tables.case_extract(spark, root))
    flags = sc.case_flags(b, tables.zip_state(spark, root), sc.rule_config(spark), RUN).checkpoint()
    rules = [r for r, p, _ in sc.DEFAULT_RULES if p > 0]
    fm = cal.flag_feature_matrix(flags, b, rules).checkpoint()
    outcomes = tables.case_outcomes(spark, root)
    labels = cal.latest_labels(outcomes).join(fm.select("case_id"), "case_id")
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    assert counts.get(True, 0) >= 50 and counts.get(False, 0) >= 50
    auc = cal.cross_validated_auc(fm, outcomes, [cal.feature_column(r) for r in rules], kind)
    assert auc >= 0.65, auc


def test_group_members_are_found_without_sorting_cases(spark):
    """Made-up groups: each key's group is hashed, a NULL key matching only where it may."""
    cases = spark.createDataFrame([("C1", "a", None), ("C2", "a", "1"), ("C3", None, None)], "case_id string, x string, y string")
    groups = spark.createDataFrame([("a", None), ("b", "1")], "g string, z string")
    found = sc._members(cases, groups, ["g", "z"], {"g": cases["x"], "z": cases["y"]}, {"z"})
    assert [r.case_id for r in found.collect()] == ["C1"]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert "strategy=shuffle_hash" in found._jdf.queryExecution().optimizedPlan().toString()

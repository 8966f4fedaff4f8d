"""Uniform case flags, the scorecard, corroboration and the audit queue.

Every detector's hits become rows of one flag table
``(case_id, rule_id, points, evidence, scored_at)``, one row per (case, rule).
Group rules (rings, clusters, prescribers, contacts) are joined back to the
current cases on their group keys, null-safely where a key may be NULL, and
pair rules flag both sides, with one pair each. Points come from a small rule-config table, so
weights change without code changes. Everything downstream of the flags is a
single aggregation by ``case_id``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.normalize import alnum_upper, digits, name_key
from caseflow.operators import detectors as d

# Rule weights: (rule_id, points, description). Rules listed with 0 points carry
# no weight and stay inactive until configured.
DEFAULT_RULES = [
    ("R-100", 25, "Identity stitching: same birth date, phonetically equal surname, different patient"),
    ("R-110", 25, "Enrollment ring: one address and ZIP fronting for many surnames"),
    ("R-120", 25, "Income or poverty-level manipulation"),
    ("R-121", 25, "Bunching just under the poverty-level cutoff"),
    ("R-122", 15, "Net worth contradicting the poverty claim"),
    ("R-200", 15, "Prescriber velocity outlier"),
    ("R-210", 20, "Office contact fronting for many prescribers"),
    ("R-220", 0, "Prescriber address equal to the patient address"),
    ("R-300", 10, "Geographic implausibility"),
    ("R-310", 20, "Ship-to collection point"),
    ("R-401", 40, "Determination before receipt"),
    ("R-402", 10, "Rapid intake to shipment"),
    ("R-403", 20, "Shipment after eligibility end"),
    ("R-404", 0, "Inverted eligibility window"),
    ("R-410", 0, "Overlapping eligibility windows"),
    ("R-500", 25, "Active primary insurance during eligibility"),
    ("R-510", 10, "Fabricated contact data"),
    ("baseline-address", 10, "Address shared by more than five cases"),
    ("baseline-phone", 10, "Phone shared by more than five cases"),
    ("baseline-facility", 0, "Home address names a correctional facility"),
]

# Thresholds of the rules that have some, named as the detectors' parameters.
THRESHOLDS: dict[str, dict[str, int | str]] = {
    "R-100": {"max_dist": 2},
    "R-110": {"min_surnames": 4},
    "R-120": {"gap": 50, "ratio": "1.25"},
    "R-121": {"cutoff": 400, "band": 10, "min_ratio": 2},
    "R-122": {"cutoff": 400, "limit": 250000},
    "R-200": {"floor": 50, "top": "0.99"},
    "R-210": {"min_npis": 5},
    "R-300": {"min_states": 5},
    "R-310": {"min_patients": 5},
    "R-402": {"days": 2},
    "baseline-address": {"more_than": 5},
    "baseline-phone": {"more_than": 5},
}

RULE_CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.StringType(), False),
        T.StructField("points", T.IntegerType(), False),
        T.StructField("active", T.BooleanType(), False),
        T.StructField("description", T.StringType(), True),
    ]
)

FLAG_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.StringType(), True),
        T.StructField("rule_id", T.StringType(), True),
        T.StructField("points", T.IntegerType(), True),
        T.StructField("evidence", T.StringType(), True),
        T.StructField("scored_at", T.TimestampType(), True),
    ]
)

TIERS = [(60, "CRITICAL"), (40, "HIGH"), (20, "MEDIUM")]
_JSON = {"ignoreNullFields": "false"}


def rule_config(spark: SparkSession, overrides: dict[str, int] | None = None) -> DataFrame:
    """The weights table. A rule is active when its points are above zero."""
    points = {r: p for r, p, _ in DEFAULT_RULES}
    points.update(overrides or {})
    desc = {r: t for r, _, t in DEFAULT_RULES}
    rows = [(r, int(p), int(p) > 0, desc.get(r)) for r, p in points.items()]
    return spark.createDataFrame(rows, RULE_CONFIG_SCHEMA)


def tier(score: Column) -> Column:
    out = F.lit("LOW")
    for floor, name in reversed(TIERS):
        out = F.when(score >= floor, F.lit(name)).otherwise(out)
    return out


def run_timestamp(scored_at: dt.datetime) -> Column:
    """A timestamp literal that does not depend on the session time zone (naive = UTC)."""
    if scored_at.tzinfo is None:
        scored_at = scored_at.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (scored_at - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def _evidence(*cols: str | Column) -> Column:
    return F.to_json(F.struct(*cols), _JSON)


def _hits(df: DataFrame, rule_id: str, case_col: str | Column, *evidence: str | Column) -> DataFrame:
    case = F.col(case_col) if isinstance(case_col, str) else case_col
    return df.select(case.alias("case_id"), F.lit(rule_id).alias("rule_id"), _evidence(*evidence).alias("evidence"))


def _members(b: DataFrame, groups: DataFrame, keys: list[str], key_exprs: dict[str, Column], null_safe: set[str]) -> DataFrame:
    """Current rows belonging to detected groups, matched on the group keys."""
    rows = b.select("case_id", *[e.alias(f"k_{k}") for k, e in key_exprs.items()])
    cond = None
    for k in keys:
        term = rows[f"k_{k}"].eqNullSafe(groups[k]) if k in null_safe else rows[f"k_{k}"] == groups[k]
        cond = term if cond is None else cond & term
    # The groups, one row per key, are hashed; the cases pass by without being sorted, however many share a key.
    return rows.join(groups.hint("shuffle_hash"), cond)


def detector_hits(
    b: DataFrame, zip_state: DataFrame, rules: set[str], thresholds: dict[str, dict[str, int | Decimal]] | None = None
) -> DataFrame:
    """Union of (case_id, rule_id, evidence) hits of the requested rules.

    ``thresholds`` holds detector parameters by rule; others keep their defaults.
    """
    out: list[DataFrame] = []

    def own(r: str) -> dict[str, int | Decimal]:
        return (thresholds or {}).get(r, {})

    def want(r: str) -> bool:
        return r in rules

    if want("R-100"):
        # A case is flagged once, however many others it pairs with.
        p = d.identity_pairs(b, first_only=True, **own("R-100"))
        out.append(_hits(p, "R-100", "case_id", "matched_case_id", "lname_dist", "phone_match", "email_match"))
    if want("R-110"):
        rings = d.identifier_rings(b, **own("R-110"))
        m = _members(
            b.filter(F.col("addr1").isNotNull()),
            rings,
            ["addr_norm", "addr_zip"],
            {"addr_norm": alnum_upper("addr1"), "addr_zip": F.col("addr_zip")},
            {"addr_zip"},
        )
        out.append(_hits(m, "R-110", "case_id", "addr_norm", "addr_zip", "distinct_surnames"))
    if want("R-120"):
        out.append(
            _hits(d.income_manipulation(b, **own("R-120")), "R-120", "case_id", "patient_fpl_reported", "patient_fpl_validated",
                  "patient_household_size_reported", "patient_household_size_validated")
        )
    if want("R-121"):
        out.append(_hits(d.bunching_cases(b, **own("R-121")), "R-121", "case_id", "patient_fpl_reported"))
    if want("R-122"):
        out.append(_hits(d.net_worth_contradiction(b, **own("R-122")), "R-122", "case_id", "patient_net_worth_reported", "overnetworth", "lis_received"))
    if want("R-200"):
        npis = d.prescriber_concentration(b, **own("R-200"))
        m = _members(b, npis, ["md_npi"], {"md_npi": F.col("md_npi")}, set())
        out.append(_hits(m, "R-200", "case_id", "md_npi", "cases", "pctl"))
    if want("R-210"):
        contacts = d.office_contact_reuse(b, **own("R-210"))
        m = _members(
            b.filter(F.col("office_contact_last_name").isNotNull()),
            contacts,
            ["oc_first", "oc_last"],
            {"oc_first": name_key("office_contact_first_name"), "oc_last": name_key("office_contact_last_name")},
            {"oc_first"},
        )
        out.append(_hits(m, "R-210", "case_id", "oc_first", "oc_last", "distinct_prescribers"))
    if want("R-220"):
        out.append(_hits(d.prescriber_patient_address(b), "R-220", "case_id", "md_npi", "md_zip", "addr_zip"))
    if want("R-300"):
        out.append(_hits(d.state_mismatch(b), "R-300", "case_id", "md_state", "addr_state"))
        out.append(_hits(d.zip_state_mismatch(b, zip_state), "R-300", "case_id", "addr_zip", "addr_state", "zip_states"))
        spread = d.prescriber_state_spread(b, **own("R-300"))
        m = _members(b, spread, ["md_npi"], {"md_npi": F.col("md_npi")}, set())
        out.append(_hits(m, "R-300", "case_id", "md_npi", "patient_states"))
    if want("R-310"):
        sites = d.ship_to_clusters(b, **own("R-310"))
        m = _members(b, sites, ["rx_facility_to_address"], {"rx_facility_to_address": F.col("rx_facility_to_address")}, set())
        out.append(_hits(m, "R-310", "case_id", "rx_facility_to_address", "distinct_patients"))
    timeline = None
    for rule, col in (("R-401", "determ_before_receipt"), ("R-402", "rapid_ship"), ("R-403", "ship_after_elig"), ("R-404", "inverted_window")):
        if want(rule):
            timeline = timeline if timeline is not None else d.timeline_checks(b, **own("R-402"))
            out.append(_hits(timeline.filter(F.col(col)), rule, "case_id", col))
    if want("R-410"):
        out.append(_hits(d.overlapping_eligibility(b), "R-410", "case_id", "eligibility_start_date", "prev_end"))
    if want("R-500"):
        out.append(_hits(d.insurance_overlap(b), "R-500", "case_id", "primary_medical_insurance_payer_or_insurer", "medical_insurance_primary_status"))
    if want("R-510"):
        out.append(_hits(d.degenerate_phone(b), "R-510", "case_id", "phone_preferred", "phone_alternate"))
        out.append(_hits(d.sequential_phone(b), "R-510", "case_id", "phone_preferred"))
    if want("baseline-address"):
        groups = d.address_clusters(b, **own("baseline-address"))
        m = _members(b, groups, ["addr_norm"], {"addr_norm": alnum_upper("addr1")}, set())
        out.append(_hits(m, "baseline-address", "case_id", "addr_norm", "cases"))
    if want("baseline-phone"):
        groups = d.phone_clusters(b, **own("baseline-phone"))
        m = _members(b, groups, ["phone_norm"], {"phone_norm": digits("phone_preferred")}, set())
        out.append(_hits(m, "baseline-phone", "case_id", "phone_norm", "cases"))
    if want("baseline-facility"):
        out.append(_hits(d.facility_keyword_match(b), "baseline-facility", "case_id", "addr1", "keyword"))
    if not out:
        return b.sparkSession.createDataFrame([], "case_id string, rule_id string, evidence string")
    hits = out[0]
    for h in out[1:]:
        hits = hits.unionByName(h)
    return hits


def case_flags(
    b: DataFrame,
    zip_state: DataFrame,
    config: DataFrame,
    scored_at: dt.datetime,
    thresholds: dict[str, dict[str, int | Decimal]] | None = None,
) -> DataFrame:
    """One flag row per (case, active rule) hit once or more, with points from ``config``.

    Several hits of one rule on one case (e.g. both R-510 forms) collapse to one
    row so they never inflate the score; the smallest evidence document is kept.
    """
    active = {r.rule_id for r in config.filter("active").select("rule_id").collect()}
    hits = detector_hits(b, zip_state, active, thresholds)
    weights = config.filter("active").select("rule_id", "points")
    return (
        # Evidence is sorted to find the smallest: by case, so that no task sorts all cases of one busy prescriber.
        hits.repartition("case_id", "rule_id")
        .groupBy("case_id", "rule_id")
        .agg(F.min("evidence").alias("evidence"))
        .join(F.broadcast(weights), "rule_id")
        .select("case_id", "rule_id", F.col("points").cast("int"), "evidence", run_timestamp(scored_at).alias("scored_at"))
    )


def case_summary(flags: DataFrame, min_families: int = 3, factor: str | Decimal = "1.3", medium_fraction: float = 0.1) -> DataFrame:
    """Scorecard, corroborated score and audit-queue membership in one aggregation by case."""
    fac = Decimal(str(factor))
    agg = flags.groupBy("case_id").agg(
        F.sum("points").cast("bigint").alias("risk_score"),
        F.count(F.lit(1)).alias("rules_fired"),
        F.array_sort(F.collect_set("rule_id")).alias("rules"),
        F.count_distinct(F.substring("rule_id", 1, 3)).alias("families"),
    )
    boosted_type = "decimal(23,1)"
    boosted = F.when(
        F.col("families") >= min_families, (F.col("risk_score") * F.lit(fac)).cast(boosted_type)
    ).otherwise(F.col("risk_score").cast(boosted_type))
    out = agg.select("*", tier(F.col("risk_score")).alias("tier"), boosted.alias("boosted_score"))
    out = out.withColumn("boosted_tier", tier(F.col("boosted_score")))
    return out.withColumn("reason", queue_reason(F.col("tier"), F.col("case_id"), medium_fraction))


def md5_bucket(case_id: Column) -> Column:
    """First eight hex digits of MD5(case_id) as an unsigned integer over 2^32: repeatable."""
    return F.conv(F.substring(F.md5(case_id), 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def queue_reason(tier_col: Column, case_id: Column, medium_fraction: float) -> Column:
    return (
        F.when(tier_col.isin("CRITICAL", "HIGH"), F.lit("tier"))
        .when((tier_col == "MEDIUM") & (md5_bucket(case_id) < F.lit(medium_fraction)), F.lit("sample"))
    )


def case_scorecard(flags: DataFrame) -> DataFrame:
    """Per flagged case: summed points, flag rows, sorted distinct rules and the tier."""
    return case_summary(flags).select("case_id", "risk_score", "rules_fired", "rules", "tier")


def corroborated_score(flags: DataFrame, min_families: int = 3, factor: str | Decimal = "1.3") -> DataFrame:
    """Score boosted by ``factor`` when at least ``min_families`` rule families fire; tier recomputed."""
    s = case_summary(flags, min_families, factor)
    return s.select("case_id", "risk_score", "families", "boosted_score", F.col("boosted_tier").alias("tier"))


def audit_queue(scorecard: DataFrame, medium_fraction: float = 0.1) -> DataFrame:
    """Every CRITICAL and HIGH case, plus a repeatable MD5-bucket sample of MEDIUM cases."""
    return (
        scorecard.select("case_id", "risk_score", "tier", queue_reason(F.col("tier"), F.col("case_id"), medium_fraction).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def extract_cycle(summary: DataFrame) -> DataFrame:
    """The cycle's per-case result: scorecard, corroborated tier and queue membership."""
    return summary.select(
        "case_id",
        "risk_score",
        "rules",
        "tier",
        "boosted_score",
        "boosted_tier",
        F.col("reason").isNotNull().alias("queued"),
    )

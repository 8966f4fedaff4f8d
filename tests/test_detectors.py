from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Row

from caseflow.operators import detectors as d
from caseflow.plans import detector_jobs as dj
from caseflow.sources import tables

from conftest import tables_dir
from oracle import assert_same, duck

SETS = ["sf0.001", "sf0.01", "odd"]

WITH_SQL = [
    ("base_active", dj.BASE_ACTIVE_SQL, None),
    ("normalize_contacts", dj.NORMALIZE_CONTACTS_SQL, None),
    ("address_clusters", dj.ADDRESS_CLUSTERS_SQL, None),
    ("phone_clusters", dj.PHONE_CLUSTERS_SQL, None),
    ("facility_keyword_match", dj.FACILITY_KEYWORD_MATCH_SQL, None),
    ("shared_email", dj.SHARED_EMAIL_SQL, None),
    ("shared_phone_surnames", dj.SHARED_PHONE_SURNAMES_SQL, None),
    ("identifier_rings", dj.IDENTIFIER_RINGS_SQL, "distinct_surnames"),
    ("contact_rings", dj.CONTACT_RINGS_SQL, None),
    ("income_manipulation", dj.INCOME_MANIPULATION_SQL, None),
    ("qualifies_only_on_reported", dj.QUALIFIES_ONLY_ON_REPORTED_SQL, None),
    ("threshold_bunching", dj.THRESHOLD_BUNCHING_SQL, None),
    ("bunching_cases", dj.BUNCHING_CASES_SQL, None),
    ("net_worth_contradiction", dj.NET_WORTH_CONTRADICTION_SQL, None),
    ("prescriber_concentration", dj.PRESCRIBER_CONCENTRATION_SQL, None),
    ("office_contact_reuse", dj.OFFICE_CONTACT_REUSE_SQL, "distinct_prescribers"),
    ("prescriber_patient_address", dj.PRESCRIBER_PATIENT_ADDRESS_SQL, None),
    ("state_mismatch", dj.STATE_MISMATCH_SQL, None),
    ("prescriber_state_spread", dj.PRESCRIBER_STATE_SPREAD_SQL, None),
    ("zip_state_mismatch", dj.ZIP_STATE_MISMATCH_SQL, None),
    ("ship_to_clusters", dj.SHIP_TO_CLUSTERS_SQL, "distinct_patients"),
    ("ship_to_divergence", dj.SHIP_TO_DIVERGENCE_SQL, None),
    ("timeline_checks", dj.TIMELINE_CHECKS_SQL, None),
    ("overlapping_eligibility", dj.OVERLAPPING_ELIGIBILITY_SQL, None),
    ("eligibility_overlap_any", dj.ELIGIBILITY_OVERLAP_ANY_SQL, None),
    ("insurance_overlap", dj.INSURANCE_OVERLAP_SQL, None),
    ("payer_flag_contradiction", dj.PAYER_FLAG_CONTRADICTION_SQL, None),
    ("degenerate_phone", dj.DEGENERATE_PHONE_SQL, None),
    ("sequential_phone", dj.SEQUENTIAL_PHONE_SQL, None),
    ("similar_name_pairs", dj.SIMILAR_NAME_PAIRS_SQL, None),
]


@pytest.mark.parametrize("name", SETS)
def test_detectors_match_sql(spark, name):
    root = tables_dir(name)
    con = duck(root)
    for job, sql, ordered in WITH_SQL:
        try:
            assert_same(getattr(dj, job)(spark, root), con, sql, ordered_by=ordered)
        except AssertionError as e:
            raise AssertionError(f"{job}: {e}") from e


# --- brute-force versions of the pair and rank rules --------------------

_CODES = {c: k for k, letters in {"1": "BFPV", "2": "CGJKQSXZ", "3": "DT", "4": "L", "5": "MN", "6": "R"}.items() for c in letters}


def soundex(s: str) -> str:
    if not s or not ("A" <= s[0].upper() <= "Z"):
        return s
    out, last = [s[0].upper()], _CODES.get(s[0].upper(), "0")
    for ch in s[1:]:
        u = ch.upper() if "a" <= ch <= "z" else ch
        if not ("A" <= u <= "Z"):
            last = "0"
            continue
        if u in "HW":
            continue
        code = _CODES.get(u, "0")
        if code != "0" and code != last:
            out.append(code)
            if len(out) == 4:
                break
        last = code
    return "".join(out).ljust(4, "0")


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _trigrams(n: str) -> set[str]:
    s = "  " + n + " "
    return {s[i : i + 3] for i in range(len(s) - 2)}


def test_python_soundex_agrees_with_spark(spark):
    names = ["ASHCRAFT", "SMITH", "SMYTH", "TYMCZAK", "PFISTER", "O'BRIEN", "1ABC", "", "ÉMILE", "LEE-HW"]
    got = spark.createDataFrame([(n,) for n in names], "n string").selectExpr("n", "soundex(n) s").collect()
    assert {r.n: r.s for r in got} == {n: soundex(n) for n in names}
    assert soundex("ASHCRAFT") == "A261"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_identity_pairs_brute_force(spark, name):
    b = d.base_active(tables.case_extract(spark, tables_dir(name)))
    rows = b.select("case_id", "patient_id", "dob", "lname", "phone_preferred", "email_addr").collect()
    expected = Counter()
    import re

    def dig(x):
        return None if x is None else re.sub("[^0-9]", "", x)

    def em(x):
        return None if x is None else x.strip(" ").lower()

    p = [r for r in rows if r.dob is not None and r.lname is not None]
    by_dob = {}
    for r in p:
        by_dob.setdefault(r.dob, []).append(r)
    for a in p:
        na = a.lname.strip(" ").upper()
        for c in by_dob[a.dob]:
            nb = c.lname.strip(" ").upper()
            if a.dob != c.dob or not a.patient_id < c.patient_id or soundex(na) != soundex(nb):
                continue
            dist = levenshtein(na, nb)
            if dist > 2:
                continue
            pm = None if dig(a.phone_preferred) is None or dig(c.phone_preferred) is None else dig(a.phone_preferred) == dig(c.phone_preferred)
            emm = None if em(a.email_addr) is None or em(c.email_addr) is None else em(a.email_addr) == em(c.email_addr)
            expected[(a.case_id, c.case_id, a.dob, na, nb, dist, pm, emm)] += 1
    got = Counter(tuple(r) for r in d.identity_pairs(b).collect())
    assert got == expected
    assert sum(got.values()) > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_similar_pairs_brute_force(spark, name):
    b = d.base_active(tables.case_extract(spark, tables_dir(name)))
    rows = [r for r in b.select("case_id", "patient_id", "dob", "lname").collect() if r.dob and r.lname is not None]
    by_dob = {}
    for r in rows:
        by_dob.setdefault(r.dob, []).append(r)
    for threshold in (0.3, 0.5, 0.8):
        expected = Counter()
        for a in rows:
            na = a.lname.strip(" ").lower()
            for c in by_dob[a.dob]:
                if a.dob != c.dob or not a.patient_id < c.patient_id:
                    continue
                nb = c.lname.strip(" ").lower()
                ta, tb = _trigrams(na), _trigrams(nb)
                sim = len(ta & tb) / len(ta | tb)
                if sim >= threshold:
                    expected[(a.case_id, c.case_id, na, nb, round(sim, 9))] += 1
        got = Counter(
            (r.case_id, r.matched_case_id, r.lname, r.matched_lname, round(r.similarity, 9))
            for r in d.similar_name_pairs(b, threshold).collect()
        )
        assert got == expected, threshold


def test_prefix_length_exact_multiples():
    assert d.prefix_length(10, 0.3) == 8
    assert d.prefix_length(4, 0.5) == 3


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_approx_rank_within_tolerance(spark, name):
    b = d.base_active(tables.case_extract(spark, tables_dir(name)))
    exact_all = {
        r.md_npi: r
        for r in d.prescriber_concentration(b, floor=0, top=0.0).collect()
    }
    approx_all = {r.md_npi: r for r in d.prescriber_concentration_approx(b, floor=0, top=0.0).collect()}
    assert exact_all.keys() == approx_all.keys()
    for k, r in exact_all.items():
        assert abs(approx_all[k].pctl - r.pctl) <= 0.005
        assert approx_all[k].cases == r.cases
    approx = {r.md_npi for r in d.prescriber_concentration_approx(b).collect()}
    for k, r in exact_all.items():
        if r.cases >= 50 or r.pctl >= 0.995:
            assert k in approx
        if r.cases < 50 and r.pctl < 0.985:
            assert k not in approx


# --- hand-made boundary cases ----------------------------------------------


def _case(**kw):
    """A made-up case row for the test; unset columns are NULL."""
    base = {f.name: None for f in tables.CASE_EXTRACT.fields}
    base.update(kw)
    return Row(**base)


def _b(spark, rows):
    return spark.createDataFrame(rows, tables.CASE_EXTRACT)


def test_base_active_keeps_true_and_null(spark):
    b = _b(spark, [_case(case_id="C1", patient_id=1, is_latest=True, qc_passed="Y"), _case(case_id="C2", patient_id=2, is_latest=None, qc_passed="N"), _case(case_id="C3", patient_id=3, is_latest=False, qc_passed="Y")])
    assert sorted(r.case_id for r in d.base_active(b).collect()) == ["C1", "C2"]


def test_identity_pair_surnames(spark):
    dob = dt.date(1970, 1, 1)
    rows = [
        _case(case_id="A", patient_id=1, dob=dob, lname="SMITH"),
        _case(case_id="B", patient_id=2, dob=dob, lname=" smyth"),
        _case(case_id="C", patient_id=3, dob=dob, lname="SMITH"),
        _case(case_id="D", patient_id=4, dob=dob, lname="SMITHSON"),
        _case(case_id="E", patient_id=1, dob=dob, lname="SMITH"),
    ]
    pairs = {(r.case_id, r.matched_case_id) for r in d.identity_pairs(_b(spark, rows)).collect()}
    assert ("A", "B") in pairs and ("A", "C") in pairs
    assert not any("D" in p for p in pairs)
    assert ("A", "E") not in pairs and ("E", "A") not in pairs


def test_rings_and_income(spark):
    rows = [_case(case_id=f"C{i}", patient_id=i, addr1="1 Main St", addr_zip="10000", lname=f"N{i % 4}") for i in range(4)]
    rows += [_case(case_id=f"D{i}", patient_id=10 + i, addr1="2 Main St", addr_zip="10000", lname=f"N{i % 3}") for i in range(4)]
    got = {r.addr_norm for r in d.identifier_rings(_b(spark, rows)).collect()}
    assert got == {"1MAINST"}
    inc = [
        _case(case_id="G50", patient_id=1, patient_fpl_reported=Decimal("100"), patient_fpl_validated=Decimal("150")),
        _case(case_id="G51", patient_id=2, patient_fpl_reported=Decimal("100"), patient_fpl_validated=Decimal("151")),
        _case(case_id="HH", patient_id=3, patient_household_size_reported=4, patient_household_size_validated=2),
    ]
    assert [r.case_id for r in d.income_manipulation(_b(spark, inc)).collect()] == ["G51"]


def test_bunching_bands(spark):
    vals = ["389", "390", "400", "401", "410", "411"]
    rows = [_case(case_id=f"C{v}", patient_id=i, patient_fpl_reported=Decimal(v)) for i, v in enumerate(vals)]
    r = d.threshold_bunching(_b(spark, rows)).first()
    assert (r.cutoff, r.just_below, r.just_above, r.ratio) == (400, 2, 2, 1.0)
    assert d.bunching_cases(_b(spark, rows)).count() == 0
    rows2 = [_case(case_id="X", patient_id=1, patient_fpl_reported=Decimal("395"))]
    assert d.threshold_bunching(_b(spark, rows2)).first().ratio is None
    assert d.bunching_cases(_b(spark, rows2)).count() == 1


def test_rank_small(spark):
    rows = [_case(case_id=f"C{i}", patient_id=i, md_npi=npi) for i, npi in enumerate(["A", "B", "B", "C", "C", "C"])]
    got = {r.md_npi: r.pctl for r in d.prescriber_concentration(_b(spark, rows)).collect()}
    assert got == {"C": 1.0}


def test_timeline_and_overlaps(spark):
    r = dt.datetime(2026, 1, 10, 15, 0)
    rows = [
        _case(case_id=f"S{g}", patient_id=g + 100, file_receipt_date_time=r, last_ship_date=dt.date(2026, 1, 10) + dt.timedelta(days=g))
        for g in (-1, 1, 2)
    ] + [_case(case_id="SN", patient_id=99, file_receipt_date_time=r)]
    got = {x.case_id: x.rapid_ship for x in d.timeline_checks(_b(spark, rows)).collect()}
    assert got == {"S-1": True, "S1": True, "S2": False, "SN": None}
    w = [
        _case(case_id="A", patient_id=1, eligibility_start_date=dt.date(2026, 1, 1), eligibility_end_date=dt.date(2026, 12, 31)),
        _case(case_id="B", patient_id=1, eligibility_start_date=dt.date(2026, 2, 1), eligibility_end_date=dt.date(2026, 2, 10)),
        _case(case_id="C", patient_id=1, eligibility_start_date=dt.date(2026, 3, 1), eligibility_end_date=dt.date(2026, 3, 10)),
    ]
    assert [x.case_id for x in d.overlapping_eligibility(_b(spark, w)).collect()] == ["B"]
    assert sorted(x.case_id for x in d.eligibility_overlap_any(_b(spark, w)).collect()) == ["B", "C"]


def test_insurance_and_phones(spark):
    e = dict(eligibility_start_date=dt.date(2026, 1, 1), eligibility_end_date=dt.date(2026, 6, 30), primary_medical_insurance_start_date=dt.date(2025, 1, 1))
    rows = [
        _case(case_id="A", patient_id=1, medical_insurance_primary_status="Active", **e),
        _case(case_id="B", patient_id=2, medical_insurance_primary_status="active", **e),
    ]
    assert [x.case_id for x in d.insurance_overlap(_b(spark, rows)).collect()] == ["A"]
    ph = [
        _case(case_id="T", patient_id=1, phone_preferred="777-777-7777"),
        _case(case_id="E", patient_id=2, phone_preferred="77777777777"),
        _case(case_id="B", patient_id=3, phone_preferred=" ", phone_alternate="--"),
    ]
    assert sorted(x.case_id for x in d.degenerate_phone(_b(spark, ph)).collect()) == ["B", "T"]
    seq = [_case(case_id=p, patient_id=i, phone_preferred=p) for i, p in enumerate(["1234567890", "0123456789", "3456789012", "0987654321", "1234567891", "123456789"])]
    assert sorted(x.case_id for x in d.sequential_phone(_b(spark, seq)).collect()) == ["0123456789", "0987654321", "1234567890", "3456789012"]


def test_eligibility_scan_across_partitions(spark):
    """One patient holding most rows, split over many partitions, against a plain-Python scan."""
    import random

    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        pid = 1 if i < 2000 else rnd.randint(2, 40)
        start = dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 1500))
        end = None if rnd.random() < 0.1 else start + dt.timedelta(days=rnd.randint(-30, 400))
        rows.append(_case(case_id=f"C{rnd.randint(0, 999):04d}", patient_id=pid, eligibility_start_date=start, eligibility_end_date=end))
    rows += rows[:50]  # repeated rows
    b = _b(spark, rows)
    got_prev = Counter(tuple(r) for r in d.overlapping_eligibility(b).collect())
    got_any = Counter(tuple(r) for r in d.eligibility_overlap_any(b).collect())
    by_patient = {}
    for r in rows:
        by_patient.setdefault(r.patient_id, []).append(r)
    exp_prev, exp_any = Counter(), Counter()
    big = dt.date(9999, 12, 31)
    for pid, rs in by_patient.items():
        rs = sorted(rs, key=lambda r: (r.eligibility_start_date, r.case_id, r.eligibility_end_date or big, r.eligibility_end_date is None))
        prior_max = None
        for i, r in enumerate(rs):
            prev = rs[i - 1].eligibility_end_date if i else None
            if prev is not None and r.eligibility_start_date <= prev:
                exp_prev[(pid, r.case_id, r.eligibility_start_date, prev)] += 1
            if prior_max is not None and r.eligibility_start_date <= prior_max:
                exp_any[(pid, r.case_id, r.eligibility_start_date, prior_max)] += 1
            if r.eligibility_end_date is not None:
                prior_max = r.eligibility_end_date if prior_max is None else max(prior_max, r.eligibility_end_date)
    assert got_prev == exp_prev and got_any == exp_any
    assert sum(got_prev.values()) > 0


def test_trigram_pairs_on_addresses(spark):
    rows = [
        _case(case_id="A", patient_id=1, addr_zip="10001", addr1="12 Main Street"),
        _case(case_id="B", patient_id=2, addr_zip="10001", addr1="12 MAIN ST."),
        _case(case_id="C", patient_id=3, addr_zip="10001", addr1="99 Oak Avenue"),
        _case(case_id="D", patient_id=4, addr_zip="20002", addr1="12 Main Street"),
    ]
    from caseflow.functions.normalize import alnum_upper

    pairs = d.trigram_similarity_pairs(_b(spark, rows), alnum_upper("addr1"), "addr_zip", 0.5).collect()
    assert [(r.case_id, r.matched_case_id, r.addr_zip) for r in pairs] == [("A", "B", "10001")]
    assert pairs[0].text == "12MAINSTREET" and pairs[0].matched_text == "12MAINST"


def test_similar_pairs_are_judged_in_the_join(spark):
    """Made-up names of one birth date: every similar pair comes out once, and no pairs are aggregated after the join."""
    names = ["müller", "mueller", "muller", "müller-smith", "smith", "smyth", "ng", "😀 ng", ""]
    rows = [_case(case_id=f"C{i}", patient_id=i, dob=dt.date(1970, 1, 1), lname=name) for i, name in enumerate(names)]
    found = d.similar_name_pairs(_b(spark, rows), 0.2)
    expected = {
        (f"C{i}", f"C{j}")
        for i, a in enumerate(names)
        for j, b in enumerate(names)
        if i < j and len(_trigrams(a) & _trigrams(b)) >= 0.2 * len(_trigrams(a) | _trigrams(b))
    }
    got = [(r.case_id, r.matched_case_id) for r in found.collect()]
    assert len(expected) > 5 and len(got) == len(expected) and set(got) == expected
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Join ")]

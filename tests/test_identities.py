from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from caseflow.operators import detectors as d
from caseflow.operators import identities
from caseflow.sources import tables

from conftest import tables_dir

COLUMNS = ["case_id", "patient_id", "drug", "eligibility_start_date", "eligibility_end_date"]


def _expected(b):
    """Persons by following every escalated pair, and double enrollment by comparing all windows of a person."""
    rows = b.select(*COLUMNS, "phone_preferred", "email_addr").distinct().collect()
    of_case = defaultdict(list)
    for r in rows:
        of_case[r.case_id].append(r)
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    number = lambda r: "".join(c for c in r.phone_preferred or "" if c in "0123456789")
    mail = lambda r: (r.email_addr or "").strip(" ").lower()
    for pair in d.identity_pairs_escalated(b).distinct().collect():
        for x in of_case[pair.case_id]:
            for y in of_case[pair.matched_case_id]:
                contact = (number(x) and number(x) == number(y)) or (mail(x) and mail(x) == mail(y)) or pair.address_match
                if x.patient_id < y.patient_id and contact:
                    low, high = sorted((find(x.patient_id), find(y.patient_id)))
                    root[high] = low
    members = defaultdict(set)
    for p in root:
        members[find(p)].add(p)
    expected = set()
    for person, patients in members.items():
        own = [r for r in rows if r.patient_id in patients]
        open_ = [r for r in own if (r.drug or "").strip(" ") and r[3] and r[4] and r[3] <= r[4]]
        twice = any(
            x.patient_id != y.patient_id and x.drug.strip(" ") == y.drug.strip(" ") and x[3] <= y[4] and y[3] <= x[4]
            for x in open_
            for y in open_
        )
        expected |= {(p, person, len(patients), len({r.case_id for r in own}), twice) for p in patients}
    return expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_persons_match_pairwise_search(spark, name):
    b = d.base_active(tables.case_extract(spark, tables_dir(name)))
    got = [tuple(r) for r in identities.resolve_identities(b).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(b)


def test_chain_and_double_enrollment(spark):
    """Made-up patients: 1-2 share a phone, 2-3 an address; 4 shares only a blank e-mail."""
    day = lambda n: dt.date(2026, 1, n)
    people = [
        ("A", 1, day(1), "Smith", "555-1", " ", None, "X", day(1), day(9)),
        ("B", 2, day(1), "Smyth", "5551", None, "1 Elm", "Y", day(1), day(9)),
        ("C", 3, day(1), "smith", None, None, "1 ELM.", " X", day(9), day(12)),
        ("D", 4, day(1), "Smith", "none", "", "-", "X", day(1), day(9)),
    ]
    schema = "case_id string, patient_id long, dob date, lname string, phone_preferred string, email_addr string, addr1 string"
    b = spark.createDataFrame(people, f"{schema}, drug string, eligibility_start_date date, eligibility_end_date date")
    assert {tuple(r) for r in identities.resolve_identities(b).collect()} == {(p, 1, 3, 3, True) for p in (1, 2, 3)}
    assert identities.resolve_identities(b.limit(0)).collect() == []

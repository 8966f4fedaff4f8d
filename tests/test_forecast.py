from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from caseflow.operators import forecast as fc
from caseflow.sources import tables

SETS = ["sf0.001", "sf0.01", "odd"]


def _cases(spark, rows):
    return spark.createDataFrame(rows, tables.CASE_EXTRACT)


def _case(**kw):
    """A made-up case row for the test; unset columns are NULL."""
    base = {f.name: None for f in tables.CASE_EXTRACT.fields}
    base.update(kw)
    return Row(**base)


def _forecast(spark, rows):
    return spark.createDataFrame(rows, tables.FORECAST_PLAN)


def _cases_by_grain(spark, root, year):
    """Cases received in ``year``, once for each month, drug as delivered and hub that they stand under."""
    grains = set()
    for case in tables.case_extract(spark, root).collect():
        received = case.file_receipt_date_time
        if received and received.year == year and case.case_sub_status != "Case Created in Error":
            grains.add((case.case_id, received.month, case.drug, (case.external_source or "").strip(" ") or "unknown"))
    return len(grains) or None


def _join_by_grain(spark, root, raw_drug):
    """The report, put together grain by grain from its three parts."""
    cases, plan = tables.case_extract(spark, root), tables.forecast_plan(spark, root)
    parts = [f(t, normalize_drug=not raw_drug).collect() for f, t in ((fc.monthly_applications, cases), (fc.monthly_enrollments, cases))]
    grain = lambda r: (r.month_start, r.drug, r.vendor)
    joins = lambda key: None not in key  # a missing key part equals nothing
    apps, enrolled = ({grain(r): r[3] for r in part} for part in parts)
    report, used = Counter(), set()
    for f in fc.normalize_forecast(plan, normalize_drug=not raw_drug).collect():
        key = grain(f)
        a, e = (part.get(key) if joins(key) else None for part in (apps, enrolled))
        used.add(key if joins(key) else None)
        report[(*key, f.published_quarter, a or 0, f.forecasted_application or 0, e or 0, f.forecasted_enrollment or 0)] += 1
    for key, a in apps.items():
        if key not in used:
            report[(*key, None, a, 0, (enrolled.get(key) if joins(key) else None) or 0, 0)] += 1
    for key, e in enrolled.items():
        if key not in used and not (joins(key) and key in apps):
            report[(*key, None, 0, 0, e, 0)] += 1
    return report


def test_month_labels(spark):
    f = _forecast(spark, [("2026-03", "X", "V", "2026Q1", 1, 1), ("2026-3", "X", "V", "2026Q1", 1, 1), ("TBD", None, " ", None, None, None)])
    got = [r.month_start for r in fc.normalize_forecast(f).collect()]
    assert got == [dt.date(2026, 3, 1), None, None]
    row = fc.normalize_forecast(f).collect()[2]
    assert (row.drug, row.vendor, row.forecasted_application) == ("unknown", "unknown", None)
    bad = _forecast(spark, [("2026-13", "X", "V", "2026Q1", 1, 1)])
    with pytest.raises(PySparkException):
        fc.normalize_forecast(bad).collect()
    assert fc.normalize_forecast(bad, strict=False).first().month_start is None


def test_distinct_cases_and_rows(spark):
    ts = dt.datetime(2026, 2, 3, 10, 0)
    rows = [
        _case(case_id="C1", patient_id=1, drug="X", external_source="V", file_receipt_date_time=ts, eligibility_start_date=dt.date(2026, 2, 5)),
        _case(case_id="C1", patient_id=1, drug="X", external_source="V", file_receipt_date_time=ts, eligibility_start_date=dt.date(2026, 2, 5)),
    ]
    cases = _cases(spark, rows)
    assert fc.monthly_applications(cases).first().actual_application == 1
    assert fc.monthly_enrollments(cases).first().actual_enrollment == 2


def test_fanout_and_collapse(spark):
    ts = dt.datetime(2026, 4, 1, 9, 0)
    cases = _cases(spark, [_case(case_id=f"C{i}", patient_id=i, drug="X", external_source="V", file_receipt_date_time=ts) for i in range(3)])
    f = _forecast(spark, [("2026-04", "X", "V", "2026Q1", 5, 5), ("2026-04", "X", "V", "2026Q2", 6, 6)])
    view = fc.forecast_vs_actual(f, cases)
    assert sorted(r.actual_application for r in view.collect()) == [3, 3]
    assert fc.control_view_total(view, 2026).first().view_total == 6
    assert fc.collapse_fanout(view, 2026).first().actual_application == 3


def test_null_drug_grain_split(spark):
    d = dt.date(2026, 5, 2)
    cases = _cases(spark, [_case(case_id="C1", patient_id=1, drug=None, external_source="V", eligibility_start_date=d)])
    f = _forecast(spark, [("2026-05", None, "V", "2026Q2", 2, 2)])
    assert fc.forecast_vs_actual(f, cases).count() == 1
    raw = fc.forecast_vs_actual_raw_drug(f, cases).collect()
    assert len(raw) == 2
    assert sorted((r.forecasted_enrollment, r.actual_enrollment) for r in raw) == [(0, 1), (2, 0)]


def test_case_in_two_grains(spark):
    ts = dt.datetime(2026, 1, 9, 8, 0)
    cases = _cases(
        spark,
        [
            _case(case_id="C1", patient_id=1, drug="X", external_source="V", file_receipt_date_time=ts),
            _case(case_id="C1", patient_id=1, drug="Y", external_source="V", file_receipt_date_time=ts),
        ],
    )
    assert fc.control_distinct_cases(cases, 2026).first().distinct_cases == 1
    assert fc.control_grouped_total(cases, 2026).first().grouped_total == 2


def test_raw_drug_diff_pairs(spark):
    ts = dt.datetime(2026, 6, 1, 8, 0)
    cases = _cases(
        spark,
        [_case(case_id=f"C{i}", patient_id=i, drug=None, external_source="V", file_receipt_date_time=ts) for i in range(2)],
    )
    f = _forecast(spark, [("2026-07", "X", "V", "2026Q2", 1, 1)])
    view = fc.forecast_vs_actual(f, cases)
    diffs = sorted(r.diff for r in fc.reconcile_actuals(cases, view, 2026).collect())
    assert diffs == [-2, 2]

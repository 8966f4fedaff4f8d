from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F
from caseflow.operators import quality as qc
from caseflow.operators import vendor_calls as vc
from caseflow.plans import delivery_jobs
from caseflow.sources import delivery as dv
from caseflow.sources import tables

from conftest import tables_dir

HEADER = "Case ID\tPatient_ID\tExternal Source\tDrug\tFile Receipt Date/Time\tEligibility Start Date\tEligibility End Date"


def _rules(spark):
    rows = [
        ("3", "Drug is missing", "drug", "required", None),
        ("12A", "Eligibility end before start", "eligibility_end_date", "not_before", "eligibility_start_date"),
        ("10", "Unknown hub", "external_source", "one_of", "HUB-A|HUB-B"),
        ("7", "Bad start date", "eligibility_start_date", "is_date", None),
    ]
    return spark.createDataFrame(rows, tables.QC_RULES)


def _file(name, records):
    """Made-up delivery lines for the test."""
    lines = [HEADER] + ["\t".join(r) for r in records] + [""]
    return [(name, i + 1, line) for i, line in enumerate(lines)]


def _lines(spark, files):
    return spark.createDataFrame([row for f in files for row in f], tables.DELIVERY_LINES)


def test_rule_checks(spark):
    lines = _lines(
        spark,
        [
            _file(
                "case_delivery_HUB-A_20260505_05060001_p000.tsv",
                [
                    ["C1", "1", "HUB-A", "X", "2026-05-01 10:00:00", "2026-05-02", "2027-05-01"],
                    ["C2", "2", "HUB-Z", " ", "2026-05-01 10:00:00", "2026-05-02", "2026-05-01"],
                    ["C3", "3", "", "Y", "", "05/02/2026", "2026-01-01"],
                ],
            )
        ],
    )
    recs, _ = dv.parse_records(lines)
    ev = {r.case_id: r.failed_rules for r in qc.evaluate(recs, _rules(spark)).collect()}
    assert ev == {"C1": [], "C2": ["10", "12A", "3"], "C3": ["7"]}


def test_count_delta_golden(spark):
    hist = spark.createDataFrame(
        [("HUB-A", "05060001", 1, "12A", 65), ("HUB-A", "05130001", 2, "12A", 34)],
        "vendor string, batch_id string, batch_seq bigint, qc_rule_no string, count bigint",
    )
    rules = spark.createDataFrame([("12A", "Eligibility end before start", "eligibility_end_date", "not_before", "x")], tables.QC_RULES)
    got = {r.batch_id: (r["count"], r.last_load_count, r.difference) for r in qc.count_delta(hist, rules).collect()}
    assert got == {"05060001": (65, 0, 65), "05130001": (34, 65, -31)}


def test_vendor_upsert_rules(spark):
    def t(d, h):
        return dt.datetime(2026, 1, d, h, tzinfo=dt.timezone.utc)

    rows = [
        (1, "V1 ", dt.date(2026, 1, 1), 10, 1, 1.0, 1.0, 1.0, 1.0, t(2, 6)),
        (1, "V1 ", dt.date(2026, 1, 1), 10, 1, 1.0, 1.0, 1.0, 1.0, t(2, 6)),
        (7, "V1", dt.date(2026, 1, 1), 20, 2, None, 150.0, 2.0, 2.0, t(20, 6)),
        (5, "V1", dt.date(2026, 1, 1), 30, 3, 3.0, 3.0, 3.0, 3.0, t(20, 6)),
        (2, "V2", dt.date(2026, 1, 1), 5, 5, 5.0, 5.0, 5.0, 5.0, t(2, 7)),
    ]
    df = spark.createDataFrame(rows, tables.VENDOR_CALLS)
    got = {(r.vendor, r.call_date): (r.id, r.outbound_calls, r.asa_time) for r in vc.upsert_vendor_calls(None, df).collect()}
    assert got == {("V1", dt.date(2026, 1, 1)): (1, 20, None), ("V2", dt.date(2026, 1, 1)): (2, 5, 5.0)}
    # Loading in two parts, in either order, gives the same table.
    first, second = df.filter(F.col("id").isin(1, 2)), df.filter(~F.col("id").isin(1, 2))
    a = vc.merge_calls(vc.merge_calls(None, first), second).select(*vc.OUTPUT)
    b = vc.merge_calls(vc.merge_calls(None, second), first).select(*vc.OUTPUT)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect())) == sorted(map(tuple, vc.upsert_vendor_calls(None, df).collect()))


def test_vendor_tie_is_broken_by_the_larger_id_in_any_order(spark):
    def row(number, hour):
        at = dt.datetime(2026, 1, 2, hour, tzinfo=dt.timezone.utc)
        return (number, "V", dt.date(2026, 1, 1), number * 10, 1, 1.0, 1.0, 1.0, 1.0, at)

    loads = [row(1, 6), row(7, 8), row(5, 8)]
    for order in itertools.permutations(loads):
        table = None
        for load in order:
            table = vc.merge_calls(table, spark.createDataFrame([load], tables.VENDOR_CALLS))
        assert [(r.id, r.outbound_calls) for r in table.collect()] == [(1, 70)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_vendor_upsert_brute_force(spark, name):
    rows = tables.vendor_calls(spark, tables_dir(name)).collect()
    best, first = {}, {}
    for r in rows:
        k = (r.vendor.strip(" "), r.call_date)
        if k not in best or (r.load_time, r.id) > (best[k].load_time, best[k].id):
            best[k] = r
        if k not in first or (r.load_time, r.id) < (first[k].load_time, first[k].id):
            first[k] = r
    got = {(r.vendor, r.call_date): (r.id, r.outbound_calls, r.load_time) for r in vc.upsert_vendor_calls(None, tables.vendor_calls(spark, tables_dir(name))).collect()}
    assert got == {k: (first[k].id, best[k].outbound_calls, best[k].load_time) for k in best}


def test_standardize_delivery_encoding(spark, scratch):
    # A made-up delivery file for the test, in Latin-1 with an accented name.
    text = "Case ID\tLName\tAddr 1\nC1\tRenée\t\"1 \"\"Big\"\" Rd\"\nC2\t\t2 Main St\n"
    path = f"{scratch}/d.tsv"
    with open(path, "wb") as f:
        f.write(text.encode("latin-1"))
    df = dv.standardize_delivery(spark, path, encoding="ISO-8859-1")
    assert df.columns == ["case_id", "lname", "addr_1"]
    rows = sorted(map(tuple, df.collect()))
    assert rows == [("C1", "Renée", '1 "Big" Rd'), ("C2", None, "2 Main St")]


def test_standardize_rejects_colliding_names(spark, scratch):
    # A made-up delivery file for the test whose two headers clean to one name.
    path = f"{scratch}/d.tsv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("Case ID\tCase-ID\nC1\tC2\n")
    with pytest.raises(ValueError, match="collide"):
        dv.standardize_delivery(spark, path)


def _two_weeks():
    first = _file("case_delivery_HUB-A_20260505_05060001_p000.tsv", [["A", "1", "HUB-A", "X", "2026-05-01 10:00:00", "2026-05-02", "2027-05-01"]])
    second = _file(
        "case_delivery_HUB-A_20260512_05130001_p000.tsv",
        [["A", "1", "HUB-A", "Y", "2026-05-08 10:00:00", "2026-05-09", "2027-05-08"], ["B", "2", "HUB-A", "Y", "2026-05-08 10:00:00", "2026-05-09", "2027-05-08"]],
    )
    return [first, second]


def _published(loader):
    return [sorted(map(str, t.collect())) for t in (loader.result(), loader.history_result(), loader.dimension_result())]


class Stopped(Exception):
    pass


def _stop_at(loader, step, after=False):
    unbroken = getattr(loader, step)

    def stop(*args, **kwargs):
        if after:
            unbroken(*args, **kwargs)
        raise Stopped

    setattr(loader, step, stop)


def test_exception_report_covers_every_batch_and_drops_what_was_mended(spark, scratch):
    # Made-up deliveries: the first has a record without a drug, which a later version of the file mends.
    first, second = _two_weeks()
    faulty = _file(first[0][0], [["A", "1", "HUB-A", "", "2026-05-01 10:00:00", "2026-05-02", "2027-05-01"]])
    for name, files in (("before", [faulty, second]), ("after", [first, second])):
        root = f"{scratch}/{name}"
        _rules(spark).write.parquet(f"{root}/qc_rules.parquet")
        _lines(spark, files).write.parquet(f"{root}/delivery_lines.parquet")
    found = {}
    for name in ("before", "after"):
        summary = delivery_jobs.weekly_exception_report(spark, f"{scratch}/{name}", f"{scratch}/w")
        found[name] = {r.batch_id: (r.exception_rows, r.net_difference, r.new_exception_cases) for r in summary.collect()}
        for folder in ("report", "outbound"):
            for table in ("exception_detail", "exception_counts", "new_exceptions"):
                written = os.listdir(f"{scratch}/w/{folder}/{table}")
                assert {"batch_id=05060001", "batch_id=05130001"} <= set(written)
            assert spark.read.parquet(f"{scratch}/w/{folder}/exception_detail").count() == (name == "before")
    assert found == {
        "before": {"05060001": (1, 1, 1), "05130001": (0, -1, 0)},
        "after": {"05060001": (0, 0, 0), "05130001": (0, 0, 0)},
    }

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from caseflow.sources import delivery as dv
from caseflow.sources import tables

from conftest import tables_dir

SETS = ["sf0.001", "sf0.01", "odd"]


def clean(name: str) -> str:
    return re.sub(r"^_+|_+$", "", re.sub(r"[^a-z0-9]+", "_", name.lower()))


def split_record(text: str) -> list[str]:
    """Plain-Python tokenizer: a field starting with a quote runs to its closing quote."""
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, val = i + 1, []
            while j < n:
                if text[j] == '"' and j + 1 < n and text[j + 1] == '"':
                    val.append('"')
                    j += 2
                elif text[j] == '"':
                    break
                else:
                    val.append(text[j])
                    j += 1
            if j < n and (j + 1 == n or text[j + 1] == "\t"):
                out.append(("q", "".join(val)))
                i = j + 1
            else:
                k = text.find("\t", i)
                k = n if k < 0 else k
                out.append(("r", text[i:k]))
                i = k
        else:
            k = text.find("\t", i)
            k = n if k < 0 else k
            out.append(("r", text[i:k]))
            i = k
        if i >= n:
            break
        i += 1  # the tab
        if i == n:
            out.append(("r", ""))
            break
    return out


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends inside a quoted field: only a quote at the start of a field opens one."""
    i, start = 0, not inside
    while i < len(line):
        if inside:
            if line[i] == '"' and line[i + 1 : i + 2] == '"':
                i += 1
            elif line[i] == '"':
                inside = False
        elif line[i] == "\t":
            start = True
            i += 1
            continue
        elif start and line[i] == '"':
            inside = True
        start = False
        i += 1
    return inside


def python_parse(rows):
    """Parse whole files in plain Python: (records, counts) keyed by file."""
    files = defaultdict(list)
    for r in rows:
        files[r.file_name].append((r.line_no, r.line))
    records, counts = {}, {}
    for f, lines in files.items():
        lines = [l[:-1] if l.endswith("\r") else l for _, l in sorted(lines)]
        recs, cur, inside = [], None, False
        for idx, l in enumerate(lines):
            if not inside:
                cur = [l]
                recs.append((cur, idx == len(lines) - 1))
            else:
                cur.append(l)
                recs[-1] = (cur, idx == len(lines) - 1)
            inside = ends_inside(l, inside)
        texts = [("\n".join(c), last, len(c)) for c, last in recs]
        header = split_record(texts[0][0])
        names = [clean(v) for _, v in header]
        body = [t for t in texts[1:] if not (t[1] and t[0] == "" and t[2] == 1)]
        counts[f] = (len(lines) - 1, sum(1 for l in lines if l != "") - 1, len(body))
        for no, (text, _, _) in enumerate(body, 1):
            toks = split_record(text)
            if toks == header or len(toks) != len(header):
                continue
            vals = {names[i]: (None if k == "r" and v == "" else v) for i, (k, v) in enumerate(toks)}
            records[(f, no)] = tuple(vals.get(c) for c in dv.RECORD_FIELDS)
    return records, counts


@pytest.mark.parametrize("name", SETS)
def test_parse_matches_python_parser(spark, name):
    lines = tables.delivery_lines(spark, tables_dir(name))
    exp_records, exp_counts = python_parse(lines.collect())
    good, bad = dv.parse_records(lines, block_lines=7)
    got = {(r.file_name, r.record_no): tuple(r[c] for c in dv.RECORD_FIELDS) for r in good.collect()}
    assert got == exp_records
    counts = {r.file_name: (r.reference_count, r.line_count, r.record_count) for r in dv.source_record_count(lines, block_lines=5).collect()}
    assert counts == exp_counts
    recon = dv.reconcile_stage_counts(dv.source_record_count(lines), good).collect()
    for r in recon:
        assert r.matched == (r.source_count == r.stage_count)
    assert bad.count() == sum(c[2] for c in exp_counts.values()) - len(exp_records)


def test_block_size_does_not_matter(spark):
    lines = tables.delivery_lines(spark, tables_dir("sf0.001"))
    a = {tuple(r) for r in dv.parse_records(lines, block_lines=1)[0].collect()}
    b = {tuple(r) for r in dv.parse_records(lines, block_lines=100000)[0].collect()}
    assert a == b and len(a) > 0


def test_quoted_fields(spark):
    # Made-up delivery lines for the test: a quoted field spans two lines.
    rows = [
        ("d_x_HUB-A_20260505_05060001_p000.tsv", 1, "Case ID\tAddr1\tDrug"),
        ("d_x_HUB-A_20260505_05060001_p000.tsv", 2, 'C1\t"1 ""Big"" Rd\tUnit 2\r'),
        ("d_x_HUB-A_20260505_05060001_p000.tsv", 3, 'Apt 3"\t""'),
        ("d_x_HUB-A_20260505_05060001_p000.tsv", 4, "C2\t\tX\tEXTRA"),
        ("d_x_HUB-A_20260505_05060001_p000.tsv", 5, "Case ID\tAddr1\tDrug"),
        ("d_x_HUB-A_20260505_05060001_p000.tsv", 6, "C3\t\t"),
        ("d_x_HUB-A_20260505_05060001_p000.tsv", 7, ""),
    ]
    lines = spark.createDataFrame(rows, tables.DELIVERY_LINES)
    good, bad = dv.parse_records(lines, block_lines=2)
    got = sorted((r.record_no, r.case_id, r.addr1, r.drug, r.batch_id) for r in good.collect())
    assert got == [(1, "C1", '1 "Big" Rd\tUnit 2\nApt 3', "", "05060001"), (4, "C3", None, None, "05060001")]
    assert sorted((r.record_no, r.reason) for r in bad.collect()) == [(2, "wrong_field_count"), (3, "repeated_header")]
    c = dv.source_record_count(lines).first()
    assert (c.reference_count, c.line_count, c.record_count) == (6, 5, 4)


def test_empty_first_field(spark):
    # Made-up delivery lines for the test: the first field of a record is empty.
    name = "d_x_HUB-A_20260505_05060001_p000.tsv"
    rows = [(name, 1, "Case ID\tAddr1\tDrug"), (name, 2, "\t\t"), (name, 3, "\t1 Main St\tX"), (name, 4, "")]
    good, bad = dv.parse_records(spark.createDataFrame(rows, tables.DELIVERY_LINES))
    assert sorted((r.record_no, r.case_id, r.addr1, r.drug) for r in good.collect()) == [(1, None, None, None), (2, None, "1 Main St", "X")]
    assert bad.count() == 0


@pytest.mark.parametrize("block_lines", [1, 2, 100])
def test_quote_inside_a_plain_field_is_text(spark, block_lines):
    # Made-up delivery lines for the test: inches in an address, then a field over three lines with a lone tab quote.
    name = "d_x_HUB-A_20260505_05060001_p000.tsv"
    body = ["Case ID\tAddr1", 'C1\t12" Pipe Rd', "C2\tElm", 'C3\t"a', '""\t b', 'c"', 'C4\t5"', "C5\tOak"]
    lines = spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(body)], tables.DELIVERY_LINES)
    good, bad = dv.parse_records(lines, block_lines)
    got = {r.case_id: r.addr1 for r in good.collect()}
    assert got == {"C1": '12" Pipe Rd', "C2": "Elm", "C3": 'a\n"\t b\nc', "C4": '5"', "C5": "Oak"}
    assert bad.isEmpty()


def test_records_are_not_moved_to_meet_their_header(spark):
    """Made-up lines: headers and resent names go to the records, whole records are never shuffled for them."""
    rows = [("a.tsv", 1, "case_id\tdrug"), ("a.tsv", 2, "C1\tX"), ("a_resend.tsv", 1, "drug\tcase_id"), ("a_resend.tsv", 2, "Y\tC1")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    good, _ = dv.parse_records(lines)
    staged = dv.staged_records(good, lines.select("file_name"))
    assert [(r.file_name, r.case_id, r.drug) for r in staged.collect()] == [("a_resend.tsv", "C1", "Y")]
    assert staged._jdf.queryExecution().optimizedPlan().toString().count("rightHint=(strategy=broadcast)") == 2


def test_quotes_of_a_file_in_one_piece_are_read_by_many_tasks(spark):
    lines = spark.createDataFrame([("f.tsv", 1, "Case ID"), ("f.tsv", 2, "A")], "file_name string, line_no bigint, line string")
    plan = dv.assemble_records(lines.coalesce(1))._jdf.queryExecution().executedPlan().toString()
    before_dealing_out = plan.split("Exchange ")[-1]
    assert "RLIKE" in plan and "RLIKE" not in before_dealing_out

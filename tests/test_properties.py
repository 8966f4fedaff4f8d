from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from caseflow.sources import delivery as dv
from caseflow.sources import tables

# Field text as vendors may send it: letters, digits, spaces, tabs, quotes, newlines, accents.
_value = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("ab Z9\t\"\né-,")), min_size=0, max_size=12),
)


def _encode(v: str | None) -> str:
    """Write one field: NULL as an empty unquoted field, anything else quoted when needed."""
    if v is None:
        return ""
    if v == "" or any(c in v for c in '\t"\n') or v.startswith('"'):
        return '"' + v.replace('"', '""') + '"'
    return v


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(st.tuples(_value, _value, _value), min_size=1, max_size=25), crlf=st.booleans())
def test_parser_round_trip(spark, records, crlf):
    """Quoting then parsing gives back every value exactly, whatever the line breaks."""
    text = "Case ID\tDrug\tAddr1\n" + "".join("\t".join(_encode(v) for v in r) + "\n" for r in records)
    physical = text.split("\n")
    eol = "\r" if crlf else ""
    name = "case_delivery_HUB-A_20260505_05060001_p000.tsv"
    rows = [(name, i + 1, line + (eol if i < len(physical) - 1 else "")) for i, line in enumerate(physical)]
    lines = spark.createDataFrame(rows, tables.DELIVERY_LINES)
    good, bad = dv.parse_records(lines, block_lines=3)
    got = sorted((r.record_no, r.case_id, r.drug, r.addr1) for r in good.collect())
    header = ("Case ID", "Drug", "Addr1")
    expected = [(i + 1, *r) for i, r in enumerate(records) if tuple(r) != header]
    assert got == expected
    assert bad.count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


_call = st.tuples(
    st.integers(1, 6),
    st.sampled_from(["V1", "V1 ", " V2"]),
    st.integers(0, 2),
    st.integers(0, 3),
    st.one_of(st.none(), st.integers(0, 50)),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_call, min_size=1, max_size=12), cut=st.integers(0, 12))
def test_vendor_merge_is_order_free(spark, rows, cut):
    """Merging loads in two parts, in either order, equals one merge of everything."""
    import datetime as dt

    from caseflow.operators import vendor_calls as vc

    def row(r):
        # Made-up call-center loads for the test; rows with one id are copies.
        i, vendor, day, hour, calls = r
        base = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
        return (i, vendor, dt.date(2026, 1, 1 + day), calls, 1, 1.0, 1.0, 1.0, 1.0, base + dt.timedelta(hours=hour))

    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], row(r))
    data = list(by_id.values())
    data = data + data[:2]
    first, second = data[:cut], data[cut:]

    def df(xs):
        return spark.createDataFrame(xs, tables.VENDOR_CALLS)

    whole = sorted(map(tuple, vc.upsert_vendor_calls(None, df(data)).collect()))
    ab = sorted(map(tuple, vc.merge_calls(vc.merge_calls(None, df(first)), df(second)).select(*vc.OUTPUT).collect())) if first and second else whole
    ba = sorted(map(tuple, vc.merge_calls(vc.merge_calls(None, df(second)), df(first)).select(*vc.OUTPUT).collect())) if first and second else whole
    assert ab == whole == ba

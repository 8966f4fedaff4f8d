"""The monthly call-center report against a plain computation."""

from __future__ import annotations

import calendar
import math
from collections import defaultdict

import pytest

from caseflow.operators import vendor_calls as vc
from caseflow.sources import tables

from conftest import tables_dir


def _average(rows, name):
    used = [
        (row[name], row.inbound_calls)
        for row in rows
        if row[name] is not None and not math.isnan(row[name]) and (row.inbound_calls or 0) >= 1
        and (name != "abandonment_rate_pct" or 0 <= row[name] <= 100)
    ]
    return sum(value * calls for value, calls in used) / sum(calls for _, calls in used) if used else None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_monthly_report(spark, name):
    days = vc.upsert_vendor_calls(None, tables.vendor_calls(spark, tables_dir(name)))
    months, span = defaultdict(list), defaultdict(list)
    for row in days.collect():
        months[row.vendor, row.call_date.replace(day=1)].append(row)
        span[row.vendor].append(row.call_date)
    got = {(row.vendor, row.month_start): row for row in vc.monthly_report(days).collect()}
    assert got.keys() == months.keys()
    for (vendor, start), rows in months.items():
        found = got[vendor, start]
        end = start.replace(day=calendar.monthrange(start.year, start.month)[1])
        possible = (min(end, max(span[vendor])) - max(start, min(span[vendor]))).days + 1
        assert (found.days_reported, found.days_missing) == (len(rows), possible - len(rows))
        for metric in ("outbound_calls", "inbound_calls"):
            values = [row[metric] for row in rows if row[metric] is not None]
            assert found[metric] == (sum(values) if values else None)
        for metric in ("asa_time", "abandonment_rate_pct", "avg_handle_talk_time"):
            assert found[metric] == pytest.approx(_average(rows, metric))
        holds = [row.max_hold_time for row in rows if row.max_hold_time is not None and not math.isnan(row.max_hold_time)]
        assert found.max_hold_time == max(holds, default=None)

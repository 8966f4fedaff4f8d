from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from caseflow.operators import vendor_calls as vc
from caseflow.sources import tables
from caseflow.streaming.vendor_calls import run_vendor_call_stream

from conftest import tables_dir

HEADER = "Case ID\tPatient_ID\tExternal Source\tDrug\tFile Receipt Date/Time"


def _drop(inbox: str, seq: int, table: pa.Table) -> None:
    """Deliver one file into the inbox with a strictly later modification time."""
    os.makedirs(inbox, exist_ok=True)
    path = os.path.join(inbox, f"{seq:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + seq, 1_700_000_000 + seq))


def test_vendor_stream_restart_equals_batch(spark, scratch):
    root = tables_dir("sf0.01")
    t = pq.read_table(os.path.join(root, "vendor_calls.parquet"))
    months = pc.strftime(t["load_time"], format="%Y%m")
    keys = sorted(set(months.to_pylist()))
    parts = [t.filter(pc.equal(months, m)) for m in keys]
    inbox, table, ckpt = f"{scratch}/inbox", f"{scratch}/table", f"{scratch}/ckpt"
    half = len(parts) // 2
    for i, p in enumerate(parts[:half]):
        _drop(inbox, i, p)
    run_vendor_call_stream(spark, inbox, table, ckpt, max_files_per_trigger=3)
    for i, p in enumerate(parts[half:], start=half):
        _drop(inbox, i, p)
    # A repeated delivery of an early load changes nothing.
    _drop(inbox, len(parts), parts[0])
    got = run_vendor_call_stream(spark, inbox, table, ckpt, max_files_per_trigger=3)
    expected = vc.upsert_vendor_calls(None, tables.vendor_calls(spark, root))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def _file(name: str, records: list[list[str]]) -> pa.Table:
    """Made-up delivery lines for the test."""
    lines = [HEADER] + ["\t".join(r) for r in records] + [""]
    return pa.table(
        {
            "file_name": [name] * len(lines),
            "line_no": pa.array(range(1, len(lines) + 1), pa.int64()),
            "line": lines,
        }
    )

"""Vendor call-metric jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import vendor_calls as vc
from caseflow.plans import snapshots
from caseflow.plans.warehouse import default_warehouse
from caseflow.sources import tables


def upsert_vendor_calls(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Merge the folder's call-metric loads into the current vendor call table and publish it.

    Keys absent from the incoming loads stay as they were; loading the same rows
    again publishes the same table.
    """
    table = f"{warehouse or default_warehouse(spark, root, 'vendor_calls')}/vendor_call_data"
    merged = vc.merge_calls(snapshots.latest(spark, table), tables.vendor_calls(spark, root))
    return snapshots.publish(spark, table, merged).select(*vc.OUTPUT)


def vendor_call_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly service report per vendor from the corrected daily metrics."""
    return vc.monthly_report(vc.upsert_vendor_calls(None, tables.vendor_calls(spark, root)))

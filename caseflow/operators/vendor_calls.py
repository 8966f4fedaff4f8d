"""Daily call-center metrics: one current row per (vendor, call_date), newest load winning.

The natural key is the vendor trimmed of outer spaces and the call date. The
metrics and ``load_time`` come from the key's latest load (ties: larger id);
``id`` is that of the key's earliest load, so a key keeps its id across
corrections. Each key also keeps ``latest_id`` and ``first_load_time`` so that merging a
current table with new loads is the same aggregation again: the merge is associative,
commutative and idempotent, and loading rows twice or in another order gives
the same table. ``max_by`` / ``min_by`` aggregate map-side, so a vendor with a
third of all rows is still spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = [
    "outbound_calls",
    "inbound_calls",
    "asa_time",
    "abandonment_rate_pct",
    "avg_handle_talk_time",
    "max_hold_time",
]
OUTPUT = ["id", "vendor", "call_date", *METRICS, "load_time"]
KEY = ["vendor", "call_date"]


def as_loaded(rows: DataFrame) -> DataFrame:
    """Raw loads in the mergeable form: trimmed vendor, ``latest_id`` and ``first_load_time``."""
    return rows.select(
        "id",
        F.trim(F.col("vendor")).alias("vendor"),
        "call_date",
        *METRICS,
        "load_time",
        F.col("id").alias("latest_id"),
        F.col("load_time").alias("first_load_time"),
    )


def merge_calls(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge raw incoming loads into the current table (mergeable form in, mergeable form out)."""
    pool = as_loaded(incoming)
    if current is not None:
        pool = current.select(*pool.columns).unionByName(pool)
    latest = F.struct("load_time", "latest_id")
    earliest = F.struct("first_load_time", "id")
    agg = pool.groupBy(*KEY).agg(
        F.max_by(F.struct(*METRICS, "load_time", "latest_id"), latest).alias("m"),
        F.min_by("id", earliest).alias("id"),
        F.min("first_load_time").alias("first_load_time"),
    )
    newest = [F.col(f"m.{c}").alias(c) for c in (*METRICS, "load_time", "latest_id")]
    return agg.select("id", *KEY, *newest, "first_load_time")


def upsert_vendor_calls(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The published table: one row per key, columns as loaded."""
    return merge_calls(current, incoming).select(*OUTPUT)


def monthly_report(days: DataFrame) -> DataFrame:
    """Service figures per vendor and calendar month, from one row per vendor and day.

    Averages are weighted by the day's inbound calls, so that busy days count more;
    days without the metric or without calls are left out, and so is an
    abandonment outside 0 to 100. ``days_missing`` are days without a row between
    the vendor's first and last day.
    """
    calls = F.when(F.col("inbound_calls") >= 1, F.col("inbound_calls").cast("double"))

    def average(name: str, usable: Column = F.lit(True)) -> Column:
        weight = F.when(F.col(name).isNotNull() & ~F.isnan(name) & usable, calls)
        return F.try_divide(F.sum(F.col(name) * weight), F.sum(weight)).alias(name)

    months = days.groupBy("vendor", F.trunc("call_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("days_reported"),
        F.min("call_date").alias("first"),
        F.max("call_date").alias("last"),
        F.sum("outbound_calls").alias("outbound_calls"),
        F.sum("inbound_calls").alias("inbound_calls"),
        average("asa_time"),
        average("abandonment_rate_pct", F.col("abandonment_rate_pct").between(0, 100)),
        average("avg_handle_talk_time"),
        F.max(F.when(~F.isnan("max_hold_time"), F.col("max_hold_time"))).alias("max_hold_time"),
    )
    vendor = Window.partitionBy("vendor")
    begin = F.greatest("month_start", F.min("first").over(vendor))
    end = F.least(F.last_day("month_start"), F.max("last").over(vendor))
    missing = (F.date_diff(end, begin) + 1 - F.col("days_reported")).cast("bigint").alias("days_missing")
    return months.select("vendor", "month_start", "days_reported", missing, *METRICS)

"""Delivery jobs over a folder of tables: parsing, counts, quality reports and the weekly load.

The parsing and quality queries are computed over the whole ``delivery_lines``
table at once (each is a handful of shuffles, whatever the number of batches).
The load itself runs through :class:`DeliveryLoad`, keeping its
tables under a warehouse folder (by default under ``spark.checkpoint.dir``);
rerunning loads only what is new, changed or unfinished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import quality as qc
from caseflow.plans import snapshots
from caseflow.plans.delivery_load import DeliveryLoad
from caseflow.plans.warehouse import default_warehouse
from caseflow.sources import delivery as dv
from caseflow.sources import raw_files, tables


def standardize_delivery(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Lines of all delivered raw files, in UTF-8 and under cleaned column names.

    Files that can't be read safely go to ``set_aside``, with the reason.
    """
    files = tables.delivery_files(spark, root)
    wh = _wh(spark, root, warehouse, "standardize")
    raw_files.set_aside_files(files).write.mode("overwrite").parquet(f"{wh}/set_aside")
    return raw_files.standardized_lines(files)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.delivery_lines(spark, root)


def _wh(spark: SparkSession, root: str, warehouse: str | None, job: str) -> str:
    return warehouse or default_warehouse(spark, root, job)


def parse_delivery_records(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Well-formed records under the declared all-text schema; the rest go to ``quarantine``."""
    good, bad = dv.parse_records(_lines(spark, root))
    wh = _wh(spark, root, warehouse, "parse")
    bad.write.mode("overwrite").parquet(f"{wh}/quarantine")
    return good


def source_record_count(spark: SparkSession, root: str) -> DataFrame:
    return dv.source_record_count(_lines(spark, root))


def reconcile_stage_counts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per-file count check; mismatching files are also written as alert rows (counts only)."""
    lines = _lines(spark, root)
    good, _ = dv.parse_records(lines)
    recon = dv.reconcile_stage_counts(dv.source_record_count(lines), good)
    wh = _wh(spark, root, warehouse, "parse")
    recon.filter(~F.col("matched")).write.mode("overwrite").parquet(f"{wh}/count_alerts")
    return recon


def _staged(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    good, _ = dv.parse_records(lines)
    return dv.staged_records(good, lines.select("file_name").distinct())


def _evaluated(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Rule results per staged record, checkpointed (to ``spark.checkpoint.dir``) so the
    several reports built on them do not each re-run the parse."""
    rules = tables.qc_rules(spark, root)
    return qc.evaluate(_staged(spark, root), rules).checkpoint(), rules


def qc_evaluate(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rule results per staged record; passed and failed records are written as two tables."""
    ev, _ = _evaluated(spark, root)
    wh = _wh(spark, root, warehouse, "quality")
    ev.filter(F.col("qc_passed") == "Y").write.mode("overwrite").partitionBy("batch_id").parquet(f"{wh}/qc_passed")
    ev.filter(F.col("qc_passed") == "N").write.mode("overwrite").partitionBy("batch_id").parquet(f"{wh}/qc_failed")
    return qc.qc_evaluate(ev)


def qc_rule_exceptions(spark: SparkSession, root: str) -> DataFrame:
    ev, rules = _evaluated(spark, root)
    return qc.exceptions(ev, rules)


def qc_rule_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Counts per vendor, batch and rule, written partitioned by batch (a rerun replaces its batches)."""
    ev, rules = _evaluated(spark, root)
    hist = qc.rule_history(ev, rules)
    wh = _wh(spark, root, warehouse, "quality")
    (
        hist.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{wh}/qc_rule_history")
    )
    return hist


def exception_count_delta(spark: SparkSession, root: str) -> DataFrame:
    ev, rules = _evaluated(spark, root)
    return qc.count_delta(qc.rule_history(ev, rules), rules)


def new_exceptions(spark: SparkSession, root: str) -> DataFrame:
    ev, rules = _evaluated(spark, root)
    return qc.new_exceptions(ev, rules)


def weekly_exception_report(
    spark: SparkSession, root: str, warehouse: str | None = None, report_dir: str | None = None, outbound_dir: str | None = None
) -> DataFrame:
    """Writes the detail, count and new-case tables per batch to the report and outbound folders."""
    ev, rules = _evaluated(spark, root)
    wh = _wh(spark, root, warehouse, "report")
    tables_of_report = {
        "exception_detail": qc.exceptions(ev, rules),
        "exception_counts": qc.count_delta(qc.rule_history(ev, rules), rules),
        "new_exceptions": qc.new_exceptions(ev, rules),
    }
    batches = ev.select("batch_id").distinct().collect()
    here = F.col("batch_id").isin(*[b.batch_id for b in batches])
    report, outbound = report_dir or f"{wh}/report", outbound_dir or f"{wh}/outbound"
    written = {}
    for name, df in tables_of_report.items():
        snapshots.replace_parts(df, f"{report}/{name}", batches)
        if batches:
            df = spark.read.schema(df.schema).parquet(f"{report}/{name}").filter(here)
        snapshots.replace_parts(df, f"{outbound}/{name}", batches)
        written[name] = df
    return qc.weekly_summary(ev, *written.values())


def delivery_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DeliveryLoad:
    """The load over the folder's deliveries, run (or resumed) to the end."""
    loader = DeliveryLoad(spark, _wh(spark, root, warehouse, "load"), tables.qc_rules(spark, root))
    loader.run(_lines(spark, root))
    return loader


def load_delivery_batches(spark: SparkSession, root: str) -> DataFrame:
    return delivery_load(spark, root).result()


def fact_history(spark: SparkSession, root: str) -> DataFrame:
    return delivery_load(spark, root).history_result()


def patient_dimension(spark: SparkSession, root: str) -> DataFrame:
    return delivery_load(spark, root).dimension_result()


def process_log(spark: SparkSession, root: str) -> DataFrame:
    return delivery_load(spark, root).process_log()

"""Quality rules over staged delivered records, and the exception reports built on them.

Rules are data: each ``qc_rules`` row names a field, a check kind and an
argument. The rule table is tiny configuration, so it is read once on the
driver and compiled into one Column per rule; every record is then evaluated in
a single projection (``failed_rules`` is an array of the failing rule numbers),
inside one codegen span and with no join.

Check kinds: ``required`` (NULL or only spaces fails), ``is_date`` (not a valid
yyyy-MM-dd date), ``pattern`` (not wholly matching the regular expression),
``one_of`` (none of the '|'-separated values exactly), ``range`` (not a number
between the '|'-separated bounds, inclusive), ``not_before`` (both values start
with valid dates and this one is earlier than the other field's). Apart from
``required``, a NULL value never fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.sources.delivery import RECORD_FIELDS, vendor_of

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def valid_date(v: Column) -> Column:
    """The yyyy-MM-dd date that ``v`` is, or NULL."""
    return F.when(v.rlike(_DATE_SHAPE + r"\z"), F.try_to_date(v, "yyyy-MM-dd"))


def leading_date(v: Column) -> Column:
    """The valid yyyy-MM-dd date that ``v`` starts with, or NULL."""
    head = F.substring(v, 1, 10)
    return F.when(v.rlike(_DATE_SHAPE), F.try_to_date(head, "yyyy-MM-dd"))


def as_number(v: Column) -> Column:
    return F.when(F.trim(v).rlike(_NUMBER), F.trim(v).try_cast("decimal(38,10)"))


def rule_failure(kind: str, field: str, arg: str | None) -> Column:
    """The failure predicate of one rule; never NULL."""
    v = F.col(field) if field in RECORD_FIELDS else F.lit(None).cast("string")
    if kind == "required":
        return v.isNull() | (F.trim(v) == F.lit(""))
    if kind == "is_date":
        fail = valid_date(v).isNull()
    elif kind == "pattern":
        fail = ~v.rlike(f"^(?:{arg})\\z")
    elif kind == "one_of":
        fail = ~v.isin(*(arg or "").split("|"))
    elif kind == "range":
        lo, hi = (arg or "|").split("|", 1)
        n = as_number(v)
        # An end that isn't given is open.
        low, high = (F.lit(end).try_cast("decimal(38,10)") for end in (lo, hi))
        fail = n.isNull() | F.coalesce(n < low, F.lit(False)) | F.coalesce(n > high, F.lit(False))
    elif kind == "not_before":
        other = F.col(arg) if arg in RECORD_FIELDS else F.lit(None).cast("string")
        fail = F.coalesce(leading_date(v) < leading_date(other), F.lit(False))
    else:
        raise ValueError(f"unknown check kind {kind!r}")
    return v.isNotNull() & F.coalesce(fail, F.lit(True))


def compile_rules(rules: DataFrame) -> list[tuple[str, Column]]:
    """(qc_rule_no, failure Column) per rule; the rule table is small configuration."""
    out = []
    for r in rules.select("qc_rule_no", "field_name", "check_kind", "check_arg").collect():
        out.append((r.qc_rule_no, rule_failure(r.check_kind, r.field_name, r.check_arg)))
    return out


def evaluate(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Staged records with ``failed_rules`` (distinct, sorted as text) and ``qc_passed``."""
    compiled = compile_rules(rules)
    hits = F.array(*[F.when(fail, F.lit(no)) for no, fail in compiled]) if compiled else F.array().cast("array<string>")
    failed = F.array_sort(F.array_distinct(F.array_compact(hits)))
    out = staged.withColumn("failed_rules", failed)
    return out.withColumn("qc_passed", F.when(F.size("failed_rules") == 0, F.lit("Y")).otherwise(F.lit("N")))


def qc_evaluate(evaluated: DataFrame) -> DataFrame:
    return evaluated.select("batch_id", "file_name", "record_no", "case_id", "failed_rules", "qc_passed")


def exceptions(evaluated: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (staged record, failed rule) with the failing field's delivered text."""
    fields = F.create_map(*[x for f in RECORD_FIELDS for x in (F.lit(f), F.col(f))])
    exploded = evaluated.filter(F.size("failed_rules") > 0).select(
        "batch_id", "file_name", "record_no", "case_id", "patient_id", F.explode("failed_rules").alias("qc_rule_no"), fields.alias("_fields")
    )
    r = rules.select("qc_rule_no", "qc_rule", "field_name")
    return exploded.join(F.broadcast(r), "qc_rule_no").select(
        "batch_id",
        "file_name",
        "record_no",
        "case_id",
        "patient_id",
        "qc_rule_no",
        "qc_rule",
        "field_name",
        F.element_at(F.col("_fields"), F.col("field_name")).alias("field_value"),
    )


def batch_sequence(staged: DataFrame) -> DataFrame:
    """(delivery_date, batch_seq): distinct delivery dates numbered from 1, earliest first.

    Batch ids carry no year, so batches are ordered by date. The input is one
    row per delivery date, so the unpartitioned window is tiny.
    """
    dates = staged.select("delivery_date").distinct()
    return dates.select("delivery_date", F.row_number().over(Window.orderBy("delivery_date")).cast("bigint").alias("batch_seq"))


def vendor_batches(staged: DataFrame) -> DataFrame:
    """(vendor, batch_id, delivery_date, batch_seq) for every vendor and batch with staged records."""
    vb = staged.select(vendor_of(F.col("file_name")).alias("vendor"), "batch_id", "delivery_date").distinct()
    return vb.join(batch_sequence(staged), "delivery_date")


def rule_history(evaluated: DataFrame, rules: DataFrame) -> DataFrame:
    """Failing-record count per vendor, batch and rule; every rule listed, 0 when none failed."""
    rule_nos = [r.qc_rule_no for r in rules.select("qc_rule_no").collect()]
    vb = vendor_batches(evaluated)
    grid = vb.select("vendor", "batch_id", "batch_seq", F.explode(F.array(*[F.lit(n) for n in rule_nos])).alias("qc_rule_no"))
    counts = (
        evaluated.select(vendor_of(F.col("file_name")).alias("vendor"), "batch_id", F.explode("failed_rules").alias("qc_rule_no"))
        .groupBy("vendor", "batch_id", "qc_rule_no")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return grid.join(counts, ["vendor", "batch_id", "qc_rule_no"], "left").select(
        "vendor", "batch_id", "batch_seq", "qc_rule_no", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def count_delta(history: DataFrame, rules: DataFrame) -> DataFrame:
    """Per (vendor, batch, rule): this count, the vendor's previous batch's count (0 at first), their difference."""
    w = Window.partitionBy("vendor", "qc_rule_no").orderBy("batch_seq")
    last = F.coalesce(F.lag("count").over(w), F.lit(0)).cast("bigint")
    r = rules.select("qc_rule_no", "qc_rule")
    return (
        history.select("vendor", "batch_id", "batch_seq", "qc_rule_no", "count", last.alias("last_load_count"))
        .join(F.broadcast(r), "qc_rule_no")
        .select(
            "vendor",
            "batch_id",
            "batch_seq",
            "qc_rule_no",
            "qc_rule",
            "count",
            "last_load_count",
            (F.col("count") - F.col("last_load_count")).alias("difference"),
        )
    )


def new_exceptions(evaluated: DataFrame, rules: DataFrame) -> DataFrame:
    """(case, rule) exceptions of a batch that the vendor's previous batch did not have."""
    vb = vendor_batches(evaluated)
    prev = vb.select(
        "vendor", "batch_id", "batch_seq", F.lag("batch_seq").over(Window.partitionBy("vendor").orderBy("batch_seq")).alias("prev_seq")
    )
    exc = (
        evaluated.filter(F.col("case_id").isNotNull())
        .select(vendor_of(F.col("file_name")).alias("vendor"), "batch_id", "case_id", F.explode("failed_rules").alias("qc_rule_no"))
        .distinct()
        .join(prev, ["vendor", "batch_id"])
    )
    # One row per batch that has the exception, so that the records are judged only once.
    seen = F.collect_set("batch_seq").over(Window.partitionBy("vendor", "case_id", "qc_rule_no"))
    before = F.coalesce(F.array_contains(seen, F.col("prev_seq")), F.lit(False))
    r = rules.select("qc_rule_no", "qc_rule")
    return (
        exc.withColumn("before", before)
        .filter(~F.col("before"))
        .join(F.broadcast(r), "qc_rule_no")
        .select("vendor", "batch_id", "case_id", "qc_rule_no", "qc_rule")
    )


def weekly_summary(evaluated: DataFrame, detail: DataFrame, delta: DataFrame, new: DataFrame) -> DataFrame:
    """One row per (vendor, batch) with staged records: the report's headline numbers."""
    vb = vendor_batches(evaluated).select("vendor", "batch_id")
    d = detail.select(vendor_of(F.col("file_name")).alias("vendor"), "batch_id", "file_name", "record_no").groupBy("vendor", "batch_id").agg(
        F.count_distinct("file_name", "record_no").alias("exception_records"), F.count(F.lit(1)).alias("exception_rows")
    )
    c = delta.groupBy("vendor", "batch_id").agg(
        F.count_if(F.col("count") > 0).alias("rules_with_exceptions"), F.sum("difference").alias("net_difference")
    )
    n = new.groupBy("vendor", "batch_id").agg(F.count_distinct("case_id").alias("new_exception_cases"))
    out = vb.join(d, ["vendor", "batch_id"], "left").join(c, ["vendor", "batch_id"], "left").join(n, ["vendor", "batch_id"], "left")
    return out.select(
        "vendor",
        "batch_id",
        *[
            F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x)
            for x in ("exception_records", "exception_rows", "rules_with_exceptions", "net_difference", "new_exception_cases")
        ],
    )

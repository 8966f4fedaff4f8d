"""Forecast versus actual reporting and its control totals.

The report grain is (month_start, drug, vendor); on the case side the vendor is
``external_source``. Both actual measures are aggregated *before* the joins, so
the full outer joins only ever see one row per grain from the case side and the
case table is shuffled once per measure, with map-side partial aggregation.

A case is *valid* when ``case_sub_status`` is NULL or differs from
'Case Created in Error' (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.normalize import keyed

GRAIN = ["month_start", "drug", "vendor"]
ERROR_STATUS = "Case Created in Error"

def valid_case() -> Column:
    return F.coalesce(F.col("case_sub_status"), F.lit("")) != F.lit(ERROR_STATUS)


def _drug(normalize_drug: bool) -> Column:
    return keyed("drug") if normalize_drug else F.col("drug")


def month_of(c: Column | str) -> Column:
    """First day of the month of a date or timestamp_ntz (no time-zone shift)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c.cast("date"), "month")


def year_range(c: Column | str, year: int, ts: bool = False) -> Column:
    """Half-open [year-01-01, year+1-01-01) test; unlike year(c) = y it reaches the scan."""
    c = F.col(c) if isinstance(c, str) else c
    kind = "timestamp_ntz" if ts else "date"
    suffix = " 00:00:00" if ts else ""
    lo = F.lit(f"{year:04d}-01-01{suffix}").cast(kind)
    hi = F.lit(f"{year + 1:04d}-01-01{suffix}").cast(kind)
    return (c >= lo) & (c < hi)


def normalize_forecast(forecast: DataFrame, strict: bool = True, normalize_drug: bool = True) -> DataFrame:
    """Month label to first-of-month date; drug and vendor labels keyed.

    A label of the shape dddd-dd that names no month (2026-13) raises unless
    ``strict`` is False, in which case it gives NULL like any other odd label.
    """
    month = F.col("month")
    shaped = month.rlike(r"^[0-9]{4}-[0-9]{2}\z")
    parsed = F.try_to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")
    if strict:
        parsed = F.when(
            parsed.isNull(), F.raise_error(F.concat(F.lit("invalid forecast month label: "), month))
        ).otherwise(parsed)
    return forecast.select(
        F.when(shaped, parsed).alias("month_start"),
        month.alias("month_label"),
        _drug(normalize_drug).alias("drug"),
        keyed("vendor").alias("vendor"),
        "published_quarter",
        "forecasted_application",
        "forecasted_enrollment",
    )


def monthly_applications(cases: DataFrame, normalize_drug: bool = True) -> DataFrame:
    """Distinct valid cases per receipt month, drug and hub (all versions count)."""
    return (
        cases.filter(F.col("file_receipt_date_time").isNotNull() & valid_case())
        .select(
            month_of("file_receipt_date_time").alias("month_start"),
            _drug(normalize_drug).alias("drug"),
            keyed("external_source").alias("vendor"),
            "case_id",
        )
        .groupBy(*GRAIN)
        .agg(F.count_distinct("case_id").alias("actual_application"))
    )


def monthly_enrollments(cases: DataFrame, normalize_drug: bool = True) -> DataFrame:
    """Valid case rows (not cases) per eligibility start month, drug and hub."""
    return (
        cases.filter(F.col("eligibility_start_date").isNotNull() & valid_case())
        .select(
            month_of("eligibility_start_date").alias("month_start"),
            _drug(normalize_drug).alias("drug"),
            keyed("external_source").alias("vendor"),
        )
        .groupBy(*GRAIN)
        .agg(F.count(F.lit(1)).alias("actual_enrollment"))
    )


def _grain_eq(left: DataFrame, right: DataFrame, lkeys: list[Column] | None = None) -> Column:
    lk = lkeys or [left[k] for k in GRAIN]
    cond = None
    for l_col, k in zip(lk, GRAIN):
        term = l_col == right[k]
        cond = term if cond is None else cond & term
    return cond


def forecast_vs_actual(
    forecast: DataFrame, cases: DataFrame, normalize_drug: bool = True, strict: bool = True, year: int | None = None
) -> DataFrame:
    """Forecast rows full-joined to actual applications, then to enrollments.

    The second join matches the first non-NULL of the forecast and application
    keys. Plain equality never matches NULL, so forecast rows with no month, and
    (with ``normalize_drug=False``) NULL drugs, never join. Every forecast row
    survives, so a grain forecast in several quarters repeats its actuals.

    With ``year``, only that year's months are reported, and only its cases read.
    """
    planned = normalize_forecast(forecast, strict=strict, normalize_drug=normalize_drug)
    received = started = cases
    if year is not None:
        # Grains join on equal months, so each side can be cut to the year on its own.
        planned = planned.filter(year_range("month_start", year))
        received = cases.filter(year_range("file_receipt_date_time", year, ts=True))
        started = cases.filter(year_range("eligibility_start_date", year))
    f = planned.alias("f")
    a = monthly_applications(received, normalize_drug).alias("a")
    e = monthly_enrollments(started, normalize_drug).alias("e")

    fa = f.join(a, _grain_eq(f, a), "full").select(
        *[F.coalesce(f[k], a[k]).alias(f"k_{k}") for k in GRAIN],
        f["month_start"].alias("f_month_start"),
        f["month_label"],
        f["drug"].alias("f_drug"),
        f["vendor"].alias("f_vendor"),
        f["published_quarter"],
        f["forecasted_application"],
        f["forecasted_enrollment"],
        a["month_start"].alias("a_month_start"),
        a["drug"].alias("a_drug"),
        a["vendor"].alias("a_vendor"),
        a["actual_application"],
    )
    fae = fa.join(e, _grain_eq(fa, e, [fa[f"k_{k}"] for k in GRAIN]), "full")
    return fae.select(
        F.coalesce(fa["f_month_start"], fa["a_month_start"], e["month_start"]).alias("month_start"),
        F.coalesce(
            fa["month_label"], F.date_format(F.coalesce(fa["a_month_start"], e["month_start"]), "yyyy-MM")
        ).alias("month_label"),
        F.coalesce(fa["f_drug"], fa["a_drug"], e["drug"]).alias("drug"),
        F.coalesce(fa["f_vendor"], fa["a_vendor"], e["vendor"]).alias("vendor"),
        fa["published_quarter"],
        F.coalesce(fa["actual_application"], F.lit(0)).cast("bigint").alias("actual_application"),
        F.coalesce(fa["forecasted_application"], F.lit(0)).cast("bigint").alias("forecasted_application"),
        F.coalesce(e["actual_enrollment"], F.lit(0)).cast("bigint").alias("actual_enrollment"),
        F.coalesce(fa["forecasted_enrollment"], F.lit(0)).cast("bigint").alias("forecasted_enrollment"),
    )


def forecast_vs_actual_raw_drug(forecast: DataFrame, cases: DataFrame, strict: bool = True) -> DataFrame:
    """The older report: drug left raw, so NULL and padded drugs split grains."""
    return forecast_vs_actual(forecast, cases, normalize_drug=False, strict=strict)


def _valid_received_in(cases: DataFrame, year: int) -> DataFrame:
    return cases.filter(
        F.col("file_receipt_date_time").isNotNull()
        & year_range("file_receipt_date_time", year, ts=True)
        & valid_case()
    )


def _with_year(df: DataFrame, year: int) -> DataFrame:
    return df.select(F.lit(year).cast("int").alias("year"), "*")


def control_distinct_cases(cases: DataFrame, year: int = 2026) -> DataFrame:
    """Distinct valid cases received in the year; drug and hub play no part."""
    out = _valid_received_in(cases, year).agg(F.count_distinct("case_id").alias("distinct_cases"))
    return _with_year(out, year)


def grouped_application_counts(cases: DataFrame, year: int) -> DataFrame:
    """Per-grain distinct case counts for the year with the drug left raw."""
    return (
        _valid_received_in(cases, year)
        .select(
            month_of("file_receipt_date_time").alias("month_start"),
            F.col("drug"),
            keyed("external_source").alias("vendor"),
            "case_id",
        )
        .groupBy(*GRAIN)
        .agg(F.count_distinct("case_id").alias("actual_application"))
    )


def control_grouped_total(cases: DataFrame, year: int = 2026) -> DataFrame:
    """Sum over raw-drug grains of distinct cases; a case in two grains counts twice."""
    out = grouped_application_counts(cases, year).agg(
        F.sum("actual_application").cast("bigint").alias("grouped_total")
    )
    return _with_year(out, year)


def control_null_drug_cases(cases: DataFrame, year: int = 2026) -> DataFrame:
    """Distinct valid cases received in the year whose drug is NULL (blanks do not count)."""
    out = (
        _valid_received_in(cases, year)
        .filter(F.col("drug").isNull())
        .agg(F.count_distinct("case_id").alias("null_drug_cases"))
    )
    return _with_year(out, year)


def control_view_total(view: DataFrame, year: int = 2026) -> DataFrame:
    """Applications summed over the report's rows in the year, quarter fan-out included."""
    out = view.filter(year_range("month_start", year)).agg(
        F.sum("actual_application").cast("bigint").alias("view_total")
    )
    return _with_year(out, year)


def collapse_fanout(view: DataFrame, year: int = 2026) -> DataFrame:
    """One row per grain of the year, the MAX of applications across quarters."""
    return (
        view.filter(year_range("month_start", year))
        .groupBy(*GRAIN)
        .agg(F.max("actual_application").cast("bigint").alias("actual_application"))
    )


def reconcile_actuals(cases: DataFrame, view: DataFrame, year: int = 2026) -> DataFrame:
    """Grains where a raw-drug recount differs from the collapsed report, largest diff first.

    The join is plain equality on the raw drug, so NULL, blank and padded drugs
    show up as +n under their raw label and -n on the grain they were keyed into.
    """
    s = grouped_application_counts(cases, year).alias("s")
    v = collapse_fanout(view, year).alias("v")
    j = s.join(v, _grain_eq(s, v), "full")
    sc = s["actual_application"]
    vc = v["actual_application"]
    diff = F.coalesce(sc, F.lit(0)) - F.coalesce(vc, F.lit(0))
    return (
        j.filter(F.coalesce(sc, F.lit(0)) != F.coalesce(vc, F.lit(0)))
        .select(
            F.coalesce(s["month_start"], v["month_start"]).alias("month_start"),
            F.coalesce(s["drug"], v["drug"]).alias("drug"),
            F.coalesce(s["vendor"], v["vendor"]).alias("vendor"),
            sc.cast("bigint").alias("standalone_count"),
            vc.cast("bigint").alias("view_count"),
            diff.cast("bigint").alias("diff"),
        )
        .orderBy(F.desc("diff"))
    )


def forecast_control_report(forecast: DataFrame, cases: DataFrame, year: int = 2026) -> DataFrame:
    """One row: the year's application total computed several ways, plus the NULL-drug probe.

    The three case-side totals come from one pass over the distinct
    (grain, case) tuples of the year; the view-side totals share the report plan.
    """
    tuples = (
        _valid_received_in(cases, year)
        .select(
            month_of("file_receipt_date_time").alias("month_start"),
            F.col("drug"),
            keyed("external_source").alias("vendor"),
            "case_id",
        )
        .distinct()
    )
    case_side = tuples.agg(
        F.count_distinct("case_id").alias("distinct_cases"),
        F.count(F.lit(1)).alias("n_tuples"),
        F.count_distinct(F.when(F.col("drug").isNull(), F.col("case_id"))).alias("null_drug_cases"),
    ).select(
        F.lit(year).cast("int").alias("year"),
        "distinct_cases",
        F.when(F.col("n_tuples") > 0, F.col("n_tuples")).cast("bigint").alias("grouped_total"),
        "null_drug_cases",
    )
    view = forecast_vs_actual(forecast, cases, year=year)
    view_side = control_view_total(view, year)
    collapsed = _with_year(
        collapse_fanout(view, year).agg(F.sum("actual_application").cast("bigint").alias("collapsed_total")), year
    )
    diffs = _with_year(reconcile_actuals(cases, view, year).agg(F.count(F.lit(1)).alias("diff_rows")), year)
    return (
        case_side.join(view_side, "year")
        .join(collapsed, "year")
        .join(diffs, "year")
        .select(
            "year",
            "distinct_cases",
            "view_total",
            "grouped_total",
            "null_drug_cases",
            "collapsed_total",
            F.col("diff_rows").cast("bigint").alias("diff_rows"),
        )
    )


def forecast_accuracy(forecast: DataFrame, cases: DataFrame) -> DataFrame:
    """Error and bias of each published forecast, per metric, drug, hub and publication quarter.

    Months later than the last one with applications are not judged yet. Repeated
    forecast rows count once; several of one month, drug, hub and quarter are added
    up. A month without actuals counts as 0. Rates are NULL when the actual is 0.
    """
    received = cases.filter(F.col("file_receipt_date_time").isNotNull() & valid_case())
    last = received.agg(F.max(month_of("file_receipt_date_time"))).scalar()
    published = normalize_forecast(forecast.distinct()).filter(F.col("month_start") <= last)
    measures = {
        "application": ("forecasted_application", monthly_applications(cases), "actual_application"),
        "enrollment": ("forecasted_enrollment", monthly_enrollments(cases), "actual_enrollment"),
    }
    compared = None
    for metric, (planned, actuals, counted) in measures.items():
        months = published.filter(F.col(planned).isNotNull()).groupBy(*GRAIN, "published_quarter").agg(F.sum(planned).alias("f"))
        months = months.join(actuals, GRAIN, "left").select(
            F.lit(metric).alias("metric"), "drug", "vendor", "published_quarter", "f", F.coalesce(counted, F.lit(0)).alias("a")
        )
        compared = months if compared is None else compared.unionByName(months)
    totals = compared.groupBy("metric", "drug", "vendor", "published_quarter").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("f").alias("forecast"),
        F.sum("a").alias("actual"),
        F.sum(F.abs(F.col("f") - F.col("a"))).alias("absolute_error"),
    )
    return totals.select(
        "*",
        F.try_divide("absolute_error", "actual").alias("error_rate"),
        F.try_divide(F.col("forecast") - F.col("actual"), F.col("actual")).alias("bias"),
    )

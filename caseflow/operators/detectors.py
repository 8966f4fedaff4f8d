"""Fraud, waste and abuse detectors over the current case versions.

Every detector is a pure ``DataFrame -> DataFrame`` function reading ``b``, the
output of :func:`base_active`. Row rules are single filters that stay inside one
whole-stage-codegen span. Group rules aggregate on a narrow projection, so the
distinct counts shuffle only the columns they need, with map-side partial
aggregation (a hot key such as one prescriber holding a tenth of the rows is
spread over tasks by the (key, case_id) first level of the distinct count).
Pair rules pre-aggregate identical rows with a multiplicity before joining and
block on equality keys, so no block emits all of its pairs.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.normalize import alnum_upper, digits, email_key, name_key, non_blank

DEFAULT_KEYWORDS = ["JAIL", "CORRECTIONAL", "DETENTION", "PRISON"]
ACTIVE_STATUSES = ["Active", "ACTIVE"]
OPEN_END = "9999-12-31"
# Ten consecutive digits, rising (9 wraps to 0) or falling (0 wraps to 9), are
# exactly the ten-character substrings of these two cycles.
RISING_DIGITS = "01234567890123456789"
FALLING_DIGITS = "98765432109876543210"


def base_active(cases: DataFrame) -> DataFrame:
    """Current versions: ``is_latest`` true or NULL. ``qc_passed`` is not filtered."""
    # Written as IS NULL OR = true (not coalesce) so the predicate reaches the Parquet scan.
    return cases.filter(F.col("is_latest").isNull() | (F.col("is_latest") == F.lit(True)))


def normalize_contacts(b: DataFrame) -> DataFrame:
    """Normalized address, phone, e-mail and name keys for each current row."""
    return b.select(
        "case_id",
        "patient_id",
        alnum_upper("addr1").alias("addr_norm"),
        alnum_upper("md_address_1").alias("md_addr_norm"),
        alnum_upper("rx_facility_to_address").alias("ship_to_norm"),
        digits("phone_preferred").alias("phone_norm"),
        digits("phone_alternate").alias("alt_phone_norm"),
        email_key("email_addr").alias("email_norm"),
        name_key("fname").alias("fname_norm"),
        name_key("lname").alias("lname_norm"),
    )


# ---------------------------------------------------------------------------
# Baseline count and keyword rules
# ---------------------------------------------------------------------------


def address_clusters(b: DataFrame, more_than: int = 5) -> DataFrame:
    """Normalized home addresses shared by more than ``more_than`` distinct cases."""
    key = alnum_upper("addr1")
    return (
        b.select(key.alias("addr_norm"), "case_id")
        .filter(non_blank(F.col("addr_norm")))
        .groupBy("addr_norm")
        .agg(F.count_distinct("case_id").alias("cases"))
        .filter(F.col("cases") > more_than)
    )


def phone_clusters(b: DataFrame, more_than: int = 5) -> DataFrame:
    """Digits-only preferred phones shared by more than ``more_than`` distinct cases."""
    return (
        b.select(digits("phone_preferred").alias("phone_norm"), "case_id")
        .filter(non_blank(F.col("phone_norm")))
        .groupBy("phone_norm")
        .agg(F.count_distinct("case_id").alias("cases"))
        .filter(F.col("cases") > more_than)
    )


def facility_keyword_match(b: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Home addresses naming a correctional facility; the first matching keyword is reported.

    Keywords are plain substrings compared without regard to case, never patterns.
    """
    kws = DEFAULT_KEYWORDS if keywords is None else list(keywords)
    addr = F.upper(F.col("addr1"))
    first = F.coalesce(*[F.when(addr.contains(F.lit(k.upper())), F.lit(k)) for k in kws]) if kws else F.lit(None)
    return (
        b.select("case_id", "patient_id", "addr1", first.cast("string").alias("keyword"))
        .filter(F.col("keyword").isNotNull())
    )


# ---------------------------------------------------------------------------
# Identity rules (R-100, R-110)
# ---------------------------------------------------------------------------


def _with_multiplicity(df: DataFrame, cols: list[str]) -> DataFrame:
    """Collapse identical projected rows into one row carrying their count ``mult``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("mult"))


def _repeat_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair ``mult_a * mult_b`` times, so repeated rows repeat pairs.

    Each side's copies are exploded separately, so no sequence is longer than
    one group of copies.
    """
    a = pairs.withColumn("_ra", F.explode(F.sequence(F.lit(1), F.col("mult_a").cast("int"))))
    b = a.withColumn("_rb", F.explode(F.sequence(F.lit(1), F.col("mult_b").cast("int"))))
    return b.drop("_ra", "_rb", "mult_a", "mult_b")


def _side(df: DataFrame, side: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{c}_{side}") for c in df.columns])


def _of_two_patients(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the smallest ``match`` of all and that of any other patient: whoever asks, one is somebody else's."""
    firsts = matches.groupBy(*keys, F.col("match.patient_id")).agg(F.min("match").alias("match"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("match"))
    return firsts.select(*keys, "match", place.alias("place")).filter(F.col("place") <= 2).drop("place")


def _first_matches(p: DataFrame, max_dist: int) -> DataFrame:
    """Each row of ``p`` (as ``_a``) with the smallest case (as ``_b``) of another patient that it pairs with.

    Surnames are compared instead of cases, so a birth date that very many cases
    share costs as much as it has surnames.
    """
    keys = ["dob", "sx", "n"]
    p = p.filter(F.col("patient_id").isNotNull())
    named = _of_two_patients(p.select(*keys, F.struct(*[c for c in p.columns if c != "mult"]).alias("match")), keys)
    near = named.select(*keys).distinct().join(
        named.select("match"),
        (F.col("dob") == F.col("match.dob")) & (F.col("sx") == F.col("match.sx")) & (F.levenshtein(F.col("n"), F.col("match.n")) <= max_dist),
    )
    both = _of_two_patients(near, keys).groupBy(*keys).agg(F.min("match").alias("first"), F.max("match").alias("second"))
    other = F.when(F.col("patient_id") != F.col("first.patient_id"), F.col("first")).when(
        F.col("patient_id") != F.col("second.patient_id"), F.col("second")
    )
    found = p.join(both, keys).select(*p.columns, other.alias("match")).filter(F.col("match").isNotNull())
    cols = [c for c in p.columns if c != "mult"]
    return found.select(*[F.col(c).alias(f"{c}_a") for c in cols], *[F.col(f"match.{c}").alias(f"{c}_b") for c in cols])


def identity_pairs(b: DataFrame, max_dist: int = 2, with_address: bool = False, first_only: bool = False) -> DataFrame:
    """Case pairs of different patients with the same birth date and a close surname.

    Blocking keys are (dob, soundex(surname)); the residual keeps pairs with
    ``a.patient_id < b.patient_id`` and edit distance at most ``max_dist``,
    identical surnames included. Phone and e-mail matches are NULL when either
    side is NULL. ``with_address`` adds ``address_match`` on normalized home
    addresses (equal and non-empty; NULL when either address is NULL).

    With ``first_only``, every case that is in a pair, on either side, comes as
    ``case_id`` with the smallest case it pairs with, once for all copies of its
    row: this grows with the cases, while their pairs grow with the square of the
    cases born on one date.
    """
    cols = ["case_id", "patient_id", "dob", "n", "sx", "phone_norm", "email_norm"]
    p = b.filter(F.col("dob").isNotNull()).select(
        "case_id",
        "patient_id",
        "dob",
        name_key("lname").alias("n"),
        digits("phone_preferred").alias("phone_norm"),
        email_key("email_addr").alias("email_norm"),
        *([alnum_upper("addr1").alias("addr_norm")] if with_address else []),
    ).withColumn("sx", F.soundex("n"))
    if with_address:
        cols.append("addr_norm")
    p = _with_multiplicity(p.filter(F.col("sx").isNotNull()), cols)
    a, c = _side(p, "a"), _side(p, "b")
    dist = F.levenshtein(F.col("n_a"), F.col("n_b"))
    joined = _first_matches(p, max_dist) if first_only else a.join(
        c,
        (F.col("dob_a") == F.col("dob_b"))
        & (F.col("sx_a") == F.col("sx_b"))
        & (F.col("patient_id_a") < F.col("patient_id_b"))
        & (dist <= max_dist),
    )
    out = [
        F.col("case_id_a").alias("case_id"),
        F.col("case_id_b").alias("matched_case_id"),
        F.col("dob_a").alias("dob"),
        F.col("n_a").alias("lname"),
        F.col("n_b").alias("matched_lname"),
        dist.cast("int").alias("lname_dist"),
        (F.col("phone_norm_a") == F.col("phone_norm_b")).alias("phone_match"),
        (F.col("email_norm_a") == F.col("email_norm_b")).alias("email_match"),
    ]
    if with_address:
        addr_eq = F.when(
            F.col("addr_norm_a").isNull() | F.col("addr_norm_b").isNull(), F.lit(None).cast("boolean")
        ).otherwise((F.col("addr_norm_a") == F.col("addr_norm_b")) & (F.col("addr_norm_a") != F.lit("")))
        out.append(addr_eq.alias("address_match"))
    if first_only:
        return joined.select(*out)
    return _repeat_pairs(joined.select(*out, "mult_a", "mult_b"))


def identity_pairs_escalated(b: DataFrame, max_dist: int = 2) -> DataFrame:
    """Identity pairs that also share a phone, an e-mail or a home address."""
    pairs = identity_pairs(b, max_dist=max_dist, with_address=True)
    return pairs.filter(
        F.coalesce(F.col("phone_match"), F.lit(False))
        | F.coalesce(F.col("email_match"), F.lit(False))
        | F.coalesce(F.col("address_match"), F.lit(False))
    )


def shared_email(b: DataFrame, min_patients: int = 3) -> DataFrame:
    """One normalized e-mail used by at least ``min_patients`` distinct patients."""
    return (
        b.select(email_key("email_addr").alias("email_norm"), "patient_id", "case_id")
        .filter(non_blank(F.col("email_norm")))
        .groupBy("email_norm")
        .agg(F.count_distinct("patient_id").alias("patients"), F.count_distinct("case_id").alias("cases"))
        .filter(F.col("patients") >= min_patients)
    )


def shared_phone_surnames(b: DataFrame, min_surnames: int = 2) -> DataFrame:
    """One digits-only phone used under at least ``min_surnames`` distinct surnames."""
    return (
        b.select(digits("phone_preferred").alias("phone_norm"), name_key("lname").alias("surname"), "patient_id")
        .filter(non_blank(F.col("phone_norm")))
        .groupBy("phone_norm")
        .agg(F.count_distinct("surname").alias("surnames"), F.count_distinct("patient_id").alias("patients"))
        .filter(F.col("surnames") >= min_surnames)
    )


def identifier_rings(b: DataFrame, min_surnames: int = 4) -> DataFrame:
    """(normalized address, ZIP) groups fronting for at least ``min_surnames`` surnames.

    A punctuation-only address gives '' and still counts; NULL ZIPs form one group.
    """
    return (
        b.filter(F.col("addr1").isNotNull())
        .select(
            alnum_upper("addr1").alias("addr_norm"),
            "addr_zip",
            name_key("lname").alias("surname"),
            "patient_id",
            "case_id",
        )
        .groupBy("addr_norm", "addr_zip")
        .agg(
            F.count_distinct("surname").alias("distinct_surnames"),
            F.count_distinct("patient_id").alias("distinct_patients"),
            F.count_distinct("case_id").alias("cases"),
        )
        .filter(F.col("distinct_surnames") >= min_surnames)
        .orderBy(F.desc("distinct_surnames"))
    )


def contact_rings(b: DataFrame, min_surnames: int = 4) -> DataFrame:
    """Phone or e-mail identifiers shared across at least ``min_surnames`` surnames."""
    ids = F.array(
        F.struct(F.lit("phone").alias("kind"), digits("phone_preferred").alias("identifier")),
        F.struct(F.lit("email").alias("kind"), email_key("email_addr").alias("identifier")),
    )
    return (
        b.select(F.explode(ids).alias("i"), name_key("lname").alias("surname"), "patient_id", "case_id")
        .select("i.kind", "i.identifier", "surname", "patient_id", "case_id")
        .filter(non_blank(F.col("identifier")))
        .groupBy("kind", "identifier")
        .agg(
            F.count_distinct("surname").alias("distinct_surnames"),
            F.count_distinct("patient_id").alias("distinct_patients"),
            F.count_distinct("case_id").alias("cases"),
        )
        .filter(F.col("distinct_surnames") >= min_surnames)
    )


def _trigrams(n: Column) -> Column:
    """Distinct 3-character substrings of two spaces, ``n`` and one space (code points)."""
    s = F.concat(F.lit("  "), n, F.lit(" "))
    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(s) - 2), lambda i: F.substring(s, i, 3))
    )


def _trigram_code(trigram: Column) -> Column:
    """The three code points as one number, at 21 bits each; numbers compare faster than texts."""
    points = [F.ascii(F.substring(trigram, i, 1)).cast("bigint") for i in (1, 2, 3)]
    return F.shiftleft(points[0], 42) + F.shiftleft(points[1], 21) + points[2]


def trigram_similarity_pairs(b: DataFrame, text: Column, block: str, threshold: float = 0.3) -> DataFrame:
    """Pairs of rows of different patients in the same ``block`` whose ``text`` trigram sets
    have Jaccard similarity >= ``threshold``.

    ``text`` is the already-normalized value (a name, an address key); rows with
    a NULL block or text are skipped. Exact set-similarity join with prefix
    filtering: trigrams are ordered by global frequency (rarest first) and each
    value indexes only its first ``|t| - ceil(threshold * |t|) + 1`` trigrams.
    Any pair reaching the threshold shares at least one indexed trigram, so
    joining on (block, trigram) over the prefixes finds every answer without
    comparing all pairs of a block. A pair is judged where its first common
    trigram meets and nowhere else, so it comes out once and no candidates are
    shuffled: what is written between stages grows with the rows, not the pairs.
    Returns case_id, matched_case_id, the block, text, matched_text, similarity;
    repeated rows repeat pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    rows = b.select("case_id", "patient_id", F.col(block).alias("dob"), text.alias("n")).filter(
        F.col("dob").isNotNull() & F.col("n").isNotNull()
    )

    # Each distinct text's trigrams, the globally rarest first.
    tok = rows.select("n").distinct().select("n", F.explode(_trigrams(F.col("n"))).alias("tok"))
    tok = tok.select("n", _trigram_code(F.col("tok")).alias("tok"))
    freq = tok.groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    ordered = tok.join(freq, "tok").groupBy("n").agg(F.array_sort(F.collect_list(F.struct("df", "tok"))).alias("t"))
    ordered = ordered.select("n", F.col("t.tok").alias("t"))
    # The epsilon keeps float error from shortening a prefix (a longer one stays exact).
    prefix_len = F.size("t") - F.ceil(F.lit(threshold) * F.size("t") - F.lit(1e-9)).cast("int") + 1
    indexed = (
        _with_multiplicity(rows, ["case_id", "patient_id", "dob", "n"])
        .join(ordered, "n")
        .select("*", F.posexplode(F.slice("t", F.lit(1), prefix_len)).alias("pos", "tok"))
    )
    a, c = _side(indexed, "a"), _side(indexed, "b")
    common = F.array_intersect("t_a", "t_b")
    sizes = F.size("t_a") + F.size("t_b")
    # If this trigram is the first common one, only those from here on can be shared.
    most = F.least(F.size("t_a") - F.col("pos_a"), F.size("t_b") - F.col("pos_b"))
    sim = F.size(common) / (sizes - F.size(common))
    # Sorted, as the indexed rows are many times the size by which Spark would choose to broadcast them.
    found = a.hint("merge").join(
        c,
        (F.col("dob_a") == F.col("dob_b"))
        & (F.col("tok_a") == F.col("tok_b"))
        & (F.col("patient_id_a") < F.col("patient_id_b"))
        & (most * (1 + threshold) >= sizes * threshold - 1e-6)
        & (F.get(common, F.lit(0)) == F.col("tok_a"))
        & (sim >= threshold),
    )
    return _repeat_pairs(
        found.select(
            F.col("case_id_a").alias("case_id"),
            F.col("case_id_b").alias("matched_case_id"),
            F.col("dob_a").alias(block),
            F.col("n_a").alias("text"),
            F.col("n_b").alias("matched_text"),
            sim.cast("double").alias("similarity"),
            "mult_a",
            "mult_b",
        )
    )


def similar_name_pairs(b: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Pairs of different patients with the same birth date and similar surnames by trigram overlap.

    Surnames are trimmed and lower-cased; characters are Unicode code points.
    """
    pairs = trigram_similarity_pairs(b, F.lower(F.trim(F.col("lname"))), "dob", threshold)
    return pairs.select(
        "case_id",
        "matched_case_id",
        "dob",
        F.col("text").alias("lname"),
        F.col("matched_text").alias("matched_lname"),
        "similarity",
    )


# ---------------------------------------------------------------------------
# Financial rules (R-120, R-121, R-122)
# ---------------------------------------------------------------------------


def income_manipulation(b: DataFrame, gap: int = 50, ratio: str | Decimal = "1.25") -> DataFrame:
    """Reported FPL or income materially below validated, or an inflated household.

    Exact decimal arithmetic; a condition with a NULL operand is not true.
    """
    rep, val = F.col("patient_fpl_reported"), F.col("patient_fpl_validated")
    cond = (
        (val - rep > F.lit(Decimal(gap)))
        | (F.col("patient_household_size_reported") > F.col("patient_household_size_validated"))
        | (F.col("patient_income_validated") > F.col("patient_income_reported") * F.lit(Decimal(str(ratio))))
    )
    return b.filter(rep.isNotNull() & val.isNotNull() & F.coalesce(cond, F.lit(False))).select(
        "case_id",
        "patient_id",
        "patient_fpl_reported",
        "patient_fpl_validated",
        "patient_income_reported",
        "patient_income_validated",
        "patient_household_size_reported",
        "patient_household_size_validated",
    )


def qualifies_only_on_reported(b: DataFrame, cutoff: int = 400) -> DataFrame:
    """Reported FPL at or under the cutoff while the validated FPL is above it."""
    c = F.lit(Decimal(cutoff))
    return b.filter((F.col("patient_fpl_reported") <= c) & (c < F.col("patient_fpl_validated"))).select(
        "case_id", "patient_id", "patient_fpl_reported", "patient_fpl_validated"
    )


def _bands(cutoff: int, band: int) -> tuple[Column, Column]:
    fpl = F.col("patient_fpl_reported")
    lo, c, hi = F.lit(Decimal(cutoff - band)), F.lit(Decimal(cutoff)), F.lit(Decimal(cutoff + band))
    return fpl.between(lo, c), (fpl > c) & (fpl <= hi)


def threshold_bunching(b: DataFrame, cutoff: int = 400, band: int = 10) -> DataFrame:
    """Row counts just below (inclusive) and just above the cutoff, and their ratio."""
    below, above = _bands(cutoff, band)
    return b.agg(
        F.count_if(below).alias("just_below"),
        F.count_if(above).alias("just_above"),
    ).select(
        F.lit(cutoff).cast("int").alias("cutoff"),
        "just_below",
        "just_above",
        F.try_divide(F.col("just_below").cast("double"), F.col("just_above").cast("double")).alias("ratio"),
    )


def bunching_cases(b: DataFrame, cutoff: int = 400, band: int = 10, min_ratio: float = 2.0) -> DataFrame:
    """The just-below cases, returned only while the band ratio signals bunching.

    The alarm is a one-row aggregate used as a scalar subquery, so the case scan
    is filtered in place without joining anything.
    """
    stats = threshold_bunching(b, cutoff, band)
    alarm = stats.select(
        (F.coalesce(F.col("ratio") >= F.lit(min_ratio), F.lit(False)))
        | ((F.col("just_above") == 0) & (F.col("just_below") > 0))
    ).scalar()
    below, _ = _bands(cutoff, band)
    return b.filter(below & alarm).select("case_id", "patient_id", "patient_fpl_reported")


def net_worth_contradiction(b: DataFrame, cutoff: int = 400, limit: int = 250000) -> DataFrame:
    """Over the net-worth limit (or flagged) yet at or under the poverty cutoff."""
    over = F.coalesce(F.col("overnetworth"), F.lit(False)) | F.coalesce(
        F.col("patient_net_worth_reported") > F.lit(Decimal(limit)), F.lit(False)
    )
    return b.filter(over & (F.col("patient_fpl_reported") <= F.lit(Decimal(cutoff)))).select(
        "case_id",
        "patient_id",
        "patient_income_reported",
        "patient_net_worth_reported",
        "overnetworth",
        "lis_received",
    )


# ---------------------------------------------------------------------------
# Prescriber rules (R-200, R-210, R-220)
# ---------------------------------------------------------------------------


def _npi_volumes(b: DataFrame) -> DataFrame:
    return (
        b.filter(F.col("md_npi").isNotNull())
        .select("md_npi", "case_id", "patient_id")
        .groupBy("md_npi")
        .agg(F.count_distinct("case_id").alias("cases"), F.count_distinct("patient_id").alias("patients"))
    )


def prescriber_concentration(b: DataFrame, floor: int = 50, top: float = 0.99) -> DataFrame:
    """NPIs with at least ``floor`` cases or an exact percent rank of at least ``top``.

    The percent rank is computed from a histogram of case counts instead of a
    window over all prescribers: the histogram has at most sqrt(2 * rows)
    distinct values, so its running sum is tiny, and it joins back on the count.
    """
    # One row per NPI, used twice below: checkpointed so the case scan runs once.
    vol = _npi_volumes(b).checkpoint()
    hist = vol.groupBy("cases").agg(F.count(F.lit(1)).alias("k"))
    w = Window.orderBy("cases").rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "cases",
        F.coalesce(F.sum("k").over(w), F.lit(0)).alias("below"),
        F.sum("k").over(Window.partitionBy()).alias("n"),
    ).select(
        "cases",
        F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(F.col("below") / (F.col("n") - 1)).alias("pctl"),
    )
    return (
        vol.join(ranks, "cases")
        .filter((F.col("cases") >= floor) | (F.col("pctl") >= F.lit(top)))
        .select("md_npi", "cases", "patients", "pctl")
    )


def prescriber_concentration_approx(
    b: DataFrame, floor: int = 50, top: float = 0.99, grid: int = 2000, accuracy: int = 100000
) -> DataFrame:
    """As :func:`prescriber_concentration`, with the rank read off approximate quantiles.

    One ``percentile_approx`` pass over the per-NPI counts returns ``grid``
    quantiles, a sketch whose size does not grow with the data; an NPI's rank
    is the share of grid points strictly below its count, rescaled to the (r - 1) / (n - 1) convention. The error is about
    1 / grid plus the sketch's 1 / accuracy, well inside 0.005.
    """
    vol = _npi_volumes(b)
    probs = [i / grid for i in range(1, grid + 1)]
    # A bounded sketch: ``grid`` quantiles and a count, whatever the number of prescribers.
    sketch = vol.agg(F.percentile_approx("cases", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("n")).first()
    q, n = [int(x) for x in (sketch.q or [])], sketch.n
    grid_points = F.array(*[F.lit(x).cast("bigint") for x in q]) if q else F.array().cast("array<bigint>")
    share_below = F.size(F.filter(grid_points, lambda x: x < F.col("cases"))) / F.lit(grid)
    pctl = F.lit(0.0) if n <= 1 else F.least(F.lit(1.0), share_below * F.lit(n / (n - 1)))
    return (
        vol.withColumn("pctl", pctl.cast("double"))
        .filter((F.col("cases") >= floor) | (F.col("pctl") >= F.lit(top)))
        .select("md_npi", "cases", "patients", "pctl")
    )


def office_contact_reuse(b: DataFrame, min_npis: int = 5) -> DataFrame:
    """One office contact (first, last) fronting for at least ``min_npis`` prescribers."""
    return (
        b.filter(F.col("office_contact_last_name").isNotNull())
        .select(
            name_key("office_contact_first_name").alias("oc_first"),
            name_key("office_contact_last_name").alias("oc_last"),
            "md_npi",
            "case_id",
        )
        .groupBy("oc_first", "oc_last")
        .agg(F.count_distinct("md_npi").alias("distinct_prescribers"), F.count_distinct("case_id").alias("cases"))
        .filter(F.col("distinct_prescribers") >= min_npis)
        .orderBy(F.desc("distinct_prescribers"))
    )


def prescriber_patient_address(b: DataFrame) -> DataFrame:
    """Prescriber address equal to the patient's once both are normalized (ZIPs not compared)."""
    return b.filter(
        F.col("addr1").isNotNull() & (alnum_upper("md_address_1") == alnum_upper("addr1"))
    ).select("case_id", "md_npi", "md_zip", "addr_zip")


# ---------------------------------------------------------------------------
# Geographic rules (R-300, R-310)
# ---------------------------------------------------------------------------


def state_mismatch(b: DataFrame) -> DataFrame:
    """Prescriber and patient states both present and different, compared as given."""
    return b.filter(F.col("md_state") != F.col("addr_state")).select(
        "case_id", "md_state", "addr_state", "rx_facility_to_address"
    )


def prescriber_state_spread(b: DataFrame, min_states: int = 5) -> DataFrame:
    """NPIs whose patients live in at least ``min_states`` distinct states."""
    return (
        b.filter(F.col("md_npi").isNotNull())
        .select("md_npi", "addr_state", "case_id")
        .groupBy("md_npi")
        .agg(F.count_distinct("addr_state").alias("patient_states"), F.count_distinct("case_id").alias("cases"))
        .filter(F.col("patient_states") >= min_states)
    )


def zip5(c: Column | str) -> Column:
    """First five digits of a trimmed ZIP or ZIP+4; NULL for any other shape."""
    z = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(z.rlike(r"^[0-9]{5}(-[0-9]{4})?\z"), F.substring(z, 1, 5))


def zip_state_mismatch(b: DataFrame, zip_state: DataFrame) -> DataFrame:
    """Patient ZIP known to the lookup but never paired there with the case's state.

    The lookup is reduced to one row per ZIP with its sorted states; its size is
    bounded by the 100,000 possible five-digit ZIPs, so it is broadcast.
    """
    states = zip_state.groupBy("zip").agg(F.array_sort(F.collect_set("state")).alias("zip_states"))
    rows = b.select(
        "case_id", "addr_zip", "addr_state", zip5("addr_zip").alias("zip5"), name_key("addr_state").alias("st")
    ).filter(F.col("zip5").isNotNull() & F.col("st").isNotNull())
    return (
        rows.join(F.broadcast(states), rows["zip5"] == states["zip"])
        .filter(~F.array_contains("zip_states", F.col("st")))
        .select("case_id", "addr_zip", "addr_state", "zip_states")
    )


def ship_to_clusters(b: DataFrame, min_patients: int = 5) -> DataFrame:
    """Raw ship-to addresses used by at least ``min_patients`` distinct patients."""
    return (
        b.filter(F.col("rx_facility_to_address").isNotNull())
        .select("rx_facility_to_address", "patient_id", "case_id")
        .groupBy("rx_facility_to_address")
        .agg(F.count_distinct("patient_id").alias("distinct_patients"), F.count_distinct("case_id").alias("cases"))
        .filter(F.col("distinct_patients") >= min_patients)
        .orderBy(F.desc("distinct_patients"))
    )


def ship_to_divergence(b: DataFrame) -> DataFrame:
    """Normalized ship-to address present and different from the normalized home address."""
    h, s = alnum_upper("addr1"), alnum_upper("rx_facility_to_address")
    return b.filter(non_blank(h) & non_blank(s) & (h != s)).select(
        "case_id", "patient_id", "addr1", "rx_facility_to_address"
    )


# ---------------------------------------------------------------------------
# Timeline rules (R-401 .. R-410)
# ---------------------------------------------------------------------------


def timeline_checks(b: DataFrame, days: int = 2) -> DataFrame:
    """Four nullable timeline checks on every current row (no filter)."""
    r = F.col("file_receipt_date_time").cast("date")
    return b.select(
        "case_id",
        "patient_id",
        (F.col("case_determination_date") < r).alias("determ_before_receipt"),
        (F.datediff(F.col("last_ship_date"), r) < days).alias("rapid_ship"),
        (F.col("last_ship_date") > F.col("eligibility_end_date")).alias("ship_after_elig"),
        (F.col("eligibility_end_date") < F.col("eligibility_start_date")).alias("inverted_window"),
    )


def _windows(b: DataFrame) -> DataFrame:
    return b.filter(F.col("eligibility_start_date").isNotNull()).select(
        "patient_id", "case_id", "eligibility_start_date", "eligibility_end_date"
    )


def eligibility_scan(b: DataFrame) -> DataFrame:
    """Each eligibility window with the previous window's end and the latest end of all earlier ones.

    Per patient, windows are ordered by start, case id, then end (NULL last).
    Rows are only ordered within a patient's start date; what earlier dates end
    with comes from a summary of one row per patient and date, so a patient
    holding a large share of all rows is still split over many tasks.
    """
    w = _windows(b)
    end = F.col("eligibility_end_date")
    within = Window.partitionBy("patient_id", "eligibility_start_date").orderBy("case_id", end.asc_nulls_last())
    earlier = Window.partitionBy("_patient").orderBy("_start")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    dates = (
        w.groupBy(F.col("patient_id").alias("_patient"), F.col("eligibility_start_date").alias("_start"))
        .agg(
            F.max_by(end, F.struct("case_id", end.isNull(), end)).alias("_last_end"),
            F.max(end).alias("_max_end"),
        )
        .select(
            "_patient",
            "_start",
            F.lag("_last_end").over(earlier).alias("_carried_end"),
            F.max("_max_end").over(before).alias("_carried_max"),
        )
    )
    same_date = F.col("patient_id").eqNullSafe(F.col("_patient")) & (F.col("eligibility_start_date") == F.col("_start"))
    ordered = w.select(
        "*",
        F.row_number().over(within).alias("_place"),
        F.lag(end).over(within).alias("_prev_end"),
        F.max(end).over(within.rowsBetween(Window.unboundedPreceding, -1)).alias("_prior_max"),
    )
    return ordered.join(dates, same_date).select(
        "patient_id",
        "case_id",
        "eligibility_start_date",
        "eligibility_end_date",
        F.when(F.col("_place") == 1, F.col("_carried_end")).otherwise(F.col("_prev_end")).alias("prev_end"),
        F.greatest("_prior_max", "_carried_max").alias("max_prior_end"),
    )


def overlapping_eligibility(b: DataFrame) -> DataFrame:
    """Windows starting on or before the end of the same patient's previous window.

    Only the immediately previous window counts, and a NULL previous end never flags.
    """
    return eligibility_scan(b).filter(F.col("eligibility_start_date") <= F.col("prev_end")).select(
        "patient_id", "case_id", "eligibility_start_date", "prev_end"
    )


def eligibility_overlap_any(b: DataFrame) -> DataFrame:
    """Windows starting on or before the latest end among all earlier windows of the patient."""
    return eligibility_scan(b).filter(F.col("eligibility_start_date") <= F.col("max_prior_end")).select(
        "patient_id", "case_id", "eligibility_start_date", "max_prior_end"
    )


# ---------------------------------------------------------------------------
# Insurance and contact-data rules (R-500, R-510)
# ---------------------------------------------------------------------------


def insurance_overlap(b: DataFrame) -> DataFrame:
    """Active primary coverage overlapping the eligibility window, both ends inclusive."""
    end = F.coalesce(F.col("primary_medical_insurance_end_date"), F.lit(OPEN_END).cast("date"))
    return b.filter(
        F.col("medical_insurance_primary_status").isin(*ACTIVE_STATUSES)
        & (F.col("primary_medical_insurance_start_date") <= F.col("eligibility_end_date"))
        & (end >= F.col("eligibility_start_date"))
    ).select("case_id", "patient_id", "primary_medical_insurance_payer_or_insurer", "medical_insurance_primary_status")


def payer_flag_contradiction(b: DataFrame) -> DataFrame:
    """Used-for-determination flag disagreeing with whether a payer is recorded."""
    flag = F.col("primary_used_for_determination")
    has_payer = F.col("primary_medical_insurance_payer_or_insurer").isNotNull()
    return b.filter(flag.isNotNull() & (flag != has_payer)).select(
        "case_id", "patient_id", "primary_used_for_determination", "primary_medical_insurance_payer_or_insurer"
    )


def degenerate_phone(b: DataFrame) -> DataFrame:
    """Preferred phone of ten identical digits, or equal to the alternate once digits-only."""
    d = digits("phone_preferred")
    same = F.col("phone_preferred").isNotNull() & F.col("phone_alternate").isNotNull() & (d == digits("phone_alternate"))
    return b.filter(d.rlike(r"^([0-9])\1{9}\z") | same).select("case_id", "phone_preferred", "phone_alternate")


def sequential_phone(b: DataFrame) -> DataFrame:
    """Preferred phone of ten consecutive digits, rising or falling, wrapping at 9/0."""
    d = digits("phone_preferred")
    seq = (F.length(d) == 10) & (F.lit(RISING_DIGITS).contains(d) | F.lit(FALLING_DIGITS).contains(d))
    return b.filter(seq).select("case_id", "phone_preferred")


def prefix_length(size: int, threshold: float) -> int:
    """Prefix length for Jaccard prefix filtering (exposed for tests)."""
    return size - math.ceil(threshold * size - 1e-9) + 1

"""Detector jobs over a folder of case tables.

Each job reads ``case_extract`` (and ``zip_state`` where needed) from ``root``,
selects the current versions once and runs one detector at its default
parameters. The ``*_SQL`` constants state the same results in plain SQL over
views named after the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import detectors as d
from caseflow.operators import identities
from caseflow.sources import tables


def _b(spark: SparkSession, root: str) -> DataFrame:
    return d.base_active(tables.case_extract(spark, root))


def base_active(spark: SparkSession, root: str) -> DataFrame:
    return _b(spark, root)


def normalize_contacts(spark: SparkSession, root: str) -> DataFrame:
    return d.normalize_contacts(_b(spark, root))


def address_clusters(spark: SparkSession, root: str) -> DataFrame:
    return d.address_clusters(_b(spark, root))


def phone_clusters(spark: SparkSession, root: str) -> DataFrame:
    return d.phone_clusters(_b(spark, root))


def facility_keyword_match(spark: SparkSession, root: str) -> DataFrame:
    return d.facility_keyword_match(_b(spark, root))


def identity_pairs(spark: SparkSession, root: str) -> DataFrame:
    return d.identity_pairs(_b(spark, root))


def identity_pairs_escalated(spark: SparkSession, root: str) -> DataFrame:
    return d.identity_pairs_escalated(_b(spark, root))


def resolve_identities(spark: SparkSession, root: str) -> DataFrame:
    return identities.resolve_identities(_b(spark, root))


def shared_email(spark: SparkSession, root: str) -> DataFrame:
    return d.shared_email(_b(spark, root))


def shared_phone_surnames(spark: SparkSession, root: str) -> DataFrame:
    return d.shared_phone_surnames(_b(spark, root))


def identifier_rings(spark: SparkSession, root: str) -> DataFrame:
    return d.identifier_rings(_b(spark, root))


def contact_rings(spark: SparkSession, root: str) -> DataFrame:
    return d.contact_rings(_b(spark, root))


def similar_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    return d.similar_name_pairs(_b(spark, root))


def income_manipulation(spark: SparkSession, root: str) -> DataFrame:
    return d.income_manipulation(_b(spark, root))


def qualifies_only_on_reported(spark: SparkSession, root: str) -> DataFrame:
    return d.qualifies_only_on_reported(_b(spark, root))


def threshold_bunching(spark: SparkSession, root: str) -> DataFrame:
    return d.threshold_bunching(_b(spark, root))


def bunching_cases(spark: SparkSession, root: str) -> DataFrame:
    return d.bunching_cases(_b(spark, root))


def net_worth_contradiction(spark: SparkSession, root: str) -> DataFrame:
    return d.net_worth_contradiction(_b(spark, root))


def prescriber_concentration(spark: SparkSession, root: str) -> DataFrame:
    return d.prescriber_concentration(_b(spark, root))


def prescriber_concentration_approx(spark: SparkSession, root: str) -> DataFrame:
    return d.prescriber_concentration_approx(_b(spark, root))


def office_contact_reuse(spark: SparkSession, root: str) -> DataFrame:
    return d.office_contact_reuse(_b(spark, root))


def prescriber_patient_address(spark: SparkSession, root: str) -> DataFrame:
    return d.prescriber_patient_address(_b(spark, root))


def state_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return d.state_mismatch(_b(spark, root))


def prescriber_state_spread(spark: SparkSession, root: str) -> DataFrame:
    return d.prescriber_state_spread(_b(spark, root))


def zip_state_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return d.zip_state_mismatch(_b(spark, root), tables.zip_state(spark, root))


def ship_to_clusters(spark: SparkSession, root: str) -> DataFrame:
    return d.ship_to_clusters(_b(spark, root))


def ship_to_divergence(spark: SparkSession, root: str) -> DataFrame:
    return d.ship_to_divergence(_b(spark, root))


def timeline_checks(spark: SparkSession, root: str) -> DataFrame:
    return d.timeline_checks(_b(spark, root))


def overlapping_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return d.overlapping_eligibility(_b(spark, root))


def eligibility_overlap_any(spark: SparkSession, root: str) -> DataFrame:
    return d.eligibility_overlap_any(_b(spark, root))


def insurance_overlap(spark: SparkSession, root: str) -> DataFrame:
    return d.insurance_overlap(_b(spark, root))


def payer_flag_contradiction(spark: SparkSession, root: str) -> DataFrame:
    return d.payer_flag_contradiction(_b(spark, root))


def degenerate_phone(spark: SparkSession, root: str) -> DataFrame:
    return d.degenerate_phone(_b(spark, root))


def sequential_phone(spark: SparkSession, root: str) -> DataFrame:
    return d.sequential_phone(_b(spark, root))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect).
# ---------------------------------------------------------------------------

_B = "(SELECT * FROM case_extract WHERE coalesce(is_latest, true))"


def _alnum(c: str) -> str:
    return f"regexp_replace(upper(trim({c}, ' ')), '[^A-Z0-9]', '', 'g')"


def _digits(c: str) -> str:
    return f"regexp_replace({c}, '[^0-9]', '', 'g')"


def _email(c: str) -> str:
    return f"lower(trim({c}, ' '))"


def _name(c: str) -> str:
    return f"upper(trim({c}, ' '))"


BASE_ACTIVE_SQL = f"SELECT * FROM {_B} b"

NORMALIZE_CONTACTS_SQL = f"""
SELECT case_id, patient_id, {_alnum('addr1')} AS addr_norm, {_alnum('md_address_1')} AS md_addr_norm,
       {_alnum('rx_facility_to_address')} AS ship_to_norm, {_digits('phone_preferred')} AS phone_norm,
       {_digits('phone_alternate')} AS alt_phone_norm, {_email('email_addr')} AS email_norm,
       {_name('fname')} AS fname_norm, {_name('lname')} AS lname_norm
FROM {_B} b
"""

ADDRESS_CLUSTERS_SQL = f"""
SELECT {_alnum('addr1')} AS addr_norm, count(DISTINCT case_id) AS cases
FROM {_B} b WHERE coalesce({_alnum('addr1')}, '') <> ''
GROUP BY 1 HAVING count(DISTINCT case_id) > 5
"""

PHONE_CLUSTERS_SQL = f"""
SELECT {_digits('phone_preferred')} AS phone_norm, count(DISTINCT case_id) AS cases
FROM {_B} b WHERE coalesce({_digits('phone_preferred')}, '') <> ''
GROUP BY 1 HAVING count(DISTINCT case_id) > 5
"""

FACILITY_KEYWORD_MATCH_SQL = f"""
SELECT case_id, patient_id, addr1,
       CASE WHEN contains(upper(addr1), 'JAIL') THEN 'JAIL'
            WHEN contains(upper(addr1), 'CORRECTIONAL') THEN 'CORRECTIONAL'
            WHEN contains(upper(addr1), 'DETENTION') THEN 'DETENTION'
            WHEN contains(upper(addr1), 'PRISON') THEN 'PRISON' END AS keyword
FROM {_B} b
WHERE contains(upper(addr1), 'JAIL') OR contains(upper(addr1), 'CORRECTIONAL')
   OR contains(upper(addr1), 'DETENTION') OR contains(upper(addr1), 'PRISON')
"""

SHARED_EMAIL_SQL = f"""
SELECT {_email('email_addr')} AS email_norm, count(DISTINCT patient_id) AS patients, count(DISTINCT case_id) AS cases
FROM {_B} b WHERE coalesce({_email('email_addr')}, '') <> ''
GROUP BY 1 HAVING count(DISTINCT patient_id) >= 3
"""

SHARED_PHONE_SURNAMES_SQL = f"""
SELECT {_digits('phone_preferred')} AS phone_norm, count(DISTINCT {_name('lname')}) AS surnames,
       count(DISTINCT patient_id) AS patients
FROM {_B} b WHERE coalesce({_digits('phone_preferred')}, '') <> ''
GROUP BY 1 HAVING count(DISTINCT {_name('lname')}) >= 2
"""

IDENTIFIER_RINGS_SQL = f"""
SELECT {_alnum('addr1')} AS addr_norm, addr_zip, count(DISTINCT {_name('lname')}) AS distinct_surnames,
       count(DISTINCT patient_id) AS distinct_patients, count(DISTINCT case_id) AS cases
FROM {_B} b WHERE addr1 IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT {_name('lname')}) >= 4
ORDER BY distinct_surnames DESC
"""

CONTACT_RINGS_SQL = f"""
WITH ids AS (
  SELECT 'phone' AS kind, {_digits('phone_preferred')} AS identifier, lname, patient_id, case_id FROM {_B} b
  UNION ALL
  SELECT 'email', {_email('email_addr')}, lname, patient_id, case_id FROM {_B} b
)
SELECT kind, identifier, count(DISTINCT {_name('lname')}) AS distinct_surnames,
       count(DISTINCT patient_id) AS distinct_patients, count(DISTINCT case_id) AS cases
FROM ids WHERE coalesce(identifier, '') <> ''
GROUP BY 1, 2 HAVING count(DISTINCT {_name('lname')}) >= 4
"""

INCOME_MANIPULATION_SQL = f"""
SELECT case_id, patient_id, patient_fpl_reported, patient_fpl_validated, patient_income_reported,
       patient_income_validated, patient_household_size_reported, patient_household_size_validated
FROM {_B} b
WHERE patient_fpl_reported IS NOT NULL AND patient_fpl_validated IS NOT NULL
  AND (patient_fpl_validated - patient_fpl_reported > 50
       OR patient_household_size_reported > patient_household_size_validated
       OR patient_income_validated > patient_income_reported * 1.25)
"""

QUALIFIES_ONLY_ON_REPORTED_SQL = f"""
SELECT case_id, patient_id, patient_fpl_reported, patient_fpl_validated
FROM {_B} b WHERE patient_fpl_reported <= 400 AND 400 < patient_fpl_validated
"""

THRESHOLD_BUNCHING_SQL = f"""
SELECT 400::INTEGER AS cutoff, just_below, just_above,
       CASE WHEN just_above = 0 THEN NULL ELSE just_below::DOUBLE / just_above END AS ratio
FROM (SELECT count_if(patient_fpl_reported BETWEEN 390 AND 400)::BIGINT AS just_below,
             count_if(patient_fpl_reported > 400 AND patient_fpl_reported <= 410)::BIGINT AS just_above
      FROM {_B} b)
"""

BUNCHING_CASES_SQL = f"""
SELECT case_id, patient_id, patient_fpl_reported
FROM {_B} b, ({THRESHOLD_BUNCHING_SQL}) s
WHERE patient_fpl_reported BETWEEN 390 AND 400
  AND (coalesce(s.ratio >= 2, false) OR (s.just_above = 0 AND s.just_below > 0))
"""

NET_WORTH_CONTRADICTION_SQL = f"""
SELECT case_id, patient_id, patient_income_reported, patient_net_worth_reported, overnetworth, lis_received
FROM {_B} b
WHERE (overnetworth OR patient_net_worth_reported > 250000) AND patient_fpl_reported <= 400
"""

PRESCRIBER_CONCENTRATION_SQL = f"""
SELECT md_npi, cases, patients, pctl FROM (
  SELECT md_npi, count(DISTINCT case_id) AS cases, count(DISTINCT patient_id) AS patients,
         percent_rank() OVER (ORDER BY count(DISTINCT case_id)) AS pctl
  FROM {_B} b WHERE md_npi IS NOT NULL GROUP BY md_npi)
WHERE cases >= 50 OR pctl >= 0.99
"""

OFFICE_CONTACT_REUSE_SQL = f"""
SELECT {_name('office_contact_first_name')} AS oc_first, {_name('office_contact_last_name')} AS oc_last,
       count(DISTINCT md_npi) AS distinct_prescribers, count(DISTINCT case_id) AS cases
FROM {_B} b WHERE office_contact_last_name IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT md_npi) >= 5
ORDER BY distinct_prescribers DESC
"""

PRESCRIBER_PATIENT_ADDRESS_SQL = f"""
SELECT case_id, md_npi, md_zip, addr_zip FROM {_B} b
WHERE addr1 IS NOT NULL AND {_alnum('md_address_1')} = {_alnum('addr1')}
"""

STATE_MISMATCH_SQL = f"""
SELECT case_id, md_state, addr_state, rx_facility_to_address FROM {_B} b
WHERE md_state IS NOT NULL AND addr_state IS NOT NULL AND md_state <> addr_state
"""

PRESCRIBER_STATE_SPREAD_SQL = f"""
SELECT md_npi, count(DISTINCT addr_state) AS patient_states, count(DISTINCT case_id) AS cases
FROM {_B} b WHERE md_npi IS NOT NULL GROUP BY 1 HAVING count(DISTINCT addr_state) >= 5
"""

ZIP_STATE_MISMATCH_SQL = f"""
WITH r AS (
  SELECT case_id, addr_zip, addr_state,
         CASE WHEN regexp_full_match(trim(addr_zip, ' '), '[0-9]{{5}}(-[0-9]{{4}})?')
              THEN substr(trim(addr_zip, ' '), 1, 5) END AS zip5,
         {_name('addr_state')} AS st
  FROM {_B} b),
z AS (SELECT zip, list_sort(list_distinct(list(state))) AS zip_states FROM zip_state GROUP BY zip)
SELECT case_id, addr_zip, addr_state, zip_states
FROM r JOIN z ON r.zip5 = z.zip
WHERE r.st IS NOT NULL AND NOT list_contains(zip_states, r.st)
"""

SHIP_TO_CLUSTERS_SQL = f"""
SELECT rx_facility_to_address, count(DISTINCT patient_id) AS distinct_patients, count(DISTINCT case_id) AS cases
FROM {_B} b WHERE rx_facility_to_address IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT patient_id) >= 5 ORDER BY distinct_patients DESC
"""

SHIP_TO_DIVERGENCE_SQL = f"""
SELECT case_id, patient_id, addr1, rx_facility_to_address FROM {_B} b
WHERE coalesce({_alnum('addr1')}, '') <> '' AND coalesce({_alnum('rx_facility_to_address')}, '') <> ''
  AND {_alnum('addr1')} <> {_alnum('rx_facility_to_address')}
"""

TIMELINE_CHECKS_SQL = f"""
SELECT case_id, patient_id,
       case_determination_date < file_receipt_date_time::DATE AS determ_before_receipt,
       (last_ship_date - file_receipt_date_time::DATE) < 2 AS rapid_ship,
       last_ship_date > eligibility_end_date AS ship_after_elig,
       eligibility_end_date < eligibility_start_date AS inverted_window
FROM {_B} b
"""

_W = "(SELECT * FROM {b} b WHERE eligibility_start_date IS NOT NULL)".format(b=_B)
_ORDER = "PARTITION BY patient_id ORDER BY eligibility_start_date, case_id, eligibility_end_date NULLS LAST"

OVERLAPPING_ELIGIBILITY_SQL = f"""
SELECT * FROM (
  SELECT patient_id, case_id, eligibility_start_date, lag(eligibility_end_date) OVER ({_ORDER}) AS prev_end
  FROM {_W} w)
WHERE eligibility_start_date <= prev_end
"""

ELIGIBILITY_OVERLAP_ANY_SQL = f"""
SELECT * FROM (
  SELECT patient_id, case_id, eligibility_start_date,
         max(eligibility_end_date) OVER ({_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_end
  FROM {_W} w)
WHERE eligibility_start_date <= max_prior_end
"""

INSURANCE_OVERLAP_SQL = f"""
SELECT case_id, patient_id, primary_medical_insurance_payer_or_insurer, medical_insurance_primary_status
FROM {_B} b
WHERE medical_insurance_primary_status IN ('Active', 'ACTIVE')
  AND primary_medical_insurance_start_date <= eligibility_end_date
  AND coalesce(primary_medical_insurance_end_date, DATE '9999-12-31') >= eligibility_start_date
"""

PAYER_FLAG_CONTRADICTION_SQL = f"""
SELECT case_id, patient_id, primary_used_for_determination, primary_medical_insurance_payer_or_insurer
FROM {_B} b
WHERE primary_used_for_determination IS NOT NULL
  AND primary_used_for_determination <> (primary_medical_insurance_payer_or_insurer IS NOT NULL)
"""

DEGENERATE_PHONE_SQL = f"""
SELECT case_id, phone_preferred, phone_alternate FROM {_B} b
WHERE (length({_digits('phone_preferred')}) = 10
       AND {_digits('phone_preferred')} = repeat(left({_digits('phone_preferred')}, 1), 10))
   OR (phone_preferred IS NOT NULL AND phone_alternate IS NOT NULL
       AND {_digits('phone_preferred')} = {_digits('phone_alternate')})
"""

SEQUENTIAL_PHONE_SQL = f"""
SELECT case_id, phone_preferred FROM {_B} b
WHERE length({_digits('phone_preferred')}) = 10
  AND (contains('01234567890123456789', {_digits('phone_preferred')})
       OR contains('98765432109876543210', {_digits('phone_preferred')}))
"""

_TRI = "list_distinct([substr('  ' || n || ' ', i, 3) for i in range(1, length('  ' || n || ' ') - 1)])"

SIMILAR_NAME_PAIRS_SQL = f"""
WITH p AS (
  SELECT case_id, patient_id, dob, lower(trim(lname, ' ')) AS n FROM {_B} b
  WHERE dob IS NOT NULL AND lname IS NOT NULL),
t AS (SELECT *, {_TRI} AS t FROM p),
s AS (
  SELECT a.case_id, b.case_id AS matched_case_id, a.dob, a.n AS lname, b.n AS matched_lname,
         len(list_intersect(a.t, b.t))::DOUBLE
           / (len(a.t) + len(b.t) - len(list_intersect(a.t, b.t))) AS similarity
  FROM t a JOIN t b ON a.dob = b.dob AND a.patient_id < b.patient_id)
SELECT * FROM s WHERE similarity >= 0.3
"""

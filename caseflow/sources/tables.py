"""Declared schemas and readers for the case-management tables.

Every table is read with an explicit ``StructType`` so nothing is inferred and
Parquet column pruning / predicate pushdown apply to the declared columns.
Tables live as ``<root>/<name>.parquet``; ``root`` may be any Hadoop path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DateType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CASE_EXTRACT = _struct(
    ("case_id", _S),
    ("patient_id", T.LongType()),
    ("is_latest", _B),
    ("qc_passed", _S),
    ("drug", _S),
    ("external_source", _S),
    ("case_sub_status", _S),
    ("file_receipt_date_time", T.TimestampNTZType()),
    ("case_determination_date", _D),
    ("last_ship_date", _D),
    ("eligibility_start_date", _D),
    ("eligibility_end_date", _D),
    ("dob", _D),
    ("fname", _S),
    ("lname", _S),
    ("addr1", _S),
    ("addr_state", _S),
    ("addr_zip", _S),
    ("phone_preferred", _S),
    ("phone_alternate", _S),
    ("email_addr", _S),
    ("patient_fpl_reported", T.DecimalType(9, 2)),
    ("patient_fpl_validated", T.DecimalType(9, 2)),
    ("patient_income_reported", T.DecimalType(14, 2)),
    ("patient_income_validated", T.DecimalType(14, 2)),
    ("patient_household_size_reported", T.IntegerType()),
    ("patient_household_size_validated", T.IntegerType()),
    ("patient_net_worth_reported", T.DecimalType(14, 2)),
    ("overnetworth", _B),
    ("lis_received", _B),
    ("md_npi", _S),
    ("md_address_1", _S),
    ("md_state", _S),
    ("md_zip", _S),
    ("office_contact_first_name", _S),
    ("office_contact_last_name", _S),
    ("rx_facility_to_address", _S),
    ("primary_medical_insurance_payer_or_insurer", _S),
    ("medical_insurance_primary_status", _S),
    ("primary_medical_insurance_start_date", _D),
    ("primary_medical_insurance_end_date", _D),
    ("primary_used_for_determination", _B),
)

DELIVERY_LINES = _struct(("file_name", _S), ("line_no", T.LongType()), ("line", _S))

FORECAST_PLAN = _struct(
    ("month", _S),
    ("drug", _S),
    ("vendor", _S),
    ("published_quarter", _S),
    ("forecasted_application", T.LongType()),
    ("forecasted_enrollment", T.LongType()),
)

QC_RULES = _struct(
    ("qc_rule_no", _S),
    ("qc_rule", _S),
    ("field_name", _S),
    ("check_kind", _S),
    ("check_arg", _S),
)

ZIP_STATE = _struct(("zip", _S), ("state", _S))

VENDOR_CALLS = _struct(
    ("id", T.LongType()),
    ("vendor", _S),
    ("call_date", _D),
    ("outbound_calls", T.IntegerType()),
    ("inbound_calls", T.IntegerType()),
    ("asa_time", T.DoubleType()),
    ("abandonment_rate_pct", T.DoubleType()),
    ("avg_handle_talk_time", T.DoubleType()),
    ("max_hold_time", T.DoubleType()),
    ("load_time", T.TimestampType()),
)

CASE_OUTCOMES = _struct(
    ("case_id", _S),
    ("confirmed", _B),
    ("reviewed_at", T.TimestampType()),
    ("investigator", _S),
)

RULE_TUNING = _struct(
    ("config_name", _S),
    ("rule_id", _S),
    ("setting", _S),
    ("value", T.DecimalType(12, 4)),
    ("changed_at", T.TimestampType()),
)

DELIVERY_FILES = _struct(("file_name", _S), ("encoding", _S), ("content", T.BinaryType()))

SCHEMAS: dict[str, T.StructType] = {
    "case_extract": CASE_EXTRACT,
    "delivery_lines": DELIVERY_LINES,
    "forecast_plan": FORECAST_PLAN,
    "qc_rules": QC_RULES,
    "zip_state": ZIP_STATE,
    "vendor_calls": VENDOR_CALLS,
    "case_outcomes": CASE_OUTCOMES,
    "rule_tuning": RULE_TUNING,
    "delivery_files": DELIVERY_FILES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def case_extract(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_extract")


def delivery_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delivery_lines")


def forecast_plan(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_plan")


def qc_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "qc_rules")


def zip_state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zip_state")


def vendor_calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vendor_calls")


def case_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_outcomes")


def rule_tuning(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rule_tuning")


def delivery_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delivery_files")

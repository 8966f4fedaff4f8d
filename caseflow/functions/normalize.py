"""Column-returning normalizers shared by the reports and detectors.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen. ``trim`` removes spaces only (tabs survive), like SQL ``btrim``.
NULL stays NULL; a blank or punctuation-only value becomes ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed(c: Column | str) -> Column:
    """Report key: trimmed of spaces, NULL or '' mapped to 'unknown', case kept."""
    return F.coalesce(F.nullif(F.trim(_c(c)), F.lit("")), F.lit(UNKNOWN))


def alnum_upper(c: Column | str) -> Column:
    """Address key: trimmed, upper-cased, every character but A-Z and 0-9 removed."""
    return F.regexp_replace(F.upper(F.trim(_c(c))), "[^A-Z0-9]", "")


def digits(c: Column | str) -> Column:
    """Phone key: every non-digit removed; a leading country code stays."""
    return F.regexp_replace(_c(c), "[^0-9]", "")


def email_key(c: Column | str) -> Column:
    """E-mail key: trimmed and lower-cased."""
    return F.lower(F.trim(_c(c)))


def name_key(c: Column | str) -> Column:
    """Name key: trimmed and upper-cased."""
    return F.upper(F.trim(_c(c)))


def non_blank(c: Column) -> Column:
    """True when a normalized key is neither NULL nor ''."""
    return c.isNotNull() & (c != F.lit(""))

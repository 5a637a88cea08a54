"""Parsing of the text timestamps found in audit logs and crawl records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three forms run times are written in, all UTC: with six decimals, with an offset, with a space.
AUDIT_TIME_PATTERN = r"^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d{6}|\+00:00)| \d\d:\d\d:\d\d)$"

# A crawl date is well formed only as exactly 'YYYY-MM-DDTHH:MM:SSZ'.
CRAWL_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
CRAWL_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def parse_audit_time(text: Column | str) -> Column:
    """Instant of a run time in any of the three audit forms; NULL when none fits."""
    c = F.col(text) if isinstance(text, str) else text
    plain = F.regexp_replace(F.regexp_replace(c, r"\+00:00$", ""), " ", "T")
    return F.when(c.rlike(AUDIT_TIME_PATTERN), F.try_to_timestamp(F.concat(plain, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X")))


def parse_crawl_date(text: Column | str) -> Column:
    """Instant of a well-formed crawl date, NULL for a missing, malformed or impossible one."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(CRAWL_DATE_PATTERN), F.try_to_timestamp(c, F.lit(CRAWL_DATE_FORMAT)))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))

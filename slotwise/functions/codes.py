"""Reference codes: issuing forms and the tracking page's normalization.

Codes that the application draws at random are derived here from a hash of
the booking id, so a rerun (or a retried task) issues the same code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions.text import TRACKING_CODE_PATTERN, full_match
from slotwise.policy import DEFAULT_POLICY, Policy


def online_code(booking_id: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Online confirmation: prefix plus the first characters of the id, upper case."""
    return F.concat(F.lit(policy.online_code_prefix),
                    F.upper(F.substring(booking_id, 1, policy.code_length)))


def staff_walkin_code(booking_id: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Staff walk-in: prefix plus upper-case hex digits, stable per booking."""
    digest = F.sha2(F.concat(F.lit("staff-walkin:"), booking_id), 256)
    return F.concat(F.lit(policy.online_code_prefix),
                    F.upper(F.substring(digest, 1, policy.code_length)))


def admin_walkin_code(booking_id: Column, created_at: Column,
                      policy: Policy = DEFAULT_POLICY) -> Column:
    """Admin walk-in: prefix, the last 6 base-36 digits of the creation time in
    milliseconds, then 3 base-36 digits drawn from a hash of the booking id.  Without
    a creation time all digits come from the id."""
    millis = F.coalesce(F.unix_micros(created_at.cast("timestamp")) / F.lit(1000),
                        F.pmod(F.xxhash64(booking_id), F.lit(36 ** 6)))
    clock36 = F.conv(F.floor(millis).cast("bigint").cast("string"), 10, 36)
    clock6 = F.lpad(F.substring(clock36, -6, 6), 6, "0")
    digest = F.sha2(F.concat(F.lit("admin-walkin:"), booking_id), 256)
    rand36 = F.conv(F.substring(digest, 1, 10), 16, 36)
    rand3 = F.lpad(F.substring(rand36, -3, 3), 3, "0")
    return F.concat(F.lit(policy.walkin_code_prefix), F.upper(clock6), F.upper(rand3))


def normalize_code(code: Column) -> Column:
    """Upper-case, keep only A-Z, 0-9 and '-', and insert a hyphen after a leading
    'HRC' if the code has none anywhere."""
    cleaned = F.regexp_replace(F.upper(code), r"[^A-Z0-9-]", "")
    return F.regexp_replace(cleaned, r"^HRC(?=[^-]*$)", "HRC-")


def is_tracking_code(code: Column) -> Column:
    return full_match(code, TRACKING_CODE_PATTERN)

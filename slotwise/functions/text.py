"""Text checks as the booking forms apply them.

The forms trim with JavaScript semantics, where white space includes Unicode
spaces and line breaks, and test patterns against the whole value.  Spark's
``trim`` removes only ASCII spaces and Java's ``$`` accepts a trailing newline,
so the expressions below spell out the white-space class and anchor with ``\\z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the forms see it: the Unicode White_Space characters plus the
# byte-order mark, written as regex escapes that both Java and RE2 accept.
WHITE_SPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
)

# Form patterns, with \s replaced by the class above.
EMAIL_PATTERN = rf"^[^{WHITE_SPACE_CLASS}@]+@[^{WHITE_SPACE_CLASS}@]+\.[^{WHITE_SPACE_CLASS}@]+\z"
PHONE_PATTERN = r"^09[0-9]{9}\z"
STAFF_NAME_PATTERN = rf"^[A-Za-z{WHITE_SPACE_CLASS}]*\z"
TRACKING_CODE_PATTERN = r"^HRC-[A-Z0-9]{8}\z"

_OUTER_SPACE = rf"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+\z"


def utrim(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces and line breaks included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True when the value is null, empty or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (utrim(c) == F.lit(""))


def blank_to_null(col: Column | str) -> Column:
    """The value as stored, or null when it is blank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~is_blank(c), c)


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole non-null value matches; null input gives false."""
    return F.coalesce(col.rlike(pattern), F.lit(False))


def char_length(col: Column | str) -> Column:
    """Length in Unicode characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(c)

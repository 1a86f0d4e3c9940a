"""Number parsing and rendering expressions shared by the record readers and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed integer in plain ASCII digits, as Java's Integer.parseInt accepts it.
SIGNED_DIGITS = "^[+-]?[0-9]+\\z"
# An unsigned integer in plain ASCII digits.
UNSIGNED_DIGITS = "^[0-9]+\\z"


def parse_int32(text: Column) -> Column:
    """The value of ``text`` when it is an optional sign and digits within 32 bits, else null.

    Spark's own cast trims blanks and accepts forms that a strict parser rejects, so the
    text is checked against the digit pattern first.
    """
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def parse_uint64(text: Column) -> Column:
    """The value of ``text`` when it is plain digits that fit a signed 64-bit long, else null."""
    return F.when(text.rlike(UNSIGNED_DIGITS), text.try_cast("long"))


def java_double(x: Column) -> Column:
    """Render a double as Java prints it: ``150.0``, ``0.25``, ``5.0E-4``, ``2.0E9``."""
    return x.cast("string")


def decimal8(x: Column) -> Column:
    """Round half-even to at most 8 decimals and drop trailing zeros and a bare point.

    The pattern form of ``format_number`` uses Java's DecimalFormat, which rounds the exact
    binary value half-even and prints no grouping separators for this pattern.
    """
    return F.call_function("format_number", x, F.lit("###.########"))

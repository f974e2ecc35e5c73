"""Parsing of severity and confidence text into checked numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import strip

# A plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.  ASCII digits only, so words, `nan`,
# `inf`, hexadecimal, underscores and other scripts' digits never match.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def plain_double(c: Column | str) -> Column:
    """The nearest double to a plain decimal text, else null."""
    s = strip(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def severity(c: Column | str) -> Column:
    """Severity 1 to 5, fractions truncated toward zero; else null."""
    d = plain_double(c)
    return F.when((d >= 1) & (d < 6), d.cast("int"))


def confidence(c: Column | str) -> Column:
    """Confidence between 0 and 1 inclusive; else null."""
    d = plain_double(c)
    return F.when((d >= 0) & (d <= 1), d)

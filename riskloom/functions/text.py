"""Text cleaning expressions: white space, title case and key folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII controls, the
# information separators, NEL, no-break space and the Unicode space family.
WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters one by one, for trimming.
_WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# Cased letters: upper, lower and title case (Unicode "Cased" property).
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.btrim(col(c), F.lit(_WS_CHARS))


def collapse_spaces(c: Column | str) -> Column:
    """Replace each run of white space by one plain space."""
    return F.when(col(c).rlike("[^ -~]|  "), F.regexp_replace(col(c), f"{WS}+", " ")).otherwise(col(c))


def title_case(c: Column | str) -> Column:
    """Title case as Python's str.title does it.

    Within each maximal run of cased letters the first letter becomes title
    case and the rest lower case; other characters are unchanged.  Spark's
    initcap only starts words after a space, so a space is put after every
    uncased character, initcap runs, and exactly those spaces are removed.
    Plain letters and spaces, the most common case, need no such detour.
    """
    spaced = F.regexp_replace(col(c), f"([^{_CASED}])", "$1 ")
    titled = F.regexp_replace(F.initcap(spaced), f"([^{_CASED}]) ", "$1")
    return F.when(col(c).rlike("[^A-Za-z ]"), titled).otherwise(F.initcap(col(c)))


def fold(c: Column | str) -> Column:
    """Strip and lower-case; the form used for keys and lookups."""
    return F.lower(strip(c))


def blank_to_null(c: Column | str) -> Column:
    """Strip; an empty result becomes null."""
    s = strip(c)
    return F.when(s != "", s)

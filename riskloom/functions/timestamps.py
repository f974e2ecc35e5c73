"""Publication-time parsing and UTC calendar helpers.

Times are parsed from their digits with regular expressions and checked with
``try_make_timestamp_ntz``, so the result never depends on the session time
zone or on parser leniency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import collapse_spaces, strip

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
MONTH_ABBREVIATIONS = (
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
)

_N2 = "[0-9]{1,2}"
_Y = "[0-9]{4}"

# The six accepted layouts, tried in this order after outer white space is
# removed and inner white-space runs are reduced to one space.  Each entry is
# (pattern, positions of year, month, day, hour, minute, second among the
# digit runs of the text); None means the part is absent and taken as zero,
# and "word" means the month is the English month word of the text.
_FORMATS = (
    (f"^{_Y}-{_N2}-{_N2}T{_N2}:{_N2}:{_N2}Z$", (1, 2, 3, 4, 5, 6), None),
    (f"^{_Y}-{_N2}-{_N2} {_N2}:{_N2}:{_N2}$", (1, 2, 3, 4, 5, 6), None),
    (f"^{_Y}/{_N2}/{_N2} {_N2}:{_N2}$", (1, 2, 3, 4, 5, None), None),
    (f"^{_N2}-{_N2}-{_Y}$", (3, 2, 1, None, None, None), None),
    (f"^[A-Za-z]+ {_N2}, {_Y}$", (2, "word", 1, None, None, None), MONTH_NAMES),
    (f"^{_N2} [A-Za-z]{{3}} {_Y}$", (2, "word", 1, None, None, None), MONTH_ABBREVIATIONS),
)


def _month(names: tuple[str, ...], word: Column) -> Column:
    """The number of an English month word as text; null if it is none."""
    return F.try_element_at(F.create_map(*[F.lit(x) for i, name in enumerate(names, start=1) for x in (name, str(i))]), word)


def with_iso_published_at(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add `out`: the raw publication text as `yyyy-MM-ddTHH:mm:ssZ`, else null.

    The text is classified once, its digit runs are extracted once, and the
    parts are then picked in the order of the layout; each stage is its own
    projection so no regular expression is evaluated twice per row.
    """
    staged = df.withColumn("_pt_s", strip(raw)).withColumn("_pt_s", collapse_spaces("_pt_s"))
    layout = F.coalesce(*[F.when(F.col("_pt_s").rlike(pattern), F.lit(i)) for i, (pattern, _, _) in enumerate(_FORMATS)])
    staged = staged.withColumn("_pt_fmt", layout)
    word = F.lower(F.regexp_extract("_pt_s", "[A-Za-z]+", 0))
    month = F.coalesce(*[F.when(F.col("_pt_fmt") == i, _month(names, word)) for i, (_, _, names) in enumerate(_FORMATS) if names])
    # Zero for absent parts, then the month word's number, then the digit runs.
    found = F.concat(F.array(F.lit("0"), month), F.regexp_extract_all("_pt_s", F.lit("[0-9]+"), 0))
    staged = staged.withColumn("_pt_found", F.when(F.col("_pt_fmt").isNotNull(), found))
    places = [[0 if p is None else 1 if p == "word" else p + 1 for p in positions] for _, positions, _ in _FORMATS]
    order = F.get(F.array(*[F.array(*map(F.lit, p)) for p in places]), F.col("_pt_fmt"))
    staged = staged.withColumn("_pt_parts", F.transform(order, lambda place: F.get(F.col("_pt_found"), place).cast("int")))
    y, mo, d, h, mi, sec = (F.get("_pt_parts", F.lit(k)) for k in range(6))
    staged = staged.withColumn("_pt_t", F.when((y >= 1) & (h < 24) & (mi < 60) & (sec < 60), F.try_make_timestamp_ntz(y, mo, d, h, mi, sec)))
    text = F.concat(F.translate(F.col("_pt_t").cast("string"), " ", "T"), F.lit("Z"))
    return staged.withColumn(out, text).drop("_pt_s", "_pt_fmt", "_pt_found", "_pt_parts", "_pt_t")


def iso_to_date(c: Column | str) -> Column:
    """UTC calendar date of an ISO text produced by iso_published_at."""
    return F.to_date(F.substring(c if isinstance(c, Column) else F.col(c), 1, 10))


def iso_to_instant(c: Column | str) -> Column:
    """The instant an ISO text names, independent of the session time zone."""
    return F.to_timestamp(c if isinstance(c, Column) else F.col(c), "yyyy-MM-dd'T'HH:mm:ssXXX")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    t = ts if isinstance(ts, Column) else F.col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant at the start of a UTC calendar date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(86_400_000_000))


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.next_day(day, "Mon"), 7)

"""Reading dates written as text in the eleven accepted layouts.

Each layout is a whole-text pattern whose groups are the date's fields: years
have exactly four digits, day, month, hour, minute and second one or two, month
names are English (any case).  The timestamp is assembled from the fields with
``try_make_timestamp_ntz``, which returns NULL for dates that do not exist
(2024-02-30), so reading involves no time zone and never fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from prepline.functions.numbers import strip_ws

_D = r"([0-9]{1,2})"
_Y = r"([0-9]{4})"
_T = r" ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
_MON3 = r"([A-Za-z]{3})"
_MONTH = r"([A-Za-z]+)"

# The accepted layouts, in the order they are tried: name, whole-text pattern and
# the meaning of its groups (y year, m month number, b month abbreviation,
# B month name, d day, H M S time).
DATE_LAYOUTS: list[tuple[str, str, str]] = [
    ("yyyy-M-d", rf"^{_Y}-{_D}-{_D}\z", "ymd"),
    ("M/d/yyyy", rf"^{_D}/{_D}/{_Y}\z", "mdy"),
    ("d/M/yyyy", rf"^{_D}/{_D}/{_Y}\z", "dmy"),
    ("yyyy/M/d", rf"^{_Y}/{_D}/{_D}\z", "ymd"),
    ("yyyy-M-d H:m:s", rf"^{_Y}-{_D}-{_D}{_T}\z", "ymdHMS"),
    ("M/d/yyyy H:m:s", rf"^{_D}/{_D}/{_Y}{_T}\z", "mdyHMS"),
    ("d/M/yyyy H:m:s", rf"^{_D}/{_D}/{_Y}{_T}\z", "dmyHMS"),
    ("d-MMM-yyyy", rf"^{_D}-{_MON3}-{_Y}\z", "dby"),
    ("d-MMMM-yyyy", rf"^{_D}-{_MONTH}-{_Y}\z", "dBy"),
    ("MMM-d-yyyy", rf"^{_MON3}-{_D}-{_Y}\z", "bdy"),
    ("MMMM-d-yyyy", rf"^{_MONTH}-{_D}-{_Y}\z", "Bdy"),
]

LAYOUT_NAMES = [name for name, _, _ in DATE_LAYOUTS]

# English month names in calendar order (matched in any case); the abbreviations
# are their first three letters.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
               "october", "november", "december"]

# Any accepted layout has this outline; text without it skips every layout.
DATE_OUTLINE = r"^[0-9A-Za-z]{1,9}[-/][0-9A-Za-z]{1,9}[-/][0-9]{1,4}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?\z"


def maybe_date(c: Column) -> Column:
    """Cheap test passed by every text some layout could read."""
    return c.rlike(DATE_OUTLINE)


def _month(name: Column, full: bool) -> Column:
    names = MONTH_NAMES if full else [m[:3] for m in MONTH_NAMES]
    pairs = [x for k, m in enumerate(names, start=1) for x in (F.lit(m), F.lit(k))]
    return F.try_element_at(F.create_map(*pairs), F.lower(name))


def parse_layout(c: Column, layout: str) -> Column:
    """Timestamp (without time zone) read by one layout, NULL when the layout does
    not read the whole text or the date does not exist (2024-02-30).  Built from
    the captured fields, so no time zone is involved."""
    pattern, fields = {n: (p, f) for n, p, f in DATE_LAYOUTS}[layout]
    part = {f: F.regexp_extract(c, pattern, k + 1) for k, f in enumerate(fields)}
    num = lambda f: part[f].try_cast("int") if f in part else F.lit(0)
    month = (num("m") if "m" in part else _month(part["b"], False) if "b" in part else _month(part["B"], True))
    sec = num("S")
    ts = F.try_make_timestamp_ntz(num("y"), month, num("d"), num("H"), num("M"), sec.cast("decimal(16,6)"))
    return F.when(c.rlike(pattern) & (sec < 60), ts)


def parse_any(c: Column) -> Column:
    """Timestamp read by the first layout that reads the whole text, else NULL.
    No trimming: ' 2024-01-02' is not a date."""
    return F.when(maybe_date(c), F.coalesce(*[parse_layout(c, name) for name in LAYOUT_NAMES]))


def slash_dates(c: Column) -> tuple[Column, Column]:
    """A slash date with the year last, with or without time, read month first and day first;
    NULL where it is no real date in that order."""
    month_first, day_first = (F.coalesce(*[parse_layout(c, f"{order}/yyyy{time}") for time in ("", " H:m:s")]) for order in ("M/d", "d/M"))
    return month_first, day_first


def repair_date(c: Column) -> Column:
    """STRUCT<value TIMESTAMP_NTZ, unparsed STRING>: blank -> (NULL, NULL); a text
    no layout reads keeps its text in ``unparsed``."""
    value = parse_any(c)
    blank = strip_ws(c) == ""
    unparsed = F.when(c.isNull() | blank | value.isNotNull(), F.lit(None).cast("string")).otherwise(c)
    value = F.when(blank, F.lit(None).cast("timestamp_ntz")).otherwise(value)
    return F.struct(value.alias("value"), unparsed.alias("unparsed"))


def as_text(ts: Column) -> Column:
    """Canonical text of a timestamp, 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")

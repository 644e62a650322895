"""Cleaning and key expressions, each defined once.

Every function returns a ``Column`` so that it stays inside whole-stage code
generation. A dimension and a fact compute a key with the same expression, so
loading a fact needs no lookup join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Natural key that every missing location type maps to.
UNKNOWN_LABEL = "__UNKNOWN__"
# Key of the unknown community-area member.
UNKNOWN_AREA_KEY = -1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trim leading and trailing U+0020 spaces; an empty result becomes null.

    Tabs and no-break spaces are kept, and case is untouched.
    """
    return F.nullif(F.trim(_col(c)), F.lit(""))


def normalize_label(c: str | Column) -> Column:
    """``blank_to_null`` followed by upper case, for descriptive labels."""
    return F.upper(blank_to_null(c))


def date_key(ts: str | Column) -> Column:
    """``YYYYMMDD`` of a timestamp's wall-clock date, as int."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def time_key(ts: str | Column) -> Column:
    """``HHMM`` of a timestamp, 0 to 2359; seconds are dropped."""
    t = _col(ts)
    return (F.hour(t) * 100 + F.minute(t)).cast("int")


def rollup_key(key: str | Column) -> Column:
    """Integer division by 100: ``YYYYMMDD`` to ``YYYYMM``, ``HHMM`` to ``HH``."""
    k = _col(key).cast("int")
    return ((k - F.pmod(k, F.lit(100))) / 100).cast("int")


def hash_key(c: str | Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of one natural key; null stays null."""
    return F.md5(_col(c).cast("string"))


def location_key(*parts: str | Column) -> Column:
    """MD5 of the parts as text joined by ``|``, a null part written as ''.

    Never null, and ``('12', '3')`` differs from ``('1', '23')`` because every
    part keeps its slot.
    """
    texts = [F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws("|", *texts))


def location_type_key(c: str | Column) -> Column:
    """MD5 of the label; a null label maps to the MD5 of the unknown label."""
    return F.md5(F.coalesce(_col(c), F.lit(UNKNOWN_LABEL)))


def unknown_member_key(c: str | Column) -> Column:
    """Integer key where null maps to the unknown member -1; 0 stays 0."""
    return F.coalesce(_col(c).cast("int"), F.lit(UNKNOWN_AREA_KEY))


def count_true(flag: str | Column) -> Column:
    """Number of rows whose flag is true; null counts as false."""
    return F.count_if(F.coalesce(_col(flag), F.lit(False)))


def iso_weekday(d: str | Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def month_name(d: str | Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: str | Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(_col(d), "EEEE")


def as_text(c: str | Column) -> Column:
    """A key value as text, integers in plain decimal."""
    return _col(c).cast("string")


def _next_month(month_key: int) -> int:
    year, month = divmod(month_key, 100)
    return (year + 1) * 100 + 1 if month == 12 else month_key + 1


def month_ranges(months: list[int]) -> list[tuple[int, int]]:
    """Sorted ``YYYYMM`` keys merged into runs of consecutive months, as (first, last)."""
    runs: list[tuple[int, int]] = []
    for m in sorted(set(months)):
        if runs and _next_month(runs[-1][1]) == m:
            runs[-1] = (runs[-1][0], m)
        else:
            runs.append((m, m))
    return runs


def within_months(months: list[int], ts: str = "crime_date") -> Column:
    """A filter on ``ts`` that keeps only the given months, written as timestamp ranges.

    Plain range comparisons on a stored column reach the Parquet scan, which
    skips row groups whose dates fall outside every range.
    """
    def start(m: int):
        return F.lit(f"{m // 100:04d}-{m % 100:02d}-01 00:00:00").cast("timestamp_ntz")

    cond = F.lit(False)
    for first, last in month_ranges(months):
        cond = cond | ((F.col(ts) >= start(first)) & (F.col(ts) < start(_next_month(last))))
    return cond

"""CSV text held in a column, split and typed with built-in expressions.

An export file arrives as one string. One pattern takes the next record and
another the next field, by the rules of a standard CSV reader: a quote opens a
quoted section only at the start of a field, a doubled quote inside it is a
quote, and anywhere else a quote is an ordinary character. The patterns run
inside the JVM, one export file per row, so many files parse in parallel
without any Python code.

The conversion rules follow the loader's: integers with optional sign and
surrounding white space, ``M/D/YYYY h:mm:ss AM`` timestamps with optional
leading zeros, the usual boolean spellings, decimals rounded half away from
zero, and text limited by length in characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BYTE_ORDER_MARK = "\ufeff"

# A quoted section, closed or running to the end of the text.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"|\z)'
_FIELD = rf"(?:{_QUOTED})?+[^,\n]*+"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+(?:\n|\z)"

# Spellings accepted for booleans, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

_WS = "[\\s\\u00a0]"
_WS_CHARACTERS = " \t\n\x0b\f\r\u00a0"
_INTEGER = rf"^{_WS}*[+-]?[0-9]+{_WS}*$"
_DECIMAL = rf"^{_WS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*$"
_TIMESTAMP = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]$"


def _without_mark(body: Column) -> Column:
    return F.regexp_replace(body, f"^{BYTE_ORDER_MARK}", "")


def _without_line_end(record: Column) -> Column:
    return F.regexp_replace(record, r"\r?\n?\z", "")


def csv_records(body: Column) -> Column:
    """The records of a CSV text as an array of strings, header included.

    A leading byte-order mark and the line end of each record (LF or CRLF) are
    dropped; line breaks inside quotes stay. A blank line is an empty record,
    the last one too; nothing follows the final line break.
    """
    found = F.regexp_extract_all(_without_mark(body), F.lit(_RECORD), 0)
    # The pattern also matches the empty text at the very end.
    return F.transform(F.slice(found, F.lit(1), F.greatest(F.size(found) - 1, F.lit(0))), _without_line_end)


def first_record(body: Column) -> Column:
    """The first record of a CSV text, without reading on."""
    return _without_line_end(F.regexp_extract(_without_mark(body), _RECORD, 0))


def _unquote(field: Column) -> Column:
    """A raw field without its enclosing quotes, doubled quotes made single."""
    section = F.regexp_extract(field, f"^{_QUOTED}", 0)
    closed = F.length(F.regexp_replace(section, '[^"]', "")) % 2 == 0
    inner = F.substring(section, F.lit(2), F.length(section) - F.when(closed, 2).otherwise(1))
    after = F.substring(field, F.length(section) + 1, F.length(field))
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(field)


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record as an array of strings; a blank record has none."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)
    return F.when(record == "", F.array().cast(T.ArrayType(T.StringType()))).otherwise(F.transform(raw, _unquote))


# ------------------------------------------------------------- conversions


def parse_integer(text: Column, dtype: str) -> tuple[Column, Column]:
    """(value, ok) for an integer of type ``dtype``; null text is null and ok."""
    well_formed = text.rlike(_INTEGER)
    digits = F.btrim(text, F.lit(_WS_CHARACTERS))
    value = F.when(well_formed, digits.try_cast(dtype))
    ok = text.isNull() | value.isNotNull()
    return value, ok


def parse_decimal(text: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """(value, ok) for a decimal rounded half away from zero to ``scale`` places."""
    well_formed = text.rlike(_DECIMAL)
    digits = F.btrim(text, F.lit(_WS_CHARACTERS))
    wide = digits.try_cast("decimal(38,18)")
    value = F.when(well_formed, F.round(wide, scale).try_cast(f"decimal({precision},{scale})"))
    ok = text.isNull() | value.isNotNull()
    return value, ok


def parse_boolean(text: Column) -> tuple[Column, Column]:
    """(value, ok) for a boolean spelled in one of the accepted words, any case."""
    word = F.lower(F.btrim(text, F.lit(_WS_CHARACTERS)))
    value = F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))
    ok = text.isNull() | value.isNotNull()
    return value, ok


def is_blank(text: Column) -> Column:
    """Whether a text is empty or white space only."""
    return F.btrim(text, F.lit(_WS_CHARACTERS)) == ""


def timestamp_parts(text: Column) -> Column:
    """The seven parts of a ``M/D/YYYY h:mm:ss AM`` text, or null when malformed.

    White space around the text is stripped first. Keep the parts in a column
    of their own and pass it to ``parse_timestamp``: the optimizer does not
    share a sub-expression across conditional branches, so one split that
    feeds seven reads is far cheaper than seven extractions.
    """
    stripped = F.regexp_replace(text, rf"^{_WS}+|{_WS}+$", "")
    return F.when(stripped.rlike(_TIMESTAMP), F.split(stripped, r"[/:\s]+"))


def parse_timestamp(text: Column, parts: Column) -> tuple[Column, Column]:
    """(value, ok) for a wall-clock timestamp from its text and ``timestamp_parts``.

    Blank text is null. Hours run 1 to 12; impossible dates (30 February)
    and times fail.
    """
    def part(i: int) -> Column:
        return F.element_at(parts, i).cast("int")

    month, day, year, hour, minute, second = (part(i) for i in range(1, 7))
    pm = F.upper(F.element_at(parts, 7)) == "PM"
    hour24 = F.pmod(hour, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    in_range = hour.between(1, 12) & minute.between(0, 59) & second.between(0, 59)

    def pad(c: Column, n: int) -> Column:
        return F.lpad(c.cast("string"), n, "0")

    # An ISO text cast is several times cheaper than building the timestamp
    # from numbers, and the cast rejects impossible dates the same way.
    iso = F.concat(
        pad(year, 4), F.lit("-"), pad(month, 2), F.lit("-"), pad(day, 2), F.lit(" "),
        pad(hour24, 2), F.lit(":"), pad(minute, 2), F.lit(":"), pad(second, 2),
    )
    value = F.when(in_range, iso.try_cast("timestamp_ntz"))
    ok = text.isNull() | is_blank(text) | value.isNotNull()
    return value, ok


def parse_text(text: Column, limit: int) -> tuple[Column, Column]:
    """(value, ok) for text that may hold at most ``limit`` characters, untrimmed."""
    return text, text.isNull() | (F.length(text) <= limit)

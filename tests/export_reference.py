"""Independent row-at-a-time reading of export files, used only as a test oracle.

Python's csv module and datetime/decimal parsing state the intended result;
the Spark jobs must agree with it record by record.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import re

NAMES = [
    "id", "case_number", "crime_date", "block", "iucr", "primary_type", "description", "location_description",
    "arrest", "domestic", "beat", "district", "ward", "community_area", "fbi_code", "x_coordinate",
    "y_coordinate", "year", "updated_on", "latitude", "longitude",
]
LIMITS = {"case_number": 20, "block": 50, "iucr": 10, "primary_type": 60, "description": 120,
          "location_description": 80, "beat": 10, "district": 10, "fbi_code": 10}
RANGES = {"id": 63, "ward": 15, "community_area": 15, "year": 15, "x_coordinate": 31, "y_coordinate": 31}
TRUE = {"true", "t", "yes", "y", "on", "1"}
FALSE = {"false", "f", "no", "n", "off", "0"}


def rows(body: str) -> list[list[str]]:
    if body.startswith("﻿"):
        body = body[1:]
    return list(csv.reader(io.StringIO(body, newline="")))


def header_width(body: str) -> int:
    r = rows(body)
    return len(r[0]) if r else 0


def records(file_id: int, body: str) -> list[tuple]:
    out = []
    for no, row in enumerate(rows(body)[1:], start=1):
        fields = [(row[i] if i < len(row) else None) for i in range(21)]
        out.append((file_id, no, *[None if f == "" else f for f in fields]))
    return out


def convert(name: str, text: str | None):
    """(ok, value) for one field."""
    if text is None:
        return True, None
    if name in LIMITS:
        return len(text) <= LIMITS[name], text
    if name in RANGES:
        if not re.fullmatch(r"[\s ]*[+-]?[0-9]+[\s ]*", text):
            return False, None
        v = int(text.strip())
        bits = RANGES[name]
        return -(2**bits) <= v < 2**bits, v
    if name in ("crime_date", "updated_on"):
        s = text.strip()
        if s == "":
            return True, None
        try:
            return True, dt.datetime.strptime(s, "%m/%d/%Y %I:%M:%S %p")
        except ValueError:
            return False, None
    if name in ("arrest", "domestic"):
        w = text.strip().lower()
        return (w in TRUE or w in FALSE), (w in TRUE)
    if name in ("latitude", "longitude"):
        try:
            d = decimal.Decimal(text.strip())
        except decimal.InvalidOperation:
            return False, None
        q = d.quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP)
        return abs(q) < 1000, q
    raise KeyError(name)

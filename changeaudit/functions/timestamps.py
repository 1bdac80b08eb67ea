"""Timestamp parsing for action dates found on history pages.

Each format is a regular expression that must match the whole text. A
matching text is rewritten into the canonical ``yyyy-M-d H:m:s`` form and
cast with ``try_cast(... AS TIMESTAMP_NTZ)``: the result does not depend on
the session time zone, an impossible date (or a 60th second) gives null, and
nothing throws. One rewrite per format keeps the generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D = r"([0-9]{1,2})"
_Y = r"([0-9]{4})"

# Page formats, tried in order, each with its canonical rewrite:
# Y-M-D h:m:s, Y-M-D h:m, M/D/Y h:m:s, M/D/Y h:m (24-hour clock).
PAGE_FORMATS = (
    (rf"\A{_Y}-{_D}-{_D} {_D}:{_D}:{_D}\z", "$1-$2-$3 $4:$5:$6"),
    (rf"\A{_Y}-{_D}-{_D} {_D}:{_D}\z", "$1-$2-$3 $4:$5:0"),
    (rf"\A{_D}/{_D}/{_Y} {_D}:{_D}:{_D}\z", "$3-$1-$2 $4:$5:$6"),
    (rf"\A{_D}/{_D}/{_Y} {_D}:{_D}\z", "$3-$1-$2 $4:$5:0"),
)

# How many page formats each page dialect tries.
DIALECT_FORMAT_COUNT = {"A": 4, "B": 3}

# Fallback formats for dates the page formats missed, tried in order:
# Y-M-D (midnight), Y-M-DTh:m:s, M/D/Y (midnight); then M/D/Y h:m AM/PM.
FALLBACK_FORMATS = (
    (rf"\A{_Y}-{_D}-{_D}\z", "$1-$2-$3 0:0:0"),
    (rf"\A{_Y}-{_D}-{_D}T{_D}:{_D}:{_D}\z", "$1-$2-$3 $4:$5:$6"),
    (rf"\A{_D}/{_D}/{_Y}\z", "$3-$1-$2 0:0:0"),
)
_TWELVE_HOUR = rf"(?i)\A{_D}/{_D}/{_Y} {_D}:{_D} ([AP]M)\z"

_LABEL = r"\A([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rewrite(c: Column, pattern: str, canonical: str) -> Column:
    return F.when(c.rlike(pattern), F.regexp_replace(c, pattern, canonical).try_cast("timestamp_ntz"))


def parse_page_timestamp(c: Column | str, dialect: str = "A") -> Column:
    """Read an action date with the page formats of ``dialect``; null if none fits."""
    c = _col(c)
    formats = PAGE_FORMATS[: DIALECT_FORMAT_COUNT[dialect]]
    return F.coalesce(*[_rewrite(c, p, r) for p, r in formats])


def parse_fallback_timestamp(c: Column | str) -> Column:
    """Read a date with the fallback formats; null if none fits."""
    c = _col(c)
    parsed = [_rewrite(c, p, r) for p, r in FALLBACK_FORMATS]
    midnight = _rewrite(c, _TWELVE_HOUR, "$3-$1-$2 0:$5:0")
    h12 = F.regexp_extract(c, _TWELVE_HOUR, 4).try_cast("int")
    pm = F.upper(F.regexp_extract(c, _TWELVE_HOUR, 6)) == "PM"
    hours = (h12 % 12) + F.when(pm, 12).otherwise(0)
    parsed.append(F.when((h12 >= 1) & (h12 <= 12), F.timestamp_add("HOUR", hours, midnight)))
    return F.coalesce(*parsed)


def snapshot_label_time(c: Column | str) -> Column:
    """Time encoded in the first 15 characters of a label 'YYYYMMDD_HHMMSS...'."""
    head = F.substring(_col(c), 1, 15)
    return _rewrite(head, _LABEL + r"\z", "$1-$2-$3 $4:$5:$6")

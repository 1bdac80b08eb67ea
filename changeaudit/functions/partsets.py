"""Array expressions for part sets and their braced text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeaudit.functions.text import unicode_trim


def format_part_set(parts: Column | str) -> Column:
    """Render a sorted part array as '{A, B}'; an empty array gives '{}'."""
    parts = F.col(parts) if isinstance(parts, str) else parts
    return F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}"))


def parse_part_set(text: Column | str) -> Column:
    """Read a part set back from text.

    Null or blank text gives an empty set. Text in braces is split on commas,
    each item trimmed, empty items dropped, and the rest made distinct and
    sorted. Any other text is a set of one item.
    """
    text = F.col(text) if isinstance(text, str) else text
    t = unicode_trim(text)
    inner = F.substring(t, F.lit(2), F.length(t) - 2)
    items = F.transform(F.split(inner, ",", -1), lambda x: unicode_trim(x))
    braced = F.array_sort(F.array_distinct(F.filter(items, lambda x: x != "")))
    empty = F.array().cast("array<string>")
    return (
        F.when(t.isNull() | (t == ""), empty)
        .when(t.startswith("{") & t.endswith("}") & (F.length(t) >= 2), braced)
        .otherwise(F.array(t))
    )

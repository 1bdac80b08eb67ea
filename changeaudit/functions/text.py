"""Scalar column expressions for cell text, values and part numbers.

All functions take and return :class:`pyspark.sql.Column` objects and stay
inside the JVM, so they are compiled by whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.split() sees it: Java's Unicode \s plus
# the information separators U+001C..U+001F.
WS = r"[\s\x{1C}-\x{1F}]"
_WS_RUN = "(?U)" + WS + "+"
_WS_EDGES = "(?U)\\A" + WS + "+|" + WS + "+\\z"

# Cell texts that mean "no value" once white space is collapsed.
NOTHING_TOKENS = ("_-nothing-_", "- nothing -", "—", "–")

# Escaped brackets as they appear in page text, per page dialect.
BRACKET_UNESCAPES = {
    "A": (("\\&lt;", "&lt;"), ("\\&gt;", "&gt;")),
    "B": (("\\<", "<"), ("\\>", ">")),
}

# Substrings that mark a value as noise, matched in any letter case.
NOISE_PATTERNS = ("-nothing-", "leaveValueUnchanged", "revertToDefault")

# Values longer than TRUNCATE_LENGTH code points are cut so that the kept
# prefix plus the marker is exactly TRUNCATE_LENGTH long.
TRUNCATE_LENGTH = 50
TRUNCATION_SUFFIX = "…[TRUNCATED]"

# A plain decimal: optional minus, ASCII digits, optional fraction.
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
# An ASCII float literal: sign, digits with optional fraction or a leading
# dot, optional exponent.
FLOAT_LITERAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Part-number texts that mean "no part".
MISSING_PART_TOKENS = ("", "nan")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove Unicode white space from both ends; null stays null."""
    return F.regexp_replace(_col(c), _WS_EDGES, "")


def collapse_whitespace(c: Column | str) -> Column:
    """Make every run of Unicode white space one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), _WS_RUN, " "))


def clean_cell_text(c: Column | str, dialect: str = "A") -> Column:
    """Normalize the text of a page cell.

    White space is collapsed and trimmed, escaped brackets are unescaped as
    the page dialect writes them, and the empty string and the "nothing"
    tokens become null. Case is kept.
    """
    return _something(_tidy_cell_text(c, dialect))


def clean_cell_texts(texts: Column, dialect: str = "A") -> Column:
    """:func:`clean_cell_text` for each text of an array, in two passes so that no text is tidied twice."""
    return F.transform(F.transform(texts, lambda x: _tidy_cell_text(x, dialect)), _something)


def _tidy_cell_text(c: Column | str, dialect: str) -> Column:
    out = collapse_whitespace(c)
    for search, replace in BRACKET_UNESCAPES[dialect]:
        out = F.replace(out, F.lit(search), F.lit(replace))
    return out


def _something(c: Column) -> Column:
    return F.when(~c.isin("", *NOTHING_TOKENS), c)


def truncate_value(c: Column | str, length: int = TRUNCATE_LENGTH, suffix: str = TRUNCATION_SUFFIX) -> Column:
    """Cut values longer than ``length`` code points, ending them with ``suffix``."""
    c = _col(c)
    keep = length - len(suffix)
    return F.when(F.length(c) > length, F.concat(F.substring(c, 1, keep), F.lit(suffix))).otherwise(c)


def is_noise(c: Column | str, patterns: tuple[str, ...] = NOISE_PATTERNS) -> Column:
    """True for null, or text containing a noise pattern in any case. Never null."""
    pattern = "(?iu)" + "|".join(_regex_quote(p) for p in patterns)
    return F.coalesce(_col(c).rlike(pattern), F.lit(True))


def is_zero(c: Column | str) -> Column:
    """True when the trimmed text is an ASCII float literal equal to zero. Never null."""
    t = unicode_trim(c)
    return F.coalesce(t.rlike(FLOAT_LITERAL) & (t.try_cast("double") == F.lit(0.0)), F.lit(False))


def contains_nothing(c: Column | str) -> Column:
    """True when the lower-cased text contains 'nothing'; false for null."""
    return F.coalesce(F.lower(_col(c)).contains("nothing"), F.lit(False))


def numeric_part(c: Column | str) -> Column:
    """The value as a double when its trimmed text is a plain decimal, else null."""
    t = unicode_trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def text_part(c: Column | str) -> Column:
    """The trimmed text when it is not a plain decimal, else null."""
    t = unicode_trim(c)
    return F.when(~t.rlike(PLAIN_DECIMAL), t)


def clean_part_number(c: Column | str) -> Column:
    """Part number as text, trimmed of Unicode white space; '' and 'nan' become null."""
    t = unicode_trim(_col(c).cast("string"))
    return F.when(~t.isin(*MISSING_PART_TOKENS), t)


def nan_to_null(c: Column | str) -> Column:
    """Replace NaN by null in a floating-point column."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)

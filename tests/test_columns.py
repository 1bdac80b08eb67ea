"""Scalar column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from changeaudit.functions import partsets, text, timestamps


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_cell_text_dialect_a(spark):
    values = ["  two   words ", "—", "–", "- nothing -", "_-nothing-_", "-", "-nothing-", "", "\t", None,
              "\\&lt;b\\&gt;", "\\<b\\>", "a\x1cb", "Case Kept"]
    got = one_col(spark, values, lambda c: text.clean_cell_text(c, "A"))
    assert got == ["two words", None, None, None, None, "-", "-nothing-", None, None, None,
                   "&lt;b&gt;", "\\<b\\>", "a b", "Case Kept"]


def test_clean_cell_text_dialect_b(spark):
    got = one_col(spark, ["\\<b\\>", "\\&lt;b\\&gt;"], lambda c: text.clean_cell_text(c, "B"))
    assert got == ["<b>", "\\&lt;b\\&gt;"]


def test_truncate_counts_code_points(spark):
    fifty, fifty_one = "é" * 50, "字" * 51
    got = one_col(spark, [fifty, fifty_one, None], text.truncate_value)
    assert got[0] == fifty
    assert got[1] == "字" * 38 + "…[TRUNCATED]" and len(got[1]) == 50
    assert got[2] is None


def test_noise_and_zero_flags_are_never_null(spark):
    noise = one_col(spark, [None, "x -NOTHING- y", "LeaveValueUnchanged", "revertTODEFAULT", "5", "nothing"], text.is_noise)
    assert noise == [True, True, True, True, False, False]
    zero = one_col(spark, ["0", "0.00", "-0", "0e0", " 0 ", ".0", None, "", "0d", "1,000", "nan", "0x0p0", "1e-400"], text.is_zero)
    assert zero == [True, True, True, True, True, True, False, False, False, False, False, False, True]


def test_normalize_splits_plain_decimals(spark):
    df = spark.createDataFrame([(v,) for v in ["1", "1.0", "01", "-2.5", "1,000", "1e3", ".5", "+1", " 7 ", None]], "v string")
    got = [(r[0], r[1]) for r in df.select(text.numeric_part("v"), text.text_part("v")).collect()]
    assert got == [(1.0, None), (1.0, None), (1.0, None), (-2.5, None), (None, "1,000"), (None, "1e3"),
                   (None, ".5"), (None, "+1"), (7.0, None), (None, None)]


def test_clean_part_number(spark):
    got = one_col(spark, [" P-1 ", "\tP-2", "nan", "NaN", "", "  ", None, "A,B", "p-1 "], text.clean_part_number)
    assert got == ["P-1", "P-2", None, "NaN", None, None, None, "A,B", "p-1"]


def test_page_timestamps(spark):
    values = ["2024-03-05 09:07:01", "2024-3-5 9:07", "03/05/2024 09:07:00", "3/5/2024 9:07", "2024-02-30 10:00",
              "2024-03-05 10:00:60", "pending", None, "2024-03-05T09:07:01", "2024-03-05 09:07 "]
    got = one_col(spark, values, lambda c: timestamps.parse_page_timestamp(c, "A"))
    assert got[:4] == [datetime(2024, 3, 5, 9, 7, 1), datetime(2024, 3, 5, 9, 7), datetime(2024, 3, 5, 9, 7),
                       datetime(2024, 3, 5, 9, 7)]
    assert got[4:] == [None] * 6
    b = one_col(spark, ["3/5/2024 9:07"], lambda c: timestamps.parse_page_timestamp(c, "B"))
    assert b == [None]


def test_fallback_timestamps(spark):
    values = ["2024-03-05", "2024-03-05T09:07:01", "03/05/2024", "03/05/2024 02:54 PM", "3/5/2024 12:10 am",
              "12/01/2023 12:00 PM", "pending", "2024-13-01", "13:00 PM"]
    got = one_col(spark, values, timestamps.parse_fallback_timestamp)
    assert got == [datetime(2024, 3, 5), datetime(2024, 3, 5, 9, 7, 1), datetime(2024, 3, 5),
                   datetime(2024, 3, 5, 14, 54), datetime(2024, 3, 5, 0, 10), datetime(2023, 12, 1, 12, 0),
                   None, None, None]


def test_part_set_text_round_trip(spark):
    df = spark.createDataFrame([(["A", "B"],), ([],), (["A,B"],)], "p array<string>")
    text_form = [r[0] for r in df.select(partsets.format_part_set("p")).collect()]
    assert text_form == ["{A, B}", "{}", "{A,B}"]
    parsed = one_col(spark, ["{}", "{A, , B}", "A,B", None, "  ", "{B, A, B}", "{A,B}"], partsets.parse_part_set)
    assert parsed == [[], ["A", "B"], ["A,B"], [], [], ["A", "B"], ["A", "B"]]

"""Tests of column expressions on edge cases where the closest Spark built-in would differ."""

import math
import sys

import pytest
from pyspark.sql.functions import col

from taxonrisk.functions import categories, display, numeric, text
from tests.support import make_df

NAN, INF = float("nan"), float("inf")
INVALID_NUMBERS = ["", "nan", "1d", "0x1p3", "3,75", "1\n", "٣"]


def apply(function, dtype: str, values: list) -> list:
    df = make_df(f"value {dtype}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "kind", "expected"),
    [
        (
            text.name_key,
            "string",
            {"\tA  b\xa0": "a  b", "СОВА Ö": "сова ö", " ": "", None: None},
        ),
        (text.header_key, "string", {" Main  Common Name\t": "main__common_name"}),
        (
            text.parse_number,
            "string",
            {" 1.5 ": 1.5, "+4": 4, "1.2E+03": 1200, "-inf": -INF},
        ),
        (text.parse_number, "string", dict.fromkeys(INVALID_NUMBERS)),
        (text.parse_number, "double", {1e-9: 1e-9, -2.5: -2.5, NAN: None}),
        (
            text.parse_flag,
            "string",
            {" Y\xa0": 1, "TRUE": 1, "1": 1, "t": 0, "1.0": 0, None: 0},
        ),
        (text.parse_flag, "boolean", {True: 1, False: 0}),
        (
            text.null_if_missing,
            "string",
            {"NA": None, "": None, " NA": " NA", "na": "na"},
        ),
        (numeric.zero_if_missing, "double", {NAN: 0, None: 0, -1.0: -1, INF: INF}),
        (
            numeric.log_size,
            "double",
            {NAN: 0, None: 0, -3.0: 0, 1.0: math.log(2), INF: INF},
        ),
        (
            categories.threat_label,
            "string",
            {"VU": 1, "CR": 1, "NT": 0, "vu": 0, None: 0},
        ),
        (
            categories.category_label,
            "string",
            {"VU": "VU — Vulnerable", "EX": "EX — EX"},
        ),
        (
            display.area_text,
            "double",
            {0.3: "0", 1234.5: "1,234", 0.0: "No mapped value"},
        ),
        (display.percent_text, "double", {0.318164: "31.8%", None: None}),
    ],
)
def test_column_function_returns_expected_values(function, kind, expected):
    assert apply(function, kind, list(expected)) == list(expected.values())


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_number_formatting_matches_python_rounding():
    values = [i / 100 for i in range(3000)] + [1234567.25, INF]
    formatted = apply(
        lambda value: display.format_with_commas(value, 1), "double", values
    )
    assert formatted == [f"{value:,.1f}" for value in values]


def test_display_name_handles_null_and_blank_names():
    expected = {
        ("Aus", " Frog"): "Aus —  Frog",
        ("Aus", "\xa0"): "Aus",
        ("", "Frog"): " — Frog",
        (None, "Frog"): "Frog",
        (None, " "): None,
    }
    names = make_df("a string, b string", list(expected))
    actual = names.select(display.display_name(names.a, names.b)).collect()
    assert [row[0] for row in actual] == list(expected.values())

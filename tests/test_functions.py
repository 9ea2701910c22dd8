"""Test column expressions on edge cases."""

import math
from datetime import date

from pyspark.sql import functions as F

from marquee.functions import dates, numbers, text
from tests import awkward
from tests.support import create_df


def assert_function_outputs(spark, function, dtype, cases):
    input_df = create_df(spark, f"x {dtype}", [(value,) for value in cases])
    assert [row[0] for row in input_df.select(function(F.col("x"))).collect()] == list(
        cases.values()
    )


def test_name_hash(spark):
    known_hashes = {
        "alice": 92903040,
        "polygenelubricants": -(2**31),
        "Aa": 2112,
        "BB": 2112,
        "": 0,
        None: None,
    }
    assert_function_outputs(
        spark,
        text.name_hash,
        "string",
        known_hashes | {name: awkward.name_hash(name) for name in ("🍿é", "x" * 500)},
    )


def test_comma_separated(spark):
    cases = {
        "a, b": ["a", " b"],
        ",a,,b,,": ["", "a", "", "b"],
        ",": [],
        "": [""],
        None: None,
    }
    assert_function_outputs(spark, text.comma_separated, "string", cases)


def test_search_and_genre_terms(spark):
    assert_function_outputs(
        spark,
        text.search_terms,
        "string",
        {"Sci-Fi CAFÉ's 電影 ½🍿": ["sci", "fi", "café", "s", "電影", "½"]},
    )
    assert_function_outputs(
        spark,
        text.genre_terms,
        "string",
        {"|Sci-Fi|| Film\tNoir": ["sci-fi", "film", "noir"], "": []},
    )


def test_trim_padding(spark):
    assert_function_outputs(
        spark,
        text.trim_padding,
        "string",
        {"\x00\t a b \r": "a b", "\xa0a\x7f": "\xa0a\x7f"},
    )


def test_is_finite(spark):
    assert_function_outputs(
        spark,
        numbers.is_finite,
        "double",
        {-1e308: True, math.nan: False, -math.inf: False, None: None},
    )


def test_yearmonth_respects_time_zone(spark):
    assert_function_outputs(
        spark,
        dates.yearmonth,
        "bigint",
        {1580515199: 202001, 1580515200: 202002, 0: 197001, -1: 196912},
    )
    shanghai_cases = {1580486399: 202001, 1580486400: 202002}
    assert_function_outputs(
        spark, lambda ts: dates.yearmonth(ts, "Asia/Shanghai"), "bigint", shanghai_cases
    )


def test_written_date(spark):
    valid_cases = {
        "May 4, 2011": date(2011, 5, 4),
        "FEBRUARY 29, 2024": date(2024, 2, 29),
    }
    invalid_inputs = ["February 30, 2025", "Sept. 3, 1990", "Sep 3, 1990", "2025-04-12"]
    invalid_inputs += ["May 4, 2011\n", "May 4,2011", "", None]
    assert_function_outputs(
        spark, dates.written_date, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )

"""Tests for column expressions, using explicit cases and property-based comparisons against Python."""

import base64
import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, reverse, transform

from tests.samples import create_df
from tillbook.functions import amounts, dates
from tillbook.functions.encodings import urlsafe_base64_bytes, utf8_text
from tillbook.functions.html_text import html_text
from tillbook.functions.text import WHITE_SPACE, field, strip
from tillbook.reports.fiscal_audits import profile_amount_ranges
from tillbook.sources.csv_files import split_csv_records, split_csv_fields

few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def large_lists(elements):
    return st.lists(elements, min_size=100, max_size=200)


def evaluate_expression(spark, expression, values, kind="string"):
    df = create_df(spark, f"value {kind}", [{"value": value} for value in values])
    return df.select(expression(col("value"))).toArrow().column(0).to_pylist()


def check(spark, expression, cases, kind="string"):
    assert (
        dict(
            zip(cases, evaluate_expression(spark, expression, cases, kind), strict=True)
        )
        == cases
    )


def test_strip_removes_all_unicode_whitespace(spark):
    check(
        spark,
        strip,
        {f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b", "\ufeffa": "\ufeffa", None: None},
    )


def test_field_is_null_when_missing_or_blank(spark):
    check(
        spark,
        lambda text: field(text, "A:(.*)"),
        {"A: x\r\nA: y": "x", "A: \r": None, "B": None},
    )


def test_number_parsers_accept_only_plain_notation(spark):
    invalid_cases = dict.fromkeys(
        ["1d", "1e3", "NaN", "Infinity", "", "-", "1.2.3", "1\n", "١", None]
    )
    check(
        spark,
        amounts.plain_number,
        {"12": 12.0, "-3.50": -3.5, ".5": 0.5} | invalid_cases,
    )
    check(spark, amounts.whole_number, {"007": 7, "7.0": None, "9" * 19: None})


@pytest.mark.parametrize(
    "read", [amounts.comma_amount, amounts.whole_number, dates.parse_local_time]
)
def test_parser_input_is_evaluated_once_inside_array_transform(spark, read):
    df = spark.range(1).selectExpr("array(string(id)) AS texts")
    parsed_df = df.select(
        transform("texts", lambda text: read(reverse(text))).alias("values")
    )
    assert (
        parsed_df._jdf.queryExecution().optimizedPlan().toString().count("reverse(")
        == 1
    )


def test_cents_rounds_decimal_representation_half_up(spark):
    cases = {1.005: Decimal("1.01"), -2.675: Decimal("-2.68"), 1e30: None}
    check(spark, amounts.cents, cases, "double")


def test_amount_text_has_no_exponent(spark):
    cases = {1e7: "10000000.0", 12345678.5: "12345678.5", 1e-5: "0.00001", None: "None"}
    check(spark, amounts.amount_text, cases, "double")


@few_large_examples
@given(large_lists(st.integers(-(10**14), 10**14)))
def test_amount_parsing_and_formatting_match_python(spark, amounts_in_cents):
    values = [Decimal(cents) / 100 for cents in amounts_in_cents]
    formatted = [
        f"{value:,.2f}".translate(str.maketrans(",.", ".,")) for value in values
    ]
    actual = evaluate_expression(
        spark, lambda text: amounts.amount_text(amounts.comma_amount(text)), formatted
    )
    assert actual == [repr(float(value)) for value in values]


@few_large_examples
@given(large_lists(st.dates(min_value=date(1000, 1, 1))))
def test_formatted_dates_round_trip(spark, days):
    texts = [f"{day.day}/{day.month}/{day.year}" for day in days]
    assert (
        evaluate_expression(
            spark, lambda text: dates.parse_date(text, dates.DAY_FIRST_SLASHES), texts
        )
        == days
    )


def test_invalid_dates_are_null(spark):
    cases = dict.fromkeys(
        ["31/2/2026", "29/2/2100", "1/1/0000", "001/1/2026", "1/1/26", "1/1/2026 x"]
    )
    check(spark, lambda text: dates.parse_date(text, dates.DAY_FIRST_SLASHES), cases)


@few_large_examples
@given(large_lists(st.binary(max_size=12)))
def test_base64_round_trips_and_utf8_decoding_matches_python(spark, contents):
    padded = [base64.urlsafe_b64encode(content).decode() for content in contents]
    assert (
        evaluate_expression(
            spark, urlsafe_base64_bytes, padded + [p.rstrip("=") for p in padded]
        )
        == contents * 2
    )
    assert evaluate_expression(spark, utf8_text, contents, "binary") == [
        c.decode(errors="replace") for c in contents
    ]


def test_malformed_base64_is_null(spark):
    check(
        spark,
        urlsafe_base64_bytes,
        dict.fromkeys(["a", "ab+/", "ab=c", "abc==", "abcd\n", "="]),
    )


@few_large_examples
@given(
    large_lists(
        st.lists(
            st.sampled_from(["a", "ñ", " ", ",", '"', '""', "\n", "\r\n"]), max_size=14
        )
    )
)
def test_csv_splitting_matches_python_csv_reader(spark, token_lists):
    texts = ["".join(tokens) for tokens in token_lists]

    def parse_csv(content):
        return transform(
            split_csv_records(content), lambda record: split_csv_fields(record)
        )

    expected = [list(csv.reader(io.StringIO(text, newline=""))) for text in texts]
    assert (
        evaluate_expression(
            spark, parse_csv, [text.encode("latin-1") for text in texts], "binary"
        )
        == expected
    )


@pytest.mark.parametrize("unit", ['a""', "a,", "\r\n"])
def test_large_quoted_field_does_not_overflow_the_stack(spark, unit):
    content = f'"{unit * 200_000}",b'.encode()
    fields = evaluate_expression(
        spark,
        lambda file: split_csv_fields(split_csv_records(file)[0]),
        [content],
        "binary",
    )
    assert fields == [[unit.replace('""', '"') * 200_000, "b"]]


def test_html_keeps_only_text_nodes(spark):
    cases = {
        "<!DOCTYPE html><p>a<b>b</b></p><!-- <p>c</p> -->": "a\nb",
        "<SCRIPT>if (a<b) '</p>'</SCRIPT>x<style>p>b{}</style>": "x",
        "<a title='1>0' href=x>it's</a> 1 < 2": "it's\n 1 < 2",
        "&lt;b&gt;&amp;lt;&#8217;&#xF3;&apos;&nope;": "<b>&lt;’ó'&nope;",
        f"&#{'9' * 5000};&#{'0' * 5000}65;": "\ufffdA",
        "a<br>\n<br>\n<br>b": "a\n\nb",
        "<i>" * 100_000 + "deep": "deep",
    }
    check(spark, html_text, cases)


def test_sum_is_null_on_overflow_and_out_of_range_amount_is_reported(spark):
    groups = {
        "fine": [5.0, None],
        "empty": [None],
        "huge": [1e18, 5.0],
        "piled": [9e17, 9e17],
    }
    rows = [
        {"filename": name, "total": total}
        for name, totals in groups.items()
        for total in totals
    ]
    df = create_df(spark, "filename string, total double", rows)
    sums_df = df.groupBy("filename").agg(amounts.sum_cents("total").alias("total"))
    assert dict(sums_df.collect()) == {
        "fine": 5,
        "empty": 0,
        "huge": None,
        "piled": None,
    }
    assert sums_df.agg(amounts.sum_subtotals("total")).first()[0] is None
    assert profile_amount_ranges({"sales": df}).collect() == [
        ("sales", "total", 5, 5.0, 1e18, 1, "huge")
    ]

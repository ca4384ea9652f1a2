"""Tests on very long synthetic inputs, where a poorly written regex would take minutes or overflow the stack."""

import pytest

from tests.compare import collect_rows
from tests.samples import DAY_CLOSE_TEXT, create_df
from tillbook.extract.day_closes import parse_day_closes
from tillbook.extract.json_statements import parse_json_statements
from tillbook.sources.json_lines import validate_json_lines

LARGE_FILLER_TEXTS = [
    unit * (500_000 // len(unit))
    for unit in ["x", "x ", " ", "\n", " \r\n", "9", "x\n"]
]


@pytest.fixture
def padded(spark):
    def create_padded_df(prefix, suffix):
        contents = [
            f"{prefix}\n{filler}.\n{suffix}".encode() for filler in LARGE_FILLER_TEXTS
        ]
        return create_df(
            spark, "content binary", [{"content": content} for content in contents]
        )

    return create_padded_df


def values(df, column):
    return [row[column] for row in collect_rows(df.select(column))]


def test_day_close_supports_any_number_of_tenders(spark):
    lines = "".join(f"T{n % 50_000} (#{n}) Bs 1,00\n" for n in range(60_000))
    files_df = create_df(
        spark, "content binary", [{"content": (lines + DAY_CLOSE_TEXT).encode()}]
    )
    (tenders,) = values(parse_day_closes(files_df), "tenders")
    expected = {f"T{n % 50_000}": n for n in range(60_000)}
    assert [(tender["medio"], tender["n_payments"]) for tender in tenders[:-2]] == list(
        expected.items()
    )


def test_long_json_is_fully_parsed_or_flagged_as_malformed_when_truncated(spark):
    escaped_quotes = '\\"' * 500_000
    lines = [
        {"line": f'{{"a": "{escaped_quotes}"}}'},
        {"line": f'{{"a": "{escaped_quotes}\\'},
    ]
    complete_row, truncated_row = collect_rows(
        validate_json_lines(create_df(spark, "line string", lines), "a string")
    )
    assert complete_row["a"] == '"' * 500_000 and truncated_row["malformed"]

    statement = "[" + ",".join(['{"0": "9", "8": "1,00 Bs"}'] * 40_000) + ', {"0": 7}]'
    parsed_df = parse_json_statements(
        create_df(spark, "content binary", [{"content": statement.encode()}]), True
    )
    assert values(parsed_df, "afiliado") == ["9"] * 40_000 + ["7"]

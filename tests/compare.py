"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb


def collect_rows(df):
    return df.toArrow().to_pylist()


def _normalize_value(value):
    return f"{value + 0.0:.13g}" if isinstance(value, float) else value


def assert_rows_equal(df, expected, presence_only_columns=()):
    """Assert that ``df`` has exactly the expected rows. ``presence_only_columns`` need only be truthy."""
    actual, expected = collect_rows(df), list(expected)
    columns = [name for name in df.columns if name not in presence_only_columns]
    assert all(sorted(row) == sorted(columns) for row in expected)
    assert all(row[name] for row in actual for name in presence_only_columns)
    actual_counts, expected_counts = (
        Counter(tuple(_normalize_value(row[name]) for name in columns) for row in rows)
        for rows in (actual, expected)
    )
    unexpected, missing = (
        sorted(map(repr, rows))[:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not unexpected and not missing
    ), f"{columns}\nsurplus: {unexpected}\nmissing: {missing}"


def run_duckdb_query(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]

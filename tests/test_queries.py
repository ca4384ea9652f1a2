"""Test each exact query against its reference SQL or brute-force version, on samples with edge cases."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from tests.compare import assert_rows_equal, run_duckdb_query
from tillbook import queries
from tillbook.queries.catalog import QUERIES

SQL_FILES = {
    file.stem: file for file in sorted(Path(queries.__path__[0]).glob("*.sql"))
}

# Columns whose values are run-specific or implementation-defined.
_NON_COMPARED_COLUMNS = ("processed_at", "reason", "error", "id", "line")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query, keyed by name. Small jobs mostly wait, so several run concurrently."""
    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(QUERIES[name], spark, data_dir) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_FILES)
def test_query_matches_reference_sql(name, results, data_dir):
    expected = run_duckdb_query(SQL_FILES[name].read_text(encoding="utf-8"), data_dir)
    assert expected
    assert_rows_equal(results[name].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.endswith("_restart")]
)
def test_restart_query_leaves_uncommitted_batch(name, results):
    """A batch that was written but never committed confirms that the job was interrupted."""
    data_file = Path(results[name].result().inputFiles()[0].removeprefix("file://"))
    root = next(
        parent for parent in data_file.parents if (parent / "_commits").is_dir()
    )
    commit_log = "".join(commit.read_text() for commit in root.glob("_commits/*.json"))
    assert any(
        batch.name.removeprefix("batch=") not in commit_log
        for batch in root.glob("*/batch=*")
    )


@pytest.mark.parametrize("name", ["mail_to_warehouse", "mail_to_warehouse_all_formats"])
def test_file_lineage_does_not_scan_landed_files(name, results):
    assert not any(
        "/landed_files/" in file for file in results[name].result().inputFiles()
    )

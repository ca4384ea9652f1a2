"""Tests for incremental loads from a lake table. All files and names are synthetic."""

import json
from dataclasses import replace

import pytest

from tests.probes import count_spark_jobs, corrupt_parquet_files, corrupt_row_groups
from tests.samples import create_df, make_lake_object, make_receipt
from tillbook import cli, feeds
from tillbook.plans import name_index
from tillbook.plans.drills import run_until_crash
from tillbook.plans.lake_arrivals import process_arrivals
from tillbook.plans.maintenance import divide_lake
from tillbook.tables import CREDIT_NOTES, DIVIDED_LAKE, FILE_LOG, INVOICES, LANDED_FILES

CREDIT_NOTE = make_receipt("9", kind="NOTA DE CREDITO")


def objects(spark, files):
    return create_df(
        spark, "lake_objects", [make_lake_object(*file) for file in files.items()]
    )


def counters_by_feed(report):
    """Return ``archivos, skipped, errores`` for each feed with at least one non-zero counter."""
    counts = {
        row.feed: (row.archivos, row.skipped, row.errores)
        for row in report.counters.collect()
    }
    return {
        feed: feed_counts for feed, feed_counts in counts.items() if any(feed_counts)
    }


def document_numbers(warehouse, table=INVOICES):
    return "".join(sorted(row.num_documento for row in warehouse.read(table).collect()))


def test_incremental_run_skips_loaded_names_without_reading_old_files_or_indexed_logs(
    spark, warehouse, tmp_path
):
    create_df(
        spark, "load_ledger", [{"feed": "facturas", "filename": "FAC0.txt"}]
    ).write.parquet(str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))

    def append_and_process(files):
        warehouse.append(LANDED_FILES, objects(spark, files))
        return counters_by_feed(process_arrivals(LANDED_FILES, warehouse, ledger_df))

    initial_files = {
        "A/FAC0.txt": make_receipt("0"),
        "A/FAC1.txt": make_receipt("1"),
        "A/liquidacion.xlsx": "no workbook",
        "notes": "",
    }
    assert append_and_process(initial_files) == {
        "facturas": (1, 1, 0),
        "ubii": (0, 0, 1),
    }
    name_index.refresh_name_index(warehouse)
    for folder in (
        warehouse.root / LANDED_FILES.name,
        warehouse.root / FILE_LOG.name,
        tmp_path / "ledger",
    ):
        corrupt_parquet_files(folder)
    assert append_and_process(
        {f"B/FAC{number}.txt": make_receipt(number) for number in "012"}
    ) == {"facturas": (1, 2, 0)}
    assert document_numbers(warehouse) == "12"
    assert (
        count_spark_jobs(
            spark, lambda: process_arrivals(LANDED_FILES, warehouse, ledger_df)
        )
        == 1
    )


def test_only_failed_feed_reprocesses_its_files(spark, warehouse):
    def failing_parse(files_df):
        raise OSError("out of service")

    divide_lake(
        objects(
            spark, {"A/FAC1.txt": make_receipt("1"), "A/2026/03/01/NC.txt": CREDIT_NOTE}
        ),
        warehouse,
    )
    feeds_with_failure = [
        feeds.INVOICES,
        replace(feeds.CREDIT_NOTES, parse=failing_parse),
    ]
    assert (
        process_arrivals(DIVIDED_LAKE, warehouse, feeds=feeds_with_failure).status
        == "PARCIAL"
    )
    divide_lake(objects(spark, {"A/FAC2.txt": make_receipt("2")}), warehouse)
    warehouse.compact(DIVIDED_LAKE)
    assert counters_by_feed(process_arrivals(DIVIDED_LAKE, warehouse)) == {
        "facturas": (1, 0, 0),
        "nc": (1, 0, 0),
    }
    assert (document_numbers(warehouse), document_numbers(warehouse, CREDIT_NOTES)) == (
        "12",
        "9",
    )


def test_cli_resumes_run_after_crash_between_tables(spark, warehouse, tmp_path, capsys):
    warehouse.append(
        LANDED_FILES,
        objects(spark, {"A/FAC1.txt": make_receipt("1"), "A/NC.txt": CREDIT_NOTE}),
    )
    assert run_until_crash(
        lambda crashing_warehouse: process_arrivals(LANDED_FILES, crashing_warehouse),
        warehouse,
        {INVOICES, CREDIT_NOTES}.issubset,
    )
    assert (
        cli.main(
            ["arrivals", "--data", str(tmp_path), "--warehouse", warehouse.root.path]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["status"] == "OK"
    assert (document_numbers(warehouse), document_numbers(warehouse, CREDIT_NOTES)) == (
        "1",
        "9",
    )


@pytest.mark.parametrize("arrow_reaches_it", [True, False])
def test_point_lookup_finds_loaded_names_in_large_index(
    spark, warehouse, monkeypatch, arrow_reaches_it
):
    ledger_df = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 'facturas', 'nc') AS feed", "'A/' || id AS filename"
    )
    index = name_index.refresh_name_index(
        warehouse, ledger_df.union(spark.sql("VALUES ('nc', NULL), (NULL, '8')"))
    )
    lookup_keys = [
        ("facturas", "8"),
        ("facturas", "8"),
        ("nc", "8"),
        ("nc", "150001"),
        ("nc", "absent"),
    ]
    if arrow_reaches_it:
        assert (
            corrupt_row_groups(index.folder, "basename", {"8", "150001"})
            <= 2 * index.table.rows_per_group
        )
    else:
        monkeypatch.setattr(name_index, "can_open", lambda uri: False)
    matched_df = name_index.find_loaded_names(
        spark.createDataFrame(lookup_keys, ["feed", "basename"]),
        index,
        feeds.LAKE_FEEDS,
    )
    assert sorted(map(tuple, matched_df.collect())) == [
        ("facturas", "8"),
        ("nc", "150001"),
    ]

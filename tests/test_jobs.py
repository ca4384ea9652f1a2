"""Tests for idempotency, crash recovery and error handling in the load jobs, using small synthetic inputs."""

import json
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.compare import assert_rows_equal, collect_rows
from tests.samples import (
    create_df,
    make_lake_object,
    make_message_with_attachments,
    make_mailbox,
    make_receipt,
)
from tillbook import cli, feeds, tables
from tillbook.plans import merges, staged_loads
from tillbook.plans.drills import run_until_crash
from tillbook.plans.maintenance import replay_journals
from tillbook.plans.process_lake import process_lake
from tillbook.plans.sync_mail import FeedSelection, sync_mail
from tillbook.sources.inputs import read_input

INVOICE = make_receipt("1", "TOTAL Bs 1,00")
NOTE = make_receipt("2", kind="NOTA DE CREDITO")


def create_lake_df(spark, files):
    return create_df(
        spark, "lake_objects", [make_lake_object(*file) for file in files.items()]
    )


def sum_counter(report, name):
    return sum(row[name] for row in collect_rows(report.counters))


def sizes(warehouse, *target_tables):
    return tuple(warehouse.read(table).count() for table in target_tables)


def count_commits(warehouse):
    return warehouse.commit_no()


def test_unknown_feeds_are_rejected_before_any_write(spark, warehouse):
    with pytest.raises(ValueError, match="platco"):
        process_lake(create_lake_df(spark, {}), warehouse, tipo="Platco")
    with pytest.raises(ValueError, match="zelle"):
        sync_mail(make_mailbox(spark), warehouse, ["Z", "zelle"])
    assert not warehouse.root.exists()


def test_failed_table_does_not_block_others_and_loads_on_rerun(spark, warehouse):
    lake_df = create_lake_df(
        spark,
        {"A/FAC.txt": INVOICE + make_receipt("x"), "A/NC.txt": NOTE, "A/x.json": "{}"},
    )

    def failing_parse(files_df):
        return feeds.CREDIT_NOTES.parse(files_df).withColumn(
            "total", raise_error("disk full")
        )

    feeds_with_failure = [
        feeds.INVOICES,
        replace(feeds.CREDIT_NOTES, parse=failing_parse),
        feeds.JSON_STATEMENTS,
    ]
    report = process_lake(lake_df, warehouse, feeds=feeds_with_failure)
    errors = dict(map(tuple, report.errors.collect()))
    assert report.status == "PARCIAL" and "disk full" in errors.pop("nc")
    assert errors == {"A/x.json": "not an array of objects"}
    assert sizes(warehouse, tables.INVOICES, tables.CREDIT_NOTES, tables.REJECTS) == (
        1,
        0,
        2,
    )

    rerun_report = process_lake(lake_df, warehouse)
    assert (
        sum_counter(rerun_report, "cargados"),
        sum_counter(rerun_report, "skipped"),
    ) == (1, 1)
    assert sizes(warehouse, tables.INVOICES, tables.CREDIT_NOTES, tables.REJECTS) == (
        1,
        1,
        2,
    )


def test_lake_load_crash_between_tables_exposes_only_complete_batches_and_resumes(
    spark, warehouse
):
    job = partial(
        process_lake,
        create_lake_df(spark, {"A/FAC.txt": INVOICE * 2, "A/NC.txt": NOTE * 2}),
    )
    target_tables = {tables.INVOICES, tables.CREDIT_NOTES}
    assert run_until_crash(job, warehouse, target_tables.issubset)
    assert sorted(sizes(warehouse, *target_tables)) == [0, 2]
    assert all(
        list(Path(warehouse.root.path, table.name).rglob("*.parquet"))
        for table in target_tables
    )
    assert [sum_counter(job(warehouse), "cargados") for _ in range(2)] == [2, 0]
    assert sizes(warehouse, *target_tables) == (2, 2)


def test_task_retries_do_not_affect_results(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    lake_df = create_lake_df(
        spark, {f"A/FAC{n}.txt": INVOICE * 2 for n in range(4)}
    ).coalesce(2)
    report = process_lake(
        lake_df.mapInArrow(fail_on_first_attempt, lake_df.schema), warehouse
    )
    assert (
        report.status,
        sum_counter(report, "archivos"),
        sum_counter(report, "cargados"),
    ) == ("OK", 4, 8)
    assert sizes(warehouse, tables.INVOICES, tables.FILE_LOG) == (8, 4)


def test_reused_filename_loads_only_when_deduplicating_by_content(spark, warehouse):
    sync_mail(
        make_mailbox(spark, make_message_with_attachments("m", [("FAC.txt", INVOICE)])),
        warehouse,
        ["FACTURAS"],
    )
    lake_df = create_lake_df(
        spark, {"A/1/FAC.txt": make_receipt("5"), "A/2/FAC.txt": make_receipt("5")}
    )
    assert sum_counter(process_lake(lake_df, warehouse), "skipped") == 2
    assert [
        sum_counter(process_lake(lake_df, warehouse, by_content=True), "cargados")
        for _ in range(2)
    ] == [1, 0]


def test_sync_crash_before_marking_messages_does_not_lose_or_duplicate_rows(
    spark, warehouse
):
    mailbox = make_mailbox(
        spark,
        make_message_with_attachments("m", [("FAC.txt", INVOICE), ("NC.txt", NOTE)]),
    )
    target_tables = tables.INVOICES, tables.CREDIT_NOTES, tables.MAIL_MARKS
    assert run_until_crash(
        partial(sync_mail, mailbox), warehouse, {tables.MAIL_MARKS}.issubset
    )
    assert sizes(warehouse, *target_tables) == (1, 0, 0)
    sync_mail(mailbox, warehouse, ["nc"])
    assert sizes(warehouse, *target_tables) == (1, 0, 1)

    loaded_counts = [
        sum_counter(
            sync_mail(mailbox, warehouse, take=FeedSelection.LATER_FEEDS), "cargados"
        )
        for _ in range(2)
    ]
    assert loaded_counts == [1, 0] and sizes(warehouse, *target_tables) == (1, 1, 2)


def test_message_with_missing_attachment_syncs_once_it_is_available(spark, warehouse):
    first_report = sync_mail(
        make_mailbox(spark, make_message_with_attachments("m", [("FAC.txt", None)])),
        warehouse,
    )
    assert_rows_equal(
        first_report.errors, [{"source": "m: FAC.txt", "error": "missing data"}]
    )
    second_report = sync_mail(
        make_mailbox(spark, make_message_with_attachments("m", [("FAC.txt", INVOICE)])),
        warehouse,
    )
    assert (
        first_report.status,
        second_report.status,
        sum_counter(second_report, "cargados"),
    ) == ("PARCIAL", "OK", 1)


def test_each_staged_batch_reports_row_count_or_first_error(spark, warehouse):
    batches = {1: ["{}", "{}"], 2: ["{}", '{"total": "x"}', "["], 3: [" "]}
    rows = [
        {"batch_id": batch_id, "line_no": n, "line": line}
        for batch_id, lines in batches.items()
        for n, line in enumerate(lines, start=1)
    ]
    assert (
        staged_loads.conform_and_append(
            create_df(spark, "staged_lines", rows), warehouse
        )
        == 2
    )
    report = sorted(map(tuple, warehouse.read(tables.STAGED_BATCHES).collect()))
    assert report == [(1, 2, None), (2, 0, "line 2: bad value for total"), (3, 0, None)]
    assert staged_loads.validate_and_append(
        create_df(spark, "staged_lines", rows), warehouse
    ) == (3, 2)
    rejected_rows = collect_rows(warehouse.read(tables.REFUSED_LINES))
    assert sorted(row["line"] for row in rejected_rows) == sorted(batches[2][1:])


def test_fiscal_table_rewrite_accounts_for_every_row(spark, warehouse, data_dir):
    history_df = read_input(spark, data_dir, "fiscal_history")
    for _ in range(2):
        merges.rewrite_fiscal_table(history_df, warehouse)
    total_copies = (
        warehouse.read(tables.FISCAL_DOCUMENTS).agg(F.sum("copies")).first()[0]
    )
    assert (
        total_copies + warehouse.read(tables.DOCUMENTS_WITHOUT_SERIAL).count()
        == history_df.count()
    )


def test_cli_loads_directory_tree(spark, tmp_path, capsys):
    day_dir = tmp_path / "tree" / "NORTE" / "2026" / "03" / "29"
    day_dir.mkdir(parents=True)
    (day_dir / "FAC.txt").write_text(INVOICE)
    (day_dir / "odd.json").write_text("{}")
    command = f"process --data {tmp_path} --warehouse {tmp_path}/out --tree {tmp_path}/tree".split()

    assert cli.main([*command, "--tipo", "FACT", "--fecha", "2026/03/29"]) == 0
    assert (
        sum(row["cargados"] for row in json.loads(capsys.readouterr().out)["counters"])
        == 1
    )
    with pytest.raises(SystemExit):
        cli.main([*command, "--tipo", "unknown"])
    assert cli.main(command) == cli.EXIT_PARTIAL
    assert (
        json.loads(capsys.readouterr().out)["errores"][0]["source"]
        == "NORTE/2026/03/29/odd.json"
    )


def run_command(capsys, data_dir, *args):
    exit_code = cli.main(
        [*args, "--data", str(data_dir), "--warehouse", str(data_dir / "out")]
    )
    return exit_code, json.loads(capsys.readouterr().out)


def test_cli_lists_every_failed_file(spark, tmp_path, capsys):
    create_lake_df(spark, {f"A/{n:03d}.json": "{}" for n in range(150)}).write.parquet(
        f"{tmp_path}/lake_objects.parquet"
    )
    _, report = run_command(capsys, tmp_path, "process")
    assert [error["source"] for error in report["errores"]] == [
        f"A/{n:03d}.json" for n in range(150)
    ]


def test_recover_command_is_idempotent(spark, tmp_path, capsys):
    archive_df = create_lake_df(
        spark, {"old.txt": "FACTURA: 7\nFECHA: 01-02-2020\nSERIAL: ODD1\n"}
    )
    archive_df.write.parquet(f"{tmp_path}/archive_objects.parquet")
    reports = [run_command(capsys, tmp_path, "recover")[1] for _ in range(2)]
    assert reports == [
        {"status": "OK", "inserted": 1},
        {"status": "OK", "inserted": 0, "present": 1},
    ]


def test_process_loads_attachments_ingested_into_directory_tree(
    spark, tmp_path, capsys
):
    day_dir = tmp_path / "tree" / "Odd" / "2026" / "03" / "29"
    day_dir.mkdir(parents=True)
    (day_dir / "FAC1.txt").write_text(INVOICE)
    attachments = [
        ("FAC1.txt", "other bytes"),
        ("FAC2.txt", make_receipt("2") * 2),
        ("../FAC3.txt", INVOICE),
    ]
    mailbox = make_mailbox(spark, make_message_with_attachments("m", attachments))
    for name in ("mail_messages", "mail_attachments", "mail_labels", "branches"):
        getattr(mailbox, name.removeprefix("mail_")).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    for expected_uploaded, expected_loaded in [(1, 3), (0, 0)]:
        _, ingest_report = run_command(
            capsys, tmp_path, "ingest", "--tree", str(tmp_path / "tree")
        )
        _, process_report = run_command(
            capsys, tmp_path, "process", "--tree", str(tmp_path / "tree")
        )
        assert ingest_report["counters"][0]["archivos_subidos"] == expected_uploaded
        assert [error["error"] for error in ingest_report["errores"]] == [
            "not a valid file name"
        ]
        assert (
            sum(row["cargados"] for row in process_report["counters"])
            == expected_loaded
        )
    stored_files = {
        file: file.read_text()
        for file in (tmp_path / "tree").rglob("*")
        if file.is_file()
    }
    assert stored_files == {
        day_dir / "FAC1.txt": INVOICE,
        day_dir / "FAC2.txt": make_receipt("2") * 2,
    }


def test_daily_loads_deduplicate_by_content_across_days(spark, warehouse):
    days = ["2026/03/01", "2026/03/02", "2026/03/03"]
    lake_df = create_lake_df(
        spark,
        {
            f"A/{day}/FAC.txt": make_receipt(number)
            for day, number in zip(days, "556", strict=True)
        },
    )
    reports = [
        process_lake(lake_df, warehouse, fecha=day, by_content=True) for day in days
    ]
    assert [sum_counter(report, "cargados") for report in reports] == [1, 0, 1]


def create_table_with_corrupt_column(spark, folder, table, column, old_rows, new_rows):
    """Create a two-file Parquet table with ``column`` corrupted in the first file, so reading that column fails."""
    folder.mkdir()
    for name, data in {"old": old_rows, "new": new_rows}.items():
        pq.write_table(
            create_df(spark, table, data).toArrow(), folder / name, use_dictionary=False
        )
    row_group = pq.read_metadata(folder / "old").row_group(0)
    chunk = next(
        c
        for c in map(row_group.column, range(row_group.num_columns))
        if c.path_in_schema.startswith(column)
    )
    with open(folder / "old", "r+b") as file:
        file.seek(chunk.data_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)
    data = spark.read.parquet(str(folder))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        data.collect()
    return data


def test_replay_replaces_only_replayed_journal_rows_and_is_idempotent(spark, warehouse):
    lake_df = create_lake_df(
        spark,
        {
            "A/FAC.txt": make_receipt("1", "VALE Bs 5,00"),
            "A/NC.txt": "no receipt any more",
        },
    )
    process_lake(create_lake_df(spark, {"B/FAC9.txt": INVOICE}), warehouse)
    (unaffected_batch,) = warehouse.snapshot(tables.INVOICES).live
    process_lake(
        create_lake_df(
            spark, {"A/FAC.txt": INVOICE * 2, "A/FAC2.txt": INVOICE, "A/NC.txt": NOTE}
        ),
        warehouse,
    )
    job = partial(replay_journals, lake_df, tenders=["VALE"])
    assert run_until_crash(job, warehouse, {tables.INVOICES}.issubset)
    assert sizes(warehouse, tables.INVOICES, tables.CREDIT_NOTES) == (4, 1)
    assert [job(warehouse), job(warehouse)] == [1, 1]
    assert sizes(warehouse, tables.INVOICES, tables.CREDIT_NOTES) == (3, 0)
    assert (
        warehouse.read(tables.INVOICES).filter("medios_pago LIKE '%VALE%'").count() == 1
    )
    assert unaffected_batch in warehouse.snapshot(tables.INVOICES).live


def test_replay_replaces_journal_rejects_and_file_log_entries(spark, warehouse):
    initial_files = {
        "A/FAC1.txt": make_receipt("x") + INVOICE,
        "A/FAC2.txt": make_receipt("x"),
        "A/FAC3.txt": INVOICE,
    }
    process_lake(create_lake_df(spark, initial_files), warehouse)
    replay_journals(
        create_lake_df(
            spark, {"A/FAC1.txt": INVOICE, "A/FAC3.txt": INVOICE + make_receipt("y")}
        ),
        warehouse,
    )
    rejects = warehouse.read(tables.REJECTS).select("filename", "item_no").collect()
    assert sorted(map(tuple, rejects)) == [("A/FAC2.txt", 1), ("A/FAC3.txt", 2)]
    assert sorted(
        row["filename"] for row in collect_rows(warehouse.read(tables.FILE_LOG))
    ) == list(initial_files)


def test_all_command_shares_load_state_across_routes_and_reports_each(
    spark, tmp_path, capsys
):
    mailbox = make_mailbox(
        spark,
        make_message_with_attachments("m1", [("FAC1.txt", INVOICE)]),
        make_message_with_attachments("m2", [("a.txt", "")]),
    )
    for name in ("mail_messages", "mail_attachments", "mail_labels", "branches"):
        getattr(mailbox, name.removeprefix("mail_")).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    create_lake_df(spark, {"A/FAC1.txt": INVOICE}).write.parquet(
        f"{tmp_path}/lake_objects.parquet"
    )
    exit_code, report = run_command(capsys, tmp_path, "all")
    counter_by_route = {
        "sync": "cargados",
        "ingest": "archivos_subidos",
        "process": "skipped",
    }
    assert [
        sum(row[name] for row in report[route]["counters"])
        for route, name in counter_by_route.items()
    ] == [1, 1, 1]
    assert (exit_code, report["status"]) == (0, "OK")


def test_json_lines_with_unmatched_closing_bracket_are_malformed(spark, warehouse):
    lines = [
        '{"total": 1},{"total": 2}]',
        '{"total": 1},null] junk',
        '{"total": 1},{"": ""}]',
        '{"total": 1e999}',
    ]
    rows = [{"batch_id": n, "line_no": 1, "line": line} for n, line in enumerate(lines)]
    assert (
        staged_loads.conform_and_append(
            create_df(spark, "staged_lines", rows), warehouse
        )
        == 0
    )
    assert staged_loads.validate_and_append(
        create_df(spark, "staged_lines", rows), warehouse
    ) == (0, 4)
    outcomes = collect_rows(
        staged_loads.read_line_outcomes(warehouse).orderBy("batch_id")
    )
    assert [row["outcome"] for row in outcomes] == ["malformed"] * 3 + ["bad_value"]


@pytest.mark.parametrize("by_mail", [False, True])
def test_statement_must_be_single_array_and_rejects_preserve_raw_text(
    spark, warehouse, by_mail
):
    invalid_record = '{ "0":"a", "2":"x",\n "note": {"keep": ["me}", 1e2, {}]}, "8":1.50, "\\u00f1": "\\"" }'
    statements = {
        "two.json": '[{"0":"a"}],[{"0":"b"}]]',
        "rows.json": f' [{{"0": "b"}} ,\n{invalid_record}, {{}}] ',
    }
    if by_mail:
        sync_mail(
            make_mailbox(
                spark, make_message_with_attachments("m", list(statements.items()))
            ),
            warehouse,
        )
    else:
        process_lake(create_lake_df(spark, statements), warehouse)
    assert [
        row["afiliado"]
        for row in collect_rows(warehouse.read(tables.CREDICARD_TRANSACTIONS))
    ] == ["b"]
    rejects_df = warehouse.read(tables.REJECTS).select("filename", "item_no", "raw")
    assert sorted(map(tuple, rejects_df.collect())) == [
        ("rows.json", 2, invalid_record),
        ("two.json", 0, None),
    ]

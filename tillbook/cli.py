"""Command-line interface: run a job and print its report as JSON."""

import argparse
import json
import logging
import sys
from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame

from tillbook import feeds, tables
from tillbook.extract.tenders import KNOWN_TENDERS
from tillbook.mail.attachments import ALL_EXTENSIONS
from tillbook.mail.mailbox import Mailbox
from tillbook.plans.all_routes import run_all_routes
from tillbook.plans.ingest_mail import ingest_mail, whole_lake
from tillbook.plans.lake_arrivals import process_arrivals
from tillbook.plans.maintenance import compact_table, divide_lake, replay_journals
from tillbook.plans.process_lake import process_lake
from tillbook.plans.recovery import merge_recovered_invoices
from tillbook.plans.runs import RunReport
from tillbook.plans.sync_mail import FeedSelection, sync_mail
from tillbook.queries.catalog import QUERIES
from tillbook.session import build_session
from tillbook.sources.inputs import read_input, read_input_or_empty
from tillbook.sources.lakes import Lake, DirectoryLake
from tillbook.storage.folders import Folder
from tillbook.storage.scratch import scratch_scope
from tillbook.storage.warehouse import Table, Warehouse
from tillbook.streaming.loads import stream_tree

EXIT_PARTIAL = 3

_TABLES_BY_NAME = {
    table.name: table for table in vars(tables).values() if isinstance(table, Table)
}
_LAKE_TABLES = [
    table.name
    for table in (tables.LANDED_FILES, tables.PACKED_LAKE, tables.DIVIDED_LAKE)
]


def _iter_json_chunks(summary: dict) -> Iterator[str]:
    """Yield the summary as JSON chunks. DataFrames of any size are streamed as arrays, one partition at a time."""
    for key_index, (key, value) in enumerate(summary.items()):
        yield f'{", " if key_index else "{"}"{key}": '
        if isinstance(value, DataFrame):
            yield "["
            for row_index, row in enumerate(value.toLocalIterator()):
                yield ", " * bool(row_index) + json.dumps(
                    row.asDict(), ensure_ascii=False
                )
            yield "]"
        elif isinstance(value, dict):
            yield from _iter_json_chunks(value)
        else:
            yield json.dumps(value, ensure_ascii=False)
    yield "}"


def _summarize_report(report: RunReport) -> dict:
    return {
        "run_id": report.run_id,
        "status": report.status,
        "duracion_s": report.duration_s,
        "counters": report.counters.drop(
            "run_id", "status", "duracion_s", "processed_at"
        ),
        "errores": report.errors.orderBy("source"),
    }


def _get_source_lake(options: argparse.Namespace, warehouse: Warehouse) -> Lake:
    spark = warehouse.spark
    if not options.tree:
        return whole_lake(
            read_input_or_empty(spark, options.data, "lake_objects"), warehouse
        )
    if not Folder(spark, options.tree).exists():
        raise FileNotFoundError(options.tree)
    return DirectoryLake(spark, options.tree)


def _run_process(options: argparse.Namespace, warehouse: Warehouse) -> dict:
    spark = warehouse.spark
    lake = _get_source_lake(options, warehouse)
    selected_feeds = feeds.ALL_LAKE_FEEDS if options.all_formats else feeds.LAKE_FEEDS
    if options.divided:
        divide_lake(lake, warehouse)
        lake = warehouse.read(tables.DIVIDED_LAKE)
    report = process_lake(
        lake,
        warehouse,
        read_input_or_empty(spark, options.data, "load_ledger"),
        fecha=options.fecha,
        etiqueta=options.etiqueta,
        tipo=options.tipo,
        by_content=options.by_content,
        feeds=selected_feeds,
    )
    return _summarize_report(report)


def _run_arrivals(options: argparse.Namespace, warehouse: Warehouse) -> dict:
    ledger_df = read_input_or_empty(warehouse.spark, options.data, "load_ledger")
    selected_feeds = feeds.ALL_LAKE_FEEDS if options.all_formats else feeds.LAKE_FEEDS
    return _summarize_report(
        process_arrivals(
            _TABLES_BY_NAME[options.lake], warehouse, ledger_df, feeds=selected_feeds
        )
    )


def _run_watch(options: argparse.Namespace, warehouse: Warehouse) -> dict:
    if options.expire_hours is not None:
        warehouse = Warehouse(
            warehouse.spark,
            options.warehouse,
            expire_after=timedelta(hours=options.expire_hours),
        )
    ledger_df = read_input_or_empty(warehouse.spark, options.data, "load_ledger")
    start_commit = warehouse.commit_no()
    selected_feeds = feeds.ALL_LAKE_FEEDS if options.all_formats else feeds.LAKE_FEEDS
    stream_tree(
        options.tree, warehouse, ledger_df, feeds=selected_feeds, every=options.every
    ).awaitTermination()
    outcome_counts = dict(
        warehouse.read(tables.FILE_LOG, since=start_commit)
        .groupBy("outcome")
        .count()
        .collect()
    )
    return {
        "status": "PARCIAL" if "failed" in outcome_counts else "OK",
        **outcome_counts,
    }


def _load_mailbox(options: argparse.Namespace, warehouse: Warehouse) -> Mailbox:
    mailbox = Mailbox.read(warehouse.spark, options.data)
    return (
        replace(mailbox, bank_senders=options.bank_senders)
        if options.bank_senders
        else mailbox
    )


def _get_target_lake(
    options: argparse.Namespace, warehouse: Warehouse
) -> DataFrame | Lake:
    if options.tree:
        return DirectoryLake(warehouse.spark, options.tree)
    return read_input_or_empty(warehouse.spark, options.data, "lake_objects")


def _run_ingest(options: argparse.Namespace, warehouse: Warehouse) -> dict:
    mailbox = _load_mailbox(options, warehouse)
    if options.all_formats:
        mailbox = replace(mailbox, landed_endings=ALL_EXTENSIONS)
    return _summarize_report(
        ingest_mail(
            mailbox, _get_target_lake(options, warehouse), warehouse, options.etiquetas
        )
    )


def _run_sync(options: argparse.Namespace, warehouse: Warehouse) -> dict:
    mailbox = _load_mailbox(options, warehouse)
    selected_feeds = feeds.ALL_MAIL_FEEDS if options.all_formats else feeds.MAIL_FEEDS
    return _summarize_report(
        sync_mail(
            mailbox,
            warehouse,
            options.modulos,
            take=FeedSelection(options.take),
            feeds=selected_feeds,
        )
    )


def _run_all_routes(options: argparse.Namespace, warehouse: Warehouse) -> dict:
    ledger_df = read_input_or_empty(warehouse.spark, options.data, "load_ledger")
    reports = run_all_routes(
        _load_mailbox(options, warehouse),
        _get_target_lake(options, warehouse),
        warehouse,
        ledger_df,
    )
    status = (
        "OK" if all(report.status == "OK" for report in reports.values()) else "PARCIAL"
    )
    return {
        "status": status,
        **{route: _summarize_report(report) for route, report in reports.items()},
    }


def _run_recover(options: argparse.Namespace, warehouse: Warehouse) -> dict:
    """Backfill invoice headers. The status is PARCIAL if any lack a serial number and need manual review."""
    archive_df = read_input(warehouse.spark, options.data, "archive_objects")
    action_counts = dict(
        merge_recovered_invoices(archive_df, warehouse)
        .groupBy("action")
        .count()
        .collect()
    )
    return {
        "status": "PARCIAL" if "no_serial" in action_counts else "OK",
        "inserted": 0,
        **action_counts,
    }


def _run_replay(options: argparse.Namespace, warehouse: Warehouse) -> dict:
    tenders = (*KNOWN_TENDERS, *options.tenders)
    return {
        "status": "OK",
        "rows": replay_journals(
            _get_source_lake(options, warehouse), warehouse, tenders
        ),
    }


def _run_compact(options: argparse.Namespace, warehouse: Warehouse) -> dict:
    return {
        "status": "OK",
        **asdict(compact_table(warehouse, _TABLES_BY_NAME[options.table])),
    }


def _run_query(options: argparse.Namespace, warehouse: Warehouse) -> dict:
    result_df = QUERIES[options.name](warehouse.spark, options.data)
    table = Table(
        f"query_{options.name}",
        ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes),
    )
    return {
        "status": "OK",
        "table": table.name,
        "rows": warehouse.replace(table, result_df),
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler, description: str, reads_input: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        if reads_input:
            subparser.add_argument(
                "--data", required=True, help="folder of input tables"
            )
        subparser.add_argument(
            "--warehouse", required=True, help="folder of output tables"
        )
        subparser.set_defaults(run=handler)
        return subparser

    process = add_job("process", _run_process, "load new lake files into typed tables")
    process.add_argument("--fecha", help="only this day, as yyyy/MM/dd")
    process.add_argument("--etiqueta", help="only this branch folder")
    process.add_argument("--tipo", help="only this feed, by name or code")
    process.add_argument(
        "--by-content", action="store_true", help="tell new files by their bytes"
    )
    process.add_argument(
        "--divided",
        action="store_true",
        help="keep a copy of the lake by feed and day; load that",
    )

    arrivals = add_job(
        "arrivals",
        _run_arrivals,
        "load only the files that a lake in the warehouse has gained",
    )
    arrivals.add_argument(
        "--lake",
        choices=_LAKE_TABLES,
        default=_LAKE_TABLES[0],
        help="default: %(default)s",
    )

    watch = add_job(
        "watch", _run_watch, "load each file that is dropped into a folder tree, once"
    )
    watch.add_argument("--tree", required=True, help="the folder tree of raw files")
    watch.add_argument(
        "--every", help='keep looking at this interval, such as "5 minutes"'
    )
    watch.add_argument(
        "--expire-hours",
        type=float,
        help="remove this run's own batches so long after they are folded",
    )

    ingest = add_job(
        "ingest",
        _run_ingest,
        "store pending attachments in the lake and load transfer alerts",
    )
    ingest.add_argument(
        "--etiquetas", nargs="+", help="these branches, not the listed ones"
    )

    sync = add_job(
        "sync", _run_sync, "load pending attachments straight into typed tables"
    )
    sync.add_argument("--modulos", nargs="*", default=[], help="only these feeds")
    sync.add_argument(
        "--take",
        choices=[selection.value for selection in FeedSelection],
        default=FeedSelection.FIRST_FEED.value,
        help="which feeds load from a message that holds files for several",
    )

    all_routes = add_job(
        "all",
        _run_all_routes,
        "sync, ingest and process, sharing done marks and loaded names",
    )
    add_job(
        "recover",
        _run_recover,
        "backfill missing invoice headers from the text archive",
    )
    replay = add_job(
        "replay", _run_replay, "parse the lake's journals again and replace their rows"
    )
    replay.add_argument(
        "--tenders", nargs="*", default=[], help="further tender names to recognise"
    )
    compact = add_job(
        "compact", _run_compact, "rewrite a table into few files", reads_input=False
    )
    compact.add_argument(
        "table", choices=_TABLES_BY_NAME, metavar="table", help="one of: %(choices)s"
    )
    query = add_job(
        "query", _run_query, "run a ready-made query and store its result as a table"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    for subparser in (ingest, sync, all_routes):
        subparser.add_argument(
            "--bank-senders", type=json.loads, help='as {"CHASE": ["address"], ...}'
        )
    for subparser in (process, arrivals, watch, ingest, sync):
        subparser.add_argument(
            "--all-formats", action="store_true", help="take every known file format"
        )
    for subparser in (process, ingest, all_routes, replay):
        subparser.add_argument(
            "--tree", help="the lake is this folder tree of raw files"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        try:
            summary = options.run(options, Warehouse(spark, options.warehouse))
        except feeds.UnknownFeedError as exc:
            parser.error(str(exc))
        sys.stdout.writelines(chain(_iter_json_chunks(summary), "\n"))
    return 0 if summary["status"] == "OK" else EXIT_PARTIAL

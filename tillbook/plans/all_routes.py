"""Run all three ingestion routes into the warehouse as a single job."""

from datetime import date

from pyspark.sql import DataFrame

from tillbook.mail.mailbox import Mailbox
from tillbook.plans.ingest_mail import ingest_mail, whole_lake
from tillbook.plans.process_lake import process_lake
from tillbook.plans.runs import RunContext, RunReport
from tillbook.plans.sync_mail import sync_mail
from tillbook.sources.lakes import Lake
from tillbook.storage.warehouse import Warehouse


def run_all_routes(
    mailbox: Mailbox,
    lake: DataFrame | Lake,
    warehouse: Warehouse,
    ledger: DataFrame | None = None,
    run_date: date | None = None,
) -> dict[str, RunReport]:
    """Sync the mail, ingest the remaining messages, and load the lake. Return each route's report.

    The routes share state, so nothing is loaded twice. Messages marked by the sync are no longer pending
    for the ingest, and filenames the sync loaded rows from are skipped in the lake. The export is read
    once for both mail routes.
    """
    reports = {"sync": sync_mail(mailbox, warehouse)}
    run = RunContext(run_date=run_date) if run_date else RunContext()
    reports["ingest"] = ingest_mail(mailbox, lake, warehouse, run=run)
    reports["process"] = process_lake(whole_lake(lake, warehouse), warehouse, ledger)
    return reports

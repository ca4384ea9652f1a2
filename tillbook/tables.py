"""Warehouse table definitions.

In addition to its provenance, every loaded row records its position in the source: ``part_no`` for the
attachment within a message, plus its receipt, sheet row or CSV record number. Tables used for message
lookups include ``received_hour``, the message's arrival time in hours since the Unix epoch.
"""

from tillbook import schemas
from tillbook.storage.warehouse import Table

FISCAL_ROW = f"{schemas.FISCAL_DOCUMENT}, {schemas.PROVENANCE}"
GATEWAY_ROW = f"{schemas.GATEWAY_TRANSACTION}, {schemas.PROVENANCE}"
DELIVERY_ROW = f"{schemas.DELIVERY_ORDER}, {schemas.PROVENANCE}"

_RUN_DDL = "run_id string, processed_at timestamp"
_RUN_RESULT_DDL = f"status string, duracion_s double, {_RUN_DDL}"
_SOURCE_FILE_DDL = (
    "feed string, etiqueta string, filename string, gmail_msg_id string, part_no int"
)

# Columns that uniquely identify a source file.
SOURCE_FILE_COLUMNS = list(schemas.parse_column_types(_SOURCE_FILE_DDL))
# Columns that uniquely identify a source file within a single feed's table.
FILE_KEY = ("filename", "gmail_msg_id", "part_no")

# SQL template that parses the date from a string starting with ``yyyy-MM-dd`` or ``dd/MM/yyyy``.
_PARSE_DATE_TEMPLATE = "coalesce(try_cast(left({0}, 10) AS date), try_to_date(left({0}, 10), 'dd/MM/yyyy'))"


def _feed_table(name: str, columns: str, position_column: str, dated_by: str) -> Table:
    return Table(
        name,
        f"{columns}, {schemas.PROVENANCE}, part_no int, {position_column} int",
        dated_by=dated_by,
    )


# One table per document type, partitioned by document month.
Z_REPORTS = Table(
    "z_reports", f"{schemas.DAY_CLOSE}, part_no int", dated_by="fecha_reporte"
)
INVOICES = _feed_table(
    "invoices", schemas.FISCAL_DOCUMENT, "receipt_no", "fecha_documento"
)
CREDIT_NOTES = _feed_table(
    "credit_notes", schemas.FISCAL_DOCUMENT, "receipt_no", "fecha_documento"
)
UBII_SETTLEMENTS = _feed_table(
    "ubii_settlements", schemas.UBII_SETTLEMENT, "row_no", "fecha_cierre"
)
UBII_TRANSACTIONS = _feed_table(
    "ubii_transactions", schemas.UBII_TRANSACTION, "row_no", "fecha"
)
DELIVERY_ORDERS = _feed_table(
    "delivery_orders",
    schemas.DELIVERY_ORDER,
    "row_no",
    _PARSE_DATE_TEMPLATE.format("fecha_pedido"),
)
MEGASOFT_TRANSACTIONS = _feed_table(
    "megasoft_transactions",
    schemas.GATEWAY_TRANSACTION,
    "row_no",
    _PARSE_DATE_TEMPLATE.format("fecha_transaccion"),
)
CREDICARD_TRANSACTIONS = _feed_table(
    "credicard_transactions", schemas.CREDICARD_TRANSACTION, "row_no", "fecha"
)
PLATCO_TRANSACTIONS = _feed_table(
    "platco_transactions", schemas.PLATCO_TRANSACTION, "record_no", "fecha_transaccion"
)
ZELLE_PAYMENTS = Table(
    "zelle_payments",
    f"""id string, {schemas.TRANSFER_ALERT}, etiqueta string, gmail_msg_id string,
        processed_at timestamp, received_hour int""",
    sort_by=("received_hour",),
    dated_by="fecha",
)

# Raw files landed from email, partitioned by branch and message date.
LANDED_FILES = Table(
    "landed_files",
    """path string, content binary, updated_at timestamp, msg_id string, part_no int, etiqueta string,
       msg_date date""",
    partition_by=("etiqueta", "msg_date"),
)
# A directory tree of raw files, packed into a table.
PACKED_LAKE = Table(
    "packed_lake",
    "path string, content binary, updated_at timestamp, etiqueta string, folder_date date",
    partition_by=("etiqueta", "folder_date"),
)
# Lake files partitioned by feed and date, so each feed reads a single partition per day.
DIVIDED_LAKE = Table(
    "divided_lake",
    "path string, content binary, size bigint, updated_at timestamp, feed string, folder_date date",
    partition_by=("feed", "folder_date"),
)

# Processing outcome of each file and message.
FILE_LOG = Table(
    "file_log",
    f"{_SOURCE_FILE_DDL}, outcome string, n_rows bigint, error string, size bigint, received_hour int, {_RUN_DDL}",
)
# Cached hashes of the lake files compared during content-based loads, so no file is read twice.
FILE_HASHES = Table("file_hashes", "path string, sha256 string")
REJECTS = Table(
    "rejects",
    f"{_SOURCE_FILE_DDL}, item_no int, level string, reason string, raw string, {_RUN_DDL}",
    key=("feed", "filename", "gmail_msg_id", "part_no", "item_no"),
)
LANDING_LOG = Table(
    "landing_log",
    f"""msg_id string, part_no int, etiqueta string, path string, outcome string, size bigint,
        sha256 string, error string, received_hour int, folder_date date, {_RUN_DDL}""",
    sort_by=("received_hour",),
)
# A row with a null feed marks the message as processed for all feeds.
MAIL_MARKS = Table(
    "mail_marks",
    f"msg_id string, feed string, etiqueta string, files bigint, received_hour int, {_RUN_DDL}",
    sort_by=("received_hour",),
)

# Index of the basenames in the ledger and the file log, each mapped to one file loaded under that name.
NAME_INDEX = Table(
    "name_index",
    "basename string, feed string, filename string, bucket int",
    partition_by=("bucket",),
    sort_by=("basename",),
    rows_per_group=2048,
)

# Files a lake stream must skip: names in the initial ledger, and handled paths that are not in its state store.
NAMES_AT_START = Table("names_at_start", "feed string, basename string")
HANDLED_PATHS = Table(
    "handled_paths", "path string, folder_date date", sort_by=("folder_date",)
)

# Manifests and indexes that let a run skip mailbox export files already read by earlier runs.
_MANIFEST_SPEC = {
    "ddl": "file string, size bigint, modified bigint, present boolean",
    "key": ("file", "size", "modified"),
}
MESSAGE_FILES = Table("message_files", **_MANIFEST_SPEC)
ATTACHMENT_FILES = Table("attachment_files", **_MANIFEST_SPEC)
ATTACHMENT_INDEX = Table(
    "attachment_index",
    "msg_id string, attachment_id string, stored_in struct<file:string,block:bigint,row:bigint>, bucket int",
    partition_by=("bucket",),
    sort_by=("msg_id",),
    rows_per_group=2048,
)
OPEN_MAIL = Table(
    "open_mail",
    """msg_id string, etiqueta string, label_ids array<string>, received_at timestamp, written_on date,
       banco string, attachments array<struct<part_no:int,filename:string,attachment_id:string>>,
       nodes array<struct<part_no:int,mime_type:string,data:string>>, marked_by array<string>,
       files array<string>""",
)

# Run reports.
LAKE_RUNS = Table(
    "lake_runs",
    f"""feed string, archivos bigint, skipped bigint, errores bigint, registros bigint,
        cargados bigint, load_error string, {_RUN_RESULT_DDL}""",
)
SYNC_RUNS = Table(
    "sync_runs",
    f"""feed string, mensajes bigint, procesados bigint, cargados bigint, errores bigint,
        load_error string, {_RUN_RESULT_DDL}""",
)
INGEST_RUNS = Table(
    "ingest_runs",
    f"""etiqueta string, archivos_subidos bigint, archivos_ya_existian bigint, errores bigint,
        zelle_parseados bigint, zelle_cargados bigint, correos_procesados bigint, load_error string,
        {_RUN_RESULT_DDL}""",
)

# JSON Lines loads.
STAGED_INVOICES = Table(
    "staged_invoices", f"{FISCAL_ROW}, batch_id bigint, line_no int"
)
STAGED_BATCHES = Table(
    "staged_batches", "batch_id bigint, rows_loaded bigint, error string"
)
REFUSED_LINES = Table(
    "refused_lines",
    "batch_id bigint, line_no int, outcome string, field string, line string",
)

# Cleaned tables, deduplicated to one row per entity.
FISCAL_DOCUMENTS = Table("fiscal_documents", f"{FISCAL_ROW}, copies bigint")
DOCUMENTS_WITHOUT_SERIAL = Table("documents_without_serial", FISCAL_ROW)
RECOVERED_WITHOUT_SERIAL = Table(
    "recovered_without_serial", f"{FISCAL_ROW}, piece_no int"
)
CURRENT_INVOICES = Table(
    "current_invoices", FISCAL_ROW, key=("serial_impresora", "num_documento")
)
CURRENT_ORDERS = Table(
    "current_orders",
    f"{DELIVERY_ROW}, version_at timestamp, from_lake boolean, row_no int",
    key=("id_local", "nro_pedido"),
)
CUSTOMER_NAMES = Table(
    "customer_names",
    "rif string, version int, name string, valid_from date, valid_to date, invoices bigint",
)

# Live tables, maintained by streaming queries.
TRANSFERS = Table(
    "transfers",
    f"transfer_key string, msg_id string, {schemas.TRANSFER_ALERT}, etiqueta string, alerts bigint",
    key=("transfer_key",),
)
TRANSFERS_BY_LABEL_SET = Table(
    "transfers_by_labels",
    f"{TRANSFERS.ddl}, label_ids array<string>",
    key=("transfer_key", "label_ids"),
)
PRINTER_DAYS = Table(
    "printer_days",
    """serial_impresora string, fecha date, z_files bigint, journal_files bigint, state string,
       completed_at timestamp""",
    key=("serial_impresora", "fecha"),
)
SALES_POSTINGS = Table(
    "sales_postings",
    """serial_impresora string, num_documento string, etiqueta string, fecha date, hour int,
       total decimal(20,2), sign int""",
    sort_by=("fecha",),
)
HOURLY_CHANGES = Table(
    "hourly_changes",
    "etiqueta string, fecha date, hour int, invoices bigint, total decimal(20,2)",
)

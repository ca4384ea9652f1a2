"""Test input builders. All names, tax IDs, cards, amounts and messages are synthetic."""

import base64
import io
import json
import zipfile
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.mail.mailbox import Mailbox
from tillbook.sources.inputs import INPUT_SCHEMAS

BASE_TIMESTAMP = datetime(2026, 3, 29, 12, tzinfo=UTC)

DAY_CLOSE_TEXT = """\
REPORTE Z:                0412
FECHA: 29-03-2026  HORA: 23:10
UBII (#1)             Bs 50,00
MEGA - MAN (#1)      Bs 660,00
UBII (#2)            Bs 515,00
TOTAL GAVETA       Bs 1.175,00
#FACT DEL DIA                1
#NC DEL DIA                  1
           RECARGOS
EXENTO                 Bs 1,00
          DESCUENTOS
EXENTO                Bs -2,00
          ANULACIONES
         CORRECCIONES
            VENTAS
EXENTO                 Bs 0,00
BI G (16,00%)      Bs 1.000,00
IVA G (16,00%)       Bs 160,00
IGTF VENTA (3,00%)    Bs 15,00
TOTAL VENTA        Bs 1.175,00
        NOTAS DE DEBITO
       NOTAS DE CREDITO
NC.BI G (16,00%)     Bs 100,00
TOTAL NOTA CREDITO   Bs 116,00
ULTIMA FACTURA        00001201
FECHA: 29-03-2026  HORA: 13:05
ULTIMO DNF            00000077
MH                  ODD0000001
"""

CSV_PREAMBLE = "Transacciones realizadas,J-000000000\nEMPRESA DE PRUEBA\n\nTerminal,Lote,Secuencia\n"


def make_receipt(
    number, *lines, kind="FACTURA", day="29-03-2026", time="13:05", serial="ODD0000001"
):
    header = ["        SENIAT", f"{kind}:   {number}", f"FECHA: {day}  HORA: {time}"]
    return "\n".join([*header, *lines, f"MH     {serial}" if serial else "", ""])


def _cell_xml(address, value):
    if isinstance(value, bytes):
        return f'<c r="{address}" {value.decode()}</c>'
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, datetime):
        serial = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        return f'<c r="{address}" s="1"><v>{serial}</v></c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def _column_letters(column_index):
    return ("" if column_index < 26 else chr(64 + column_index // 26)) + chr(
        65 + column_index % 26
    )


def make_workbook(rows, shared_strings="", formats=(), date1904=False):
    """Build an XLSX workbook whose first sheet is stored in ``sheet2.xml``.

    ``bytes`` cells are inserted as raw XML after the ``r`` attribute.
    Style 1 is a built-in date format; styles 2 and up are the custom ``formats``.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def build_relationships_xml(*targets):
        relationships = "".join(
            f'<Relationship Id="rId{n}" Type="{rels_namespace}/{kind}" Target="{target}"/>'
            for n, (kind, target) in enumerate(targets, start=1)
        )
        return f"<Relationships>{relationships}</Relationships>"

    def build_sheet_xml(sheet_rows):
        row_elements = (
            f'<row r="{n}">'
            + "".join(
                _cell_xml(f"{_column_letters(column_index)}{n}", v)
                for column_index, v in enumerate(row)
                if v is not None
            )
            + "</row>"
            for n, row in enumerate(sheet_rows, start=1)
            if row
        )
        return f"<worksheet {main_xmlns}><sheetData>{''.join(row_elements)}</sheetData></worksheet>"

    format_codes = [escape(code, {'"': "&quot;"}) for code in formats]
    custom_formats = "".join(
        f'<numFmt numFmtId="{164 + n}" formatCode="{c}"/>'
        for n, c in enumerate(format_codes)
    )
    styles = "".join(
        f'<xf numFmtId="{n}"/>' for n in [0, 14, *range(164, 164 + len(format_codes))]
    )
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rels_namespace}"><workbookPr date1904="{int(date1904)}"/>'
            '<sheets><sheet name="A" r:id="rId2"/><sheet name="B" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": (
            f"<styleSheet {main_xmlns}><numFmts>{custom_formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>"
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "xl/worksheets/sheet1.xml": build_sheet_xml([["not the first sheet"]] * 5),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_gateway_row(time, amount, terminal="M1", seq_num=1, code="00", reversed_=0):
    """Build one row of a payment gateway workbook."""
    id_fields = [time, "FOGON", "7", "1", terminal, seq_num, *["x"] * 10]
    return [*id_fields, reversed_, 0, code, "", amount, 40, 1, "USD"]


def make_lake_object(path, content, minutes=0):
    content = content.encode() if isinstance(content, str) else content
    return {
        "path": path,
        "content": content,
        "updated_at": BASE_TIMESTAMP + timedelta(minutes=minutes),
    }


def encode_base64url(content):
    return base64.urlsafe_b64encode(
        content.encode() if isinstance(content, str) else content
    ).decode()


def make_text_part(content, mime_type="text/plain"):
    return {
        "mimeType": mime_type,
        "filename": "",
        "body": {"data": encode_base64url(content)},
    }


def make_file_part(filename, attachment_id):
    return {
        "mimeType": "text/plain",
        "filename": filename,
        "body": {"attachmentId": attachment_id},
    }


def make_message(msg_id, *parts, labels=("odd",), minutes=0, root=None, **headers):
    """Build a ``mail_messages`` row. Each part is a MIME part dict, or raw text to store as is."""
    headers = {
        "From": "till@shop.example",
        "Date": "Sun, 29 Mar 2026 23:30:00 -0400",
    } | headers
    payload = {
        "mimeType": "multipart/mixed",
        "filename": "",
        "headers": [
            {"name": name.replace("_", "-"), "value": v} for name, v in headers.items()
        ],
        "body": None,
        "parts": [
            json.dumps(part) if isinstance(part, dict) else part for part in parts
        ]
        or None,
    }
    return {
        "id": msg_id,
        "label_ids": labels and list(labels),
        "received_at": BASE_TIMESTAMP + timedelta(minutes=minutes),
        "payload": payload | (root or {}),
    }


def make_message_with_attachments(msg_id, files, **kwargs):
    """Build a message and its attachment rows from ``(name, content)`` pairs. None content gets no attachment row."""
    parts = [make_file_part(name, f"a{n}") for n, (name, _) in enumerate(files)]
    attachments = [
        {"msg_id": msg_id, "attachment_id": f"a{n}", "data": encode_base64url(content)}
        for n, (_, content) in enumerate(files)
        if content is not None
    ]
    return make_message(msg_id, *parts, **kwargs), attachments


def create_df(spark, table_or_ddl, rows):
    """Create a DataFrame from dict rows, using the schema of a named input table or a DDL string."""
    schema = StructType.fromDDL(INPUT_SCHEMAS.get(table_or_ddl, table_or_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_mailbox(spark, *messages):
    """Build a mailbox with a single branch, "Odd", from messages and ``make_message_with_attachments`` pairs."""
    pairs = [item if isinstance(item, tuple) else (item, []) for item in messages]
    return Mailbox(
        create_df(spark, "mail_messages", [row for row, _ in pairs]),
        create_df(
            spark,
            "mail_attachments",
            [row for _, attachments in pairs for row in attachments],
        ),
        create_df(spark, "mail_labels", [{"id": "odd", "name": "odd"}]),
        create_df(spark, "branches", [{"list_pos": 1, "etiqueta": "Odd"}]),
    )


def make_alert(msg_id, code="777", payer="Alex Uno", **kwargs):
    body = f"{payer} sent you money\nAmount $10\nTransaction number {code}"
    return make_message(
        msg_id, make_text_part(body), From="alerts@bank-a.example", **kwargs
    )

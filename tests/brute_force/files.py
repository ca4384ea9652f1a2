"""Reference file parsers. Readers return ``{record number: row}``, with None for a rejected record."""

import csv
import io
import json
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from xml.dom import minidom

from tests.brute_force.values import (
    parse_bolivars,
    capture,
    parse_ddl,
    day,
    number,
    parse_integer,
)

# Tender types (payment methods) recognized when parsing receipts.
TENDERS = (
    *(
        "MEGA - MAN",
        "MEGA",
        "UBII",
        "EFEC - DOLAR",
        "EFEC - BS",
        "ZELLE",
        "CXC",
        "BANESCO - PM",
    ),
    *("BANESCO - DEB", "BANPLUS - CRED", "BANPLUS - DEB", "MERCAN - PM", "SALDO"),
)
AMOUNT_PATTERN = r"\s+Bs\s*([-\d.,]+)"
DMY, HM = r"(\d\d-\d\d-\d{4})", r"(\d\d:\d\d)"
SECTION_TITLES = {
    "recargos": "RECARGOS",
    "descuentos": "DESCUENTOS",
    "anulaciones": "ANULACIONES",
    "correcciones": "CORRECCIONES",
    "ventas": "VENTAS",
    "nd": "NOTAS DE DEBITO",
    "nc": "NOTAS DE CREDITO",
}
TAX_LINES = {
    "exento": "EXENTO",
    **{
        f"{kind}_{letter}{rate}".lower(): f"{kind} {letter} ({rate},00%)"
        for letter, rate in [("G", 16), ("R", 8), ("A", 31)]
        for kind in ("BI", "IVA")
    },
    "percibido": "PERCIBIDO",
}
DOCUMENT_MARKERS = {"facturas": "FACTURA", "nc": "NOTA DE CREDITO"}


class RejectedFileError(Exception):
    def __init__(self, is_error):
        self.is_error = is_error


def split_receipts(content, feed):
    chunks = re.split(r"(?<=\s)(?=SENIAT\s)", content.decode(errors="replace"))
    return dict(
        enumerate(
            (
                chunk.strip()
                for chunk in chunks
                if DOCUMENT_MARKERS[feed] + ":" in chunk
            ),
            start=1,
        )
    )


def parse_receipt_tenders(receipt, known_tenders=TENDERS):
    matches = (
        re.match(f"(.+?){AMOUNT_PATTERN}", line.strip()) for line in receipt.split("\n")
    )
    return [
        {"medio": m[1], "monto": parse_bolivars(m[2])}
        for m in matches
        if m and m[1] in known_tenders
    ]


def repr_without_exponents(value):
    def expand_exponent(match):
        digits = format(Decimal(match[0]), "f")
        return digits if "." in digits else digits + ".0"

    return re.sub(r"\d(\.\d+)?e[+-]\d+", expand_exponent, repr(value))


def parse_z_header(text):
    row = {
        "id_reporte_z": capture(text, r"REPORTE Z:\s+(\d+)"),
        "serial_impresora": capture(text, r"^MH\s+(\S+)"),
        "fecha_reporte": day(capture(text, rf"FECHA:\s+{DMY}"), "%d-%m-%Y"),
    }
    if None in row.values():
        return None
    row["hora_reporte"] = capture(text, rf"HORA:\s+{HM}")
    row["total_gaveta"] = parse_bolivars(capture(text, "TOTAL GAVETA" + AMOUNT_PATTERN))
    for column, label in [
        ("num_facturas", "FACT"),
        ("num_dnf", "DNF"),
        ("num_nc", "NC"),
    ]:
        row[column] = parse_integer(capture(text, rf"#{label} DEL DIA\s+(\d+)"))
    return row


def parse_z_sections(text):
    end_markers = [*list(SECTION_TITLES.values())[1:], "ULTIMA FACTURA"]
    for (section, title), end_marker in zip(
        SECTION_TITLES.items(), end_markers, strict=True
    ):
        search_text = (
            "".join(text.partition("CORRECCIONES")[1:]) if section == "ventas" else text
        )
        lines = search_text.split("\n")
        normalized_lines = [line.strip().upper() for line in lines]
        start = (
            normalized_lines.index(title) + 1
            if title in normalized_lines
            else len(lines)
        )
        stop = [*normalized_lines, end_marker].index(end_marker, start)
        yield {
            "section": section,
            "found": title in normalized_lines,
            "body": "\n".join(lines[start:stop]).strip(),
        }


def parse_z_amounts(text):
    doc_types = {"ventas": "VENTA", "nd": "NOTA DEBITO", "nc": "NOTA CREDITO"}
    for section_row in parse_z_sections(text):
        section = section_row["section"]
        suffix, prefix = doc_types.get(section, SECTION_TITLES[section]), {
            "nd": "ND.",
            "nc": "NC.",
        }.get(section, "")
        slug = suffix.lower().replace(" ", "_")
        field_specs = [
            (k, f"{section}_{k}", prefix + label) for k, label in TAX_LINES.items()
        ]
        for kind, label in [("subtotal", "SUBTTL"), ("iva", "IVA"), ("total", "TOTAL")]:
            field_specs.append((kind, f"{kind}_{slug}", f"{label} {suffix}"))
        if section in doc_types:
            field_specs.append(("igtf", f"igtf_{slug}", f"IGTF {suffix} (3,00%)"))
            tax_base_field = f"{section}_bi_igtf".removeprefix("ventas_")
            field_specs.append(("bi_igtf", tax_base_field, prefix + "BI IGTF (3,00%)"))
        for kind, field, label in field_specs:
            amount = parse_bolivars(
                capture(
                    section_row["body"], r"^\s*" + re.escape(label) + AMOUNT_PATTERN
                )
            )
            yield {"section": section, "kind": kind, "field": field, "amount": amount}


def parse_z_tenders(text):
    matches = re.findall(rf"(?m)^(.+?)\s*\(#(\d+)\){AMOUNT_PATTERN}", text)
    return {
        name.strip(): {"count": int(n), "amount": parse_bolivars(amount)}
        for name, n, amount in matches
    }


def parse_z_last_documents(text):
    for label in [
        "ULTIMA FACTURA",
        "ULT.NOTA.DEBITO",
        "ULT.NOTA.CREDITO",
        "ULTIMO DNF",
        "ULTIMO RMF",
    ]:
        datetime_pattern = (
            rf"{re.escape(label)}\s+\d+\s*\nFECHA:\s+{DMY}\s+HORA:\s+{HM}"
        )
        yield {
            "document": re.sub("[ .]", "_", label.lower()),
            "numero": capture(text, re.escape(label) + r"\s+(\d+)"),
            "fecha": capture(text, datetime_pattern, 1),
            "hora": capture(text, datetime_pattern, 2),
        }


def parse_day_close(content):
    text = content.decode(errors="replace")
    row = parse_z_header(text)
    if row is None:
        raise RejectedFileError(is_error=False)
    row |= {
        amount_row["field"]: amount_row["amount"]
        for amount_row in parse_z_amounts(text)
    }
    for last_doc in parse_z_last_documents(text):
        name = last_doc["document"]
        row |= {
            name: last_doc["numero"],
            f"fecha_{name}": last_doc["fecha"],
            f"hora_{name}": last_doc["hora"],
        }
    return {0: row | {"medios_pago": repr_without_exponents(parse_z_tenders(text))}}


def _inner_text(element, tag):
    return "".join(
        text.data
        for node in element.getElementsByTagName(tag)
        for text in node.childNodes
    )


@cache
def workbook_cells(content):
    """Parse the first sheet into ``{(row, column): (kind, text)}``, using the DOM and standard XLSX part names."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_xml = archive.read("xl/workbook.xml").decode()
    except (zipfile.BadZipFile, KeyError) as exc:
        raise RejectedFileError(is_error=True) from exc

    def find_elements(part, tag):
        part_exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part_exists
            else []
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = "xl/" + targets[
        re.search(r'<sheet [^>]*r:id="(\w+)"', workbook_xml)[1]
    ].removeprefix("/xl/")
    shared_strings = [
        _inner_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        x.getAttribute("numFmtId")
        for x in find_elements("xl/styles.xml", "cellXfs")[0].childNodes
    ]
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook_xml
        else datetime(1899, 12, 30)
    )

    cells = {}
    for cell in find_elements(sheet_path, "c"):
        column_letters, row = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        position = int(row), sum(
            (ord(c) - 64) * 26**i for i, c in enumerate(reversed(column_letters))
        )
        kind = cell.getAttribute("t")
        value = _inner_text(cell, "v")
        if kind in ("inlineStr", "str", "e"):
            cells[position] = "text", _inner_text(cell, "t") or value
        elif kind == "s":
            cells[position] = "text", shared_strings[int(value)]
        elif kind == "b":
            cells[position] = "boolean", str(value == "1")
        elif value and format_ids[int(cell.getAttribute("s") or 0)] in ("14", "164"):
            timestamp = epoch + timedelta(seconds=int(float(value) * 86400 + 0.5))
            cells[position] = "date", str(
                timestamp.time() if 0 <= float(value) < 1 else timestamp
            )
        elif value:
            cells[position] = "number", format(
                Decimal(repr(float(value))).normalize() + 0, "f"
            )
    return cells


def _cell_value(cell, column_type, date_format):
    kind, text = cell
    if column_type == "boolean":
        return cell not in [("boolean", "False"), ("number", "0"), ("text", "")]
    if column_type == "date":
        return (
            day(text[:10], "%Y-%m-%d")
            if kind == "date"
            else day(text.strip(), date_format)
        )
    if column_type == "bigint":
        return parse_integer(
            str(int(float(text))) if kind == "number" else text.strip()
        )
    return number(text.strip()) if column_type == "double" else text.strip()


def parse_sheet(
    content,
    ddl,
    header=1,
    date_format="%Y-%m-%d",
    blanks_are_null=False,
    skip_blank=False,
):
    cells = workbook_cells(content)
    columns = parse_ddl(ddl)
    first_cells = {
        row: text.strip() for (row, column), (_, text) in cells.items() if column == 1
    }
    if isinstance(header, str):
        header = min(
            (row for row, text in first_cells.items() if text == header),
            default=float("inf"),
        )
    has_enough_columns = any(column >= len(columns) for _, column in cells)

    def parse_row(row_no):
        row = {}
        for column, (name, column_type) in enumerate(columns, start=1):
            cell = cells.get((row_no, column))
            row[name] = cell and _cell_value(cell, column_type, date_format)
            cast_failed = (
                cell and row[name] is None and column_type in ("double", "bigint")
            )
            if cast_failed and (cell[1].strip() or not blanks_are_null):
                return None
        return row

    data_row_numbers = [
        row
        for row, text in first_cells.items()
        if row > header and (text or not skip_blank)
    ]
    return {
        row: parse_row(row) if has_enough_columns else None for row in data_row_numbers
    }


def parse_csv_records(content):
    return dict(
        enumerate(
            csv.reader(io.StringIO(content.decode("latin-1"), newline="")), start=1
        )
    )

"""Parse day-closes (Z reports), the end-of-day summaries issued by fiscal printers.

``parse_report_headers`` decodes and validates the files. The other functions take its output and
return either one part of the report in long format or, in ``parse_day_closes``, one wide row.
"""

import re
from dataclasses import dataclass
from functools import cache
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    isnull,
    lit,
    map_from_arrays,
    transform,
    when,
    zip_with,
)

from tillbook.extract.printer import (
    AMOUNT_PATTERN,
    DATE_PATTERN,
    SERIAL_PATTERN,
    TIME_PATTERN,
    extract_amount,
    extract_date,
)
from tillbook.extract.rejects import file_reject
from tillbook.extract.tenders import (
    parse_day_tender_lines,
    serialize_day_tenders,
    deduplicate_tenders,
)
from tillbook.functions.amounts import comma_amount, whole_number
from tillbook.functions.encodings import utf8_text
from tillbook.functions.json_text import nested_literal
from tillbook.functions.text import INLINE_WHITESPACE, field, find, find_all, strip
from tillbook.operators.rows import compute_once, make_struct
from tillbook.schemas import TAX_LINES


@dataclass(frozen=True)
class Section:
    """A titled block of tax lines, followed by totals that are labelled with ``word``."""

    name: str
    title: str
    next_title: str
    word: str
    prefix: str = ""
    has_igtf: bool = False
    sought_after: str = ""

    @property
    def lines(self) -> list[dict[str, str]]:
        """The ``line`` kind, ``field`` name and printed ``label`` of each amount in the section."""
        suffix = self.word.lower().replace(" ", "_")
        lines = [
            (k, f"{self.name}_{k}", self.prefix + label)
            for k, label in TAX_LINES.items()
        ]
        lines += [
            (k, f"{k}_{suffix}", f"{label} {self.word}")
            for k, label in _TOTAL_LABELS.items()
        ]
        if self.has_igtf:
            base_field = f"{self.name}_bi_igtf" if self.prefix else "bi_igtf"
            lines.append(("igtf", f"igtf_{suffix}", f"IGTF {self.word} (3,00%)"))
            lines.append(("bi_igtf", base_field, f"{self.prefix}BI IGTF (3,00%)"))
        return [
            {"line": kind, "field": name, "label": label} for kind, name, label in lines
        ]


# The report's titles and labels, in printed order.
SECTIONS = (
    Section("recargos", "RECARGOS", "DESCUENTOS", "RECARGOS"),
    Section("descuentos", "DESCUENTOS", "ANULACIONES", "DESCUENTOS"),
    Section("anulaciones", "ANULACIONES", "CORRECCIONES", "ANULACIONES"),
    Section("correcciones", "CORRECCIONES", "VENTAS", "CORRECCIONES"),
    Section(
        "ventas",
        "VENTAS",
        "NOTAS DE DEBITO",
        "VENTA",
        "",
        True,
        sought_after="CORRECCIONES",
    ),
    Section("nd", "NOTAS DE DEBITO", "NOTAS DE CREDITO", "NOTA DEBITO", "ND.", True),
    Section("nc", "NOTAS DE CREDITO", "ULTIMA FACTURA", "NOTA CREDITO", "NC.", True),
)
_TOTAL_LABELS = {"subtotal": "SUBTTL", "iva": "IVA", "total": "TOTAL"}
_COUNTER_LABELS = {
    "num_facturas": "#FACT DEL DIA",
    "num_dnf": "#DNF DEL DIA",
    "num_nc": "#NC DEL DIA",
}
LAST_DOCUMENT_LABELS = {
    "ultima_factura": "ULTIMA FACTURA",
    "ult_nota_debito": "ULT.NOTA.DEBITO",
    "ult_nota_credito": "ULT.NOTA.CREDITO",
    "ultimo_dnf": "ULTIMO DNF",
    "ultimo_rmf": "ULTIMO RMF",
}
# Matches from the first occurrence of these labels' common prefix to the end of the report.
_FOOTER_PATTERN = (
    rf"{re.escape(commonprefix(list(LAST_DOCUMENT_LABELS.values())))}(?s:.*)"
)

# Captures a line's label and amount. The label is capped at the longest section label's word count.
_MAX_LABEL_SPACES = max(
    line["label"].count(" ") for section in SECTIONS for line in section.lines
)
_LABELLED_AMOUNT_PATTERN = rf"^{INLINE_WHITESPACE}*+(\S++(?: \S++){{0,{_MAX_LABEL_SPACES}}}?)\s++Bs\s*+([-\d.,]+)"


@cache
def _key_columns() -> dict[str, Column]:
    return {
        "id_reporte_z": field("text", r"REPORTE Z:\s+(\d+)"),
        "serial_impresora": field("text", SERIAL_PATTERN),
        "fecha_reporte": extract_date("text"),
    }


@cache
def _header_columns() -> dict[str, Column]:
    missing_keys = concat_ws(
        ", ", *(when(isnull(name), name) for name in _key_columns())
    )
    return {
        "hora_reporte": field("text", TIME_PATTERN),
        "total_gaveta": extract_amount("text", "TOTAL GAVETA" + AMOUNT_PATTERN),
        **{
            name: whole_number(find("text", rf"{label}\s+(\d+)"))
            for name, label in _COUNTER_LABELS.items()
        },
        "reject": when(
            missing_keys != "", file_reject(concat(lit("no "), missing_keys), False)
        ),
    }


def parse_report_headers(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``text`` and header columns; reject reports missing an id, serial or date."""
    decoded = compute_once(files, text=utf8_text(col("content"))).drop("content")
    return compute_once(decoded, **_key_columns()).withColumns(_header_columns())


def _section_text(section: Section) -> Column:
    """Extract the text from the section's title to the next title or end of report; empty if absent."""
    start, end = (
        rf"^{INLINE_WHITESPACE}*+{title}{INLINE_WHITESPACE}*+$"
        for title in (section.title, section.next_title)
    )
    anchor = section.sought_after
    text = find("text", rf"{anchor}(?s:.*)", 0) if anchor else "text"
    return find(text, rf"(?i){start}(?:\n(?!{end}).*+)*+", 0)


def _section_texts(sections: tuple[Section, ...]) -> Column:
    return array(*map(_section_text, sections))


def _labelled_amounts(sections: tuple[Section, ...]) -> Column:
    """Extract all labels and amounts of each section at once, to avoid rescanning it per field."""
    return transform(
        _section_texts(sections),
        lambda text: make_struct(
            labels=find_all(text, _LABELLED_AMOUNT_PATTERN, 1),
            figures=find_all(text, _LABELLED_AMOUNT_PATTERN, 2),
        ),
    )


@cache
def _section_amounts(sections: tuple[Section, ...] = SECTIONS) -> Column:
    """Return one array of amounts per section, in the order of ``Section.lines``."""
    labels = [[line["label"] for line in section.lines] for section in sections]

    def lookup_amounts(extracted: Column, expected_labels: Column) -> Column:
        found_labels = extracted["labels"]
        raw_amounts = extracted["figures"]
        matched = transform(
            expected_labels,
            lambda label: get(raw_amounts, array_position(found_labels, label) - 1),
        )
        return transform(matched, lambda raw_amount: comma_amount(raw_amount))

    return zip_with(
        _labelled_amounts(sections),
        nested_literal(labels, "array<array<string>>"),
        lookup_amounts,
    )


def explode_section_bodies(reports: DataFrame) -> DataFrame:
    """Explode to one row per section, adding ``section``, ``found`` and the trimmed ``body``."""
    names = nested_literal([section.name for section in SECTIONS], "array<string>")

    def build_row(name: Column, text: Column) -> Column:
        return make_struct(
            section=name, found=text != "", body=strip(find(text, r"\n((?s:.*))"))
        )

    return reports.select(
        "*", inline(zip_with(names, _section_texts(SECTIONS), build_row))
    )


def explode_section_amounts(reports: DataFrame) -> DataFrame:
    """Explode to one row per section, adding ``section`` and ``figures``, a map of line kind to amount."""
    layouts = nested_literal(
        [
            {"name": s.name, "lines": [line["line"] for line in s.lines]}
            for s in SECTIONS
        ],
        "array<struct<name: string, lines: array<string>>>",
    )

    def build_row(layout: Column, amounts: Column) -> Column:
        return make_struct(
            section=layout["name"], figures=map_from_arrays(layout["lines"], amounts)
        )

    return reports.select("*", inline(zip_with(layouts, _section_amounts(), build_row)))


def explode_tax_lines(reports: DataFrame) -> DataFrame:
    """Explode to one row per tax line and section total, adding ``field``, ``section`` and ``amount``."""
    field_specs = nested_literal(
        [
            {"field": line["field"], "section": s.name}
            for s in SECTIONS
            for line in s.lines
        ],
        "array<struct<field: string, section: string>>",
    )

    def build_row(spec: Column, amount: Column) -> Column:
        return make_struct(field=spec["field"], section=spec["section"], amount=amount)

    return reports.select(
        "*", inline(zip_with(field_specs, flatten(_section_amounts()), build_row))
    )


def with_tax_columns(reports: DataFrame, *section_names: str) -> DataFrame:
    """Add one column per amount in the named sections, or in all sections if none are named."""
    sections = tuple(
        section
        for section in SECTIONS
        if not section_names or section.name in section_names
    )
    select_exprs = [
        f"amounts[{i}][{j}] AS {line['field']}"
        for i, section in enumerate(sections)
        for j, line in enumerate(section.lines)
    ]
    with_amounts = compute_once(reports, amounts=_section_amounts(sections))
    return with_amounts.selectExpr("* EXCEPT (amounts)", *select_exprs)


def with_day_tenders(reports: DataFrame) -> DataFrame:
    """Add ``tenders``, an array of ``(medio, n_payments, amount)`` deduplicated by name."""
    with_lines = compute_once(reports, tender_lines=parse_day_tender_lines("text"))
    return compute_once(
        with_lines, tenders=deduplicate_tenders(col("tender_lines"))
    ).drop("tender_lines")


@cache
def last_document(name: str, text: str = "text") -> dict[str, Column]:
    """Extract ``numero``, ``fecha`` and ``hora`` of the last document of a given type, as printed."""
    label = re.escape(LAST_DOCUMENT_LABELS[name])
    datetime_pattern = rf"{label}\s+\d+\s*\n{DATE_PATTERN}\s+{TIME_PATTERN}"
    return {
        "numero": field(text, rf"{label}\s+(\d+)"),
        "fecha": field(text, datetime_pattern, 1),
        "hora": field(text, datetime_pattern, 2),
    }


def explode_last_documents(reports: DataFrame) -> DataFrame:
    """Explode to one row per document type, adding ``document``, ``numero``, ``fecha`` and ``hora``."""
    documents = (
        make_struct(document=lit(name), **last_document(name))
        for name in LAST_DOCUMENT_LABELS
    )
    return reports.select("*", inline(array(*documents)))


@cache
def _footer_columns() -> dict[str, Column]:
    document_columns = {
        name if part == "numero" else f"{part}_{name}": value
        for name in LAST_DOCUMENT_LABELS
        for part, value in last_document(name, "closing").items()
    }
    return {**document_columns, "medios_pago": serialize_day_tenders("tenders")}


def parse_day_closes(files: DataFrame) -> DataFrame:
    """Parse each file into one wide row with every column of the day-close table."""
    reports = with_tax_columns(
        compute_once(
            parse_report_headers(files), closing=find("text", _FOOTER_PATTERN, 0)
        )
    )
    return (
        with_day_tenders(reports).withColumns(_footer_columns()).drop("text", "closing")
    )

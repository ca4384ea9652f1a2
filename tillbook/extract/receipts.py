"""Parse invoices and credit notes from fiscal-printer journals."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    split,
    transform,
    when,
)

from tillbook.extract.printer import (
    AMOUNT_PATTERN,
    SERIAL_PATTERN,
    TIME_PATTERN,
    extract_amount,
    extract_date,
)
from tillbook.extract.rejects import document_reject
from tillbook.extract.tenders import (
    KNOWN_TENDERS,
    parse_receipt_tenders,
    serialize_receipt_tenders,
)
from tillbook.functions.encodings import utf8_text
from tillbook.functions.text import field, find, strip
from tillbook.operators.rows import compute_once, explode_with_position

INVOICE = "FACTURA"
CREDIT_NOTE = "NOTA DE CREDITO"

# The tax authority's name, printed at the top of every receipt.
_HEADING = "SENIAT"

# Receipt field patterns. The first match anywhere in the receipt is used.
_TEXT_FIELD_PATTERNS = {
    "hora_documento": TIME_PATTERN,
    "rif_cliente": r"RIF/C\.I\.:\s*(.+)",
    "razon_social": r"RAZON SOCIAL:\s*(.+)",
    "serial_impresora": SERIAL_PATTERN,
}
_REFUNDED_INVOICE_PATTERNS = {
    "num_factura_origen": r"#FAC:\s+(\d+)",
    "serial_control": r"#CONTROL/SERIAL IF:\s*(\S+)",
}
_AMOUNT_LABELS = {
    "subtotal": "SUBTTL",
    "cambio": "CAMBIO",
    "igtf": r"IGTF\d+,\d+%",
    "total": "TOTAL",
}
_BASE_AND_VAT_PATTERN = (
    rf"BI\s*G\d+,\d+%{AMOUNT_PATTERN}\s+IVA\s*G\d+,\d+%{AMOUNT_PATTERN}"
)


def split_journals(files: DataFrame, kind: Column | str) -> DataFrame:
    """Split journals before each heading and keep the receipts of the given document type.

    Replaces ``content`` with ``receipt_no`` and the trimmed ``receipt``.
    """
    # Splitting on the literal heading and prepending it again lets the regex search skip ahead.
    chunks = split(utf8_text(col("content")), rf"(?U){_HEADING}(?<=\s{_HEADING})(?=\s)")
    documents = transform(
        chunks,
        lambda chunk, i: strip(concat(when(i > 0, _HEADING).otherwise(""), chunk)),
    )
    marker = concat(lit(kind), lit(":"))
    receipts = F.filter(documents, lambda document: document.contains(marker))
    return explode_with_position(files, receipts, "receipt_no", "receipt").drop(
        "content"
    )


@cache
def unidentified_reject(raw: str) -> Column:
    """Return a document reject if the number or a valid date is missing, otherwise null."""
    number_reject = when(
        isnull("num_documento"), document_reject("no document number", raw)
    )
    return number_reject.when(
        isnull("fecha_documento"), document_reject("no real date", raw)
    )


@cache
def _detail_columns(kind: str) -> dict[str, Column]:
    null_string = lit(None).cast("string")
    return {
        "tipo_documento": lit(kind),
        **{
            name: field("receipt", pattern)
            for name, pattern in _TEXT_FIELD_PATTERNS.items()
        },
        **{
            name: field("receipt", pattern) if kind == CREDIT_NOTE else null_string
            for name, pattern in _REFUNDED_INVOICE_PATTERNS.items()
        },
        **{
            name: extract_amount("receipt", label + AMOUNT_PATTERN)
            for name, label in _AMOUNT_LABELS.items()
        },
        "base_imponible_16": extract_amount("base_and_vat", _BASE_AND_VAT_PATTERN, 1),
        "iva_16": extract_amount("base_and_vat", _BASE_AND_VAT_PATTERN, 2),
        "medios_pago": serialize_receipt_tenders("tenders"),
    }


def identify_receipts(files: DataFrame, kind: Column | str) -> DataFrame:
    """Split journals and add each receipt's number and date, setting ``reject`` if either is missing."""
    number_exprs = (
        when(lit(kind) == k, field("receipt", rf"{k}:\s+(\d+)"))
        for k in (INVOICE, CREDIT_NOTE)
    )
    receipts = compute_once(
        split_journals(files, kind),
        num_documento=coalesce(*number_exprs),
        fecha_documento=extract_date("receipt"),
    )
    return receipts.withColumn("reject", unidentified_reject("receipt"))


def parse_journals(
    files: DataFrame, kind: str, tenders: Sequence[str] = KNOWN_TENDERS
) -> DataFrame:
    """Parse journals into one row per receipt of the given type, including a typed ``tenders`` array."""
    extracted_columns = {
        "tenders": parse_receipt_tenders("receipt", tenders),
        "base_and_vat": find("receipt", _BASE_AND_VAT_PATTERN, 0),
    }
    receipts = identify_receipts(files, kind).withColumns(extracted_columns)
    return receipts.withColumns(_detail_columns(kind)).drop("receipt", "base_and_vat")

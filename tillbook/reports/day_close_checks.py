"""Z report (day-close) checks: internal consistency, continuity and reconciliation with daily invoices."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    exists,
    expr,
    isnotnull,
    lit,
    try_element_at,
    when,
    zeroifnull,
)

from tillbook.extract.day_closes import (
    last_document,
    explode_section_amounts,
    with_day_tenders,
    with_tax_columns,
)
from tillbook.functions.amounts import (
    MONEY_TYPE,
    cents,
    parse_counter,
    sum_cents,
    sum_counts,
)
from tillbook.operators.groups import min_row_per_key, union_all
from tillbook.operators.sequences import Sequences
from tillbook.versions import deduplicate_journal_invoices, deduplicate_z_reports

_PRINTER_DAY_KEY = ["serial_impresora", "fecha"]

# Maps each printed section total to the components that must sum to it.
_TOTAL_COMPONENTS = {
    "subtotal": ("exento", "bi_g16", "bi_r8", "bi_a31", "percibido"),
    "iva": ("iva_g16", "iva_r8", "iva_a31"),
    "total": ("subtotal", "iva", "igtf"),
}


def reconcile_invoices(reports: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile the invoice counts and totals on Z reports against the invoices, per printer and day."""
    deduped_reports = deduplicate_z_reports(
        with_tax_columns(reports, "ventas"),
        "fecha_reporte",
        "num_facturas",
        "total_venta",
    )
    deduped_invoices = deduplicate_journal_invoices(
        invoices, ["fecha_documento", "total"]
    )
    combined = union_all(
        deduped_reports.withColumnRenamed("fecha_reporte", "fecha"),
        deduped_invoices.withColumnRenamed("fecha_documento", "fecha"),
    )
    has_report = count("id_reporte_z") > 0
    daily_totals = combined.groupBy(*_PRINTER_DAY_KEY).agg(
        when(has_report, sum_counts("num_facturas")).alias("z_invoices"),
        count("num_documento").alias("invoices"),
        when(has_report, sum_cents("total_venta")).alias("z_total"),
        sum_cents("total").alias("invoice_total"),
    )
    status = """CASE WHEN z_total IS NULL THEN 'no_z'
                     WHEN invoices = 0 AND z_invoices > 0 THEN 'no_invoices'
                     WHEN z_invoices = invoices AND z_total = invoice_total THEN 'match'
                     ELSE 'mismatch' END"""
    return daily_totals.withColumn("status", expr(status))


def reconcile_tenders(reports: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile the payments on Z reports against those on invoices, per printer, day and tender type."""
    deduped_reports = deduplicate_z_reports(
        with_day_tenders(reports), "fecha_reporte", "tenders"
    )
    deduped_invoices = deduplicate_journal_invoices(
        invoices, ["fecha_documento", "tenders"]
    )
    combined = union_all(
        deduped_reports.selectExpr(
            "serial_impresora", "fecha_reporte AS fecha", "inline(tenders)"
        ),
        deduped_invoices.selectExpr(
            "serial_impresora",
            "fecha_documento AS fecha",
            "num_documento",
            "inline(tenders)",
        ),
    )
    tender_totals = combined.groupBy(*_PRINTER_DAY_KEY, "medio").agg(
        sum_counts("n_payments").alias("z_payments"),
        count("num_documento").alias("receipt_payments"),
        sum_cents("amount").alias("z_amount"),
        sum_cents("monto").alias("receipt_amount"),
    )
    return tender_totals.withColumn(
        "difference", expr("z_amount - receipt_amount").cast(MONEY_TYPE)
    )


def _total_discrepancy(total: str, components: tuple[str, ...]) -> Column:
    def get_amount(line: str) -> Column:
        return cents(try_element_at("figures", lit(line)))

    return cents(
        get_amount(total)
        - reduce(add, (zeroifnull(get_amount(line)) for line in components))
    )


def check_section_totals(reports: DataFrame) -> DataFrame:
    """Compute the difference between each printed total and the sum of its components, per file and section."""
    diffs = {
        f"{total}_diff": _total_discrepancy(total, components)
        for total, components in _TOTAL_COMPONENTS.items()
    }
    non_null_diffs = array_compact(array(*diffs))
    status = (
        when(exists(non_null_diffs, lambda diff: diff != 0), "wrong")
        .when(array_size(non_null_diffs) < len(diffs), "incomplete")
        .otherwise("ok")
    )
    sections = explode_section_amounts(reports).withColumns(diffs)
    return sections.select("filename", "section", *diffs, status.alias("status"))


def check_continuity(reports: DataFrame) -> DataFrame:
    """Count missing reports, elapsed days and unaccounted invoices between each printer's consecutive Z reports."""
    parsed_reports = reports.withColumns(
        {
            "z_number": parse_counter("id_reporte_z"),
            "last_invoice": parse_counter(last_document("ultima_factura")["numero"]),
            "issued": parse_counter(col("num_facturas").cast("string")),
        }
    )
    deduped_reports = min_row_per_key(
        parsed_reports.filter(isnotnull("z_number")),
        ["serial_impresora", "z_number"],
        ["filename", "fecha_reporte", "last_invoice", "issued"],
    )
    ordered_reports = Sequences.of(
        deduped_reports.drop("filename"), ["serial_impresora"], ["z_number"]
    )
    return ordered_reports.with_previous("fecha_reporte", "last_invoice").selectExpr(
        "serial_impresora",
        "z_number",
        "fecha_reporte",
        "z_number - previous.z_number - 1 AS missing_reports",
        "datediff(fecha_reporte, previous.fecha_reporte) AS days_since",
        "last_invoice - previous.last_invoice - issued AS unaccounted_invoices",
    )

"""Anomaly detection for day-closes (Z reports), relative to each printer's own history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    zeroifnull,
)

from tillbook.extract.day_closes import with_day_tenders, with_tax_columns
from tillbook.operators.lookup import salted_left_join
from tillbook.operators.rows import make_struct
from tillbook.operators.sequences import Sequences
from tillbook.storage.scratch import materialize
from tillbook.versions import deduplicate_z_reports

# Deductions from daily sales: signal name -> (report section, total column).
_ADJUSTMENTS = {
    "voids": ("anulaciones", "total_anulaciones"),
    "discounts": ("descuentos", "total_descuentos"),
    "corrections": ("correcciones", "total_correcciones"),
    "refunds": ("nc", "total_nota_credito"),
}
# Name regexes for the tenders most prone to misuse. All other tenders are cards.
_TENDER_PATTERNS = {
    "cash": "^EFEC",
    "transfers": "^ZELLE| - PM$",
    "on_account": "^(CXC|SALDO)",
}
_SIGNALS = [*_ADJUSTMENTS, *_TENDER_PATTERNS]

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
# Most days have no voids, so without a floor on the spread a one-cent void would get an infinite score.
_MIN_SPREAD = 0.03


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))


def _sum_tender_amounts(name_pattern: str = "") -> Column:
    amounts = F.filter("tenders", lambda tender: tender["medio"].rlike(name_pattern))[
        "amount"
    ]
    return aggregate(
        amounts, lit(0.0), lambda total, amount: total + zeroifnull(F.abs(amount))
    )


def _compute_signals(reports: DataFrame) -> DataFrame:
    """Return deduplicated day-closes with each signal as a ratio between 0 and 1."""
    sections = [section for section, _ in _ADJUSTMENTS.values()]
    enriched = with_day_tenders(with_tax_columns(reports, "ventas", *sections))
    sales = F.abs("total_venta")
    tendered = _sum_tender_amounts()
    ratios = {
        **{
            name: _safe_ratio(F.abs(total), F.abs(total) + sales)
            for name, (_, total) in _ADJUSTMENTS.items()
        },
        **{
            name: _safe_ratio(_sum_tender_amounts(pattern), tendered)
            for name, pattern in _TENDER_PATTERNS.items()
        },
    }
    return deduplicate_z_reports(
        enriched.withColumns(ratios),
        "fecha_reporte",
        "etiqueta",
        "num_facturas",
        *_SIGNALS,
    )


def _robust_z_score(signal: str) -> Column:
    """Compute a robust z-score: one-sided for adjustments (low values are harmless), two-sided for tenders."""
    value = col(signal)
    q1, median, q3 = (get(f"{signal}_quartiles", i) for i in range(3))
    spread = greatest((q3 - q1) / _IQR_PER_SIGMA, lit(_MIN_SPREAD))
    deviation = value - median
    if signal in _TENDER_PATTERNS:
        # Allow for sampling noise: on days with few invoices, a single payment can shift the tender mix.
        standard_error = 0.5 / sqrt(greatest("num_facturas", lit(1)))
        deviation = F.abs(deviation)
        spread = greatest(spread, standard_error)
    return make_struct(
        score=deviation / spread, signal=lit(signal), value=value, usual=median
    )


def rank_day_closes(reports: DataFrame) -> DataFrame:
    """Rank all day-closes by descending anomaly score, reporting the highest-scoring signal for each."""
    day_closes = materialize(_compute_signals(reports))
    printer_stats = day_closes.groupBy("serial_impresora").agg(
        count("*").alias("printer_days"),
        *(
            percentile_approx(s, [0.25, 0.5, 0.75]).alias(f"{s}_quartiles")
            for s in _SIGNALS
        ),
    )
    with_stats = salted_left_join(day_closes, printer_stats, ["serial_impresora"])
    with_top_signal = with_stats.withColumn(
        "worst", greatest(*map(_robust_z_score, _SIGNALS))
    )
    id_columns = [
        "serial_impresora",
        "id_reporte_z",
        "fecha_reporte",
        "etiqueta",
        "filename",
    ]
    scored = with_top_signal.select(*id_columns, "worst.*", "printer_days", *_SIGNALS)
    ordered = Sequences.of(
        scored.withColumn("place", -col("score")), [], ["place", "filename"]
    )
    return ordered.with_running_total("rank", lit(1)).select("rank", *scored.columns)

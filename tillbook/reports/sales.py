"""Summaries of sales, taxes, tenders and deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    struct,
    substring,
    trunc,
    when,
)

from tillbook.extract.dishes import parse_order_dishes, parse_receipt_dishes
from tillbook.extract.printer import SERIAL_PATTERN
from tillbook.extract.receipts import CREDIT_NOTE, INVOICE
from tillbook.extract.tenders import deserialize_receipt_tenders
from tillbook.functions.amounts import ratio, sum_cents, sum_counts, sum_subtotals
from tillbook.functions.dates import (
    ISO_DATE,
    truncate_to_month,
    parse_date,
    parse_gateway_time,
)
from tillbook.functions.text import field
from tillbook.operators.groups import union_all, rollup_with_totals
from tillbook.versions import (
    deduplicate_documents,
    deduplicate_invoices,
    deduplicate_journal_invoices,
    get_non_stub_invoices,
)

_TAX_AMOUNTS = ("subtotal", "base_imponible_16", "iva_16", "igtf", "total")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000


def vat_book(history: DataFrame) -> DataFrame:
    """Aggregate sales and taxes net of credit notes by month and branch, with monthly and grand totals."""
    doc_type = col("tipo_documento")
    documents = deduplicate_documents(
        history.filter(doc_type.isin(INVOICE, CREDIT_NOTE)), "etiqueta"
    )
    sign = when(doc_type == INVOICE, 1).otherwise(-1)
    branch_totals = documents.groupBy(
        truncate_to_month("fecha_documento").alias("month"), "etiqueta"
    ).agg(
        count_if(doc_type == INVOICE).alias("invoices"),
        count_if(doc_type == CREDIT_NOTE).alias("credit_notes"),
        *(sum_cents(sign * col(name)).alias(name) for name in _TAX_AMOUNTS),
    )
    return rollup_with_totals(
        branch_totals,
        "month",
        "etiqueta",
        *(sum_counts(name).alias(name) for name in ("invoices", "credit_notes")),
        *(sum_subtotals(name).alias(name) for name in _TAX_AMOUNTS),
    )


def tender_shares(history: DataFrame) -> DataFrame:
    """Return the payment count, amount and share of the branch's monthly total by branch, month and tender."""
    payments = deduplicate_invoices(history, "etiqueta").select(
        "etiqueta",
        truncate_to_month("fecha_documento").alias("month"),
        inline(deserialize_receipt_tenders("medios_pago")),
    )
    tender_totals = payments.groupBy("etiqueta", "month", "medio").agg(
        count("*").alias("payments"), sum_cents("monto").alias("amount")
    )
    monthly_total = F.sum("amount").over(Window.partitionBy("etiqueta", "month"))
    return (
        tender_totals.withColumn("taken", monthly_total)
        .withColumn("share", ratio("amount", "taken"))
        .drop("taken")
    )


def ticket_quantiles(history: DataFrame) -> DataFrame:
    """Compute the approximate median and upper quantiles of invoice totals by branch and month."""
    invoices = get_non_stub_invoices(history, "etiqueta").filter(isnotnull("total"))
    quantiles = percentile_approx(
        "total", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return invoices.groupBy(
        "etiqueta", truncate_to_month("fecha_documento").alias("month")
    ).agg(
        count("*").alias("invoices"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def daily_dollar_rates(attempts: DataFrame) -> DataFrame:
    """Return each day's most frequent USD rate as ``rate_date, rate``. Using the mode guards against typos."""
    quotes = attempts.filter("moneda_cambio = 'USD' AND tasa_cambio > 0").select(
        parse_gateway_time("fecha_transaccion").cast("date").alias("rate_date"),
        "tasa_cambio",
    )
    rate_counts = (
        quotes.groupBy("rate_date", "tasa_cambio")
        .count()
        .filter(isnotnull("rate_date"))
    )
    most_frequent_rate = min_by("tasa_cambio", struct(-col("count"), "tasa_cambio"))
    return rate_counts.groupBy("rate_date").agg(most_frequent_rate.alias("rate"))


def dollar_sales(history: DataFrame, attempts: DataFrame) -> DataFrame:
    """Aggregate daily sales by branch and convert them to USD at the latest rate as of each day."""
    invoices = get_non_stub_invoices(history, "etiqueta").withColumnRenamed(
        "fecha_documento", "fecha"
    )
    sales = invoices.groupBy("etiqueta", "fecha").agg(
        count("*").alias("invoices"), sum_cents("total").alias("total_bs")
    )
    # The as-of window runs over at most two rows per calendar day, never over individual sales or quotes.
    calendar = union_all(
        history.selectExpr("fecha_documento AS fecha").distinct(),
        daily_dollar_rates(attempts).selectExpr(
            "rate_date AS fecha", "struct(*) AS quote"
        ),
    )
    forward_filled = calendar.withColumn(
        "latest", F.max("quote").over(Window.orderBy("fecha"))
    )
    rates = forward_filled.filter(isnull("quote")).select("fecha", "latest.*")
    sales_with_rates = sales.join(broadcast(rates), "fecha", "left")
    return sales_with_rates.select(
        *sales.columns,
        "rate_date",
        "rate",
        ratio("total_bs", "rate").alias("total_usd"),
    )


def _order_week_start() -> Column:
    return trunc(parse_date(substring("fecha_pedido", 1, 10), ISO_DATE), "week").alias(
        "week"
    )


def delivery_payouts(orders: DataFrame) -> DataFrame:
    """Aggregate cancellations, claims, commission and payouts of current orders by store and week."""
    is_cancelled = expr("estado_pedido <=> 'Cancelado'")
    amount_columns = {
        "gross": "total_pedido",
        "commission": "comision",
        "paid_out": "monto_pago",
    }
    return orders.groupBy("id_local", _order_week_start()).agg(
        count("*").alias("orders"),
        count_if(is_cancelled).alias("cancelled"),
        count_if(expr("tiene_reclamos = 'Sí'")).alias("claims"),
        count_if(expr("es_pagadero = 'Sí' AND pagado IS DISTINCT FROM 'Sí'")).alias(
            "unpaid"
        ),
        *(
            sum_cents(when(~is_cancelled, col(source))).alias(name)
            for name, source in amount_columns.items()
        ),
    )


def weekly_dish_sales(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate line count, units and amount (till sales only) by branch, week, channel and dish.

    ``receipts`` are invoices with their raw text; they are deduplicated, keeping the first copy.
    ``orders`` are current delivery orders; cancelled orders are excluded.
    """
    parsed_receipts = receipts.withColumns(
        {
            "serial_impresora": field("receipt", SERIAL_PATTERN),
            "dishes": parse_receipt_dishes("receipt"),
        }
    )
    invoices = deduplicate_journal_invoices(
        parsed_receipts, ["etiqueta", "fecha_documento", "dishes"]
    )
    non_cancelled_orders = orders.filter("estado_pedido IS DISTINCT FROM 'Cancelado'")
    invoice_week = trunc("fecha_documento", "week").alias("week")
    items_by_channel = {
        "till": invoices.select("etiqueta", invoice_week, inline("dishes")),
        "delivery": non_cancelled_orders.select(
            "etiqueta", _order_week_start(), inline(parse_order_dishes("articulos"))
        ),
    }
    line_items = union_all(
        *(
            df.withColumn("channel", lit(channel))
            for channel, df in items_by_channel.items()
        )
    )
    return line_items.groupBy("etiqueta", "week", "channel", "dish").agg(
        count("*").alias("lines"),
        F.sum("units").alias("units"),
        when(col("channel") == "till", sum_cents("amount")).alias("amount"),
    )

"""Business reports on taxes, sales, fees, deliveries and customers."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import feeds
from tillbook.extract.receipts import INVOICE, identify_receipts
from tillbook.extract.rejects import filter_accepted
from tillbook.lake import select_feed_files
from tillbook.mail.routing import preview_pending_rows
from tillbook.operators.groups import union_all
from tillbook.queries.common import new_warehouse, read_lake, read_mailbox
from tillbook.reports import customers, payments, sales
from tillbook.sources.inputs import read_input
from tillbook.tables import CUSTOMER_NAMES
from tillbook.versions import (
    ORDER_KEY,
    ORDER_RANK_COLUMNS,
    get_lake_order_versions,
    get_latest_orders,
    get_stored_order_versions,
)


def vat_sales_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and taxes per month and branch, net of credit notes, for the tax return."""
    return sales.vat_book(read_input(spark, data_dir, "fiscal_history"))


def tender_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment method breakdown per branch and month."""
    return sales.tender_shares(read_input(spark, data_dir, "fiscal_history"))


def sales_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each branch's daily sales in dollars, using the latest exchange rate from the card gateway."""
    history = read_input(spark, data_dir, "fiscal_history")
    return sales.dollar_sales(history, read_input(spark, data_dir, "gateway_history"))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of invoice totals per branch and month."""
    return sales.ticket_quantiles(read_input(spark, data_dir, "fiscal_history"))


def card_fee_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize three processors' emailed statements to one schema to compare fees and tax withheld."""
    processor_feeds = [
        feeds.BATCH_DETAILS,
        feeds.MAIL_JSON_STATEMENTS,
        feeds.CSV_STATEMENTS,
    ]
    return payments.card_fees(
        preview_pending_rows(read_mailbox(spark, data_dir), processor_feeds)
    )


def _read_current_orders(
    spark: SparkSession, data_dir: str, *details: str
) -> DataFrame:
    stored_versions = get_stored_order_versions(
        read_input(spark, data_dir, "delivery_history")
    )
    versions = union_all(
        stored_versions, get_lake_order_versions(read_lake(spark, data_dir))
    )
    return get_latest_orders(versions.select(*ORDER_KEY, *ORDER_RANK_COLUMNS, *details))


def delivery_payout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's weekly orders, cancellations, claims, commission and outstanding payouts."""
    return sales.delivery_payouts(_read_current_orders(spark, data_dir))


def dish_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly dish sales per branch, both in store and by delivery."""
    journals = select_feed_files(read_lake(spark, data_dir), feeds.INVOICES)
    receipts = filter_accepted(identify_receipts(journals, INVOICE))
    return sales.weekly_dish_sales(
        receipts, _read_current_orders(spark, data_dir, "articulos")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per branch and month, with totals that avoid double counting."""
    return customers.estimate_distinct_customers(
        read_input(spark, data_dir, "fiscal_history")
    )


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax IDs on a disproportionate share of invoices, such as placeholders and house accounts."""
    return customers.estimate_frequent_customers(
        read_input(spark, data_dir, "fiscal_history")
    )


def customer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer table, which tracks the names each tax ID was invoiced under over time."""
    warehouse = new_warehouse(spark)
    history = read_input(spark, data_dir, "fiscal_history")
    warehouse.replace(CUSTOMER_NAMES, customers.build_name_history(history))
    return warehouse.read(CUSTOMER_NAMES)


def payer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tax IDs that share payment cards or phone numbers, directly or transitively."""
    return customers.cluster_payers(read_input(spark, data_dir, "gateway_history"))

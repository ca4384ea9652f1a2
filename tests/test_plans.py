"""Test physical plan properties that only matter at scale, where other tests would miss a regression."""

import re
from datetime import date

import pytest

from tillbook import feeds, lake
from tillbook.mail.attachments import fetch
from tillbook.mail.mailbox import Mailbox
from tillbook.mail.routing import claims, with_fetch_status
from tillbook.queries import business, mail_reading
from tillbook.sources.inputs import read_input
from tillbook.storage.scratch import materialize
from tillbook.tables import INVOICES


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_exchanges(plan, *columns, step="Exchange"):
    """Count the plan nodes of type ``step`` (shuffles by default) whose input includes any of ``columns``."""
    inputs = re.findall(rf"\) {step}\nInput \[\d+\]: \[(.*)\]", plan)
    return sum(
        not set(re.findall(r"(\w+)#", attributes)).isdisjoint(columns)
        for attributes in inputs
    )


@pytest.mark.parametrize("feed", feeds.ALL_LAKE_FEEDS, ids=lambda feed: feed.name)
def test_extractors_never_shuffle_and_only_workbooks_need_python(
    spark, data_dir, plan_of, feed
):
    plan = plan_of(
        lake.extract_feed_rows(read_input(spark, data_dir, "lake_objects"), feed)
    )
    assert "Exchange" not in plan and "EvalPython" not in plan
    assert ("MapInArrow" in plan) == ("XLS" in feed.names)


def test_scope_filter_is_pushed_down_to_parquet_scan(spark, data_dir, plan_of):
    scoped_df = lake.filter_by_scope(
        read_input(spark, data_dir, "lake_objects"), "NORTE", "2026/03/02"
    )
    assert "StringStartsWith(path,NORTE/2026/03/02/)" in plan_of(scoped_df)


def test_routing_shuffles_attachment_content_once(spark, data_dir, plan_of):
    mailbox = Mailbox.read(spark, data_dir)
    claims_df = claims(mailbox.pending(), feeds.MAIL_FEEDS)
    assert count_exchanges(plan_of(claims_df), "payload", "nodes") == 0
    plan = plan_of(
        with_fetch_status(fetch(claims_df, mailbox.attachments, materialize))
    )
    assert (
        count_exchanges(plan, "data", "content")
        == count_exchanges(plan, "data", "content", step="Sort")
        == 1
    )


def test_attachment_status_does_not_decode_or_shuffle_data(spark, data_dir, plan_of):
    plan = plan_of(mail_reading.route_attachments(spark, data_dir))
    assert "unbase64" not in plan and count_exchanges(plan, "data") == 0


def test_month_filter_prunes_invoice_partitions(spark, data_dir, warehouse, plan_of):
    history_df = read_input(spark, data_dir, "fiscal_history")
    warehouse.append(INVOICES, history_df)
    december_df = warehouse.read(INVOICES, month=date(2025, 12, 24))
    assert re.search(
        r"PartitionFilters: .*\(month#\d+ = 2025-12-01\)", plan_of(december_df)
    )
    assert (
        december_df.count()
        == history_df.filter("fecha_documento LIKE '2025-12-%'").count()
        > 0
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "query",
    [
        business.sales_in_dollars,
        mail_reading.route_attachments,
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(spark, data_dir, plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(query(spark, data_dir)))

"""Test mail parsing edge cases that the sample tables do not cover. All messages are synthetic."""

import json
import re

import pytest

from tests.compare import collect_rows
from tests.samples import make_file_part, create_df, make_message, make_text_part
from tillbook.mail.mailbox import messages_by_label
from tillbook.mail.mime import mime_parts, with_nodes
from tillbook.mail.routing import with_fetch_status


@pytest.mark.parametrize("depth", [700, 20_000])
def test_flattens_deeply_nested_mime_tree(spark, depth):
    nested_json = (
        '{"parts": [' * depth
        + json.dumps(make_file_part("deep.txt", "a"))
        + "]}" * depth
    )
    parts_df = mime_parts(
        create_df(
            spark,
            "mail_messages",
            [make_message("m", nested_json, make_file_part("last.txt", "b"))],
        )
    )
    attachments_df = parts_df.filter("filename != ''").select(
        "filename", "part_no", "parent_no", "depth"
    )
    assert sorted(map(tuple, attachments_df.collect())) == [
        ("deep.txt", depth + 1, depth, depth + 1),
        ("last.txt", depth + 2, 0, 1),
    ]


def test_keeps_parts_with_malformed_fields(spark):
    malformed_part = {
        "mimeType": "odd",
        "body": "none",
        "parts": [{"mimeType": "inner", "parts": 3}, "{}"],
    }
    parts_df = mime_parts(
        create_df(
            spark,
            "mail_messages",
            [make_message("m", malformed_part, '{"mimeType": "x"} tail')],
        )
    )
    sorted_rows = collect_rows(parts_df.orderBy("part_no"))
    assert [row["mime_type"] for row in sorted_rows] == [
        "multipart/mixed",
        "odd",
        "inner",
    ]


def test_lists_message_once_per_known_label(spark):
    duplicates = [
        make_message(
            "m1", make_file_part("a.txt", "a"), labels=["x", "y", "x", "unknown", None]
        )
    ] * 2
    messages_df = create_df(
        spark, "mail_messages", [*duplicates, make_message("m2", labels=None)]
    )
    labels_df = create_df(
        spark,
        "mail_labels",
        [{"id": "x", "name": "Sur"}, {"id": "y", "name": "cañada"}],
    )
    result_df = messages_by_label(messages_df, labels_df).select(
        "msg_id", "label", "n_headers", "n_children"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("m1", "CAÑADA", 2, 1),
        ("m1", "SUR", 2, 1),
    ]


@pytest.mark.parametrize("bodies", [False, True])
def test_returns_data_only_for_text_parts_when_requested(spark, bodies):
    messages_df = create_df(
        spark,
        "mail_messages",
        [make_message("m", make_text_part("a"), make_text_part("b", "image/png"))],
    )
    _, text, image = with_nodes(messages_df, bodies).first()["nodes"]
    assert (bool(text.data), text.has_data, image.data, image.has_data) == (
        bodies,
        True,
        None,
        True,
    )


def test_flags_first_failed_attachment_per_feed(spark):
    parts = [(0, "ok"), (0, "missing"), (0, "invalid"), (1, "ok"), (2, "invalid")]
    claims_df = spark.createDataFrame(
        [
            ("m", "A", f"{9 - n}.txt", f"id{n}", status, feed_no, n)
            for n, (feed_no, status) in enumerate(parts)
        ],
        [
            "msg_id",
            "etiqueta",
            "filename",
            "attachment_id",
            "status",
            "feed_no",
            "part_no",
        ],
    )
    routes = with_fetch_status(claims_df).orderBy("part_no").collect()
    assert [row.part_no for row in routes if row.at_fault] == [1, 4]
    assert [row.part_no for row in routes if row.fetched] == [3]
    assert [row.part_no for row in routes if row.reached] == [0, 1, 2, 3]

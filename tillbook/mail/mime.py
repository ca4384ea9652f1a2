"""Flatten each message's MIME tree within its own row, without a shuffle.

Spark has no recursive types. ``from_json`` would re-parse each subtree at every level and fails at
a depth of 500, so a small Arrow UDF traverses each tree once instead.
"""

import json
import sys
from contextlib import suppress
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, concat, expr, lit
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.operators.rows import compute_once, make_struct

_INT_FIELDS = dict.fromkeys(["part_no", "parent_no", "depth"], pa.int32())
_STRING_FIELDS = dict.fromkeys(
    ["mime_type", "filename", "attachment_id", "data"], pa.string()
)
_NODES_TYPE = pa.list_(
    pa.struct(_INT_FIELDS | _STRING_FIELDS | {"has_data": pa.bool_()})
)
_BODY_TYPES = (b"text/plain", b"text/html")

# Pickle this module by value so that executors can run the UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _parse_json(text: str) -> object:
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    recursion_limit = sys.getrecursionlimit()
    try:
        return decoder.decode(text)
    except RecursionError:
        # Unlike the C scanner, the pure-Python scanner is bounded only by the recursion limit.
        decoder.scan_once = py_make_scanner(decoder)
        sys.setrecursionlimit(recursion_limit + 2 * len(text))
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(recursion_limit)


def _extract_node_fields(part: dict, include_body: bool) -> tuple:
    body = part["body"] if isinstance(part.get("body"), dict) else {}
    values = (
        part.get("mimeType"),
        part.get("filename"),
        body.get("attachmentId"),
        body.get("data"),
    )
    *metadata, data = (
        value.encode(errors="replace") if isinstance(value, str) else None
        for value in values
    )
    return (
        *metadata,
        data if include_body and metadata[0] in _BODY_TYPES else None,
        bool(data),
    )


def _flatten_parts(children: list[str | None], include_body: bool) -> list[tuple]:
    """Return the root's descendants in depth-first order, skipping anything that is not a JSON object."""
    nodes, stack = [], []
    for text in reversed(children):
        with suppress(ValueError):
            stack.append((_parse_json(text or ""), 0, 1))
    while stack:
        part, parent_no, depth = stack.pop()
        if isinstance(part, dict):
            nodes.append(
                (
                    len(nodes) + 1,
                    parent_no,
                    depth,
                    *_extract_node_fields(part, include_body),
                )
            )
            if isinstance(part.get("parts"), list):
                stack += [
                    (child, len(nodes), depth + 1) for child in reversed(part["parts"])
                ]
    return nodes


def _parse_descendant_nodes(trees: pa.Array, with_bodies: pa.Array) -> pa.Array:
    messages = zip(trees.to_pylist(), with_bodies.to_pylist(), strict=True)
    return pa.array(
        [
            _flatten_parts(children or [], include_body)
            for children, include_body in messages
        ],
        _NODES_TYPE,
    )


def with_nodes(messages: DataFrame, bodies: Column | bool = False) -> DataFrame:
    """Add ``nodes``, the MIME parts numbered depth-first starting from 0 at the root.

    Non-root nodes include ``data`` only for text parts of messages where ``bodies`` is true.
    """
    root = make_struct(
        part_no=lit(0),
        parent_no=lit(None),
        depth=lit(0),
        mime_type="payload.mimeType",
        filename="payload.filename",
        attachment_id="payload.body.attachmentId",
        data="payload.body.data",
        has_data=expr("coalesce(payload.body.data != '', false)"),
    )
    descendants = arrow_udf(_parse_descendant_nodes, from_arrow_type(_NODES_TYPE))(
        "payload.parts", lit(bodies)
    )
    return compute_once(messages, nodes=concat(array(root), descendants))


def mime_parts(messages: DataFrame) -> DataFrame:
    """Return one row per MIME part of each distinct message, with its parent and depth."""
    parts = with_nodes(messages).selectExpr("id AS msg_id", "inline(nodes)")
    return parts.drop("data").distinct()

"""Extract the body text of a message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    transform,
    when,
)

from tillbook.functions.encodings import urlsafe_base64_bytes, utf8_text
from tillbook.functions.html_text import html_text
from tillbook.operators.rows import compute_once


def _first_text_part(mime_type: str) -> Column:
    """Return the text of the first decodable part of this type, using the root only if it has no children."""
    candidates = F.filter(
        "nodes", lambda node: (node["part_no"] > 0) | (array_size("nodes") == 1)
    )
    matching = F.filter(
        candidates, lambda node: (node["mime_type"] == mime_type) & (node["data"] != "")
    )
    decoded = transform(matching, lambda node: urlsafe_base64_bytes(node["data"]))
    return utf8_text(get(array_compact(decoded), 0))


def with_body(messages: DataFrame, should_decode: Column | bool = True) -> DataFrame:
    """Add ``body`` and its ``source`` to messages whose ``nodes`` include body data.

    Prefer non-blank plain text, then HTML converted to text, then an empty body. Messages where
    ``should_decode`` is false get an empty body without being decoded.
    """
    should_decode = lit(should_decode)
    has_plain = coalesce(col("plain").rlike(r"(?U)\S"), lit(False))
    with_plain = compute_once(
        messages, plain=when(should_decode, _first_text_part("text/plain"))
    )
    with_html = compute_once(
        with_plain, html=when(should_decode & ~has_plain, _first_text_part("text/html"))
    )
    return compute_once(
        with_html,
        source=when(has_plain, "plain")
        .when(isnotnull("html"), "html")
        .otherwise("none"),
        body=coalesce(when(has_plain, col("plain")), html_text(col("html")), lit("")),
    ).drop("plain", "html")

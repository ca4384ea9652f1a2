"""Extract plain text from HTML documents."""

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace
from pyspark.sql.types import StringType

from tillbook.functions.text import strip

_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+(?:>|\z)"""
_MARKUP_PATTERN = "|".join(
    [
        r"!--.*?(?:-->|\z)",
        rf"(script|style)(?=[\s/>]){_REST_OF_TAG}.*?(?:</\1\s*>|\z)",
        r"[!?][^>]*+>?",
        rf"/?[a-z]{_REST_OF_TAG}",
    ]
)


def _decode_entities(text: Column) -> Column:
    """Decode HTML entities with a pandas UDF, since Spark has no built-in for the ~2,000 named ones."""

    @pandas_udf(StringType())
    def unescape(texts: pd.Series) -> pd.Series:
        return texts.map(html.unescape, na_action="ignore")

    # ``html.unescape`` fails on numeric references with thousands of digits, which are invalid anyway.
    unpadded = regexp_replace(text, r"&#0+(?=\d)", "&#")
    return unescape(regexp_replace(unpadded, r"&#\d{8,};?", "\ufffd"))


def html_text(markup: Column) -> Column:
    """Extract the text nodes, one per line, excluding the doctype, comments, scripts and styles."""
    lines = regexp_replace(markup, f"(?is)(?:<(?:{_MARKUP_PATTERN}))++", "\n")
    return strip(regexp_replace(_decode_entities(lines), r"\n{3,}", "\n\n"))

"""Reference implementations for data lake file listing and ingestion."""

import re
from fnmatch import fnmatchcase
from functools import cached_property

from tests.brute_force import files
from tests.brute_force.values import day, digest, grouped

FILENAME_PATTERNS = {
    "z": ["REPZ*.TXT"],
    "facturas": ["FAC*.TXT"],
    "nc": ["NDC*.TXT", "NC*.TXT"],
    "ubii": ["*LIQUIDACION*.XLSX", "*LIQUIDACION*.XLS"],
    "pedidosya": ["*ORDERDETAILS*.XLSX", "*ORDERDETAILS*.XLS"],
    "megasoft": ["*TRANSACCIONES*.XLSX", "*TRANSACCIONES*.XLS"],
    "credicard": ["*.JSON"],
}


def matches_any_pattern(filename, patterns):
    return filename is not None and any(
        fnmatchcase(filename.upper(), pattern) for pattern in patterns
    )


def with_path_metadata(lake_object):
    segments = lake_object["path"].split("/")
    return lake_object | {
        "basename": segments[-1],
        "etiqueta": segments[0].upper(),
        "folder_date": day("/".join(segments[:-1][1:4]), "%Y/%m/%d"),
        "feed": next(
            (
                f
                for f, patterns in FILENAME_PATTERNS.items()
                if matches_any_pattern(segments[-1], patterns)
            ),
            None,
        ),
    }


def _full_load_property(feed):
    return cached_property(lambda self: self.loaded(feed))

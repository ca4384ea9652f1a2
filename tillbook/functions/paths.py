"""Build and parse lake paths of the form ``BRANCH/yyyy/MM/dd/name``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    lower,
    regexp_extract,
    substring_index,
    upper,
)

from tillbook.functions.dates import FOLDER_DATE_FORMAT, parse_date


def build_lake_path(
    branch: Column | str, day: Column | str, filename: Column | str
) -> Column:
    return concat_ws(
        "/", branch, date_format(day, FOLDER_DATE_FORMAT.pattern), filename
    )


def basename(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def extract_branch(path: Column | str) -> Column:
    return upper(substring_index(path, "/", 1))


def extract_date_folders(path: Column | str) -> Column:
    """Extract the second to fourth directories, unparsed; empty if the path has fewer than four."""
    return regexp_extract(path, r"\A[^/]*/([^/]*/[^/]*/[^/]*)/", 1)


def folder_date(path: Column | str) -> Column:
    return parse_date(extract_date_folders(path), FOLDER_DATE_FORMAT)


def has_extension(filename: Column | str, *extensions: str) -> Column:
    """Return whether the file name has one of the given lower-case extensions, ignoring its case."""
    return lower(filename).rlike(rf"\.(?:{'|'.join(extensions)})\z")

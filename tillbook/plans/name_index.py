"""Persistent index of the file names that each feed has loaded.

The index is updated incrementally from the file log using a cursor. It is bucketed and sorted by name
in small row groups, so a lookup reads about one row group per name and live batch, regardless of history size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, try_element_at
from pyspark.sql.types import StructType

from tillbook.feeds import Feed, feeds_sharing_tables
from tillbook.functions.json_text import nested_literal
from tillbook.functions.paths import basename
from tillbook.operators.groups import union_all
from tillbook.sources.arrow_files import can_open
from tillbook.sources.parquet_files import look_up
from tillbook.storage.warehouse import Snapshot, Warehouse
from tillbook.tables import FILE_LOG, NAME_INDEX

_KEY = ["basename", "feed"]
_BUCKET_EXPR = "pmod(hash(basename), 16)"
_FILE_LOG_CURSOR = "name_index.file_log"
_LEDGER_IMPORTED_CURSOR = "name_index.ledger"


def refresh_name_index(
    warehouse: Warehouse, ledger: DataFrame | None = None
) -> Snapshot:
    """Index the files that have produced rows since the last refresh, and return the index snapshot.

    A ``ledger`` of ``feed, filename`` lists loads that predate this warehouse, so it is imported only once.
    """
    file_log = warehouse.snapshot(FILE_LOG)
    cursor = warehouse.cursor(_FILE_LOG_CURSOR)
    loaded_dfs = []
    with warehouse.batch() as batch:
        if file_log.batches_since(cursor):
            loaded_dfs.append(
                file_log.since(cursor).filter("n_rows > 0").select("feed", "filename")
            )
            batch.cursors[_FILE_LOG_CURSOR] = file_log.commit_no
        if ledger is not None and not warehouse.cursor(_LEDGER_IMPORTED_CURSOR):
            loaded_dfs.append(ledger.select("feed", "filename"))
            batch.cursors[_LEDGER_IMPORTED_CURSOR] = 1
        if loaded_dfs:
            files = union_all(*loaded_dfs).withColumn("basename", basename("filename"))
            names = (
                files.dropna().groupBy(_KEY).agg(F.min("filename").alias("filename"))
            )
            batch.write(NAME_INDEX, names.withColumn("bucket", expr(_BUCKET_EXPR)))
    return warehouse.snapshot(NAME_INDEX)


def find_loaded_names(
    files: DataFrame, index: Snapshot, feeds: Sequence[Feed]
) -> DataFrame:
    """Return the distinct ``feed, basename`` of files whose name is already loaded into their feed's table."""
    table_peers = feeds_sharing_tables(feeds)
    writers = {
        feed.name: [
            writer for writer, peers in table_peers.items() if feed.name in peers
        ]
        for feed in feeds
    }
    writer_feed = explode(
        try_element_at(nested_literal(writers, "map<string, array<string>>"), "feed")
    )
    lookup_keys = (
        files.select(_KEY)
        .distinct()
        .select("basename", col("feed").alias("asker"), writer_feed.alias("feed"))
    )
    uri = index.folder.uri()
    if can_open(uri):
        batch_uris = [f"{uri}/batch={name}" for name in reversed(index.live)]
        filename_field = StructType.fromDDL(index.table.ddl)["filename"]
        matches = look_up(
            lookup_keys,
            batch_uris,
            expr(f"'bucket=' || {_BUCKET_EXPR}"),
            _KEY,
            filename_field,
        )
    else:
        matches = lookup_keys.join(index.since(0), _KEY, "left_semi")
    return matches.selectExpr("asker AS feed", "basename").distinct()

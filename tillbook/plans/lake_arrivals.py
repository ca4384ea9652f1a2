"""Incremental lake load whose cost scales with the new files, not with the lake's size or history.

Applies to lakes stored as warehouse tables: files landed from mail, a packed directory tree, or
``DIVIDED_LAKE``. Each feed has its own cursor on the table, and loaded names are looked up in ``name_index``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_element_at

from tillbook.feeds import LAKE_FEEDS, Feed
from tillbook.functions.json_text import nested_literal
from tillbook.lake import classify_files, with_skipped_flag
from tillbook.plans.feed_loads import FeedLoadResult
from tillbook.plans.name_index import find_loaded_names, refresh_name_index
from tillbook.plans.process_lake import finish_lake_run, load_new_files
from tillbook.plans.runs import RunContext, RunReport
from tillbook.sources.lakes import Lake, DataFrameLake
from tillbook.sources.parquet_files import STORED_IN
from tillbook.storage.scratch import Staging
from tillbook.storage.warehouse import Table, Warehouse


def _find_new_files(
    lake: Lake, watermarks: Mapping[str, int], feeds: Sequence[Feed]
) -> DataFrame:
    feed_watermark = try_element_at(
        nested_literal(watermarks, "map<string, bigint>"), "feed"
    )
    new_files = classify_files(lake.listing, feeds).filter(
        col("commit_no") > feed_watermark
    )
    return new_files.select("path", "feed", "basename", STORED_IN)


def process_arrivals(
    lake_table: Table,
    warehouse: Warehouse,
    ledger: DataFrame | None = None,
    *,
    feeds: Sequence[Feed] = LAKE_FEEDS,
    run: RunContext | None = None,
) -> RunReport:
    """Load the files added to a lake table since the last run, deduplicating by name as in ``process_lake``.

    A skipped or corrupt file is therefore counted once rather than in every run. A feed whose table could
    not be written does not advance its cursor and catches up on the next run, as does a feed added later.
    ``ledger`` is read only by the first run that receives one.
    """
    run = run or RunContext()
    snapshot = warehouse.snapshot(lake_table)
    cursors = {feed.name: f"{lake_table.name}.{feed.name}.processed" for feed in feeds}
    watermarks = {name: warehouse.cursor(cursor) for name, cursor in cursors.items()}
    min_watermark = min(watermarks.values())
    start_commit = snapshot.commit_no
    if not snapshot.batches_since(min_watermark):
        return finish_lake_run(
            dict.fromkeys(cursors, FeedLoadResult()),
            dict.fromkeys(cursors, 0),
            warehouse,
            run,
            start_commit,
        )

    lake = DataFrameLake(snapshot.since(min_watermark), lake_table.partition_by)
    index = refresh_name_index(warehouse, ledger)
    with Staging(warehouse.spark) as staging:
        files = staging.write(_find_new_files(lake, watermarks, feeds))
        flagged_files = with_skipped_flag(
            files, staging.write(find_loaded_names(files, index, feeds))
        )
        results, skipped = load_new_files(
            lake, flagged_files, feeds, warehouse, run, start_commit
        )
    # If the run stops before this commit, the next run sees the same files and skips by name those that loaded rows.
    with warehouse.batch() as batch:
        batch.cursors |= {
            cursors[name]: start_commit
            for name, result in results.items()
            if not result.error
        }
    return finish_lake_run(results, skipped, warehouse, run, start_commit)

"""Incrementally load new lake files into warehouse tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    try_element_at,
    when,
)

from tillbook.feeds import LAKE_FEEDS, Feed, feeds_sharing_tables, select_feeds
from tillbook.functions.json_text import nested_literal
from tillbook.functions.paths import extract_branch
from tillbook.lake import (
    as_source_files,
    classify_files,
    plan_load_by_content,
    plan_load_by_name,
    match_feed,
    filter_by_scope,
    with_content_hash,
)
from tillbook.operators.groups import union_all
from tillbook.operators.lookup import salted_left_join
from tillbook.plans.feed_loads import (
    FeedLoadResult,
    count_by_feed,
    collect_load_errors,
    load_feeds,
)
from tillbook.plans.runs import RunContext, RunReport, create_counters_df, finish_run
from tillbook.sources.lakes import Lake, as_lake
from tillbook.sources.parquet_files import STORED_IN
from tillbook.storage.scratch import Staging
from tillbook.storage.warehouse import Warehouse
from tillbook.tables import FILE_HASHES, FILE_LOG, LAKE_RUNS


def _read_loaded_files(
    warehouse: Warehouse, ledger: DataFrame | None, feeds: Sequence[Feed]
) -> DataFrame:
    """Return ``feed, filename`` for loaded files, meaning those that contributed rows to the feed's table."""
    loaded_files = (
        warehouse.read(FILE_LOG).filter("n_rows > 0").select("feed", "filename")
    )
    if ledger is not None:
        loaded_files = union_all(ledger.select("feed", "filename"), loaded_files)
    table_peers = nested_literal(
        feeds_sharing_tables(feeds), "map<string, array<string>>"
    )
    return loaded_files.withColumn("feed", explode(try_element_at(table_peers, "feed")))


def _deduplicate_by_content(
    lake: Lake,
    scoped_files: DataFrame,
    loaded_files: DataFrame,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
) -> DataFrame:
    """Flag in-scope files that duplicate each other or any loaded file of the same name, in scope or not.

    Content hashes are cached in the warehouse, so only files that have not been hashed yet are read.
    """
    join_keys = ["feed", "etiqueta", "basename"]
    scoped_names = (
        classify_files(scoped_files, feeds)
        .select(*join_keys, lit(True).alias("is_namesake"))
        .distinct()
    )
    paths = union_all(
        scoped_files.select("path"), loaded_files.selectExpr("filename AS path")
    )
    with Staging(warehouse.spark) as staging:
        unhashed = lake.listing.join(warehouse.read(FILE_HASHES), "path", "left_anti")
        candidates = classify_files(
            staging.write(unhashed.join(paths, "path", "left_semi")), feeds
        )
        files_to_hash = (
            salted_left_join(candidates, scoped_names, join_keys)
            .filter("is_namesake")
            .select("path", STORED_IN)
        )
        warehouse.append(
            FILE_HASHES,
            with_content_hash(lake.with_content(staging.write(files_to_hash))),
        )
    load_plan = plan_load_by_content(
        warehouse.read(FILE_HASHES).join(paths, "path", "left_semi"),
        loaded_files,
        feeds,
    )
    return scoped_files.select("path", STORED_IN).join(
        load_plan.selectExpr("path", "feed", "decision != 'new' AS skipped"), "path"
    )


def load_new_files(
    lake: Lake,
    load_plan: DataFrame,
    feeds: Sequence[Feed],
    warehouse: Warehouse,
    run: RunContext,
    plan_commit_no: int,
    log_unread: bool = False,
) -> tuple[dict[str, FeedLoadResult], dict[str, int]]:
    """Load the files that ``load_plan`` assigns to a feed and does not skip.

    Only new files are fetched, and only once, regardless of the number of feeds. If the lake is laid
    out by feed, each feed reads its files directly; otherwise they are first staged, partitioned by
    feed. If a concurrent job has loaded one of a feed's files since ``plan_commit_no``, the feed
    reports the conflict as its error and commits only the files whose names do not conflict.

    Returns the load results and the skipped file counts, both keyed by feed name.
    """
    observation = Observation()
    is_new = expr("feed IS NOT NULL AND NOT skipped")
    observed_plan = load_plan.observe(
        observation,
        count_by_feed("new", feeds, "NOT skipped"),
        count_by_feed("old", feeds, "skipped"),
        count_if(~is_new).alias("unread"),
    )
    results = dict.fromkeys((feed.name for feed in feeds), FeedLoadResult())
    with Staging(warehouse.spark) as staging:
        staged_plan = staging.write(observed_plan).withColumn(
            "etiqueta", extract_branch("path")
        )
        staged_plan = as_source_files(
            staged_plan, *staged_plan.drop("feed", "etiqueta").columns
        )
        if log_unread and observation.get["unread"]:
            outcome = when(col("skipped"), "skipped").otherwise("ignored")
            warehouse.append(
                FILE_LOG,
                run.stamp(staged_plan.filter(~is_new).withColumn("outcome", outcome)),
            )
        active_feeds = [feed for feed in feeds if observation.get["new"][feed.name]]
        new_files = staged_plan.filter(is_new)
        if lake.lies_by_feed:
            results |= load_feeds(
                new_files,
                active_feeds,
                warehouse,
                run,
                plan_commit_no,
                lake.with_content,
                keep_uncontested=True,
            )
        elif active_feeds:
            files = lake.with_content(new_files).withColumn(
                "size", octet_length("content")
            )
            if not lake.is_read_evenly:
                # Avoid skew: Spark packs the largest staged files into one task, which would do most of the parsing.
                files = files.hint("rebalance", "filename")
            results |= load_feeds(
                staging.write(files, ["feed"]),
                active_feeds,
                warehouse,
                run,
                plan_commit_no,
                keep_uncontested=True,
            )
    return results, observation.get["old"]


def process_lake(
    lake: DataFrame | Lake,
    warehouse: Warehouse,
    ledger: DataFrame | None = None,
    *,
    fecha: str | None = None,
    etiqueta: str | None = None,
    tipo: str | None = None,
    by_content: bool = False,
    feeds: Sequence[Feed] = LAKE_FEEDS,
    run: RunContext | None = None,
) -> RunReport:
    """Load every new in-scope lake file into its feed's table, and return a report with one row per feed.

    ``fecha`` (``yyyy/MM/dd``), ``etiqueta`` (a branch folder) and ``tipo`` (a feed name or code)
    limit the scope. ``ledger`` lists the ``feed, filename`` pairs loaded before this warehouse
    existed. A file is skipped if its feed has already loaded a file with the same name. With
    ``by_content``, the content must match too, which suits exports that always reuse one name.
    """
    selected_feeds = select_feeds(feeds, [tipo] if tipo else [])
    lake = as_lake(lake)
    run = run or RunContext()
    start_commit_no = warehouse.commit_no()
    scoped_files = filter_by_scope(lake.listing, etiqueta, fecha)
    if tipo:
        scoped_files = scoped_files.filter(
            match_feed("path", feeds).isin([feed.name for feed in selected_feeds])
        )

    loaded_files = _read_loaded_files(warehouse, ledger, feeds)
    with Staging(warehouse.spark) as staging:
        if by_content:
            load_plan = _deduplicate_by_content(
                lake, scoped_files, loaded_files, warehouse, feeds
            )
        else:
            load_plan = plan_load_by_name(
                scoped_files, loaded_files, feeds, keep=[STORED_IN], store=staging.write
            )
        results, skip_counts = load_new_files(
            lake, load_plan, feeds, warehouse, run, start_commit_no
        )
    return finish_lake_run(results, skip_counts, warehouse, run, start_commit_no)


def finish_lake_run(
    results: Mapping[str, FeedLoadResult],
    skip_counts: Mapping[str, int],
    warehouse: Warehouse,
    run: RunContext,
    start_commit_no: int,
) -> RunReport:
    """Persist and return the per-feed report for a run that began at ``start_commit_no``."""
    counters = [
        {
            "feed": name,
            "archivos": result.files_read,
            "skipped": skip_counts[name],
            "errores": result.files_failed,
            "registros": result.rows_parsed,
            "cargados": result.rows_loaded,
            "load_error": result.error,
        }
        for name, result in results.items()
    ]
    return finish_run(
        run,
        warehouse,
        LAKE_RUNS,
        create_counters_df(warehouse.spark, counters),
        collect_load_errors(results, warehouse, run, start_commit_no),
        ok=not any(result.files_failed or result.error for result in results.values()),
    )

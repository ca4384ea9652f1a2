"""Test that each lake type fetches the selected files' content at a cost that scales with the selection."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_rows_equal
from tests.probes import count_spark_jobs, get_plan_metrics, corrupt_parquet_files
from tests.samples import create_df, make_lake_object, make_receipt
from tillbook.feeds import INVOICES
from tillbook.plans.maintenance import divide_lake
from tillbook.plans.process_lake import process_lake
from tillbook.sources.inputs import read_input
from tillbook.sources.lakes import ParquetLake, UnionLake, DataFrameLake, as_lake
from tillbook.storage.scratch import materialize
from tillbook.tables import DIVIDED_LAKE

pytestmark = pytest.mark.usefixtures("many_partitions")


def objects(paths):
    return [make_lake_object(path, path * (i % 3)) for i, path in enumerate(paths)]


def select_contents(rows, predicate=lambda path: True):
    return [
        {"path": row["path"], "content": row["content"]}
        for row in rows
        if predicate(row["path"])
    ]


def fetched(lake, condition="true"):
    return lake.with_content(materialize(lake.listing.filter(condition))).select(
        "path", "content"
    )


def create_parquet_lake(spark, base_dir, rows, n_files, **layout):
    (base_dir / "lake_objects.parquet").mkdir(parents=True, exist_ok=True)
    for i in range(n_files):
        table = pa.Table.from_pylist(rows[i::n_files])
        pq.write_table(
            table, base_dir / "lake_objects.parquet" / f"{i} 5%ñ#.parquet", **layout
        )
    return as_lake(read_input(spark, str(base_dir), "lake_objects"))


def test_as_lake_uses_parquet_lake_only_for_plain_scans(spark):
    stored_df = materialize(create_df(spark, "lake_objects", objects("ab")))
    transformed_df = stored_df.selectExpr("path", "binary('other') AS content")
    assert isinstance(as_lake(stored_df), ParquetLake) and isinstance(
        as_lake(transformed_df), DataFrameLake
    )
    assert_rows_equal(
        fetched(as_lake(transformed_df)),
        [{"path": path, "content": b"other"} for path in "ab"],
    )


def test_fetch_has_constant_job_count_and_does_not_shuffle_content(spark, tmp_path):
    rows = objects(f"A/{i}" for i in range(4000))
    job_counts = set()
    for n_files in (1, 30):
        lake = create_parquet_lake(
            spark, tmp_path / f"in {n_files} 5%ñ", rows, n_files, row_group_size=100
        )
        selected_df = fetched(lake, "path LIKE '%7' OR path LIKE 'A/1%'")
        job_counts.add(count_spark_jobs(spark, selected_df.collect))
        assert_rows_equal(
            selected_df,
            select_contents(
                rows, lambda path: path.endswith("7") or path.startswith("A/1")
            ),
        )
        assert (
            "content"
            not in selected_df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .partition("Sort")[2]
        )
    assert job_counts == {2}


def test_colocated_files_are_parsed_by_multiple_tasks(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "256k"})
    rows = [make_lake_object(f"A/FAC{i}.txt", make_receipt(str(i))) for i in range(400)]
    partition_sizes = []

    def parse(files):
        partition_sizes.extend(
            row["count"]
            for row in files.groupBy(spark_partition_id()).count().collect()
        )
        return INVOICES.parse(files)

    report = process_lake(
        create_parquet_lake(spark, tmp_path, rows, 1),
        warehouse,
        feeds=[replace(INVOICES, parse=parse)],
    )
    assert report.counters.first()["cargados"] == sum(partition_sizes) == len(rows)
    assert max(partition_sizes) < len(rows) / 4


def test_skips_row_groups_without_selected_files(spark, tmp_path):
    rows = objects("abcdef")
    lake = create_parquet_lake(
        spark, tmp_path, rows, 1, row_group_size=2, use_dictionary=False
    )
    (file,) = (tmp_path / "lake_objects.parquet").iterdir()
    chunk = pq.read_metadata(file).row_group(1).column(1)
    # Corrupt the middle row group's content so that reading it would fail.
    with open(file, "r+b") as handle:
        handle.seek(chunk.data_page_offset)
        handle.write(b"\xff" * chunk.total_compressed_size)
    assert_rows_equal(
        fetched(lake, "path IN ('b', 'e')"), select_contents(rows, "be".__contains__)
    )


def test_fetch_fails_if_file_is_replaced_during_run(spark, tmp_path):
    selected_df = fetched(create_parquet_lake(spark, tmp_path, objects("ab"), 1))
    create_parquet_lake(spark, tmp_path, objects("ba"), 1)
    with pytest.raises(Exception, match="changed while it was being read"):
        selected_df.collect()


def test_partitioned_lake_prunes_partitions_without_selected_files(spark, warehouse):
    dated_paths = [
        f"A/2026/03/0{day}/{name}"
        for day in (1, 2, 3)
        for name in ("FAC.txt", "NC.txt")
    ]
    rows = objects([*dated_paths, "FAC.txt", "A/2026/03/01/notes"])
    selected_paths = (dated_paths[0], dated_paths[3], "FAC.txt")
    assert [
        divide_lake(create_df(spark, "lake_objects", subset), warehouse)
        for subset in (rows[:3], rows)
    ] == [3, 5]
    selected_df = fetched(
        as_lake(warehouse.read(DIVIDED_LAKE)), f"path IN {selected_paths}"
    )
    for batch in warehouse.snapshot(DIVIDED_LAKE).live:
        for partition in (
            "facturas/folder_date=2026-03-02",
            "nc/folder_date=2026-03-01",
            "nc/folder_date=2026-03-03",
        ):
            corrupt_parquet_files(
                warehouse.root / f"divided_lake/batch={batch}/feed={partition}"
            )
    assert_rows_equal(selected_df, select_contents(rows, selected_paths.__contains__))
    assert get_plan_metrics(selected_df, "numOutputRows")[0] == len(selected_paths)


def test_dataframe_lake_is_scanned_once_for_content(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    source_df = create_df(spark, "lake_objects", objects("abc"))
    lakes = as_lake(
        source_df.mapInArrow(count_rows, source_df.schema)
    ), create_parquet_lake(spark, tmp_path, objects("xyz"), 2)
    selected_df = fetched(UnionLake(lakes), "path NOT IN ('a', 'z')")
    rows_listed = rows_scanned.value
    assert_rows_equal(
        selected_df,
        select_contents(objects("abc") + objects("xyz"), "bcxy".__contains__),
    )
    assert rows_scanned.value - rows_listed == 3


def test_process_lake_scans_once_for_listing_and_once_for_content(spark, warehouse):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    lake_df = create_df(
        spark,
        "lake_objects",
        [
            make_lake_object(f"A/FAC{number}.txt", make_receipt(number))
            for number in "123"
        ],
    )
    ledger_df = create_df(
        spark, "load_ledger", [{"feed": INVOICES.name, "filename": "FAC1.txt"}]
    )
    report = process_lake(
        lake_df.mapInArrow(count_rows, lake_df.schema),
        warehouse,
        ledger_df,
        feeds=[INVOICES],
    )
    assert report.counters.select("skipped", "cargados").collect() == [(1, 2)]
    assert rows_scanned.value == 2 * 3

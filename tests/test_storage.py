"""Test the warehouse, the staging area and the raw directory tree."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.probes import corrupt_parquet_files
from tests.samples import create_df, make_message, make_text_part
from tillbook.lake import filter_by_scope
from tillbook.plans.maintenance import compact_table
from tillbook.sources.json_lines import read_mail_export, write_json_lines
from tillbook.storage.scratch import Staging, materialize, scratch_scope
from tillbook.storage.warehouse import Table, Warehouse
from tillbook.tables import PACKED_LAKE

LOG_TABLE = Table("log", "id bigint, note string")
OTHER_TABLE = Table("other", "id bigint")
KEYED_TABLE = Table("keyed", "id bigint, note string", key=("id",))


def ids(df):
    return sorted(row["id"] for row in collect_rows(df))


def test_append_conforms_rows_to_table_schema(spark, warehouse):
    df = spark.range(1).selectExpr("int(id) AS id", "'dropped' AS unknown")
    assert warehouse.append(LOG_TABLE, df) == 1
    assert_rows_equal(warehouse.read(LOG_TABLE), [{"id": 0, "note": None}])
    with pytest.raises(ValueError, match="'id', 'unknown'"):
        LOG_TABLE.check(df)


def test_empty_batch_leaves_no_files(spark, warehouse):
    assert warehouse.append(LOG_TABLE, spark.range(5).filter("id > 9")) == 0
    assert not [file for file in Path(warehouse.root.path).rglob("*") if file.is_file()]
    assert warehouse.read(LOG_TABLE).dtypes == [("id", "bigint"), ("note", "string")]


def test_batch_commits_atomically_across_tables(spark, warehouse):
    with pytest.raises(KeyError), warehouse.batch() as batch:
        batch.write(LOG_TABLE, spark.range(1))
        raise KeyError
    with warehouse.batch() as batch:
        batch.write(LOG_TABLE, spark.range(1, 2))
        batch.write(OTHER_TABLE, spark.range(1, 2))
        assert not warehouse.has(LOG_TABLE)
    assert ids(warehouse.read(LOG_TABLE)) == ids(warehouse.read(OTHER_TABLE)) == [1]


def test_replace_supersedes_older_batches_even_when_empty(spark, warehouse):
    warehouse.append(LOG_TABLE, spark.range(3))
    before_df = warehouse.read(LOG_TABLE)
    warehouse.replace(LOG_TABLE, spark.range(0))
    warehouse.append(LOG_TABLE, spark.range(7, 8))
    assert (ids(before_df), ids(warehouse.read(LOG_TABLE))) == ([0, 1, 2], [7])


def test_keyed_table_returns_latest_rows_before_and_after_compaction(spark, warehouse):
    warehouse.append(KEYED_TABLE, spark.range(2).selectExpr("id", "'old' AS note"))
    warehouse.append(KEYED_TABLE, spark.range(1, 2))
    expected = [{"id": 0, "note": "old"}, {"id": 1, "note": None}]
    assert_rows_equal(warehouse.read(KEYED_TABLE), expected)
    assert warehouse.compact(KEYED_TABLE) == 2
    assert_rows_equal(warehouse.read(KEYED_TABLE), expected)


def test_compaction_preserves_in_flight_batch(spark, warehouse):
    for table in (LOG_TABLE, KEYED_TABLE):
        warehouse.append(table, spark.range(2).selectExpr("id", "'old' AS note"))
    with warehouse.batch() as open_batch:
        for table in (LOG_TABLE, KEYED_TABLE):
            open_batch.write(table, spark.range(1, 3).selectExpr("id", "'new' AS note"))
            assert warehouse.compact(table) == warehouse.read(table).count() == 2
    for _ in range(2):
        assert ids(warehouse.read(LOG_TABLE)) == [0, 1, 1, 2]
        assert dict(warehouse.read(KEYED_TABLE).collect()) == {
            0: "old",
            1: "new",
            2: "new",
        }
        assert [
            compact_table(warehouse, table).files_after
            for table in (LOG_TABLE, KEYED_TABLE)
        ] == [1, 1]


def test_tidy_limits_live_batches_without_rewriting_large_batch(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), max_live_batches=3)
    warehouse.append(
        KEYED_TABLE, spark.range(5000).selectExpr("id", "sha2(string(id), 256) AS note")
    )
    (large_batch,) = warehouse.snapshot(KEYED_TABLE).live
    for i in range(9):
        warehouse.append(
            KEYED_TABLE, spark.range(i, i + 2).selectExpr("id", f"'{i}' AS note")
        )
        warehouse.tidy()
        live_batches = warehouse.snapshot(KEYED_TABLE).live
        assert len(live_batches) <= 3 and live_batches[0] == large_batch
    notes = dict(warehouse.read(KEYED_TABLE).collect())
    assert len(notes) == warehouse.read(KEYED_TABLE).count() == 5000
    assert "".join(notes[key] for key in range(10)) == "0123456788"


def test_incremental_read_is_exact_across_compactions_and_skips_older_batches(
    spark, warehouse
):
    commits = []
    for i in range(3):
        warehouse.append(LOG_TABLE, spark.range(i, i + 1))
        commits.append(warehouse.commit_no())
    for _ in range(2):
        warehouse.compact(LOG_TABLE)
        assert [ids(warehouse.read(LOG_TABLE, since=commit)) for commit in commits] == [
            [1, 2],
            [2],
            [],
        ]
    corrupt_parquet_files(warehouse.root / LOG_TABLE.name)
    warehouse.append(LOG_TABLE, spark.range(3, 4))
    assert ids(warehouse.read(LOG_TABLE, since=commits[-1])) == [3]


@pytest.mark.parametrize(("hours", "folders"), [(0, 2), (1, 5)])
def test_run_expires_only_its_own_superseded_batches_after_retention_period(
    spark, warehouse, hours, folders
):
    warehouse.append(LOG_TABLE, spark.range(1))
    previous_run_df = warehouse.read(LOG_TABLE)
    expiring_warehouse = Warehouse(
        spark,
        warehouse.root.path,
        max_live_batches=1,
        expire_after=timedelta(hours=hours),
    )
    for i in (1, 2):
        expiring_warehouse.append(LOG_TABLE, spark.range(i, i + 1))
        expiring_warehouse.tidy()
    assert len(list(Path(warehouse.root.path, LOG_TABLE.name).iterdir())) == folders
    assert (ids(previous_run_df), ids(warehouse.read(LOG_TABLE))) == ([0], [0, 1, 2])


def test_scratch_scope_deletes_only_data_materialized_inside_it(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        file = Path(materialize(outer_df).inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists() and ids(materialize(outer_df)) == [0]


def test_staging_uses_checkpoint_dir_and_deletes_only_its_own_subdir(spark):
    with Staging(spark) as staging:
        file = Path(
            staging.write(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert file.parents[2] == Path(checkpoint_dir.removeprefix("file:"))
    assert file.parents[2].exists() and not file.parents[1].exists()


def test_mail_export_round_trips_all_values(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "America/Caracas"})
    # Synthetic messages.
    rows = [
        make_message(
            "ñ 🎂\n", make_text_part("x"), None, labels=[None, ""], minutes=1e-7
        ),
        make_message("", labels=None),
    ]
    messages_df = create_df(spark, "mail_messages", rows)
    path = tmp_path / "export"
    write_json_lines(messages_df, str(path))
    assert collect_rows(
        read_mail_export(spark, str(path)).orderBy("id")
    ) == collect_rows(messages_df.orderBy("id"))
    text = "".join(file.read_text(encoding="utf-8") for file in path.glob("part-*"))
    assert (
        "ñ 🎂" in text
        and '"label_ids":null' in text
        and "12:00:00.000006+00:00" in text
    )

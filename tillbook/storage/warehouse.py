"""Parquet tables with atomic batch writes.

A batch writes to ``<root>/<table>/batch=<name>/`` for each affected table, then a single commit makes
those writes live (see ``commits``). Readers see only live batches, so an interrupted job never exposes
partial data. Data files are immutable. When two batches run concurrently, the later one is rejected
if both rewrite the same table, or if it claims keys that the earlier one has written.
"""

import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number

from tillbook.functions.json_text import nested_literal
from tillbook.schemas import parse_column_types
from tillbook.storage.commits import REWRITE, Change, Claim, Commit, CommitLog, Conflict
from tillbook.storage.folders import Folder, NewFolder

MAX_LIVE_BATCHES = 16

_SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class Table:
    """A table definition with a fixed schema. If ``key`` is set, writes are upserts on that key.

    ``dated_by`` is a SQL expression for a row's date. Document tables that set it are partitioned by
    month and can quarantine rejected rows in a separate ``set_aside`` partition. Filters on ``sort_by``
    skip Parquet pages that cannot match; lookups from within tasks need a small ``rows_per_group``
    to get the same benefit.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    dated_by: str | None = None
    rows_per_group: int | None = None

    @property
    def columns(self) -> list[str]:
        return list(parse_column_types(self.ddl))

    @property
    def folders(self) -> tuple[str, ...]:
        return (
            (*self.partition_by, "set_aside", "month")
            if self.dated_by
            else self.partition_by
        )

    @property
    def holds(self) -> str:
        """The SQL predicate that excludes quarantined rows."""
        return "NOT set_aside" if self.dated_by else "true"

    def check(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if a column is not in the table schema or has a different type."""
        expected_types = parse_column_types(self.ddl)
        invalid_columns = [
            name for name, dtype in df.dtypes if expected_types.get(name) != dtype
        ]
        if invalid_columns:
            raise ValueError(f"Columns {invalid_columns} do not fit table {self.name}.")

    def conform(
        self,
        df: DataFrame,
        reject_column: str | None = None,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Cast rows to the table schema and add its derived partition columns.

        Missing columns become null, and unknown columns are dropped unless listed in ``carried``.
        ``reject_column`` is also retained, and rows where it is not null are flagged ``set_aside``.
        """
        input_columns = set(df.columns)
        conformed_df = df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in parse_column_types(self.ddl).items()
            ),
            *([reject_column] if reject_column else []),
            *carried,
        )
        partitions = (
            f"{reject_column or 'NULL'} IS NOT NULL AS set_aside",
            f"trunc({self.dated_by}, 'month') AS month",
        )
        return (
            conformed_df.selectExpr("*", *partitions) if self.dated_by else conformed_df
        )


@dataclass(frozen=True)
class Snapshot:
    """A table as of a given commit. ``added_in`` maps each live batch to the commit of its newest rows."""

    table: Table
    folder: Folder
    commit_no: int
    added_in: Mapping[str, int]

    @classmethod
    def of(cls, table: Table, root: Folder, commit: Commit) -> "Snapshot":
        return cls(
            table, root / table.name, commit.number, commit.live.get(table.name, {})
        )

    @property
    def live(self) -> list[str]:
        return self.batches_since(0)

    def batches_since(self, commit_no: int) -> list[str]:
        """Return the live batches that contain rows added after ``commit_no``, oldest first."""
        return sorted(
            (name for name, added in self.added_in.items() if added > commit_no),
            key=self.added_in.get,
        )

    def stored(self, batches: Sequence[str]) -> DataFrame:
        """Read the rows of the given batches, with their ``batch`` and the ``commit_no`` that added them."""
        spark, table = self.folder.spark, self.table
        if not batches:
            return (
                table.conform(spark.range(0).select())
                .selectExpr("*", "0L AS commit_no", "'' AS batch")
                .limit(0)
            )
        partition_ddl = ", set_aside boolean, month date" if table.dated_by else ""
        reader = spark.read.schema(
            f"{table.ddl}, commit_no bigint, batch string{partition_ddl}"
        )
        paths = [(self.folder / f"batch={name}").path for name in batches]
        stored_df = (
            reader.option("basePath", self.folder.path)
            .parquet(*paths)
            .filter(table.holds)
        )
        # Only rewritten rows store their own commit number; the rest inherit their batch's.
        batch_commit_no = nested_literal(dict(self.added_in), "map<string, bigint>")[
            col("batch")
        ]
        return stored_df.withColumn("commit_no", coalesce("commit_no", batch_commit_no))

    def current(self, batches: Sequence[str]) -> DataFrame:
        """Like ``stored``, but keep only the latest row per key across the given batches."""
        df = self.stored(batches)
        if not self.table.key or len(batches) < 2:
            return df
        # Keys are unique within a batch, so each window partition has at most one row per batch.
        newest_first = Window.partitionBy(*self.table.key).orderBy(desc("commit_no"))
        return df.withColumn("age", row_number().over(newest_first)).filter("age = 1")

    def since(self, commit_no: int) -> DataFrame:
        """Read the rows added after ``commit_no``, skipping batches that contain only older rows."""
        df = self.current(self.batches_since(commit_no))
        return df.filter(col("commit_no") > commit_no) if commit_no else df


class Batch:
    """A set of table writes (one per table) and cursor updates that are committed atomically.

    If ``outlives_conflict`` is set, a rejected batch's files stay readable until it is discarded.
    """

    def __init__(self, root: Folder):
        self._root = root
        self.id = uuid.uuid4().hex
        self.written: dict[Table, NewFolder] = {}
        self.changes: dict[str, Change] = {}
        self.cursors: dict[str, int] = {}
        self.claims: dict[Table, Claim] = {}
        self.outlives_conflict = False

    def write(self, table: Table, df: DataFrame) -> int:
        """Write this batch's rows for a table and return the row count. Empty input leaves no files."""
        return self._store(table, table.conform(df))

    def write_split(
        self, table: Table, df: DataFrame, reject_column: str
    ) -> tuple[int, DataFrame]:
        """Like ``write``, but quarantine rows with a non-null ``reject_column`` in a partition that readers skip.

        Also returns all rows as written, so downstream steps do not have to recompute them.
        """
        if not table.dated_by:
            raise ValueError(
                f"Table {table.name} is not dated, so it cannot set rows aside."
            )
        df = table.conform(df, reject_column)
        return self._store(table, df), self._read_back(table, df)

    def write_and_read(self, table: Table, df: DataFrame) -> DataFrame:
        """Like ``write``, but return the rows read back from storage."""
        self.write(table, df)
        return self._read_back(table, table.conform(df))

    def rewrite(
        self,
        snapshot: Snapshot,
        replaced: Sequence[str],
        df: DataFrame,
        rebalance: bool = False,
    ) -> int:
        """Like ``write``, but replace the given batches of a snapshot. Existing ``commit_no`` values are preserved."""
        versioned_df = (
            df
            if "commit_no" in df.columns
            else df.withColumn("commit_no", lit(None).cast("long"))
        )
        table = snapshot.table
        df = snapshot.table.conform(versioned_df, carried=["commit_no"])
        if rebalance and table.sort_by:
            df = df.repartitionByRange(*table.folders, *table.sort_by)
        elif rebalance:
            df = df.hint("rebalance", *table.folders)
        return self._store(
            table, df, Change(self.id + REWRITE, snapshot.live, replaced)
        )

    def check_claims(self, latest: Commit) -> None:
        """Raise ``Conflict`` if a concurrent job has written any of this batch's claimed keys.

        Only rows committed since the claim are checked, so nothing is read without concurrent writes.
        """
        for table, (keys, since) in self.claims.items():
            snapshot = Snapshot.of(table, self._root, latest)
            if table in self.written and snapshot.batches_since(since):
                dfs = snapshot.stored([self.changes[table.name].batch]), snapshot.since(
                    since
                )
                batch_keys, concurrent_keys = (
                    df.select(*keys).distinct() for df in dfs
                )
                if not batch_keys.intersect(concurrent_keys).isEmpty():
                    raise Conflict(
                        f"Another job has meanwhile stored some of these rows in {table.name}."
                    )
            self.claims[table] = Claim(keys, latest.number)

    def discard(self) -> None:
        """Delete the files written by a rejected batch."""
        for folder in self.written.values():
            folder.remove()

    def _read_back(self, table: Table, df: DataFrame) -> DataFrame:
        folder = self.written.get(table)
        return (
            df.sparkSession.read.schema(df.schema).parquet(folder.path)
            if folder
            else df.limit(0)
        )

    def _store(self, table: Table, df: DataFrame, rewrite: Change | None = None) -> int:
        change = rewrite or Change(self.id)
        folder = (self._root / table.name).new_child(f"batch={change.batch}")
        if table.partition_by:
            df = df.hint("rebalance", *table.folders)
        max_commit = (
            "if(count(commit_no) = count(*), max(commit_no), NULL)"
            if rewrite
            else "max(NULL)"
        )
        metrics = [
            "count(*) AS all",
            f"count_if({table.holds}) AS kept",
            f"{max_commit} AS newest",
        ]
        obs = Observation()
        df = df.observe(obs, *map(expr, metrics))
        if table.sort_by:
            df = df.sortWithinPartitions(*table.folders, *table.sort_by)
        writer = df.write.options(
            **_SORTED_WRITE_OPTIONS if table.sort_by else {}
        ).partitionBy(*table.folders)
        if table.rows_per_group:
            writer = writer.option(
                "parquet.block.row.count.limit", table.rows_per_group
            )
        writer.parquet(folder.path)
        if rewrite or obs.get["all"]:
            self.written[table], self.changes[table.name] = folder, change._replace(
                added_in=obs.get["newest"]
            )
        else:
            folder.remove()
        return obs.get["kept"]


class Warehouse:
    """A collection of tables under one root folder.

    If ``expire_after`` is set, ``tidy`` deletes batches written by this instance once they have been
    superseded for that long. Set it longer than the slowest read. Other batches are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_live_batches: int = MAX_LIVE_BATCHES,
        expire_after: timedelta | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.max_live_batches = max_live_batches
        self.expire_after = expire_after
        self._commits = CommitLog(self.root / "_commits")
        self._grown: set[Table] = set()
        self._own: dict[tuple[str, str], NewFolder] = {}
        self._superseded_at: dict[tuple[str, str], float] = {}

    def _new_batch(self) -> Batch:
        return Batch(self.root)

    @contextmanager
    def batch(self) -> Iterator[Batch]:
        """Commit the block's writes if it succeeds. On a ``Conflict``, none of them are committed."""
        batch = self._new_batch()
        yield batch
        try:
            if batch.changes or batch.cursors:
                self._commits.add(batch.changes, batch.cursors, batch.check_claims)
        except Conflict:
            if not batch.outlives_conflict:
                batch.discard()
            raise
        self._grown.update(batch.written)
        if self.expire_after is not None:
            self._own |= {
                (table.name, batch.changes[table.name].batch): folder
                for table, folder in batch.written.items()
            }

    def append(self, table: Table, df: DataFrame, claim: Claim | None = None) -> int:
        with self.batch() as batch:
            if claim:
                batch.claims[table] = claim
            return batch.write(table, df)

    def replace(self, table: Table, df: DataFrame) -> int:
        snapshot = self.snapshot(table)
        with self.batch() as batch:
            return batch.rewrite(snapshot, snapshot.live, df)

    def compact(self, table: Table) -> int:
        """Compact a table's live batches into one batch with few files, without blocking concurrent loads."""
        snapshot = self.snapshot(table)
        return self._fold(snapshot, snapshot.live)

    def tidy(self) -> None:
        """Compact tables written since the last call to within ``max_live_batches``, then delete expired batches.

        An old batch that is larger than all later ones combined is skipped, so a row is rewritten only
        about once each time the table doubles. A compaction is abandoned if it conflicts with another rewrite.
        """
        while self._grown:
            snapshot = self.snapshot(self._grown.pop())
            if len(snapshot.live) > self.max_live_batches:
                sizes = [
                    (snapshot.folder / f"batch={name}").size() for name in snapshot.live
                ]
                max_retained = self.max_live_batches // 2
                start_candidates = (
                    i for i in range(max_retained) if sizes[i] <= sum(sizes[i + 1 :])
                )
                with suppress(Conflict):
                    self._fold(
                        snapshot, snapshot.live[next(start_candidates, max_retained) :]
                    )
        self._expire()

    def _fold(self, snapshot: Snapshot, batches: Sequence[str]) -> int:
        with self.batch() as batch:
            return batch.rewrite(
                snapshot, batches, snapshot.current(batches), rebalance=True
            )

    def _expire(self) -> None:
        owned_batches = list(self._own)
        live_batches = self._commits.latest().live
        now = time.monotonic()
        for table, name in (
            (table, name)
            for table, name in owned_batches
            if name not in live_batches[table]
        ):
            if (
                now - self._superseded_at.setdefault((table, name), now)
                >= self.expire_after.total_seconds()
            ):
                del self._superseded_at[table, name]
                self._own.pop((table, name)).remove()

    def read(
        self, table: Table, month: date | None = None, since: int = 0
    ) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the result.

        Optionally filter to the month containing the date ``month``, and to rows added after commit ``since``.
        """
        df = self.snapshot(table).since(since)
        if month:
            df = df.filter(col("month") == month.replace(day=1))
        return df.selectExpr(*table.columns)

    def has(self, table: Table) -> bool:
        """Return whether anything has ever been committed to the table."""
        return bool(self.snapshot(table).live)

    def commit_no(self) -> int:
        return self._commits.latest().number

    def cursor(self, name: str) -> int:
        """Return a job's last committed cursor position, or 0 if it has none."""
        return self._commits.latest().cursors.get(name, 0)

    def snapshot(self, table: Table) -> Snapshot:
        return Snapshot.of(table, self.root, self._commits.latest())

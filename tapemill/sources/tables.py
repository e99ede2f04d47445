"""Versioned Parquet tables with atomic, crash-safe commits.

Overwriting Parquet in place deletes before it renames, so a crash can lose rows. Instead, each
change is written to new folders, ``TABLE/load=ID/period=DATE``, and committed by creating a small
manifest, ``TABLE/_versions/N.json``, that lists the table's current folders. Unchanged folders
are shared between versions, and nothing is deleted.

A table should have one writer at a time. On a commit conflict, the losing writer raises
``FileExistsError`` and leaves the table unchanged.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tapemill.functions.times import period_start, utc_date
from tapemill.operators.joins import join_lookup
from tapemill.operators.ranking import first_per_key
from tapemill.sources.dataset import empty_dataframe
from tapemill.sources.files import FileSystem
from tapemill.sources.scratch import checkpointed

logger = logging.getLogger(__name__)

UNDATED_PARTITION = "undated"
# In merge-on-read (layered) tables, this column records the version that wrote each row.
WRITE_VERSION_COLUMN = "written_in"
# Compact a partition once appends have fragmented it into this many folders.
MAX_FOLDERS_PER_PERIOD = 16
# ID ranges map round-robin to a fixed number of partitions, however sparse the IDs are.
IDS_PER_RANGE = 2**14
ID_PARTITION_COUNT = 4096
# Clusters hash into a fixed number of slots, so the slot list can be broadcast at any table size.
CLUSTER_SLOTS = 2**20

Progress = Mapping[str, int]
AuditFn = Callable[[DataFrame], None]
CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key, partitioning and write strategy.

    Rows are partitioned by ``dated_by`` truncated to ``period`` or, if ``ranged``, by ID range of
    the first key column. A ``layered`` table is merge-on-read: upserts are appended, and reads
    return the latest row per key. A ``rebuilt`` table is only ever fully refreshed.

    A ``clustered`` table has ``dated_by`` in its key and is updated in clusters: groups of rows
    with the same first key column and date. Rows outside the affected clusters are not shuffled.
    """

    namespace: str
    name: str
    schema: str
    key: tuple[str, ...]
    dated_by: str | None = None
    period: str = "day"
    ranged: bool = False
    layered: bool = False
    rebuilt: bool = False
    clustered: bool = False

    @property
    def stored_schema(self) -> str:
        """The physical schema of the Parquet files."""
        return (
            f"{self.schema}, {WRITE_VERSION_COLUMN} int"
            if self.layered
            else self.schema
        )


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``progress`` holds the high-water marks of a job's processed input."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    progress: Progress = field(default_factory=dict)


class Table:
    """A table pinned to a ``version``. Methods that match keys evaluate ``rows`` more than once."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.version = Version()
        self._schema = StructType.fromDDL(spec.schema)
        self._key = list(spec.key)
        self._files = FileSystem(spark, path)

    def catch_up(self) -> None:
        """Refresh to the latest version, using exponential search to avoid a large file listing."""
        number, step = self.version.number, 1
        while step:
            if self._files.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > self.version.number:
            self.version = self._read_version(number)

    @property
    def periods(self) -> set[str]:
        """The ``period`` values of the non-empty partitions."""
        return {_parse_period(folder) for folder in self.version.folders}

    @cached_property
    def period(self) -> Column:
        """The partition value: ID range, start date, or ``UNDATED_PARTITION`` (sorts after dates)."""
        if self.spec.ranged:
            partition_id = F.expr(
                f"pmod({self._key[0]} DIV {IDS_PER_RANGE}, {ID_PARTITION_COUNT})"
            )
            return F.concat_ws("-", F.lit("ids"), partition_id)
        date_column = self.spec.dated_by
        if date_column is None:
            return F.lit(UNDATED_PARTITION)
        is_timestamp_ltz = isinstance(self._schema[date_column].dataType, TimestampType)
        date = (
            utc_date(date_column)
            if is_timestamp_ltz
            else F.col(date_column).cast("date")
        )
        return F.coalesce(
            period_start(date, self.spec.period).cast("string"),
            F.lit(UNDATED_PARTITION),
        )

    def periods_touched(self, rows: DataFrame) -> set[str]:
        """Return the existing partitions that ``rows`` map to.

        The collected set is bounded by the number of calendar periods or ID partitions.
        """
        existing_periods = self.periods
        if not existing_periods or not (self.spec.dated_by or self.spec.ranged):
            return existing_periods
        return existing_periods.intersection(
            rows.agg(F.collect_set(self.period)).first()[0]
        )

    def read(
        self,
        periods: Collection[str] | None = None,
        key_filter: CombineFn | None = None,
    ) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later commits.

        ``key_filter`` is applied before deduplication, so rows with other keys are not shuffled.
        """
        folders = self._folders(periods)
        if self.spec.layered and self.spec.clustered and not key_filter:
            return self._resolved_by_cluster(folders).drop(WRITE_VERSION_COLUMN)
        return self._resolved(folders, key_filter).drop(WRITE_VERSION_COLUMN)

    def read_since(self, number: int) -> DataFrame:
        """Read the rows written after version ``number``.

        Unless the table is ``layered``, this includes unchanged rows that were only rewritten.
        """
        added_folders = set(self.version.folders) - set(
            self._read_version(number).folders
        )
        version_filter = (
            (lambda rows: rows.filter(F.col(WRITE_VERSION_COLUMN) > number))
            if self.spec.layered
            else None
        )
        return self._resolved(added_folders, version_filter).drop(WRITE_VERSION_COLUMN)

    def changed_since(self, number: int) -> DataFrame:
        """Return the symmetric difference of the rows in version ``number`` and this version."""
        old_folders = set(self._read_version(number).folders)
        current_folders = set(self.version.folders)
        removed_df = self._read(old_folders - current_folders)
        added_df = self._read(current_folders - old_folders)
        return (
            added_df.exceptAll(removed_df).union(removed_df.exceptAll(added_df))
            if old_folders - current_folders
            else added_df
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Scan all row versions that may share a key with ``rows``, pruned by partition and ID."""
        if self.spec.ranged and self.version.folders:
            return self._candidates_in_ranges(rows)
        periods = (
            self.periods_touched(rows) if self.spec.dated_by in self._key else None
        )
        return self._scan(self._folders(periods))

    def matching(
        self, rows: DataFrame, join_keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``rows`` on the full key or the prefix ``join_keys``."""
        join_keys = list(join_keys or self._key)
        if not self.version.folders:
            return self.read()
        candidates_df = self.candidates(rows).drop("load", "period")
        if self.spec.clustered and join_keys == self._key:
            candidates_df = self._join_clusters(candidates_df, rows, "left_semi")
        matched_df = join_lookup(
            candidates_df, rows.select(join_keys).distinct(), join_keys, "left_semi"
        )
        return (self._newest(matched_df) if self.spec.layered else matched_df).select(
            self._schema.names
        )

    def append(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Append rows. The caller must ensure that their keys are new."""
        self._commit(self._write(rows), progress=progress)
        self.compact(MAX_FOLDERS_PER_PERIOD)

    def append_new(self, rows: DataFrame) -> None:
        """Append only rows whose keys are not in the table, so that replays are idempotent."""
        self.append(rows.join(self.candidates(rows), self._key, "left_anti"))

    def upsert(
        self, rows: DataFrame, progress: Progress | None = None, gathered: bool = False
    ) -> None:
        """Insert rows, replacing any existing rows with the same key.

        Set ``gathered`` if the rows are already rebalanced, to write them without a shuffle.
        """
        # Write new rows to separate folders, so correcting one rarely rewrites older rows.
        rewritten_folders, stale_folders = (
            ([], []) if self.spec.layered else self._rewrite_without(rows)
        )
        self._commit(
            [*rewritten_folders, *self._write(rows, gathered)], stale_folders, progress
        )
        self.compact(MAX_FOLDERS_PER_PERIOD)

    def upsert_changed(self, rows: DataFrame) -> None:
        """Upsert only new or changed rows, so that a replay writes nothing."""
        if self.version.folders:
            rows = checkpointed(rows.select(self._schema.names))
            rows = rows.exceptAll(self.matching(rows))
        self.upsert(rows)

    def withdraw(self, rows: DataFrame) -> None:
        """Delete the rows with matching keys by committing a version without them."""
        self._commit(*self._rewrite_without(rows))

    def merge(
        self, rows: DataFrame, combine: CombineFn, progress: Progress | None = None
    ) -> None:
        """Overwrite the affected partitions with ``combine`` applied to existing plus new rows."""
        periods = self.periods_touched(rows)
        union_df = self.read(periods).unionByName(rows.select(self._schema.names))
        self.replace(combine(union_df), periods, progress)

    def replace(
        self,
        rows: DataFrame,
        periods: Collection[str] | None = None,
        progress: Progress | None = None,
        audit: AuditFn | None = None,
    ) -> None:
        """Overwrite the given partitions (default: all) with ``rows``.

        ``audit`` validates the written rows before the commit. If it raises, the table is unchanged.
        """
        new_folders = self._write(rows)
        if audit:
            audit(self._read(new_folders))
        self._commit(new_folders, self._folders(periods), progress)

    def compact(
        self, min_folders: int = 2, periods: Collection[str] | None = None
    ) -> None:
        """Compact each selected partition with at least ``min_folders`` folders into one folder."""
        if fragmented_folders := _select_folders_to_compact(
            self._folders(periods), min_folders
        ):
            self._commit(
                self._write(self._resolved(fragmented_folders)), fragmented_folders
            )

    def filed(self, rows: DataFrame, *extra: Column | str) -> DataFrame:
        """Select the stored columns, any ``extra`` columns and the ``period`` partition column."""
        if self.spec.layered:
            write_version = (
                F.col(WRITE_VERSION_COLUMN)
                if WRITE_VERSION_COLUMN in rows.columns
                else F.lit(self.version.number + 1)
            )
            extra = (write_version.alias(WRITE_VERSION_COLUMN), *extra)
        return rows.select(*self._schema.names, *extra, self.period.alias("period"))

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows across tasks as a write would, keeping all their columns."""
        return self._balanced(rows.withColumn("period", self.period)).drop("period")

    def adopt(self, folder: str, progress: Progress | None = None) -> None:
        """Append rows prepared by ``filed`` and staged in ``folder`` by moving it into the table.

        A fragmented partition is compacted only when an append skips it, so normally just once.
        """
        load = _new_load_partition()
        self._files.move(folder, f"{self.path}/{load}")
        added_folders = self._folders_in(load)
        self._commit(added_folders, progress=progress)
        self.compact(
            MAX_FOLDERS_PER_PERIOD,
            self.periods.difference(map(_parse_period, added_folders)),
        )

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and uncommitted writes, for retention cleanup."""
        if not self._files.exists(self.path):
            return []
        loads = [
            name for name in self._files.names_in(self.path) if name.startswith("load=")
        ]
        all_folders = {folder for load in loads for folder in self._folders_in(load)}
        return [
            f"{self.path}/{folder}"
            for folder in sorted(all_folders - set(self.version.folders))
        ]

    def _rewrite_without(self, rows: DataFrame) -> tuple[list[str], list[str]]:
        """Rewrite the affected folders without the keys in ``rows``; return (new, stale) folders."""
        if not self.version.folders:
            return [], []
        matched_df = self.candidates(rows).join(rows, self._key, "left_semi")
        folder = F.format_string("load=%s/period=%s", "load", "period")
        if not (stale_folders := matched_df.agg(F.collect_set(folder)).first()[0]):
            return [], []
        return (
            self._write(self._read(stale_folders).join(rows, self._key, "left_anti")),
            stale_folders,
        )

    def _folders(self, periods: Collection[str] | None) -> list[str]:
        folders = self.version.folders
        return [
            folder
            for folder in folders
            if periods is None or _parse_period(folder) in periods
        ]

    def _folders_in(self, load: str) -> list[str]:
        names = self._files.names_in(f"{self.path}/{load}")
        return [f"{load}/{name}" for name in names if name.startswith("period=")]

    def _candidates_in_ranges(self, rows: DataFrame) -> DataFrame:
        """Scan the partitions for the IDs in ``rows``, skipping row groups of other ID ranges."""
        id_column = self._key[0]
        agg_exprs = F.min(id_column), F.max(id_column), F.collect_set(self.period)
        bounds_by_sign = (
            rows.groupBy(F.col(id_column) < 0).agg(*agg_exprs).dropna().collect()
        )
        range_filter = " OR ".join(
            f"{id_column} BETWEEN {low} AND {high}"
            for _, low, high, _ in bounds_by_sign
        )
        periods = {
            period
            for *_, affected_periods in bounds_by_sign
            for period in affected_periods
        }
        return self._scan(self._folders(periods)).filter(range_filter or "false")

    def _resolved(
        self, folders: Collection[str], row_filter: CombineFn | None = None
    ) -> DataFrame:
        """Read the folders' current rows. Single-folder partitions need no deduplication shuffle."""
        row_filter = row_filter or (lambda rows: rows)
        overlapping_folders = (
            _select_folders_to_compact(folders, 2) if self.spec.layered else []
        )
        if not overlapping_folders:
            return row_filter(self._read(folders))
        latest_df = self._newest(row_filter(self._read(overlapping_folders)))
        compacted_folders = set(folders) - set(overlapping_folders)
        return (
            latest_df.unionByName(row_filter(self._read(compacted_folders)))
            if compacted_folders
            else latest_df
        )

    def _resolved_by_cluster(self, folders: Collection[str]) -> DataFrame:
        """Like ``_resolved``, but shuffle only updated clusters of a partition's largest folder."""
        overlapping_folders = _select_folders_to_compact(folders, 2)
        if not overlapping_folders:
            return self._resolved(folders)
        folders_by_size = sorted(
            overlapping_folders,
            key=lambda name: self._files.bytes_in(f"{self.path}/{name}"),
        )
        base_folders = {
            _parse_period(folder): folder for folder in folders_by_size
        }.values()
        base_df = self._read(base_folders)
        changes_df = self._read(set(overlapping_folders).difference(base_folders))
        latest_df = self._newest(
            self._join_clusters(base_df, changes_df, "left_semi").unionByName(
                changes_df
            )
        )
        unchanged_df = self._join_clusters(base_df, changes_df, "left_anti")
        compacted_df = self._resolved(set(folders).difference(overlapping_folders))
        return latest_df.unionByName(unchanged_df).unionByName(compacted_df)

    def _join_clusters(
        self, rows: DataFrame, changes_df: DataFrame, how: str
    ) -> DataFrame:
        """Semi or anti join on the cluster hash slot, broadcasting to avoid shuffling ``rows``.

        Equal keys hash to the same slot, even if null. Clusters that collide are treated as one.
        """
        cluster_hash = F.xxhash64(self._key[0], F.col(self.spec.dated_by).cast("date"))
        slot = F.pmod(cluster_hash, CLUSTER_SLOTS)
        changed_slots_df = changes_df.select(slot.alias("_slot")).distinct()
        return rows.join(F.broadcast(changed_slots_df), slot == F.col("_slot"), how)

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        return first_per_key(versioned_df, self._key, [F.desc(WRITE_VERSION_COLUMN)])

    def _scan(self, folders: Collection[str]) -> DataFrame:
        schema = f"{self.spec.stored_schema}, load string, period string"
        if not folders:
            return empty_dataframe(self.spark, schema)
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _read(self, folders: Collection[str]) -> DataFrame:
        return self._scan(folders).drop("load", "period")

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Add a rebalance hint to split large partitions and coalesce small ones."""
        rebalance_columns = ["period"] if self.spec.dated_by else []
        return rows.hint("rebalance", *rebalance_columns)

    def _write(self, rows: DataFrame, gathered: bool = False) -> list[str]:
        """Write rows to new, uncommitted folders and return their relative paths."""
        load = _new_load_partition()
        output_df = self.filed(rows)
        balanced_df = output_df if gathered else self._balanced(output_df)
        balanced_df.write.partitionBy("period").parquet(f"{self.path}/{load}")
        return self._folders_in(load)

    def _commit(
        self,
        added: list[str],
        removed: Collection[str] = (),
        progress: Progress | None = None,
    ) -> None:
        current = self.version
        folders = sorted(set(current.folders).difference(removed).union(added))
        progress = {**current.progress, **(progress or {})}
        if current.number and (folders, progress) == (
            current.folders,
            current.progress,
        ):
            return
        manifest_json = json.dumps({"folders": folders, "progress": progress})
        self._files.create_text(self._version_file(current.number + 1), manifest_json)
        self.version = Version(current.number + 1, folders, progress)
        log_args = self.path, self.version.number, len(added), len(removed)
        logger.info("%s is at version %d: %d folders added, %d replaced", *log_args)

    def _read_version(self, number: int) -> Version:
        if number == 0:
            return Version()
        return Version(
            number, **json.loads(self._files.read_text(self._version_file(number)))
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number}.json"


def _select_folders_to_compact(folders: Collection[str], min_folders: int) -> list[str]:
    counts = Counter(map(_parse_period, folders))
    return [
        folder for folder in folders if counts[_parse_period(folder)] >= min_folders
    ]


def _new_load_partition() -> str:
    return f"load={uuid4().hex}"


def _parse_period(folder: str) -> str:
    return folder.rpartition("period=")[2]

"""Versioned Parquet tables that support overwrite, append and upsert without a table format."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, expr, lit, pmod, trunc
from pyspark.sql.types import StructType

from kilohour.operators.days import MarketDayBitmap
from kilohour.operators.rows import first_per_key, union_all
from kilohour.schema import MARKET
from kilohour.session import scratch_folder
from kilohour.sources.folders import (
    Folder,
    Version,
    VersionedFolder,
    superseded_folders,
)

PERIOD = "period"
BUCKET = "market_bucket"
MAX_CHANGE_SETS = 100

_FULL = "full"
_COMPACTED = "compacted"
_APPEND = "append"
_UPSERT = "upsert"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, keys and partitioning.

    `keys` are the primary key and the sort order within files. With a `time_column`, the table is
    partitioned by that column's `period` ("month" or "year"), so time filters prune partitions.
    An upsert must not move a row between partitions; a time column in `keys` guarantees this.
    """

    name: str
    keys: tuple[str, ...] = ()
    time_column: str | None = None
    period: str = "month"

    def period_start(self) -> Column:
        return trunc(col(self.time_column).cast("date"), self.period)

    def layout(self, buckets: int = 1) -> dict[str, Column]:
        """Return the partition columns: the period, plus the market bucket if `buckets` > 1."""
        partition_cols = {PERIOD: self.period_start()} if self.time_column else {}
        if buckets > 1:
            partition_cols[BUCKET] = pmod(F.hash(MARKET), lit(buckets))
        return partition_cols

    def arrange(
        self, rows: DataFrame, buckets: int = 1, regroup: bool = True
    ) -> DataFrame:
        """Add partition columns, optionally rebalance for even file sizes, and sort each file."""
        if not (partition_cols := self.layout(buckets)):
            return rows
        df = rows.withColumns(partition_cols)
        balanced_df = df.hint("rebalance", *partition_cols) if regroup else df
        return balanced_df.sortWithinPartitions(*partition_cols, *self.keys)


class Table:
    """A merge-on-read table made of its latest full version and the change sets published since.

    Every write goes to a new folder and is committed atomically. A change set holds only changed
    rows, so its cost is independent of table size. A change's label, such as a batch ID, is its
    idempotency key: repeating it is a no-op, and `read(before=label)` returns the snapshot from
    before that write. Together these make a partially completed batch safe to retry.
    """

    def __init__(self, root: Folder, spec: TableSpec) -> None:
        self.spec = spec
        self._spark = root.spark
        self._versions = VersionedFolder(root / spec.name)

    def exists(self, before: str | None = None) -> bool:
        return bool(self._live(before))

    def holds(self, label: str) -> bool:
        """Return whether `label` has been committed. Replacing or compacting discards labels."""
        return any(_version_label(version) == label for version in self._live())

    def was_reloaded(self) -> bool:
        """Return whether the latest full version came from an unlabelled write, not a batch."""
        return any(
            _version_kind(version) == _FULL and not _version_label(version)
            for version in self._live()
        )

    def replace(self, rows: DataFrame, label: str = "", buckets: int = 1) -> None:
        """Overwrite the table with a full version, hashing markets into `buckets` buckets."""
        self._write(rows, _FULL, label, buckets)

    def append(self, rows: DataFrame, label: str = "", regroup: bool = True) -> None:
        """Append rows. Their keys must not already exist in the table.

        Pass `regroup=False` to skip the shuffle when the rows are already evenly distributed.
        """
        self._change(rows, _APPEND, label, regroup)

    def upsert(self, rows: DataFrame, label: str = "", regroup: bool = True) -> None:
        """Insert rows, replacing any with matching keys. Keys must be unique and non-null."""
        self._change(rows, _UPSERT, label, regroup)

    def compact(self) -> None:
        """Merge the change sets into the base data, rewriting only the affected partitions."""
        active_versions = self._live()
        if not (change_sets := _filter_by_kind(active_versions, _APPEND, _UPSERT)):
            return
        partition = self._partition_name(active_versions)
        affected_partitions = [
            name
            for (name,) in self._scan(change_sets)
            .select(partition)
            .distinct()
            .collect()
        ]
        retained_versions = [
            version
            for version, df in self._settled(active_versions).items()
            if not df.where(~partition.isin(affected_partitions)).isEmpty()
        ]
        df = self.read(partition.isin(affected_partitions))
        self._write(
            df,
            _COMPACTED,
            "",
            _bucket_count(active_versions),
            affected_partitions,
            retained_versions,
        )

    def read(
        self,
        partition_filter: Column | None = None,
        before: str | None = None,
        market_days: MarketDayBitmap | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding the write labelled `before`.

        `partition_filter` prunes partitions (see `periods_of`). `market_days` filters rows before
        any shuffle and requires the table's keys to include market and time.
        """
        active_versions = self._live(before)
        if not active_versions:
            raise FileNotFoundError(
                f"No table has been written to {self._versions.folder.path}"
            )
        df = union_all(self._settled(active_versions, partition_filter).values())
        if appends := _filter_by_kind(active_versions, _APPEND):
            df = df.unionByName(self._scan(appends, partition_filter))
        filter_days = market_days.inside if market_days else lambda input_df: input_df
        df = filter_days(df)
        if upserts := _filter_by_kind(active_versions, _UPSERT):
            keys, (*older_upserts, latest_upsert) = list(self.spec.keys), upserts
            updates_df = filter_days(self._scan([latest_upsert], partition_filter))
            if older_upserts:
                older_df = self._scan(older_upserts, partition_filter).select(
                    "*", "_metadata.file_path"
                )
                deduplicated_df = first_per_key(
                    filter_days(older_df), keys, [desc("file_path")]
                )
                retained_df = deduplicated_df.join(
                    updates_df.select(keys), keys, "left_anti"
                )
                updates_df = updates_df.unionByName(retained_df.drop("file_path"))
            upserted_keys_df = filter_days(
                self._scan(upserts, partition_filter)
            ).select(keys)
            df = (
                df.join(upserted_keys_df, keys, "left_anti")
                .select(df.columns)
                .unionByName(updates_df)
            )
        return df.drop(PERIOD, BUCKET)

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows in an inclusive date range, pruning partitions outside it."""
        partition_filter = col(PERIOD).between(
            trunc(lit(start_date), self.spec.period), end_date
        )
        date_col = col(self.spec.time_column).cast("date")
        return self.read(partition_filter).where(date_col.between(start_date, end_date))

    def written(self, label: str) -> DataFrame:
        """Return the rows written with the given label."""
        versions = [
            version for version in self._live() if _version_label(version) == label
        ]
        return self._scan(versions).drop(PERIOD, BUCKET)

    def periods_of(self, rows: DataFrame) -> Column:
        """Build a partition filter matching the distinct (period, bucket) pairs in `rows`."""
        buckets = _bucket_count(self._live())
        id_expr = f"unix_date({PERIOD})" + (
            f" * {buckets}L + {BUCKET}" if buckets > 1 else ""
        )
        ids_df = rows.withColumns(self.spec.layout(buckets)).selectExpr(id_expr)
        partition_ids = [
            str(value) for (value,) in ids_df.distinct().collect() if value is not None
        ]
        if not partition_ids:
            return lit(False)
        # Change sets are pruned by Parquet statistics, which only work for the plain period filter.
        periods = sorted(
            {f"date_from_unix_date({int(value) // buckets})" for value in partition_ids}
        )
        return expr(
            f"{PERIOD} IN ({', '.join(periods)}) AND {id_expr} IN ({', '.join(partition_ids)})"
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that a retention job can delete once all their readers have finished."""
        return superseded_folders(self._versions.folder)

    def _live(self, before: str | None = None) -> list[Version]:
        active_versions = self._versions.live()
        for version in active_versions:
            if _version_label(version) == before:
                return self._versions.live(as_of=version.number - 1)
        return active_versions

    def _settled(
        self, active_versions: Sequence[Version], partition_filter: Column | None = None
    ) -> dict[Version, DataFrame]:
        """Scan each base (full or compacted) version, excluding partitions rewritten later."""
        base_versions = _filter_by_kind(active_versions, _FULL, _COMPACTED)
        scans = {}
        rewritten_partitions = [
            version.details()["partitions"] for version in base_versions[1:]
        ]
        for index, version in enumerate(base_versions):
            df = self._scan([version], partition_filter)
            if stale_partitions := set().union(*rewritten_partitions[index:]):
                df = df.where(
                    ~self._partition_name(active_versions).isin(
                        sorted(stale_partitions)
                    )
                )
            scans[version] = df
        return scans

    def _partition_name(self, active_versions: Sequence[Version]) -> Column:
        """Build a non-null partition name, even for null timestamps and unpartitioned tables."""
        partition_cols = self.spec.layout(_bucket_count(active_versions))
        return concat_ws("/", *(col(name).cast("string") for name in partition_cols))

    def _change(self, rows: DataFrame, kind: str, label: str, regroup: bool) -> None:
        versions = self._live()
        if label and any(_version_label(version) == label for version in versions):
            return
        if len(_filter_by_kind(versions, _APPEND, _UPSERT)) >= MAX_CHANGE_SETS:
            self.compact()
        self._write(
            rows,
            kind if versions else _FULL,
            label,
            _bucket_count(versions),
            regroup=regroup,
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str,
        buckets: int,
        partitions: Sequence[str] = (),
        retained_versions: Sequence[Version] = (),
        regroup: bool = True,
    ) -> None:
        is_base_version = kind in (_FULL, _COMPACTED)
        output_df = self.spec.arrange(rows, buckets, regroup or is_base_version)
        # Change sets are small and may span many periods, so they rely on Parquet statistics
        # for pruning instead of being partitioned.
        partition_cols = list(self.spec.layout(buckets)) if is_base_version else []
        schema = output_df.schema.jsonValue()
        metadata = {"schema": schema, "buckets": buckets, "partitions": partitions}
        tag = f"{kind}.{label}".rstrip(".")
        with self._versions.publish(
            tag, metadata, is_base_version, retained_versions
        ) as folder:
            output_df.write.partitionBy(*partition_cols).parquet(folder.path)

    def _scan(
        self, versions: Sequence[Version], partition_filter: Column | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(versions[-1].details()["schema"])
        df = self._spark.read.schema(schema).parquet(*(v.folder.path for v in versions))
        return df if partition_filter is None else df.where(partition_filter)


def _bucket_count(active_versions: Sequence[Version]) -> int:
    return active_versions[0].details()["buckets"] if active_versions else 1


def _filter_by_kind(versions: Sequence[Version], *kinds: str) -> list[Version]:
    return [version for version in versions if _version_kind(version) in kinds]


def _version_kind(version: Version) -> str:
    return version.tag.partition(".")[0]


def _version_label(version: Version) -> str:
    return version.tag.partition(".")[2]


def output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return a job's output folder, or a scratch folder if no path is given."""
    return Folder(spark, str(path)) if path else scratch_folder(spark)


def overwrite_table(rows: DataFrame, root: Folder, spec: TableSpec) -> DataFrame:
    """Overwrite a table with `rows` and read it back."""
    table = Table(root, spec)
    table.replace(rows)
    return table.read()

"""Keyed Parquet tables with atomic upserts."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when
from pyspark.sql.types import StructType

from oleometer.functions.columns import as_column
from oleometer.operators.merge import (
    OUTCOME,
    merge,
    require_columns,
    require_unique_keys,
)
from oleometer.runtime import target_task_count, materialize, observe_metrics
from oleometer.settings import DEFAULT_SETTINGS
from oleometer.sinks.versions import VersionedFolder

PARTITION_COLUMN = "partition_no"

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]
# Partition names, or None for the whole table.
Partitions = Collection[str] | None


class CommitMetadata(TypedDict):
    """Metadata stored with each table commit."""

    version: int
    schema: dict
    # The partition expression, and the current subfolder for each partition value.
    partition_by: str | None
    folders: dict[str, str]
    # The subfolder of each appended batch awaiting compaction, keyed by batch name.
    appended: dict[str, str]
    # The subfolder written by this version, and the metrics of its rows.
    written: str
    metrics: dict[str, Any]


@dataclass(frozen=True)
class UpsertResult:
    """Counts of the rows inserted and updated by an upsert."""

    inserted: int = 0
    updated: int = 0

    @property
    def rows(self) -> int:
        return self.inserted + self.updated


class Table:
    """A Parquet table in a versioned folder.

    `initial` provides the table's rows until the first write; its source is never modified.
    `partition_by` is a low-cardinality integer SQL expression over the keys, such as the year.
    To avoid the overhead of tiny partitions, it applies only once the table reaches `partition_from_rows`.
    After that, a write rewrites only the partitions affected by its batch, and the keys of batches with
    up to `small_batch_rows` rows are broadcast.

    `resolve` deduplicates to one row per key and is required to support appends.
    Compaction targets about `task_rows` rows per task. With `in_key_ranges` it shuffles only once, range partitioning
    on the partition column and keys; `resolve` must then accept extra grouping columns as `by`.
    Columns prefixed with an underscore are stored but hidden from reads by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        *,
        initial: DataFrame | None = None,
        resolve: Callable[..., DataFrame] | None = None,
        partition_by: str | None = None,
        partition_from_rows: int = 0,
        small_batch_rows: int = 500_000,
        task_rows: int = DEFAULT_SETTINGS.task_rows,
        in_key_ranges: bool = False,
    ):
        self.spark = spark
        self.keys = list(keys)
        self._folder = VersionedFolder(spark, path)
        self._initial = initial
        self._resolve = resolve
        self._partition_by = partition_by
        self._partition_from_rows = partition_from_rows
        self._small_batch_rows = small_batch_rows
        self._task_rows = task_rows
        self._in_key_ranges = in_key_ranges

    @property
    def path(self) -> str:
        return self._folder.path

    def exists(self) -> bool:
        """Return whether a write has been committed."""
        return self._folder.current() is not None

    def revision(self) -> str | None:
        """Return an identifier that changes with every write, or None before the first."""
        return (self._folder.current() or {}).get("written")

    def metrics(self) -> dict[str, Any]:
        """Return the metrics recorded by the latest write."""
        return (self._folder.current() or {}).get("metrics", {})

    def read(self, *, hidden: bool = False) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later writes."""
        commit = self._folder.current()
        df = self._read(commit)
        if _get_appended(commit):
            df = self._resolved(
                df, self._scan(df.schema, _get_appended(commit).values())
            )
        return (
            df
            if hidden
            else df.drop(*(column for column in df.columns if column.startswith("_")))
        )

    def read_outcomes(self) -> DataFrame:
        """Return the current rows with their `outcome` in the latest write: inserted, updated or kept."""
        commit = self._folder.current()
        df = self._scan(
            self._schema(commit).add(OUTCOME, "string"), commit["folders"].values()
        )
        is_latest = col("_metadata.file_path").contains(f"/{commit['written']}/")
        return df.withColumn(
            "outcome", coalesce(when(is_latest, col(OUTCOME)), lit("kept"))
        ).drop(OUTCOME)

    def data_folders(self) -> list[str]:
        """Return the folders holding the current rows. Other subfolders are old versions or aborted writes."""
        return [
            f"{self.path}/{folder}"
            for folder in self._folder.current()["folders"].values()
        ]

    def replace(
        self, df: DataFrame, metrics: Mapping[str, str] | None = None
    ) -> dict[str, Any]:
        """Overwrite the table with `df`. Return its `row_count` and the SQL aggregates in `metrics`."""
        return self._write(self._folder.current(), df, df.schema, None, metrics)

    def upsert(self, batch_df: DataFrame) -> UpsertResult:
        """Validate a batch, then insert new keys and update the supplied columns for existing keys.

        A null key, duplicate key or unknown column rejects the entire batch.
        """
        batch_df = materialize(self._conform(self._folder.current(), batch_df), "batch")
        require_unique_keys(batch_df, self.keys)
        return self.upsert_unique(batch_df)

    def upsert_unique(
        self, batch_df: DataFrame, *, version: str | None = None
    ) -> UpsertResult:
        """Upsert a batch whose keys are unique by construction, such as the result of grouping by them.

        If `version` names a column, existing rows with a newer version are kept. A key-only batch is a no-op.
        """
        self.compact()
        commit = self._folder.current()
        batch_df = self._conform(commit, batch_df)
        if len(batch_df.columns) == len(self.keys):
            return UpsertResult()
        if self._is_partitioned(commit):
            batch_df = materialize(batch_df, "batch")
        if self._has_schema(commit):
            merged_df, partitions = self._combine(
                commit, batch_df, partial(merge, keys=self.keys, version=version)
            )
        else:
            merged_df = batch_df.withColumn(OUTCOME, lit("inserted"))
            partitions = None
        outcome_metrics = {
            outcome: f"count_if({OUTCOME} = '{outcome}')"
            for outcome in ("inserted", "updated")
        }
        write_metrics = self._write(
            commit, merged_df, merged_df.schema[:-1], partitions, outcome_metrics
        )
        return UpsertResult(write_metrics["inserted"], write_metrics["updated"])

    def upsert_recomputed(
        self, df: DataFrame, metrics: Mapping[str, str] | None = None
    ) -> dict[str, Any]:
        """Upsert complete rows that cover nearly all of an unpartitioned table. Return their count and `metrics`.

        `df` is written as is. Existing rows missing from it are then found by a key-only anti join and appended.
        """
        commit = self._folder.current()
        subfolder = self._folder.new_subfolder(commit)
        write_metrics = self._store(df, subfolder, metrics)
        if self._has_schema(commit):
            stored_df = self._read(commit)
            new_df = self._scan(df.schema, [subfolder])
            missing_df = materialize(
                stored_df.select(self.keys).join(new_df, self.keys, "left_anti"),
                "lacking_keys",
            )
            if not missing_df.isEmpty():
                stored_df.join(missing_df, self.keys, "left_semi").write.parquet(
                    f"{self.path}/{subfolder}", mode="append"
                )
        self._commit(
            commit, df.schema, None, {"all": subfolder}, {}, subfolder, write_metrics
        )
        return write_metrics

    def append(self, name: str | None, batch_df: DataFrame) -> None:
        """Append complete rows without reading or rewriting existing data. They are merged on read.

        A named batch replaces an earlier batch of the same name, which makes redelivery idempotent.
        """
        if self._initial is not None and not self.exists():
            self.replace(self._initial)
        commit = self._folder.current()
        batch_df = self._conform(commit, batch_df)
        subfolder = self._folder.new_subfolder(commit)
        appended_count = self._store(batch_df, subfolder)["row_count"]
        layout = (
            (self._schema(commit), commit["partition_by"], commit["folders"])
            if commit
            else (batch_df.schema, None, {})
        )
        metrics = {"row_count": appended_count + self.metrics().get("row_count", 0)}
        self._commit(
            commit,
            *layout,
            _get_appended(commit) | {name or subfolder: subfolder},
            subfolder,
            metrics,
        )

    def compact(self) -> None:
        """Merge any appended batches into the stored rows to avoid merging them on read."""
        commit = self._folder.current()
        if _get_appended(commit):
            appended_df = self._scan(
                self._schema(commit), _get_appended(commit).values()
            )
            bulk_combine = (
                partial(self._resolved_in_ranges, commit)
                if self._in_key_ranges
                else None
            )
            df, partitions = self._combine(
                commit, appended_df, self._resolved, bulk_combine
            )
            with target_task_count(
                self.spark,
                self._read(commit, partitions).union(appended_df).count()
                / self._task_rows,
            ):
                self._write(commit, df, df.drop(PARTITION_COLUMN).schema, partitions)

    def _resolved_in_ranges(
        self, commit: CommitMetadata, stored_df: DataFrame, appended_df: DataFrame
    ) -> DataFrame:
        """Range partition and deduplicate rows for writing, adding `PARTITION_COLUMN` for large tables."""
        df = stored_df.unionByName(appended_df)
        group_columns = []
        if self._partition_by and self._is_large(commit):
            df = df.withColumn(PARTITION_COLUMN, expr(self._partition_by))
            group_columns = [PARTITION_COLUMN]
        return self._resolve(
            df.repartitionByRange(*group_columns, *self.keys), by=group_columns
        ).select(df.columns)

    def _resolved(self, stored_df: DataFrame, appended_df: DataFrame) -> DataFrame:
        if self._resolve is None:
            raise ValueError(
                f"{self.path} has appended batches, and was opened without the rule that resolves them"
            )
        return self._resolve(stored_df.unionByName(appended_df)).select(
            stored_df.columns
        )

    def _has_schema(self, commit: CommitMetadata | None) -> bool:
        return commit is not None or self._initial is not None

    def _schema(self, commit: CommitMetadata | None) -> StructType:
        return StructType.fromJson(commit["schema"]) if commit else self._initial.schema

    def _conform(self, commit: CommitMetadata | None, batch_df: DataFrame) -> DataFrame:
        """Cast the batch to the table's types, since a key's hash, and thus its partition, depends on its type."""
        schema = self._schema(commit) if self._has_schema(commit) else batch_df.schema
        require_columns(batch_df, self.keys, schema.names)
        types = {
            name: schema[name].dataType.simpleString() for name in batch_df.columns
        }
        casts = {
            name: as_column(name).cast(types[name])
            for name, dtype in batch_df.dtypes
            if dtype != types[name]
        }
        return batch_df.withColumns(casts) if casts else batch_df

    def _is_partitioned(self, commit: CommitMetadata | None) -> bool:
        return bool(
            commit
            and self._partition_by
            and commit["partition_by"] == self._partition_by
        )

    def _touched(
        self, commit: CommitMetadata | None, batch_df: DataFrame
    ) -> dict[str, int] | None:
        """Return the batch's row count per partition, or None if the table is not partitioned by `partition_by`."""
        if not self._is_partitioned(commit):
            return None
        return {
            str(value): count
            for value, count in batch_df.groupBy(expr(self._partition_by))
            .count()
            .collect()
        }

    def _combine(
        self,
        commit: CommitMetadata | None,
        batch_df: DataFrame,
        combine: CombineFn,
        bulk_combine: CombineFn | None = None,
    ) -> tuple[DataFrame, Partitions]:
        """Return the merged rows and the names of the partitions affected by the batch.

        `bulk_combine`, if given, replaces `combine` when all rows in those partitions must be shuffled.
        """
        partition_counts = self._touched(commit, batch_df)
        stored_df = self._read(commit, partition_counts)
        if (
            partition_counts is None
            or sum(partition_counts.values()) > self._small_batch_rows
        ):
            return (bulk_combine or combine)(stored_df, batch_df), partition_counts
        # The batch is known to be small, so broadcast its keys to let unmatched rows bypass the merge shuffle.
        keys_df = broadcast(
            batch_df.select(*(key for key in self.keys if key in batch_df.columns))
        )
        merged_df = combine(
            stored_df.join(keys_df, keys_df.columns, "left_semi"), batch_df
        )
        return (
            merged_df.unionByName(
                stored_df.join(keys_df, keys_df.columns, "left_anti"),
                allowMissingColumns=True,
            ),
            partition_counts,
        )

    def _read(
        self, commit: CommitMetadata | None, partitions: Partitions = None
    ) -> DataFrame:
        if not self._has_schema(commit):
            raise FileNotFoundError(f"no table has been written to {self.path}")
        if commit is None:
            return self._initial
        folders = [
            folder
            for name, folder in commit["folders"].items()
            if partitions is None or name in partitions
        ]
        return self._scan(self._schema(commit), folders)

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _is_large(self, commit: CommitMetadata | None) -> bool:
        if commit is None:
            return (
                0 if self._initial is None else self._initial.count()
            ) >= self._partition_from_rows
        return (
            commit["partition_by"] is not None
            or commit["metrics"]["row_count"] >= self._partition_from_rows
        )

    def _write(
        self,
        commit: CommitMetadata | None,
        df: DataFrame,
        schema: StructType,
        replaced_partitions: Partitions,
        metrics: Mapping[str, str] | None = None,
    ) -> dict[str, Any]:
        """Overwrite `replaced_partitions`, or the whole table if None, with `df` and commit."""
        subfolder = self._folder.new_subfolder(commit)
        partition_by = (
            self._partition_by
            if self._partition_by and self._is_large(commit)
            else None
        )
        if partition_by and PARTITION_COLUMN not in df.columns:
            # Rebalancing keeps the file count per partition low and splits skewed partitions across tasks.
            df = df.withColumn(PARTITION_COLUMN, expr(partition_by)).hint(
                "rebalance", PARTITION_COLUMN
            )
        write_metrics = self._store(
            df, subfolder, metrics, PARTITION_COLUMN if partition_by else None
        )

        folders = {"all": subfolder}
        if partition_by:
            names = self._folder.files.names_in(f"{self.path}/{subfolder}")
            folders = {
                name.partition("=")[2]: f"{subfolder}/{name}"
                for name in names
                if name.startswith(PARTITION_COLUMN)
            }
        if replaced_partitions is not None:
            unchanged = {
                name: folder
                for name, folder in commit["folders"].items()
                if name not in replaced_partitions
            }
            if unmerged := sorted(folders.keys() - replaced_partitions):
                raise RuntimeError(
                    f"rows fell into the partitions {unmerged} of {self.path}, which were not merged"
                )
            folders = unchanged | folders
        self._commit(
            commit, schema, partition_by, folders, {}, subfolder, write_metrics
        )
        return write_metrics

    def _store(
        self,
        df: DataFrame,
        subfolder: str,
        metrics: Mapping[str, str] | None = None,
        partition_column: str | None = None,
    ) -> dict[str, Any]:
        # Observe metrics in the write stage, where Spark counts a retried task only once.
        df, observation = observe_metrics(
            df, {"row_count": "count(*)", **(metrics or {})}
        )
        df.write.parquet(f"{self.path}/{subfolder}", partitionBy=partition_column)
        return observation.get

    def _commit(
        self,
        previous: CommitMetadata | None,
        schema: StructType,
        partition_by: str | None,
        folders: dict[str, str],
        appended: dict[str, str],
        subfolder: str,
        metrics: dict[str, Any],
    ) -> None:
        layout = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "folders": folders,
            "appended": appended,
        }
        self._folder.commit(previous, **layout, written=subfolder, metrics=metrics)


def _get_appended(commit: CommitMetadata | None) -> dict[str, str]:
    return (commit or {}).get("appended", {})

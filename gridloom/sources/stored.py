"""Versioned output tables with atomic overwrites and upserts on plain Parquet.

Each write goes to a new folder and is committed by a small manifest listing the folders that make up the table. A job
that fails mid-write commits nothing, so readers still see the last complete snapshot. Existing files are never
overwritten or deleted. Concurrent writers are not supported.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.sources.folders import Folder

VERSION_COLUMN = "_version"
DELETED_COLUMN = "_deleted"
# Session config key for the maximum folders per partition. Above it, an upsert compacts the newest folders.
MAX_FOLDERS_SETTING = "spark.gridloom.maxFoldersPerPartition"
MAX_FOLDERS = 16


@dataclass(frozen=True)
class Manifest:
    """Metadata for one committed table snapshot. Upserts add one folder entry per partition written."""

    version: int = 0
    folders: Sequence[str] = ()
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    keys: Sequence[str] = ()
    order_by: Sequence[str] = ()
    batch_id: int | None = None

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    def by_partition(self) -> dict[str, list[str]]:
        """Group folders by partition value, oldest first. Unpartitioned tables use the empty string as the key."""
        partitions = defaultdict(list)
        for folder in self.folders:
            partitions[folder.partition("=")[2]].append(folder)
        return partitions


class UpsertResult(NamedTuple):
    """The rows written by an upsert and the affected partitions."""

    rows: DataFrame
    partitions: list[str]


class StoredTable:
    """A versioned Parquet table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._manifests = Folder(spark, f"{self.path}/_manifests")

    def exists(self) -> bool:
        return self._manifests.has(_manifest_name(1))

    def folders(self) -> list[str]:
        """Return the data folders of the current snapshot, for non-Spark readers."""
        return [f"{self.path}/{name}" for name in self.manifest().folders]

    def stale_folders(self) -> list[str]:
        """Return unreferenced folders from earlier versions and failed writes, which a retention policy may delete."""
        current = self.manifest()
        in_use = {folder.partition("/")[0] for folder in current.folders}
        next_version_prefix = f"v{current.version + 1:010d}"
        names = [
            name
            for name in Folder(self.spark, self.path).names()
            if "v0" <= name < next_version_prefix
        ]
        entries = (
            entry
            for name in names
            for entry in (self._entries(name, current) if name in in_use else [name])
        )
        return [
            f"{self.path}/{entry}"
            for entry in sorted(set(entries) - set(current.folders))
        ]

    def manifest(self) -> Manifest:
        """Load the latest manifest. Versions are consecutive, so an exponential search avoids listing them all."""
        version, step = 0, 1
        while step:
            if self._manifests.has(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        fields = (
            json.loads(self._manifests.read_text(_manifest_name(version)))
            if version
            else {}
        )
        return Manifest(
            **{
                name: value
                for name, value in fields.items()
                if name in Manifest.__annotations__
            }
        )

    def read(
        self,
        matching: DataFrame | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current snapshot. The optional filters apply only to upserted tables.

        ``partitions`` prunes the scan to the given partitions. ``matching`` is applied as a null-safe semi join on all
        its columns before upserts are merged, so it must use only columns that upserts never change.
        """
        manifest = self.manifest()
        if not manifest.keys:
            return self._scan(manifest, manifest.folders)
        if partitions is not None:
            manifest = replace(
                manifest,
                folders=[
                    f for f in manifest.folders if f.partition("=")[2] in partitions
                ],
            )
        if matching is None:
            df = self._resolve(manifest)
        else:
            df = _get_latest_records(
                _null_safe_filter_join(
                    self._scan(manifest, manifest.folders), matching, "left_semi"
                ),
                manifest,
            )
        return df.filter(~F.col(DELETED_COLUMN)).drop(VERSION_COLUMN, DELETED_COLUMN)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the table's contents with ``df``."""
        self._publish(df, Manifest(self.manifest().version, partition_by=partition_by))

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        partition_by: str | None = None,
        batch_id: int | None = None,
    ) -> UpsertResult:
        """Upsert ``df``, which must be unique on ``keys``. A tombstone (``_deleted`` is true) deletes its key.

        Only ``df`` is written, so the cost scales with the change rather than the table. For each key in a partition,
        the row with the highest ``order_by`` value is kept, with ties broken by the latest write. Tombstones follow the
        same ordering. ``batch_id`` is recorded in the manifest so that writers can avoid applying a batch twice.

        If a partition then exceeds the ``MAX_FOLDERS_SETTING`` limit, its newest folders are compacted.
        """
        current = self.manifest()
        partition_columns = [partition_by] if partition_by else []
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
        )
        changes_df = df.withColumns(
            {DELETED_COLUMN: is_deleted, VERSION_COLUMN: F.lit(current.version + 1)}
        )
        requested = replace(
            current,
            keys=list(keys),
            order_by=list(order_by),
            partition_by=partition_columns,
        )
        if current.version and (
            requested != current
            or _column_types(changes_df.schema) != _column_types(current.struct)
        ):
            raise ValueError(
                f"{self.path} was created with other keys, order, partitions or columns"
            )
        if not current.folders:
            changes_df = _drop_obsolete_tombstones(changes_df, requested)
        committed = self._publish(changes_df, replace(requested, batch_id=batch_id))

        max_folders = max(
            int(self.spark.conf.get(MAX_FOLDERS_SETTING, str(MAX_FOLDERS))), 1
        )
        fragmented_partitions = [
            folders
            for folders in committed.by_partition().values()
            if len(folders) > max_folders
        ]
        compactions = [
            (folders, self._newest_worth_folding(folders))
            for folders in fragmented_partitions
        ]
        for is_full in (True, False):
            self._fold(
                [
                    folder
                    for folders, selected in compactions
                    if (selected == folders) == is_full
                    for folder in selected
                ],
                is_full,
            )
        delta = replace(committed, folders=committed.folders[len(current.folders) :])
        return UpsertResult(
            self._scan(delta, delta.folders).select(*df.columns),
            list(delta.by_partition()),
        )

    def compact(self) -> None:
        """Compact each partition with multiple folders into a single folder, so that reads need no shuffle."""
        partitions = self.manifest().by_partition().values()
        self._fold(
            [
                folder
                for folders in partitions
                if len(folders) > 1
                for folder in folders
            ],
            whole=True,
        )

    def _newest_worth_folding(self, folders: list[str]) -> list[str]:
        """Select folders to compact. Skip old ones larger than all newer ones combined to limit write amplification."""
        sizes = [
            Folder(self.spark, f"{self.path}/{folder}").n_bytes() for folder in folders
        ]
        return folders[
            next(
                (k for k, size in enumerate(sizes[:-2]) if size <= sum(sizes[k + 1 :])),
                -2,
            ) :
        ]

    def _fold(self, folders: list[str], whole: bool) -> None:
        """Compact the given newest folders into one per partition. ``whole`` means that no older folders remain."""
        if folders:
            current = self.manifest()
            compacted_folders = set(folders)
            merged_df = self._resolve(replace(current, folders=folders))
            base_manifest = replace(
                current,
                folders=[
                    folder
                    for folder in current.folders
                    if folder not in compacted_folders
                ],
            )
            self._publish(
                _drop_obsolete_tombstones(merged_df, current) if whole else merged_df,
                base_manifest,
            )

    def _resolve(self, manifest: Manifest) -> DataFrame:
        """Merge upserts into the latest record per key. Unchanged rows in a partition's base folder skip the sort."""
        partitions = manifest.by_partition().values()
        base_df = self._scan(manifest, [folders[0] for folders in partitions])
        if len(partitions) == len(manifest.folders):
            return base_df
        changes_df = self._scan(
            manifest, [folder for folders in partitions for folder in folders[1:]]
        )
        changed_keys_df = changes_df.select(*_row_key_columns(manifest))
        candidates_df = _null_safe_filter_join(
            base_df, changed_keys_df, "left_semi"
        ).unionByName(changes_df)
        return _null_safe_filter_join(
            base_df, changed_keys_df, "left_anti"
        ).unionByName(_get_latest_records(candidates_df, manifest))

    def _scan(self, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
        if not manifest.version:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        # Without ignoreInvalidPartitionPaths, Spark rejects partition folders that have different parents.
        reader = self.spark.read.schema(manifest.struct).options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _entries(self, folder: str, manifest: Manifest) -> list[str]:
        """Return a write's manifest entries: partition subfolders for a partitioned upsert, otherwise ``folder``."""
        if not (manifest.keys and manifest.partition_by):
            return [folder]
        return [
            f"{folder}/{name}"
            for name in Folder(self.spark, f"{self.path}/{folder}").names()
            if "=" in name
        ]

    def _publish(self, df: DataFrame, base_manifest: Manifest) -> Manifest:
        version = base_manifest.version + 1
        folder = f"v{version:010d}-{uuid4().hex[:8]}"
        if base_manifest.keys and base_manifest.partition_by:
            df = df.hint("rebalance", *base_manifest.partition_by)
        df.write.partitionBy(*base_manifest.partition_by).parquet(
            f"{self.path}/{folder}"
        )
        folders = [*base_manifest.folders, *self._entries(folder, base_manifest)]
        manifest = replace(
            base_manifest,
            version=version,
            folders=folders,
            schema=df.schema.jsonValue(),
        )
        self._manifests.publish_text(
            _manifest_name(version), json.dumps(asdict(manifest))
        )
        return manifest


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df, partition_by)
    return table.read().select(*df.columns)


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _row_key_columns(manifest: Manifest) -> list[str]:
    return list(dict.fromkeys([*manifest.keys, *manifest.partition_by]))


def _drop_obsolete_tombstones(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Drop tombstones once no older rows remain. With ``order_by``, keep them to supersede late-arriving rows."""
    return df if manifest.order_by else df.filter(~F.col(DELETED_COLUMN))


def _null_safe_filter_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join on all columns of ``keys``."""
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns
    ]
    return df.join(
        keys.toDF(*(f"_wanted_{name}" for name in keys.columns)), join_conditions, how
    )


def _get_latest_records(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the latest record per key. Each key has at most one row per folder, so window partitions stay small."""
    if len(manifest.folders) == len(manifest.by_partition()):
        return df
    window = Window.partitionBy(*_row_key_columns(manifest)).orderBy(
        *map(F.desc, [*manifest.order_by, VERSION_COLUMN])
    )
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )

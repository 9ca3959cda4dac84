"""Versioned Parquet tables with atomic commits and time travel.

A write stores its rows in a new directory under `data/` and then commits `_versions/<number>.json`, a
manifest of the directories in that version. Readers only follow manifests, so they never see failed or
in-progress writes, and a DataFrame is isolated from later commits. Files are never modified or deleted;
`unused_paths` lists the directories that a retention job can remove.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureline.errors import NotFoundError, SchemaError
from featureline.sources.files import Folder, join_path

# Maps each source type to the wider types it can be cast to without loss.
_WIDENINGS = {
    "tinyint": {"smallint", "int", "bigint", "double"},
    "smallint": {"int", "bigint", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


@dataclass(frozen=True)
class Segment:
    """A directory of Parquet files, with a partition name if it can be overwritten independently."""

    path: str
    partition: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. `notes` holds job progress metadata, committed atomically with the data."""

    version: int = 0
    schema: StructType | None = None
    segments: Sequence[Segment] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A table in which every write commits a new version, numbered from 1.

    If two writers start from the same version, the second to commit fails with `WriteConflictError`.
    Each write is partitioned by the `partition_by` columns to enable partition pruning.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path)
        self._partition_by = partition_by
        self._folder = Folder(spark, path)

    def current_version(self) -> int:
        """Return the latest version, or 0 before the first write. Uses binary search, as versions are contiguous."""
        low, high = 0, 1
        while self._folder.exists(_version_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._folder.exists(_version_file(mid)) else (low, mid)
            )
        return low

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot of `version`. Defaults to the current one, which is empty before the first write."""
        if version is None:
            version = self.current_version()
            if version == 0:
                return Snapshot()
        elif not self._folder.exists(_version_file(version)):
            raise NotFoundError(f"{self.path} has no version {version}")
        manifest = json.loads(self._folder.read_text(_version_file(version)))
        segments = [
            Segment(segment["path"], segment["partition"])
            for segment in manifest["segments"]
        ]
        return Snapshot(
            version,
            StructType.fromJson(manifest["schema"]),
            segments,
            manifest["notes"],
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the current one."""
        snapshot = self.snapshot(version)
        return self._rows(snapshot.schema, snapshot.segments)

    def create(self, schema: StructType) -> None:
        """Commit an empty first version if the table does not exist."""
        if self.current_version() == 0:
            self._publish(Snapshot(), schema, [], None)

    def replace(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        *,
        new_schema: bool = False,
    ) -> int:
        """Overwrite the table with `df`, which must be compatible with the table schema unless `new_schema` is set."""
        base = self.snapshot()
        df = df if new_schema else align_to_schema(df, base.schema)
        return self._publish(base, df.schema, [self._write_whole(df)], notes)

    def append(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        *,
        base: Snapshot | None = None,
    ) -> int:
        """Append `df`, which must be compatible with the table schema. Existing data is not read or rewritten.

        If the write was planned from a snapshot's notes, pass that snapshot as `base` so that the commit
        fails if the table has changed since.
        """
        base = base or self.snapshot()
        if any(segment.partition for segment in base.segments):
            raise ValueError(f"{self.path} has partitions, which can only be replaced")
        df = align_to_schema(df, base.schema)
        return self._publish(
            base, df.schema, [*base.segments, self._write_whole(df)], notes
        )

    def merge_folders(self) -> int:
        """Compact the table into one segment and return the previous segment count. Run this as a separate job."""
        base = self.snapshot()
        if len(base.segments) > 1:
            self._publish(
                base, base.schema, [self._write_whole(self.read(base.version))], None
            )
        return len(base.segments)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_exprs: Mapping[str, Column],
        notes: Mapping[str, Any] | None = None,
        *,
        emptied: Iterable[str] = (),
        rows_per_file: int = 0,
    ) -> int:
        """Overwrite the partitions present in `df` and those listed in `emptied`, keeping all others.

        `partition_exprs` computes each `name=value` directory level; the resulting path is the partition name.
        A level named after a column stores that column, so filters on it benefit from partition pruning.
        If `rows_per_file` is set, rows are rebalanced by partition into a few files of at most that many rows.
        """
        base = self.snapshot()
        if not all(segment.partition for segment in base.segments):
            raise ValueError(f"{self.path} has no partitions to replace")
        df = align_to_schema(df, base.schema)
        with_partitions_df = df.withColumns(dict(partition_exprs))
        output_df = (
            with_partitions_df.hint("rebalance", *partition_exprs)
            if rows_per_file
            else with_partitions_df
        )
        write_dir = self._write(output_df, list(partition_exprs), rows_per_file)
        paths = [write_dir]
        for level in partition_exprs:
            paths = [
                join_path(p, name)
                for p in paths
                for name in self._folder.names_in(p)
                if name.startswith(f"{level}=")
            ]
        new_segments = [
            Segment(path, partition=path.removeprefix(f"{write_dir}/"))
            for path in paths
        ]
        replaced_partitions = {
            *emptied,
            *(segment.partition for segment in new_segments),
        }
        retained_segments = [
            segment
            for segment in base.segments
            if segment.partition not in replaced_partitions
        ]
        return self._publish(base, df.schema, retained_segments + new_segments, notes)

    def restore(self, version: int) -> int:
        """Restore an earlier version, including its notes, as a new commit. No data is copied."""
        target = self.snapshot(version)
        return self._publish(
            Snapshot(self.current_version()),
            target.schema,
            target.segments,
            target.notes,
        )

    def unused_paths(self, keep_versions: int = 1) -> list[str]:
        """List data directories unreferenced by the last `keep_versions` versions. Only valid with no active writers."""
        latest = self.current_version()
        retained_snapshots = [
            self.snapshot(version)
            for version in range(max(latest - keep_versions, 0) + 1, latest + 1)
        ]
        used_dirs = {
            segment.path.split("/")[1]
            for snapshot in retained_snapshots
            for segment in snapshot.segments
        }
        return [
            join_path(self.path, "data", name)
            for name in self._folder.names_in("data")
            if name not in used_dirs
        ]

    def _rows(
        self, schema: StructType | None, segments: Sequence[Segment]
    ) -> DataFrame:
        if schema is None:
            raise NotFoundError(f"nothing has been published at {self.path}")
        if not segments:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", join_path(self.path, "data")
        )
        return reader.parquet(
            *[join_path(self.path, segment.path) for segment in segments]
        ).to(schema.toNullable())

    def _write(
        self, df: DataFrame, partition_by: Sequence[str] = (), rows_per_file: int = 0
    ) -> str:
        write_dir = f"data/write_id=w{uuid.uuid4().hex}"
        writer = df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            *partition_by
        )
        writer.parquet(join_path(self.path, write_dir))
        return write_dir

    def _write_whole(self, df: DataFrame) -> Segment:
        output_df = (
            df.hint("rebalance", *self._partition_by) if self._partition_by else df
        )
        return Segment(self._write(output_df, self._partition_by))

    def _publish(
        self,
        base: Snapshot,
        schema: StructType,
        segments: Sequence[Segment],
        notes: Mapping[str, Any] | None,
    ) -> int:
        manifest = {
            "schema": schema.jsonValue(),
            "segments": [asdict(segment) for segment in segments],
            "notes": {**base.notes, **(notes or {})},
        }
        self._folder.publish_text(_version_file(base.version + 1), json.dumps(manifest))
        return base.version + 1


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key. Write cost scales with the change set, not the table size.

    `merge_fn` reduces rows in the table schema to one per key. Like a sum or maximum, it must give the same
    result on all rows at once as on partially merged results. Changes are appended and merged with existing
    rows at read time, until `merge_folders` compacts the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge_fn: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path)
        self._merge = merge_fn

    def upsert(
        self,
        changes: DataFrame,
        notes: Mapping[str, Any] | None = None,
        base: Snapshot | None = None,
    ) -> int:
        """Upsert `changes`, which must contain at most one row per key."""
        return self.append(changes, notes, base=base)

    def _rows(
        self, schema: StructType | None, segments: Sequence[Segment]
    ) -> DataFrame:
        df = super()._rows(schema, segments)
        return self._merge(df) if len(segments) > 1 else df


def align_to_schema(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Align `df` to `schema`, matching columns by name and filling missing ones with null.

    Raises `SchemaError` for unknown columns or lossy casts. If `schema` is None, `df` is returned unchanged.
    """
    if schema is None:
        return df
    target_types = {
        column.name.lower(): column.dataType.simpleString() for column in schema
    }
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    if unknown := [name for name in source_types if name not in target_types]:
        raise SchemaError("the stored table has no such columns", unknown)
    if incompatible := [
        name
        for name, dtype in source_types.items()
        if not _can_cast_losslessly(dtype, target_types[name])
    ]:
        raise SchemaError("the stored table has other types in columns", incompatible)
    missing = {
        c.name: F.lit(None).cast(c.dataType)
        for c in schema
        if c.name.lower() not in source_types
    }
    return df.withColumns(missing).to(schema.toNullable())


def _can_cast_losslessly(source_type: str, target_type: str) -> bool:
    return source_type in (target_type, "void") or target_type in _WIDENINGS.get(
        source_type, ()
    )


def _version_file(version: int) -> str:
    return f"_versions/{version:010d}.json"

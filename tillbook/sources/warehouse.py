"""File-based tables whose writes are committed through versioned manifests.

Overwriting a Parquet table deletes the old data before the new data exists. Instead, each write
goes to a new directory and is then committed by a small manifest listing the table's directories.
Partial writes are never visible, a job can replace a table it is reading, and nothing is deleted::

    <root>/gold/fact_sales/_manifests/00000002.json
    <root>/gold/fact_sales/_write=v1-5f0c2a9e/month=2025-06-01/part-...
    <root>/gold/fact_sales/_write=v2-b71d03c4/month=2025-07-01/part-...

Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.names import quoted
from tillbook.session import COMPACT_PARQUET_OPTIONS
from tillbook.sources.catalog import StoredTable, register_external_table
from tillbook.sources.filesystem import HadoopPath

# Job state persisted between runs. These tables are not registered in the catalog.
STATE_LAYER = "state"
_WRITE_PARTITION_COLUMN = "_write"
_MANIFESTS_DIR = "_manifests"
_WRITE_OPTIONS = {"parquet": COMPACT_PARQUET_OPTIONS}

_log = logging.getLogger(__name__)


class MissingTable(LookupError):
    """Raised when a job requires a table that has not been written yet."""


class PartitionSpec(NamedTuple):
    """A non-null date or integer partition column and the SQL expression that computes it.

    ``derive`` recomputes derived columns after the shuffle, so they do not need to be shuffled.
    """

    column: str
    formula: str
    derive: Callable[[DataFrame], DataFrame] | None = None

    def values_in(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values. These are months or years, so there are few."""
        rows = df.selectExpr(f"string({self.formula})").distinct().collect()
        return [row[0] for row in rows]

    def within(self, table_df: DataFrame, partitions: list[str]) -> DataFrame:
        """Filter an already loaded table to ``partitions`` without listing its files again."""
        return table_df.filter(F.col(self.column).isin(partitions))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files and split large partitions across tasks."""
        rebalanced_df = df.withColumn(self.column, F.expr(self.formula)).hint(
            "rebalance", self.column
        )
        return self.derive(rebalanced_df) if self.derive else rebalanced_df


@dataclass(frozen=True)
class Manifest:
    """A table snapshot. ``folders`` maps each active directory to the version that wrote it."""

    version: int
    file_format: str
    schema: dict
    partition_by: str | None
    folders: dict[str, int]
    label: str | None

    @property
    def partitions(self) -> dict[str, int]:
        """The latest version that wrote to each partition, keyed by partition value as a string."""
        return {
            _parse_partition_value(folder): version
            for folder, version in self.folders.items()
        }


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _apply_write_layout(
    df: DataFrame, partition_spec: PartitionSpec | None, carried: DataFrame | None
) -> DataFrame:
    df = partition_spec.gathered(df) if partition_spec else df
    if carried is None:
        return df
    if partition_spec and partition_spec.column not in carried.columns:
        carried = carried.withColumn(
            partition_spec.column, F.expr(partition_spec.formula)
        )
    return carried.unionByName(df, allowMissingColumns=True)


class Warehouse:
    """The tables under ``root``, addressed as ``layer.name``.

    Tables are also registered in the catalog as ``<schema_prefix><layer>.<name>``, unless the
    prefix is None. A ``label`` is committed with a write, so a restarted job knows where to resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema_prefix: str | None = "",
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = HadoopPath(spark, root).absolute()
        self.schema_prefix = schema_prefix
        self.file_format = file_format
        self._last_seen: dict[str, Manifest] = {}

    def manifest(self, table: str) -> Manifest | None:
        """Return the table's latest committed manifest, or ``None`` if it was never written."""
        cached = self._last_seen.get(table)
        if cached is None or self._manifest_path(table, cached.version + 1).exists():
            manifests_dir = self._home(table) / _MANIFESTS_DIR
            if names := manifests_dir.names():
                self._last_seen[table] = Manifest(
                    **json.loads((manifests_dir / names[-1]).read_text())
                )
        return self._last_seen.get(table)

    def require(self, table: str) -> Manifest:
        if (manifest := self.manifest(table)) is None:
            raise MissingTable(f"Table {table} has not been written under {self.root}.")
        return manifest

    def exists(self, table: str) -> bool:
        return self.manifest(table) is not None

    def label(self, table: str) -> str | None:
        """Return the label of the table's latest write."""
        manifest = self.manifest(table)
        return manifest.label if manifest else None

    def read(self, table: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        manifest = self.require(table)
        table_dir = self._home(table)
        schema = StructType.fromJson(manifest.schema)
        folders = list(manifest.folders)
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            if partition_values and manifest.partition_by is None:
                raise ValueError(f"Table {table} is not partitioned.")
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        reader = self.spark.read.format(manifest.file_format).schema(schema)
        if not folders:
            return reader.load([]).limit(0)
        if manifest.partition_by:
            reader = reader.option("basePath", str(table_dir))
        df = reader.load([str(table_dir / folder) for folder in folders])
        return df.selectExpr(*map(quoted, schema.names))

    def read_or_empty(self, table: str, template_df: DataFrame) -> DataFrame:
        """Read the table if it exists, or return an empty DataFrame with the template's schema."""
        return self.read(table) if self.exists(table) else template_df.limit(0)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_spec: PartitionSpec | None = None,
        label: str | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with ``df`` plus any ``carried`` rows, which skip the shuffle."""
        self._write(
            table,
            _apply_write_layout(df, partition_spec, carried),
            partition_spec,
            {},
            label,
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_spec: PartitionSpec | None = None,
        label: str | None = None,
        replacing: Iterable = (),
        carried: DataFrame | None = None,
    ) -> None:
        """Append ``df`` to the table. Columns missing from either side are read as null.

        Partitions in ``replacing`` are overwritten; all others keep their existing files.
        ``carried`` holds rows retained from the overwritten partitions, which need no shuffle.
        """
        manifest = self.arranged(table, partition_spec)
        replaced_partitions = set(map(str, replacing))
        folders = manifest.folders.items() if manifest else ()
        retained_folders = {
            path: version
            for path, version in folders
            if _parse_partition_value(path) not in replaced_partitions
        }
        if manifest and carried is None:
            carried = self.read(table, [])
        self._write(
            table,
            _apply_write_layout(df, partition_spec, carried),
            partition_spec,
            retained_folders,
            label,
        )

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_spec: PartitionSpec,
        partitions: Iterable,
        label: str | None = None,
    ) -> None:
        """Overwrite the given partitions with the matching rows of ``df``."""
        replaced_partitions = sorted(set(map(str, partitions)))
        replacement_df = df.filter(
            F.expr(partition_spec.formula).isin(replaced_partitions)
        )
        self.append(table, replacement_df, partition_spec, label, replaced_partitions)

    def link(self, table: str, path: str) -> None:
        """Point the table at the Parquet files in ``path`` without copying them."""
        folder = str(HadoopPath(self.spark, path).absolute())
        version = self._next_version(table)
        schema = self.spark.read.parquet(folder).schema.jsonValue()
        self._publish(
            table, Manifest(version, "parquet", schema, None, {folder: version}, None)
        )

    def arranged(
        self, table: str, partition_spec: PartitionSpec | None
    ) -> Manifest | None:
        """Rewrite the table if its partitioning or file format differs, and return its manifest."""
        manifest = self.manifest(table)
        target_layout = (partition_spec and partition_spec.column, self.file_format)
        if (
            manifest is None
            or (manifest.partition_by, manifest.file_format) == target_layout
        ):
            return manifest
        self.replace(table, self.read(table), partition_spec, manifest.label)
        return self.manifest(table)

    def compact(self, table: str) -> None:
        """Rewrite partitions fragmented by appends, or the whole table if it is unpartitioned."""
        df = self.read(table)
        manifest = self.manifest(table)
        if manifest.partition_by is None:
            self.replace(table, df.hint("rebalance"), label=manifest.label)
            return
        write_counts = Counter(map(_parse_partition_value, manifest.folders))
        fragmented_partitions = [
            partition for partition, count in write_counts.items() if count > 1
        ]
        partition_spec = PartitionSpec(manifest.partition_by, manifest.partition_by)
        self.replace_partitions(
            table, df, partition_spec, fragmented_partitions, manifest.label
        )

    def tables(self) -> list[str]:
        """List the names of all committed tables."""
        layers = self.root.names()
        candidates = (
            f"{layer}.{name}"
            for layer in layers
            for name in (self.root / layer).names()
        )
        return [table for table in candidates if self.exists(table)]

    def attach(self) -> None:
        """Register all tables in the catalog of a session that did not write them."""
        for table in self.tables():
            self._declare(table, self.manifest(table))

    def superseded_folders(self, table: str) -> list[str]:
        """List unreferenced directories left by overwrites and failed writes, for cleanup."""
        table_dir = self._home(table)
        active_folders = self.manifest(table).folders
        partitioned_writes = {
            folder.partition("/")[0] for folder in active_folders
        } - active_folders.keys()
        candidates = []
        for write_dir in table_dir.names():
            partition_dirs = [
                f"{write_dir}/{name}"
                for name in (table_dir / write_dir).names()
                if "=" in name
            ]
            candidates += (
                partition_dirs if write_dir in partitioned_writes else [write_dir]
            )
        return [
            str(table_dir / name)
            for name in candidates
            if name != _MANIFESTS_DIR and name not in active_folders
        ]

    def _home(self, table: str) -> HadoopPath:
        return self.root / table.replace(".", "/", 1)

    def _manifest_path(self, table: str, version: int) -> HadoopPath:
        return self._home(table) / _MANIFESTS_DIR / f"{version:08d}.json"

    def _next_version(self, table: str) -> int:
        manifest = self.manifest(table)
        return manifest.version + 1 if manifest else 1

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_spec: PartitionSpec | None,
        retained_folders: dict[str, int],
        label: str | None,
    ) -> None:
        version = self._next_version(table)
        partition_column = partition_spec and partition_spec.column
        write_dir = f"{_WRITE_PARTITION_COLUMN}=v{version}-{uuid.uuid4().hex[:8]}"
        target = self._home(table) / write_dir
        options = _WRITE_OPTIONS.get(self.file_format, {})
        df.write.save(
            str(target), self.file_format, partitionBy=partition_column, **options
        )
        new_folders = (
            [f"{write_dir}/{name}" for name in target.names() if "=" in name]
            if partition_spec
            else [write_dir]
        )
        folders = retained_folders | dict.fromkeys(new_folders, version)
        schema = df.schema.jsonValue()
        self._publish(
            table,
            Manifest(
                version, self.file_format, schema, partition_column, folders, label
            ),
        )

    def _publish(self, table: str, manifest: Manifest) -> None:
        temp_path = self._home(table) / f"_draft-{uuid.uuid4().hex}.json"
        temp_path.write_text(json.dumps(asdict(manifest)))
        temp_path.rename(self._manifest_path(table, manifest.version))
        self._last_seen[table] = manifest
        _log.info("Stored version %d of %s", manifest.version, table)
        self._declare(table, manifest)

    def _declare(self, table: str, manifest: Manifest) -> None:
        if self.schema_prefix is not None and not table.startswith(f"{STATE_LAYER}."):
            table_dir = self._home(table)
            schema = StructType.fromJson(manifest.schema)
            folders = {
                str(table_dir / folder): _parse_partition_value(folder)
                for folder in manifest.folders
            }
            layout = (manifest.file_format, manifest.partition_by, folders)
            stored_table = StoredTable(str(table_dir), schema, *layout)
            register_external_table(
                self.spark, self.schema_prefix + table, stored_table
            )

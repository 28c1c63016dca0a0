"""Register warehouse tables in the session catalog so they can be queried with SQL.

A catalog entry is owned by the warehouse that created it. Other warehouses cannot replace it unless
its owner is a scratch warehouse. As long as a table's schema is unchanged, its location is updated
in place, so readers never see a missing table.
"""

from __future__ import annotations

import hashlib
import logging
import threading
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.names import quoted, sql_string
from tillbook.session import is_scratch_path, run_concurrently

# Synthetic partition column that numbers the directories of a multi-directory table.
FOLDER_NUMBER_COLUMN = "_folder"
# SET LOCATION updates only one partition per statement, so run this many concurrently.
_PARTITION_UPDATE_WORKERS = 8

_lock = threading.Lock()
_log = logging.getLogger(__name__)
# Partition locations this process last registered for each table, cached to skip redundant DDL.
_registered_partitions: dict[str, dict[str, str]] = {}


@dataclass(frozen=True)
class StoredTable:
    """A table's storage layout. ``folders`` maps directories to ``partition_by`` values, if any."""

    home: str
    schema: StructType
    file_format: str
    partition_by: str | None
    folders: Mapping[str, str]

    @property
    def is_one_folder(self) -> bool:
        return self.partition_by is None and len(self.folders) == 1

    @property
    def location(self) -> str:
        return sql_string(next(iter(self.folders)) if self.is_one_folder else self.home)

    @property
    def shape(self) -> str:
        columns = [
            f"{quoted(field.name)} {field.dataType.simpleString()}"
            for field in self.schema
        ]
        if self.is_one_folder:
            return f"({', '.join(columns)}) USING {self.file_format}"
        partition_keys = ", ".join(
            filter(None, [self.partition_by, FOLDER_NUMBER_COLUMN])
        )
        columns.append(f"{FOLDER_NUMBER_COLUMN} int")
        return f"({', '.join(columns)}) USING {self.file_format} PARTITIONED BY ({partition_keys})"

    @property
    def partitions(self) -> dict[str, str]:
        """Partition locations, keyed by the partition name that SHOW PARTITIONS reports."""
        folders_by_prefix = defaultdict(list)
        for folder, value in self.folders.items():
            folders_by_prefix[
                f"{self.partition_by}={value}/" if self.partition_by else ""
            ].append(folder)
        return {
            f"{prefix}{FOLDER_NUMBER_COLUMN}={index}": folder
            for prefix, folders in folders_by_prefix.items()
            for index, folder in enumerate(folders)
        }

    @property
    def marks(self) -> dict[str, str]:
        """The table properties that identify this table's catalog entry."""
        return {
            "tillbook.home": hashlib.sha256(self.home.encode()).hexdigest(),
            "tillbook.shape": hashlib.sha256(self.shape.encode()).hexdigest(),
            "tillbook.scratch": str(is_scratch_path(self.home)),
        }


def register_external_table(spark: SparkSession, name: str, table: StoredTable) -> None:
    """Register existing files as the external table ``name``, creating its schema if needed.

    On a name conflict, the existing entry is left unchanged. A conflict between a non-scratch
    warehouse and a managed table raises an error; any other conflict logs a warning.
    """
    expected_properties = table.marks
    with _lock:
        existing_properties = {}
        if spark.catalog.tableExists(name):
            existing_properties = dict(
                spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
            )
            is_owner = (
                existing_properties.get("tillbook.home")
                == expected_properties["tillbook.home"]
            )
            if not is_owner and existing_properties.get("tillbook.scratch") != str(
                True
            ):
                _report_name_conflict(spark, name, table)
                return
        if not expected_properties.items() <= existing_properties.items():
            _create_table(spark, name, table, exists=bool(existing_properties))
        elif table.is_one_folder:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {table.location}")
        if not table.is_one_folder:
            _sync_partitions(spark, name, table.partitions)


def _report_name_conflict(spark: SparkSession, name: str, table: StoredTable) -> None:
    message = f"{name} is taken in the catalog; choose a schema prefix to declare {table.home}."
    if (
        not is_scratch_path(table.home)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(message)
    _log.warning(message)


def _create_table(
    spark: SparkSession, name: str, table: StoredTable, exists: bool
) -> None:
    # Dropping an external table does not delete its data files.
    schema = name.rpartition(".")[0]
    spark.sql(
        f"DROP TABLE {name}" if exists else f"CREATE SCHEMA IF NOT EXISTS {schema}"
    )
    properties = ", ".join(f"'{key}' = '{value}'" for key, value in table.marks.items())
    definition = f"{table.shape} LOCATION {table.location} TBLPROPERTIES ({properties})"
    spark.sql(f"CREATE TABLE {name} {definition}")


def _sync_partitions(spark: SparkSession, name: str, locations: dict[str, str]) -> None:
    """Add, relocate and drop only the partitions that changed."""

    def format_partition(spec: str) -> str:
        pairs = (part.split("=") for part in spec.split("/"))
        return f"PARTITION ({', '.join(f'{key} = {sql_string(value)}' for key, value in pairs)})"

    def update_locations(specs: list[str]) -> None:
        for spec in specs:
            spark.sql(
                f"ALTER TABLE {name} {format_partition(spec)} SET LOCATION {sql_string(locations[spec])}"
            )

    registered = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    cached_locations = _registered_partitions.pop(name, {})
    if added := locations.keys() - registered:
        clauses = (
            f"{format_partition(spec)} LOCATION {sql_string(locations[spec])}"
            for spec in added
        )
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")
    if moved := [
        spec
        for spec in registered & locations.keys()
        if cached_locations.get(spec) != locations[spec]
    ]:
        batches = filter(
            None,
            (
                moved[offset::_PARTITION_UPDATE_WORKERS]
                for offset in range(_PARTITION_UPDATE_WORKERS)
            ),
        )
        run_concurrently(
            spark, *[partial(update_locations, batch) for batch in batches]
        )
    if dropped := registered - locations.keys():
        spark.sql(
            f"ALTER TABLE {name} DROP {', '.join(map(format_partition, dropped))}"
        )
    _registered_partitions[name] = locations

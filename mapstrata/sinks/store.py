"""Named, versioned tables with atomic commits, stored under one root folder.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed load would lose the table.
Instead, each write goes to a new folder and then commits a small JSON manifest listing the table's folders:

    <root>/<table>/data/0000000007-<random>/part-*.parquet
    <root>/<table>/versions/0000000007.json

Readers always see a consistent snapshot. Nothing is deleted: `unused_folders` lists what a retention job can
safely remove. Each table supports one writer at a time.

Streams append only their changes, and a `MergePolicy` is applied on read. Size-tiered compaction merges folders
of similar size, which keeps write amplification low as the table grows.
"""

import json
import os
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import chain, count
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from mapstrata.filesystem import FileSystem
from mapstrata.frames import aliased_columns
from mapstrata.session import new_scratch_path
from mapstrata.sinks.merges import MergePolicy

_TABLE_NAME = re.compile(r"\w[\w.-]*(/\w[\w.-]*)*")
_PART_COLUMN = "_part"
_UNPARTITIONED = ""

# The manifest already records that a write is complete, so no _SUCCESS file is needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its folders by partition, plus the idempotency token (`mark`) and row count of its write."""

    number: int
    schema: Mapping[str, Any]
    part_by: str | None
    folders: Mapping[str, list[str]]
    description: Mapping[str, Any] | None
    mark: str | None
    n_written: int
    merge: Mapping[str, Any] | None = None


@dataclass(frozen=True)
class Table:
    """A versioned table in a store.

    `part_by` is an optional low-cardinality SQL partition expression, such as a day; partitions can be read separately.
    With `rebalance`, rows are shuffled so that a small partition gets one file and a large one is split across many.
    `sorted_by` lists the lookup columns to sort each file by. The `merge` policy must not combine rows across partitions.
    A write is skipped if its idempotency token (`mark`) matches the current version's, so retries are safe.
    """

    store: "Store"
    name: str
    part_by: str | None = None
    description: Mapping[str, Any] | None = None
    file_format: str = "parquet"
    rebalance: bool = True
    sorted_by: Sequence[str] = ()
    merge: MergePolicy | None = None

    def __post_init__(self) -> None:
        if not _TABLE_NAME.fullmatch(self.name):
            raise ValueError(f"Not a valid table name: {self.name!r}")

    @property
    def path(self) -> str:
        return f"{self.store.root}/{self.name}"

    def current(self) -> TableVersion | None:
        """Return the latest version, or None if the table has never been written."""

        def is_missing(number: int) -> bool:
            return not self.store.files.exists(self._version_path(number))

        # Version numbers are contiguous, so exponential search avoids listing the thousands that a stream creates.
        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self._version(latest) if latest else None

    def folders(self) -> list[str]:
        """Return the current data folders for external tools, which must apply any merge policy themselves."""
        return self._folders_of(self._required(), None)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """Return the folders not referenced by the last `keep_versions` versions, excluding in-progress writes."""
        latest = self._required().number
        retained = [
            self._version(number)
            for number in range(latest, 0, -1)[: max(1, keep_versions)]
        ]
        referenced = {
            folder.partition("/")[0]
            for version in retained
            for folder in chain(*version.folders.values())
        }
        candidates = (
            name
            for name in self.store.files.folder_names(f"{self.path}/data")
            if name < f"{latest + 1:010d}"
        )
        return [
            f"{self.path}/data/{name}" for name in candidates if name not in referenced
        ]

    def parts(self) -> list[str]:
        """List the partitions that contain rows. Rows whose `part_by` is null are in the `None` partition."""
        return sorted(self._required().folders)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        version = self._required()
        df = self._read(version, self._folders_of(version, partitions))
        if version.merge is None:
            return df
        policy = MergePolicy(**version.merge)
        is_merged = all(len(folders) == 1 for folders in version.folders.values())
        return (df if is_merged else policy.combine(df)).filter(policy.shown)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in `df`."""
        return [
            row[0] for row in df.selectExpr(self._part_value()).distinct().collect()
        ]

    def create(self, schema: StructType, mark: str | None = None) -> TableVersion:
        """Create an empty table, replacing any existing contents."""
        return self._publish(self.current(), schema, {}, mark, 0)

    def replace(
        self, df: DataFrame, mark: str | None = None, **write_options: object
    ) -> TableVersion:
        """Atomically overwrite the table with `df`."""
        current = self.current()
        if _is_duplicate_write(current, mark):
            return current
        new_folders, n_written = self._write(current, df, **write_options)
        return self._publish(current, df.schema, new_folders, mark, n_written)

    def append(self, df: DataFrame, mark: str | None = None) -> TableVersion:
        """Append rows, matching columns and struct fields by name. Those missing on either side are read as null."""
        current = self.current()
        if current is None:
            return self.replace(df, mark)
        if _is_duplicate_write(current, mark):
            return current
        if current.part_by != self.part_by:
            raise ValueError(
                f"{self.name} is stored in parts by {current.part_by}, not by {self.part_by}"
            )
        schema = _merge_schema(
            StructType.fromJson(current.schema), df.schema, self.name
        )
        new_folders, n_written = self._write(current, df)
        return self._publish(
            current,
            schema,
            _merge_partition_folders(current.folders, new_folders),
            mark,
            n_written,
        )

    def upsert(self, changes: DataFrame, mark: str | None = None) -> TableVersion:
        """Upsert using the table's merge policy. Changes are appended, so existing rows are read only for compaction."""
        self.append(self.merge.combine(changes), mark)
        return self.compact()

    def compact(self, max_folders: int = 16) -> TableVersion:
        """Compact the smaller folders of each partition that exceeds `max_folders`, preserving the data and `mark`."""
        current = self._required()
        fragmented = {
            partition: folders
            for partition, folders in current.folders.items()
            if len(folders) > max_folders
        }
        if not fragmented:
            return current
        retained = {
            partition: self._settled(folders)
            for partition, folders in fragmented.items()
        }
        to_compact = [
            folder
            for partition, folders in fragmented.items()
            for folder in folders[len(retained[partition]) :]
        ]
        df = self._read(
            current, [f"{self.path}/data/{folder}" for folder in to_compact]
        )
        new_folders, n_written = self._write(
            current, MergePolicy(**current.merge).combine(df) if current.merge else df
        )
        return self._publish(
            current,
            df.schema,
            _merge_partition_folders(current.folders | retained, new_folders),
            current.mark,
            n_written,
        )

    def _settled(self, folders: list[str]) -> list[str]:
        """Return the folders compaction skips: the oldest, while each is over twice the size of all newer ones combined."""
        sizes = [
            self.store.files.size(f"{self.path}/data/{folder}") for folder in folders
        ]
        compactable_indices = (
            index
            for index, size in enumerate(sizes)
            if size <= 2 * sum(sizes[index + 1 :])
        )
        return folders[: next(compactable_indices, len(folders) - 2)]

    def _version(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self.store.files.read_text(self._version_path(number)))
        )

    def _required(self) -> TableVersion:
        current = self.current()
        if current is None:
            raise FileNotFoundError(
                f"There is no table {self.name} in {self.store.root}"
            )
        return current

    def _part_value(self) -> str:
        return (
            f"coalesce(nullif(string({self.part_by}), ''), 'None')"
            if self.part_by
            else f"'{_UNPARTITIONED}'"
        )

    def _folders_of(
        self, version: TableVersion, partitions: Iterable[object] | None
    ) -> list[str]:
        selected = version.folders if partitions is None else set(map(str, partitions))
        return [
            f"{self.path}/data/{folder}"
            for partition in sorted(selected)
            for folder in version.folders.get(partition, ())
        ]

    def _read(self, version: TableVersion, folders: list[str]) -> DataFrame:
        reader = self.store.spark.read.format(self.file_format).schema(
            StructType.fromJson(version.schema)
        )
        # Spark requires a path. limit(0) optimizes the scan to an empty relation before any file is opened.
        return (
            reader.load(folders)
            if folders
            else reader.load(self._version_path(version.number)).limit(0)
        )

    def _write(
        self, previous: TableVersion | None, df: DataFrame, **options: object
    ) -> tuple[dict[str, list[str]], int]:
        folder = f"{_next_version_number(previous):010d}-{uuid.uuid4().hex}"
        observation = Observation()
        output_path = f"{self.path}/data/{folder}"
        if self.part_by:
            df = df.select("*", *aliased_columns(**{_PART_COLUMN: self._part_value()}))
            df = df.hint("rebalance", _PART_COLUMN) if self.rebalance else df
        if self.sorted_by:
            df = df.sortWithinPartitions(
                *[_PART_COLUMN] if self.part_by else [], *self.sorted_by
            )
        writer = df.observe(observation, *aliased_columns(n="count(*)")).write.options(
            **_WRITE_OPTIONS, **options
        )
        writer.save(
            output_path,
            self.file_format,
            partitionBy=[_PART_COLUMN] if self.part_by else None,
        )
        if not self.part_by:
            return {_UNPARTITIONED: [folder]}, observation.get["n"]
        names = [
            name
            for name in self.store.files.folder_names(output_path)
            if name.startswith(f"{_PART_COLUMN}=")
        ]
        return {
            unquote(name.partition("=")[2]): [f"{folder}/{name}"] for name in names
        }, observation.get["n"]

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _publish(
        self,
        previous: TableVersion | None,
        schema: StructType,
        folders: dict,
        mark: str | None,
        n_written: int,
    ) -> TableVersion:
        number = _next_version_number(previous)
        description = self.description or (previous and previous.description)
        policy = asdict(self.merge) if self.merge else previous and previous.merge
        version = TableVersion(
            number,
            schema.jsonValue(),
            self.part_by,
            folders,
            description,
            mark,
            n_written,
            policy,
        )
        self.store.files.publish_text(
            self._version_path(version.number), json.dumps(asdict(version))
        )
        return version


class Store:
    """The root folder for layers, auxiliary tables and exports."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike) -> None:
        self.spark = spark
        self.root = os.fspath(root).rstrip("/")
        self.files = FileSystem(spark, self.root)

    @classmethod
    def of(cls, spark: SparkSession, target: "Target") -> "Store":
        """Resolve a store or root path to a `Store`, defaulting to a new one in the shared checkpoint directory."""
        return (
            target
            if isinstance(target, cls)
            else cls(spark, target or new_scratch_path(spark))
        )

    def table(
        self, name: str, part_by: str | None = None, **table_options: Any
    ) -> Table:
        return Table(self, name, part_by, **table_options)

    def table_names(self, prefix: str = "") -> list[str]:
        """List all table names, or only those under a folder prefix such as `layers/`."""
        names = []
        for name in (
            prefix + name for name in self.files.folder_names(f"{self.root}/{prefix}")
        ):
            if _TABLE_NAME.fullmatch(name):
                names += (
                    [name]
                    if self.table(name).current()
                    else self.table_names(f"{name}/")
                )
        return names


# The type of the `store` argument for every job that writes output.
Target = str | os.PathLike | Store | None


def _next_version_number(previous: TableVersion | None) -> int:
    return previous.number + 1 if previous else 1


def _merge_partition_folders(
    existing: Mapping[str, list[str]], added: Mapping[str, list[str]]
) -> dict[str, list[str]]:
    merged = {
        partition: [*existing.get(partition, ()), *added.get(partition, ())]
        for partition in (*existing, *added)
    }
    return {partition: folders for partition, folders in merged.items() if folders}


def _is_duplicate_write(current: TableVersion | None, mark: str | None) -> bool:
    return mark is not None and current is not None and current.mark == mark


def _merge_schema(stored: DataType, incoming: DataType, field_path: str) -> DataType:
    """Add new struct fields to the stored type. Reject type changes, which would make existing files unreadable."""
    if not (isinstance(stored, StructType) and isinstance(incoming, StructType)):
        if stored.simpleString() != incoming.simpleString():
            raise TypeError(
                f"{field_path} is stored as {stored.simpleString()}, not {incoming.simpleString()}"
            )
        return stored
    fields = {field.name.lower(): field for field in stored}
    for field in incoming:
        existing = fields.get(field.name.lower(), field)
        merged_type = _merge_schema(
            existing.dataType, field.dataType, f"{field_path}.{existing.name}"
        )
        fields[field.name.lower()] = StructField(
            existing.name, merged_type, True, existing.metadata
        )
    return StructType(list(fields.values()))

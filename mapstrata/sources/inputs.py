"""Locate, read and validate a job's raw inputs."""

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstrata.filesystem import FileSystem
from mapstrata.frames import run_concurrently, union_all
from mapstrata.functions.sql import literal
from mapstrata.sources import files
from mapstrata.sources.database import Database
from mapstrata.sources.datasets import (
    ARCHIVE_DATASETS,
    CSV_FIELDS,
    TABLE_OF_DATASET,
    XML_TAGS,
)
from mapstrata.sources.dumps import conform_to_schema
from mapstrata.sources.records import parse_csv
from mapstrata.sources.tables import (
    REGISTER_TABLES,
    SCHEMAS,
    InputError,
    check_schema,
    read_table,
    stream_table,
    table_path,
)

_SMALL_TABLE_BYTES = 2**20


@dataclass(frozen=True)
class Inputs:
    """A job's input sources: a folder of Parquet `tables`, optionally overridden by dataset folders or a database.

    The register may also come from a `register_dump`: Parquet tables of strings, with geometry as GeoJSON. `srids`
    overrides the default coordinate reference system for the roads or for a region dataset.
    """

    spark: SparkSession
    tables: str | None = None
    folders: Mapping[str, str] = field(default_factory=dict)
    database: Database | None = None
    csv_header: bool = True
    csv_line_breaks: bool = True
    register_dump: str | None = None
    srids: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Inputs":
        """Build `Inputs` from the path to a folder of tables, or return an existing instance unchanged."""
        return source if isinstance(source, cls) else cls(spark, os.fspath(source))

    def table(self, name: str) -> DataFrame:
        """Read a source table with its declared schema."""
        if self._in_database(name):
            first_column = SCHEMAS[name].split()[0]
            return conform_to_schema(
                self.database.read_relation(self.spark, name, split_by=first_column),
                name,
            )
        if self._in_dump(name):
            return conform_to_schema(self.spark.read.parquet(self._path(name)), name)
        return read_table(self.spark, self._table_folder(name), name)

    def is_small(self, name: str) -> bool:
        """Return whether a table is file-based and small enough to broadcast."""
        is_file_based = not self._in_database(name)
        return (
            is_file_based
            and FileSystem(self.spark, self._path(name)).size(self._path(name))
            <= _SMALL_TABLE_BYTES
        )

    def stream(self, name: str) -> DataFrame:
        """Read a source table as a file stream."""
        return stream_table(self.spark, self._table_folder(name), name)

    def records(self, *datasets: str) -> DataFrame:
        """Read the numbered text records or archives of the given datasets."""
        dfs = [
            self._folder_records(dataset)
            for dataset in datasets
            if dataset in self.folders
        ]
        if table_datasets := [
            dataset for dataset in datasets if dataset not in self.folders
        ]:
            table = self.table(TABLE_OF_DATASET[table_datasets[0]])
            dfs.append(
                table.filter(
                    f"dataset IN ({', '.join(map(literal, table_datasets))})"
                ).drop("fetched_at")
            )
        return union_all(dfs)

    def csv(self, dataset: str) -> DataFrame:
        """Read and parse a CSV dataset, keeping malformed records."""
        return parse_csv(self.records(dataset), CSV_FIELDS[dataset])

    def offers(self, dataset: str) -> bool:
        """Return whether an optional dataset has a configured folder or an existing source table."""
        if dataset in self.folders or self.tables is None:
            return dataset in self.folders
        return FileSystem(self.spark, self.tables).exists(
            table_path(self.tables, TABLE_OF_DATASET[dataset])
        )

    def check(self, *names: str) -> None:
        """Raise `InputError` if a named table or dataset is missing, or a table doesn't match its schema.

        Database and dump tables are fully scanned, since that is the only way to verify that every value can be cast.
        """
        run_concurrently(self.spark, self._check_one, self._holders(names))

    def stamps(self, *names: str) -> dict[str, str]:
        """Return file fingerprints for the named tables and datasets, keyed by path. Database tables are skipped."""
        file_sources = (
            name for name in self._holders(names) if not self._in_database(name)
        )
        paths = (self.folders.get(name) or self._path(name) for name in file_sources)
        return {path: FileSystem(self.spark, path).stamp(path) for path in paths}

    def _holders(self, names: Iterable[str]) -> list[str]:
        """Resolve input names to their distinct sources: tables, or datasets that have their own folder."""
        return sorted(
            {
                name if name in self.folders else TABLE_OF_DATASET.get(name, name)
                for name in names
            }
        )

    def _check_one(self, name: str) -> None:
        if name in self.folders:
            if not FileSystem(self.spark, self.folders[name]).exists(
                self.folders[name]
            ):
                raise InputError(
                    f"The folder of {name} doesn't exist: {self.folders[name]}"
                )
            return
        try:
            if self._in_database(name) or self._in_dump(name):
                self.table(name).write.format("noop").mode("append").save()
            else:
                check_schema(name, self.spark.read.parquet(self._path(name)).schema)
        except (PySparkException, Py4JJavaError) as error:
            raise InputError(f"Table {name} can't be read: {error}") from error

    def _path(self, name: str) -> str:
        return table_path(self._table_folder(name), name)

    def _table_folder(self, name: str) -> str:
        if self._in_dump(name):
            return self.register_dump
        if self.tables is None:
            raise InputError(
                f"Table {name} is needed, but no folder of tables is configured"
            )
        return self.tables

    def _in_database(self, name: str) -> bool:
        return self.database is not None and name in self.database.relations

    def _in_dump(self, name: str) -> bool:
        return self.register_dump is not None and name in REGISTER_TABLES

    def _folder_records(self, dataset: str) -> DataFrame:
        spark, folder = self.spark, self.folders[dataset]
        if dataset in ARCHIVE_DATASETS:
            records = files.read_numbered_archives(spark, folder)
        elif dataset in CSV_FIELDS:
            raw_records = files.csv_records(
                spark,
                folder,
                CSV_FIELDS[dataset],
                self.csv_header,
                self.csv_line_breaks,
            )
            records = files.with_record_numbers(raw_records)
        elif dataset in XML_TAGS:
            records = files.with_record_numbers(
                files.read_xml_records(spark, folder, XML_TAGS[dataset])
            )
        else:
            records = files.with_record_numbers(
                files.read_document_records(spark, folder)
            )
        return records.withColumn("dataset", F.lit(dataset))


# The type of every job's second argument.
Source = str | os.PathLike | Inputs

"""Readers for raw source files.

The format readers return typed rows for user-defined layers. Malformed input is never dropped: it produces a row with
a `problem`. The importers instead use the `*_records` functions followed by `with_record_numbers`, which gives a
folder's records the same structure as the source tables.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstrata.frames import aliased_columns, union_all, with_columns
from mapstrata.functions.geometry import parts_from_geojson, parts_to_geometry
from mapstrata.functions.projection import GRID_SRID
from mapstrata.functions.sql import quoted
from mapstrata.functions.text import is_blank
from mapstrata.operators.geometries import with_geometry_from_rings
from mapstrata.operators.ordering import with_running_total
from mapstrata.sources.records import (
    parse_feature_collections,
    parse_odata,
    parse_xml_rows,
)
from mapstrata.sources.shapefiles import repartition_records, unpack_archives
from mapstrata.sources.xml_files import read_xml_records

_BYTE_ORDER_MARK = "\ufeff"
_RECORDS_PER_SPAN = 2**16
_MAX_PATHS_TO_BROADCAST = 100_000

# Spark has no per-file row number, but these IDs increase in read order within each file block.
_READING_ORDER = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS _block",
    "monotonically_increasing_id() AS _place",
)


def with_record_numbers(records: DataFrame, name: str = "record_no") -> DataFrame:
    """Add a 1-based record number, ordered by file path and then by position in the file.

    Spans of records are numbered in parallel, which also redistributes files that had to be read by a single task.
    Only the span counts, one row per span, are summed in a single task.
    """
    span_key = f"struct(file_name, _block, _place DIV {_RECORDS_PER_SPAN})"
    numbered = with_running_total(
        records, [], order="_place", span=span_key, amount="1", name=name
    )
    return numbered.drop("_block", "_place", "group_total")


def read_numbered_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each zip file's `content` with an `archive_no`. Only paths are numbered, to avoid shuffling the content."""
    archives = read_archive_records(spark, path)
    numbered_paths = with_record_numbers(
        archives.selectExpr("file_name", "0 AS _block", "0 AS _place"), "archive_no"
    )
    numbered_paths = (
        F.broadcast(numbered_paths)
        if len(archives.inputFiles()) <= _MAX_PATHS_TO_BROADCAST
        else numbered_paths
    )
    return archives.join(numbered_paths, "file_name")


def read_archive_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each zip file's `content`. It is null for zero-byte files, which Spark lists but does not read."""

    def normalize_uri(uri_column: str) -> str:
        return f"regexp_replace({uri_column}, '^([^:/]+):///', '$1:/') AS file_name"

    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True
    )
    listed_paths = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    archives = files.selectExpr(normalize_uri("_metadata.file_path"), "content")
    return union_all(
        [
            archives,
            listed_paths.selectExpr(normalize_uri("path")).join(
                archives, "file_name", "left_anti"
            ),
        ]
    )


def read_document_records(
    spark: SparkSession, path: str, per_line: bool = False
) -> DataFrame:
    """Read one `body` per JSON file, or one per line with `per_line`, which lets Spark split large files."""
    documents = spark.read.text(path, wholetext=not per_line, recursiveFileLookup=True)
    documents = documents.selectExpr(
        *_READING_ORDER, f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM value) AS body"
    )
    return documents.filter(f"NOT {is_blank('body')}") if per_line else documents


def csv_records(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    header: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """Read each CSV record into `body` with all fields quoted. Records with the wrong field count are kept verbatim."""
    columns = [quoted(field) for field in fields]
    schema = ", ".join(f"{column} STRING" for column in [*columns, "_corrupt_record"])
    rows = read_csv(spark, path, schema, header, line_breaks)
    quoted_values = ", ".join(
        f"""concat('"', replace(coalesce({column}, ''), '"', '""'), '"')"""
        for column in columns
    )
    return rows.selectExpr(
        *_READING_ORDER,
        f"coalesce(_corrupt_record, concat_ws(',', {quoted_values})) AS body",
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    header: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files that escape quotes by doubling them. Without a schema, all columns are strings.

    With both a schema and a header, a file whose header doesn't match the schema fails instead of being misread.
    `line_breaks` allows multiline fields but requires one task to read each file; without it, large files are split.
    """
    options = {
        "multiLine": line_breaks,
        "escape": '"',
        "enforceSchema": False,
        "recursiveFileLookup": True,
    }
    return spark.read.csv(
        path,
        schema,
        header=header,
        columnNameOfCorruptRecord="_corrupt_record",
        **options,
    )


def read_odata_xml(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read one row per OData entry, with string `attributes` and the typed columns in `types`, or a `problem`."""
    entries = parse_odata(read_xml_records(spark, path, "entry"))
    return entries.select(
        "file_name",
        "problem",
        "attributes",
        *_cast_columns(types or {}, within="attributes."),
    )


def read_row_xml(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    row_tag: str = "row",
) -> DataFrame:
    """Read one row per `row_tag` element, with string `attributes` and the typed columns in `types`, or a `problem`."""
    rows = parse_xml_rows(read_xml_records(spark, path, row_tag), row_tag)
    return rows.select(
        "file_name",
        "problem",
        "attributes",
        *_cast_columns(types or {}, within="attributes."),
    )


def read_geojson(
    spark: SparkSession, path: str, types: Mapping[str, str], per_line: bool = False
) -> DataFrame:
    """Read one row per feature, with its `geometry` and the properties in `types`. A document may be a single Feature.

    A document that isn't a JSON object produces one row with a `problem`.
    """
    collection_expr = """IF(get_json_object(body, '$.type') = 'Feature', concat('{"features":[', body, ']}'), body)"""
    documents = with_columns(
        read_document_records(spark, path, per_line), body=collection_expr
    )
    collections = parse_feature_collections(documents, list(types)).filter(
        "problem IS NOT NULL OR size(features) > 0"
    )
    features = collections.selectExpr(
        "file_name", "problem", "explode_outer(features) AS feature"
    )
    return with_columns(features, parts=parts_from_geojson("feature.geometry")).select(
        "file_name",
        "problem",
        *aliased_columns(feature_id="feature.id"),
        *_cast_columns(types, within="feature.properties."),
        *aliased_columns(geometry=parts_to_geometry("parts", "feature.geometry")),
    )


def read_shapefiles(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    srid: int = GRID_SRID,
    geometry: bool = True,
) -> DataFrame:
    """Read one row per record from zipped shapefiles, with the attributes in `types` and a lon/lat `geometry`.

    An unreadable archive produces one row with a `problem`.
    """
    archives = read_archive_records(spark, path)
    records = unpack_archives(archives, types, geometry).filter(
        "ordinal IS NOT NULL OR problem IS NOT NULL"
    )
    columns = ["file_name", "problem", "ordinal", *_cast_columns(types)]
    return (
        with_geometry_from_rings(repartition_records(records), srid).select(
            *columns, "geometry"
        )
        if geometry
        else records.select(*columns)
    )


def _cast_columns(types: Mapping[str, str], within: str = "") -> list[Column]:
    return aliased_columns(
        **{
            name: f"try_cast({within}{quoted(name)} AS {sql_type})"
            for name, sql_type in types.items()
        }
    )

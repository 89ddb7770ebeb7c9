"""Unpack zipped polygon shapefiles on the executors, following the ESRI Shapefile Technical Description (1998).

Zip files aren't splittable, so the work is parallelized across archives.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from mapstrata.sources.records import UNREADABLE

_FILE_CODE = 9994
_HEADER_BYTES = 100
_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)
_UTF8_CODE_PAGES = (b"UTF-8", b"UTF8", b"65001")
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_RECORDS_PER_BATCH = 2048


def _members(content: bytes) -> dict[str, bytes]:
    """Return the component files of the archive's single shapefile, keyed by extension."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        names = {
            name.lower(): name
            for name in archive.namelist()
            if not name.startswith("__MACOSX/")
        }
        stems = [name.removesuffix("shp") for name in names if name.endswith(".shp")]
        if len(stems) != 1:
            raise ValueError(f"it holds {len(stems)} shapefiles")
        names_by_ext = {
            ext: names[stems[0] + ext]
            for ext in ("shp", "shx", "dbf", "cpg")
            if stems[0] + ext in names
        }
        if not {"shx", "dbf"} <= names_by_ext.keys():
            raise ValueError("the index or the attribute table is missing")
        return {ext: archive.read(name) for ext, name in names_by_ext.items()}


def _rings(record: memoryview) -> list[np.ndarray] | None:
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type == _NULL_SHAPE:
        return None
    n_rings, n_points = struct.unpack_from("<II", record, 36)
    offsets = [*struct.unpack_from(f"<{n_rings}I", record, 44), n_points]
    if (
        shape_type not in _POLYGON_SHAPES
        or offsets != sorted(offsets)
        or offsets[0] != 0
    ):
        raise ValueError("a record is no polygon")
    points = np.frombuffer(record, "<f8", 2 * n_points, 44 + 4 * n_rings).reshape(-1, 2)
    return [points[start:end] for start, end in zip(offsets, offsets[1:])] or None


def _parse_shapes(shp: bytes, shx: bytes) -> list[list[np.ndarray] | None]:
    """Return each record's rings as zero-copy views of `shp`. Shapefile sizes and offsets are in 16-bit words."""
    for data in (shp, shx):
        file_code, n_words = struct.unpack_from(">i20xi", data)
        if file_code != _FILE_CODE or 2 * n_words != len(data):
            raise ValueError("the shapes or their index are cut short")
        if struct.unpack_from("<i", data, 32)[0] not in _POLYGON_SHAPES:
            raise ValueError("the shapes are no polygons")
    index = struct.iter_unpack(">II", shx[_HEADER_BYTES:])
    view = memoryview(shp)
    return [
        _rings(view[2 * offset + 8 : 2 * (offset + n_words) + 8])
        for offset, n_words in index
    ]


def _parse_dbf(dbf: bytes, encoding: str) -> tuple[dict[str, slice], list[bytes]]:
    """Return each dBASE field's byte range and the raw records. A record's first byte is its deletion flag."""
    n_records, header_bytes, record_bytes = struct.unpack_from("<IHH", dbf, 4)
    layout, field_start = {}, 1
    for offset in range(32, header_bytes - 32, 32):
        if dbf[offset : offset + 1] == b"\r":
            break
        name, width = struct.unpack_from("<11s5xB", dbf, offset)
        layout[name.partition(b"\0")[0].decode(encoding, "replace")] = slice(
            field_start, field_start + width
        )
        field_start += width
    end = header_bytes + n_records * record_bytes
    if field_start != record_bytes or len(dbf) < end:
        raise ValueError("the attribute table is cut short")
    return layout, [
        dbf[offset : offset + record_bytes]
        for offset in range(header_bytes, end, record_bytes)
    ]


def _parse_archive(content: bytes, fields: Sequence[str]) -> Iterator[dict[str, Any]]:
    try:
        members = _members(content)
        encoding = (
            "UTF-8"
            if members.get("cpg", b"").strip().upper() in _UTF8_CODE_PAGES
            else "Windows-1252"
        )
        shapes = _parse_shapes(members["shp"], members["shx"])
        layout, records = _parse_dbf(members["dbf"], encoding)
        if len(shapes) != len(records):
            raise ValueError(f"it has {len(shapes)} shapes for {len(records)} records")
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"problem": f"{UNREADABLE}: {error}"}
        return
    n_deleted = sum(record.startswith(b"*") for record in records)
    yield {"encoding": encoding, "fields": list(layout), "n_deleted": n_deleted}
    selected_fields = {
        name.lower(): byte_range
        for name, byte_range in layout.items()
        if name.lower() in fields
    }
    for ordinal, (record, rings) in enumerate(zip(records, shapes), 1):
        if not record.startswith(b"*"):
            values = {
                name: record[byte_range].strip(b" \0").decode(encoding, "replace")
                or None
                for name, byte_range in selected_fields.items()
            }
            yield {**values, "ordinal": ordinal, "rings": rings}


def _build_rings_array(shapes: Sequence[list[np.ndarray] | None]) -> pa.Array:
    """Build a nested Arrow list array from offsets to avoid creating a Python object per point."""
    rings = [ring for shape in shapes for ring in shape or ()]
    coordinates = np.concatenate([np.empty((0, 2)), *rings]).ravel()
    positions = pa.ListArray.from_arrays(
        np.arange(0, len(coordinates) + 1, 2, dtype=np.int32), coordinates
    )
    ring_list = pa.ListArray.from_arrays([0, *accumulate(map(len, rings))], positions)
    offsets = [0, *accumulate(len(shape or ()) for shape in shapes)]
    return pa.ListArray.from_arrays(
        offsets, ring_list, mask=pa.array([shape is None for shape in shapes])
    )


def unpack_archives(
    archives: DataFrame, fields: Iterable[str] = (), geometry: bool = True
) -> DataFrame:
    """Unpack each row's zipped `content` into records, passing other columns through. Corrupt archives never raise.

    Each archive produces one metadata row with a null `ordinal` and either its `problem` or its `encoding`, `fields`
    and `n_deleted`. Each non-deleted record of a valid archive produces a row with its 1-based `ordinal` (counting
    deleted records), the requested `fields` as strings with lowercase names and, if `geometry` is set, its `rings`.
    """
    field_names = [field.lower() for field in fields]
    passthrough_types = {
        column.name: column.type
        for column in to_arrow_schema(archives.drop("content").schema)
    }
    metadata_types = {
        "problem": pa.string(),
        "encoding": pa.string(),
        "fields": pa.list_(pa.string()),
        "n_deleted": pa.int64(),
    }
    base_schema = pa.schema(
        {
            **passthrough_types,
            **metadata_types,
            "ordinal": pa.int32(),
            **dict.fromkeys(field_names, pa.string()),
        }
    )
    rings_field = pa.field("rings", pa.list_(pa.list_(pa.list_(pa.float64()))))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for batch in batches:
            for archive, content in zip(
                batch.select(list(passthrough_types)).to_pylist(), batch["content"]
            ):
                yield from (
                    archive | record
                    for record in _parse_archive(content.as_py() or b"", field_names)
                )

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_records(batches), _RECORDS_PER_BATCH):
            batch = pa.RecordBatch.from_pylist(list(rows), base_schema)
            yield (
                batch.append_column(
                    rings_field, _build_rings_array([row.get("rings") for row in rows])
                )
                if geometry
                else batch
            )

    schema = from_arrow_schema(
        base_schema.append(rings_field) if geometry else base_schema
    )
    return archives.select(*passthrough_types, "content").mapInArrow(
        unpack_batches, schema
    )


def repartition_records(unpacked: DataFrame) -> DataFrame:
    """Repartition records to the session's shuffle partition count, so even one archive is processed in parallel."""
    n_partitions = int(unpacked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return unpacked.repartition(n_partitions, "file_name", "ordinal")


def filter_shape_records(unpacked: DataFrame) -> DataFrame:
    """Return only the shape records, dropping the archive metadata rows and columns."""
    return unpacked.where("ordinal IS NOT NULL").drop(
        "problem", "encoding", "fields", "n_deleted"
    )

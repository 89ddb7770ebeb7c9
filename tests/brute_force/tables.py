"""The source tables as Python objects, parsed with the standard library."""

import csv
import io
import json
import re
import struct
import zipfile
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from itertools import pairwise
from types import SimpleNamespace
from xml.etree import ElementTree

import duckdb
import pyarrow.parquet as pq

from mapstrata.definitions import load_sql
from mapstrata.sources.datasets import CSV_FIELDS
from mapstrata.sources.tables import SCHEMAS
from tests.brute_force.geometry import finite, is_position, read_wkt, clean_shape


def is_blank(text):
    return not (text or "").strip(" \t\n\r\f\v")


def nulls_last(values):
    return [(value is None, value) for value in values]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def mean(values):
    return sum(values) / len(values) if values else None


def integer(text, low=-(2**63), high=2**63 - 1):
    return (
        int(text)
        if re.fullmatch(r" *[+-]?[0-9]+ *", text or "") and low <= int(text) <= high
        else None
    )


def number(text):
    return (
        finite(float(text))
        if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *", text or "")
        else None
    )


def decimal(text):
    if number(text) is None or abs(number(text)) >= 1e12:
        return None
    return Decimal(text.strip()).quantize(Decimal("1e-8"), ROUND_HALF_UP)


def moment(text, digit_mask, fmt):
    """Parse a timestamp with `fmt`, or return None if it is invalid or doesn't match `digit_mask` (0 = any digit)."""
    text = (text or "").strip(" ")
    try:
        return (
            datetime.strptime(text, fmt)
            if re.sub("[0-9]", "0", text) == digit_mask
            else None
        )
    except ValueError:
        return None


def parse_local_time(text):
    return moment(text, "0000-00-00T00:00:00", "%Y-%m-%dT%H:%M:%S")


def parse_compact_time(text):
    return moment(text, "0" * 14, "%Y%m%d%H%M%S")


def offset_time(text):
    text = (text or "").strip(" ") + "00"
    fmt = "%Y-%m-%d %H:%M:%S.%f%z"
    return moment(text, "0000-00-00 00:00:00.000+0000", fmt) or moment(
        text, "0000-00-00 00:00:00.000-0000", fmt
    )


def day(text):
    parsed = moment(text, "0000-00-00", "%Y-%m-%d") or moment(text, "0000", "%Y")
    return parsed and parsed.date()


def parse_json_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _member(value, key):
    return value.get(key) if isinstance(value, dict) else None


def _as_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def _read_shapefile(content):
    archive = zipfile.ZipFile(io.BytesIO(content))
    files_by_ext = group_by(archive.namelist(), lambda name: name.lower()[-3:])
    (shp,), (_,), (dbf,) = (
        [archive.read(name) for name in files_by_ext[ext]]
        for ext in ("shp", "shx", "dbf")
    )
    if struct.unpack(">i", shp[24:28])[0] * 2 != len(shp) or shp[32] != 5:
        raise ValueError("not an intact polygon file")
    encoding = (
        "UTF-8"
        if any(b"UTF-8" in archive.read(name) for name in files_by_ext["cpg"])
        else "Windows-1252"
    )
    n_records, header_size, _ = struct.unpack("<IHH", dbf[4:12])
    widths = {
        dbf[pos : pos + 11].rstrip(b"\0").decode(): dbf[pos + 16]
        for pos in range(32, header_size - 1, 32)
    }
    dbf_stream = io.BytesIO(dbf[header_size:])
    shp_stream = io.BytesIO(shp[100:])
    records = []
    for ordinal in range(1, n_records + 1):
        is_deleted = dbf_stream.read(1) == b"*"
        raw_values = {
            name: struct.unpack(f"{width}s", dbf_stream.read(width))[0]
            for name, width in widths.items()
        }
        values = {
            name.lower(): raw.decode(encoding).strip(" ") or None
            for name, raw in raw_values.items()
        }
        shape = shp_stream.read(2 * struct.unpack(">ii", shp_stream.read(8))[1])
        rings = None
        if shape[0]:
            n_rings, n_points = struct.unpack("<ii", shape[36:44])
            points = list(struct.iter_unpack("<dd", shape[44 + 4 * n_rings :]))
            ring_offsets = struct.unpack_from(f"<{n_rings}i", shape, 44)
            rings = [
                points[start:end] for start, end in pairwise([*ring_offsets, n_points])
            ]
        if not is_deleted:
            records.append(
                defaultdict(lambda: None, values, ordinal=ordinal, rings=rings)
            )
    return SimpleNamespace(
        encoding=encoding,
        fields=list(widths),
        records=records,
        n_deleted=n_records - len(records),
    )


class SourceTables:
    """Cached reader for a folder of Parquet source tables."""

    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def rows(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cache
    def by_sql(self, name):
        """Run one of the library's SQL definitions in DuckDB and return its rows."""
        with duckdb.connect() as conn:
            for table in SCHEMAS:
                conn.execute(
                    f"CREATE VIEW {table} AS FROM '{self.folder}/{table}.parquet'"
                )
            result = conn.sql(load_sql(name)).to_arrow_table()
        return [SimpleNamespace(**row) for row in result.to_pylist()]

    def records(self, dataset):
        return sorted(
            (r for r in self.rows("source_records") if r.dataset == dataset),
            key=lambda r: r.record_no,
        )

    @cache
    def csv(self, dataset):
        """Parse CSV records into dictionaries that include `record_no`, skipping malformed records."""
        fields, parsed = CSV_FIELDS[dataset], []
        for record in self.records(dataset):
            try:
                (values,) = csv.reader(
                    io.StringIO(record.body or "", newline=""), strict=True
                )
            except (csv.Error, ValueError):
                continue
            if len(values) == len(fields):
                parsed.append(
                    {"record_no": record.record_no}
                    | {f: v or None for f, v in zip(fields, values)}
                )
        return parsed

    @cache
    def xml(self, dataset):
        """Return the `(name, type, text)` attributes of each valid XML record, keyed by record number."""
        parsed = {}
        for record in self.records(dataset):
            try:
                root = ElementTree.fromstring(record.body or "")
            except ElementTree.ParseError:
                continue
            if dataset == "area_rows" and root.tag == "row":
                parsed[record.record_no] = [
                    (child.tag, None, child.text or None) for child in root
                ]
            elif dataset != "area_rows" and root.tag == "entry":
                parsed[record.record_no] = [
                    (
                        child.tag.partition("}")[2],
                        child.get("{urn:example:metadata}type"),
                        (
                            None
                            if child.get("{urn:example:metadata}null") == "true"
                            else child.text or ""
                        ),
                    )
                    for child in root.findall(
                        "content/{urn:example:metadata}properties/{urn:example:data}*"
                    )
                ]
        return parsed

    def entries(self, dataset):
        """Return valid XML records as dictionaries in which missing attributes default to None."""
        return [
            defaultdict(
                lambda: None,
                {name: text for name, _, text in attributes},
                record_no=record_no,
            )
            for record_no, attributes in self.xml(dataset).items()
        ]

    @cache
    def garage_reports(self, dataset):
        reports = []
        for record in self.records(dataset):
            features = _member(parse_json_object(record.body), "features")
            for ordinal, feature in enumerate(
                features if isinstance(features, list) else [], 1
            ):
                properties, geometry = _member(feature, "properties"), _member(
                    feature, "geometry"
                )
                position = (
                    _member(geometry, "coordinates")
                    if _member(geometry, "type") == "Point"
                    else None
                )
                count_fields = (
                    "FreeSpaceShort",
                    "FreeSpaceLong",
                    "ShortCapacity",
                    "LongCapacity",
                )
                published_at = _as_text(_member(properties, "PubDate"))
                report = SimpleNamespace(
                    record_no=record.record_no,
                    ordinal=ordinal,
                    id=_as_text(_member(feature, "id")),
                    time=moment(
                        published_at,
                        "0000-00-00T00:00:00.000Z",
                        "%Y-%m-%dT%H:%M:%S.%f%z",
                    ),
                    counts=[
                        integer(_as_text(_member(properties, name)))
                        for name in count_fields
                    ],
                    point=(
                        tuple(map(float, position[:2]))
                        if is_position(position)
                        else None
                    ),
                    **{
                        name.lower(): _as_text(_member(properties, name))
                        for name in ("Name", "Type", "State")
                    },
                )
                reports.append(report)
        return reports

    @cached_property
    def polled_reports(self):
        """Feed reports deduplicated by garage ID and timestamp, keeping the last occurrence."""
        reports = (
            r for r in self.garage_reports("garage_feed") if r.id is not None and r.time
        )
        return list({(report.id, report.time): report for report in reports}.values())

    @cached_property
    def garages(self):
        return {
            r.id: r.point
            for r in self.garage_reports("garage_file")
            if r.id is not None and r.point
        }

    @cached_property
    def _own_specs(self):
        documents = (
            (r.file_name.removesuffix(".json"), parse_json_object(r.body))
            for r in self.records("layer_spec")
        )
        return {layer: spec for layer, spec in documents if spec is not None}

    @property
    def base_spec(self):
        return self._own_specs.get("bag.base", {})

    @property
    def specs(self):
        layers = {
            layer: spec
            for layer, spec in self._own_specs.items()
            if layer != "bag.base"
        }
        return {
            layer: self.base_spec | spec if layer.startswith("bag.") else spec
            for layer, spec in layers.items()
        }

    @cached_property
    def archives(self):
        """Archive rows with their parsed `shapefile` (None if parsing fails)."""
        for archive in self.rows("region_archives"):
            try:
                archive.shapefile = _read_shapefile(archive.content)
            except (zipfile.BadZipFile, ValueError, struct.error):
                archive.shapefile = None
        return self.rows("region_archives")

    @cached_property
    def delivered_regions(self):
        readable = (archive for archive in self.archives if archive.shapefile)
        return [
            r | {"archive_no": a.archive_no, "dataset": a.dataset}
            for a in readable
            for r in a.shapefile.records
        ]

    @cached_property
    def neighbourhoods(self):
        """Neighbourhood records that have a `shape`, sorted by record number."""
        records = [
            SimpleNamespace(**vars(r), shape=clean_shape(r.rings))
            for r in self.rows("region_shapes")
        ]
        return sorted(
            (r for r in records if r.dataset == "buurt" and r.shape),
            key=lambda r: r.record_no,
        )

    @cached_property
    def unit_points(self):
        points_by_unit = defaultdict(list)
        for row in self.rows("address_objects"):
            point = row.geopunt and (row.geopunt["x"], row.geopunt["y"])
            if row.objecttype == "verblijfsobject" and is_position(point):
                points_by_unit[row.identificatie].append(point)
        return {unit: min(points) for unit, points in points_by_unit.items()}

    @cached_property
    def elm_points(self):
        points = {
            elm["record_no"]: (number(elm["lon"]), number(elm["lat"]))
            for elm in self.csv("elm_csv")
        }
        return {
            record_no: point for record_no, point in points.items() if None not in point
        }

    @cached_property
    def monumental_points(self):
        geoms = {
            tree["record_no"]: read_wkt(tree["wkt"])
            for tree in self.csv("monumental_csv")
        }
        return {
            n: g["coordinates"][:2]
            for n, g in geoms.items()
            if g and g["type"] == "Point" and g["coordinates"]
        }

    @cached_property
    def roads(self):
        """Road segments sorted by ID, with their parsed `lines` (None if the geometry is missing or invalid)."""
        for road in self.rows("road_segments"):
            geometry = parse_json_object(road.geom) or {}
            coordinates = geometry.get("coordinates")
            lines = {"LineString": [coordinates], "MultiLineString": coordinates}.get(
                geometry.get("type")
            )
            is_valid = lines is not None and all(
                line and all(map(is_position, line)) for line in lines
            )
            road.lines = (
                [[tuple(position) for position in line] for line in lines]
                if is_valid
                else None
            )
        return sorted(self.rows("road_segments"), key=lambda road: road.wvk_id)

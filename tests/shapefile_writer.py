"""Build zipped polygon shapefiles by writing the binary format directly."""

import io
import struct
import zipfile
from itertools import accumulate

FIELD_WIDTH = 24


def _encode_shape(rings):
    if rings is None:
        return struct.pack("<i", 0)
    points = [point for ring in rings for point in ring]
    ring_offsets = [0, *accumulate(map(len, rings))][:-1]
    header = struct.pack(
        f"<i32xii{len(rings)}i", 5, len(rings), len(points), *ring_offsets
    )
    return header + b"".join(struct.pack("<dd", *point) for point in points)


def _with_header(body, shape_type):
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, shape_type)
        + body
    )


def build_shapefile_members(fields, records, encoding="cp1252", shape_type=5):
    """Return file contents keyed by extension. Each record has its field values, `rings` and optionally `deleted`."""
    shapes, index = b"", b""
    for record_number, record in enumerate(records, 1):
        content = _encode_shape(record["rings"])
        index += struct.pack(">ii", 50 + len(shapes) // 2, len(content) // 2)
        shapes += struct.pack(">ii", record_number, len(content) // 2) + content
    dbf = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(fields),
        1 + FIELD_WIDTH * len(fields),
    )
    dbf += (
        b"".join(
            struct.pack("<11sc4xB15x", name.encode(), b"C", FIELD_WIDTH)
            for name in fields
        )
        + b"\r"
    )
    for record in records:
        values = (record.get(name.lower()) for name in fields)
        cells = (
            ("" if value is None else str(value)).encode(encoding).ljust(FIELD_WIDTH)
            for value in values
        )
        dbf += (b"*" if record.get("deleted") else b" ") + b"".join(cells)
    members = {
        "shp": _with_header(shapes, shape_type),
        "shx": _with_header(index, shape_type),
        "dbf": dbf + b"\x1a",
    }
    return members | ({"cpg": b"UTF-8"} if encoding == "utf-8" else {})


def build_zip(members, make_filename="map.{}".format, method=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for extension, data in members.items():
            archive.writestr(make_filename(extension), data)
    return buffer.getvalue()

"""Clip polygons to web map tiles and encode them according to the Mapbox Vector Tile specification 2.1."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mapstrata.frames import (
    aliased_columns,
    materialize,
    with_batch_column,
    with_columns,
)
from mapstrata.functions.projection import mercator_x, mercator_y
from mapstrata.functions.rings import bounds
from mapstrata.operators.joins import look_up

TILE_COLUMNS = ["zoom", "tile_x", "tile_y"]
EXTENT = 4096
MARGIN = 64
_AREA_EPSILON = 1e-6

# Geometry command ids, the geometry type and protobuf field numbers, as defined by the specification.
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7
_POLYGON = 3
_TILE_LAYER = 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_ID = 1
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_INTEGER = 4


def vector_tiles(
    polygons: DataFrame,
    layer: str,
    attribute: str,
    zooms: Sequence[int],
    snap_size: int = 4,
    page_size: int = 20_000,
) -> DataFrame:
    """Build vector tiles from polygons with a non-negative `id`, an integer attribute and lon/lat `rings`, shell first.

    Each polygon is clipped to every tile it touches, with a margin, and generalised by snapping it to a grid of
    `snap_size` tile units (1 at the maximum zoom). Returns one `tile` per tile coordinate, with its `n_features` and
    `n_collapsed`, the number of polygons that snapping reduced to zero area. Dense tiles are split into pages of
    about `page_size` polygons, which are encoded in parallel and then concatenated.
    """
    projected_rings = f"transform(rings, _ring -> transform(_ring, _p -> array({mercator_x('_p[0]')}, {mercator_y('_p[1]')})))"
    with_bbox = materialize(
        with_columns(
            with_columns(polygons, rings=projected_rings), **bounds("rings[0]")
        )
    )

    def explode_tile_range(low: str, high: str) -> str:
        limits = (
            f"floor({bound} * pow(2, zoom) + {sign * MARGIN / EXTENT})"
            for bound, sign in ((low, -1), (high, 1))
        )
        clamped = (
            f"greatest(0, least(shiftleft(1L, zoom) - 1, {limit}))" for limit in limits
        )
        return f"explode(sequence({', '.join(clamped)}))"

    polygon_tiles = with_bbox.selectExpr(
        "*", f"explode(array({', '.join(map(str, zooms))})) AS zoom"
    )
    polygon_tiles = polygon_tiles.select(
        "*",
        *aliased_columns(
            tile_x=explode_tile_range("west", "east"),
            tile_y=explode_tile_range("south", "north"),
        ),
    )
    metadata_aggs = aliased_columns(
        n_pages=f"ceil(count(*) / {page_size})",
        values=f"sort_array(collect_set({attribute}))",
    )
    tile_metadata = polygon_tiles.groupBy(*TILE_COLUMNS).agg(*metadata_aggs)

    grid = f"IF(zoom = {max(zooms)}, 1, {snap_size})"
    encoded = with_batch_column(
        polygon_tiles,
        "drawing",
        _encode_geometries,
        "binary",
        "rings",
        *TILE_COLUMNS,
        grid,
    ).filter("drawing IS NOT NULL")
    paged = with_columns(
        look_up(encoded, tile_metadata.drop("values"), TILE_COLUMNS),
        page="pmod(xxhash64(id), n_pages)",
    )
    features = f"sort_array(collect_list(IF(length(drawing) > 0, struct(id, {attribute} AS value, drawing), NULL)))"
    pages = (
        paged.groupBy(*TILE_COLUMNS, "page")
        .agg(*aliased_columns(n_polygons="count(*)", features=features))
        .join(tile_metadata, TILE_COLUMNS)
    )

    def encode_pages(features: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            [
                _encode_feature_page(page_features.as_py(), tile_values.as_py())
                for page_features, tile_values in zip(features, values)
            ],
            pa.binary(),
        )

    def encode_tiles(pages: pa.Array, values: pa.Array) -> pa.Array:
        contents = zip(pages.to_pylist(), values.to_pylist())
        return pa.array(
            [_encode_tile(layer, attribute, *content) for content in contents],
            pa.binary(),
        )

    tile_aggs = aliased_columns(
        n_features="sum(size(features))",
        n_collapsed="sum(n_polygons - size(features))",
        pages="sort_array(collect_list(content))",
    )
    pages = with_batch_column(
        pages, "content", encode_pages, "binary", "features", "values"
    )
    tiles = pages.groupBy(*TILE_COLUMNS, "values").agg(*tile_aggs)
    return with_batch_column(
        tiles, "tile", encode_tiles, "binary", "pages", "values"
    ).drop("pages", "values")


def _shift_ring_indices(ring_ids: np.ndarray, step: int) -> np.ndarray:
    """Return each point's index shifted by `step`, wrapping around within its ring."""
    sizes = np.bincount(ring_ids)
    ring_starts = (np.cumsum(sizes) - sizes)[ring_ids]
    return (
        ring_starts + (np.arange(len(ring_ids)) - ring_starts + step) % sizes[ring_ids]
    )


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[:, 0] * b[:, 1] - a[:, 1] * b[:, 0]


def _clip_rings(
    points: np.ndarray, ring_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip all rings to the tile and its margin with a vectorised Sutherland-Hodgman algorithm."""
    for axis in (0, 1):
        for limit, inward_sign in ((-MARGIN, 1), (EXTENT + MARGIN, -1)):
            next_indices = _shift_ring_indices(ring_ids, 1)
            signed_distance = inward_sign * (points[:, axis] - limit)
            crosses = (signed_distance >= 0) != (signed_distance[next_indices] >= 0)
            fraction = np.divide(
                signed_distance,
                signed_distance - signed_distance[next_indices],
                out=np.zeros_like(signed_distance),
                where=crosses,
            )
            intersections = points + fraction[:, None] * (points[next_indices] - points)
            output_mask = np.column_stack([signed_distance >= 0, crosses]).ravel()
            points = np.hstack([points, intersections]).reshape(-1, 2)[output_mask]
            ring_ids = np.repeat(ring_ids, 2)[output_mask]
    return points, ring_ids


def _corners(points: np.ndarray, ring_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Remove consecutive duplicate points and collinear points after snapping."""
    while True:
        is_distinct = (points != points[_shift_ring_indices(ring_ids, 1)]).any(axis=1)
        points = points[is_distinct]
        ring_ids = ring_ids[is_distinct]
        is_corner = (
            _cross(
                points - points[_shift_ring_indices(ring_ids, -1)],
                points[_shift_ring_indices(ring_ids, 1)] - points,
            )
            != 0
        )
        if is_corner.all():
            return points, ring_ids
        points = points[is_corner]
        ring_ids = ring_ids[is_corner]


def _orient_rings(
    points: np.ndarray, ring_ids: np.ndarray, ring_to_polygon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Orient shells to positive area and holes to negative. Drop zero-area rings and the holes of dropped shells."""
    area = np.bincount(
        ring_ids,
        _cross(points, points[_shift_ring_indices(ring_ids, 1)]),
        len(ring_to_polygon),
    )
    shell_ids = np.searchsorted(ring_to_polygon, ring_to_polygon)
    needs_reversal = (area > 0) != (shell_ids == np.arange(len(shell_ids)))
    order = np.lexsort(
        (np.where(needs_reversal[ring_ids], -1, 1) * np.arange(len(ring_ids)), ring_ids)
    )
    order = order[((area != 0) & (area[shell_ids] != 0))[ring_ids]]
    return points[order], ring_ids[order]


def _encode_commands(
    points: np.ndarray, ring_ids: np.ndarray, polygon_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the command and parameter integers that encode the rings, and the polygon id of each integer.

    Every point has five slots: MoveTo, two zigzag-encoded coordinate deltas, LineTo and ClosePath. MoveTo and LineTo
    are emitted only for a ring's first point, and ClosePath only for its last.
    """
    starts_ring = np.diff(ring_ids, prepend=-1) != 0
    ends_ring = np.diff(ring_ids, append=-1) != 0
    starts_polygon = np.diff(polygon_ids, prepend=-1) != 0
    deltas = points - np.where(starts_polygon[:, None], 0, np.roll(points, 1, axis=0))
    slots = np.empty((len(ring_ids), 5), np.int64)
    slots[:, 0] = _MOVE_TO | (1 << 3)
    slots[:, 1:3] = (deltas << 1) ^ (deltas >> 63)
    slots[:, 3] = _LINE_TO | ((np.bincount(ring_ids)[ring_ids] - 1) << 3)
    slots[:, 4] = _CLOSE_PATH | (1 << 3)
    output_mask = np.column_stack(
        [starts_ring, np.ones((len(ring_ids), 2), bool), starts_ring, ends_ring]
    )
    return slots[output_mask], np.repeat(polygon_ids, output_mask.sum(axis=1))


def _packed(values: np.ndarray, group_ids: np.ndarray, n_groups: int) -> pa.Array:
    """Encode each group's values as packed varints, seven bits per byte."""
    septets = values[:, None] >> np.arange(0, 35, 7)
    output_mask = (septets > 0) | (np.arange(5) == 0)
    encoded = ((septets & 127) | ((septets > 127) << 7))[output_mask].astype(np.uint8)
    lengths = np.bincount(group_ids, output_mask.sum(axis=1), n_groups)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), n_groups, [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
    )


def _encode_geometries(
    polygons: pa.Array,
    zoom: pa.Array,
    tile_x: pa.Array,
    tile_y: pa.Array,
    grid: pa.Array,
) -> pa.Array:
    """Encode each polygon's geometry for its tile: null if it is outside the tile, empty if snapping collapses it."""
    ring_to_polygon = pc.list_parent_indices(polygons).to_numpy()
    ring_ids = pc.list_parent_indices(polygons.flatten()).to_numpy()
    projected_points = polygons.flatten(recursive=True).to_numpy().reshape(-1, 2)
    scale = 2.0 ** zoom.to_numpy()[:, None]
    tile_origin = np.column_stack([tile_x, tile_y])
    points, ring_ids = _clip_rings(
        (
            projected_points * scale[ring_to_polygon[ring_ids]]
            - tile_origin[ring_to_polygon[ring_ids]]
        )
        * EXTENT,
        ring_ids,
    )
    clipped_areas = np.bincount(
        ring_to_polygon[ring_ids],
        _cross(points, points[_shift_ring_indices(ring_ids, 1)]),
        len(polygons),
    )
    snap_size = grid.to_numpy()[ring_to_polygon[ring_ids], None]
    points, ring_ids = _orient_rings(
        *_corners(np.rint(points / snap_size).astype(np.int64) * snap_size, ring_ids),
        ring_to_polygon,
    )
    geometries = _packed(
        *_encode_commands(points, ring_ids, ring_to_polygon[ring_ids]), len(polygons)
    )
    return pc.if_else(np.abs(clipped_areas) > _AREA_EPSILON, geometries, None)


def _encode_varint(value: int) -> bytes:
    value, encoded = value % 2**64, bytearray()
    while value > 127:
        encoded.append(value & 127 | 128)
        value >>= 7
    encoded.append(value)
    return bytes(encoded)


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    """Encode a varint or length-delimited protobuf field."""
    if isinstance(value, int):
        return b"%c%b" % (field_number << 3, _encode_varint(value))
    return b"%c%b%b" % (field_number << 3 | 2, _encode_varint(len(value)), value)


def _encode_feature_page(features: list[dict], values: list[int]) -> bytes:
    """Encode a page of Feature messages. Each references its attribute value by index into the tile-wide `values`."""
    tags = {
        value: _encode_field(_FEATURE_TAGS, _encode_varint(0) + _encode_varint(index))
        for index, value in enumerate(values)
    }
    type_field = _encode_field(_FEATURE_TYPE, _POLYGON)
    messages = []
    for feature in features:
        id_and_tags = _encode_field(_FEATURE_ID, feature["id"]) + tags.get(
            feature["value"], b""
        )
        messages.append(
            _encode_field(
                _LAYER_FEATURE,
                id_and_tags
                + type_field
                + _encode_field(_FEATURE_GEOMETRY, feature["drawing"]),
            )
        )
    return b"".join(messages)


def _encode_tile(
    layer: str, attribute: str, pages: list[bytes], values: list[int]
) -> bytes:
    """Encode a Tile message with a single layer."""
    fields = [
        _encode_field(_LAYER_VERSION, 2),
        _encode_field(_LAYER_NAME, layer.encode()),
        _encode_field(_LAYER_EXTENT, EXTENT),
        *pages,
    ]
    fields.append(_encode_field(_LAYER_KEY, attribute.encode()))
    fields += [
        _encode_field(_LAYER_VALUE, _encode_field(_VALUE_INTEGER, value))
        for value in values
    ]
    return _encode_field(_TILE_LAYER, b"".join(fields))

"""Planar geometry on plain arrays.

A position is `[x, y]` or `[x, y, z]`, a ring or line is an array of positions, and a shape is an array of rings.
A segment is a struct `(x1, y1, x2, y2)`. Unclosed rings are treated as closed. Apart from the `has_` validation
checks, functions assume that their input has passed those checks.
"""

from mapstrata.functions.sql import let, struct_of
from mapstrata.functions.typed import is_finite


def is_valid_point(point: str) -> str:
    """Check whether a struct has finite `x` and `y` coordinates."""
    return f"coalesce({is_finite(f'{point}.x')} AND {is_finite(f'{point}.y')}, false)"


def has_valid_positions(positions: str) -> str:
    """Check whether every position in an array has finite x and y coordinates."""
    return f"coalesce(forall({positions}, _p -> {is_finite('get(_p, 0)')} AND {is_finite('get(_p, 1)')}), false)"


def has_valid_rings(rings: str) -> str:
    """Check whether there is at least one ring, and every ring is non-empty with only valid positions."""
    all_valid = (
        f"forall({rings}, _ring -> size(_ring) > 0 AND {has_valid_positions('_ring')})"
    )
    return f"coalesce(size({rings}) > 0 AND {all_valid}, false)"


def fingerprint(coordinates: str) -> str:
    """Hash the coordinates into a deduplication key, so identical shapes can be processed only once."""
    return f"unhex(sha1(string({coordinates})))"


def bounds(positions: str) -> dict[str, str]:
    """Return the bounding box of positions as `west`, `south`, `east` and `north` expressions; null for an empty array."""
    xs, ys = (f"transform({positions}, _p -> _p[{axis}])" for axis in (0, 1))
    return {
        "west": f"array_min({xs})",
        "south": f"array_min({ys})",
        "east": f"array_max({xs})",
        "north": f"array_max({ys})",
    }


def make_segment(start: str, end: str) -> str:
    """Build a segment struct from its start and end positions."""
    return struct_of(x1=f"{start}[0]", y1=f"{start}[1]", x2=f"{end}[0]", y2=f"{end}[1]")


def line_segments(line: str) -> str:
    """Return the segments between consecutive positions of a non-empty line."""
    return f"transform(slice({line}, 2, size({line})), (_p, _i) -> {make_segment(f'{line}[_i]', '_p')})"


def ring_segments(ring: str) -> str:
    """Return a ring's segments, ending with the closing segment, which has zero length if the ring is already closed."""
    return f"transform({ring}, (_p, _i) -> {make_segment('_p', f'{ring}[(_i + 1) % size({ring})]')})"


def shape_segments(rings: str) -> str:
    """Return the segments of all rings in a single array."""
    return f"flatten(transform({rings}, _ring -> {ring_segments('_ring')}))"


def has_length(segment: str) -> str:
    """Check whether a segment has distinct endpoints."""
    return f"({segment}.x1 != {segment}.x2 OR {segment}.y1 != {segment}.y2)"


def is_upward(segment: str) -> str:
    """Check whether a segment points northward or due east. This holds for exactly one of its two directions."""
    return f"({segment}.y1 < {segment}.y2 OR {segment}.y1 = {segment}.y2 AND {segment}.x1 < {segment}.x2)"


def reverse_segment(segment: str) -> str:
    """Swap a segment's endpoints."""
    return struct_of(
        x1=f"{segment}.x2", y1=f"{segment}.y2", x2=f"{segment}.x1", y2=f"{segment}.y1"
    )


def rising(segment: str) -> str:
    """Normalize a segment to point upward, so adjacent shapes represent a shared edge identically."""
    return f"IF({is_upward(segment)}, {segment}, {reverse_segment(segment)})"


def segment_length(segment: str) -> str:
    """Return the Euclidean length of a segment."""
    return f"sqrt(pow({segment}.x2 - {segment}.x1, 2) + pow({segment}.y2 - {segment}.y1, 2))"


def cross_product(segment: str, x: str, y: str) -> str:
    """Return the 2D cross product: positive if the point is left of the segment's line, negative if right.

    Its magnitude is the point's distance from that line times the segment length.
    """
    return f"(({segment}.x2 - {segment}.x1) * ({y} - {segment}.y1) - ({segment}.y2 - {segment}.y1) * ({x} - {segment}.x1))"


def point_along(segment: str, fraction: str) -> tuple[str, str]:
    """Interpolate the x and y coordinates at a fraction of a segment's length."""
    x, y = (
        f"({segment}.{axis}1 + {fraction} * ({segment}.{axis}2 - {segment}.{axis}1))"
        for axis in "xy"
    )
    return x, y


def fraction_along(segment: str, x: str, y: str) -> str:
    """Project a point onto a segment's line, returning 0 at the start and 1 at the end; 0 for a zero-length segment."""
    dx = f"({segment}.x2 - {segment}.x1)"
    dy = f"({segment}.y2 - {segment}.y1)"
    return f"coalesce(try_divide(({x} - {segment}.x1) * {dx} + ({y} - {segment}.y1) * {dy}, {dx} * {dx} + {dy} * {dy}), 0D)"


def distance_to_segment(segment: str, x: str, y: str) -> str:
    """Return the shortest distance from a point to a segment."""
    nearest_x, nearest_y = point_along(
        segment, f"greatest(0D, least(1D, {fraction_along(segment, x, y)}))"
    )
    return f"sqrt(pow({x} - {nearest_x}, 2) + pow({y} - {nearest_y}, 2))"


def straddle_product(segment: str, other: str) -> str:
    """Return a negative value if the endpoints of `segment` straddle the line through `other`, or 0 if one is on it."""
    return f"{cross_product(other, f'{segment}.x1', f'{segment}.y1')} * {cross_product(other, f'{segment}.x2', f'{segment}.y2')}"


def segments_cross(a: str, b: str) -> str:
    """Check whether two segments intersect at a single point that is not an endpoint of either."""
    return f"({straddle_product(a, b)} < 0 AND {straddle_product(b, a)} < 0)"


def bboxes_intersect(a: str, b: str) -> str:
    """Check whether the bounding boxes of two segments overlap or touch."""
    return " AND ".join(
        f"least({segment}.{axis}1, {segment}.{axis}2) <= greatest({other}.{axis}1, {other}.{axis}2)"
        for axis in "yx"
        for segment, other in ((a, b), (b, a))
    )


def crossing_fraction(segment: str, other: str) -> str:
    """Return the fraction along `segment` at which the line through `other` intersects it; null if they are parallel."""
    start_cross, end_cross = (
        cross_product(other, f"{segment}.x{endpoint}", f"{segment}.y{endpoint}")
        for endpoint in (1, 2)
    )
    return f"try_divide({start_cross}, {start_cross} - {end_cross})"


def contains(segments: str, x: str, y: str) -> str:
    """Check whether a point is on a shape's boundary or inside it by the even-odd rule.

    This uses ray casting to the east, so `segments` may omit any segment that the ray can't intersect.
    A segment through the point sets the crossing count to null, which marks a boundary point.
    """
    orientation = cross_product("_s", x, y)
    spans_y = f"(_s.y1 > {y}) != (_s.y2 > {y})"
    updated_count = f"""CASE
        WHEN IF({y} < _s.y1, {y} < _s.y2, {y} > _s.y2 AND {y} > _s.y1) THEN _n
        WHEN {x} < _s.x1 AND {x} < _s.x2 THEN IF({spans_y}, _n + 1, _n)
        WHEN {x} > _s.x1 AND {x} > _s.x2 THEN _n
        WHEN {orientation} = 0 THEN NULL
        ELSE IF({spans_y} AND ({orientation} > 0) = (_s.y2 > _s.y1), _n + 1, _n) END"""
    return (
        f"coalesce(aggregate({segments}, 0, (_n, _s) -> {updated_count}) % 2 = 1, true)"
    )


def total(numbers: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({numbers}, 0D, (_sum, _term) -> _sum + _term)"


def _triangle_fan_sum(ring: str, factor: str) -> str:
    # Triangulate from the ring's first vertex, so small areas don't lose precision at large grid coordinates.
    doubled_area = cross_product("_s", f"{ring}[0][0]", f"{ring}[0][1]")
    return f"aggregate({ring_segments(ring)}, 0D, (_sum, _s) -> _sum + {doubled_area} * {factor})"


def signed_area(ring: str) -> str:
    """Compute the area with the shoelace formula: positive for a counter-clockwise ring, negative for a clockwise one."""
    return _triangle_fan_sum(ring, "0.5D")


def signed_moment(ring: str, axis: str) -> str:
    """Compute the first moment of area: the signed area times the `x` or `y` of the ring's centroid."""
    return _triangle_fan_sum(
        ring, f"({ring}[0][{'xy'.index(axis)}] + _s.{axis}1 + _s.{axis}2) / 6D"
    )


def enclosed_area(rings: str) -> str:
    """Compute a shape's area, assuming that its holes and shells have opposite winding order."""
    areas = f"transform({rings}, _ring -> {signed_area('_ring')})"
    return f"abs({total(areas)})"


def perimeter(rings: str) -> str:
    """Return the total length of all rings."""
    return total(f"transform({shape_segments(rings)}, _s -> {segment_length('_s')})")


def ring_vertices(ring: str) -> str:
    """Return a ring's vertices, dropping the closing position and consecutive duplicates in x and y."""
    return f"filter({ring}, (_p, _i) -> slice(_p, 1, 2) != slice({ring}[(_i + 1) % size({ring})], 1, 2))"


def close_ring(vertices: str) -> str:
    """Close a ring by appending its first vertex."""
    return f"concat({vertices}, slice({vertices}, 1, 1))"


def rings_to_polygons(rings: str) -> str:
    """Group a flat array of rings into polygons: each clockwise ring is a shell, followed by the holes directly in it.

    If there are multiple shells, a hole outside all of them becomes a separate polygon, so no positions are lost.
    """
    ring_struct = struct_of(area=signed_area("_ring"), place="_place", ring="_ring")
    # Test a segment midpoint, because a hole may touch its shell at a vertex.
    x, y = (
        f"((_hole.ring[0][{axis}] + _hole.ring[1 % size(_hole.ring)][{axis}]) / 2D)"
        for axis in (0, 1)
    )
    enclosing_shells = f"filter(_shells, _shell -> -_shell.area > _hole.area AND {contains(ring_segments('_shell.ring'), x, y)})"
    hole_struct = struct_of(
        shell=f"IF(size(_shells) = 1, _shells[0], array_max({enclosing_shells})).place",
        ring="_hole.ring",
    )
    polygons = """concat(
        transform(_shells, _shell -> concat(array(_shell.ring), filter(_holes, _h -> _h.shell = _shell.place).ring)),
        transform(filter(_holes, _h -> _h.shell IS NULL), _h -> array(_h.ring)))"""
    polygons = let(
        "_holes",
        f"transform(filter(_rings, _r -> _r.area >= 0), _hole -> {hole_struct})",
        polygons,
    )
    polygons = let("_shells", "filter(_rings, _r -> _r.area < 0)", polygons)
    polygons = let(
        "_rings", f"transform({rings}, (_ring, _place) -> {ring_struct})", polygons
    )
    return f"IF(size({rings}) = 1, array({rings}), {polygons})"

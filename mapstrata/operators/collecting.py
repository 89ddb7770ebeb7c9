"""Aggregations that produce a list or a location.

A list grows with its group, so collect one only when it is the required output. Duplicates are counted before
the shuffle and expanded again at the end, so each distinct value is shuffled as a single row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapstrata.frames import aliased_columns, with_columns
from mapstrata.functions.sql import literal, struct_of


def _concat_sorted(item: str, separator: str) -> str:
    """Return a SQL aggregate that concatenates items in ascending order, repeating each `copies` times."""
    repeated = f"concat(repeat(concat(string(_e.item), {literal(separator)}), int(_e.copies) - 1), string(_e.item))"
    entries = f"sort_array(collect_list({struct_of(item=item, copies='copies')}))"
    return f"array_join(transform({entries}, _e -> {repeated}), {literal(separator)})"


def collect_ids(
    id_counts: DataFrame,
    keys: Sequence[str],
    id_col: str,
    output_col: str,
    separator: str = ",",
) -> DataFrame:
    """Concatenate each group's ids into one string in ascending order, repeating each `copies` times."""
    return id_counts.groupBy(*keys).agg(
        *aliased_columns(**{output_col: _concat_sorted(id_col, separator)})
    )


def collect_points(
    points: DataFrame, keys: Sequence[str], n_buckets: int = 64
) -> DataFrame:
    """Build a `geojson` MultiPoint per group, repeating each `lon`, `lat` pair `copies` times.

    Also returns `n_points`, `n_places` and the bounding box. Groups are salted so that many tasks serialize the
    coordinates, and the final aggregation only concatenates their fragments. Point order is not guaranteed.
    """
    salted = with_columns(
        points,
        text="to_json(array(lon, lat))",
        part=f"pmod(hash(lon, lat), {n_buckets})",
    )
    fragments = salted.groupBy(*keys, "part").agg(
        *aliased_columns(n_points="sum(copies)", n_places="count(*)"),
        *aliased_columns(
            west="min(lon)", south="min(lat)", east="max(lon)", north="max(lat)"
        ),
        *aliased_columns(
            text="array_join(collect_list(concat(repeat(concat(text, ','), int(copies) - 1), text)), ',')"
        ),
    )
    geojson = """concat('{"type":"MultiPoint","coordinates":[', array_join(collect_list(text), ','), ']}')"""
    return fragments.groupBy(*keys).agg(
        *aliased_columns(n_points="sum(n_points)", n_places="sum(n_places)"),
        *aliased_columns(
            west="min(west)",
            south="min(south)",
            east="max(east)",
            north="max(north)",
            geojson=geojson,
        ),
    )


def centroid_by(points: DataFrame, keys: Sequence[str], weight: str = "1") -> DataFrame:
    """Compute each group's mean `lon` and `lat` and its count `n_points`; null and 0 if all points are null.

    To roll centroids up to coarser groups, pass `n_points` as the weight to get the mean of the original points.
    """
    n_points = f"sum(IF(lon IS NULL, 0, {weight}))"
    means = {
        axis: f"try_divide(sum({axis} * {weight}), {n_points})"
        for axis in ("lon", "lat")
    }
    return points.groupBy(*keys).agg(*aliased_columns(n_points=n_points, **means))

"""Expected rows for the tree and air quality jobs."""

from tests.brute_force import geometry as g
from tests.brute_force.regions import keys_inside
from tests.brute_force.tables import (
    day,
    decimal,
    group_by,
    integer,
    mean,
    number,
    offset_time,
)

TREE_TYPES = {
    "plantjaar": day,
    "stamdiameter": integer,
    "stamomtrek": integer,
    "hoogte": integer,
}


def unsigned(text):
    return integer(text, 0, 2**64 - 1)


def _tree_layer(trees, species_field, points):
    for tree in trees:
        fields = [
            name for name in tree if name not in ("record_no", "lon", "lat", "wkt")
        ]
        values = [
            TREE_TYPES[name](tree[name]) if name in TREE_TYPES else tree[name]
            for name in fields
        ]
        yield [
            tree["record_no"],
            tree[species_field],
            *values,
            *points.get(tree["record_no"], [None, None]),
        ]


def elm_tree_layer(tables):
    return _tree_layer(tables.csv("elm_csv"), "Soort", tables.elm_points)


def monumental_tree_layer(tables):
    return _tree_layer(
        tables.csv("monumental_csv"), "boomsoort", tables.monumental_points
    )


def tree_register_match(tables):
    planted_on = {
        tree["record_no"]: day(tree["plantjaar"])
        for tree in tables.csv("elm_csv") + tables.csv("monumental_csv")
    }
    for tree_id, location in tables.monumental_points.items():
        distances = sorted(
            (g.haversine_distance(location, point), elm_id)
            for elm_id, point in tables.elm_points.items()
        )
        if candidates := [pair for pair in distances if pair[0] <= 3]:
            distance, elm_id = candidates[0]
            same_year = (
                planted_on[tree_id]
                and planted_on[elm_id]
                and planted_on[tree_id].year == planted_on[elm_id].year
            )
            yield tree_id, len(candidates), elm_id, distance, same_year
        else:
            yield tree_id, 0, None, None, None


def dense_clusters(points, radius, min_points):
    neighbours = {
        a: [
            b
            for b, point_b in points.items()
            if abs(point_a[1] - point_b[1]) < 0.001
            and g.haversine_distance(point_a, point_b) <= radius
        ]
        for a, point_a in points.items()
    }
    core = {a for a in points if len(neighbours[a]) >= min_points}
    clusters = g.components(
        core, [(a, b) for a in core for b in neighbours[a] if b in core]
    )
    for a in points:
        cluster_id = min(
            (
                min(clusters[b])
                for b in ([a] if a in core else neighbours[a])
                if b in core
            ),
            default=None,
        )
        yield a, len(neighbours[a]), (
            "core" if a in core else "alone" if cluster_id is None else "edge"
        ), cluster_id


def elm_stands(tables):
    return dense_clusters(tables.elm_points, 15, 4)


def air_quality_layer(tables):
    for row in tables.csv("sensor_csv"):
        metadata = [
            row["record_no"],
            unsigned(row["id"]),
            row["sensorname"],
            offset_time(row["srv_ts"]),
            integer(row["rssi"]),
        ]
        point = [number(row["lon"]), number(row["lat"])]
        values = [
            decimal(row[name]) for name in ("temp", "pm10", "pm2.5", "no2", "humidity")
        ]
        yield *metadata, *values, *([None, None] if None in point else point)


def air_quality_live_layer(tables):
    titles = {
        unsigned(sensor["id"]): sensor["sensorname"]
        for sensor in tables.csv("sensor_csv")
    }
    valid_readings = (
        r for r in tables.rows("sensor_readings") if None not in (r.sensor_id, r.srv_ts)
    )
    for sensor_id, readings in group_by(
        valid_readings, lambda reading: reading.sensor_id
    ).items():
        latest = max(readings, key=lambda reading: (reading.srv_ts, reading.reading_no))
        values = map(
            g.finite,
            (
                latest.temp,
                latest.pm10,
                latest.pm25,
                latest.no2,
                latest.humidity,
                latest.lon,
                latest.lat,
            ),
        )
        yield sensor_id, sensor_id in titles, titles.get(
            sensor_id
        ), latest.reading_no, latest.srv_ts, latest.rssi, *values


def neighbourhood_air_stream(tables):
    readings = tables.by_sql("distinct_readings")
    valid_readings = [
        r
        for r in readings
        if None not in (r.sensor_id, r.srv_ts, r.lon, r.lat, r.no2) and r.no2 >= 0
    ]
    points, region_by_point = {
        (r.lon, r.lat): (r.lon, r.lat) for r in valid_readings
    }, {}
    for area in reversed(tables.neighbourhoods):
        region_by_point |= dict.fromkeys(
            keys_inside(points, g.shape_to_lon_lat(area.shape)),
            (area.record_no, area.bu_code),
        )
    by_region_and_date = group_by(
        valid_readings, lambda r: (region_by_point.get((r.lon, r.lat)), r.srv_ts.date())
    )
    for (region, date), group in by_region_and_date.items():
        if region:
            sensor_means = [
                mean([r.no2 for r in rows])
                for rows in group_by(group, lambda r: r.sensor_id).values()
            ]
            yield region[0], date, region[1], len(sensor_means), len(group), mean(
                sensor_means
            )

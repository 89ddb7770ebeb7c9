"""Expected rows for the jobs on parking areas, fares and garages."""

import re
from collections import Counter
from datetime import datetime
from functools import cache
from itertools import groupby

from tests.brute_force import geometry as g
from tests.brute_force.regions import keys_inside
from tests.brute_force.tables import (
    is_blank,
    parse_compact_time,
    decimal,
    group_by,
    integer,
    parse_local_time,
    mean,
    moment,
)

AS_OF = datetime(2021, 10, 29, 14)
GEOMETRY_TYPES = ("Point", "LineString", "Polygon")


def _area_key(manager, area):
    return f"{manager or ''}.{area or ''}"


def _row_key(row):
    return _area_key(row["areamanagerid"], row["areaid"])


@cache
def parking_area_row_layer(tables):
    seen, areas = Counter(), []
    for row in tables.entries("area_rows"):
        key = _row_key(row)
        geometry = g.read_wkt(row["areageometryastext"])
        if geometry and geometry["type"] == "GeometryCollection":
            geometry = {
                "type": "MultiPolygon",
                "coordinates": g.extract_geometries(geometry, "Polygon"),
            }
        if geometry:
            identifiers = [
                row["record_no"],
                f"{key}.{seen[key]}" if seen[key] else key,
                row["areaid"],
            ]
            areas.append(
                [
                    *identifiers,
                    row["startdatearea"],
                    row["enddatearea"],
                    *g.describe_geometry(geometry),
                ]
            )
        seen[key] += 1
    return areas


def parking_area_odata_layer(tables):
    fields = (
        "record_no",
        "AREAGEOMETRY_ID",
        "AreaId",
        "AreaManagerId",
        "AreaId",
        "StartDateArea",
        "EndDateArea",
    )
    for entry in tables.entries("area_entries"):
        yield *(entry[field] for field in fields), *g.describe_geometry(
            g.read_wkt(entry["AreaGeometryTxt"])
        )


def selling_point_layer(tables):
    for entry in tables.entries("selling_point_entries"):
        geometry = g.read_wkt(entry["SellingPointGeometryTxt"])
        points = (
            g.extract_geometries(geometry, "Point")
            if geometry and geometry["type"] in ("Point", "MultiPoint")
            else []
        )
        ids = [
            integer(entry[field])
            for field in ("SELLINGPOINTGEOMETRY_ID", "AreaManagerId", "SellingPointId")
        ]
        timestamps = [
            parse_local_time(entry[f"{prefix}DateSellingPoint"])
            for prefix in ("Start", "End")
        ]
        for ordinal, point in list(enumerate(points, 1)) or [(0, [None, None])]:
            dates = [timestamp and timestamp.date() for timestamp in timestamps]
            yield entry["record_no"], ordinal, *ids, *dates, entry[
                "SellingPointDesc"
            ], *point[:2]


def odata_feed_attributes(tables):
    for dataset in (
        "area_entries",
        "selling_point_entries",
        "regulation_entries",
        "fare_entries",
    ):
        for record_no, attributes in tables.xml(dataset).items():
            for ordinal, attribute in enumerate(attributes, 1):
                if not attribute[0].endswith("Gml"):
                    yield record_no, ordinal, dataset, *attribute


def wkt_to_geojson(tables):
    for row in tables.entries("area_rows"):
        wkt = row["areageometryastext"]
        if geometry := g.read_wkt(wkt):
            srid_match = re.match(r"\s*SRID\s*=\s*(\d+)", wkt.upper())
            yield row["record_no"], "ok", (
                int(srid_match[1]) if srid_match else 4326
            ), *g.describe_geometry(geometry)
        else:
            yield row["record_no"], "absent" if wkt is None else "unreadable", *[
                None
            ] * 8


def collection_homogenize(tables):
    for row in tables.entries("area_rows"):
        if geometry := g.read_wkt(row["areageometryastext"]):
            parts = [
                {"type": kind, "coordinates": coords}
                for kind in GEOMETRY_TYPES
                for coords in g.extract_geometries(geometry, kind)
            ]
            counts = Counter(part["type"] for part in parts)
            if len(parts) == 1:
                homogenized = parts[0]
            elif len(counts) == 1:
                homogenized = {
                    "type": "Multi" + parts[0]["type"],
                    "coordinates": [p["coordinates"] for p in parts],
                }
            else:
                homogenized = (
                    {**geometry, "geometries": parts}
                    if "geometries" in geometry
                    else geometry
                )
            yield row["record_no"], geometry["type"], homogenized["type"], *(
                counts[kind] for kind in GEOMETRY_TYPES
            ), homogenized


def parking_validity_periods(tables):
    for key, rows in group_by(tables.entries("area_rows"), _row_key).items():
        intervals = [
            (
                parse_local_time(row["startdatearea"]),
                parse_local_time(row["enddatearea"]) or datetime.max,
            )
            for row in rows
        ]
        periods = []
        for start, end in sorted(
            interval
            for interval in intervals
            if interval[0] and interval[0] < interval[1]
        ):
            if not periods or start > max(valid_to for _, valid_to in periods[-1]):
                periods.append([])
            periods[-1].append((start, end))
        for period in periods:
            max_overlap = max(
                sum(valid_from <= start < valid_to for valid_from, valid_to in period)
                for start, _ in period
            )
            end = max(valid_to for _, valid_to in period)
            yield key, period[0][0], None if end == datetime.max else end, len(
                period
            ), max_overlap


def is_valid_at(start, end, as_of=AS_OF):
    return (
        (parse_compact_time(start) or datetime.max)
        <= as_of
        < (parse_compact_time(end) or datetime.max)
    )


def parking_payment_attach(tables):
    area_counts = Counter(map(_row_key, tables.entries("area_rows")))
    payments = group_by(
        tables.csv("payment_csv"), lambda p: _area_key(p["AreaManagerId"], p["AreaId"])
    )
    for key in area_counts.keys() | payments.keys():
        current = [
            p
            for p in payments[key]
            if is_valid_at(p["StartDatePaymentMethod"], p["EndDatePaymentMethod"])
        ]
        methods = sorted(
            {
                p["PaymentMethod"].strip(" ").upper()
                for p in current
                if not is_blank(p["PaymentMethod"])
            }
        )
        yield key, area_counts[key], ",".join(methods) or None, any(
            p["PaymentAtExit"] == "1" for p in current
        )


def units_in_parking_areas(tables):
    points = {unit: g.to_lon_lat(point) for unit, point in tables.unit_points.items()}
    units_by_area = {
        (area[0], area[1]): {
            unit
            for rings in g.extract_geometries(area[-1], "Polygon")
            for unit in keys_inside(points, rings)
        }
        for area in parking_area_row_layer(tables)
        if area[5] in ("Polygon", "MultiPolygon")
    }
    n_areas = Counter(unit for units in units_by_area.values() for unit in units)
    return [
        (*area, len(units), sum(n_areas[unit] == 1 for unit in units))
        for area, units in units_by_area.items()
    ]


def parking_area_upsert_stream(tables):
    valid_entries = [
        entry
        for entry in tables.entries("area_entries")
        if None
        not in (
            entry["AreaManagerId"],
            entry["AreaId"],
            parse_local_time(entry["StartDateArea"]),
        )
        and g.read_wkt(entry["AreaGeometryTxt"])
    ]
    for key, entries in group_by(
        valid_entries, lambda e: _area_key(e["AreaManagerId"], e["AreaId"])
    ).items():
        latest = max(
            entries,
            key=lambda entry: (
                parse_local_time(entry["StartDateArea"]),
                entry["record_no"],
            ),
        )
        if (parse_local_time(latest["EndDateArea"]) or datetime.max) > datetime(
            2021, 11, 2
        ):
            start = parse_local_time(latest["StartDateArea"]).date()
            yield key, latest["record_no"], start, *g.describe_geometry(
                g.read_wkt(latest["AreaGeometryTxt"])
            )


def parking_fare_table(tables):
    def parse_date(text):
        parsed = moment(text, "0" * 8, "%Y%m%d")
        return parsed.date() if parsed and parsed.year != 2999 else None

    def parse_minute_of_day(text):
        hhmm = integer(text, 0, 2400)
        return (
            hhmm // 100 * 60 + hhmm % 100
            if hhmm is not None and hhmm % 100 < 60
            else None
        )

    latest = {
        integer(entry["PARKINGFARE_ID"]): entry
        for entry in tables.entries("fare_entries")
    }
    for fare_id, e in latest.items():
        if fare_id is not None:
            identifiers = [
                fare_id,
                integer(e["AreaManagerId"]),
                e["RegulationId"],
                e["DayTimeFrame"],
            ]
            dates = [
                parse_date(e[field])
                for field in (
                    "StartDateRegulation",
                    "EndDateRegulation",
                    "DateSpecialDay",
                )
            ]
            time_frame = [
                parse_minute_of_day(e["StartTimeTimeFrame"]),
                parse_minute_of_day(e["EndTimeTimeFrame"]),
            ]
            raw_durations = [
                e[f"{prefix}FarePart"]
                for prefix in ("StartDuration", "EndDuration", "StepSize")
            ]
            duration_minutes = [
                integer(text, -(2**31), 2**31 - 1) for text in raw_durations
            ]
            yield *identifiers, *dates, *time_frame, *duration_minutes, decimal(
                e["AmountFarePart"]
            )


def parking_tariffs_at(tables):
    hourly_rates, as_of = [], AS_OF.date()
    for (
        _,
        manager,
        regulation,
        day,
        valid_from,
        valid_to,
        _,
        start,
        end,
        start_duration,
        _,
        step,
        amount,
    ) in parking_fare_table(tables):
        if (
            None not in (start, end, step, amount)
            and day == "VRIJDAG"
            and (valid_from or as_of) <= as_of <= (valid_to or as_of)
        ):
            if start <= 840 < end and start_duration == 0 and step > 0:
                hourly_rates.append((manager, regulation, float(amount) * 60 / step))
    entries = tables.entries("regulation_entries")
    current = [
        entry
        for entry in entries
        if is_valid_at(entry["StartAreaRegulation"], entry["EndAreaRegulation"])
    ]
    for (manager, area), group in group_by(
        current, lambda e: (integer(e["AreaManagerId"]), e["AreaId"])
    ).items():
        if None not in (manager, area):
            regulations = {entry["RegulationId"] for entry in group} - {None}
            area_rates = [
                rate
                for rate_manager, regulation, rate in hourly_rates
                if rate_manager == manager and regulation in regulations
            ]
            yield manager, area, len(regulations), len(area_rates), max(
                area_rates, default=None
            )


def parking_garage_layer(tables):
    for r in tables.garage_reports("garage_file"):
        yield r.record_no, r.ordinal, r.id, r.name, r.type, r.state, r.time, *r.counts, *(
            r.point or [None, None]
        )


def _sign_status(report):
    return (
        None if report.counts[0] is None else "VRIJ" if report.counts[0] > 0 else "VOL"
    )


def garage_live_layer(tables):
    reports = tables.garage_reports("garage_file") + tables.garage_reports(
        "garage_feed"
    )
    for garage, group in group_by(
        (r for r in reports if r.id is not None and r.time), lambda r: r.id
    ).items():
        r = max(
            group, key=lambda report: (report.time, report.record_no, report.ordinal)
        )
        yield garage, r.name, r.time, r.state, *r.counts, _sign_status(r), *(
            r.point or [None, None]
        )


def garage_sign_changes_stream(tables):
    for garage, reports in group_by(
        filter(_sign_status, tables.polled_reports), lambda r: r.id
    ).items():
        status_runs = [
            list(run)
            for _, run in groupby(sorted(reports, key=lambda r: r.time), _sign_status)
        ]
        for run, next_run in zip(status_runs, [*status_runs[1:], None]):
            yield garage, run[0].time, next_run and next_run[0].time, _sign_status(
                run[0]
            ), len(run)


def reports_with_occupancy(tables):
    """Return `(report, occupancy)` pairs for valid reports, with occupancy clamped to [0, 1]."""
    valid_reports = (
        r
        for r in tables.polled_reports
        if r.state == "ok" and r.counts[0] is not None and (r.counts[2] or 0) > 0
    )
    return [
        (report, min(1.0, max(0.0, 1 - report.counts[0] / report.counts[2])))
        for report in valid_reports
    ]


def garage_occupancy_profile(tables):
    for key, group in group_by(
        reports_with_occupancy(tables), lambda pair: (pair[0].id, pair[0].time.hour)
    ).items():
        occupancies = [occupancy for _, occupancy in group]
        yield *key, len(group), mean(occupancies), max(occupancies), mean(
            [r.counts[0] <= 0 for r, _ in group]
        )


def layer_radius_search(tables):
    layers = {
        "bag.vbo": {
            unit: g.to_lon_lat(point) for unit, point in tables.unit_points.items()
        },
        "trees.elm": tables.elm_points,
        "trees.monumental": tables.monumental_points,
    }
    for garage, garage_point in tables.garages.items():
        for layer, points in layers.items():
            distances = (
                (point_id, g.haversine_distance(garage_point, point))
                for point_id, point in points.items()
            )
            yield from (
                (garage, layer, point_id, distance)
                for point_id, distance in distances
                if distance <= 150
            )


def nearest_garages(tables):
    for unit, point in tables.unit_points.items():
        lon_lat = g.to_lon_lat(point)
        ranking = sorted(
            (g.haversine_distance(lon_lat, garage_point), garage)
            for garage, garage_point in tables.garages.items()
        )
        yield from (
            (unit, rank, garage, distance)
            for rank, (distance, garage) in enumerate(ranking[:3], 1)
        )

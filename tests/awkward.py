"""A small set of source tables full of edge cases and data quality problems.

All data is synthetic, including names, locations, readings and the deliberately malformed records.
IDs are drawn from small ranges so that duplicates, conflicting rows, hot keys and orphaned foreign keys are common.
"""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mapstrata.sources.tables import SCHEMAS
from tests.brute_force.geometry import to_lon_lat
from tests.brute_force.regions import INTEGER_FIELDS, DECIMAL_FIELDS
from tests.shapefile_writer import build_shapefile_members, build_zip

X, Y = 120_000.0, 487_000.0
START = datetime(2021, 10, 29, tzinfo=UTC)
NAN = math.nan

EDGE_CASE_WKT = [
    "POINT EMPTY",
    "point z(+4.90 052.3 .5)",
    "POINT (5. -1E1)",
    "POINT(4.9)",
    "POINT (1 2 3 4)",
    "POINT (1 2, 3 4)",
    "POINT (1e999 2)",
    "POINT (1-2)",
    "srid=28992; MULTIPOINT (1 2, 3 4)",
    "MULTIPOINT((1 2),\n\t(3 4 5))",
    "MULTIPOINT (1 2)",
    "MULTIPOINT EMPTY",
    "LINESTRING (1 2, 3 4,)",
    "LINESTRING ()",
    "MULTILINESTRING ((1 2, 3 4), (5 6, 7 8))",
    "POLYGON (1 2, 3 4)",
    "POLYGON ((0 0, 1",
    "POLYGON ((0 0, 1 0, 1 1, 0 0)) see map",
    "POLYGON Z EMPTY",
    "MULTIPOLYGON EMPTY",
    "CIRCLE (1 2)",
    "GEOMETRYCOLLECTION EMPTY",
    "GEOMETRYCOLLECTION ()",
    "GEOMETRYCOLLECTION (#)",
    "GEOMETRYCOLLECTION (POINT (1 2)",
    "GEOMETRYCOLLECTION (POINT (1 2)))",
    "GEOMETRYCOLLECTION (POINT (1 2) POINT (3 4))",
    "GEOMETRYCOLLECTION (POINT (1 2)), GEOMETRYCOLLECTION (POINT (3 4))",
    "GEOMETRYCOLLECTION (POINT EMPTY, GEOMETRYCOLLECTION EMPTY, POLYGON EMPTY)",
    "GEOMETRYCOLLECTION (GEOMETRYCOLLECTION (GEOMETRYCOLLECTION (LINESTRING (1 2, 3 4))))",
    "GeometryCollection (MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0))), GEOMETRYCOLLECTION (POINT (1 2), POINT (1 2)))",
    " ",
    None,
]


def box(x, y, width, height):
    """Return a closed, clockwise rectangular ring, offset from the origin of the test area."""
    offsets = [(0, 0), (0, height), (width, height), (width, 0), (0, 0)]
    return [[X + x + dx, Y + y + dy] for dx, dy in offsets]


def place(x, y):
    """Convert an offset in the test area to longitude and latitude."""
    return [round(degrees, 7) for degrees in to_lon_lat((X + x, Y + y))]


def csv_record(*values):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def odata_entry(**attributes):
    children = "".join(
        (
            f'<d:{name} m:null="true" />'
            if value is None
            else f'<d:{name} m:type="T">{escape(str(value))}</d:{name}>'
        )
        for name, value in attributes.items()
    )
    namespaces = 'xmlns:d="urn:example:data" xmlns:m="urn:example:metadata"'
    content = f"<content><m:properties>{children}</m:properties></content>"
    return f"<entry {namespaces}><d:Outside>x</d:Outside>{content}</entry>"


def xml_row(**children):
    return (
        "<row>"
        + "".join(
            f"<{k}>{escape(v)}</{k}>" for k, v in children.items() if v is not None
        )
        + "</row>"
    )


def write_tables(folder, **tables):
    """Write lists of row dictionaries as Parquet source tables. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def make_source_records(**bodies):
    """Build source records from per-dataset lists of bodies or `(file_name, body)` tuples."""
    entries = [
        (dataset, entry)
        for dataset, dataset_entries in bodies.items()
        for entry in dataset_entries
    ]
    records = [
        (dataset, *(entry if isinstance(entry, tuple) else (dataset, entry)))
        for dataset, entry in entries
    ]
    return [
        {
            "record_no": record_no,
            "dataset": dataset,
            "file_name": file_name,
            "fetched_at": START,
            "body": body,
        }
        for record_no, (dataset, file_name, body) in enumerate(records, 1)
    ]


class EdgeCaseGenerator(random.Random):
    """Generate random source tables. The output is deterministic for a given seed."""

    def pick(self, *options):
        return self.choice(options)

    def link(self, max_id):
        """Return a foreign key up to `max_id`, just out of range, or null. About a third are the hot key 1."""
        return self.pick(
            1, 1, 1, None, *(self.randint(1, max_id + 1) for _ in range(6))
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def spot(self):
        return self.uniform(-50, 650), self.uniform(-50, 650)

    def footprint(self, footprint_id):
        x = footprint_id % 12 * 10
        y = footprint_id // 12 * 30
        ring = box(x, y, 10, self.pick(12, 12, 13 + self.random()))
        a, b, c, d, _ = ring
        star = [
            [
                a[0] + (9 + i % 2) * math.cos(i / 10),
                a[1] + (9 + i % 2) * math.sin(i / 10),
            ]
            for i in range(62)
        ]
        edge_cases = [
            None,
            [],
            [[]],
            [ring, None],
            [[a, b, [c[0]], a]],
            [[a, b, [NAN, c[1]], a]],
            [[a, b, None, a]],
            [ring[:-1]],
            [[a, b, a]],
            [[a]],
            [[a, b, b, c, d, a]],
            [[a, c, b, [d[0] + 1, d[1]], a]],
            [[a, b, c, [c[0] + 5, c[1]], c, d, a]],
            [ring, box(x + 2, y + 2, 3, 3)[::-1]],
            [ring, box(x + 8, y + 2, 5, 3)],
            [ring, [a, [a[0] + 4, a[1] + 2], [a[0] + 2, a[1] + 4], a]],
            [star + star[:1]],
            [star[:20] + star[40:19:-1] + star[41:]],
        ]
        return (
            edge_cases[footprint_id - 1]
            if footprint_id <= len(edge_cases)
            else [[[*vertex, 0.0] for vertex in ring]]
        )

    def register(self):
        def random_point():
            x, y = self.pick(
                self.spot(),
                self.spot(),
                (self.randint(0, 120), self.randint(0, 40)),
                (200, 200),
            )
            x, y = self.pick(
                *[(X + x, Y + y)] * 12,
                (None, Y),
                (X, NAN),
                (X + 90_000, Y - 70_000 + y),
            )
            return self.pick(*[{"x": x, "y": y, "z": 0.0}] * 12, None)

        buildings = [
            {
                "identificatie": building_id,
                "pandstatus": self.pick("in use", "In use", None),
                "bouwjaar": self.pick(1900 + building_id, 1950, 1005, 9999, None),
                "geovlak": self.footprint(building_id),
            }
            for building_id in [*range(1, 61), *range(15, 30)]
        ]
        overlapping = [
            {
                "identificatie": 100 + n,
                "geovlak": [box(0, 90, -5 - n % 2, -5 - n // 30)],
            }
            for n in range(40)
        ]
        address_objects = [
            {
                "identificatie": object_id,
                "objecttype": self.pick(
                    *["verblijfsobject"] * 6, "ligplaats", "standplaats"
                ),
                "status": self.pick("in use", "planned", None),
                "oppervlakte": self.pick(
                    self.randint(20, 200), self.randint(20, 3000), 1, 999999, None
                ),
                "hoofdadres": self.link(80),
                "geopunt": random_point(),
                "geovlak": self.footprint(object_id % 40 + 1),
            }
            for object_id in [*range(1, 201), *range(1, 40)]
        ]
        addresses = [
            {
                "identificatie": address_id,
                "huisnummer": self.pick(1, 12, 12, address_id, None),
                "huisletter": self.pick(None, None, "a", "A", ""),
                "huisnummertoevoeging": self.pick(None, None, "2", "III", ""),
                "postcode": self.pick(
                    *["1000AA", "1000AB", f"20{address_id:02}CD"] * 2,
                    "1000aa",
                    "1000 AA",
                    "10",
                    "",
                    " ",
                    None,
                ),
                "gerelateerdeopenbareruimte": self.link(12),
            }
            for address_id in [*range(1, 81), *range(1, 20)]
        ]
        names = [
            "Kade",
            "kade ",
            "Émilestraat",
            "Emilestraat",
            "'t Hof",
            "A",
            "",
            None,
            "Lange Nieuwe Voorbeeldstraat",
        ]
        streets = [
            {
                "identificatie": n,
                "openbareruimtenaam": self.choice(names),
                "gerelateerdewoonplaats": self.link(4),
            }
            for n in [*range(1, 13), *range(1, 8), 1]
        ]
        towns = [(1, "Stad"), (1, "Dorp"), (2, "STAD "), (3, None), (4, "Ĳdorp")]
        usages = ["woonfunctie"] * 4 + ["winkelfunctie", "Winkelfunctie", None]
        tables = {
            "buildings": buildings + overlapping,
            "address_objects": address_objects,
            "addresses": addresses,
            "streets": streets,
            "towns": [
                {"identificatie": town_id, "woonplaatsnaam": name}
                for town_id, name in towns
            ],
            "unit_buildings": [
                {
                    "identificatie": self.randint(1, 210),
                    "gerelateerdpand": self.link(60),
                }
                for _ in range(300)
            ],
            "unit_usages": [
                {
                    "identificatie": self.randint(1, 210),
                    "gebruiksdoel": self.choice(usages),
                }
                for _ in range(350)
            ],
        }
        return {name: self.with_repeats(rows) for name, rows in tables.items()}

    def region(self, dataset, rings):
        fields = {
            "gm_code": self.pick("GM1", "GM1", "GM2", " GM2", "", None),
            "gm_naam": self.pick("Stad", "Stad", "Súdwest", "", " ", None),
            "water": self.pick("NEE", "NEE", "NEE", "JA", None),
            **{
                name: self.pick(*[self.randint(0, 60)] * 20, -99999999, None)
                for name in INTEGER_FIELDS
            },
            **{name: self.pick(2.5, -1.0, None) for name in DECIMAL_FIELDS},
        }
        if dataset != "gemeente":
            fields["wk_code"] = self.pick("WK1", "WK1", "WK1", "WK2", "WK2", " ", None)
        if dataset == "wijk":
            fields["wk_naam"] = self.pick("Oost", "", None)
        if dataset == "buurt":
            fields["bu_code"] = self.pick(*[f"BU{self.randint(1, 9)}"] * 4, "", None)
            fields["bu_naam"] = self.pick("Dijk", "Café €", " ", "", None)
        name_fields = {
            "provincies": {"provincien": self.pick("Noord-Éland", None)},
            "landsgrens": {"landsnaam": "Land"},
        }
        return {"dataset": dataset, **name_fields.get(dataset, fields), "rings": rings}

    def edition(self, shift):
        squares = [
            [box(x + shift, y - shift, 200, 200)]
            for x in (0, 200, 400)
            for y in (0, 200, 400)
        ]
        lake, island, pond = (
            box(xy + shift, xy - shift, size, size)
            for xy, size in ((230, 120), (250, 60), (270, 9))
        )
        squares[4] = [pond[::-1], lake[::-1], *squares[4], island]
        squares[0].append(box(90_000 - 300, -70_000 - 300, 900, 1500))
        wavy_ring = [
            [
                X + 300 + (170 + 9 * math.sin(i)) * math.sin(i / 48),
                Y + 300 + 170 * math.cos(i / 48),
            ]
            for i in range(301)
        ]
        overlapping = [
            [box(150, 150, 100, 300)],
            [box(0, 0, 100, 200)[:-1]],
            [wavy_ring + wavy_ring[:1]],
            [box(-9e3, -9e3, 9050, 9050)],
        ]
        shapes = {
            "buurt": [*squares, squares[1], *overlapping, None],
            "wijk": [*squares[:5], None],
            "gemeente": [*squares, squares[0], None],
            "provincies": squares[:2],
            "landsgrens": [[box(0, 0, 600, 600)]],
        }
        return {
            dataset: [self.region(dataset, rings) for rings in polygons]
            for dataset, polygons in shapes.items()
        }

    def regions(self):
        records = [record for rows in self.edition(0).values() for record in rows]
        records += [
            self.region("buurt", rings) for rings in ([], [[]], [[[X, None]]])
        ] + [self.region("other", None)]
        archives = []
        for dataset, rows in self.edition(35).items():
            fields = [
                name if dataset[0] in "pl" else name.upper()
                for name in rows[0]
                if name not in ("dataset", "rings")
            ]
            members = build_shapefile_members(
                [*fields, "gid"], [{**rows[0], "deleted": True}, *rows]
            )
            utf8_zip = build_zip(
                build_shapefile_members(fields, rows[::-1][:4], "utf-8"),
                lambda ext: f"folder/MAP.{ext.upper()}",
            )
            archives += [
                (dataset, content)
                for content in (build_zip(members), utf8_zip, build_zip(members)[:-30])
            ]
        invalid_zips = [
            b"",
            build_zip({"shp": members["shp"], "dbf": members["dbf"]}),
            build_zip({**members, "shp": members["shp"][:-8]}),
            build_zip({**members, "dbf": members["dbf"][:-9]}),
            build_zip(build_shapefile_members(["BU_CODE"], [], shape_type=1)),
        ]
        archives += [
            ("buurt", content)
            for content in [
                *invalid_zips,
                build_zip(build_shapefile_members(["BU_CODE"], [])),
            ]
        ]
        return {
            "region_shapes": [
                {"record_no": n, **record}
                for n, record in enumerate(self.sample(records, len(records)))
            ],
            "region_archives": [
                {
                    "archive_no": n,
                    "dataset": dataset,
                    "file_name": f"{n}.zip",
                    "content": content,
                }
                for n, (dataset, content) in enumerate(archives, 1)
            ],
        }

    def roads(self):
        def make_line(*offsets):
            return [place(*offset) for offset in offsets][:: self.pick(1, -1)]

        grid = [(x * 97 + 3, y * 101 + 7) for x in range(6) for y in range(6)]
        edges = [
            (x, y, dx, dy)
            for x, y in grid
            for dx, dy in ((97, 0), (0, 101))
            if self.random() < 0.7
        ]
        lines = [
            [
                make_line(
                    (x, y),
                    (x + dx / 2 + self.random(), y + dy / 2 + 4),
                    (x + dx, y + dy),
                )
            ]
            for x, y, dx, dy in edges
        ]
        lines += [
            lines[0],
            [make_line((3, 7), (-30, -40)), make_line((5000, 5000), (5030, 5000))],
            [make_line((5030, 5000), (5300, 5000), (5300, 5000), (5300, 5400))],
            [make_line((-12_000, -11_000), (9000, 9500))],
            [make_line((700, 700), (750, 720), (720, 760), (700, 700))],
            [],
        ]
        geometries = [
            json.dumps({"type": "MultiLineString", "coordinates": coordinates})
            for coordinates in lines
        ]
        geometries += [
            json.dumps(
                {"coordinates": make_line((3, 7), (-20, 90)), "type": "LineString"},
                indent=1,
            ),
            '{"type":"Point","coordinates":[4.9,52.4]}',
            '{"type":"LineString","coordinates":[[4.9,52.4],[4.9]]}',
            '{"type":"LineString"}',
            geometries[0][:-9],
            geometries[0] + " junk",
            None,
        ]
        names = ["Kade"] * 6 + [
            " KADE",
            "Kaed",
            "emilestr",
            "Émilstraat",
            "t hof",
            "",
            " ",
            None,
            "Lange Niewe Vorbeeldstraat",
        ]
        segments = [(self.choice(names), geojson) for geojson in geometries]
        ring_road = [(900, 0), (990, 10), (950, 80), (900, 0)]
        chains = {
            "Ring": ring_road,
            "Lus": [(900, -50), *ring_road],
            "Lint": [(0, -60 - 20 * n) for n in range(70)],
        }
        for name, offsets in chains.items():
            linestrings = [
                {"type": "LineString", "coordinates": make_line(*pair)}
                for pair in zip(offsets, offsets[1:])
            ]
            segments += [(name, json.dumps(linestring)) for linestring in linestrings]
        return [
            {
                "wvk_id": segment_id,
                "stt_naam": name,
                "gme_id": self.pick(363, None),
                "wpsnaam": self.pick("STAD", "STAD", "DORP", " ", None),
                "beginkm": self.pick(0.0, 1.25, 1.7, -0.13, NAN, None),
                "eindkm": self.pick(0.35, 1.5, 1.7, None),
                "wegnummer": self.pick("010", "", None),
                "geom": geojson,
            }
            for segment_id, (name, geojson) in enumerate(
                self.sample(segments, len(segments)), 1
            )
        ]

    def readings(self):
        def random_measurement(typical):
            return self.pick(
                *[round(self.uniform(0.2, 2) * typical, 2)] * 12,
                0.0,
                -1.0,
                NAN,
                math.inf,
                -math.inf,
                None,
            )

        locations = [place(*self.spot()) for _ in range(9)]
        readings = []
        for reading_no in range(1, 501):
            event_time = START + timedelta(
                minutes=self.randrange(0, 4000, 10),
                milliseconds=self.pick(0, 0, 0, 250),
            )
            lon, lat = self.pick(
                *locations, *locations, [0.0, 0.0], [NAN, 52.4], [4.9, None]
            )
            reading = {
                "reading_no": reading_no,
                "sensor_id": self.link(6),
                "srv_ts": self.pick(*[event_time] * 15, None),
                "fetched_at": event_time
                + timedelta(minutes=self.pick(1, 1, 10, 11, 2000)),
                "rssi": self.pick(-50, None),
                **{
                    name: random_measurement(40)
                    for name in ("temp", "pm10", "pm25", "no2", "humidity")
                },
            }
            readings.append(reading | {"lon": lon, "lat": lat})
        return self.with_repeats(readings)

    def wkt(self):
        def make_polygon(x, y, size):
            rings = [
                box(x, y, size, size),
                box(x + size / 4, y + size / 4, size / 2, size / 2),
            ][: self.pick(1, 2)]
            ring_texts = (
                ", ".join("{} {}".format(*place(p[0] - X, p[1] - Y)) for p in ring)
                for ring in rings
            )
            return "(" + ", ".join(f"({text})" for text in ring_texts) + ")"

        (x, y), size = self.spot(), self.pick(40, 90, 200)
        first = make_polygon(x, y, size)
        second = make_polygon(x + 20, y + 20, size)
        return self.pick(
            f"POLYGON {first}",
            f"MULTIPOLYGON ({first}, {second})",
            f"GEOMETRYCOLLECTION (POINT (1 2), POLYGON {first})",
        )

    def parking_records(self):
        def random_iso_time():
            day = self.pick(
                *(f"2021-{month:02}-01" for month in range(1, 13)),
                "2021-11-02",
                "2021-02-30",
            )
            return self.pick(
                *[day + "T00:00:00"] * 6, f" {day}T00:00:00", day, "", None, None
            )

        def random_compact_time():
            return self.pick(
                "20190101000000",
                "20211029140000",
                "20211029140001",
                "29991231235959",
                "20210230000000",
                "",
                None,
            )

        def random_area_key():
            return self.pick("7", "7", "7", "07", "x", "", None), self.pick(
                "A", "A", "A.1", "B & C", "007", "", None
            )

        geometries = [*EDGE_CASE_WKT, *(self.wkt() for _ in range(20))]
        records = {
            dataset: []
            for dataset in (
                "area_rows",
                "area_entries",
                "selling_point_entries",
                "regulation_entries",
                "payment_csv",
            )
        }
        for geometry_id, wkt in enumerate(geometries):
            (manager_id, area_id), extra = random_area_key(), self.pick(
                None, " Zone\n1 "
            )
            period = {
                "startdatearea": random_iso_time(),
                "enddatearea": random_iso_time(),
            }
            row = xml_row(
                areamanagerid=manager_id,
                areaid=area_id,
                **period,
                areageometryastext=wkt,
                unlisted=extra,
            )
            records["area_rows"].append(row)
            area_key = {"AreaManagerId": manager_id, "AreaId": area_id}
            period = {
                "EndDateArea": random_iso_time(),
                "StartDateArea": random_iso_time(),
            }
            shape = {"AreaGeometryTxt": wkt, "AreaGeometryGml": "<Point/>"}
            records["area_entries"].append(
                odata_entry(
                    AREAGEOMETRY_ID=geometry_id,
                    **area_key,
                    **period,
                    **shape,
                    New=extra,
                )
            )
            meter = {
                "SellingPointGeometryTxt": wkt,
                "StartDateSellingPoint": random_iso_time(),
                "SellingPointDesc": area_id,
            }
            records["selling_point_entries"].append(
                odata_entry(SELLINGPOINTGEOMETRY_ID=geometry_id, **area_key, **meter)
            )
            period = {
                "StartAreaRegulation": self.pick(
                    "20190101000000", random_compact_time()
                ),
                "EndAreaRegulation": random_compact_time(),
            }
            regulation_id = self.pick("R1", "R2", "R3", None)
            records["regulation_entries"].append(
                odata_entry(**area_key, **period, RegulationId=regulation_id)
            )
            method = self.pick("pin", " PIN ", "Cash", " ", None)
            records["payment_csv"].append(
                csv_record(
                    *random_area_key(),
                    random_compact_time(),
                    method,
                    self.pick(0, 1, " 1"),
                    0,
                    random_compact_time(),
                )
            )
        records["fare_entries"] = [
            odata_entry(
                PARKINGFARE_ID=self.pick(*[self.randint(1, 90)] * 9, "x", None),
                AreaManagerId=self.pick(7, 7, " 07", None),
                RegulationId=self.pick("R1", "R2", ""),
                StartDateRegulation=self.pick(
                    0, 20190101, 20211029, 20211030, 20200230
                ),
                EndDateRegulation=self.pick(0, 29991231, 20211029, 20211028),
                StartDurationFarePart=self.pick(0, 0, 0, 120),
                EndDurationFarePart=self.pick(120, 999999, 2**40),
                AmountFarePart=self.pick(
                    "2.5", "0.078333335", "1e-1", "0", "1,5", None
                ),
                StepSizeFarePart=self.pick(1, 20, 60, 0),
                StartTimeTimeFrame=self.pick(0, 830, 1400, 1401, 875),
                EndTimeTimeFrame=self.pick(1400, 1800, 2400, 2400, 2401),
                DayTimeFrame=self.pick(
                    "VRIJDAG", "VRIJDAG", "VRIJDAG", "ZATERDAG", "FEESTDAG"
                ),
                DateSpecialDay=self.pick(None, None, 20220418),
            )
            for _ in range(120)
        ]
        return records

    def garage_document(self):
        def random_feature():
            garage_id = self.pick(1, 1, self.randint(1, 9))
            published_at = START + timedelta(
                minutes=self.pick(self.randrange(0, 5500, 20), self.randrange(0, 130))
            )
            properties = {
                "Name": self.pick(f'P{garage_id} "Café"', None),
                "PubDate": self.pick(
                    *[f"{published_at:%Y-%m-%dT%H:%M:%S}.000Z"] * 9, "2021-10-29", ""
                ),
                "State": self.pick("ok", "ok", "ok", "error"),
                "FreeSpaceShort": self.pick(
                    0, "0", -3, 12, "40", " 41 ", 500, "full", "", 1.5, None
                ),
                "ShortCapacity": self.pick(100, "100", "100", 0),
            }
            point = {
                "type": "Point",
                "coordinates": self.pick(place(*self.spot()), place(100, 100) + [3.0]),
            }
            geometry = self.pick(
                *[point] * 6,
                None,
                "here",
                {"type": "LineString", "coordinates": [[1, 2], [3, 4]]},
            )
            complete_feature = {
                "id": f"G{garage_id}",
                "geometry": geometry,
                "properties": properties,
            }
            return self.pick(
                *[complete_feature] * 20,
                {"properties": properties},
                {"id": "G1"},
                None,
                7,
            )

        return json.dumps(
            {"features": [random_feature() for _ in range(self.randint(0, 4))]},
            indent=self.pick(None, 2),
        )

    def csv_records(self):
        def random_int():
            return self.pick(12, 12, " 12 ", "+7", "12 cm", "12,5", "12.0", 2**63, None)

        def random_date():
            return self.pick(
                1950,
                1950,
                "1950-06-01",
                " 1990 ",
                "1400",
                "2021-02-30",
                "ca. 1900",
                "1950-6-1",
                None,
            )

        def random_decimal():
            return self.pick(
                "11.65", "-0.123456785", "1e3", "1e12", "1e-400", "nan", ".5", None
            )

        offsets = [(self.uniform(0, 130), self.uniform(0, 130)) for _ in range(70)]
        offsets += [
            (300 + self.random() * 3, 300 + self.random() * 3) for _ in range(25)
        ] + [(316, 301), (301, 286.5)]
        elm_points = [
            self.pick(*[place(*offset)] * 12, ["4,9", 52.3], [4.9, None])
            for offset in offsets
        ]
        tree_wkts = [
            *EDGE_CASE_WKT[:9],
            *("POINT({} {})".format(*place(x + 2, y + 1)) for x, y in offsets[::4]),
        ]
        notes = ['said "old", twice', "line one\r\nline two\n", "#1 \\", None]
        times = [
            "2021-10-31 04:23:10.121+01",
            "2021-10-31 04:23:10.121-05",
            "2021-10-31 04:23:10",
            None,
        ]
        sensor_ids = [1, 1, 2, " 3", 2**64 - 1, 2**64, -1, None]
        postcodes = [
            "1000AA",
            "1000 aa",
            "1000-ZZ",
            "NL-1000AB",
            "10",
            "9999ZZ",
            " ",
            None,
        ]
        return {
            "elm_csv": [
                csv_record(
                    "007",
                    "ja",
                    None,
                    self.choice(notes),
                    random_date(),
                    random_int(),
                    random_int(),
                    "gras",
                    " ",
                    None,
                    "West",
                    *point,
                )
                for point in elm_points
            ],
            "monumental_csv": [
                csv_record(
                    "M1",
                    "Iep",
                    None,
                    random_date(),
                    random_int(),
                    random_int(),
                    "a, b",
                    self.choice(notes),
                    "V-1",
                    "01",
                    None,
                    wkt,
                )
                for wkt in tree_wkts
            ],
            "sensor_csv": [
                csv_record(
                    sensor_id,
                    self.choice(notes),
                    self.choice(times),
                    random_int(),
                    *(random_decimal() for _ in range(7)),
                )
                for sensor_id in sensor_ids * 2
            ],
            "address_csv": [
                csv_record("K", code, number)
                for code in postcodes
                for number in ("12", "12-A", "1 2", None)
            ],
        }

    def source_records(self):
        bodies = self.parking_records() | self.csv_records()
        bodies["garage_file"] = [self.garage_document() for _ in range(15)]
        bodies["garage_feed"] = [self.garage_document() for _ in range(200)]
        for dataset, rows in bodies.items():
            malformed = [
                None,
                "",
                rows[0][: len(rows[0]) // 2],
                rows[1] + ",junk",
                "<other/>",
                "{}",
                "[1]",
                'a,"b',
            ]
            bodies[dataset] = self.with_repeats(rows + malformed)
        elm_fields = [
            {"name": "soort", "type": "rdfs:label", "lang": "@nl"},
            {
                "name": "hoogte",
                "type": "xsd:integer",
                "unit": "ex:metre",
                "description": "Height",
            },
            {"name": "plantjaar", "type": "xsd:date"},
            {"name": "absent", "type": "xsd:long"},
        ]
        sensor_types = {
            "ID": "xsd:unsignedLong",
            "srv_ts": "xsd:dateTime",
            "pm25": "xsd:decimal",
            "no2a": None,
        }
        specs = [
            (
                "bag.base",
                {
                    "category": "administrative",
                    "licence": "open-1",
                    "data_sources": ["a", "b"],
                },
            ),
            ("bag.pand", {"title": "Outdated"}),
            (
                "bag.pand",
                {
                    "title": "It's ${built}",
                    "rdf_type": "reg:Pand",
                    "context": {"id": {"@id": "reg:id"}},
                },
            ),
            ("bag.pc6", {"licence": None, "data_sources": ["c"], "fields": []}),
            ("baggage", {"webservice_url": " ", "update_rate": "60"}),
            ("nwb", {"rdf_type": "ex:Road", "update_rate": "often"}),
            ("trees.elm", {"title": "Elms", "fields": elm_fields}),
            (
                "airq",
                {
                    "webservice_url": "u",
                    "update_rate": 60,
                    "fields": [{"name": n, "type": t} for n, t in sensor_types.items()],
                },
            ),
        ]
        documents = [(f"{layer}.json", json.dumps(spec)) for layer, spec in specs]
        return make_source_records(
            **bodies,
            layer_spec=[*documents, ("nwb.json", '{"title": "Cut'), ("cbs.json", None)],
        )

    def tables(self):
        feeds = {
            "road_segments": self.roads(),
            "sensor_readings": self.readings(),
            "source_records": self.source_records(),
        }
        return self.register() | self.regions() | feeds

"""Expected rows for the jobs that span several layers."""

from tests.brute_force import environment, parking, regions, register, roads
from tests.brute_force.tables import (
    is_blank,
    day,
    decimal,
    integer,
    parse_json_object,
    offset_time,
)

ROAD_ATTRIBUTES = """wegvak_id straatnaam gemeente_id begin_km eind_km rijrichting wegnummer wegdeel_letter
    hecto_letter baan_subsoort""".split()
ELM_ATTRIBUTES = """objectnummer monumentaal leeftijd soort plantjaar stamdiameter hoogte beplantingssituatie locatie
    eigenaar stadsdeel""".split()
PARSERS_BY_TYPE = {
    "xsd:integer": integer,
    "xsd:long": integer,
    "xsd:unsignedLong": environment.unsigned,
    "xsd:decimal": decimal,
    "xsd:date": day,
    "xsd:dateTime": offset_time,
}


def layer_catalog(tables):
    for layer, spec in tables.specs.items():
        rate = integer(str(spec.get("update_rate")), -(2**31), 2**31 - 1)
        metadata = [
            spec.get(key)
            for key in ("title", "category", "subcategory", "rdf_type", "licence")
        ]
        feed = [
            len(spec.get("data_sources") or []),
            rate,
            not is_blank(spec.get("webservice_url")) and (rate or 0) > 0,
        ]
        for ordinal, field in list(enumerate(spec.get("fields") or [], 1)) or [(0, {})]:
            yield layer, ordinal, *metadata, *feed, *(
                field.get(key) for key in ("name", "type", "unit", "lang")
            )


def layer_field_validation(tables):
    for layer, dataset in (
        ("airq", "sensor_csv"),
        ("trees.elm", "elm_csv"),
        ("trees.monumental", "monumental_csv"),
    ):
        records = [
            {name.lower(): value for name, value in record.items()}
            for record in tables.csv(dataset)
        ]
        for field in tables.specs.get(layer, {}).get("fields", []):
            name, parse = field["name"].lower(), PARSERS_BY_TYPE.get(
                field.get("type"), str
            )
            values = [
                record.get({"pm25": "pm2.5", "no2a": "no2"}.get(name, name))
                for record in records
            ]
            failures = [
                value for value in values if value is not None and parse(value) is None
            ]
            counts = [
                len(values) - values.count(None) - len(failures),
                values.count(None),
                len(failures),
            ]
            yield layer, field["name"], field.get("type"), *counts, (
                failures[0] if failures else None
            )


def building_attributes(tables):
    """Return an `(attributes, geometry)` pair for each building."""
    return [
        (dict(zip(("id", "status", "bouwjaar"), row)), row[-1])
        for row in register.building_layer(tables)
    ]


def road_attributes(tables):
    """Return an `(attributes, geometry)` pair for each road segment."""
    return [
        (dict(zip(ROAD_ATTRIBUTES, row[2:])), row[-1])
        for row in roads.road_segment_layer(tables)
    ]


def cross_layer_attributes(tables):
    layers = {
        "bag.pand": [record for record, _ in building_attributes(tables)],
        "nwb": [record for record, _ in road_attributes(tables)],
        "trees.elm": [
            dict(zip(ELM_ATTRIBUTES, row[2:]))
            for row in environment.elm_tree_layer(tables)
        ],
    }
    for layer, records in layers.items():
        for attribute in records[0] if records else []:
            non_null_values = [
                record[attribute] for record in records if record[attribute] is not None
            ]
            yield layer, attribute, len(records), len(non_null_values), len(
                set(non_null_values)
            )


def file_import_run(tables):
    def count_archives(datasets):
        archives = [
            archive for archive in tables.archives if archive.dataset in datasets
        ]
        return len(archives), sum(archive.shapefile is None for archive in archives)

    def count_records(dataset, reader):
        return len(tables.records(dataset)), len(tables.records(dataset)) - len(
            reader(dataset)
        )

    def read_valid_json_records(dataset):
        return [
            record
            for record in tables.records(dataset)
            if parse_json_object(record.body) is not None
        ]

    layers = {
        "admr": (count_archives(regions.LEVELS), regions.admin_regions_layer),
        "cbs": (count_archives(regions.CODE_FIELDS), regions.region_statistics_layer),
        "parking.areas": (
            count_records("area_rows", tables.xml),
            parking.parking_area_row_layer,
        ),
        "parking.garage": (
            count_records("garage_file", read_valid_json_records),
            parking.parking_garage_layer,
        ),
        "airq": (
            count_records("sensor_csv", tables.csv),
            environment.air_quality_layer,
        ),
        "trees.elm": (count_records("elm_csv", tables.csv), environment.elm_tree_layer),
        "trees.monumental": (
            count_records("monumental_csv", tables.csv),
            environment.monumental_tree_layer,
        ),
    }
    for layer, (input_counts, job) in layers.items():
        yield layer, tables.specs.get(layer, {}).get("title"), *input_counts, len(
            list(job(tables))
        )


def layer_inventory(tables):
    layers = {
        "bag.pand": (register.building_layer, 0),
        "bag.ligplaats": (register.berth_layer, 0),
        "bag.standplaats": (register.pitch_layer, 0),
        "nwb": (roads.road_segment_layer, 0),
        "admr": (regions.admin_regions_layer, 2),
        "parking.areas": (parking.parking_area_row_layer, 1),
        "parking.garage": (parking.parking_garage_layer, 2),
        "airq": (environment.air_quality_layer, 1),
        "trees.elm": (environment.elm_tree_layer, 2),
        "trees.monumental": (environment.monumental_tree_layer, 2),
    }
    objects = {
        layer: [(row[id_index], row[-1]) for row in job(tables)]
        for layer, (job, id_index) in layers.items()
    }
    objects["cbs"] = [(row[2], None) for row in regions.region_statistics_layer(tables)]
    objects["bag.vbo"] = [
        (unit.id, unit.lon) for unit in tables.by_sql("address_unit_layer")
    ]
    for layer in ("bag.pc4", "bag.pc5", "bag.pc6"):
        objects[layer] = [
            (row.id, row.lon)
            for row in tables.by_sql("postcode_centroid_layers")
            if row.layer == layer
        ]
    for layer, rows in objects.items():
        yield layer, len(rows), sum(location is None for _, location in rows), len(
            {key for key, _ in rows} - {None}
        )

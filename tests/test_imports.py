"""Tests for importers and import runs: error handling, metadata, side effects and the CLI."""

import json
import logging
import shutil
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mapstrata.cli import main
from mapstrata.config import CONFIG_ENV_VAR, Config
from mapstrata.plans import (
    catalog,
    footprints,
    parking_areas,
    publishing,
    region_checks,
    regions,
    register,
    register_checks,
    roads,
    runs,
    trees,
)
from mapstrata.sinks.layers import (
    create_layer,
    list_layers,
    get_layer_table,
    read_layer,
    read_spec,
    get_rejects_table,
)
from mapstrata.sources.datasets import CSV_FIELDS
from mapstrata.sources.inputs import Inputs
from mapstrata.sources.tables import InputError
from mapstrata.specs import LayerSpec
from mapstrata.streaming.feeds import FeedJob
from tests.awkward import (
    csv_record,
    make_source_records,
    odata_entry,
    write_tables,
    xml_row,
)
from tests.brute_force import catalog as expected_catalog
from tests.brute_force import parking as expected_parking
from tests.brute_force import register as expected_register
from tests.compare import assert_rows, collect_rows
from tests.shapefile_writer import build_shapefile_members, build_zip


@pytest.mark.parametrize(
    "fault", ["missing", "no table", "lacks a column", "wrong type"]
)
def test_invalid_input_preserves_existing_layer(spark, awkward, store, tmp_path, fault):
    n_loaded = register.building_layer(spark, awkward.folder, store).count()
    buildings = pq.read_table(f"{awkward.folder}/buildings.parquet").drop_columns(
        "bouwjaar"
    )
    if fault == "wrong type":
        buildings = buildings.append_column("bouwjaar", buildings["pandstatus"])
    if fault == "no table":
        (tmp_path / "buildings.parquet").write_text("a download that went wrong")
    elif fault != "missing":
        pq.write_table(buildings, tmp_path / "buildings.parquet")
    with pytest.raises(InputError, match="buildings"):
        register.building_layer(spark, tmp_path, store)
    assert read_layer(store, "bag.pand").count() == n_loaded


def test_reloading_layer_preserves_stored_spec(spark, awkward, store):
    create_layer(store, LayerSpec("bag.pand", title="Buildings"))
    register.building_layer(spark, awkward.folder, store)
    assert read_spec(store, "bag.pand") == LayerSpec(
        "bag.pand", title="Buildings", omit_nulls=True
    )


def test_load_logs_object_count(spark, awkward, store, caplog):
    with caplog.at_level(logging.INFO, "mapstrata"):
        n_loaded = register.berth_layer(spark, awkward.folder, store).count()
    assert f"Loaded {n_loaded} objects into layer bag.ligplaats" in caplog.messages


def test_rows_without_geometry_consume_key_suffix_and_are_rejected(
    spark, store, tmp_path
):
    # Synthetic records, two of which are intentionally malformed.
    shapes = [
        ("A", "POINT (1 2)"),
        ("A", "POINT (1"),
        ("A", "POINT (3 4)"),
        ("A.1", "POINT (5 6)"),
    ]
    rows = [
        xml_row(areamanagerid="7", areaid=area, areageometryastext=wkt, extra="x")
        for area, wkt in shapes
    ]
    folder = write_tables(
        tmp_path, source_records=make_source_records(area_rows=[*rows, "<row>"])
    )
    parking_areas.parking_area_row_layer(spark, folder, store, layer="zones")
    assert_rows(
        read_layer(store, "zones").selectExpr("object_id", "map_keys(data)"),
        [
            (f"zones:{key}", ["areamanagerid", "areaid", "extra"])
            for key in ("7.A", "7.A.2", "7.A.1")
        ],
    )
    rejects_df = get_rejects_table(store, "zones").read()
    assert_rows(
        rejects_df.select("record_no", "problem"),
        [(2, "no geometry"), (5, "unreadable")],
    )


def test_odata_areas_keep_all_attributes_except_id_and_geometry(spark, store, tmp_path):
    entry = odata_entry(
        AREAGEOMETRY_ID=1,
        AreaId="A",
        End=None,
        AreaGeometryTxt="POINT (1 2)",
        AreaGeometryGml="<p/>",
    )
    folder = write_tables(
        tmp_path, source_records=make_source_records(area_entries=[entry])
    )
    parking_areas.parking_area_odata_layer(spark, folder, store)
    assert read_layer(store, "parking.areas").first().data == {
        "AreaId": "A",
        "End": None,
    }


def test_field_units_and_descriptions_persist_in_layer_metadata(spark, awkward, store):
    trees.elm_tree_layer(spark, awkward.folder, store)
    height_field = read_layer(store, "trees.elm").schema["data"].dataType["hoogte"]
    assert height_field.metadata == {
        "type": "xsd:integer",
        "description": "Height",
        "unit": "ex:metre",
    }
    assert read_spec(store, "trees.elm").field("HOOGTE").unit == "ex:metre"


def test_statistics_reference_regions_and_omit_id_title_and_geometry(
    spark, sample, store
):
    boundaries_df, statistics_df = (
        importer.run(spark, sample.folder, store)
        for importer in (regions.REGIONS_IMPORTER, regions.STATISTICS_IMPORTER)
    )
    assert not {"id", "title", "geometry"} & set(statistics_df.columns)
    assert {
        row.object_id
        for row in statistics_df.join(boundaries_df, "object_id", "left_anti").collect()
    } <= {"admr:nl."}
    unreadable = [
        [archive.archive_no] for archive in sample.archives if archive.shapefile is None
    ]
    assert_rows(
        get_rejects_table(store, "admr").read().select("archive_no"), unreadable
    )


def test_full_census_edition_keeps_additional_measures(spark, store, tmp_path):
    record = {
        "gm_naam": "Stad",
        "av1_kdv": 0.4,
        "p_gehuwd": -99999997,
        "shape_leng": 12.5,
        "rings": None,
    }
    content = build_zip(
        build_shapefile_members(
            ["GM_NAAM", "AV1_KDV", "P_GEHUWD", "SHAPE_LENG"], [record]
        )
    )
    archive = {
        "archive_no": 1,
        "dataset": "gemeente",
        "file_name": "a.zip",
        "content": content,
    }
    statistics = (
        regions.STATISTICS_IMPORTER.run(
            spark, write_tables(tmp_path, region_archives=[archive]), store
        )
        .first()
        .data
    )
    non_null = {
        name: value for name, value in statistics.asDict().items() if value is not None
    }
    assert non_null == {"gemeentenaam": "Stad", "av1_kdv": 0.4, "p_gehuwd": -99999997}


def test_census_map_keeps_districts_with_duplicate_names(spark, tmp_path):
    districts = [
        {"gm_naam": "Stad", "wk_naam": "Noord", "wk_code": f"WK{n}", "aant_inw": n}
        for n in range(3)
    ]
    content = build_zip(
        build_shapefile_members(
            list(districts[0]), [district | {"rings": None} for district in districts]
        )
    )
    archives = [
        {"archive_no": n, "dataset": "wijk", "file_name": "a.zip", "content": content}
        for n in (1, 2)
    ]
    census_df = regions.census_map(
        spark, write_tables(tmp_path, region_archives=archives)
    )
    assert_rows(
        census_df.select("object_id", "code", "aant_inw"),
        [("admr:nl.Stad.Noord", f"WK{n}", n) for n in range(3)],
    )


def make_layer_spec_records(**specs_by_layer):
    records = make_source_records(
        layer_spec=list(map(json.dumps, specs_by_layer.values()))
    )
    return [
        record | {"file_name": f"{layer}.json"}
        for record, layer in zip(records, specs_by_layer)
    ]


def test_only_xml_schema_types_can_fail_validation(spark, tmp_path):
    fields = {
        "stamdiameter": "rdfs:integer",
        "plantjaar": "rdfs:date",
        "hoogte": "xsd:integer",
    }
    spec = {
        "fields": [
            {"name": name, "type": field_type} for name, field_type in fields.items()
        ]
    }
    elm = csv_record(
        *("12 cm" if field in fields else "" for field in CSV_FIELDS["elm_csv"])
    )
    records = make_layer_spec_records(**{"trees.elm": spec}) + make_source_records(
        elm_csv=[elm]
    )
    folder = write_tables(tmp_path, source_records=records)
    failure_counts_df = catalog.layer_field_validation(spark, folder).select(
        "field", "n_failed"
    )
    assert_rows(
        failure_counts_df, [("stamdiameter", 0), ("plantjaar", 0), ("hoogte", 1)]
    )


def test_linked_data_does_not_inherit_type_or_terms_from_base_spec(spark, tmp_path):
    specs = make_layer_spec_records(
        **{
            "bag.base": {"rdf_type": "ex:Base", "context": {"a": "b"}},
            "bag.pand": {"title": "Own"},
        }
    )
    folder = write_tables(
        tmp_path, buildings=[{"identificatie": 1}], source_records=specs
    )
    assert_rows(
        publishing.linked_data_export(spark, folder).select("ld_type", "n_terms"),
        [(None, 0)],
    )


def test_config_sets_source_srid_for_roads_and_regions(spark, store, tmp_path):
    line = {"type": "LineString", "coordinates": [[155000, 463000], [155000, 463100]]}
    region = {"gm_naam": "A", "rings": [[(5, 52), (5, 53), (6, 53), (5, 52)]]}
    content = build_zip(build_shapefile_members(["GM_NAAM"], [region]))
    folder = write_tables(
        tmp_path,
        road_segments=[{"wvk_id": 1, "geom": json.dumps(line)}],
        region_archives=[
            {
                "archive_no": 1,
                "dataset": "gemeente",
                "file_name": "a.zip",
                "content": content,
            }
        ],
    )
    inputs = Config(
        store.root, folder, srids={"road_segments": 28992, "gemeente": 4326}
    ).inputs(spark)
    assert_rows(
        roads.road_segment_layer(spark, inputs, store).select("west", "south"),
        [(5.38720621, 52.1551744)],
    )
    assert_rows(
        regions.admin_regions_layer(spark, inputs, store).select("west", "south"),
        [(5, 52)],
    )


@pytest.mark.parametrize(
    "damage",
    [
        {"bouwjaar": "c. 1900"},
        {"geovlak": "POLYGON ((1 2))"},
        {"geovlak": '{"type":"Point","coordinates":[1,2]}'},
    ],
)
def test_dump_with_malformed_value_fails_before_writing(spark, store, tmp_path, damage):
    footprint = '{"type":"Polygon","coordinates":[[[155000,463000,3]]]}'
    building = {
        "identificatie": "0000000000000007",
        "pandstatus": "",
        "bouwjaar": "1900",
        "geovlak": footprint,
    }
    inputs = Inputs(spark, register_dump=str(tmp_path))
    pq.write_table(pa.Table.from_pylist([building]), tmp_path / "buildings.parquet")
    loaded_df = register.building_layer(spark, inputs, store)
    assert_rows(
        loaded_df.select("id", "status", "bouwjaar", "west"),
        [(7, "", 1900, 5.38720621)],
    )
    pq.write_table(
        pa.Table.from_pylist([building | damage]), tmp_path / "buildings.parquet"
    )
    with pytest.raises(InputError, match=f"{next(iter(damage))} holds"):
        register.building_layer(spark, inputs, store)
    assert get_layer_table(store, "bag.pand").current().number == 1


def test_region_edition_merge_is_idempotent(spark, awkward, store):
    changes = collect_rows(
        region_checks.region_edition_merge(spark, awkward.folder, store)
    )
    edition = [
        (c.dataset, c.code, c.new_name, c.new_residents)
        for c in changes
        if c.action != "delete"
    ]
    rerun_df = region_checks.region_edition_merge(spark, awkward.folder, store)
    assert_rows(rerun_df.select("action"), [["keep"]] * len(edition))
    assert_rows(store.table(region_checks.EDITION_TABLE).read().drop("rings"), edition)


def test_quality_checks_write_failures_to_side_tables(spark, awkward, store):
    dropped_keys = {
        (r.objecttype, r.id)
        for r in collect_rows(
            register_checks.register_dropped_objects(spark, awkward.folder, store)
        )
    }
    n_failed = sum(
        row.n_failed
        for row in collect_rows(
            catalog.layer_field_validation(spark, awkward.folder, store)
        )
    )
    n_orphans = (
        regions.region_statistics_attach(spark, awkward.folder, store)
        .filter("orphan")
        .count()
    )
    footprints.footprint_validity(spark, awkward.folder, store)
    expected_counts = {
        "quarantine/address_objects": sum(
            (r.objecttype, r.identificatie) in dropped_keys
            for r in awkward.rows("address_objects")
        ),
        "quarantine/buildings": sum(
            bool(expected_register.find_geometry_errors(r.geovlak))
            for r in awkward.rows("buildings")
        ),
        "field_failures": n_failed,
        "orphans/region_statistics": n_orphans,
    }
    assert {
        name: store.table(name).read().count() for name in expected_counts
    } == expected_counts and all(expected_counts.values())


def test_interrupted_run_resumes_and_next_run_reloads_all_layers(
    spark, awkward, store, monkeypatch
):
    original_publish = store.files.publish_text

    def fail_on_units_layer(path, text):
        if "bag.vbo" in path:
            raise OSError("stopped")
        original_publish(path, text)

    def get_layer_versions():
        return {
            layer: get_layer_table(store, layer).current().number
            for layer in list_layers(store)
        }

    create_layer(store, LayerSpec("other"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(store.files, "publish_text", fail_on_units_layer)
        runs.register_import_run(spark, awkward.folder, store)
    assert "bag.vbo" not in get_layer_versions()
    expected = list(expected_register.register_import_run(awkward))
    for n_loads in (1, 2):
        assert_rows(runs.register_import_run(spark, awkward.folder, store), expected)
        assert get_layer_versions() == {row[0]: n_loads for row in expected} | {
            "other": 1
        }


def test_interrupted_run_restarts_when_input_changes(spark, store, tmp_path):
    def fail_extract(inputs):
        raise OSError("stopped")

    inputs = Inputs(spark, write_tables(tmp_path, buildings=[{"identificatie": 1}]))
    with pytest.raises(OSError, match="stopped"):
        runs.run_importers(
            "two",
            [
                register.BUILDINGS_IMPORTER,
                replace(register.BERTHS_IMPORTER, extract=fail_extract),
            ],
            inputs,
            store,
        )
    write_tables(tmp_path, buildings=[{"identificatie": 2}])
    runs.run_importers(
        "two", [register.BUILDINGS_IMPORTER, register.BERTHS_IMPORTER], inputs, store
    )
    assert_rows(read_layer(store, "bag.pand").select("id"), [[2]])


def write_raw_files(tables, root):
    """Write the file importers' datasets in their raw source formats and return each dataset's folder."""

    def write_file(dataset, name, content):
        (root / dataset).mkdir(parents=True, exist_ok=True)
        (root / dataset / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )

    for archive in tables.rows("region_archives"):
        write_file(archive.dataset, f"{archive.archive_no:05}.zip", archive.content)
    for dataset in ("sensor_csv", "elm_csv", "monumental_csv"):
        bodies = [record.body or "?" for record in tables.records(dataset)]
        write_file(
            dataset, "all.csv", "\n".join([",".join(CSV_FIELDS[dataset]), *bodies])
        )
    for record in tables.records("garage_file"):
        write_file("garage_file", f"{record.record_no:07}.json", record.body or "?")
    for record in tables.records("layer_spec"):
        write_file("layer_spec", record.file_name, record.body)
    rows = "\n".join(
        record.body or "<row><cut" for record in tables.records("area_rows")
    )
    write_file(
        "area_rows",
        "all.xml",
        f'<?xml version="1.0"?><response><row>{rows}</row></response>',
    )
    return {folder.name: str(folder) for folder in root.iterdir()}


def test_raw_file_import_matches_table_import(spark, sample, store, tmp_path):
    inputs = Inputs(spark, folders=write_raw_files(sample, tmp_path / "deliveries"))
    assert_rows(
        runs.file_import_run(spark, inputs, store),
        expected_catalog.file_import_run(sample),
    )
    areas_df = read_layer(store, "parking.areas").select("id", "geometry.n_points")
    assert_rows(
        areas_df,
        [
            (area[1], area[6])
            for area in expected_parking.parking_area_row_layer(sample)
        ],
    )
    notes_df = read_layer(store, "trees.monumental").select("data.toelichting")
    assert_rows(
        notes_df, [[tree["toelichting"]] for tree in sample.csv("monumental_csv")]
    )


@pytest.fixture
def config_file(awkward, store, tmp_path):
    path = tmp_path / "config.json"
    path.write_text(
        json.dumps(
            {"store": store.root, "tables": awkward.folder, "endpoint_code": "town"}
        )
    )
    return str(path)


def test_cli_imports_runs_and_exports(spark, store, config_file, monkeypatch, capsys):
    assert (
        main(["import-files", "--only", "trees.elm", "--config", config_file], spark)
        == 0
    )
    assert list_layers(store) == ["trees.elm"]
    assert read_spec(store, "trees.elm").context == {
        "@vocab": "https://data.example/town/layers/trees.elm/fields/"
    }
    monkeypatch.setenv(CONFIG_ENV_VAR, config_file)
    for command in (
        ["export", "trees.elm"],
        ["export", "trees.elm", "--format", "jsonld"],
        ["run", "address_labels"],
    ):
        assert main(command, spark) == 0
    assert store.table("results/address_labels").read().count() > 0
    assert main(["jobs"]) == 0
    assert "elm_stands: Find dense stands of elms" in capsys.readouterr().out


def test_cli_imports_roads_and_odata_feeds_with_layer_specs(spark, store, config_file):
    assert [
        main([command, "--config", config_file], spark)
        for command in ("import-roads", "import-odata")
    ] == [0, 0]
    assert list_layers(store) == ["nwb", "parking.areas", "parking.machines"]
    assert read_spec(store, "nwb").rdf_type == "ex:Road"


def test_cli_loads_one_layer_from_multiple_deliveries(spark, awkward, store, tmp_path):
    deliveries = [
        {"name": name, "layer": "nwb", "tables": awkward.folder}
        for name in ("north", "south")
    ]
    (tmp_path / "config.json").write_text(
        json.dumps({"store": store.root, "deliveries": deliveries})
    )
    assert (
        main(["import-deliveries", "--config", str(tmp_path / "config.json")], spark)
        == 0
    )
    counts_df = read_layer(store, "nwb").groupBy("delivery", "srid").count()
    assert_rows(
        counts_df, [(name, 4326, len(awkward.roads)) for name in ("north", "south")]
    )


def test_cli_streams_each_live_layer_at_declared_refresh_interval(
    spark, sample, store, tmp_path, monkeypatch
):
    intervals = {}
    monkeypatch.setattr(
        FeedJob, "start", lambda job: intervals.update({job.name: job.refresh_seconds})
    )
    monkeypatch.setattr(type(spark.streams), "awaitAnyTermination", lambda _: None)
    (tmp_path / "config.json").write_text(
        json.dumps({"store": store.root, "tables": sample.folder})
    )
    assert main(["follow-live", "--config", str(tmp_path / "config.json")], spark) == 0
    assert intervals == {
        f"{layer}.live": int(sample.specs[layer]["update_rate"])
        for layer in ("airq", "parking.garage")
    }


def test_cli_passes_parameters_to_job(spark, awkward, store, config_file, capsys):
    base_args = ["run", "parking_tariffs_at", "--config", config_file, "--set"]
    n_expected = len(list(expected_parking.parking_tariffs_at(awkward)))
    for timestamp, n_areas in (("2018-01-01", 0), ("2021-10-29T14:00", n_expected)):
        assert main([*base_args, f"moment={timestamp}"], spark) == 0
        assert store.table("results/parking_tariffs_at").read().count() == n_areas
    assert [
        main([*base_args, setting], spark) for setting in ("moment=soon", "colour=red")
    ] == [2, 2]
    assert "takes only moment" in capsys.readouterr().err


def test_cli_lists_only_superseded_folders(spark, store, config_file, capsys):
    table = store.table("results/numbers")
    table.replace(spark.range(1))
    superseded = table.folders()
    table.replace(spark.range(2))
    assert main(["unused", "--keep", "1", "--config", config_file], spark) == 0
    assert capsys.readouterr().out.split() == superseded


@pytest.mark.parametrize(
    "content",
    [
        *(
            None,
            "{",
            "[1]",
            "{}",
            '{"store": "s", "typo": 1}',
            '{"store": "s", "folders": {"x": "y"}}',
        ),
        '{"store": "s", "srids": {"buurt": 3857}}',
        '{"store": "s", "deliveries": [{"name": "a", "layer": "nwb", "tables": "t", "srid": 3857}]}',
    ],
)
def test_invalid_config_fails_before_using_spark(tmp_path, capsys, content):
    if content is not None:
        (tmp_path / "config.json").write_text(content)
    assert (
        main(
            ["import-register", "--config", str(tmp_path / "config.json")],
            spark=object(),
        )
        == 2
    )
    assert "configuration" in capsys.readouterr().err


def test_missing_input_fails_before_writing(spark, awkward, store, tmp_path):
    shutil.copy(f"{awkward.folder}/source_records.parquet", tmp_path)
    for inputs in (
        Inputs(spark, str(tmp_path)),
        Inputs(spark, awkward.folder, {"elm_csv": str(tmp_path / "absent")}),
    ):
        with pytest.raises(InputError):
            runs.file_import_run(spark, inputs, store)
    assert not store.files.exists(store.root)

"""Test atomic table and layer writes, compaction, store paths and exports."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from mapstrata.operators.features import to_attachments, to_features
from mapstrata.operators.geometries import with_point
from mapstrata.plans.postcodes import postcode_points_table
from mapstrata.session import get_shared_folder
from mapstrata.sinks import layers
from mapstrata.sinks.exports import export_geojson, export_linked_data
from mapstrata.sinks.merges import MergePolicy
from mapstrata.sinks.store import Store
from mapstrata.specs import FieldSpec, LayerSpec
from tests.compare import assert_rows


def points(spark, layer, n_rows, *attributes):
    df = spark.range(n_rows, numPartitions=2).selectExpr(
        "id", "5D AS lon", "IF(id = 0, NULL, 52D) AS lat", *attributes
    )
    return to_features(with_point(df), layer)


def test_replace_layer_removes_existing_objects_even_with_empty_input(spark, store):
    for n in (5, 2, 0):
        assert layers.replace_layer(store, LayerSpec("a"), points(spark, "a", n)) == n
        assert_rows(
            layers.read_layer(store, "a").select("object_id"),
            [[f"a:{i}"] for i in range(n)],
        )
    assert [
        len(layers.get_layer_table(store, "a").unused_folders(n_versions))
        for n_versions in (1, 2, 9)
    ] == [2, 1, 0]


def test_unused_folders_excludes_in_progress_writes(spark, store, monkeypatch):
    table = store.table("numbers")
    unused_listings = []
    table.replace(spark.range(1))
    monkeypatch.setattr(
        store.files,
        "publish_text",
        lambda *_: unused_listings.append(table.unused_folders(keep_versions=1)),
    )
    table.replace(spark.range(2))
    assert unused_listings == [[]]


def test_failed_replace_preserves_existing_layer_and_spec(spark, store):
    spec = LayerSpec(
        "a",
        title="Old",
        data_sources=("here",),
        fields=(FieldSpec("id", "xsd:long", unit="ex:one"),),
    )
    layers.replace_layer(store, spec, points(spark, "a", 3))
    with pytest.raises((PySparkException, Py4JJavaError), match="DIVIDE_BY_ZERO"):
        layers.replace_layer(
            store,
            LayerSpec("a", title="New"),
            points(spark, "a", 9, "1 / (id - 8) AS share"),
        )
    assert layers.read_layer(store, "a").count() == 3
    assert layers.read_spec(store, "a") == spec


def test_replace_can_read_from_target_table(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(3))
    for version in range(2, 10):
        assert (
            table.replace(table.read().selectExpr("id + 1 AS id")).number
            == version
            == table.current().number
        )
    assert_rows(table.read(), [[8], [9], [10]])


def test_append_layer_matches_attributes_by_name(spark, store):
    layers.create_layer(store, LayerSpec("a", title="Kept"))
    assert layers.read_layer(store, "a").count() == 0
    layers.append_layer(
        store, "a", points(spark, "a", 1, "'x' AS first", "1 AS second")
    )
    layers.append_layer(
        store, "a", points(spark, "a", 1, "true AS third", "'y' AS first")
    )
    assert_rows(
        layers.read_layer(store, "a").select("data.*"),
        [(0, "x", 1, None), (0, "y", None, True)],
    )
    assert layers.read_spec(store, "a").title == "Kept"
    with pytest.raises(TypeError, match="data.second is stored as int"):
        layers.append_layer(store, "a", points(spark, "a", 1, "'two' AS second"))
    with pytest.raises(FileNotFoundError):
        layers.append_layer(store, "absent", points(spark, "absent", 1))


def test_append_is_idempotent_per_key_even_after_compaction(spark, store):
    table = store.table("numbers", "id % 2")
    for idempotency_key in ("a", "a", "b", "c"):
        table.append(spark.range(2), idempotency_key)
    assert [
        len(folders) for folders in table.compact(max_folders=2).folders.values()
    ] == [1, 1]
    table.append(spark.range(2), "c")
    assert_rows(table.read([1]), [[1]] * 3)
    with pytest.raises(ValueError, match="stored in parts by"):
        store.table("numbers", "id % 3").append(spark.range(2))


def test_compaction_rewrites_base_data_only_when_deltas_are_relatively_large(
    spark, store
):
    table = store.table(
        "newest", merge=MergePolicy(["id"], ["edition DESC"], shown="id > 0")
    )

    def upsert(n_rows, edition):
        table.upsert(
            spark.range(n_rows).selectExpr(
                "id", f"{edition} AS edition", "xxhash64(id) AS payload"
            )
        )

    for edition, n_rows in enumerate([20_000, 3, 2]):
        upsert(n_rows, edition)
    assert table.compact(max_folders=2).n_written == 3
    assert_rows(
        store.table("newest").read().groupBy("edition").count(),
        [(0, 19_997), (1, 1), (2, 1)],
    )
    upsert(15_000, 3)
    assert (
        table.compact(max_folders=2).n_written == 20_000 and len(table.folders()) == 1
    )


def test_partition_values_support_nulls_and_special_characters(spark, store):
    df = spark.createDataFrame(
        [(None, 1), ("a/b c=%", 2), ("d", 3)], "part string, n bigint"
    )
    table = store.table("odd", "part", merge=MergePolicy(["part"]))
    for updates_df in (df, df.filter("n < 3")):
        table.upsert(updates_df)
    assert_rows(table.read(), [(None, 2), ("a/b c=%", 4), ("d", 3)])


@pytest.mark.parametrize("name", ["", "..", "../other", "/root", "a/../b", "a:b"])
def test_rejects_unsafe_table_names(store, name):
    with pytest.raises(ValueError, match="Not a valid table name"):
        store.table(name)


def test_default_store_root_is_unique_and_under_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    roots = {Store.of(session, None).root for _ in range(2)}
    assert len(roots) == 2 and {Path(root).parent for root in roots} == {tmp_path}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="spark://cluster.example:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_reads_and_counts_mixed_layer_types(spark, store):
    notes_df = spark.createDataFrame(
        [("1", "old"), ("1", None)], "target string, note string"
    )
    layers.replace_layer(store, LayerSpec("a"), points(spark, "a", 2, "0.5D AS share"))
    layers.replace_layer(
        store, LayerSpec("notes"), to_attachments(notes_df, "notes", "a", "target")
    )
    layers.create_layer(store, LayerSpec("new"))
    names = layers.list_layers(store)
    assert_rows(
        layers.count_layer_objects(store, names, distinct_ids=True),
        [("a", 2, 1, 2), ("new", 0, 0, 0), ("notes", 2, 2, 1)],
    )
    assert_rows(
        layers.read_layers(store, names).select(
            "layer", "object_id", "id", "data.share", "data.note"
        ),
        [("a", "a:0", "0", "0.5", None), ("a", "a:1", "1", "0.5", None)]
        + [("notes", "a:1", None, None, "old"), ("notes", "a:1", None, None, None)],
    )


def test_geojson_export_writes_feature_collections_and_replaces_previous_export(
    spark, store
):
    for n in (30, 7):
        layers.replace_layer(store, LayerSpec("a"), points(spark, "a", n))
        (folder,) = export_geojson(
            store, "a", batch_size=3, batches_per_file=1
        ).folders()
    collections = [json.loads(file.read_text()) for file in Path(folder).glob("part-*")]
    assert {collection["type"] for collection in collections} == {"FeatureCollection"}
    assert sorted(len(collection["features"]) for collection in collections) == [
        1,
        3,
        3,
    ]


@pytest.mark.parametrize(
    "data", ["map('a', string(NULL))", "named_struct('a', string(NULL))"]
)
@pytest.mark.parametrize(
    ("omit_nulls", "attributes"), [(True, {}), (False, {"a": None})]
)
def test_linked_data_export_respects_omit_nulls(
    spark, store, data, omit_nulls, attributes
):
    features_df = to_features(
        spark.range(1).selectExpr("id", "NULL AS geometry"), "a", data=data
    )
    (row,) = (
        export_linked_data(store, LayerSpec("a", omit_nulls=omit_nulls), features_df)
        .read()
        .collect()
    )
    assert json.loads(row.value) == {
        "@context": {},
        "@type": None,
        "@id": "a:0",
        **attributes,
    }


def test_postcode_files_have_non_overlapping_ranges(spark, sample, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files = postcode_points_table(session, sample.folder, tmp_path).inputFiles()
    postcodes_per_file = sorted(
        pq.read_table(file)["pc6"].to_pylist() for file in files
    )
    postcodes = [
        postcode for file_postcodes in postcodes_per_file for postcode in file_postcodes
    ]
    assert len(files) > 4 and postcodes == sorted(postcodes)

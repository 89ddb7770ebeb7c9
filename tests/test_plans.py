"""Physical plan checks for performance problems that would not show up on small tables."""

import contextlib
import io
import re

import pytest

from mapstrata.frames import aliased_columns
from mapstrata.operators.joins import look_up
from mapstrata.operators.ordering import distinct_on
from mapstrata.plans import (
    garages,
    neighbourhoods,
    parking_areas,
    parking_fares,
    postcodes,
    register,
    roads,
    trees,
)
from mapstrata.sources.inputs import Inputs
from tests.awkward import write_tables


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and using a 10 KB skew threshold."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "32",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def test_skew_join_optimization_applies_to_lookup_but_not_plain_join(large):
    df = large.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    counts = (
        large.range(1000)
        .groupBy(*aliased_columns(key="id % 500"))
        .agg(*aliased_columns(n="count(*)"))
    )
    for joined, is_skew_join in (
        (look_up(df, counts, "key", "left"), True),
        (df.join(counts, "key", "left"), False),
    ):
        aggregated = joined.groupBy("key").agg(
            *aliased_columns(n="sum(n)", payload="max(payload)")
        )
        assert aggregated.toArrow().num_rows == 133_334
        assert ("skew=true" in get_query_plan(aggregated)) == is_skew_join


def test_distinct_on_partially_deduplicates_before_shuffle(large):
    plan = get_query_plan(
        distinct_on(large.range(9).selectExpr("id % 2 AS key", "id"), ["key"])
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(large, sample):
    plan = get_query_plan(postcodes.postcode_centroids(Inputs(large, sample.folder)))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<identificatie:bigint,postcode:string>",
        "struct<objecttype:string,hoofdadres:bigint,geopunt:struct<x:double,y:double>>",
    }
    assert "EqualTo(objecttype,verblijfsobject)" in plan


def test_records_are_parsed_once_regardless_of_filters(large, sample):
    xml_plan = get_query_plan(parking_areas.collection_homogenize(large, sample.folder))
    assert xml_plan.count("from_xml(") == 1 and "EqualTo(dataset,area_rows)" in xml_plan
    assert (
        get_query_plan(trees.elm_points(Inputs(large, sample.folder))).count(
            "from_csv("
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        garages.layer_radius_search,
        garages.nearest_garages,
        neighbourhoods.unit_neighbourhoods,
        parking_areas.wkt_to_geojson,
        parking_fares.parking_tariffs_at,
        postcodes.postcode_outliers,
        roads.nearest_road,
        roads.road_street_match,
        trees.tree_register_match,
    ],
)
def test_joins_are_distributed_equi_joins_in_the_jvm(large, sample, job):
    plan = get_query_plan(job(large, sample.folder))
    assert not re.findall("CartesianProduct|Broadcast|SinglePartition|EvalPython", plan)


def test_register_views_limit_shuffles_and_broadcast_only_small_towns_table(
    large, sample, monkeypatch
):
    inputs = Inputs(large, sample.folder)
    unit_plan = get_query_plan(register.unit_view(inputs))
    berth_plan = get_query_plan(register.site_view(inputs, register.BERTH))
    assert (
        unit_plan.count("Exchange hashpartitioning") <= 12
        and berth_plan.count("Exchange hashpartitioning") <= 9
    )
    assert unit_plan.count("BroadcastExchange") == 1
    assert not re.findall("CartesianProduct|SinglePartition|EvalPython", unit_plan)
    monkeypatch.setattr("mapstrata.sources.inputs._SMALL_TABLE_BYTES", 0)
    assert "Broadcast" not in get_query_plan(register.unit_view(inputs))


def test_full_addresses_uses_skew_join_for_skewed_street_key(large, tmp_path):
    folder = write_tables(
        tmp_path,
        towns=[{"identificatie": 1}],
        streets=[{"identificatie": n, "gerelateerdewoonplaats": 1} for n in range(300)],
    )
    inputs = Inputs(large, folder)
    street_expr = "IF(id % 3 = 0, 0, id % 300) AS gerelateerdeopenbareruimte"
    addresses = large.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS identificatie", street_expr
    )
    addresses = addresses.unionByName(
        inputs.table("addresses").limit(0), allowMissingColumns=True
    )
    addresses.write.parquet(f"{folder}/addresses.parquet", mode="overwrite")
    joined = register.full_addresses(inputs)
    assert joined.toArrow().num_rows == 60_000 and "skew=true" in get_query_plan(joined)

"""Compare each job that has a single correct result with its SQL definition or brute-force implementation."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from mapstrata.cli import discover_jobs
from tests.awkward import box, write_tables
from tests.brute_force import catalog, environment, parking, regions, register, roads
from tests.brute_force.tables import SourceTables
from tests.compare import assert_rows

JOBS = discover_jobs()

DEFINED_IN_SQL = """
    address_key_collisions address_labels address_unit_layer building_unit_summary chatty_sensors custom_layer_hook
    layer_append postcode_air_estimate postcode_centroid_layers postcode_outliers postcode_points_table
    region_adjacency region_hierarchy_gaps region_id_collisions region_statistics_attach region_statistics_reconcile
    register_dropped_objects register_sql_views register_version_conflicts sensor_history_stream
    sensor_hourly_stream sensor_rolling_day_stream sensor_sessions_stream town_stock_totals
""".split()

BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (catalog, environment, parking, regions, register, roads)
    for name in sorted(JOBS)
    if hasattr(module, name)
}


@pytest.fixture(scope="module")
def results(request, spark, tables, tmp_path_factory):
    """Map each selected job to its future. Query planning dominates on these small tables, so jobs run concurrently."""

    def run_job(name, store):
        kwargs = {"store": store} if "store" in JOBS[name].__annotations__ else {}
        return JOBS[name](spark, tables.folder, **kwargs).toArrow()

    callspecs = (
        item.callspec
        for item in request.session.items
        if "results" in item.fixturenames
    )
    selected_jobs = dict.fromkeys(callspec.params["name"] for callspec in callspecs)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_IN_SQL)
def test_job_matches_sql_definition(results, tables, name):
    result = results[name].result()
    expected = tables.by_sql(name)
    assert not expected or result.column_names == list(vars(expected[0]))
    assert_rows(result, expected)


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_job_matches_brute_force(results, tables, name):
    assert_rows(results[name].result(), BRUTE_FORCE[name](tables))


def test_version_conflicts_treat_nan_and_null_coordinates_as_equal(spark, tmp_path):
    z_values = (None, math.nan, -math.inf)
    folder = write_tables(
        tmp_path,
        buildings=[
            {"identificatie": 1, "geovlak": [[[1.0, 2.0, z]]]} for z in z_values
        ],
        address_objects=[
            {"identificatie": 2, "geopunt": {"x": 1.0, "y": 2.0, "z": z}}
            for z in (*z_values, 0.0)
        ],
    )
    conflicts_df = JOBS["register_version_conflicts"](spark, folder)
    assert_rows(
        conflicts_df,
        [("buildings", 1, 3, 1, ""), ("address_objects", 2, 4, 2, "geopunt")],
    )
    assert_rows(conflicts_df, SourceTables(folder).by_sql("register_version_conflicts"))


def test_duplicate_regions_are_adjacent_to_each_other_and_all_neighbours(
    spark, tmp_path
):
    squares = [[box(x, 0, 100, 100)] for x in (100, 0, 100, 200, 0, 100)]
    records = [
        {"record_no": n, "dataset": "buurt", "rings": rings}
        for n, rings in enumerate(squares)
    ]
    folder = write_tables(
        tmp_path,
        region_shapes=[*records, {**records[0], "record_no": 9, "dataset": "wijk"}],
    )
    expected = SourceTables(folder).by_sql("region_adjacency")
    assert Counter(pair.n_sides for pair in expected) == {4: 4, 1: 9}
    assert_rows(JOBS["region_adjacency"](spark, folder), expected)

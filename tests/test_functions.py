"""Tests for column functions against manually computed expected values."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from mapstrata.frames import with_columns
from mapstrata.functions import geometry, keys, projection, sphere, typed
from mapstrata.functions.sql import literal
from mapstrata.functions.text import is_blank, is_json_object
from mapstrata.functions.wkt import geojson_from_wkt
from mapstrata.operators.geometries import with_parsed_wkt
from tests.awkward import EDGE_CASE_WKT
from tests.brute_force.geometry import read_wkt
from tests.compare import assert_rows, is_close, collect_rows

CASES = [
    (keys.address_label, ("Kade", 12, "B", "III"), "Kade 12 B III"),
    (keys.address_label, ("Kade", 12, None, "III"), "Kade 12 III"),
    (keys.address_label, ("Kade", 12, "", None), "Kade 12 "),
    (keys.address_label, ("Kade", None, "B", "III"), "Kade"),
    (keys.address_label, (None, 12, "B", "III"), None),
    (keys.number_key, (12, "B", "III"), "12biii"),
    (keys.number_key, (1, None, "2"), "12"),
    (keys.address_key, ("1000AA", 12, "B", None), "1000aa12b"),
    (keys.address_key, (None, 12, None, None), None),
    (keys.municipality_id, (" \t", "GM01"), "nl.GM01"),
    (keys.municipality_id, (None, None), keys.NAMELESS_MUNICIPALITY_ID),
    (keys.district_id, ("Stad", "", "GM01", "WK02"), "nl.Stad."),
    (keys.district_id, ("", None, "GM01", "WK02"), "nl.GM01.WK02"),
    (keys.neighbourhood_id, (None, ""), keys.NAMELESS_NEIGHBOURHOOD_ID),
    (keys.province_id, ("Fryslân",), "nl.prov.fryslân"),
    (keys.composite_key, (None, "A"), ".A"),
    (is_blank, ("\t\n\r\f\v ",), True),
    (is_blank, (" ",), False),
    (is_json_object, (' {"a": [1]} ',), True),
    (is_json_object, ('{"a": 1}}',), False),
    (is_json_object, ("null",), False),
    (typed.typed_integer, (" +007 ",), 7),
    (typed.typed_integer, ("7\n",), None),
    (typed.typed_integer, (str(2**63),), None),
    (typed.typed_unsigned, (str(2**64 - 1),), Decimal(2**64 - 1)),
    (typed.typed_number, ("12d",), None),
    (typed.typed_number, ("1e999",), None),
    (typed.typed_decimal, ("-0.000000005",), Decimal("-0.00000001")),
    (typed.typed_decimal, ("1e-999999999",), Decimal(0)),
    (typed.typed_date, ("1905",), date(1905, 1, 1)),
    (typed.typed_date, ("0000",), None),
    (typed.typed_compact_date, ("20200230",), None),
    (typed.typed_local_time, ("2021-10-29T24:00:00",), None),
    (
        typed.typed_offset_time,
        ("2021-10-29 01:00:00.500+02",),
        datetime(2021, 10, 28, 23, 0, 0, 500_000, UTC),
    ),
    (typed.clock_minutes, (2400,), 1440),
    (typed.clock_minutes, (860,), None),
    (sphere.ground_distance, (179.5, 0.0, -179.5, 0.0), sphere.METRES_PER_DEGREE),
    (str, ("it's \\ ${env:HOME}",), "it's \\ ${env:HOME}"),
]


def evaluate(spark, expression):
    return collect_rows(spark.sql(f"SELECT {expression} AS value"))[0].value


@pytest.mark.parametrize(("function", "arguments", "expected"), CASES)
def test_function_returns_expected_value(spark, function, arguments, expected):
    assert is_close(evaluate(spark, function(*map(literal, arguments))), expected)


def test_invalid_arguments_raise_value_error():
    with pytest.raises(ValueError, match="colon"):
        keys.object_id("a:b", "id")
    with pytest.raises(ValueError, match="levels"):
        keys.postcode_prefix("postcode", 3)
    with pytest.raises(ValueError, match="3857"):
        geometry.parts_to_lon_lat("parts", 3857)


@pytest.mark.parametrize(
    ("x", "y", "expected"),
    [
        (155000.0, 463000.0, [5.38720621, 52.15517440]),
        (120700.723, 487525.501, [4.88352559, 52.37453253]),
        (233883.131, 582065.167, [6.56820053, 53.21938317]),
    ],
)
def test_grid_to_lon_lat(spark, x, y, expected):
    lon_lat_sql = ", ".join(projection.grid_to_lon_lat(literal(x), literal(y)).values())
    parts = geometry.make_parts(
        "'Point'", points=f"array(array({literal(x)}, {literal(y)}, 9D))"
    )
    assert evaluate(spark, f"array({lon_lat_sql})") == pytest.approx(expected, abs=1e-8)
    assert evaluate(spark, geometry.parts_to_lon_lat(parts, 28992))["points"] == [
        pytest.approx(expected, abs=1e-8)
    ]


def test_mutated_wkt_matches_reference_parser(spark):
    texts = [text for text in EDGE_CASE_WKT if text and "999" not in text]
    edits = [
        (pos, insert, n_drop)
        for pos in range(110)
        for insert, n_drop in (("", 1), (",", 0), ("(", 0), (")", 0), (" 7 ", 0))
    ]
    texts = sorted(
        {
            t[:pos] + insert + t[pos + n_drop :]
            for t in texts
            for pos, insert, n_drop in edits
            if t[pos : pos + n_drop] != " "
        }
    )
    geojson_df = with_columns(
        spark.createDataFrame([[t] for t in texts], "wkt string"),
        geojson=geojson_from_wkt("wkt"),
    )
    assert_rows(geojson_df, [(text, read_wkt(text)) for text in texts])


def test_parses_very_long_and_deeply_nested_wkt(spark):
    ring = ", ".join(f"{n}.5 {-n}" for n in range(100_000))
    texts = [
        [f"MULTIPOLYGON ((({ring})))"],
        ["GEOMETRYCOLLECTION (" * 200 + "POINT (1 2)" + ")" * 200],
    ]
    parsed_df = with_parsed_wkt(spark.createDataFrame(texts, "wkt string"), "wkt")
    assert_rows(
        parsed_df.selectExpr(f"size({geometry.all_positions('parts')})"),
        [[100_000], [1]],
    )


@pytest.mark.parametrize(
    "clean", [geometry.homogenize, geometry.polygons_only, geometry.force_2d]
)
def test_geometry_cleanup_is_idempotent_and_round_trips_through_geojson(spark, clean):
    cleaned_df = with_columns(
        with_parsed_wkt(
            spark.createDataFrame([[t] for t in EDGE_CASE_WKT], "wkt string"), "wkt"
        ),
        once=clean("parts"),
    )
    serialized_df = with_columns(
        cleaned_df, twice=clean("once"), text=geometry.parts_to_geojson("once")
    )
    for row in with_columns(
        serialized_df, reread=geometry.parts_from_geojson("text")
    ).collect():
        assert row.once == row.twice == row.reread
        assert (row.once is None) == (row.parts is None)


def test_force_2d_drops_all_z_coordinates(spark):
    parsed_df = with_parsed_wkt(
        spark.sql("SELECT 'POLYGON Z ((0 0 1, 1 0 2, 1 1, 0 0 1))' AS wkt"), "wkt"
    )
    geojson_df = with_columns(parsed_df, parts=geometry.force_2d("parts")).selectExpr(
        geometry.parts_to_geojson("parts")
    )
    assert json.loads(geojson_df.first()[0])["coordinates"] == [
        [[0, 0], [1, 0], [1, 1], [0, 0]]
    ]

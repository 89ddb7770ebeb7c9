"""Expose the denormalized register through Spark SQL views and functions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from mapstrata.functions.geometry import geometry_columns, point_columns
from mapstrata.functions.keys import address_label, number_key
from mapstrata.functions.sql import quoted
from mapstrata.plans.postcodes import PREFIXES, postcode_centroids
from mapstrata.plans.register import BERTH, PITCH, building_view, site_view, unit_view
from mapstrata.sources.inputs import Inputs, Source

OBJECTS_PER_TOWN_SQL = """
    WITH objects AS (
        SELECT 'vbo' AS view_name, woonplaats, straat, huisnummer, huisletter, toevoeging FROM register_vbo
        UNION ALL
        SELECT 'ligplaats', woonplaats, straat, huisnummer, huisletter, toevoeging FROM register_ligplaats
        UNION ALL
        SELECT 'standplaats', woonplaats, straat, huisnummer, huisletter, toevoeging FROM register_standplaats
    ),
    labelled AS (
        SELECT
            view_name,
            woonplaats,
            register_address_label(straat, huisnummer, huisletter, toevoeging) AS label,
            register_number_key(huisnummer, huisletter, toevoeging) AS number_key
        FROM objects
    )
    SELECT
        view_name,
        woonplaats,
        count(*) AS n_objects,
        min(label) AS first_label,
        count(DISTINCT number_key) AS n_number_keys
    FROM labelled
    GROUP BY view_name, woonplaats
"""


def publish_views(views: Mapping[str, DataFrame], prefix: str) -> None:
    """Create or replace a temporary view named `<prefix>_<name>` for each DataFrame."""
    for name, df in views.items():
        df.createOrReplaceTempView(quoted(f"{prefix}_{name}"))


def publish_address_functions(spark: SparkSession, prefix: str) -> None:
    """Create SQL UDFs `<prefix>_address_label` and `<prefix>_number_key`, inlined by Spark with no Python overhead."""
    functions = {
        "address_label": (
            "street STRING, ",
            address_label("street", "number", "letter", "addition"),
        ),
        "number_key": ("", number_key("number", "letter", "addition")),
    }
    for name, (first_parameter, body) in functions.items():
        signature = f"{quoted(f'{prefix}_{name}')}({first_parameter}number INT, letter STRING, addition STRING)"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {body}"
        )


def publish_register(inputs: Inputs, prefix: str = "register") -> None:
    """Publish the views `pand`, `vbo`, `ligplaats`, `standplaats`, `pc4`, `pc5`, `pc6` and the address functions."""

    def flatten_geometry(df: DataFrame, geometry_exprs: list[str]) -> DataFrame:
        return df.selectExpr("* EXCEPT (geometry)", *geometry_exprs)

    centroids = postcode_centroids(inputs)
    views = {
        "pand": flatten_geometry(building_view(inputs), geometry_columns()),
        "vbo": flatten_geometry(unit_view(inputs), point_columns()),
        **{
            site_type: flatten_geometry(
                site_view(inputs, site_type), geometry_columns()
            )
            for site_type in (BERTH, PITCH)
        },
        **{
            level: centroids.filter(f"level = '{level}'").selectExpr(
                f"prefix AS {level}", "n_points", "lon", "lat"
            )
            for level in PREFIXES
        },
    }
    publish_views(views, prefix)
    publish_address_functions(inputs.spark, prefix)


def register_sql_views(
    spark: SparkSession,
    source: Source,
    query: str = OBJECTS_PER_TOWN_SQL,
    prefix: str = "register",
) -> DataFrame:
    """Publish the register as SQL views and run `query` on them. The default query summarizes objects per town."""
    publish_register(Inputs.of(spark, source), prefix)
    return spark.sql(query)
